SELECT day, count(*) AS num_posts, sum(likes)::BIGINT AS num_likes, sum(reads)::BIGINT AS num_reads
FROM {{forum_posts_merge}}
WHERE day IS NOT NULL
GROUP BY day
