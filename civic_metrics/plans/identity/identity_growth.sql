SELECT coalesce(sum(total), 0)::BIGINT AS total_issued,
       coalesce(sum(total) FILTER (year = 2016), 0)::BIGINT AS base_issued,
       trunc((total_issued - base_issued) / nullif(base_issued, 0) * 100)::BIGINT AS crescita
FROM issuance_weekly
WHERE series = 'overall'
