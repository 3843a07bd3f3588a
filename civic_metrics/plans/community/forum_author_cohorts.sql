WITH placed AS (
    SELECT *, date_trunc('month', min(day) OVER (PARTITION BY user_id))::DATE AS cohort
    FROM {{forum_post_records}}
    WHERE user_id IS NOT NULL AND day < DATE '2022-07-01'
), cohorts AS (
    SELECT cohort, count(DISTINCT user_id) AS cohort_size FROM placed GROUP BY cohort
), months AS (
    SELECT cohort, date_diff('month', cohort, day)::INTEGER AS months_since, count(DISTINCT user_id) AS active
    FROM placed
    GROUP BY ALL
)
SELECT *, active / cohort_size AS retention FROM months JOIN cohorts USING (cohort)
