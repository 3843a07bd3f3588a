WITH placed AS (
    SELECT *, date_trunc('month', min(day) OVER (PARTITION BY author_name))::DATE AS cohort FROM {{contributor_days}}
), cohorts AS (
    SELECT cohort, count(DISTINCT author_name) AS cohort_size FROM placed GROUP BY cohort
), months AS (
    SELECT cohort, date_diff('month', cohort, day)::INTEGER AS months_since, count(DISTINCT author_name) AS active
    FROM placed
    GROUP BY ALL
)
SELECT *, active / cohort_size AS retention FROM months JOIN cohorts USING (cohort)
