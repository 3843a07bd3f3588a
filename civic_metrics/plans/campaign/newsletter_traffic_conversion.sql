WITH visits AS (
    SELECT day, sum(unique_visits)::BIGINT AS visitors
    FROM {{web_traffic_report_job}}
    WHERE site LIKE 'campaign%'
    GROUP BY day
), days AS (
    SELECT day, coalesce(total_subscriber, 0) AS signups, visitors
    FROM {{newsletter_daily_job}} FULL JOIN visits USING (day)
)
SELECT *, signups * 100 / nullif(visitors, 0) AS signups_per_100_visitors,
       sum(signups) OVER (ORDER BY day)::BIGINT AS cumulative_signups
FROM days
