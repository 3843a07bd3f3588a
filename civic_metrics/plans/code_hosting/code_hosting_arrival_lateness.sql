WITH arrivals AS (
    SELECT kind, day, min(fetched_at) AS arrived,
           CASE WHEN arrived >= day + 1 + TIME '03:30' THEN arrived::DATE - day END AS days_late
    FROM {{dated_activity}}
    GROUP BY kind, record_id, day
)
SELECT date_trunc('month', day)::DATE AS month, kind,
       count(*) FILTER (arrived < day) AS postdated,
       count(*) FILTER (arrived >= day AND days_late IS NULL) AS on_time,
       count(days_late) AS late,
       median(days_late::DOUBLE) AS median_days_late,
       max(days_late)::INTEGER AS max_days_late
FROM arrivals
GROUP BY ALL
