-- The records that arrived while their day was open.
FROM {{dated_activity}} WHERE fetched_at >= day AND fetched_at < day + 1 + TIME '03:30'
