WITH RECURSIVE cells AS (
    SELECT year, week, provider, sampled,
           sum(official) OVER (PARTITION BY year, week) AS week_target,
           sum(official) OVER (PARTITION BY provider) AS provider_target
    FROM {{identity_sample_reconciliation}}
    QUALIFY sampled > 0 AND week_target > 0 AND provider_target > 0
), fitting AS (
    SELECT *, 0 AS step, sampled::DOUBLE AS fitted FROM cells
    UNION ALL
    SELECT * EXCLUDE (step, fitted), step + 1,
           fitted * CASE step % 2 WHEN 0 THEN week_target / sum(fitted) OVER (PARTITION BY year, week)
                                  ELSE provider_target / sum(fitted) OVER (PARTITION BY provider) END
    FROM fitting
    WHERE step < 20
)
SELECT year, week, provider, sampled, fitted, fitted / sampled AS weight FROM fitting WHERE step = 20
