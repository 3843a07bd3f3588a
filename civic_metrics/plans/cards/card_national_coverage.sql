WITH nation AS (
    SELECT coalesce(sum(COLUMNS(['popolazione', 'raggiunta', 'carte'])), 0)::BIGINT FROM {{card_regional_coverage}}
)
SELECT *,
       round_even(raggiunta / nullif(popolazione, 0) * 100 * 100, 0) / 100 AS pct_raggiunta,
       100 - pct_raggiunta AS pct_non_raggiunta,
       round_even(carte / nullif(popolazione, 0) * 100 * 100, 0) / 100 AS pct_carte,
       100 - pct_carte AS pct_no_carte
FROM nation
