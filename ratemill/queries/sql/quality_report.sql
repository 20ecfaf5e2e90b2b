-- uses: currency_trend, thirty_day_summary
WITH counted AS (
    SELECT 'stg_currency' AS model_name, count(*) - count(COLUMNS(* EXCLUDE (loaded_at))) FROM staged_rates
    UNION ALL BY NAME
    SELECT 'currency_trend' AS model_name, count(*) - count(COLUMNS(*)) FROM currency_trend
    UNION ALL BY NAME
    SELECT 'currency_summary' AS model_name, count(*) - count(COLUMNS('base|count|avg|eur')) FROM thirty_day_summary
)
SELECT *, failures = 0 AS passed
FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE (model_name)) INTO NAME column_name VALUE failures)
