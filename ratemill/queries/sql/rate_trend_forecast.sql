-- uses: daily_series
WITH fits AS (
    SELECT base_currency, target_currency, count(*) AS day_count, covar_pop(x, y) / var_pop(x) AS slope,
           avg(y) - slope * avg(x) AS level
    FROM (SELECT *, end_date - DATE '2025-07-11' AS x, ln(rate) AS y FROM daily_series)
    WHERE x >= -90 GROUP BY base_currency, target_currency HAVING count(*) >= 10
)
SELECT base_currency, target_currency, day_count, exp(level) AS fitted_rate, exp(slope) AS daily_factor,
       exp(level + 7 * slope) AS forecast_rate
FROM fits
