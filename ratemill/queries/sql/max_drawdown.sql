-- uses: daily_series
WITH peaks AS (
    SELECT *, max(rate) OVER (PARTITION BY base_currency, target_currency ORDER BY end_date) AS peak_rate
    FROM daily_series
), troughs AS (
    SELECT base_currency, target_currency, peak_rate, end_date AS trough_date, rate / peak_rate AS trough_ratio
    FROM peaks
    QUALIFY row_number() OVER (PARTITION BY base_currency, target_currency ORDER BY trough_ratio, end_date) = 1
)
SELECT base_currency, target_currency, min(end_date) FILTER (rate = peak_rate) AS peak_date, peak_rate, trough_date,
       trough_ratio, min(end_date) FILTER (end_date > trough_date AND rate >= peak_rate) AS recovery_date
FROM troughs JOIN daily_series USING (base_currency, target_currency) GROUP BY ALL
