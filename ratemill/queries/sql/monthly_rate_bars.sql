-- uses: daily_series
WITH bars AS (
    SELECT base_currency, target_currency, CAST(date_trunc('month', end_date) AS DATE) AS rate_month,
           first(rate ORDER BY end_date) AS open_rate, max(rate) AS high_rate, min(rate) AS low_rate,
           last(rate ORDER BY end_date) AS close_rate, avg(rate) AS mean_rate, count(*) AS day_count
    FROM daily_series GROUP BY ALL
)
SELECT bars.*, bars.close_rate / before.close_rate AS month_ratio
FROM bars LEFT JOIN (SELECT * REPLACE (CAST(rate_month + INTERVAL 1 MONTH AS DATE) AS rate_month) FROM bars) AS before
    USING (base_currency, target_currency, rate_month)
