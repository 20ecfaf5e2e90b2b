-- uses: day_ratios
SELECT *, count(*) OVER month AS window_days, avg(rate) OVER month AS mean_30d, min(rate) OVER month AS min_30d,
       max(rate) OVER month AS max_30d,
       if(stddev_samp(ln(day_ratio)) OVER month < 1e-12, 0, stddev_samp(ln(day_ratio)) OVER month) AS volatility_30d
FROM day_ratios
WINDOW month AS (PARTITION BY base_currency, target_currency ORDER BY end_date RANGE INTERVAL 30 DAYS PRECEDING)
