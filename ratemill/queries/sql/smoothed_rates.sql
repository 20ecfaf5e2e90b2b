-- uses: daily_series
SELECT * EXCLUDE (history),
       list_reduce(history, lambda smooth, next: 0.2 * next + 0.8 * smooth) AS fast_rate,
       list_reduce(history, lambda smooth, next: 0.02 * next + 0.98 * smooth) AS slow_rate
FROM (SELECT *, list(rate) OVER (PARTITION BY base_currency, target_currency ORDER BY end_date) AS history
      FROM daily_series)
