SELECT base_currency, min(end_date) AS first_date, max(end_date) AS last_date, count(DISTINCT end_date) AS stored_days,
       max(max(end_date)) OVER () AS high_water_mark, CAST(high_water_mark - last_date AS INTEGER) AS days_behind,
       last_date + 1 < high_water_mark - 1 AS will_skip_days
FROM staged_rates GROUP BY base_currency
