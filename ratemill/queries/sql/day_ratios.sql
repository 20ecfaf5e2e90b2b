-- uses: daily_series
SELECT today.*, today.rate / yesterday.rate AS day_ratio
FROM daily_series AS today
LEFT JOIN (SELECT * REPLACE (end_date + 1 AS end_date) FROM daily_series) AS yesterday
    USING (base_currency, target_currency, end_date)
