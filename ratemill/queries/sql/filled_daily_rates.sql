-- uses: daily_series
WITH spans AS (
    SELECT base_currency, target_currency, min(end_date) AS first_date, max(end_date) AS last_date
    FROM daily_series GROUP BY ALL
), calendar AS (
    SELECT base_currency, target_currency,
           first_date + CAST(unnest(range(last_date - first_date + 1)) AS INTEGER) AS end_date
    FROM spans
)
SELECT calendar.*, rate, known.end_date AS source_date, CAST(calendar.end_date - known.end_date AS INTEGER) AS age_days
FROM calendar ASOF JOIN daily_series AS known USING (base_currency, target_currency, end_date)
