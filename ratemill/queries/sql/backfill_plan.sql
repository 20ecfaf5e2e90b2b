WITH spans AS (
    SELECT base_currency, min(end_date) AS first_date, max(end_date) AS last_date FROM staged_rates GROUP BY ALL
), calendar AS (
    SELECT base_currency, first_date + CAST(unnest(range(last_date - first_date + 1)) AS INTEGER) AS end_date FROM spans
), stored AS (
    SELECT base_currency, end_date, count(coalesce(eur_rate, gbp_rate, inr_rate)) AS rated
    FROM staged_rates GROUP BY ALL
), missing AS (
    SELECT *, end_date - CAST(row_number() OVER (PARTITION BY base_currency ORDER BY end_date) AS INTEGER) AS stretch
    FROM calendar LEFT JOIN stored USING (base_currency, end_date) WHERE coalesce(rated, 0) = 0
)
SELECT base_currency, min(end_date) AS chunk_start, max(end_date) AS chunk_end,
       CAST(count(*) AS INTEGER) AS missing_days, CAST(count(rated) AS INTEGER) AS blank_days
FROM missing GROUP BY base_currency, stretch, date_trunc('month', end_date)
