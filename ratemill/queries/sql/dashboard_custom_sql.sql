-- uses: currency_trend, thirty_day_summary
SELECT base_currency, end_date AS latest_date, eur_rate AS latest_eur_rate, avg_eur_rate_30d,
       (eur_rate - min_eur_rate_30d) / nullif(max_eur_rate_30d - min_eur_rate_30d, 0) AS position_in_range,
       (SELECT min(s.end_date) FROM staged_rates AS s WHERE s.base_currency = trend.base_currency) AS stored_since
FROM currency_trend AS trend JOIN thirty_day_summary USING (base_currency)
WHERE eur_rate IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY base_currency ORDER BY end_date DESC) = 1
