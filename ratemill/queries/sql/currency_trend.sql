SELECT end_date, base_currency, avg(eur_rate) AS eur_rate, avg(gbp_rate) AS gbp_rate, avg(inr_rate) AS inr_rate
FROM staged_rates WHERE end_date >= DATE '2025-04-12' GROUP BY ALL
