SELECT base_currency, count(*) AS observation_count,
       avg(eur_rate) AS avg_eur_rate_30d, min(eur_rate) AS min_eur_rate_30d, max(eur_rate) AS max_eur_rate_30d,
       avg(gbp_rate) AS avg_gbp_rate_30d, min(gbp_rate) AS min_gbp_rate_30d, max(gbp_rate) AS max_gbp_rate_30d,
       avg(inr_rate) AS avg_inr_rate_30d, min(inr_rate) AS min_inr_rate_30d, max(inr_rate) AS max_inr_rate_30d
FROM staged_rates WHERE end_date >= DATE '2024-07-11' GROUP BY base_currency
