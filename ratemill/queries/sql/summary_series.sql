-- uses: thirty_day_summary
SELECT base_currency, unnest(['EUR', 'GBP', 'INR']) AS target_currency,
       unnest([avg_eur_rate_30d, avg_gbp_rate_30d, avg_inr_rate_30d]) AS avg_rate
FROM thirty_day_summary
