SELECT base_currency, target_currency, end_date, avg(rate) AS rate
FROM (SELECT *, unnest(['EUR', 'GBP', 'INR']) AS target_currency, unnest([eur_rate, gbp_rate, inr_rate]) AS rate
      FROM staged_rates)
WHERE isfinite(rate) AND rate > 0 GROUP BY ALL
