SELECT * EXCLUDE (is_null)
FROM (SELECT unnest(['start_date', 'end_date', 'base_currency', 'eur_rate', 'gbp_rate', 'inr_rate']) AS column_name,
             unnest([start_date IS NULL, end_date IS NULL, base_currency IS NULL,
                     eur_rate IS NULL, gbp_rate IS NULL, inr_rate IS NULL]) AS is_null,
             base_currency, end_date, loaded_at
      FROM staged_rates)
WHERE is_null
