SELECT *, count(*) OVER (PARTITION BY base_currency, end_date) - 1 AS removed_rows
FROM staged_rates
QUALIFY row_number() OVER (PARTITION BY base_currency, end_date
                           ORDER BY loaded_at DESC, eur_rate DESC NULLS LAST, gbp_rate DESC NULLS LAST,
                                    inr_rate DESC NULLS LAST, start_date DESC) = 1
