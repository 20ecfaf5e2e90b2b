-- uses: staging_full_load
WITH compared AS (
    SELECT new.*, count(old.end_date) AS stored_rows, max(old.loaded_at) AS stored_at,
           bool_and([old.eur_rate, old.gbp_rate, old.inr_rate]
                    IS NOT DISTINCT FROM [new.eur_rate, new.gbp_rate, new.inr_rate]) AS is_same
    FROM staging_full_load AS new LEFT JOIN staged_rates AS old USING (base_currency, end_date)
    WHERE new.end_date BETWEEN DATE '2025-04-01' AND DATE '2025-06-30' GROUP BY ALL
)
SELECT start_date, end_date, base_currency, eur_rate, gbp_rate, inr_rate,
       if(stored_rows = 1 AND is_same, stored_at, loaded_at) AS loaded_at,
       CASE WHEN stored_rows = 0 THEN 'inserted' WHEN stored_rows = 1 AND is_same THEN 'unchanged'
            ELSE 'updated' END AS change_type
FROM compared
