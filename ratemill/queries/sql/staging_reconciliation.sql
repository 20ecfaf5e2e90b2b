-- uses: staging_full_load
WITH compared AS (
    SELECT base_currency, end_date, count(old.loaded_at) AS stored_rows, count(new.loaded_at) > 0 AS is_rebuilt,
           bool_or([old.eur_rate, old.gbp_rate, old.inr_rate]
                   IS DISTINCT FROM [new.eur_rate, new.gbp_rate, new.inr_rate]) AS differs
    FROM staging_full_load AS new FULL JOIN staged_rates AS old USING (base_currency, end_date) GROUP BY ALL
)
SELECT base_currency, end_date,
       CASE WHEN stored_rows = 0 THEN 'not_stored' WHEN NOT is_rebuilt THEN 'not_in_raw' ELSE 'differs' END AS finding,
       stored_rows,
       is_rebuilt AND end_date >= (SELECT coalesce(max(end_date), DATE '1900-01-01') - 1 FROM staged_rates)
           AS fixed_by_next_run
FROM compared WHERE stored_rows = 0 OR NOT is_rebuilt OR differs
