-- uses: staging_full_load
SELECT new.*,
       CASE WHEN count(old.end_date) = 0 THEN 'inserted'
            WHEN count(*) = 1 AND bool_and([old.eur_rate, old.gbp_rate, old.inr_rate]
                                           IS NOT DISTINCT FROM [new.eur_rate, new.gbp_rate, new.inr_rate])
            THEN 'unchanged' ELSE 'updated' END AS change_type
FROM staging_full_load AS new LEFT JOIN staged_rates AS old USING (base_currency, end_date)
WHERE new.end_date >= (SELECT coalesce(max(end_date), DATE '1900-01-01') - 1 FROM staged_rates) GROUP BY ALL
