-- uses: latest_quotes
SELECT latest.* EXCLUDE (revision_count), max(received_at) AS last_received_at
FROM latest_quotes AS latest JOIN well_formed_quotes USING (base_currency, end_date, target_currency) GROUP BY ALL
