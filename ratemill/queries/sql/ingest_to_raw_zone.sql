-- uses: landed_files
SELECT * EXCLUDE (doc), CAST(coalesce(len(json_keys(doc, '$.quotes')), 0) AS INTEGER) AS day_count FROM landed_files
