-- uses: valid_texts
SELECT source_file, landed_at,
       CASE WHEN value_json IN (FROM valid_texts) THEN value_json
            WHEN raw_data IN (FROM valid_texts) THEN raw_data END AS payload
FROM raw_payloads
