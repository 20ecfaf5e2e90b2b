-- uses: payload_headers, quoted_entries
SELECT source_file, end_date, quote_key, base_currency,
       CASE WHEN has_pairs AND starts_with(upper(quote_key), base_currency)
            THEN substr(upper(quote_key), length(base_currency) + 1)
            ELSE upper(quote_key) END AS target_currency,
       rate, api_timestamp
FROM quoted_entries JOIN payload_headers USING (source_file) WHERE rate IS NOT NULL
