-- uses: flatten_quotes
SELECT * FROM flatten_quotes
QUALIFY row_number() OVER (PARTITION BY base_currency, end_date, target_currency
                           ORDER BY api_timestamp DESC NULLS LAST, source_file DESC, rate DESC) = 1
