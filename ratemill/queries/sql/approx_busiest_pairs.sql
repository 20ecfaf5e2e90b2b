SELECT base_currency, target_currency, count(*) AS estimated_rows, CAST(sum(count(*)) OVER () AS BIGINT) AS total_rows
FROM quote_revisions GROUP BY base_currency, target_currency QUALIFY estimated_rows * 500 >= total_rows
