-- uses: winning_quotes
WITH wins AS (SELECT source_file, count(*) AS won FROM winning_quotes GROUP BY source_file)
SELECT source_file, count(end_date) AS quote_count, min(end_date) AS first_date, max(end_date) AS last_date,
       coalesce(max(won), 0) AS winning_quotes, count(end_date) > 0 AND max(won) IS NULL AS superseded,
       count(*) FILTER (strftime(end_date, '/year=%Y/month=%m/')
                        <> regexp_extract(source_file, '/year=\d{4}/month=\d{2}/')) AS misfiled_quotes
FROM raw_payloads LEFT JOIN flatten_quotes USING (source_file) LEFT JOIN wins USING (source_file)
GROUP BY source_file
