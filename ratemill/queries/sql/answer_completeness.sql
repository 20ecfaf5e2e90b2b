-- uses: landed_answers as chosen_payloads, days_of_either_field as quoted_days, flatten_quotes
WITH answers AS (
    SELECT source_file, request_id, chunk_start, chunk_end, currencies, base_currency
    FROM chosen_payloads JOIN payload_headers USING (source_file)
), asked AS (
    SELECT DISTINCT source_file, chunk_start + CAST(step AS INTEGER) AS end_date, code
    FROM answers, unnest(range(chunk_end - chunk_start + 1)) AS steps(step),
         unnest(split(currencies, ',')) AS codes(code)
    WHERE code NOT IN ('', base_currency)
), gaps AS (
    SELECT source_file, end_date, list(code ORDER BY code) AS codes
    FROM (FROM asked EXCEPT SELECT source_file, end_date, target_currency FROM flatten_quotes) GROUP BY ALL
)
SELECT request_id, chunk_start, chunk_end, base_currency,
       CAST((SELECT count(*) FROM asked WHERE source_file = answers.source_file) AS INTEGER) AS asked_cells,
       CAST(coalesce(sum(len(codes)), 0) AS INTEGER) AS missing_cells,
       CAST(count(codes) AS INTEGER) AS missing_days,
       CAST((SELECT count(DISTINCT end_date) FROM flatten_quotes WHERE source_file = answers.source_file
             AND end_date NOT BETWEEN chunk_start AND chunk_end) AS INTEGER) AS stray_days,
       coalesce(array_to_string(list_sort(list_distinct(flatten(list(codes)))), ','), '') AS missing_currencies,
       coalesce(string_agg(end_date || ' ' || array_to_string(codes, ','), '; ' ORDER BY end_date), '') AS gaps
FROM answers LEFT JOIN gaps USING (source_file)
GROUP BY answers.source_file, request_id, chunk_start, chunk_end, base_currency
