-- uses: flatten_quotes
WITH seen AS (
    SELECT *
    FROM (SELECT *, unnest(generate_series(TIMESTAMPTZ '2025-07-09 02:00:00+00', TIMESTAMPTZ '2025-07-11 02:00:00+00',
                                           INTERVAL 24 HOURS)) AS loaded_at
          FROM flatten_quotes JOIN (SELECT source_file, landed_at FROM raw_payloads) USING (source_file))
    WHERE landed_at < loaded_at
    QUALIFY row_number() OVER (PARTITION BY loaded_at, base_currency, end_date, target_currency
                               ORDER BY api_timestamp DESC NULLS LAST, source_file DESC, rate DESC) = 1
), rebuilt AS (
    SELECT end_date - 1 AS start_date, end_date, base_currency,
           max(rate) FILTER (target_currency = 'EUR') AS eur_rate,
           max(rate) FILTER (target_currency = 'GBP') AS gbp_rate,
           max(rate) FILTER (target_currency = 'INR') AS inr_rate, loaded_at
    FROM seen GROUP BY base_currency, end_date, loaded_at
), first_run AS (
    FROM rebuilt WHERE loaded_at = TIMESTAMPTZ '2025-07-09 02:00:00+00'
                   AND end_date >= (SELECT coalesce(max(end_date), DATE '1900-01-01') - 1 FROM staged_rates)
), after_first AS (
    FROM staged_rates ANTI JOIN first_run USING (base_currency, end_date) UNION ALL BY NAME FROM first_run
), second_run AS (
    FROM rebuilt WHERE loaded_at = TIMESTAMPTZ '2025-07-10 02:00:00+00'
                   AND end_date >= (SELECT coalesce(max(end_date), DATE '1900-01-01') - 1 FROM after_first)
), after_second AS (
    FROM after_first ANTI JOIN second_run USING (base_currency, end_date) UNION ALL BY NAME FROM second_run
), third_run AS (
    FROM rebuilt WHERE loaded_at = TIMESTAMPTZ '2025-07-11 02:00:00+00'
                   AND end_date >= (SELECT coalesce(max(end_date), DATE '1900-01-01') - 1 FROM after_second)
)
FROM after_second ANTI JOIN third_run USING (base_currency, end_date) UNION ALL BY NAME FROM third_run
