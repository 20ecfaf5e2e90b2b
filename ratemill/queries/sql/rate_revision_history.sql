-- uses: well_formed_quotes
WITH known AS (
    SELECT base_currency, end_date, target_currency, now.received_at AS valid_from,
           first(seen.rate ORDER BY seen.api_timestamp DESC NULLS LAST, seen.rate DESC) AS rate
    FROM well_formed_quotes AS now JOIN well_formed_quotes AS seen USING (base_currency, end_date, target_currency)
    WHERE seen.received_at <= now.received_at GROUP BY ALL
), changes AS (
    FROM known
    QUALIFY rate IS DISTINCT FROM
            lag(rate) OVER (PARTITION BY base_currency, end_date, target_currency ORDER BY valid_from)
)
SELECT base_currency, end_date, target_currency, CAST(row_number() OVER history AS INTEGER) AS version_no, rate,
       valid_from, lead(valid_from) OVER history AS valid_to
FROM changes WINDOW history AS (PARTITION BY base_currency, end_date, target_currency ORDER BY valid_from)
