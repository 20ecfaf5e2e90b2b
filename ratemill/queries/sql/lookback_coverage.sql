-- uses: latest_quotes
WITH settled AS (
    SELECT CAST(min(received_at) FILTER (q.rate = latest.rate) AT TIME ZONE 'UTC' AS DATE) - end_date AS lag,
           count(DISTINCT q.rate) AS rates
    FROM well_formed_quotes AS q JOIN latest_quotes AS latest USING (base_currency, end_date, target_currency)
    GROUP BY base_currency, end_date, target_currency
)
SELECT CAST(lag AS INTEGER) AS lag_days, count(*) AS quote_keys, count(*) FILTER (rates > 1) AS corrected_keys,
       sum(count(*)) OVER (ORDER BY lag) / sum(count(*)) OVER () AS covered_share
FROM settled GROUP BY lag
