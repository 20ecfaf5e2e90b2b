-- uses: usd_rates
WITH rates AS (FROM usd_rates UNION SELECT end_date, 'USD', 1 FROM usd_rates)
SELECT end_date, a.code AS from_currency, b.code AS to_currency, b.rate / nullif(a.rate, 0) AS cross_rate
FROM rates AS a JOIN rates AS b USING (end_date) WHERE a.code <> b.code
