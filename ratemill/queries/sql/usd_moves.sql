-- uses: usd_rates
WITH rates AS MATERIALIZED (FROM usd_rates WHERE rate > 0)
SELECT today.code, today.end_date, ln(today.rate / yesterday.rate) AS move
FROM rates AS today JOIN rates AS yesterday ON yesterday.code = today.code AND yesterday.end_date = today.end_date - 1
WHERE abs(move) <= 0.2
