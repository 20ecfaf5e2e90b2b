-- uses: latest_quotes
WITH flagged AS (
    SELECT *, (lag(rate) OVER days = rate AND lag(end_date) OVER days = end_date - 1) IS NOT TRUE AS starts_run
    FROM latest_quotes WHERE base_currency <> target_currency
    WINDOW days AS (PARTITION BY base_currency, target_currency ORDER BY end_date)
), numbered AS (
    SELECT *, count_if(starts_run) OVER (PARTITION BY base_currency, target_currency ORDER BY end_date) AS run
    FROM flagged
)
SELECT base_currency, target_currency, min(end_date) AS first_date, max(end_date) AS last_date,
       CAST(count(*) AS INTEGER) AS day_count, min(rate) AS rate
FROM numbered GROUP BY base_currency, target_currency, run HAVING count(*) >= 5
