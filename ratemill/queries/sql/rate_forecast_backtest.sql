-- uses: daily_moves
WITH examples AS (
    SELECT base_currency, target_currency, before.move AS x, now.move AS y, now.end_date < DATE '2025-06-15' AS trains
    FROM daily_moves AS now JOIN daily_moves AS before USING (base_currency, target_currency)
    WHERE before.end_date = now.end_date - 1
), fits AS (
    SELECT base_currency, target_currency, count(*) AS train_count, sum(x * y) / sum(x * x) AS coefficient
    FROM examples WHERE trains GROUP BY ALL HAVING count(*) >= 10 AND bool_or(x <> 0)
)
SELECT base_currency, target_currency, train_count, count(*) AS test_count, coefficient,
       sqrt(avg((y - coefficient * x) ^ 2)) AS model_rmse, sqrt(avg(y ^ 2)) AS naive_rmse
FROM fits JOIN examples USING (base_currency, target_currency) WHERE NOT trains GROUP BY ALL
