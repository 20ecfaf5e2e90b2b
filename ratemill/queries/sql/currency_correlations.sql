-- uses: usd_moves
SELECT CAST(date_trunc('quarter', end_date) AS DATE) AS quarter_start, a.code AS currency_a, b.code AS currency_b,
       count(*) AS day_count,
       CASE WHEN count(DISTINCT a.move) > 1 AND count(DISTINCT b.move) > 1 THEN corr(a.move, b.move) END AS correlation
FROM usd_moves AS a JOIN usd_moves AS b USING (end_date)
WHERE a.code < b.code GROUP BY ALL HAVING count(*) >= 10
