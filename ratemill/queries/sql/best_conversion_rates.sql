-- uses: conversion_links
WITH RECURSIVE routes AS (
    SELECT end_date, base AS currency_code, rate, 1 AS legs FROM conversion_links WHERE target = 'EUR'
    UNION ALL
    SELECT link.end_date, link.base, link.rate * routes.rate, legs + 1
    FROM routes JOIN conversion_links AS link ON link.end_date = routes.end_date AND link.target = currency_code
    WHERE legs < 4 AND link.base <> 'EUR'
)
SELECT end_date, currency_code, max(rate) AS best_rate, min(legs) AS fewest_legs,
       max(rate) FILTER (legs = 1) AS direct_rate
FROM routes GROUP BY ALL
