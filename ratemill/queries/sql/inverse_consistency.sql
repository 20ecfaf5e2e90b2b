-- uses: conversion_links
SELECT a.base AS currency_a, a.target AS currency_b, CAST(date_trunc('month', a.end_date) AS DATE) AS rate_month,
       count(*) AS day_count, min(a.rate * b.rate) AS min_round_trip, avg(a.rate * b.rate) AS mean_round_trip,
       max(a.rate * b.rate) AS max_round_trip
FROM conversion_links AS a
JOIN conversion_links AS b ON b.end_date = a.end_date AND b.base = a.target AND b.target = a.base
WHERE a.base < a.target GROUP BY ALL
