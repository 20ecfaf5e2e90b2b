-- uses: conversion_links
WITH RECURSIVE sides AS (
    SELECT DISTINCT CAST(date_trunc('month', end_date) AS DATE) AS rate_month,
           unnest([base, target]) AS currency_code, unnest([target, base]) AS other
    FROM conversion_links
), connected AS (
    SELECT rate_month, currency_code, currency_code AS other FROM sides
    UNION
    SELECT connected.rate_month, connected.currency_code, sides.other
    FROM connected JOIN sides ON sides.rate_month = connected.rate_month AND sides.currency_code = connected.other
)
SELECT rate_month, currency_code, min(other) AS island_code, count(*) AS island_size,
       bool_or(other = 'USD') AS reaches_usd
FROM connected GROUP BY ALL
