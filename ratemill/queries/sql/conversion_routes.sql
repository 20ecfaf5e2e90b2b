-- uses: conversion_links
WITH RECURSIVE legs AS (
    SELECT end_date, base, target, arg_min(rate, inverted) AS rate
    FROM (SELECT *, 0 AS inverted FROM conversion_links
          UNION ALL SELECT end_date, target, base, 1 / rate, 1 FROM conversion_links)
    GROUP BY ALL
), reached(end_date, currency_code, hops, next_currency, usd_value) USING KEY (end_date, currency_code) AS (
    SELECT DISTINCT end_date, base, 0, CAST(NULL AS VARCHAR), CAST(1 AS DOUBLE) FROM legs WHERE base = 'USD'
    UNION ALL
    SELECT legs.end_date, base, min(hops) + 1, min(target), arg_min(rate * usd_value, target)
    FROM reached JOIN legs ON legs.end_date = reached.end_date AND target = currency_code
    WHERE NOT EXISTS (FROM recurring.reached AS old WHERE old.end_date = legs.end_date AND old.currency_code = base)
    GROUP BY ALL
)
SELECT *
FROM (SELECT DISTINCT end_date, base AS currency_code FROM legs) LEFT JOIN reached USING (end_date, currency_code)
