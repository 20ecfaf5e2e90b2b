-- uses: conversion_links
SELECT a.end_date, a.base AS base_currency, a.target AS via_currency, b.target AS target_currency,
       c.rate AS direct_rate, a.rate * b.rate AS implied_rate, direct_rate / implied_rate AS ratio
FROM conversion_links AS a
JOIN conversion_links AS b ON b.end_date = a.end_date AND b.base = a.target
JOIN conversion_links AS c ON c.end_date = a.end_date AND c.base = a.base AND c.target = b.target
WHERE ratio < 0.995 OR ratio > 1.005
