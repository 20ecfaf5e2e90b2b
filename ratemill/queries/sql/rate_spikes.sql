-- uses: daily_series
SELECT base_currency, target_currency, own.end_date, own.rate, median(near.rate) AS median_rate,
       own.rate / median_rate AS ratio, count(*) AS neighbour_count
FROM daily_series AS own JOIN daily_series AS near USING (base_currency, target_currency)
WHERE abs(near.end_date - own.end_date) BETWEEN 1 AND 7
GROUP BY base_currency, target_currency, own.end_date, own.rate
HAVING neighbour_count >= 4 AND (ratio > 1.25 OR ratio < 0.8)
