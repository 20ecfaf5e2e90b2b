-- uses: winning_quotes
SELECT base_currency, CAST(date_trunc('month', end_date) AS DATE) AS rate_month, count(*) AS quote_count,
       count(DISTINCT end_date) AS day_count, count(DISTINCT target_currency) AS target_count,
       count(DISTINCT source_file) AS file_count, max(api_timestamp) AS newest_api_timestamp
FROM winning_quotes GROUP BY ALL
