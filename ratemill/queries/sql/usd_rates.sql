-- uses: latest_quotes
SELECT end_date, target_currency AS code, rate
FROM latest_quotes WHERE base_currency = 'USD' AND target_currency NOT IN ('', 'USD')
