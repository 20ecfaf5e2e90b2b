-- uses: latest_quotes
SELECT end_date, base_currency AS base, target_currency AS target, rate
FROM latest_quotes WHERE rate > 0 AND base <> target AND base <> '' AND target <> ''
