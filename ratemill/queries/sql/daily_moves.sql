-- uses: day_ratios
SELECT base_currency, target_currency, end_date, ln(day_ratio) AS move FROM day_ratios WHERE abs(move) <= 0.2
