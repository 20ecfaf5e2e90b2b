-- uses: day_ratios
SELECT target_currency, end_date,
       CAST(row_number() OVER (PARTITION BY target_currency, end_date
                               ORDER BY abs(ln(day_ratio)) DESC, base_currency) AS INTEGER) AS move_rank,
       base_currency, day_ratio
FROM day_ratios WHERE day_ratio IS NOT NULL QUALIFY move_rank <= 5
