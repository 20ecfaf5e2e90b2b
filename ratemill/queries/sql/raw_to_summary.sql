-- uses: staging_full_load as stored_rates, thirty_day_summary
SELECT * FROM thirty_day_summary
