-- uses: staging_incremental_load as stored_rates, thirty_day_summary
SELECT * FROM thirty_day_summary
