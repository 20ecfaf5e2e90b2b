-- uses: staging_incremental_load
SELECT * FROM staging_incremental_load
