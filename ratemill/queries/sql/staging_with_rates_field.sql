-- uses: days_of_either_field as quoted_days, staging_full_load
SELECT * FROM staging_full_load
