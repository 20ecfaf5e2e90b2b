SELECT * FROM staged_rates
