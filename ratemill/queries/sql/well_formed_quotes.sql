SELECT * FROM quote_revisions WHERE end_date IS NOT NULL AND isfinite(rate)
