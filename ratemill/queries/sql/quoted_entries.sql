-- uses: quoted_days
WITH entries AS (
    SELECT source_file, has_pairs, day_key, end_date, entry.key AS quote_key, trim(entry.value ->> '$', ' ') AS text
    FROM quoted_days, json_each(entries) AS entry
    WHERE has_entries AND end_date IS NOT NULL
)
SELECT *, CASE WHEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                AND isfinite(TRY_CAST(text AS DOUBLE)) THEN TRY_CAST(text AS DOUBLE) END AS rate
FROM entries
