"""Reference implementations of the corpus reports in DuckDB SQL, used to validate results on small tables."""

REPEATED_BYTES_SQL = r"""
WITH texts AS (SELECT doc_id, hex(encode(coalesce(text, ''))) AS digits FROM documents),
bytes AS (
    SELECT doc_id, generate_subscripts(pairs, 1) AS place, unnest(pairs) AS byte
    FROM (SELECT doc_id, regexp_extract_all(digits, '..') AS pairs FROM texts)
),
windows AS (
    SELECT doc_id, generate_subscripts(hashes, 1) AS place, unnest(hashes) AS content
    FROM (
        SELECT doc_id, [md5_number(blob[start:start + 199]) FOR start IN range(1, octet_length(blob) - 198)] AS hashes
        FROM (SELECT doc_id, unhex(digits) AS blob FROM texts)
    )
),
repeated AS (SELECT doc_id, place, place AS start FROM windows QUALIFY count(*) OVER (PARTITION BY content) > 1),
judged AS (
    SELECT doc_id, place, byte, coalesce(place - max(start) OVER in_order < 200, false) AS removed,
        start IS NOT NULL AND coalesce(place - max(start) OVER earlier > 200, true) AS opens
    FROM bytes LEFT JOIN repeated USING (doc_id, place)
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY place),
        earlier AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT doc_id, count(byte) AS n_bytes, count(*) FILTER (removed) AS n_removed, count(*) FILTER (opens) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""

WORD_COUNTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS content, regexp_extract_all(content, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(content, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
repeated AS (
    SELECT doc_id, start FROM texts, unnest(range(1, len(words) - 1)) AS starts(start)
    QUALIFY count(*) OVER (PARTITION BY doc_id, words[start], words[start + 1], words[start + 2]) > 1
),
covered AS (SELECT doc_id, count(DISTINCT start + step) AS words FROM repeated, range(3) AS steps(step) GROUP BY doc_id)
SELECT doc_id, len(texts.words) AS n_words,
    length(regexp_replace(content, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(content, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(covered.words, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""

REPEATED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, generate_subscripts(parts, 1) AS place, unnest(parts) AS line
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents WHERE text <> '')
),
windows AS (
    SELECT doc_id, place, lead(place, 2) OVER in_order AS stop,
        [content, lead(content) OVER in_order, lead(content, 2) OVER in_order] AS contents
    FROM (SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content FROM lines)
    WHERE content <> '' WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
),
later AS (
    SELECT doc_id, place, stop FROM windows WHERE stop IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY contents ORDER BY doc_id, place) > 1
),
judged AS (
    SELECT doc_id, place, line, coalesce(max(stop) OVER (PARTITION BY doc_id ORDER BY place) >= place, false) AS removed
    FROM lines LEFT JOIN later USING (doc_id, place)
),
runs AS (SELECT *, removed > lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens FROM judged)
SELECT doc_id, count(line) AS n_lines, count(*) FILTER (removed) AS n_removed, count(*) FILTER (opens) AS n_spans,
    coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT removed), any_value(text[:0])) AS kept_text
FROM documents LEFT JOIN runs USING (doc_id) GROUP BY doc_id
"""

REPEATED_PHRASES_SQL = r"""
WITH words AS (
    SELECT doc_id, generate_subscripts(parts, 1) AS place, unnest(parts) AS word, len(parts) AS size
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS parts FROM documents)
),
windows AS (
    SELECT doc_id, place,
        string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) phrase
    FROM words QUALIFY place + 19 <= size
),
later AS (
    SELECT doc_id, place, place + 19 AS stop FROM windows
    QUALIFY row_number() OVER (PARTITION BY phrase ORDER BY doc_id, place) > 1
),
judged AS (
    SELECT doc_id, place, word, coalesce(max(stop) OVER (PARTITION BY doc_id ORDER BY place) >= place, false) AS removed
    FROM words LEFT JOIN later USING (doc_id, place)
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""

_LOWER_CASE_EXPR = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

NEAR_DUPLICATES_SQL = rf"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[start:start + 4], ' ') FOR start IN range(1, greatest(len(words) - 3, 2))]
    ) AS shingle
    FROM (SELECT doc_id, regexp_extract_all({_LOWER_CASE_EXPR}, '[^\x20\x09-\x0D]+') AS words FROM documents)
    WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
sized AS (SELECT * FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT one.doc_id, other.doc_id AS partner FROM sized one JOIN sized other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.n_shingles, other.n_shingles
    HAVING 100 * count(*) >= 75 * (one.n_shingles + other.n_shingles - count(*))
),
reached(doc_id, origin) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT partner, origin FROM reached JOIN links USING (doc_id)
)
SELECT doc_id, n_shingles, min(origin) AS component_id, doc_id = min(origin) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""

_NORMALIZED_WORDS_EXPR = rf"regexp_extract_all(coalesce({_LOWER_CASE_EXPR}, ''), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_OVERLAP_SQL = rf"""
WITH texts AS (SELECT doc_id, {_NORMALIZED_WORDS_EXPR} AS words FROM documents),
items AS (SELECT item_id, {_NORMALIZED_WORDS_EXPR} AS words, least(len(words), 10) AS width FROM benchmark WHERE len(words) > 0),
tests AS (
    SELECT item_id, width, start AS item_start, words[start:start + width - 1] AS phrase
    FROM items, unnest(range(1, len(words) - width + 2)) AS starts(start)
),
windows AS (
    SELECT doc_id, width, generate_subscripts(phrases, 1) AS start, unnest(phrases) AS phrase
    FROM (
        SELECT doc_id, width, [words[start:start + width - 1] FOR start IN range(1, len(words) - width + 2)] AS phrases
        FROM texts, (SELECT DISTINCT width FROM items)
    )
),
hits AS (
    SELECT *, start - row_number() OVER (PARTITION BY doc_id, item_id, start - item_start ORDER BY start) AS run
    FROM windows JOIN tests USING (width, phrase)
),
matches AS (
    SELECT doc_id, item_id::VARCHAR AS item, range(min(start), max(start) + width) AS places
    FROM hits GROUP BY doc_id, item_id, width, start - item_start, run
),
found AS (
    SELECT doc_id, len(list_distinct(flatten(list(places)))) AS hit, list_sort(list_distinct(list(item))) AS items,
        max(len(places)) AS longest
    FROM matches GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit > 0 AS contaminated,
    coalesce(longest, 0)::INTEGER AS longest_match
FROM texts LEFT JOIN found USING (doc_id)
"""
