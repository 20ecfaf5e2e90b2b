-- The payload texts that are JSON and repeat no key within an object.
WITH texts AS (SELECT value_json AS text FROM raw_payloads UNION SELECT raw_data FROM raw_payloads)
SELECT text
FROM texts, json_tree(CASE WHEN json_valid(text) THEN text END) AS node
GROUP BY text HAVING count(*) = count(DISTINCT (node.parent, node.key))
