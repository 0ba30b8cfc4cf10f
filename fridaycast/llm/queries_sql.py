"""Plain SQL equivalents of queries in :mod:`fridaycast.llm.queries`."""

EXACT_GROUPS_SQL = r"""
WITH hashed AS (
    SELECT doc_id, coalesce(text, '') AS body, sha256(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, first(doc_id) OVER (equal ORDER BY length(body) DESC, doc_id) AS keep_id,
    count(*) OVER equal AS group_size, doc_id = keep_id AS kept, text_sha256
FROM hashed WINDOW equal AS (PARTITION BY text_sha256)
"""

_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
)"""

BENCHMARK_OVERLAP_SQL = f"""
WITH docs AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id, {_WORDS_SQL} AS words FROM benchmark),
windows AS (
    SELECT item_id, n, array_to_string(words[i:i + n - 1], ' ') AS passage
    FROM (SELECT *, least(len(words), 13) AS n, unnest(generate_series(1, len(words) - n + 1)) AS i FROM items)
    WHERE n > 0
),
passages AS (
    SELECT doc_id, i, n, array_to_string(head[:n], ' ') AS passage
    FROM (
        SELECT doc_id, unnest(generate_series(1, len(words))) AS i,
            unnest([words[k:k + 12] FOR k IN generate_series(1, len(words))]) AS head
        FROM docs
    ), (SELECT DISTINCT n FROM windows)
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(CAST(item_id AS VARCHAR)))) AS ids
    FROM (SELECT doc_id, item_id, unnest(range(i, i + n)) AS word FROM passages JOIN windows USING (n, passage))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
    sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= n_words, false) AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""
