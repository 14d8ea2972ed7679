"""Independent DuckDB SQL reference implementations of the jobs that have an exact result."""

_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

EXACT_DEDUP_SQL = r"""
WITH normalized AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content
    FROM documents
)
SELECT doc_id,
       min(doc_id) OVER (PARTITION BY content) AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       row_number() OVER (PARTITION BY content ORDER BY doc_id NULLS LAST) = 1 AS kept,
       sha256(content) AS text_sha256
FROM normalized
"""

BENCHMARK_DECONTAMINATION_SQL = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, {_WORDS_SQL} AS words FROM documents
),
item_windows AS (
    SELECT DISTINCT item_id, least(len(words), 10) AS size, words[start:start + 9] AS passage
    FROM (SELECT item_id, {_WORDS_SQL} AS words FROM benchmark),
         unnest(generate_series(1, greatest(len(words) - 9, 1))) AS starts(start)
    WHERE len(words) > 0
),
doc_windows AS (
    SELECT row_no, size,
           unnest(generate_series(1, len(words))) AS start,
           unnest(list_transform(words, lambda word, at_word: words[at_word:at_word + size - 1]))
               AS passage
    FROM docs, (SELECT DISTINCT size FROM item_windows)
),
hits AS (
    SELECT row_no, item_id, unnest(range(start, start + size)) AS word
    FROM doc_windows JOIN item_windows USING (size, passage)
),
summed AS (
    SELECT row_no, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS items
    FROM hits GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN summed USING (row_no)
"""
