"""Brute-force DuckDB SQL reference implementations of the corpus queries, used as test oracles."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

FINITE_VECTORS_CTES = """
finite AS (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
)"""

# Computes connected components. Requires the CTEs ``items(id)`` and ``links(a, b)``, with edges in both directions.
GROUPS_CTES = """
reach(id, other) AS (SELECT id, id FROM items UNION SELECT id, b FROM reach JOIN links ON a = other),
grouped AS (
    SELECT id, (SELECT count(*) FROM links WHERE a = id) AS n_links, min(other) AS first_id FROM reach GROUP BY id
)"""

EMBEDDING_DUPLICATES = f"""
WITH RECURSIVE {FINITE_VECTORS_CTES},
items AS (SELECT vec_id AS id FROM embeddings),
directed AS MATERIALIZED (FROM finite WHERE len([x FOR x IN v IF x <> 0]) > 0),
links AS (
    SELECT x.vec_id AS a, y.vec_id AS b FROM directed x, directed y
    WHERE x.vec_id <> y.vec_id AND list_cosine_similarity(x.v, y.v) >= 0.9
), {GROUPS_CTES}
SELECT id AS vec_id, n_links, first_id AS component_id, id = first_id AS kept FROM grouped
"""

NEAR_DUPLICATE_CLASSES = f"""
WITH RECURSIVE items AS (SELECT doc_id AS id, {_WORDS} AS words FROM documents),
shingles AS (
    SELECT DISTINCT id,
           unnest([array_to_string(words[n:n + 4], ' ') FOR n IN range(1, greatest(len(words) - 3, 2))]) AS s
    FROM items WHERE len(words) > 0
),
sized AS (SELECT *, count(*) OVER (PARTITION BY id) AS size FROM shingles),
links AS (
    SELECT x.id AS a, y.id AS b FROM sized x JOIN sized y USING (s) WHERE x.id <> y.id
    GROUP BY x.id, y.id, x.size, y.size HAVING 5 * count(*) >= 4 * (x.size + y.size - count(*))
), {GROUPS_CTES}
SELECT id AS doc_id, first_id AS class_id, n_links, id = first_id AS kept FROM grouped
"""

REPEATED_WORD_RUNS = f"""
WITH texts AS (SELECT doc_id, {_WORDS} AS words FROM documents),
windows AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place,
           unnest([md5(array_to_string(words[n:n + 49], ' ')) FOR n IN range(1, len(words) - 48)]) AS run
    FROM texts
),
judged AS (SELECT *, run IS NOT NULL AND min(doc_id) OVER (PARTITION BY run) < doc_id AS repeated FROM windows),
covered AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

TOP_NEIGHBOURS = f"""
WITH {FINITE_VECTORS_CTES},
whole AS MATERIALIZED (SELECT vec_id, [floor(256 * x) FOR x IN v] AS v FROM finite),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
    FROM whole q, whole c WHERE q.vec_id % 50 = 0 AND q.vec_id <> c.vec_id
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 5
"""
