"""Brute-force DuckDB SQL reference queries for the corpus jobs."""

_LOWER = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS = rf"regexp_extract_all({_LOWER}, '[^\x20\x09-\x0D]+')"
_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWER}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

# Requires the tables nodes(id) and links(one, other), with each edge listed in both directions.
_COMPONENTS_CTE = """
reach(id, reached) AS (
    SELECT id, id FROM nodes
    UNION SELECT id, other FROM reach JOIN links ON reached = one
),
components AS (SELECT id, min(reached) AS component_id FROM reach GROUP BY id)"""

EMBEDDING_GROUPS = f"""
WITH RECURSIVE nodes AS (SELECT vec_id AS id, embedding::DOUBLE[] AS v FROM embeddings),
usable AS MATERIALIZED (
    SELECT * FROM nodes
    WHERE len([x FOR x IN v IF isfinite(x)]) = len(v) AND len([x FOR x IN v IF x <> 0]) > 0
),
links AS (
    SELECT a.id AS one, b.id AS other FROM usable a, usable b
    WHERE a.id <> b.id AND list_cosine_similarity(a.v, b.v) >= 0.95
),
{_COMPONENTS_CTE}
SELECT id AS vec_id, (SELECT count(*) FROM links WHERE one = id) AS n_links, component_id,
       id = component_id AS kept
FROM components
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE words AS (SELECT doc_id AS id, {_WORDS} AS w FROM documents),
nodes AS (
    SELECT id, list_distinct([
        array_to_string(w[i:i + 1], ' ') FOR i IN range(1, greatest(len(w), sign(len(w)) + 1))
    ]) AS shingles
    FROM words
),
members AS (SELECT id, len(shingles) AS size, unnest(shingles) AS shingle FROM nodes),
links AS MATERIALIZED (
    SELECT a.id AS one, b.id AS other FROM members a JOIN members b USING (shingle)
    GROUP BY a.id, b.id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
),
{_COMPONENTS_CTE}
SELECT id AS doc_id, len(shingles) AS n_shingles, component_id, id = component_id AS kept
FROM nodes JOIN components USING (id)
"""

BENCHMARK_OVERLAP = f"""
WITH items AS (SELECT item_id, {_ALPHANUMERIC_WORDS} AS w, least(len(w), 10) AS n FROM benchmark),
windows AS (
    SELECT item_id, n, array_to_string(w[i:i + n - 1], ' ') AS phrase
    FROM items, unnest(range(1, len(w) - n + 2)) starts(i) WHERE n > 0
),
docs AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS w FROM documents),
phrases AS (
    SELECT doc_id, n, unnest(range(1, len(w) - n + 2)) AS first,
           unnest([array_to_string(w[i:i + n - 1], ' ') FOR i IN range(1, len(w) - n + 2)]) phrase
    FROM docs, (SELECT DISTINCT n FROM windows)
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id::TEXT)) AS ids
    FROM phrases JOIN windows USING (n, phrase), unnest(range(first, first + n)) inside(word)
    GROUP BY doc_id
)
SELECT doc_id, len(w) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
       sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
       ids IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

# Covers every language model output column except the trained model's score.
UNIGRAM_SCORES = f"""
WITH tokens AS (
    SELECT doc_id, crc32(doc_id::TEXT) % 5 = 1 AS held_out, unnest({_WORDS} || ['']) AS token
    FROM documents
),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT sum(c)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 0.5) / (n + 0.5 * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, n
"""
