"""Brute-force DuckDB SQL reference implementations for a subset of `queries`."""

_DOCUMENTS_SQL = r"""
SELECT row_number() OVER () AS row_no, doc_id,
    regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
FROM documents"""

_WORDS_SQL = """
SELECT row_no, len(words) AS n_words, generate_subscripts(words, 1) AS place, unnest(words) AS word
FROM docs"""


def _build_ngrams_sql(length: int) -> str:
    """Build SQL for all `length`-word n-grams in `docs`: `row_no`, `place` (1-based) and `run`."""
    return f"""
SELECT row_no, place, string_agg(word, ' ') OVER (
    PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND {length - 1} FOLLOWING) AS run
FROM ({_WORDS_SQL}) QUALIFY place + {length - 1} <= n_words"""


# Connected components from `items` (row_no, id) and `links` (one, other), which must be symmetric
# and include a self-loop for every row.
_CLUSTERS_SQL = """
reach AS (
    SELECT one, other FROM links
    UNION SELECT reach.one, links.other FROM reach JOIN links ON reach.other = links.one),
leaders AS (
    SELECT one AS row_no, min(id) AS least_id FROM reach JOIN items ON other = row_no GROUP BY one),
degrees AS (SELECT one AS row_no, count(*) - 1 AS n_links FROM links GROUP BY one),
classes AS (SELECT * FROM items JOIN leaders USING (row_no) JOIN degrees USING (row_no))"""

VECTOR_CLUSTERS_SQL = f"""
WITH RECURSIVE items AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, vec_id AS id, embedding::DOUBLE[] AS vector
    FROM embeddings),
numbers AS MATERIALIZED (
    SELECT row_no, len(vector) AS dimension, generate_subscripts(vector, 1) AS place,
        unnest(vector) AS x
    FROM items
    WHERE list_bool_and(list_transform(vector, lambda x: coalesce(isfinite(x), false)))
        AND list_bool_or(list_transform(vector, lambda x: x <> 0))),
links AS MATERIALIZED (
    SELECT a.row_no AS one, b.row_no AS other
    FROM numbers AS a JOIN numbers AS b USING (dimension, place)
    GROUP BY ALL HAVING sum(a.x * b.x) / (sqrt(sum(a.x * a.x)) * sqrt(sum(b.x * b.x))) >= 0.9
    UNION SELECT row_no, row_no FROM items),
{_CLUSTERS_SQL}
SELECT id AS vec_id, n_links, least_id AS component_id, id IS NOT DISTINCT FROM least_id AS kept
FROM classes"""

DOCUMENT_CLUSTERS_SQL = f"""
WITH RECURSIVE docs AS MATERIALIZED ({_DOCUMENTS_SQL}),
items AS (SELECT row_no, doc_id AS id FROM docs),
shingles AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY row_no) AS size
    FROM (SELECT row_no, run FROM ({_build_ngrams_sql(5)})
        UNION SELECT row_no, coalesce(array_to_string(words, ' '), '') FROM docs
        WHERE len(words) < 5)),
links AS MATERIALIZED (
    SELECT a.row_no AS one, b.row_no AS other FROM shingles AS a JOIN shingles AS b USING (run)
    GROUP BY a.row_no, b.row_no, a.size, b.size HAVING 9 * count(*) >= 4 * (a.size + b.size)),
{_CLUSTERS_SQL}
SELECT id AS doc_id, least_id AS class_id, n_links, id IS NOT DISTINCT FROM least_id AS kept
FROM classes"""

SUBSTRING_DEDUP_SQL = f"""
WITH docs AS MATERIALIZED ({_DOCUMENTS_SQL}),
repeated AS (SELECT * FROM ({_build_ngrams_sql(35)}) QUALIFY count(*) OVER (PARTITION BY run) > 1),
removed AS (SELECT row_no, unnest(range(place, place + 35)) AS place FROM repeated),
kept AS (
    SELECT row_no, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS rest
    FROM ({_WORDS_SQL}) ANTI JOIN removed USING (row_no, place) GROUP BY row_no)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(rest, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (row_no)"""
