"""Brute-force DuckDB SQL versions of the corpus jobs, limited to columns that need no model."""

from string import ascii_lowercase, ascii_uppercase

from duewatch.llm.texts import WORD

_TEXT_SQL = "coalesce(text, '')"
_WORDS_SQL = f"regexp_extract_all({_TEXT_SQL}, '{WORD}')"
_LOWER_TEXT_SQL = f"translate({_TEXT_SQL}, '{ascii_uppercase}', '{ascii_lowercase}')"
_LOWER_WORDS_SQL = f"regexp_extract_all({_LOWER_TEXT_SQL}, '{WORD}')"

# Requires preceding CTEs ``nodes (id)`` and ``links (a, b)``, with edges in both directions.
_COMPONENTS_CTE = """
reached AS (
    SELECT id, id AS root FROM nodes
    UNION SELECT b, root FROM reached JOIN links ON a = id AND root < b),
roots AS (SELECT id, min(root) AS root FROM reached GROUP BY id)"""


def _mark_repeats_cte(units: str, size: str, unit: str, window: str) -> str:
    """Build CTEs that flag each ``unit`` covered by a window also found in an earlier document."""
    return f"""
texts AS (SELECT doc_id, {units} AS units, {size} AS size FROM documents),
placed AS (
    SELECT doc_id, n, {unit} AS unit, if(n + 50 <= size, md5({window}), NULL) AS content
    FROM (SELECT *, unnest(range(size)) AS n FROM texts)),
firsts AS (SELECT content, min(doc_id) AS first FROM placed GROUP BY content),
marked AS (
    SELECT doc_id, n, unit, bool_or(coalesce(first < doc_id, false)) OVER (
               PARTITION BY doc_id ORDER BY n ROWS 49 PRECEDING) AS gone
    FROM placed LEFT JOIN firsts USING (content))"""


# Each byte is encoded as two hexadecimal digits.
_MARKED_BYTES_CTE = _mark_repeats_cte(
    f"hex(encode({_TEXT_SQL}))",
    f"strlen({_TEXT_SQL})",
    "substr(units, 2 * n + 1, 2)",
    "substr(units, 2 * n + 1, 100)",
)
_MARKED_WORDS_CTE = _mark_repeats_cte(
    _WORDS_SQL,
    f"len({_WORDS_SQL})",
    "units[n + 1]",
    "array_to_string(units[n + 1 : n + 50], ' ')",
)

BYTE_DEDUP_SQL = f"""
WITH {_MARKED_BYTES_CTE},
edges AS (
    SELECT *, gone AND NOT lag(gone, 1, false) OVER (PARTITION BY doc_id ORDER BY n) AS opens
    FROM marked)
SELECT doc_id, size AS n_bytes, count(*) FILTER (gone) AS n_removed,
       count(*) FILTER (opens) AS n_spans,
       sha256(unhex(coalesce(string_agg(unit, '' ORDER BY n) FILTER (NOT gone), ''))) AS kept_sha256
FROM (SELECT doc_id, size FROM texts) LEFT JOIN edges USING (doc_id) GROUP BY doc_id, size"""

PASSAGE_DEDUP_SQL = f"""
WITH {_MARKED_WORDS_CTE}
SELECT doc_id, size AS n_words, count(*) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(unit, ' ' ORDER BY n) FILTER (NOT gone), '')) AS kept_sha256
FROM (SELECT doc_id, size FROM texts) LEFT JOIN marked USING (doc_id) GROUP BY doc_id, size"""

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE
sets AS (
    SELECT doc_id AS id, list_distinct(list_transform(
               range(greatest(len(words) - 1, least(len(words), 1))),
               lambda n: array_to_string(words[n + 1 : n + 2], ' '))) AS shingles
    FROM (SELECT doc_id, {_LOWER_WORDS_SQL} AS words FROM documents)),
nodes AS (SELECT id, len(shingles) AS size FROM sets),
members AS (SELECT id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT x.id AS a, y.id AS b FROM members x JOIN members y USING (shingle)
    GROUP BY a, b, x.size, y.size HAVING 100 * count(*) >= 80 * (x.size + y.size - count(*))),
{_COMPONENTS_CTE}
SELECT id AS doc_id, size AS n_shingles, root AS component_id, id = root AS kept
FROM nodes JOIN roots USING (id)"""

EMBEDDING_GROUPS_SQL = f"""
WITH RECURSIVE
nodes AS (SELECT vec_id AS id, label, embedding::DOUBLE[] AS vector FROM embeddings),
usable AS MATERIALIZED (
    FROM nodes WHERE len(list_filter(vector, lambda x: isfinite(x))) = len(vector)
                 AND len(list_filter(vector, lambda x: x <> 0)) > 0),
links AS (
    SELECT x.id AS a, y.id AS b FROM usable x JOIN usable y USING (label)
    WHERE x.id <> y.id AND CASE WHEN len(x.vector) = len(y.vector)
                                THEN list_cosine_similarity(x.vector, y.vector) >= 0.93 END),
{_COMPONENTS_CTE}
SELECT id AS vec_id, count(b) AS n_links, root AS component_id, id = root AS kept
FROM roots LEFT JOIN links ON a = id GROUP BY id, root"""

TEXT_METRICS_SQL = f"""
WITH texts AS (
    SELECT doc_id, {_TEXT_SQL} AS body, {_WORDS_SQL} AS words, list_filter(
               string_split({_TEXT_SQL}, chr(10)), lambda line: regexp_matches(line, '{WORD}')) AS lines
    FROM documents),
repeated AS (
    SELECT doc_id, n FROM (SELECT doc_id, words, unnest(range(len(words) - 2)) AS n FROM texts)
    QUALIFY count(*) OVER (PARTITION BY doc_id, array_to_string(words[n + 1 : n + 3], ' ')) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS n_covered
    FROM (SELECT doc_id, unnest([n, n + 1, n + 2]) AS place FROM repeated) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words,
       length(coalesce(array_to_string(words, ''), '')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n_covered, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)"""


def unigram_scores_sql(train_filter: str) -> str:
    """Build SQL for add-one unigram scores, trained on the documents matching ``train_filter``."""
    return f"""
WITH tokens AS (SELECT doc_id, unnest(list_append({_LOWER_WORDS_SQL}, '')) AS token FROM documents),
counts AS (SELECT token, count(*) AS n FROM tokens WHERE {train_filter} GROUP BY token)
SELECT doc_id, count(*) AS n_tokens, count(n) AS n_known,
       (SELECT sum(n)::BIGINT FROM counts) AS train_tokens,
       sum(log10((coalesce(n, 0) + 1) / (SELECT sum(n + 1) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token) GROUP BY doc_id"""


HARD_NEGATIVES_SQL = """
WITH vectors AS (
    SELECT vec_id, label, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE label IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scores AS (
    SELECT a.vec_id AS anchor_id, b.vec_id, a.label = b.label AS same,
           list_inner_product(a.vector, b.vector)::BIGINT AS score
    FROM vectors a JOIN vectors b ON len(a.vector) = len(b.vector) AND a.vec_id <> b.vec_id
    WHERE a.vec_id % 50 = 0),
positives AS (
    SELECT * FROM scores WHERE same
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5)
SELECT anchor_id, p.vec_id AS positive_id,
       row_number() OVER (PARTITION BY anchor_id, p.vec_id ORDER BY n.score DESC, n.vec_id)::INT
           AS rank,
       n.vec_id AS negative_id, p.score AS positive_score, n.score AS negative_score
FROM positives p JOIN scores n USING (anchor_id)
WHERE NOT n.same AND 100 * n.score BETWEEN 50 * p.score AND 95 * p.score
QUALIFY rank <= 3
"""
