"""DuckDB statements that restate the queries by brute force, for the tests to compare them with."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_ASCII_LOWER = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

# The columns of `chat_digests` that do not depend on the template.
CHAT_DIGESTS = """
WITH joined AS (
    SELECT conv_id, count(*) AS n_turns,
           string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn, role, text) AS said,
           string_agg(if(role = 'assistant', text, ''), '' ORDER BY turn, role, text) AS learned
    FROM (
        SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text
        FROM conversations
    ) GROUP BY ALL
)
SELECT conv_id, n_turns, sha256(said) AS turns_sha256, length(learned) AS loss_chars,
       sha256(learned) AS loss_sha256
FROM joined
"""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON v.vec_id <> q.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scores QUALIFY rank <= 5
"""

LINE_DEDUP = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents WHERE text <> '')
),
windows AS (
    SELECT doc_id, place AS first, lead(place, 2) OVER in_order AS last,
           [content, lead(content) OVER in_order, lead(content, 2) OVER in_order] AS contents
    FROM (SELECT *, regexp_replace(line, '^[\t-\r ]+|[\t-\r ]+$', '', 'g') AS content FROM lines)
    WHERE content <> ''
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
),
later AS (
    SELECT * FROM windows WHERE last NOT NULL
    QUALIFY row_number() OVER (PARTITION BY contents ORDER BY doc_id, first) > 1
),
covered AS (SELECT DISTINCT doc_id, unnest(range(first, last + 1)) AS place, 1 AS gone FROM later)
SELECT doc_id,
       coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (gone IS NULL), min(text[:0]))
           AS text,
       count(line) AS n_lines, count(gone) AS n_removed
FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN covered USING (doc_id, place)
GROUP BY doc_id
"""

JACCARD_COMPONENTS = f"""
WITH RECURSIVE
lowered AS (SELECT doc_id, {_ASCII_LOWER} AS text FROM documents),
texts AS (SELECT doc_id, {_WORDS} AS words FROM lowered),
sets AS (
    SELECT doc_id, list_distinct(list_transform(
        range(if(len(words) > 2, len(words) - 2, sign(len(words)))),
        lambda n: array_to_string(words[n + 1 : n + 3], ' ')
    )) AS shingles
    FROM texts
),
postings AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id, b.doc_id AS other FROM postings a JOIN postings b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sets
    UNION SELECT r.doc_id, l.other FROM reached r JOIN links l ON l.doc_id = r.other
)
SELECT doc_id, len(shingles) AS n_shingles, min(other) AS component_id
FROM sets JOIN reached USING (doc_id) GROUP BY ALL
"""

SUBSTRING_DEDUP = f"""
WITH words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT doc_id, {_WORDS} AS words FROM documents)
),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
    QUALIFY count(*) OVER ahead = 35
),
repeated AS (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY passage) > 1),
covered AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + 35)) AS place, 1 AS gone FROM repeated
)
SELECT doc_id, count(word) AS n_words, count(gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (gone IS NULL), ''))
           AS kept_sha256
FROM documents LEFT JOIN words USING (doc_id) LEFT JOIN covered USING (doc_id, place)
GROUP BY doc_id
"""

# The counts of `secret_spans`.
BASE_SECRET_COUNTS = r"""
SELECT doc_id,
       len(list_filter(regexp_extract_all(
           text, '(?i:password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([\w+/.=-]+)', 1
       ), lambda found: length(found) >= 12)) AS n_assign,
       len(list_filter(
           regexp_extract_all(text, 'AKIA[A-Z0-9]+'), lambda found: length(found) >= 18
       )) AS n_access,
       len(list_filter(
           regexp_extract_all(text, '[0-9a-f]+'), lambda found: length(found) >= 16
       )) AS n_hex
FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)
"""
