"""Brute-force DuckDB implementations of the corpus queries that can be expressed in SQL."""

from halfstar.llm.urls import UNWANTED_WORDS

# Checks every URL against every rule.
URL_VERDICTS = f"""
WITH site_rules(verdict, domain, prefix) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'),
           ('block', 'example.org', '/en/1'), ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), located AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), longest AS (
    SELECT host, path, domain || prefix AS rule, verdict AS ruled
    FROM located JOIN site_rules
      ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
    QUALIFY row_number() OVER (PARTITION BY host, path ORDER BY length(rule) DESC) = 1
), judged AS (
    SELECT *, list_max(list_intersect(
               [lower(word) FOR word IN regexp_extract_all(host || path, '[A-Za-z0-9]+')],
               if(rule IS NULL, {UNWANTED_WORDS}, []))) AS unwanted_word
    FROM located LEFT JOIN longest USING (host, path)
)
SELECT page_id, host, path, rule,
       coalesce(ruled, if(unwanted_word IS NULL, 'allow', 'block')) AS verdict, unwanted_word
FROM judged
"""

# Scores every query against every vector, without pruning. All vectors must have the same length.
NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), asked AS (
    SELECT vec_id AS query_id, min(vector) AS query FROM vectors WHERE vec_id % 50 = 0 GROUP BY ALL
), scored AS (
    SELECT query_id, vec_id, list_inner_product(query, vector)::BIGINT AS score
    FROM asked JOIN vectors ON vec_id != query_id
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 5
"""

# A duplicate line sequence is covered by the shortest sequences of at least 20 characters that
# start or end at its lines, so only those are compared. A shorter line is compared on its own if it
# occurs at least ten times as often as expected by chance. Distinct texts must have distinct ids.
DEDUPLICATED_LINES = r"""
WITH split AS (
    SELECT doc_id, string_split(text, chr(10)) AS lines,
           [trim(line, e' \t\r') FOR line IN string_split(text, chr(10))] AS trimmed
    FROM (SELECT DISTINCT doc_id, text FROM documents WHERE text != '')
), places AS (
    SELECT doc_id, n, sum(chars) OVER (PARTITION BY doc_id ORDER BY n) AS stop,
           stop - chars AS start
    FROM (SELECT doc_id, generate_subscripts(trimmed, 1) AS n, length(unnest(trimmed)) AS chars
          FROM split)
), long_enough AS (
    SELECT a.doc_id, a.n AS head, b.n AS tail
    FROM places a JOIN places b ON a.doc_id = b.doc_id AND b.stop - a.start >= 20
), stock AS (
    SELECT doc_id, n AS head, n AS tail
    FROM (SELECT doc_id, generate_subscripts(trimmed, 1) AS n, unnest(trimmed) AS line FROM split)
    WHERE length(line) < 20
    QUALIFY count(*) OVER (PARTITION BY line)
            >= 10 * greatest(count(*) OVER (PARTITION BY length(line)) / pow(2, length(line)), 1)
), shortest AS (
    SELECT doc_id, head, min(tail) AS tail FROM long_enough GROUP BY doc_id, head
    UNION
    SELECT doc_id, max(head), tail FROM long_enough GROUP BY doc_id, tail
    UNION
    SELECT doc_id, head, tail FROM stock
), copies AS (
    SELECT doc_id, generate_series(head, tail) AS numbers
    FROM shortest JOIN split USING (doc_id)
    QUALIFY row_number() OVER (PARTITION BY trimmed[head:tail] ORDER BY doc_id, head) > 1
), deleted AS (
    SELECT doc_id, list_distinct(flatten(list(numbers))) AS numbers FROM copies GROUP BY doc_id
)
SELECT doc_id,
       if(numbers IS NULL, text, coalesce(array_to_string(
           [line FOR line, n IN lines IF NOT list_contains(numbers, n)], chr(10)), '')) AS text,
       coalesce(len(lines), 0) AS n_lines, coalesce(len(numbers), 0) AS n_removed
FROM documents LEFT JOIN split USING (doc_id) LEFT JOIN deleted USING (doc_id)
"""

# Scores every document against every item that shares a term with it. Ids must be unique.
RANKED_DOCUMENTS = r"""
WITH terms AS (
    SELECT side, id, term, count(*) AS tf
    FROM (SELECT side, id, unnest(regexp_extract_all(
              translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
              '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
          FROM (SELECT 'document' AS side, doc_id AS id, text FROM documents
                UNION ALL SELECT 'item', item_id, text FROM benchmark))
    GROUP BY ALL
), counted AS (
    SELECT id AS doc_id, term, tf, count(*) OVER (PARTITION BY term) AS df,
           sum(tf) OVER (PARTITION BY id) AS n, count(DISTINCT id) OVER () AS n_docs,
           sum(tf) OVER () AS n_terms
    FROM terms WHERE side = 'document'
), scored AS (
    SELECT item.id AS item_id, doc_id, sum(
               item.tf * floor(1000 * ln((2 * n_docs + 2) / (2 * df + 1)))::BIGINT
               * (1000000000 * counted.tf
                  // (1000 * counted.tf + 8 * (25 + 75 * n * n_docs // n_terms))))::BIGINT AS score
    FROM counted JOIN terms item ON item.side = 'item' AND item.term = counted.term
    GROUP BY item.id, doc_id
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
       doc_id, score
FROM scored WHERE score > 0
QUALIFY rank <= 10
"""


def _training_iteration_sql(number: int) -> str:
    """Build the CTEs for one k-means iteration.

    Assigns each subvector to its nearest centroid by exhaustive search, then updates each centroid
    to the mean of its subvectors.
    """
    return f"""assigned_{number} AS MATERIALIZED (
    SELECT vec_id, part, arg_min(entry, (distance, entry)) AS entry, min(distance) AS distance
    FROM (SELECT vec_id, part, entry, sum((x - y) * (x - y)) AS distance
          FROM components JOIN book_{number} USING (part, place) GROUP BY vec_id, part, entry)
    GROUP BY vec_id, part
), book_{number + 1} AS MATERIALIZED (
    SELECT part, entry, place, coalesce(floor(sum(x) / count(x))::BIGINT, y) AS y
    FROM book_{number}
        LEFT JOIN (FROM assigned_{number} JOIN components USING (vec_id, part))
        USING (part, entry, place)
    GROUP BY part, entry, place, y
)"""


# All vectors must have the same length, which must be a multiple of eight.
EMBEDDING_CODES = f"""
WITH kept AS (
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), components AS MATERIALIZED (
    SELECT vec_id, (place - 1) * 8 // width AS part, place, floor(4096 * x::DOUBLE)::BIGINT AS x
    FROM (SELECT vec_id, len(embedding) AS width, generate_subscripts(embedding, 1) AS place,
                 unnest(embedding) AS x FROM kept)
), book_0 AS (
    SELECT part, dense_rank() OVER (ORDER BY vec_id) - 1 AS entry, place, x AS y
    FROM components QUALIFY entry < 16
), {", ".join(map(_training_iteration_sql, range(7)))}, coded AS (
    SELECT vec_id, string_agg(printf('%02x', entry), '' ORDER BY part) AS code,
           sum(distance)::BIGINT AS error
    FROM assigned_6 GROUP BY vec_id
)
SELECT vec_id, code, error, sum(error) OVER (PARTITION BY label)::BIGINT AS label_error,
       (SELECT sha256(string_agg(y::VARCHAR, ',' ORDER BY part, entry, place)) FROM book_6)
           AS codebooks_sha256
FROM coded JOIN kept USING (vec_id)
"""
