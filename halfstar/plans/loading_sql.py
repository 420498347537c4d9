"""Equivalent DuckDB SQL for the jobs in :mod:`halfstar.plans.loading`."""

from halfstar.plans.common_sql import build_query

VALIDATED_LINES = r"""rating_fields AS (
    SELECT *, [trim(field, ' ') FOR field IN string_split(line, '::')] AS f FROM rating_lines),
typed_lines AS (
    SELECT file_name, line, len(f) AS n_fields,
        if(regexp_full_match(f[1], '-?[0-9]+'), try_cast(f[1] AS BIGINT), NULL) AS user_id,
        if(regexp_full_match(f[2], '-?[0-9]+'), try_cast(f[2] AS BIGINT), NULL) AS item_id,
        if(regexp_full_match(f[3], '-?[0-9]+(\.[0-9]+)?'), try_cast(f[3] AS DOUBLE), NULL)
            AS rating,
        if(regexp_full_match(f[4], '-?[0-9]{1,10}'), try_cast(f[4] AS BIGINT), NULL) AS ts
    FROM rating_fields),
judged AS (
    SELECT *, CASE
        WHEN trim(line, ' ') = '' THEN 'blank'
        WHEN n_fields != 4 THEN 'field_count'
        WHEN user_id IS NULL OR item_id IS NULL OR rating IS NULL OR ts IS NULL THEN 'bad_number'
        WHEN rating NOT BETWEEN 0.5 AND 5 THEN 'off_scale' END AS reason
    FROM typed_lines)"""

CATALOGUE_EXPORT = """movie_rows AS (
    SELECT if(regexp_full_match(f[1], ' *-?[0-9]+ *'), try_cast(f[1] AS BIGINT), NULL) AS item_id,
        coalesce(f[2], '') AS title, coalesce(array_to_string(f[3:], '::'), '') AS genres
    FROM (SELECT string_split(line, '::') AS f FROM movie_lines)),
export AS (
    FROM movie_rows WHERE item_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY title, genres) = 1)"""

LOAD_RATING_LINES = build_query(
    VALIDATED_LINES,
    "SELECT user_id, item_id, rating, ts FROM judged WHERE reason IS NULL",
)

LOAD_MOVIE_LINES = build_query(CATALOGUE_EXPORT, "FROM movie_rows")

LOAD_ENRICHED_ARCHIVE = build_query(
    CATALOGUE_EXPORT, f"FROM ({LOAD_RATING_LINES}) LEFT JOIN export USING (item_id)"
)

QUARANTINE_RATING_LINES = build_query(
    VALIDATED_LINES,
    "SELECT file_name, line, reason FROM judged WHERE reason IS NOT NULL",
)
