"""DuckDB reference queries for the loading jobs."""

from trendlearn.plans.common_sql import (
    CSV_RECORDS,
    VALID_RECORD_PREDICATE,
    parse_bigint,
    trim_whitespace,
)

_POSITION = "row_number() OVER (PARTITION BY split ORDER BY line_id) AS position"
_DECIMAL = r"[+-]?[0-9]+(\.[0-9]+)?"

_PIXEL_VALUES = f"""
SELECT split, {_POSITION}, line_id,
       list_transform(string_split(line, ','), lambda entry: {trim_whitespace("entry")}) AS entries
FROM pixel_lines
"""

LOADED_RECORDS = f"""
SELECT line_id, video_id, fields[2] AS trending_at, fields[3] AS title, fields[4] AS channel,
       fields[5] AS category_id, category, fields[7] AS published_at, fields[8] AS tags, views,
       fields[10] AS likes, fields[11] AS dislikes, fields[12] AS comment_count,
       fields[13] AS thumbnail_url, fields[14] AS comments_off, fields[15] AS ratings_off,
       fields[16] AS removed, fields[17] AS description, country
FROM ({CSV_RECORDS}) WHERE {VALID_RECORD_PREDICATE}
"""

TYPED_LOG = f"""
SELECT line_id AS row_id, video_id, try_cast(fields[2] AS timestamp) AS trending_at,
       fields[3] AS title, fields[4] AS channel, {parse_bigint("fields[5]")} AS category_id,
       category, try_cast(fields[7] AS timestamp) AS published_at, fields[8] AS tags, views,
       {parse_bigint("fields[10]")} AS likes, {parse_bigint("fields[11]")} AS dislikes,
       {parse_bigint("fields[12]")} AS comment_count, fields[13] AS thumbnail_url,
       try_cast(fields[14] AS boolean) AS comments_off,
       try_cast(fields[15] AS boolean) AS ratings_off,
       try_cast(fields[16] AS boolean) AS removed, fields[17] AS description, country
FROM ({CSV_RECORDS}) WHERE len(fields) >= 18 AND fields[9] IS DISTINCT FROM 'views'
"""

REJECTED_LINES = f"""
SELECT line_id, file_name,
       CASE WHEN {trim_whitespace("line")} = '' THEN 'blank'
            WHEN len(fields) < 18 THEN 'short'
            WHEN fields[9] = 'views' THEN 'header'
            WHEN video_id IS NULL OR category IS NULL OR country IS NULL THEN 'empty_key'
            ELSE 'bad_views' END AS reason,
       line
FROM ({CSV_RECORDS}) WHERE NOT ({VALID_RECORD_PREDICATE})
"""

PIXEL_COLUMN_TYPES = f"""
SELECT split, dim, '_c' || dim AS column_name, count(*) FILTER (entry = '') AS n_empty,
       count(*) FILTER (NOT regexp_full_match(entry, '|NaN|{_DECIMAL}')) AS n_text,
       CASE WHEN n_text > 0 OR n_empty = count(*) THEN 'string'
            WHEN bool_and(regexp_full_match(entry, '|[+-]?[0-9]{{1,9}}')) THEN 'int'
            ELSE 'double' END AS inferred_type
FROM (
    SELECT split, unnest(range(784))::int AS dim, unnest(entries) AS entry
    FROM ({_PIXEL_VALUES}) WHERE len(entries) = 784)
GROUP BY split, dim
"""

NUMBERED_IMAGES = f"""
SELECT split, position, line_id, try_cast(entries AS double[]) AS features
FROM ({_PIXEL_VALUES})
WHERE len(entries) = 784
  AND list_bool_and(list_transform(entries, lambda entry: regexp_full_match(entry, '{_DECIMAL}')))
"""

NUMBERED_LABELS = f"""
SELECT split, {_POSITION}, line_id,
       CASE WHEN regexp_full_match({trim_whitespace("line")}, '[0-9]')
            THEN {trim_whitespace("line")}::int END AS label
FROM label_lines
"""

LABELLED_SET = f"""
SELECT split, position, label, features
FROM ({NUMBERED_IMAGES}) JOIN ({NUMBERED_LABELS}) USING (split, position) WHERE label IS NOT NULL
"""

FILE_AUDIT = f"""
SELECT split,
       count(*) FILTER (kind = 'image line') AS n_image_lines,
       count(*) FILTER (kind = 'label line') AS n_label_lines,
       n_image_lines - count(*) FILTER (kind = 'image') AS bad_images,
       n_label_lines - count(*) FILTER (kind = 'label') AS bad_labels,
       count(*) FILTER (kind = 'pair') AS usable_pairs,
       n_image_lines = n_label_lines AS aligned
FROM (
    SELECT split, 'image line' AS kind FROM pixel_lines
    UNION ALL SELECT split, 'label line' FROM label_lines
    UNION ALL SELECT split, 'image' FROM ({NUMBERED_IMAGES})
    UNION ALL SELECT split, 'label' FROM ({NUMBERED_LABELS}) WHERE label IS NOT NULL
    UNION ALL SELECT split, 'pair' FROM ({LABELLED_SET}))
GROUP BY split
"""
