"""DuckDB reference queries for the counting and indexing jobs on digit images."""

from trendlearn.plans.common_sql import IMAGES, LABELLED_IMAGES, LABELS

CLASS_SIZES = f"""
SELECT split, label, count(*) FILTER (own_label = label) AS n_images, count(*) AS split_images,
       n_images / split_images * 100 AS share_pct
FROM (
    SELECT split, coalesce(label, -1) AS own_label, unnest(range(-1, 10))::int AS label
    FROM ({IMAGES}) LEFT JOIN ({LABELS}) USING (image_id))
GROUP BY split, label
"""

INDEXED_LABELS = f"""
WITH images AS ({LABELLED_IMAGES}),
numbers AS (
    SELECT label, row_number() OVER (ORDER BY count(*) DESC, label::text)::int - 1 AS label_index
    FROM images WHERE split = 'train' GROUP BY label)
SELECT image_id, split, label, label_index FROM images LEFT JOIN numbers USING (label)
"""

CATEGORY_CODES = f"""
WITH counts AS (
    SELECT dim, value, count(*) FILTER (split = 'train') AS n_train,
           count(*) FILTER (split = 'test') AS n_test
    FROM (SELECT split, unnest(range(784))::int AS dim, unnest(pixels) AS value FROM ({IMAGES}))
    GROUP BY dim, value),
categories AS (
    SELECT dim, list(value ORDER BY value <> 0, value) AS known
    FROM counts WHERE n_train > 0 GROUP BY dim HAVING count(*) <= 20)
SELECT dim, value, list_position(known, value) - 1 AS code, n_train, n_test
FROM counts JOIN categories USING (dim)
"""
