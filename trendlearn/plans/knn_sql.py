"""DuckDB reference queries for the jobs that compute distances on raw pixels."""

from trendlearn.plans.common_sql import IMAGES, LABELLED_IMAGES, LABELS

PROBE_DISTANCES = f"""
WITH probes AS (
    SELECT list((probe_id, pixels::double[])) AS everyone FROM probe_images
    WHERE len(pixels) = 784 AND list_count(pixels) = 784)
SELECT probe[1] AS probe_id, image_id, label, list_distance(probe[2], pixels::double[]) AS distance
FROM (
    SELECT *, unnest((SELECT everyone FROM probes)) AS probe
    FROM ({IMAGES}) LEFT JOIN ({LABELS}) USING (image_id) WHERE split = 'train')
"""

NEAREST_NEIGHBOURS = f"""
WITH images AS (SELECT image_id, split, label, pixels::double[] AS point FROM ({LABELLED_IMAGES}))
SELECT test_id, generate_subscripts(nearest, 1)::int AS rank, unnest(nearest, recursive := true)
FROM (
    SELECT image_id AS test_id, (
        SELECT list(candidate ORDER BY distance, train_id)[:10]
        FROM (
            SELECT image_id AS train_id, label AS train_label,
                   list_distance(point, test.point) AS distance
            FROM images WHERE split = 'train') candidate) AS nearest
    FROM images test WHERE split = 'test')
"""
