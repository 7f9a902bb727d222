"""Reference DuckDB SQL for the layout queries."""

from pagequarry.queries.collection_sql import CURRENT_REGIONS, VALID_BOX

LAYOUT_PAGE_SAMPLE = """
SELECT row_number() OVER (ORDER BY id, annotated_at)::INT AS position, id AS image_id, image.path AS image_path,
       len(annotations)::INT AS n_annotations
FROM layout_pages QUALIFY position <= 5
"""

ALL_REGIONS = """
SELECT id AS image_id, image.path AS image_path, a.bbox, a.category_id, a.area, a.iscrowd
FROM (SELECT id, image, unnest(annotations) AS a FROM layout_pages)
"""

_CATEGORY_CTE = f"""
WITH categories AS (
    SELECT category_id, count(*) AS num_regions, avg(area) AS avg_area, count(*) / sum(count(*)) OVER () AS ratio,
           row_number() OVER (ORDER BY count(*) DESC, category_id NULLS LAST)::INT AS position
    FROM ({ALL_REGIONS}) GROUP BY category_id)
"""
CATEGORY_STATS = (
    _CATEGORY_CTE
    + "SELECT category_id, num_regions, avg_area, position FROM categories"
)
CATEGORY_RATIOS = (
    _CATEGORY_CTE + "SELECT category_id, num_regions, ratio, position FROM categories"
)
CATEGORY_STATS_AND_RATIOS = (
    _CATEGORY_CTE + "SELECT category_id, num_regions, avg_area, ratio FROM categories"
)

LATEST_REGIONS = f"""
WITH {CURRENT_REGIONS}
SELECT image_id, position, image_path, bbox, category_id, area, iscrowd FROM regions
"""

RESOLVED_PATHS = """
SELECT image_id, image_path,
       CASE WHEN coalesce(image_path, '') = '' THEN 'no_path'
            WHEN path IS NULL THEN 'missing' ELSE 'found' END AS status,
       octet_length(content) AS n_bytes, sha256(content) AS sha256
FROM (SELECT DISTINCT id AS image_id, image.path AS image_path FROM layout_pages)
LEFT JOIN image_files ON path = nullif(image_path, '')
"""

INVALID_ANNOTATIONS = f"""
WITH {CURRENT_REGIONS}
SELECT * FROM (
    SELECT image_id, position,
           CASE WHEN is_null THEN 'null_annotation'
                WHEN category_id IS NULL OR category_id NOT BETWEEN 1 AND 5 THEN 'bad_category'
                WHEN NOT {VALID_BOX} THEN 'bad_box'
                WHEN bbox[1] < 0 OR bbox[2] < 0 THEN 'negative_origin'
                WHEN area IS NULL OR NOT isfinite(area) OR area <= 0 THEN 'bad_area'
                WHEN position > min(position) OVER (PARTITION BY image_id, bbox, category_id) THEN 'repeated'
           END AS reason
    FROM regions)
WHERE reason IS NOT NULL
"""

PAGE_PROFILES = f"""
WITH {CURRENT_REGIONS}
SELECT id AS image_id,
       count(*) FILTER (category_id = 1)::INT AS n_text,
       count(*) FILTER (category_id = 2)::INT AS n_title,
       count(*) FILTER (category_id = 3)::INT AS n_list,
       count(*) FILTER (category_id = 4)::INT AS n_table,
       count(*) FILTER (category_id = 5)::INT AS n_figure,
       count(position) FILTER (category_id IS NULL OR category_id NOT BETWEEN 1 AND 5)::INT AS n_other,
       coalesce(sum(area) FILTER (isfinite(area) AND area > 0), 0) AS total_area,
       first(category_id ORDER BY area DESC, category_id)
           FILTER (isfinite(area) AND area > 0 AND category_id BETWEEN 1 AND 5) AS main_category
FROM current_pages LEFT JOIN regions ON id = regions.image_id GROUP BY id
"""

JOURNAL_CATEGORY_DISTRIBUTION = f"""
WITH {CURRENT_REGIONS}
SELECT journal, category_id, count(*) AS num_regions, count(DISTINCT image_id) AS num_pages,
       avg(area) FILTER (isfinite(area)) AS avg_area,
       count(*) / sum(count(*)) OVER (PARTITION BY journal) AS ratio,
       ratio / (sum(count(*)) OVER (PARTITION BY category_id) / sum(count(*)) OVER ()) AS lift
FROM regions GROUP BY journal, category_id
"""

CATEGORY_COOCCURRENCE = f"""
WITH {CURRENT_REGIONS},
    held AS (
        SELECT *, count(*) OVER (PARTITION BY category_id) AS pages
        FROM (SELECT DISTINCT image_id, category_id FROM regions WHERE category_id IS NOT NULL))
SELECT a.category_id AS category_a, b.category_id AS category_b, count(*) AS n_pages, a.pages AS pages_a,
       b.pages AS pages_b, count(*) * (SELECT count(DISTINCT image_id) FROM held) / (a.pages * b.pages) AS lift
FROM held a JOIN held b ON a.image_id = b.image_id AND a.category_id < b.category_id
GROUP BY a.category_id, b.category_id, a.pages, b.pages
"""

OVERLAPPING_REGIONS = f"""
WITH {CURRENT_REGIONS},
    boxes AS (SELECT *, bbox[1] AS x, bbox[2] AS y, bbox[3] AS w, bbox[4] AS h FROM regions WHERE {VALID_BOX})
SELECT * EXCLUDE (shared) FROM (
    SELECT a.image_id, a.position AS position_a, b.position AS position_b,
           a.category_id AS category_a, b.category_id AS category_b,
           greatest(0, least(a.x + a.w, b.x + b.w) - greatest(a.x, b.x))
               * greatest(0, least(a.y + a.h, b.y + b.h) - greatest(a.y, b.y)) AS shared,
           shared / (a.w * a.h + b.w * b.h - shared) AS iou
    FROM boxes a JOIN boxes b ON a.image_id = b.image_id AND a.position < b.position)
WHERE iou >= 0.05
"""

AREA_HISTOGRAM = f"""
WITH {CURRENT_REGIONS},
    areas AS (SELECT category_id, area FROM regions WHERE isfinite(area)),
    ranges AS (
        SELECT category_id, if(min(area) = max(area), 0.5, 0) AS margin,
               min(area) - margin AS a, max(area) + margin AS b
        FROM areas GROUP BY category_id),
    bins AS (
        SELECT category_id, bin::INT AS bin, a + bin * ((b - a) / 20) AS lo,
               if(bin = 19, b, a + (bin + 1) * ((b - a) / 20)) AS hi
        FROM ranges, range(20) numbers(bin))
SELECT bins.*, count(area) AS n
FROM bins LEFT JOIN areas
    ON bins.category_id IS NOT DISTINCT FROM areas.category_id AND lo <= area AND (area < hi OR bin = 19)
GROUP BY ALL
"""

POSITION_HEATMAP = f"""
WITH {CURRENT_REGIONS}
SELECT category_id, floor((bbox[1] + bbox[3] / 2) / 50)::BIGINT AS cell_x,
       floor((bbox[2] + bbox[4] / 2) / 50)::BIGINT AS cell_y, count(*) AS num_regions,
       count(*) / sum(count(*)) OVER (PARTITION BY category_id) AS share
FROM regions WHERE {VALID_BOX} GROUP BY category_id, cell_x, cell_y
"""

LATEST_CORRECTIONS = """
WITH versions AS (
        SELECT DISTINCT id AS image_id, annotated_at,
               list_sort(list_distinct([(a.bbox, a.category_id)::TEXT FOR a IN coalesce(annotations, [])])) AS regions
        FROM layout_pages),
    aged AS (SELECT *, row_number() OVER (PARTITION BY image_id ORDER BY annotated_at DESC) AS age FROM versions)
SELECT image_id, new.annotated_at AS corrected_at, len(list_intersect(new.regions, old.regions))::INT AS n_kept,
       len(new.regions)::INT - n_kept AS n_added, len(old.regions)::INT - n_kept AS n_removed
FROM aged new JOIN aged old USING (image_id) WHERE new.age = 1 AND old.age = 2
"""

READING_ORDER = f"""
WITH {CURRENT_REGIONS},
    placed AS (
        SELECT image_id, position, category_id, bbox[1] AS x, bbox[2] AS y,
               CASE WHEN x + bbox[3] <= 306 THEN 'left' WHEN x >= 306 THEN 'right' ELSE 'across' END AS lane
        FROM regions WHERE {VALID_BOX}),
    banded AS (
        SELECT *, (SELECT count(*) FROM placed above
                   WHERE above.image_id = own.image_id AND above.lane = 'across' AND above.y <= own.y) AS band
        FROM placed own)
SELECT image_id, position, category_id, lane,
       row_number() OVER (PARTITION BY image_id ORDER BY band, lane, y, x, position)::INT AS reading_order
FROM banded
"""
