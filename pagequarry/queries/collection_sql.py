"""Shared expressions and CTEs for the reference SQL, which favours readability and correctness over performance."""

WHITE_SPACE = r"\x09-\x0d\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"

# Expressions over the text_ocr column.
HAS_TEXT = f"coalesce(regexp_matches(text_ocr, '[^{WHITE_SPACE}]'), false)"
OCR_STATUS = f"""
    CASE WHEN starts_with(text_ocr, 'Error_Load_Model')
           OR contains(text_ocr, 'Descriptors cannot be created directly') THEN 'error'
         WHEN {HAS_TEXT} THEN 'ok'
         ELSE 'empty' END"""
_COLLAPSED_TEXT = (
    f"trim(regexp_replace(coalesce(text_ocr, ''), '[{WHITE_SPACE}]+', ' ', 'g'), ' ')"
)
CLEAN_TEXT = f"CASE WHEN length({_COLLAPSED_TEXT}) < 10 THEN '' ELSE substr({_COLLAPSED_TEXT}, 1, 800) END"
_SINGLE_LINE_TEXT = f"regexp_replace(replace(coalesce(text_ocr, ''), chr(10), ' '), '^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+$', '', 'g')"
SNIPPET = f"CASE WHEN length({_SINGLE_LINE_TEXT}) > 350 THEN substr({_SINGLE_LINE_TEXT}, 1, 350) || '…' ELSE {_SINGLE_LINE_TEXT} END"
ENCODER_TOKENS = "list_transform(regexp_extract_all(substr(text_ocr, 1, 512), '[A-Za-z0-9]+'), lambda t: lower(t))"

# Expressions over the bbox and embedding columns.
VALID_BOX = """
    coalesce(len(bbox) = 4 AND len([n FOR n IN bbox IF isfinite(n)]) = 4 AND least(bbox[3], bbox[4]) > 0, false)"""
VALID_EMBEDDING = (
    "len(embedding) = 64 AND len([n FOR n IN embedding IF isfinite(n)]) = 64"
)
SIMILARITY = "list_dot_product(q.embedding::DOUBLE[], p.embedding::DOUBLE[])::FLOAT"
SIMILARITY_RANK = (
    "row_number() OVER (PARTITION BY query_id ORDER BY similarity DESC, doc_id)"
)

# Common table expressions.
CURRENT_REGIONS = """
    current_pages AS (
        SELECT * FROM layout_pages QUALIFY row_number() OVER (PARTITION BY id ORDER BY annotated_at DESC) = 1),
    regions AS (
        SELECT id AS image_id, image.path AS image_path, journal, place::INT AS position, a IS NULL AS is_null,
               a.bbox, a.category_id, a.area, a.iscrowd
        FROM (SELECT *, unnest(annotations) AS a, generate_subscripts(annotations, 1) AS place FROM current_pages))"""

ALL_TEXTS = """
    texts AS (
        SELECT 'page' AS kind, doc_id AS id, text_ocr FROM page_texts
        UNION ALL SELECT 'query', id, text FROM search_queries)"""

# Requires a `texts` table with the columns kind, id and text_ocr.
MEAN_POOLING_CTES = f"""
    elements AS (
        SELECT kind, id, place, avg(weight::DOUBLE) AS value
        FROM (SELECT kind, id, unnest(weights) AS weight, generate_subscripts(weights, 1) AS place
              FROM tokens JOIN token_vectors USING (token))
        GROUP BY ALL),
    means AS (
        SELECT kind, id, list(value ORDER BY place) AS mean, greatest(sqrt(sum(value * value)), 1e-12) AS norm
        FROM elements GROUP BY ALL),
    text_vectors AS (
        SELECT kind, id, text_ocr AS text_content,
               coalesce([value / norm FOR value IN mean], [0.0 FOR place IN range(64)])::FLOAT[] AS embedding
        FROM texts LEFT JOIN means USING (kind, id) WHERE {HAS_TEXT})"""

TEXT_VECTOR_CTES = f"tokens AS (SELECT kind, id, unnest(({ENCODER_TOKENS})[:128]) AS token FROM texts), {MEAN_POOLING_CTES}"

VALID_VECTOR_CTES = f"""
    usable_queries AS (SELECT * FROM query_vectors WHERE {VALID_EMBEDDING}),
    usable_pages AS (SELECT * FROM page_vectors WHERE {VALID_EMBEDDING})"""

FULL_RANKING_CTES = f"""{VALID_VECTOR_CTES},
    scores AS (SELECT query_id, doc_id, {SIMILARITY} AS similarity FROM usable_queries q, usable_pages p),
    ranking AS (SELECT query_id, {SIMILARITY_RANK}::INT AS rank, doc_id, similarity FROM scores)"""

RELEVANCE_CTES = """
    relevant AS (
        SELECT query_id, corpus_id AS doc_id, max(score) AS grade FROM judgments
        WHERE score > 0 AND query_id IS NOT NULL AND corpus_id IS NOT NULL GROUP BY ALL),
    flagged_hits AS (
        SELECT run_hits.*, (grade IS NOT NULL)::INT AS is_relevant
        FROM run_hits LEFT JOIN relevant USING (query_id, doc_id)),
    precisions AS (
        SELECT query_id, sum(is_relevant)::BIGINT AS relevant_retrieved, count(*) AS k_retrieved,
               avg(is_relevant) AS precision_at_10
        FROM flagged_hits WHERE rank BETWEEN 1 AND 10 GROUP BY ALL)"""
