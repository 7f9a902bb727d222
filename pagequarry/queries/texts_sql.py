"""DuckDB reference SQL for the text and embedding queries."""

from pagequarry.queries.collection_sql import (
    ALL_TEXTS,
    CLEAN_TEXT,
    ENCODER_TOKENS,
    HAS_TEXT,
    OCR_STATUS,
    MEAN_POOLING_CTES,
    SNIPPET,
    TEXT_VECTOR_CTES,
    VALID_EMBEDDING,
)

CLEANED_TEXTS = f"SELECT doc_id, {CLEAN_TEXT} AS text_clean FROM page_texts"

STATUSES_AND_SNIPPETS = (
    f"SELECT doc_id, {OCR_STATUS} AS status, {SNIPPET} AS snippet FROM page_texts"
)

STATUS_COUNTS = f"""
SELECT count(*) AS n_pages, count(*) FILTER (status = 'ok') AS n_ok, count(*) FILTER (status = 'empty') AS n_empty,
       count(*) FILTER (status = 'error') AS n_error
FROM ({STATUSES_AND_SNIPPETS})
"""

MATCHING_IDS = """
SELECT doc_id, row_number() OVER (ORDER BY doc_id)::INT AS position, count(*) OVER () AS n_matches
FROM page_texts WHERE regexp_matches(doc_id, '(report|ÉTUDE).[1-9]', 'i') QUALIFY position <= 5000
"""

PAGE_TEXT_LOOKUP = f"""
SELECT asked AS doc_id, text_ocr, if(page_texts.doc_id IS NULL, 'missing', {OCR_STATUS}) AS status
FROM unnest(['cover-0-p1', 'COVER-0-P1', 'memo-0-p0']) ids(asked) LEFT JOIN page_texts ON page_texts.doc_id = asked
"""

ENCODER_INPUTS = f"""
WITH {ALL_TEXTS},
    kept AS (SELECT kind, id, if({HAS_TEXT}, text_ocr, NULL) AS text_ocr FROM texts)
SELECT kind, id, substr(text_ocr, 1, 512) AS prepared_text,
       greatest(coalesce(length(text_ocr), 0) - 512, 0)::INT AS chars_cut,
       least(coalesce(len({ENCODER_TOKENS}), 0), 128)::INT AS tokens_kept,
       greatest(coalesce(len({ENCODER_TOKENS}), 0) - 128, 0)::INT AS tokens_cut
FROM kept
"""

TEXT_EMBEDDINGS = f"WITH {ALL_TEXTS}, {TEXT_VECTOR_CTES} SELECT * FROM text_vectors"

PAGE_EMBEDDINGS = f"""
WITH {ALL_TEXTS},
    tokens AS (SELECT kind, id, lower(unnest(regexp_extract_all(text_ocr, '[A-Za-z0-9]+'))) AS token FROM texts),
    {MEAN_POOLING_CTES}
SELECT id AS doc_id, embedding FROM text_vectors WHERE kind = 'page'
"""

HASHED_EMBEDDINGS = f"""
WITH digests AS (
        SELECT doc_id, md5(token) AS digest
        FROM (SELECT doc_id, unnest(({ENCODER_TOKENS})[:128]) AS token FROM page_texts)),
    sums AS (
        SELECT doc_id, ('0x' || digest[:8])::BIGINT % 384 AS bucket, sum(if(digest[9] < '8', 1, -1))::DOUBLE AS value
        FROM digests GROUP BY ALL),
    dense AS (
        SELECT doc_id, list(coalesce(value, 0) ORDER BY bucket) AS counts,
               greatest(sqrt(coalesce(sum(value * value), 0)), 1e-12) AS norm
        FROM (SELECT doc_id, unnest(range(384)) AS bucket FROM page_texts WHERE {HAS_TEXT})
        LEFT JOIN sums USING (doc_id, bucket) GROUP BY doc_id)
SELECT doc_id, [n / norm FOR n IN counts]::FLOAT[] AS embedding FROM dense
"""

VALIDATED_VECTORS = f"""
WITH checked AS (
    SELECT *, CASE WHEN coalesce(len(embedding), 0) = 0 THEN 'missing'
                   WHEN len(embedding) <> 64 THEN 'wrong_length'
                   WHEN {VALID_EMBEDDING} THEN 'ok'
                   ELSE 'not_finite' END AS status,
           if(status = 'ok', sqrt(list_sum([n::DOUBLE * n FOR n IN embedding])), NULL) AS norm
    FROM (SELECT 'page' AS kind, doc_id AS id, embedding FROM page_vectors
          UNION ALL SELECT 'query', query_id, embedding FROM query_vectors))
SELECT kind, id, status, norm,
       if(status = 'ok', [n / greatest(norm, 1e-12) FOR n IN embedding], NULL)::FLOAT[] AS unit_vector
FROM checked
"""

OOV_TOKENS = f"""
WITH {ALL_TEXTS}
SELECT token, count(DISTINCT id) FILTER (kind = 'page') AS n_pages,
       count(DISTINCT id) FILTER (kind = 'query') AS n_queries, count(*) AS n_occurrences
FROM (SELECT kind, id, lower(unnest(regexp_extract_all(text_ocr, '[A-Za-z0-9]+'))) AS token FROM texts)
ANTI JOIN token_vectors USING (token) GROUP BY token
"""

SCAN_DIGESTS = """
SELECT DISTINCT id AS doc_id, octet_length(image.bytes) AS n_bytes, sha256(image.bytes) AS sha256 FROM scans
"""
