"""Brute-force DuckDB SQL reference implementations of selected queries, enumerating every window or pair."""

PASSAGE_DEDUP_SQL = r"""
WITH texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
    words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n FROM texts),
    windows AS (
        SELECT *, if(place + 49 <= n, string_agg(word, ' ') OVER ahead, NULL) AS passage FROM words
        WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)),
    earliest AS (SELECT passage, min(doc_id) AS first_id FROM windows GROUP BY passage),
    kept AS (
        SELECT doc_id, word, place FROM windows LEFT JOIN earliest USING (passage)
        QUALIFY count(*) FILTER (first_id < doc_id) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) = 0),
    rests AS (SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text FROM kept GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, n_words - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN rests USING (doc_id)
"""

COSINE_COMPONENTS_SQL = """
WITH RECURSIVE directed AS (
        SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
          AND list_bool_or([x <> 0 FOR x IN embedding])),
    links AS (
        SELECT a.vec_id, b.vec_id AS other FROM directed a JOIN directed b ON len(a.vector) = len(b.vector)
        WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.95),
    reached(vec_id, other) AS (
        SELECT vec_id, vec_id FROM embeddings
        UNION SELECT reached.vec_id, links.other FROM reached JOIN links ON links.vec_id = reached.other)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(other) AS component_id, vec_id = component_id AS kept
FROM reached GROUP BY vec_id
"""

_SEARCH_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BM25_TOP_K_SQL = f"""
WITH words AS (SELECT doc_id, unnest({_SEARCH_WORDS_SQL}) AS term FROM documents),
    counts AS (SELECT doc_id, term, count(*) AS tf FROM words GROUP BY ALL),
    lengths AS (SELECT doc_id, count(*) AS length FROM words GROUP BY ALL),
    corpus AS (SELECT count(*) AS n_documents, sum(length)::BIGINT AS total FROM lengths),
    weights AS (
        SELECT term, floor(1000 * ln((2 * n_documents + 2) / (2 * count(*) + 1)))::BIGINT AS weight
        FROM counts, corpus GROUP BY term, n_documents),
    asked AS (SELECT DISTINCT item_id, unnest({_SEARCH_WORDS_SQL}) AS term FROM benchmark),
    scores AS (
        SELECT item_id, doc_id,
               sum(weight * (1000000000 * tf // (1000 * tf + 20 * (50 + 50 * length * n_documents // total)))) AS score
        FROM asked JOIN counts USING (term) JOIN weights USING (term) JOIN lengths USING (doc_id), corpus GROUP BY ALL)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id,
       score::BIGINT AS score
FROM scores WHERE score > 0 QUALIFY rank <= 50
"""

LICENSE_MENTIONS_SQL = f"""
WITH texts AS (SELECT doc_id, {_SEARCH_WORDS_SQL} AS words FROM documents),
    words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM texts),
    windows AS (
        SELECT doc_id, place, string_agg(word, ' ') OVER ahead || ' ' AS passage FROM words
        WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)),
    phrases(phrase, label) AS (
        VALUES ('under the mit license ', 'mit'), ('apache license version 2 ', 'apache-2'), ('cc by nc ', 'cc-by-nc')),
    places AS (SELECT doc_id, place, label FROM windows JOIN phrases ON starts_with(passage, phrase))
SELECT doc_id, len(words) AS n_words, count(place) AS n_base, min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN places USING (doc_id) GROUP BY ALL
"""
