"""SQL equivalents of the plans in ``plans.features``."""

from starsift.plans.shared_sql import (
    ALL_TEXTS,
    CLASSES,
    CORPUS,
    DECODED_MESSAGES,
    STOP_WORDS_SUBQUERY,
    cleaned,
    hashed_token_ctes,
    terms,
    tokenize_documents,
    window_start,
)

TOKENIZE_REVIEWS = tokenize_documents(ALL_TEXTS)

REMOVE_STOP_WORDS = f"""
    SELECT review_id, count(token)::INTEGER AS n_tokens, (count(token) FILTER (kept))::INTEGER AS n_kept,
           coalesce(string_agg(token, '|' ORDER BY token_no) FILTER (kept), '') AS kept_tokens
    FROM reviews LEFT JOIN (SELECT *, token NOT IN {STOP_WORDS_SUBQUERY} AS kept FROM ({TOKENIZE_REVIEWS})) USING (review_id)
    GROUP BY review_id"""

HASHED_TERM_COUNTS = f"""
    WITH {hashed_token_ctes(ALL_TEXTS)}
    SELECT review_id, bucket_no, count(*)::INTEGER AS term_count FROM hashed GROUP BY review_id, bucket_no"""

IDF_WEIGHTS = f"""
    WITH {hashed_token_ctes(CORPUS)}
    SELECT bucket_no::INTEGER AS bucket_no, count(DISTINCT review_id) AS doc_freq,
           ln((SELECT count(*) + 1 FROM ({CORPUS})) / (doc_freq + 1)) AS idf
    FROM range(10000) AS every_bucket(bucket_no) LEFT JOIN hashed USING (bucket_no)
    GROUP BY bucket_no"""

TF_IDF_FEATURES = f"""
    WITH {hashed_token_ctes("SELECT review_id, lower(clean_text) AS clean_text FROM scored_reviews")},
    training AS (SELECT review_id FROM scored_reviews WHERE split = 'train'),
    frequencies AS (
        SELECT bucket_no, count(DISTINCT review_id) AS doc_freq
        FROM hashed SEMI JOIN training USING (review_id) GROUP BY bucket_no)
    SELECT review_id, bucket_no, count(*)::INTEGER AS term_count,
           count(*) * ln((SELECT count(*) + 1 FROM training) / (coalesce(doc_freq, 0) + 1)) AS weight
    FROM hashed LEFT JOIN frequencies USING (bucket_no)
    GROUP BY review_id, bucket_no, doc_freq"""

HASH_COLLISIONS = f"""
    WITH {hashed_token_ctes(ALL_TEXTS)}
    SELECT bucket_no, count(*) AS n_distinct, sum(n)::BIGINT AS n_occurrences,
           first(token ORDER BY n DESC, token) AS top_token, max(n) AS top_occurrences
    FROM (SELECT bucket_no, token, count(*) AS n FROM hashed GROUP BY bucket_no, token)
    GROUP BY bucket_no"""

CLASS_TERMS = f"""
    WITH used AS (SELECT label, unnest(list_distinct({terms("clean_text")})) AS term FROM ({CORPUS})),
    counts AS (
        SELECT label, term, count(*) AS n_in, (sum(count(*)) OVER (PARTITION BY term) - count(*))::BIGINT AS n_out
        FROM used WHERE term NOT IN {STOP_WORDS_SUBQUERY} GROUP BY label, term)
    SELECT sentiment,
           row_number() OVER (PARTITION BY sentiment ORDER BY (n_in + 1) / (n_out + 1) DESC, n_in DESC, term)::INTEGER
               AS rank_no,
           term, n_in, n_out, (n_in + 1) / (n_out + 1) AS ratio
    FROM counts JOIN {CLASSES} ON class_no = label
    WHERE n_in >= 5 QUALIFY rank_no <= 50"""

UNSEEN_TERM_RATE = f"""
    WITH messages AS (
        SELECT {window_start("sent_at", 3600)} AS hour_start, {terms(cleaned("message_text"))} AS pieces
        FROM ({DECODED_MESSAGES})),
    unseen AS (
        SELECT hour_start, count(*) AS n FROM (SELECT hour_start, unnest(pieces) AS term FROM messages)
        WHERE term NOT IN (SELECT unnest({terms("clean_text")}) FROM ({CORPUS}))
        GROUP BY hour_start)
    SELECT hour_start, count(*) AS n_messages, sum(len(pieces))::BIGINT AS n_terms,
           coalesce(n, 0) AS n_unseen, n_unseen / nullif(n_terms, 0) AS unseen_rate
    FROM messages LEFT JOIN unseen USING (hour_start)
    GROUP BY hour_start, n"""
