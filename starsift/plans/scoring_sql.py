"""SQL equivalents of the ``plans.scoring`` results that do not require model fitting."""

from starsift.plans.live_sql import STREAM_UPSERT_PREDICTIONS
from starsift.plans.shared_sql import (
    DECODED_MESSAGES,
    class_name,
    compute_class_scores,
    cleaned,
)

_STORED_TEXTS = f"""
    SELECT DISTINCT coalesce(short_text, '') AS review_id, {cleaned("short_text")} AS clean_text
    FROM streaming_predictions"""
_SENT_TEXTS = f"SELECT message_offset AS review_id, {cleaned('message_text')} AS clean_text FROM ({DECODED_MESSAGES})"

SHARE_PREDICTIONS_TABLE = f"""
    WITH stored AS (
        SELECT 'log' AS table_name, seq_no, short_text, predicted_sentiment FROM streaming_predictions
        UNION ALL SELECT 'current', seq_no, short_text, predicted_sentiment FROM ({STREAM_UPSERT_PREDICTIONS})),
    stages AS (
        SELECT table_name, unnest(['streamed', 'backfilled', 'compacted', 'moved']) AS stage
        FROM (VALUES ('log'), ('current')) AS tables(table_name)),
    seen AS (
        SELECT *, CASE stage WHEN 'streamed' THEN predicted_sentiment ELSE {class_name("class_no")} END AS sentiment
        FROM stages LEFT JOIN stored USING (table_name)
        LEFT JOIN ({compute_class_scores(_STORED_TEXTS)}) ON review_id = coalesce(short_text, ''))
    SELECT table_name, stage, count(seq_no) AS n_rows, count(DISTINCT seq_no) AS n_keys,
           count(*) FILTER (sentiment = 'negatif') AS negatif, count(*) FILTER (sentiment = 'neutre') AS neutre,
           count(*) FILTER (sentiment = 'positif') AS positif,
           coalesce(sum(length(short_text)), 0)::BIGINT AS text_chars, 0::BIGINT AS n_differing
    FROM seen GROUP BY table_name, stage"""

STREAM_LOG_RETENTION = """
    SELECT seq_no, short_text, score, predicted_sentiment, sentiment_value,
           make_timestamp(epoch_us(stored_at)) AS stored_at,
           count(*) AS n_stored, count(*) AS n_followed, count(*) AS n_followed_late, 1::BIGINT AS batches_left
    FROM streaming_predictions GROUP BY ALL"""

# The part of ``stream_topic_retention`` that does not depend on how messages are distributed across files.
RETAINED_MESSAGES = f"""
    SELECT message_offset, make_timestamp(epoch_us(sent_at)) AS sent_at, octet_length(payload) AS payload_bytes,
           class_no AS sentiment_value, 1::BIGINT AS times_stored, 1::BIGINT AS times_kept
    FROM review_messages JOIN ({compute_class_scores(_SENT_TEXTS)}) ON review_id = message_offset"""
