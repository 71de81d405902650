"""SQL equivalents of the plans in ``plans.live``, run as batch queries over each stream's full input."""

from starsift.plans import reports_sql
from starsift.plans.shared_sql import (
    DECODED_MESSAGES,
    class_counts,
    parse_integer,
    window_start,
)

STREAM_COUNTERS = reports_sql.SENTIMENT_COUNTERS
STREAM_LATEST = reports_sql.LATEST_PREDICTIONS

STREAM_WINDOWED_SENTIMENT = f"""
    SELECT *, sum(n_correct) OVER so_far / nullif(sum(n_labelled) OVER so_far, 0) AS running_accuracy
    FROM (SELECT {window_start("stored_at", 60)} AS window_start, count(*) AS total,
                 {class_counts("predicted_sentiment")}, count(*) FILTER (score IN ('0', '1', '2')) AS n_labelled,
                 count(*) FILTER (score IN ('0', '1', '2') AND score = sentiment_value::VARCHAR) AS n_correct
          FROM streaming_predictions GROUP BY window_start)
    WINDOW so_far AS (ORDER BY window_start)"""

STREAM_NEGATIVE_ALERTS = f"""
    SELECT last_start - to_minutes(5 * steps_back) AS window_start, count(*) AS total,
           count(*) FILTER (predicted_sentiment = 'negatif') AS negatif, negatif / total AS negative_share
    FROM (SELECT predicted_sentiment, {window_start("stored_at", 300)} AS last_start, unnest(range(6)) AS steps_back
          FROM streaming_predictions)
    GROUP BY window_start HAVING total >= 5 AND 10 * negatif >= 3 * total"""

STREAM_PRODUCT_SENTIMENT = f"""
    SELECT product_id, count(*) AS total, {class_counts("predicted_sentiment")},
           make_timestamp(epoch_us(max(stored_at))) AS last_stored_at
    FROM streaming_predictions LEFT JOIN test_set USING (seq_no)
    WHERE score IS NOT NULL GROUP BY product_id"""

STREAM_UPSERT_PREDICTIONS = """
    SELECT seq_no, make_timestamp(epoch_us(stored.stored_at)) AS stored_at, short_text, score,
           predicted_sentiment, sentiment_value, count(*) OVER (PARTITION BY seq_no) AS n_versions
    FROM streaming_predictions AS stored
    QUALIFY row_number() OVER (
        PARTITION BY seq_no ORDER BY stored.stored_at DESC, sentiment_value NULLS LAST,
        predicted_sentiment NULLS LAST, short_text NULLS LAST, score NULLS LAST) = 1"""

STREAM_MESSAGE_AUDIT = f"""
    SELECT {window_start("sent_at", 600)} AS window_start, count(*) AS n_messages,
           sum(coalesce(octet_length(payload), 0))::BIGINT AS n_bytes, count(*) FILTER (NOT readable) AS n_unreadable,
           count(*) FILTER (readable AND {parse_integer("message_order")} IS NULL) AS n_bad_order,
           count(*) FILTER (readable AND coalesce(message_text, '') = '') AS n_no_text
    FROM ({DECODED_MESSAGES}) GROUP BY window_start"""

STREAM_DROP_RESENDS = f"""
    SELECT * FROM (SELECT {parse_integer("message_order")} AS seq_no, message_offset, score, message_text
                   FROM ({DECODED_MESSAGES}))
    WHERE seq_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY seq_no ORDER BY message_offset) = 1"""

STREAM_PREDICTION_FEED = """
    SELECT seq_no, short_text, score, predicted_sentiment, sentiment_value FROM streaming_predictions"""
