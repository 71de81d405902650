"""SQL equivalents of the plans in ``plans.replay``."""

from starsift.plans.shared_sql import DECODED_MESSAGES, parse_integer

DECODE_MESSAGES = f"""
    SELECT message_offset, readable, message_id, message_order, score, summary, message_text,
           coalesce({parse_integer("message_order")}, 0) AS seq_no,
           CASE WHEN score > '3' THEN 2 ELSE 0 END::DOUBLE AS stream_label
    FROM ({DECODED_MESSAGES})"""

_HOLDOUT_FIELDS = """
    SELECT seq_no::VARCHAR AS message_order, seq_no::VARCHAR AS message_id,
           CASE WHEN isfinite(label) THEN trunc(label)::HUGEINT ELSE 0 END::VARCHAR AS score,
           '' AS summary, coalesce(clean_text, '') AS message_text
    FROM test_set"""

PUBLISH_HOLDOUT_JOB = f"""
    SELECT *, json_object('id', message_id, 'order', message_order, 'score', score,
                          'summary', summary, 'text', message_text)::VARCHAR AS payload
    FROM ({_HOLDOUT_FIELDS})"""

REPLAY_ORDER = f"SELECT message_order::BIGINT AS seq_no, payload FROM ({PUBLISH_HOLDOUT_JOB}) ORDER BY seq_no"

REPUBLISH_MISSING = f"""
    {_HOLDOUT_FIELDS}
    WHERE seq_no NOT IN (SELECT seq_no FROM streaming_predictions WHERE score IS NOT NULL)"""

REPLAY_RECONCILIATION = """
    WITH numbers AS (SELECT seq_no FROM test_set UNION SELECT seq_no FROM streaming_predictions)
    SELECT numbers.seq_no,
           CASE WHEN sent.seq_no IS NULL THEN 'unexpected' WHEN count(stored.seq_no) = 0 THEN 'missing'
                WHEN count(stored.seq_no) = 1 THEN 'once' ELSE 'repeated' END AS status,
           count(stored.seq_no) AS n_stored,
           CASE WHEN sent.seq_no IS NOT NULL THEN count(stored.seq_no) FILTER (
               coalesce(stored.short_text, '') <> left(coalesce(sent.clean_text, ''), 150)) END AS n_other_text,
           CASE WHEN offline.predicted_label IS NOT NULL THEN count(stored.seq_no) FILTER (
               stored.predicted_sentiment IS DISTINCT FROM offline.predicted_label) END AS n_other_class
    FROM numbers
    LEFT JOIN test_set AS sent ON sent.seq_no = numbers.seq_no
    LEFT JOIN test_predictions AS offline ON offline.seq_no = numbers.seq_no
    LEFT JOIN streaming_predictions AS stored ON stored.seq_no = numbers.seq_no
    GROUP BY numbers.seq_no, sent.seq_no, offline.predicted_label"""

SEQUENCE_GAPS = """
    SELECT seq_no + 1 AS first_missing, successor - 1 AS last_missing, successor - seq_no - 1 AS n_missing
    FROM (SELECT seq_no, lead(seq_no) OVER (ORDER BY seq_no) AS successor
          FROM streaming_predictions WHERE seq_no >= 0)
    WHERE successor - seq_no > 1"""
