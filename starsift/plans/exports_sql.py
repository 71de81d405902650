"""SQL equivalents of the plans in ``plans.exports``."""

from starsift.plans.shared_sql import class_name, parse_integer

_NUMBERED_TEST_SPLIT = "SELECT *, row_number() OVER (ORDER BY review_id) - 1 AS seq_no FROM scored_reviews WHERE split = 'test'"


def _accuracy_sql(split: str) -> str:
    correct_count = f"count(*) FILTER (split = '{split}' AND label = prediction)"
    split_size = f"nullif(count(*) FILTER (split = '{split}'), 0)"
    return f"((20000 * {correct_count} + {split_size}) // (2 * {split_size})) / 10000"


HOLDOUT_RECORDS = f"SELECT review_id, seq_no, clean_text, label, product_id, review_time FROM ({_NUMBERED_TEST_SPLIT})"

EVALUATION_RECORDS = f"""
    SELECT review_id, seq_no, left(clean_text, 100) AS short_text,
           {class_name("label")} AS true_label, {class_name("prediction")} AS predicted_label,
           label = prediction AS correct, product_id, coalesce({parse_integer("review_time")}, 0) AS review_ts
    FROM ({_NUMBERED_TEST_SPLIT})"""

METRICS_RECORD = f"""
    SELECT 'LogisticRegression' AS model,
           {_accuracy_sql("validation")} AS val_accuracy, {_accuracy_sql("test")} AS test_accuracy,
           count(*) FILTER (split = 'train') AS train_size,
           count(*) FILTER (split = 'validation') AS val_size,
           count(*) FILTER (split = 'test') AS test_size
    FROM scored_reviews"""

REPLACE_RESULT_TABLES = f"""
    SELECT 'test_set' AS table_name, (SELECT count(*) FROM test_set) AS rows_before,
           count(*) AS rows_after, max(seq_no) AS max_seq_no, sum(length(clean_text))::BIGINT AS text_chars
    FROM ({HOLDOUT_RECORDS})
    UNION ALL
    SELECT 'test_predictions', (SELECT count(*) FROM test_predictions),
           count(*), max(seq_no), sum(length(short_text))::BIGINT
    FROM ({EVALUATION_RECORDS})
    UNION ALL
    SELECT 'model_metrics', (SELECT count(*) FROM model_metrics), 1, NULL, NULL"""
