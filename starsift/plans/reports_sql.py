"""SQL equivalents of the plans in ``plans.reports``."""

from starsift.plans.shared_sql import LATEST_FIRST, IS_VALID_REVIEW, class_counts


def _format_percent(basis_points: str) -> str:
    return f"printf('%d.%02d%%', ({basis_points}) // 100, ({basis_points}) % 100)"


def _format_stored_percent(ratio: str) -> str:
    return _format_percent(
        f"(round({ratio}::VARCHAR::DECIMAL(30, 20), 4) * 10000)::BIGINT"
    )


ROW_COUNT = f"""
    SELECT 'reviews' AS table_name, count(*) AS n_rows FROM reviews
    UNION ALL SELECT 'corpus', count(*) FROM reviews WHERE {IS_VALID_REVIEW}
    UNION ALL SELECT 'test_set', count(*) FROM test_set
    UNION ALL SELECT 'test_predictions', count(*) FROM test_predictions
    UNION ALL SELECT 'streaming_predictions', count(*) FROM streaming_predictions"""

SENTIMENT_COUNTERS = f"SELECT count(*) AS total, {class_counts('predicted_sentiment')} FROM streaming_predictions"

LATEST_PREDICTIONS = f"""
    SELECT row_number() OVER (ORDER BY {LATEST_FIRST})::INTEGER AS row_no,
           seq_no, sentiment_value, predicted_sentiment, short_text
    FROM streaming_predictions QUALIFY row_no <= 100"""

SENTIMENT_SERIES = f"""
    SELECT (count(*) OVER () + 1 - latest.row_no)::INTEGER AS row_no, seq_no, sentiment_value
    FROM ({LATEST_PREDICTIONS}) AS latest"""

RECENT_FEED = f"""
    SELECT row_no, seq_no,
           CASE predicted_sentiment WHEN 'positif' THEN '😊' WHEN 'neutre' THEN '😐' ELSE '😠' END
               || ' ' || coalesce(predicted_sentiment, '') AS sentiment,
           left(coalesce(short_text, ''), 80) || '...' AS preview
    FROM ({LATEST_PREDICTIONS}) WHERE row_no <= 10"""

LIVE_REPORT_JOB = f"""
    SELECT 'counters' AS panel, unnest([1, 2, 3, 4]) AS row_no,
           unnest(['total', 'positif', 'neutre', 'negatif']) AS name, NULL::BIGINT AS seq_no,
           unnest([total, positif, neutre, negatif]) AS amount, NULL::VARCHAR AS preview
    FROM ({SENTIMENT_COUNTERS})
    UNION ALL SELECT 'series', row_no, NULL, seq_no, sentiment_value, NULL FROM ({SENTIMENT_SERIES})
    UNION ALL SELECT 'feed', row_no, sentiment, seq_no, NULL, preview FROM ({RECENT_FEED})"""

SENTIMENT_DISTRIBUTION = f"""
    SELECT unnest(['Positif', 'Neutre', 'Négatif']) AS sentiment, unnest([positif, neutre, negatif]) AS n_reviews
    FROM (SELECT {class_counts("predicted_label")} FROM test_predictions HAVING count(*) > 0)"""

SAMPLE_ACCURACY = f"""
    SELECT n_correct, total, {_format_percent("(20000 * n_correct + total) // (2 * total)")} AS accuracy
    FROM (SELECT count(*) FILTER (correct) AS n_correct, count(*) AS total FROM test_predictions)
    WHERE total > 0"""

PRODUCT_COUNTS = f"""
    SELECT product_id, count(*) AS n_reviews, {class_counts("predicted_label")},
           count(*) FILTER (correct) AS n_correct
    FROM test_predictions GROUP BY product_id"""

TOP_PRODUCTS = f"""
    SELECT row_number() OVER (ORDER BY n_reviews DESC, product_id NULLS LAST)::INTEGER AS row_no,
           product_id, n_reviews
    FROM ({PRODUCT_COUNTS}) QUALIFY row_no <= 10"""

OFFLINE_REPORT_JOB = f"""
    SELECT 'model' AS panel, unnest([1, 2, 3]) AS row_no,
           unnest(['val_accuracy', 'test_accuracy', 'model']) AS name, NULL::BIGINT AS amount,
           unnest([{_format_stored_percent("val_accuracy")}, {_format_stored_percent("test_accuracy")}, model]) AS shown
    FROM (SELECT * FROM model_metrics ORDER BY model LIMIT 1)
    UNION ALL SELECT 'total', 1, NULL, count(*), NULL FROM test_predictions
    UNION ALL SELECT 'distribution', list_position(['Positif', 'Neutre', 'Négatif'], sentiment),
                     sentiment, n_reviews, NULL FROM ({SENTIMENT_DISTRIBUTION})
    UNION ALL SELECT 'accuracy', 1, NULL, n_correct, accuracy FROM ({SAMPLE_ACCURACY})
    UNION ALL SELECT 'top_products', row_no, product_id, n_reviews, NULL FROM ({TOP_PRODUCTS})"""

FILTER_PREDICTIONS = """
    SELECT 'negatif' AS selection, seq_no, short_text, predicted_label, product_id
    FROM test_predictions WHERE predicted_label = 'negatif'
    UNION ALL
    SELECT 'correct', seq_no, short_text, predicted_label, product_id FROM test_predictions WHERE correct"""
