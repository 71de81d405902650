"""Table schemas as DDL strings. Every read specifies one explicitly, so schema inference is never used."""

REVIEWS = (
    "review_id bigint, product_id string, user_id string, profile_name string, "
    "helpful_votes string, total_votes string, score string, review_time string, "
    "summary string, review_text string"
)
REVIEW_LINES = "line_id bigint, file_name string, csv_line string"
DELIVERED_REVIEWS = (
    "raw_id string, product_id string, user_id string, profile_name string, "
    "helpful_votes string, total_votes string, score string, review_time string, "
    "summary string, review_text string"
)
STOP_WORDS = "word string"
MODEL_WEIGHTS = (
    "bucket_no bigint, idf double, w_negatif double, w_neutre double, w_positif double"
)

CORPUS = "review_id bigint, clean_text string, label double, product_id string, review_time string"
SCORED_REVIEWS = f"{CORPUS}, split string, prediction double, probability array<double>"

TEST_SET = "seq_no bigint, clean_text string, label double, product_id string, review_time string"
TEST_PREDICTIONS = (
    "seq_no bigint, short_text string, true_label string, predicted_label string, "
    "correct boolean, product_id string, review_ts bigint"
)
MODEL_METRICS = (
    "model string, val_accuracy double, test_accuracy double, "
    "train_size bigint, val_size bigint, test_size bigint"
)
# Exports add ``review_id`` to map each sequence number back to its review.
EXPORTED_TEST_SET = f"review_id bigint, {TEST_SET}"
EXPORTED_TEST_PREDICTIONS = f"review_id bigint, {TEST_PREDICTIONS}"

TOPIC = "message_offset bigint, sent_at timestamp, payload binary"
RATED_TOPIC = (
    "message_offset bigint, sent_at timestamp, score_kind string, payload binary"
)
MESSAGE_FIELDS = "id string, order string, score string, summary string, text string"
FEED_FIELDS = "order bigint, text string, score string, predicted_sentiment string, sentiment_value int"

STREAMING_PREDICTIONS = (
    "seq_no bigint, short_text string, score string, predicted_sentiment string, "
    "sentiment_value int, stored_at timestamp"
)
# The scoring stream adds lineage columns, and a backfill records the sentiment it overwrote.
SCORED_MESSAGES = (
    f"{STREAMING_PREDICTIONS}, message_offset bigint, readable boolean, model_version int, "
    "confidence double, old_sentiment string"
)
CURRENT_PREDICTIONS = (
    "seq_no bigint, stored_at timestamp, short_text string, score string, "
    "predicted_sentiment string, sentiment_value int, n_versions bigint"
)

TABLES = {
    "reviews": REVIEWS,
    "review_lines": REVIEW_LINES,
    "review_messages": TOPIC,
    "scored_reviews": SCORED_REVIEWS,
    "test_set": TEST_SET,
    "test_predictions": TEST_PREDICTIONS,
    "streaming_predictions": STREAMING_PREDICTIONS,
    "model_metrics": MODEL_METRICS,
    "stop_words": STOP_WORDS,
    "recent_reviews": REVIEWS,
    "rated_messages": RATED_TOPIC,
    "model_weights": MODEL_WEIGHTS,
}
