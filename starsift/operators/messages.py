"""JSON serialization and deserialization for the review topic and the prediction feed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_json,
    get,
    inline,
    is_valid_utf8,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)

from starsift import schemas
from starsift.functions.labels import stream_label
from starsift.functions.numbers import int_or_zero
from starsift.functions.text import or_empty

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}

# Maps each review message field to its output column.
MESSAGE_COLUMNS = {
    "order": "message_order",
    "id": "message_id",
    "score": "score",
    "summary": "summary",
    "text": "message_text",
}
# Maps each feed message field to its source column.
FEED_COLUMNS = {
    "order": "seq_no",
    "text": "short_text",
    "score": "score",
    "predicted_sentiment": "predicted_sentiment",
    "sentiment_value": "sentiment_value",
}


def encode_holdout(holdout: DataFrame) -> DataFrame:
    """Serialize each holdout row to a JSON ``payload``, returned with its ``seq_no``.

    All five fields are strings. ``score`` holds the class label, not the star rating.
    """
    seq_no = col("seq_no").cast("string")
    label = col("label")
    integer_label = coalesce(
        label.try_cast("long"), (label - label % 1).try_cast("decimal(38,0)")
    )
    message = struct(
        seq_no.alias("id"),
        seq_no.alias("order"),
        coalesce(integer_label.cast("string"), lit("0")).alias("score"),
        lit("").alias("summary"),
        or_empty(col("clean_text")).alias("text"),
    )
    return holdout.select("seq_no", to_json(message).alias("payload"))


def _with_parsed_message(messages: DataFrame) -> DataFrame:
    """Add the struct ``_message``, which is null unless the payload is exactly one JSON object.

    Spark ignores anything after the first JSON value and returns partial results for malformed input.
    To detect both cases, the payload is parsed as the first element of an array, followed by a sentinel
    that it cannot contain: its own hash. The payload is accepted only if the sentinel is the second
    element and the corrupt record column is null.
    """
    payload = col("payload").cast("string")
    sentinel = xxhash64("payload").cast("string")
    wrapped_json = concat(
        lit('{"list":['), payload, lit(',{"id":"'), sentinel, lit('"}]}')
    )
    schema = f"list array<struct<{schemas.MESSAGE_FIELDS}>>, broken string"
    parsed_df = messages.withColumn(
        "_parsed",
        from_json(
            when(is_valid_utf8(payload), wrapped_json), schema, _STRICT_JSON_OPTIONS
        ),
    )
    is_valid = col("_parsed.broken").isNull() & (
        get("_parsed.list", 1)["id"] == sentinel
    )
    return parsed_df.withColumn("_message", when(is_valid, get("_parsed.list", 0)))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add ``readable``, the five message fields, ``seq_no`` and ``stream_label``. No rows are dropped.

    A payload is readable if it is exactly one JSON object in valid UTF-8. Otherwise its fields are null.
    ``seq_no`` is the ``order`` field parsed as an integer, defaulting to 0.
    """
    message = col("_message")
    return _with_parsed_message(messages).select(
        *messages.columns,
        message.isNotNull().alias("readable"),
        *(message[field].alias(column) for field, column in MESSAGE_COLUMNS.items()),
        int_or_zero(message["order"]).alias("seq_no"),
        stream_label(message["score"]).alias("stream_label"),
    )


def encode_feed(predictions: DataFrame) -> DataFrame:
    """Serialize each stream prediction to a JSON ``payload``, including null fields."""
    record = struct(
        *(col(column).alias(field) for field, column in FEED_COLUMNS.items())
    )
    return predictions.select(
        to_json(record, {"ignoreNullFields": "false"}).alias("payload")
    )


def decode_feed(messages: DataFrame) -> DataFrame:
    """Deserialize feed messages into predictions, using the prediction table's column names."""
    record = from_json(col("payload").cast("string"), schemas.FEED_FIELDS)
    return messages.select(inline(array(record))).toDF(*FEED_COLUMNS.values())
