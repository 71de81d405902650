"""Column expressions for star ratings, the three sentiment classes and their names."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, count_if, get, lit, lower, when

# Stored class names, ordered by class index (0, 1, 2).
CLASS_NAMES = ("negatif", "neutre", "positif")
CLASS_INDEXES = tuple(range(len(CLASS_NAMES)))
UNKNOWN = "unknown"

VALID_SCORES = ("1", "2", "3", "4", "5")


def has_valid_score(score: Column) -> Column:
    """Check that the score is exactly one of ``'1'`` to ``'5'``. ``'5.0'`` and ``' 5'`` are invalid."""
    return score.isin(*VALID_SCORES)


def stars(score: Column) -> Column:
    """Cast the score to an integer, or return null if it is invalid."""
    return when(has_valid_score(score), score.try_cast("int"))


def sentiment_label(score: Column) -> Column:
    """Map a score to its class label: 0.0 for 1-2 stars, 1.0 for 3, 2.0 for 4-5, otherwise null."""
    return (
        when(score.isin("1", "2"), 0.0)
        .when(score == "3", 1.0)
        .when(score.isin("4", "5"), 2.0)
    )


def stream_label(score: Column) -> Column:
    """Return the stream's binary label: 2.0 if the score sorts lexicographically after ``'3'``, else 0.0.

    This is not ground truth: in published messages, ``score`` holds the class index, not the star rating.
    """
    return when(score > "3", 2.0).otherwise(0.0)


def parse_message_label(score: Column) -> Column:
    """Parse the true label from a published message's ``score``, or return null if it is not a class index."""
    return when(score.isin(*map(str, CLASS_INDEXES)), score.try_cast("int"))


def parse_label_by_kind(score: Column, kind: Column) -> Column:
    """Parse the true label from ``score`` according to ``kind`` (``class`` or ``stars``). Other kinds give null."""
    kind = lower(kind)
    return when(kind == "class", parse_message_label(score)).when(
        kind == "stars", sentiment_label(score).cast("int")
    )


def is_valid_class_index(index: Column) -> Column:
    """Check that the value is one of ``CLASS_INDEXES``."""
    return index.isin(*CLASS_INDEXES)


def class_name(index: Column) -> Column:
    """Map a class index to its name, defaulting to ``unknown``."""
    cases = [
        when(index == class_index, name) for class_index, name in enumerate(CLASS_NAMES)
    ]
    return coalesce(*cases, lit(UNKNOWN))


def class_probabilities(probability: Column) -> list[Column]:
    """Expand a probability array into the columns ``p_negatif``, ``p_neutre`` and ``p_positif``."""
    return [
        get(probability, index).alias(f"p_{name}")
        for index, name in enumerate(CLASS_NAMES)
    ]


def is_correct_prediction(label: Column, prediction: Column) -> Column:
    """Check that the prediction equals the label. Returns false if either is null."""
    return coalesce(label == prediction, lit(False))


def class_counts(sentiment: Column) -> list[Column]:
    """Return the aggregates ``positif``, ``neutre`` and ``negatif``, each counting exact matches of that name."""
    return [count_if(sentiment == name).alias(name) for name in reversed(CLASS_NAMES)]
