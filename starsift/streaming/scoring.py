"""Score review messages."""

from pyspark.sql import DataFrame

from starsift.functions.text import Cleaner
from starsift.model.classifier import score_text
from starsift.operators.messages import decode_messages
from starsift.operators.records import build_stream_records
from starsift.sources.models import Model


def score_messages(
    model: Model,
    messages: DataFrame,
    cleaner: Cleaner | None = None,
    already_cleaned: bool = False,
) -> DataFrame:
    """Return one prediction record per topic message, for streaming or batch input, without a shuffle.

    A malformed message is scored as empty text and assigned sequence number 0.
    """
    return build_stream_records(
        score_text(
            model, decode_messages(messages), "message_text", cleaner, already_cleaned
        )
    )
