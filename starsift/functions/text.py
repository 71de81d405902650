"""Text normalization, tokenization and truncation."""

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    lit,
    lower,
    pandas_udf,
    regexp_replace,
    split,
    substring,
)

from starsift.functions.fingerprints import Unreadable, fingerprint

# Characters removed by normalization: everything except a-z, Unicode whitespace and separators U+001C-U+001F.
# Java matches the named property about five times faster than the same set written as ranges.
_NOT_LETTER_OR_SPACE = r"[^a-z\p{IsWhite_Space}\x1C-\x1F]"

# A user-supplied text cleaning function. Nulls are passed to it as ``None``.
Cleaner = Callable[[str | None], str | None]


def or_empty(text: Column) -> Column:
    """Replace null with the empty string."""
    return coalesce(text, lit(""))


def normalize_text(text: Column) -> Column:
    """Lowercase the text and keep only a-z and whitespace. Null becomes the empty string.

    Characters are deleted rather than replaced and nothing is trimmed, so ``good.<br />Cheap``
    becomes ``goodbr cheap``. The operation is idempotent.
    """
    return regexp_replace(lower(or_empty(text)), _NOT_LETTER_OR_SPACE, "")


def terms(clean_text: Column) -> Column:
    """Split on ASCII whitespace and return the non-empty tokens in order."""
    return array_remove(split(clean_text, r"\s"), "")


def truncate_text(text: Column, length: int) -> Column:
    """Truncate the text to ``length`` code points for display. Null becomes the empty string."""
    return substring(or_empty(text), 1, length)


def make_cleaner_udf(cleaner: Cleaner) -> Callable[[Column], Column]:
    """Wrap a Python string function in a pandas UDF that can replace ``normalize_text``.

    Nulls are passed to the function as ``None``. Input is transferred in Arrow batches.
    """

    @pandas_udf("string")
    def clean_batch(texts: pd.Series) -> pd.Series:
        return pd.Series(
            [cleaner(t if isinstance(t, str) else None) for t in texts], dtype=object
        )

    return clean_batch


def resolve_cleaner(cleaner: Cleaner | None) -> Callable[[Column], Column]:
    """Return the text preprocessor: ``cleaner`` if given, else the built-in one. Its output is never null."""
    return (
        normalize_text
        if cleaner is None
        else lambda text: or_empty(make_cleaner_udf(cleaner)(text))
    )


def cleaner_name(cleaner: Cleaner | None) -> str:
    """Return a cleaner identifier that is stable across processes, using a ``fingerprint`` of its code and data.

    A cleaner with a ``cleaner_version`` attribute is identified by name and version only. Set one if the
    cleaner reads files, populates a cache, or must keep its identifier across refactors or Python upgrades.
    """
    if cleaner is None:
        return "built-in"
    name = getattr(cleaner, "__name__", type(cleaner).__name__)
    if (version := getattr(cleaner, "cleaner_version", None)) is not None:
        return f"{name} version {version}"
    try:
        return f"{name}:{fingerprint(cleaner)[:32]}"
    except Unreadable as error:
        raise ValueError(f"set {name}.cleaner_version, as {error}") from error
