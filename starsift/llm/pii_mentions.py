"""Extract mentions of PII and other identifiers, with their offsets and contexts."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    concat,
    desc,
    forall,
    inline,
    lag,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from starsift.llm.rows import DOC_KEY, add_codegen_barrier, select_keyed_texts

# Kinds with a fixed format, in tie-break order for spans with the same start.
BASE_KINDS = ("email", "ip", "card", "phone")
IDENTIFIER = "identifier"
KINDS = (*BASE_KINDS, IDENTIFIER)
# Internal kind for a value that follows a seed pattern. It is reported as an identifier.
CUED = "cued"

# Matches the separator and opening quote in an assignment such as password = "...".
_OPENING_QUOTE = r"""[:=]\x20?["']"""

# Each pattern is anchored to the start of a run of its characters and uses possessive quantifiers on groups.
# This gives the same matches as the naive pattern, in linear time and without recursion.
_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    # A quoted config value, or any string with a digit that could be a code or a number, such
    # as AB-1234/5 or (030) 123 4567.
    IDENTIFIER: (
        rf"""(?<={_OPENING_QUOTE})[!-~&&[^"']]++(?=["'])|"""
        r"(?<![\p{L}0-9._/@-])(?:\([0-9]{2,4}\)\x20?)?(?=[A-Za-z._/@-]*+[0-9])"
        r"[A-Za-z0-9]++(?:[._/@-][A-Za-z0-9]++|(?<=[0-9])\x20[0-9]++(?![A-Za-z]))*+"
    ),
}
# Minimum candidate length for learned patterns. Values after a seed pattern can be any length.
MIN_IDENTIFIER_LENGTH = 6

# Context tokens are words, numbers and single punctuation characters. Quotes are skipped.
_CONTEXT_TOKEN = r"""\p{L}++|\p{N}++|[^\s"']"""
_TWO_TOKENS_PATTERN = rf"""\A(?:[\s"']*+(?:{_CONTEXT_TOKEN})?){{2}}"""


def _build_cue_pattern(cues: Sequence[str]) -> str:
    """Build a regex that matches the context tokens of any cue."""

    def build_token_pattern(token: str) -> str:
        char_class = (
            r"\p{L}" if token.isalpha() else r"\p{N}" if token.isnumeric() else None
        )
        return (
            rf"(?<!{char_class}){token}(?!{char_class})"
            if char_class
            else re.escape(token)
        )

    first_chars = "".join(sorted({re.escape(cue[:1]) for cue in cues}))
    alternatives = (
        r"""[\s"']*+""".join(map(build_token_pattern, cue.split())) for cue in cues
    )
    return (
        f"(?iu:(?=[{first_chars}])(?:{'|'.join(alternatives)}))"
        if first_chars
        else "(?!)"
    )


def _build_cued_value_pattern(cues: Sequence[str]) -> str:
    """Build a regex that captures the prefix (cue and delimiters) in group 1 and the value in group 2.

    The value can have any length and any characters. A quoted value ends at the closing quote, or at
    the end of the line if there is none. An unquoted value ends at whitespace or at the next cue.
    """
    cue_pattern = _build_cue_pattern(cues)
    quoted_patterns = (rf"(?<={quote})(?:[^{quote}\\\n]++|\\.?)++" for quote in "\"'")
    # Operators such as := or => are captured as part of the prefix.
    return rf"""({cue_pattern}(?:[=>]++(?=[\s"']))?+\s*+["']?+)({'|'.join(quoted_patterns)}|(?<!["'])(?:(?!{cue_pattern})\S)++)"""


def _may_have_mentions(text: Column, cues: Sequence[str] = ()) -> Column:
    """Prefilter texts: every pattern requires a digit, ``@``, ``:``, ``=`` or one of the ``cues``."""
    trigger_chars = "[0-9@:=]"
    uncovered_cues = [cue for cue in cues if not re.search(trigger_chars, cue)]
    return text.rlike(
        f"{trigger_chars}|{_build_cue_pattern(uncovered_cues)}"
        if uncovered_cues
        else trigger_chars
    )


def extract_context_tokens(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(_CONTEXT_TOKEN), 0)


def _passes_luhn(digits: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = when(index % 2 == 1, 2).otherwise(1) * digit.cast("int")
        return weighted - when(weighted > 9, 9).otherwise(0)

    terms = transform(split(reverse(digits), ""), luhn_term)
    return aggregate(terms, lit(0), lambda acc, x: acc + x) % 10 == 0


def _is_valid_mention(kind: Column, value: Column, preceding_text: Column) -> Column:
    digits = regexp_replace(value, "[^0-9]", "")
    has_digit_or_is_quoted = (digits != "") | preceding_text.rlike(
        rf"{_OPENING_QUOTE}\z"
    )
    has_valid_octets = forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("double") <= 255, lit(False)),
    )
    return (
        when(kind == "ip", has_valid_octets)
        .when(
            kind == "card",
            when(length(digits).between(12, 19), _passes_luhn(digits)).otherwise(False),
        )
        .when(kind == "phone", length(digits).between(9, 15))
        .when(
            kind == IDENTIFIER,
            (length(value) >= MIN_IDENTIFIER_LENGTH) & has_digit_or_is_quoted,
        )
        .otherwise(True)
    )


def _last_two_tokens(gap: Column) -> Column:
    """Return the gap's suffix from its second-to-last token, prefixed with a space if it was truncated."""
    suffix = reverse(regexp_extract(reverse(gap), _TWO_TOKENS_PATTERN, 0))
    return when(
        octet_length(suffix) < octet_length(gap), concat(lit(" "), suffix)
    ).otherwise(suffix)


def _extract_matches(docs: DataFrame, cues: Sequence[str]) -> DataFrame:
    """Extract the ordered matches of every kind in one pass, with the lengths and suffix of each preceding gap."""
    texts = select_keyed_texts(docs).where(_may_have_mentions(col("text"), cues))
    texts = texts.withColumn("text", make_valid_utf8("text"))

    def extract_kind(kind: str) -> Column:
        pattern = _build_cued_value_pattern(cues) if kind == CUED else _PATTERNS[kind]
        gaps = split("text", pattern)
        values = regexp_extract_all("text", lit(pattern), 2 if kind == CUED else 0)
        if kind == CUED:
            gaps = zip_with(
                gaps,
                regexp_extract_all("text", lit(pattern), 1),
                lambda gap, prefix: concat(gap, prefix),
            )
        kind_matches = when(
            col("text").rlike(pattern),
            arrays_zip(gaps.alias("gap"), values.alias("value")),
        )
        return struct(lit(kind).alias("kind"), kind_matches.alias("found"))

    by_kind = add_codegen_barrier(texts).select(
        *DOC_KEY, inline(array(*map(extract_kind, (*KINDS, CUED))))
    )
    matches = by_kind.select(
        *DOC_KEY, "kind", posexplode("found").alias("nth", "match")
    ).where("match.value IS NOT NULL")
    return matches.select(
        *DOC_KEY,
        "kind",
        "nth",
        "match.value",
        length("match.gap").alias("gap_characters"),
        octet_length("match.gap").alias("gap_bytes"),
        _last_two_tokens(col("match.gap")).alias("gap_end"),
    )


def find_mentions(docs: DataFrame, cues: Sequence[str] = ()) -> DataFrame:
    """Return the ``DOC_KEY``, ``kind``, ``value``, ``context`` and offsets of each mention.

    The offsets are ``start`` and ``end`` in code points, plus ``byte_start``. ``context`` holds the
    unigram and bigram preceding the mention. An ``identifier`` is only a candidate, and is dropped
    if it overlaps a base-kind mention. A value that follows one of the ``cues`` has kind ``CUED``.
    """
    matches = (
        _extract_matches(docs, cues)
        .repartition(*DOC_KEY)
        .dropDuplicates([*DOC_KEY, "kind", "nth"])
    )
    match_window = Window.partitionBy(*DOC_KEY, "kind").orderBy("nth")
    # A gap may contain no tokens, but every value has at least one, so looking back two matches is enough.
    prev_segments = (
        lag(concat("gap_end", "value"), offset, "").over(match_window)
        for offset in (2, 1)
    )
    with_offsets = matches.withColumns(
        {
            "end": F.sum(col("gap_characters") + length("value")).over(match_window),
            "byte_start": F.sum(col("gap_bytes") + octet_length("value")).over(
                match_window
            )
            - octet_length("value"),
            "before": concat(*prev_segments, "gap_end"),
        }
    )
    valid_matches = with_offsets.where(
        _is_valid_mention(col("kind"), col("value"), col("before"))
    )
    valid_matches = valid_matches.withColumn("start", col("end") - length("value"))

    is_base = col("kind").isin(*BASE_KINDS)
    doc_window = Window.partitionBy(*DOC_KEY)
    max_base_end = F.max(when(is_base, col("end"))).over(doc_window.orderBy("start"))
    next_base_start = F.min(when(is_base, col("start"))).over(
        doc_window.orderBy(desc("start"))
    )
    overlaps_base = coalesce(
        (max_base_end > col("start")) | (next_base_start < col("end")), lit(False)
    )
    mentions = valid_matches.withColumn("overlaps", overlaps_base).where(
        (col("kind") != IDENTIFIER) | ~col("overlaps")
    )
    # A cued value may include trailing punctuation, so a candidate with the same start is trusted equally.
    starts_at_cued_value = bool_or(col("kind") == CUED).over(
        doc_window.orderBy("start").rangeBetween(0, 0)
    )
    mentions = mentions.withColumn(
        "kind", when(starts_at_cued_value & ~is_base, CUED).otherwise(col("kind"))
    )

    tokens = extract_context_tokens(col("before"))
    last_token = try_element_at(tokens, lit(-1))
    second_last_token = try_element_at(tokens, lit(-2))
    context = array_compact(
        array(last_token, concat(second_last_token, lit(" "), last_token))
    )
    return mentions.select(
        *DOC_KEY,
        "kind",
        "value",
        "start",
        "end",
        "byte_start",
        context.alias("context"),
    )
