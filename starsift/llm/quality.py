"""Line-level quality filtering: remove non-prose lines, then reject documents that lose too much text.

The same rules apply to every line, regardless of length or language:

* Navigation: short entries between separators, or title-cased words without sentence punctuation.
* Boilerplate: a line shared by many distinct documents, a copyright line, or consecutively repeated words.
* Punctuation: too many symbols, or no sentence punctuation. Headings, defined as lines followed by
  a much longer line of prose, do not need sentence punctuation.

Words are delimited by ASCII whitespace, and lines by line feeds.
"""

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial
from operator import eq

from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starsift.llm.batches import apply_row_udf
from starsift.llm.boilerplate import find_boilerplate, join_boilerplate, line_hash
from starsift.llm.rows import (
    MAX_BROADCAST_ROWS,
    null_to_empty,
    pack_rows,
    unpack_rows,
    append_struct_fields,
    replace_text,
)

SYMBOLS = b"#*$%&|<>"

# Sentence punctuation in Latin, CJK, Arabic and Indic scripts.
SENTENCE_MARKS = tuple(mark.encode() for mark in ".,!?;:…。，、！？،؟।")

# Separators between menu or breadcrumb entries.
MENU_SEPARATORS = frozenset(separator.encode() for separator in "|>»›·•/")

_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_COPYRIGHT = "©".encode()
_EMPHASIS = re.compile(rb"[!?]{2,}")

_ASSESSMENT_SCHEMA = """struct<
    n_words: long, word_chars: long, n_symbols: long, n_dup_lines: long, n_repeat_words: long,
    n_navigation_lines: long, n_boilerplate_lines: long, n_punctuation_lines: long,
    lost_share: double, base_failed: boolean, kept: boolean, clean_text: string>"""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level rules and the document-level verdict."""

    # Navigation: maximum average words per menu entry, and minimum words in a title-cased menu line.
    menu_entry_words: int = 3
    bare_menu_words: int = 4
    # Boilerplate: minimum documents sharing a line, and maximum fraction of words that repeat the previous word.
    boilerplate_documents: int = 10
    max_echo_share: float = 0.5
    # Punctuation: maximum symbols and runs of ! or ? per word, and maximum heading length relative to the next line.
    noise_per_word: float = 0.5
    heading_share: float = 0.5
    # Document-level thresholds.
    max_lost_share: float = 0.5
    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30


def _count_code_points(words: list[bytes]) -> int:
    return len(b"".join(words).translate(None, _CONTINUATION_BYTES))


def _count_symbols(text: bytes) -> int:
    return len(text) - len(text.translate(None, SYMBOLS))


def _has_sentence_mark(line: bytes) -> bool:
    return any(mark in line for mark in SENTENCE_MARKS)


def find_failed_rule(
    line: bytes,
    words: list[bytes],
    rules: QualityRules,
    is_boilerplate: bool = False,
    next_prose_length: int = 0,
) -> str | None:
    """Return the first rule a non-blank line fails (``navigation``, ``boilerplate`` or ``punctuation``), or None.

    ``next_prose_length`` is the length of the next non-blank line if it is retained prose, otherwise 0.
    """
    has_punctuation = _has_sentence_mark(line)
    if not MENU_SEPARATORS.isdisjoint(words):
        n_separators = sum(word in MENU_SEPARATORS for word in words)
        if (n_separators >= 2 or not has_punctuation) and len(
            words
        ) - n_separators <= rules.menu_entry_words * (n_separators + 1):
            return "navigation"
    if (
        not has_punctuation
        and len(words) >= rules.bare_menu_words
        and line.decode(errors="replace").istitle()
    ):
        return "navigation"
    if is_boilerplate or words[0].startswith(_COPYRIGHT):
        return "boilerplate"
    if sum(map(eq, words, words[1:])) > max(2, rules.max_echo_share * len(words)):
        return "boilerplate"
    noise_count = _count_symbols(line) + (
        len(_EMPHASIS.findall(line)) if b"!" in line or b"?" in line else 0
    )
    if noise_count > max(1, rules.noise_per_word * len(words)):
        return "punctuation"
    return (
        None
        if has_punctuation or len(line) <= rules.heading_share * next_prose_length
        else "punctuation"
    )


def count_repeated_words(words: list[bytes], ngram_size: int) -> int:
    """Count the words covered by n-grams of length ``ngram_size`` that occur more than once."""
    ngrams = list(zip(*(words[offset:] for offset in range(ngram_size))))
    counts = Counter(ngrams)
    if len(counts) == len(ngrams):
        return 0
    n_covered = covered_end = 0
    for start, ngram in enumerate(ngrams):
        if counts[ngram] > 1:
            n_covered += start + ngram_size - max(start, covered_end)
            covered_end = start + ngram_size
    return n_covered


def assess_text(
    rules: QualityRules, text: bytes, boilerplate: Iterable[int] | None = None
) -> tuple:
    """Return the metrics, verdict and cleaned text as in ``_ASSESSMENT_SCHEMA``, given boilerplate line hashes."""
    lines = text.split(b"\n")
    boilerplate_hashes = frozenset(boilerplate or ())
    non_blank_lines = []
    kept_lines = []
    failure_counts = Counter()
    removed_chars = 0
    next_prose_length = 0
    for line in reversed(lines):
        if line_words := line.split():
            non_blank_lines.append(line)
            failed_rule = find_failed_rule(
                line,
                line_words,
                rules,
                line_hash(line) in boilerplate_hashes,
                next_prose_length,
            )
            next_prose_length = (
                len(line) if failed_rule is None and _has_sentence_mark(line) else 0
            )
            if failed_rule:
                failure_counts[failed_rule] += 1
                removed_chars += _count_code_points(line_words)
                continue
        kept_lines.append(line)

    words = text.split()
    word_chars = _count_code_points(words)
    n_repeat_words = count_repeated_words(words, rules.repeat_window)
    lost_share = removed_chars / word_chars if word_chars else 0.0
    base_failed = len(
        words
    ) < rules.min_words or 100 * n_repeat_words > rules.max_repeat_percent * len(words)
    return (
        len(words),
        word_chars,
        _count_symbols(text),
        len(non_blank_lines) - len(set(non_blank_lines)),
        n_repeat_words,
        failure_counts["navigation"],
        failure_counts["boilerplate"],
        failure_counts["punctuation"],
        lost_share,
        base_failed,
        not base_failed and lost_share <= rules.max_lost_share,
        b"\n".join(reversed(kept_lines)).decode(errors="replace"),
    )


def _assess_with_broadcast(
    rules: QualityRules, boilerplate: Broadcast, text: bytes
) -> tuple:
    return assess_text(rules, text, boilerplate.value)


def _with_assessment(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Return packed rows with their ``result``. Boilerplate hashes are broadcast, or joined if there are too many."""
    boilerplate = find_boilerplate(docs, rules.boilerplate_documents)
    text = null_to_empty("row.text").cast("binary")
    if boilerplate.count() > MAX_BROADCAST_ROWS:
        result = apply_row_udf(
            partial(assess_text, rules), _ASSESSMENT_SCHEMA, text, col("boilerplate")
        )
        return join_boilerplate(docs, boilerplate).withColumn("result", result)
    broadcast_hashes = docs.sparkSession.sparkContext.broadcast(
        frozenset(boilerplate.toArrow()["line"].to_pylist())
    )
    return pack_rows(docs).withColumn(
        "result",
        apply_row_udf(
            partial(_assess_with_broadcast, rules, broadcast_hashes),
            _ASSESSMENT_SCHEMA,
            text,
        ),
    )


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add each document's quality metrics, ``clean_text`` and ``kept`` flag.

    The metrics describe the original text: ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and
    ``n_repeat_words``. ``base_failed`` flags text that is too short or too repetitive. Other documents
    are rejected if ``lost_share``, the fraction of ``word_chars`` in failed lines, is too high. Failed
    lines are counted per rule, and blank lines are preserved. Null or empty text has all-zero metrics
    and is rejected. Duplicate rows and texts get the same result and never make each other boilerplate.
    """
    return append_struct_fields(_with_assessment(docs, rules))


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the passing documents with their failed lines removed, preserving the columns of ``docs``."""
    passing_docs = _with_assessment(docs, rules).where("result.kept")
    return unpack_rows(replace_text(passing_docs, col("result.clean_text")))
