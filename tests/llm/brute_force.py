"""Brute-force Python reference implementations of the operators. Documents are ``(doc_id, text)`` pairs."""

import hashlib
import math
import re
from collections import Counter, defaultdict
from itertools import combinations

import xxhash

Documents = list[tuple[int | None, str | None]]


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def sliding_windows(sequence, size: int) -> list:
    return [sequence[start : start + size] for start in range(len(sequence) - size + 1)]


def covered_positions(starts, size: int) -> set[int]:
    return {start + offset for start in starts for offset in range(size)}


def _doc_id_sort_key(doc_id: int | None) -> float:
    return math.inf if doc_id is None else doc_id


def without_passages(docs: Documents, size: int) -> list[tuple]:
    """Remove word n-grams that also occur in a document with a lower ID.

    Returns ``(doc_id, n_words, n_removed, kept_text)`` tuples.
    """
    min_doc_id = defaultdict(lambda: math.inf)
    for doc_id, text in docs:
        for ngram in sliding_windows(tuple(split_words(text)), size):
            min_doc_id[ngram] = min(min_doc_id[ngram], _doc_id_sort_key(doc_id))
    results = []
    for doc_id, text in docs:
        words = tuple(split_words(text))
        removed = covered_positions(
            (
                i
                for i, ngram in enumerate(sliding_windows(words, size))
                if min_doc_id[ngram] < _doc_id_sort_key(doc_id)
            ),
            size,
        )
        results.append(
            (
                doc_id,
                len(words),
                len(removed),
                " ".join(w for i, w in enumerate(words) if i not in removed),
            )
        )
    return results


def without_repeated_bytes(docs: Documents, size: int) -> list[tuple]:
    """Remove every ``size``-byte substring that occurs more than once in the corpus.

    Returns ``(doc_id, n_bytes, n_removed, n_spans, kept_bytes)`` tuples.
    """
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    counts = Counter(
        xxhash.xxh3_128_digest(window)
        for _, raw in encoded
        for window in sliding_windows(raw, size)
    )
    results = []
    for doc_id, raw in encoded:
        removal_mask = bytearray(len(raw))
        for start, window in enumerate(sliding_windows(raw, size)):
            if counts[xxhash.xxh3_128_digest(window)] > 1:
                removal_mask[start : start + size] = b"\1" * size
        kept_bytes = bytes(
            byte for byte, is_removed in zip(raw, removal_mask) if not is_removed
        )
        results.append(
            (
                doc_id,
                len(raw),
                len(raw) - len(kept_bytes),
                len(re.findall(b"\1+", removal_mask)),
                kept_bytes,
            )
        )
    return results


def simhash(text: str | None, size: int = 3) -> int:
    words = split_words(lower_ascii(text))
    shingles = sliding_windows(words, size) or ([words] if words else [])
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def simhash_groups(docs: Documents, radius: int = 2, size: int = 3) -> list[tuple]:
    """Find connected components of documents whose SimHash fingerprints are within Hamming distance ``radius``.

    Returns ``(doc_id, unsigned fingerprint, component_id)`` tuples.
    """
    fingerprints = [simhash(text, size) for _, text in docs]
    roots = {}
    for root in fingerprints:
        stack = [] if root in roots else [root]
        roots.setdefault(root, root)
        while stack:
            current = stack.pop()
            neighbors = {
                other
                for other in fingerprints
                if other not in roots and (other ^ current).bit_count() <= radius
            }
            roots |= dict.fromkeys(neighbors, root)
            stack += neighbors
    members = defaultdict(list)
    for (doc_id, _), fingerprint in zip(docs, fingerprints):
        members[roots[fingerprint]].append(doc_id)
    return [
        (doc_id, fp, min(members[roots[fp]], key=_doc_id_sort_key))
        for (doc_id, _), fp in zip(docs, fingerprints)
    ]


def compute_contamination(
    docs: Documents, benchmark: Documents, size: int = 13
) -> list[tuple]:
    """Measure each document's n-gram overlap with the benchmark.

    Returns ``(doc_id, n_words, n_hit, item_ids, contaminated)`` tuples.
    """

    def tokenize(text: str | None) -> tuple[str, ...]:
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark:
        for ngram in filter(
            None, sliding_windows(tokenize(text), size) or [tokenize(text)]
        ):
            item_ids_by_ngram[ngram].add("" if item_id is None else str(item_id))
    results = []
    for doc_id, text in docs:
        tokens = tokenize(text)
        hit_positions = set()
        item_ids = set()
        for length in set(map(len, item_ids_by_ngram)):
            for start, ngram in enumerate(sliding_windows(tokens, length)):
                if ngram in item_ids_by_ngram:
                    hit_positions |= covered_positions([start], length)
                    item_ids |= item_ids_by_ngram[ngram]
        results.append(
            (
                doc_id,
                len(tokens),
                len(hit_positions),
                sorted(item_ids),
                bool(hit_positions) and 20 * len(hit_positions) >= len(tokens),
            )
        )
    return results


def _extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def _is_valid_card_number(value: str) -> bool:
    digits = _extract_digits(value)[::-1]
    return (
        12 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


PII_FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(float, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", _is_valid_card_number),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(_extract_digits(value)) <= 15,
    ),
}


def find_base_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (pii_type, match.start(), match.end())
        for pii_type, (pattern, is_valid) in PII_FORMATS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def compute_quality_metrics(text: str | None) -> tuple:
    """Return ``(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed)`` for a text."""
    words = tuple(split_words(text))
    lines = (text or "").split("\n")
    ngram_counts = Counter(sliding_windows(words, 8))
    n_repeat_words = len(
        covered_positions(
            (
                i
                for i, ngram in enumerate(sliding_windows(words, 8))
                if ngram_counts[ngram] > 1
            ),
            8,
        )
    )
    n_dup_lines = sum(
        bool(split_words(line)) and line in lines[:i] for i, line in enumerate(lines)
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        base_failed,
    )


def association_rules(
    examples: list[tuple[list[str], str]],
    max_size: int,
    min_support: int,
    min_confidence: float,
) -> list[tuple]:
    """Mine ``(tokens, verdict, confidence, support)`` rules from ``(tokens, verdict)`` pairs."""
    supports, itemset_counts = Counter(), Counter()
    for tokens, verdict in examples:
        for itemset in (
            subset
            for n in range(1, max_size + 1)
            for subset in combinations(sorted(tokens), n)
        ):
            supports[itemset, verdict] += 1
            itemset_counts[itemset] += 1
    confidences = {
        rule: support / itemset_counts[rule[0]] for rule, support in supports.items()
    }
    return [
        (itemset, verdict, confidence, supports[itemset, verdict])
        for (itemset, verdict), confidence in confidences.items()
        if supports[itemset, verdict] >= min_support
        and confidence >= min_confidence
        and all(
            confidences.get((subset, verdict), 0) < confidence
            for subset in combinations(itemset, len(itemset) - 1)
        )
    ]
