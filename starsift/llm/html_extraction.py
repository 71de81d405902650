"""Extract the main text of web pages using tag-path ratios.

An article's blocks share a few tag paths, with a lot of text and punctuation per parent element,
whereas menus and comment threads spread little text over many elements. Each page is processed
independently, in a single pass and without a shuffle:

1. Text length and punctuation are summed per path and divided by the number of parent elements.
2. The two ratios are combined with the fraction of non-link text and the roles along the path.
   Class and id words apply only a moderate weight, so enough text can outweigh any of them.
3. Scores are smoothed over the path tree, so that a heading or short list inherits the score of
   the adjacent paragraphs. A score decays each time it propagates out of a container.
4. Blocks whose path reaches a given fraction of the best score are selected as the main text.
"""

import math
import re
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, make_valid_utf8

from starsift.llm.batches import apply_row_udf
from starsift.llm.html_blocks import HEADING_TAGS, TEXT_BLOCK_TAGS, PageParser, TagPath
from starsift.llm.rows import null_to_empty, pack_rows, unpack_rows

_PUNCTUATION = re.compile("[.,!?;:…。，、！？،؟।]")


@dataclass(frozen=True)
class PathScoring:
    """Parameters for weighting, smoothing and selecting tag paths."""

    article_weight: float = 20.0
    furniture_weight: float = 0.001
    # Weight for a class and id made up entirely of boilerplate words. Only the lowest weight along a path applies.
    name_weight: float = 0.18
    # Decay factor applied when a score propagates out of its container. An article counts as one container.
    fading: float = 0.25
    # Boost for headings, which may sit just outside the container of their text.
    heading_weight: float = 2.0
    max_link_share: float = 0.8
    threshold: float = 0.4
    # Content must also reach this fraction of the best unweighted score, so boilerplate-only pages yield no text.
    floor: float = 0.004


def _link_density(path: TagPath) -> float:
    return min(1.0, path.link_length / sum(map(len, path.texts))) if path.texts else 0.0


def _fused_ratios(path: TagPath) -> float:
    if not path.texts:
        return 0.0
    text_ratio = sum(map(len, path.texts)) / len(path.holders)
    punctuation_ratio = sum(
        len(_PUNCTUATION.findall(text)) for text in path.texts
    ) / len(path.holders)
    return math.sqrt(text_ratio * (1 + punctuation_ratio)) * (1 - _link_density(path))


def score_paths(paths: list[TagPath], scoring: PathScoring) -> list[float]:
    """Return the combined, smoothed score of each path. ``paths`` must list parents before their children."""
    name_weights = [scoring.name_weight**path.suspicion for path in paths]
    role_weights = [
        scoring.furniture_weight if path.role == "furniture" else 1.0 for path in paths
    ]
    local_weights = [
        name_weight * role_weight
        for name_weight, role_weight in zip(name_weights, role_weights)
    ]
    for i, path in enumerate(paths):
        if i and path.tag != "main":
            name_weights[i], role_weights[i] = min(
                name_weights[i], name_weights[path.parent]
            ), min(role_weights[i], role_weights[path.parent])
    scores = [
        _fused_ratios(path)
        * name_weight
        * role_weight
        * (scoring.article_weight if path.in_article else 1.0)
        for path, name_weight, role_weight in zip(paths, name_weights, role_weights)
    ]
    for i in range(len(paths) - 1, 0, -1):
        path = paths[i]
        same_container = path.tag in TEXT_BLOCK_TAGS or paths[path.parent].in_article
        scores[path.parent] += scores[i] * (
            1.0 if same_container and path.role != "furniture" else scoring.fading
        )
    for i, path in enumerate(paths):
        scores[i] = max(scores[i], scores[path.parent] * local_weights[i])
    return scores


def main_text(scoring: PathScoring, html: str) -> str:
    """Return the main content blocks of a page in document order, one per line."""
    page = PageParser(html)
    scores = score_paths(page.paths, scoring)
    # An empty <article> suggests that the content is elsewhere or missing, so apply a stricter floor.
    article_paths = [path for path in page.paths if path.in_article]
    floor = (
        scoring.threshold
        if article_paths and not any(path.texts for path in article_paths)
        else scoring.floor
    )
    min_score = max(
        scoring.threshold * max(scores), floor * max(map(_fused_ratios, page.paths))
    )

    def is_content(path: TagPath, score: float) -> bool:
        if path.tag in HEADING_TAGS:
            return (
                score
                * (1.0 if page.paths[path.parent].suspicion else scoring.heading_weight)
                >= min_score
                > 0
            )
        return score >= min_score > 0 and _link_density(path) <= scoring.max_link_share

    selected = list(map(is_content, page.paths, scores))
    return "\n".join(text for path_id, text in page.blocks if selected[path_id])


def extract_main_text(
    pages: DataFrame, scoring: PathScoring = PathScoring()
) -> DataFrame:
    """Add ``text``, the main content of the full page in ``html``, and ``n_chars``, its length in code points.

    Character references are decoded, and whitespace within a block is collapsed to single spaces.
    Malformed markup is parsed much as a browser would parse it. A null, empty or textless page yields
    an empty string. Rows are processed independently, so duplicate rows are preserved.
    """
    text = apply_row_udf(
        partial(main_text, scoring), "string", make_valid_utf8(null_to_empty("html"))
    )
    return unpack_rows(
        pack_rows(pages, text=text),
        text=col("text"),
        n_chars=length("text").cast("long"),
    )
