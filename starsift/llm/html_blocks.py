"""Split an HTML page into text blocks, each associated with its root-to-leaf tag path."""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Elements that structure body text, and layout containers.
TEXT_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """blockquote caption dd dl dt figcaption figure hgroup li ol p pre section summary table tbody tfoot
    thead tr ul""".split()
)
CONTAINER_TAGS = frozenset(
    "address article body center details div fieldset header html legend main td th".split()
)

# Elements that contain boilerplate, and elements whose content is not page text at all.
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

BOILERPLATE_ROLES = frozenset(
    "alertdialog banner complementary contentinfo dialog menu navigation search".split()
)

# Class and id words: boilerplate indicators, ambiguous words that may also mark content, and neutral layout words.
BOILERPLATE_WORDS = frozenset(
    """ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment
    commentlist comments consent cookie cookies copyright dialog disclaimer disqus footer gdpr login masthead menu
    modal nav navbar navigation newsletter notice pager pagination popup promo promotion replies reply respond
    share sharing sidebar signup sponsor sponsored subscribe toolbar topbar""".split()
)
AMBIGUOUS_WORDS = frozenset(
    "discussion recommended related search social widget".split()
)
LAYOUT_WORDS = frozenset(
    """area bar block bottom box buttons col container inner item left links list outer right row section site
    slot top unit wrap wrapper""".split()
)
# Minimum score for a container with a boilerplate word, high enough that neighbouring text alone cannot get it selected.
_CONTAINER_BOILERPLATE_SCORE = 0.6

# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}
_BLOCK_TAGS = TEXT_BLOCK_TAGS | CONTAINER_TAGS | BOILERPLATE_TAGS
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Names such as "has-sidebar" or "tag-social" describe the layout or the topic, not the element.
_DESCRIPTIVE_PREFIXES = frozenset("category has no tag with without".split())


@dataclass
class TagPath:
    """A group of elements that share the same sequence of tags and class/id words from the root.

    ``role`` is the role declared by the markup: ``article``, ``furniture`` (boilerplate) or empty.
    ``suspicion`` is a boilerplate score from 0 to 1, based on the element's own class and id.
    """

    parent: int
    tag: str
    role: str
    in_article: bool
    suspicion: float
    texts: list[str] = field(default_factory=list)
    link_length: int = 0
    holders: set[int] = field(default_factory=set)


class _Element(NamedTuple):
    tag: str
    path: int
    block_depth: int
    serial: int
    holder: int
    unseen: bool
    in_link: bool


def _extract_name_words(tag: str, attributes: dict[str, str | None]) -> frozenset[str]:
    words = set()
    # Ignore a heading's id: it repeats the heading text, which can contain any word.
    for key in ("class",) if tag in HEADING_TAGS else ("class", "id", "itemprop"):
        for name in (attributes.get(key) or "").split():
            parts = [part.lower() for part in _NAME_WORD_PATTERN.findall(name)]
            if parts and parts[0] not in _DESCRIPTIVE_PREFIXES:
                words.update(parts)
    return frozenset(words)


def _classify_role(
    tag: str, attributes: dict[str, str | None], in_article: bool
) -> str:
    if tag == "article":
        return "article"
    is_boilerplate = (tag in BOILERPLATE_TAGS and tag != "form") or (
        tag == "header" and not in_article
    )
    return (
        "furniture"
        if is_boilerplate or attributes.get("role") in BOILERPLATE_ROLES
        else ""
    )


def _boilerplate_score(tag: str, words: frozenset[str], in_article: bool) -> float:
    """Score how strongly an element's tag and class/id words indicate boilerplate, from 0 to 1.

    Forms are scored here instead of getting the boilerplate role, because some sites wrap the whole page in one.
    """
    informative_words = words - LAYOUT_WORDS
    if tag == "form" or not informative_words or tag in ("html", "body", "main"):
        return float(tag == "form")
    is_header = (
        "header" in informative_words and tag not in TEXT_BLOCK_TAGS and not in_article
    )
    n_boilerplate = len(informative_words & BOILERPLATE_WORDS) + is_header
    ratio = (n_boilerplate + len(informative_words & AMBIGUOUS_WORDS) / 2) / len(
        informative_words
    )
    return (
        max(ratio, _CONTAINER_BOILERPLATE_SCORE)
        if n_boilerplate and tag not in TEXT_BLOCK_TAGS
        else ratio
    )


class PageParser(HTMLParser):
    """Parse a page into ``paths`` (parents before children) and ``blocks`` of ``(path index, text)`` pairs.

    Inline elements never extend a path, regardless of their class or id. A line break ends a block.
    """

    def __init__(self, html: str):
        super().__init__()
        self.paths = [
            TagPath(parent=0, tag="", role="", in_article=False, suspicion=0.0)
        ]
        self.blocks: list[tuple[int, str]] = []
        self._path_index: dict[tuple, int] = {}
        self._open = [_Element("", 0, 0, 0, 0, False, False)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._serial = 0
        # HTMLParser rejects unknown marked sections, whereas browsers treat them as comments.
        self.feed(html.replace("<![", "<! ["))
        self.close()
        self._end_block()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block or tag in ("br", "hr"):
            self._end_block()
        if tag in VOID_TAGS:
            return
        if is_block:
            tags_to_close = {"p", *_IMPLIED_END_TAGS.get(tag, ())}
            while self._open[depth := self._open[-1].block_depth].tag in tags_to_close:
                self._close(depth)

        parent, attributes = self._open[-1], dict(attrs)
        path_id = parent.path
        in_article = self.paths[parent.path].in_article
        if is_block:
            words = _extract_name_words(tag, attributes)
            role = _classify_role(tag, attributes, in_article)
            path_key = (path_id, tag, words, role)
            if path_key not in self._path_index:
                self._path_index[path_key] = len(self.paths)
                boilerplate_score = _boilerplate_score(tag, words, in_article)
                self.paths.append(
                    TagPath(
                        path_id,
                        tag,
                        role,
                        in_article or role == "article",
                        boilerplate_score,
                    )
                )
            path_id = self._path_index[path_key]

        self._serial += 1
        is_hidden = (
            tag in NON_CONTENT_TAGS
            or "hidden" in attributes
            or _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        )
        self._depths[tag].append(len(self._open))
        self._open.append(
            _Element(
                tag,
                path_id,
                block_depth=len(self._open) if is_block else parent.block_depth,
                serial=self._serial if is_block else parent.serial,
                holder=parent.serial if is_block else parent.holder,
                unseen=parent.unseen or bool(is_hidden),
                in_link=parent.in_link or (tag == "a" and "href" in attributes),
            )
        )

    def handle_endtag(self, tag: str) -> None:
        if not self._depths.get(tag):
            return
        depth = self._depths[tag][-1]
        # A misnested inline end tag must not close blocks opened inside it, but links and hidden elements can wrap blocks.
        if (
            tag in _BLOCK_TAGS
            or tag == "a"
            or self._open[depth].unseen
            or depth > self._open[-1].block_depth
        ):
            self._close(depth)

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.unseen:
            self._pieces.append(data)
            if element.in_link:
                self.paths[element.path].link_length += len(data.strip())

    def _close(self, depth: int) -> None:
        if depth <= self._open[-1].block_depth:
            self._end_block()
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            element = self._open[self._open[-1].block_depth]
            self.blocks.append((element.path, text))
            self.paths[element.path].texts.append(text)
            self.paths[element.path].holders.add(element.holder)
        self._pieces.clear()
