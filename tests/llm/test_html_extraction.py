"""HTML extraction tests. The pages are synthetic, and some are intentionally malformed."""

import html
import math
import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from starsift.llm import plans
from starsift.llm.html_extraction import PathScoring, extract_main_text, main_text
from tests.helpers import make_df, records
from tests.llm.samples import (
    as_counter,
    assert_conflicting_columns_preserved,
    collect_row_counts,
    read_sample_table,
    with_conflicting_columns,
)

LONG_PARAGRAPH = "Tea is grown on slopes, picked by hand, and dried within a day. It keeps for a year, if stored well."
ASIDE = "You may also like coffee, cocoa, or juice."
MENU = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(12)) + "</ul>"
)
BODY = f"<p>{LONG_PARAGRAPH}<p>Short.<h2>Storage</h2><ul><li>dry<li>dark</ul><p>{LONG_PARAGRAPH} <a href='/x'>More</a>.</p><p>{LONG_PARAGRAPH}</p>"
ARTICLE = f"Tea\n{LONG_PARAGRAPH}\nShort.\nStorage\ndry\ndark\n{LONG_PARAGRAPH} More.\n{LONG_PARAGRAPH}"

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1>{MENU}</header><div class="cookie-notice"><p>{LONG_PARAGRAPH}</p></div><main>
        <article><header><h1>Tea</h1></header>{BODY}<aside>{ASIDE}</aside><div class="share">Share, like!</div>
        <section id="comments">{f'<article class="comment"><p>{LONG_PARAGRAPH}</p></article>' * 20}</section></article>
        <form><label>Name, please.</label><button>Send</button></form></main><footer><p>{LONG_PARAGRAPH}</p></footer>""",
    "named": f"""<body class="has-sidebar"><div id="topNav">{MENU}</div><div class="post"><h1>Tea</h1>
        <div class="text">{BODY}<div class="ad-slot">{LONG_PARAGRAPH}</div></div></div>
        <div class="sidebar"><p>{LONG_PARAGRAPH * 5}</p></div>""",
    "unnamed": f"""<div class="a">{MENU}</div><div class="b"><h1>Tea</h1>{BODY}</div><div class="c"><p>{ASIDE}</p></div>
        <div class="d">{f'<div class="e"><p>{ASIDE}</p></div>' * 30}</div>""",
    "table": f"""<table><tr><td class=left>{MENU}<td class=middle><h1>Tea</h1>{BODY}
        <tr><td class=last>Made in 1999</table>""",
    "all in a form": f"<form><nav>{MENU}</nav><div><h1>Tea</h1>{BODY}</div><footer>{ASIDE}</footer></form>",
}
LAYOUTS |= {
    name: f'<div class="a">{MENU}</div><div class="{name}"><h1>Tea</h1>{BODY}</div><div class="c">Made in 1999</div>'
    for name in ("content-sidebar-wrap", "widget Blog", "post comments-open", "sidebar")
}
LAYOUTS[
    "mixed names"
] = f"""<article><div class="post comments-open"><h1>Tea</h1>{BODY}</div>
    <div class="article-ad wide">{ASIDE}</div><div class="post-comments"><h3>Replies</h3><p>{LONG_PARAGRAPH}</div></article>"""
LAYOUTS[
    "wrappers"
] = f"""<div class="content-sidebar-wrap"><div class="widget Blog"><div class="post comments-open">
    <h1>Tea</h1>{BODY}</div></div><div class="sidebar"><p>{ASIDE}</div></div>"""


def _text(page: str) -> str:
    return main_text(PathScoring(), page)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    assert (
        _text(
            f"<title>Title, here.</title><style>p{{}}</style><script>x='</p>'</script>{LAYOUTS[layout]}"
        )
        == ARTICLE
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p>a &amp;amp; &eacute;&#x1F375;\n\t b<b>c</b> <!-- d --></p>",
            "a &amp; é🍵 bc",
        ),
        ("<p>one<br>two</i><p><b>three<p>four</b>", "one\ntwo\nthree\nfour"),
        (
            "<p>seen<span hidden>not</span><span style='display: none'>not</span><![if x]>.</p>",
            "seen.",
        ),
        (f"<div class=ad>{LONG_PARAGRAPH}</div><article><p>Hi</p></article>", "Hi"),
        ("no markup at all", "no markup at all"),
        (MENU, ""),
        (
            f"<article></article><aside><p>{ASIDE}</aside><div class=comments><p>{LONG_PARAGRAPH}</div>",
            "",
        ),
        (
            f"<div class=sidebar-wrap><main><h2 id=search-tips>Tips</h2><p>{LONG_PARAGRAPH}</main></div>",
            f"Tips\n{LONG_PARAGRAPH}",
        ),
        ("<div>" * 20_000 + "deep.", "deep."),
    ],
    ids=[
        "references",
        "unclosed",
        "hidden",
        "tiny article",
        "plain",
        "only links",
        "no article",
        "wrapped",
        "deep",
    ],
)
def test_handles_markup_edge_cases(page, text):
    assert _text(page) == text


def test_id_and_class_names_do_not_remove_article_sections_or_inline_text():
    page = f"""<article><p>{LONG_PARAGRAPH}<section id="related-work"><h2>Related work</h2><p>Little.</section>
        <section id="discussion"><p>Use the <span class="search">binary search</span> here.</section></article>"""
    assert (
        _text(page)
        == f"{LONG_PARAGRAPH}\nRelated work\nLittle.\nUse the binary search here."
    )


@pytest.mark.parametrize("seed", range(40))
def test_generated_pages_match_reference_scoring(seed):
    rng = random.Random(seed)
    tag_weights = {
        "div": 1,
        "div class=sidebar": 0.18,
        "div class='post comments'": 0.18**0.6,
        "div id=x": 1,
        "nav": 0.001,
    }
    tag_weights |= {"article": 20} if seed % 2 else {}

    def generate_paragraph() -> str:
        return " ".join(
            rng.choices(["tea", "leaves,", "dry.", "and", "so"], k=rng.randrange(1, 60))
        )

    containers = [
        (tag, [generate_paragraph() for _ in range(rng.randrange(1, 5))])
        for tag in rng.choices(list(tag_weights), k=9)
    ]
    scores = {}
    for tag in dict(containers):
        container_texts = [
            "".join(texts)
            for container_tag, texts in containers
            if container_tag == tag
        ]
        n_chars = len("".join(container_texts))
        n_punctuation = len(re.findall("[.,]", "".join(container_texts)))
        scores[tag] = tag_weights[tag] * math.sqrt(
            n_chars / len(container_texts) * (1 + n_punctuation / len(container_texts))
        )
    page_score = sum(scores.values()) / 4
    threshold = 0.4 * max(page_score, *scores.values())
    selected_tags = {
        tag
        for tag, score in scores.items()
        if max(score, page_score * min(tag_weights[tag], 1)) >= threshold
    }

    page = "".join(
        f"<{tag}><p>{'<p>'.join(texts)}</{tag.split()[0]}>" for tag, texts in containers
    )
    assert _text(page).splitlines() == [
        text for tag, texts in containers if tag in selected_tags for text in texts
    ]


@given(
    st.lists(
        st.sampled_from(
            [
                "<",
                ">",
                "</",
                "<!",
                "[",
                "&#",
                "p",
                "a href",
                "li",
                "nav",
                "td",
                "script",
                " x.",
                "'",
            ]
        )
    )
)
def test_whitespace_is_normalised_for_arbitrary_markup(fragments):
    assert all(
        line == " ".join(line.split()) for line in _text("".join(fragments)).split("\n")
    )


def test_extracts_expected_text_from_edge_case_rows(spark):
    long_page = f"<article>{f'<p>{LONG_PARAGRAPH}</p>' * 30_000}</article>"
    rows = [
        (1, None),
        (2, ""),
        (3, "<p>é🍵</p>"),
        (3, "<p>é🍵</p>"),
        (None, "<br>"),
        (4, long_page),
    ]
    pages_df = with_conflicting_columns(
        make_df(spark, rows, "page_id bigint, html string")
    ).selectExpr("*", "1 AS Text")
    expected_texts = ["", "", "é🍵", "é🍵", "", "\n".join([LONG_PARAGRAPH] * 30_000)]
    extracted_df = extract_main_text(pages_df)
    assert collect_row_counts(extracted_df, "page_id", "text", "n_chars") == as_counter(
        (page_id, text, len(text)) for (page_id, _), text in zip(rows, expected_texts)
    )
    assert_conflicting_columns_preserved(extracted_df)
    assert extract_main_text(pages_df.limit(0)).isEmpty()


def test_plan_extracts_article_from_every_sample_page(spark, data_dir):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.search("(?s)<article>(.*)</article>", page)[1].replace("<b>", ""),
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    expected = {
        page_id: extract_article(page)
        for page_id, page in read_sample_table(data_dir, "pages", "page_id", "html")
    }
    assert {
        row["page_id"]: row["text"]
        for row in records(plans.html_main_text(spark, data_dir))
    } == expected
