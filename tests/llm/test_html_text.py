"""Tests for main text extraction from synthetic HTML pages, some deliberately malformed."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from steadyfit.llm.html_text import extract_main_text, extract_page_text
from tests.llm.corpus import collect_sorted

STORY = " ".join(
    ["The river rose in the night, and by the morning it was over the road."] * 4
)
OTHER_STORY = STORY.replace("river", "tide")
LINKS = (
    '<ul><li><a href="/">Home</a><li><a href="/news">All the news of the day</a></ul>'
)

BOILERPLATE = [
    f"<nav>{OTHER_STORY}</nav>",
    f"<aside><article><p>{OTHER_STORY}</p></article></aside>",
    f"<footer>{OTHER_STORY}</footer>",
    f"<header><p>{OTHER_STORY}</p></header>",
    f'<div class="x cookie-notice">{OTHER_STORY}</div>',
    f'<section id="readerComments"><h3>Replies</h3><p>{OTHER_STORY}</section>',
    f"<div><h3>2 Comments</h3><div><p>{OTHER_STORY}</p></div><p>{OTHER_STORY}</p></div>",
    f'<p class="ad">{OTHER_STORY}',
    f'<div role="complementary">{OTHER_STORY}</div>',
    f'<div style="display: none">{OTHER_STORY}</div>',
    f"<form><label>{OTHER_STORY}</label><input name=q><button>Go</button></form>",
    f'<script>let t = "</p>{OTHER_STORY}";</script><style>p {{ margin: 0 }}</style><!-- {OTHER_STORY} -->',
    LINKS,
]


@pytest.mark.parametrize("furniture", BOILERPLATE)
@pytest.mark.parametrize("box", ["article", "div"])
def test_removes_boilerplate_and_keeps_adjacent_short_blocks(furniture, box):
    body = f"<h1>Flood</h1><p>{STORY}</p><p>Stay home.</p>{furniture}<p>{STORY}<p>The end.</p>"
    page = f"<title>News</title>{furniture}<{box}>{body}</{box}>{furniture}"
    assert extract_page_text(page).split("\n\n") == [
        "Flood",
        STORY,
        "Stay home.",
        STORY,
        "The end.",
    ]


def test_uses_density_heuristics_without_semantic_markup():
    keywords = " ".join(["cheap flights hotels deals"] * 12)
    page = (
        f"<div>Tuesday</div>{LINKS}<div><p>{STORY}</p><p>Really.</p><p>{OTHER_STORY}</p></div>"
        f"<div>Print this page</div><div>{keywords}</div><div>&copy; The Paper</div>"
    )
    assert extract_page_text(page).split("\n\n") == [STORY, "Really.", OTHER_STORY]


def test_excludes_teasers_and_comments_from_article():
    teaser = (
        '<article><h1><a href="/tide">Tide</a></h1><p>Read why it rose.</p></article>'
    )
    story = (
        f"<h1>Flood</h1><article><p>{STORY}</p><article>So true!</article></article>"
    )
    assert (
        extract_page_text(f"<main>{story}{teaser}<p>Back to top</p></main>")
        == f"Flood\n\n{STORY}"
    )
    assert STORY in extract_page_text(f"<div><p>{STORY}</p></div>{LINKS}{teaser * 3}")


TEASER = '<article><h1><a href="/tide">Tide</a></h1><p>Read why it rose.</p></article>'
LONGER_TEASER = TEASER.replace("it rose", "it rose, and when it will fall again")


@pytest.mark.parametrize(
    "teasers", [TEASER, TEASER + LONGER_TEASER], ids=["one", "unequal"]
)
@pytest.mark.parametrize("between", ["", LINKS], ids=["adjacent", "apart"])
def test_prefers_story_without_article_tag_over_teasers(teasers, between):
    story = f"<div><h1>Flood</h1><p>{STORY}</p><p>The end.</p></div>"
    for page in (story + between + teasers, teasers + between + story):
        assert extract_page_text(page).split("\n\n") == ["Flood", STORY, "The end."]


@pytest.mark.parametrize(
    "rest", [OTHER_STORY, OTHER_STORY[:100], "The end.", "河水上涨。" * 20], ids=len
)
def test_keeps_story_split_across_two_article_tags(rest):
    page = f"<article><p>{STORY}<p>{STORY}</article><article><h2>Later</h2><p>{rest}</article>"
    assert extract_page_text(page).split("\n\n") == [STORY, STORY, "Later", rest]


def test_keeps_prose_outside_article_tag():
    page = (
        f"<article><p>{STORY}<p>{STORY}</article>{LINKS}<div><p>{OTHER_STORY}</p></div>"
    )
    assert extract_page_text(page).split("\n\n") == [STORY, STORY, OTHER_STORY]


def test_keeps_preformatted_block_next_to_prose():
    listing = " ".join(f"gauge{n}=12.{n};" for n in range(20))
    page = f"{LINKS}<div><p>{STORY}</p><pre>{listing}</pre></div><div><p>{listing}</p></div>"
    assert extract_page_text(page).split("\n\n") == [STORY, listing]


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<main><p> caf&eacute;\n &amp;\t<b>b</b>ar&#33; &lt;p&gt;</p></main>",
            "café & bar! <p>",
        ),
        ("<article><p><b>one<br>two<br> <br>three<p>four", "one two\n\nthree\n\nfour"),
        (
            "<article><header><h1>Title</h1><p>By me</p></header>Body</article>",
            "Title\n\nBody",
        ),
        (
            '<body class="sidebar"><form><div class="has-sidebar"><main>Body</main>',
            "Body",
        ),
        (
            '<article>A <span class="ad">Buy!</span> <a href="/b">b</a> and c</article>',
            "A b and c",
        ),
        ('<article><![if x]>R&D<a href="/cut-o', "R&D"),
        (f"<article>&#{'9' * 5000};", "\N{REPLACEMENT CHARACTER}"),
        (LINKS, ""),
    ],
)
def test_handles_markup_edge_cases(page, text):
    assert extract_page_text(page) == text


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from("<p> </p> <a </a> <td> <tr> <![ <! <? &# x > ' <main>".split())
    )
)
def test_malformed_markup_does_not_raise(parts):
    blocks = extract_page_text("".join(parts)).split("\n\n")
    assert all(block == " ".join(block.split()) for block in blocks)


def test_replaces_invalid_utf8_bytes(spark):
    page = spark.createDataFrame([(b"<main>caf\xe9 au lait</main>",)], "html BINARY")
    assert (
        extract_main_text(page).first()["text"]
        == "caf\N{REPLACEMENT CHARACTER} au lait"
    )


def test_handles_null_empty_deeply_nested_and_long_pages(spark):
    sources = [None, "", "<div>" * 20_000 + STORY, f"<p>{STORY} 🙂" * 3000]
    pages = spark.createDataFrame(list(enumerate(sources)), "page_id INT, html STRING")
    rows = collect_sorted(extract_main_text(pages), "page_id")
    expected = ["", "", STORY, "\n\n".join([f"{STORY} 🙂"] * 3000)]
    assert [row["text"] for row in rows] == expected
    assert [row["n_chars"] for row in rows] == list(map(len, expected))
