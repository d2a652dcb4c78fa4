"""Test HTML block segmentation, CRF decoding against brute force, and main text extraction on held-out pages."""

import html
import re
from itertools import compress, product

import numpy as np
import pytest

from boomgate.llm import queries
from boomgate.llm.maintext.blocks import Page
from boomgate.llm.maintext.crf import LinearChainCRF, fit_crf
from boomgate.llm.maintext.extraction import (
    get_main_text_labels,
    main_texts,
    train_extractor,
)
from boomgate.llm.maintext.features import FEATURES
from boomgate.llm.maintext.primer import generate_synthetic_pages
from tests.building import make_df
from tests.comparing import collect_sorted_tuples
from tests.llm.corpus import read_sample_rows

# Synthetic article text and surrounding boilerplate, which includes reader comments.
FIRST_PARAGRAPH = "The council met on Tuesday and agreed, after a long debate, to rebuild the old bridge before the winter."
SECOND_PARAGRAPH = "Work is to start in May. Until then a ferry will carry people and bicycles across the river every hour."
BOILERPLATE_TEXT = "This sentence is as long as a real one and ends like one, but nobody came to this page to read it."
NAV_LINKS = '<a href="/">Home</a> <a href="/a">About us</a> <a href="/b">Contact</a>'
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav>{NAV_LINKS}</nav></header><main><article><header><h1>Title</h1></header>
        <p>{FIRST_PARAGRAPH}<aside>{BOILERPLATE_TEXT}</aside><div class="ad-slot">{BOILERPLATE_TEXT}</div><p>{SECOND_PARAGRAPH}<footer>{BOILERPLATE_TEXT}</footer></article>
        <section id="comments"><article><p>{BOILERPLATE_TEXT * 9}</p></article></section></main><footer>{BOILERPLATE_TEXT}</footer>""",
    "classes": f"""<body class="has-sidebar"><div id="cookieBanner">{BOILERPLATE_TEXT}</div><div class="menu">{NAV_LINKS}</div>
        <div class="post"><h1>Title</h1><p>{FIRST_PARAGRAPH}</p><form><p>{BOILERPLATE_TEXT}</p><button>Go</button></form><p>{SECOND_PARAGRAPH}</p></div>
        <div class="comment"><div class="content"><p>{BOILERPLATE_TEXT}</p></div></div><div id="sidebar"><p>{BOILERPLATE_TEXT}</p></div>""",
    "bare": f"""<div>{NAV_LINKS}</div><div><h1>Title</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p></div>
        <div><h3>Comments</h3><div><div>Ann says:</div><p>{BOILERPLATE_TEXT}</p></div></div><div>&copy; 2020 Site</div>""",
    "table": f"""<table><tr><td colspan=2>{NAV_LINKS}<tr><td><ul><li><a href=x>One</a><li><a href=y>Two</a></ul>
        <td><h1>Title</h1>{FIRST_PARAGRAPH}<br><br>{SECOND_PARAGRAPH}<tr><td colspan=2>Copyright 2001</table>""",
    "wrapped in a form": f"""<form><div class="layout-with-sidebar"><nav>{NAV_LINKS}</nav><article><h1>Title</h1>
        <p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</article><div><p>{BOILERPLATE_TEXT}</p></div></div></form>""",
    "flat": f"""<div>{NAV_LINKS}</div><h1>Title</h1><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}<ul><li><a href=x>One more</a><li><a href=y>Two</a></ul>
        <div>&copy; 2020 Site</div>""",
    "longer comments": f"""<div class="k1">{NAV_LINKS}</div><div class="k2"><h1>Title</h1><div>{FIRST_PARAGRAPH}</div><div>{SECOND_PARAGRAPH}</div>
        </div><div class="k3">{f"<div><p>{BOILERPLATE_TEXT * 2}</p></div>" * 5}</div>""",
    "nothing else": f"<h1>Title</h1><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}",
}


@pytest.fixture(scope="module")
def model(spark):
    return train_extractor(make_df(spark, {"html": "string"}, []))


def extract(model, *sources):
    return main_texts(model, [source.encode() for source in sources])["main_text"]


@pytest.mark.parametrize(
    ("source", "blocks"),
    [
        (
            "<p>un<b>believ</b>able <i>x</i>\n\t y<br>z<P>next",
            ["unbelievable x y z", "next"],
        ),
        (
            "<p>&lt;p&gt; &amp;amp; &#x1F600;&nbsp;&eacute; 1 < 2 &am",
            ["<p> &amp; 😀 é 1 < 2 &am"],
        ),
        (
            '<script>"</p><p>x"</script><style>p{}</style><title>t</title><!-- <p>c --><a title="a>b">k</a>',
            ["k"],
        ),
        (
            'a<div hidden>b<p>c</div>d<span style="display: none">e</span><svg><text>f</text></svg>g',
            ["a", "dg"],
        ),
        ("<b><div>a</b>b</div></span></div>c<hr>d<p class='cut", ["ab", "c", "d"]),
        ("a<script>never closed", ["a"]),
        ("&#" + "9" * 5000 + ";", ["\N{REPLACEMENT CHARACTER}"]),
    ],
    ids=range(7),
)
def test_segments_html_into_text_blocks(source, blocks):
    assert [block.text for block in Page(source).blocks] == blocks


@pytest.mark.parametrize(
    "piece",
    ["<div>x", "<b>x", "</i>", "<", "<a ", "<p><b>x<br>", "<!--", '<a x="', "<li><i>x"],
)
def test_pathological_markup_takes_linear_time(model, piece):
    assert len(extract(model, piece * 20_000)) == 1


def test_viterbi_finds_best_path_for_each_sequence():
    rng = np.random.default_rng(1)
    lengths = np.array([3, 0, 1, 5, 2])
    crf = LinearChainCRF(
        rng.normal(size=(4, 3)), rng.normal(size=(3, 3)), rng.normal(size=3)
    )
    features = rng.normal(size=(lengths.sum(), 4))
    expected = []
    for emission_scores in np.split(features @ crf.emission, np.cumsum(lengths)[:-1]):
        path_scores = {
            path: crf.initial[list(path[:1])].sum()
            + sum(row[state] for row, state in zip(emission_scores, path))
            + sum(crf.transition[state_pair] for state_pair in zip(path, path[1:]))
            for path in product(range(3), repeat=len(emission_scores))
        }
        expected += max(path_scores, key=path_scores.get)
    assert crf.decode(features, lengths).tolist() == expected


def test_crf_learns_to_infer_states_from_transitions():
    states = np.array([0, 1, 2, 0, 1, 2, 2, 0, 1, 2, 0, 1] * 5)
    features = np.eye(3)[states] * (np.arange(60) % 6 == 3)[:, None]
    lengths = np.full(10, 6)
    assert (
        fit_crf(features, states, lengths, 3).decode(features, lengths).tolist()
        == states.tolist()
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_handwritten_layouts(model, layout):
    assert extract(model, LAYOUTS[layout]) == [
        f"Title {FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"
    ]


def test_returns_empty_text_for_pages_without_an_article(model):
    assert (
        extract(model, "", f"<nav>{NAV_LINKS}</nav><footer>{BOILERPLATE_TEXT}</footer>")
        == ["", ""]
        and len(FEATURES) < 64
    )


def test_most_held_out_pages_are_extracted_exactly(spark, model):
    sources = [
        row.html
        for row in generate_synthetic_pages(spark, 300, first_seed=10_000).collect()
    ]
    exact_matches = 0
    for source, text in zip(sources, extract(model, *sources)):
        page = Page(source)
        exact_matches += text == " ".join(
            block.text
            for block in compress(page.blocks, get_main_text_labels(page, []) or [])
        )
    assert exact_matches > 0.9 * len(sources)


def test_main_text_query_returns_article_for_every_sample_page(spark, large_data_dir):
    expected = []
    for page_id, url, source in read_sample_rows(
        large_data_dir, "pages", "page_id", "url", "html"
    ):
        article = re.search("<article>(.*)</article>", source, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert collect_sorted_tuples(
        queries.main_text(spark, large_data_dir), "page_id", "url", "text", "n_chars"
    ) == sorted(expected)
