import html
import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import lit

from churnmill.llm.crf import CRFObjective, LinearChainCRF
from churnmill.llm.extraction import (
    default_model,
    extract_main_text,
    extract_page_text,
    train_extractor,
)
from churnmill.llm.html_blocks import parse_blocks
from churnmill.llm.html_layouts import generate_synthetic_pages
from churnmill.llm.queries import main_texts

PAGES_SCHEMA = "page_id long, url string, html string"
ARTICLE_LINES = [
    "Bridge reopens",
    "The old bridge opened again on Monday after two years of repairs.",
    "Traffic is light.",
]
BODY_HTML = f"<h1>{ARTICLE_LINES[0]}</h1><p>{ARTICLE_LINES[1]}<div class='ad-box'>Buy the best shoes in town today.</div><p>{ARTICLE_LINES[2]}"
COMMENT_HTML = "<p>I have crossed this bridge every day for thirty years and never thought that it needed any repairs.</p>"


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<p>a <b>b</b>c<br>d\n\te<p>f &amp; &#233;&lt;p&gt;",
            ["a bc d e", "f & é<p>"],
        ),
        (
            "<script>'</p>'</SCRIPT ><style>p{}</style><!-- <p>x --><title>t</title>y",
            ["y"],
        ),
        (
            "<div title='a>b'>1 < 2<p>in</div>out</i></li>side<a href='",
            ["1 < 2", "in", "out", "side"],
        ),
        ("&#" + "9" * 5000 + ";<script>never closed", ["�"]),
        ("<div>" * 50_000 + "deep", ["deep"]),
        (
            "<p>on <x-date>Monday</x-date> at <picture><img></picture>noon",
            ["on Monday at noon"],
        ),
        ("<x-page><p>in</x-page>out<x-foot>below</x-foot>", ["in", "out", "below"]),
        (
            "<p>a <span hidden>b <span>c</span> d</span>e<ins class=ad>f<p>g",
            ["a e", "b c d", "f", "g"],
        ),
        (None, []),
    ],
    ids=range(9),
)
def test_parse_blocks_handles_malformed_html(page, blocks):
    assert [block.text for block in parse_blocks(page)] == blocks


def test_viterbi_and_likelihood_match_brute_force():
    rng = np.random.default_rng(0)
    features = [["a"], ["a", "b"], [], ["c"], ["b", "c"]]
    labels = [True, False, False, True, True]
    objective = CRFObjective([(features, labels), (features[:1], labels[:1])], 0.0)
    for params in rng.normal(size=(20, 7)):
        model = LinearChainCRF(
            dict(zip("abc", params.tolist())), params[3:].reshape(2, 2).tolist()
        )

        def score(path):
            unary = sum(
                model.weights[name]
                for names, label in zip(features, path)
                if label
                for name in names
            )
            return unary + sum(
                model.transitions[a][b] for a, b in itertools.pairwise(path)
            )

        paths = {
            size: list(itertools.product([False, True], repeat=size)) for size in (5, 1)
        }
        assert model.decode(features) == list(max(paths[5], key=score))
        loss, gradient = objective(params)
        assert loss == pytest.approx(
            sum(
                np.logaddexp.reduce([*map(score, paths[n])]) - score(labels[:n])
                for n in paths
            )
        )
        assert gradient == pytest.approx(
            [(objective(params + 1e-6 * step)[0] - loss) / 1e-6 for step in np.eye(7)],
            abs=1e-4,
        )


# These pages are synthetic test data.
@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>The Town Crier</h1></header><main><article>{BODY_HTML}</article>"
        f"<section id=comments>{COMMENT_HTML}</section></main><aside>{COMMENT_HTML}</aside><footer>{COMMENT_HTML}",
        f"<div id=cookieBar>{COMMENT_HTML}</div><div class='post has-sidebar'>{BODY_HTML}</div><div class=sidebar>{COMMENT_HTML}</div>",
        f"<article>{BODY_HTML}<form>{COMMENT_HTML}</form><div class=comment>{COMMENT_HTML}</div></article>",
        f"<div><a href=/>Home</a> <a href=/n>News</a></div><div>{BODY_HTML}</div><div><h3>2 comments</h3>{COMMENT_HTML}</div>",
        BODY_HTML,
        f"<div class='nav-closed header-fixed ads-enabled'><article>{BODY_HTML}</article><footer>{COMMENT_HTML}</footer></div>",
        f"<div class=ad>Buy shoes<article>{BODY_HTML}</article><footer>{COMMENT_HTML}",
        f"<div class=widget><div class=post>{BODY_HTML}</div></div><div class=sidebar><div class=widget>Hello</div></div>",
        f"<main><article>{BODY_HTML}</article><h2>More</h2><article><h3><a href=/>Ferry sold</a></h3>{COMMENT_HTML}</article>",
        f"<article>{BODY_HTML}<p class=advert>Cheap flights to the sun, this week only.</p><button>Load more</button>",
        f"<div id=inhalt>{BODY_HTML}</div><div id=kommentare><h2>Kommentare</h2>{COMMENT_HTML}</div>",
    ],
    ids="semantic named nested bare plain wrapped unclosed widgets teasers controls german".split(),
)
def test_extracts_article_from_different_layouts(page):
    assert extract_page_text(page, default_model()).split("\n") == ARTICLE_LINES


@pytest.mark.parametrize(
    ("markup", "lines"),
    [
        (
            '<p>She won <a href=/ aria-label="promotion">the post</a> in May.',
            ["She won the post in May."],
        ),
        ("<section id=social-impact><p>Shops did well.</section>", ["Shops did well."]),
        (
            "<h2>The mayor's reply</h2><p>It was worth it.",
            ["The mayor's reply", "It was worth it."],
        ),
        (
            "<p>It <span class=comment>First!</span>held<span class=cookie-notice>Accept cookies</span>.",
            ["It held."],
        ),
        (
            "<p>It <b hidden>never </b>held.<p><span class=ad>Cheap flights</span>",
            ["It held."],
        ),
        (
            "<pre>load = 40 <span class=comment># tonnes</span></pre>",
            ["load = 40 # tonnes"],
        ),
        (COMMENT_HTML * 20_000, [COMMENT_HTML[3:-4]] * 20_000),
    ],
    ids="label anchor heading insets hidden code long".split(),
)
def test_attributes_and_headings_inside_article_neither_drop_nor_add_text(
    markup, lines
):
    page = f"<nav><a href=/>Home</a></nav><article>{BODY_HTML}{markup}</article><footer>{COMMENT_HTML}</footer>"
    assert extract_page_text(page, default_model()).split("\n") == ARTICLE_LINES + lines


def test_exact_match_rate_on_held_out_layouts():
    pages = generate_synthetic_pages(300, seed=99)
    assert sum(
        extract_page_text(page, default_model()) == text for page, text in pages
    ) >= 0.85 * len(pages)


def test_main_texts_match_article_elements_on_sample_data(spark, sample_dir):
    expected = {}
    for page_id, _, page in spark.read.parquet(f"{sample_dir}/pages.parquet").collect():
        blocks = re.split("<p>", re.search("<article>(.*)</article>", page, re.S)[1])
        lines = (
            " ".join(html.unescape(re.sub("<[^>]*>", " ", block)).split())
            for block in blocks
        )
        expected[page_id] = "\n".join(filter(None, lines))
    assert {
        row.page_id: row.text for row in main_texts(spark, sample_dir).collect()
    } == expected


def test_trains_on_labelled_pages_and_preserves_edge_case_rows(frame):
    rng = random.Random(1)
    training_rows = [
        ("".join(rng.sample([f"<pre>keep {n}</pre>", "<p>drop</p>"], 2)), f"keep {n}")
        for n in range(30)
    ]
    model = train_extractor(
        frame("html string, text string", *training_rows, (None, "x")), max_pages=20
    )
    rows = [(1, "u", "<p>no</p><pre>yes 𝄞</pre>"), (1, None, None), (None, "u", "")]
    actual = extract_main_text(
        frame(PAGES_SCHEMA, *rows).withColumn("text", lit("clash")), model
    ).collect()
    assert actual == [(1, "u", "yes 𝄞", 5), (1, None, "", 0), (None, "u", "", 0)]
    assert extract_main_text(frame(PAGES_SCHEMA), model).collect() == []
