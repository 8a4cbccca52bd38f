"""The pages and reader comments in these tests are synthetic."""

import html
import re
from itertools import product

import numpy as np
import pytest

from hearthcast.llm import queries
from hearthcast.llm.crf import LinearChainCRF, compute_marginals
from hearthcast.llm.html_blocks import parse_leaf_blocks
from hearthcast.llm.html_extraction import (
    extract_text,
    train_default_extractor,
    train_extractor,
)
from hearthcast.llm.html_layouts import generate_training_pages
from tests.llm.corpus import generate_text, read_sample_rows, with_conflicting_columns
from tests.support import assert_rows, create_df, collect_rows

PAGE_COLUMNS = {"page_id": "bigint", "url": "string", "html": "string"}
FIRST = generate_text(1, 40) + "."
SECOND = generate_text(2, 25) + "."
NOISE = generate_text(3, 70) + "."
MENU_HTML = "<ul><li><a href='/'>Home</a><li><a href='/news'>News</a></ul>"
BODY_HTML = f"<p>{FIRST}<p>Yes.<h2>Part two</h2><ul><li>one</li><li>two</li></ul><p>{SECOND}</p>"


@pytest.fixture(scope="module")
def model(spark) -> LinearChainCRF:
    return train_default_extractor(spark)


def extract_page_texts(
    spark, model: LinearChainCRF, pages: list[str | None]
) -> list[str]:
    pages_df = create_df(
        spark,
        [(page_id, None, page) for page_id, page in enumerate(pages)],
        PAGE_COLUMNS,
    )
    return [
        text for _, _, text, _ in sorted(collect_rows(extract_text(pages_df, model)))
    ]


@pytest.mark.parametrize(
    "markup, texts",
    [
        (
            "<P>a<B>b</b>\n c<br/>d<p>&lt;e&gt;&nbsp;&#233;&amp;amp;",
            ["ab c d", "<e> é&amp;"],
        ),
        (
            "<title>t</title><script>if (a<b) w('</p>')</SCRIPT >x<style>p{}</style><!-- <p>no -->y",
            ["xy"],
        ),
        (
            "<div title='a > b' data-x=\"<p>\">1 < 2</div></p></table>3<svg/>4",
            ["1 < 2", "34"],
        ),
        (
            "<table><tr><td>a<td>b<tr><td>c</table>d<!-- never closed <p>e",
            ["a", "b", "c", "d"],
        ),
        ("<div>" * 50_000 + "deep" + "<a " * 50_000, ["deep"]),
        (
            "<p>a <span hidden>x<span>y</span>z</span>b<video>n</video><img class=ad> c<i class=ad>x<p>d",
            ["a b c", "d"],
        ),
    ],
    ids=["inline", "unseen", "brackets", "unclosed", "hostile", "muted"],
)
def test_parse_leaf_blocks(markup, texts):
    assert [block.text for block in parse_leaf_blocks(markup)] == texts


def test_crf_inference_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    lengths = np.array([6, 1, 4])
    transitions = rng.normal(size=(3, 2, 2))
    edge_types = rng.integers(3, size=11)
    scores = rng.normal(size=11)
    log_partition, marginals, _ = compute_marginals(
        scores, transitions[edge_types], lengths
    )
    for indices in np.split(np.arange(11), np.cumsum(lengths))[:-1]:
        paths = np.array(list(product([0, 1], repeat=len(indices))))
        weights = np.exp(
            paths @ scores[indices]
            + transitions[edge_types[indices][1:], paths[:, :-1], paths[:, 1:]].sum(
                axis=1
            )
        )
        decoded = LinearChainCRF({}, transitions.tolist()).decode(
            scores[indices].tolist(), edge_types[indices]
        )
        assert decoded == list(paths[weights.argmax()])
        assert marginals[indices] == pytest.approx(weights @ paths / weights.sum())
        log_partition -= np.log(weights.sum())
    assert log_partition == pytest.approx(0)


def test_extraction_accuracy_on_held_out_pages(spark, model):
    pages, texts = zip(*generate_training_pages(300, seed=5))
    actual, expected = (
        {*"\n".join(page_texts).split("\n")}
        for page_texts in (extract_page_texts(spark, model, pages), texts)
    )
    assert len(actual & expected) / len(actual | expected) > 0.97


def test_extracts_article_from_handwritten_layouts(spark, model):
    pages = [
        f"<header><h1>Site</h1>{MENU_HTML}</header><main><article><header><h1>Title</h1></header>{BODY_HTML}"
        f"<footer>Filed under news.</footer></article><section id=comments><article><p>{NOISE}</article></section>"
        f"</main><aside><p>{NOISE}</aside><footer><p>{NOISE}</footer>",
        f"<body class='has-sidebar'><div id=top>{MENU_HTML}</div><div class='CookieBar'><p>{NOISE}<button>OK</button></div>"
        f"<div class='wrap'><div class='story-body'><h1>Title</h1>{BODY_HTML}</div>"
        f"<div class='right-rail'>{NOISE}</div></div>",
        f"<form id=page><table><tr><td>{MENU_HTML}<td><h1>Title</h1>{BODY_HTML}</table><div>&copy; 2020 A site</div></form>",
        f"<article><h1>Title</h1><div class='ad-slot'>{NOISE}</div>{BODY_HTML}"
        f"<form><p>{NOISE}</form><p hidden>Unseen.</article>",
        f"<div class=x1>{MENU_HTML}</div><div class=x2><h1>Title</h1>{BODY_HTML}</div><div class=x3><h3>More</h3>{MENU_HTML}</div>",
        f"<div><div>This site uses cookies.</div>{MENU_HTML}</div><div><div><h1>Title</h1><div>{BODY_HTML}</div></div>"
        f"<div><h3>2 comments</h3><div><b>Reader</b><p>{NOISE}</div><div><b>Guest</b><p>{NOISE}</div></div></div>",
        f"<div>{MENU_HTML}</div><div><div><h1>Title</h1></div><div><p>{FIRST}</div><div><p>Yes.</div><section>"
        f"<h2>Part two</h2><ol><li>one<li>two</ol><div><p>{SECOND}</div></section></div><div><p>{NOISE}</div>",
    ]
    assert extract_page_texts(spark, model, pages) == [
        f"Title\n{FIRST}\nYes.\nPart two\none\ntwo\n{SECOND}"
    ] * len(pages)


def test_extracts_article_with_misleading_or_missing_class_names(spark, model):
    article = f"<h1>Title</h1>{BODY_HTML}"
    nav = f"<nav>{MENU_HTML}</nav>"
    footer = f"<footer><p>{NOISE}</footer>"
    bodies = [
        article,
        f"<article class='post category-social tag-search has-comments'>{article}</article>",
        f"<div class='comments-open'><main class='no-sidebar'>{article}</main></div>",
        f"<div class='content-sidebar-wrap'><div>{article}</div><div class='sidebar'><p>{NOISE}</div></div>",
        f"<div class='post'><div class='post-header'><h1>Title</h1></div><div class='post-body'>{BODY_HTML}</div></div>",
        f"<div id='maincontent'>{article}<div class='adbox'>{NOISE}</div></div><div id='leftsidebar'>{NOISE}</div>",
        f"<cookie-bar>{NOISE}</cookie-bar><article>{article}<amp-ad>{NOISE}</amp-ad><ins class=ad>Go</ins></article>",
        f"<article>{article}<h2>Comments (2)</h2><p>{NOISE}<h4>Guest</h4><p>{NOISE}</article>",
        f"<main><article>{article}</article><div><p>{NOISE}<p>{NOISE}<p>{NOISE}</div></main>",
    ]
    actual = extract_page_texts(spark, model, [nav + body + footer for body in bodies])
    assert actual == [f"Title\n{FIRST}\nYes.\nPart two\none\ntwo\n{SECOND}"] * len(
        bodies
    )


def test_extracts_article_from_page_builder_widget(spark, model):
    page = f"<nav>{MENU_HTML}</nav><main><div class='widget-container'><h1>Title</h1><p>{FIRST}<p>{SECOND}</div></main>"
    assert extract_page_texts(spark, model, [page]) == [f"Title\n{FIRST}\n{SECOND}"]


def test_training_labels_determine_extracted_content(spark):
    layout = "<article><p>{}</article><aside><p>{}</aside>"
    training_rows = [
        (
            layout.format(generate_text(seed, 30), generate_text(-seed, 9)),
            generate_text(-seed, 9),
        )
        for seed in range(1, 9)
    ]
    columns = {"html": "string", "text": "string"}
    aside_model = train_extractor(
        create_df(spark, [*training_rows, (None, ""), ("", "")], columns), max_pages=6
    )
    assert extract_page_texts(spark, aside_model, [layout.format(FIRST, SECOND)]) == [
        SECOND
    ]
    with pytest.raises(ValueError, match="nothing to learn"):
        train_extractor(create_df(spark, [], columns))


def test_extraction_handles_edge_case_rows(spark, model):
    long_text = "\n".join(f"Paragraph {i} \U0001f600." for i in range(20_000))
    long_page = "<article><p>" + long_text.replace("\n", "<p>")
    rows = [
        (1, "a", None),
        (1, "a", None),
        (None, None, ""),
        (2, "b", f"<nav>{MENU_HTML}</nav>"),
        (3, "c", long_page),
    ]
    expected = [(*row[:2], "", 0) for row in rows[:-1]] + [
        (3, "c", long_text, len(long_text))
    ]
    assert_rows(
        extract_text(
            with_conflicting_columns(create_df(spark, rows, PAGE_COLUMNS)), model
        ),
        expected,
    )
    assert extract_text(create_df(spark, [], PAGE_COLUMNS), model).count() == 0


def test_page_texts_on_sample_data(spark, sample):
    expected = []
    for page_id, url, page in read_sample_rows(sample, "pages"):
        fragments = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        blocks = [
            " ".join(html.unescape(re.sub("<br?>", " ", fragment)).split())
            for fragment in fragments
        ]
        text = "\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert_rows(queries.page_texts(spark, sample), expected)
