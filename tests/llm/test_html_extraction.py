from collections import Counter
from itertools import compress, pairwise, product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import prose, rows_of, with_conflicting_columns
from tillbook.llm.crf import ChainCrf, compute_marginals
from tillbook.llm.html_blocks import extract_block_features, parse_blocks
from tillbook.llm.html_extraction import (
    synthesize_labelled_pages,
    extract_main_text,
    train_extractor,
)
from tillbook.session import create_local_df

TITLE = "Harbour reopens"
FIRST = prose(1, 70)
SHORT = "It was over."
SECOND = prose(2, 45)
OTHER, LONG_OTHER = prose(3, 18), prose(4, 95)
BODY = f"<p>{FIRST}</p><p>{SHORT}</p><p>{SECOND}</p>"
MENU = (
    "<ul>"
    + "".join(
        f'<li><a href="/{name}">{name}</a></li>'
        for name in ("Home", "News", "About us")
    )
    + "</ul>"
)
MARKUP_FRAGMENTS = "< > </ <! <![ ]> <!-- --> <? &# &#x ; p li td h1 a svg title nav class= ' 9999999".split()

# Hand-written page layouts held out from training. Each contains the same article.
LAYOUTS = {
    "semantic": f"""<header><h1><a href="/">Daily</a></h1><p>{OTHER}</p></header><nav>{MENU}</nav>
        <main><article><h1>{TITLE}</h1>{BODY}</article><section id="comments"><h2>Comments</h2><p>{LONG_OTHER}</p>
        </section></main><aside><p>{LONG_OTHER}</p></aside><footer>{OTHER}</footer>""",
    "classes": f"""<div id="top">{MENU}</div><div class="cookieBar">{OTHER}<button>OK</button></div><div id="page">
        <div class="post-body"><h1>{TITLE}</h1>{BODY}</div><div id="sidebar"><h3>More</h3><p>{LONG_OTHER}</p></div>
        </div><div id="footer"><p>{OTHER}</p></div>""",
    "clutter within the article": f"""<article><header><h1>{TITLE}</h1></header><p>{FIRST}</p>
        <div class="ad-slot">{OTHER}</div><p>{SHORT}</p><aside><p>{LONG_OTHER}</p></aside><p>{SECOND}</p>
        <form><label>Your mail</label><input><button>Send</button></form><footer>{OTHER}</footer>
        <section class="comments"><article><p>{LONG_OTHER}</p></article></section></article>""",
    "more comments than article": f"""<div class="content"><h1>{TITLE}</h1>{BODY}</div>
        <div id="comments"><h2>Replies</h2>
        {f'<div class="comment"><b>Someone</b><div class="content"><p>{LONG_OTHER}</p></div></div>' * 12}</div>""",
    "unnamed neighbours": f"""<div class="x1">{OTHER}</div><article><h1>{TITLE}</h1>{BODY}</article>
        <section><h3>Readers</h3><div><p>{LONG_OTHER}</p></div></section><div class="x2">{OTHER}</div>""",
    "no names": f"""<div>{MENU}</div><div><h1>{TITLE}</h1>{BODY}</div><div>{MENU}</div><div>© {OTHER}</div>""",
    "no names, with comments": f"""<div class="a1">{MENU}</div><div class="a2">{OTHER}</div><div class="a3">
        <div class="a4"><h1>{TITLE}</h1>{BODY}</div><div class="a5"><h3>2 answers</h3>
        {f'<div><span>Someone</span><p>{OTHER}</p></div>' * 2}</div></div><div class="a6">{OTHER}</div>""",
    "table": f"""<table><tr><td colspan=2><a href="/">Daily</a><tr><td>{MENU}<td><h1>{TITLE}</h1>{BODY}
        <tr><td colspan=2>© Daily. All rights reserved.</table>""",
    "wrapped in a form": f"""<form id="page"><div class="has-sidebar"><nav>{MENU}</nav><div role="main"><h1>{TITLE}</h1>
        {BODY}</div><aside>{OTHER}</aside></div></form>""",
    "bare": f"<h1>{TITLE}</h1>{BODY}",
    "paragraphs as divs": f"""<div class="menu">{MENU}</div><div id="story"><h2>{TITLE}</h2>
        {BODY.replace("p>", "div>")}</div><div class="foot">{OTHER}</div>""",
}


def pages(spark, html_docs):
    return create_local_df(spark, [(html,) for html in html_docs], "html string")


@pytest.fixture(scope="module")
def model(spark):
    crawl_df = pages(
        spark, [None, "", *(f"<p>{prose(seed, 300, 'south')}" for seed in range(8))]
    )
    return train_extractor(synthesize_labelled_pages(crawl_df))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layout(model, layout):
    blocks = parse_blocks(
        f"<html><head><title>{TITLE}</title></head><body>{LAYOUTS[layout]}</body></html>"
    )
    article_blocks = compress(blocks, model.decode(extract_block_features(blocks)))
    assert [block.text for block in article_blocks] == [TITLE, FIRST, SHORT, SECOND]


def test_parses_blocks_from_malformed_html():
    html = """<title>no</title><script>var a = "</p><p>no";</script><style>p {}</style><!-- <p>no --><![no]>
        <P>Caf&eacute;  &amp;amp; <b>b</b>old\n&#x41;<br>next</i><p>1 < 2</div><svg><svg/><text>no</text></svg>
        <ul><li>one<li>two</ul>tail &copy"""
    assert [block.text for block in parse_blocks(html)] == [
        "Café &amp; bold A next",
        "1 < 2",
        "one",
        "two",
        "tail ©",
    ]


def test_unclosed_link_ends_with_enclosing_block():
    assert [
        block.link_share
        for block in parse_blocks('<div><a href="/"><p>in</p></div><p>out')
    ] == [1, 0]


@pytest.mark.parametrize("opening", ["<a ", '<p x="', "<!--", "</"])
def test_drops_unterminated_markup(opening):
    assert [block.text for block in parse_blocks("<p>text" + opening * 50_000)] == [
        "text"
    ]


def test_handles_oversized_character_references():
    assert [
        block.text for block in parse_blocks(f"a&#{'9' * 5000};b &#{'0' * 5000}65;")
    ] == ["a\ufffdb A"]


@given(st.lists(st.sampled_from(MARKUP_FRAGMENTS)))
def test_handles_arbitrary_malformed_markup(fragments):
    for separator in ("", " "):
        blocks = parse_blocks(separator.join(fragments))
        assert len(list(extract_block_features(blocks))) == len(blocks)


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    for length in [1, 2, 3, 4, 5, 6] * 5:
        scores, transitions = rng.normal(0, 2, length), rng.normal(0, 2, (2, 2))
        paths = np.array(list(product((0, 1), repeat=length)))
        path_weights = np.exp(
            [
                scores @ path + sum(transitions[step] for step in pairwise(path))
                for path in paths
            ]
        )
        crf = ChainCrf(
            {str(i): score for i, score in enumerate(scores.tolist())},
            transitions.tolist(),
        )
        assert (
            crf.decode([str(i)] for i in range(length))
            == paths[path_weights.argmax()].tolist()
        )
        marginals, _ = compute_marginals(
            scores, transitions, [np.array([i]) for i in range(1, length)]
        )
        assert marginals == pytest.approx(path_weights @ paths / path_weights.sum())


def test_handles_edge_case_pages(spark, model):
    long_page = f"<article>{f'<p>{FIRST}' * 3000}"
    deep_page = f"<main>{'<div>' * 20_000}<p>{FIRST}"
    html_docs = [
        None,
        "",
        "<script>only()",
        f"<nav>{MENU}</nav>",
        f"<p>{FIRST}",
        f"<p>{FIRST}",
        deep_page,
        long_page,
    ]
    result = extract_main_text(
        with_conflicting_columns(pages(spark, html_docs), "text"), model
    )
    assert rows_of(result, "text") == Counter(
        {("",): 4, (FIRST,): 3, ("\n".join([FIRST] * 3000),): 1}
    )
    empty_df = pages(spark, [])
    assert (
        extract_main_text(
            empty_df, train_extractor(synthesize_labelled_pages(empty_df))
        ).collect()
        == []
    )


def test_training_labels_determine_extracted_text(spark):
    rows = [
        (
            f"<article>{prose(seed, 30)}</article><aside>note {seed}</aside>",
            f"note {seed}",
        )
        for seed in range(20)
    ]
    aside_model = train_extractor(
        create_local_df(
            spark, [*rows, (None, ""), ("<p>x", None)], "html string, main_text string"
        )
    )
    result = extract_main_text(
        pages(spark, [f"<article>{FIRST}</article><aside>in the margin</aside>"]),
        aside_model,
    )
    assert rows_of(result, "text") == {("in the margin",): 1}
