import random
import time
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stayscope.llm.main_text import (
    PRIOR_WEIGHTS,
    BlockClassifier,
    extract_main_text,
    main_text,
)
from stayscope.llm.min_cut import find_source_side
from tests.comparing import collect_sorted
from tests.llm.corpus import generate_text, table

PAGES_SCHEMA = "page_id long, url string, html string, text string"

# All pages in this file are synthetic.
LONG_SENTENCE = "This sentence is long enough to be taken for a part of an article by its shape alone."
MENU_HTML = (
    "<ul>" + "".join(f'<li><a href="/{n}">Link {n}</a>' for n in range(5)) + "</ul>"
)
TAGS = [
    *"<p> </p> <b> </b> <li> <div> </div> <svg> <td> <a".split(),
    "<i hidden>",
    "<p hidden>",
]
FURNITURE = [
    f"<nav>{MENU_HTML}</nav>",
    f"<header><p>{LONG_SENTENCE}</p></header>",
    f"<footer><p>{LONG_SENTENCE}</footer>",
    f"<aside><article><p>{LONG_SENTENCE}</p></article></aside>",
    f'<div class="left sidebar"><p>{LONG_SENTENCE}</p></div>',
    f"<div id=cookieNotice>{LONG_SENTENCE}</div>",
    f"<div class='ad'>{LONG_SENTENCE}</div>",
    f"<form><label>{LONG_SENTENCE}</label><input value='a>b'><button>Send</button></form>",
    f'<section id="comments"><article><p>{LONG_SENTENCE}</p></article></section>',
    '<script>var end = "</p>" + (1 < 2);</script><style>p > b {color: red}</style>',
    f"<!-- <p>{LONG_SENTENCE}</p> --><p hidden>{LONG_SENTENCE}</p><div style='display: none'><p>{LONG_SENTENCE}</div>",
]


def cut_cost(labels, node_scores, edges) -> int:
    unary_cost = sum(
        abs(score) for score, label in zip(node_scores, labels) if (score > 0) != label
    )
    return unary_cost + sum(
        cost for src, dst, cost in edges if labels[src] != labels[dst]
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    st.lists(
        st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 6)), max_size=14
    ),
)
def test_min_cut_finds_lowest_cost_labelling(node_scores, edges):
    costs = (
        cut_cost(labels, node_scores, edges)
        for labels in product([False, True], repeat=7)
    )
    assert cut_cost(find_source_side(node_scores, edges), node_scores, edges) == min(
        costs
    )


@pytest.mark.parametrize("furniture", FURNITURE)
@pytest.mark.parametrize(
    "container", ["article", "main", "div class='post-body'", "div"]
)
def test_removes_boilerplate_around_and_inside_article(furniture, container):
    article = f"<h1>Title</h1><p>{LONG_SENTENCE}</p>{furniture}<p>Short.</p><p>{LONG_SENTENCE}</p>"
    page_header = "<title>Site</title><header><h1>Site</h1></header>"
    html = f"{page_header}{furniture}<{container}>{article}</{container.split()[0]}>{furniture}"

    assert main_text(html) == f"Title {LONG_SENTENCE} Short. {LONG_SENTENCE}"


@pytest.mark.parametrize(
    "wrapper", ["div class='sidebar-right'", "article class='comments-open'"]
)
def test_keeps_article_inside_wrapper_with_boilerplate_class_name(wrapper):
    article = f"<h1>Title</h1>{f'<p>{LONG_SENTENCE}</p>' * 3}<div class=sidebar><p>{LONG_SENTENCE}</p></div>"
    html = f"{MENU_HTML}<{wrapper}>{article}</{wrapper.split()[0]}><footer><p>{LONG_SENTENCE}</footer>"

    assert main_text(html) == f"Title {LONG_SENTENCE} {LONG_SENTENCE} {LONG_SENTENCE}"


def test_boilerplate_only_page_returns_empty_text():
    assert main_text("".join(FURNITURE)) == ""
    assert main_text(f"<header><h1>Site</h1><p>{LONG_SENTENCE}</p></header>") == ""
    assert (
        main_text(
            f"<div class=comments><h3>Title</h3><p>{LONG_SENTENCE}<p>{LONG_SENTENCE}</div>"
        )
        == ""
    )


@pytest.mark.parametrize(
    "title", ["Comments", "12 replies", "Responses (3)", "Related stories"]
)
def test_detects_unmarked_comment_sections_by_heading_except_inside_article(title):
    story = f"<h1>Title</h1><p>{LONG_SENTENCE}</p>"
    comments = f"<h2>{title}</h2><div><p>No. {LONG_SENTENCE}</div>"

    assert (
        main_text(f"<div>{story}</div><div>{comments}</div>")
        == f"Title {LONG_SENTENCE}"
    )
    assert (
        main_text(f"<main><div>{comments}</div>{story}</main>")
        == f"Title {LONG_SENTENCE}"
    )
    assert (
        main_text(f"<main>{story}{comments}<h2>Next</h2></main>")
        == f"Title {LONG_SENTENCE} Next"
    )
    assert (
        main_text(f"<article>{story}{comments}</article>")
        == f"Title {LONG_SENTENCE} {title} No. {LONG_SENTENCE}"
    )


def test_classifies_ambiguous_block_by_its_neighbours():
    ambiguous_block = "<div>Nothing tells what this line is</div>"
    links = '<div><a href="/">Home</a></div>'
    prose_page = f"{MENU_HTML}<div><p>{LONG_SENTENCE}</p>{ambiguous_block}<p>{LONG_SENTENCE}</p></div>{MENU_HTML}"

    assert main_text(prose_page).count("Nothing") == 1
    assert (
        main_text(
            f"<div>{links}{ambiguous_block}{links}</div><div><p>{LONG_SENTENCE}</p></div>"
        )
        == LONG_SENTENCE
    )


@pytest.mark.parametrize(
    ("inner", "text"),
    [
        (
            "<p>a &amp; b &lt;i&gt; &#233;&#x1F600; &amp;amp; R&D",
            "a & b <i> é😀 &amp; R&D",
        ),
        (
            "<p> un<b>bro</b>ken \n\t words<br>next</p><p> </p><P>last",
            "unbroken words next last",
        ),
        (
            "<p><b>never closed<br><p>second</b> part</p></span></div>",
            "never closed second part",
        ),
        ("<ul><li>one<li>two</ul><table><tr><td>1<td>2</table>", "one two 1 2"),
        (
            "<p>1 < 2 and 3 > 2, <a href='x'>only a link</a>",
            "1 < 2 and 3 > 2, only a link",
        ),
        ("<header><h1>Headline</h1><p>Share this</header><p>Body", "Headline Body"),
        (
            "<p>an <svg><path d='M0'/><text>icon</text></svg>inline picture",
            "an inline picture",
        ),
    ],
)
def test_decodes_entities_and_normalises_whitespace_like_a_browser(inner, text):
    assert (
        main_text(
            f"<body class=has-sidebar><form><article>{inner}</article></form>tail"
        )
        == text
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(TAGS)))
def test_malformed_html_does_not_raise(tags):
    assert isinstance(main_text(" x ".join(tags)), str)


@pytest.mark.parametrize(
    "part",
    [
        "<div>x",
        "<b>",
        "</i>",
        "<a b='",
        "<!--",
        "<",
        "&#99999",
        "9",
        "<p>Text.<li><a>link</a>",
    ],
)
def test_parses_pathological_html_in_linear_time(part):
    start_time = time.process_time()
    main_text("<i><div>" + "<b>" * 20_000 + "&#" + part * 40_000)
    assert time.process_time() - start_time < 10


def test_extracts_full_article_for_every_row(spark):
    long_text = generate_text(random.Random(0), 300_000)
    htmls = [
        None,
        "",
        FURNITURE[0],
        "<article>é😀</article>",
        f"<article><p>{long_text}</article>",
    ]
    input_rows = [(page_id, None, html, "old") for page_id, html in enumerate(htmls)]
    pages = table(
        spark,
        [*input_rows, input_rows[3], (None, "u", LONG_SENTENCE, None)],
        PAGES_SCHEMA,
    )

    result_df = extract_main_text(pages, BlockClassifier.fit(pages))

    assert collect_sorted(result_df.select("page_id", "text", "n_chars")) == [
        (None, LONG_SENTENCE, len(LONG_SENTENCE)),
        *((page_id, "", 0) for page_id in range(3)),
        *[(3, "é😀", 2)] * 2,
        (4, long_text, len(long_text)),
    ]


def test_classifier_learns_from_pages_with_semantic_markup(spark):
    recipe_html = "<ol><li>Stir well<li>Bake it</ol>"
    training_rows = [
        (n, None, f"<div>Banner {n}</div><article>{recipe_html}</article>")
        for n in range(30)
    ]
    empty_df = table(spark, [], PAGES_SCHEMA)

    classifier = BlockClassifier.fit(
        table(spark, training_rows, PAGES_SCHEMA), sample_pages=10
    )

    assert (main_text(recipe_html), main_text(recipe_html, classifier)) == (
        "",
        "Stir well Bake it",
    )
    assert BlockClassifier.fit(empty_df).weights == tuple(PRIOR_WEIGHTS.values())
    assert extract_main_text(empty_df).collect() == []
