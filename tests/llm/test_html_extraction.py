"""Test main text extraction on synthetic pages, and the minimum cut against brute force."""

import html
import re
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from reviewlens.llm.html_extraction import extract_main_text, main_text
from reviewlens.llm.minimum_cut import find_min_cut_source_side
from reviewlens.llm.queries import extract_page_texts
from tests.llm.corpora import generate_text, read_sample_rows, with_conflicting_columns

FIRST = generate_text(1, 40)
SECOND = generate_text(2, 30)
OTHER = generate_text(3, 60)
MENU_HTML = "".join(f"<li><a href='/{n}'>Section {n}</a>" for n in range(6))
ARTICLE_HTML = f"<p>{FIRST}<p>Yes.<p>{SECOND}</p>"
COMMENTS_HTML = f"<div><div>reader</div><p>{OTHER}</p></div>" * 4

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav><ul>{MENU_HTML}</ul></nav></header><main><article>
        <header><h1>Title</h1></header>{ARTICLE_HTML}<footer>{OTHER}</footer></article>
        <section id=comments><article><p>{OTHER * 9}</article></section></main>
        <aside><article><p>{OTHER}</article></aside><form><p>{OTHER}</p></form>""",
    "named": f"""<body class="has-sidebar"><div id=cookieNotice><p>{OTHER}</div>
        <div class=post><div class=post-header><h1>Title</h1></div><div class=post-body>{ARTICLE_HTML}
        </div></div><div class=sidebar><p>{OTHER}</div><div class=comment-list>{COMMENTS_HTML}</div>""",
    "nameless": f"""<div><ul>{MENU_HTML}</ul></div><div><div><h1>Title</h1>{ARTICLE_HTML}</div>
        <div>{COMMENTS_HTML}</div></div><div>© Site. All rights reserved.</div>""",
    "nested": f"<div><h1>Title</h1>{ARTICLE_HTML}<div>{COMMENTS_HTML}</div></div>",
    "beside": f"<main><article><h1>Title</h1>{ARTICLE_HTML}</article><div>{COMMENTS_HTML}</div></main>",
    "table": f"<table><tr><td><ul>{MENU_HTML}</ul><td><h1>Title</h1>{ARTICLE_HTML}<tr><td>© Site</table>",
    "wrapped": f"<form><nav>{MENU_HTML}</nav><div><h1>Title</h1>{ARTICLE_HTML}</div></form>",
    "interrupted": f"""<article><h1>Title</h1><p>{FIRST}</p><div class="ad">{OTHER}</div><p>Yes.</p>
        <p hidden>{OTHER}<p>{SECOND}</p><ul>{MENU_HTML}</ul><button>Print</button></article>""",
    "breaks": f"<ul>{MENU_HTML}</ul><h1>Title</h1><div>{FIRST}<br><br>Yes.<br> <br>{SECOND}</div>",
    "boxed_paragraphs": f"""<div><h1>Title</h1><div><p>{FIRST}</div><div><p>Yes.</div>
        <div><p>{SECOND}</div></div><div>{COMMENTS_HTML}</div>""",
    "lead": f"<div><div><h1>Title</h1><p>{FIRST}</div><div><p>Yes.<p>{SECOND}</div></div>",
    "halves": f"""<div><h1>Title</h1><div class=x1><p>{FIRST}<p>Yes.</div>
        <div class=ad>{OTHER}</div><div class=x2><p>{SECOND}</div></div>""",
    "masthead": f"""<div><h1>Site</h1><ul>{MENU_HTML}</ul></div><div><h2>Title</h2>{ARTICLE_HTML}</div>
        <div>{COMMENTS_HTML * 9}</div>""",
    "titled": f"""<title>Title | Site</title><div><h2>About us</h2><p>{OTHER}</div>
        <div><h2>Title</h2>{ARTICLE_HTML}</div>""",
    "announced": f"<article><h1>Title</h1>{ARTICLE_HTML}<section><h3>3 Comments</h3><p>{OTHER}</section>",
    "replies": f"<article><h1>Title</h1>{ARTICLE_HTML}<section>"
    + f"<article><p>{OTHER}</article>" * 2,
    "teasers": f"<div><h1>Title</h1>{ARTICLE_HTML}</div><div><article><p>{SECOND}</article></div>",
    "thread_in_main": f"<main><div><h1>Title</h1>{ARTICLE_HTML}</div><div>{COMMENTS_HTML}</div></main>",
    "inline_adverts": f"""<article><h1>Title</h1><p>{FIRST}<span class=ad>{OTHER}</span><p>Yes.</p>
        <div aria-label=Advertisement><p>{OTHER}</div><p>{SECOND}</article>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert main_text(LAYOUTS[layout]).split("\n") == ["Title", FIRST, "Yes.", SECOND]


def test_labelled_article_steps_are_not_classified_as_comments():
    steps_html = "".join(f"<li><div>Step {number}</div><p>{OTHER}" for number in (1, 2))
    step_lines = ["Step 1", OTHER, "Step 2", OTHER]
    extracted_text = main_text(
        f"<article><h1>Title</h1><p>{FIRST}<ol>{steps_html}</ol><p>{SECOND}"
    )
    assert extracted_text.split("\n") == ["Title", FIRST, *step_lines, SECOND]
    assert main_text(f"<article><h1>Title</h1><ol>{steps_html}</ol>").split("\n") == [
        "Title",
        *step_lines,
    ]


def test_link_block_is_dropped_alone_but_kept_between_content_blocks():
    link = "<p><a href=/source>Source</a></p>"
    assert main_text(f"<article>{link}</article>") == ""
    assert (
        main_text(f"<article><p>{FIRST}{link}<p>{SECOND}")
        == f"{FIRST}\nSource\n{SECOND}"
    )


def test_strips_markup_decodes_entities_and_normalizes_whitespace():
    page = """<title>no</title><script>x = "</p>"</script><article><p title="a > b">
        fish &amp;amp;\tch<b>ip</b>s<br>&#233;&nbsp;1 < 2
        <!-- <p>no --></i></div><p>&lt;p&gt;<span"""
    assert main_text(page) == "fish &amp; chips é 1 < 2\n<p>"


@given(
    st.lists(
        st.sampled_from(
            [*"<>/='\" a", "<p>", "</p>", "<li>", "<svg>", "<br>", "&#", "<!--"]
        )
    )
)
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    assert all(
        line == " ".join(line.split())
        for line in main_text("".join(fragments)).split("\n")
    )


@given(
    st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    st.lists(
        st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 6)), max_size=14
    ),
)
def test_min_cut_matches_brute_force(terminals, edges):
    def cost(labels):
        unary_cost = sum(
            abs(weight)
            for weight, label in zip(terminals, labels)
            if (weight > 0) != label
        )
        return unary_cost + sum(
            capacity for u, v, capacity in edges if labels[u] != labels[v]
        ), sum(labels)

    assert cost(find_min_cut_source_side(terminals, edges)) == min(
        map(cost, product([False, True], repeat=7))
    )


def test_extracts_article_text_from_sample_pages(spark, sample_folder):
    expected = set()
    for page_id, url, markup in read_sample_rows(
        sample_folder, "pages", "page_id", "url", "html"
    ):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.add((page_id, url, text, len(text)))
    assert (
        set(map(tuple, extract_page_texts(spark, sample_folder).collect())) == expected
    )


def test_handles_edge_case_pages_and_empty_input(spark):
    expected = {
        None: "",
        "": "",
        "plain text": "plain text",
        "<div>" * 20_000 + "deep": "deep",
        "<p>line" * 20_000: "\n".join(["line"] * 20_000),
        f"&#{'9' * 5000};": "�",
    }
    pages_df = with_conflicting_columns(
        spark.createDataFrame([(page,) for page in expected] * 2, "html string")
    )
    actual = extract_main_text(pages_df).collect()
    assert len(actual) == 12 and all(row.text == expected[row.html] for row in actual)
    assert extract_main_text(pages_df.limit(0)).collect() == []
