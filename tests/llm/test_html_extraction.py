"""Test main text extraction on a synthetic article in many layouts, and on malformed and edge-case pages."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ratelane.llm.html_extraction import extract_main_text, with_main_text
from tests.llm.corpora import assert_extra_columns_preserved, documents, generate_text


def line(seed: int, n_words: int) -> str:
    return " ".join(generate_text(seed, n_words).split())


BLOCKS = [line(1, 120), "Short.", line(2, 60), line(3, 8), line(4, 90), "The end."]
HEADLINE = "<h1>A headline</h1>"
PARAGRAPHS = "\n".join(f"<p>{block}</p>" for block in BLOCKS)
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{line(n, 3)}</a></li>' for n in range(8))
    + "</ul>"
)
NOTE = line(5, 25)
# Synthetic user comments.
COMMENTS = "".join(
    f'<div><div><a href="/u">user{n}</a></div><p>{line(n, 25)}</p></div>'
    for n in range(10, 16)
)
LONG_COMMENTS = {
    "named first": "".join(
        f"<div><b>user{n}</b><p>{line(n, 400)}</p></div>" for n in range(3)
    ),
    "dated last": "".join(
        f"<div><p>{line(n, 400)}</p><span>2024-03-0{n + 1}</span></div>"
        for n in range(3)
    ),
    "in one line": "".join(
        f'<div><p><a href="/u">user{n}</a>: {line(n, 400)}</p></div>' for n in range(3)
    ),
    "as teasers": "".join(
        f'<div><h4><a href="/t">{line(n, 5)}</a></h4><p>{line(n, 400)}</p></div>'
        for n in range(3)
    ),
}
LAYOUTS = {
    **{
        f"unnamed remarks {kind}": f"<article>{HEADLINE}{PARAGRAPHS}<div><h3>Voices</h3>{comments}</div></article>"
        for kind, comments in LONG_COMMENTS.items()
    },
    "remarks after a heading": f"<article>{HEADLINE}{PARAGRAPHS}<h2>Comments</h2><p>{NOTE}</p></article>",
    "layout named after its sidebar": f"""<div class="layout sidebar-left"><div class="post">{HEADLINE}{PARAGRAPHS}
        </div><div class="sidebar"><p>{NOTE}</p></div></div><footer>{line(9, 900)}</footer>""",
    "unnamed notice": f"{HEADLINE}{PARAGRAPHS}<div><p>{line(9, 300)}</p><button>Agree</button></div>",
    "semantic": f"""<header><h1>Site</h1><nav>{LINKS}</nav></header><main><article><header>{HEADLINE}</header>
        {PARAGRAPHS}<aside>{NOTE}</aside><div class="ad-slot">{NOTE}</div><footer>{NOTE}</footer></article>
        <section id="comments"><article><p>{line(6, 900)}</p></article></section></main><footer>{NOTE}</footer>""",
    "named": f"""<div id="cookieNotice"><p>{NOTE}</p></div><div class="menu">{LINKS}</div><div class="page has-sidebar">
        <div class="post tag-social">{HEADLINE}{PARAGRAPHS}</div><div class="sidebar"><p>{line(7, 300)}</p></div></div>
        <form><p>{NOTE}</p><input><button>Send</button></form><div role="contentinfo">{NOTE}</div>""",
    "unnamed": f"""<div>{LINKS}</div><div><div>{HEADLINE}{PARAGRAPHS}</div><div><h3>More</h3>{LINKS}<p>{NOTE}</p></div>
        <div><h3>Remarks</h3>{COMMENTS}</div></div><div>{NOTE}</div>""",
    "many remarks": f"<div>{HEADLINE}{PARAGRAPHS}</div><div>{f'<p>{line(8, 60)}</p>' * 9}</div>",
    "remarks within": f"<article>{HEADLINE}{PARAGRAPHS}<div><h2>6 Comments</h2>{COMMENTS}</div></article>",
    "table": f"<table><tr><td>{LINKS}<td>{HEADLINE}{PARAGRAPHS}<td>{NOTE}{LINKS}<tr><td>{NOTE}</table>",
    "bare": f"{LINKS}{HEADLINE}{PARAGRAPHS}{LINKS}",
    "headline apart": f"<div>{LINKS}</div><div>{HEADLINE}<div>{PARAGRAPHS}</div></div><div>{NOTE}</div>",
    "divs for paragraphs": f"<div>{LINKS}</div><div>{HEADLINE}{PARAGRAPHS.replace('p>', 'div>')}</div><p>{NOTE}",
    "unclosed": f"<nav>{LINKS.replace('</li>', '')}</nav><div>{HEADLINE}{PARAGRAPHS.replace('</p>', '<b><br>')}",
    "sections": f"{LINKS}<div>{HEADLINE}"
    + "".join(
        f"<section><p>{first}</p><p>{second}</p></section>"
        for first, second in zip(BLOCKS[::2], BLOCKS[1::2])
    ),
    "inside a form": f"<form>{LINKS}<div>{HEADLINE}{PARAGRAPHS}<p hidden>{NOTE}</p></div></form>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    head = '<head><title>Title</title><style>p{}</style><script>var a = "</p>";</script></head>'
    page = f"<!DOCTYPE html><html>{head}<body>{LAYOUTS[layout]}</body></html>"
    assert extract_main_text(page).split("\n") == ["A headline", *BLOCKS]


def test_finds_short_article_by_title_prefix():
    title = "<title>Brief | The name of a site</title>"
    page = f"{title}<div><p>{line(1, 40)}</p><p>{NOTE}</p></div><div><div><b>Brief</b></div><p>{line(2, 30)}</p></div>"
    assert extract_main_text(page).split("\n") == ["Brief", line(2, 30)]


@pytest.mark.parametrize(
    "part, after",
    [
        ("<li><b>{}</b><p>{}</p></li>", []),
        ("<section><h2>{}</h2><p>{}</p></section>", []),
        ("<tr><td>{}</td><td>{}</td></tr>", []),
        ("<div><b>{}</b><p>{}</p><button>Copy</button></div>", ["The end."]),
    ],
)
def test_labelled_article_sections_are_not_classified_as_comments(part, after):
    sections = (
        part.format("Causes", BLOCKS[2])
        + part.format("Responses", BLOCKS[4])
        + "".join(after)
    )
    actual = extract_main_text(
        f"<article>{HEADLINE}<p>{BLOCKS[0]}</p>{sections}</article>"
    ).split("\n")
    assert actual == [
        "A headline",
        BLOCKS[0],
        "Causes",
        BLOCKS[2],
        "Responses",
        BLOCKS[4],
        *after,
    ]


def test_keeps_user_posts_when_page_has_no_article():
    assert line(2, 400) in extract_main_text(
        f"{LINKS}<div>{HEADLINE}{LONG_COMMENTS['named first']}</div>"
    ).split("\n")


@pytest.mark.parametrize(
    "html, text",
    [
        (
            "<p> a&amp;b &lt;i&gt;\n\t caf&eacute; &#x1F600; un<b>bro</b>ken <a href=x>link</a></p>",
            None,
        ),
        (
            "a&b &lt;i> café<!-- x --> 😀<svg><title>icon</title></svg> un<![odd]>broken link<a hre",
            None,
        ),
        (
            "<title>Only</title><article><header><h1>Only</h1></header></article><p>elsewhere",
            "Only\nelsewhere",
        ),
        ("<nav>only a menu</nav><script>unclosed", ""),
    ],
)
def test_handles_entities_whitespace_and_malformed_markup(html, text):
    assert extract_main_text(html) == (
        "a&b <i> café 😀 unbroken link" if text is None else text
    )


MARKUP = "<p> </p> <div> </div> <article> <header> <li> <td> <h1> <svg> </svg> <main> <br/> <![ <!-- < & &#x0; word"
FRAGMENTS = [*MARKUP.split(), "<a href=x>", "</a>", "<p hidden>"]


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join))
def test_arbitrary_markup_produces_trimmed_lines(html):
    text = extract_main_text(html)
    assert not text or all(
        block and block == " ".join(block.split()) for block in text.split("\n")
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    long_text = "\n".join(line(seed, 30) for seed in range(3000))
    expected = {
        None: "",
        "": "",
        "<div>" * 20_000 + "deep": "deep",
        "<p>" + long_text.replace("\n", "<p>"): long_text,
    }
    pages = documents(
        spark, [(html,) for html in expected] * 2, "html string"
    ).withColumn("text", F.lit(1))
    rows = with_main_text(pages).collect()
    assert len(rows) == 8 and all(row.text == expected[row.html] for row in rows)
    assert_extra_columns_preserved(rows)
    assert with_main_text(pages.limit(0)).collect() == []
