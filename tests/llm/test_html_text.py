import html
import random
import re
from collections import Counter

import pytest

from skyledger.llm import queries
from skyledger.llm.html_text import extract_text, extract_main_text
from tests.llm.corpus import (
    count_value_combinations,
    query_duckdb,
    preserves_extra_columns,
    generate_text,
    table,
)

ONE = generate_text(1, 40)
TWO = generate_text(2, 30)
OTHER = generate_text(3, 25)
LINKS = "".join(f'<li><a href="/{n}">Section number {n}</a>' for n in range(8))
BODY = f"<h1>Title</h1><p>{ONE}</p><p>{TWO}</p><p>End.</p>"

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><p>{OTHER}</p></header><nav><ul>{LINKS}</ul></nav>
        <main><article><header><h1>Title</h1></header><p>{ONE}<aside>{OTHER}</aside><p>{TWO}
        <div><p>End.</div><footer>{OTHER}</footer><article><p>{OTHER}</p></article></article></main>
        <form><p>{OTHER}</p></form>""",
    "named": f"""<body class="sidebar-left"><div class="cookieNotice">{OTHER}</div>
        <div class="content-sidebar-wrap"><div class="post tag-cookies"><h1>Title</h1><p>{ONE}</p>
        <div class="ad-slot">{OTHER}</div><p>{TWO}<span class="share">Share</span></p><p>End.</p>
        </div><div id="sidebar">{OTHER}</div></div>
        <div id="comments"><p>{generate_text(4, 900)}</p></div>""",
    "unnamed": f"""<div>{OTHER}</div><div><ul>{LINKS}</ul></div><div><div>{BODY}</div>
        <div><h3>Replies</h3><div><p>{generate_text(5, 150)}</p></div><div><p>{OTHER}</p></div></div></div>
        <div>All rights reserved by the owners of this site since the beginning of time.</div>""",
    "table": f"""<table><tr><td><ul>{LINKS}</ul><td>{BODY}<td>{OTHER}<tr><td>{OTHER}</table>""",
    "one form": f"<form><div><ul>{LINKS}</ul></div><div>{BODY}</div></form>",
    "split": f"""<div><h1>Title</h1></div><div class="text"><p>{ONE}</p></div><div><ul>{LINKS}</ul>
        </div><div class="text"><p>{TWO}</p><p>End.</p></div><div class="x"><p>{OTHER}</p></div>""",
    "flat": f"<p>{OTHER}</p>{BODY}<div>{OTHER}</div><div>All rights reserved.</div>",
    "boxes": f"""<div class="a">{OTHER}</div><h1>Title</h1><div>{ONE}</div><div>{TWO}</div>
        <div>End.</div><div class="b">{OTHER}</div>""",
    "wrapped": f"""<div><h1>Title</h1><div><p>{ONE}</p></div><div><p>{TWO}</p></div>
        <div><p>End.</p></div></div><div><h3>About</h3><p>{OTHER}</p></div>""",
    "sections": f"""<div><h1>Title</h1><p>{ONE}</p><div><h2>{TWO}</h2><p>End.</p></div>
        <div><p>A reader</p><p>{OTHER}</p></div></div>""",
    "breaks": f"<div><h1>Title</h1>{ONE.replace(' ', '<br>', 2)}<br> <BR/>{TWO}<hr>End.</div>",
    "hidden": f"""<title>{OTHER}</title><style>p {{}}</style><script>s = "<p>{OTHER}"</script>
        <!-- <p>{OTHER}</p> -->{BODY}<p hidden>{OTHER}</p><p style="display: none">{OTHER}""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_layout(layout):
    assert extract_main_text(LAYOUTS[layout]) == f"Title\n\n{ONE}\n\n{TWO}\n\nEnd."


OPENING = f"<h1>Title</h1><p>{ONE}</p>"
REST = f"<p>{TWO}</p><p>End.</p>"
BOILERPLATE_LOOKALIKES = {
    "topic in an id": f'<article>{OPENING}<section id="social-history">{REST}</section></article>',
    "related work": f"""<article>{OPENING}<div id="related-work"><h2>{TWO}</h2><p>End.</p></div>
        <section class="related-posts"><h2>More</h2><p>{OTHER}</p></section></article>""",
    "discussion": f"""<article>{OPENING}<section id="discussion"><h2>{TWO}</h2>End.</section>
        <section id="comments-17b"><h2>Comments</h2><p>{OTHER}</p></section></article>""",
    "open comments": f'<h1>Title</h1><article class="post comments-open"><p>{ONE}{REST}</article>',
    "doubtful wrapper": f'<h1>Title</h1><div class="text-beside-sidebar"><p>{ONE}{REST}</div>',
    "form": f"<p>Skip this</p><form><ul>{LINKS}</ul><h2>Title</h2><p>{ONE}{REST}</form>",
    "nothing else": f'<nav>{OTHER}</nav><div id="sidebar"><h2>Title</h2><p>{ONE}{REST}</div>',
    "title block": f"<article><header><h2>Title</h2></header><p>{ONE}{REST}</article>",
    "linked title": f'<ul>{LINKS}</ul><div><h2><a href="/1">Title</a></h2><p>{ONE}{REST}</div>',
    "linked heading": f'<div>{OPENING}<h2><a href="#s">{TWO}</a></h2><p>End.</p></div>',
    "linked paragraph": f'<div>{OPENING}<p><a href="/">{TWO}</a></p><p>End.</p></div>',
    "linked end": f'<article>{OPENING}<p>{TWO}<p><a href="/">End.</a></article><ul>{LINKS}</ul>',
    "marked word": f'{OPENING}<p>{TWO}</p><p><span class="search-hit">End</span>.</p>',
}


@pytest.mark.parametrize("case", BOILERPLATE_LOOKALIKES)
def test_keeps_article_text_resembling_boilerplate(case):
    assert (
        extract_main_text(BOILERPLATE_LOOKALIKES[case])
        == f"Title\n\n{ONE}\n\n{TWO}\n\nEnd."
    )


@pytest.mark.parametrize("seed", range(60))
def test_extracts_article_from_randomized_page(seed):
    rng = random.Random(seed)
    boilerplate = [
        f"<nav><ul>{LINKS}</ul></nav>",
        f'<div class="ad-leaderboard">{OTHER}</div>',
        f"<aside><h3>More</h3><p>{OTHER}</p></aside>",
        f'<div id="comments"><p>{generate_text(6, 700)}</p><p>{OTHER}</p></div>',
        f"<form><h3>Sign up</h3><p>{OTHER}</p></form>",
        f"<script>{OTHER}</script>",
    ]
    templates = [
        "<p>{}</p>",
        "<p><b>{}</b>",
        "<h3>{}</h3>",
        "<blockquote>{}</blockquote>",
    ]
    templates += [
        "<ul><li>{}</ul>",
        '<p><a href="/">{}</a></p>',
        '<p id="search-method">{}</p>',
    ]
    blocks = [
        generate_text(100 * seed + i, rng.randint(1, 60))
        for i in range(rng.randint(0, 8))
    ]
    middle = (
        rng.choice(templates).format(block) + rng.choice([*boilerplate, *[""] * 9])
        for block in blocks
    )
    level = rng.choice(["h1", "h2"])
    tag = rng.choice(["article", "div", "main", "td"])
    article = f"<{tag}><{level}>Title</{level}><p>{ONE}</p>{''.join(middle)}<p>{TWO}</p></{tag}>"
    page = "".join([*rng.sample(boilerplate, 3), article, *rng.sample(boilerplate, 3)])
    assert extract_main_text(page) == "\n\n".join(["Title", ONE, *blocks, TWO])


def test_many_short_lines_are_not_selected_as_main_text():
    source = f"<div>{'<p>tag</p>' * 500}</div><div><p>{ONE}<p>End.</div>"
    assert extract_main_text(source) == f"{ONE}\n\nEnd."


def test_keeps_inline_links_and_drops_navigation_links():
    link = '<a href="/">the long name of a page</a>'
    source = f"<p>{link} | {link}</p><p>{ONE}</p><p>See {link}.</p><li>A: {link}"
    assert extract_main_text(source) == f"{ONE}\n\nSee the long name of a page."


def test_decodes_entities_and_normalizes_whitespace():
    source = (
        '<p title="a > b">  1 &lt; 2 &amp;amp;\n\t<b>bo</b>ld&nbsp;&#x1F600; < 3 </p>'
    )
    assert extract_main_text(source) == "1 < 2 &amp; bold 😀 < 3"


# Deliberately malformed markup, long enough to expose quadratic runtime.
@pytest.mark.parametrize(
    "bit", ["<", "<a ", '<a b="', "<!--", "<div>x", "<b>", "</p><br>", "1"]
)
def test_handles_malformed_markup(bit):
    assert extract_main_text(
        f"<article>{BODY}</article><footer>&#{bit * 50_000}"
    ).startswith("Title")


def test_handles_edge_case_rows(spark):
    long_html = "<p>é is long</p>" * 50_000
    sources = [None, "", "<nav>Home</nav>", "plain", "plain", long_html]
    rows = ((None, source, "an older text") for source in sources)
    pages = table(spark, rows, "page_id long, html string, text string")
    actual = extract_text(pages).collect()
    texts = ["", "", "", "plain", "plain", "\n\n".join(["é is long"] * 50_000)]
    assert count_value_combinations(actual, "text", "n_chars") == Counter(
        (text, len(text)) for text in texts
    )
    assert preserves_extra_columns(actual)
    assert extract_text(pages.limit(0)).isEmpty()


def test_query_extracts_article_from_each_page(spark, sample_tables):
    def extract_article(source):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", source, re.DOTALL)[1]
        )
        return "\n\n".join(
            " ".join(html.unescape(b).split()) for b in blocks if b.strip()
        )

    pages = query_duckdb(sample_tables, "SELECT page_id, html FROM pages")
    actual = queries.page_texts(spark, sample_tables).collect()
    assert {row.page_id: row.text for row in actual} == {
        page_id: extract_article(page) for page_id, page in pages
    }
