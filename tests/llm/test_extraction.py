import json
import random
import re
from functools import reduce
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    assert_conflicting_columns_preserved,
    collect_by_id,
    random_paragraphs,
    random_text,
    records,
    with_conflicting_columns,
)
from tests.support import table
from weirgate.llm.article import extract_article_text
from weirgate.llm.extraction import extract_articles, infer_wrappers
from weirgate.llm.html_tokens import tokenize
from weirgate.llm.wrappers import Term, absorb, build_page_wrapper

PAGES_SCHEMA = "page_id bigint, url string, html string"

# Synthetic sites: one with semantic tags, one with descriptive class names, and two with no semantic hints.
LAYOUTS = {
    "tags.example": """<header><h1>Site</h1></header><nav>{menu}</nav><main><article class="post has-comments">
        <header><h1>{title}</h1></header>
        {body}<div class="ad">{advert}</div><p>Sign up for our letter.</p></article>
        <section id="comments">{comments}</section></main><aside>{advert}</aside><footer>{terms}</footer>""",
    "classes.example": """<form><div class="page with-sidebar"><div class="topMenu">{menu}</div><h1>{title}</h1>
        <div class="story">{body}</div><div class="sidebar"><p>{advert}</p></div></div></form>""",
    "opaque.example": """<div class="xa">{menu}</div>{maybe}<div class="xb"><div class="xc"><h1>{title}</h1>{body}
        <div class="xd">{menu}</div></div><div class="xe">{comments}</div></div><div class="xf"><p>{terms}</p></div>""",
    "tables.example": """<table><tr><td>{menu}<td><h2>{title}</h2>{body}<td>{advert}</table><div>{terms}</div>""",
}
COMMENT_TEMPLATE = '<div class="xg"><h5>Reader</h5><p>{}</p></div>'

# Synthetic templates. Placeholders: A = article block, B = article paragraphs, C = comments, X = non-article text.
EDGE_CASE_PAGES = {
    "heading-names": '<article><h1>A</h1>B<h2 id="related-work">A</h2>B<h2 class="section-header">A</h2>B</article>',
    "table-header": '<article><h1>A</h1>B<table><tr class="header"><th>A</th></tr><tr><td>A</td></table></article>',
    "code-comment": '<article><h1>A</h1>B<pre><span class="comment">A</span></pre><span class="ad">X</span></article>',
    "filed-under": '<header>X</header><article class="post category-social tag-ads"><h2>A</h2><div>B</div></article>',
    "comes-with": '<div>X</div><h1>A</h1><div class="content has-sidebar no-ads">B</div><div class="sidebar">X</div>',
    "title-in-header": "<header><h1>Site</h1></header><article><header><h2>A</h2><p>X</p></header>B</article>",
    "title-beside-body": '<div class="post"><h2>A</h2><div class="text">B</div></div><div class="rail"><p>X</p></div>',
    "motto-in-site-header": "<header><h2>X</h2></header><article>B</article>",
    "comments-under-heading": '<div class="xa"><h1>A</h1>B<div class="xb"><h3>Comments (3)</h3>C</div></div>',
    "comments-without-box": "<article><h1>A</h1>B<h3>Kommentare</h3>C</article>",
    "plain-comments": "<article><h1>A</h1>B<div><h3>Reader comments</h3><p>X</p><p>X</p></div></article>",
    "nested-comments": "<article><h1>A</h1>B<section><article>X</article><article>X</article></section></article>",
    "article-in-article": "<article><nav>X</nav><article><h2>A</h2>B</article></article>",
    "unseen": '<article><h1>A</h1>B<div aria-hidden="true">X</div><ins class="adsbygoogle">X</ins>B</article>',
}

TOKENS = st.sampled_from(["<div>", "</div>", "<p>", "<h2>a</h2>", "<li>", "b"])
HTML_FRAGMENTS = st.sampled_from(
    [*"<>/=\"' &", "<!--", "p", "h1", "li", "td", "nav", "script", "a href", "&#xD800;"]
)


def build_wrapper(*pages):
    return reduce(absorb, [build_page_wrapper(tokenize(html)) for html in pages])


def make_site_page(rng, layout):
    title = random_text(rng, 4)
    blocks = random_paragraphs(rng, rng.randrange(1, 9), rng.randrange(5, 60))
    block_templates = [
        "<p>{}</p>",
        "<p>{}",
        "<blockquote>{}</blockquote>",
        "<ul><li>{}</ul>",
        "<h3>{}</h3>",
    ]
    html = layout.format(
        title=title,
        body="".join(rng.choice(block_templates).format(text) for text in blocks[:-1])
        + block_templates[0].format(blocks[-1]),
        menu="".join(
            f'<a href="/{i}">{random_text(rng, 2)}</a> '
            for i in range(rng.randrange(3, 9))
        ),
        comments="".join(
            map(COMMENT_TEMPLATE.format, random_paragraphs(rng, rng.randrange(9), 25))
        ),
        advert=random_text(rng, 15),
        maybe=rng.choice(["", f'<div class="xh">{random_text(rng, 20)}</div>']),
        terms="These terms stand on every page. " * 200,
    )
    return (
        f"<html><head><title>{title}</title></head><body>{html}</body></html>",
        "\n\n".join([title, *blocks]),
    )


@pytest.mark.parametrize(
    "pages, expression",
    [
        (
            ["<h1>Shop</h1><p>a</p>", "<h1>Shop</h1><p>b</p>"],
            "<h1>#fixed</h1><p>#text</p>",
        ),
        (
            ["<h1>a</h1><p>b</p>", "<h1>c</h1><h2>d</h2><p>e</p>"],
            "<h1>#text</h1>(<h2>#fixed</h2>)?<p>#text</p>",
        ),
        (
            ["<ul><li>a</ul>", "<ul><li>b<li>c</ul>", "<ul></ul>"],
            "<ul>(<li>#text</li>)*</ul>",
        ),
        (
            ["<dt>Name<dd>a", "<dt>Name<dd>b<dt>Name<dd>c"],
            "(<dt>#fixed</dt><dd>#text</dd>)+",
        ),
        (
            ["<h2>a</h2><p>b", "<h2>c</h2><p>d<p>e<h2>f</h2><p>g"],
            "(<h2>#text</h2>(<p>#text</p>)+)+",
        ),
    ],
)
def test_mismatches_generalize_to_slots_optionals_and_repeats(pages, expression):
    assert str(build_wrapper(*pages)) == expression


@settings(database=None, deadline=None, derandomize=True, max_examples=300)
@given(st.lists(st.lists(TOKENS, max_size=10), min_size=1, max_size=4))
def test_wrapper_matches_all_training_pages(token_lists):
    pages = ["".join(tokens) for tokens in token_lists]
    expression = str(build_wrapper(*pages)).replace("#fixed", "#text")
    assert all(
        re.fullmatch(expression, str(build_wrapper(html)).replace("#fixed", "#text"))
        for html in pages
    )


@settings(database=None, deadline=None, derandomize=True, max_examples=300)
@given(st.lists(HTML_FRAGMENTS).map("".join))
def test_handles_malformed_html(html):
    assert extract_article_text(
        tokenize(html), build_wrapper(html)
    ) == extract_article_text(tokenize(html), None)


def test_decodes_entities_and_normalizes_whitespace():
    html = """<script>x = "</p>"</script><!-- <p>no --><article>
        <P title="a>b"> Fish &amp;amp;\n <b>chi</b>ps&nbsp;&#233;<br>1 < 2
        <span class="ad">Buy <span>now</span>!</span><p hidden>no
        <p><a href=x>A link</a><form><p>Search</form></article>"""
    assert (
        extract_article_text(tokenize(html), None)
        == "Fish &amp; chips é 1 < 2\n\nA link"
    )


@pytest.mark.parametrize(
    "html",
    [
        "<nav>Menu</nav><main><h1>Title</h1><p>Lead.</p><section><p>The rest of it.</p></section></main>",
        "<h1>Title</h1><div><section><p>Lead.</section><section><p>The rest of it.</section></div><div>Links</div>",
        "<div><h1>Title</h1><div class=line>Lead.</div><div class=line>The rest of it.</div></div>",
        "<header><h1>Site</h1>Motto</header><div><h1>Title</h1>Lead.<hr>The rest of it.</div>",
        f"<form><h1>Title</h1><p>Lead.<p>The rest of it.<div id=comments>{'<p>I agree with this.' * 20}</div></form>",
    ],
    ids=["lead", "sections", "boxed-lines", "bare-text", "within-a-form"],
)
def test_falls_back_to_page_structure_without_wrapper(html):
    assert (
        extract_article_text(tokenize(html), None)
        == "Title\n\nLead.\n\nThe rest of it."
    )


@pytest.mark.parametrize("template", EDGE_CASE_PAGES.values(), ids=EDGE_CASE_PAGES)
def test_handles_misleading_attributes_and_unlabeled_comments(template):
    rng = random.Random(1)

    def make_page():
        article_blocks = []

        def fill_placeholder(match):
            blocks = (
                random_paragraphs(rng, rng.randrange(1, 5), 30)
                if match[0] in "BC"
                else [random_text(rng, 8)]
            )
            article_blocks.extend(blocks if match[0] in "AB" else [])
            return "".join(
                map(
                    {"B": "<p>{}</p>", "C": COMMENT_TEMPLATE}
                    .get(match[0], "{}")
                    .format,
                    blocks,
                )
            )

        return re.sub("(?<=>)[ABCX](?=<)", fill_placeholder, template), "\n\n".join(
            article_blocks
        )

    pages = dict(make_page() for _ in range(20))
    wrapper = build_wrapper(*pages).dump()
    assert {
        html: extract_article_text(tokenize(html), Term.load(wrapper)) for html in pages
    } == pages


@pytest.mark.parametrize("box", ["article", "div"])
@pytest.mark.parametrize(
    "section", ["<h2>{1}</h2>{2}", '<section id="{0}"><h2>{1}</h2>{2}</section>']
)
def test_preserves_recurring_sections_and_headings(box, section):
    rng, pages = random.Random(2), {}
    headings = {
        "symptoms": "Symptoms",
        "social-history": "Social history",
        "related_work": "3. Related work",
    }
    boilerplate = """<div><h4>Advertisement</h4><iframe></iframe></div><p>Sign up for our letter.</p>
        <section id="related-posts"><h2>Related posts</h2><ul><li><a href=x>{}</a></ul></section>"""
    for _ in range(20):
        title, bodies = random_text(rng, 4), {
            anchor: random_paragraphs(rng, rng.randrange(1, 4), 30)
            for anchor in headings
        }
        sections = [
            section.format(name, headings[name], "<p>" + "<p>".join(body))
            for name, body in bodies.items()
        ]
        html = f"<nav>Menu</nav><{box}><h1>{title}</h1>{''.join(sections)}{boilerplate.format(random_text(rng, 5))}</{box}>"
        pages[html] = "\n\n".join(
            [
                title,
                *(
                    text
                    for name in headings
                    for text in [headings[name], *bodies[name]]
                ),
            ]
        )
    wrapper = build_wrapper(*pages).dump()
    assert {
        html: extract_article_text(tokenize(html), Term.load(wrapper)) for html in pages
    } == pages


@pytest.mark.parametrize(
    "facts",
    [
        "<table><tr><th>Name</th><th>Place</th></tr><tr><td>{}</td><td>{}</td></tr></table>",
        "<table><caption>Facts</caption><tr><td>Name</td><td>{}</td></tr><tr><td>Place</td><td>{}</td></tr></table>",
        "<dl><dt>Name</dt><dd>{}</dd><dt>Place</dt><dd>{}</dd></dl>",
    ],
    ids=["columns", "rows", "definitions"],
)
def test_preserves_recurring_labels_and_values(facts):
    rng, pages = random.Random(3), {}
    for _ in range(20):
        body = f"<h1>{random_text(rng, 4)}</h1><p>{random_text(rng, 40)}</p>{facts.format(random_text(rng, 3), random_text(rng, 3))}"
        pages[f"<article>{body}<p>Sign up for our letter.</p></article>"] = "\n\n".join(
            re.findall(">([^<]+)<", body)
        )
    wrapper = build_wrapper(*pages).dump()
    assert {
        html: extract_article_text(tokenize(html), Term.load(wrapper)) for html in pages
    } == pages


def test_removes_mid_article_boilerplate_from_short_and_long_pages():
    rng, pages = random.Random(4), {}
    for length in [*range(2, 8), 200, *range(2, 8)]:
        title = random_text(rng, 4)
        body = random_paragraphs(rng, length, 30)
        blocks = [*body[: length // 2], "Sign up for our letter.", *body[length // 2 :]]
        pages[f"<article><h1>{title}</h1><p>{'<p>'.join(blocks)}</article>"] = (
            "\n\n".join([title, *body])
        )
    wrapper = build_wrapper(*pages).dump()
    assert {
        html: extract_article_text(tokenize(html), Term.load(wrapper)) for html in pages
    } == pages


def test_removes_boilerplate_among_many_siblings():
    rng = random.Random(6)
    pages = {}
    tags = ["p", "pre", "blockquote", "figure", "h3"]
    for length in range(400, 408):
        title, body = random_text(rng, 4), random_paragraphs(rng, length)
        blocks = [
            f"<{tags[i % 5]}>{text}</{tags[i % 5]}>" for i, text in enumerate(body)
        ]
        blocks.insert(200, "<div>Sign up for our letter.</div>")
        pages[f"<article><h1>{title}</h1>{''.join(blocks)}</article>"] = "\n\n".join(
            [title, *body]
        )
    wrapper = build_wrapper(*pages).dump()
    assert all(
        extract_article_text(tokenize(html), Term.load(wrapper)) == text
        for html, text in pages.items()
    )


@pytest.mark.parametrize("depth", [63, 64, 5000])
@pytest.mark.parametrize("box", ["article", "div", "form"])
def test_removes_boilerplate_at_any_nesting_depth(box, depth):
    body = '<h1>Title</h1><p>Lead.<div class="ad"><div><p>Buy.</div></div><p>The rest.<div id=comments>Yes.</div>'
    html = f"{'<div>' * depth}<nav><ul><li>Home<li>News</ul></nav><{box}>{body}</{box}><footer>Terms</footer>"
    assert (
        extract_article_text(tokenize(html), build_wrapper(html))
        == "Title\n\nLead.\n\nThe rest."
    )


def test_preserves_article_section_titled_comments():
    html = "<article><h1>Syntax</h1><h2>Comments</h2><p>They start with #.<h2>Strings</h2><p>In quotes.</article>"
    assert (
        extract_article_text(tokenize(html), None)
        == "Syntax\n\nComments\n\nThey start with #.\n\nStrings\n\nIn quotes."
    )


def test_extracts_articles_from_multiple_sites(spark, large_plans):
    rng = random.Random(12)
    cases = [
        (f"https://{host}/{n}", *make_site_page(rng, layout))
        for host, layout in LAYOUTS.items()
        for n in range(40)
    ]
    pages = table(
        spark,
        [(page_id, url, html) for page_id, (url, html, _) in enumerate(cases)],
        PAGES_SCHEMA,
    ).repartition(5)
    wrappers = infer_wrappers(pages)
    page_counts = {
        row["host"]: Term.load(json.loads(row["wrapper"])).n_pages
        for row in records(wrappers)
    }
    assert page_counts == dict.fromkeys(LAYOUTS, 40)
    actual = collect_by_id(extract_articles(pages, wrappers), "page_id")
    assert [
        url
        for page_id, (url, _, text) in enumerate(cases)
        if actual[page_id]["text"] != text
    ] == []


@pytest.mark.parametrize(
    "max_terms, partitions", [(8, 5), (1000, 1), (1000, 5), (10**6, 5)]
)
def test_infers_all_layouts_per_host(spark, max_terms, partitions):
    rng = random.Random(5)
    notice_layout = '<div class="xa"><h1>{title}</h1>{body}<div class="xb"><p>Sign up for our letter.</p></div></div>'
    sites = [("menu.example", f"<nav>{'<li>Item' * 1000}</nav>{notice_layout}")]
    for host, layout in [
        ("opaque.example", LAYOUTS["opaque.example"]),
        ("notice.example", notice_layout),
    ]:
        sites += [
            (host, layout.replace('"x', f'"x{a}{b}'))
            for a, b in product("abcdefgh", repeat=2)
        ]
    cases = [
        (f"https://{host}/", *make_site_page(rng, layout))
        for host, layout in sites
        for _ in range(20)
    ]
    pages = table(
        spark,
        [(page_id, url, html) for page_id, (url, html, _) in enumerate(cases)],
        PAGES_SCHEMA,
    )
    actual = collect_by_id(
        extract_articles(
            pages, infer_wrappers(pages.repartition(partitions), max_terms)
        ),
        "page_id",
    )
    assert [
        (page_id, url)
        for page_id, (url, _, text) in enumerate(cases)
        if actual[page_id]["text"] != text
    ] == []


def test_preserves_text_for_edge_case_rows_at_wrapper_size_limit(spark):
    duplicate_html = "<nav>Menu</nav><div><h1>Copy</h1><p>Same text.</p></div>"
    blocks = [f"Block {i}" for i in range(20_000)]
    edge_cases = {
        (None, "http://a.example/", None): "",
        (1, "http://a.example/", ""): "",
        (2, "http://a.example/", "<nav>Only a menu</nav>"): "",
        (3, "http://a.example/", "<div>" * 5000 + "Deep"): "Deep",
        (4, "HTTP://user@A.example:80", "<p>".join(blocks)): "\n\n".join(blocks),
        (5, None, "No tags"): "No tags",
        (6, "no url", duplicate_html): "Copy\n\nSame text.",
        (7, "http://b.example/", duplicate_html): "Copy\n\nSame text.",
    }
    pages = with_conflicting_columns(
        table(
            spark,
            [*edge_cases, *[(7, "http://b.example/", duplicate_html)] * 9],
            PAGES_SCHEMA,
        )
    )
    rows = records(extract_articles(pages, infer_wrappers(pages, max_terms=8)))
    assert len(rows) == 17 and all(
        row["text"] == edge_cases[row["page_id"], row["url"], row["html"]]
        for row in rows
    )
    assert_conflicting_columns_preserved(rows)


def test_empty_input(spark):
    assert extract_articles(table(spark, [], PAGES_SCHEMA)).isEmpty()
