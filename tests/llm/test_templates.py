import re
from collections import Counter, defaultdict
from html import unescape

import pytest

from foldwise.llm import queries
from foldwise.llm.markup import TEXT_NODE_TAG, parse_html
from foldwise.llm.outline import PageOutline
from foldwise.llm.templates import infer_templates, extract_main_text
from foldwise.sources.tables import create_small_df
from tests.llm.corpus import (
    assert_rows,
    prose,
    read_stored_rows,
    with_conflicting_columns,
)

LEGAL = prose("legal", 400)
NOTICE = prose("notice", 12)
# Synthetic sites. Only the first labels its boilerplate; the others need the template to separate it from the article.
LAYOUTS = {
    "marked": """<header><h1>Site</h1></header><nav>{menu}</nav><main><article><header><h1>{title}</h1></header>{body}
        <div class="ad-slot">{junk}</div></article><section id="comments"><p>{junk} {legal}</section></main>""",
    "cryptic": """<div class=k1>{menu}</div><div class=q><div class=z7><h1>{title}</h1><p>{notice}</p>{body}
        <div class=w>{menu}</div></div><div class=y>{junk}</div></div><div class=x><p>{legal}<p>{notice}</div>""",
    "nameless": """<form><div>{menu}</div><div><h1>{title}</h1>{body}<div>{notice}</div></div>
        <div>{junk}</div></form>""",
    "table": """<table><tr><td>{menu}<td><h2>{title}</h2>{body}<td><p>{junk}<p>{legal}<tr><td>{notice}</table>""",
}


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        create_small_df(spark, rows, "page_id long, url string, html string")
    )


def make_page(layout: str, seed: int) -> tuple[str, str]:
    title, *paragraphs = [
        prose(f"{seed}.{block}", 25 if block else 4) for block in range(3 + seed % 4)
    ]
    menu = "".join(f'<a href="/{word}">{word}</a> ' for word in prose(seed, 9).split())
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    html = LAYOUTS[layout].format(
        title=title,
        body=body,
        menu=menu,
        junk=prose(-seed, 6),
        legal=LEGAL,
        notice=NOTICE,
    )
    return html, "\n".join([title, *paragraphs])


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a <b>b</b>c &amp;lt; &#233;\n\t d<br>e<P>f", ["a bc &lt; é d", "e", "f"]),
        (
            '<script>x="</p><p>no"</script><style>p{}</style><!-- <p>no --><p title="a>b">1 < 2',
            ["1 < 2"],
        ),
        (
            "<ul><li>a<li>b</ul></div></p>c<p hidden>no<p style='display: none'>no",
            ["a", "b", "c"],
        ),
        (
            '<p><a href="x">a link</a></p><p>and some words</p><script>cut off',
            ["a link", "and some words"],
        ),
        (
            '<div class="post has-sidebar tag-search">a</div><div class="left side-menu">no</div>',
            ["a"],
        ),
        ("<div>" * 5000 + "deep" + '<a b="' * 5000, ["deep"]),
        (
            '<h1>a</h1><div class="content sidebar-right"><p>b</div><div class=sidebar>no</div>',
            ["a", "b"],
        ),
        (
            "<h1>a</h1><div class=widget><p>the only prose</div><div class=menu>no</div>",
            ["a", "the only prose"],
        ),
        (
            '<h1>a<svg/></h1><iframe src="x"/><p>b <svg><text>no</text></svg>c<p>d<svg>no<p>e',
            ["a", "b c", "d", "e"],
        ),
        (
            '<p>a <span class="ad">no <span>no</span><br>no</span>b <span class=comment>c</span>',
            ["a b c"],
        ),
    ],
    ids=[
        "inline",
        "code",
        "implied ends",
        "links",
        "classes",
        "hostile",
        "content",
        "layout",
        "drawings",
        "adverts",
    ],
)
def test_extracts_text_blocks_from_malformed_html(html, blocks):
    assert PageOutline(parse_html(html)).blocks(0) == blocks


def test_templates_separate_articles_from_unlabelled_boilerplate(spark, both_plans):
    sites = [
        (layout, f"{layout}{i}")
        for layout in LAYOUTS
        for i in range(5)
        for _ in range(6 if i else 40)
    ]
    pages = [
        (page_id, f"https://{host}.example/{page_id}", *make_page(layout, page_id))
        for page_id, (layout, host) in enumerate(sites)
    ]
    actual_df = extract_main_text(make_pages_df(spark, [row[:3] for row in pages]))
    assert_rows(
        actual_df, [(page_id, url, text, True) for page_id, url, _, text in pages]
    )


def _make_comments_html(seed: int, comment_template: str) -> str:
    return "".join(
        comment_template.format(
            name=prose(f"{seed} by {i}", 2), text=prose(f"{seed}:{i}", 45)
        )
        for i in range(seed % 5)
    )


# Synthetic layouts with their expected article blocks. Capital letters are placeholders for page-specific text.
EDGE_CASE_LAYOUTS = {
    "state": (
        '<article class="post comments-open"><h2>{T}</h2><p>{A}<p>{B}</article>',
        "T A B",
    ),
    "embed": (
        '<article><h1>{T}</h1><div class="entry-content social-embed"><p>{A}<p>{B}</div></article>',
        "T A B",
    ),
    "paper": (
        '<main><h1>{T}</h1><p>{A}<section id="related-work"><p>{B}</section><p>{C}</main>',
        "T A B C",
    ),
    "recipe": (
        "<div class=r><h1>{T}</h1><h2>Ingredients</h2><ul><li>{A}<li>{B}</ul><h2>Method</h2><p>{C}<h2>Share</h2></div>",
        "T Ingredients A B Method C",
    ),
    "german": (
        "<div class=inhalt><h1>{T}</h1><p>{A}<p>{B}<div class=kommentare>{flat}</div></div>",
        "T A B",
    ),
    "boxes": (
        "<div class=s><h1>{T}</h1><p>{A}<div class=t><div class=u><p>{B}</div><div class=u><p>{C}</div></div></div>",
        "T A B C",
    ),
    "thread": (
        "<div class=c1><h1>{T}</h1><p>{A}<p>{B}<div class=c2><h3>{no} Echos</h3>{nested}</div></div>",
        "T A B",
    ),
}


def make_edge_case_pages(*layouts: str) -> list[tuple]:
    pages = []
    for page_id, layout in enumerate(layout for layout in layouts for _ in range(12)):
        block_texts = {
            name: prose(f"{page_id}{name}", 4 if name == "T" else 30) for name in "TABC"
        }
        nested = _make_comments_html(
            page_id, "<div class=c3><div class=c4>{name}</div><p>{text}</div>"
        )
        flat = _make_comments_html(page_id, "<p>{text}")
        html, blocks = EDGE_CASE_LAYOUTS[layout]
        text = "\n".join(block_texts.get(block, block) for block in blocks.split())
        pages.append(
            (
                page_id,
                f"http://{layout}.example/{page_id}",
                html.format(no=page_id, nested=nested, flat=flat, **block_texts),
                text,
            )
        )
    return pages


def test_keeps_article_text_despite_misleading_attributes_and_shared_headings(spark):
    pages = make_edge_case_pages(*EDGE_CASE_LAYOUTS)
    actual_df = extract_main_text(make_pages_df(spark, [row[:3] for row in pages]))
    assert_rows(
        actual_df, [(page_id, url, text, True) for page_id, url, _, text in pages]
    )


def test_detecting_comments_with_opaque_class_names_requires_template():
    for page_id, _, html, text in make_edge_case_pages("thread"):
        outline = PageOutline(parse_html(html))
        assert (
            page_id % 5 == 0
            or "\n".join(outline.blocks(outline.main_element())) != text
        )


def test_keeps_article_text_across_repeated_captures(spark):
    blocks = [prose(i, 30 if i else 4) for i in range(4)]
    rows = []
    for i in range(15):
        host, last_block = (
            ("counted", f"Viewed {i} times")
            if i < 5
            else ("updated", prose(f"update {i}", 12))
        )
        html = f"<div class=a><h1>{blocks[0]}</h1><p>{'<p>'.join(blocks[1:])}<p class=b>{last_block}</div>"
        rows.append(
            (i, f"http://{host}.example/story", html, "\n".join([*blocks, last_block]))
        )
    actual_df = extract_main_text(make_pages_df(spark, [row[:3] for row in rows])).drop(
        "from_template"
    )
    assert_rows(actual_df, [(page_id, url, text) for page_id, url, _, text in rows])


def test_equivalence_classes_group_tokens_by_occurrence_vector(spark):
    pages = make_edge_case_pages("thread", "recipe") + [
        (i, "//cryptic", *make_page("cryptic", i)) for i in range(12)
    ]
    for template in infer_templates(
        make_pages_df(spark, [row[:3] for row in pages])
    ).collect():
        parsed_pages = [
            parse_html(html) for _, url, html, _ in pages if template.host in url
        ]
        role_counts, tokens_by_vector = [
            Counter(node.role for node in nodes) for nodes in parsed_pages
        ], defaultdict(set)
        for node in (node for nodes in parsed_pages for node in nodes):
            tokens = (
                [node.role] if node.tag == TEXT_NODE_TAG else [node.role, ~node.role]
            )
            tokens_by_vector[tuple(counts[node.role] for counts in role_counts)].update(
                tokens
            )
        # A repeated element containing a text token of the root class overlaps that class instead of nesting in it.
        root_class = tokens_by_vector[(1,) * 12]
        overlapping_roles = {
            parsed_pages[0][node.parent].role
            for node in parsed_pages[0][1:]
            if node.role in root_class
        } - root_class
        expected = {
            frozenset(tokens)
            for tokens in tokens_by_vector.values()
            if min(tokens) < 0 and not tokens & overlapping_roles
        }
        assert {frozenset(eq_class.tokens) for eq_class in template.classes} == expected


def test_rejects_inconsistently_ordered_class_and_nests_valid_classes(spark):
    divs = ["<div class=a>x</div>", "<div class=b>y</div>"]
    suffixes = ["", "".join(divs), "".join(reversed(divs))]
    html_pages = [
        f"<article>{f'<p>{prose(i, 9)}' * (1 + i % 2)}</article>{suffixes[i % 3]}"
        for i in range(12)
    ]
    (template,) = infer_templates(
        make_pages_df(spark, [(1, "http://a.example", html) for html in html_pages])
    ).collect()
    root, article, paragraph = (node.role for node in parse_html(html_pages[0])[:3])
    slot_by_class = {
        tuple(eq_class.tokens): eq_class.slot for eq_class in template.classes
    }
    assert slot_by_class == {
        (root, article, ~article, ~root): None,
        (paragraph, ~paragraph): article,
    }
    assert template.main == article


def test_extract_main_text_handles_edge_cases(spark):
    (html, text), paragraphs = make_page("marked", 1), [
        prose(seed, 30) for seed in range(5000)
    ]
    rows = [(1, "http://copies.example/", html, text)] * 6 + [
        (None, None, html, text),
        (2, "::", "bare", "bare"),
    ]
    rows += [
        (3, "http://copies.example/3", None, ""),
        (4, "http://copies.example/4", "", ""),
        (5, "", "<nav>x", ""),
    ]
    rows += [
        (6, "http://copies.example/6", "<p>".join(paragraphs), "\n".join(paragraphs))
    ]
    actual_df = extract_main_text(make_pages_df(spark, [row[:3] for row in rows])).drop(
        "from_template"
    )
    assert_rows(actual_df, [(page_id, url, text) for page_id, url, _, text in rows])
    assert extract_main_text(make_pages_df(spark, [])).count() == 0


def test_template_extraction_query_matches_reference(spark, medium_dir):
    expected = []
    for page_id, url, html in read_stored_rows(
        medium_dir, "pages", "page_id", "url", "html"
    ):
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(unescape(part).split()) for part in parts))
        )
        expected.append((page_id, url, text, len(text), True))
    assert_rows(queries.template_extraction(spark, medium_dir), expected)
