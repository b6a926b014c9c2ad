import re
from collections import Counter
from functools import reduce
from itertools import batched

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pinproof.llm import main_text, wrappers
from pinproof.llm.articles import extract_article_text
from pinproof.llm.html_tokens import TEXT, Term, parse
from pinproof.llm.main_text import (
    extract_main_text,
    infer_wrappers,
    infer_partial_wrappers,
)
from tests.llm.corpus import Writer, collect_row_counts, table

PAGE_SCHEMA = "page_id BIGINT, url STRING, html STRING"
# Synthetic site layouts. Only some use semantic markup to identify their sections.
LAYOUTS = {
    "marked": """<title>{title}</title><script>var a = "</p>";</script>
        <header><h1>Site</h1></header>
        <nav><a href=/>{noise}</a></nav><form><main><article><header><h1>{title}</h1></header>
        {paragraphs}<div class="ad-slot">{noise}</div><div>Thanks for reading</div></article>
        <section id="comments"><article><p>{noise} {noise}</p></article></section></main></form>
        <aside>{noise}</aside><footer>{noise}</footer>""",
    "named": """<div class="content-sidebar-wrap"><div class="post-header"><h1>{title}</h1></div>
        <div class="post-body">{paragraphs}<div class="adBox">{noise}</div></div>
        <div id="commentList"><p>{noise}</p></div></div>""",
    "plain": """<div>Welcome to our site, which has the same long greeting on every page</div>
        <div><ul><li><a href=/>{noise}</a><li><a href=/>Home</a></ul></div>
        <div><h1>{title}</h1><div>{paragraphs}<div>Tell a friend</div></div></div>
        <div><h3>Also</h3><p>{noise}</p></div><!-- <p>{noise}</p> -->""",
    "table": """<table><tr><td>The site's name<tr><td><a href=/>{noise}</a><br><a href=/>Home</a>
        <td><h1>{title}</h1>{paragraphs}<tr><td><center>All rights reserved</center></table>""",
}
# Layouts whose tags and class names misidentify the article or fail to mark boilerplate.
MISLEADING_LAYOUTS = {
    "topics": "<article class='post tag-social category-ads'><h2>{title}</h2>{paragraphs}",
    "form": """<form><div class=menu>{noise}</div><div><h2>{title}</h2>{paragraphs}</div>
        <div class=footer>{noise}</div></form>""",
    "columns": """<div class=layout-sidebar-right><div><h2>{title}</h2>{paragraphs}</div>
        <div class=sidebar><p>{noise}</div></div>""",
    "teasers": """<div class=story><h1>{title}</h1>{paragraphs}</div>
        <div><article><p>{noise}</article><article><p>{noise}</article></div>""",
    "discussion": """<article><h1>{title}</h1>{paragraphs}
        <section><h3>2 Comments</h3><p>{noise}<p>{noise}</section></article>""",
    "inline": """<article><h1>{title}<span hidden><span>a</span>{noise}</span></h1>{paragraphs}
        <ins class=advert>{noise}</ins><video>{noise}</video><a class=share-link>{noise}""",
    "headings": """<div class=sidebar><h1>{noise}</h1></div><article><h1>{title}</h1>{paragraphs}
        <div class=related><h1>{noise}</h1><p>{noise}</div></article>""",
}


def induce_wrapper(*pages: str) -> Term:
    return reduce(
        wrappers.generalise,
        (wrappers.induce_page_wrapper(parse(page))[0] for page in pages),
    )


def generate_site_pages(layout: str, count: int) -> list[tuple[str, str]]:
    """Return (HTML, main text) pairs. The first article is shorter than its surrounding noise."""
    generator, pages = Writer(), []
    for page_index in range(count):
        blocks = list(
            map(generator.text, [4, *[60 if page_index else 2] * (1 + page_index % 4)])
        )
        paragraphs = "".join(f"<p>{block}" for block in blocks[1:])
        template = (LAYOUTS | MISLEADING_LAYOUTS)[layout]
        page = template.format(
            title=blocks[0], paragraphs=paragraphs, noise=generator.text(12)
        )
        pages.append((page, "\n".join(blocks)))
    return pages


def generate_post_page(
    generator: Writer, num_blocks: int, tags: tuple[str, ...] = ("p",)
) -> tuple[str, str]:
    """Return a synthetic page and its main text, which shares a container with two static blocks."""
    title, *blocks = (generator.text(12) for _ in range(num_blocks + 1))
    block_tags = [*generator.random.choices(tags, k=num_blocks - 1), "blockquote"]
    body = "".join(f"<{tag}>{block}</{tag}>" for tag, block in zip(block_tags, blocks))
    page = f"<div class=post><div>Welcome</div><h1>{title}</h1>{body}<div>Tell a friend</div></div>"
    return page, "\n".join([title, *blocks])


def test_mismatches_generalise_to_text_slots_optionals_and_repeats():
    wrapper = induce_wrapper(
        "<h2>Books</h2><h1>A</h1><dl><dt>a<dd>b<dt>c<dd>d</dl><p>x",
        "<h2>Books</h2><h1>B</h1><figure>f</figure><dl><dt>e<dd>f<dt>g<dd>h<dt>i<dd>j</dl><p>y<p>z",
    )
    assert wrappers.format_wrapper(wrappers.from_json(wrappers.to_json(wrapper))) == (
        "<html><h2>#same</h2><h1>#text</h1>(<figure>#text</figure>)?"
        "<dl>(<dt>#text</dt><dd>#text</dd>)+</dl>(<p>#text</p>)+</html>"
    )


TOKENS = st.sampled_from(
    ["<div>", "</div>", "</div>", "<p>", "<h2>x</h2>", "<li>", "x", "<br>"]
)


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(st.lists(st.lists(TOKENS, max_size=14).map("".join), min_size=1, max_size=6))
def test_wrapper_matches_all_source_pages(pages):
    pattern = wrappers.format_wrapper(induce_wrapper(*pages)).replace("#same", TEXT)
    assert all(
        re.fullmatch(pattern, wrappers.format_wrapper(parse(page))) for page in pages
    )


@pytest.mark.parametrize(
    "lengths", [[300], [20] * 40], ids=["one long page", "many mixed pages"]
)
def test_long_sequences_do_not_affect_other_pages_on_same_host(lengths):
    generator = Writer()
    cases = [generate_post_page(generator, 3) for _ in range(6)]
    cases += [
        generate_post_page(generator, length, ("p", "h2", "ul", "pre", "div"))
        for length in lengths
    ]
    for selected_cases in (cases[:6], cases, cases[::-1]):
        pages, texts = zip(*selected_cases)
        wrapper = induce_wrapper(*pages)
        assert tuple(extract_article_text(page, wrapper) for page in pages) == texts


def test_chunked_alignment_produces_same_wrapper(monkeypatch):
    generator = Writer()
    pages = [
        generate_post_page(generator, 150, ("p", "h2", "ul", "pre"))[0]
        for _ in range(4)
    ]
    expected_json = wrappers.to_json(induce_wrapper(*pages))
    monkeypatch.setattr(wrappers, "_SCORES_IN_MEMORY", 50)
    assert wrappers.to_json(induce_wrapper(*pages)) == expected_json


def test_wrapper_size_is_bounded_for_host_without_template():
    generator = Writer()
    blocks = (f"<div class='{generator.text(3)}'>x</div>" for _ in range(2400))
    pages = list(map("".join, batched(blocks, 40)))
    wrapper = wrappers.pruned(induce_wrapper(*pages))
    assert wrappers.format_wrapper(wrapper).count("<div") < 1000
    assert extract_article_text(pages[0], wrapper) == "\n".join("x" * 40)


@pytest.mark.parametrize(
    "page, text",
    [
        ("<P>a &amp;amp;\n <B>b</B>c &#x1F600;&nbsp;", "a &amp; bc 😀"),
        (f"&#{'0' * 5000}65;&#{'9' * 5000};", "A\ufffd"),
        ("<p>a<br>1 < 2<p title='>'> d", "a\n1 < 2\nd"),
        (
            "<article><p>kept</p><p hidden>no</p><style>p{}</style><p>cut <a hr",
            "kept\ncut",
        ),
        ("<div>" * 5000 + "deep" + "</span></div>" * 9000, "deep"),
        ("<p>a<h2>b</h2><ul><li>c</ul><p>d<p>e" * 3000, "\n".join("abcde" * 3000)),
        ("start" + "<a " * 50_000, "start"),
        ("<nav>only a menu</nav>", ""),
    ],
    ids=[
        "entities",
        "numbers",
        "brackets",
        "broken",
        "deep",
        "long",
        "unclosed",
        "no article",
    ],
)
def test_extracts_text_from_single_page(page, text):
    assert (
        extract_article_text(page, induce_wrapper(page))
        == extract_article_text(page, None)
        == text
    )


@pytest.mark.parametrize("layout", MISLEADING_LAYOUTS)
def test_extracts_articles_with_misleading_markup(layout):
    pages, texts = zip(*generate_site_pages(layout, 12))
    wrapper = induce_wrapper(*pages)
    assert tuple(extract_article_text(page, wrapper) for page in pages) == texts


@pytest.mark.parametrize("depth", [60, 115, 2000])
@pytest.mark.parametrize("layout", ["marked", "named", "discussion"])
def test_removes_boilerplate_at_any_nesting_depth(layout, depth):
    pages, texts = zip(
        *(
            ("<div>" * depth + page, text)
            for page, text in generate_site_pages(layout, 6)
        )
    )
    wrapper = wrappers.from_json(wrappers.to_json(induce_wrapper(*pages)))
    assert tuple(extract_article_text(page, wrapper) for page in pages) == texts


def test_removes_boilerplate_in_middle_of_deeply_nested_page():
    page = "<div>" * 500 + "<p>kept</p>" + "<div class=reply><article><p>no" * 2000
    assert extract_article_text(page, induce_wrapper(page, page)) == "kept"


@pytest.mark.parametrize(
    "page, text",
    [
        ("<p>a <span class=ad>no</span>b<span hidden>no<p>c", "a b\nc"),
        (f"<p class={'sidebar' * 80}x>a<div class=navbar>no</div>", "a"),
        ("<pre>x <span class=comment># why</span></pre>", "x # why"),
        (
            "<article></article><div class=left-sidebar><p>no<div class=ad>no</div></div>",
            "",
        ),
    ],
)
def test_removes_only_boilerplate(page, text):
    assert extract_article_text(page, None) == text


@pytest.mark.parametrize("broadcast_bytes", [main_text.BROADCAST_BYTES, 0])
def test_extracts_articles_from_every_layout(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(main_text, "BROADCAST_BYTES", broadcast_bytes)
    cases = [
        (f"http://{name}.example/", *page)
        for name in LAYOUTS
        for page in generate_site_pages(name, 12)
    ]
    cases += [
        ("http://copies.example/", "<div><p>One article</p></div>", "One article")
    ] * 6
    cases += [
        (None, "<p>no url", "no url"),
        ("http://plain.example", None, ""),
        ("", "", ""),
    ]
    rows = [(index or None, *case) for index, case in enumerate(cases)]
    rows.append(rows[1])
    assert collect_row_counts(
        extract_main_text(table(spark, rows, PAGE_SCHEMA))
    ) == Counter((page_id, url, text) for page_id, url, _, text in rows)


def test_wrapper_covers_all_pages_regardless_of_partitioning(spark):
    pages = [page for name in LAYOUTS for page, _ in generate_site_pages(name, 10)]
    pages_df = table(
        spark,
        [(n, "http://one.example/", page) for n, page in enumerate(pages)],
        PAGE_SCHEMA,
    )
    [(_, wrapper)] = infer_wrappers(pages_df.repartition(5)).collect()
    assert wrapper == infer_wrappers(pages_df.coalesce(1)).first().wrapper
    assert wrappers.from_json(wrapper).pages == len(pages)


@pytest.mark.parametrize("inline_bytes", [0, 10**9])
def test_preserves_templates_for_hosts_with_large_or_many_layouts(
    spark, monkeypatch, inline_bytes
):
    monkeypatch.setattr(main_text, "_INLINE_BYTES", inline_bytes)
    generator, cases = Writer(), []
    menu = "".join(
        f"<div class=to-{word}><p>{word}</div>" for word in generator.vocabulary
    )
    for page, text in (generate_post_page(generator, 3) for _ in range(4)):
        cases.append(("http://large.example/", f"<nav>{menu}</nav>{page}", text))
    # Each layout has just enough pages to infer a template, and each page has a distinct structure.
    for name in generator.vocabulary[:200]:
        for class_prefix in generator.random.sample(generator.vocabulary, 4):
            page, text = generate_post_page(generator, 3)
            page = f"<div class={class_prefix}-top></div><div class={name}-layout>{page}</div>"
            cases.append(("http://many.example/", page, text))
    cases.append((None, "<p>no url", "no url"))
    rows = [(index or None, *case) for index, case in enumerate(cases)]
    rows.append(rows[1])
    assert collect_row_counts(
        extract_main_text(table(spark, rows, PAGE_SCHEMA).repartition(5))
    ) == Counter((page_id, url, text) for page_id, url, _, text in rows)


# Synthetic page templates: @ marks article text, % marks noise, and [words] is static text.
SECTIONED_LAYOUTS = {
    "main": "<main><section class=intro><p>@</section><section class=method><p>@<p>@</section>"
    "<section class=end><p>@</section></main><footer>%</footer>",
    "divs": "<nav>%</nav><div><div id=a><h1>@</h1><p>@</div><div id=b><h2>@</h2><p>@</div></div>",
    "recipe": "<article><h1>@</h1><h2>[Ingredients]</h2><ul><li>@<li>[salt]</ul>"
    "<h2>[Method]</h2><p>@</article>",
    "unmarked recipe": "<div><h1>@</h1><h2>[Ingredients]</h2><p>@<h2>[Method]</h2><p>@</div>",
    "topics": "<article><h1>@</h1><section id=side-effects><h2>[Side effects]</h2><p>@</section>"
    "<div class=related-work><p>@</div><section id=social-history><p>@</section>"
    "<h2 id=cookies>[Cookies]</h2><p>@<div id=ad-hoc-nets><h2>[Ad hoc nets]</h2><p>@</div>"
    "<div class=ad-leaderboard><p>%</div><div class=related-posts><p>%</div></article>",
    "lead": "<main><h1>@</h1><p class=lead>@</p><div itemprop=articlebody><p>@<p>@</div></main>",
    "entries": "<main><h1>@</h1><article><p>@</article><article><p>@</article></main>",
    "section header": "<div><h1>@</h1><p>@<div class=section-header><h2>@</h2></div><p>@</div>",
    "notice": "<div class=cookie-law-info><p>%</div><div><h1>@</h1><p>@</div>",
    "attributes": "<article><p title='a hidden gem'>@<p data-x='display:none' aria-hidden=false>@"
    "<p HIDDEN>%<p style='color: red; display : none'>%</article>",
    "comment list": "<article><h1>@</h1><p>@<h3>3 Comments</h3><ol class=commentlist><li>%<li>%",
    "responses": "<article><h1>@</h1><h2>[Responses]</h2><p>@<section><h2>Responses</h2>"
    "<article><p>%</article><article><p>% %</article></section></article>",
}


@pytest.mark.parametrize("count, depth", [(1, 0), (2, 0), (3, 70), (4, 1500), (100, 0)])
@pytest.mark.parametrize("layout", SECTIONED_LAYOUTS.values(), ids=SECTIONED_LAYOUTS)
def test_extracts_full_articles_at_any_host_size_depth_and_section_length(
    layout, count, depth
):
    def render_page(long_slot: int) -> tuple[str, str]:
        texts = iter(
            [
                generator.text(300 if n == long_slot else 6)
                for n in range(layout.count("@"))
            ]
        )
        page = re.sub(
            "%", generator.text(40), re.sub("@", lambda _: f"[{next(texts)}]", layout)
        )
        return "<div>" * depth + re.sub(r"[][]", "", page), "\n".join(
            re.findall(r"\[(.*?)]", page)
        )

    generator = Writer()
    for long_slot in range(-1, layout.count("@")):
        pages, texts = zip(*(render_page(long_slot) for _ in range(count)))
        wrapper = wrappers.from_json(
            wrappers.to_json(wrappers.pruned(induce_wrapper(*pages)))
        )
        assert tuple(extract_article_text(page, wrapper) for page in pages) == texts


@pytest.mark.parametrize("depth", [50, 70, 3000])
def test_removes_comment_sections_at_any_outer_and_inner_depth(depth):
    nested_divs = "<div>" * depth
    page = (
        f"<article><p>kept</p>{nested_divs}<section><h3>Comments</h3>{nested_divs}<p>no"
    )
    assert extract_article_text(page, None) == "kept"


def test_detects_repeated_groups_of_any_length():
    group = "<h2>a</h2><p>b</p><ul>c</ul><pre>d</pre><h3>e</h3><dl>f</dl><ol>g</ol>"
    group_pattern = (
        wrappers.format_wrapper(induce_wrapper(group))
        .removeprefix("<html>")
        .removesuffix("</html>")
    )
    assert (
        wrappers.format_wrapper(induce_wrapper(f"x{group * 3}"))
        == f"<html>#text({group_pattern})+</html>"
    )


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(*[st.lists(st.sampled_from(["p", "h2", "ul", "pre"]), max_size=9)] * 2)
def test_alignment_matches_longest_common_subsequence_length(left, right):
    def lcs_length(i: int, j: int) -> int:
        if i == len(left) or j == len(right):
            return 0
        if left[i] == right[j]:
            return 1 + lcs_length(i + 1, j + 1)
        return max(lcs_length(i + 1, j), lcs_length(i, j + 1))

    merged = wrappers.generalise(
        *(Term("html", list(map(Term, tags))) for tags in (left, right))
    )
    assert sum(not term.optional for term in merged.children) == lcs_length(0, 0)
    assert len(merged.children) == len(left) + len(right) - lcs_length(0, 0)


def test_partial_wrappers_exclude_page_specific_ids(spark):
    element_ids = Writer().vocabulary[:500]
    rows = [
        (1, "http://one.example/", f"<div>Welcome</div><h2 id={n}>{n}</h2>")
        for n in element_ids
    ]
    partial_wrappers = (
        infer_partial_wrappers(table(spark, rows, PAGE_SCHEMA))
        .select("wrapper")
        .distinct()
        .collect()
    )
    assert [
        wrappers.format_wrapper(wrappers.from_json(row.wrapper))
        for row in partial_wrappers
    ] == ["<html><div>#text</div></html>"]
