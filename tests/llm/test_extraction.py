"""Tests for article text extraction. All pages are synthetic."""

from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    in_order,
    random_text,
    table,
    collect_sorted_tuples,
    with_extra_columns,
    without_broadcasts,
)
from tickloom.llm.extraction import extract_text, induce_templates
from tickloom.llm.outlines import (
    extract_article_text,
    parse_outline,
    build_page_wrapper,
)
from tickloom.llm.wrappers import Template, Wrapper, match_trees

PAGE_SCHEMA = "page_id long, url string, html string"
NOTICE = random_text(9001, 150)
ABOUT = random_text(9002, 90)

# Only the first two layouts identify their sections with semantic tags or class names.
LAYOUTS = {
    "tagged": "<header><h1>Site</h1></header><nav>{links}</nav><div class='ad'>{advert}</div><main><article>"
    "<header><h1>{title}</h1></header>{body}<form>Rate this</form></article><section id='comments'>{comments}"
    "</section></main><aside>{about}</aside><footer>&copy; {advert}</footer>",
    "named": "<div class='page has-sidebar'><div id='mainMenu'>{links}</div><div class='cookie-notice'>{notice}</div>"
    "<div class='post'><h1>{title}</h1>{body}<div class='ad-slot'>{advert}</div></div>"
    "<div class='comments'>{comments}</div><div class='sidebar'>{about}</div></div>",
    "opaque": "<div class='qa'>{links}</div><div class='qb'><p>{notice}</p></div><div class='qc'><div class='qd'>"
    "<h1>{title}</h1><div class='qe'>{body}<div class='qf'>Tell your friends</div></div></div>"
    "<div class='qg'>{comments}</div><div class='qh'>{advert}</div></div><div class='qi'><p>{about}</p></div>",
    "nameless": "<div>{links}</div><div><p>{notice}<p>{about}</div><div><h2>{title}</h2>{body}</div>"
    "<div>{advert}</div>",
    "tables": "<table><tr><td>{notice}<tr><td>{links}<td><h2>{title}</h2>{body}<td>{about}</table>",
    "teasers": "<div class='qa'><div class='entry-header'><h1>{title}</h1></div>"
    "<div class='qb has-ads'>{body}</div></div><div class='qc'><article><h3>{advert}</h3><p>{advert}</article>"
    "<article><h3>{advert}</h3><p>{advert}</article></div>",
    "chatty": "<div><h1>{title}</h1>{body}</div><div><div>{body}</div><div>{body}</div></div><div>{about}</div>",
    "bare": "{links}<p>{notice}<h1>{title}</h1>{body}<p>{about}",
    "flat": "<div>{notice}</div><h1>{title}</h1>{body}<div>{about}</div>",
}


def make_page(layout: str, seed: int) -> tuple[str, str]:
    """Return the HTML of a synthetic page and its expected article text."""
    title = random_text(seed, 5)
    paragraphs = [random_text(100 * seed + n, 30) for n in range(1 + seed % 4)]
    comments = [random_text(seed - 70 * n, 20) for n in range(seed % 5)]
    html = LAYOUTS[layout].format(
        title=title,
        body="".join(f"<p>{paragraph}</p>\n" for paragraph in paragraphs),
        links="<ul>"
        + "".join(
            f"<li><a href='/{n}'>{random_text(seed + n, 3)}</a>" for n in range(6)
        )
        + "</ul>",
        comments="".join(
            f"<div class='zz'><h4>r{seed}</h4><p>{comment}</div>"
            for comment in comments
        ),
        advert=random_text(-seed, 6),
        notice=NOTICE,
        about=ABOUT,
    )
    return f"<html><head><title>{title}</title></head><body>{html}", "\n".join(
        [title, *paragraphs]
    )


def max_matching_size(left: Wrapper, right: Wrapper) -> int:
    return 1 + max(
        sum(
            max_matching_size(a, b)
            for a, b in zip(left_nodes, right_nodes)
            if a.label == b.label
        )
        for size in range(min(len(left.children), len(right.children)) + 1)
        for left_nodes in combinations(left.children, size)
        for right_nodes in combinations(right.children, size)
    )


labels = st.sampled_from("ab")
trees = st.recursive(
    labels.map(Wrapper),
    lambda tree: st.builds(Wrapper, labels, children=st.lists(tree, max_size=3)),
)
html_fragments = st.sampled_from(
    "<p> </p> <div> </div> <li> <td> <h1> <a < > ' = &# <!-- x".split()
)


@settings(deadline=None)
@given(trees, trees)
def test_match_trees_finds_maximum_matching(left, right):
    match = match_trees(left, right)
    assert (
        match.size
        == max_matching_size(left, right)
        == 1 + sum(submatch.size for *_, submatch in match.pairs)
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("plain \n text", "plain text"),
        (
            "<p>a<b>b</b> &amp;amp; &eacute;&#x41;&nbsp;1 < 2<br>next<P>open",
            "ab &amp; éA 1 < 2\nnext\nopen",
        ),
        (
            "<p title='a>b'>x<!-- <p>no -->y<script>'</p>'</script>z<style>p{}</style>",
            "xyz",
        ),
        (
            "<p>a<span hidden>b</span><input hidden>c<div style='display: none'>d</div><button>e</button>",
            "ac",
        ),
        ("<div>a<p>b</p>c<p>d</p></div>", "a\nb\nc\nd"),
        (
            "<article><ul><li>a<li><a href=x>b</a></ul><table><tr><td>c<td>d</table></article>e",
            "a\nb\nc\nd",
        ),
        ("<nav>only</nav><footer>furniture</footer><div class=ad>here</div>", ""),
        ("<form><h1>Title</h1><p>all inside a form</form>", "Title\nall inside a form"),
        ("<p>cut <a href='", "cut"),
        ("<p>a<script>never closed", "a"),
        pytest.param("<div>" * 5000 + "deep", "deep", id="deep"),
        pytest.param("&#" + "9" * 5000 + ";", "\ufffd", id="huge reference"),
    ],
)
def test_extracts_text_from_single_page(html, text):
    assert extract_article_text(parse_outline(html), None) == text
    assert (
        extract_article_text(
            parse_outline(html), build_page_wrapper(parse_outline(html))[1].template()
        )
        == text
    )


@settings(deadline=None)
@given(st.lists(st.lists(html_fragments), max_size=4))
def test_handles_malformed_html(fragment_lists):
    pages = ["".join(fragments) for fragments in fragment_lists]
    wrapper = Wrapper("body", pages=0)
    for html in pages:
        wrapper.merge(
            Wrapper.from_json(build_page_wrapper(parse_outline(html))[1].to_json())
        )
    template = Template.from_json(wrapper.template().to_json())
    assert all(
        len(extract_article_text(parse_outline(html), template)) <= len(html)
        for html in pages
    )


def test_wrapper_merge_keeps_common_and_rare_nodes():
    wrapper = Wrapper("body", pages=0)
    for n in range(1200):
        wrapper.merge(
            Wrapper("body", children=[Wrapper("common"), Wrapper(f"rare{n}")])
        )
    assert len(wrapper.children) == 1201
    assert wrapper.children[0] == Wrapper("common", pages=1200)


@pytest.fixture(scope="module")
def site():
    pages = {
        (layout, seed): make_page(layout, seed)
        for layout in LAYOUTS
        for seed in range(1, 13)
    }
    cases = [
        (f"http://{layout}.example/{seed}", *page)
        for (layout, seed), page in pages.items()
    ]
    mixed_pages = [
        pages[layout, seed]
        for layout in ("tagged", "named", "opaque")
        for seed in (1, 2, 3)
    ]
    return cases + [("http://mixed.example/", *page) for page in mixed_pages]


def test_induces_templates_per_host(spark, site):
    pages = table(
        spark, [(n, url, html) for n, (url, html, _) in enumerate(site)], PAGE_SCHEMA
    )
    expected = in_order((url, text) for url, _, text in site)
    assert collect_sorted_tuples(extract_text(pages), "url", "text") == expected
    with without_broadcasts(spark):
        templates = induce_templates(pages.repartition(5), part_pages=3)
        assert (
            collect_sorted_tuples(extract_text(pages, templates), "url", "text")
            == expected
        )


@pytest.mark.parametrize("layout", ["opaque", "nameless", "tables", "bare", "flat"])
def test_non_semantic_layout_requires_template(layout):
    html, text = make_page(layout, 1)
    assert extract_article_text(parse_outline(html), None) != text


def test_handles_edge_case_and_duplicate_pages(spark):
    html = f"<div><p>{random_text(1)}</div>"
    paragraphs = [random_text(n, 10) for n in range(20_000)]
    cases = [
        (1, "x://a/", None, ""),
        (2, "x://a/", "", ""),
        (3, None, html, random_text(1)),
        (4, "no host", "<p>🙂", "🙂"),
    ]
    cases += [(None, "x://copies/", html, random_text(1))] * 5 + [
        (6, "x://long/", "<p>".join(paragraphs), "\n".join(paragraphs))
    ]
    pages = with_extra_columns(
        table(spark, [case[:3] for case in cases], PAGE_SCHEMA),
        "text",
        "host",
        "template",
        "page_host",
    )
    extracted = collect_sorted_tuples(
        extract_text(pages), "page_id", "text", "n_chars", "page_host"
    )
    assert extracted == in_order(
        (page_id, text, len(text), "page_host") for page_id, *_, text in cases
    )
    assert extract_text(table(spark, [], PAGE_SCHEMA)).isEmpty()


def name(number: int) -> str:
    """Encode a number as a letters-only class name, since digits are ignored when matching elements."""
    return "q" + "".join(chr(ord("a") + int(digit)) for digit in str(number))


def make_pages_df(spark, **pages_by_host: list[tuple[str, str]]):
    rows = [
        (n, f"http://{host}.example/{n}", *page)
        for host, pages in pages_by_host.items()
        for n, page in enumerate(pages)
    ]
    return table(spark, rows, f"{PAGE_SCHEMA}, article string")


def find_extraction_mismatches(
    spark, **pages_by_host: list[tuple[str, str]]
) -> list[tuple]:
    return collect_sorted_tuples(
        extract_text(make_pages_df(spark, **pages_by_host)).filter(
            "NOT text <=> article"
        ),
        "url",
    )


def test_templates_handle_large_pages_and_many_layouts_per_host(spark):
    def make_padded_page(layout_id: int, n_divs: int, seed: int) -> tuple[str, str]:
        html, text = make_page("nameless", seed)
        padding = "".join(
            f"<div class='{name(n)}'>box {n}</div>" for n in range(n_divs)
        )
        return f"<div class='{name(layout_id)}'>{html}{padding}</div>", text

    large_pages = [make_padded_page(0, 700, seed) for seed in range(1, 5)]
    multi_layout_pages = [
        make_padded_page(layout_id, 10, seed)
        for layout_id in range(60)
        for seed in (1, 2, 3)
    ]
    assert (
        find_extraction_mismatches(spark, large=large_pages, many=multi_layout_pages)
        == []
    )


def test_template_excludes_page_specific_nodes(spark):
    pages = [
        (f"<div class='common'>all</div><div class='{name(n)}'>page {n}</div>", "")
        for n in range(1200)
    ]
    template = Template.from_json(
        induce_templates(make_pages_df(spark, site=pages * 2), part_pages=100)
        .first()
        .template
    )
    assert [child.label for child in template.children] == ["div.common"]


def test_detects_boilerplate_by_frequency_across_all_pages(spark):
    def make_edited_page(seed: int, old: str, new: str) -> tuple[str, str]:
        html, text = make_page("nameless", seed)
        return html.replace(old, new), text

    exceptions = [
        make_edited_page(
            seed, NOTICE, random_text(8000 + seed, 150) if seed < 5 else NOTICE
        )
        for seed in range(1, 41)
    ]
    languages = [
        make_edited_page(seed, NOTICE, random_text(8000 + seed % 5, 150))
        for seed in range(1, 41)
    ]
    refetched = [
        make_edited_page(seed, random_text(-seed, 6), random_text(7000 + n, 6))
        for seed in range(1, 41)
        for n in range(5)
    ]
    assert (
        find_extraction_mismatches(
            spark, exceptions=exceptions, languages=languages, refetched=refetched
        )
        == []
    )


def test_removes_constant_block_at_any_position(spark):
    def make_page_with_banner(
        seed: int, n_paragraphs: int, banner: str = "Story continues below"
    ) -> tuple[str, str]:
        title, *body = (
            random_text(100 * seed + n, 20) for n in range(1 + n_paragraphs)
        )
        return "<p>".join(
            [f"<h1>{title}</h1>", *body[:5], banner, *body[5:]]
        ), "\n".join([title, *body])

    notice = "<p>".join(random_text(8000 + n, 20) for n in range(12))
    notice_pages = [
        (html.replace(NOTICE, notice), text)
        for html, text in (make_page("bare", seed) for seed in range(1, 13))
    ]
    banner_pages = [make_page_with_banner(seed, 3) for seed in range(1, 12)] + [
        make_page_with_banner(12, 14)
    ]
    assert (
        find_extraction_mismatches(
            spark,
            notices=notice_pages,
            lines=banner_pages,
            lapse=[*banner_pages, make_page_with_banner(13, 3, "")],
        )
        == []
    )


@pytest.mark.parametrize("attribute", ["class", "id", "role"])
def test_detects_boilerplate_marker_at_end_of_long_attribute(attribute):
    html = f"<article><h1>Title</h1><p>story<div {attribute}='{'flex wide ' * 30}ad'>buy</div></article>"
    assert extract_article_text(parse_outline(html), None) == "Title\nstory"


@pytest.mark.parametrize("depth", [100, 118, 119, 120, 121, 3000])
def test_removes_boilerplate_at_any_nesting_depth(depth):
    paragraphs = [random_text(n, 8) for n in range(depth)]
    boilerplate = (
        "<div class='ad'><div class='ad'><p>buy</div>now</div><div hidden><div><p>unseen</div>too</div>"
        "<div class='comments'><article><p>remark</article></div><footer><div>legal</div></footer>"
    )
    unclosed_html = (
        f"<article><h1>Title</h1><div>{'<div>'.join(paragraphs)}{boilerplate}"
    )
    assert extract_article_text(parse_outline(unclosed_html), None) == "\n".join(
        ["Title", *paragraphs]
    )
    closed_html = f"<article><p>the whole story<div class='ad'>{'<div>' * depth}buy{'</div>' * depth}now</div><p>end"
    assert (
        extract_article_text(parse_outline(closed_html), None) == "the whole story\nend"
    )
    wrapped_html = (
        f"{'<div>' * depth}<form><h1>Title</h1><p>{random_text(1)}{boilerplate}</form>"
    )
    assert (
        extract_article_text(parse_outline(wrapped_html), None)
        == f"Title\n{random_text(1)}"
    )
