"""Text extraction tests. Sites, pages and comments are synthetic; some HTML is deliberately malformed."""

import html
import re
from functools import reduce
from unittest.mock import patch

import pytest

from candlemill.execution import create_local_dataframe
from candlemill.llm import extraction, jobs
from candlemill.llm.extraction import (
    MAX_WRAPPER_NODES,
    extract_main_text,
    infer_wrappers,
)
from candlemill.llm.main_text import extract_article_text
from candlemill.llm.tables import SCHEMAS, read_table
from candlemill.llm.wrappers import from_json, generalise, parse_page, to_json
from tests.llm.corpora import (
    collect_by_key,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
    words,
)

HEADING_TAGS = [f"<h{level}>" for level in range(1, 7)]
LAYOUTS = {
    "declared": """<header><h1>Site</h1><nav>{menu}</nav></header><div class="cookie-bar">OK?</div>
        <main><article class="post has-comments"><header><h1>{title}</h1></header>{body}
        <div class="ad">{noise}</div><footer>{noise}</footer></article>
        <section id="comments"><article><p>{noise}</p></article></section></main>
        <aside>{noise}</aside><form><p>Search</p></form>""",
    "named": """<form><div class="page sidebar-left"><div class="top">{menu}</div><div class="x1">
        <h1>{title}</h1><div class="x2">{body}</div><p class="x3">Thanks for reading.</p></div>
        <div class="userComments"><p>{noise}</p></div></div></form>""",
    "nameless": """<div>{menu}</div><div>We use biscuits.</div>
        <div><div><h1>{title}</h1>{body}</div><div><h3>Also</h3><div>{noise}</div></div></div>
        <div>All rights reserved.</div>""",
    "table": """<table><tr><td>{menu}<td><h2>{title}</h2>{body}<tr><td>Printed daily.</table>""",
}


def make_site_pages(layout: str, count: int = 8) -> list[tuple[str, str]]:
    """Generate (HTML, expected main text) pairs for the given layout."""
    menu = "".join(
        f'<a href="/{name}">{name}</a> ' for name in ("home", "news", "about")
    )
    samples = []
    for index in range(count):
        title = generate_text(index, 4)
        paragraphs = [
            generate_text(100 * index + offset, 50) for offset in range(1 + index % 4)
        ]
        body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
        page = LAYOUTS[layout].format(
            menu=menu, title=title, body=body, noise=generate_text(-index, 12)
        )
        samples.append((page, "\n\n".join([title, *paragraphs])))
    return samples


def make_sidebar(seed: int, count: int) -> str:
    """Build a sidebar with two nodes per box and class names unique to the seed."""
    class_names = ("".join(words(seed * count + box, 3)) for box in range(count))
    links = "".join(
        f'<div class="{name}"><a href="/">more</a></div>' for name in class_names
    )
    return f"<aside>{links}</aside>"


def make_single_host_df(spark, samples):
    rows = [
        (page_id, "https://one.test/", page)
        for page_id, (page, _) in enumerate(samples)
    ]
    return create_local_dataframe(spark, rows, SCHEMAS["pages"])


def induce_wrapper(*pages: str):
    return from_json(
        to_json(reduce(generalise, (parse_page(page)[0] for page in pages)))
    )


@pytest.mark.parametrize(
    ("pages", "expression"),
    [
        (["<h1>a</h1><p>x</p>", "<h1>a</h1><p>y</p>"], "<h1>#fixed</><p>#text</>"),
        (["<h1>a</h1><p>x</p>", "<p>y</p>"], "(<h1>#fixed</>)?<p>#text</>"),
        (["<div>a</div>", "<div>b</div><div>c</div>"], "(<div>#text</>)+"),
        (["<dt>a<dd>b", "<dt>c<dd>d<dt>e<dd>f"], "(<dt>#text</><dd>#text</>)+"),
        (["<h1>a</h1>", "<h1>b</h1><p>x<p>y"], "<h1>#text</>(<p>#text</>)*"),
        (
            ["<h1>a<h2>b<h3>c<h4>d<h5>e<h6>f" * 2],
            f"({'#fixed</>'.join(HEADING_TAGS)}#fixed</>)+",
        ),
    ],
)
def test_mismatches_generalise_to_slots_optionals_and_repetitions(pages, expression):
    assert induce_wrapper(*pages).expression() == expression


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_extracts_article_from_every_layout(spark, broadcast_bytes):
    samples = [
        (f"https://{layout}.test/", *page)
        for layout in LAYOUTS
        for page in make_site_pages(layout)
    ]
    rows = [(page_id, url, page) for page_id, (url, page, _) in enumerate(samples)]
    pages = create_local_dataframe(spark, rows, SCHEMAS["pages"]).repartition(3)
    actual = (
        extract_main_text(pages, broadcast_bytes=broadcast_bytes)
        .orderBy("page_id")
        .collect()
    )
    assert [row.text for row in actual] == [text for *_, text in samples]


def test_salted_join_applies_wrapper_to_all_pages_of_large_host(spark):
    samples = [("https://large.test/", *page) for page in make_site_pages("named", 40)]
    samples += [("https://small.test/", *page) for page in make_site_pages("named", 4)]
    samples += [(None, *page) for page in make_site_pages("declared", 12)]
    rows = [(page_id, url, page) for page_id, (url, page, _) in enumerate(samples)]
    pages = with_conflicting_columns(
        create_local_dataframe(spark, rows, SCHEMAS["pages"]), "_salt"
    )
    result_df = extract_main_text(pages, broadcast_bytes=0, pages_per_task=5)
    assert result_df.columns == [*pages.columns, "text"]
    assert [row.text for row in result_df.orderBy("page_id").collect()] == [
        text for *_, text in samples
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_layouts_exceeding_wrapper_size_limit_use_overflow_wrappers(
    spark, broadcast_bytes
):
    samples = [
        (
            page.replace("x3", "".join(words(layout, 3))) + make_sidebar(layout, 100),
            text,
        )
        for layout in range(30)
        for page, text in make_site_pages("named", 3)
    ]
    pages = with_conflicting_columns(make_single_host_df(spark, samples), "_entry")
    result_df = extract_main_text(
        pages, broadcast_bytes=broadcast_bytes, pages_per_task=20
    )
    assert result_df.columns == [*pages.columns, "text"]
    assert [row.text for row in result_df.orderBy("page_id").collect()] == [
        text for _, text in samples
    ]


def test_overflow_wrappers_are_bounded_and_independent_of_partitioning(spark):
    pages = make_single_host_df(
        spark, [(make_sidebar(seed, 100), "") for seed in range(30)]
    )
    first, second = (
        infer_wrappers(pages.repartition(n_partitions)).collect()
        for n_partitions in (1, 5)
    )
    assert len(first) > 1 and sorted(first) == sorted(second)
    assert all(from_json(row.wrapper).size() <= MAX_WRAPPER_NODES for row in first)


def test_oversized_pages_share_a_wrapper(spark):
    sidebar = make_sidebar(9, MAX_WRAPPER_NODES // 2)
    samples = [
        (page + sidebar + make_sidebar(n, 1), text)
        for n, (page, text) in enumerate(make_site_pages("named", 4))
    ]
    actual = (
        extract_main_text(make_single_host_df(spark, samples))
        .orderBy("page_id")
        .collect()
    )
    assert [row.text for row in actual] == [text for _, text in samples]


def make_pages_with_notices(count: int, n_notices: int) -> list[tuple[str, str]]:
    return [
        (page.replace("Thanks for reading.", f"Offer {index % n_notices}."), text)
        for index, (page, text) in enumerate(make_site_pages("named", count))
    ]


def test_rotating_notices_become_boilerplate_at_three_pages_each(spark):
    rows, expected = [], []
    for count, n_notices in [(35, 12), (36, 12), (119, 40), (120, 40)]:
        for index, (page, text) in [
            *enumerate(make_pages_with_notices(count, n_notices))
        ] * 2:
            rows.append((len(rows), f"https://of{count}.test/", page))
            below_threshold = count < 3 * n_notices
            expected.append(
                f"{text}\n\nOffer {index % n_notices}." if below_threshold else text
            )
    pages = create_local_dataframe(spark, rows, SCHEMAS["pages"]).repartition(3)
    assert [
        row.text for row in extract_main_text(pages).orderBy("page_id").collect()
    ] == expected


def test_notices_are_counted_across_host_wrappers(spark):
    samples = [
        (page + make_sidebar(n, 100), text)
        for n, (page, text) in enumerate(make_pages_with_notices(36, 12))
    ]
    actual = (
        extract_main_text(make_single_host_df(spark, samples))
        .orderBy("page_id")
        .collect()
    )
    assert [row.text for row in actual] == [text for _, text in samples]


@pytest.mark.parametrize(("n_boxes", "shapes_per_part"), [(100, 4096), (1, 2)])
def test_notice_counts_include_shard_overflow(spark, n_boxes, shapes_per_part):
    samples = [
        (page + make_sidebar(n, n_boxes), text)
        for n, (page, text) in enumerate(make_pages_with_notices(36, 12))
    ]
    with patch.multiple(extraction, _STRANDS=2, _SHAPES_PER_PART=shapes_per_part):
        actual = (
            extract_main_text(make_single_host_df(spark, samples))
            .orderBy("page_id")
            .collect()
        )
    assert [row.text for row in actual] == [text for _, text in samples]


def test_host_task_merges_only_first_shapes_of_each_shard(spark):
    samples = [(make_sidebar(seed, 1), "") for seed in range(40)]
    with patch.multiple(extraction, _STRANDS=2, _SHAPES_PER_PART=3):
        input_dfs = (
            make_single_host_df(spark, samples * 2).repartition(n_partitions)
            for n_partitions in (1, 5)
        )
        first, second = (infer_wrappers(pages).collect() for pages in input_dfs)
    assert sorted(first) == sorted(second)
    overflow_shapes = [row.shapes for row in first if row.shapes]
    assert (
        len(overflow_shapes) == len(first) - 1 and max(map(len, overflow_shapes)) == 3
    )
    assert (
        len(set().union(*overflow_shapes))
        == sum(map(len, overflow_shapes))
        == 40 - 2 * 3
    )


def test_removing_unmarked_boilerplate_requires_wrapper():
    pages = make_site_pages("named")
    page, text = pages[1]
    assert extract_article_text(page, None) == f"{text}\n\nThanks for reading."
    assert (
        extract_article_text(page, induce_wrapper(*(page for page, _ in pages))) == text
    )


def test_duplicate_articles_are_not_treated_as_boilerplate():
    pages = [
        f'<div class="ad">{generate_text(n, 99)}</div><h1>Same</h1><p>Story.</p>'
        for n in range(9)
    ]
    assert extract_article_text(pages[0], induce_wrapper(*pages)) == "Same\n\nStory."


def test_mismatched_wrapper_preserves_article_text():
    page, text = make_site_pages("declared")[2]
    assert (
        extract_article_text(
            page, induce_wrapper(*(page for page, _ in make_site_pages("nameless")))
        )
        == text
    )


def test_wrappers_are_independent_of_partitioning(spark):
    rows = [
        (0, "http://ONE.test:80/", page)
        for layout in LAYOUTS
        for page, _ in make_site_pages(layout)
    ]
    pages = create_local_dataframe(spark, rows, SCHEMAS["pages"])
    first, second = (
        infer_wrappers(pages.repartition(n_partitions)).collect()
        for n_partitions in (1, 5)
    )
    assert first == second and first[0].host == "one.test"


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>a &amp;lt; &eacute;&#233;&#xE9;&nbsp;\n b<br>c</p>", "a &lt; ééé b c"),
        ("<P>un<b>closed<p>1 < 2</i></div><p> </p>tail", "unclosed\n\n1 < 2\n\ntail"),
        (
            '<script>x="</p><p>no"</script><!-- <p>no --><p title="a>b">yes<style>p{',
            "yes",
        ),
        (
            '<p>one <button>no</button><span class="ad">no</span>two<p hidden>no<p',
            "one two",
        ),
        ("<nav>menu</nav><article></article><footer>end</footer>", ""),
        ("<div>" * 5000 + "deep", "deep"),
        ("&#" + "9" * 5000 + ";", "\N{REPLACEMENT CHARACTER}"),
        (
            '<article class="post comments-open"><p>Short.</article><p class="ad">no',
            "Short.",
        ),
        (
            "<form><article><h1>A</h1><p>b</article></form><div>a long imprint</div>",
            "A\n\nb",
        ),
        (
            '<p>The <span class="share-price">12 dollars</span> quote.',
            "The 12 dollars quote.",
        ),
        (
            '<article><section id="related-work">a</section><div id="social-history">b',
            "a\n\nb",
        ),
        (
            '<h1>A</h1><section id="related-work">b</section><div class="related-posts">no',
            "A\n\nb",
        ),
        (
            "<div><relative-time>Today</relative-time> we <x-icon/>met.</div>",
            "Today we met.",
        ),
        (
            '<my-page>a<p>b</p><my-box class="sidebar"><p>no</my-box></my-page>',
            "a\n\nb",
        ),
    ],
    ids=lambda text: text[:30],
)
def test_handles_edge_case_markup(page, text):
    assert extract_article_text(page, induce_wrapper(page)) == text


@pytest.mark.parametrize("depth", [10, 80, 5000])
@pytest.mark.parametrize("end_tag", ["</div>", ""])
def test_extraction_is_independent_of_nesting_depth(depth, end_tag):
    comment_thread = '<div class="comment"><p>a reply</p>' * depth + "</div>" * depth
    samples = make_site_pages("declared", 3)
    pages = (
        page.replace("</article>", f"{comment_thread}</article>", 1)
        for page, _ in samples
    )
    pages = ["<div>" * depth + page + end_tag * depth for page in pages]
    assert (
        extract_article_text(pages[2], None)
        == extract_article_text(pages[2], induce_wrapper(*pages))
        == samples[2][1]
    )


@pytest.mark.parametrize("siblings", [64, 65, 300])
@pytest.mark.parametrize("growth", [0, 1])
def test_extraction_is_independent_of_sibling_count(siblings, growth):
    seed_ranges = (
        range(1000 * n, 1000 * n + siblings - 2 + growth * n) for n in range(4)
    )
    articles = [[generate_text(seed, 9) for seed in seeds] for seeds in seed_ranges]
    pages = [
        "".join(
            f"<div>{text}</div>" for text in ("We use biscuits.", *blocks, "Imprint")
        )
        for blocks in articles
    ]
    assert extract_article_text(pages[1], induce_wrapper(*pages)) == "\n\n".join(
        articles[1]
    )


def test_job_uses_wrappers_to_remove_notices_inside_articles(spark, tmp_path):
    notices = {"letter": "Subscribe to our letter.", "legal": generate_text(-1, 400)}
    rows, expected = [], []
    for host, notice in notices.items():
        for page, text in make_site_pages("declared", 12):
            page_with_notice = page.replace(
                '<div class="ad">', f'<p>{notice}</p><div class="ad">'
            )
            assert extract_article_text(page_with_notice, None) == f"{text}\n\n{notice}"
            rows.append((len(rows), f"https://{host}.test/", page_with_notice))
            expected.append(text)
    for index in range(12):
        reprint_paragraphs = [
            "Same title",
            *(generate_text(seed, 30) for seed in range(4)),
            generate_text(100 + index, 40),
        ]
        list_items = [
            generate_text(200 + index, 9),
            "Yes",
            generate_text(300 + index, 9),
        ]
        rows.append(
            (
                len(rows),
                "https://reprints.test/",
                "<p>" + "<p>".join(reprint_paragraphs),
            )
        )
        rows.append(
            (len(rows), "https://lists.test/", "<ul><li>" + "<li>".join(list_items))
        )
        expected += map("\n\n".join, (reprint_paragraphs, list_items))
    create_local_dataframe(spark, rows, SCHEMAS["pages"]).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    actual = jobs.page_texts(spark, str(tmp_path)).orderBy("page_id").collect()
    assert [row.text for row in actual] == expected


def test_handles_edge_case_rows(spark):
    paragraphs = [generate_text(seed, 10) for seed in range(30_000)]
    rows = [(1, "http://a.test", None), (2, "http://a.test", ""), (3, "no url", "x")]
    rows += [
        (4, "http://a.test", "<p>" + "<p>".join(paragraphs)),
        *[(None, None, "<p>y")] * 2,
    ]
    pages = with_conflicting_columns(
        create_local_dataframe(spark, rows, SCHEMAS["pages"]), "text"
    )
    actual = extract_main_text(pages).orderBy("page_id").collect()
    assert [row.text for row in actual] == [
        "y",
        "y",
        "",
        "",
        "x",
        "\n\n".join(paragraphs),
    ]
    assert preserves_conflicting_columns(actual)


def test_job_extracts_article_from_each_page(spark, sample_dir):
    actual = collect_by_key(jobs.page_texts(spark, sample_dir), "page_id")
    for page in read_table(spark, sample_dir, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]+>", article)
        )
        text = "\n\n".join(filter(None, blocks))
        assert actual[page.page_id] == (page.page_id, page.url, text, len(text))
