import html
import random
import re
from functools import cache
from os.path import commonprefix

import pytest
from hypothesis import given
from hypothesis import strategies as st

from reqsieve.llm import queries
from reqsieve.llm.html_lines import CHROME, UNMARKED, extract_page_lines
from reqsieve.llm.page_differencing import align_lines, extract_main_text
from tests.llm.support import create_df, add_clashing_columns
from tests.support.tables import assert_rows_equal, collect_records

SCHEMA = "page_id long, url string, html string"


def make_page_without_markup_hints(section: str, *paragraphs: str) -> str:
    """Build a synthetic page whose markup does not distinguish boilerplate from content."""
    blocks = ["Example Times", f"All about {section}", *paragraphs, "Write to us"]
    return "".join(f"<div>{block}</div>" for block in blocks)


@pytest.mark.parametrize(
    "markup, expected",
    [
        (
            "<title>T</title><style>p{}</style><script>x='</p>'</script><p>a<!-- c --> <b>b</b>c",
            ["a bc"],
        ),
        (
            "<p> a\n\t&amp;&nbsp;&#233;&lt;b&gt; </p><p></p><p>1 < 2",
            ["a & é<b>", "1 < 2"],
        ),
        (
            "<p><b>open<br><p>next</i></p>after<ul><li>one<li>two</ul>",
            ["open", "next", "after", "one", "two"],
        ),
        (
            "<p class=ad>Buy<p>Text<form>Name<button>Go</button></form><p hidden>no",
            ["Text"],
        ),
        (
            "<div class='page has-sidebar'><p>Text</p><div id=userComments><p>First!</div></div>",
            ["Text"],
        ),
        (
            "<div><a href=/>Home</a> | <a href=/a>About</a></div><p>See <a href=/>this</a>",
            ["See this"],
        ),
        (
            "<header>Site</header><p>Out<article><header><h1>Head</h1></header><p>In<aside>More",
            ["Head", "In"],
        ),
        ("<form><nav>Menu</nav><main><p>Text</p></main></form>", ["Text"]),
        (
            "<article>Ad</article><div>A much longer story</div>",
            ["Ad", "A much longer story"],
        ),
        ("<div>" * 50_000 + "deep" + "</span>" * 50_000, ["deep"]),
        (
            "<article class='post comments-open'><p>Text</p><article class=comment>Me too</article></article>",
            ["Text"],
        ),
        (
            "<div class=layout-sidebar><article><p>Text</p></article><div class=sidebar>More</div></div>",
            ["Text"],
        ),
        (
            "<div class=sidebar><article class='post share'><h1>Head</h1>Text</article></div>",
            ["Head", "Text"],
        ),
        ("<form><nav>Menu</nav><article><p>Text</p></article></form>", ["Text"]),
        ("<form><div><p>Text</p></div><footer>Imprint</footer></form>", ["Text"]),
        (
            "<div>The whole story</div><div id=comments><article>Me too</article></div>",
            ["The whole story"],
        ),
        (
            "<p>The <span class=search-hit>budget</span> was <b class=alert>passed</b>.",
            ["The budget was passed."],
        ),
        (
            "<article><section id=related-work><p>Prior</p><ul><li><a href=/>Paper</a></ul>",
            ["Prior", "Paper"],
        ),
        ("<nav>Menu</nav><footer><p>Imprint</p></footer>", []),
    ],
    ids=range(19),
)
def test_detects_boilerplate_from_markup_alone(markup, expected):
    assert [
        text for text, label in extract_page_lines(markup) if label != CHROME
    ] == expected


@given(st.text("abcd", max_size=12), st.text("abcde", max_size=12))
def test_aligns_lines_by_longest_common_subsequence(lines, other_lines):
    @cache
    def lcs_length(a: str, b: str) -> int:
        if not a or not b:
            return 0
        return (
            1 + lcs_length(a[1:], b[1:])
            if a[0] == b[0]
            else max(lcs_length(a[1:], b), lcs_length(a, b[1:]))
        )

    common = "".join(lines[index] for index in sorted(align_lines(lines, other_lines)))
    assert (
        len(common) == lcs_length(lines, other_lines) == lcs_length(common, other_lines)
    )


def test_differencing_detects_templates_without_markup_hints(spark):
    pages, expected = [], []
    for page_id in range(90):
        host = "hot.example" if page_id % 3 else "Other.example:8080"
        section = ("arts", "sport")[page_id % 2]
        story = [
            f"Story {page_id} begins here, at some length.",
            f"Story {page_id} ends.",
        ]
        pages.append(
            (
                page_id,
                f"https://{host}/{section}/{page_id}",
                make_page_without_markup_hints(section, *story),
            )
        )
        expected.append((page_id, "\n".join(story), 3, 0))
    extracted = collect_records(extract_main_text(create_df(spark, pages, SCHEMA)))
    assert_rows_equal(
        [(r.page_id, r.text, r.n_shared_lines, r.n_marked_lines) for r in extracted],
        expected,
    )
    assert all((row.nearest_page_id - row.page_id) % 2 == 0 for row in extracted)


def test_removes_prose_like_boilerplate_shared_by_all_neighbours(spark):
    page = "<main><p>We use cookies. Accept all.</p><p>Story {}.</p>{}<p>Copyright Example Ltd.</p></main>"
    pages = [
        (n, f"http://a.example/{n}", page.format(n, "<p>A saying.</p>" * (n < 5)))
        for n in range(6)
    ]
    expected = [
        (n, f"Story {n}." + "\nA saying." * (n < 5), n - 1 if n else 1, 2, 0)
        for n in range(6)
    ]
    assert_rows_equal(
        extract_main_text(create_df(spark, pages, SCHEMA)).drop("url"), expected
    )


def test_keeps_content_shared_by_versions_of_same_article(spark):
    page = "<h1>Head</h1><div>The story, which is the same in all versions.</div><div>Updated at {}</div>"
    extracted = extract_main_text(
        create_df(
            spark, [(n, f"a.example/?v={n}", page.format(n)) for n in range(6)], SCHEMA
        )
    )
    assert {row.n_shared_lines for row in collect_records(extracted)} == {0}


def test_random_sites_match_reference_implementation(spark):
    """Common lines appear in the same order on every page, so alignment finds every line two pages share."""
    rng, pages, expected = random.Random(1), [], []
    blocks = [
        f"<{tag}>Line {n}</{tag}>" for n, tag in enumerate(["nav", "div", "p"] * 3)
    ]
    for page_id in range(200):
        sampled_blocks = [
            block
            for n, block in enumerate(blocks)
            if rng.random() < (0.1, 0.6, 0.97)[n // 3]
        ]
        url = f"site{int(rng.expovariate(0.4)):02d}.example/{rng.randrange(1_000):03d}-{page_id:03d}"
        pages.append(
            (
                page_id,
                url,
                f"<main>{''.join(sampled_blocks)}<p>The story of page {page_id}</p></main>",
            )
        )
    sorted_pages = sorted(
        (url, page_id, dict(extract_page_lines(markup)))
        for page_id, url, markup in pages
    )
    for index, (url, page_id, line_labels) in enumerate(sorted_pages):
        neighbours = [
            n
            for n, other in enumerate(sorted_pages)
            if 0 < abs(n - index) <= 6 and other[0][:6] == url[:6]
        ]
        neighbours.sort(
            key=lambda n: (
                -len(commonprefix([url, sorted_pages[n][0]])),
                abs(n - index),
                n,
            )
        )
        shared_lines = set()
        for line, label in line_labels.items():
            matches = [line in sorted_pages[n][2] for n in neighbours]
            if {CHROME: any(matches), UNMARKED: matches and all(matches[:2])}.get(
                label, len(matches) >= 3 and all(matches)
            ):
                shared_lines.add(line)
        content_lines = [
            line
            for line, label in line_labels.items()
            if line not in shared_lines and label != CHROME
        ]
        expected.append(
            (
                page_id,
                "\n".join(content_lines),
                sorted_pages[neighbours[0]][1] if neighbours else None,
                len(shared_lines),
            )
        )
    assert_rows_equal(
        extract_main_text(create_df(spark, pages, SCHEMA)).drop(
            "url", "n_marked_lines"
        ),
        expected,
    )


def test_handles_edge_case_pages(spark):
    page_with_quote = "<article><p>Own words {0}.</p><p>A saying.</p><div>Tell a friend</div><p>More of {0}.</p></article>"
    long_story = [f"Paragraph {n}" for n in range(20_000)]
    cases = [
        (1, "http://a.example/1", None, ""),
        (2, "http://a.example/2", "", ""),
        (3, None, "<nav>Menu</nav><p>No address</p>", "No address"),
        (None, None, "<p>No address</p><p>nor id</p>", "No address\nnor id"),
        (
            4,
            "http://alone.example/",
            make_page_without_markup_hints("it", "Text"),
            "Example Times\nAll about it\nText\nWrite to us",
        ),
        *[(5, "http://twice.example/", "<p>Repeated row</p>", "Repeated row")] * 2,
        *[
            (
                n,
                f"http://b.example/x?ref={n}",
                make_page_without_markup_hints("x", "One story"),
                "One story",
            )
            for n in (6, 7, 8)
        ],
        (
            9,
            "http://b.example/y",
            make_page_without_markup_hints("x", *long_story),
            "\n".join(long_story),
        ),
        *[
            (
                n,
                f"c.example/{n}",
                page_with_quote.format(n),
                f"Own words {n}.\nA saying.\nMore of {n}.",
            )
            for n in (10, 11)
        ],
    ]
    pages = add_clashing_columns(
        create_df(spark, [case[:3] for case in cases], SCHEMA), "text", "address", "run"
    )
    assert_rows_equal(
        extract_main_text(pages).select("page_id", "url", "text"),
        [(*c[:2], c[3]) for c in cases],
    )
    assert extract_main_text(pages.limit(0)).isEmpty()


def test_job_extracts_articles_from_sample_pages(spark, sample):
    def extract_article(markup: str | None) -> str:
        body = (markup or "").partition("<article>")[2].partition("</article>")[0]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", body)
        )
        return "\n".join(filter(None, blocks))

    expected = [
        (page.page_id, extract_article(page.html), len(extract_article(page.html)))
        for page in sample.pages
    ]
    assert_rows_equal(
        queries.main_text(spark, sample.dir).select("page_id", "text", "n_chars"),
        expected,
    )
