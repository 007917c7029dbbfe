"""The pages in these tests are synthetic, and some are deliberately malformed."""

import html
import random
import re
from functools import reduce

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm import queries
from riskloom.llm.html_text import extract_main_text
from riskloom.llm.html_tokens import CLOSE, TEXT, tokenize
from riskloom.llm.wrappers import (
    GROUP,
    Term,
    collapse_repeated_groups,
    generalise,
    parse,
)
from riskloom.sources.tables import read_table
from tests.llm.corpus import assert_rows_equal, generate_text, table
from tests.support import data_dir, collect_sorted_tuples

PAGE_SCHEMA = "page_id long, url string, html string"

SITE_TEMPLATES = {
    "semantic": """<header><h1>The Site</h1></header><nav>{menu}</nav><div class="cookie-notice">We use cookies.</div>
        <main><article><header><h1>{title}</h1></header>{lead}<div class="ad">{noise}</div>{rest}
        <form><label>Mail</label><button>Go</button></form><section id="comments">{comments}</section></article></main>
        <aside><p>{noise}</p></aside><footer>{noise}</footer>""",
    "obfuscated": """<div class="aa">{menu}</div><div class="bb"><div class="cc"><h1>{title}</h1>{lead}{rest}
        <div class="dd">Read this site every day, and tell all your friends.</div></div><div class="ee">{comments}</div>
        </div><div class="ff"><p>{noise}</p></div>""",
    "bare": "<div>{menu}</div><div>Our long legal notice. "
    + "It never changes. " * 60
    + """</div>
        <div><h1>{title}</h1></div><div>{lead}{rest}</div><div>{noise}</div>""",
    "threaded": """<div class="entry"><h1>{title}</h1>{lead}{rest}<div class="hh">{comments}</div></div>""",
    "titled": """<div class="k1">{noise}</div><div class="k2"><h1>{title}</h1>{lead}
        <div><h4>Related stories</h4><p>{noise}</p></div>{rest}<div><h3>Leserbriefe</h3><p>{noise}</p></div></div>""",
    "tables": "<table><tr><td>{menu}<td><h1>{title}</h1>{lead}{rest}<td>{noise}<tr><td>Imprint</table>",
    "framed": """<form id="page"><div class="layout has-sidebar"><div class="postBody"><h1>{title}</h1>{lead}{rest}
        <div class="shareBar">{noise}</div></div><div id="sidebar-2">{noise}</div></div></form>""",
    "sections": """<div>{menu}</div><div class="story"><h1>{title}</h1><section>{lead}</section>
        <section>{rest}</section></div><div class="more"><article><h3><a href=x>{noise}</a></h3></article></div>""",
}


def generate_page(rng: random.Random, site: str) -> tuple[str, str]:
    title = generate_text(rng, 5)
    paragraphs = [
        generate_text(rng, rng.randint(20, 60)) for _ in range(rng.randint(2, 6))
    ]
    comments = [
        f'<div class="gg"><div>{generate_text(rng, 2)}</div><p>{generate_text(rng, 40)}</p></div>'
        for _ in range(8)
    ]
    links = "".join(
        f'<li><a href="/{i}">{generate_text(rng, 2)}</a>'
        for i in range(rng.randint(3, 6))
    )
    body = SITE_TEMPLATES[site].format(
        menu=f"<ul>{links}</ul>",
        title=title,
        lead=f"<p>{paragraphs[0]}</p>",
        rest="".join(f"<p>{text}</p>" for text in paragraphs[1:]),
        noise=generate_text(rng, 12),
        comments="".join(comments[: rng.randint(0, 8)]),
    )
    return (
        f"<html><head><title>{title}</title></head><body>{body}</body></html>",
        "\n".join([title, *paragraphs]),
    )


def induce_wrapper(*pages: str) -> Term:
    return reduce(
        generalise,
        [collapse_repeated_groups(parse(tokenize(page)[0])) for page in pages],
    )


def as_pattern(term: Term) -> str:
    children_pattern = "".join(map(as_pattern, term.children))
    term_pattern = {TEXT: f"{TEXT},", GROUP: children_pattern}.get(
        term.label, f"{term.label},{children_pattern}{CLOSE},"
    )
    return f"(?:(?:{term_pattern}){'+' * term.repeated}){'?' * term.optional}"


def test_mismatches_become_optional_and_repeated_groups():
    wrapper = induce_wrapper(
        "<h1>a</h1><dl><dt>b<dd>c</dl><div>d</div>",
        "<h1>a</h1><h2>e</h2><dl><dt>b<dd>c<dt>f<dd>g<dt>h<dd>i</dl><div>d</div><div>j</div>",
    )
    assert (
        " ".join(wrapper.tokens())
        == "h1 #text / h2 #text / ? dl #group dt #text / dd #text / / + / div #text / +"
    )


MARKUP = st.lists(
    st.sampled_from(
        ["<div>", "</div>", "<p>", "</p>", "<h2>x</h2>", "<li>", "<br>", "x"]
    ),
    max_size=14,
)


@settings(deadline=None, max_examples=500)
@given(st.lists(MARKUP.map("".join), min_size=1, max_size=4))
def test_wrapper_matches_all_input_pages(pages):
    wrapper = induce_wrapper(*pages)
    assert sum(len(slot.members) for slot in wrapper.slots()) == sum(
        len(tokenize(page)[1]) for page in pages
    )
    for page in pages:
        assert re.fullmatch(
            as_pattern(wrapper), ",".join(["body", *tokenize(page)[0], CLOSE, ""])
        )


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<p>a&amp;b &lt;p&gt; &#233;&nbsp;\n <b>bo</b>ld<br>next",
            ["a&b <p> é bold", "next"],
        ),
        (
            '<script>"</p>"</script><style>p{}</style><!-- <p>no --><P title="a>b">1 < 2</P>',
            ["1 < 2"],
        ),
        (
            "<p>see <svg><text>icon</text></svg>this<span hidden>x</span><img alt=y></p>after<script>open",
            ["see this", "after"],
        ),
        ("</div></p>text<a href='", ["text"]),
    ],
)
def test_tokenize_returns_expected_text_blocks(page, blocks):
    assert [block.text for block in tokenize(page)[1]] == blocks


@pytest.mark.parametrize("shapes_at_once", [256, 3])
def test_extracts_articles_across_layouts(spark, shapes_at_once):
    rng = random.Random(1)
    pages = [
        (f"http://{site}.test/{i}", *generate_page(rng, site))
        for site in SITE_TEMPLATES
        for i in range(60)
    ]
    pages += [
        (f"http://only-{site}.test/", *generate_page(rng, site))
        for site in ("semantic", "tables", "framed")
    ]
    pages_df = table(
        spark, [(i, url, page) for i, (url, page, _) in enumerate(pages)], PAGE_SCHEMA
    )
    text_by_url = dict(
        collect_sorted_tuples(
            extract_main_text(pages_df, shapes_at_once=shapes_at_once), "url", "text"
        )
    )
    assert {
        url: text_by_url[url] for url, _, text in pages if text_by_url[url] != text
    } == {}


def find_mismatched_hosts(
    spark, pages: list[tuple[str, str, str]], **options
) -> set[str]:
    """Given ``(host, html, expected_text)`` tuples, return the hosts with any incorrectly extracted page."""
    pages_df = table(
        spark,
        [(i, f"http://{host}/", page) for i, (host, page, _) in enumerate(pages)],
        PAGE_SCHEMA,
    )
    extracted = collect_sorted_tuples(
        extract_main_text(pages_df, **options), "page_id", "text"
    )
    return {
        pages[page_id][0] for page_id, text in extracted if text != pages[page_id][2]
    }


def test_wrapper_handles_obfuscated_attributes_where_single_page_extraction_fails(
    spark,
):
    def obfuscate_attributes(page: str) -> str:
        return re.sub(
            r'(class|id)="([^"]*)"',
            lambda match: f'{match[1]}="x{match[2].encode().hex()}"',
            page,
        )

    rng, pages = random.Random(3), []
    for site in SITE_TEMPLATES:
        site_pages = [
            (obfuscate_attributes(page), text)
            for page, text in (generate_page(rng, site) for _ in range(30))
        ]
        pages += [(site, *page) for page in site_pages] + [
            (f"alone.{site}", *site_pages[0])
        ]
    mismatched = find_mismatched_hosts(spark, pages)
    assert mismatched.isdisjoint(SITE_TEMPLATES) and mismatched >= {
        "alone.semantic",
        "alone.obfuscated",
        "alone.framed",
    }


FULL_ARTICLE_TEMPLATES = {
    "topics": """<article><h1>{}</h1><p>{}</p><section id="discussion"><h2>Discussion</h2><p>{}</p></section>
        <div id="related-work"><h2>Related work</h2><p>{}</p><p>{}</p></div></article>""",
    "state": """<h1>{}</h1><div class="post comments-open"><p>{}</p><p>{}</p></div>""",
    "misnamed": """<h1>{}</h1><div class="sidebar-left"><p>{}</p><p>{}</p></div>""",
    "siblings": """<div><h1>{}</h1><div class="a"><p>{}</p></div><div class="b"><p>{}</p><p>{}</p></div></div>""",
    "lead": """<article><header><h1>{}</h1><p>{}</p></header><p>{}</p></article>""",
    "attribute": """<article><h1>{}</h1><p title="a hidden gem">{}</p><p><i title="not hidden ">{}</i></p></article>""",
    "deep": "<div>" * 3_000
    + "<nav>menu</nav><article><h1>{}</h1><p>{}</p></article><footer>imprint</footer>",
}


def test_extracts_full_article_despite_misleading_markup(spark):
    rng, pages = random.Random(4), []
    for site, template in FULL_ARTICLE_TEMPLATES.items():
        for i in range(20):
            body = template.format(
                *[generate_text(rng, rng.randint(15, 40)) for _ in range(5)]
            )
            blocks = [
                block.text
                for block in tokenize(body)[1]
                if block.text not in ("menu", "imprint")
            ]
            pages.append(
                (
                    site,
                    f"<nav><a>Home</a></nav>{body}" + "<footer>f</footer>" * (i % 2),
                    "\n".join(blocks),
                )
            )
    assert find_mismatched_hosts(spark, pages) == set()


def test_removes_boilerplate_given_two_or_more_pages_regardless_of_shape_count(spark):
    rng, pages = random.Random(5), []
    for n_pages in (2, 3, 4, 5, 40):
        for i in range(n_pages):
            text = generate_text(rng, 30)
            page = f'<nav class="m{i}">x</nav><article><div class="zz">Read us daily.</div><p>{text}</p></article>'
            pages.append((f"host{n_pages}", page, text))
    assert find_mismatched_hosts(spark, pages, shapes_at_once=4) == set()


def test_repeated_group_can_have_any_length():
    record = "".join(f'<p class="f{i}">x</p>' for i in range(9))
    (group,) = induce_wrapper(record * 3, record).children
    assert (group.label, group.repeated, len(group.children)) == (GROUP, True, 9)


def test_page_texts_match_article_elements_in_sample_data(spark):
    def extract_article_text(page: str) -> str:
        fragments = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        return "\n".join(
            filter(
                None,
                (" ".join(html.unescape(fragment).split()) for fragment in fragments),
            )
        )

    pages = collect_sorted_tuples(read_table(spark, data_dir("sf0.01"), "pages"))
    expected = [
        (page_id, url, extract_article_text(page), len(extract_article_text(page)))
        for page_id, url, page in pages
    ]
    assert_rows_equal(queries.page_texts(spark, data_dir("sf0.01")), expected)


def test_edge_case_rows(spark):
    page, text = generate_page(random.Random(2), "semantic")
    paragraphs = [f"paragraph {i}" for i in range(20_000)]
    cases = [
        (1, None, None, ""),
        (2, "no scheme", "", ""),
        (3, "http://a/", "just text", "just text"),
        (4, "http://b/", "<nav>menu</nav><footer>imprint</footer>", ""),
        (5, "http://c/", "<div>" * 5_000 + "deep", "deep"),
        (
            6,
            "http://d/",
            "<article><p>" + "<p>".join(paragraphs),
            "\n".join(paragraphs),
        ),
        (
            7,
            "http://e/",
            "<article id=one><p>tie</p></article><article id=two><p>eit</p></article>",
            "tie",
        ),
        *[(None, "http://copies/", page, text)] * 5,
    ]
    result_df = extract_main_text(
        table(spark, [case[:3] for case in cases], PAGE_SCHEMA)
    )
    assert_rows_equal(
        result_df, [(page_id, url, text) for page_id, url, _, text in cases]
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(table(spark, [], PAGE_SCHEMA)).isEmpty()
