"""Tests for HTML parsing, tree matching and wrapper-based text extraction on synthetic pages."""

from __future__ import annotations

import html
import re
from collections import Counter
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lapsemart.llm import dom, queries, wrappers
from lapsemart.llm.wrappers import (
    WrapperNode,
    extract_main_text,
    extract_texts_from_trees,
)
from tests.llm.support import make_df, generate_prose
from tests.support import row_multiset, read_source_rows

PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)


def extract_main_texts(*pages: str) -> list[str]:
    return extract_texts_from_trees(
        [dom.parse(page) for page in pages], template_share=0.8, min_pages=4
    )


def unmarked_page(text: str) -> str:
    """Build a page with no semantic tags or classes, so only induction can detect its template."""
    paragraphs = "".join(f"<p>{line}</p>" for line in text.split("\n"))
    return (
        "<div><div>The Daily Made-Up</div><p>Since 1901</p></div>"
        f"<div><p>By our staff</p>{paragraphs}<p>Tell a friend.</p></div><div>Imprint</div>"
    )


def test_extracts_article_from_each_sample_page(spark, sample_root):
    data_dir = str(sample_root / "sf0.1")
    expected = Counter()
    for row in read_source_rows(data_dir, "pages"):
        article = re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected[row["page_id"], row["url"], text, len(text)] += 1
    assert row_multiset(queries.page_texts(spark, data_dir)) == expected


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("plain &lt;text&gt; &amp;amp; 1 < 2 &#x1F600;", "plain <text> &amp; 1 < 2 😀"),
        (
            "<P>a\n <B>b</B>c<br>d<p>e</p>f<hr>g<ul><li>h<li>i</ul>",
            "a bc d\ne\nf\ng\nh\ni",
        ),
        ("<title>t</title><script>'</p><p>x'</script><!-- <p>y --><p title='>'>z", "z"),
        (
            "<header>h</header><nav>n</nav><p>x</p><aside>s</aside><form>f</form><footer>f",
            "x",
        ),
        ("<p>out</p><article><header><h1>T</h1></header><p>x</p></article>", "T\nx"),
        (
            "<article>x<div class='top-ad'>a</div><p id=userComments><b>c</b></p>y</article>",
            "x\ny",
        ),
        ("<main>x<div class=comments><article>reply</article></div></main>", "x"),
        ("<form><div class='layout sidebar'><main>x</main><p>y</p></div></form>", "x"),
        ("<div class='has-sidebar'><p>x</p><p hidden>y</p></div>", "x"),
        ("<p>a <span class=ad>b <span>c</span> d</span><button>e</button>f</p>", "a f"),
        (
            "<div><a href=/>Home</a> | <a>About</a></div><p>see <a>it</a> here",
            "see it here",
        ),
        ("<table><tr><td>a<td>b<tr><td>c</table>", "a\nb\nc"),
        (
            "<article class='post comments-open'><h1><a>T</a></h1><p>x</article>y",
            "T\nx",
        ),
        ("<nav>only a menu</nav>", ""),
    ],
)
def test_single_page_extraction_uses_markup_heuristics(page, text):
    assert extract_main_texts(page) == [text]


def test_constant_nodes_are_template_and_varying_slots_are_content():
    texts = [generate_prose(seed, 12 * (1 + seed % 5)) for seed in range(10)]
    texts[3] += "\nImprint\nA line in two articles."
    texts[4] += "\nA line in two articles."
    texts[5], texts[6] = generate_prose(5, 12_000), generate_prose(6, 3000)
    assert extract_main_texts(*map(unmarked_page, texts)) == texts


def test_excludes_unmarked_ads_and_comments_outside_main_slot():
    # The first article is shorter than its comments, so its slot must be inferred from other pages.
    texts = [
        f"Title {seed}\n{generate_prose(seed, 1 + 40 * seed)}" for seed in range(6)
    ]
    pages = [
        f"<div><h1>The Daily Made-Up</h1></div><div><div>Buy {number} now!</div>"
        f"<div><h1>{text.replace('\n', '</h1><p>', 1).replace('\n', '<p>')}</div>"
        f"<div><div><p>{generate_prose(-number, 20)}</div><div><p>I agree, {number} times.</div></div></div>"
        for number, text in enumerate(texts)
    ]
    assert extract_main_texts(*pages) == texts


def test_duplicate_pages_retain_article_text():
    texts = [generate_prose(0)] * 30 + [generate_prose(seed) for seed in range(1, 4)]
    assert extract_main_texts(*map(unmarked_page, texts)) == texts


TREES = st.recursive(
    st.tuples(st.sampled_from("ab"), st.just(""), st.just(())),
    lambda trees: st.tuples(
        st.sampled_from("ab"), st.just(""), st.lists(trees).map(tuple)
    ),
    max_leaves=12,
)


@cache
def most_pairs(left: tuple, right: tuple) -> int:
    if not (left and right):
        return 0
    best = max(most_pairs(left[1:], right), most_pairs(left, right[1:]))
    if left[0][0] != right[0][0]:
        return best
    return max(
        best, 1 + most_pairs(left[0][2], right[0][2]) + most_pairs(left[1:], right[1:])
    )


@given(st.lists(TREES, max_size=4).map(tuple), st.lists(TREES, max_size=4).map(tuple))
def test_tree_matching_pairs_as_many_nodes_as_possible(left, right):
    wrapper = WrapperNode("")
    wrapper.absorb(("", "", left), [], {})
    assert wrapper.match(("", "", right))[0] == 1 + most_pairs(left, right)


def test_aligns_block_across_long_sibling_lists_of_unequal_length():
    def make_flat_tree(num_children: int) -> list:
        return [
            "",
            "",
            [["p", "Constant" if n == 40 else "", []] for n in range(num_children)],
        ]

    wrapper = WrapperNode("")
    for tree in (make_flat_tree(70), make_flat_tree(100)):
        wrapper.absorb(tree, wrapper.match(tree)[1], {})
    assert [slot.texts for slot in wrapper.children if slot.texts] == [{"Constant": 2}]


def test_removes_long_template_when_truncated_on_some_pages():
    lines = [f"<p>Line {n}" for n in range(100)]
    templates = [lines] * 6 + [lines[:70]] * 2 + [lines[30:]] * 2
    texts = [generate_prose(seed, 12) for seed in range(10)]
    pages = [
        f"{''.join(template)}<p>{text}" for template, text in zip(templates, texts)
    ]
    assert extract_main_texts(*pages) == texts


MARKUP_FRAGMENTS = (
    "< </ > <!-- <![ &# ; = ' p li td h1 main article script svg a 9 class".split()
    + [" "]
)


@settings(max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(MARKUP_FRAGMENTS), max_size=40).map("".join),
        max_size=6,
    )
)
def test_handles_malformed_markup(pages):
    assert len(extract_main_texts(*pages)) == len(pages)


def test_preserves_text_in_deeply_nested_and_unterminated_markup():
    assert extract_main_texts("<div>x" * 20_000) == ["\n".join("x" * 20_000)]
    assert extract_main_texts("x" + "<a b='" * 100_000) == ["x"]
    assert extract_main_texts("&#" + "9" * 9000 + ";") == ["\ufffd"]


def test_handles_large_host_and_edge_case_rows(spark, as_on_a_cluster):
    texts = {n: generate_prose(n, 12 + n % 40) for n in range(300)}
    rows = [
        (n, f"http://Big.example/{n}", unmarked_page(text), text)
        for n, text in texts.items()
    ]
    rows += [rows[0], (None, None, None, ""), (-1, "http://big.example/", "", "")]
    rows += [(n, None, f"<p>Same<p>{n}", f"Same\n{n}") for n in range(1000, 1010)]
    pages_df = make_df(spark, rows, PAGE_SCHEMA, clashing=True)
    expected = Counter((page_id, url, text) for page_id, url, _, text in rows)
    assert row_multiset(extract_main_text(pages_df, cohort_pages=8)) == expected
    assert row_multiset(extract_main_text(make_df(spark, [], PAGE_SCHEMA))) == Counter()


def texts_by_host(
    spark, pages_by_host: dict[str, list[str]], **options
) -> dict[str, list[str]]:
    rows = [
        (n, f"http://{host}", page)
        for host in pages_by_host
        for n, page in enumerate(pages_by_host[host])
    ]
    extracted_texts = {host: [] for host in pages_by_host}
    for _, url, text in sorted(
        extract_main_text(make_df(spark, rows, PAGE_SCHEMA), **options).collect()
    ):
        extracted_texts[url.removeprefix("http://")].append(text)
    return extracted_texts


@pytest.mark.parametrize("cohort_pages", [1, 32, 1000])
def test_template_frequency_is_computed_across_entire_host(spark, cohort_pages):
    articles = [generate_prose(n, 24) for n in range(200)]

    def prepend_notice(num_pages: int) -> list[str]:
        return [f"A notice.\n{text}" for text in articles[:num_pages]] + articles[
            num_pages:
        ]

    near_duplicates = [f"{generate_prose(-500)}\n{n}" for n in range(140)] + articles[
        140:
    ]
    duplicates = [articles[0]] * 190 + articles[1:11]
    unchanged_texts = {
        "below": prepend_notice(159),
        "near-copies": near_duplicates,
        "copies": duplicates,
    }
    input_texts = unchanged_texts | {
        "above": prepend_notice(170),
        "at": prepend_notice(160),
    }
    pages_by_host = {
        host: list(map(unmarked_page, texts)) for host, texts in input_texts.items()
    }
    expected = unchanged_texts | {"above": articles, "at": articles}
    assert texts_by_host(spark, pages_by_host, cohort_pages=cohort_pages) == expected


def test_main_slot_is_selected_across_entire_host(spark):
    # The single long article is the only evidence that the comments are not the main text.
    texts = [
        f"Title {n}\n{generate_prose(n, 6 if n else 3000).replace('\n', ' ')}"
        for n in range(100)
    ]
    pages = [
        f"<div><h1>{text.replace('\n', '</h1><p>')}</div><div>{generate_prose(-n - 500, 30)}</div>"
        for n, text in enumerate(texts)
    ]
    assert texts_by_host(spark, {"a": pages}) == {"a": texts}


def test_merging_layouts_into_one_wrapper_keeps_slots_distinct(spark, monkeypatch):
    monkeypatch.setattr(wrappers, "_TREES_PER_MERGE", 4)
    # The quoted line has the same text and tags as a template line, but is in a different slot.
    texts = [
        generate_prose(n, 12) + ("" if n % 10 else "\nSince 1901") for n in range(140)
    ]
    notices = [
        "".join(f"<p>Notice {k}" for k in range(7) if k != n % 7) for n in range(140)
    ]
    pages = [unmarked_page(text) + notice for text, notice in zip(texts, notices)]
    assert extract_main_texts(*pages) == texts
    assert texts_by_host(spark, {"a": pages}, cohort_pages=2) == {"a": texts}
