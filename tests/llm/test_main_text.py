"""Tests for main text extraction from synthetic HTML pages."""

import html
import re
import time
from math import e, log
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from claimloom.llm import main_text as extraction
from claimloom.llm.main_text import DensityTree, composite_density, main_text
from claimloom.llm.page_tree import TEXT_TAG, Node, parse_page
from claimloom.llm.queries import page_main_texts
from tests.helpers import assert_rows_equal
from tests.llm.corpus import words

A, B, C, D = (" ".join(words(seed, 60)) for seed in range(4))
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{word}">{word}</a>' for word in words(9, 12))
    + "</ul>"
)
SNIPPETS = "".join(f"<div><div>{word} and more</div></div>" for word in words(8, 6))

PAGES = {
    "no hints at all": (
        f"<div>{LINKS}</div><div><div><h2>Head</h2><p>{A}<p>Short.<p>{B}</div><div>{SNIPPETS}</div></div>"
        "<div>(c) us</div>",
        ["Head", A, "Short.", B],
    ),
    "an article in two dense parts": (
        f"{LINKS}<div><div><p>{A}</p><p>{B}</p></div><div>{LINKS}</div><div><p>{C}</p><p>{D}</p></div></div>{SNIPPETS}",
        [A, B, C, D],
    ),
    "furniture longer than the article": (
        f'<header><h1>Site</h1></header><div id="cookieNotice"><p>{A}</div><main><p>Tiny.</main><aside><p>{B}</aside>'
        f'<section class="user-comments"><article><p>{C}<p>{D}</article></section><div role="contentinfo">{A}</div>',
        ["Tiny."],
    ),
    "furniture within the article": (
        f'<article><header><h1>Title</h1><p>By us</p></header><section><p>{A}<p>{B}</section><div class="ad">Buy</div>'
        f'{LINKS}<form><label>Mail</label></form><p hidden>No</p><p>End <span class="ad">now</span>.</article>',
        ["Title", A, B, "End ."],
    ),
    "a form around everything": (
        f'<form><div class="with-sidebar">{LINKS}<h1>Title</h1><div><p>{A}<p>{B}</div></div></form>',
        ["Title", A, B],
    ),
    "names that only describe the article": (
        f'{LINKS}<div class="layout no-sidebar"><article class="post has-comments tag-social"><h2>Head</h2><p>{A}'
        f'</article></div><div id="comments"><p>{B}<p>{C}</div>',
        ["Head", A],
    ),
    "a main part known by its role": (
        f'<form>{LINKS}<div role="main"><h2>Head</h2><p>{A}</div></form>',
        ["Head", A],
    ),
    "comments as articles within the article": (
        f"<article><h1>Title</h1><p>{A}<section><article><p>{B}</article><article><p>{C}</article></section></article>",
        ["Title", A],
    ),
    "an article that only wraps others": (
        f"<article><article><p>{A}</article><article><p>{B}</article>",
        [A, B],
    ),
    "comments and adverts under other names": (
        f'<div><h1>Title</h1><p>{A}</p><ins class="adsbygoogle">Buy</ins><div itemprop="comment">{D}</div></div>'
        f'<ol class="commentlist"><li><p>{B}<li><p>{C}</ol>',
        ["Title", A],
    ),
    "anchors of headings and coloured code": (
        f'<article><h2 id="social-history">Head</h2><p>{A}<pre><span class="comment">note</span> code</pre></article>',
        ["Head", A, "note code"],
    ),
    "references, inline markup and white space": (
        "<article><p> a&amp;b \n &lt;p&gt;\t&#233;&#x1F600; un<b>bro</b>ken <a href=x>link</a><br>next"
        "<ul><li>x<li>y</ul>",
        ["a&b <p> é😀 unbroken link", "next", "x", "y"],
    ),
    "scripts, styles and comments": (
        f'<title>T</title><style>p{{}}</style><script>x="</p><p>{B}"</script><![odd]><p>{A}<!-- <p>no --></p>',
        [A],
    ),
    "stray and missing end tags": (
        f"</p></div><div><p><b>{A}</i><p>{B}</b></span>",
        [A, B],
    ),
    "quotes and self-closing tags": (
        f"""<ARTICLE><svg/><P title='a > b' CLASS = "x">{A} 1 < 2<p><a href=/to/>it</a> {B}<p CLASS=ad>Buy""",
        [f"{A} 1 < 2", f"it {B}"],
    ),
    "references of thousands of digits": (
        f"<p>x &#{'9' * 5000}; &#{'0' * 5000}65;",
        ["x \ufffd A"],
    ),
    "a layout wrapper named after its sidebar": (
        f'{LINKS}<div class="content-sidebar-wrap"><article><h2>Head</h2><p>{A}</article>'
        f'<div class="sidebar"><h3>About</h3><p>{B}<p>{C}</div></div><div>(c) us</div>',
        ["Head", A],
    ),
    "an article that density keeps against its name": (
        f'{LINKS}<div class="post sponsored"><h2>Head</h2><p>{A}<p>{B}<div class="ad">Buy</div></div><p>(c) us',
        ["Head", A, B],
    ),
    "everyday words in names": (
        f'<article class="post cookie-recipe"><h2>Head</h2><section id="social-impact"><p>{A}</section>'
        '<p>closed at <span class="share-price">41.20</span> today<div class="share-buttons">Send</div></article>',
        ["Head", A, "closed at 41.20 today"],
    ),
    "a teaser after text that is marked as nothing": (
        f"<p>{A}<p>{B}<article><p>Next</article>",
        [A, B, "Next"],
    ),
    "a headline of any rank in the article's header": (
        f"<header><h2>Site</h2></header><article><header><h2>Headline</h2><p>By us</header><p>{A}</article>",
        ["Headline", A],
    ),
    "many long comments under a heading of their own": (
        f'<div><h2>Head</h2><p>{A}</div><div id="comments"><h2>Comments</h2>{f"<p>{B}" * 30}</div>',
        ["Head", A],
    ),
    "equal sums": (
        f"<div>{'<p>first' * 20}</div><div>{'<p>other' * 20}</div>",
        ["first"] * 20,
    ),
    "only an advert": ('<div class="ad">Buy it all now</div><article></article>', []),
    "deep nesting": ("<div>" * 5000 + A, [A]),
    "plain text": ("just  text", ["just text"]),
    "only furniture": (f"<nav>{LINKS}</nav><footer>{A}</footer>", []),
}


@pytest.mark.parametrize("case", PAGES)
def test_extracts_main_text(case):
    page, blocks = PAGES[case]
    assert main_text(page) == "\n".join(blocks)


@pytest.mark.parametrize(
    "unfinished", ["<a ", "<a b='", "<!--x", "</", "<?", "<script>"]
)
def test_unterminated_markup_is_parsed_in_linear_time(unfinished):
    start_time = time.process_time()
    assert main_text(f"<p>{A}{unfinished * 200_000}") == A
    assert time.process_time() - start_time < 5


def test_composite_density_matches_formula():
    body = Node("body", -1, chars=1000, link_chars=100)
    mixed_node = Node("div", 0, chars=200, link_chars=40, tags=5, links=2)
    assert composite_density(mixed_node, body) == pytest.approx(
        40 * log(5 * 2.5) / log(log(50 + 20 + e))
    )
    assert (
        composite_density(Node("p", 0, chars=40, link_chars=40, tags=2, links=2), body)
        == 0
    )


def random_tree(rng, depth):
    """Generate a random tree: a list of subtrees, or a leaf tuple of plain-text and link character counts."""
    if depth and rng.random() < 0.7:
        return [random_tree(rng, depth - 1) for _ in range(rng.randint(1, 4))]
    return rng.randint(1, 400), rng.choice([0, 0, rng.randint(1, 90)])


def as_html(tree):
    if isinstance(tree, list):
        return f"<div>{''.join(map(as_html, tree))}</div>"
    return (
        f"<p>{'x' * tree[0]}{f'<a href=/to>{"y" * tree[1]}</a>' if tree[1] else ''}</p>"
    )


def recursive_counts(tree):
    if isinstance(tree, tuple):
        return Node(
            "p",
            0,
            chars=sum(tree),
            link_chars=tree[1],
            tags=int(tree[1] > 0),
            links=int(tree[1] > 0),
        )
    children = list(map(recursive_counts, tree))
    totals = {
        name: sum(getattr(node, name) for node in children)
        for name in ("chars", "link_chars", "tags", "links")
    }
    return Node("div", 0, **{**totals, "tags": totals["tags"] + len(tree)})


def recursive_sums(tree, body):
    """Yield the sum of child densities for each element, in document order."""
    children = tree if isinstance(tree, list) else []
    yield sum(
        composite_density(recursive_counts(child), body) for child in children or [tree]
    )
    for child in children:
        yield from recursive_sums(child, body)


def test_density_sums_and_best_node_match_recursive_reference():
    for seed in range(200):
        body = [random_tree(Random(seed), 4)]
        expected = list(recursive_sums(body, recursive_counts(body)))
        density_tree = DensityTree(parse_page(as_html(body[0])))
        element_indices = [
            index
            for index, node in enumerate(density_tree.nodes)
            if node.tag != TEXT_TAG
        ]
        assert [density_tree.sums[index] for index in element_indices] == pytest.approx(
            expected
        )
        assert (
            density_tree.best_path()[0]
            == element_indices[expected.index(max(expected))]
        )


def marked_article(page):
    blocks = re.split(
        "</?(?:p|h1|br)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    )
    return "\n".join(
        filter(
            None,
            (
                " ".join(html.unescape(block.replace("<b>", "")).split())
                for block in blocks
            ),
        )
    )


def without_hints(page):
    return re.sub(
        r"(?<=[</])(?:article|aside|footer|header|main|nav)(?=>)",
        "div",
        re.sub(' class="[^"]*"', "", page),
    )


def test_query_extracts_article_from_each_sample_page(spark, sample):
    pages = pq.read_table(f"{sample}/pages.parquet").to_pylist()
    expected = [
        (page["page_id"], page["url"], text := marked_article(page["html"]), len(text))
        for page in pages
    ]
    assert_rows_equal(page_main_texts(spark, sample), expected)


def test_density_finds_sample_articles_without_semantic_markup(
    spark, sample, tmp_path, monkeypatch
):
    pages = pq.read_table(f"{sample}/pages.parquet").sort_by("page_id")
    articles, plain_html = (
        list(map(func, pages["html"].to_pylist()))
        for func in (marked_article, without_hints)
    )
    pq.write_table(
        pages.drop_columns("html").append_column("html", pa.array(plain_html)),
        tmp_path / "pages.parquet",
    )

    def accuracy(texts):
        return sum(
            text == article for text, article in zip(texts, articles, strict=True)
        ) / len(articles)

    assert (
        accuracy(
            page_main_texts(spark, str(tmp_path))
            .toArrow()
            .sort_by("page_id")["text"]
            .to_pylist()
        )
        >= 0.97
    )
    monkeypatch.setattr(extraction, "composite_density", lambda node, body: 1.0)
    assert accuracy(map(main_text, plain_html)) < 0.7
