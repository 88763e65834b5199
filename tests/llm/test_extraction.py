"""Tests for HTML parsing, exact tree inference and content extraction on unseen synthetic pages."""

import random
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollbook.llm.dom import Forest
from rollbook.llm.dom_features import ForestIndex, featurize_forest
from rollbook.llm.extraction import extract_article_text, train_content_model
from rollbook.llm.jobs import page_texts
from rollbook.llm.tree_model import TreeModel, Trees
from tests.llm.corpus import prose, with_colliding_columns
from tests.support import collect_rows, collect_sorted_rows

PAGE_SCHEMA = "page_id bigint, url string, html string"


def extract_text_blocks(html: str) -> list[str]:
    forest = Forest()
    forest.add_page(html)
    return [text for text in forest.texts if text]


def unnamed_page(seed: int) -> tuple[str, str]:
    """Generate a page of plain divs and its main text. Comments may be longer than the article."""
    rng = random.Random(seed)

    def generate_sentences(max_count: int) -> list[str]:
        word_counts = rng.choices([1, 8, 40], k=rng.randint(2, max_count))
        return [f"{prose(rng.random(), word_count)}." for word_count in word_counts]

    title = prose(seed, 4)
    body = generate_sentences(8)
    comments = "".join(
        f"<div><div>kari</div><p>{text}</p></div>" for text in generate_sentences(6)
    )
    html = (
        f"<title>{title}</title><div><a href=/>Home</a> <a href=/a>About</a></div>"
        f"<div><h1>{title}</h1><p>{'<p>'.join(body)}</div>"
        f"<div>{comments}</div><div>{generate_sentences(2)[0]}</div>"
    )
    return html, "\n\n".join([title, *body])


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("<p>a <b>b<i>c</b>d<p>e", ["a bcd", "e"]),
        ("<P> x &amp;lt; &#233;&#xE9;&eacute; \n\t y&nbsp;z </P>", ["x &lt; ééé y z"]),
        ('<script>a="</p>"</script><style>p{}</style><!-- <p>no --><p>yes', ["yes"]),
        ('<a title="a>b" href=x>link</a> 1 < 2', ["link 1 < 2"]),
        ("one<br>line<br> <br/>next<hr>last", ["one line", "next", "last"]),
        ("<ul><li>a<li>b<ul><li>c</ul>d</ul><table><tr><td>e<td>f", [*"abcdef"]),
        (
            '<p>a<span hidden>x</span>b<div style="display: none"><p>y</div>c',
            ["ab", "c"],
        ),
        ("</div></b>stray</p>ends<div class='cut", ["stray", "ends"]),
        ("&#" + "9" * 5000 + ";", ["�"]),
        ("<p>Watch <video><source src=a>No video here.</video>this", ["Watch this"]),
        ("<div><object><p>Get the plug-in</object>a<canvas>chart</div>b", ["a", "b"]),
        ("<pre>make all<button>Copy</button></pre><p class=video>a", ["make all", "a"]),
        ("a<svg><svg><svg/></svg><text>x</text></svg>b", ["ab"]),
        ("<template><template>x</template><p>y</template>a", ["a"]),
        ("<script>x = '<script>'</script>a", ["a"]),
        ("<iframe src=/embed/>x</iframe>a<script src='b.js'/>b", ["ab"]),
        ("a<svg id=x\n/>b<script defer/>c", ["abc"]),
        ("a<!-->b<!--->c<!-- x --!>d", ["abcd"]),
    ],
)
def test_parses_text_blocks(html, expected):
    assert extract_text_blocks(html) == expected


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [*"<>/=\"' &!-x", *"div p li td h1 a br svg html class".split()]
        )
    )
)
def test_arbitrary_markup_produces_valid_tree_with_finite_features(fragments):
    forest = Forest()
    forest.add_page("".join(fragments))
    forest.add_page("".join(f"<{fragment}>x" for fragment in fragments))
    index = ForestIndex(forest)
    assert (index.parents <= index.nodes).all() and (
        index.ends <= index.ends[index.parents]
    ).all()
    assert np.isfinite(featurize_forest(forest, index).features).all()


def test_sum_product_matches_brute_force_marginals():
    rng = np.random.default_rng(0)
    parents = np.array([0, 0, 1, 1, 3, 0, 6, 6])
    depths = np.array([0, 1, 2, 2, 3, 1, 0, 1])
    roles = rng.integers(2, size=8)
    features = rng.normal(size=(8, 3))
    model = TreeModel(rng.normal(size=(3, 2)), rng.normal(size=(2, 2, 2)))
    states = np.array(list(product([0, 1], repeat=8)))
    scores = states @ (features * model.weights.T[roles]).sum(axis=1)
    scores += model.couplings[roles, states[:, parents], states] @ (depths > 0)

    trees = Trees(parents, depths, roles, features)
    marginals, _, log_partition = model.sum_product(trees, trees.levels())
    assert log_partition == pytest.approx(np.logaddexp.reduce(scores), abs=1e-5)
    assert marginals == pytest.approx(np.exp(scores - log_partition) @ states, abs=1e-5)


def test_extracts_text_from_unseen_and_edge_case_pages(spark):
    labelled_pages = [
        *map(unnamed_page, range(80)),
        (None, "no page"),
        ("<p>no label", None),
    ]
    unseen_pages = [unnamed_page(seed) for seed in range(100, 140)]
    lines = [f"{prose(n, 9)}." for n in range(20_000)]
    unseen_pages += [
        (f"<div><h1>Long</h1><p>{'<p>'.join(lines)}", "\n\n".join(["Long", *lines]))
    ]
    unseen_pages += [(None, ""), ("", ""), ("<div>" * 5000, ""), unseen_pages[0]]
    rows = [(n, None, html) for n, (html, _) in enumerate(unseen_pages)] + [
        (None, "u", None)
    ]
    result_df = page_texts(
        with_colliding_columns(spark.createDataFrame(rows, PAGE_SCHEMA)),
        spark.createDataFrame(labelled_pages, "html string, text string"),
    )
    expected = [(n, None, text, len(text)) for n, (_, text) in enumerate(unseen_pages)]
    assert collect_sorted_rows(result_df) == [*expected, (None, "u", "", 0)]


def test_trains_on_labels_derived_from_article_tags(spark, medium):
    pages_df = spark.read.parquet(f"{medium}/pages.parquet")
    labelled_df = pages_df.filter("page_id < 100").withColumn(
        "text", extract_article_text("html")
    )
    model = train_content_model(labelled_df)
    held_out_df = pages_df.filter("page_id >= 100").select(
        "html", model.main_text("html")
    )
    for html, text in collect_rows(held_out_df):
        article = html[html.index("<article>") : html.index("</article>")]
        assert text.split("\n\n") == extract_text_blocks(article)


def test_handles_empty_tables(spark):
    empty_training_df = spark.createDataFrame([], "html string, text string")
    pages_df = spark.createDataFrame(
        [(1, "u", "<nav>a</nav><script>b</script>c")], PAGE_SCHEMA
    )
    assert collect_rows(page_texts(pages_df, empty_training_df)) == [
        (1, "u", "a\n\nc", 4)
    ]
    assert page_texts(pages_df.limit(0), empty_training_df).collect() == []
