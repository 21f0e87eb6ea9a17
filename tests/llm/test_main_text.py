"""Tests for HTML block parsing, the BiLSTM and main text extraction.

All pages, including the malformed ones, are synthetic.
"""

import html
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lullcast.llm.bilstm import BiLstm, Sequences
from lullcast.llm.documents import read_table
from lullcast.llm.html_blocks import extract_leaf_blocks
from lullcast.llm.main_text import (
    vectorize_blocks,
    extract_main_text,
    predict_main_texts,
    train_labeller,
)
from lullcast.llm.training_pages import generate_page
from tests.llm.corpus import (
    PAGES_SCHEMA,
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
    get_physical_plan,
    generate_text,
)
from tests.samples import make_dataframe
from tests.support import assert_rows, data_folder, collect_sorted_rows

ARTICLE = [
    "Rain returns to the valley",
    "After six dry weeks the first showers reached the lower fields on Monday, to general relief.",
    "It may not last.",
    "Forecasters expect another warm spell, and the council has kept its ban on garden hoses.",
]
BODY = f"<h1>{ARTICLE[0]}</h1>" + "".join(f"<p>{text}</p>" for text in ARTICLE[1:])
MENU = (
    "<ul><li><a href=/>Start</a><li><a href=/w>Weather</a><li><a href=/s>Sport</a></ul>"
)
COMMENT_HTML = "<p>I have lived here for forty years and have never seen the river as low as this.</p>"
LAYOUTS = {
    "elements": f"<header><h1>Valley Post</h1><nav>{MENU}</nav></header><main><article>{BODY}"
    f"</article><section id=comments><h3>2 comments</h3><article>{COMMENT_HTML}</article></section>"
    f"</main><aside>{COMMENT_HTML}</aside><form><label>Mail</label><button>Go</button></form>"
    "<footer>© Post</footer>",
    "classes": f"<div class=cookie-bar>This site stores cookies.</div><div id=topMenu>{MENU}</div>"
    f"<div class=post-content>{BODY}<div class=ad>Cheap umbrellas</div></div><div class=sidebar>"
    f"{COMMENT_HTML}</div><div class=comments><div class=comment>{COMMENT_HTML}</div></div>"
    "<div id=footer>© Post</div>",
    "no hints": f"<div>{MENU}</div><div>{BODY}</div><div><h4>More</h4>{MENU}</div>"
    "<div>© Post</div>",
    "table": f"<table><tr><td>{MENU}<td>{BODY}</table><div>© Post</div>",
    "bare": BODY,
}


@pytest.fixture(scope="module")
def labeller(spark):
    return train_labeller(read_table(spark, data_folder("sf0.001"), "pages"))


@pytest.mark.parametrize(
    ("markup", "texts"),
    [
        (
            "<p> a\n <b>b</b>c&nbsp;&amp;&#x41;&lt;p&gt; <p><i>d<br>e</p>f",
            ["a bc &A<p>", "d", "e", "f"],
        ),
        (
            "<title>t</title><script>'</p>'</script><style>p{}</style>a<!-- <p>b -->c",
            ["ac"],
        ),
        ("<div hidden><p>a</div><p style='display: none'>b<p>c</span></div>d", ["cd"]),
        ("a<![nonsense]>b 1 < 2 <a href='cut", ["ab 1 < 2"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
    ],
    ids=["inline", "unseen", "hidden", "broken", "nested"],
)
def test_extracts_leaf_block_texts(markup, texts):
    assert [block.text for block in extract_leaf_blocks(markup)] == texts


def test_block_paths_respect_implied_end_tags():
    blocks = extract_leaf_blocks(
        "<ul class=navBar><li><a>x</a><li><p>y <a>z</a></ul><p>w"
    )
    assert [block.path for block in blocks] == [
        ("ul", "nav", "bar", "li", "a"),
        ("ul", "nav", "bar", "li", "p"),
        ("p",),
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <b> </b> <li> <svg> </svg> <br> <td> </ <! & x".split()
        )
    )
)
def test_parses_arbitrary_markup_without_empty_blocks(fragments):
    assert all(block.text for block in extract_leaf_blocks("".join(fragments)))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    batch = Sequences(
        np.array([2, 0, 4]), np.full(6, 2), rng.integers(0, 5, 12), rng.random(12)
    )
    labels = rng.integers(0, 2, 6)
    initial_weights = BiLstm.untrained(5, 3, rng).weights
    model = BiLstm(
        {name: rng.normal(size=value.shape) for name, value in initial_weights.items()}
    )

    def compute_loss() -> float:
        return -np.log(abs(1 - labels - model.probabilities(batch))).mean()

    for name, gradient in model.gradients(batch, labels).items():
        for index in np.ndindex(gradient.shape):
            base_loss = compute_loss()
            model.weights[name][index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            ), name


def test_bilstm_uses_context_from_both_directions():
    def make_example(first: int, last: int, size: int) -> tuple[Sequences, np.ndarray]:
        features = np.array([1 + first, *[0] * (size - 2), 3 + last])
        inputs = Sequences(
            np.array([size]), np.ones(size, int), features, np.ones(size, np.float32)
        )
        return inputs, np.full(size, first & last)

    rng = np.random.default_rng(2)
    examples = [
        make_example(first, last, n)
        for first in (0, 1)
        for last in (0, 1)
        for n in (4, 9)
    ]
    model = BiLstm.untrained(5, 8, rng)
    model.fit(examples, 300, 8, rng)
    for inputs, labels in examples:
        assert (model.probabilities(inputs).round() == labels).all()


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_handwritten_layouts(labeller, layout):
    page = (
        f"<html><head><title>Post</title></head><body>{LAYOUTS[layout]}</body></html>"
    )
    assert predict_main_texts([page], labeller) == ["\n".join(ARTICLE)]


def test_block_accuracy_on_unseen_generated_layouts(labeller):
    rng = random.Random(99)
    texts = [generate_text(rng, rng.randint(3, 120)) for _ in range(200)]
    pages, labels = zip(*(generate_page(texts, rng) for _ in range(400)))
    predicted = labeller.probabilities(vectorize_blocks(pages)) >= 0.5
    assert (predicted == np.concatenate(labels)).mean() >= 0.98


def test_extracts_exact_article_text_from_unseen_pages(spark, labeller):
    extracted_df = extract_main_text(
        read_table(spark, data_folder("sf0.1"), "pages"), labeller
    )
    for markup, text, n_chars in collect_sorted_rows(
        extracted_df, "html", "text", "n_chars"
    ):
        parts = re.split("<[^>]+>", re.search("(?s)<article>(.*)</article>", markup)[1])
        blocks = (" ".join(html.unescape(part).split()) for part in parts)
        expected = "\n".join(filter(None, blocks))
        assert (text, n_chars) == (expected, len(expected))


def test_handles_edge_case_pages(spark, labeller):
    long_page = (
        f"<nav>{MENU}</nav><article>{BODY * 2000}</article><footer>© Post</footer>"
    )
    rows = [(1, None), (2, ""), (3, "<script>x"), *[(None, BODY)] * 2, (4, long_page)]
    extracted_df = extract_main_text(
        with_conflicting_columns(
            make_dataframe(spark, PAGES_SCHEMA, rows), "text", "n_chars"
        ),
        labeller,
    )
    assert_conflicting_columns_preserved(extracted_df)
    assert "Exchange" not in get_physical_plan(extracted_df)
    texts = ["", "", "", *["\n".join(ARTICLE)] * 2, "\n".join(ARTICLE * 2000)]
    assert_rows(extracted_df, "page_id text", zip([1, 2, 3, None, None, 4], texts))
