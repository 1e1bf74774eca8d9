"""Tests for HTML block splitting, the BiLSTM and text extraction on held-out synthetic pages."""

import re
from html import unescape

import numpy as np
import pytest

from rentlens.llm.html_blocks import split_blocks
from rentlens.llm.lstm import BiLstm
from rentlens.llm.main_text import extract_main_text, train_block_labeller
from rentlens.sources.tables import read_table
from tests.compare import to_sorted_tuples
from tests.llm.corpus import add_colliding_columns, check_and_drop_colliding_columns
from tests.market import create_df

TITLE = "The harbour reopens after the storm"
STORY = [
    "Boats returned to the harbour on Monday, three weeks after the storm closed it to traffic.",
    "Repairs to the outer wall took longer than planned, because divers found a second breach.",
    "It held.",
    "The council will publish the full cost in spring, along with its plan for a higher wall.",
]
LINKS = "".join(
    f'<li><a href="/{section}">{section}</a>'
    for section in ("News", "Sport", "Weather", "Contact")
)
READER_COMMENT = "I have lived here for thirty years and never saw the water come up as high as that night."
PARAGRAPHS = "".join(f"<p>{paragraph}</p>" for paragraph in STORY)
LAYOUTS = {
    "elements": (
        f"<header><h1>Coast Post</h1><nav><ul>{LINKS}</ul></nav></header><main><article>"
        f"<h1>{TITLE}</h1>{PARAGRAPHS}</article><section id=comments><h2>Comments</h2>"
        f"<article><p>{READER_COMMENT}</p></article></section></main><aside><p>{READER_COMMENT}</p></aside>"
        "<form><label>Your address</label><button>Send</button></form><footer>Coast Post</footer>"
    ),
    "names": (
        f'<div class="cookie-banner">We use cookies. <a>Accept</a></div><ul id="menu">{LINKS}</ul>'
        f'<div class="post-content"><h1>{TITLE}</h1>{PARAGRAPHS}'
        '<div class="ad">Buy boots</div></div>'
        f'<div class="comments"><div class="comment"><p>{READER_COMMENT}</p></div></div>'
        f'<div class="sidebar"><h3>Popular</h3><ul>{LINKS}</ul></div><div id="footer">Imprint</div>'
    ),
    "bare": (
        f"<div><ul>{LINKS}</ul></div><div><h1>{TITLE}</h1>{PARAGRAPHS}</div>"
        f"<div><h3>More</h3><ul>{LINKS}</ul></div><div>© All rights reserved.</div>"
    ),
}


@pytest.fixture(scope="module")
def labeller(spark, sample_dir):
    return train_block_labeller(read_table(spark, sample_dir / "sf0.001", "pages"))


def extract_texts(spark, labeller, html_pages: list) -> list[str]:
    pages_df = create_df(spark, "page_id long, html string", [*enumerate(html_pages)])
    return [row[1] for row in to_sorted_tuples(extract_main_text(pages_df, labeller))]


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        (
            "<p>a <b>b</b>c\n\t d<P>e &amp;lt; &#x1F600;&eacute;",
            ["a bc d", "e &lt; 😀é"],
        ),
        (
            '<script>"</p>"</script><style>p{}</style><!-- <p>x --><p title="a>b">y',
            ["y"],
        ),
        ("<ul><li>a<li>b</ul>c<table><tr><td>d<td>e", ["a", "b", "c", "d", "e"]),
        (
            "<div hidden><p>a</div><p style='display: none'>b</p>1 < 2 </i></div>",
            ["1 < 2"],
        ),
        ("<p>a<script>never closed <p>b", ["a"]),
        ("<div>" * 20_000 + "deep" + "<b>" * 20_000 + "<a " * 20_000, ["deep"]),
    ],
    ids=["references", "invisible", "unclosed", "hidden", "cut off", "deep"],
)
def test_split_blocks_handles_malformed_html(html, texts):
    assert [block.text for block in split_blocks(html)] == texts


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = BiLstm(5, 3, rng)
    lengths = np.array([2, 0, 4, 1])
    network.weights = {
        name: values.astype(float) for name, values in network.weights.items()
    }
    features = rng.normal(size=(7, 5))
    labels = rng.integers(2, size=7)

    def compute_loss() -> float:
        logits = network.logits(network.embed(features), lengths)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, gradient in network.gradients(features, lengths, labels).items():
        step = 1e-6 * rng.normal(size=gradient.shape)
        loss_before = compute_loss()
        network.weights[name] += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        ), name


def test_logits_use_bidirectional_context_within_page_only():
    rng = np.random.default_rng(1)
    network = BiLstm(4, 8, rng)
    lengths = np.array([2, 5, 3])
    embeddings = network.embed(rng.normal(size=(10, 4)))
    logits_before = network.logits(embeddings, lengths)
    embeddings[4] += 1
    assert np.flatnonzero(
        network.logits(embeddings, lengths) != logits_before
    ).tolist() == [2, 3, 4, 5, 6]


def test_extracts_articles_from_held_out_pages(spark, sample_dir, labeller):
    train_df = read_table(spark, sample_dir / "sf0.001", "pages").select("html")
    held_out_df = read_table(spark, sample_dir / "sf0.01", "pages").join(
        train_df, "html", "left_anti"
    )
    rows = extract_main_text(
        held_out_df.withColumn("original", held_out_df.html), labeller
    ).collect()
    is_correct = []
    for row in rows:
        article = "".join(re.findall("(?s)<article>(.*)</article>", row.original))
        blocks = [
            re.sub("<[^>]*>", "", fragment)
            for fragment in re.split("</?(?:h1|p)>", article)
        ]
        lines = [" ".join(unescape(block).split()) for block in blocks]
        is_correct.append(
            row.text == "\n".join(filter(None, lines)) and row.n_chars == len(row.text)
        )
    assert len(is_correct) > 100 and np.mean(is_correct) > 0.99


@pytest.mark.parametrize("layout", LAYOUTS)
def test_generalizes_to_unseen_layouts(spark, labeller, layout):
    html = f"<title>{TITLE} | Coast Post</title>{LAYOUTS[layout]}"
    assert extract_texts(spark, labeller, [html]) == ["\n".join([TITLE, *STORY])]


def test_handles_edge_case_rows_and_long_page(spark, labeller):
    long_html = f"<nav><ul>{LINKS}</ul></nav><article>{PARAGRAPHS * 2000}</article><footer>Imprint"
    rows = [(1, None), (2, ""), (3, "<script>"), (None, long_html), (2, "")]
    pages_df = add_colliding_columns(
        create_df(spark, "page_id long, html string", rows), "text", "n_chars"
    )
    expected_text = "\n".join(STORY * 2000)
    actual = to_sorted_tuples(
        check_and_drop_colliding_columns(extract_main_text(pages_df, labeller))
    )
    assert actual == [
        (None, expected_text, len(expected_text)),
        (1, "", 0),
        (2, "", 0),
        (2, "", 0),
        (3, "", 0),
    ]


def test_training_accepts_empty_input(spark):
    empty_df = create_df(spark, "page_id long, html string", [])
    assert extract_main_text(
        empty_df, train_block_labeller(empty_df, layouts=20)
    ).isEmpty()
