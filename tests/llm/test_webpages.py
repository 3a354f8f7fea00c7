"""All pages and reader comments in these tests are synthetic."""

import re
from html import unescape
from random import Random

import numpy as np
import pytest

from slopewise.llm import jobs
from slopewise.llm.webpages import extraction, layouts
from slopewise.llm.webpages.blocks import split_blocks
from slopewise.llm.webpages.features import vectorize_blocks
from slopewise.llm.webpages.lstm import BiLstm
from tests.llm.support import prose
from tests.support import make_dataframe, load

ARTICLE = (
    "Harbour bridge reopens after repairs",
    "The old harbour bridge opened to traffic again on Monday, eleven months after inspectors found"
    " cracks in two of its piers and closed it overnight to everything heavier than a bicycle.",
    "What changed",
    "Engineers replaced the bearings and widened the footpath, and the council expects the work to"
    " last for forty years if the paint is renewed as often as the builders have advised.",
    "Buses return next week.",
)
BODY_TEMPLATE = "<h1>{}</h1><p>{}</p><h2>{}</h2><p>{}</p>{advert}<p>{}</p>"
NAV_LINKS_HTML = (
    "<ul><li><a href=/a>Town</a><li><a href=/b>Sport</a><li><a href=/c>Weather</a></ul>"
)
COMMENT_HTML = "<div><div>sam</div><p>About time, I have been driving the long way round all year.</p></div>"
LAYOUTS = {
    "tagged": (
        f"<header><h1>Daily Tide</h1><nav>{NAV_LINKS_HTML}</nav></header><main><article>"
        + BODY_TEMPLATE.format(
            *ARTICLE, advert='<div class="ad-slot">Boats at half price this week.</div>'
        )
        + f'</article><section id="comments">{COMMENT_HTML * 2}</section></main>'
        f"<aside><p>Our reporters have covered the coast for a century.</p>{NAV_LINKS_HTML}</aside>"
        "<footer>Printed on the quay.</footer>"
    ),
    "named": (
        '<div id="cookieBar"><p>This site stores small files on your device.</p></div>'
        f'<div class="site-menu">{NAV_LINKS_HTML}</div><div class="post-body">'
        + BODY_TEMPLATE.format(
            *ARTICLE, advert="<form><label>Email</label><button>Join</button></form>"
        )
        + f'</div><div class="comments">{COMMENT_HTML}</div>'
        '<div class="footer">Printed on the quay.</div>'
    ),
    "bare": (
        f"<div>{NAV_LINKS_HTML}</div><div><div>{BODY_TEMPLATE.format(*ARTICLE, advert='')}</div>"
        f"<div>{COMMENT_HTML * 3}</div></div><div>{NAV_LINKS_HTML}<p>Printed on the quay.</p></div>"
    ),
}


@pytest.fixture(scope="module")
def labeller(spark):
    return extraction.train_labeller(
        make_dataframe(spark, [[f"<p>{prose(1, 5000)}"]], "html STRING")
    )


@pytest.mark.parametrize(
    "html, texts",
    [
        (
            "a<b>b</b> &amp;lt; &#x41;&nbsp;\n c<br>d<p>e<hr>f",
            ["ab &lt; A c d", "e", "f"],
        ),
        ("a<br>b<br/> <BR>c", ["a b", "c"]),
        ('<script>x="</p>"</script><style>p{}</style><!-- <p>no --><P>yes', ["yes"]),
        (
            '<p title="a>b">1 < 2</div></p>3<li>4<li>5<a href="',
            ["1 < 2", "3", "4", "5"],
        ),
        ('<div hidden><p>no</div><p>a<i style="display: none">n<i>o</i>t</i>b', ["ab"]),
        ("<svg/>shown<script>never closed", ["shown"]),
        ("&#" + "9" * 5000 + ";", ["\ufffd"]),
    ],
    ids=range(7),
)
def test_split_blocks_handles_malformed_html(html, texts):
    assert [block.text for block in split_blocks(html)] == texts


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    initial_weights = BiLstm.untrained(3, 2, rng).weights
    model = BiLstm(
        {
            name: rng.normal(size=values.shape)
            for name, values in initial_weights.items()
        }
    )
    inputs = rng.normal(size=(9, 3))
    lengths = np.array([2, 0, 4, 3])
    labels = np.arange(9) % 2

    def compute_loss() -> float:
        logits = model.logits(inputs, lengths)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, gradient in model.gradients(inputs, lengths, labels).items():
        loss_before = compute_loss()
        perturbation = 1e-7 * rng.normal(size=gradient.shape)
        model.weights[name] += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )
    assert model.logits(inputs, lengths)[2:6] == pytest.approx(
        model.logits(inputs[2:6], lengths[2:3])
    )


def test_labeller_generalizes_to_held_out_layouts_and_text(labeller):
    rng, words = Random(99), prose(2, 3000).split()
    pages, labels = zip(
        *(layouts.generate_synthetic_page(words, rng) for _ in range(200))
    )
    logits = labeller.logits(vectorize_blocks(pages), np.array(list(map(len, pages))))
    assert np.mean((logits > 0) == np.concatenate(labels)) > 0.98


@pytest.mark.parametrize("style", LAYOUTS)
def test_extracts_article_from_handwritten_pages(labeller, style):
    (text,) = extraction.extract_batch_texts(
        [f"<html><body>{LAYOUTS[style]}"], labeller
    )
    assert text == "\n\n".join(ARTICLE)


def test_job_extracts_text_of_each_article_element(spark, corpus):
    actual = {
        row.page_id: (row.text, row.n_chars)
        for row in jobs.html_main_text(spark, corpus).collect()
    }
    for page in load(corpus, "pages").to_pylist():
        article_html = "".join(
            re.findall("<article>(.*)</article>", page["html"] or "", re.DOTALL)
        )
        parts = (
            unescape(re.sub("<[^>]*>", "", part))
            for part in re.split("</?(?:p|h1)>", article_html)
        )
        expected_text = "\n\n".join(
            " ".join(part.split()) for part in parts if part.strip()
        )
        assert actual[page["page_id"]] == (expected_text, len(expected_text))


def test_handles_edge_case_rows_and_column_collisions(spark, labeller):
    paragraphs = [f"{prose(n, 30)}." for n in range(6000)]
    long_html = (
        f"<nav>{NAV_LINKS_HTML}</nav><article><p>{'<p>'.join(paragraphs)}</article>"
    )
    rows = [
        (None, "old"),
        ("", None),
        ("<div>" * 50_000, "old"),
        (long_html, "old"),
        (long_html, "old"),
    ]
    pages_df = make_dataframe(spark, rows, "html STRING, text STRING")
    actual = sorted(
        row.text for row in extraction.extract_main_text(pages_df, labeller).collect()
    )
    assert actual == [""] * 3 + ["\n\n".join(paragraphs)] * 2
    empty_corpus_labeller = extraction.train_labeller(
        pages_df.limit(0), extraction.TrainingConfig(composed_pages=8)
    )
    assert (
        extraction.extract_main_text(pages_df.limit(0), empty_corpus_labeller).count()
        == 0
    )
