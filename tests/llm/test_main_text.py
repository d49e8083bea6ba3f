"""Main text extraction: held-out accuracy, gradients, and odd pages."""

from __future__ import annotations

import re
import tracemalloc

import numpy as np
import pytest

from cpikit.llm import main_text, page_blocks, page_layouts
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def labeller():
    return main_text.train()


def test_held_out_layouts(labeller):
    layouts, paths, right, total = page_layouts.Layouts(99), {}, 0, 0
    for _ in range(300):
        blocks = page_blocks.blocks_of(layouts.page())
        got = labeller.label([page_blocks.features(blocks, paths)])[0]
        right += sum(g == (label == "yes") for g, (*_, label) in zip(got, blocks))
        total += len(blocks)
    assert right / total > 0.97


def test_stored_pages(spark, labeller):
    pages = spark.read.parquet(data_dir("sf0.01") + "/pages.parquet")
    got = {r.page_id: r.text for r in main_text.extract(pages, labeller).collect()}
    rows = pages.collect()
    right = 0
    for r in rows:
        article = re.search(r"<article>.*</article>", r.html or "", re.S)
        want = "\n".join(text for text, *_ in page_blocks.blocks_of(article[0])) if article else ""
        right += got[r.page_id] == want
    assert len(got) == len(rows) and right / len(rows) > 0.99


def test_gradients():
    labeller, random = main_text.BlockLabeller(3), np.random.default_rng(3)
    labeller.weights = {k: v.astype(np.float64) for k, v in labeller.weights.items()}
    x, mask = main_text.stack([random.random((n, page_blocks.WIDTH)) for n in (4, 2)])
    truth = random.integers(0, 2, mask.shape)

    def loss():
        states = np.concatenate([labeller._read(way, x, mask) for way in "fb"], axis=2)
        p = main_text._sigmoid(labeller._logits(x, states))
        return -np.where(mask, np.log(np.where(truth, p, 1 - p)), 0).sum() / mask.sum()

    made = labeller.gradients(x, mask, truth)
    for name in ("fh", "bh", "fx", "bb", "out"):
        weights, place = labeller.weights[name], (1,) * labeller.weights[name].ndim
        weights[place] += 1e-2
        up = loss()
        weights[place] -= 2e-2
        down = loss()
        weights[place] += 1e-2
        assert (up - down) / 2e-2 == pytest.approx(made[name][place], rel=0.02, abs=1e-5)


def test_odd_pages(spark, labeller):
    # Invented broken markup.
    html = [None, "", "plain text", "<p>a<p>b &amp; &#233;&nbsp;c", "</div></p><li>", "<script>var a='</p>'</script>", "<div>" * 500 + "deep", "<article><p>" + "word " * 50_000 + "</article>"]
    pages = spark.createDataFrame([(i, None, h, "clash") for i, h in enumerate(html)], "page_id long, url string, html string, text string")
    rows = {r.page_id: r.text for r in main_text.extract(pages, labeller).collect()}
    assert rows[0] == rows[1] == rows[4] == rows[5] == "" and rows[7] == ("word " * 50_000).strip()
    assert main_text.extract(pages.limit(0), labeller).count() == 0
    assert [b[0] for b in page_blocks.blocks_of(html[3])] == ["a", "b & é c"]


def test_nothing_is_lost_or_cut():
    # Invented markup: elements without an end, formulas, and hidden ones that do end.
    texts = lambda html: [b[0] for b in page_blocks.blocks_of(html)]
    assert texts("<body><button>Menu<article><p>one</p><p>two</p></article></body>") == ["Menu", "one", "two"]
    assert texts("<article><video src=x><p>one</p><video>gone</video><p>two</p></article>") == ["one", "two"]
    assert texts("<p>so <math><mi>a</mi>=<mn>2</mn></math> holds</p><button>hidden</button>") == ["so a=2 holds"]
    long = "word " * 100
    one, two = (page_blocks.features(page_blocks.blocks_of(f"<p>{long}{end}</p>"), {}) for end in ("cookies", "holiday"))
    assert (one != two).any()


def test_huge_pages_need_little_memory(labeller):
    cells, divs = "<table>" + "<tr><td>cell</td></tr>" * 100_000 + "</table>", "<div class=a>text" * 20_000 + "</p>" * 20_000
    tracemalloc.start()
    found = [*main_text.texts_of(labeller, [cells, divs, "<p>short</p>"], {})]
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(found) == 3 and most < 500e6
