"""Extract the main text of web pages with a recurrent block labeller.

A page is a sequence of text blocks.  A bidirectional LSTM reads for each block the
hashed path of elements above it, its hashed words and its shape, forwards and
backwards through the whole page, and labels it as main text or not.  The network
is small, written in numpy, and trained anew on ``TRAINING_PAGES`` invented pages
of ``page_layouts``: a bounded set, the same in every run.

A null or empty html has an empty text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cpikit.llm.page_blocks import WIDTH, blocks_of, features
from cpikit.llm.page_layouts import Layouts

TRAINING_PAGES = 1500
HIDDEN = 12
EPOCHS = 5
#: Blocks read at a time, counting each page as long as the longest; pages of similar length go together.
BLOCKS_AT_ONCE = 16_384


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BlockLabeller:
    """A one-layer bidirectional LSTM with a logistic output."""

    def __init__(self, seed: int = 1) -> None:
        random = np.random.default_rng(seed)
        draw = lambda *shape: (random.standard_normal(shape) * 0.2).astype(np.float32)
        self.weights = {}
        for way in "fb":
            bias = np.zeros(4 * HIDDEN, np.float32)
            bias[HIDDEN : 2 * HIDDEN] = 1  # remember by default
            self.weights |= {f"{way}x": draw(WIDTH, 4 * HIDDEN), f"{way}h": draw(HIDDEN, 4 * HIDDEN), f"{way}b": bias}
        self.weights |= {"out": draw(2 * HIDDEN), "direct": np.zeros(WIDTH, np.float32), "bias": np.zeros(1, np.float32)}

    def _read(self, way: str, x: np.ndarray, mask: np.ndarray, kept: list | None = None) -> np.ndarray:
        """Hidden states of one direction; ``x`` is time, page, feature."""
        w = self.weights
        gates_x = x @ w[way + "x"] + w[way + "b"]
        h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
        states = np.zeros((*x.shape[:2], HIDDEN), np.float32)
        for t in range(len(x)) if way == "f" else range(len(x) - 1, -1, -1):
            gates = gates_x[t] + h @ w[way + "h"]
            i, f, o = (_sigmoid(gates[:, k * HIDDEN : (k + 1) * HIDDEN]) for k in range(3))
            g, m = np.tanh(gates[:, 3 * HIDDEN :]), mask[t][:, None]
            c_new = f * c + i * g
            tanh_c = np.tanh(c_new)
            if kept is not None:
                kept.append((t, i, f, o, g, c, h, tanh_c, m))
            c, h = np.where(m, c_new, c), np.where(m, o * tanh_c, h)
            states[t] = h
        return states

    def _logits(self, x: np.ndarray, states: np.ndarray) -> np.ndarray:
        return states @ self.weights["out"] + x @ self.weights["direct"] + self.weights["bias"]

    def label(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """For each page, given as rows of block features, which blocks are main text."""
        labels: list = [np.zeros(0, bool)] * len(pages)
        order = sorted((i for i, page in enumerate(pages) if len(page)), key=lambda i: len(pages[i]))
        while order:
            some = [order.pop()]  # the longest one left
            room = BLOCKS_AT_ONCE // len(pages[some[0]])
            while order and len(some) < room:
                some.append(order.pop())
            x, mask = stack([pages[i] for i in some])
            states = np.concatenate([self._read("f", x, mask), self._read("b", x, mask)], axis=2)
            wanted = self._logits(x, states) > 0
            for column, i in enumerate(some):
                labels[i] = wanted[: len(pages[i]), column]
        return labels

    def gradients(self, x: np.ndarray, mask: np.ndarray, truth: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross entropy over the blocks, by back-propagation through time."""
        w, kept = self.weights, {"f": [], "b": []}
        states = np.concatenate([self._read(way, x, mask, kept[way]) for way in "fb"], axis=2)
        error = np.where(mask, _sigmoid(self._logits(x, states)) - truth, 0) / mask.sum()
        made = {"out": np.einsum("tp,tph->h", error, states), "direct": np.einsum("tp,tpf->f", error, x), "bias": np.array([error.sum()])}
        for n, way in enumerate("fb"):
            d_h = d_c = np.zeros((x.shape[1], HIDDEN), np.float32)
            d_gates_all = np.zeros((*x.shape[:2], 4 * HIDDEN), np.float32)
            made[way + "h"] = np.zeros_like(w[way + "h"])
            for t, i, f, o, g, c, h, tanh_c, m in reversed(kept[way]):
                d_h = d_h + error[t][:, None] * w["out"][n * HIDDEN : (n + 1) * HIDDEN]
                d_new = np.where(m, d_c + d_h * o * (1 - tanh_c**2), 0)
                d_gates = np.concatenate([d_new * g * i * (1 - i), d_new * c * f * (1 - f), np.where(m, d_h * tanh_c, 0) * o * (1 - o), d_new * i * (1 - g**2)], axis=1)
                made[way + "h"] += h.T @ d_gates
                d_gates_all[t] = d_gates
                d_h = np.where(m, 0, d_h) + d_gates @ w[way + "h"].T
                d_c = np.where(m, d_new * f, d_c)
            made[way + "x"] = np.einsum("tpf,tpg->fg", x, d_gates_all, optimize=True)
            made[way + "b"] = d_gates_all.sum(axis=(0, 1))
        return made


def stack(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pages side by side as (time, page, feature), and where there is a block."""
    if len(pages) == 1:
        return pages[0][:, None], np.ones((len(pages[0]), 1), dtype=bool)
    lengths = np.array([len(page) for page in pages])
    x = np.zeros((lengths.max(), len(pages), WIDTH), np.float32)
    for column, page in enumerate(pages):
        x[: len(page), column] = page
    return x, np.arange(len(x))[:, None] < lengths


def train(n_pages: int = TRAINING_PAGES, seed: int = 1) -> BlockLabeller:
    """Fit a labeller to invented pages (Adam, falling step size)."""
    layouts, paths, labeller = Layouts(seed), {}, BlockLabeller(seed)
    pages = [blocks_of(layouts.page()) for _ in range(n_pages)]
    data = [(features(page, paths), np.array([label == "yes" for *_, label in page])) for page in pages if page]
    data.sort(key=lambda page: len(page[0]))
    batches = [data[i : i + 32] for i in range(0, len(data), 32)]
    random, step = np.random.default_rng(seed), 0
    mean = {k: np.zeros_like(v) for k, v in labeller.weights.items()}
    square = {k: np.zeros_like(v) for k, v in labeller.weights.items()}
    for _ in range(EPOCHS):
        for n in random.permutation(len(batches)):
            x, mask = stack([page for page, _ in batches[n]])
            truth = np.zeros(mask.shape, np.float32)
            for column, (_, labels) in enumerate(batches[n]):
                truth[: len(labels), column] = labels
            step += 1
            rate = 0.02 * (1 - step / (EPOCHS * len(batches) + 1))
            for name, gradient in labeller.gradients(x, mask, truth).items():
                mean[name] = 0.9 * mean[name] + 0.1 * gradient
                square[name] = 0.99 * square[name] + 0.01 * gradient**2
                change = mean[name] / (1 - 0.9**step) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-8)
                labeller.weights[name] = (labeller.weights[name] - rate * change).astype(np.float32)
    return labeller


def texts_of(labeller: BlockLabeller, pages, paths: dict):
    """Yield the main text of each page, blocks joined by line breaks; a group of pages is held at a time."""
    blocks, size = [], 0

    def finished():
        labels = labeller.label([features(page, paths) for page in blocks])
        return ["\n".join(block[0] for block, main in zip(page, wanted) if main) for page, wanted in zip(blocks, labels)]

    for page in pages:
        blocks.append(blocks_of(page))
        size += len(blocks[-1])
        if size >= BLOCKS_AT_ONCE:
            yield from finished()
            blocks, size = [], 0
    yield from finished()


def _text_batches(labeller: BlockLabeller):
    def run(batches):
        for batch in batches:
            texts = [*texts_of(labeller, (html.as_py() or "" for html in batch.column(2)), {})]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return run


def extract(pages: DataFrame, labeller: BlockLabeller | None = None) -> DataFrame:
    """One row per page: page_id, url and text."""
    whole = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return whole.mapInArrow(_text_batches(labeller or train()), "page_id long, url string, text string")
