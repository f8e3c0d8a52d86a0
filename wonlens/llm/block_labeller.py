"""A recurrent network that tells which text blocks of a page belong to its article.

Each block becomes a vector: hashed vectors of the tags and class names above
it, hashed vectors of its words, and a few measures such as length and share of
links. Two LSTMs read the page's blocks, one from the start and one from the
end, so that each block is judged by what stands before and after it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wonlens.llm.batches import text_slices
from wonlens.llm.layouts import Composer
from wonlens.llm.page_blocks import Block, page_blocks

PATH, WORD, MEASURES = 64, 16, 6
INPUTS = PATH + WORD + MEASURES
HIDDEN = 16
WORD_VECTORS = np.random.default_rng(1).choice(np.array([-1, 1], np.float32), (4096, WORD))
#: Blocks that the network reads together, those that fill up shorter pages counted; about 1 KB each. A longer page is read alone.
BLOCKS = 1 << 14
#: Blocks of a page whose gates are computed at once.
SEGMENT = 1 << 12
#: Bytes of HTML whose blocks are held together, about.
PAGES = 1 << 21


@lru_cache(maxsize=50_000)
def path_vector(path: tuple[str, ...]) -> np.ndarray:
    """Sum of a fixed random vector for each name; the nearest names weigh most."""
    out = np.zeros(PATH, np.float32)
    for depth, name in enumerate(dict.fromkeys(reversed(path))):
        out += np.random.default_rng(crc32(name.encode())).choice([-1, 1], PATH) * 0.9**depth
    return out / 4


def block_vectors(pages: list[list[Block]]) -> list[np.ndarray]:
    """For each page, one row for each of its blocks."""
    blocks = [block for page in pages for block in page]
    if not blocks:
        return [np.zeros((0, INPUTS), np.float32) for _ in pages]
    words = [block.text.encode().lower().split() for block in blocks]
    counts = np.array([len(w) for w in words])
    hashed = np.fromiter((crc32(word) & 4095 for line in words for word in line), np.int64, counts.sum())
    measures = [
        (min(1.0, b.linked / len(b.text)), min(1.0, b.text.count(".") / n * 4), b.text[-1] in ".!?", 1 / (1 + i), 1 / (len(page) - i))
        for page in pages
        for i, (b, n) in enumerate(zip(page, [1 + b.text.count(" ") for b in page], strict=True))
    ]
    out = np.empty((len(blocks), INPUTS), np.float32)
    out[:, :PATH] = [path_vector(block.path) for block in blocks]
    # A block has at least one word, so no sum is over nothing.
    out[:, PATH : PATH + WORD] = np.add.reduceat(WORD_VECTORS[hashed], np.cumsum(counts) - counts, axis=0) / counts[:, None]
    out[:, PATH + WORD] = np.log1p(counts) / 4
    out[:, PATH + WORD + 1 :] = measures
    return np.split(out, np.cumsum([len(page) for page in pages])[:-1])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x.clip(-30, 30)))


@dataclass
class Cell:
    """One LSTM. Padded places leave its state as it is."""

    inputs: np.ndarray
    states: np.ndarray
    bias: np.ndarray

    @staticmethod
    def new(random: np.random.Generator) -> Cell:
        bias = np.zeros(4 * HIDDEN, np.float32)
        bias[HIDDEN : 2 * HIDDEN] = 1  # remember at first
        return Cell((random.normal(size=(INPUTS, 4 * HIDDEN)) / INPUTS**0.5).astype("f4"), (random.normal(size=(HIDDEN, 4 * HIDDEN)) / HIDDEN**0.5).astype("f4"), bias)

    def read(self, x: np.ndarray, real: np.ndarray, trace: list | None = None) -> np.ndarray:
        """States after each block: pages x blocks x HIDDEN. ``trace`` collects what learning needs."""
        h = c = np.zeros((len(x), HIDDEN), np.float32)
        out = np.empty((*x.shape[:2], HIDDEN), np.float32)
        for t in range(x.shape[1]):
            if t % SEGMENT == 0:
                drive = x[:, t : t + SEGMENT] @ self.inputs + self.bias
            gates = drive[:, t % SEGMENT] + h @ self.states
            take, keep, show = (_sigmoid(gates[:, k * HIDDEN : (k + 1) * HIDDEN]) for k in range(3))
            new = np.tanh(gates[:, 3 * HIDDEN :])
            on = real[:, t, None]
            after = np.where(on, keep * c + take * new, c)
            seen = np.tanh(after)
            if trace is not None:
                trace.append((h, c, take, keep, show, new, seen, on))
            h, c = np.where(on, show * seen, h), after
            out[:, t] = h
        return out

    def learn(self, x: np.ndarray, trace: list, slope: np.ndarray) -> list[np.ndarray]:
        """Gradients of inputs, states and bias, given that of the states that ``read`` returned."""
        drive = np.zeros((*x.shape[:2], 4 * HIDDEN), np.float32)
        states = np.zeros_like(self.states)
        dh = dc = np.zeros((len(x), HIDDEN), np.float32)
        for t in range(x.shape[1] - 1, -1, -1):
            h, c, take, keep, show, new, seen, on = trace[t]
            dh = dh + slope[:, t]
            now = np.where(on, dh, 0)
            inner = np.where(on, dc + now * show * (1 - seen**2), 0)
            gates = np.concatenate(
                [inner * new * take * (1 - take), inner * c * keep * (1 - keep), now * seen * show * (1 - show), inner * take * (1 - new**2)], axis=1
            )
            drive[:, t] = gates
            states += h.T @ gates
            dh = np.where(on, gates @ self.states.T, dh)
            dc = np.where(on, inner * keep, dc)
        flat = drive.reshape(-1, 4 * HIDDEN)
        return [x.reshape(-1, x.shape[2]).T @ flat, states, flat.sum(axis=0)]


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    longest = max(map(len, pages))
    x = np.zeros((len(pages), longest, INPUTS), np.float32)
    for i, page in enumerate(pages):
        x[i, : len(page)] = page
    return x, np.arange(longest) < np.array([len(page) for page in pages])[:, None]


@dataclass
class Labeller:
    forward: Cell
    backward: Cell
    weights: np.ndarray  # both cells' states, then the block's own vector
    bias: np.ndarray

    def chances(self, x: np.ndarray, real: np.ndarray, traces: tuple[list, list]) -> tuple[np.ndarray, np.ndarray]:
        """Each block's probability to belong to the article, and what it was computed from. ``traces`` collects what learning needs."""
        first = self.forward.read(x, real, traces[0])
        last = self.backward.read(x[:, ::-1], real[:, ::-1], traces[1])[:, ::-1]
        seen = np.concatenate([first, last, x], axis=2)
        return _sigmoid(seen @ self.weights + self.bias), seen

    def label(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """For each page, whether each block belongs to the article. Pages of like length are read together."""
        out: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
        order = sorted((i for i, page in enumerate(pages) if len(page)), key=lambda i: len(pages[i]), reverse=True)
        while order:
            count = max(1, BLOCKS // len(pages[order[0]]))
            these, order = order[:count], order[count:]
            x, real = _padded([pages[i] for i in these]) if len(these) > 1 else (pages[these[0]][None], np.ones((1, len(pages[these[0]])), bool))
            odds = self.forward.read(x, real) @ self.weights[:HIDDEN]
            odds += self.backward.read(x[:, ::-1], real[:, ::-1])[:, ::-1] @ self.weights[HIDDEN : 2 * HIDDEN]
            odds += x @ self.weights[2 * HIDDEN :] + self.bias
            for i, row in zip(these, odds, strict=True):
                out[i] = row[: len(pages[i])] > 0
        return out


def train_labeller(pages: int = 1000, turns: int = 10, seed: int = 0, rate: float = 0.01) -> Labeller:
    """Train on composed layouts. The same arguments give the same network."""
    composer, random = Composer(seed), np.random.default_rng(seed)
    composed = [composer.page() for _ in range(pages)]
    vectors = block_vectors([page_blocks(html) for html, _ in composed])
    examples = sorted(((v, np.array(main, np.float32)) for v, (_, main) in zip(vectors, composed, strict=True) if main), key=lambda e: len(e[0]))
    batches = [examples[i : i + 32] for i in range(0, len(examples), 32)]
    net = Labeller(Cell.new(random), Cell.new(random), np.zeros(2 * HIDDEN + INPUTS, np.float32), np.zeros(1, np.float32))
    values = [net.forward.inputs, net.forward.states, net.forward.bias, net.backward.inputs, net.backward.states, net.backward.bias, net.weights, net.bias]
    speed, spread, step = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values], 0
    for _ in range(turns):
        for k in random.permutation(len(batches)):
            x, real = _padded([vectors for vectors, _ in batches[k]])
            # Names above a block are hidden now and then, so that the network also learns from words and neighbours.
            x[random.random(x.shape[:2]) < 0.1, :PATH] = 0
            wanted = np.zeros(real.shape, np.float32)
            for i, (_, main) in enumerate(batches[k]):
                wanted[i, : len(main)] = main
            traces: tuple[list, list] = ([], [])
            chances, seen = net.chances(x, real, traces)
            error = np.where(real, chances - wanted, 0).astype("f4") / real.sum()
            states = error[:, :, None] * net.weights[: 2 * HIDDEN]
            slopes = [
                *net.forward.learn(x, traces[0], states[:, :, :HIDDEN]),
                *net.backward.learn(x[:, ::-1], traces[1], states[:, ::-1, HIDDEN:]),
                np.einsum("pb,pbi->i", error, seen),
                error.sum(keepdims=True)[0],
            ]
            step += 1
            for value, slope, v, s in zip(values, slopes, speed, spread, strict=True):
                v += 0.1 * (slope - v)
                s += 0.01 * (slope**2 - s)
                value -= rate * (v / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    return net


def main_text(pages: DataFrame, labeller: Labeller | None = None) -> DataFrame:
    """(page_id, url, text, n_chars) of every row: the blocks of the article in page order, joined by line ends.

    A null or empty page, or one without an article, has an empty text. Repeated
    rows each get a row.
    """
    labeller = labeller or train_labeller()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "html", PAGES):
            found = [page_blocks(html) for html in batch.column(2).to_pylist()]
            labels = labeller.label(block_vectors(found))
            texts = ["\n".join(b.text for b, main in zip(blocks, label, strict=True) if main) for blocks, label in zip(found, labels, strict=True)]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(extract, "page_id long, url string, text string, n_chars long")
