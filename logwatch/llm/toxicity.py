"""Scores documents for toxicity with a small recurrent network.

A bidirectional gated recurrent network reads overlapping windows of words.
Each word enters as the sum of its own vector and the mean vector of its
character n-grams, so spelling variants of a bad word are recognised too.
Attention pools a window into one score, and the highest window decides the
document, since one bad passage is enough.

The network is trained in numpy on a bounded sample of labelled documents.
A label covers a whole document, so from the second pass on only the
windows that score highest are learned from.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwatch.llm.tables import documents, id_and_text

WINDOW, STEP = 32, 24
HIDDEN, WIDTH = 8, 12
WORD_BUCKETS, GRAM_BITS = 1 << 14, 13
GRAM_BYTES = 4
PASSES, BATCH, RATE = 5, 256, 0.01
#: Labelled documents of each class that training uses at most.
SAMPLE_PER_CLASS = 1000
#: Words a task remembers with their vectors; beyond it, it starts anew.
REMEMBERED_WORDS = 150_000


@dataclass
class Features:
    """What the network sees of distinct words: a bucket each, and the buckets of their character n-grams."""

    bucket: np.ndarray
    gram: np.ndarray
    first: np.ndarray
    size: np.ndarray

    @classmethod
    def of(cls, words: list[str]) -> Features:
        marked = [f"<{w or chr(0)}>>".encode() for w in words]
        size = np.fromiter(map(len, marked), np.int64, len(marked)) - GRAM_BYTES + 1
        first = np.cumsum(size) - size
        data = np.frombuffer(b"".join(marked), np.uint8).astype(np.uint32)
        at = np.arange(size.sum()) + np.repeat(np.arange(len(words)) * (GRAM_BYTES - 1), size)
        gram = sum((data[at + i] << np.uint32(8 * i) for i in range(GRAM_BYTES)), np.zeros(len(at), np.uint32))
        gram = (gram * np.uint32(0x9E3779B1)) >> np.uint32(32 - GRAM_BITS)
        return cls(np.fromiter((zlib.crc32(m) % WORD_BUCKETS for m in marked), np.int64, len(marked)), gram, first, size)

    def take(self, rows: np.ndarray) -> Features:
        size = self.size[rows]
        first = np.cumsum(size) - size
        return Features(self.bucket[rows], self.gram[np.repeat(self.first[rows] - first, size) + np.arange(size.sum())], first, size)


def _summed(index: np.ndarray, values: np.ndarray, rows: int) -> np.ndarray:
    """The sum of ``values`` for each ``index``."""
    return np.stack([np.bincount(index, v, rows) for v in values.T], axis=1).astype(np.float32)


def _windows(numbers: np.ndarray) -> np.ndarray:
    """All overlapping windows of a text, padded with 0; none for a text without words."""
    n = len(numbers)
    if not n:
        return np.zeros((0, WINDOW), np.int32)
    starts = np.arange(0, max(n - WINDOW + STEP, 1), STEP)
    padded = np.append(numbers, np.zeros(WINDOW + STEP, np.int32))
    return padded[starts[:, None] + np.arange(WINDOW)]


def _sigmoid(x):
    return 0.5 * (np.tanh(0.5 * x) + 1)


@dataclass
class Network:
    """Parameters and passes of the network; index 0 of the recurrent ones reads forwards, 1 backwards."""

    word: np.ndarray
    gram: np.ndarray
    enter: np.ndarray
    recur: np.ndarray
    bias: np.ndarray
    attend: np.ndarray
    out: np.ndarray
    scale: tuple[float, float] = (1.0, 0.0)

    LEARNED = ("word", "gram", "enter", "recur", "bias", "attend", "out")

    @classmethod
    def fresh(cls, seed: int = 0) -> Network:
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
        zero = lambda *shape: np.zeros(shape, np.float32)
        return cls(zero(WORD_BUCKETS, WIDTH), draw(1 << GRAM_BITS, WIDTH) / 10, draw(2, WIDTH, 3 * HIDDEN), draw(2, HIDDEN, 3 * HIDDEN), zero(2, 3 * HIDDEN), draw(2 * HIDDEN), draw(2 * HIDDEN + 1))

    def vectors(self, words: Features) -> np.ndarray:
        """Input vectors of words."""
        return self.word[words.bucket] + np.add.reduceat(self.gram[words.gram], words.first) / words.size[:, None].astype(np.float32)

    def forward(self, entered: np.ndarray, real: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Scores of windows. ``entered``: [2, steps, windows, 3 * HIDDEN], the second half in reverse order."""
        h = np.zeros((2, entered.shape[2], HIDDEN), np.float32)
        states = np.empty((2, entered.shape[1], entered.shape[2], HIDDEN), np.float32)
        for t in range(entered.shape[1]):
            back = h @ self.recur
            gates = _sigmoid(entered[:, t, :, : 2 * HIDDEN] + back[..., : 2 * HIDDEN])
            update, reset = gates[..., :HIDDEN], gates[..., HIDDEN:]
            new = np.tanh(entered[:, t, :, 2 * HIDDEN :] + reset * back[..., 2 * HIDDEN :])
            if keep is not None:
                keep.append((h, update, reset, new, back[..., 2 * HIDDEN :]))
            h = new + update * (h - new)
            states[:, t] = h
        both = np.concatenate([states[0], states[1, ::-1]], axis=-1)
        weight = np.where(real, both @ self.attend, np.float32(-1e9))
        weight = np.exp(weight - weight.max(axis=0))
        weight /= weight.sum(axis=0)
        pooled = np.einsum("tb,tbh->bh", weight, both)
        if keep is not None:
            keep.append((both, weight, pooled))
        return pooled @ self.out[:-1] + self.out[-1]

    def gradients(self, x: np.ndarray, real: np.ndarray, label: np.ndarray) -> tuple[dict, np.ndarray]:
        """Gradients of the mean log loss, and that of the inputs ``x`` [steps, windows, WIDTH]."""
        ways = np.stack([x, x[::-1]])
        keep: list = []
        score = self.forward(ways @ self.enter[:, None] + self.bias[:, None, None], real, keep)
        both, weight, pooled = keep.pop()
        d_score = ((_sigmoid(score) - label) / len(label)).astype(np.float32)
        d_pooled = d_score[:, None] * self.out[:-1]
        d_weight = np.einsum("tbh,bh->tb", both, d_pooled)
        d_energy = weight * (d_weight - (weight * d_weight).sum(axis=0))
        d_both = weight[..., None] * d_pooled + d_energy[..., None] * self.attend
        d_states = np.stack([d_both[..., :HIDDEN], d_both[::-1, :, HIDDEN:]])
        d_entered = np.empty((2, *x.shape[:2], 3 * HIDDEN), np.float32)
        d_recur, d_next = np.zeros_like(self.recur), np.zeros_like(d_states[:, 0])
        for t in range(len(x) - 1, -1, -1):
            h, update, reset, new, back = keep[t]
            d_h = d_states[:, t] + d_next
            d_new = d_h * (1 - update) * (1 - new * new)
            d_update = d_h * (h - new) * update * (1 - update)
            d_reset = d_new * back * reset * (1 - reset)
            d_entered[:, t] = np.concatenate([d_update, d_reset, d_new], axis=-1)
            d_back = np.concatenate([d_update, d_reset, d_new * reset], axis=-1)
            d_recur += h.transpose(0, 2, 1) @ d_back
            d_next = d_h * update + d_back @ self.recur.transpose(0, 2, 1)
        d_ways = d_entered @ self.enter.transpose(0, 2, 1)[:, None]
        found = {
            "enter": np.einsum("dtbw,dtbg->dwg", ways, d_entered, optimize=True),
            "recur": d_recur,
            "bias": d_entered.sum(axis=(1, 2)),
            "attend": np.einsum("tb,tbh->h", d_energy, both),
            "out": np.append(d_score @ pooled, d_score.sum()),
        }
        return found, d_ways[0] + d_ways[1, ::-1]

    def scores(self, entered: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """Scores of ``windows`` of word numbers, given the words' entered values [words, 2, 3 * HIDDEN]."""
        found = [np.zeros(0, np.float32)]
        for at in range(0, len(windows), 2048):
            part = windows[at : at + 2048].T
            ways = np.stack([entered[part, 0], entered[part[::-1], 1]])
            found.append(self.forward(ways, part > 0))
        return np.concatenate(found)

    def entered(self, vectors: np.ndarray) -> np.ndarray:
        return np.einsum("nw,dwg->ndg", vectors, self.enter, optimize=True) + self.bias


def _highest(scores: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The highest window of each text that has windows."""
    return np.maximum.reduceat(scores, np.cumsum(counts) - counts) if len(scores) else scores


def _calibrated(highest: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn the highest scores into log odds (a few Newton steps)."""
    x, w = np.stack([highest, np.ones_like(highest)], axis=1).astype(float), np.array([1.0, 0.0])
    for _ in range(20):
        p = _sigmoid(x @ w)
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2)
        w -= np.linalg.solve(hessian, x.T @ (p - label) + 0.01 * (w - [1, 0]))
    return float(w[0]), float(w[1])


def train(texts: list[str], labels: list[int], seed: int = 0) -> Network:
    """A network for ``texts`` marked 1 (toxic) or 0; both must occur."""
    rng, net = np.random.default_rng(seed), Network.fresh(seed)
    words = [t.lower().split() for t in texts]
    number = {w: i for i, w in enumerate(dict.fromkeys(w for ws in words for w in ws), start=1)}
    features = Features.of(["", *number])  # word 0 is the padding
    own = [_windows(np.fromiter(map(number.__getitem__, ws), np.int32, len(ws))) for ws in words]
    label = np.array([y for y, w in zip(labels, own) if len(w)], np.float32)
    own = [w for w in own if len(w)]
    counts = np.array([len(w) for w in own])
    windows, text_of = np.concatenate(own), np.repeat(np.arange(len(own)), counts)
    moments = {k: (np.zeros_like(getattr(net, k)), np.zeros_like(getattr(net, k))) for k in Network.LEARNED}
    step, scores = 0, rng.random(len(windows)).astype(np.float32)
    for _ in range(PASSES):
        # The windows to learn from: the highest of each text, more of them for clean ones.
        order = np.lexsort((-scores, text_of))
        rank = np.arange(len(order)) - np.repeat(np.cumsum(counts) - counts, counts)
        most = 6 if not step else 2
        chosen = order[rank < np.where(label[text_of[order]] > 0, most, 6)]
        for part in np.array_split(rng.permutation(chosen), max(1, len(chosen) // BATCH)):
            step += 1
            used, place = np.unique(windows[part].T, return_inverse=True)
            place = place.reshape(WINDOW, -1)
            seen = features.take(used)
            found, d_x = net.gradients(net.vectors(seen)[place], windows[part].T > 0, label[text_of[part]])
            d_word = _summed(place.ravel(), d_x.reshape(-1, WIDTH), len(used))
            found["word"] = _summed(seen.bucket, d_word, len(net.word))
            found["gram"] = _summed(seen.gram, np.repeat(d_word / seen.size[:, None], seen.size, axis=0), len(net.gram))
            for k, g in found.items():
                m, v = moments[k]
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                value = getattr(net, k)
                value -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
        scores = net.scores(net.entered(net.vectors(features)), windows)
    net.scale = _calibrated(_highest(scores, counts), label)
    return net


class Scorer:
    """Scores texts with a trained network and remembers the words it has seen."""

    def __init__(self, net: Network):
        self.net = net
        self._clear()

    def _clear(self) -> None:
        self.index: dict[str, int] = {}
        self.table = self.net.entered(self.net.vectors(Features.of([""])))
        self.rows = 1

    def _learn(self, words: list[str]) -> None:
        new = self.net.entered(self.net.vectors(Features.of(words)))
        while self.rows + len(words) > len(self.table):
            self.table = np.concatenate([self.table, np.zeros_like(self.table)])
        self.table[self.rows : self.rows + len(words)] = new
        self.index.update(zip(words, range(self.rows, self.rows + len(words))))
        self.rows += len(words)

    def scores(self, texts: list[str]) -> np.ndarray:
        """Chances from 0 to 1; 0 for a text without words."""
        if self.rows > REMEMBERED_WORDS:
            self._clear()
        words = [t.lower().split() for t in texts]
        if missing := [w for w in dict.fromkeys(w for ws in words for w in ws) if w not in self.index]:
            self._learn(missing)
        own = [_windows(np.fromiter(map(self.index.__getitem__, ws), np.int32, len(ws))) for ws in words]
        counts = np.array([len(w) for w in own], np.int64)
        found = np.zeros(len(texts))
        highest = _highest(self.net.scores(self.table, np.concatenate(own)), counts[counts > 0])
        found[counts > 0] = _sigmoid(self.net.scale[0] * highest + self.net.scale[1])
        return found


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> DataFrame:
    """``text, toxic`` of at most ``per_class`` training documents of each class, chosen by a hash of the id.

    Training documents are those whose crc32 of the id as text is not
    divisible by 5; the others are held out.
    """
    usable = labels.filter(~held_out(F.col("doc_id")) & F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    parts = [usable.filter(F.col("toxic") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for y in (0, 1)]
    chosen = F.broadcast(parts[0].unionByName(parts[1]))  # at most 2 * per_class ids
    return id_and_text(docs).join(chosen, "doc_id").select("doc_id", "text", "toxic")


def held_out(doc_id) -> F.Column:
    return F.crc32(doc_id.cast("long").cast("string").cast("binary")) % 5 == 0


def toxicity_scores(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document.

    ``score`` is the chance (0 to 1) that the document is toxic, ``predicted``
    1 from 0.5 on.  Whole texts are scored; a null or empty text gets 0.  If
    the sample lacks toxic or clean documents, every score is the sample's
    share of toxic ones, or 0 without labels.  Repeated rows give repeated
    rows; rows without an id are left out; an empty table gives no rows.
    """
    sample = sorted(labelled_sample(docs, labels, per_class).collect())  # a bounded number of documents
    marks = [r.toxic for r in sample if r.text.split()]
    net = train([r.text for r in sample], [r.toxic for r in sample]) if len(set(marks)) == 2 else None
    share = float(sum(marks)) / max(1, len(marks))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(net) if net else None
        for batch in batches:
            for at in range(0, len(batch), 250):
                part = batch.slice(at, 250)
                scores = scorer.scores(part.column(1).to_pylist()) if scorer else np.full(len(part), share)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    scored = id_and_text(docs).mapInArrow(run, "doc_id long, score double")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity scores of the documents of a data folder, learned from its ``labels`` table."""
    return toxicity_scores(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet"))
