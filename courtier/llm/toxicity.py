"""Toxicity scores from a small bidirectional recurrent network.

A document is read as overlapping windows of words.  Each word enters as
evidence from the word itself and from its character sequences, so inflected
forms of a known word count too.  Gated recurrent units read a window in both
directions, attention pools their states, and the most toxic window decides.
The network is trained in numpy on a bounded sample of labelled documents.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtier.llm.tables import as_record, documents
from courtier.sources.executor_code import ship_by_value

ship_by_value(sys.modules[__name__])

#: Words per window, and words from one window's start to the next.
WINDOW, STRIDE = 32, 16
#: Labelled documents of each class that training reads at most.
TOXIC_SAMPLE, CLEAN_SAMPLE = 1_000, 2_000
#: Length of the character sequences, word boundaries included.
CHARS = 5
#: Parts of the sample; a document's evidence for training comes from the other parts.
FOLDS = 4
UNITS = 8
#: Training steps between two searches for each document's most toxic window.
REVIEW = 120
#: Log odds ratio from which a word or character sequence counts as evidence, after taking off so many standard errors.
TELLING, DOUBT = 1.0, 1.5
#: Words remembered per task, and windows scored at once; they bound memory only.
WORDS_KEPT, WINDOWS_AT_ONCE = 400_000, 4_096
EDGE = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum())


def keys_of(word: str) -> list[str]:
    """A word's own key, then those of its character sequences."""
    word = word.strip(EDGE)
    padded = f"^{word}$"
    return [word, *{padded[i:i + CHARS] for i in range(len(padded) - CHARS + 1)}]


class Evidence(dict):
    """Word -> row number in ``rows``, the distinct input vectors: (word, strongest and mean character evidence, known)."""

    def __init__(self, scores: dict[str, float]):
        super().__init__()
        self.scores, self.numbers, self.rows = scores, {}, []
        self.number((0.0, 0.0, 0.0, 0.0))  # row 0 also fills windows up

    def number(self, row: tuple) -> int:
        at = self.numbers.setdefault(row, len(self.rows))
        if at == len(self.rows):
            self.rows.append(row)
        return at

    def __missing__(self, word: str) -> int:
        own, *parts = (self.scores.get(k, 0.0) for k in keys_of(word))
        at = self[word] = self.number((own, max(parts, default=0.0), round(2 * sum(parts) / max(1, len(parts))) / 2,
                                       float(own != 0)))
        return at


def windows_of(words: np.ndarray) -> np.ndarray:
    """All overlapping windows of a document's input rows; -1 marks places past its end."""
    n = max(1, -(-(len(words) - WINDOW) // STRIDE) + 1)
    padded = np.full((n - 1) * STRIDE + WINDOW, -1)
    padded[:len(words)] = words
    return np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::STRIDE]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


@dataclass
class Network:
    """Weights by name; ``f`` and ``b`` are the two directions."""

    w: dict[str, np.ndarray]

    @classmethod
    def random(cls, inputs: int, rng: np.random.Generator) -> Network:
        w = {"attend": rng.normal(0, 0.3, 2 * UNITS), "out": rng.normal(0, 0.5, 2 * UNITS), "bias": np.zeros(1)}
        for d in "fb":
            w |= {f"x{d}": rng.normal(0, 0.5, (inputs, 3 * UNITS)), f"h{d}": rng.normal(0, 0.3, (UNITS, 3 * UNITS)),
                  f"c{d}": np.zeros(3 * UNITS)}
        return cls({k: v.astype(np.float32) for k, v in w.items()})

    def read(self, rows: np.ndarray, ids: np.ndarray, way: str, keep: list | None = None) -> np.ndarray:
        """States of one direction, (time, window, unit).  ``keep`` collects what training needs."""
        given, again, u = rows @ self.w["x" + way] + self.w["c" + way], self.w["h" + way], UNITS
        h = np.zeros((len(ids), u), np.float32)
        states = np.empty((WINDOW, len(ids), u), np.float32)
        for t in range(WINDOW) if way == "f" else reversed(range(WINDOW)):
            x, back = given[ids[:, t]], h @ again
            gates = sigmoid(x[:, :2 * u] + back[:, :2 * u])
            new = np.tanh(x[:, 2 * u:] + gates[:, u:] * back[:, 2 * u:])
            if keep is not None:
                keep.append((t, h, gates, new, back[:, 2 * u:]))
            h = new + gates[:, :u] * (h - new)
            states[t] = h
        return states

    def pooled(self, states: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weight = np.exp(np.clip(states @ self.w["attend"], -30, 30)) * there
        weight /= np.maximum(weight.sum(0), 1e-9)
        return weight, np.einsum("tn,tnu->nu", weight, states)

    def logits(self, rows: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """Of every window.  Most have no telling word and are equal as inputs; equal ones are read once."""
        packed = np.ascontiguousarray(windows, np.int32).view(f"V{4 * WINDOW}").ravel()
        _, first, back = np.unique(packed, return_index=True, return_inverse=True)
        windows = windows[first]
        out = np.empty(len(windows), np.float32)
        for at in range(0, len(windows), WINDOWS_AT_ONCE):
            ids = windows[at:at + WINDOWS_AT_ONCE]
            inside = np.maximum(ids, 0)
            states = np.concatenate([self.read(rows, inside, way) for way in "fb"], axis=2)
            out[at:at + len(ids)] = self.pooled(states, (ids >= 0).T)[1] @ self.w["out"] + self.w["bias"]
        return out[back]

    def gradients(self, rows: np.ndarray, windows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss over ``windows``, by back-propagation through time."""
        u, ids, kept = UNITS, np.maximum(windows, 0), {"f": [], "b": []}
        states = np.concatenate([self.read(rows, ids, way, kept[way]) for way in "fb"], axis=2)
        weight, pool = self.pooled(states, (windows >= 0).T)
        error = ((sigmoid(pool @ self.w["out"] + self.w["bias"]) - labels) / len(labels)).astype(np.float32)
        g = {"out": pool.T @ error, "bias": error.sum(keepdims=True)}
        d_pool = error[:, None] * self.w["out"]
        d_attend = weight * np.einsum("tnu,nu->tn", states - pool, d_pool)
        g["attend"] = np.einsum("tn,tnu->u", d_attend, states)
        d_states = weight[:, :, None] * d_pool + d_attend[:, :, None] * self.w["attend"]
        for way, own in (("f", slice(0, u)), ("b", slice(u, 2 * u))):
            gx, gh, gc = (np.zeros_like(self.w[k + way]) for k in "xhc")
            carried = np.zeros((len(ids), u), np.float32)
            for t, h, gates, new, back in reversed(kept[way]):
                d = d_states[t, :, own] + carried
                hold, reset = gates[:, :u], gates[:, u:]
                d_new = d * (1 - hold) * (1 - new * new)
                d_gates = np.concatenate([d * (h - new), d_new * back], axis=1) * gates * (1 - gates)
                gx += rows[ids[:, t]].T @ (d_x := np.concatenate([d_gates, d_new], axis=1))
                gc += d_x.sum(0)
                d_back = np.concatenate([d_gates, d_new * reset], axis=1)
                gh += h.T @ d_back
                carried = d * hold + d_back @ self.w["h" + way].T
            g |= {"x" + way: gx, "h" + way: gh, "c" + way: gc}
        return g


@dataclass
class ToxicityModel:
    """Evidence of words and character sequences, the network, and the scale from logits to probabilities."""

    scores: dict[str, float]
    network: Network | None
    slope: float
    shift: float

    def score(self, texts: list[str], words: Evidence) -> np.ndarray:
        """Probability that each text is toxic, from all its windows."""
        if self.network is None:
            return np.full(len(texts), sigmoid(np.array(self.shift)))
        windows = [windows_of(np.fromiter(map(words.__getitem__, t.lower().split()), np.int64)) for t in texts]
        starts = np.cumsum([0, *map(len, windows[:-1])])
        logits = self.network.logits(np.array(words.rows, np.float32), np.concatenate(windows))
        return sigmoid(self.slope * np.maximum.reduceat(logits, starts).astype(float) + self.shift)


def evidence(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> np.ndarray:
    """Log odds ratios, drawn towards 0 by their uncertainty, in halves up to 6; 0 where they tell little."""
    odds = np.log((toxic + 0.5) / (n_toxic - toxic + 0.5)) - np.log((clean + 0.5) / (n_clean - clean + 0.5))
    sure = np.abs(odds) - DOUBT * np.sqrt(1 / (toxic + 0.5) + 1 / (clean + 0.5))
    return np.where(sure < TELLING, 0.0, np.sign(odds) * np.round(np.clip(sure, 0, 6) * 2) / 2)


def train(texts: list[str], labels: np.ndarray, toxic_share: float, seed: int = 5, steps: int = 600) -> ToxicityModel:
    """Fit the evidence, the network and the scale.

    Only a document's label is known, not which window earned it: training
    takes the window of a document that the network finds most toxic so far, and
    random windows of clean ones.
    """
    share = np.clip(toxic_share, 1e-4, 1 - 1e-4)
    if len(set(labels)) < 2:
        return ToxicityModel({}, None, 1.0, float(np.log(share / (1 - share))))
    rng = np.random.default_rng(seed)
    fold = np.arange(len(texts)) % FOLDS
    seen = [Counter() for _ in range(2 * FOLDS)]  # documents with each key, by part and label
    for text, label, part in zip(texts, labels, fold):
        seen[2 * part + label].update(set(chain.from_iterable(map(keys_of, set(text.lower().split())))))
    total = Counter()
    for some in seen:
        total.update(some)
    names = [k for k, n in total.items() if n > 2]
    counts = np.array([[some.get(k, 0) for some in seen] for k in names], dtype=float).reshape(-1, FOLDS, 2)
    del seen, total

    def scores(parts: np.ndarray) -> dict[str, float]:
        used = np.isin(fold, parts)
        z = evidence(counts[:, parts, 1].sum(1), counts[:, parts, 0].sum(1), labels[used].sum(), (1 - labels[used]).sum())
        return {names[i]: float(z[i]) for i in np.flatnonzero(z)}

    rows: dict[tuple, int] = {}
    docs: list = [None] * len(texts)
    for part in range(FOLDS):
        words = Evidence(scores(np.delete(np.arange(FOLDS), part)))
        for i in np.flatnonzero(fold == part):
            docs[i] = windows_of(np.fromiter(map(words.__getitem__, texts[i].lower().split()), np.int64))
        number = np.array([rows.setdefault(r, len(rows)) for r in words.rows])
        for i in np.flatnonzero(fold == part):
            docs[i] = np.where(docs[i] < 0, -1, number[docs[i]])
    inputs, starts = np.array(list(rows), np.float32), np.cumsum([0, *map(len, docs[:-1])])
    owner = np.repeat(np.arange(len(docs)), [len(d) for d in docs])
    windows = np.concatenate(docs)

    def worst(score: np.ndarray) -> np.ndarray:
        order = np.lexsort((score, owner))
        return order[np.append(starts[1:], len(order)) - 1]

    strength = np.where(windows < 0, 0, inputs[np.maximum(windows, 0)][:, :, :2].max(2)).max(1)
    network, clean = Network.random(inputs.shape[1], rng), np.flatnonzero(labels == 0)
    mean, square = ({k: np.zeros_like(v) for k, v in network.w.items()} for _ in range(2))
    chosen, toxic = worst(strength), np.flatnonzero(labels == 1)
    for step in range(1, steps + 1):
        if step % REVIEW == 0:
            chosen = worst(network.logits(inputs, windows))
        some = rng.choice(clean, 32)
        spare = (starts[some] + rng.random(32) * np.diff(np.append(starts, len(windows)))[some]).astype(int)
        batch = np.concatenate([chosen[rng.choice(toxic, 48)], chosen[rng.choice(clean, 48)], spare])
        for k, g in network.gradients(inputs, windows[batch], labels[owner[batch]]).items():
            mean[k] += 0.1 * (g - mean[k])
            square[k] += 0.01 * (g * g - square[k])
            network.w[k] -= 0.01 * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)
    top = np.maximum.reduceat(network.logits(inputs, windows), starts).astype(float)
    slope, shift = scale(top, labels, np.where(labels == 1, share / labels.mean(), (1 - share) / (1 - labels.mean())))
    return ToxicityModel(scores(np.arange(FOLDS)), network, slope, shift)


def scale(logits: np.ndarray, labels: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic fit, each row weighted so that classes have their true shares."""
    x, beta = np.stack([logits, np.ones_like(logits)], 1), np.array([1.0, 0.0])
    for _ in range(30):
        p = sigmoid(x @ beta)
        slopes = x.T @ (weight * (labels - p)) - 0.1 * (beta - [1.0, 0.0])
        beta = beta + np.clip(np.linalg.solve((x.T * (weight * p * (1 - p))) @ x + 0.1 * np.eye(2), slopes), -1, 1)
    return float(max(beta[0], 0.05)), float(beta[1])


def held_out(id_col: Column) -> Column:
    """A fixed quarter of all ids that training never reads."""
    return F.crc32(F.coalesce(id_col.cast("string"), F.lit("")).cast("binary")) % 4 == 2


def learn_toxicity(docs: DataFrame, labels: DataFrame, text: str = "text", id_col: str = "doc_id",
                   label: str = "toxic", toxic_sample: int = TOXIC_SAMPLE, clean_sample: int = CLEAN_SAMPLE) -> ToxicityModel:
    """Train on at most ``toxic_sample`` and ``clean_sample`` labelled documents outside the held-out quarter."""
    known = (labels.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{label}`").cast("int").alias("label"))
             .filter(F.col("id").isNotNull() & F.col("label").isin(0, 1) & ~held_out(F.col("id"))))
    share = known.agg(F.avg("label")).first()[0] or 0.0
    drawn = [known.filter(F.col("label") == k).orderBy(F.xxhash64("id"), "id").limit(n)
             for k, n in ((1, toxic_sample), (0, clean_sample))]
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    sample = sorted(tuple(r) for r in texts.join(F.broadcast(drawn[0].unionAll(drawn[1])), "id")
                    .select(F.xxhash64("id"), "id", "text", "label").toLocalIterator())
    # Copies would pass for many witnesses: of equal texts with one label, the first is read.
    first = {(r[3], sha256(" ".join(r[2].lower().split()).encode()).digest()): r for r in reversed(sample)}
    return train([r[2] for r in first.values()], np.array([r[3] for r in first.values()], dtype=int), share)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """(record, score): every input row with the probability that its whole text is toxic.

    Null and empty texts are scored as a window without words.  The score reads
    nothing but the text.
    """
    rows = docs.select(as_record(docs))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Evidence(model.scores)
        for batch in batches:
            bodies = batch.column(0).field(text)
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                score = model.score([t or "" for t in bodies.slice(at, 256).to_pylist()], words)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(score)], ["record", "score"])
                if len(words) > WORDS_KEPT:
                    words = Evidence(model.scores)

    return rows.mapInArrow(scored, f"record {rows.schema['record'].dataType.simpleString()}, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, limit: float = 0.3, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that score below ``limit``, with the columns they came with."""
    return score_toxicity(docs, model, text).filter(F.col("score") < limit).select("record.*")


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    return learn_toxicity(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, and whether training could have read it."""
    scored = score_toxicity(documents(spark, data_dir).select("doc_id", "text"), toxicity_model(spark, data_dir))
    return scored.select("record.doc_id", held_out(F.col("record.doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))
