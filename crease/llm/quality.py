"""Score the quality of documents with naive Bayes support vectors.

A text's features are of two kinds: the n-grams of its words, and those of its word
shapes: case, last character, and whether a word repeats the one before. Each
feature that occurs is scaled by how much more often one class has it (the
log-count ratio of naive Bayes), and a linear support vector machine is fitted to
that by dual coordinate descent. Words tell what a text says; shapes carry over to words
and languages that no labelled document has.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField

from crease.llm.arrays import map_texts
from crease.llm.language import held_out
from crease.llm.sampling import hash_sample

# Labelled documents to fit on, of each class.
SAMPLE = 4000
ACCEPTED = 0.7
WORDS_IN_GRAM = 3
CACHED_WORDS = 250_000
ENDS = ".,;:!?*$%&#|<>()[]{}\"'-_=+~/\\@"
WORD = re.compile(r"\S+")
# Features from here on are hashed words and pairs of words; those below are shapes.
FIRST_WORD = 1 << 62


class TextGrams:
    """Sets of n-grams of words and word shapes, as numbers."""

    def __init__(self):
        self.known: dict[str, int] = {}

    def _shape(self, word: str) -> int:
        letters = [c for c in word if c.isalpha()]
        if not letters:
            case = 1 if word.isdigit() else 0
        elif len(letters) > 1 and word.isupper():
            case = 2
        else:
            case = 3 if word[0].isupper() else 4
        return 8 * (ENDS.find(word[-1]) + 1) + case

    def of(self, text: str) -> np.ndarray:
        """Distinct n-grams of one to three shapes and one to two words, in rising order; a text without words has none."""
        words, known = WORD.findall(text), self.known
        if len(known) > CACHED_WORDS:
            known.clear()
        for w in set(words).difference(known):
            known[w] = zlib.crc32(w.strip(ENDS).lower().encode("utf-8", "surrogatepass")) << 10 | self._shape(w)
        codes = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
        shapes = (codes & 1023) + 1
        shapes[1:] += 1024 * (codes[1:] == codes[:-1])
        grams = [shapes]
        for _ in range(1, WORDS_IN_GRAM):
            last = grams[-1]
            grams.append(last[:-1] << 12 | shapes[len(shapes) - len(last) + 1:])
        spelled = codes >> 10
        pairs = (spelled[:-1] * 0x5BD1E995 + spelled[1:]) & (FIRST_WORD - 1)
        return np.unique(np.concatenate([*grams, spelled | FIRST_WORD, pairs | FIRST_WORD]))


def _shares(grams: np.ndarray) -> np.ndarray:
    """What each feature of a text counts, so that neither long texts nor one kind of feature outweigh the rest."""
    shapes = int(np.searchsorted(grams, FIRST_WORD))
    return np.repeat(1 / np.sqrt(np.maximum(1, [shapes, len(grams) - shapes])), [shapes, len(grams) - shapes])


@dataclass
class QualityModel:
    """Weights of the known features; ``slope`` and ``shift`` turn the margin into a probability."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def margin(self, grams: np.ndarray) -> float:
        at = np.minimum(np.searchsorted(self.features, grams), len(self.features) - 1)
        return float(self.weights[at] @ np.where(self.features[at] == grams, _shares(grams), 0.0)) + self.bias

    def score(self, grams: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(grams) + self.shift, -30, 30))))


def fit(grams: list[np.ndarray], labels: np.ndarray, cost: float = 1.0, epochs: int = 40, seed: int = 5) -> QualityModel:
    """Fit the model to sets of features with labels 0 and 1.

    A fifth of the sample is kept from the fit and calibrates the scores. With
    one class or none, every score is the share of label 1 (0.5 of none).
    """
    share = float(labels.mean()) if len(labels) else 0.5
    if len(set(labels.tolist())) < 2:
        prior = np.clip(share, 1e-3, 1 - 1e-3)
        return QualityModel(np.zeros(1, np.int64), np.zeros(1), 0.0, 0.0, float(np.log(prior / (1 - prior))))
    # All documents' features lie one after the other, so that memory is given back as a whole.
    held = np.concatenate(grams)
    features, uses = np.unique(held, return_counts=True)
    features = features[uses > 1] if (uses > 1).any() else features
    at = np.minimum(np.searchsorted(features, held), len(features) - 1).astype(np.int32)
    known = features[at] == held
    del held, uses
    at, ends = at[known], np.cumsum([len(g) for g in grams])
    places = np.concatenate([[0], np.cumsum(known, dtype=np.int64)])[[0, *ends]]
    values = np.empty(len(at))
    for g, end, a, b in zip(grams, ends, places, places[1:]):
        values[a:b] = _shares(g)[known[end - len(g):end]]
    del known
    rows = [at[a:b] for a, b in zip(places, places[1:])]
    numbers = np.random.default_rng(seed)
    order = numbers.permutation(len(rows))
    kept = order[: max(1, len(order) // 5)]
    fitted = order[len(kept):] if len(set(labels[order[len(kept):]].tolist())) == 2 else order

    counts = np.ones((2, len(features)))
    for i in fitted:
        counts[labels[i], rows[i]] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())

    # Hinge loss in the dual: one multiplier a document, between 0 and its cost.
    y = 2.0 * labels - 1
    values *= ratio[at]
    values = [values[a:b] for a, b in zip(places, places[1:])]
    square = np.array([v @ v + 1 for v in values])
    most = cost * len(fitted) / (2 * np.maximum(1, np.bincount(labels[fitted], minlength=2)))[labels]
    weights, bias, dual = np.zeros(len(features)), 0.0, np.zeros(len(rows))
    for _ in range(epochs):
        moved = 0.0
        for i in numbers.permutation(fitted):
            slack = y[i] * (weights[rows[i]] @ values[i] + bias) - 1
            new = min(max(dual[i] - slack / square[i], 0.0), most[i])
            step = (new - dual[i]) * y[i]
            if step:
                weights[rows[i]] += step * values[i]
                bias += step
                moved = max(moved, abs(step))
                dual[i] = new
        if moved < 1e-3:
            break

    model = QualityModel(features, weights * ratio, bias, 1.0, 0.0)
    margins = np.array([model.margin(grams[i]) for i in kept])
    truth = labels[kept]
    ones, zeros = (truth == 1).sum(), (truth == 0).sum()
    # Platt's targets keep the scores of separable classes away from 0 and 1.
    target = np.where(truth == 1, (ones + 1) / (ones + 2), 1 / (zeros + 2))
    slope, shift = 1.0, 0.0
    for _ in range(2000):
        error = 1 / (1 + np.exp(-np.clip(slope * margins + shift, -30, 30))) - target
        slope = max(0.05, slope - 0.5 * float((error * margins).mean()))
        shift -= 0.5 * float(error.mean())
    model.slope, model.shift = slope, shift
    return model


def train(
    docs: DataFrame, labels: DataFrame, sample: int = SAMPLE,
    id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
) -> QualityModel:
    """Fit on about ``sample`` labelled documents of each class, chosen by a hash of their ids.

    The sample's features are made in tasks; only they reach the driver. Null
    labels are left out.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).select(id_col, F.col(label_col).cast("int").alias(label_col))
    chosen = hash_sample(known, sample, id_col, label_col)
    # Two numbers for each of about 2 * sample rows.
    texts = docs.select(id_col, text_col).join(F.broadcast(chosen), id_col).select(label_col, text_col)

    def start():
        grams = TextGrams()
        return lambda columns: (range(len(columns[0])), [[grams.of(t or "") for t in columns[0]]])

    found = map_texts(texts, [label_col, text_col], [StructField("grams", ArrayType(LongType()))], start).toArrow()
    rows = [(label.as_py(), g.values.to_numpy()) for label, g in zip(*found.columns)]
    rows.sort(key=lambda r: (r[0], len(r[1]), zlib.crc32(r[1])))
    return fit([g for _, g in rows], np.array([label for label, _ in rows], np.int64))


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``score`` of every document: 0 to 1, higher for better; null and empty texts get the score of no features."""

    def start():
        grams = TextGrams()
        return lambda columns: (range(len(columns[0])), [[model.score(grams.of(t or "")) for t in columns[0]]])

    return map_texts(docs, [id_col, text_col], [StructField("score", DoubleType())], start)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, learned from labels that aren't held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "quality")
    model = train(docs, labels.where(~held_out()))
    return score_quality(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= ACCEPTED).cast("int").alias("predicted")
    )
