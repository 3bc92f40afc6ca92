"""Name the language of documents by comparing ranked character n-grams.

A language's profile is the order of its most frequent n-grams over all training
texts. A document's own order is compared with each profile: the distance is how
far out of place its n-grams are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from crease.llm.arrays import SLICE_ROWS, character_codes, map_texts

PROFILE_SIZE = 400
UNKNOWN = "und"
# How fast the score of a language falls with its distance from the nearest.
SHARPNESS = 30.0
NOT_LETTERS = re.compile(r"[\W\d_]+")


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Codes and counts of the n-grams of one to three characters in the words of a text.

    Words are runs of letters in lower case, with a space at either end. A code
    holds three characters of 21 bits each.
    """
    codes = character_codes(f" {NOT_LETTERS.sub(' ', text.lower()).strip()} ").astype(np.int64)
    if len(codes) < 3:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    pairs = codes[:-1] << 21 | codes[1:]
    triples = pairs[:-1] << 21 | codes[2:]
    return np.unique(
        np.concatenate([codes[codes != 32], pairs, triples[codes[1:-1] != 32]]), return_counts=True
    )


def language_profiles(
    docs: DataFrame, size: int = PROFILE_SIZE, lang_col: str = "lang", text_col: str = "text"
) -> dict[str, np.ndarray]:
    """The most frequent n-grams of each language over all documents, most frequent first.

    Counts are summed in each task before they are shuffled; only the profiles,
    ``size`` n-grams a language, reach the driver. Null texts and languages are
    left out.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                texts: dict[str, list[str]] = {}
                for lang, text in zip(*(c.to_pylist() for c in batch.slice(at, SLICE_ROWS).columns)):
                    texts.setdefault(lang, []).append(text)
                for lang, own in texts.items():
                    codes, counts = ngram_counts(" ".join(own))
                    if lang in totals:
                        codes = np.concatenate([totals[lang][0], codes])
                        codes, places = np.unique(codes, return_inverse=True)
                        counts = np.bincount(places, np.concatenate([totals[lang][1], counts])).astype(np.int64)
                    totals[lang] = codes, counts
        for lang, (codes, counts) in totals.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(codes), pa.string()), pa.array(codes), pa.array(counts)], ["lang", "code", "n"]
            )

    counted = docs.select(lang_col, text_col).dropna().mapInArrow(count, "lang string, code long, n long")
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "code")
    ranked = (
        counted.groupBy("lang", "code").agg(F.sum("n").alias("n"))
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)
    )
    profiles: dict[str, np.ndarray] = {}
    for lang, codes in ranked.groupBy("lang").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "code"))), lambda x: x["code"])
    ).orderBy("lang").collect():
        profiles[lang] = np.array(codes, np.int64)
    return profiles


def identify(
    docs: DataFrame, profiles: dict[str, np.ndarray], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``lang_pred`` and ``score`` (0 to 1) of every document.

    A text without letters is ``und`` with score 0, and so is a null text, and
    any text if no profile was learned. Of languages that are equally near, the
    first by name is taken.
    """
    fields = [StructField("lang_pred", StringType()), StructField("score", DoubleType())]
    names = sorted(profiles)
    size = max(map(len, profiles.values()), default=0)

    def start():
        codes = np.unique(np.concatenate([profiles[n] for n in names])) if names else np.empty(0, np.int64)
        ranks = np.full((len(names), len(codes) + 1), 2 * size, np.int64)
        for i, name in enumerate(names):
            ranks[i, np.searchsorted(codes, profiles[name])] = np.arange(len(profiles[name]))

        def predict(text: str | None) -> tuple[str, float]:
            found, counts = ngram_counts(text or "")
            if not len(found) or not names:
                return UNKNOWN, 0.0
            top = found[np.lexsort((found, -counts))[:size]]
            at = np.minimum(np.searchsorted(codes, top), len(codes) - 1)
            at[codes[at] != top] = len(codes)
            places = np.minimum(np.abs(ranks[:, at] - np.arange(len(top))), size)
            distance = places.mean(axis=1) / size
            best = int(distance.argmin())
            return names[best], float(1 / np.exp(-SHARPNESS * (distance - distance[best])).sum())

        return lambda columns: (range(len(columns[0])), list(zip(*map(predict, columns[0]))))

    return map_texts(docs, [id_col, text_col], fields, start)


def held_out(id_col: str = "doc_id") -> Column:
    """A fixed quarter of the documents, by their ids, that models don't learn from."""
    return F.crc32(F.col(id_col).cast("string")) % 4 == 2


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document, learned from those that aren't held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang")
    profiles = language_profiles(docs.where(~held_out()))
    return identify(docs, profiles).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
