"""Join documents whose sets of word n-grams are nearly the same.

1. Each text becomes the set of its five-word shingles and a MinHash signature
   of that set. Texts with one set form a class that is compared only once.
2. The signature is cut into bands, and a shuffle on the band hashes brings
   texts together that agree in a band. How many bands, and how long, follows
   from the wanted recall at the similarity threshold.
3. The texts that meet, directly or through others, form a neighbourhood. All
   its pairs are verified on their full shingle sets, in blocks of bounded size
   and as matrix products, so a group of many thousand near copies is spread
   over tasks and no pair ever becomes a row.
4. The verified links give the groups of near copies and each text's links.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField

from crease.config import checkpoint_root
from crease.llm.arrays import map_texts, sorted_groups
from crease.llm.components import connected_components
from crease.llm.pairs import compare_blocks
from crease.llm.skew import join_hot

SHINGLE_WORDS = 5
THRESHOLD = 0.8
RECALL = 0.995
MOST_HASHES = 256
# Shingles and texts of a block that one task compares with another block, and texts compared at once.
BLOCK_SHINGLES = 1_000_000
BLOCK_TEXTS = 8192
STRIP_TEXTS = 1024
CACHED_WORDS = 1_000_000
WORD = re.compile(r"\w+")


@lru_cache
def choose_bands(threshold: float, recall: float, most_hashes: int) -> tuple[int, int]:
    """Bands and rows per band for which pairs at ``threshold`` meet with chance ``recall``.

    Of the choices within ``most_hashes``, the one under which the fewest
    unlike pairs meet (the area under the chance curve below the threshold).
    """
    likeness = np.linspace(0, threshold, 200)
    best = None
    for rows in range(1, most_hashes + 1):
        bands = max(1, int(np.ceil(np.log(1 - recall) / np.log1p(-(threshold**rows)))))
        if bands * rows > most_hashes:
            continue
        unlike = (1 - (1 - likeness**rows) ** bands).mean()
        if best is None or unlike < best[0]:
            best = unlike, bands, rows
    if best is None:
        raise ValueError(f"{most_hashes} hashes can't reach recall {recall} at similarity {threshold}")
    return best[1:]


class Shingles:
    """Sets of word n-grams as sorted arrays of 64-bit hashes."""

    def __init__(self, words: int):
        self.words = words
        self.known: dict[str, int] = {}

    def of(self, text: str) -> np.ndarray:
        """Words are runs of letters and digits in lower case; a shorter text is one shingle."""
        words = WORD.findall(text.lower())
        known = self.known
        if len(known) > CACHED_WORDS:
            known.clear()
        for w in set(words).difference(known):
            known[w] = xxhash.xxh3_64_intdigest(w)
        codes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
        if not len(codes):
            return codes
        span = min(self.words, len(codes))
        mixed = codes[: len(codes) - span + 1].copy()
        for i in range(1, span):
            mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
            mixed += codes[i: len(codes) - span + 1 + i]
        mixed ^= mixed >> np.uint64(29)
        mixed *= np.uint64(0xBF58476D1CE4E5B9)
        return np.unique(mixed ^ (mixed >> np.uint64(32)))


def signatures(docs: DataFrame, bands: int, rows: int, words: int, id_col: str, text_col: str) -> DataFrame:
    """One row per document: number of shingles, hash of their set, band hashes (null without words)."""
    fields = [StructField("n_shingles", LongType()), StructField("set_hash", LongType()),
              StructField("bands", ArrayType(LongType()))]

    def start():
        shingles = Shingles(words)
        numbers = np.random.default_rng(20_011)
        factors = numbers.integers(1, 2**63, bands * rows, np.uint64)[:, None] * np.uint64(2) + np.uint64(1)
        offsets = numbers.integers(0, 2**63, bands * rows, np.uint64)[:, None]

        def sign(columns):
            sizes, hashes, signed = [], [], []
            for text in columns[0]:
                found = shingles.of(text or "")
                sizes.append(len(found))
                if not len(found):
                    hashes.append(None)
                    signed.append(None)
                    continue
                hashes.append(xxhash.xxh3_64_intdigest(found.tobytes()) - 2**63)
                least = np.full(bands * rows, np.iinfo(np.uint64).max)
                for at in range(0, len(found), 256):
                    np.minimum(least, (found[at:at + 256] * factors + offsets).min(axis=1), out=least)
                signed.append([xxhash.xxh3_64_intdigest(b.tobytes(), seed=i) - 2**63
                               for i, b in enumerate(least.reshape(bands, rows))])
            return range(len(sizes)), [sizes, hashes, signed]

        return sign

    return map_texts(docs, [id_col, text_col], fields, start)


def similar(sets: list[np.ndarray], others: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which sets have at least this Jaccard similarity to which others (boolean matrix)."""
    both = sets if others is sets else [*sets, *others]
    sizes = np.array([len(s) for s in both])
    _, codes, uses = np.unique(np.concatenate(both), return_inverse=True, return_counts=True)
    owners = np.repeat(np.arange(len(both)), sizes)
    shared = uses[codes] > 1
    codes, owners = np.unique(codes[shared], return_inverse=True)[1], owners[shared]
    order = np.argsort(codes, kind="stable")
    codes, owners = codes[order], owners[order]
    common = np.zeros((len(sets), len(others)), np.float32)
    split = len(both) - len(others)
    width = 4096
    for first in range(0, int(codes[-1]) + 1 if len(codes) else 0, width):
        a, b = np.searchsorted(codes, (first, first + width))
        has = np.zeros((len(both), width), np.float32)
        has[owners[a:b], codes[a:b] - first] = 1
        common += has[: len(sets)] @ has[split:].T
    sizes = sizes.astype(np.float32)
    left, right = sizes[: len(sets), None], sizes[None, split:]
    return common >= threshold * (left + right - common) - 1e-3


def _verified(threshold: float, words: int):
    """Links between the texts of each pair of blocks: how many each has, and one text it is joined to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingles(words)
        for (_, low, high), rows in sorted_groups(batches, 3):
            sets = [shingles.of(text) for column in rows["text"].chunks for text in column.to_pylist()]

            def linked(left: np.ndarray, right: np.ndarray) -> np.ndarray:
                mine = [sets[i] for i in left]
                return similar(mine, mine if right is left else [sets[i] for i in right], threshold)

            groups, links = compare_blocks(rows["block"].to_numpy(), low, high, rows["copies"].to_numpy().astype(float),
                                           linked, STRIP_TEXTS)
            docs = rows["doc"].to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(docs), pa.array(links), pa.array(docs[groups])], ["doc", "links", "peer"])

    return run


def near_duplicates(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    words: int = SHINGLE_WORDS,
    recall: float = RECALL,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Groups of near copies over all documents.

    Returns one row per input row:

    - ``id_col``
    - ``class_id``: least id of the documents linked to it, directly or through
      others; its own if none is
    - ``same_words_id``: least id of the documents with the same set of shingles
    - ``n_links``: number of other documents with a similarity of at least
      ``threshold``, copies included

    Ids must be integers. Null, empty and wordless texts have no links and are
    classes of their own. Texts shorter than a shingle are compared as a whole.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    bands, rows = choose_bands(threshold, recall, MOST_HASHES)
    docs = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    signed = signatures(docs, bands, rows, words, "doc", "text").checkpoint()
    classes = (
        signed.where("set_hash is not null")
        .groupBy("set_hash")
        .agg(F.min("doc").alias("rep"), F.count("*").alias("copies"))
    ).checkpoint()

    # Representatives that agree in a band: an edge from each to the least of them.
    reps = signed.join(classes, (signed.set_hash == classes.set_hash) & (signed.doc == classes.rep), "left_semi")
    met = reps.select("doc", F.explode("bands").alias("band"))
    least = met.groupBy("band").agg(F.min("doc").alias("least"), F.count("*").alias("n")).where("n > 1")
    edges = (
        join_hot(met, least, "band", "n", "doc")
        .where("least < doc")
        .select(F.col("doc").alias("a"), F.col("least").alias("b"))
    )
    near = connected_components(edges)

    # Neighbourhoods, in blocks of about BLOCK_SHINGLES or BLOCK_TEXTS; each pair of blocks is one unit of work.
    sized = near.join(signed.dropDuplicates(["doc"]).select("doc", "n_shingles"), near.node == F.col("doc"))
    blocks = sized.groupBy("component").agg(
        F.ceil(F.greatest(F.sum("n_shingles") / BLOCK_SHINGLES, F.count("*") / BLOCK_TEXTS)).cast("int").alias("n_blocks"),
        F.count("*").alias("texts"),
    )
    members = (
        join_hot(near, blocks, "component", "texts", "node")
        .join(classes.select(F.col("rep").alias("node"), "copies"), "node")
        .withColumn("block", F.pmod(F.xxhash64("node"), F.col("n_blocks")).cast("int"))
    )
    work = (
        docs.join(members, docs.doc == members.node)
        .dropDuplicates(["doc"])
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
        .select(
            "component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
            "block", "doc", "copies", "text",
        )
    )
    key = ["component", "low", "high"]
    links = (
        work.repartition(*key)
        .sortWithinPartitions(*key, "doc")
        .mapInArrow(_verified(threshold, words), "doc long, links long, peer long")
        .checkpoint()
    )
    groups = connected_components(links.select(F.col("doc").alias("a"), F.col("peer").alias("b")))
    counted = links.groupBy("doc").agg(F.sum("links").alias("links"))
    found = (
        classes.join(groups, classes.rep == groups.node, "left")
        .join(counted, classes.rep == counted.doc, "left")
        .select(
            "set_hash", "copies", "rep", F.coalesce("component", "rep").alias("class_id"),
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        )
    )
    columns = [F.col("doc").alias(id_col), "class_id", F.col("rep").alias("same_words_id"), "n_links"]
    wordless = signed.where("set_hash is null").select(
        "doc", F.col("doc").alias("class_id"), F.col("doc").alias("rep"), F.lit(0).cast("long").alias("n_links"))
    return join_hot(signed.select("doc", "set_hash"), found, "set_hash", "copies", "doc").select(*columns).unionByName(
        wordless.select(*columns))


def linked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its group of near copies and its number of links."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
