"""From raw documents to packed training sequences, stage by stage.

Each stage takes the session, the documents that the stage before it kept, and
the folder of the tables. It returns a DataFrame, which is written and read
again before the next one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.config import new_work_dir
from crease.llm import language, mixing, near_duplicates, packing, quality

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
# How often the most repeated source may be read while each document is read at least once.
MOST_REPEATS = 1.5


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "quality")
    model = quality.train(docs, labels)
    return quality.score_quality(_whole(docs), model, "row", "row.text").where(
        F.col("score") >= quality.ACCEPTED
    ).select("row.*")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents in no known language, and name the language of those without one."""
    profiles = language.language_profiles(docs)
    found = language.identify(_whole(docs), profiles, "row", "row.text")
    return found.where(F.col("lang_pred") != language.UNKNOWN).select(
        *[F.coalesce("row.lang", "lang_pred").alias(c) if c == "lang" else f"row.{c}" for c in docs.columns]
    )


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the least id of each group of near copies.

    Documents are told apart by a hash of the whole row, since some may have no
    id, or one that others have too. Equal rows count once.
    """
    keyed = docs.withColumn("_key", F.xxhash64(*docs.columns))
    groups = near_duplicates.near_duplicates(keyed, id_col="_key")
    ids = keyed.groupBy("_key").agg(F.min("doc_id").alias("least_id"))
    order = F.struct(F.col("least_id").isNull(), "least_id", "_key")
    kept = groups.join(ids, "_key").groupBy("class_id").agg(F.min_by("_key", order).alias("_key")).select("_key")
    return keyed.join(kept, "_key", "left_semi").dropDuplicates(["_key"]).select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of small sources, so that large ones weigh less; every document stays."""
    return mixing.mix(docs, entropy=None, max_repeats=MOST_REPEATS).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document with their places in training sequences."""
    return packing.pack(packing.token_pieces(docs, packing.tokenizer_path()))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", good_quality),
    ("language identification", known_language),
    ("near-duplicate join", one_of_each_group),
    ("source mixing", mixed),
    ("best-fit packing", packed),
]


def _whole(docs: DataFrame) -> DataFrame:
    """The rows as one column, which an operator can carry along."""
    return docs.select(F.struct(*docs.columns).alias("row"))


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the documents; every stage's result stays in a folder of the run."""
    folder = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
