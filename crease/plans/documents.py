"""Typed match documents and the choice of one document per match.

A match is identified by its natural key (format, gender, number); the
number alone is counted per format and gender and is not unique. The same
match may be delivered more than once: resent under another path, or as a
later revision with different content.

Two rules pick the document that counts:

- ``"revision"`` (batch rebuilds): highest ``meta.revision``, then earliest
  landing time, then least file path, then record position.
- ``"arrival"`` (incremental loads): the first to land wins, whatever its
  revision; order by landing time, file path and position.

A document with any key part NULL is a match of its own. The choice is an
aggregate over narrow identity rows (partial aggregation before the shuffle,
so a key with many copies costs one row per task), and the documents that
lose are removed with an anti join whose build side is only the losers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.schemas import INFO_TYPE, INNINGS_TYPE, MATCH_KEY
from crease.sources.records import LINEAGE_COLUMNS

DOC_ID = ["stg_file_name", "stg_file_row_number"]


def typed_documents(raw: DataFrame, *more: Column) -> DataFrame:
    """Raw rows read through the document types; one row per loaded record.

    Stored raw rows have a number, ``record_id``, which their documents keep.

    ``more`` are further columns, computed from the raw row.
    """
    info = F.try_variant_get(F.col("info"), "$", INFO_TYPE)
    return raw.select(
        info.getField("match_type").alias("match_type"),
        info.getField("gender").alias("gender"),
        info.getField("match_type_number").alias("match_type_number"),
        F.try_variant_get(F.col("meta"), "$.revision", "int").alias("revision"),
        info.alias("info"),
        F.col("innings").try_cast(INNINGS_TYPE).alias("innings"),
        *LINEAGE_COLUMNS,
        *[c for c in ["record_id"] if c in raw.columns],
        *more,
    )


def order_key(rule: str) -> Column:
    """Sorts the copies of a match: the least one counts."""
    parts = []
    if rule == "revision":
        parts += [F.col("revision").isNull().alias("r0"), (-F.col("revision")).alias("r1")]
    elif rule not in ("arrival", "landing"):
        raise ValueError(f"unknown rule {rule!r}")
    parts += [F.col("stg_modified_ts").alias("t"), F.col("stg_file_name").alias("f"),
              F.col("stg_file_row_number").alias("p")]
    return F.struct(*parts)


def _own_key(cols: list[str]) -> Column:
    """Separates documents with an incomplete key: each forms its own group."""
    incomplete = F.lit(False)
    for c in MATCH_KEY:
        incomplete = incomplete | F.col(c).isNull()
    return F.when(incomplete, F.struct(*[F.col(c) for c in cols]))


def match_identity(docs: DataFrame) -> DataFrame:
    return docs.select(*MATCH_KEY, "revision", "stg_modified_ts", *DOC_ID)


def winner_ids(docs: DataFrame, rule: str = "revision") -> DataFrame:
    """(stg_file_name, stg_file_row_number) of the one document per match that counts."""
    ident = match_identity(docs)
    best = (
        ident.groupBy(*MATCH_KEY, _own_key(DOC_ID).alias("_own"))
        .agg(F.min(order_key(rule)).alias("_best"))
    )
    return best.select(F.col("_best.f").alias("stg_file_name"), F.col("_best.p").alias("stg_file_row_number"))


def resolve_matches(docs: DataFrame, rule: str = "revision") -> DataFrame:
    """Identity rows of all documents with ``is_winner``."""
    winners = winner_ids(docs, rule).withColumn("is_winner", F.lit(True))
    return (
        match_identity(docs)
        .join(winners, DOC_ID, "left")
        .select(*MATCH_KEY, *DOC_ID, "revision", "stg_modified_ts",
                F.coalesce(F.col("is_winner"), F.lit(False)).alias("is_winner"))
    )


def superseded_ids(docs: DataFrame, rule: str = "revision") -> DataFrame:
    """Documents that lose to another copy of their match."""
    return match_identity(docs).select(*DOC_ID).join(winner_ids(docs, rule), DOC_ID, "left_anti")


def winning_documents(docs: DataFrame, rule: str = "revision") -> DataFrame:
    """Only the documents that count, one per match."""
    return docs.join(superseded_ids(docs, rule), DOC_ID, "left_anti")
