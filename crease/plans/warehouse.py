"""Batch jobs that write the warehouse: raw load, clean build, dimensions, facts.

Layout under one root folder::

    raw/match_records          every record with its number and reject reason, partitioned by load_id
    raw/loaded_files           one row per loaded file: the completion log
    raw/superseded             documents that lost to another copy of their match
    clean/match_documents      the typed document of each match that counts
    clean/match_detail_clean   clean header   (one row per winning document)
    clean/player_clean_tbl     clean roster   (one row per squad entry)
    clean/delivery_clean_tbl   clean balls    (one row per ball, in ranges of the match key)
    consumption/<dimension>    six dimensions
    consumption/match_fact, consumption/delivery_fact
    reports/<report>           the dashboard's reports
    releases/<number>.json     which folder holds each table in this release

The two append tables are ``match_records`` and ``loaded_files``: a file already
in ``loaded_files`` (same path and content hash) is skipped, and
``loaded_files`` is written last, so a load that failed half-way is ignored by
readers and redone by the next run.

All other tables are replaced, never overwritten: a build writes a new folder
for each table, and readers turn to all of them at once when the next release
file appears. A build that fails leaves the release in use as it is, and earlier
releases stay readable. Old folders may be removed by whoever runs the storage.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.config import stored
from crease.plans import clean as C
from crease.plans import dimensions as DM
from crease.plans import facts as FT
from crease.plans.documents import resolve_matches, typed_documents, winning_documents
from crease.functions.json import content_md5
from crease.operators.checks import check_foreign_key, check_primary_key, null_counts
from crease.operators.joins import broadcast_if_small
from crease.schemas import FOREIGN_KEYS, MATCH_KEY, NOT_NULL, PRIMARY_KEYS
from crease.sources import records as RC
from crease.sources.storage import exists, file_names, read_text, write_new_text

LAYERS = {
    "match_records": "raw", "superseded": "raw", "loaded_files": "raw",
    "match_detail_clean": "clean", "player_clean_tbl": "clean", "delivery_clean_tbl": "clean",
    "clean_not_null_counts": "clean", "match_documents": "clean",
}
CLEAN_TABLES = ["match_detail_clean", "player_clean_tbl", "delivery_clean_tbl"]
DIMENSION_TABLES = ["team_dim", "player_dim", "venue_dim", "match_type_dim", "date_dim", "referee_dim"]
FACT_TABLES = ["match_fact", "delivery_fact"]
STAR_TABLES = ["raw", *CLEAN_TABLES, *DIMENSION_TABLES, *FACT_TABLES]
LINEAGE_SCHEMA = "stg_file_name string, stg_file_row_number long, stg_file_hashkey string, stg_modified_ts timestamp"
REJECT_SCHEMA = f"{LINEAGE_SCHEMA}, reason string"
RECORD_SCHEMA = f"meta variant, info variant, innings array<variant>, {REJECT_SCHEMA}, record_id long, load_id string"


class Warehouse:
    """Tables under a root folder, read by name."""

    def __init__(self, root: str):
        self.root = root
        # Tables that a build has written and not yet released.
        self._written: dict[str, str] = {}
        self._building = False

    def path(self, table: str) -> str:
        star = table in DIMENSION_TABLES or table in FACT_TABLES
        return f"{self.root}/{'consumption' if star else LAYERS.get(table, 'reports')}/{table}"

    def releases(self, spark: SparkSession) -> list[int]:
        """Numbers of all releases, the one in use last."""
        return [int(n[:-5]) for n in file_names(spark, f"{self.root}/releases") if n[:-5].isdigit()]

    def tables(self, spark: SparkSession, release: int | None = None) -> dict[str, str]:
        """The folder of each table in a release (default: the one in use)."""
        if release is None:
            release = max(self.releases(spark), default=None)
        return {} if release is None else json.loads(read_text(spark, f"{self.root}/releases/{release:08d}.json"))

    def switch(self, spark: SparkSession, tables: dict[str, str]) -> int:
        """Turn readers to these folders, all at once; returns the number of the release."""
        number = max(self.releases(spark), default=0) + 1
        write_new_text(spark, f"{self.root}/releases", f"{number:08d}.json", json.dumps(tables, indent=1))
        return number

    def go_back(self, spark: SparkSession, release: int) -> int:
        """Make an earlier release the one in use again."""
        return self.switch(spark, self.tables(spark, release))

    @contextmanager
    def build(self, spark: SparkSession) -> Iterator[None]:
        """Release all tables written inside together, and none of them if anything fails."""
        if self._building:
            yield
            return
        self._building = True
        try:
            yield
            self.switch(spark, {**self.tables(spark), **self._written})
        finally:
            self._building, self._written = False, {}

    def write(self, df: DataFrame, table: str) -> None:
        """Replace a table; other readers keep the old one until this one is complete."""
        folder = f"{self.path(table)}/{uuid.uuid4().hex[:12]}"
        with self.build(df.sparkSession):
            df.write.parquet(folder)
            self._written[table] = folder

    def read(self, spark: SparkSession, table: str, release: int | None = None) -> DataFrame:
        """A table by name; ``match_raw_tbl`` and ``load_rejects`` are views of the raw layer."""
        if table == "match_raw_tbl":
            recs = read_committed(spark, self, "match_records")
            return recs.where(F.col("reason").isNull()).select(*RC.RAW_COLUMNS, "record_id")
        folders = self.tables(spark, release) | ({} if release else self._written)
        if table == "load_rejects":
            recs = read_committed(spark, self, "match_records").where(F.col("reason").isNotNull()).select(
                "stg_file_name",
                F.when(F.col("reason") != RC.REASON_INVALID_JSON, F.col("stg_file_row_number"))
                .alias("stg_file_row_number"),
                "stg_file_hashkey", "stg_modified_ts", "reason")
            if "superseded" in folders:
                recs = recs.unionByName(spark.read.schema(REJECT_SCHEMA).parquet(folders["superseded"]))
            return recs
        return spark.read.parquet(folders[table])

    def row_counts(self, spark: SparkSession, tables: list[str]) -> DataFrame:
        """(table_name, row_count) read back from the written tables."""
        out = None
        for t in tables:
            src = "match_raw_tbl" if t == "raw" else t
            c = self.read(spark, src).groupBy().count().select(
                F.lit(t).alias("table_name"), F.col("count").cast("long").alias("row_count"))
            out = c if out is None else out.unionByName(c)
        return out


def read_committed(spark: SparkSession, wh: Warehouse, table: str) -> DataFrame:
    """Records from loads that completed (listed in loaded_files); none before the first."""
    log = wh.path("loaded_files")
    if not exists(spark, log) or not exists(spark, wh.path(table)):
        return spark.createDataFrame([], RECORD_SCHEMA).drop("load_id")
    df = spark.read.schema(RECORD_SCHEMA).parquet(wh.path(table))
    done = spark.read.parquet(log).select("load_id").distinct()
    return df.join(broadcast_if_small(done), "load_id", "left_semi").drop("load_id")


class RawLoad:
    """What a load made of the landed files."""

    def __init__(self, spark: SparkSession, wh: Warehouse):
        self.spark, self.wh = spark, wh

    def raw(self) -> DataFrame:
        return self.wh.read(self.spark, "match_raw_tbl")

    def rejects(self) -> DataFrame:
        r = self.wh.read(self.spark, "load_rejects")
        return r.select(
            F.col("stg_file_name").alias("file_path"),
            F.col("stg_file_row_number").cast("int").alias("record_no"),
            "reason",
            F.col("stg_modified_ts").alias("modified_ts"),
        )


def load_raw(spark: SparkSession, files: DataFrame, root: str, layout: str = "document") -> RawLoad:
    """Append the records of files not loaded before, loadable or not, in one pass.

    Every record is written once, with its reject reason (NULL when it
    loads) and lineage; the raw table and the rejects are views of it. It also
    gets its number here, for good: later tables take it over, and none has to
    join it on. The load is then listed in ``loaded_files``, which readers use as the commit
    log, so a load that failed half-way is invisible and is redone next time.
    """
    wh = Warehouse(root)
    log_path, records_path = wh.path("loaded_files"), wh.path("match_records")
    last = 0
    if exists(spark, records_path):
        last = spark.read.schema(RECORD_SCHEMA).parquet(records_path).agg(F.max("record_id")).first()[0] or 0
    fresh = files.select("file_path", "modified_ts", "content", content_md5(F.col("content")).alias("hashkey"))
    if exists(spark, log_path):
        loaded = spark.read.parquet(log_path).select("file_path", "hashkey")
        fresh = fresh.join(loaded, ["file_path", "hashkey"], "left_anti")
    load_id = uuid.uuid4().hex
    RC.classified_records(fresh.drop("hashkey"), layout).select(
        *RC.RAW_COLUMNS, "reason", (F.monotonically_increasing_id() + F.lit(last + 1)).alias("record_id"),
        F.lit(load_id).alias("load_id"),
    ).write.mode("append").partitionBy("load_id").parquet(records_path)
    # From the files, not the records: a file with an empty array has none, and is loaded all the same.
    fresh.select("file_path", "hashkey", "modified_ts", F.lit(load_id).alias("load_id")) \
        .write.mode("append").parquet(log_path)
    return RawLoad(spark, wh)


def quarantine_superseded(spark: SparkSession, wh: Warehouse, docs: DataFrame, rule: str = "revision") -> None:
    """List documents that lose to another copy of their match among the rejects, in place of the last build's list."""
    lost = resolve_matches(docs, rule).where(~F.col("is_winner")).select(
        "stg_file_name", "stg_file_row_number").join(
        docs.select("stg_file_name", "stg_file_row_number", "stg_file_hashkey", "stg_modified_ts"),
        ["stg_file_name", "stg_file_row_number"],
    )
    wh.write(lost.select("stg_file_name", "stg_file_row_number", "stg_file_hashkey", "stg_modified_ts",
                         F.lit(RC.REASON_DUPLICATE_MATCH).alias("reason")), "superseded")


def winner_documents(spark: SparkSession, raw: DataFrame, wh: Warehouse | None = None, rule: str = "revision",
                     materialize: bool = True) -> DataFrame:
    """Typed documents of the matches that count, stored for reuse.

    ``raw`` is the stored raw table, so the typed view is cheap to re-read for
    the choice of winners; only the winners, which feed every later table,
    are materialised.
    """
    docs = typed_documents(raw)
    if wh is not None:
        quarantine_superseded(spark, wh, docs, rule)
    won = winning_documents(docs, rule)
    if not materialize:
        return won
    if wh is None:
        return stored(won, "winners")
    wh.write(won, "match_documents")
    return wh.read(spark, "match_documents")


def build_clean(spark: SparkSession, raw: RawLoad, wh: Warehouse, rule: str = "revision") -> DataFrame:
    """Write the three clean tables; returns the winning documents for later steps."""
    docs = winner_documents(spark, raw.raw(), wh, rule)
    wh.write(C.match_header(docs), "match_detail_clean")
    wh.write(C.player_roster(docs), "player_clean_tbl")
    wh.write(C.delivery_detail(C.in_match_order(docs), lineage=True), "delivery_clean_tbl")
    # Declared key columns must be filled; the counts are kept beside the tables.
    clean = {t: wh.read(spark, t) for t in CLEAN_TABLES}
    keys = {t: cols for t, cols in NOT_NULL.items() if t in clean}
    wh.write(null_counts(clean, keys), "clean_not_null_counts")
    return docs


def build_dimensions(spark: SparkSession, docs: DataFrame, wh: Warehouse,
                     grounds: DataFrame | None = None) -> dict[str, DataFrame]:
    """Write the six dimensions (teams before players) and return them as read back.

    With a grounds table the venue attributes are filled from it.
    """
    wh.write(DM.team_dim(docs), "team_dim")
    teams = wh.read(spark, "team_dim")
    wh.write(DM.player_dim(docs, teams), "player_dim")
    wh.write(DM.venue_dim(docs) if grounds is None else DM.venue_dim_enriched(docs, grounds), "venue_dim")
    wh.write(DM.match_type_dim(docs), "match_type_dim")
    wh.write(DM.date_dim(docs), "date_dim")
    wh.write(DM.referee_dim(docs), "referee_dim")
    return {t: wh.read(spark, t) for t in DIMENSION_TABLES}


def build_facts(spark: SparkSession, docs: DataFrame, dims: dict[str, DataFrame], wh: Warehouse) -> None:
    keyed = FT.with_match_ids(docs)
    wh.write(FT.match_fact(keyed, dims, keep_key=True), "match_fact")
    wh.write(FT.delivery_fact(keyed, dims), "delivery_fact")


def star_build(spark: SparkSession, files: DataFrame, root: str, grounds: DataFrame | None = None,
               rule: str = "revision", checked: bool = False) -> Warehouse:
    """Raw, clean, dimensions and facts, from landed files, as one new release.

    With ``checked`` the release is only put to use if its keys are unique and
    every reference has its row; otherwise a ``ValueError`` tells what is broken.
    """
    wh = Warehouse(root)
    with wh.build(spark):
        raw = load_raw(spark, files, root)
        docs = build_clean(spark, raw, wh, rule)
        dims = build_dimensions(spark, docs, wh, grounds)
        build_facts(spark, docs, dims, wh)
        if checked:
            require_sound_keys(star_tables(spark, wh))
    return wh


def require_sound_keys(tables: dict[str, DataFrame]) -> None:
    """Raise a ``ValueError`` unless ids are unique and references hold in the star."""
    # The match key of a document may be incomplete, so only ids must be unique.
    keys = {t: cols for t, cols in PRIMARY_KEYS.items() if t not in CLEAN_TABLES}
    broken = [r.asDict() for checked in (check_primary_key(tables, keys), check_foreign_key(tables, FOREIGN_KEYS))
              for r in checked.limit(5).collect()]
    if broken:
        raise ValueError(f"the new tables break their keys: {broken}")


def star_tables(spark: SparkSession, wh: Warehouse) -> dict[str, DataFrame]:
    """The clean and star tables of a built warehouse, as the integrity checks see them."""
    out = {t: wh.read(spark, t) for t in [*CLEAN_TABLES, *DIMENSION_TABLES]}
    out["match_fact"] = wh.read(spark, "match_fact").drop(*MATCH_KEY)
    out["delivery_fact"] = wh.read(spark, "delivery_fact")
    return out


def natural_keys(spark: SparkSession, wh: Warehouse, release: int) -> dict[str, DataFrame]:
    """The keys by which each star table's rows are known outside the warehouse, in one release."""
    t = {name: wh.read(spark, name, release) for name in [*DIMENSION_TABLES, *FACT_TABLES]}
    matches = t["match_fact"].select("match_id", *MATCH_KEY)
    return {
        "match_fact": matches.select(*MATCH_KEY),
        "delivery_fact": t["delivery_fact"].select("match_id", "innings_no", "over", "ball_no").join(
            matches, "match_id").select(*MATCH_KEY, "innings_no", "over", "ball_no"),
        "team_dim": t["team_dim"].select("team_name"),
        "player_dim": t["player_dim"].join(broadcast_if_small(t["team_dim"]), "team_id").select("team_name", "player_name"),
        "venue_dim": t["venue_dim"].select("venue_name", "city"),
        "match_type_dim": t["match_type_dim"].select("match_type"),
        "date_dim": t["date_dim"].select("full_dt"),
    }


def release_changes(spark: SparkSession, wh: Warehouse, before: int, after: int) -> DataFrame:
    """Keys of each star table that two releases hold, and those that only one of them has."""
    old, new = natural_keys(spark, wh, before), natural_keys(spark, wh, after)

    def changes(table: str) -> DataFrame:
        rows = old[table].withColumn("_new", F.lit(0)).unionByName(new[table].withColumn("_new", F.lit(1)))
        held = rows.groupBy(*old[table].columns).agg((F.min("_new") == 0).alias("_was"), (F.max("_new") == 1).alias("_is"))
        return held.agg(
            F.lit(table).alias("table_name"), F.count_if("_was").alias("keys_before"), F.count_if("_is").alias("keys_after"),
            F.count_if(~F.col("_was")).alias("keys_added"), F.count_if(~F.col("_is")).alias("keys_removed"))

    return reduce(DataFrame.unionByName, [changes(t) for t in old])
