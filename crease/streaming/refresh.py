"""Incremental refresh on Structured Streaming.

Two streaming queries, each with its checkpoint kept beside the tables:

1. **Ingest** reads newly landed files (a landing directory of JSON files, or
   of landing-table Parquet files) and appends every record, with its reject
   reason and lineage, to the raw record table through Spark's file sink. The
   sink's commit log makes this exactly-once: a restart neither loses nor
   repeats a file, and no batch runs when no file is new.
2. **Refresh** reads the raw record table as a stream (through the sink's log,
   so each committed row is seen once) and, per micro-batch, appends the clean
   rows, extends the dimensions (teams before players, calendar and formats
   included) and adds the facts.

``foreachBatch`` is at-least-once, so each batch writes its rows to a folder of
its own in every table; it overwrites only that and reads only what earlier
batches wrote. A replayed batch therefore writes the same rows and ids.
Incoming documents are self-contained, so each batch works on its own rows plus
the (small) dimension tables and the key columns of what is already loaded.

Small batches are merged as they pile up: every ``MERGE_EVERY``-th batch also
writes the last ``MERGE_EVERY`` ones as one folder, and so on for merged
folders. Which folders make up a table then follows from the number of batches
alone, and it stays small: no list of batches is kept or read. Folders that
were merged are no longer read and may be removed by whoever runs the storage.

Which document of a match counts is one of two rules. By ``"arrival"``, files
are taken in landing order (modified_ts, then path) and records by position; the
first document of a match key wins and any later copy goes to the rejects table.
By ``"revision"``, a resent match with a higher revision takes the place of the
earlier version, whatever the order of arrival: its rows are added under the same
match id, and a marker tells readers to skip the old ones. The old document goes to
the rejects table. Members of dimensions stay, with their ids, once they are added.

What is known about each match is kept in an index dealt into buckets by match
key. A batch reads the buckets of its own matches and nothing else of the history.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crease.functions.calendar import calendar_attributes
from crease.operators.keys import dense_ids, ordered_ids
from crease.operators.joins import broadcast_if_small
from crease.plans import clean as C
from crease.plans import dimensions as DM
from crease.plans import facts as FT
from crease.plans.figures import dashboard, match_figures
from crease.plans.documents import DOC_ID, match_identity, order_key, typed_documents, winner_ids
from crease.schemas import DATE_DIM, MATCH_KEY, VENUE_DIM
from crease.sources import landing as LD
from crease.sources import records as RC
from crease.sources.storage import exists, file_names

RECORD_COLUMNS = [*RC.RAW_COLUMNS, "reason"]
CLEAN = ["match_detail_clean", "player_clean_tbl", "delivery_clean_tbl"]
DIMS = ["team_dim", "player_dim", "venue_dim", "match_type_dim", "date_dim", "referee_dim"]
FACTS = ["match_fact", "delivery_fact"]
MERGED = [*CLEAN, "side_scores", "rejects", *DIMS, *FACTS]
CONSUMERS = ["match", "player", "delivery"]
MERGE_EVERY = 16

# Tables whose rows belong to one version of a match, with the columns that name the match.
VERSIONED = {t: MATCH_KEY for t in [*CLEAN, "side_scores", "match_fact"]} | {
    t: ["match_id"] for t in ["delivery_fact", "match_figures"]}
# Buckets of the index of known matches. Another number needs a new warehouse.
KEY_BUCKETS = 256
COMPLETE_KEY = " and ".join(f"{c} is not null" for c in MATCH_KEY)
INDEX_SCHEMA = ("match_type string, gender string, match_type_number long, revision int, stg_modified_ts timestamp, "
                "stg_file_name string, stg_file_row_number long, stg_file_hashkey string, match_id long, version long")


@dataclass
class Layout:
    """Where the incremental warehouse keeps its tables and checkpoints."""

    root: str

    @property
    def records(self) -> str:
        return f"{self.root}/raw/match_records"

    def table(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def batches(self, name: str, first: int, end: int) -> str:
        """The rows that a table got from batches ``first`` to ``end - 1``."""
        return f"{self.table(name)}/batches-{first}-{end}"

    def index(self, bucket: int) -> str:
        """The known matches of one bucket, in a folder for each range of batches."""
        return f"{self.table('match_index')}/bucket={bucket}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"

    def marker(self, batch_id: int) -> str:
        return f"{self.root}/tables/_done/{batch_id}"

    def consumer(self, name: str) -> str:
        return f"{self.root}/feeds/{name}"


# ---------------------------------------------------------------- ingest


def landed_stream(spark: SparkSession, landing: str, layout: str = "table", max_files: int | None = None) -> DataFrame:
    """Newly landed files as a stream: ``layout`` is 'table' (Parquet rows) or 'json' (files)."""
    if layout == "json":
        return LD.stream_landed_dir(spark, landing, max_files=max_files)
    return LD.stream_landed_table(spark, landing, max_files=max_files)


def start_ingest(spark: SparkSession, files: DataFrame, lay: Layout, trigger: dict | None = None,
                 record_layout: str = "document"):
    """Append every record of new files, with reason and lineage, to the raw record table.

    ``record_layout`` is 'document' (a value or an array per file) or 'lines'.
    """
    recs = RC.classified_records(LD.deal_out(files), record_layout).select(*RECORD_COLUMNS)
    w = recs.writeStream.format("parquet").option("checkpointLocation", lay.checkpoint("ingest")).outputMode("append")
    w = w.trigger(**(trigger or {"availableNow": True}))
    return w.start(lay.records)


# Layout of the raw record table written by the ingest stream.
RECORD_SCHEMA = (
    "meta variant, info variant, innings array<variant>, stg_file_name string, stg_file_row_number bigint, "
    "stg_file_hashkey string, stg_modified_ts timestamp, reason string"
)


def record_schema(spark: SparkSession, lay: Layout) -> str:
    return RECORD_SCHEMA


def raw_table(spark: SparkSession, lay: Layout) -> DataFrame:
    """Loadable raw rows, as committed by the ingest sink."""
    return spark.read.parquet(lay.records).where(F.col("reason").isNull()).select(*RC.RAW_COLUMNS)


def start_feed(spark: SparkSession, lay: Layout, consumer: str, trigger: dict | None = None):
    """One consumer of the raw rows, with its own checkpoint: each row exactly once."""
    src = spark.readStream.schema(record_schema(spark, lay)).parquet(lay.records)
    rows = src.where(F.col("reason").isNull()).select(F.lit(consumer).alias("consumer"), *RC.RAW_COLUMNS)
    w = rows.writeStream.format("parquet").option("checkpointLocation", lay.checkpoint(f"feed-{consumer}"))
    return w.trigger(**(trigger or {"availableNow": True})).start(lay.consumer(consumer))


# ---------------------------------------------------------------- committed state


def complete_batches(spark: SparkSession, lay: Layout) -> int:
    """How many batches are complete.

    A batch writes its marker last and before the next one starts, so the
    markers have no gap and the first missing one is found by halving.
    """
    high = 1
    while exists(spark, lay.marker(high - 1)):
        high *= 2
    low = high // 2
    while low + 1 < high:
        middle = (low + high) // 2
        if exists(spark, lay.marker(middle - 1)):
            low = middle
        else:
            high = middle
    return low


def merged_ranges(end: int) -> list[tuple[int, int]]:
    """The largest merged ranges that make up batches 0 to ``end - 1``, in order."""
    ranges, first, length = [], 0, 1
    while length * MERGE_EVERY <= end:
        length *= MERGE_EVERY
    while first < end:
        while first + length > end:
            length //= MERGE_EVERY
        ranges.append((first, first + length))
        first += length
    return ranges


def _read_ranges(spark: SparkSession, lay: Layout, name: str, ranges: list[tuple[int, int]],
                 versions: bool = False) -> DataFrame | None:
    """Rows of these batches, with the ``version`` they belong to if asked; batches with nothing to load have no folder."""
    paths = [p for p in (lay.batches(name, *r) for r in ranges) if exists(spark, p)]
    if not paths:
        return None
    rows = spark.read.parquet(*paths)
    return rows if versions or name not in VERSIONED else rows.drop("version")


def read_table(spark: SparkSession, lay: Layout, name: str, batches: int | None = None) -> DataFrame | None:
    """Rows of a refresh table from its first ``batches`` batches (default: all complete ones).

    Rows of a match version that a later one has replaced are left out.
    """
    ranges = merged_ranges(complete_batches(spark, lay) if batches is None else batches)
    replaced = _read_ranges(spark, lay, "replaced", ranges) if name in VERSIONED else None
    if replaced is None:
        return _read_ranges(spark, lay, name, ranges)
    rows, match = _read_ranges(spark, lay, name, ranges, versions=True), [*VERSIONED[name], "version"]
    return rows.join(broadcast_if_small(replaced.select(*match)), match, "left_anti").select(
        *[c for c in rows.columns if c != "version"])


def write_batch(df: DataFrame, lay: Layout, name: str, batch_id: int) -> None:
    if name in VERSIONED:
        df = df.withColumn("version", F.lit(batch_id).cast("long"))
    df.write.mode("overwrite").parquet(lay.batches(name, batch_id, batch_id + 1))


# ---------------------------------------------------------------- known matches


def _bucket() -> Column:
    return F.pmod(F.xxhash64(*MATCH_KEY), F.lit(KEY_BUCKETS)).cast("int")


def index_matches(rows: DataFrame, lay: Layout, first: int, end: int) -> None:
    """Add matches to the index, in place of what it holds for these batches."""
    columns = [part.split()[0] for part in INDEX_SCHEMA.split(", ")]
    # With a number of its own, this isn't merged into one task that would write every bucket's file.
    tasks = min(KEY_BUCKETS, rows.sparkSession.sparkContext.defaultParallelism)
    rows.select(*columns).withColumn("version", F.col("version").cast("long")).withColumns({"bucket": _bucket(), "range": F.lit(f"{first}-{end}")}).repartition(tasks, "bucket").write.partitionBy(
        "bucket", "range").mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(lay.table("match_index"))


def index_folders(spark: SparkSession, lay: Layout, buckets: list[int], ranges: list[tuple[int, int]]) -> list[str]:
    """Folders of the index that hold these buckets' matches of these batches."""
    wanted = {f"range={first}-{end}" for first, end in ranges}
    return [f"{lay.index(b)}/{name}" for b in buckets for name in file_names(spark, lay.index(b)) if name in wanted]


def known_matches(spark: SparkSession, lay: Layout, keys: DataFrame, batch_id: int) -> DataFrame:
    """The current version of each match in ``keys`` that an earlier batch has loaded."""
    buckets = [r.bucket for r in keys.select(_bucket().alias("bucket")).distinct().collect()]
    folders = index_folders(spark, lay, buckets, merged_ranges(batch_id))
    if not folders:
        return spark.createDataFrame([], INDEX_SCHEMA)
    found = spark.read.schema(INDEX_SCHEMA).parquet(*folders).join(broadcast_if_small(keys), MATCH_KEY, "left_semi")
    # Every version in the index was better than those before it.
    columns = [c for c in found.columns if c not in MATCH_KEY]
    return found.groupBy(*MATCH_KEY).agg(F.max_by(F.struct(*columns), "version").alias("v")).select(*MATCH_KEY, "v.*")


def finish_batch(spark: SparkSession, lay: Layout, batch_id: int) -> None:
    """Merge what is due after this batch, then mark it complete."""
    end, part = batch_id + 1, 1
    while end % (part * MERGE_EVERY) == 0:
        first = end - part * MERGE_EVERY
        for name in [*MERGED, "replaced", "match_figures", "violations"]:
            rows = _read_ranges(spark, lay, name, [(i, i + part) for i in range(first, end, part)], versions=True)
            if rows is not None:
                rows.hint("rebalance").write.mode("overwrite").parquet(lay.batches(name, first, end))
        folders = index_folders(spark, lay, list(range(KEY_BUCKETS)), [(i, i + part) for i in range(first, end, part)])
        if folders:
            index_matches(spark.read.schema(INDEX_SCHEMA).parquet(*folders), lay, first, end)
        part *= MERGE_EVERY
    spark.createDataFrame([(batch_id,)], "batch_id long").write.mode("overwrite").parquet(lay.marker(batch_id))


def _empty_like(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)


# ---------------------------------------------------------------- one batch


def _read_state(spark: SparkSession, lay: Layout, batch_id: int) -> dict[str, int]:
    """Largest ids handed out before ``batch_id``: the state row of the latest earlier batch.

    Batches that had nothing to load write no state, so this walks back over
    them; usually the previous batch has one.
    """
    for b in range(batch_id - 1, -1, -1):
        path = lay.batches("_state", b, b + 1)
        if exists(spark, path):
            return {r["id_name"]: int(r["max_id"]) for r in spark.read.parquet(path).collect()}
    return {}


def _extend(spark, existing: DataFrame | None, candidates: DataFrame, keys: list[str], id_col: str,
            schema: str, state: dict[str, int], ordered: bool = False) -> tuple[DataFrame, DataFrame]:
    """New dimension members numbered after the largest id so far; returns (new rows, full dimension)."""
    current = existing if existing is not None else _empty_like(spark, schema)
    # Both sides are shuffled by their keys: a dimension grows with the history.
    fresh = candidates.select(*keys).distinct().join(current.select(*keys).hint("merge"), keys, "left_anti")
    start = state.get(id_col, 0)
    numbered = ordered_ids(fresh, keys[0], id_col, start) if ordered else dense_ids(fresh, keys, id_col, start)
    # New members are few; keep them so the write, the lookups and the id
    # state all reuse one computation.
    new_rows = numbered.select(*[c for c in current.columns]).persist()
    return new_rows, current.unionByName(new_rows)


def choose_versions(spark: SparkSession, lay: Layout, docs: DataFrame, batch_id: int, rule: str,
            last_id: int) -> tuple[DataFrame, DataFrame]:
    """The batch's documents that count, each with its match's id, and the loaded versions that they replace.

    New matches get the ids after ``last_id``. By the rule ``"landing"`` the first
    record to land counts, and takes the place of one that was loaded before it.
    """
    keys = docs.where(COMPLETE_KEY).select(*MATCH_KEY).distinct().persist()
    known = known_matches(spark, lay, keys, batch_id).persist()
    best = match_identity(docs).join(winner_ids(docs, rule), DOC_ID, "left_semi")
    held = known.select(*MATCH_KEY, "match_id", order_key(rule).alias("held"))
    best = best.join(held.hint("merge"), MATCH_KEY, "left")
    # By arrival, a match that is there stays as it is.
    better = F.lit(False) if rule == "arrival" else order_key(rule) < F.col("held")
    best = best.where(F.col("held").isNull() | better).select(*DOC_ID, "match_id", *MATCH_KEY).persist()
    new = dense_ids(best.where("match_id is null").select(*DOC_ID), DOC_ID, "match_id", last_id)
    old = best.where("match_id is not null")
    ids = old.select("match_id", *DOC_ID).unionByName(new).persist()
    replaced = known.join(old.select(*MATCH_KEY).hint("merge"), MATCH_KEY, "left_semi").persist()
    ids.count(), replaced.count()
    for used in (keys, known, best):
        used.unpersist()
    return ids, replaced


def process_batch(spark: SparkSession, lay: Layout, batch: DataFrame, batch_id: int,
                  grounds: DataFrame | None = None, rule: str = "arrival") -> None:
    """Carry one micro-batch of raw records through clean, dimensions and facts.

    With a grounds table, new venues get their attributes from it. ``rule``
    says which document of a match counts; keep to one for a warehouse.
    """
    accepted = batch.where(F.col("reason").isNull()).select(*RC.RAW_COLUMNS)
    docs = typed_documents(accepted).persist()
    if docs.isEmpty():
        docs.unpersist()
        finish_batch(spark, lay, batch_id)
        return

    def earlier(name: str) -> DataFrame | None:
        # Inside the stream every earlier batch is complete: one that fails is
        # replayed under the same id before any later one runs.
        return read_table(spark, lay, name, batch_id)

    state = _read_state(spark, lay, batch_id)

    ids, replaced = choose_versions(spark, lay, docs, batch_id, rule, state.get("match_id", 0))
    chosen = docs.join(broadcast_if_small(ids), DOC_ID, "left").persist()
    win = chosen.where("match_id is not null")
    lost = chosen.where("match_id is null").select(*RC.LINEAGE_COLUMNS).unionByName(replaced.select(*RC.LINEAGE_COLUMNS))
    write_batch(lost.withColumn("reason", F.lit(RC.REASON_DUPLICATE_MATCH)), lay, "rejects", batch_id)
    if not replaced.isEmpty():
        write_batch(replaced.select(*MATCH_KEY, "match_id", "version"), lay, "replaced", batch_id)

    # Clean layer.
    write_batch(C.match_header(win), lay, "match_detail_clean", batch_id)
    write_batch(C.player_roster(win), lay, "player_clean_tbl", batch_id)
    write_batch(C.delivery_detail(win, lineage=True), lay, "delivery_clean_tbl", batch_id)
    write_batch(C.side_totals(win).drop("side_no", "winner"), lay, "side_scores", batch_id)

    # Dimensions, teams before players.
    prev = {d: earlier(d) for d in DIMS}
    new_teams, teams = _extend(spark, prev["team_dim"], DM.team_names(win), ["team_name"], "team_id",
                               "team_id long, team_name string", ordered=True, state=state)
    write_batch(new_teams, lay, "team_dim", batch_id)
    teams = teams.persist()
    pairs = DM.player_pairs(win).join(broadcast_if_small(teams), "team_name").select("team_id", "player_name")
    new_players, players = _extend(spark, prev["player_dim"], pairs, ["team_id", "player_name"], "player_id",
                                   "player_id long, team_id long, player_name string", state=state)
    write_batch(new_players, lay, "player_dim", batch_id)
    known_venues = prev["venue_dim"] and prev["venue_dim"].select("venue_id", "venue_name", "city")
    new_venues, venues = _extend(spark, known_venues, DM.venue_pairs(win), ["venue_name", "city"], "venue_id",
                                 "venue_id long, venue_name string, city string", state=state)
    write_batch(DM.conform(new_venues, VENUE_DIM) if grounds is None else DM.with_ground_attributes(new_venues, grounds),
           lay, "venue_dim", batch_id)
    fmts = win.select("match_type").where(F.col("match_type").isNotNull())
    new_fmts, formats = _extend(spark, prev["match_type_dim"], fmts, ["match_type"], "match_type_id",
                                "match_type_id long, match_type string", state=state)
    write_batch(new_fmts, lay, "match_type_dim", batch_id)
    refs = DM.official_slots(win).where(F.col("referee_name").isNotNull())
    new_refs, referees = _extend(spark, prev["referee_dim"], refs, ["referee_name", "referee_type"], "referee_id",
                                 "referee_id long, referee_name string, referee_type string", state=state)
    cached_refs = new_refs
    # The unknown official (id 0) is added once, by the first batch that has none.
    unknown = spark.createDataFrame([DM.UNKNOWN_REFEREE], "referee_id long, referee_name string, referee_type string")
    if prev["referee_dim"] is not None:
        unknown = unknown.join(prev["referee_dim"].select("referee_id"), "referee_id", "left_anti")
    new_refs = unknown.unionByName(new_refs)
    referees = referees.unionByName(unknown)
    write_batch(new_refs, lay, "referee_dim", batch_id)
    new_days, days = _extend_calendar(spark, prev["date_dim"], win, state)
    write_batch(new_days, lay, "date_dim", batch_id)

    dims = {"team_dim": teams, "player_dim": players.persist(), "venue_dim": venues,
            "match_type_dim": formats, "date_dim": days, "referee_dim": referees}

    # Facts.
    write_batch(FT.match_fact(win, dims, keep_key=True), lay, "match_fact", batch_id)
    write_batch(FT.delivery_fact(win, dims), lay, "delivery_fact", batch_id)
    write_batch(match_figures(win), lay, "match_figures", batch_id)

    # Largest ids so far, so the next batch need not scan the tables for them.
    new_ids = {"team_id": new_teams, "player_id": new_players, "venue_id": new_venues, "match_type_id": new_fmts,
               "referee_id": new_refs, "date_id": new_days, "match_id": ids}
    maxima = [df.agg(F.lit(name).alias("id_name"), F.coalesce(
        F.greatest(F.max(name), F.lit(state.get(name, 0))), F.lit(0)).cast("long").alias("max_id"))
        for name, df in new_ids.items()]
    write_batch(reduce(DataFrame.unionByName, maxima), lay, "_state", batch_id)

    # After all else that reads the batch: Spark drops what it has cached from a folder that is written to,
    # and the choice of versions was read from the index.
    index_matches(win.where(COMPLETE_KEY).withColumn("version", F.lit(batch_id)), lay, batch_id, batch_id + 1)

    # Completion marker last: readers ignore batches without it.
    finish_batch(spark, lay, batch_id)
    for df in (docs, chosen, teams, dims["player_dim"], ids, replaced, new_teams, new_players, new_venues,
               new_fmts, cached_refs, new_days):
        df.unpersist()


def _extend_calendar(spark: SparkSession, existing: DataFrame | None, win: DataFrame,
                     state: dict[str, int]) -> tuple[DataFrame, DataFrame]:
    """Cover every day from the least to the greatest match date seen so far.

    New days get ids after the current maximum (earlier days added later get
    higher ids), so a day never changes its id.
    """
    lo_hi = win.agg(F.min(C.event_date()).alias("lo"), F.max(C.event_date()).alias("hi"))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in DATE_DIM.fields)
    current = existing if existing is not None else _empty_like(spark, schema)
    if existing is not None:
        bounds = current.agg(F.min("full_dt").alias("lo"), F.max("full_dt").alias("hi"))
        lo_hi = lo_hi.unionByName(bounds).agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    days = lo_hi.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("full_dt"))
    fresh = days.join(current.select("full_dt"), "full_dt", "left_anti")
    start = state.get("date_id", 0)
    numbered = fresh.select(
        (F.row_number().over(Window.orderBy("full_dt")) + F.lit(start)).cast("long").alias("date_id"), "full_dt")
    d = F.col("full_dt")
    new_rows = numbered.select("date_id", d, *calendar_attributes(d)).select(
        *[f.name for f in DATE_DIM.fields]).persist()
    return new_rows, current.unionByName(new_rows)


def start_refresh(spark: SparkSession, lay: Layout, trigger: dict | None = None, grounds: DataFrame | None = None,
                  rule: str = "arrival", process=None):
    """The refresh stream over committed raw records; ``process`` is done with each batch instead if given."""
    process = process or partial(process_batch, grounds=grounds, rule=rule)
    src = spark.readStream.schema(record_schema(spark, lay)).parquet(lay.records)
    w = src.writeStream.option("checkpointLocation", lay.checkpoint("refresh")).foreachBatch(
        lambda df, bid: process(spark, lay, df, bid))
    return w.trigger(**(trigger or {"availableNow": True})).start()


def run_once(spark: SparkSession, files: DataFrame, lay: Layout, feeds: bool = False,
             grounds: DataFrame | None = None, rule: str = "arrival") -> None:
    """Process everything landed so far and stop (``availableNow``), as a scheduled refresh."""
    q = start_ingest(spark, files, lay)
    q.awaitTermination()
    if not exists(spark, lay.records):
        return
    q = start_refresh(spark, lay, grounds=grounds, rule=rule)
    q.awaitTermination()
    if feeds:
        for c in CONSUMERS:
            start_feed(spark, lay, c).awaitTermination()


def run_continuously(spark: SparkSession, files: DataFrame, lay: Layout, every: str = "5 minutes",
                     grounds: DataFrame | None = None, rule: str = "arrival") -> list[StreamingQuery]:
    """Start ingest, refresh and the raw feeds on a processing-time trigger; returns the queries in this order."""
    trigger = {"processingTime": every}
    return [start_ingest(spark, files, lay, trigger), start_refresh(spark, lay, trigger, grounds, rule),
            *[start_feed(spark, lay, c, trigger) for c in CONSUMERS]]


# ---------------------------------------------------------------- final state


def table(spark: SparkSession, lay: Layout, name: str) -> DataFrame:
    df = read_table(spark, lay, name)
    if df is None:
        raise ValueError(f"table {name} has no committed batch")
    return df


def scorecards(spark: SparkSession, lay: Layout) -> DataFrame:
    """The stored star as labelled results, with the venue's attributes and the number of balls."""
    dims = {t: table(spark, lay, t) for t in ("team_dim", "venue_dim", "date_dim")}
    balls = table(spark, lay, "delivery_fact").groupBy("match_id").agg(F.count("*").alias("balls"))
    fact = FT.labelled_matches(table(spark, lay, "match_fact").join(balls, "match_id", "left"), dims)
    return fact.select(
        *MATCH_KEY, "event_date", "team_a", "team_b", "venue", "city",
        "venue_country", "capacity", "flood_light", "winner", F.coalesce("balls", F.lit(0)).alias("balls"),
        F.col("total_score_by_team_a").alias("runs_a"), F.col("total_score_by_team_b").alias("runs_b"))


def refresh_dashboard(spark: SparkSession, lay: Layout) -> DataFrame:
    """Write the dashboard's reports, a folder each, from the stored figures of all matches; returns them."""
    path = lay.batches("dashboard", 0, complete_batches(spark, lay))
    dashboard(table(spark, lay, "match_figures")).write.partitionBy("report").mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("report", "name", "match_type", "measure", "value")


def match_versions(spark: SparkSession, lay: Layout) -> DataFrame:
    """The version of each match that the warehouse holds, with its balls, runs and wickets."""
    balls = table(spark, lay, "delivery_fact").groupBy("match_id").agg(F.count("*").alias("balls"))
    winners = table(spark, lay, "match_detail_clean").select(
        *DOC_ID, F.when(F.col("winner") != "NA", F.col("winner")).alias("winner"))
    return table(spark, lay, "match_fact").join(balls, "match_id", "left").join(winners, DOC_ID).select(
        *MATCH_KEY, "revision", "stg_file_name", "winner", F.coalesce("balls", F.lit(0)).alias("balls"),
        F.col("total_score_by_team_a").alias("runs_a"), F.col("wicket_lost_by_team_a").alias("wickets_a"),
        F.col("total_score_by_team_b").alias("runs_b"), F.col("wicket_lost_by_team_b").alias("wickets_b"))


def row_counts(spark: SparkSession, lay: Layout) -> DataFrame:
    """(table_name, row_count) of the refreshed warehouse, names as in the batch build."""
    out = raw_table(spark, lay).groupBy().count().select(F.lit("raw").alias("table_name"),
                                                        F.col("count").cast("long").alias("row_count"))
    for t in [*CLEAN, *DIMS, *FACTS]:
        c = table(spark, lay, t).groupBy().count().select(F.lit(t).alias("table_name"),
                                                          F.col("count").cast("long").alias("row_count"))
        out = out.unionByName(c)
    return out


def feed_rows(spark: SparkSession, lay: Layout) -> DataFrame:
    out = None
    for c in CONSUMERS:
        df = spark.read.parquet(lay.consumer(c))
        out = df if out is None else out.unionByName(df)
    return out
