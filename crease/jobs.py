"""One function per job, each taking ``(spark, tables_dir)``.

``tables_dir`` is a folder holding the landing tables ``match_files``
(the backlog), ``arriving_files`` (files landed after it), ``tournament_files``
(one autumn's matches) and ``grounds`` (ground attributes), each as ``<name>.parquet``. Every job reads them and
returns a DataFrame; jobs that build the warehouse also write their tables
under a fresh folder in the session's checkpoint directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease import schemas as SC
from crease.config import new_work_dir, stored, tune_session
from crease.operators import checks as CK
from crease.functions import structure as ST
from crease.functions import tokens as TK
from crease.plans import chases as CH
from crease.plans import clean as C
from crease.plans import dashboard as DB
from crease.plans import dimensions as DM
from crease.plans import facts as FT
from crease.plans import history as HI
from crease.plans import people as PE
from crease.plans import ratings as RT
from crease.plans import reports as R
from crease.plans import revisions as RV
from crease.plans import warehouse as WH
from crease.plans.documents import resolve_matches, typed_documents, winning_documents
from crease.sources import landing as LD
from crease.sources import records as RC
from crease.sources.storage import state_of

BACKLOG = "match_files"
ARRIVALS = "arriving_files"
TOURNAMENT = "tournament_files"
GROUNDS = "grounds"


def _path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def backlog_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    tune_session(spark)
    return LD.spread(LD.read_landed_table(spark, _path(tables_dir, BACKLOG)))


def all_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    tune_session(spark)
    return LD.spread(LD.read_landed_tables(spark, [_path(tables_dir, BACKLOG), _path(tables_dir, ARRIVALS)]))


def grounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(_path(tables_dir, GROUNDS))


def loaded_documents(files: DataFrame) -> DataFrame:
    """Typed documents of every loadable record, parsed once, numbered and stored.

    The parse is the expensive step and its result feeds both the choice of
    winners and the tables built from them, so it is written
    once, and each step reads back only the columns it needs.
    """
    return stored(typed_documents(RC.raw_rows(files)).withColumn(
        "record_id", F.monotonically_increasing_id() + 1), "documents")


def winners(files: DataFrame, rule: str = "revision") -> DataFrame:
    """The documents that count, one per match."""
    return winning_documents(loaded_documents(files), rule)


# Tables that this application has stored, by purpose and state of the landing tables they come from.
_STORED: dict[tuple, WH.Warehouse | DataFrame] = {}


def _stored_once(spark: SparkSession, tables_dir: str, purpose: str, names: list[str], make):
    """What ``make`` returns, made once for as long as the landing tables stay as they are."""
    paths = [_path(tables_dir, n) for n in names]
    key = (spark.sparkContext.applicationId, purpose, *[(p, *state_of(spark, p)) for p in paths])
    if key not in _STORED:
        _STORED[key] = make()
    return _STORED[key]


def backlog_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The backlog's documents that count, one per match.

    They are parsed and stored by the first job that needs them; later jobs of
    the application read the same tables, and each only its own columns.
    """
    tune_session(spark)
    return _stored_once(spark, tables_dir, "documents", [BACKLOG], lambda: winners(backlog_files(spark, tables_dir)))


def backlog_star(spark: SparkSession, tables_dir: str) -> WH.Warehouse:
    """The stored warehouse of the backlog, built by the first job that needs it."""
    tune_session(spark)
    return _stored_once(spark, tables_dir, "star", [BACKLOG, GROUNDS], lambda: WH.star_build(
        spark, backlog_files(spark, tables_dir), new_work_dir(spark, "warehouse"), grounds(spark, tables_dir)))


def arriving_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The arriving files' documents that count among themselves."""
    tune_session(spark)
    return _stored_once(spark, tables_dir, "documents", [ARRIVALS], lambda: winners(
        LD.spread(LD.read_landed_table(spark, _path(tables_dir, ARRIVALS)))))


# ---------------------------------------------------------------- ingest


def file_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    tune_session(spark)
    return LD.file_manifest(LD.read_landed_table(spark, _path(tables_dir, BACKLOG)))


def json_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RC.json_scan(backlog_files(spark, tables_dir))


def json_strip_outer_array(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RC.strip_outer_array(backlog_files(spark, tables_dir))


def json_null_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TK.null_token_paths(RC.file_records(backlog_files(spark, tables_dir), null_tokens=False))


def document_structure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paths and types of the backlog's records beside those of the arriving ones."""
    arrivals = LD.spread(LD.read_landed_table(spark, _path(tables_dir, ARRIVALS)))
    return ST.document_structure(RC.file_records(backlog_files(spark, tables_dir), null_tokens=False),
                                 RC.file_records(arrivals, null_tokens=False))


def duplicate_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RC.duplicate_content(all_files(spark, tables_dir))


def file_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RC.file_lineage(backlog_files(spark, tables_dir))


def root_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RC.root_split(backlog_files(spark, tables_dir))


def load_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return WH.load_raw(spark, backlog_files(spark, tables_dir), new_work_dir(spark, "raw-load")).rejects()


def raw_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    load = WH.load_raw(spark, backlog_files(spark, tables_dir), new_work_dir(spark, "raw-load"))
    return load.raw().select(*RC.RAW_COLUMNS)


def _loaded_warehouse(spark: SparkSession, tables_dir: str) -> tuple[WH.Warehouse, DataFrame]:
    """A fresh warehouse with the backlog loaded to raw; returns it and the raw table."""
    wh = WH.Warehouse(new_work_dir(spark, "warehouse"))
    raw = WH.load_raw(spark, backlog_files(spark, tables_dir), wh.root)
    return wh, raw.raw()


def _clean_warehouse(spark: SparkSession, tables_dir: str, reuse: bool = True) -> tuple[WH.Warehouse, DataFrame]:
    """Raw loaded and superseded copies quarantined; returns the warehouse and the winners.

    With ``reuse`` the winners are materialised for jobs that build several tables from them.
    """
    wh, raw = _loaded_warehouse(spark, tables_dir)
    return wh, WH.winner_documents(spark, raw, wh, materialize=reuse)


def match_revision_resolve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One winner per match key; the losers are sent to the rejects table of a fresh warehouse."""
    wh, raw = _loaded_warehouse(spark, tables_dir)
    docs = typed_documents(raw)
    WH.quarantine_superseded(spark, wh, docs)
    return resolve_matches(docs).select(
        "match_type", "gender", "match_type_number", "stg_file_name", "stg_file_row_number", "revision", "is_winner"
    )


# ---------------------------------------------------------------- clean layer


def match_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the clean header (after quarantining superseded copies) and returns it as written."""
    wh, docs = _clean_warehouse(spark, tables_dir, reuse=False)
    wh.write(C.match_header(docs), "match_detail_clean")
    return wh.read(spark, "match_detail_clean")


def player_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.player_roster(backlog_documents(spark, tables_dir))


def delivery_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the clean deliveries and returns them as written."""
    wh, docs = _clean_warehouse(spark, tables_dir, reuse=False)
    wh.write(C.delivery_detail(docs), "delivery_clean_tbl")
    return wh.read(spark, "delivery_clean_tbl")


def delivery_flat_reference(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.delivery_flat_reference(typed_documents(RC.raw_rows(backlog_files(spark, tables_dir))))


def match_officials(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.match_officials(backlog_documents(spark, tables_dir))


def single_match_deliveries(spark: SparkSession, tables_dir: str, match_type: str | None = None,
                            gender: str | None = None, match_type_number: int | None = None,
                            warehouse: str | None = None) -> DataFrame:
    """Deliveries of one match; without a key, of the first match by key.

    They are read from the warehouse in the folder ``warehouse``, or else from the backlog's.
    """
    tune_session(spark)
    wh = WH.Warehouse(warehouse) if warehouse else backlog_star(spark, tables_dir)
    deliveries = wh.read(spark, "delivery_clean_tbl")
    if match_type is None:
        keys = wh.read(spark, "match_detail_clean").select(*SC.MATCH_KEY).dropna()
        first = keys.orderBy(*SC.MATCH_KEY).first()
        if first is None:
            return C.single_match_deliveries(deliveries, "", "", -1)
        match_type, gender, match_type_number = first
    return C.single_match_deliveries(deliveries, match_type, gender, match_type_number)


def wicket_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.wicket_events(backlog_documents(spark, tables_dir))


def table_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.table_preview(C.match_header(backlog_documents(spark, tables_dir)))


def innings_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.innings_summary(backlog_documents(spark, tables_dir))


def side_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.side_totals(backlog_documents(spark, tables_dir)).drop("side_no")


def clean_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = WH.Warehouse(new_work_dir(spark, "warehouse"))
    raw = WH.load_raw(spark, backlog_files(spark, tables_dir), wh.root)
    WH.build_clean(spark, raw, wh)
    return wh.row_counts(spark, WH.CLEAN_TABLES)


# ---------------------------------------------------------------- dimensions


def _dims_of(docs: DataFrame) -> dict[str, DataFrame]:
    teams = DM.team_dim(docs).checkpoint(eager=True)
    dims = {
        "team_dim": teams,
        "player_dim": DM.player_dim(docs, teams),
        "venue_dim": DM.venue_dim(docs),
        "match_type_dim": DM.match_type_dim(docs),
        "date_dim": DM.date_dim(docs),
        "referee_dim": DM.referee_dim(docs),
    }
    # Each dimension is looked up several times; compute it once.
    return {k: (v if k == "team_dim" else v.checkpoint(eager=True)) for k, v in dims.items()}


def _winners_and_dims(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    # The winners feed six dimensions and the facts: materialise them once.
    docs = backlog_documents(spark, tables_dir)
    return docs, _dims_of(docs)


def team_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    return DM.team_dim(backlog_documents(spark, tables_dir))


def player_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = backlog_documents(spark, tables_dir)
    return DM.player_dim(docs, DM.team_dim(docs))


def venue_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    return DM.venue_dim(backlog_documents(spark, tables_dir))


def venue_dim_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return DM.venue_dim_enriched(backlog_documents(spark, tables_dir), grounds(spark, tables_dir))


def unmatched_venues(spark: SparkSession, tables_dir: str) -> DataFrame:
    return DM.unmatched_venues(backlog_documents(spark, tables_dir), grounds(spark, tables_dir))


def match_type_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    return DM.match_type_dim(backlog_documents(spark, tables_dir))


def match_date_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return DM.match_date_range(backlog_documents(spark, tables_dir))


def new_teams_in_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Teams of the arriving files that the backlog's team dimension lacks."""
    tune_session(spark)
    backlog = backlog_documents(spark, tables_dir)
    arrivals = arriving_documents(spark, tables_dir)
    return DM.new_team_names(arrivals, DM.team_dim(backlog))


def new_matches_in_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match headers of arriving documents whose natural key the backlog does not hold."""
    tune_session(spark)
    backlog = backlog_documents(spark, tables_dir).select("match_type", "gender", "match_type_number")
    arrivals = arriving_documents(spark, tables_dir)
    fresh = arrivals.join(backlog, ["match_type", "gender", "match_type_number"], "left_anti")
    return C.match_header(fresh).select("match_type", "gender", "match_type_number", "event_date", "venue",
                                        "first_team", "second_team", "stg_file_name", "stg_modified_ts")


def date_spine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return DM.date_spine(backlog_documents(spark, tables_dir))


def date_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    return DM.date_dim(backlog_documents(spark, tables_dir))


def referee_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    return DM.referee_dim(backlog_documents(spark, tables_dir))


def match_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs, dims = _winners_and_dims(spark, tables_dir)
    return FT.match_keys(FT.with_match_ids(docs), dims).select(
        "match_type", "gender", "match_type_number", "date_id", "team_a_id", "team_b_id", "match_type_id",
        "venue_id", "referee_id")


def dimension_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the six dimensions (teams before players) and returns their row counts."""
    wh, docs = _clean_warehouse(spark, tables_dir)
    WH.build_dimensions(spark, docs, wh)
    return wh.row_counts(spark, WH.DIMENSION_TABLES)


# ---------------------------------------------------------------- facts


def match_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the match fact (dimensions built from the same winners) and returns it as written."""
    wh, docs = _clean_warehouse(spark, tables_dir)
    wh.write(FT.match_fact(FT.with_match_ids(docs), _dims_of(docs)), "match_fact")
    return wh.read(spark, "match_fact")


def delivery_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the delivery fact and returns it as written."""
    wh, docs = _clean_warehouse(spark, tables_dir)
    wh.write(FT.delivery_fact(FT.with_match_ids(docs), _dims_of(docs)), "delivery_fact")
    return wh.read(spark, "delivery_fact")


def _reference_inputs(spark: SparkSession, tables_dir: str):
    """All loaded documents (no revision choice) and dimensions built from them."""
    docs = loaded_documents(backlog_files(spark, tables_dir))
    return docs, _dims_of(docs)


def match_fact_reference(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs, dims = _reference_inputs(spark, tables_dir)
    return FT.match_fact_reference(C.delivery_flat_reference(docs), C.match_header(docs), dims)


def delivery_fact_reference(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs, dims = _reference_inputs(spark, tables_dir)
    return FT.delivery_fact_reference(C.delivery_flat_reference(docs), dims)


def match_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs, dims = _winners_and_dims(spark, tables_dir)
    fact = FT.match_fact(FT.with_match_ids(docs), dims, keep_key=True)
    return FT.match_scorecard(fact, dims)


def star_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = WH.star_build(spark, backlog_files(spark, tables_dir), new_work_dir(spark, "warehouse"),
                       grounds(spark, tables_dir))
    return wh.row_counts(spark, WH.STAR_TABLES)


def revision_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = WH.star_build(spark, all_files(spark, tables_dir), new_work_dir(spark, "warehouse"),
                       grounds(spark, tables_dir))
    h = wh.read(spark, "match_detail_clean")
    raw = wh.read(spark, "match_raw_tbl").select(
        "stg_file_name", "stg_file_row_number", F.try_variant_get("meta", "$.revision", "int").alias("revision"))
    return h.join(raw, ["stg_file_name", "stg_file_row_number"]).select(
        "match_type", "gender", "match_type_number", "revision", "stg_file_name", "winner", "match_result")


def warehouse_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Releases a warehouse of the backlog, then one of all files, and tells what each table gained and lost.

    The second load only reads the files that the first has not seen.
    """
    root, places = new_work_dir(spark, "warehouse"), grounds(spark, tables_dir)
    for files in (backlog_files(spark, tables_dir), all_files(spark, tables_dir)):
        wh = WH.star_build(spark, files, root, places, checked=True)
    before, after = wh.releases(spark)[-2:]
    return WH.release_changes(spark, wh, before, after)


def revision_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields that resent revisions changed, over all landed files."""
    tune_session(spark)
    paths = [_path(tables_dir, t) for t in (BACKLOG, ARRIVALS, TOURNAMENT)]
    return RV.revision_changes(RC.raw_rows(LD.spread(LD.read_landed_tables(spark, paths))))


def cross_layer_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = backlog_star(spark, tables_dir)
    docs = winning_documents(typed_documents(wh.read(spark, "match_raw_tbl")))
    return FT.cross_layer_reconciliation(
        docs, wh.read(spark, "delivery_clean_tbl"), wh.read(spark, "match_fact"), wh.read(spark, "delivery_fact"))


def innings_over_progression(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FT.innings_over_progression(backlog_documents(spark, tables_dir))


# ---------------------------------------------------------------- reports


def team_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.team_results(backlog_documents(spark, tables_dir))


def toss_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.toss_impact(backlog_documents(spark, tables_dir))


def venue_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.venue_scoring(backlog_documents(spark, tables_dir))


def batter_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.batter_stats(backlog_documents(spark, tables_dir))


def bowler_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.bowler_stats(backlog_documents(spark, tables_dir))


def top_run_scorers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_run_scorers(backlog_documents(spark, tables_dir))


def over_run_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.over_run_rates(backlog_documents(spark, tables_dir))


def extras_by_kind(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.extras_by_kind(backlog_documents(spark, tables_dir))


def dismissal_kinds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.dismissal_kinds(backlog_documents(spark, tables_dir))


def head_to_head(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.head_to_head(backlog_documents(spark, tables_dir))


def season_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.season_summary(backlog_documents(spark, tables_dir))


def player_of_match_awards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.player_of_match_awards(backlog_documents(spark, tables_dir))


def official_appearances(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.official_appearances(backlog_documents(spark, tables_dir))


def partnerships(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.partnerships(backlog_documents(spark, tables_dir))


def chase_win_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chasing side's chance before every ball of the arriving matches, learned from the backlog."""
    known = CH.chase_balls(backlog_documents(spark, tables_dir))
    arrivals = arriving_documents(spark, tables_dir)
    return CH.with_win_probability(CH.chase_balls(arrivals), known)


def late_file_report(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    return R.late_file_report(typed_documents(RC.raw_rows(all_files(spark, tables_dir))), days)


def person_careers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Careers by registry id; squad names without an id are written to a side table of a fresh warehouse."""
    docs = winners(all_files(spark, tables_dir))
    WH.Warehouse(new_work_dir(spark, "warehouse")).write(PE.without_id(docs), "squad_names_without_id")
    return PE.person_careers(docs)


def player_match_card(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PE.player_match_card(backlog_documents(spark, tables_dir))


def player_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RT.player_ratings(backlog_documents(spark, tables_dir))


def match_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the history of every match in all landed files to a fresh warehouse, and returns it as written."""
    tune_session(spark)
    files = LD.read_landed_tables(spark, [_path(tables_dir, t) for t in (BACKLOG, ARRIVALS, TOURNAMENT)])
    wh = WH.Warehouse(new_work_dir(spark, "warehouse"))
    wh.write(HI.match_history(typed_documents(RC.raw_rows(LD.spread(files)))), "match_history")
    return wh.read(spark, "match_history")


def dashboard_build(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """All dashboard reports from the warehouse in the folder ``warehouse``, or else from the backlog's."""
    tune_session(spark)
    return DB.build_dashboard(spark, WH.Warehouse(warehouse) if warehouse else backlog_star(spark, tables_dir))


# ---------------------------------------------------------------- integrity checks


def _built_star(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return WH.star_tables(spark, backlog_star(spark, tables_dir))


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CK.check_not_null(_built_star(spark, tables_dir), SC.NOT_NULL)


def check_primary_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CK.check_primary_key(_built_star(spark, tables_dir), SC.PRIMARY_KEYS)


def check_foreign_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CK.check_foreign_key(_built_star(spark, tables_dir), SC.FOREIGN_KEYS)


def check_width(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CK.check_width(_built_star(spark, tables_dir), SC.WIDTHS, SC.TEXT_WIDTH_COLUMNS)


def star_integrity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CK.integrity_report(_built_star(spark, tables_dir), SC.NOT_NULL, SC.PRIMARY_KEYS, SC.FOREIGN_KEYS,
                               SC.WIDTHS, SC.TEXT_WIDTH_COLUMNS)
