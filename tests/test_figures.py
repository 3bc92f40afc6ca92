"""Match figures, players' cards, histories and document checks against the plain-Python model."""

from collections import Counter

import figures_model as FM
import model as M
from pyspark.sql import functions as F

from crease import jobs
from crease.plans import clean as C
from crease.plans import facts as FT
from crease.plans.documents import typed_documents
from crease.plans.figures import dashboard, match_figures
from crease.plans.history import documents_as_of
from crease.sources import records as RC
from crease.streaming.violations import document_violations

TABLES = ("match_files", "arriving_files", "tournament_files")


def rows(df):
    return Counter(map(tuple, df.collect()))


def test_dashboard_of_stored_figures(spark, tables_dir):
    docs = FT.with_match_ids(jobs.backlog_documents(spark, tables_dir))
    assert rows(dashboard(match_figures(docs))) == Counter(FM.dashboard(M.winners(M.read_files(tables_dir))))


def test_player_match_card(spark, tables_dir):
    assert rows(jobs.player_match_card(spark, tables_dir)) == FM.cards(M.winners(M.read_files(tables_dir)))


def test_match_history_and_the_tables_of_a_past_moment(spark, tables_dir):
    files = M.read_files(tables_dir, TABLES)
    expected = FM.history(files)
    got = jobs.match_history(spark, tables_dir)
    moment = sorted(r[3] for r in expected)[len(expected) // 2]
    text = got.withColumns({c: F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS") for c in ("valid_from", "valid_to")})
    assert rows(text) == Counter({tuple(x.strftime("%Y-%m-%d %H:%M:%S.%f") if hasattr(x, "strftime") else x for x in r): n
                                  for r, n in expected.items()})
    docs = typed_documents(RC.raw_rows(jobs.all_files(spark, tables_dir)))
    then = [f for f in M.read_files(tables_dir, TABLES[:2]) if f["modified_ts"] <= moment]
    past = documents_as_of(docs, moment)
    assert rows(C.match_header(past).select("stg_file_name", "stg_file_row_number")) == Counter(
        (f["file_path"], n) for f, n, _, _ in M.winners(then))


def test_document_violations(spark, tables_dir):
    docs = typed_documents(RC.raw_rows(jobs.backlog_files(spark, tables_dir)))
    rules = document_violations()
    got = docs.select("stg_file_name", "stg_file_row_number", *[n.alias(rule) for rule, n in rules.items()]).collect()
    found = Counter((r.stg_file_name, r.stg_file_row_number, rule, r[rule]) for r in got for rule in rules if r[rule])
    assert found == Counter(k for k in FM.violations(M.read_files(tables_dir)) if k[2] != "repeated_match")
