"""Plan shape: the clean layer is narrow, and no job uses Python rows or Cartesian products."""

from __future__ import annotations

import docs as D
from pyspark.sql import functions as F

from crease.plans import clean as C
from crease.plans import facts as FT
from crease.plans import reports as R
from crease.plans.documents import typed_documents
from crease.plans.warehouse import Warehouse, build_clean, load_raw
from crease.sources import records as RC


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _docs(spark, tmp_path):
    files = D.landed(spark, [(f"p/{i}.json", D.text(D.match(i)), D.at(1)) for i in range(1, 5)])
    path = str(tmp_path / "raw")
    RC.raw_rows(files).write.parquet(path)
    return typed_documents(spark.read.parquet(path))


def test_clean_layer_is_narrow(spark, tmp_path):
    docs = _docs(spark, tmp_path)
    for df in [C.match_header(docs), C.player_roster(docs), C.delivery_detail(docs), C.innings_summary(docs),
               C.side_totals(docs), FT.innings_over_progression(docs)]:
        plan = _plan(df)
        assert "Exchange" not in plan and "EvalPython" not in plan, plan


def test_no_cartesian_products_or_python(spark, tmp_path):
    docs = _docs(spark, tmp_path)
    for df in [R.batter_stats(docs), R.bowler_stats(docs), R.top_run_scorers(docs), R.team_results(docs),
               R.partnerships(docs), RC.json_scan(D.landed(spark, [("x.json", "[]", D.at(1))]))]:
        plan = _plan(df)
        for bad in ["CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython"]:
            assert bad not in plan, (bad, plan)


def test_top_k_is_cut_before_the_shuffle(spark, tmp_path):
    plan = _plan(R.top_run_scorers(_docs(spark, tmp_path)))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_one_match_is_read_from_one_range_of_deliveries(spark, tmp_path):
    files = D.landed(spark, [(f"p/{i}.json", D.text(D.match(i)), D.at(1)) for i in (5, 2, 8, 1, 7, 3, 6, 4)])
    merge = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merge)
    spark.conf.set(merge, "false")
    try:
        wh = Warehouse(str(tmp_path / "warehouse"))
        build_clean(spark, load_raw(spark, files, wh.root), wh)
        deliveries = wh.read(spark, "delivery_clean_tbl")
    finally:
        spark.conf.set(merge, before)
    number = F.col("match_type_number")
    ranges = sorted(tuple(r)[1:] for r in deliveries.groupBy(F.input_file_name()).agg(F.min(number), F.max(number)).collect())
    assert len(ranges) > 3 and all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))
    match_type, gender = deliveries.select("match_type", "gender").first()
    one = C.single_match_deliveries(deliveries, match_type, gender, 5)
    formatted = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    plan = one._jdf.queryExecution().explainString(formatted)
    assert one.count() > 0 and "EqualTo(match_type_number,5)" in plan
