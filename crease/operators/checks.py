"""Integrity checks on tables: not-null, primary key, foreign key, width.

Parquet tables do not enforce constraints, so each check is a job that
returns the violating values. Every check reads a table once: not-null counts
all columns in one aggregate, keys group once, and references and widths stack
the checked columns of a row before they group them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _union(frames: list[DataFrame]) -> DataFrame | None:
    out = None
    for f in frames:
        out = f if out is None else out.unionByName(f)
    return out


def null_counts(tables: dict[str, DataFrame], not_null: dict[str, list[str]]) -> DataFrame:
    """(table_name, column_name, violations) for every declared column, zeros included."""
    frames = []
    for t, cols in not_null.items():
        df = tables[t]
        agg = df.agg(*[F.count_if(F.col(c).isNull()).cast("long").alias(c) for c in cols])
        frames.append(agg.select(F.explode(F.array(*[
            F.struct(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), F.col(c).alias("violations"))
            for c in cols])).alias("r")).select("r.*"))
    return _union(frames)


def check_not_null(tables: dict[str, DataFrame], not_null: dict[str, list[str]]) -> DataFrame:
    return null_counts(tables, not_null).where(F.col("violations") > 0)


def _key_text(cols: list[str]) -> Column:
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def key_violations(df: DataFrame, table: str, cols: list[str]) -> DataFrame:
    g = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("occurrences"))
    nulls = F.lit(False)
    for c in cols:
        nulls = nulls | F.col(c).isNull()
    return g.where((F.col("occurrences") > 1) | nulls).select(
        F.lit(table).alias("table_name"), _key_text(cols).alias("key_value"), F.col("occurrences").cast("long"))


def check_primary_key(tables: dict[str, DataFrame], keys: dict[str, list[str]]) -> DataFrame:
    # Key parts as text joined by '|': keys whose text coincides are merged.
    v = _union([key_violations(tables[t], t, cols) for t, cols in keys.items()])
    return v.groupBy("table_name", "key_value").agg(F.sum("occurrences").cast("long").alias("occurrences"))


def _stacked(df: DataFrame, pairs: list[Column]) -> DataFrame:
    """One row for each pair that isn't NULL; ``pairs`` are structs over the columns of ``df``."""
    return df.select(F.explode(F.filter(F.array(*pairs), lambda p: p.isNotNull())).alias("p")).select("p.*")


def check_foreign_key(tables: dict[str, DataFrame], relations: list[tuple[str, str, str, str]]) -> DataFrame:
    """(relation, orphan_value, rows) for every non-null reference without a parent row."""
    frames = []
    for child in dict.fromkeys(r[0] for r in relations):
        own = [r for r in relations if r[0] == child]
        values = _stacked(tables[child], [
            F.when(F.col(col).isNotNull(),
                   F.struct(F.lit(f"{child}.{col}").alias("relation"), F.col(col).cast("long").alias("orphan_value")))
            for _, col, _, _ in own
        ]).groupBy("relation", "orphan_value").agg(F.count(F.lit(1)).cast("long").alias("rows"))
        parents = _union([
            _stacked(tables[parent], [
                F.struct(F.lit(f"{child}.{col}").alias("relation"), F.col(pcol).cast("long").alias("orphan_value"))
                for _, col, p, pcol in own if p == parent
            ]) for parent in dict.fromkeys(r[2] for r in own)
        ])
        frames.append(values.join(parents, ["relation", "orphan_value"], "left_anti"))
    return _union(frames)


def _too_wide(c: Column, width: int, text: bool) -> Column:
    if text:
        return F.length(c) > width
    return F.length(F.abs(c.cast("decimal(38,0)")).cast("string")) > width


def check_width(tables: dict[str, DataFrame], widths: dict[str, dict[str, int]], text_cols: set[str]) -> DataFrame:
    """(table_name, column_name, value, rows) for every value wider than declared."""
    return _union([
        _stacked(tables[t], [
            F.when(_too_wide(F.col(c), w, c in text_cols),
                   F.struct(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
                            F.col(c).cast("string").alias("value")))
            for c, w in cols.items()
        ]).groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).cast("long").alias("rows"))
        for t, cols in widths.items()
    ])


def integrity_report(tables: dict[str, DataFrame], not_null, keys, relations, widths, text_cols) -> DataFrame:
    """Violation counts per check, table and column; zero rows included."""
    nn = null_counts(tables, not_null).select(F.lit("not_null").alias("check"), "*")
    pk = []
    for t, cols in keys.items():
        v = key_violations(tables[t], t, cols).agg(F.coalesce(F.sum("occurrences"), F.lit(0)).cast("long").alias("violations"))
        pk.append(v.select(F.lit("primary_key").alias("check"), F.lit(t).alias("table_name"),
                           F.lit(",".join(cols)).alias("column_name"), "violations"))
    found = check_foreign_key(tables, relations).groupBy("relation").agg(F.sum("rows").alias("_n"))
    declared = _stacked(found.sparkSession.range(1), [
        F.struct(F.lit("foreign_key").alias("check"), F.lit(c).alias("table_name"), F.lit(col).alias("column_name"),
                 F.lit(f"{c}.{col}").alias("relation")) for c, col, _, _ in relations
    ])
    fk = declared.join(found, "relation", "left").select(
        "check", "table_name", "column_name", F.coalesce("_n", F.lit(0)).cast("long").alias("violations"))
    wd = []
    for t, cols in widths.items():
        df = tables[t]
        agg = df.agg(*[F.count_if(F.coalesce(_too_wide(F.col(c), w, c in text_cols), F.lit(False))).cast("long").alias(c)
                       for c, w in cols.items()])
        wd.append(agg.select(F.explode(F.array(*[
            F.struct(F.lit("width").alias("check"), F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
                     F.col(c).alias("violations")) for c in cols])).alias("r")).select("r.*"))
    return _union([nn, *pk, fk, *wd])
