"""From landed files to JSON records, lineage, rejects and raw rows.

One landed file holds one JSON document, or a top-level array of them. Each
array element is a *record*, numbered from 1; a lone value is record 1 and an
empty array has none. A file that is not strictly valid JSON gives one record
with a NULL value, so that it can be rejected with its lineage.

All of this is a narrow plan: a parse and a generator per file, no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.functions import json as J

LINEAGE_COLUMNS = ["stg_file_name", "stg_file_row_number", "stg_file_hashkey", "stg_modified_ts"]
RAW_COLUMNS = ["meta", "info", "innings", *LINEAGE_COLUMNS]

REASON_INVALID_JSON = "invalid_json"
REASON_NOT_OBJECT = "not_object"
REASON_MISSING_ROOT = "missing_root"
REASON_DUPLICATE_MATCH = "duplicate_match"


def parse_files(files: DataFrame, null_tokens: bool = True) -> DataFrame:
    """Parse each landed file once: adds ``valid``, ``is_list`` and its ``values``, one for each record."""
    parsed = files.select(
        "file_path",
        "modified_ts",
        J.content_md5(F.col("content")).alias("hashkey"),
        J.is_list_text(F.col("content")).alias("is_list"),
        J.strict_parse(F.col("content"), null_tokens).alias("_parsed"),
    )
    valid = J.strict_valid(F.col("_parsed"), F.col("is_list"))
    return parsed.select(
        "file_path",
        "modified_ts",
        "hashkey",
        "is_list",
        valid.alias("valid"),
        F.when(valid, J.parsed_values(F.col("_parsed"))).alias("values"),
    )


def json_scan(files: DataFrame) -> DataFrame:
    """What each file holds: validity, top-level kind and element count."""
    p = parse_files(files, null_tokens=False)
    kind = (
        F.when(F.col("is_list"), F.lit("array"))
        .when(J.is_object(F.get("values", F.lit(0))), F.lit("object"))
        .otherwise(F.lit("other"))
    )
    return p.select(
        "file_path",
        "valid",
        F.when(F.col("valid"), kind).alias("top_kind"),
        F.when(F.col("valid"), F.size("values")).cast("int").alias("element_count"),
    )


def file_records(files: DataFrame, null_tokens: bool = True) -> DataFrame:
    """One row per record: file, record number, value; invalid files give a NULL value."""
    p = parse_files(files, null_tokens)
    elements = F.when(~F.col("valid"), F.array(F.lit(None).cast("variant"))).otherwise(F.col("values"))
    return p.select(
        "file_path",
        "modified_ts",
        "hashkey",
        "valid",
        F.posexplode(elements).alias("pos", "record"),
    ).select(
        "file_path",
        (F.col("pos") + 1).cast("int").alias("record_no"),
        "modified_ts",
        "hashkey",
        "valid",
        "record",
    )


def line_records(files: DataFrame, null_tokens: bool = True) -> DataFrame:
    """Records of JSON-lines files: each non-blank line is one record, numbered from 1.

    For landing areas that deliver several documents back to back, one per
    line, which the whole-file layout would reject as trailing text. A line
    that is not strict JSON is an invalid record of its own.
    """
    lines = F.filter(F.split(F.col("content"), "\r?\n"), lambda ln: F.trim(ln) != "")
    exploded = files.select("file_path", "modified_ts", J.content_md5(F.col("content")).alias("hashkey"),
                            F.posexplode(lines).alias("pos", "line"))
    parsed = exploded.withColumn("_parsed", J.strict_parse(F.col("line"), null_tokens))
    # A line that is an array is one record, whose elements were parsed one by one.
    is_list, values = J.is_list_text(F.col("line")), J.parsed_values(F.col("_parsed"))
    valid = J.strict_valid(F.col("_parsed"), is_list)
    return parsed.select(
        "file_path",
        (F.col("pos") + 1).cast("int").alias("record_no"),
        "modified_ts",
        "hashkey",
        valid.alias("valid"),
        F.when(valid & is_list, F.to_variant_object(values)).when(valid, F.get(values, F.lit(0))).alias("record"),
    )


def strip_outer_array(files: DataFrame) -> DataFrame:
    """Records with null tokens turned into JSON null."""
    return file_records(files).select("file_path", "record_no", "record")


def record_reason(records: DataFrame) -> DataFrame:
    """Adds ``reason``: why a record cannot be loaded, NULL when it can."""
    r = F.col("record")
    reason = (
        F.when(~F.col("valid"), F.lit(REASON_INVALID_JSON))
        .when(~J.is_object(r), F.lit(REASON_NOT_OBJECT))
        .when(
            J.object_member(r, "meta").isNull()
            | J.object_member(r, "info").isNull()
            | J.array_member(r, "innings").isNull(),
            F.lit(REASON_MISSING_ROOT),
        )
    )
    return records.withColumn("reason", reason)


def with_lineage(records: DataFrame) -> DataFrame:
    return records.select(
        "*",
        F.col("file_path").alias("stg_file_name"),
        F.col("record_no").cast("long").alias("stg_file_row_number"),
        F.col("hashkey").alias("stg_file_hashkey"),
        F.col("modified_ts").alias("stg_modified_ts"),
    )


def file_lineage(files: DataFrame) -> DataFrame:
    """File name, record number, content hash and landing time of every record of a valid file."""
    recs = file_records(files, null_tokens=False).where("valid")
    return with_lineage(recs).select(*LINEAGE_COLUMNS)


def split_roots(records: DataFrame) -> DataFrame:
    """Adds meta, info (objects) and innings (list of elements), else NULL."""
    r = F.col("record")
    return records.select(
        "*",
        J.object_member(r, "meta").alias("meta"),
        J.object_member(r, "info").alias("info"),
        J.array_member(r, "innings").alias("innings"),
    )


def root_split(files: DataFrame) -> DataFrame:
    recs = file_records(files).where("valid")
    return split_roots(recs).select("file_path", "record_no", "meta", "info", "innings")


def classified_records(files: DataFrame, layout: str = "document") -> DataFrame:
    """Every record with its roots, lineage and reject reason (NULL when loadable).

    ``layout`` is 'document' (one JSON value per file, or an array of them) or
    'lines' (one JSON value per line).
    """
    recs = line_records(files) if layout == "lines" else file_records(files)
    return with_lineage(split_roots(record_reason(recs)))


def load_rejects(files: DataFrame) -> DataFrame:
    """Rejected files (record_no NULL) and records, with a reason."""
    c = classified_records(files).where(F.col("reason").isNotNull())
    return c.select(
        "file_path",
        F.when(F.col("reason") != REASON_INVALID_JSON, F.col("record_no")).cast("int").alias("record_no"),
        "reason",
        "modified_ts",
    )


def raw_rows(files: DataFrame, layout: str = "document") -> DataFrame:
    """Loadable records: the three roots whole, plus file lineage."""
    return classified_records(files, layout).where(F.col("reason").isNull()).select(*RAW_COLUMNS)


def duplicate_content(files: DataFrame) -> DataFrame:
    """Files whose content equals another file's (same MD5), for spotting resends.

    Copies are counted with a partial aggregate per hash, so one hash shared
    by very many files (for example empty files) is combined inside each task.
    """
    hashed = files.select("file_path", "file_size", "modified_ts", J.content_md5(F.col("content")).alias("hashkey"))
    groups = hashed.groupBy("hashkey").agg(
        F.count(F.lit(1)).alias("copies"), F.min("modified_ts").alias("first_landed")
    ).where(F.col("copies") > 1)
    return hashed.join(groups, "hashkey").select(
        "file_path", "hashkey", "file_size", "modified_ts", "copies", "first_landed")
