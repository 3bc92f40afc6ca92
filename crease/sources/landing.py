"""The landing area: files as they are handed over, one row per file.

Two layouts are supported. A landing *table* holds one row per file with
``file_path, file_size, modified_ts, content`` (Parquet). A landing
*directory* holds the JSON files themselves and is read with the
``binaryFile`` source, which keeps each file whole and reports its length and
modification time; paths are reported relative to the directory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LANDED_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("file_size", T.LongType()),
        T.StructField("modified_ts", T.TimestampType()),
        T.StructField("content", T.StringType()),
    ]
)
LANDED_COLUMNS = [f.name for f in LANDED_SCHEMA.fields]

# The fixed schema of Spark's binaryFile source.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def read_landed_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a landing table (one row per file) as a batch."""
    return spark.read.parquet(path).select(*LANDED_COLUMNS)


def read_landed_tables(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Several landing tables read as one (for example backlog plus arrivals)."""
    return spark.read.schema(LANDED_SCHEMA).parquet(*paths).select(*LANDED_COLUMNS)


def _relative_path(path: Column, root: str) -> Column:
    root_uri = root.rstrip("/") + "/"
    # binaryFile reports fully qualified URIs; strip the directory prefix in
    # whichever spelling it comes (file:/x, file:///x or a bare path).
    prefixes = [root_uri]
    if root_uri.startswith("/"):
        prefixes += ["file:" + root_uri, "file://" + root_uri]
    out = path
    for p in prefixes:
        out = F.when(F.startswith(path, F.lit(p)), F.substring(path, len(p) + 1, 1 << 30)).otherwise(out)
    return out


def _from_binary_files(df: DataFrame, root: str) -> DataFrame:
    return df.select(
        _relative_path(F.col("path"), root).alias("file_path"),
        F.col("length").alias("file_size"),
        F.col("modificationTime").alias("modified_ts"),
        F.col("content").cast("string").alias("content"),
    )


def read_landed_dir(spark: SparkSession, root: str, glob: str = "*.json") -> DataFrame:
    """Read JSON files under a landing directory, recursively, as landed rows."""
    df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .load(root)
    )
    return _from_binary_files(df, root)


def stream_landed_dir(spark: SparkSession, root: str, glob: str = "*.json", max_files: int | None = None) -> DataFrame:
    """Stream files as they land in a directory; each file is read once."""
    reader = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
    )
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return _from_binary_files(reader.load(root), root)


def stream_landed_table(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """Stream landing-table Parquet files as they are added under ``root``."""
    reader = spark.readStream.schema(LANDED_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(root).select(*LANDED_COLUMNS)


def spread(files: DataFrame) -> DataFrame:
    """Deal landed files out to all cores when they arrive in fewer splits than there are cores.

    Parsing JSON is the costly step and a file is parsed in the task that reads
    it, so a table of one or two Parquet row groups would leave most cores idle.
    """
    cores = files.sparkSession.sparkContext.defaultParallelism
    return files if files.rdd.getNumPartitions() >= cores else files.repartition(cores)


def deal_out(files: DataFrame) -> DataFrame:
    """Deal the landed files of a stream out to all cores by their path, whatever files hold them.

    A Parquet file is read by one task for each of its row groups, and one row group
    holds the text of hundreds of landed files.
    """
    return files.repartition(files.sparkSession.sparkContext.defaultParallelism, "file_path")


# The manifest in SQL over a landing table registered as ``match_files``.
FILE_MANIFEST_SQL = "SELECT file_path, file_size, modified_ts FROM match_files"


def file_manifest(files: DataFrame) -> DataFrame:
    """Every landed file with its size and landing time; nothing is parsed."""
    return files.select("file_path", "file_size", "modified_ts")
