"""Where null tokens occur inside landed documents.

Finding every string value at any depth, with its JSON path, needs a walk of
arbitrary nesting, which Spark's generators only give one level at a time.
The walk is therefore a small Arrow-batched helper over each record's JSON
text; Spark parses, validates and distributes the records.
"""

from __future__ import annotations

import json
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crease.functions.json import NULL_TOKENS

# Ship this module's code with the function, so Python workers need not
# have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TOKENS = set(NULL_TOKENS)
_RESULT = T.ArrayType(T.StructType([T.StructField("json_path", T.StringType()), T.StructField("token", T.StringType())]))


def _walk(value, path: str, out: list) -> None:
    if isinstance(value, dict):
        for k, v in value.items():
            _walk(v, f"{path}.{k}", out)
    elif isinstance(value, list):
        for i, v in enumerate(value):
            _walk(v, f"{path}[{i}]", out)
    elif isinstance(value, str) and value in _TOKENS:
        out.append({"json_path": path, "token": value})


def _token_paths(texts: pd.Series) -> pd.Series:
    results = []
    for text in texts:
        found: list = []
        if text is not None:
            _walk(json.loads(text), "$", found)
        results.append(found)
    return pd.Series(results)


def null_token_paths(records: DataFrame) -> DataFrame:
    """One row per token string value in records of valid files."""
    valid = records.where("valid").select("file_path", "record_no", F.to_json("record").alias("_json"))
    paths = F.pandas_udf(_token_paths, _RESULT)
    found = valid.select("file_path", "record_no", F.explode(paths("_json")).alias("t"))
    return found.select("file_path", "record_no", F.col("t.json_path").alias("json_path"), F.col("t.token").alias("token"))
