"""Which members the landed documents have, and of which JSON type.

Like the search for null tokens, this needs a walk of arbitrary nesting. A
small Arrow-batched helper lists the distinct paths of each record; Spark
parses the files and counts the records.
"""

from __future__ import annotations

import json
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ship this module's code with the function, so Python workers need not
# have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Objects whose members are named by data: team and person names.
NAMED_BY_DATA = {"$.info.players", "$.info.registry.people"}
_TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", int: "number", float: "number",
          type(None): "null"}


def _add_paths(value, path: str, found: set) -> None:
    found.add((path, _TYPES[type(value)]))
    if isinstance(value, dict):
        for name, member in value.items():
            _add_paths(member, f"{path}.{'*' if path in NAMED_BY_DATA else name}", found)
    elif isinstance(value, list):
        for element in value:
            _add_paths(element, f"{path}[]", found)


def _record_paths(texts: pd.Series) -> pd.Series:
    results = []
    for text in texts:
        found: set = set()
        _add_paths(None if text is None else json.loads(text), "$", found)
        results.append([{"path": p, "json_type": t} for p, t in found])
    return pd.Series(results)


def document_structure(backlog: DataFrame, arrivals: DataFrame) -> DataFrame:
    """How many records of either set hold each path, by JSON type.

    Both inputs are records as ``file_records(..., null_tokens=False)`` gives
    them. ``$`` is the record, ``.name`` a member and ``[]`` any element of an
    array. A path and type that only one set has shows 0 for the other.
    """
    paths = F.pandas_udf(_record_paths, "array<struct<path string, json_type string>>")
    both = backlog.where("valid").select("record", F.lit(False).alias("arriving")).unionByName(
        arrivals.where("valid").select("record", F.lit(True).alias("arriving")))
    held = both.select("arriving", F.explode(paths(F.to_json("record"))).alias("held"))
    return held.groupBy("held.path", "held.json_type").agg(
        F.count_if(~F.col("arriving")).alias("backlog_records"), F.count_if("arriving").alias("arriving_records"))
