"""Arrow helpers shared by the operators that read whole texts in Python tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

# Rows handed to a function at once, so that a batch of long texts is never
# held as Python objects all together.
SLICE_ROWS = 512


def map_texts(
    docs: DataFrame,
    columns: list[str],
    new_fields: list[StructField],
    start: Callable[[], Callable[[list[list]], tuple[list[int], list[list]]]],
) -> DataFrame:
    """Apply a function to slices of rows; it may return any number of rows for each.

    ``start()`` runs once per task and returns the function. The function gets
    the values of ``columns[1:]`` as lists and returns, for each row it makes,
    the index of the input row and the values of ``new_fields``. The first
    column (the document id) is carried along unread, with its own type.
    """
    schema = StructType([StructField(columns[0], docs.schema[columns[0]].dataType), *new_fields])
    types = [_arrow_type(f) for f in new_fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = start()
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                index, values = apply([c.to_pylist() for c in part.columns[1:]])
                ids = part.column(0).take(pa.array(index, pa.int64()))
                made = [v if isinstance(v, pa.Array) else pa.array(v, t) for v, t in zip(values, types)]
                yield pa.RecordBatch.from_arrays([ids, *made], names=schema.fieldNames())

    return docs.select(*columns).mapInArrow(run, schema)


def _arrow_type(field: StructField) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(field.dataType)


def character_codes(text: str) -> np.ndarray:
    """The code points of a text."""
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def finite_vectors(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The vectors of a list column as matrices of doubles, one for each length, with their row numbers.

    Null and empty vectors and those with a null or non-finite entry are left out.
    """
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    values = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    starts = np.cumsum(lengths) - lengths
    for size in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == size)
        vectors = values[starts[rows][:, None] + np.arange(size)]
        good = np.isfinite(vectors).all(1)
        yield rows[good], vectors[good]


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[tuple[tuple, pa.Table]]:
    """Runs of rows that agree in the first ``keys`` columns, for batches sorted by them."""
    key, held = None, []
    for batch in batches:
        if not batch.num_rows:
            continue
        changes = np.zeros(batch.num_rows - 1, bool)
        for column in batch.columns[:keys]:
            changes |= pc.not_equal(column.slice(1), column.slice(0, batch.num_rows - 1)).to_numpy(zero_copy_only=False)
        for first, end in pairwise([0, *(np.flatnonzero(changes) + 1).tolist(), batch.num_rows]):
            now = tuple(c[first].as_py() for c in batch.columns[:keys])
            if held and now != key:
                yield key, pa.Table.from_batches(held)
                held = []
            key = now
            held.append(batch.slice(first, end - first))
    if held:
        yield key, pa.Table.from_batches(held)
