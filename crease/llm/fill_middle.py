"""Rearrange documents so that a model learns to fill in their middle.

A text is cut at two random units into prefix, middle and suffix, and the
middle is moved to the end behind markers. A unit is a run of Latin letters or
a single other character, so no such word is cut in two.

The units of a text form an indexable skip list. Each node of an express lane
spans several nodes of the lane below and carries two widths: how many units and
how many code points it spans. A cut is found by walking the sparsest lane as
far as the unit widths allow, then the next one, while the code-point widths add
up to the place in the text.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField

from crease.llm.arrays import character_codes, map_texts

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Percentage of texts that are rearranged, and of these the percentage with the suffix first.
REARRANGED = 90
SUFFIX_FIRST = 20
# Nodes of a lane that a node of the lane above spans.
SPAN = 16


def unit_lengths(text: str) -> np.ndarray:
    """Code points of each unit of a text, in order."""
    codes = character_codes(text)
    lower = codes | 32
    letter = (lower >= ord("a")) & (lower <= ord("z")) & (codes < 128)
    starts = np.ones(len(codes), bool)
    starts[1:] = ~(letter[1:] & letter[:-1])
    return np.diff(np.append(np.flatnonzero(starts), len(codes)))


class UnitSkipList:
    """Finds the place of any unit of a text without adding up all units before it."""

    def __init__(self, lengths: np.ndarray):
        self.n_units = len(lengths)
        # From the densest lane to the sparsest: units and code points that each node spans.
        self.lanes = [(np.ones(len(lengths), np.int64), lengths)]
        while len(self.lanes[-1][0]) > SPAN:
            firsts = np.arange(0, len(self.lanes[-1][0]), SPAN)
            self.lanes.append(tuple(np.add.reduceat(widths, firsts) for widths in self.lanes[-1]))

    def place(self, rank: int) -> int:
        """Code points before the unit with this rank, from 0; the length of the text for rank ``n_units``."""
        node = units = points = 0
        for unit_widths, point_widths in reversed(self.lanes):
            node *= SPAN
            while node < len(unit_widths) and units + unit_widths[node] <= rank:
                units += int(unit_widths[node])
                points += int(point_widths[node])
                node += 1
        return points


def rearrange(text: str, draws: list[int]) -> tuple[int, str, int | None, int | None, str]:
    """Number of units, form, code points of prefix and middle (None if plain), and the new text.

    ``draws`` are four random whole numbers: two cuts, whether to rearrange, and the order.
    """
    units = UnitSkipList(unit_lengths(text))
    marked = PREFIX in text or SUFFIX in text or MIDDLE in text
    if not text or marked or draws[2] % 100 >= REARRANGED:
        return units.n_units, "plain", None, None, text
    first, second = sorted(units.place(d % (units.n_units + 1)) for d in draws[:2])
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    if draws[3] % 100 < SUFFIX_FIRST:
        return units.n_units, "spm", first, second - first, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return units.n_units, "psm", first, second - first, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def random_draws(id_col: str, seed: int) -> list[Column]:
    """Four numbers of 32 bits for each id, the same in every run; a null id counts as an empty one."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1) -> DataFrame:
    """Rearrange every text for learning to fill in its middle.

    Returns one row per input row:

    - ``id_col``
    - ``n``: number of units
    - ``form``: 'psm' (prefix, suffix, middle), 'spm' (suffix, prefix, middle) or 'plain' (as it was)
    - ``prefix_chars``, ``middle_chars``: code points of these parts, null if plain
    - ``output``: the new text

    Null texts count as empty. Empty texts and those that hold a marker stay plain. The cuts depend on
    the id and the seed alone, so rows with the same id and text give equal rows.
    """
    fields = [StructField("n", LongType()), StructField("form", StringType()), StructField("prefix_chars", LongType()),
              StructField("middle_chars", LongType()), StructField("output", StringType())]

    def start():
        def apply(columns):
            texts, *draws = columns
            rows = [rearrange(text or "", list(d)) for text, *d in zip(texts, *draws)]
            return range(len(rows)), [list(values) for values in zip(*rows)]

        return apply

    chosen = docs.select(F.col(id_col), F.col(text_col).alias("_text"),
                         *[d.alias(f"_draw{i}") for i, d in enumerate(random_draws(id_col, seed))])
    return map_texts(chosen, [id_col, "_text", *[f"_draw{i}" for i in range(4)]], fields, start)


def restored_text(output: Column, form: Column) -> Column:
    """The original text of a rearranged one."""
    def parts(first_marker: str, second_marker: str) -> tuple[Column, Column, Column]:
        second = F.locate(second_marker, output)
        last = F.locate(MIDDLE, output)
        size = len(first_marker)
        return (F.substring(output, F.lit(1 + size), second - 1 - size),
                F.substring(output, second + size, last - second - size),
                F.substring(output, last + size, F.length(output)))

    prefix, suffix, middle = parts(PREFIX, SUFFIX)
    back, front, centre = parts(SUFFIX, PREFIX)
    return F.when(form == "psm", F.concat(prefix, middle, suffix)).when(
        form == "spm", F.concat(front, centre, back)).otherwise(output)


def rearranged_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document rearranged, as digests of the new text and of the text restored from it."""
    found = fill_in_middle(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
