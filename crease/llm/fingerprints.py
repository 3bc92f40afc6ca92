"""Merkle trees over the sections and paragraphs of documents.

The root tells whether two texts are equal; where roots differ, the branches
that differ say which sections, paragraphs and spans were edited. All of it is
made of built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Code points of a leaf: the finest place that an edit can be located to.
SPAN = 16


def merkle_tree(text: Column) -> Column:
    """The tree below the root: sections, each a list of paragraphs.

    Blank lines end sections and line breaks end paragraphs. A paragraph has
    the ``hash`` of its text and the hashes of its ``spans``. Null counts as
    empty; an empty text has one section with one empty paragraph.
    """
    return F.transform(
        F.split(F.coalesce(text, F.lit("")), "\n\n"),
        lambda section: F.transform(
            F.split(section, "\n"),
            lambda paragraph: F.struct(
                F.sha2(paragraph, 256).alias("hash"),
                F.transform(
                    F.regexp_extract_all(paragraph, F.lit(f"(?s).{{1,{SPAN}}}"), F.lit(0)), lambda span: F.hash(span)
                ).alias("spans"),
            ),
        ),
    )


def merkle_root(tree: Column) -> Column:
    """Hash of the section hashes, which hash the paragraph hashes; equal for equal texts only."""
    return F.sha2(F.array_join(F.transform(tree, lambda s: F.sha2(F.array_join(s["hash"], ","), 256)), ","), 256)


def tree_spans(tree: Column) -> Column:
    """The distinct leaves of a tree."""
    return F.array_distinct(F.flatten(F.flatten(F.transform(tree, lambda section: section["spans"]))))


def likeness(spans: Column, others: Column) -> Column:
    """Share of the distinct leaves that two trees have in common, from 0 to 1; two empty trees are alike."""
    total = F.size(spans) + F.size(others)
    return F.when(total == 0, F.lit(1.0)).otherwise(2.0 * F.size(F.array_intersect(spans, others)) / total)


def edited_paragraphs(tree: Column, other: Column) -> Column:
    """Places ``(section, paragraph)``, from 0, of the paragraphs of ``tree`` that differ from ``other``'s there."""
    def paragraphs(section: Column, i: Column) -> Column:
        there = F.get(other, i)
        return F.filter(
            F.transform(section, lambda p, j: F.when(~p["hash"].eqNullSafe(F.get(there, j)["hash"]),
                                                     F.struct(i.alias("section"), j.alias("paragraph")))),
            lambda place: place.isNotNull(),
        )

    return F.flatten(F.transform(tree, paragraphs))


def fingerprints(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``fingerprint`` (the root of the text's tree) and ``spans`` (its distinct leaves).

    Input columns of these names are replaced. Null texts count as empty.
    """
    return (
        docs.withColumn("_tree", merkle_tree(F.col(text_col)))
        .withColumn("fingerprint", merkle_root(F.col("_tree")))
        .withColumn("spans", tree_spans(F.col("_tree")))
        .drop("_tree")
    )
