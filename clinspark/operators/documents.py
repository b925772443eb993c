"""Assemble one document per group from notes in sections.

A document lists, for each category present in the group (in a given category
order), a header line and then the category's note texts in time order. The
group's notes are gathered once, sorted by (category rank, time with nulls
last, stored order) and turned into lines with Spark's higher-order array
functions, so no Python runs per note.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def category_rank(category: Column, order: Sequence[str]) -> Column:
    """1-based position of the category in ``order``; 0 when absent."""
    return F.array_position(F.array(*[F.lit(c) for c in order]), category)


def section_documents(notes: DataFrame, keys: Sequence[str], category: str, time: str, seq: str,
                      text: str, order: Sequence[str], out: str = "Text") -> DataFrame:
    """One row per ``keys`` with the document of its notes.

    Each category present gives the line ``Notes of type `<category, trimmed>`:``
    followed by its non-null texts ordered by time (nulls last, ties in stored
    order); a category whose texts are all null still gives its header. Lines
    are joined by newlines.
    """
    item = F.struct(
        category_rank(F.col(category), order).alias("rank"),
        F.col(time).isNull().alias("late"),
        F.col(time).alias("t"),
        F.col(seq).alias("seq"),
        F.col(category).alias("cat"),
        F.col(text).alias("text"),
    )
    grouped = notes.groupBy(*keys).agg(F.array_sort(F.collect_list(item)).alias("_notes"))
    notes_col = F.col("_notes")

    def lines(x, i):
        header = F.concat(F.lit("Notes of type `"), F.trim(x["cat"]), F.lit("`:"))
        starts = F.when(i == 0, F.lit(True)).otherwise(F.get(notes_col, i - 1)["cat"] != x["cat"])
        return F.when(starts, F.array(header, x["text"])).otherwise(F.array(x["text"]))

    pieces = F.filter(F.flatten(F.transform(notes_col, lines)), lambda s: s.isNotNull())
    return grouped.select(*keys, F.array_join(pieces, "\n").alias(out))
