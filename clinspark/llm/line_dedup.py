"""Remove runs of lines that occur earlier in a corpus.

A corpus is a sequence of lines, and its suffix array would put equal runs of lines side by side. These intervals
are found by length: lines that occur twice are grouped first; longer runs are then grouped by the group of all
but their last line and that of the last. A group is named after its first occurrence, so any other member is a
later copy. The intervals' order isn't needed, so nothing is sorted as a whole. A run of as many lines as the least number of
words always has enough words, and any longer run is a union of such runs, so none longer is needed.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from clinspark.llm.quality import SPACES
from clinspark.llm.scratch import documents, same, saved


def _grouped(runs: DataFrame, *keys: str) -> DataFrame:
    """Rows whose keys occur at several places, each with the first of them as ``name``."""
    groups = runs.groupBy(*keys).agg(F.min("place").alias("name"), F.max("place").alias("last")).where("name <> last").drop("last")
    return runs.join(saved(groups, "repeated-runs"), list(keys))


def later_copies(lines: DataFrame, min_words: int) -> DataFrame:
    """(doc_id, text_key, at, n): runs of n lines that occur earlier and have at least ``min_words`` words.

    ``lines`` has the columns place (doc_id, text_key, at), line (a hash of two numbers) and words.
    """
    single = saved(_grouped(lines, "line").select("place", "name", "words").distinct(), "line-runs")
    runs, found, n = single, None, 1
    while True:
        hits = runs.where((F.col("name") != F.col("place")) & (F.col("words") >= min_words)).select("place.*", F.lit(n).alias("n"))
        found = hits if found is None else found.union(hits)
        if n >= min_words or runs.isEmpty():
            return found
        after = single.select(F.struct("place.doc_id", "place.text_key", (F.col("place.at") - n).alias("at")).alias("place"),
                              F.col("name").alias("next"), F.col("words").alias("more"))
        longer = saved(runs.join(after, "place").select("place", F.col("name").alias("half"), "next", (F.col("words") + F.col("more")).alias("words")), "longer-runs")
        runs = saved(_grouped(longer, "half", "next").select("place", "name", "words"), "line-runs")
        n += 1


@F.pandas_udf(StructType().add("text", StringType()).add("n_removed", LongType()))
def without_runs(texts: pd.Series, runs: pd.Series) -> pd.DataFrame:
    """Each text without its runs of lines, and the number of lines removed."""
    kept, removed = [], []
    for text, own in zip(texts, runs):
        drop: set[int] = set()
        if own is not None:
            lines = text.split("\n")
            full = [i for i, x in enumerate(lines) if x.strip(" \t\n\x0b\f\r")]
            drop = {i for r in own for i in full[r["at"]:r["at"] + r["n"]]}
            text = "\n".join(x for i, x in enumerate(lines) if i not in drop)
        kept.append(text)
        removed.append(len(drop))
    return pd.DataFrame({"text": kept, "n_removed": removed})


def repeated_line_runs(docs: DataFrame, min_words: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, text_key, runs): the later copies of line runs in each document that has any.

    Documents are ordered by id. A run of lines counts if it has at least ``min_words`` words in all; its
    first occurrence stays. Lines without a word don't count and don't part a run. ``text_key`` is a hash of
    the text; repeated rows, equal in id and text, count as one document.
    """
    rows = documents(docs, id_col, text_col)
    full = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    lines = rows.select("doc_id", "text_key", F.posexplode(full).alias("at", "line")).select(
        F.struct("doc_id", "text_key", "at").alias("place"), F.struct(F.xxhash64("line").alias("a"), F.hash("line").alias("b")).alias("line"),
        F.size(F.array_remove(F.split("line", SPACES), "")).alias("words"))
    copies = later_copies(saved(lines, "lines"), min_words)
    return copies.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("at", "n")).alias("runs"))


def remove_repeated_lines(docs: DataFrame, min_words: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document (doc_id, n_removed, text) without lines that copy an earlier run of lines.

    Null and empty texts become empty; repeated rows get equal results; an empty table gives no rows.
    """
    rows = documents(docs, id_col, text_col)
    runs = repeated_line_runs(docs, min_words, id_col, text_col)
    out = rows.join(runs, same(rows, runs, "doc_id", "text_key"), "left").select(rows["doc_id"], without_runs("text", "runs").alias("out"))
    return out.select("doc_id", "out.n_removed", "out.text")


def repeated_lines_query(spark: SparkSession, root: str) -> DataFrame:
    """All documents without repeated lines."""
    return remove_repeated_lines(spark.read.parquet(f"{root}/documents.parquet"))
