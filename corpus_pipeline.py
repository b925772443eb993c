"""Turn raw documents into packed token sequences for training a language model.

Each stage takes the table of documents that the one before it kept. All but the last return that
table's columns.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinspark.llm.decontamination import benchmark_matches
from clinspark.llm.line_dedup import repeated_line_runs, without_runs
from clinspark.llm.near_dedup import near_duplicates
from clinspark.llm.packing import pack
from clinspark.llm.quality import judge
from clinspark.llm.scratch import saved


def _same_row(docs: DataFrame, found: DataFrame) -> Column:
    text = F.coalesce(docs["text"], F.lit(""))
    return docs["doc_id"].eqNullSafe(found["doc_id"]) & (F.xxhash64(text) == found["text_key"])


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the text rules, or their host's record, reject."""
    good = judge(docs).where("kept").select("doc_id", "text_key")
    return docs.join(good, _same_row(docs, good), "left_semi")


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete later copies of repeated lines, and documents that have no word left."""
    runs = repeated_line_runs(docs)
    text = without_runs(F.coalesce(docs["text"], F.lit("")), runs["runs"])["text"]
    # One row for a text with a word, else none; a filter on the text would cut it twice.
    text = F.explode(F.filter(F.array(text), lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
    out = docs.join(runs, _same_row(docs, runs), "left").select(*[text.alias(c) if c == "text" else docs[c] for c in docs.columns])
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    found = saved(near_duplicates(docs).groupBy("doc_id").agg(F.count("*").alias("n"), F.min("kept").alias("kept")), "near-copies")
    # Far fewer documents go than stay, so their list is what meets the texts.
    dropped = saved(found.where("not kept").select("doc_id"), "dropped")
    out = docs.join(dropped, docs["doc_id"].eqNullSafe(dropped["doc_id"]), "left_anti")
    # Ids are unique as a rule; only a table that repeats rows needs the further step.
    return out if found.where("kept and n > 1").isEmpty() else out.dropDuplicates(["doc_id", "text"])


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    leaks = benchmark_matches(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select("doc_id", "text_key").distinct()
    # Once written, the list's size is known, and a short one is sent to the texts instead of sorting them.
    leaks = saved(leaks, "leaks")
    return docs.join(leaks, _same_row(docs, leaks), "left_anti")


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 1024."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), with_ids=True)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("benchmark decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents under ``sf_dir``; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), "stage")
    return docs
