"""Judge documents by simple text rules and by how their hosts fare under these rules.

Counts come from Spark's own functions alone. Failures are summed by host, and each host's failure rate is
drawn towards the rate of all hosts by a beta prior that is fitted to them, so a few bad documents don't
condemn a small host. Verdicts on hosts are joined back to their documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinspark.llm.scratch import saved

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"


def measures(docs: DataFrame) -> DataFrame:
    """Replace the column ``text`` by counts of words, their characters, symbols, lines, repeated lines and repeated words."""
    words = F.array_remove(F.split("text", SPACES), "")
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    step = docs.select("*", words.alias("words"), lines.alias("lines")).drop("text")
    step = step.withColumns({
        "n_words": F.size("words").cast("long"), "joined": F.array_join("words", ""), "n_lines": F.size("lines").cast("long"),
        "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long")}).drop("lines")
    # A window's hash above, its place below: after sorting, equal windows are neighbours.
    low = F.length(F.bin("n_words"))
    window = lambda w, i: F.call_function("shiftleft", F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)), F.col("low")).bitwiseOR(i.cast("long"))
    step = step.withColumn("low", low).select(
        *[c for c in step.columns if c != "joined"], "low", F.length("joined").cast("long").alias("word_chars"),
        (F.size(F.split("joined", SYMBOLS, -1)) - 1).cast("long").alias("n_symbols"),
        F.slice(F.transform("words", window), 1, F.greatest(F.size("words") - 2, F.lit(0))).alias("windows"))
    step = step.withColumn("windows", F.sort_array("windows"))
    place = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("low")) - 1
    word = lambda x, k: F.get("words", x.bitwiseAND(place).cast("int") + k)

    def equal(x: Column, i: Column) -> Column:
        """In long texts few bits are left for the hash, so equal hashes are confirmed by the words themselves."""
        y = F.get("windows", i)
        same = F.call_function("shiftright", x.bitwiseXOR(y), F.col("low")) == 0
        return F.coalesce(same & (word(x, 0) == word(y, 0)) & (word(x, 1) == word(y, 1)) & (word(x, 2) == word(y, 2)), F.lit(False))

    # A window that only shares the hash may stand between two equal ones.
    twice = F.filter("windows", lambda x, i: equal(x, i - 1) | equal(x, i + 1) | equal(x, i - 2) | equal(x, i + 2))
    step = step.withColumn("windows", F.transform(twice, lambda x: x.bitwiseAND(place)))
    step = step.withColumn("windows", F.sort_array("windows"))
    covered = F.transform("windows", lambda x, i: F.least(F.lit(3).cast("long"), F.coalesce(F.get("windows", i + 1) - x, F.lit(3).cast("long"))))
    return step.withColumn("n_repeat_words", F.aggregate(covered, F.lit(0).cast("long"), lambda s, x: s + x)).drop("windows", "low", "words")


def host_rates(judged: DataFrame) -> DataFrame:
    """Per host: documents, failures, and the failure rate under a beta prior fitted to all hosts by moments."""
    hosts = judged.where("host is not null").groupBy("host").agg(F.count("*").alias("n"), F.count_if("base_failed").alias("failed"))
    fit = hosts.agg(
        (F.sum("failed") / F.sum("n")).alias("mean"), F.var_pop(F.col("failed") / F.col("n")).alias("spread"), F.avg(1 / F.col("n")).alias("per_doc"))
    # What sampling alone would spread the rates by is no difference between hosts.
    noise = F.col("mean") * (1 - F.col("mean"))
    between = F.greatest(F.col("spread") - noise * F.col("per_doc"), noise / 10_000, F.lit(1e-9))
    fit = fit.select("mean", F.greatest(noise / between - 1, F.lit(1.0)).alias("weight"))
    return hosts.join(F.broadcast(fit)).select(
        "host", "n", "failed", ((F.col("failed") + F.col("mean") * F.col("weight")) / (F.col("n") + F.col("weight"))).alias("rate"))


def judge(docs: DataFrame, max_host_rate: float = 0.6, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """Per document: its counts, ``base_failed``, ``kept``, the ``host_rate`` of a bad host, and a hash of its text.

    A document fails if it has under 50 words or if over half of them lie in repeated three-word windows.
    A host is bad if its drawn-in failure rate is above ``max_host_rate``; its other documents stay
    only if at most a tenth of their lines are repeated and symbols are as rare. Null and empty texts have no words and fail. A
    null host gets no verdict. Repeated rows count each time; an empty table gives no rows.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(host_col).cast("string").alias("host"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.withColumn("text_key", F.xxhash64("text"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = saved(measures(rows).withColumn("base_failed", failed), "judged")
    bad = saved(host_rates(judged).where(F.col("rate") > max_host_rate).select("host", F.col("rate").alias("host_rate")), "bad-hosts")
    plain: Column = (10 * F.col("n_symbols") <= F.col("word_chars")) & (10 * F.col("n_dup_lines") <= F.col("n_lines"))
    return judged.join(bad, "host", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.col("host_rate").isNull() | plain)).alias("kept"), "host", "host_rate", "text_key")


def quality_query(spark: SparkSession, root: str) -> DataFrame:
    """Rule counts and verdicts for all documents; the source is the host."""
    return judge(spark.read.parquet(f"{root}/documents.parquet")).drop("text_key")
