"""Mix the sources of a corpus to target weights.

1. Each source gets a target number of words by its weight. A source that would repeat too often stops
   at its limit, and what it leaves goes to the others by weight.
2. Points of the golden-ratio sequence fall on the sources' cumulative shares. Each point is a slot for one block
   of words, so every stretch of the mix holds the sources in close to their shares.
3. Within a source, documents are shuffled and cut into blocks of equal length; the n-th slot takes the n-th block.
   Once all documents are used up, they follow again in another order.

Orders and running sums are built in two steps, over many small parts and then inside each part, so a source
that holds most of the corpus is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinspark.llm.scratch import saved

WORD = r"[^\x20\x09-\x0D]+"
GOLDEN = 0.6180339887498949
# Parts that a source's documents, the slots and the range of shares are cut into.
PARTS, SLOTS, CELLS = 4096, 4096, 1024


def targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Per source of (source, size): its place ``at``, ``source_size`` and ``target``.

    Sources take the weights in turn, by code point, null last. The targets sum up to ``share`` times all sizes;
    none is above ``most`` times its source's size. One row per source, so ordering them in one task is cheap.
    """
    rows = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    at = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.col("at") % len(weights) + 1)
    rows = rows.withColumn("at", at).withColumn("weight", weight).withColumn("limit", F.col("source_size") * float(most))
    # Sources in the order in which a rising level of words per weight brings them to their limits.
    rising = Window.orderBy(F.col("limit") / F.col("weight"), "at")
    full = F.coalesce(F.sum("limit").over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(rising.rowsBetween(0, Window.unboundedFollowing))
    every = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = rows.withColumn("level", (F.sum("source_size").over(every) * float(share) - full) / rest)
    level = F.max(F.when(F.col("limit") >= F.col("weight") * F.col("level"), F.col("level"))).over(every)
    return rows.withColumn("target", F.least("limit", F.coalesce(F.col("weight") * level, F.col("limit")))).select(
        "at", "source", "source_size", "target")


def slots(sources: DataFrame, block: int) -> DataFrame:
    """(slot, at, n): which source's n-th block each slot of the mix takes."""
    need = F.ceil(F.col("words") / block)
    upto = Window.orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    every = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    share = sources.where("words > 0").withColumns({"need": need, "all": F.sum(need).over(every), "high": F.sum(need).over(upto)})
    share = share.select("at", "need", ((F.col("high") - F.col("need")) / F.col("all")).alias("low"), (F.col("high") / F.col("all")).alias("high"))
    total = sources.agg(F.coalesce(F.sum(need), F.lit(0)), F.count("*")).first()
    cells = share.withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") * CELLS), F.floor(F.col("high") * CELLS))))
    points = sources.sparkSession.range(total[0]).select(F.col("id").alias("slot"), ((F.col("id") * GOLDEN) % 1).alias("point"))
    points = points.withColumn("cell", F.floor(F.col("point") * CELLS))
    hit = points.join(cells, "cell").where("low <= point and point < high").select("slot", "at", "need", F.floor(F.col("slot") / SLOTS).alias("part"))
    hit = saved(hit, "slots")
    parts = hit.groupBy("at", "part").agg(F.count("*").alias("here"))
    before = F.sum("here").over(Window.partitionBy("at").orderBy("part").rowsBetween(Window.unboundedPreceding, 0)) - F.col("here")
    n = F.col("before") + F.row_number().over(Window.partitionBy("at", "part").orderBy("slot")) - 1
    ranked = hit.join(parts.select("at", "part", before.alias("before")), ["at", "part"]).withColumn("n", n).where("n < need").select("slot", "at", "n")
    # The points may leave a source a few slots short; these come last.
    short = share.join(hit.groupBy("at").agg(F.count("*").alias("has")), "at", "left").withColumn("has", F.coalesce("has", F.lit(0)))
    late = short.where("has < need").select("at", F.explode(F.sequence("has", F.col("need") - 1)).alias("n"))
    return ranked.union(late.select((F.col("n") * total[1] + F.col("at") + total[0]).alias("slot"), "at", "n"))


def blocks(sized: DataFrame, sources: DataFrame, block: int) -> DataFrame:
    """(at, n, place, row, doc_id, first_word, n_words): the stretches of documents that make up each block of a source."""
    rounds = F.sequence(F.lit(0).cast("long"), F.floor((F.col("words") - 1) / F.col("source_size")))
    rows = sized.where("size > 0").join(sources.where("words > 0").select("at", "words", "source_size"), "at")
    rows = rows.withColumn("round", F.explode(rounds)).withColumn("spot", F.xxhash64("key", "round"))
    rows = rows.withColumn("part", F.pmod("spot", F.lit(PARTS)))
    sums = rows.groupBy("at", "round", "part").agg(F.sum("size").alias("here"))
    before = F.sum("here").over(Window.partitionBy("at", "round").orderBy("part").rowsBetween(Window.unboundedPreceding, 0)) - F.col("here")
    inside = F.sum("size").over(Window.partitionBy("at", "round", "part").orderBy("spot", "row").rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    rows = rows.join(sums.select("at", "round", "part", before.alias("before")), ["at", "round", "part"])
    rows = rows.withColumn("start", F.col("round") * F.col("source_size") + F.col("before") + inside).where("start < words")
    rows = rows.withColumn("end", F.least(F.col("start") + F.col("size"), F.col("words")))
    rows = rows.withColumn("n", F.explode(F.sequence(F.floor(F.col("start") / block), F.floor((F.col("end") - 1) / block))))
    low, high = F.greatest("start", F.col("n") * block), F.least("end", (F.col("n") + 1) * block)
    return rows.select("at", "n", (low - F.col("n") * block).alias("place"), "row", "doc_id", (low - F.col("start")).alias("first_word"), (high - low).alias("n_words"))


def mix(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0, block: int = 1024,
        id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> tuple[DataFrame, DataFrame]:
    """The mix as an ordered table of stretches, and the account of each document.

    The first table has (slot, place, row, doc_id, first_word, n_words): read by slot and place, it
    lists which words of which document come next. The second has one row per row of ``docs``: doc_id, its ``size`` in
    words, its source's ``source_size`` and ``target``, and the words ``taken`` from it, repeats counted.

    Each source gives its target to the word, and no document more than ``most`` times its size, rounded up. Null and
    empty texts have no words and are never taken; very long ones are spread over many blocks. A null source is one
    of its own. Repeated rows count each time. An empty table gives two empty ones. The order depends on ids and texts
    alone, so reruns agree.
    """
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")
    sized = saved(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), size.alias("size"),
                              F.xxhash64(F.col(id_col), F.col(text_col)).alias("key"), F.monotonically_increasing_id().alias("row")), "sizes")
    sources = saved(targets(sized, weights, share, most).withColumn("words", F.round("target").cast("long")), "sources")
    name = sources.withColumnRenamed("source", "name")
    sized = sized.join(name, sized["source"].eqNullSafe(name["name"])).select("row", "doc_id", "size", "key", "at", "source_size", "target")
    order = saved(slots(sources, block).join(blocks(sized.drop("source_size", "target"), sources, block), ["at", "n"]).drop("at", "n"), "mix")
    taken = order.groupBy("row").agg(F.sum("n_words").alias("taken"))
    account = sized.join(taken, "row", "left").select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
    return order, account


def mix_query(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return mix(spark.read.parquet(f"{root}/documents.parquet"))[1]
