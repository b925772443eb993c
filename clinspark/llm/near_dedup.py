"""Find near copies of documents by the similarity of their word shingles.

1. Documents with equal shingle sets become one class; only its smallest id goes on.
2. MinHash samples of each set are banded into bucket keys and folded into an odd sketch: a
   bitmap that holds the parity of how many samples fell on each bit. The XOR of two sketches
   estimates how many samples differ, most precisely where the sets are alike.
3. In each bucket the smallest id is compared with the rest, so a group of n near copies gives
   n - 1 pairs. Where parts of a bucket stay without a link, sets are told apart by how they differ from
   what most of them share. Those close to this core are linked at once; others are compared only if they share
   rare differences. Links inside one part can't change the components, so none that matters is lost.
4. Pairs that pass the sketch are confirmed on their whole shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinspark.llm import words as W
from clinspark.llm.components import components
from clinspark.llm.scratch import saved

# At a similarity of 0.8, all bands of a pair differ in about one of 100,000 cases; at 0.4, one band agrees in one of 50.
BANDS, ROWS = 80, 9
# The sketch folds fewer samples, as it would fill up with all of them.
SKETCH_LONGS, SKETCH_SAMPLES = 8, 240
_SAMPLES = BANDS * ROWS
_FACTORS = np.random.default_rng(6).integers(0, 2**63, _SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _shingle_sets(block: W.Block, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of a block's texts, and the text of each, in order of text."""
    h, row = block.hashes(), block.row - block.first_row
    keep = row[:max(0, len(row) - n + 1)] == row[n - 1:]
    grams, rows = W.grams(h, n)[keep], row[:len(keep)][keep]
    bounds = block.bounds()
    size = np.diff(np.append(bounds[:-1], len(row)))
    short = np.flatnonzero((size > 0) & (size < n))
    if len(short):
        start = bounds[short]
        grams = np.append(grams, W.range_hashes(h, start, start + size[short]))
        rows = np.append(rows, short)
    order = np.lexsort((grams, rows))
    grams, rows = grams[order], rows[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (rows[1:] != rows[:-1])
    return grams[new], rows[new]


def _lists(flat: np.ndarray, size: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(size)), pa.int32()), pa.array(flat.view(np.int64)))


def _signatures(n: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in W.blocks(batch["text"], fold=W.LOWER):
                grams, rows = _shingle_sets(block, n)
                docs = len(block.offsets) - 1
                size = np.bincount(rows, minlength=docs)
                full = np.flatnonzero(size)
                start = np.cumsum(size[full]) - size[full]
                ids = np.zeros((2, docs), np.uint64)
                bands, sketch = np.zeros((len(full), BANDS), np.uint64), np.zeros((len(full), SKETCH_LONGS), np.uint64)
                if len(full):
                    ids[0, full] = np.add.reduceat(grams, start)
                    ids[1, full] = np.add.reduceat(W.mix(grams), start)
                    each = np.arange(len(full))
                    for i in range(_SAMPLES):
                        low = np.minimum.reduceat(grams * _FACTORS[i], start)
                        band = bands[:, i // ROWS]
                        band *= np.uint64(0xD6E8FEB86659FD93)
                        band += low + np.uint64(i)
                        if i >= SKETCH_SAMPLES:
                            continue
                        bit = W.mix(low + np.uint64(i)) % np.uint64(64 * SKETCH_LONGS)
                        sketch[each, (bit >> np.uint64(6)).astype(int)] ^= np.uint64(1) << (bit & np.uint64(63))
                    bands = W.mix(bands)
                some = (size > 0).astype(int)
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].slice(block.first_row, docs), pa.array(size), pa.array(ids[0].view(np.int64)), pa.array(ids[1].view(np.int64)),
                    _lists(bands.ravel(), some * BANDS), _lists(sketch.ravel(), some * SKETCH_LONGS)],
                    ["doc_id", "n_shingles", "set_a", "set_b", "bands", "sketch"])

    return sign


def _sets(n: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in W.blocks(batch["text"], fold=W.LOWER):
                grams, rows = _shingle_sets(block, n)
                docs = len(block.offsets) - 1
                yield pa.RecordBatch.from_arrays(
                    [batch["node"].slice(block.first_row, docs), _lists(grams, np.bincount(rows, minlength=docs))], ["node", "shingles"])

    return sets


def _most_bits(similarity: float) -> int:
    """Bits in which two sketches may differ for a pair that still has the similarity, four deviations allowed twice."""
    bits = 64 * SKETCH_LONGS
    equal = SKETCH_SAMPLES * similarity - 4 * math.sqrt(SKETCH_SAMPLES * similarity * (1 - similarity))
    odd = bits / 2 * (1 - (1 - 2 / bits) ** (2 * (SKETCH_SAMPLES - equal)))
    return math.ceil(odd + 4 * math.sqrt(odd))


def _confirmed(pairs: DataFrame, sketches: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (u, v) whose whole shingle sets are similar enough."""
    a, b = sketches.toDF("u", "size_u", "sketch_u"), sketches.toDF("v", "size_v", "sketch_v")
    differ = F.aggregate(F.zip_with("sketch_u", "sketch_v", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda s, x: s + x)
    near = pairs.distinct().join(a, "u").join(b, "v").where(
        (100 * F.least("size_u", "size_v") >= percent * F.greatest("size_u", "size_v")) & (differ <= _most_bits(percent / 100)))
    near = saved(near.select("u", "v"), "near-pairs")
    both = near.join(sets.toDF("u", "set_u"), "u").join(sets.toDF("v", "set_v"), "v")
    shared = F.size(F.array_intersect("set_u", "set_v"))
    return both.where(100 * shared >= percent * (F.size("set_u") + F.size("set_v") - shared)).select("u", "v")


def _differences(pool: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(hub, node, weight, apart): how the sets of a group differ from a common core.

    The core holds the shingles that over half of the group has; ``apart`` lists those that only the set or only the
    core has. Two sets are similar enough if and only if they share (weight + weight) / (200 + 2 * percent) of these.
    """
    each = pool.join(sets, "node").select("hub", "node", "shingles")
    held = each.select("hub", F.explode("shingles").alias("shingle")).groupBy("hub", "shingle").agg(F.count("*").alias("n"))
    half = held.join(pool.groupBy("hub").agg(F.count("*").alias("nodes")), "hub").where("2 * n > nodes")
    # At most twice the shingles of a set, as each is in over half of them.
    core = saved(half.groupBy("hub").agg(F.collect_list("shingle").alias("core")), "cores")
    each = each.join(core, "hub", "left").withColumn("core", F.coalesce("core", F.array().cast("array<bigint>")))
    each = each.withColumns({"more": F.array_except("shingles", "core"), "less": F.array_except("core", "shingles")})
    weight = 2 * percent * F.size("shingles") + (100 + percent) * (2 * F.size("less") - F.size("core"))
    return saved(each.select("hub", "node", weight.cast("long").alias("weight"), F.concat("more", "less").alias("apart")), "differences")


def _close_to_core(differences: DataFrame) -> DataFrame:
    """Links (u, v) of sets so close to their group's core that they must be similar to the closest one."""
    closest = differences.groupBy("hub").agg(F.min(F.struct("weight", "node")).alias("c"))
    near = differences.join(closest, "hub").where((F.col("weight") + F.col("c.weight") <= 0) & (F.col("node") != F.col("c.node")))
    return near.select(F.col("node").alias("u"), F.col("c.node").alias("v"))


def _sharing_differences(differences: DataFrame, part: DataFrame, percent: int) -> DataFrame:
    """Pairs (u, v) of unlinked parts that may share enough differences from their group's core.

    A pair that must share k differences also shares one that isn't among the k - 1 most frequent of either set, so
    only rarer ones are looked up. Most are a set's own, and no pair comes of them.
    """
    scale = 2 * (100 + percent)
    rows = differences.join(part, "node", "left").withColumn("part", F.coalesce("component", "node")).drop("component")
    rows = saved(rows, "parted-differences")
    low = rows.groupBy("hub", "part").agg(F.min("weight").alias("weight"))
    first = low.groupBy("hub").agg(F.min(F.struct("weight", "part")).alias("first"))
    second = low.join(first, "hub").where(F.col("part") != F.col("first.part")).groupBy("hub").agg(
        F.first("first").alias("first"), F.min("weight").alias("second"))
    other = F.when(F.col("part") == F.col("first.part"), F.col("second")).otherwise(F.col("first.weight"))
    least = F.greatest(F.ceil((F.col("weight") + other) / scale), F.lit(1))
    rows = rows.join(second, "hub").withColumn("least", least).where(F.col("least") <= F.size("apart"))
    rows = rows.select("hub", "node", "part", "weight", "least", F.xxhash64("apart").alias("set"), F.explode("apart").alias("shingle"))
    shared = rows.groupBy("hub", "shingle").agg(F.count("*").alias("n"), F.min("part").alias("a"), F.max("part").alias("b")).where("a <> b")
    order = Window.partitionBy("hub", "node", "set").orderBy(F.desc("n"), "shingle")
    rare = rows.join(shared.select("hub", "shingle", "n"), ["hub", "shingle"]).withColumn("at", F.dense_rank().over(order)).where("at >= least")
    rare = saved(rare.select("hub", "shingle", "node", "part", "weight", "at"), "rare-differences")
    a, b = rare.alias("a"), rare.alias("b")
    # Of all that a pair shares, the last in order has the others before it in both sets.
    enough = scale * F.least("a.at", "b.at") >= F.col("a.weight") + F.col("b.weight")
    pairs = a.join(b, (F.col("a.hub") == F.col("b.hub")) & (F.col("a.shingle") == F.col("b.shingle"))
                   & (F.col("a.node") > F.col("b.node")) & (F.col("a.part") != F.col("b.part")) & enough)
    return pairs.select(F.col("a.node").alias("u"), F.col("b.node").alias("v"))


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document (doc_id, n_shingles, component_id, kept): its group of near copies.

    Two documents are linked if their sets of ``shingle`` consecutive words, A-Z lower-cased, have a
    Jaccard similarity of ``percent`` or more. ``component_id`` is the smallest id that links reach and
    ``kept`` marks the document that bears it. A text of fewer words is one shingle; null and
    empty texts have none and are linked with nothing. Rows that repeat an id count as one document
    and are all kept or all not; a row with a null id takes part and is kept if no other row is like it.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    signed = saved(rows.mapInArrow(_signatures(shingle), f"doc_id {kind}, n_shingles long, set_a long, set_b long, bands array<long>, sketch array<long>"), "signatures")
    classes = saved(signed.where("n_shingles > 0").groupBy("set_a", "set_b").agg(
        F.min("doc_id").alias("node"), F.min(F.struct("n_shingles", "bands", "sketch")).alias("s")).select("set_a", "set_b", "node", "s.*"), "classes")

    members = classes.where("node is not null").select("node", F.explode("bands").alias("bucket"))
    buckets = saved(members.groupBy("bucket").agg(F.count("*").alias("n"), F.min("node").alias("hub")).where("n > 1").drop("n"), "buckets")
    members = saved(members.join(buckets, "bucket"), "members")
    nodes = saved(members.select("node").distinct(), "nodes")
    sketches = saved(classes.join(nodes, "node", "left_semi").select("node", "n_shingles", "sketch"), "sketches")
    texts = rows.withColumnRenamed("doc_id", "node").join(nodes, "node", "left_semi")
    sets = saved(texts.mapInArrow(_sets(shingle), f"node {kind}, shingles array<long>"), "shingle-sets")

    links = saved(_confirmed(members.where("node <> hub").select(F.col("node").alias("u"), F.col("hub").alias("v")), sketches, sets, percent), "links")
    part = components(links)
    parts = members.join(part, "node", "left").withColumn("part", F.coalesce("component", "node"))
    mixed = parts.groupBy("bucket").agg(F.min("part").alias("a"), F.max("part").alias("b")).where("a <> b").select("bucket")
    pool = saved(members.join(mixed, "bucket", "left_semi").select("hub", "node").distinct(), "unlinked")
    if not pool.isEmpty():
        differences = _differences(pool, sets, percent)
        links = saved(links.union(_close_to_core(differences)), "links")
        pairs = _sharing_differences(differences, components(links), percent)
        links = saved(links.union(_confirmed(pairs, sketches, sets, percent)), "links")
        part = components(links)

    groups = classes.join(part, "node", "left").select("set_a", "set_b", F.coalesce("component", "node").alias("component"))
    signed = signed.select("doc_id", "n_shingles", "set_a", "set_b")
    own = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return signed.join(groups, ["set_a", "set_b"], "left").select(
        "doc_id", "n_shingles", own.alias("component_id"), own.eqNullSafe(F.col("doc_id")).alias("kept"))


def near_duplicates_query(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their word pairs."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"), shingle=2)
