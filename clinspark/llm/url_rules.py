"""Allow and block URLs by nested host and path rules.

A host's labels in reverse order make a key in which a domain and all its subdomains lie side by side, so a
rule covers an interval of keys. URLs and rules are sorted together by key; one sweep over each range of
keys keeps the rules around the current host on a stack.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinspark.llm.scratch import saved

# The rules of the example query: verdict, and host with path.
RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/")]


def _key(host):
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def split_urls(pages: DataFrame) -> DataFrame:
    """Add host and path; both are empty for a URL that is null or has no ``://``."""
    rest = F.when(F.instr("url", "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    return pages.withColumn("rest", rest).select(
        "page_id", F.translate(F.regexp_extract("rest", "^[^/?#]*", 0), ascii_uppercase, ascii_lowercase).alias("host"),
        F.regexp_extract("rest", "^[^/?#]*([^?#]*)", 1).alias("path"))


def _spread(bounds: list[tuple[int, str, str]]):
    """Send each rule to the ranges of keys that its interval meets."""
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, last = [b[1] for b in bounds], [b[2] for b in bounds]
        for batch in batches:
            rows, parts = [], []
            for i, key in enumerate(batch["key"].to_pylist()):
                met = range(bisect_left(last, key.encode()), bisect_right(first, key.encode() + b"\xff"))
                rows += [i] * len(met)
                parts += [bounds[j][0] for j in met]
            yield batch.take(pa.array(rows, pa.int64())).append_column("part", pa.array(parts, pa.int32()))

    return spread


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part, stack = None, []
    for batch in batches:
        out = []
        for now, key, path, rule, verdict in zip(*(batch[c].to_pylist() for c in ("part", "key", "path", "rule", "verdict"))):
            if now != part:
                part, stack = now, []
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if rule is not None:
                if not stack or stack[-1][0] != key:
                    stack.append((key, {}))
                own = stack[-1][1]
                if own.get(path, (0, ""))[1] != "block":
                    own[path] = (rule, verdict)
                out.append(None)
                continue
            best = None
            for _, own in stack:
                for n in {len(p) for p in own}:
                    hit = own.get(path[:n])
                    if hit and (best is None or len(hit[0]) >= len(best[0])):
                        best = hit
            out.append(best or (None, None))
        keep = [i for i, x in enumerate(out) if x is not None]
        found = [out[i] for i in keep]
        chosen = batch.select(["page_id", "host", "path"]).take(pa.array(keep, pa.int64()))
        yield chosen.append_column("rule", pa.array([x[0] for x in found], pa.string())).append_column("verdict", pa.array([x[1] for x in found], pa.string()))


def apply_url_rules(pages: DataFrame, rules: DataFrame, default: str = "allow", id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Per page (page_id, host, path, rule, verdict): the longest rule that fits its URL.

    ``rules`` has the columns ``verdict`` (allow or block) and ``rule`` (a host, then a path from its first
    slash). A rule fits its host and all subdomains if the path starts with the rule's. Of equal rules block
    wins. Where none fits, ``rule`` is null and ``default`` the verdict, also for null and malformed URLs. Rules that are
    null are left out; repeated pages get a row each; an empty table gives no rows.
    """
    kind = pages.schema[id_col].dataType.simpleString()
    urls = split_urls(pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"))).withColumn("key", _key("host"))
    # The path and the id split a host, or a URL, that holds a large share of all rows.
    urls = saved(urls.repartitionByRange("key", "path", "page_id").withColumn("part", F.spark_partition_id()), "urls")
    # One row per task of the sort.
    bounds = sorted((r["part"], r["a"].encode(), r["b"].encode()) for r in urls.groupBy("part").agg(F.min("key").alias("a"), F.max("key").alias("b")).collect())
    host = F.translate(F.regexp_extract("rule", "^[^/]*", 0), ascii_uppercase, ascii_lowercase)
    keyed = rules.where("rule is not null and verdict is not null").select(
        _key(host).alias("key"), F.regexp_extract("rule", "^[^/]*(.*)", 1).alias("path"), "rule", "verdict")
    spread = keyed.mapInArrow(_spread(bounds), "key string, path string, rule string, verdict string, part int")
    both = urls.unionByName(spread, allowMissingColumns=True)
    swept = both.repartition("part").sortWithinPartitions("part", "key", F.col("rule").isNull(), "path").select(
        "page_id", "host", "path", "key", "part", "rule", "verdict").mapInArrow(
        _sweep, f"page_id {kind}, host string, path string, rule string, verdict string")
    return swept.withColumn("verdict", F.coalesce("verdict", F.lit(default)))


def url_rules_query(spark: SparkSession, root: str) -> DataFrame:
    """The verdict of the example rules on every page."""
    return apply_url_rules(spark.read.parquet(f"{root}/pages.parquet"), spark.createDataFrame(RULES, "verdict string, rule string"))
