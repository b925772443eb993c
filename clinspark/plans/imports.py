"""Import the raw CSV exports of both record systems into typed Parquet tables.

The exports differ in header case, in names, and in the further columns they bring. The written tables
have the declared columns first, under their declared names and types, and then all others as text, so
nothing is lost and every other job can read them with ``RawTables(spark, out)``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinspark.sources.tables import SEQ, read_csv_table


def import_exports(spark: SparkSession, files: dict[str, str], out: str, mappings: dict[str, dict[str, str]] | None = None,
                   multi_line: set[str] | None = None) -> dict[str, DataFrame]:
    """Write each export of ``files`` (table name to CSV file, folder or glob) to ``<out>/<name>``; returns the tables.

    ``mappings`` gives, per table, the header of each column that the export calls otherwise. ``multi_line``
    names the tables whose fields hold line breaks (default: the notes). Repeated rows stay, and rows keep
    their order in the files, as later jobs take the first or last stored of several. A missing required column
    fails before anything of that table is written, and so does an ``out`` that holds the table already.
    """
    tables = {}
    for name, path in files.items():
        rows = read_csv_table(spark, path, name, ordered=True, extra=True, mapping=(mappings or {}).get(name),
                              multi_line=None if multi_line is None else name in multi_line)
        # Spark deals file splits to tasks by size, so their order has to be made again.
        if rows.rdd.getNumPartitions() > 1:
            rows = rows.repartitionByRange(SEQ)
        rows.sortWithinPartitions(SEQ).drop(SEQ).write.mode("errorifexists").parquet(f"{out.rstrip('/')}/{name}")
        tables[name] = spark.read.parquet(f"{out.rstrip('/')}/{name}")
    return tables


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (table, column): rows, filled and distinct values, and the characters of text columns.

    Each table is read once. Equal values are counted before they move, and long ones move as a hash.
    """
    parts = []
    for name, df in tables.items():
        values = []
        for f in df.schema.fields:
            text = F.col(f"`{f.name}`").cast("string")
            chars = F.length(text) if isinstance(f.dataType, T.StringType) else F.lit(None).cast("int")
            values.append(F.struct(F.lit(f.name).alias("column"), F.lit(isinstance(f.dataType, T.StringType)).alias("is_text"),
                                   F.when(F.length(text) > 32, F.sha2(text, 256)).otherwise(text).alias("value"), chars.alias("chars")))
        # Every column has a row, even in an empty table.
        columns = df.sparkSession.range(1).select(F.inline(F.array(*[
            F.struct(F.lit(f.name).alias("column"), F.lit(isinstance(f.dataType, T.StringType)).alias("is_text")) for f in df.schema.fields])))
        each = df.select(F.inline(F.array(*values))).groupBy("column", "value").agg(F.count("*").alias("n"), F.max("chars").alias("chars"))
        found = each.groupBy("column").agg(
            F.sum("n").alias("rows"), F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).alias("filled"),
            F.count("value").alias("distinct_values"), F.sum(F.col("n") * F.col("chars")).alias("chars"))
        zero = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
        parts.append(columns.join(found, "column", "left").select(
            F.lit(name).alias("table"), "column", zero("rows"), zero("filled"), zero("distinct_values"),
            F.when(F.col("is_text"), F.coalesce("chars", F.lit(0))).cast("long").alias("chars")))
    return reduce(DataFrame.union, parts)
