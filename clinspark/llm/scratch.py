"""Tables that an operator writes once and reads several times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinspark.sources import fs


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the cluster's shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor repeats only what follows the table.
    """
    path = fs.shared_scratch(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def documents(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The columns (doc_id, text_key, text) of a text table; other columns are left out.

    ``text_key`` is a hash of the text. Together with ``doc_id`` it names a row, so rows
    that share an id but not a text stay apart, and repeated rows get equal results.
    A null text counts as empty.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text).alias("text_key"), text.alias("text"))


def same(a: DataFrame, b: DataFrame, *columns: str) -> Column:
    """Join condition: equal in every column, where null equals null."""
    out = a[columns[0]].eqNullSafe(b[columns[0]])
    for c in columns[1:]:
        out = out & a[c].eqNullSafe(b[c])
    return out
