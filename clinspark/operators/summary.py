"""Table summaries and small report shapes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def table_summary(df: DataFrame, patient: str = "PatientID", admission: str = "AdmissionID") -> DataFrame:
    """One row: distinct patients, distinct admissions, rows and columns of a table."""
    return df.agg(
        F.count_distinct(patient).alias("patients"),
        F.count_distinct(admission).alias("admissions"),
        F.count(F.lit(1)).alias("rows"),
    ).withColumn("columns", F.lit(len(df.columns)))


def unpivot_counts(df: DataFrame, label: str, value: str, names: Sequence[str]) -> DataFrame:
    """Turn a one-row table with columns ``names`` into rows (label, value)."""
    return df.unpivot([], list(names), label, value)


def count_where(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))
