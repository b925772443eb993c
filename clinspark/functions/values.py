"""Column functions that turn charted values into standard numbers.

All of them are built from Spark's own expressions, so they stay inside
whole-stage code generation and run on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clinspark import spec as S

# A decimal literal: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent. Anything else ('nan', 'Inf', '98.6F', '1,200') is junk.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def to_number(col: Column) -> Column:
    """Parse text as a decimal number after trimming white space; junk gives null."""
    s = F.regexp_replace(col, r"^\s+|\s+$", "")
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))


def round2(x: Column) -> Column:
    """Round to two decimals, halves to even on the binary value (1.015 -> 1.01)."""
    return F.rint(x * F.lit(100.0)) / F.lit(100.0)


def to_celsius(value: Column, item_label: Column, number: Column | None = None) -> Column:
    v = to_number(value) if number is None else number
    converted = F.when(F.lower(item_label).contains("f"), (v - F.lit(32.0)) * F.lit(5.0) / F.lit(9.0)).otherwise(v)
    return round2(converted)


def to_kg(value: Column, item_label: Column, number: Column | None = None) -> Column:
    v = to_number(value) if number is None else number
    return round2(F.when(F.lower(item_label).contains("lbs"), v * F.lit(0.453592)).otherwise(v))


def to_cm(value: Column, item_label: Column, number: Column | None = None) -> Column:
    v = to_number(value) if number is None else number
    return round2(F.when(F.lower(item_label).contains("cm"), v).otherwise(v * F.lit(2.54)))


def refill_flag(value: Column) -> Column:
    """1.0 for an abnormal capillary refill, 0.0 for a normal one, else null."""
    low = F.lower(value)
    return F.when(low.contains("abnormal"), F.lit(1.0)).when(low.contains("normal"), F.lit(0.0))


def standard_value(variable: Column, value: Column, valuenum: Column, item_label: Column,
                   spec: S.FeatureSpec = S.DEFAULT_SPEC, number: Column | None = None) -> Column:
    """The standardized numeric value of one chart reading, by its variable.

    ``number`` may pass ``to_number(value)`` computed once in an earlier projection.
    """
    gcs = list(spec.gcs_components)
    num = to_number(value) if number is None else number
    return (
        F.when(variable == S.CAPILLARY_REFILL, refill_flag(value))
        .when(variable.isin(gcs), valuenum.cast("double"))
        .when(variable == S.TEMPERATURE, to_celsius(value, item_label, num))
        .when(variable == S.WEIGHT, to_kg(value, item_label, num))
        .when(variable == S.HEIGHT, to_cm(value, item_label, num))
        .otherwise(num)
    )


def label_score(label: Column, feature: str, spec: S.FeatureSpec = S.DEFAULT_SPEC) -> Column:
    """Score of a coma-scale label: its vocabulary score, else the label read as a number."""
    scores = spec.label_scores.get(feature, {})
    if not scores:
        return to_number(label)
    mapping = F.create_map(*[x for k, v in scores.items() for x in (F.lit(k), F.lit(float(v)))])
    return F.coalesce(F.try_element_at(mapping, label), to_number(label))


def gcs_sum(parts: list[Column]) -> Column:
    """Sum of coma-scale parts, a missing part counting 0."""
    total = F.lit(0.0)
    for p in parts:
        total = total + F.coalesce(p.cast("double"), F.lit(0.0))
    return total
