"""Text functions: note cleaning for language models and record ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clinspark import spec as S

# Unicode white space as Python's str.isspace() defines it, written for Java regex.
WHITESPACE = r"\t-\r\x1c-\x1f\x85\p{Z}"
# Word characters as Python's Unicode \w defines them: letters, numbers, underscore.
WORD = r"\p{L}\p{N}_"


def clean_text(col: Column) -> Column:
    """Normalise note text for language models.

    In order: null becomes ''; runs of three or more underscores are deleted;
    every character that is not a letter, digit, '_', white space or one of
    ``. , ! ? ;`` is deleted; the text is lower-cased; white-space runs become
    one space and the ends are trimmed; the de-identification header left
    behind by the placeholders is deleted.
    """
    t = F.coalesce(col.cast("string"), F.lit(""))
    t = F.regexp_replace(t, r"_{3,}", "")
    t = F.regexp_replace(t, rf"[^{WORD}{WHITESPACE}.,!?;]", "")
    t = F.lower(t)
    t = F.regexp_replace(t, rf"[{WHITESPACE}]+", " ")
    t = F.trim(t)
    return F.replace(t, F.lit(S.PLACEHOLDER_HEADER), F.lit(""))


def record_id(patient: Column, admission: Column) -> Column:
    """``<patient>_<admission>`` in decimal; null when either id is null."""
    return F.concat(patient.cast("string"), F.lit("_"), admission.cast("string"))


def word_count(text: Column) -> Column:
    """Number of space-separated words of cleaned text (0 for '')."""
    return F.when(text == "", F.lit(0)).otherwise(F.size(F.split(text, " ")))
