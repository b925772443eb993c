"""Raw table scans: declared schemas, reading by column name, stored order.

Each raw table is one Parquet file ``<root>/<name>.parquet`` or a folder
``<root>/<name>`` of Parquet files. Columns are bound by name, whatever its case, and
cast to the declared types. A missing column that a job needs, or one whose type
cannot be read as declared, fails the scan with a clear error. Other declared
columns are null when the table lacks them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinspark.sources import fs

L, I, D, STR, TS = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType(), T.TimestampNTZType()

# Declared columns of each raw table, in stored column order.
SCHEMAS: dict[str, list[tuple[str, T.DataType]]] = {
    "patients": [("subject_id", L), ("gender", STR), ("anchor_age", I), ("anchor_year", I),
                 ("anchor_year_group", STR), ("dod", TS)],
    "admissions": [("subject_id", L), ("hadm_id", L), ("admittime", TS), ("dischtime", TS),
                   ("deathtime", TS), ("admission_type", STR), ("admission_location", STR),
                   ("discharge_location", STR), ("insurance", STR), ("edregtime", TS)],
    "icustays": [("subject_id", L), ("hadm_id", L), ("stay_id", L), ("first_careunit", STR),
                 ("last_careunit", STR), ("intime", TS), ("outtime", TS), ("los", D)],
    "chartevents": [("subject_id", L), ("hadm_id", L), ("stay_id", L), ("caregiver_id", L),
                    ("charttime", TS), ("storetime", TS), ("itemid", L), ("value", STR),
                    ("valuenum", D), ("valueuom", STR), ("warning", I)],
    "item_dictionary": [("itemid", L), ("variable", STR), ("item_label", STR)],
    "discharge": [("note_id", STR), ("subject_id", L), ("hadm_id", L), ("note_type", STR),
                  ("note_seq", I), ("charttime", TS), ("storetime", TS), ("text", STR)],
    "diagnoses_icd": [("subject_id", L), ("hadm_id", L), ("seq_num", I), ("icd_code", STR),
                      ("icd_version", I)],
    "procedures_icd": [("subject_id", L), ("hadm_id", L), ("seq_num", I), ("chartdate", TS),
                       ("icd_code", STR), ("icd_version", I)],
    "prescriptions": [("subject_id", L), ("hadm_id", L), ("pharmacy_id", L), ("starttime", TS),
                      ("stoptime", TS), ("drug_type", STR), ("drug", STR), ("gsn", STR),
                      ("ndc", STR), ("dose_val_rx", STR), ("dose_unit_rx", STR), ("route", STR)],
    "patients_iii": [("row_id", L), ("subject_id", L), ("gender", STR), ("dob", TS), ("dod", TS)],
    "admissions_iii": [("row_id", L), ("subject_id", L), ("hadm_id", L), ("admittime", TS),
                       ("dischtime", TS), ("deathtime", TS), ("admission_type", STR),
                       ("diagnosis", STR)],
    "noteevents": [("row_id", L), ("subject_id", L), ("hadm_id", L), ("chartdate", TS),
                   ("charttime", TS), ("storetime", TS), ("category", STR), ("description", STR),
                   ("cgid", L), ("iserror", I), ("text", STR)],
}

# Columns that the jobs can't do without.
REQUIRED: dict[str, set[str]] = {
    "patients": {"subject_id", "gender", "anchor_age", "dod"},
    "admissions": {"subject_id", "hadm_id", "admittime", "dischtime", "deathtime"},
    "icustays": {"subject_id", "hadm_id", "stay_id", "intime", "outtime", "los"},
    "chartevents": {"subject_id", "hadm_id", "stay_id", "charttime", "itemid", "value", "valuenum"},
    "item_dictionary": {"itemid", "variable", "item_label"},
    "discharge": {"subject_id", "hadm_id", "charttime", "text"},
    "diagnoses_icd": {"subject_id", "hadm_id"},
    "procedures_icd": {"subject_id", "hadm_id"},
    "prescriptions": {"subject_id", "hadm_id", "gsn"},
    "patients_iii": {"row_id", "subject_id", "gender", "dob", "dod"},
    "admissions_iii": {"row_id", "subject_id", "hadm_id", "admittime", "dischtime", "deathtime"},
    "noteevents": {"subject_id", "hadm_id", "chartdate", "charttime", "category", "iserror", "text"},
}

# Code tables, whose rows go to the cohort with every column, declared or not.
OPEN_TABLES = {"diagnoses_icd", "procedures_icd", "prescriptions"}

# Time columns whose text must parse: a bad value fails the scan instead of
# becoming null (bedside-note dates and times, chart times).
STRICT_TIMES = {"noteevents": {"chartdate", "charttime"}, "chartevents": {"charttime"}}

# Name of the stored-order column added by ``read_table(..., ordered=True)``.
SEQ = "_seq"
# Bits reserved for the row position inside one file when several files are ranked.
ROW_BITS = 40


class SchemaError(ValueError):
    """A raw table lacks a required column or holds one of an unreadable type."""


def schema_of(name: str) -> T.StructType:
    return T.StructType([T.StructField(c, t, True) for c, t in SCHEMAS[name]])


def table_path(root: str, name: str, spark: SparkSession | None = None) -> str:
    """``<root>/<name>.parquet`` when it exists, else the folder ``<root>/<name>``."""
    file_path = f"{root.rstrip('/')}/{name}.parquet"
    if spark is None or fs.exists(spark, file_path):
        return file_path
    return f"{root.rstrip('/')}/{name}"


def conform(df: DataFrame, name: str, columns: list[tuple[str, T.DataType]] | None = None,
            mapping: dict[str, str] | None = None, extra: bool | None = None) -> DataFrame:
    """The declared columns by name, cast to their declared types.

    Names match regardless of case and order; ``mapping`` gives the table's own names
    for declared columns that it calls otherwise. With ``extra`` (the default for code tables)
    undeclared columns follow as they are.
    """
    declared = columns if columns is not None else SCHEMAS[name]
    own = {c: h.lower() for c, h in (mapping or {}).items()}
    fields = {}
    for f in df.schema.fields:
        if f.name.lower() in fields:
            raise SchemaError(f"table {name!r} has the column {f.name!r} twice, apart from case")
        fields[f.name.lower()] = f
    required = {c for c, _ in declared if c in REQUIRED[name] or c in own}
    missing = sorted(c for c in required if own.get(c, c) not in fields)
    if missing:
        raise SchemaError(f"table {name!r} lacks required column(s) {missing}; it has {df.columns}")
    out = []
    for c, t in declared:
        field = fields.pop(own.get(c, c), None)
        if field is None:
            out.append(F.lit(None).cast(t).alias(c))
        elif field.dataType == t:
            out.append(_named(field.name).alias(c))
        elif not _castable(field.dataType, t):
            raise SchemaError(f"table {name!r} column {c!r} has type {field.dataType.simpleString()}, "
                              f"which cannot be read as {t.simpleString()}")
        else:
            out.append(_parse(_named(field.name), field.dataType, t, c in STRICT_TIMES.get(name, ())).alias(c))
    if extra is None:
        extra = name in OPEN_TABLES
    rest = [_named(f.name) for low, f in fields.items() if extra or low == SEQ]
    return df.select(*out, *rest)


def _named(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def _parse(col: Column, have: T.DataType, want: T.DataType, strict: bool) -> Column:
    """Cast to the declared type. Text that does not parse becomes null, except in
    strict time columns, where the ANSI cast raises an error."""
    if isinstance(have, T.StringType) and not strict:
        return col.try_cast(want)
    return col.cast(want)


def _castable(have: T.DataType, want: T.DataType) -> bool:
    atomic = (T.NumericType, T.StringType, T.TimestampType, T.TimestampNTZType, T.DateType,
              T.BooleanType)
    if not isinstance(have, atomic):
        return False
    if isinstance(want, (T.TimestampNTZType, T.TimestampType)):
        return isinstance(have, (T.TimestampType, T.TimestampNTZType, T.DateType, T.StringType))
    if isinstance(want, T.NumericType):
        return isinstance(have, (T.NumericType, T.StringType, T.BooleanType))
    return True


def read_table(spark: SparkSession, root: str, name: str, ordered: bool = False) -> DataFrame:
    """Scan a raw table by column name; with ``ordered`` add its stored order as ``_seq``."""
    path = table_path(root, name, spark)
    df = spark.read.parquet(path)
    if ordered:
        df = with_stored_order(df)
    return conform(df, name)


# Raw tables whose text fields may hold line breaks; their CSV files are read whole.
MULTILINE = {"discharge", "noteevents"}

# What stands for a missing value in a CSV export, besides an empty field.
MISSING = ("#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>",
           "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null")
# Columns in which some of these are real values: a coma-scale eye label is "None".
NOT_MISSING = {("chartevents", "value"): {"None"}}


def read_csv_table(spark: SparkSession, path: str, name: str, multi_line: bool | None = None,
                   ordered: bool = False, mapping: dict[str, str] | None = None, extra: bool | None = None) -> DataFrame:
    """Scan a CSV export with a header row, binding columns by header name.

    Every column is read as text, missing-value tokens become null, and declared columns are cast to
    their types; ``mapping`` and ``extra`` are as in ``conform``.
    Quoted fields may hold commas, doubled quotes and (with ``multi_line``,
    on by default for note tables) line breaks; leading and trailing spaces
    inside fields are kept. A multi-line file cannot be split, so it is read by
    one task per file. With ``ordered`` the stored order ``_seq`` is (file
    path, start of the file split, position of the row in its task), which
    follows the file however Spark packs the splits into tasks.
    """
    if multi_line is None:
        multi_line = name in MULTILINE
    df = (spark.read.option("header", True).option("escape", '"').option("multiLine", multi_line)
          .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
          .option("inferSchema", False).option("mode", "PERMISSIVE").csv(path))
    declared = {(mapping or {}).get(c, c).lower(): c for c, _ in SCHEMAS[name]}
    texts = []
    for c in df.columns:
        tokens = {"", *MISSING} - NOT_MISSING.get((name, declared.get(c.lower())), set())
        texts.append(F.when(~_named(c).isin(*sorted(tokens)), _named(c)).alias(c))
    if ordered:
        texts.append(F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                              F.monotonically_increasing_id().alias("row")).alias(SEQ))
    return conform(df.select(*texts), name, mapping=mapping, extra=extra)


def with_stored_order(df: DataFrame) -> DataFrame:
    """Add ``_seq``, a long that increases with the stored order of the rows.

    The order is the file path order, then the row position inside the file, as
    Parquet records it. It does not depend on how the scan is split into tasks.
    A one-file table uses the row position directly; a table of several files
    ranks its files through a broadcast of the file list, whose size is bounded
    by the number of files.
    """
    scanned = df.select("*", F.col("_metadata.file_path").alias("_file"),
                        F.col("_metadata.row_index").alias("_row"))
    if len(df.inputFiles()) <= 1:
        return scanned.withColumn(SEQ, F.col("_row")).drop("_file", "_row")
    files = scanned.select("_file").distinct()
    ranked = files.withColumn("_file_rank", F.row_number().over(Window.orderBy("_file")) - 1)
    joined = scanned.join(F.broadcast(ranked), "_file")
    seq = F.shiftleft(F.col("_file_rank").cast("long"), ROW_BITS) + F.col("_row")
    return joined.withColumn(SEQ, seq).drop("_file", "_row", "_file_rank")


def order_of(df: DataFrame, seq: str = SEQ) -> Column:
    return F.col(seq)


class RawTables:
    """Lazy access to the raw tables under one root folder, by column name.

    With ``fmt='csv'`` the tables are CSV exports at ``<root>/<name>.csv``, or
    at the relative paths given in ``paths`` (a file, folder or glob each). ``mappings`` gives,
    per table, the headers of columns that the export names otherwise. Tables in ``given`` are taken
    from there, such as an item dictionary with items of one's own.
    """

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet", paths: dict | None = None,
                 mappings: dict[str, dict[str, str]] | None = None, given: dict[str, DataFrame] | None = None):
        if fmt not in ("parquet", "csv"):
            raise ValueError(f"unknown format {fmt!r}")
        self.spark = spark
        self.root = root
        self.fmt = fmt
        self.paths = paths or {}
        self.mappings = mappings or {}
        self.given = given or {}

    def path(self, name: str) -> str:
        if self.fmt == "csv" or name in self.paths:
            return f"{self.root.rstrip('/')}/{self.paths.get(name, f'{name}.csv')}"
        return table_path(self.root, name, self.spark)

    def state(self, name: str) -> str:
        """A text that changes with the table: with its files, or with its rows if it is a small or a given one."""
        if name not in self.given and name != "item_dictionary":
            return f"{fs.files_state(self.spark, self.path(name))} {self.mappings.get(name)}"
        rows = self.read(name)
        # Equal rows cancel out in the first sum, but not in the second.
        one = F.xxhash64(*rows.columns)
        return f"{rows.columns} {tuple(rows.agg(F.count('*'), F.bit_xor(one), F.sum(F.pmod(one, F.lit(1 << 31)))).first())}"

    def read(self, name: str, ordered: bool = False) -> DataFrame:
        if name in self.given:
            if ordered and SEQ not in self.given[name].columns:
                raise SchemaError(f"table {name!r} is given without its stored order {SEQ!r}")
            return conform(self.given[name], name, mapping=self.mappings.get(name))
        if self.fmt == "csv":
            return read_csv_table(self.spark, self.path(name), name, ordered=ordered,
                                  mapping=self.mappings.get(name))
        if name in self.paths:
            df = self.spark.read.parquet(self.path(name))
            return conform(with_stored_order(df) if ordered else df, name, mapping=self.mappings.get(name))
        return read_table(self.spark, self.root, name, ordered=ordered)

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.read(name)
        raise AttributeError(name)
