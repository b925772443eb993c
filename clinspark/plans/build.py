"""File-level builds: write the model-ready tables, reusing finished outputs.

``build_iv`` writes the ICU-system tables in the order ehr (stay labels, wide
chart table, daily panel), note (cleaned discharge notes), merge (panel and
notes) and icd (cohort code tables), whatever order the parts are given in.
Each output is a table folder whose path names its mode and window. Every
build writes a new run folder inside it (``run-<start time>-<id>``), and
Spark's committer writes the ``_SUCCESS`` marker only after the whole run
folder is written. The newest complete run is the table's current content. It
is reused if it was made from the same inputs and settings, which are noted beside it, and
unless ``overwrite`` is set. A rebuilt table is a new input to all that are made from it. A
stopped run (no marker) is ignored and built again in a fresh folder. Nothing is deleted; older runs stay
until their owner removes them. The merge is skipped with a warning
when the panel or the notes are missing, and the icd part fails when the
merged table is missing.

``build_iii`` writes the older system's first-day notes, admission
demographics and labelled note table, replacing earlier outputs.
"""

from __future__ import annotations

import hashlib
import warnings
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinspark import spec as S
from clinspark.operators.cohort import restrict_to_cohort
from clinspark.operators.summary import table_summary
from clinspark.plans import notes as N
from clinspark.plans import older
from clinspark.plans import panel as P
from clinspark.plans.chart import wide_chart_events, wide_chart_events_labels
from clinspark.plans.merge import chosen_features, ehr_note_merge
from clinspark.plans.stays import icu_stay_labels
from clinspark.sources import fs
from clinspark.sources.tables import SEQ, RawTables

PARTS = ("ehr", "note", "icd")
# File beside each table's data that tells what it was made from.
INPUTS = "_inputs"


class MissingInput(FileNotFoundError):
    """A build step needs a table that has not been built."""


class _Stages:
    def __init__(self, spark: SparkSession, overwrite: bool):
        self.spark = spark
        self.overwrite = overwrite
        self.done: list[tuple[str, str, int]] = []

    def stage(self, name: str, path: str, build: Callable[[], DataFrame], made_from: Sequence[object] = ()) -> DataFrame:
        """Build a table, or reuse it if its newest run was made from the same inputs and settings."""
        inputs = hashlib.sha256(repr(list(made_from)).encode()).hexdigest()
        current = None if self.overwrite else fs.latest_complete_run(self.spark, path)
        if current and fs.read_note(self.spark, f"{current}/{INPUTS}") != inputs:
            current = None
        reused = int(current is not None)
        if current is None:
            current = fs.new_run_dir(path)
            build().write.mode("errorifexists").parquet(current)
            fs.write_note(self.spark, f"{current}/{INPUTS}", inputs)
        self.done.append((name, current, reused))
        return self.spark.read.parquet(current)

    def report(self) -> DataFrame:
        parts = []
        for name, path, reused in self.done:
            s = table_summary(self.spark.read.parquet(path))
            parts.append(s.select(F.lit(name).alias("table"), F.col("rows").cast("long"),
                                  F.col("patients").cast("long"), F.col("admissions").cast("long"),
                                  F.lit(reused).cast("int").alias("reused")))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The current (newest complete) content of a built table folder."""
    run = fs.latest_complete_run(spark, path)
    if run is None:
        raise MissingInput(f"no complete output at {path}")
    return spark.read.parquet(run)


def iv_paths(out: str, one_hot: bool = False, max_window: int = S.DEFAULT_MAX_WINDOW) -> dict[str, str]:
    """Table folder of each output; mode and window are part of the path."""
    mode = "onehot" if one_hot else "numeric"
    events = "labels" if one_hot else "numeric"
    merged = f"{out}/merged-{mode}-w{max_window}"
    return {
        "stays": f"{out}/stays",
        "events": f"{out}/events-{events}",
        "panel": f"{out}/panel-{mode}-w{max_window}",
        "notes": f"{out}/notes",
        "merged": merged,
        "diagnoses": f"{merged}-cohort/diagnoses_icd",
        "procedures": f"{merged}-cohort/procedures_icd",
        "prescriptions": f"{merged}-cohort/prescriptions",
    }


def build_iv(spark: SparkSession, root: str, out: str, parts: Sequence[str] = PARTS, merge: bool = True,
             one_hot: bool = False, max_window: int = S.DEFAULT_MAX_WINDOW, overwrite: bool = False,
             spec: S.FeatureSpec = S.DEFAULT_SPEC, tables: RawTables | None = None,
             features: Sequence[str] | None = None) -> DataFrame:
    """Build the chosen ICU-system parts; returns one row per table written or reused.

    Run again, it rebuilds the tables whose inputs or settings changed, and all that are made from them.
    ``features`` names the panel's features, or in one-hot mode also indicators, that go to the merged
    table (default: all).

    ``tables`` reads the raw tables (default: Parquet under ``root``; pass
    ``RawTables(spark, root, fmt='csv')`` for CSV exports).
    """
    unknown = set(parts) - set(PARTS)
    if unknown:
        raise ValueError(f"unknown parts {sorted(unknown)}; choose from {PARTS}")
    t = tables or RawTables(spark, root)
    paths = iv_paths(out, one_hot, max_window)
    st = _Stages(spark, overwrite)

    current = lambda name: fs.latest_complete_run(spark, paths[name])
    if "ehr" in parts:
        stays = st.stage("stays", paths["stays"], lambda: icu_stay_labels(t.icustays, t.admissions, t.patients),
                         [t.state(x) for x in ("icustays", "admissions", "patients")])
        wide_fn = wide_chart_events_labels if one_hot else wide_chart_events
        events = st.stage("events", paths["events"],
                          lambda: wide_fn(t.read("chartevents", ordered=True), t.item_dictionary, spec),
                          [t.state("chartevents"), t.state("item_dictionary"), spec])

        def panel_build():
            p = P.daily_panel(stays, events, spec, max_window, label_mode=one_hot)
            return P.one_hot_panel(p, spec) if one_hot else p
        st.stage("panel", paths["panel"], panel_build, [current("stays"), current("events"), spec, max_window])

    if "note" in parts:
        st.stage("notes", paths["notes"],
                 lambda: N.discharge_notes_clean(t.read("discharge", ordered=True), keep=(SEQ,))
                 .orderBy(F.col("PatientID").asc_nulls_last(), F.col("RecordTime").asc_nulls_last()), [t.state("discharge")])

    if merge:
        if not (current("panel") and current("notes")):
            warnings.warn("the merge needs both the daily panel and the note table; skipping the merge",
                          RuntimeWarning, stacklevel=2)
        else:
            panel = read_current(spark, paths["panel"])
            note_table = read_current(spark, paths["notes"])
            panel, feats = chosen_features(panel, features)
            st.stage("merged", paths["merged"],
                     lambda: ehr_note_merge(panel, note_table, feats).orderBy("RecordID", "RecordTime"),
                     [current("panel"), current("notes"), feats])

    if "icd" in parts:
        if not current("merged"):
            raise MissingInput(f"the cohort tables need the merged table at {paths['merged']}; "
                               "build it first with merge=True")
        cohort = read_current(spark, paths["merged"]).select(*P.KEYS).distinct()
        for name, table in (("diagnoses", "diagnoses_icd"), ("procedures", "procedures_icd"),
                            ("prescriptions", "prescriptions")):
            st.stage(name, paths[name], lambda table=table: restrict_to_cohort(t.read(table), cohort), [current("merged"), t.state(table)])

    if not st.done:
        return spark.createDataFrame([], "table string, rows bigint, patients bigint, admissions bigint, reused int")
    return st.report()


def build_iv_run_job(spark: SparkSession, root: str) -> DataFrame:
    """Full build of the ICU-system tables into a fresh folder under the checkpoint folder."""
    return build_iv(spark, root, fs.shared_scratch(spark, "build-iv"))


def build_iii(spark: SparkSession, root: str, out: str, tables: RawTables | None = None) -> DataFrame:
    """Write the older system's first-day notes, demographics and labelled notes.

    Every call builds new runs, which become the tables' current content.
    """
    t = tables or RawTables(spark, root)
    st = _Stages(spark, overwrite=True)
    first = st.stage("first_day_notes", f"{out}/first_day_notes",
                     lambda: older.first_day_notes(t.read("noteevents", ordered=True)))
    demo = st.stage("admission_demographics", f"{out}/admission_demographics",
                    lambda: older.admission_demographics(t.read("admissions_iii", ordered=True),
                                                         t.read("patients_iii", ordered=True)))
    st.stage("note_labels", f"{out}/note_labels", lambda: older.note_labels(demo, first))
    return st.report()


def build_iii_run_job(spark: SparkSession, root: str) -> DataFrame:
    """Older-system build into a fresh folder under the checkpoint folder."""
    return build_iii(spark, root, fs.shared_scratch(spark, "build-iii"))
