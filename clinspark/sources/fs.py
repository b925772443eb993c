"""File-system helpers over Hadoop's FileSystem, so any Spark-readable URI works."""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fsys = _path(spark, path)
    return bool(fsys.exists(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a table folder holds the ``_SUCCESS`` marker of a finished write."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    p, fsys = _path(spark, path)
    if not fsys.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fsys.listStatus(p) if st.isDirectory())


RUN_PREFIX = "run-"


def new_run_dir(path: str) -> str:
    """A new, never used run folder under a table folder; run names sort by start time."""
    now = time.time_ns() // 1000
    stamp = time.strftime("%Y%m%d%H%M%S", time.gmtime(now // 1_000_000)) + f"{now % 1_000_000:06d}"
    return f"{path.rstrip('/')}/{RUN_PREFIX}{stamp}-{uuid.uuid4().hex[:8]}"


def latest_complete_run(spark: SparkSession, path: str) -> str | None:
    """The newest run folder of a table that holds a finished write, if any."""
    runs = [d for d in list_dirs(spark, path) if d.startswith(RUN_PREFIX)]
    for name in reversed(runs):
        run = f"{path.rstrip('/')}/{name}"
        if is_complete(spark, run):
            return run
    return None


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Write a short text file; under a name that starts with ``_``, table readers pass it over."""
    p, fsys = _path(spark, path)
    out = fsys.create(p, False)
    try:
        out.write(text.encode())
    finally:
        out.close()


def read_note(spark: SparkSession, path: str) -> str | None:
    """A file written by ``write_note``, or None if there is none."""
    p, fsys = _path(spark, path)
    if not fsys.exists(p):
        return None
    stream = fsys.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def files_state(spark: SparkSession, path: str) -> str:
    """A text that changes when a file under ``path`` is added, removed or written anew. No file is read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    one = F.xxhash64("path", "length", "modificationTime")
    return f"{path} {tuple(files.agg(F.count('*'), F.bit_xor(one), F.sum('length')).first())}"


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir`` or the context.

    Only a local-mode session (one machine, so any folder is shared) without
    one gets a fresh temporary folder; on a cluster a missing setting is an error,
    since a machine-local folder would not be visible to other executors.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if base:
        return base
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="clinspark-checkpoint-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def shared_scratch(spark: SparkSession, name: str) -> str:
    """A new folder under the cluster's shared checkpoint folder, for one run."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
