"""Session settings and shared storage locations.

All jobs work in UTC: times are parsed without a zone as UTC and written as
UTC wall-clock text.  Jobs that keep state (models, stream checkpoints,
result tables) put it under the folder that the cluster names in
``spark.checkpoint.dir``; a local session without that setting gets a fresh
folder of its own.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC, which every job assumes."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state.

    Reads ``spark.checkpoint.dir``, which stays the same across application
    runs, so stream checkpoints and saved models are found again after a
    restart; failing that, the context's checkpoint folder.  Only a
    local-mode session may fall back to a new temporary folder; on a
    cluster a machine-local folder would not survive a lost executor, so an
    unset setting is an error there.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="talkback-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


#: Version of the layout of job folders; a new layout starts in fresh folders.
STATE_LAYOUT = "v4"


def state_root(spark: SparkSession) -> str:
    """Root of every folder the jobs keep under the shared folder."""
    return f"{shared_dir(spark)}/talkback/{STATE_LAYOUT}"


def job_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable folder for one job over one set of inputs."""
    key = hashlib.sha1("\x00".join(os.path.abspath(i) if "://" not in i else i for i in inputs).encode()).hexdigest()[:16]
    return f"{state_root(spark)}/{job}/{key}"


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def make_dir(spark: SparkSession, path: str) -> None:
    """Create folder ``path`` and those above it where absent."""
    fs, p = _fs_path(spark, path)
    fs.mkdirs(p)


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create (or replace) a small marker file."""
    fs, p = _fs_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def publish_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a new small file that readers see whole or not at all; an existing one is an error."""
    fs, p = _fs_path(spark, path)
    hidden = f"{p.getParent()}/.{p.getName()}-{uuid.uuid4().hex}"
    write_marker(spark, hidden, text)
    if fs.exists(p) or not fs.rename(_fs_path(spark, hidden)[1], p):
        raise FileExistsError(path)


def publish_dir(spark: SparkSession, source: str, path: str) -> bool:
    """Rename folder ``source`` to ``path``, which appears whole; False if ``path`` was there already."""
    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        return False
    fs.mkdirs(p.getParent())
    if not fs.rename(_fs_path(spark, source)[1], p):
        raise OSError(f"could not rename {source} to {path}")
    return True


def read_marker(spark: SparkSession, path: str) -> str | None:
    """Read a marker file written by :func:`write_marker`, or None."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the visible files of ``path`` (empty when it does not exist)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isFile() and s.getPath().getName()[0] not in "._")


def run_only(df) -> None:
    """Compute ``df`` and keep nothing.

    A micro-batch whose result is stored already must still run when it is
    retried, so that its stream's state is complete.
    """
    df.write.format("noop").mode("overwrite").save()


def materialize(df):
    """Write ``df`` once as a Parquet table in the shared folder and return it read back.

    This computes ``df`` exactly once (an RDD checkpoint would compute it
    twice unless cached), cuts lineage so a lost executor recomputes nothing
    upstream, and gives later stages a columnar, prunable table with real
    size statistics.  The tables live under ``talkback/v4/materialized`` in the
    shared folder, where a retention policy may clear old ones.
    """
    spark = df.sparkSession
    path = f"{state_root(spark)}/materialized/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
