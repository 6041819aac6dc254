"""Versioned table storage on any Hadoop-compatible file system.

A table is a folder. Each write goes to a fresh version folder
``<table>/_v/<version>``; once Spark has committed it, a small commit file
``<table>/_commits/<seq>`` naming that version is created (never
overwritten). Readers take the highest commit, so a table becomes visible
only after it is completely written, a failed write leaves the previous
version readable, and a plan that is still reading an older version is
never disturbed by a newer one.
"""

from __future__ import annotations

import hashlib
import json
import re
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

WAREHOUSE_CONF = "spark.yardstar.warehouse.dir"
# Version of the table layout; a change of table schemas takes a new one so
# merges never meet tables written with another schema.
LAYOUT_VERSION = "layout-3"


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def _child(spark: SparkSession, parent, name: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(parent, name)


def warehouse_root(spark: SparkSession, source_dir: str) -> str:
    """Folder holding the staging and warehouse tables loaded from ``source_dir``.

    The base is the session setting ``spark.yardstar.warehouse.dir``; without it,
    ``<spark.sql.warehouse.dir>/yardstar``. Each source folder gets its own
    sub-folder, so loads of different feeds never mix.
    """
    base = spark.conf.get(WAREHOUSE_CONF, None)
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/yardstar"
    src = source_dir.rstrip("/")
    tag = re.sub(r"[^A-Za-z0-9_.-]", "_", src.split("/")[-1]) or "root"
    digest = hashlib.sha1(src.encode()).hexdigest()[:10]
    return f"{base.rstrip('/')}/{LAYOUT_VERSION}/{tag}-{digest}"


def ensure_checkpoint_dir(spark: SparkSession, fallback_root: str) -> str:
    """Return the session's checkpoint folder, naming one under the
    warehouse when the cluster has not set ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or fallback_root.rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir()


# Folders that this process has made, each under a name no other process uses, and
# the commit files it has written.
_MADE: set[str] = set()


def new_folder(parent: str) -> str:
    """Name a folder for this run alone. Only such folders can be removed from."""
    return claim(f"{parent.rstrip('/')}/{int(time.time() * 1000):013d}-{uuid.uuid4().hex}")


def claim(folder: str) -> str:
    """Note that this process makes a folder, whose name no other process uses."""
    _MADE.add(folder)
    return folder


def made_here(path: str) -> bool:
    """Whether a path lies in a folder that this process has made."""
    return any(path == folder or path.startswith(folder + "/") for folder in _MADE)


def children(spark: SparkSession, folder: str) -> list[str]:
    """Paths in a folder, without their names' scheme where ``folder`` has none."""
    fs, base = _jvm_fs(spark, folder)
    if not fs.exists(base):
        return []
    return sorted(f"{folder.rstrip('/')}/{st.getPath().getName()}" for st in fs.listStatus(base))


def data_files(spark: SparkSession, folder: str) -> list[str]:
    return [path for path in children(spark, folder) if path.endswith(".parquet")]


def remove(spark: SparkSession, path: str) -> None:
    """Delete a file or folder that this process has made, and nothing else."""
    if not made_here(path):
        raise PermissionError(f"{path} was made by another run")
    fs, target = _jvm_fs(spark, path)
    fs.delete(target, True)


def _commits(spark: SparkSession, table_path: str) -> list[tuple[int, str]]:
    fs, base = _jvm_fs(spark, table_path)
    cdir = _child(spark, base, "_commits")
    if not fs.exists(cdir):
        return []
    out = []
    for st in fs.listStatus(cdir):
        name = st.getPath().getName()
        if name.isdigit():
            out.append((int(name), st.getPath().toString()))
    return sorted(out)


def _read_text(spark: SparkSession, path: str) -> str:
    fs, jpath = _jvm_fs(spark, path)
    stream = fs.open(jpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def _create_text(spark: SparkSession, path: str, text: str, alone: bool = False) -> None:
    """Create a file that must not exist yet. It is written under another name
    and renamed when complete, so a stopped writer leaves nothing that readers see.
    With ``alone``, no other process may be creating it, which local disks check slowly."""
    partial = f"{path}.{uuid.uuid4().hex}.partial"
    fs, jpath = _jvm_fs(spark, partial)
    out = fs.create(jpath, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    target = hadoop.Path(path)
    if alone:
        if fs.exists(target) or not fs.rename(jpath, target):
            raise FileExistsError(path)
        return
    options = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
    target = fs.makeQualified(target)
    context = hadoop.FileContext.getFileContext(target.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(fs.makeQualified(jpath), target, options)


def exists(spark: SparkSession, table_path: str) -> bool:
    return bool(_commits(spark, table_path))


def current_version(spark: SparkSession, table_path: str) -> dict | None:
    commits = _commits(spark, table_path)
    if not commits:
        return None
    return json.loads(_read_text(spark, commits[-1][1]))


def publish(df: DataFrame, table_path: str, partition_by: list[str] | None = None,
            meta: dict | None = None) -> str:
    """Write ``df`` as a new version of the table and make it current."""
    spark = df.sparkSession
    version = f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"
    target = f"{table_path.rstrip('/')}/_v/{version}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    record = {"version": version, "path": target, "partition_by": partition_by or [],
              "schema": df.schema.json()}
    if meta:
        record.update(meta)
    commit_record(spark, table_path, record)
    return target


def read(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the current version of a published table."""
    info = current_version(spark, table_path)
    if info is None:
        raise FileNotFoundError(f"no committed version of table {table_path}")
    # The stored schema keeps partition values such as "123" text.
    schema = StructType.fromJson(json.loads(info["schema"]))
    return spark.read.schema(schema).parquet(info["path"])


def commit_record(spark: SparkSession, path: str, record: dict) -> int:
    """Make ``record`` the current one of ``path`` (see :func:`current_version`) and
    return its number."""
    commits = _commits(spark, path)
    seq = commits[-1][0] + 1 if commits else 1
    file = record_path(path, seq)
    _create_text(spark, file, json.dumps(record))
    _MADE.add(file)
    return seq


def commit_records(spark: SparkSession, path: str, new: list[dict]) -> None:
    """Commit records one after the other, each of them current until the next. The first
    one fails if another process has committed meanwhile."""
    seq = commit_record(spark, path, new[0])
    for i, record in enumerate(new[1:], seq + 1):
        _create_text(spark, record_path(path, i), json.dumps(record), alone=True)
        _MADE.add(record_path(path, i))


def record_path(path: str, seq: int) -> str:
    return f"{path.rstrip('/')}/_commits/{seq:012d}"


def records(spark: SparkSession, path: str) -> dict[int, dict]:
    """All committed records of ``path`` by number, oldest first."""
    return {seq: json.loads(_read_text(spark, file)) for seq, file in _commits(spark, path)}
