"""Versioned table folders on the cluster's shared file system.

A versioned table is a folder of complete Parquet snapshots, one per
version: ``<root>/v=<version>/``.  A snapshot is complete once Spark's
``_SUCCESS`` marker is present, so readers pick the newest complete version
and never see a half-written one.  Writers only ever overwrite their own
version folder, which makes a replayed write harmless and never touches the
snapshot being read.  Paths go through Hadoop's FileSystem API, so the same
code runs on local disks, HDFS or object stores.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_VERSION_PREFIX = "v="
_LOCAL_WORK_DIRS: dict[int, str] = {}


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create (or replace) a small text file, such as an ownership marker."""
    fs, p = _fs_and_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file under a temporary name and rename it into place."""
    tmp = f"{path}.tmp-{uuid.uuid4().hex}"
    write_text(spark, tmp, text)
    fs, p = _fs_and_path(spark, path)
    if fs.exists(p):
        fs.delete(p, False)
    _, tp = _fs_and_path(spark, tmp)
    if not fs.rename(tp, p):
        raise IOError(f"could not publish {path}")


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Full paths of the files directly under ``path``."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().toString() for s in fs.listStatus(p) if s.isFile()]


def set_modification_time(spark: SparkSession, path: str, epoch_millis: int) -> None:
    """Set a file's modification time (file stream sources take files oldest first)."""
    fs, p = _fs_and_path(spark, path)
    fs.setTimes(p, int(epoch_millis), -1)


def delete_path(spark: SparkSession, path: str) -> None:
    """Remove a folder this code wrote itself (callers never pass user paths)."""
    fs, p = _fs_and_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A fresh folder for tables a job writes, under the cluster's checkpoint folder.

    The shared folder comes from the session's ``spark.checkpoint.dir``.  Only
    when it is unset and Spark runs in local mode is a private temporary
    folder chosen (and set as the checkpoint folder), as in tests.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder for job tables")
        key = id(spark.sparkContext)
        if key not in _LOCAL_WORK_DIRS:
            _LOCAL_WORK_DIRS[key] = tempfile.mkdtemp(prefix="tillstream-")
            spark.sparkContext.setCheckpointDir(os.path.join(_LOCAL_WORK_DIRS[key], "rdd"))
        base = _LOCAL_WORK_DIRS[key]
    return "/".join([base.rstrip("/"), "tillstream", *parts, uuid.uuid4().hex])


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/{_VERSION_PREFIX}{int(version)}"


def is_complete(spark: SparkSession, root: str, version: int) -> bool:
    """Whether a version has finished writing."""
    return exists(spark, version_path(root, version) + "/_SUCCESS")


def complete_versions(spark: SparkSession, root: str) -> list[int]:
    """Versions under ``root`` whose snapshot finished writing, ascending."""
    out = []
    for name in list_children(spark, root):
        if name.startswith(_VERSION_PREFIX):
            try:
                v = int(name[len(_VERSION_PREFIX):])
            except ValueError:
                continue
            if is_complete(spark, root, v):
                out.append(v)
    return sorted(out)


def latest_version(spark: SparkSession, root: str, below: int | None = None) -> int | None:
    """Newest complete version, optionally strictly below ``below``."""
    names = (n[len(_VERSION_PREFIX):] for n in list_children(spark, root) if n.startswith(_VERSION_PREFIX))
    versions = sorted((int(n) for n in names if n.lstrip("-").isdigit()), reverse=True)
    return next((v for v in versions if (below is None or v < below) and is_complete(spark, root, v)), None)


def next_version(spark: SparkSession, root: str) -> int:
    """The number after the newest complete version; 0 for a new table."""
    newest = latest_version(spark, root)
    return 0 if newest is None else newest + 1


def write_version(
    df: DataFrame, root: str, version: int, partitions: int | None = None, partition_by: list[str] | None = None
) -> str:
    """Write ``df`` as version ``version`` of the table at ``root``; replaces only that version.

    ``partition_by`` lays the version out in folders by those columns, so
    readers filtering on them skip the other folders.
    """
    path = version_path(root, version)
    out = df.repartition(partitions) if partitions else df
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_version(spark: SparkSession, root: str, version: int, schema: StructType | None = None) -> DataFrame:
    """One version of a table; with its ``schema``, no job has to look it up in the files."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(version_path(root, version))


def read_latest(
    spark: SparkSession, root: str, below: int | None = None, schema: StructType | None = None
) -> DataFrame | None:
    """The newest complete snapshot of ``root`` (below ``below`` if given), or None."""
    v = latest_version(spark, root, below)
    return None if v is None else read_version(spark, root, v, schema)
