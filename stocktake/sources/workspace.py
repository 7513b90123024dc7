"""Shared working folders and atomic snapshot switching on any Hadoop file system.

Jobs that write (snapshots, CSV exports, converted grids, streaming sinks) place their
output under the folder the cluster names in ``spark.checkpoint.dir``, so every executor
sees it. Only when that setting is absent is a new folder below ``/tmp`` of Hadoop's default
file system registered instead, which on a cluster is the shared one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; one on the default file system only when it is unset."""
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get(_CHECKPOINT_KEY, None)
    if not configured:
        fs, path = _fs(spark, f"/tmp/stocktake-{uuid.uuid4().hex[:12]}")
        configured = fs.makeQualified(path).toString()
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(configured)
    return str(configured).rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never reused folder under the shared folder for one run's outputs."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hadoop_path.getFileSystem(conf), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text_file(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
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


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    fs, p = _fs(spark, src)
    return bool(fs.rename(p, spark.sparkContext._jvm.org.apache.hadoop.fs.Path(dst)))


def delete_own_path(spark: SparkSession, path: str) -> None:
    """Remove a folder this library created in the same run (never a caller's path)."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return [status.getPath().getName() for status in fs.listStatus(p)]


# A table root holds complete snapshots and a folder of numbered pointer files; the
# highest pointer names the current snapshot. Nothing is ever overwritten or deleted:
# switching adds a pointer, so a failed run leaves the previous snapshot current.
POINTERS = "_versions"


def versions(spark: SparkSession, root: str) -> list[int]:
    return sorted(int(n) for n in list_names(spark, f"{root}/{POINTERS}") if n.isdigit())


def current_snapshot(spark: SparkSession, root: str) -> str | None:
    """Path of the snapshot a table root currently points to, or None for a new table."""
    numbers = versions(spark, root)
    if not numbers:
        return None
    name = read_text_file(spark, f"{root}/{POINTERS}/{numbers[-1]:010d}").strip()
    return f"{root}/{name}"


def new_snapshot_path(spark: SparkSession, root: str) -> str:
    return f"{root}/snapshot-{uuid.uuid4().hex[:16]}"


def add_version(spark: SparkSession, root: str, number: int, text: str) -> None:
    """Add a pointer file, which makes what it names current.

    It is written under a hidden name and renamed to its number; where a rename is atomic and
    never replaces a file (HDFS, local disks), two concurrent runs cannot both win. Object
    stores do not promise this: run one writer at a time there.
    """
    pending, final = f"{root}/{POINTERS}/.pending-{uuid.uuid4().hex[:8]}", f"{root}/{POINTERS}/{number:010d}"
    write_text_file(spark, pending, text + "\n")
    if path_exists(spark, final) or not rename(spark, pending, final):
        raise OSError(f"could not add version {number} to {root}: another run switched first")


def switch_snapshot(spark: SparkSession, root: str, snapshot_path: str) -> None:
    """Make a completely written snapshot current."""
    name = snapshot_path.rstrip("/").rsplit("/", 1)[-1]
    if not path_exists(spark, f"{root}/{name}/_SUCCESS"):
        raise OSError(f"snapshot {name} is not completely written")
    add_version(spark, root, max(versions(spark, root), default=0) + 1, name)
