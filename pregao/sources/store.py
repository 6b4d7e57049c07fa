"""Writing and reading the tables a pipeline run produces, on any file system Spark can reach."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pregao.session import shared_dir


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "errorifexists") -> None:
    # Whole-table writes replace the folder; dynamic partition overwrite is
    # only for month refreshes, which say so explicitly.
    writer = df.write.mode(mode).option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def _file_system(spark: SparkSession, path: str):
    """Hadoop's file system of a path, and the path as it takes it."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def path_exists(spark: SparkSession, path: str) -> bool:
    files, target = _file_system(spark, path)
    return files.exists(target)


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Parquet write to the path finished (its _SUCCESS marker exists)."""
    return path_exists(spark, f"{path}/_SUCCESS")


def snapshot_key(spark: SparkSession, folder: str, names: list[str]) -> str:
    """A short key of the input tables' files: names, sizes and modification times."""
    h = hashlib.sha1(folder.encode())
    for name in names:
        files, target = _file_system(spark, f"{folder.rstrip('/')}/{name}.parquet")
        found, each = [], files.listFiles(target, True)
        while each.hasNext():
            status = each.next()
            found.append(f"{status.getPath()}:{status.getLen()}:{status.getModificationTime()}")
        h.update("\n".join(sorted(found)).encode())
    return h.hexdigest()[:16]


def built_once(spark: SparkSession, label: str, key: str, build: Callable[[str], None]) -> str:
    """The folder of the tables that `build(folder)` writes for one input snapshot, built on first use.

    Every build writes to a folder of its own under the shared folder and is
    published by a marker at its end. A folder that someone may be reading is
    never written again; when two sessions build at once, all later readers
    take the same one of the two.
    """
    root = f"{shared_dir(spark).rstrip('/')}/{label}-{key}"
    files, target = _file_system(spark, root)
    published = f"{root}/published"

    def first() -> str | None:
        marks = _file_system(spark, published)[1]
        names = sorted(s.getPath().getName() for s in files.listStatus(marks)) if files.exists(marks) else []
        return f"{root}/{names[0]}" if names else None

    if found := first():
        return found
    name = f"build-{uuid.uuid4().hex}"
    build(f"{root}/{name}")
    files.mkdirs(_file_system(spark, f"{published}/{name}")[1])
    return first() or f"{root}/{name}"
