"""File-system moves through Hadoop's FileSystem API, so any Spark file system works."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def make_dirs(spark: SparkSession, folder: str) -> None:
    fs, p = _fs(spark, folder)
    fs.mkdirs(p)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new file; an existing one is an error."""
    fs, p = _fs(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    """Rename ``src`` to ``dst``; False when ``dst`` already exists (nothing is replaced)."""
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    if fs.exists(d):
        return False
    return bool(fs.rename(s, d))


def single_part_file(spark: SparkSession, folder: str, suffix: str) -> str:
    names = [n for n in list_names(spark, folder) if n.startswith("part-") and n.endswith(suffix)]
    if len(names) != 1:
        raise RuntimeError(f"expected one part file in {folder}, found {len(names)}")
    return f"{folder}/{names[0]}"


def replace_file(spark: SparkSession, src: str, dst: str) -> None:
    """Move ``src`` over ``dst`` in one rename, so that readers see the old or the new file, never a partial one."""
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    if fs.getUri().getScheme() == "file":
        # Hadoop's local rename would leave a checksum file beside the target
        os.replace(s.toUri().getPath(), d.toUri().getPath())
        return
    context = spark.sparkContext._jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    rename = getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    context.rename(s, d, options)


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this job created earlier in the same run (a staging folder)."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)
