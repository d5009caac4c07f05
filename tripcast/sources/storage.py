"""Stored tables: save/reload, and versioned tables updated by key.

A versioned table is a folder of immutable Parquet versions, each written
to a fresh attempt folder ``v<number>-<tag>``. An update writes the next
version from the latest one; readers take the highest complete version (an
attempt holding ``_SUCCESS``, the first one when a retry wrote two). A
retried update writes the same rows again, so it is harmless, and nothing
is ever deleted.
"""

from __future__ import annotations

import hashlib
import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_VERSION = re.compile(r"^v(\d{8})-[0-9a-f]{12}$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def has_files(spark: SparkSession, folder: str, name_glob: str) -> bool:
    """Whether ``folder`` holds a file whose name fits ``name_glob``."""
    fs, _, jvm = _fs(spark, folder)
    return bool(fs.globStatus(jvm.org.apache.hadoop.fs.Path(folder, name_glob)))


def folder_names(spark: SparkSession, folder: str) -> set[str]:
    """Names of all that lies in ``folder``."""
    fs, hpath, _ = _fs(spark, folder)
    return {status.getPath().getName() for status in fs.listStatus(hpath)}


def complete_versions(spark: SparkSession, root: str) -> dict[int, str]:
    """Version number -> folder of its first complete attempt under ``root``."""
    fs, hpath, jvm = _fs(spark, root)
    if not fs.exists(hpath):
        return {}
    found: dict[int, str] = {}
    for status in sorted(fs.listStatus(hpath), key=lambda st: st.getPath().getName()):
        name = status.getPath().getName()
        m = _VERSION.match(name)
        if m and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.setdefault(int(m.group(1)), f"{root.rstrip('/')}/{name}")
    return found


def versions(spark: SparkSession, root: str) -> list[int]:
    """Complete versions under ``root``, ascending."""
    return sorted(complete_versions(spark, root))


def version_path(spark: SparkSession, root: str, version: int) -> str:
    return complete_versions(spark, root)[version]


def read_latest(spark: SparkSession, root: str) -> DataFrame | None:
    found = complete_versions(spark, root)
    return spark.read.parquet(found[max(found)]) if found else None


def write_version(df: DataFrame, root: str, version: int) -> str:
    """Write ``version`` as a new attempt folder; earlier attempts are left as they are."""
    path = f"{root.rstrip('/')}/v{version:08d}-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(path)
    return path


def key_match(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    """Null-safe equality on every key column."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def upsert(current: DataFrame | None, changes: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``current`` whose key is not in ``changes``, plus all of ``changes``."""
    if current is None:
        return changes
    kept = current.join(changes.select(*keys), key_match(current, changes, keys), "left_anti")
    return kept.unionByName(changes.select(*current.columns))


def write_text_once(spark: SparkSession, path: str, text: str) -> bool:
    """Write one small text file on the shared file system unless it exists.

    The text goes to a uniquely named temporary file first and is renamed
    into place, so a reader sees the whole file or none. Returns False when
    the file was already there (it is left untouched).
    """
    fs, hpath, jvm = _fs(spark, path)
    if fs.exists(hpath):
        return False
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    return bool(fs.rename(tmp, hpath))


def read_text(spark: SparkSession, path: str) -> str | None:
    """Content of a small text file, or None when it does not exist."""
    fs, hpath, jvm = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def snapshot_key(spark: SparkSession, paths: list[str], settings: str = "") -> str:
    """A short key naming the current state of the files under ``paths`` and the ``settings`` of a job.

    Built from every file's path, length and modification time, so any
    rewrite of an input gives a new key without reading the data.
    """
    parts = [settings]
    for path in paths:
        fs, hpath, jvm = _fs(spark, path)
        if not fs.exists(hpath):
            parts.append(f"{path}:missing")
            continue
        files = fs.listFiles(hpath, True)
        while files.hasNext():
            st = files.next()
            parts.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(parts)).encode()).hexdigest()[:16]


def save_and_reload(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back in a separate session."""
    df.write.mode("errorifexists").parquet(path)
    return spark.newSession().read.parquet(path)
