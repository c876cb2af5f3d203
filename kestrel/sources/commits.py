"""Exactly-once commits of table folders, for writers that can crash, repeat or race.

A writer first puts its rows in a folder with a new name inside the table, then
records that folder under the name of the commit. A record appears whole or not
at all, and each name can be taken once. Readers use recorded folders alone, so
what a failed writer leaves is never read and blocks nobody.
"""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_RECORDS = "_commits"


def _records(spark: SparkSession, table: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{table.rstrip('/')}/{_RECORDS}")
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def commit_names(spark: SparkSession, table: str) -> list[str]:
    """The names of all commits of a table, sorted."""
    path, store = _records(spark, table)
    names = [status.getPath().getName() for status in store.listStatus(path)] if store.exists(path) else []
    return sorted(name for name in names if not name.startswith("."))


def committed_folder(spark: SparkSession, table: str, name: str) -> str:
    """The full path of the folder recorded under commit ``name``."""
    path, store = _records(spark, table)
    jvm = spark.sparkContext._jvm
    stream = store.open(jvm.org.apache.hadoop.fs.Path(path, name))
    try:
        folder = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8")).readLine()
    finally:
        stream.close()
    return f"{table.rstrip('/')}/{folder}"


def commit_folder(spark: SparkSession, table: str, name: str, folder: str) -> bool:
    """Record ``folder``, a direct child of ``table``, as commit ``name``; False if that name is taken.

    The record is written aside and then moved to its name without replacing
    what is there, a step that file systems decide for one writer alone. (An
    object store needs a committer that can do the same.)
    """
    if not name or name.startswith(".") or "/" in name:
        raise ValueError(f"not a commit name: {name!r}")
    path, store = _records(spark, table)
    jvm = spark.sparkContext._jvm
    store.mkdirs(path)
    aside = store.makeQualified(jvm.org.apache.hadoop.fs.Path(path, f".{uuid.uuid4().hex}"))
    record = store.makeQualified(jvm.org.apache.hadoop.fs.Path(path, name))
    out = store.create(aside, False)
    out.write(bytearray(f"{folder}\n".encode()))
    out.close()
    try:
        if record.toUri().getScheme() == "file":
            # A hard link never replaces a file; Hadoop's local rename can.
            link = jvm.java.io.File(record.toUri().getPath()).toPath()
            jvm.java.nio.file.Files.createLink(link, jvm.java.io.File(aside.toUri().getPath()).toPath())
        else:
            options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
            jvm.org.apache.hadoop.fs.FileContext.getFileContext(record.toUri()).rename(aside, record, options)
        return True
    except Py4JJavaError as error:
        if "FileAlreadyExists" in error.java_exception.getClass().getName():
            return False
        raise
    finally:
        store.delete(aside, False)
