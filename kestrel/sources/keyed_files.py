"""A sink that writes one text file per key and shows all of them at once.

Spark's partitioned write makes folders named ``column=value`` and moves each of
them on its own, which takes longest of all where there are many small keys. Here
the tasks write the files of their keys below a hidden folder beside the target.
When all tasks are done, that folder is renamed to the target. So readers see every
file or none, and a task that fails and runs again writes its files anew.
"""

from __future__ import annotations

import itertools
import posixpath
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

from pyarrow import fs
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage
from pyspark.sql.types import StructType

FILE = "part-00000"


def _store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path there."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


@dataclass
class Written(WriterCommitMessage):
    files: int


class KeyedFilesWriter(DataSourceWriter):
    def __init__(self, options: dict[str, str]):
        self.target, self.ending = options["path"].rstrip("/"), options.get("ending", "")
        parent, name = posixpath.split(self.target)
        self.hidden = f"{parent}/.{name}-{uuid.uuid4().hex}"

    def write(self, rows: Iterator[Row]) -> Written:
        store, root = _store(self.hidden)
        files = 0
        for folder, lines in itertools.groupby(rows, key=lambda row: row[0]):
            store.create_dir(f"{root}/{folder}")
            # A file gets its name once it is whole.
            unfinished = f"{root}/{folder}/.{uuid.uuid4().hex}"
            with store.open_output_stream(unfinished) as out:
                out.writelines(f"{line[1]}\n".encode() for line in lines)
            store.move(unfinished, f"{root}/{folder}/{FILE}{self.ending}")
            files += 1
        return Written(files)

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        store, root = _store(self.hidden)
        target = _store(self.target)[1]
        if store.get_file_info(target).type != fs.FileType.NotFound:
            self.abort(messages)
            raise FileExistsError(f"{self.target} exists")
        store.create_dir(root)
        store.move(root, target)

    def abort(self, messages: list[WriterCommitMessage | None]) -> None:
        store, root = _store(self.hidden)
        if store.get_file_info(root).type != fs.FileType.NotFound:
            store.delete_dir(root)


class KeyedFiles(DataSource):
    """Writes rows of (folder, line); those of one folder must come together, and in one task."""

    @classmethod
    def name(cls) -> str:
        return "keyed_files"

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceWriter:
        return KeyedFilesWriter(dict(self.options))


def write_json_per_key(df: DataFrame, path: str, folder: F.Column, order: list[str]) -> None:
    """Write the rows of each ``folder`` as one JSON Lines file at ``path/<folder>/``, sorted by ``order``.

    ``folder`` must not be null, and may have several levels. Null fields are
    omitted. Fails if ``path`` exists. Executors must reach the path through
    pyarrow: a shared disk, HDFS with its native library, S3 or Google Cloud Storage.
    """
    spark = df.sparkSession
    spark.dataSource.register(KeyedFiles)
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(target).toString()
    # An explicit number of partitions keeps adaptive execution from merging small ones into a single writer.
    writers = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    keyed = df.withColumn("_folder", folder).repartition(writers, "_folder").sortWithinPartitions("_folder", *order)
    lines = keyed.select("_folder", F.to_json(F.struct(*df.columns)).alias("line"))
    lines.write.format("keyed_files").mode("append").option("ending", ".json").save(target)
