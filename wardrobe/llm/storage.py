"""Tables and files that a job writes under the shared work folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from wardrobe.session import fresh_work_dir, table_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``folder``, which may hold one file or parts."""
    return spark.read.parquet(table_path(folder, name))


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new shared table and read it back.

    Later steps then survive lost executors without recomputing it, and Spark
    knows the table's true size when it picks a join.
    """
    path = fresh_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    return fs.FileSystem.from_uri(path)


@contextmanager
def published_file(path: str) -> Iterator:
    """An output stream whose file appears under ``path`` only once it is complete.

    A repeated task writes the same content under the same final name.
    """
    store, target = file_system(path)
    folder, _, name = target.rpartition("/")
    store.create_dir(folder, recursive=True)
    draft = f"{folder}/.{name}.{uuid.uuid4().hex}"
    with store.open_output_stream(draft, compression=None) as out:
        yield out
    store.move(draft, target)
