"""Result lines as text: written overwriting, read back one line per row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_lines(lines: DataFrame, path: str, column: str = "line") -> str:
    """Write one text line per row, replacing earlier content of the folder."""
    lines.select(column).write.mode("overwrite").text(path)
    return path


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a text folder, without line ends; leading spaces kept."""
    return spark.read.text(path).withColumnRenamed("value", "line")
