"""The class dictionary: the label is the position of the name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Names of the ten garment classes, in label order 0-9.
CLASS_NAMES = (
    "T-shirt/top",
    "Trouser",
    "Pullover",
    "Dress",
    "Coat",
    "Sandal",
    "Shirt",
    "Sneaker",
    "Bag",
    "Ankle boot",
)

NUM_CLASSES = len(CLASS_NAMES)

CLASSES_SCHEMA = T.StructType(
    [T.StructField("label", T.IntegerType(), False), T.StructField("class_name", T.StringType(), False)]
)


def class_dictionary(spark: SparkSession) -> DataFrame:
    """Ten rows (label, class_name); independent of any data."""
    return spark.createDataFrame(list(enumerate(CLASS_NAMES)), CLASSES_SCHEMA)


def class_name(label: Column | str, what: str = "label") -> Column:
    """Name of a 0-9 label; any other value (null included) raises an error.

    A constant-array lookup, so naming a column costs no join at all.
    """
    label = F.col(label) if isinstance(label, str) else label
    names = F.array(*[F.lit(n) for n in CLASS_NAMES])
    return F.when(
        label.isNotNull() & (label >= 0) & (label < NUM_CLASSES), F.get(names, label)
    ).otherwise(
        F.raise_error(F.concat(F.lit(f"{what} outside 0-9: "), F.coalesce(label.cast("string"), F.lit("null"))))
    )
