"""Dense 0-based positions of rows ordered by a unique key.

A global ``row_number()`` would pull every row into one task. Instead the keys
alone are range-partitioned and sorted, each partition numbers its rows
locally, and partition offsets (one number per partition, so bounded by the
partition count) are added. The keyed positions are checkpointed so they are
stable, then joined back to the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardrobe.session import ensure_checkpoint_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def dense_positions(spark: SparkSession, keys: DataFrame, key: str, name: str = "row_idx",
                    partitions: int | None = None) -> DataFrame:
    """(key, name) with name the 0-based rank of key ascending; keys unique."""
    ensure_checkpoint_dir(spark)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        keys.select(key)
        .repartitionByRange(parts, key)
        .sortWithinPartitions(key)
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("_mid"), _LOCAL_BITS)
    counts = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the number of keys in earlier partitions.
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, ["_off"])
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    return (
        ordered.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .select(key, (F.col("_off") + local).cast("long").alias(name))
    )
