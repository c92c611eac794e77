"""Poisson bootstrap: resample rows without moving them.

Drawing n of n rows with replacement gives each row a count that is nearly Poisson
with mean 1. Each row draws its counts for all resamples from a generator seeded with
its own id, so tasks need not know of each other and reruns agree. Only sums for each
resample leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def resampled_means(rows: DataFrame, measures: int, resamples: int, seed: int) -> DataFrame:
    """``resample, means``: the means of each row's ``values`` over every resample.

    ``rows`` has a unique ``id`` of 64 bits and ``values``, an array of ``measures``
    numbers. A resample that draws no row is left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, drawn = np.zeros((resamples, measures)), np.zeros(resamples)
        for batch in batches:
            ids = batch.column("id").to_numpy(zero_copy_only=False)
            values = batch.column("values").flatten().to_numpy(zero_copy_only=False).reshape(len(ids), measures)
            for low in range(0, len(ids), 256):
                part = ids[low : low + 256].astype(np.uint64).tolist()
                counts = np.stack([np.random.Generator(np.random.Philox(key=[i, seed])).poisson(1.0, resamples) for i in part])
                sums += counts.T @ values[low : low + 256]
                drawn += counts.sum(axis=0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(resamples, dtype=np.int32)), pa.array(drawn), pa.array(list(sums), pa.list_(pa.float64()))],
            names=["resample", "drawn", "sums"],
        )

    parts = rows.select("id", "values").mapInArrow(run, "resample int, drawn double, sums array<double>")
    means = F.array(*(F.try_divide(F.sum(F.get("sums", F.lit(i))), F.sum("drawn")) for i in range(measures)))
    return parts.groupBy("resample").agg(F.sum("drawn").alias("drawn"), means.alias("means")).where("drawn > 0").drop("drawn")
