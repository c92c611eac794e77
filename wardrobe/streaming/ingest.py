"""Streaming and batch upserts of raw images into the curated table.

Raw versions are upserted by image_id into a merge-on-read store; the
curated and quarantine tables are the validated latest versions. Because
"latest by ingested_at" is associative, the result equals a batch load of
the whole input however the input was cut into batches or restarts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardrobe import schemas
from wardrobe.operators import curate as cur
from wardrobe.session import fresh_work_dir
from wardrobe.sources.tables import read_garment_images
from wardrobe.streaming.source import image_stream, run_available, table_files_per_batch
from wardrobe.streaming.store import UpsertStore


def version_store(spark: SparkSession, root: str) -> UpsertStore:
    return UpsertStore(spark, f"{root}/versions", "image_id", "ingested_at", schemas.GARMENT_IMAGES)


def publish(spark: SparkSession, store: UpsertStore, root: str) -> DataFrame:
    """Write the curated and quarantine tables from the store; read back.

    Rows are validated before their latest version is chosen, so that the
    quarantine, which has no pixels, doesn't move any.
    """
    valid = cur.valid_images(store.current(cur.with_problem))
    quarantine = cur.quarantined_images(store.current(lambda rows: cur.with_problem(rows).drop("image")))
    curated_path, _ = cur.write_curated(valid, quarantine, root)
    return cur.read_curated(spark, curated_path)


def ingest_stream(spark: SparkSession, landing: str, root: str, files_per_batch: int | None = None,
                  compact_every: int = 20) -> None:
    """Consume every image file in ``landing`` not yet seen by the checkpoint,
    compacting the store every ``compact_every`` micro-batches."""
    store = version_store(spark, root)
    stream = image_stream(spark, landing, files_per_batch=files_per_batch)

    def upsert(df: DataFrame, batch_id: int) -> None:
        store.apply(df, batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            store.compact()

    run_available(
        stream.writeStream.foreachBatch(upsert).option("checkpointLocation", f"{root}/checkpoint")
    )


def ingest_images_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the raw table into the curated table, stopping and restarting
    once from the checkpoint; returns the curated table after all input."""
    root = fresh_work_dir(spark, "ingest_images_stream")
    files = table_files_per_batch(spark, tables_dir)
    ingest_stream(spark, tables_dir, root, files_per_batch=files)
    # A restart from the checkpoint must neither lose nor repeat a row.
    ingest_stream(spark, tables_dir, root, files_per_batch=files)
    return publish(spark, version_store(spark, root), root)


def upsert_curated_images(spark: SparkSession, tables_dir: str,
                          cutoff: dt.datetime = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc),
                          merge_points: tuple = (dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc),)) -> DataFrame:
    """Load rows ingested before ``cutoff``, then merge later rows in
    ingestion-time batches split at ``merge_points`` (the first batch is
    applied twice to show idempotence); equals a full reload."""
    root = fresh_work_dir(spark, "upsert_curated_images")
    store = version_store(spark, root)
    raw = read_garment_images(spark, tables_dir)
    ts = F.col("ingested_at")
    store.apply(raw.where(ts < F.lit(cutoff)), 0)
    publish(spark, store, root)
    bounds = [cutoff, *merge_points, None]
    for b, (lo, hi) in enumerate(zip(bounds[:-1], bounds[1:]), start=1):
        cond = ts >= F.lit(lo)
        if hi is not None:
            cond = cond & (ts < F.lit(hi))
        store.apply(raw.where(cond), b)
    store.apply(raw.where((ts >= F.lit(bounds[0])) & (ts < F.lit(bounds[1]))), 1)
    # Merges cost O(batch); the curated and quarantine tables are rewritten
    # once, after the last merge.
    return publish(spark, store, root)
