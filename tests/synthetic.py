"""Small made-up tables for tests: learnable striped images and odd rows."""

import datetime as dt
import os

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

IMAGE_TYPE = pa.list_(pa.list_(pa.int16()))
T0 = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)


def striped_image(rng, label, stripe=60):
    """Noise plus ``stripe`` on a pattern chosen by the label (made up)."""
    r, c = np.meshgrid(np.arange(28), np.arange(28), indexing="ij")
    img = rng.integers(0, 256 - stripe, size=(28, 28)) + np.where((3 * r + c) % 10 == label, stripe, 0)
    return img.astype(int).tolist()


def image_rows(n, seed=0, start_id=1000, test_every=7):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        image_id = start_id + i
        label = int(rng.integers(0, 10))
        rows.append(
            {
                "image_id": image_id,
                "split": "test" if i % test_every == 0 else "train",
                "label": label,
                "image": striped_image(rng, label),
                "source": ["studio-a", "vendor-b", "archive"][i % 3],
                "file_name": f"made-up/{image_id}.png",
                "captured_at": T0 + dt.timedelta(hours=i),
                "ingested_at": T0 + dt.timedelta(hours=i, minutes=30),
            }
        )
    return rows


def write_images(folder, rows, name="garment_images.parquet"):
    os.makedirs(folder, exist_ok=True)
    schema = pa.schema(
        [
            ("image_id", pa.int64()),
            ("split", pa.string()),
            ("label", pa.int32()),
            ("image", IMAGE_TYPE),
            ("source", pa.string()),
            ("file_name", pa.string()),
            ("captured_at", pa.timestamp("us", tz="UTC")),
            ("ingested_at", pa.timestamp("us", tz="UTC")),
        ]
    )
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), os.path.join(folder, name))


def write_model(folder, models):
    """models: {model_id: list of (layer, unit, activation, bias, weights)}."""
    rows = [
        {"model_id": mid, "layer": l, "unit": u, "activation": a, "bias": b, "weights": w}
        for mid, units in models.items()
        for (l, u, a, b, w) in units
    ]
    schema = pa.schema(
        [
            ("model_id", pa.int64()),
            ("layer", pa.int32()),
            ("unit", pa.int32()),
            ("activation", pa.string()),
            ("bias", pa.float64()),
            ("weights", pa.list_(pa.float64())),
        ]
    )
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), os.path.join(folder, "model_weights.parquet"))


def write_runs(folder, runs):
    schema = pa.schema(
        [
            ("run_id", pa.int64()),
            ("model_id", pa.int64()),
            ("image_number", pa.string()),
            ("requester", pa.string()),
            ("submitted_at", pa.timestamp("us", tz="UTC")),
        ]
    )
    rows = [
        {"run_id": r, "model_id": m, "image_number": s, "requester": q, "submitted_at": T0}
        for r, m, s, q in runs
    ]
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), os.path.join(folder, "prediction_runs.parquet"))


def random_model_units(seed=0):
    rng = np.random.default_rng(seed)
    units = []
    for j in range(128):
        units.append((1, j, "relu", float(rng.normal(0, 0.1)), rng.normal(0, 0.05, 784).tolist()))
    for k in range(10):
        units.append((2, k, "linear", float(rng.normal(0, 0.1)), rng.normal(0, 0.2, 128).tolist()))
    return units
