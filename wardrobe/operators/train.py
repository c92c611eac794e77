"""Distributed training of the 784-128-10 ReLU classifier with Adam.

Mini-batch Adam is sequential, so the training set is cut into logical shards
(``pmod(xxhash64(image_id), shards)``) and trained with local updates and
periodic averaging:

1. Every shard starts a round from the same broadcast weights and Adam
   moments. Within a shard, rows are ordered by a hash of (image_id, epoch,
   seed), a fresh deterministic shuffle per epoch.
2. ``mapInArrow`` streams each shard's rows through mini-batch Adam, carrying
   leftover rows across Arrow batches. Each task adds up its shards'
   weights and moments multiplied by their row counts and emits that sum
   once, in fixed-size chunks, with its row count, loss sum, correct count
   and row-weighted steps: the shuffle carries one model per task, not one
   per shard.
3. A ``groupBy(chunk).applyInPandas`` divides the summed chunks by the total
   row count; the shared step count advances by the weighted mean of steps.
4. The averaged state and the epoch's totals are written to the state
   folder, partitioned by epoch, and read back to the driver (model-sized),
   so each round is computed once and a stopped run resumes from its last
   finished epoch. Each epoch starts from the checkpointed input and a fresh
   broadcast, so no lineage builds up.

With one shard this is exactly sequential mini-batch Adam. The training rows
never reach the driver: it only holds the 101,770 parameters and their
moments, a size fixed by the network.
"""

from __future__ import annotations

import hashlib
import math
from dataclasses import asdict, dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from wardrobe.operators.forward import features_matrix
from wardrobe.operators.model import CLASSES, HIDDEN, INPUTS, DenseModel
from wardrobe.session import ensure_checkpoint_dir, ship_package

N_W1 = HIDDEN * INPUTS
N_PARAMS = N_W1 + HIDDEN + CLASSES * HIDDEN + CLASSES
CHUNK = 4096
N_CHUNKS = math.ceil(N_PARAMS / CHUNK)
# Below these the numbers don't matter, and single-precision arithmetic on ever smaller ones is slow.
NEGLIGIBLE = 1e-12
SMALLEST_MOMENT = 1e-30


@dataclass(frozen=True)
class TrainConfig:
    """Hyper-parameters; the defaults are those of Adam (Kingma and Ba, 2015)."""

    epochs: int = 10
    batch_size: int = 32
    learning_rate: float = 1e-3
    beta1: float = 0.9
    beta2: float = 0.999
    epsilon: float = 1e-8
    seed: int = 0
    shards: int = 2  # trained side by side; 1 is sequential Adam
    rounds_per_epoch: int = 1


@dataclass
class TrainResult:
    model: DenseModel
    history: list = field(default_factory=list)  # (epoch, n, loss, accuracy)
    shards: int = 1


def split_params(flat: np.ndarray):
    """Views (w1, b1, w2, b2) into a flat parameter vector."""
    o = 0
    w1 = flat[o : o + N_W1].reshape(HIDDEN, INPUTS)
    o += N_W1
    b1 = flat[o : o + HIDDEN]
    o += HIDDEN
    w2 = flat[o : o + CLASSES * HIDDEN].reshape(CLASSES, HIDDEN)
    o += CLASSES * HIDDEN
    b2 = flat[o : o + CLASSES]
    return w1, b1, w2, b2


def flat_from_model(model: DenseModel) -> np.ndarray:
    return np.concatenate([model.w1.ravel(), model.b1, model.w2.ravel(), model.b2]).astype(np.float64)


def model_from_flat(flat: np.ndarray) -> DenseModel:
    w1, b1, w2, b2 = split_params(np.array(flat, dtype=np.float64, copy=True))
    return DenseModel(w1, b1, w2, b2)


def initial_params(seed: int) -> np.ndarray:
    """Glorot-uniform weights and zero biases (Glorot and Bengio, 2010)."""
    rng = np.random.default_rng(seed)
    flat = np.zeros(N_PARAMS)
    w1, _, w2, _ = split_params(flat)
    lim1 = math.sqrt(6.0 / (INPUTS + HIDDEN))
    lim2 = math.sqrt(6.0 / (HIDDEN + CLASSES))
    w1[:] = rng.uniform(-lim1, lim1, size=w1.shape)
    w2[:] = rng.uniform(-lim2, lim2, size=w2.shape)
    return flat


def loss_and_gradient(flat: np.ndarray, x: np.ndarray, y: np.ndarray, grad: np.ndarray):
    """Mean softmax cross-entropy of a batch, its gradient (into ``grad``),
    the loss sum and the number of correct predictions."""
    w1, b1, w2, b2 = split_params(flat)
    g1, gb1, g2, gb2 = split_params(grad)
    n = x.shape[0]
    z1 = x @ w1.T
    z1 += b1
    h = np.maximum(z1, 0.0)
    z2 = h @ w2.T + b2
    m = z2.max(axis=1, keepdims=True)
    e = np.exp(z2 - m)
    e[e < NEGLIGIBLE] = 0.0
    s = e.sum(axis=1, keepdims=True)
    rows = np.arange(n)
    losses = (m[:, 0] + np.log(s[:, 0])) - z2[rows, y]
    correct = int((z2.argmax(axis=1) == y).sum())
    dz2 = e / s
    dz2[rows, y] -= 1.0
    dz2 /= n
    np.matmul(dz2.T, h, out=g2)
    gb2[:] = dz2.sum(axis=0)
    dz1 = dz2 @ w2
    dz1 *= z1 > 0
    np.matmul(dz1.T, x, out=g1)
    gb1[:] = dz1.sum(axis=0)
    return float(losses.sum()), correct


class ShardTrainer:
    """Mini-batch Adam over the rows of one shard, fed in any slices."""

    def __init__(self, params, m, v, t, cfg: TrainConfig):
        self.p = params.copy()
        self.m = m.copy()
        self.v = v.copy()
        self.t = float(t)
        self.cfg = cfg
        self.grad = np.zeros_like(self.p)
        self.scratch = np.empty_like(self.p)
        self.buf_x: list[np.ndarray] = []
        self.buf_y: list[np.ndarray] = []
        self.buffered = 0
        self.n = 0
        self.steps = 0
        self.loss_sum = 0.0
        self.correct = 0

    def _step(self, x, y):
        c = self.cfg
        loss_sum, correct = loss_and_gradient(self.p, x, y, self.grad)
        self.loss_sum += loss_sum
        self.correct += correct
        self.n += x.shape[0]
        self.steps += 1
        self.t += 1.0
        g, scratch = self.grad, self.scratch
        np.multiply(g, 1.0 - c.beta1, out=scratch)
        scratch += SMALLEST_MOMENT
        self.m *= c.beta1
        self.m += scratch
        g *= g
        g *= 1.0 - c.beta2
        g += SMALLEST_MOMENT
        self.v *= c.beta2
        self.v += g
        # Both bias corrections are factors of the step, so they need no pass over the moments.
        root = math.sqrt(1.0 - c.beta2**self.t)
        np.sqrt(self.v, out=scratch)
        scratch += c.epsilon * root
        np.divide(self.m, scratch, out=scratch)
        scratch *= c.learning_rate * root / (1.0 - c.beta1**self.t)
        self.p -= scratch

    def feed(self, x: np.ndarray, y: np.ndarray):
        self.buf_x.append(x)
        self.buf_y.append(y)
        self.buffered += x.shape[0]
        b = self.cfg.batch_size
        if self.buffered < b:
            return
        xs = np.concatenate(self.buf_x)
        ys = np.concatenate(self.buf_y)
        full = (xs.shape[0] // b) * b
        for i in range(0, full, b):
            self._step(xs[i : i + b], ys[i : i + b])
        self.buf_x = [xs[full:].copy()]
        self.buf_y = [ys[full:].copy()]
        self.buffered = xs.shape[0] - full

    def finish(self):
        """Train on the last partial batch, as a final smaller step."""
        if self.buffered:
            self._step(np.concatenate(self.buf_x), np.concatenate(self.buf_y))
            self.buf_x, self.buf_y, self.buffered = [], [], 0


SHARD_OUTPUT = T.StructType(
    [
        T.StructField("shard", T.IntegerType()),
        T.StructField("chunk", T.IntegerType()),
        T.StructField("n", T.LongType()),
        T.StructField("steps", T.DoubleType()),
        T.StructField("loss_sum", T.DoubleType()),
        T.StructField("correct", T.LongType()),
        T.StructField("w", T.ArrayType(T.DoubleType())),
        T.StructField("m", T.ArrayType(T.DoubleType())),
        T.StructField("v", T.ArrayType(T.DoubleType())),
    ]
)

STATE = T.StructType(
    [
        T.StructField("chunk", T.IntegerType()),
        T.StructField("w", T.ArrayType(T.DoubleType())),
        T.StructField("m", T.ArrayType(T.DoubleType())),
        T.StructField("v", T.ArrayType(T.DoubleType())),
        T.StructField("t", T.DoubleType()),
        T.StructField("n", T.LongType()),
        T.StructField("loss_sum", T.DoubleType()),
        T.StructField("correct", T.LongType()),
    ]
)


ARROW_SHARD_OUTPUT = pa.schema(
    [
        ("shard", pa.int32()),
        ("chunk", pa.int32()),
        ("n", pa.int64()),
        ("steps", pa.float64()),
        ("loss_sum", pa.float64()),
        ("correct", pa.int64()),
        ("w", pa.list_(pa.float64())),
        ("m", pa.list_(pa.float64())),
        ("v", pa.list_(pa.float64())),
    ]
)


def _chunked(flat: np.ndarray) -> pa.Array:
    offsets = np.minimum(np.arange(0, (N_CHUNKS + 1) * CHUNK, CHUNK), N_PARAMS).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, type=pa.float64()))


class _PartitionSum:
    """Row-weighted sums of the shards trained by one task."""

    def __init__(self):
        self.w = np.zeros(N_PARAMS)
        self.m = np.zeros(N_PARAMS)
        self.v = np.zeros(N_PARAMS)
        self.n = 0
        self.steps = 0.0
        self.loss_sum = 0.0
        self.correct = 0
        self.first_shard = None

    def add(self, shard: int, tr: ShardTrainer):
        if tr.n == 0:
            return
        if self.first_shard is None:
            self.first_shard = shard
        self.w += tr.n * tr.p.astype(np.float64)
        self.m += tr.n * tr.m.astype(np.float64)
        self.v += tr.n * tr.v.astype(np.float64)
        self.n += tr.n
        self.steps += tr.n * tr.steps
        self.loss_sum += tr.loss_sum
        self.correct += tr.correct

    def batch(self, model: int) -> pa.RecordBatch:
        k = N_CHUNKS
        return pa.RecordBatch.from_arrays(
            [
                pa.array(np.full(k, self.first_shard, dtype=np.int32)),
                pa.array(np.arange(model * k, (model + 1) * k, dtype=np.int32)),
                pa.array(np.full(k, self.n, dtype=np.int64)),
                pa.array(np.full(k, self.steps)),
                pa.array(np.full(k, self.loss_sum)),
                pa.array(np.full(k, self.correct, dtype=np.int64)),
                _chunked(self.w),
                _chunked(self.m),
                _chunked(self.v),
            ],
            schema=ARROW_SHARD_OUTPUT,
        )


def _packed(batches):
    """Check labels and pixels once, and pack each image into bytes.

    A whole pixel takes one byte: every epoch reads, sorts and sends these rows again.
    """
    for rb in batches:
        labels = rb.column("label")
        if labels.null_count:
            raise ValueError("null label among training rows")
        y = labels.to_numpy(zero_copy_only=False)
        if len(y) and (y.min() < 0 or y.max() >= CLASSES):
            raise ValueError("label outside 0-9 among training rows")
        pixels = features_matrix(rb.column("x"), INPUTS)
        if len(y) and (pixels.min() < 0 or pixels.max() > 255):
            raise ValueError("pixel outside 0-255 among training rows")
        if pa.types.is_integer(rb.column("x").type.value_type):
            pixels = pixels.astype(np.uint8)
        width = INPUTS * pixels.itemsize
        ends = pa.array(np.arange(len(y) + 1, dtype=np.int32) * width)
        x = pa.Array.from_buffers(pa.binary(), len(y), [None, ends.buffers()[1], pa.py_buffer(pixels)])
        yield rb.set_column(rb.schema.get_field_index("x"), "x", x)


def scaled_pixels(packed: pa.Array, kind: type = np.float32) -> np.ndarray:
    """(rows, 784) packed pixels, divided by 255."""
    packed = packed.cast(pa.binary())
    if not len(packed):
        return np.zeros((0, INPUTS), kind)
    _, ends, data = packed.buffers()
    ends = np.frombuffer(ends, np.int32)[packed.offset : packed.offset + len(packed) + 1]
    whole = ends[1] - ends[0] == INPUTS
    pixels = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]].view(np.uint8 if whole else np.float64)
    return (pixels.reshape(-1, INPUTS) / kind(255)).astype(kind, copy=False)


def _train_partitions(bc, models: list[tuple[TrainConfig, int | None]]):
    """Train ``models`` (configuration, fold that it must not see) in one pass over (shard, label, x, fold).

    The broadcast holds their states. Training is in single precision, sums in double.
    """

    def run(batches):
        states = [(*(a.astype(np.float32) for a in arrays), t) for *arrays, t in bc.value]
        current, trainers = None, []
        totals = [_PartitionSum() for _ in models]

        def finish_shard():
            for total, trainer in zip(totals, trainers):
                trainer.finish()
                total.add(current, trainer)

        for rb in batches:
            shard = rb.column(0).to_numpy(zero_copy_only=False)
            y = rb.column(1).to_numpy(zero_copy_only=False).astype(np.int64)
            x = scaled_pixels(rb.column(2))
            fold = rb.column(3).to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero(np.diff(shard)) + 1
            for lo, hi in zip(np.r_[0, cuts], np.r_[cuts, len(shard)]):
                s = int(shard[lo])
                if s != current:
                    finish_shard()
                    current, trainers = s, [ShardTrainer(*state, cfg) for state, (cfg, _) in zip(states, models)]
                for trainer, (_, unseen) in zip(trainers, models):
                    rows = slice(lo, hi) if unseen is None else lo + np.flatnonzero(fold[lo:hi] != unseen)
                    trainer.feed(x[rows], y[rows])
        finish_shard()
        for model, total in enumerate(totals):
            if total.n:
                yield total.batch(model)

    return run


def _average(pdf: pd.DataFrame) -> pd.DataFrame:
    """Mean of one chunk over all shards, from the per-task row-weighted sums
    (tasks taken in a fixed order)."""
    pdf = pdf.sort_values("shard")
    total = float(pdf["n"].sum())
    out = {"chunk": [int(pdf["chunk"].iloc[0])]}
    for c in ("w", "m", "v"):
        out[c] = [np.stack(pdf[c].to_numpy()).sum(axis=0) / total]
    out["t"] = [float(pdf["steps"].sum()) / total]
    out["n"] = [int(total)]
    out["loss_sum"] = [float(pdf["loss_sum"].sum())]
    out["correct"] = [int(pdf["correct"].sum())]
    return pd.DataFrame(out)


def prepare_training_rows(spark: SparkSession, train: DataFrame, shards: int) -> DataFrame:
    """(shard, image_id, label, x = flattened pixels, packed), one shard to a partition.

    Every epoch sorts within partitions and needs no further shuffle. The
    reliable checkpoint makes every epoch reread the same rows even if an
    executor is lost.
    """
    ensure_checkpoint_dir(spark)
    ship_package(spark)
    sharded = train.select(
        F.pmod(F.xxhash64("image_id"), F.lit(shards)).cast("int").alias("shard"),
        "image_id",
        "label",
        F.flatten("image").alias("x"),
    )
    schema = T.StructType([f if f.name != "x" else T.StructField("x", T.BinaryType()) for f in sharded.schema])
    return sharded.mapInArrow(_packed, schema).repartitionById(shards, F.col("shard")).checkpoint(eager=True)


def run_state_dir(state_dir: str, prepared: DataFrame, cfg: TrainConfig) -> str:
    """The folder in ``state_dir`` for this configuration and these rows.

    The number of epochs does not count, so a finished run can be extended.
    """
    rows = prepared.agg(F.count(F.lit(1)), F.sum(F.xxhash64("image_id", "label", "x").cast("decimal(38,0)"))).first()
    settings = {k: v for k, v in asdict(cfg).items() if k != "epochs"}
    identity = hashlib.sha256(repr((settings, *rows)).encode()).hexdigest()
    return f"{state_dir}/run-{identity[:16]}"


def _read_state(spark: SparkSession, state_dir: str | None):
    if not state_dir:
        return None
    try:
        saved = spark.read.schema(T.StructType(STATE.fields + [T.StructField("epoch", T.IntegerType())])).parquet(
            state_dir
        )
        last = saved.agg(F.max("epoch")).first()[0]
    except AnalysisException:
        return None
    if last is None:
        return None
    history = (
        saved.where(F.col("chunk") == 0)
        .select("epoch", "n", "loss_sum", "correct")
        .orderBy("epoch")
        .collect()
    )
    return last, _collect_state(saved.where(F.col("epoch") == last)), history


def _collect_state(state: DataFrame):
    rows = sorted(state.select("chunk", "w", "m", "v", "t").collect(), key=lambda r: r["chunk"])
    w = np.concatenate([np.asarray(r["w"]) for r in rows])
    m = np.concatenate([np.asarray(r["m"]) for r in rows])
    v = np.concatenate([np.asarray(r["v"]) for r in rows])
    return w, m, v, float(rows[0]["t"])


def _write_and_read_state(spark: SparkSession, state_dir: str, epoch: int, averaged: DataFrame) -> list:
    """Write an epoch's averaged state from Spark and read it back."""
    (
        averaged.withColumn("epoch", F.lit(epoch))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("epoch")
        .parquet(state_dir)
    )
    try:
        return spark.read.schema(STATE).parquet(f"{state_dir}/epoch={epoch}").collect()
    except AnalysisException:
        return []


def _write_state(spark: SparkSession, state_dir: str, epoch: int, params, totals) -> None:
    """Write one epoch's state from driver-held parameters (model-sized);
    used when the epoch's last round drew no rows."""
    w, m, v, t = params
    n, loss_sum, correct = totals
    rows = [
        (c, w[c * CHUNK : (c + 1) * CHUNK].tolist(), m[c * CHUNK : (c + 1) * CHUNK].tolist(),
         v[c * CHUNK : (c + 1) * CHUNK].tolist(), float(t), int(n), float(loss_sum), int(correct))
        for c in range(N_CHUNKS)
    ]
    (
        spark.createDataFrame(rows, STATE)
        .withColumn("epoch", F.lit(epoch))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("epoch")
        .parquet(state_dir)
    )


def fit_classifier(
    spark: SparkSession,
    train: DataFrame,
    cfg: TrainConfig = TrainConfig(),
    state_dir: str | None = None,
    stop_after: int | None = None,
) -> TrainResult:
    """Train on (image_id, label, image) rows; resume from ``state_dir``.

    Only a run with the same rows and settings is resumed; any other starts anew.

    ``stop_after`` ends the run after that many epochs (a planned stop); the
    state folder then holds everything needed to continue.
    """
    shards = cfg.shards
    prepared = prepare_training_rows(spark, train, shards)
    if prepared.isEmpty():
        raise ValueError("empty training set")
    if state_dir:
        state_dir = run_state_dir(state_dir, prepared, cfg)

    resumed = _read_state(spark, state_dir)
    if resumed:
        start, (w, m, v, t), saved_hist = resumed
        history = [(r["epoch"], r["n"], r["loss_sum"] / r["n"], r["correct"] / r["n"]) for r in saved_hist]
    else:
        start, w, m, v, t, history = 0, initial_params(cfg.seed), np.zeros(N_PARAMS), np.zeros(N_PARAMS), 0.0, []

    last_epoch = cfg.epochs if stop_after is None else min(cfg.epochs, stop_after)
    for epoch in range(start + 1, last_epoch + 1):
        n_ep, loss_ep, correct_ep = 0, 0.0, 0
        for rnd in range(cfg.rounds_per_epoch):
            bc = spark.sparkContext.broadcast([(w, m, v, t)])
            order = F.xxhash64("image_id", F.lit(epoch), F.lit(cfg.seed))
            rows = prepared
            if cfg.rounds_per_epoch > 1:
                rows = rows.where(F.pmod(order, F.lit(cfg.rounds_per_epoch)) == rnd)
            trained = (
                rows.sortWithinPartitions("shard", order, "image_id")
                .select("shard", "label", "x", F.lit(0).alias("fold"))
                .mapInArrow(_train_partitions(bc, [(cfg, None)]), SHARD_OUTPUT)
            )
            # Absolute step count and running epoch totals go into the state.
            averaged = (
                trained.groupBy("chunk")
                .applyInPandas(_average, STATE)
                .withColumn("t", F.col("t") + F.lit(t))
                .withColumn("n", F.col("n") + F.lit(n_ep))
                .withColumn("loss_sum", F.col("loss_sum") + F.lit(loss_ep))
                .withColumn("correct", F.col("correct") + F.lit(correct_ep))
            )
            last_round = rnd == cfg.rounds_per_epoch - 1
            if state_dir and last_round:
                # Written once and read back, so the round is computed once.
                rows_out = _write_and_read_state(spark, state_dir, epoch, averaged)
            else:
                rows_out = averaged.collect()
            rows_out = sorted(rows_out, key=lambda r: r["chunk"])
            bc.unpersist()
            if not rows_out:  # a round that drew no rows leaves the state as it is
                if state_dir and last_round:
                    _write_state(spark, state_dir, epoch, (w, m, v, t), (n_ep, loss_ep, correct_ep))
                continue
            w = np.concatenate([np.asarray(r["w"]) for r in rows_out])
            m = np.concatenate([np.asarray(r["m"]) for r in rows_out])
            v = np.concatenate([np.asarray(r["v"]) for r in rows_out])
            head = rows_out[0]
            t, n_ep, loss_ep, correct_ep = float(head["t"]), int(head["n"]), float(head["loss_sum"]), int(head["correct"])
        history.append((epoch, n_ep, loss_ep / n_ep, correct_ep / n_ep))
    return TrainResult(model_from_flat(w), history, shards)
