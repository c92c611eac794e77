"""Declared schemas of the tables the jobs read and write."""

from pyspark.sql import types as T

PIXEL = T.ShortType()  # ByteType is signed, so 0-255 needs a short

GARMENT_IMAGES = T.StructType(
    [
        T.StructField("image_id", T.LongType()),
        T.StructField("split", T.StringType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("image", T.ArrayType(T.ArrayType(PIXEL))),
        T.StructField("source", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("captured_at", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

MODEL_WEIGHTS = T.StructType(
    [
        T.StructField("model_id", T.LongType()),
        T.StructField("layer", T.IntegerType()),
        T.StructField("unit", T.IntegerType()),
        T.StructField("activation", T.StringType()),
        T.StructField("bias", T.DoubleType()),
        T.StructField("weights", T.ArrayType(T.DoubleType())),
    ]
)

PREDICTION_RUNS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("model_id", T.LongType()),
        T.StructField("image_number", T.StringType()),
        T.StructField("requester", T.StringType()),
        T.StructField("submitted_at", T.TimestampType()),
    ]
)

# One saved unit of a model, as written by the model store.
SAVED_UNIT = T.StructType(
    [f for f in MODEL_WEIGHTS.fields if f.name != "model_id"]
)

HOLDOUT = T.StructType(
    [
        T.StructField("row_idx", T.LongType()),
        T.StructField("image_id", T.LongType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("image", T.ArrayType(T.ArrayType(T.DoubleType()))),
    ]
)

CURATED_COLUMNS = ["image_id", "split", "label", "image", "source", "captured_at", "ingested_at"]
