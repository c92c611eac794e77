"""``pyspark.ml`` stages: an Estimator that trains the classifier across the
cluster and the fitted Model that scores DataFrames and saves itself.

    clf = GarmentClassifier(seed=0)
    model = clf.fit(train_df)            # image_id, label, image (28x28, 0-255)
    scored = model.transform(test_df)    # + logits, probabilities, prediction, confidence
    model.write().overwrite().save(path)
    again = GarmentClassifierModel.load(path)

``PixelScaler`` and ``ImageFlattener`` expose the JVM-side scaling and
flattening expressions as Transformers for use in a ``Pipeline``.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardrobe.functions.pixels import MAX_PIXEL, flat_pixels, flat_scaled, scale_image
from wardrobe.functions.scoring import argmax, confidence, softmax
from wardrobe.operators import forward
from wardrobe.operators.model import DenseModel
from wardrobe.operators.train import TrainConfig, fit_classifier
from wardrobe.sources import model_store


class PixelScaler(Transformer, HasInputCol, HasOutputCol):
    """Divides every pixel of a 2-D image column by the constant 255."""

    @keyword_only
    def __init__(self, *, inputCol="image", outputCol="scaled"):
        super().__init__()
        self._setDefault(inputCol="image", outputCol="scaled")
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(self.getOutputCol(), scale_image(self.getInputCol()))


class ImageFlattener(Transformer, HasInputCol, HasOutputCol):
    """Row-major 784-value feature vector of a 2-D image column; with
    ``scale=True`` (the default) raw pixels are divided by 255 as well."""

    scale = Param(Params._dummy(), "scale", "divide raw pixels by 255", TypeConverters.toBoolean)

    @keyword_only
    def __init__(self, *, inputCol="image", outputCol="features", scale=True):
        super().__init__()
        self._setDefault(inputCol="image", outputCol="features", scale=True)
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        col = self.getInputCol()
        expr = flat_scaled(col) if self.getOrDefault(self.scale) else F.flatten(col)
        return dataset.withColumn(self.getOutputCol(), expr)


class _ClassifierParams(Params):
    idCol = Param(Params._dummy(), "idCol", "image id column", TypeConverters.toString)
    imageCol = Param(Params._dummy(), "imageCol", "28x28 pixel column (0-255)", TypeConverters.toString)
    labelCol = Param(Params._dummy(), "labelCol", "label column (0-9)", TypeConverters.toString)

    def __init__(self):
        super().__init__()
        self._setDefault(idCol="image_id", imageCol="image", labelCol="label")


class GarmentClassifier(Estimator, _ClassifierParams):
    """784-128-10 ReLU network trained with sharded Adam (see ``TrainConfig``)."""

    epochs = Param(Params._dummy(), "epochs", "passes over the data", TypeConverters.toInt)
    batchSize = Param(Params._dummy(), "batchSize", "mini-batch size", TypeConverters.toInt)
    learningRate = Param(Params._dummy(), "learningRate", "Adam step size", TypeConverters.toFloat)
    seed = Param(Params._dummy(), "seed", "initialisation and order seed", TypeConverters.toInt)
    shards = Param(Params._dummy(), "shards", "training shards", TypeConverters.toInt)
    stateDir = Param(Params._dummy(), "stateDir", "folder for resumable state ('' for none)", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, epochs=10, batchSize=32, learningRate=1e-3, seed=0, shards=TrainConfig.shards,
                 stateDir="", idCol="image_id", imageCol="image", labelCol="label"):
        super().__init__()
        self._setDefault(epochs=10, batchSize=32, learningRate=1e-3, seed=0, shards=TrainConfig.shards,
                         stateDir="")
        self._set(**self._input_kwargs)

    def config(self) -> TrainConfig:
        g = self.getOrDefault
        return TrainConfig(
            epochs=g(self.epochs),
            batch_size=g(self.batchSize),
            learning_rate=g(self.learningRate),
            seed=g(self.seed),
            shards=g(self.shards),
        )

    def _fit(self, dataset: DataFrame) -> "GarmentClassifierModel":
        g = self.getOrDefault
        rows = dataset.select(
            F.col(g(self.idCol)).alias("image_id"), F.col(g(self.labelCol)).alias("label"),
            F.col(g(self.imageCol)).alias("image"),
        )
        result = fit_classifier(dataset.sparkSession, rows, self.config(), state_dir=g(self.stateDir) or None)
        model = GarmentClassifierModel(result.model)
        model.history = result.history
        return self._copyValues(model)


class GarmentClassifierModel(Model, _ClassifierParams, MLWritable, MLReadable):
    """A fitted classifier; parameters are held on the driver (fixed size)."""

    def __init__(self, dense: DenseModel | None = None):
        super().__init__()
        self.dense = dense
        self.history: list = []

    def _transform(self, dataset: DataFrame) -> DataFrame:
        spark = dataset.sparkSession
        px = flat_pixels(self.getOrDefault(self.imageCol))
        out = dataset.withColumn("logits", forward.logits(spark, self.dense, px, scale=float(MAX_PIXEL)))
        out = out.withColumn("probabilities", softmax("logits"))
        return out.withColumn("prediction", argmax("probabilities")).withColumn(
            "confidence", confidence("probabilities")
        )

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader()


class _ModelWriter(MLWriter):
    def __init__(self, instance: GarmentClassifierModel):
        super().__init__()
        self.instance = instance

    def saveImpl(self, path: str) -> None:
        spark = SparkSession.getActiveSession()
        model_store.save_model(spark, self.instance.dense, path)


class _ModelReader(MLReader):
    def load(self, path: str) -> GarmentClassifierModel:
        spark = SparkSession.getActiveSession()
        return GarmentClassifierModel(model_store.load_saved_model(spark, path))
