"""wardrobe: labelled garment-image classification on Spark.

The package profiles, curates and scales 28x28 grayscale garment images held
in tables, trains a 784-128-10 ReLU classifier across a cluster, evaluates and
persists it, and scores whole tables into prediction reports.

Layout:

- ``sources``   readers and writers with declared schemas (raw images, saved
  models, prediction requests, holdout, reports).
- ``functions`` Column expressions (scaling, flattening, softmax, argmax,
  confidence, result lines, class names, position parsing).
- ``operators`` DataFrame operators (curation, dense positions, the Arrow
  forward pass, model checks, the distributed trainer, duplicates,
  neighbour searches).
- ``plans``     end-to-end jobs and reports over a folder of tables.
- ``streaming`` Structured Streaming jobs over the raw image feed.
- ``ml``        ``pyspark.ml`` stages: the classifier Estimator and Model,
  pixel scaling and flattening Transformers.

``python -m wardrobe <module.function> <tables_dir> [name=value ...]`` runs
one query from the shell.
"""

__all__ = ["CLASS_NAMES"]

from wardrobe.functions.classes import CLASS_NAMES
