"""Readers and writers with declared schemas."""

from wardrobe.sources.tables import (
    read_garment_images,
    read_model_weights,
    read_prediction_runs,
)

__all__ = ["read_garment_images", "read_model_weights", "read_prediction_runs"]
