"""Structured Streaming jobs over the raw garment-image feed."""
