"""Pixel expressions: scaling, flattening, validation and per-image summaries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HEIGHT = 28
WIDTH = 28
NUM_PIXELS = HEIGHT * WIDTH
MAX_PIXEL = 255
SPLITS = ("train", "test")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def scale_image(image: Column | str) -> Column:
    """Divide every pixel by the constant 255, keeping the 2-D layout."""
    return F.transform(_col(image), lambda row: F.transform(row, lambda v: v.cast("double") / MAX_PIXEL))


def flat_pixels(image: Column | str) -> Column:
    """Row-major flattening of a 2-D image (pixels unchanged)."""
    return F.flatten(_col(image))


def flat_scaled(image: Column | str) -> Column:
    """Row-major 784-value feature vector of pixels divided by 255."""
    return F.transform(F.flatten(_col(image)), lambda v: v.cast("double") / MAX_PIXEL)


def normalised_split(split: Column | str) -> Column:
    """Split name trimmed of spaces and lower-cased."""
    return F.lower(F.trim(_col(split)))


def image_problem(split: Column | str, label: Column | str, image: Column | str) -> Column:
    """First failed validation rule of an image version, or null when valid.

    Rules in order: split, label, null_image, shape, null_pixel, pixel_range.
    """
    split, label, image = _col(split), _col(label), _col(image)
    s = normalised_split(split)
    # Shape is checked per row (28 lambda calls); pixel checks use native
    # array functions over the flattened image, with no per-pixel lambda.
    bad_shape = (F.size(image) != HEIGHT) | ~F.forall(
        image, lambda r: r.isNotNull() & (F.size(r) == WIDTH)
    )
    flat = F.flatten(image)
    # False only without nulls (and without -1), which spares almost every image the slow count.
    maybe_null = F.coalesce(F.array_contains(flat, F.lit(-1).cast("short")), F.lit(True))
    null_pixel = maybe_null & (F.size(F.array_compact(flat)) != NUM_PIXELS)
    out_of_range = (F.array_min(flat) < 0) | (F.array_max(flat) > MAX_PIXEL)
    return (
        F.when(split.isNull() | ~s.isin(*SPLITS), F.lit("split"))
        .when(label.isNull() | (label < 0) | (label > 9), F.lit("label"))
        .when(image.isNull(), F.lit("null_image"))
        .when(bad_shape, F.lit("shape"))
        .when(null_pixel, F.lit("null_pixel"))
        .when(out_of_range, F.lit("pixel_range"))
    )


def pixel_sum(image: Column | str) -> Column:
    return F.aggregate(F.flatten(_col(image)), F.lit(0).cast("long"), lambda acc, v: acc + v)


def brightness(image: Column | str) -> Column:
    """Mean of the 784 pixels divided by 255."""
    return pixel_sum(image).cast("double") / NUM_PIXELS / MAX_PIXEL


def ink_share(image: Column | str) -> Column:
    """Share of pixels above background (0)."""
    return F.size(F.filter(F.flatten(_col(image)), lambda v: v > 0)).cast("double") / NUM_PIXELS
