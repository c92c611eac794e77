"""Column expressions: everything here runs inside the JVM, no Python UDFs."""

from wardrobe.functions.classes import CLASS_NAMES, class_dictionary, class_name
from wardrobe.functions.pixels import (
    brightness,
    flat_pixels,
    flat_scaled,
    image_problem,
    ink_share,
    scale_image,
)
from wardrobe.functions.positions import parse_position, parse_position_value
from wardrobe.functions.scoring import (
    argmax,
    confidence,
    result_line,
    row_cross_entropy,
    softmax,
)

__all__ = [
    "CLASS_NAMES",
    "argmax",
    "brightness",
    "class_dictionary",
    "class_name",
    "confidence",
    "flat_pixels",
    "flat_scaled",
    "image_problem",
    "ink_share",
    "parse_position",
    "parse_position_value",
    "result_line",
    "row_cross_entropy",
    "scale_image",
    "softmax",
]
