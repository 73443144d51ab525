"""The classifier's fixed class vocabulary and label columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six target classes in class-index order: index 0 is landscape_nature,
# index 5 is food. The order is fixed, not by frequency.
CLASSES = [
    "landscape_nature",
    "portrait_people",
    "urban_street",
    "animals",
    "travel_event",
    "food",
]
NUM_CLASSES = len(CLASSES)


def classes_array() -> Column:
    return F.array(*[F.lit(c) for c in CLASSES])


def is_known_label(name: Column) -> Column:
    """True when the text is exactly one of the six class names (case and spaces matter)."""
    return name.isin(CLASSES)


def encode_label(name: Column) -> Column:
    """Class name -> index 0..5, null for any other text."""
    pos = F.array_position(classes_array(), name)
    return F.when(pos > 0, (pos - 1).cast("int"))


def decode_label(index: Column) -> Column:
    """Class index 0..5 -> class name, null otherwise."""
    return F.get(classes_array(), index.cast("int"))


def image_name(photo_id: Column) -> Column:
    """File name of a photo's image: ``im<photo_id>.jpg`` (the id as a whole number)."""
    return F.concat(F.lit("im"), photo_id.cast("long").cast("string"), F.lit(".jpg"))
