"""Text helpers that stay inside the JVM."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8_text(data: Column) -> Column:
    """Binary to string as UTF-8, each invalid byte sequence replaced by U+FFFD."""
    return F.make_valid_utf8(data.cast("string"))


def code_points(text: Column) -> Column:
    """Length of a string in Unicode code points."""
    return F.char_length(text)
