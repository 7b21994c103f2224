"""Column expressions for tokenizing free text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    lit,
    lower,
    regexp_replace,
    split,
)

from milepost.functions import ColumnOrName


def extract_words(text: ColumnOrName) -> Column:
    """Split text into lowercase words (sequences of Unicode letters). Return an empty array for null."""
    normalized = lower(regexp_replace(coalesce(text, lit("")), r"\P{L}++", " "))
    return array_remove(split(normalized, " "), "")
