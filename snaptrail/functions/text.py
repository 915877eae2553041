"""Text normalization."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    translate,
    trim,
)


def normalize_label(text: Column) -> Column:
    """Trim surrounding spaces and lowercase ASCII letters, leaving other characters unchanged."""
    return translate(trim(text), ascii_uppercase, ascii_lowercase)


def distinct_words(text: Column) -> Column:
    """Return the distinct lowercase alphabetic tokens in `text`, or an empty array for null."""
    lowercased = lower(coalesce(text, lit("")))
    return array_distinct(regexp_extract_all(lowercased, lit(r"[\p{L}\p{M}]+"), 0))
