"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    isnull,
    lit,
    make_valid_utf8,
    struct,
    transform,
    xxhash64,
)

DOC_KEY_TYPE = "STRUCT<unnumbered: BOOLEAN, doc_id: BIGINT, digest: BIGINT>"


def doc_id() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")


def doc_text() -> Column:
    """Return `text` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce("text", lit(""))).alias("text")


def doc_key() -> Column:
    """Return a `doc` key that identifies and orders documents, even with null or duplicate ids."""
    # Match the type of stored keys so that joins need no cast and can reuse their partitioning.
    key = struct(isnull("doc_id"), doc_id(), xxhash64("text"))
    return key.cast(DOC_KEY_TYPE).alias("doc")


def pack_with_doc_key(docs: DataFrame) -> DataFrame:
    """Select the `doc` key and nest all columns in a `row` struct to avoid name collisions."""
    return docs.select(doc_key(), struct("*").alias("row"))


def dedup_by_doc_key(keyed_df: DataFrame) -> DataFrame:
    """Keep one row per `doc` key.

    Each task deduplicates locally before the shuffle, so frequent duplicates do not cause skew.
    Place any join on this key after this step so that it reuses the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy("doc").orderBy("doc"))
    return keyed_df.withColumn("copy", row_number).filter("copy = 1").drop("copy")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row even if it is used inside a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]
