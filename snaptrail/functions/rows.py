"""Expressions over multiple columns of a row."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, from_json, lit
from pyspark.sql.types import StructType


def all_not_null(columns: Sequence[str]) -> Column:
    """Return true if all `columns` are non-null. A composite key with a null part is invalid."""
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def fingerprint(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return a 32-byte SHA-256 hash of `columns`, to shuffle in place of the full values."""
    dtypes = dict(df.dtypes)
    parts = []
    for name in columns:
        if dtypes[name] == "timestamp_ntz":
            # xxhash64 is collision-free on a single 64-bit value and much cheaper than formatting.
            parts.append(f"if(`{name}` IS NULL, 'null', string(xxhash64(`{name}`)))")
        else:
            # The length prefix distinguishes null from empty strings and marks column boundaries.
            string_expr = f"CAST(`{name}` AS STRING)"
            parts += [
                f"ifnull(string(octet_length({string_expr})), 'null')",
                string_expr,
            ]
    # Make the result non-nullable so Spark does not recompute the hash for a null check.
    return expr(f"ifnull(unhex(sha2(concat_ws(':', {', '.join(parts)}), 256)), X'')")


def nulls_last_struct(columns: Sequence[str]) -> Column:
    """Return a struct with `columns` as named fields that sorts by them in order, nulls last."""
    fields = ", ".join(
        f"`{name}` IS NULL AS `{name} is null`, `{name}`" for name in columns
    )
    return expr(f"struct({fields})")


def collect_distinct_strings(df: DataFrame, *columns: str | Column) -> list[list[str]]:
    """Collect the distinct values of low-cardinality `columns` as sorted rows of strings.

    The result is suitable for storing in a commit log entry.
    """
    distinct_df = df.select(*columns).distinct()
    strings_df = distinct_df.select(
        [distinct_df[i].cast("string") for i in range(len(columns))]
    )
    return sorted(map(list, strings_df.collect()))


def create_df_from_strings(
    spark: SparkSession, string_rows: Iterable[Sequence[str]], schema: StructType
) -> DataFrame:
    """Create a DataFrame with `schema` from the output of `collect_distinct_strings`."""
    rows_array = from_json(lit(json.dumps(list(string_rows))), "ARRAY<ARRAY<STRING>>")
    df = spark.range(1, numPartitions=1).select(explode(rows_array).alias("texts"))
    return df.select(
        [df.texts[i].cast(f.dataType).alias(f.name) for i, f in enumerate(schema)]
    )
