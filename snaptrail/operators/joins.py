"""Join helpers that check row counts before broadcasting and use salting to handle skew."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from snaptrail.scratch import stash

# Thresholds sized for narrow tables of key and provenance columns.
BROADCAST_ROWS = 500_000
FILTER_VALUES = 1_000
NUM_SALTS = 1_024
NARROW_ROW_BYTES = 128
PAIRS_PER_SALT = 100_000


def union_all(parts: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns by name."""
    return reduce(lambda left, right: left.unionByName(right), parts)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a stored or materialized DataFrame if it is small enough."""
    return broadcast(df) if df.count() <= BROADCAST_ROWS else df


def filter_by_keys(df: DataFrame, keys_df: DataFrame, *columns: str) -> DataFrame:
    """Return rows of `df` whose values in `columns` also appear in `keys_df`.

    A small key set becomes one IN filter per column, which lets the scan skip whole snapshots but
    also matches other combinations of the same values. A large key set uses a semi join.
    """
    distinct_keys = keys_df.select(*columns).distinct()
    key_rows = distinct_keys.select(
        [col(name).cast("string") for name in columns]
    ).take(FILTER_VALUES + 1)
    if len(key_rows) > FILTER_VALUES:
        joined = df.join(
            broadcast_if_small(stash(distinct_keys)), list(columns), "left_semi"
        )
        return joined.select(*df.columns)
    for name in columns:
        data_type = df.schema[name].dataType
        df = df.filter(
            col(name).isin([lit(row[name]).cast(data_type) for row in key_rows])
        )
    return df


def join_skewed_lookup(
    df: DataFrame, lookup: DataFrame, key: str, table_rows: int, how: str = "inner"
) -> DataFrame:
    """Join `df`, which may be skewed on `key`, to a `lookup` table of at most `table_rows` rows.

    If the lookup is too large to broadcast, the join is salted. Each row's salt is a hash of its
    content, and a lookup row is replicated only to the salts that occur for its key, so rare keys
    are not inflated. In that case `df` is read twice and should be materialized.
    """
    if table_rows <= BROADCAST_ROWS:
        return df.join(broadcast(lookup), key, how)
    salted = df.withColumn("_salt", pmod(xxhash64(*df.columns), lit(NUM_SALTS)))
    salted_lookup = salted.select(key, "_salt").distinct().join(lookup, key)
    return salted.join(salted_lookup, [key, "_salt"], how).drop("_salt")


def estimate_narrow_row_count(df: DataFrame) -> int:
    """Estimate a materialized DataFrame's size in narrow rows, accounting for string lengths."""
    string_columns = [name for name, data_type in df.dtypes if data_type == "string"]
    bytes_sql = " + ".join(
        ["0L", *(f"ifnull(octet_length(`{name}`), 0)" for name in string_columns)]
    )
    return (
        df.selectExpr(f"sum(1 + ({bytes_sql}) DIV {NARROW_ROW_BYTES})").first()[0] or 0
    )


def join_many_to_many(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Join two materialized DataFrames in which a join key can have many rows on both sides.

    Adaptive query execution misses this skew because such a key's input is small. For each key
    with many output rows, the larger side is split across salts and the smaller side is replicated
    to every salt.
    """
    left, right = (side.withColumn("_key", struct(*on)) for side in (left, right))
    key_counts = left.groupBy("_key").agg(count("*").alias("m"))
    key_counts = key_counts.join(
        right.groupBy("_key").agg(count("*").alias("n")), "_key"
    )
    salt_count_sql = (
        f"least(greatest(m, n), ceil(double(m) * n / {PAIRS_PER_SALT})) AS _salts"
    )
    hot_keys = stash(
        key_counts.selectExpr("_key", salt_count_sql, "m >= n AS _deals_left").filter(
            "_salts > 1"
        )
    )
    n_hot_keys, n_salts = hot_keys.selectExpr("count(*)", "sum(_salts)").first()
    if not n_hot_keys:
        return left.drop("_key").join(right.drop("_key"), list(on))

    def add_salt(side: DataFrame, split_condition: str) -> DataFrame:
        row_salt = array(pmod(xxhash64(*side.columns), "_salts"))
        salts = when(expr(split_condition), row_salt).otherwise(
            expr("sequence(0, ifnull(_salts, 1) - 1)")
        )
        with_salt_counts = join_skewed_lookup(
            side, hot_keys, "_key", n_hot_keys, "left"
        )
        salted = with_salt_counts.select(
            *side.drop("_key").columns, explode(salts).alias("_salt")
        )
        shuffle_partitions = int(
            side.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return salted.repartition(
            max(shuffle_partitions, min(n_salts, NUM_SALTS)), *on, "_salt"
        )

    joined = add_salt(left, "_deals_left").join(
        add_salt(right, "NOT _deals_left"), [*on, "_salt"]
    )
    return joined.drop("_salt")
