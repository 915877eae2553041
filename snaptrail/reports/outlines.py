"""Projections of the stored standard tables to a common schema, so one report can cover them all."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, count_if, lit

from snaptrail.operators.joins import union_all
from snaptrail.sources.warehouse import Warehouse

# The (timestamp, flag) columns to project from each standard table.
TIME_AND_FLAG_COLUMNS = {
    "entity_lifecycle": ("last_seen", "exists_in_latest"),
    "daily_diff": ("day", "is_added"),
    "weekly_diff": ("week", "is_added"),
    "monthly_diff": ("month", "is_added"),
}


def project_table(warehouse: Warehouse, table_name: str) -> DataFrame:
    """Select `table_name`, `row_ts`, `id` and `flag`. Return no rows if the table does not exist."""
    table = warehouse.table(table_name)
    if not table.exists():
        return warehouse.spark.sql(
            "SELECT '' AS table_name, CAST(NULL AS TIMESTAMP_NTZ) AS row_ts, '' AS id, true AS flag"
        ).limit(0)
    time_column, flag_column = TIME_AND_FLAG_COLUMNS[table_name]
    select_exprs = [
        f"'{table_name}' AS table_name",
        f"{time_column} AS row_ts",
        "id",
        f"{flag_column} AS flag",
    ]
    return table.read().selectExpr(*select_exprs)


def project_all_tables(warehouse: Warehouse) -> DataFrame:
    return union_all(project_table(warehouse, name) for name in TIME_AND_FLAG_COLUMNS)


def summarize_rows(table_name: str, df: DataFrame) -> DataFrame:
    """Return a single row with the counts of rows, distinct ids and true flags in `df`."""
    return df.select(
        lit(table_name).alias("table_name"),
        count("*").alias("row_count"),
        count_distinct("id").alias("id_count"),
        count_if("flag").alias("true_count"),
    )


def summarize_all_tables(warehouse: Warehouse) -> DataFrame:
    return union_all(
        summarize_rows(name, project_table(warehouse, name))
        for name in TIME_AND_FLAG_COLUMNS
    )
