"""Data quality checks for loads. Payloads are compared by fingerprint to avoid shuffling text."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from snaptrail.functions.rows import fingerprint
from snaptrail.operators.ledger import add_provenance
from snaptrail.operators.picking import get_payload_columns
from snaptrail.operators.snapshots import filter_by_snapshots
from snaptrail.schema import PROVENANCE_COLUMNS
from snaptrail.scratch import stash


def compute_load_quality(history: DataFrame) -> DataFrame:
    """Count each load's null keys, duplicates and future timestamps, which distort derived tables."""
    payload_hash = fingerprint(history, get_payload_columns(history))
    by_payload = history.groupBy(*PROVENANCE_COLUMNS, "id", payload_hash).agg(
        expr("count(*) AS row_count"),
        expr("count_if(domain IS NULL) AS null_domain_rows"),
        expr("count_if(greatest(updated_at, created_at) > snapshot_ts) AS future_rows"),
    )
    by_id = by_payload.groupBy(*PROVENANCE_COLUMNS, "id").agg(
        expr("count(*) AS payloads"),
        expr("sum(row_count) AS row_count"),
        expr("sum(null_domain_rows) AS null_domain_rows"),
        expr("sum(future_rows) AS future_rows"),
    )
    return by_id.groupBy(*PROVENANCE_COLUMNS).agg(
        expr("sum(row_count) AS row_count"),
        expr("sum(if(id IS NULL, row_count, 0)) AS null_id_rows"),
        expr("sum(null_domain_rows) AS null_domain_rows"),
        expr("count(id) AS id_count"),
        expr("sum(row_count - payloads) AS repeated_rows"),
        expr("count_if(id IS NOT NULL AND payloads > 1) AS conflicting_ids"),
        expr("sum(future_rows) AS future_rows"),
    )


def reconcile_loads(history: DataFrame, snapshot_rows: DataFrame) -> DataFrame:
    """Reconcile each load against its source export, if still available, counting duplicates.

    `missing_rows` counts source rows absent from the load, and `extra_rows` counts loaded rows
    absent from the source.
    """
    exported_hashes = snapshot_rows.select("snapshot_hash").distinct()
    loads = stash(
        history.select(*PROVENANCE_COLUMNS)
        .distinct()
        .join(exported_hashes, "snapshot_hash")
    )
    payload_hash = fingerprint(history, get_payload_columns(history)).alias("content")
    loaded = filter_by_snapshots(history, loads).select(
        *PROVENANCE_COLUMNS, payload_hash, lit(True).alias("is_loaded")
    )
    source = add_provenance(snapshot_rows.select("snapshot_hash", payload_hash), loads)
    return (
        loaded.unionByName(source.withColumn("is_loaded", lit(False)))
        .groupBy(*PROVENANCE_COLUMNS, "content")
        .agg(
            expr("count_if(is_loaded) AS held"),
            expr("count_if(NOT is_loaded) AS offered"),
        )
        .groupBy(*PROVENANCE_COLUMNS)
        .agg(
            expr("sum(held) AS history_rows"),
            expr("sum(offered) AS source_rows"),
            expr("sum(greatest(offered - held, 0)) AS missing_rows"),
            expr("sum(greatest(held - offered, 0)) AS extra_rows"),
        )
        .filter("source_rows > 0")
        .withColumn("is_equal", expr("missing_rows = 0 AND extra_rows = 0"))
    )
