"""Read the service's snapshot listings from a catalog table or saved JSON API responses."""

import logging
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode_outer, max_by, posexplode, struct, when

from snaptrail.functions.json_values import (
    get_json_array,
    get_json_value,
    parse_json_objects,
)
from snaptrail.sources.table import Table

log = logging.getLogger(__name__)

_IDS_PER_LOG_LINE = 50

CATALOG_SCHEMA = "snapshot_hash STRING, created STRING, tag_list STRUCT<nodes: ARRAY<STRUCT<tag: STRING>>>"
RESPONSE_SCHEMA = "response_id BIGINT, fetched_at TIMESTAMP_NTZ, body STRING"

# The JSON path of the snapshot array in a response, and the schema of its elements.
NODES_PATH = "$.data.images.nodes"
TAGS_FIELD = "tagsByNamespaceAndRepositoryAndImageHash"
NODE_SCHEMA = f"""STRUCT<
    created: STRING,
    imageHash: STRING,
    {TAGS_FIELD}: STRUCT<nodes: ARRAY<STRUCT<tag: STRING>>>
>"""


class NoUsableListingError(ValueError):
    """Raised when every saved response is an error, truncated or not a listing."""


def catalog_entries(catalog_df: DataFrame) -> DataFrame:
    """Select the catalog entries from a DataFrame that matches `CATALOG_SCHEMA`."""
    return catalog_df.select(
        "snapshot_hash", "created", col("tag_list.nodes.tag").alias("tags")
    )


def read_response_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one JSON response per file as `RESPONSE_SCHEMA`, with its mtime as `fetched_at`."""
    return spark.read.text(path, wholetext=True).selectExpr(
        "xxhash64(_metadata.file_path) AS response_id",
        "convert_timezone('UTC', _metadata.file_modification_time) AS fetched_at",
        "value AS body",
    )


def parse_responses(responses_df: DataFrame) -> DataFrame:
    """Parse each response's `body` into a `nodes` array, which is null for invalid responses.

    A response that reports errors may list only some snapshots, so it is rejected entirely.
    """
    parsed_body = col("answer")
    nodes = when(
        get_json_value(parsed_body, "$.errors").isNull(),
        get_json_array(parsed_body, NODES_PATH, NODE_SCHEMA),
    )
    return parse_json_objects(responses_df, answer="body").select(
        "response_id", "fetched_at", nodes.alias("nodes")
    )


def extract_catalog_entries(responses_df: DataFrame) -> DataFrame:
    """Explode valid responses to entries with `response_id`, `fetched_at` and 1-based `node_no`."""
    return (
        parse_responses(responses_df)
        .select(
            "response_id", "fetched_at", posexplode("nodes").alias("position", "node")
        )
        .selectExpr(
            "response_id",
            "fetched_at",
            "position + 1 AS node_no",
            "node.imageHash AS snapshot_hash",
            "node.created AS created",
            f"node.{TAGS_FIELD}.nodes.tag AS tags",
        )
    )


def scan_responses(responses_df: DataFrame, rejected_table: Table) -> DataFrame:
    """Return one row per valid response, entry and tag. An untagged entry gets one null tag.

    Overwrite `rejected_table` with the IDs of the invalid responses, and log each ID.
    """
    rejected_table.replace(
        parse_responses(responses_df).filter("nodes IS NULL").drop("nodes")
    )
    rejected_ids = (row.response_id for row in rejected_table.read().toLocalIterator())
    while chunk := list(islice(rejected_ids, _IDS_PER_LOG_LINE)):
        log.warning(
            "Unusable answers, also listed in %s: %s", rejected_table.folder, chunk
        )
    return extract_catalog_entries(responses_df).select(
        "response_id",
        "node_no",
        "snapshot_hash",
        "created",
        explode_outer("tags").alias("tag"),
    )


def get_latest_entries(responses_df: DataFrame) -> DataFrame:
    """Return the catalog entries of the latest valid response."""
    latest_response_id = (
        parse_responses(responses_df)
        .filter("nodes IS NOT NULL")
        .agg(max_by("response_id", struct("fetched_at", "response_id")))
        .first()[0]
    )
    if latest_response_id is None:
        raise NoUsableListingError("None of the saved answers is a complete listing")
    latest_df = responses_df.filter(col("response_id") == latest_response_id)
    return extract_catalog_entries(latest_df).select("snapshot_hash", "created", "tags")
