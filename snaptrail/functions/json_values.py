"""Strict JSON parsing.

`from_json` and `get_json_object` accept truncated documents and coerce numbers to strings. These
helpers return null unless the document is one complete object and the value has the requested type.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, schema_of_variant, try_variant_get, when

_END_SENTINEL = "end of document 7f3a91"
ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"


def parse_json_objects(df: DataFrame, **source_cols: str) -> DataFrame:
    """Parse JSON string columns into variant columns, given as `output_col="source_col"`.

    The variant is null unless the string is exactly one well-formed JSON object. JSON allows
    duplicate keys, but Spark's parser only accepts them when `ALLOW_DUPLICATE_KEYS_CONF` is enabled.
    This function enables the session config if it is unset and raises ValueError if it is disabled.
    """
    conf_value = df.sparkSession.conf.get(ALLOW_DUPLICATE_KEYS_CONF, None)
    if conf_value is None:
        df.sparkSession.conf.set(ALLOW_DUPLICATE_KEYS_CONF, "true")
    elif conf_value.lower() != "true":
        raise ValueError(
            f"Set {ALLOW_DUPLICATE_KEYS_CONF} to true, or valid JSON counts as broken"
        )

    # The parser ignores anything after the first value. Wrap the input in an array ending with a
    # sentinel, so trailing content either makes the array invalid or displaces the sentinel.
    wrapped_df = df.withColumns(
        {
            f"_framed_{name}": expr(
                f"try_parse_json('[' || `{source_col}` || ',\"{_END_SENTINEL}\"]')"
            )
            for name, source_col in source_cols.items()
        }
    )
    fields_sql = ", ".join(
        f"""CASE WHEN try_variant_get(`_framed_{name}`, '$[1]', 'string') = '{_END_SENTINEL}'
                  AND `{source_col}` RLIKE r'\\A\\s*[{{]'
                 THEN variant_get(`_framed_{name}`, '$[0]') END AS `{name}`"""
        for name, source_col in source_cols.items()
    )
    # The generator blocks predicate pushdown, so downstream filters cannot trigger a second parse.
    parsed_df = wrapped_df.selectExpr("*", f"inline(array(struct({fields_sql})))")
    return parsed_df.drop(*(f"_framed_{name}" for name in source_cols))


def get_json_value(document: Column, path: str) -> Column:
    """Return the variant at `path`. A missing key yields SQL NULL, but a JSON null does not."""
    return try_variant_get(document, path, "variant")


def get_json_string(document: Column, path: str = "$") -> Column:
    """Return the decoded JSON string at `path`, or null if the value is not a string."""
    value = get_json_value(document, path)
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def get_json_array(
    document: Column, path: str, element_type: str = "variant"
) -> Column:
    """Return the JSON array at `path`. Elements that cannot be cast to `element_type` are null."""
    return try_variant_get(document, path, f"array<{element_type}>")
