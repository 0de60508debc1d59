"""Flatten and profile arbitrarily nested JSON strings without a schema, using Spark's VARIANT type."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    create_map,
    lit,
    md5,
    replace,
    schema_of_variant,
    substring_index,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    variant_get,
    when,
)

from orderlake.history.store import read_source_history
from orderlake.operators.columns import column
from orderlake.operators.frames import union_all
from orderlake.session import rebind_to_session, clone_session
from orderlake.sources.catalog import SourceLike
from orderlake.sources.scratch import stage

CORRUPT = "corrupt"
# Maps variant types to JSON types. Any type not listed is a number.
_JSON_TYPES = {
    "OBJECT": "object",
    "ARRAY": "array",
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
}
_ALLOW_DUPLICATE_KEYS_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}


def _parse_strict_json(text: Column) -> Column:
    """Parse `text` as a variant, returning null unless it is exactly one JSON value.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped in an array with
    its own hash appended as a sentinel, which is the second element only if there is no trailing content.
    """
    sentinel = md5(text)
    wrapped = try_parse_json(concat(lit("["), text, lit(',"'), sentinel, lit('"]')))

    def unwrap_if_valid(parsed: Column) -> Column:
        return when(
            try_variant_get(parsed, "$[1]", "string") == sentinel,
            variant_get(parsed, "$[0]", "variant"),
        )

    return transform(array(wrapped), unwrap_if_valid)[0]


def _with_json_type(nodes: DataFrame) -> DataFrame:
    type_map = create_map(*[lit(name) for pair in _JSON_TYPES.items() for name in pair])
    mapped_type = try_element_at(
        type_map, substring_index(schema_of_variant("node"), "<", 1)
    )
    json_type = when(col("node").isNull(), CORRUPT).otherwise(
        coalesce(mapped_type, lit("number"))
    )
    return stage(nodes.withColumn("json_type", json_type))


def _explode_containers(containers: DataFrame) -> DataFrame:
    exploded = containers.lateralJoin(
        containers.sparkSession.tvf.variant_explode(col("node").outer())
    )
    escaped_key = replace(replace("key", lit("~"), lit("~0")), lit("/"), lit("~1"))
    path = concat("path", lit("/"), coalesce(escaped_key, col("pos").cast("string")))
    return exploded.select("owner", path.alias("path"), col("value").alias("node"))


def flatten_json(df: DataFrame, key: str, text: str) -> DataFrame:
    """Flatten the JSON column `text` into one row per node, including objects and arrays.

    Each row has the `key` column, `path`, `json_type`, `value` and `number`. `path` is a JSON Pointer, empty for the
    root. For duplicate object keys, the last value is kept. Strings, numbers and booleans are returned as a string in
    `value`, and numbers also as a double in `number`. Input that is null, malformed or beyond Spark's parser limits
    (such as 1000 nesting levels) produces a single row with an empty path and the type "corrupt".

    Each document is parsed once. Each nesting level takes one pass over the previous level's containers, with no shuffle.
    """
    documents = df.select(column(key).alias("owner"), column(text).alias("text"))
    lenient_df = rebind_to_session(
        clone_session(df.sparkSession, _ALLOW_DUPLICATE_KEYS_SETTINGS), documents
    )
    roots = _with_json_type(
        lenient_df.select(
            "owner",
            lit("").alias("path"),
            _parse_strict_json(col("text")).alias("node"),
        )
    )
    levels = [rebind_to_session(df.sparkSession, roots)]
    is_container = col("json_type").isin("object", "array")
    while not (containers := levels[-1].filter(is_container)).isEmpty():
        levels.append(_with_json_type(_explode_containers(containers)))
    value = when(~is_container, col("node").cast("string")).alias("value")
    number = when(col("json_type") == "number", col("node").try_cast("double")).alias(
        "number"
    )
    return union_all(
        level.select(col("owner").alias(key), "path", "json_type", value, number)
        for level in levels
    )


def run_metadata_paths(spark: SparkSession, source: SourceLike) -> DataFrame:
    """List every value in each run's JSON metadata, with its path and type."""
    return flatten_json(read_source_history(spark, source), "run_id", "metadata")


def profile_run_metadata(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Report the run count, first and last run IDs and numeric range for each path and type in the run metadata."""
    return (
        run_metadata_paths(spark, source)
        .groupBy("path", "json_type")
        .agg(
            count("*").alias("run_count"),
            F.min("run_id").alias("first_run_id"),
            F.max("run_id").alias("last_run_id"),
            F.min("number").alias("min_value"),
            F.max("number").alias("max_value"),
        )
    )
