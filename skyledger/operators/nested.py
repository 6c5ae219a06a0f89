"""Strict JSON parsing and flattening of sibling arrays."""

import json
import secrets

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    from_json,
    get,
    lit,
    posexplode,
    size,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from skyledger.functions.basic import holds, is_blank
from skyledger.schemas import TEXT, record

_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "_rejected",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

_TOKEN = f"t{secrets.token_hex(12)}"


def parse_json_objects(df: DataFrame, column: str, schema: StructType) -> DataFrame:
    """Parse each line with `schema` into `message`, adding a `reason` for corrupt lines.

    A line is corrupt unless it is exactly one JSON object whose fields match the schema. Blank
    lines get neither a message nor a reason. Unlike with Spark's JSON file reader, the result
    does not depend on which fields a query selects.

    Spark stops parsing after the first value and would accept `{...} junk`. So the line is parsed
    as the first element of an array, and is valid only if a sentinel is parsed as the second.
    A random token, which input cannot predict, names the array and fills a sentinel string field.
    """
    line = col(column)
    sentinel_field = next(
        (field.name for field in schema if field.dataType == TEXT), None
    )
    if sentinel_field is None:
        raise ValueError("the layout needs a text member at its top level")
    prefix = f'{{"{_TOKEN}":['
    suffix = f",{json.dumps({sentinel_field: _TOKEN})}]}}"
    wrapped = concat(lit(prefix), line, lit(suffix))
    envelope_schema = record(**{_TOKEN: ArrayType(schema)}, _rejected=TEXT)
    # Filters are not pushed down through a generator, so they cannot cause the line to be reparsed.
    parsed = df.withColumn(
        "_envelope",
        explode(array(from_json(wrapped, envelope_schema, _STRICT_JSON_OPTIONS))),
    )
    items = col("_envelope")[_TOKEN]
    is_valid = holds(
        col("_envelope._rejected").isNull()
        & (size(items) == 2)
        & get(items, 0).isNotNull()
        & (get(items, 1)[sentinel_field] == _TOKEN)
    )
    sentinel = try_variant_get(
        try_parse_json(wrapped), f"$.{_TOKEN}[1]['{sentinel_field}']", "string"
    )
    reason = (
        when(~line.rlike(r"^\s*\{"), "not a JSON object")
        .when(sentinel == _TOKEN, "a member has the wrong type")
        .otherwise("malformed or cut-off JSON")
    )
    return parsed.withColumns(
        {
            "message": when(is_valid, get(items, 0)),
            "reason": when(~is_valid & ~is_blank(line), reason),
        }
    ).drop("_envelope")


def explode_lists(df: DataFrame, **array_cols: str) -> DataFrame:
    """Explode each row's arrays into their Cartesian product, without a shuffle.

    `explode_lists(df, item="items")` replaces `items` with `item` and its 1-based position
    `item_no`. Null or empty arrays produce no rows; null elements are kept.
    """
    for element_col, array_col in array_cols.items():
        position_col = f"{element_col}_no"
        df = df.select(
            "*", posexplode(array_col).alias(position_col, element_col)
        ).drop(array_col)
        df = df.withColumn(position_col, col(position_col) + 1)
    return df
