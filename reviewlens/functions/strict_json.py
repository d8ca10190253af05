"""Strict JSON parsing built on Spark's variant type.

`from_json` coerces numbers to strings, ignores text after the first value and rejects a whole
record if one field has the wrong type. Here a value either has the requested type or is null.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate object keys and keep the last value, as most JSON parsers do."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def evaluate_once(expression: Column) -> Column:
    """Prevent filter pushdown from duplicating an expensive expression into each filter."""
    return F.explode(F.array(expression))


def with_json_object(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Parse `input_col` into the variant `output_col`, null unless it is exactly one JSON object."""
    allow_duplicate_json_keys(df.sparkSession)
    text = F.col(input_col)
    # The parser stops after one value. Parsing `[text, sentinel]` and finding the sentinel at
    # index 1 proves that the object has no trailing content.
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    )
    is_single_object = text.rlike(r"\A\s*+\{") & (
        F.try_variant_get(output_col, "$[1]", "string") == sentinel
    )
    parsed = F.when(is_single_object, F.try_variant_get(output_col, "$[0]", "variant"))
    return df.withColumn(output_col, wrapped).withColumn(
        output_col, evaluate_once(parsed)
    )


def get_json_field(value: Column, name: str) -> Column:
    """Return an object's field, or null if it is missing or `value` is not an object."""
    return F.try_variant_get(value, f'$["{name}"]', "variant")


def members(value: Column) -> Column:
    """Convert a JSON object to a map from key to variant value."""
    return F.try_variant_get(value, "$", "map<string,variant>")


def get_non_null_keys(value: Column) -> Column:
    """Return the keys of an object's non-null fields, sorted by code point."""
    non_null_fields = F.map_filter(members(value), lambda _, v: ~F.is_variant_null(v))
    return F.sort_array(F.map_keys(non_null_fields))


def json_type(value: Column) -> Column:
    """Return the JSON type: 'string', 'number', 'boolean', 'array', 'object' or 'null'."""
    type_names = {
        "STRING": "string",
        "BIGINT": "number",
        "DECIMAL": "number",
        "DOUBLE": "number",
        "BOOLEAN": "boolean",
        "ARRAY": "array",
        "OBJECT": "object",
        "VOID": "null",
    }
    type_map = F.create_map(
        *(F.lit(name) for pair in type_names.items() for name in pair)
    )
    return type_map[F.regexp_extract(F.schema_of_variant(value), "[A-Z]+", 0)]


def as_string(value: Column) -> Column:
    """Decode a JSON string, or return null for any other type."""
    return _cast_if_type_in(value, "string", "STRING")


def as_integer(value: Column) -> Column:
    """Cast a JSON number to bigint if it has no fraction or exponent and fits in 64 bits."""
    return _cast_if_type_in(value, "bigint", "BIGINT")


def as_boolean(value: Column) -> Column:
    """Cast a JSON `true` or `false` to boolean, or return null for any other type."""
    return _cast_if_type_in(value, "boolean", "BOOLEAN")


def as_string_list(value: Column) -> Column:
    """Decode a possibly empty JSON array of strings, or return null for any other type."""
    return _cast_if_type_in(value, "array<string>", "ARRAY<STRING>", "ARRAY<VOID>")


def as_number(value: Column) -> Column:
    """Cast a JSON number to double, or return null for any other type."""
    return F.when(json_type(value) == "number", value.try_cast("double"))


def _cast_if_type_in(value: Column, target_type: str, *allowed_types: str) -> Column:
    return F.when(
        F.schema_of_variant(value).isin(*allowed_types), value.try_cast(target_type)
    )
