"""Strict JSON parsing that rejects input Spark's parser would silently accept.

``from_json`` ignores trailing content and coerces numbers to strings to match the schema. Both
must be detected to quarantine bad records, so fields are parsed as variants, which preserve the
original JSON type.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode_outer,
    from_json,
    get,
    lit,
    schema_of_variant,
    size,
    struct,
    to_variant_object,
    transform,
    transform_values,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

from streamgauge.functions.clock import parse_timestamp

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_SENTINEL_FIELD = "_seal"


def camel_case(name: str) -> str:
    """Convert snake_case to camelCase, e.g. ``num_rows_total`` to ``numRowsTotal``."""
    head, *rest = name.split("_")
    return head + "".join(word.capitalize() for word in rest)


def with_json_object(
    df: DataFrame, json_col: str, fields: Mapping[str, DataType], output_col: str
) -> DataFrame:
    """Add a struct of ``fields`` as variants, or null unless the input is exactly one JSON object.

    The input is wrapped in an array whose second element is a sentinel containing the input's
    hash. Truncated input or trailing content fails the sentinel check.

    Variants do not support duplicate object keys, so input that fails the first parse is parsed
    again, skipping any keys that are not in the declared field types.
    """
    checksum = xxhash64(json_col)
    parsed = col(output_col)
    wrapped = concat(
        lit("["),
        json_col,
        lit(f',{{"{_SENTINEL_FIELD}":'),
        checksum.cast("string"),
        lit("}]"),
    )

    def parse(field_types: Mapping[str, DataType]) -> Column:
        struct_fields = [StructField(*item) for item in field_types.items()]
        element_schema = StructType(struct_fields).add(_SENTINEL_FIELD, LongType())
        return from_json(wrapped, ArrayType(element_schema), STRICT_JSON_OPTIONS)

    def null_if_malformed(pair: Column, value: Column) -> Column:
        return when(
            (size(pair) == 2) & (get(pair, 1)[_SENTINEL_FIELD] == checksum), value
        )

    def to_variant_struct(pair: Column) -> Column:
        columns = (
            _variant(pair[0][field], schema).alias(field)
            for field, schema in variant_schemas.items()
        )
        return null_if_malformed(pair, when(pair[0].isNotNull(), struct(*columns)))

    variant_schemas = {
        field: _variant_schema(data_type) for field, data_type in fields.items()
    }
    fallback = transform(array(parse(variant_schemas)), to_variant_struct)[0]
    result = coalesce(
        null_if_malformed(parsed, get(parsed, 0).dropFields(_SENTINEL_FIELD)), fallback
    )
    parsed_df = df.withColumn(output_col, parse(dict.fromkeys(fields, VariantType())))
    # The generator blocks predicate pushdown, so downstream filters do not parse the JSON again.
    return parsed_df.withColumn(output_col, explode_outer(array(result)))


def cast_variant(value: Column, data_type: DataType) -> Column:
    """Cast a variant to ``data_type``. Values with a mismatched JSON type become null at any depth."""
    return _cast_if_type_matches(value.try_cast(_variant_schema(data_type)), data_type)


def _variant_schema(data_type: DataType) -> DataType:
    """Return the same nested schema with camelCase field names and variant leaf types."""
    match data_type:
        case ArrayType():
            return ArrayType(_variant_schema(data_type.elementType))
        case MapType():
            return MapType(data_type.keyType, _variant_schema(data_type.valueType))
        case StructType():
            return StructType(
                [
                    StructField(camel_case(field.name), _variant_schema(field.dataType))
                    for field in data_type
                ]
            )
    return VariantType()


def _variant(value: Column, data_type: DataType) -> Column:
    return value if isinstance(data_type, VariantType) else to_variant_object(value)


def _cast_if_type_matches(value: Column, data_type: DataType) -> Column:
    match data_type:
        case StringType():
            return when(schema_of_variant(value) == "STRING", value.cast(data_type))
        case LongType():
            return when(schema_of_variant(value) == "BIGINT", value.try_cast(data_type))
        case DoubleType():
            is_number = schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
            return when(is_number, value.try_cast(data_type))
        case TimestampType():
            return parse_timestamp(value.try_cast("string"))
        case ArrayType():
            return transform(
                value,
                lambda element: _cast_if_type_matches(element, data_type.elementType),
            )
        case MapType():
            return transform_values(
                value,
                lambda _, entry: _cast_if_type_matches(entry, data_type.valueType),
            )
        case StructType():
            columns = [
                _cast_if_type_matches(
                    value[camel_case(field.name)], field.dataType
                ).alias(field.name)
                for field in data_type
            ]
            return when(value.isNotNull(), struct(*columns))
    raise TypeError(f"no JSON reading is defined for {data_type.simpleString()}")
