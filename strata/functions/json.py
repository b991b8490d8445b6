"""JSON parsing and encoding expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, BooleanType, DataType, StringType, StructField, StructType, VariantType,
)

# Text form of timestamps in published messages: six fraction digits, no zone.
MESSAGE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


# Quotes are double, and NaN or Infinity are no numbers.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _untyped_text(kind: DataType) -> DataType:
    """The type with text fields read as any JSON value, which keeps the value's own type."""
    if isinstance(kind, StringType):
        return VariantType()
    if isinstance(kind, ArrayType):
        return ArrayType(_untyped_text(kind.elementType))
    if isinstance(kind, StructType):
        return StructType([StructField(f.name, _untyped_text(f.dataType)) for f in kind])
    return kind


def _only_text(value: Column, kind: DataType) -> Column:
    """Text fields of a parsed value as strings; NULL where the JSON value was no string."""
    if isinstance(kind, StringType):
        return F.when(F.schema_of_variant(value) == "STRING", F.variant_get(value, "$", "string"))
    if isinstance(kind, ArrayType):
        return F.transform(value, lambda item: _only_text(item, kind.elementType))
    if isinstance(kind, StructType):
        fields = [_only_text(value[f.name], f.dataType).alias(f.name) for f in kind]
        return F.when(value.isNotNull(), F.struct(*fields))
    return value


def _as_list(text: Column, schema: StructType) -> Column:
    """The objects of a text put in brackets, with an object ``{"__end": true}`` after them.

    A text that is a single JSON object gives two objects, the end last; a text that closes the
    brackets itself never reaches it."""
    marked = StructType([*_untyped_text(schema).fields, StructField("__end", BooleanType())])
    return F.from_json(F.concat(F.lit("["), text, F.lit(',{"__end":true}]')), ArrayType(marked), STRICT)


def _is_single(found: Column) -> Column:
    """Whether :func:`_as_list` found one object and the end."""
    first, end = F.get(found, F.lit(0)), F.get(found, F.lit(1))
    return F.coalesce((F.size(found) == 2) & first.isNotNull() & end["__end"], F.lit(False))


def is_json_object(text: str | Column) -> Column:
    """TRUE when the text is one JSON object and nothing else; bad or cut-off text,
    bare scalars, arrays and several objects are FALSE; NULL stays NULL."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.isNotNull(), _is_single(_as_list(text, StructType([StructField("any", StringType())]))))


def parse_json(text: str | Column, schema: StructType | str) -> Column:
    """Permissive parse against a declared schema.

    Names match case-sensitively and unknown fields are ignored.  A field that
    is missing, null or of the wrong JSON type (a number for a text, a text for
    a number) is NULL while its siblings survive; text for which
    :func:`is_json_object` is not TRUE gives NULL.
    """
    text = F.col(text) if isinstance(text, str) else text
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    found = _as_list(text, schema)
    typed = F.transform(found, lambda item: _only_text(item, schema))
    return F.when(_is_single(found), F.get(typed, F.lit(0)))


def encode_json(*cols: str | Column) -> Column:
    """Serialise columns as one JSON object, in the given order.

    NULL fields are left out; timestamps use :data:`MESSAGE_TIME_FORMAT`.
    """
    return F.to_json(
        F.struct(*cols),
        {"timestampFormat": MESSAGE_TIME_FORMAT, "timestampNTZFormat": MESSAGE_TIME_FORMAT,
         "ignoreNullFields": "true"},
    )
