"""Reading fields of JSON request bodies by their JSON type.

Request validation depends on whether a field is missing, JSON null, a number,
a text, a boolean, an object or an array, so bodies are parsed once into a
VARIANT and fields are read with ``variant_get`` / ``schema_of_variant``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dryline.functions.numeric import decimal_text_to_double


def parse_body(col: str = "body") -> Column:
    """The body as a VARIANT; NULL when it is not valid JSON."""
    return F.expr(f"try_parse_json({col})")


def _get(v: str, field: str) -> Column:
    return F.expr(f"variant_get({v}, '$.{field}')")


def json_kind(v: str, field: str) -> Column:
    """One of missing, null, number, string, boolean, object, array."""
    raw = _get(v, field)
    typ = F.expr(f"schema_of_variant(variant_get({v}, '$.{field}'))")
    return (F.when(raw.isNull(), F.lit("missing"))
            .when(F.expr(f"is_variant_null(variant_get({v}, '$.{field}'))"), F.lit("null"))
            .when(typ.rlike("^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL)"), F.lit("number"))
            .when(typ == "STRING", F.lit("string"))
            .when(typ == "BOOLEAN", F.lit("boolean"))
            .when(typ.startswith("OBJECT"), F.lit("object"))
            .when(typ.startswith("ARRAY"), F.lit("array"))
            .otherwise(F.lit("other")))


def json_string(v: str, field: str) -> Column:
    """The field as text when it is a JSON string, else NULL."""
    return F.when(json_kind(v, field) == "string",
                  F.expr(f"try_variant_get({v}, '$.{field}', 'string')"))


def json_number(v: str, field: str) -> Column:
    """The field as a double when it is a JSON number, else NULL."""
    return F.when(json_kind(v, field) == "number",
                  F.expr(f"try_variant_get({v}, '$.{field}', 'double')"))


def json_bool(v: str, field: str) -> Column:
    """The field when it is a JSON boolean, else NULL."""
    return F.when(json_kind(v, field) == "boolean",
                  F.expr(f"try_variant_get({v}, '$.{field}', 'boolean')"))


def json_numeric(v: str, field: str) -> Column:
    """A JSON number, or a text that trimmed is a finite decimal number; else NULL."""
    kind = json_kind(v, field)
    return (F.when(kind == "number", F.expr(f"try_variant_get({v}, '$.{field}', 'double')"))
            .when(kind == "string",
                  decimal_text_to_double(F.expr(f"try_variant_get({v}, '$.{field}', 'string')"))))


def json_text(v: str, field: str) -> Column:
    """Compact JSON text of the field (objects and arrays included); NULL when missing."""
    return F.expr(f"to_json(variant_get({v}, '$.{field}'))")


def json_truthy(v: str, field: str) -> Column:
    """JavaScript truthiness of the field: false, 0, empty text and null are false."""
    kind = json_kind(v, field)
    return (F.when(kind == "boolean", F.expr(f"try_variant_get({v}, '$.{field}', 'boolean')"))
            .when(kind == "number", F.expr(f"try_variant_get({v}, '$.{field}', 'double')") != 0)
            .when(kind == "string", F.length(F.expr(f"try_variant_get({v}, '$.{field}', 'string')")) > 0)
            .when(kind == "null", F.lit(False))
            .when(kind.isin("object", "array"), F.lit(True)))


def json_present(v: str, field: str) -> Column:
    """The field is present and not JSON null."""
    return ~json_kind(v, field).isin("missing", "null")
