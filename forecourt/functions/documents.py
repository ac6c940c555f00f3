"""Parse JSON bodies as ``VARIANT`` values, so a type mismatch in one field does not affect the others."""

import uuid

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.numbers import decimal_number
from forecourt.functions.values import evaluate_once

JSON_OBJECT_TYPE = "map<string,variant>"

# Spark limits a parsed VARIANT to 128 MiB. Input below this size cannot exceed that limit.
_SAFE_PARSE_BYTES = 8 << 20
_END_SENTINEL = uuid.uuid4().hex


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, keeping the last value. Spark only supports this as a session-wide config."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_json_path(
    body: Column | str, path: str = "$", data_type: str = "variant"
) -> Column:
    """Extract the value at ``path`` from a JSON string. Null on a :func:`json_parse_error` or a type mismatch."""
    allow_duplicate_json_keys(SparkSession.active())

    def extract_value(envelope: Column) -> Column:
        is_single_value = text_field(envelope, "$[1]") == _END_SENTINEL
        return F.when(
            is_single_value,
            F.try_variant_get(envelope, "$[0]" + path.removeprefix("$"), data_type),
        )

    # Spark ignores trailing content after the first JSON value. To detect it, wrap the body in an array with a
    # sentinel, which is the second element only if the body is exactly one value.
    return evaluate_once(
        F.try_parse_json(F.concat(F.lit("["), body, F.lit(f',"{_END_SENTINEL}"]'))),
        extract_value,
    )


def json_parse_error(body: Column | str) -> Column:
    """Return the reason a JSON string fails to parse, or null if it parses."""
    is_well_formed = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    reason = F.when(
        (F.octet_length(body) > _SAFE_PARSE_BYTES) & is_well_formed,
        "body too large to parse",
    )
    return F.when(parse_json_path(body).isNull(), reason.otherwise("malformed body"))


def json_array(body: Column | str, path: str = "$") -> Column:
    """Extract the array at ``path`` from a JSON string, or null if there is no array at that path."""
    return parse_json_path(body, path, "array<variant>")


def text_field(value: Column | str, path: str) -> Column:
    return F.try_variant_get(value, path, "string")


def number_field(value: Column | str, path: str) -> Column:
    """Extract a finite number, quoted or unquoted, at ``path``. Any other value yields null."""
    return decimal_number(text_field(value, path))


def json_object_to_map(value: Column | str) -> Column:
    """Convert a JSON object to a map. Any other value yields null."""
    return F.try_variant_get(value, "$", JSON_OBJECT_TYPE)


def json_type(value: Column) -> Column:
    """Return the JSON type name: ``object``, ``array``, ``string``, ``boolean``, ``null`` or ``number``."""
    schema = F.schema_of_variant(value)
    return (
        F.when(schema.startswith("OBJECT"), "object")
        .when(schema.startswith("ARRAY"), "array")
        .when(schema == "STRING", "string")
        .when(schema == "BOOLEAN", "boolean")
        .when(schema == "VOID", "null")
        .otherwise("number")
    )


def hit_count(hits: Column | str) -> Column:
    return F.coalesce(F.array_size(hits), F.lit(0))


def has_hits(hits: Column | str) -> Column:
    return hit_count(hits) > 0


def first_hit(hits: Column | str) -> Column:
    """Return the first search result in the provider's order, or null if there are no results."""
    return F.get(hits, 0)
