"""Extract records from JSON bodies and flatten them without a predefined schema."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.documents import (
    json_array,
    json_type,
    json_object_to_map,
    text_field,
)
from forecourt.functions.headers import deduplicate_header_names
from forecourt.functions.inference import common_type, lossless_type, infer_text_type
from forecourt.functions.values import collection_literal
from forecourt.operators.wide import (
    OTHER_CELLS_COLUMN,
    WideTable,
    expand_map_to_columns,
)
from forecourt.workspace import checkpoint, materialize

_JSON_NUMBER_PATTERN = r"\A-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?\z"


def explode_json_records(
    df: DataFrame, path: str, position_col: str = "record_pos"
) -> DataFrame:
    """Explode the JSON array at ``path`` into one ``record`` per row, replacing the ``body`` column.

    ``position_col`` holds the zero-based array index. A malformed body or a missing array produces no rows.
    """
    passthrough_cols = [name for name in df.columns if name != "body"]
    return df.select(
        *passthrough_cols,
        F.posexplode(json_array("body", path)).alias(position_col, "record"),
    )


def extract_leaf_fields(
    records: DataFrame, aggregations: Mapping[str, Column] | None = None
) -> DataFrame:
    """Return ``(keys, json_type, *aggregations)`` for each leaf field of each distinct ``record`` schema.

    Records are first grouped by schema and ``aggregations`` are computed per group, so only one sample record per
    schema is flattened. Arrays are not exploded, and an object counts as a leaf only if it is empty.
    """
    aggregations = aggregations or {}
    schemas_df = records.groupBy(F.schema_of_variant("record").alias("shape")).agg(
        F.first("record").alias("value"),
        *(agg_expr.alias(name) for name, agg_expr in aggregations.items()),
    )
    schemas_df = checkpoint(schemas_df).filter(F.col("shape").startswith("OBJECT"))
    fields_df = schemas_df.select(
        F.array().cast("array<string>").alias("keys"), "value", *aggregations
    )
    for _ in range(schemas_df.agg(F.max(_nesting_depth("shape"))).first()[0] or 0):
        exploded_df = fields_df.select(
            "*", F.explode_outer(json_object_to_map("value")).alias("key", "member")
        )
        fields_df = exploded_df.selectExpr(
            "if(key IS NULL, keys, array_append(keys, key)) AS keys",
            "if(key IS NULL, value, member) AS value",
            *aggregations,
        )
    return fields_df.select(
        "keys", json_type(F.col("value")).alias("json_type"), *aggregations
    )


def _nesting_depth(schema_ddl: Column | str) -> Column:
    """Return the maximum nesting depth of angle brackets in a schema string, ignoring quoted field names."""
    brackets = F.split(F.regexp_replace(schema_ddl, "`[^`]*`|[^<>]", ""), "")

    def update_depth(acc: Column, bracket: Column) -> Column:
        depth = acc[0] + F.when(bracket == "<", 1).otherwise(-1)
        return F.array(depth, F.greatest(depth, acc[1]))

    return F.aggregate(brackets, F.lit([0, 0]).cast("array<int>"), update_depth)[1]


def _flatten_to_map(
    records: DataFrame, keep_cols: Sequence[str], separator: str = "."
) -> DataFrame:
    """Return ``keep_cols`` and a map of each ``record``'s leaf values, keyed by ``parent.child`` name.

    Arrays are not exploded. Nulls and empty objects are dropped, and non-object records have no fields. A name that
    collides with another field or with one of ``keep_cols`` gets a numeric suffix, as duplicate headers do.
    """

    def expand_field(field: Column) -> Column:
        def prefix_key(entry: Column) -> Column:
            return F.struct(
                F.concat(field.key, F.lit(separator), entry.key).alias("key"),
                entry.value.alias("value"),
            )

        return F.coalesce(
            F.transform(F.map_entries(json_object_to_map(field.value)), prefix_key),
            F.array(field),
        )

    root_fields = F.coalesce(
        F.map_entries(json_object_to_map("record")), F.array()
    ).cast("array<struct<key: string, value: variant>>")
    nested_levels = F.array_repeat(
        F.lit(0), _nesting_depth(F.schema_of_variant("record")) - 1
    )
    leaves = F.aggregate(
        nested_levels,
        root_fields,
        lambda acc, _: F.flatten(F.transform(acc, expand_field)),
    )
    non_null_leaves = F.filter(
        F.coalesce(leaves, F.array()),
        lambda field: text_field(field.value, "$").isNotNull(),
    )
    fields_df = records.select(
        *keep_cols,
        non_null_leaves.alias("_fields"),
        collection_literal(list(keep_cols), "array<string>").alias("_kept"),
    )
    names = F.slice(
        deduplicate_header_names("concat(_kept, _fields.key)"),
        len(keep_cols) + 1,
        F.size("_fields"),
    )
    return fields_df.select(
        *keep_cols, F.map_from_arrays(names, "_fields.value").alias(OTHER_CELLS_COLUMN)
    )


def flatten_as_text(
    records: DataFrame, keep_cols: Sequence[str] = (), leading: Sequence[str] = ()
) -> WideTable:
    """Flatten records like :func:`flatten_json`, but support any number of fields and return them all as strings."""
    cells_df = materialize(
        _cast_fields_to_text(_flatten_to_map(records, keep_cols)), "fields"
    )
    field_names = (
        cells_df.select(F.explode(F.map_keys(OTHER_CELLS_COLUMN))).distinct().collect()
    )
    return WideTable(
        cells_df,
        list(
            dict.fromkeys(
                [*keep_cols, *leading, *sorted(name for (name,) in field_names)]
            )
        ),
    )


def flatten_json(
    records: DataFrame,
    keep_cols: Sequence[str] = (),
    leading: Sequence[str] = (),
    separator: str = ".",
) -> DataFrame:
    """Return ``keep_cols`` and one ``parent.child`` column for each field found in any ``record``.

    Fields that are always boolean or always numeric keep their type, even if some numbers are quoted. All other
    fields become strings, with arrays serialized as JSON, so no value is lost. The fields in ``leading`` come first
    and are included even if no record has them.
    """
    fields_df = materialize(_flatten_to_map(records, keep_cols, separator), "fields")
    values_df = fields_df.select(F.explode(OTHER_CELLS_COLUMN)).select(
        "key",
        json_type(F.col("value")).alias("kind"),
        text_field("value", "$").alias("text"),
    )
    value_type, text = F.col("kind"), F.col("text")
    is_number_or_bool = value_type.isin("number", "boolean") | text.rlike(
        _JSON_NUMBER_PATTERN
    )
    merged_type = common_type(
        F.when(is_number_or_bool, lossless_type(infer_text_type(text), text)).otherwise(
            "string"
        )
    )
    inferred_types = (
        values_df.groupBy("key")
        .agg(F.when(F.every(value_type == "string"), "string").otherwise(merged_type))
        .collect()
    )
    column_types = dict.fromkeys(
        (name.replace(".", separator) for name in leading), "string"
    ) | dict(sorted(inferred_types))
    return expand_map_to_columns(
        _cast_fields_to_text(fields_df), column_types, keep_cols
    )


def _cast_fields_to_text(df: DataFrame) -> DataFrame:
    return df.withColumn(
        OTHER_CELLS_COLUMN,
        F.transform_values(OTHER_CELLS_COLUMN, lambda _, value: text_field(value, "$")),
    )
