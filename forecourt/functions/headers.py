"""Derive column names from header cells."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBERED_NAME_PATTERN = r"r'(?s)\A(.*)\.([1-9][0-9]{0,8})\z'"

# Sorting groups same-named columns with the suffixes already in use, which keeps this fast for very wide headers.
_ENTRIES_SQL = f"""sort_array(concat(
    transform(own, (name, at) -> struct(name AS stem, true AS is_column, at AS number)),
    transform(filter(own, name -> name RLIKE {_NUMBERED_NAME_PATTERN}), name -> struct(
        regexp_extract(name, {_NUMBERED_NAME_PATTERN}, 1) AS stem,
        false AS is_column,
        int(regexp_extract(name, {_NUMBERED_NAME_PATTERN}, 2)) AS number
    ))
))"""
_GROUP_BOUNDS_SQL = "filter(sequence(0, size(entries)), i -> get(entries, i).stem IS DISTINCT FROM get(entries, i - 1).stem)"
_GROUPS_SQL = "transform(slice(bounds, 2, size(bounds)), (bound, i) -> slice(entries, bounds[i] + 1, bound - bounds[i]))"
_GROUP_NAMES_SQL = """zip_with(
    filter(members, member -> member.is_column).number,
    array_except(sequence(0, size(members)), filter(members, member -> NOT member.is_column).number),
    (at, suffix) -> struct(at AS at, concat_ws('.', members[0].stem, if(suffix > 0, suffix, NULL)) AS name)
)"""
_ORDERED_NAMES_SQL = f"sort_array(filter(flatten(transform({_GROUPS_SQL}, members -> {_GROUP_NAMES_SQL})), n -> n.at >= 0)).name"


def deduplicate_header_names(header_sql: str) -> Column:
    """Return a unique column name for each cell of ``header_sql``, a SQL array expression.

    Names are case- and whitespace-sensitive. Empty cells become ``Unnamed: <position>``. From left to right, each
    duplicate gets the first unused suffix: ``Notes, Notes, Notes.1`` becomes ``Notes, Notes.2, Notes.1``.
    """
    names_sql = f"transform({header_sql}, (cell, at) -> if(cell != '', cell, 'Unnamed: ' || at))"
    suffixed_sql = _sql_let(
        "entries",
        _ENTRIES_SQL,
        _sql_let("bounds", _GROUP_BOUNDS_SQL, _ORDERED_NAMES_SQL),
    )
    return F.expr(
        _sql_let(
            "own",
            names_sql,
            f"if(array_size(array_distinct(own)) < array_size(own), {suffixed_sql}, own)",
        )
    )


def _sql_let(name: str, value_sql: str, body_sql: str) -> str:
    return f"transform(array({value_sql}), {name} -> {body_sql})[0]"
