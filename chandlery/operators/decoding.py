"""Strict parsing of a JSON string column against a declared schema.

There is no type coercion: a value is accepted only if its JSON type matches the field's type. Invalid messages are
reported in a `problem` column instead of raising an error, so a malformed message cannot fail a job.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_INVALID_JSON_MESSAGE = "not one complete JSON value"
_INVALID_FIELD_SUFFIX = " is missing, null or mistyped"
_INTEGER_PATTERN = r"\A[+-]?\d+\z"
_NUMBER_PATTERN = r"\A[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"


class JsonField(NamedTuple):
    """A message field, defined by its output column, dotted JSON path and SQL type.

    The type is string, boolean, int, bigint or double. Integers must fit their type and doubles must be finite.
    """

    column: str
    path: str
    sql_type: str
    required: bool = True


_SENTINEL = JsonField("_seal", "_seal", "bigint")


def decode_json(
    df: DataFrame,
    json_col: str,
    fields: Sequence[JsonField],
    quoted_numbers: bool = False,
) -> DataFrame:
    """Parse `json_col`, adding a column per field, `is_json`, and `problem` (the validation error, or null if valid).

    With `quoted_numbers`, numbers encoded as strings are also accepted. Unknown fields are ignored.
    """
    tree = _schema_tree([*fields, _SENTINEL], quoted_numbers)
    # JSON keys may differ only by case, but Spark resolves names case-insensitively, so leaves use their column names.
    parsed = _parse_with_sentinel(json_col, _struct_type(tree)).cast(
        f"array<{_struct_type(tree, column_names=True)}>"
    )
    values = [
        _typed_value(field, quoted_numbers).alias(field.column) for field in fields
    ]
    with_body = _with_columns_evaluated_once(df, parsed.alias("_parsed")).withColumn(
        "_body", F.get("_parsed", 0)
    )
    decoded = _with_columns_evaluated_once(with_body, *values)

    # The parser can recover from syntax errors inside a declared field, so reparse the JSON if any field is invalid.
    has_sentinel = F.get("_parsed", 1)[_SENTINEL.column].eqNullSafe(
        F.xxhash64(json_col)
    )
    is_fully_valid = F.least(has_sentinel, *map(_is_valid_field, fields))
    is_json = F.get(_parse_with_sentinel(json_col, "string"), 1) == _sentinel_json(
        json_col
    )
    invalid_path = F.coalesce(
        *[
            F.when(~_is_valid_field(field), field.path)
            for field in fields
            if field.required
        ]
    )
    error = (
        F.when(is_fully_valid, None)
        .when(is_json, F.concat(invalid_path, F.lit(_INVALID_FIELD_SUFFIX)))
        .otherwise(_INVALID_JSON_MESSAGE)
    )
    validated = _with_columns_evaluated_once(decoded, error.alias("problem")).drop(
        "_parsed", "_body"
    )
    return validated.withColumn(
        "is_json", ~F.col("problem").eqNullSafe(_INVALID_JSON_MESSAGE)
    )


def _parse_with_sentinel(json_col: str, element_type: str) -> Column:
    """Parse the input wrapped in a JSON array, followed by a sentinel object containing the input's hash.

    Spark stops after the first JSON value and ignores trailing content. The sentinel is the second array element
    only if the input is exactly one JSON value.
    """
    wrapped = F.concat(
        F.lit("["), json_col, F.lit(","), _sentinel_json(json_col), F.lit("]")
    )
    return F.from_json(wrapped, f"array<{element_type}>", _STRICT_JSON_OPTIONS)


def _sentinel_json(json_col: str) -> Column:
    return F.concat(
        F.lit(f'{{"{_SENTINEL.path}":'), F.xxhash64(json_col).cast("string"), F.lit("}")
    )


def _schema_tree(fields: Sequence[JsonField], quoted_numbers: bool) -> dict:
    """Build a nested dict from the field paths. Each leaf is a (column name, parsed type) tuple."""
    tree: dict = {}
    for field in fields:
        *parents, leaf = field.path.split(".")
        node = tree
        for parent in parents:
            node = node.setdefault(parent, {})
        node[leaf] = (field.column, _parsed_type(field, quoted_numbers))
    return tree


def _parsed_type(field: JsonField, quoted_numbers: bool) -> str:
    """Return the SQL type used to parse a field.

    Spark would coerce any value to a string, so string fields are parsed as variants, which preserve the JSON type.
    """
    if field.sql_type == "string":
        return "variant"
    return (
        "string" if quoted_numbers and field.sql_type != "boolean" else field.sql_type
    )


def _struct_type(tree: dict, column_names: bool = False) -> str:
    struct_fields = [
        (
            f"`{name}`: {_struct_type(node, column_names)}"
            if isinstance(node, dict)
            else f"`{node[0] if column_names else name}`: {node[1]}"
        )
        for name, node in tree.items()
    ]
    return f"struct<{', '.join(struct_fields)}>"


def _typed_value(field: JsonField, quoted_numbers: bool) -> Column:
    value = F.col(".".join(["_body", *field.path.split(".")[:-1], field.column]))
    if field.sql_type == "string":
        return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))
    if _parsed_type(field, quoted_numbers) == "string":
        pattern = _NUMBER_PATTERN if field.sql_type == "double" else _INTEGER_PATTERN
        return F.when(value.rlike(pattern), value.try_cast(field.sql_type))
    return value


def _is_valid_field(field: JsonField) -> Column:
    is_present = F.isnotnull(field.column)
    return (
        is_present & (F.abs(field.column) < float("inf"))
        if field.sql_type == "double"
        else is_present
    )


def _with_columns_evaluated_once(df: DataFrame, *columns: Column) -> DataFrame:
    """Add expensive columns via a generator, as a plain projection would be inlined into every filter using them."""
    return df.select("*", F.inline(F.array(F.struct(*columns))))
