"""Strict JSON parsing, with no trailing content or type coercion allowed.

Spark's JSON functions are lenient. They accept single quotes, ignore anything after the first value and
cast ``"7"`` or ``7.9`` to the integer 7. Here, each of these indicates a malformed log.
"""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

from scoutline.functions.evaluation import evaluate_once

STRICT_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# The sentinel is random so that input that escapes the JSON wrapper cannot forge it.
_SENTINEL = f"m{secrets.token_hex(8)}"


def _wrap_with_sentinel(json_col: str, schema: str) -> Column:
    sentinel_json = (
        f'["{_SENTINEL}"]'
        if schema.startswith("array")
        else f'{{"{_SENTINEL}":"{_SENTINEL}"}}'
    )
    return F.concat(
        F.lit(f'{{"{_SENTINEL}":['), json_col, F.lit(f",{sentinel_json}]}}")
    )


def parse_with_sentinel(json_col: str, schema: str) -> Column:
    """Parse a JSON string and a sentinel as two array elements to detect trailing content.

    Read the result with ``extract_complete_value``. ``schema`` must be a struct, or a map or array of strings.
    """
    item_schema = (
        f"{schema[:-1]}, {_SENTINEL}: string>"
        if schema.startswith("struct")
        else schema
    )
    options = {**STRICT_OPTIONS, "columnNameOfCorruptRecord": "error"}
    return evaluate_once(
        F.from_json(
            _wrap_with_sentinel(json_col, schema),
            f"{_SENTINEL} array<{item_schema}>, error string",
            options,
        )
    )


def extract_complete_value(parsed_col: str, json_col: str, schema: str) -> Column:
    """Extract the value parsed by ``parse_with_sentinel``, or null unless the input is exactly one JSON value.

    Fields of the wrong type are null. The parser reports syntax errors and type mismatches the same way,
    so the few rows with errors are reparsed to distinguish them.
    """
    items = F.col(parsed_col)[_SENTINEL]
    sentinel = (
        F.get(F.get(items, 1), 0)
        if schema.startswith("array")
        else F.get(items, 1)[_SENTINEL]
    )
    is_well_formed = F.isnull(f"{parsed_col}.error") | F.isnotnull(
        F.try_parse_json(_wrap_with_sentinel(json_col, schema))
    )
    return F.when(sentinel.eqNullSafe(_SENTINEL) & is_well_formed, F.get(items, 0))


def may_contain_quoted_object(json_col: str) -> Column:
    """Check whether the JSON may contain a string value that looks like an object once decoded."""
    return F.contains(json_col, F.lit('"{')) | F.contains(json_col, F.lit("\\u007"))


def parse_object_entries(json_col: Column | str) -> Column:
    """Parse a JSON object into a map of variants, preserving key order and duplicate keys."""
    return F.from_json(json_col, "map<string, variant>", STRICT_OPTIONS)


def get_variant(value: Column | str, path: str) -> Column:
    """Return the variant at ``path``. A missing key yields SQL null; a JSON null does not."""
    return F.try_variant_get(value, path, "variant")


def get_integer(value: Column | str, path: str) -> Column:
    """Return the value at ``path`` in a variant if it is a 32-bit JSON integer, otherwise null."""
    return F.when(
        F.schema_of_variant(get_variant(value, path)) == "BIGINT",
        F.try_variant_get(value, path, "int"),
    )


def as_string(value: Column | str) -> Column:
    """Return a variant's value if it is a JSON string, otherwise null."""
    return F.when(
        F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string")
    )


def get_array_elements(value: Column | str, path: str) -> Column:
    """Return the array at ``path`` in a variant, or an empty array if it is missing or not an array."""
    return F.coalesce(F.try_variant_get(value, path, "array<variant>"), F.array())


def json_type(value: Column | str) -> Column:
    """Infer a variant's JSON type (object, array, string, boolean, null or number) from its first character."""
    type_by_prefix = F.map_from_arrays(
        F.lit(["{", "[", '"', "t", "f", "n"]),
        F.lit(["object", "array", "string", "boolean", "boolean", "null"]),
    )
    return F.coalesce(
        F.try_element_at(type_by_prefix, F.substring(F.to_json(value), 1, 1)),
        F.lit("number"),
    )
