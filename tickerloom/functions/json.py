"""Strict JSON parsing into variants, and typed access to their fields."""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tickerloom.functions.arrays import let

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
# Values that Spark does not round-trip: unpaired surrogates, and numbers beyond a double's range or precision.
_SURROGATE_ESCAPE_PATTERN = r"\\u[dD][89a-fA-F]"
_LONG_NUMBER_PATTERN = r"[0-9](?:[eE][-+0-9]|[0-9]{17})"
# U+FDD0 is a Unicode noncharacter, reserved for internal use.
_VERBATIM_MARKER = "\ufdd0verbatim"


def _wrap_with_sentinel(text: Column) -> tuple[Column, Column]:
    """Wrap the text as the JSON array ``[text, sentinel]`` and return the array and the sentinel.

    Spark's parsers stop after the first value and ignore trailing content. The sentinel is only parsed as the
    second element if the text is exactly one value.
    """
    sentinel = F.xxhash64(text).cast("string")
    return F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]")), sentinel


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, keeping the last value. Spark only supports this as a session-level setting."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_json(text: Column) -> Column:
    """Parse the text into a variant. Returns null unless the entire text is a single valid JSON value.

    Duplicate keys also return null unless ``allow_duplicate_keys`` was called on the session, as it is for all jobs.
    """
    wrapped, sentinel = _wrap_with_sentinel(text)
    return let(
        F.try_parse_json(wrapped),
        lambda pair: F.when(
            get_json_item(pair, 1, "string") == sentinel, get_json_item(pair, 0)
        ),
    )


def is_json(text: Column) -> Column:
    """Check whether the entire text is a single valid JSON value."""
    wrapped, sentinel = _wrap_with_sentinel(text)
    return F.get(
        F.from_json(wrapped, "array<string>", _STRICT_JSON_OPTIONS), 1
    ).eqNullSafe(sentinel)


def get_json_item(value: Column, index: int, as_type: str = "variant") -> Column:
    """Return the JSON array element at ``index``, or null if it does not exist."""
    return F.try_variant_get(value, f"$[{index}]", as_type)


def get_json_field(value: Column, name: str, as_type: str = "string") -> Column:
    """Return a field of a JSON object, or null if it is missing or cannot be cast to ``as_type``."""
    return F.try_variant_get(value, f'$["{name}"]', as_type)


def members(value: Column) -> Column:
    """Cast a JSON object to a map. Returns null for any other value."""
    return value.try_cast("map<string,variant>")


def items(value: Column) -> Column:
    """Cast a JSON array to an array of variants. Returns null for any other value."""
    return value.try_cast("array<variant>")


def is_object(value: Column) -> Column:
    """Check whether the value is a JSON object. Only objects can be cast to a struct, and this cast copies no data."""
    return value.try_cast("struct<_:variant>").isNotNull()


def as_string(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def as_integer(value: Column) -> Column:
    """Return the value of a JSON integer, or null for anything else, including numeric strings and decimals."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def quoted(text: Column) -> Column:
    """Encode the text as a quoted JSON string, preserving nulls."""
    return F.to_json(text.cast("variant"))


def _quote_numbers(text: Column, prefix: str) -> Column:
    return F.regexp_replace(
        text,
        rf'\G((?:"{_STRING_BODY_PATTERN}"|[^"0-9-]++)*+)([-+.0-9eE]++)',
        f'$1"{prefix}$2"',
    )


def add_type_tags(text: Column) -> Column:
    """Prefix each string and key in valid JSON with ``s``, and convert each number to a string prefixed with ``n``.

    When a value is then read as text, its first character identifies its type, and numbers keep their formatting.
    """
    return _quote_numbers(
        F.regexp_replace(text, f'"({_STRING_BODY_PATTERN}")', '"s$1'), "n"
    )


def remove_type_tags(text: Column) -> Column:
    """Remove the tags added by ``add_type_tags``."""
    return F.regexp_replace(
        text, f'"(?:n([^"]*+)"|s({_STRING_BODY_PATTERN})("))', "$1$3$2$3"
    )


def needs_escaping(text: Column) -> Column:
    """Check whether the JSON may contain a value that needs ``escape_literals`` to round-trip unchanged."""
    # Match the patterns separately: the JVM scans for a single prefix faster than for an alternation.
    return text.contains(r"\u") & text.rlike(_SURROGATE_ESCAPE_PATTERN) | text.rlike(
        _LONG_NUMBER_PATTERN
    )


def escape_literals(text: Column) -> Column:
    """Encode the numbers and surrogate escapes in valid JSON as plain text so that they round-trip unchanged."""
    escaped = F.regexp_replace(
        text, r"\G((?:[^\\]++|\\(?!u[dD][89a-fA-F]).)*+)\\u", f"$1{_VERBATIM_MARKER}u"
    )
    return _quote_numbers(escaped, f"{_VERBATIM_MARKER}n")


def unescape_literals(text: Column) -> Column:
    """Restore the literals encoded by ``escape_literals``."""
    return F.replace(
        F.regexp_replace(text, f'"{_VERBATIM_MARKER}n([^"]*+)"', "$1"),
        F.lit(f"{_VERBATIM_MARKER}u"),
        F.lit(r"\u"),
    )
