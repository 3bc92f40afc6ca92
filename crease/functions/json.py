"""Column expressions for landed JSON text and the variants parsed from it.

A file counts only when its whole text is one strict JSON value. Spark's parser
stops after the first complete value and ignores what follows, so the text is
parsed as an array that ends with a fixed marker: a top-level array gets the
marker as its last element, any other value is put before it. The parse is valid
exactly when the marker comes back. Each element becomes a variant of its own,
so Spark's size limit of a variant holds for a record, not for a file.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# String values that the landing format reads as NULL: the empty string, the
# word null, and the two characters backslash and n.
NULL_TOKENS = ("", "null", "\\n")

# A string value (never an object key) equal to a null token, in any spelling:
# a character may be written as a Unicode escape. In valid JSON a bare quote right
# after ':', '[' or ',' opens a value, and a value string is followed by ',', ']'
# or '}', so this rewrites exactly the token values.
_NULL_WORD = r"(?:n|\\u006[eE])(?:u|\\u0075)(?:l|\\u006[cC]){2}"
_BACKSLASH_N = r"(?:\\\\|\\u005[cC])(?:n|\\u006[eE])"
NULL_TOKEN_PATTERN = rf'([:\[,]\s*)"(?:|{_NULL_WORD}|{_BACKSLASH_N})"(?=\s*[,\]}}])'

END_MARKER = "\u0001end-of-content\u0001"
_END_MARKER_JSON = '"\\u0001end-of-content\\u0001"'


_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SPACE = "[ \\t\\r\\n]*"
# Spark's limit for one variant, in bytes.
LARGEST_RECORD = 128 * 1024 * 1024


def is_list_text(text: Column) -> Column:
    """True when the text can only be a top-level array."""
    return F.coalesce(text.rlike(rf"\A{_SPACE}\["), F.lit(False))


def _marked(text: Column) -> Column:
    """The text as an array that ends with the marker."""
    escaped = _END_MARKER_JSON.replace("\\", "\\\\")
    return (
        F.when(text.rlike(rf"\A{_SPACE}\[{_SPACE}\]{_SPACE}\z"), F.lit(f"[{_END_MARKER_JSON}]"))
        .when(is_list_text(text), F.regexp_replace(text, rf"\]{_SPACE}\z", f",{escaped}]"))
        .otherwise(F.concat(F.lit("["), text, F.lit(f",{_END_MARKER_JSON}]")))
    )


def strict_parse(text: Column, null_tokens: bool = True) -> Column:
    """The elements of a top-level array, or a lone value, as variants before the end marker.

    Gives NULL or an array without the marker for invalid JSON. With
    ``null_tokens`` the token strings are turned into JSON null at any depth
    before parsing. A record that is too large for a variant is an error, not
    invalid JSON.
    """
    marked = _marked(text)
    if null_tokens:
        marked = F.regexp_replace(marked, NULL_TOKEN_PATTERN, "$1null")
    parsed = F.from_json(marked, "array<variant>", _STRICT)
    too_large = (F.octet_length(text) >= LARGEST_RECORD) & F.exists(
        F.from_json(marked, "array<string>", _STRICT), lambda x: F.octet_length(x) >= LARGEST_RECORD
    )
    return F.coalesce(parsed, F.when(too_large, F.raise_error(F.lit("a JSON record is larger than 128 MiB"))))


def strict_valid(parsed: Column, is_list: Column) -> Column:
    """True when the parse consumed the whole text as one value."""
    return F.coalesce(
        (is_list | (F.size(parsed) == 2))
        & (F.try_variant_get(F.try_element_at(parsed, F.lit(-1)), "$", "string") == F.lit(END_MARKER)),
        F.lit(False),
    )


def parsed_values(parsed: Column) -> Column:
    """The values of a valid parse, without the marker."""
    return F.slice(parsed, F.lit(1), F.size(parsed) - 1)


def is_object(v: Column) -> Column:
    """True for a JSON object (NULL input gives False)."""
    return F.coalesce(F.try_variant_get(v, "$", "struct<__object_probe int>").isNotNull(), F.lit(False))


def member(v: Column, name: str) -> Column:
    """An object member as a variant, NULL when absent."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def object_member(v: Column, name: str) -> Column:
    """An object member when it is itself an object, else NULL."""
    m = member(v, name)
    return F.when(is_object(m), m)


def array_member(v: Column, name: str) -> Column:
    """An array member as a list of variants, else NULL."""
    return F.try_variant_get(v, f"$.{name}", "array<variant>")


def path(v: Column, json_path: str, type_name: str) -> Column:
    """Read a nested value with a JSON path; NULL when absent or of another type."""
    return F.try_variant_get(v, json_path, type_name)


def content_md5(content: Column) -> Column:
    """Lower-case hex MD5 of the content's UTF-8 bytes."""
    return F.md5(F.encode(content, "UTF-8"))
