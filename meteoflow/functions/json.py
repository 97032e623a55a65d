"""JSON Column helpers built on Spark's VARIANT type.

Text is parsed once into a VARIANT and fields are read with ``try_variant_get``, which stays in
the JVM and returns NULL for absent paths or values that do not fit the requested type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meteoflow.functions.numbers import rounded_long, try_double


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def json_one_value_list(text: Column | str) -> Column:
    """Text between two equal marks and parsed as one array: ``array<variant>``.

    A text with exactly one value gives three elements, the value between its marks. The mark is a
    hash of the text, which the text cannot hold itself, so nothing in it can pass for the second one.
    Callers that need the value more than once should project this first and apply
    :func:`single_value` to the projected column, so each text is parsed once.
    """
    mark = F.xxhash64(_c(text)).cast("string")
    return F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), mark, F.lit(","), _c(text), F.lit(","), mark, F.lit("]"))), "$", "array<variant>")


def single_value(items: Column | str) -> Column:
    """The only value in a :func:`json_one_value_list` result, else NULL."""
    items = _c(items)
    first, last = (F.try_variant_get(F.get(items, k), "$", "bigint") for k in (0, 2))
    return F.when((F.size(items) == 3) & (first == last), F.get(items, 1))


def large_array_elements(text: Column | str) -> Column:
    """Elements of a JSON array too long for one VARIANT, each parsed alone: ``array<variant>``.

    The array is first split into the texts of its elements. As with :func:`json_array`, text that
    is not exactly one array, or has an object that repeats a key, gives NULL. An element that is a
    JSON text, not an object, comes back as NULL, and numbers keep the precision of a double.
    """
    mark = F.concat(F.lit('["'), F.xxhash64(_c(text)).cast("string"), F.lit('"]'))
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    split = F.from_json(F.concat(F.lit("["), mark, F.lit(","), _c(text), F.lit(","), mark, F.lit("]")), "array<array<string>>", strict)
    parsed = F.transform(F.get(split, 1), lambda e: F.struct(F.try_parse_json(F.coalesce(e, F.lit("null"))).alias("value"), F.coalesce(e.startswith("{"), F.lit(False)).alias("object")))
    sound = (F.size(split) == 3) & (F.get(split, 0) == F.get(split, 2)) & ~F.exists(parsed, lambda e: e["value"].isNull() & e["object"])
    return F.when(sound, F.transform(parsed, lambda e: e["value"]))


def parse_json_strict(text: Column | str) -> Column:
    """Parse text that holds exactly one JSON value into a VARIANT, else NULL.

    NULL comes back for NULL, empty or invalid text, for text with more than one value or with
    trailing characters (``{"a":1}] rest`` too), and for objects that repeat a key.
    """
    return single_value(json_one_value_list(text))


def is_json_value(text: Column | str) -> Column:
    """True when the text is exactly one JSON value with no repeated key; false otherwise."""
    return parse_json_strict(text).isNotNull()


def json_array(text: Column | str) -> Column:
    """The elements of a JSON array held as text, as ``array<variant>``; NULL if not an array."""
    return F.try_variant_get(parse_json_strict(text), "$", "array<variant>")


def jget(v: Column | str, path: str, type_: str) -> Column:
    """Value at ``path`` cast to ``type_``; NULL when absent or not convertible."""
    return F.try_variant_get(_c(v), path, type_)


def jstr(v: Column | str, path: str) -> Column:
    """Text at ``path``: strings as they are, other values as their JSON text."""
    return F.try_variant_get(_c(v), path, "string")


def jdouble(v: Column | str, path: str) -> Column:
    """Number at ``path`` as a double, fraction kept; text that is not a number gives NULL."""
    return try_double(jstr(v, path))


def jlong(v: Column | str, path: str) -> Column:
    """Number at ``path`` rounded half away from zero to a long (12.7 gives 13, -0.5 gives -1).

    ``variant_get(..., 'bigint')`` truncates, so the value's text is read as an exact decimal
    and rounded instead. Text that is not a number ('-', '') gives NULL.
    """
    return rounded_long(jstr(v, path))


def jtype(v: Column | str) -> Column:
    """The VARIANT's type name as given by ``schema_of_variant`` (``OBJECT<...>``, ``STRING``...)."""
    return F.schema_of_variant(_c(v))


def is_object(v: Column | str) -> Column:
    """True when the VARIANT holds a JSON object (NULL input gives NULL)."""
    return jtype(v).startswith("OBJECT")


def is_text(v: Column | str) -> Column:
    """True when the VARIANT holds a JSON string."""
    return jtype(v) == F.lit("STRING")


def json_roundtrip(text: Column | str) -> Column:
    """Parse JSON text and serialize it again; NULL when the text is not one JSON value."""
    return F.to_json(parse_json_strict(text))


def json_path(v: Column | str, path: str, type_: str) -> Column:
    """Value at ``path`` (nested field, array index or quoted key such as ``$.rain["1h"]``)
    with a strict cast; NULL when absent or not convertible. Integer types round half away
    from zero instead of truncating."""
    if type_.lower() in ("bigint", "long", "int", "integer"):
        out = jlong(v, path)
        return out if type_.lower() in ("bigint", "long") else out.try_cast("int")
    return jget(v, path, type_)


def struct_type(fields: dict) -> str:
    """DDL of a struct type from ``{name: type or nested dict}``; names are quoted as given."""
    parts = []
    for name, t in fields.items():
        inner = struct_type(t) if isinstance(t, dict) else t
        parts.append(f"`{name}`: {inner}")
    return f"struct<{', '.join(parts)}>"


def jstruct(v: Column | str, fields: dict, path: str = "$") -> Column:
    """Read a JSON object into a typed struct in one pass over the VARIANT.

    Each field follows the rules of a single path read: a missing key, or a value that does
    not fit its type, makes only that field NULL; keys are case-sensitive; a field typed
    ``string`` receives numbers as their text. One struct read keeps the generated code small,
    where dozens of separate path reads in one projection would not be compiled as well.
    """
    return F.try_variant_get(_c(v), path, struct_type(fields))
