"""JSON classification of response bodies and extraction from decoded records.

One strict parse (:func:`parse_body`) decides whether a body is valid and yields its elements, so
a page that counts as an array is always read whole.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON insignificant white space: space, tab, line feed, carriage return.
JSON_WHITESPACE = " \t\n\r"
ZERO_RE = r"^-?0(\.0+)?([eE][+-]?[0-9]+)?$"
EMPTY_OBJECT_RE = "^\\{[ \\t\\n\\r]*\\}$"


def _trimmed(body: Column) -> Column:
    return F.btrim(body, F.lit(JSON_WHITESPACE))


def parse_body(body: Column) -> Column:
    """The value of a text that is exactly one JSON value, as a VARIANT; SQL null otherwise.

    Spark's parser stops after the first value, so the text is parsed as the first element of an
    array that ends with the text's own hash. Text behind the value, or a text that closes the
    array itself, leaves another second element."""
    mark = F.xxhash64(body)
    wrapped = F.try_parse_json(F.concat(F.lit("["), body, F.lit(","), mark.cast("string"), F.lit("]")))
    return F.when(F.try_variant_get(wrapped, "$[1]", "bigint") == mark,
                  F.try_variant_get(wrapped, "$[0]", "variant"))


def body_kind(body: Column, value: Column | None = None) -> Column:
    """Top-level JSON kind of a text: array, object, string, number, boolean or null.

    Null when the text is not exactly one complete JSON value (white space around it is
    allowed). ``value`` is the parsed text, where the caller has it already."""
    first = F.substring(_trimmed(body), 1, 1)
    kind = (F.when(first == "[", "array").when(first == "{", "object").when(first == '"', "string")
            .when(first.isin("t", "f"), "boolean").when(first == "n", "null").otherwise("number"))
    return F.when((parse_body(body) if value is None else value).isNotNull(), kind)


def array_elements(body: Column) -> Column:
    """Number of elements of a JSON array text (null for anything else)."""
    return F.json_array_length(body)


def is_falsy(body: Column, kind: Column) -> Column:
    """True for JSON values that end a paged listing: [], {}, null, "", 0 and false."""
    t = _trimmed(body)
    return (
        F.when(kind == "array", F.json_array_length(body) == 0)
        .when(kind == "object", t.rlike(EMPTY_OBJECT_RE))
        .when(kind == "null", F.lit(True))
        .when(kind == "string", t == '""')
        .when(kind == "number", t.rlike(ZERO_RE))
        .when(kind == "boolean", t == "false")
        .otherwise(F.lit(False))
    )


def parse_array(body: Column) -> Column:
    """The elements of a JSON array text as ARRAY<VARIANT> (null for anything else)."""
    return F.try_variant_get(parse_body(body), "$", "array<variant>")


def value_kind(v: Column) -> Column:
    """JSON kind of a VARIANT value: string, number, boolean, null, object or array."""
    s = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(s == "STRING", F.lit("string"))
        .when(s == "BOOLEAN", F.lit("boolean"))
        .when(s == "VOID", F.lit("null"))
        .when(s.startswith("OBJECT"), F.lit("object"))
        .when(s.startswith("ARRAY"), F.lit("array"))
        .otherwise(F.lit("number"))
    )


def is_integer_number(v: Column) -> Column:
    """True for a VARIANT number written without fraction or exponent.

    Whole numbers are stored as integers, or as decimals where they exceed 64 bits; a shorter
    decimal without places was written with a fraction, as in ``10.0``."""
    return F.schema_of_variant(v).rlike(r"^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL\((19|[23]\d),0\))$")


def is_object(v: Column) -> Column:
    """Whether a VARIANT is a JSON object; only an object can be read as a struct, here one without fields."""
    return F.try_variant_get(v, "$", "struct<>").isNotNull()


def field_text(v: Column, field: str) -> Column:
    """A field of a decoded record as text: strings exact, numbers as decimal text,
    absent keys and JSON null as null."""
    return F.try_variant_get(v, f"$['{field}']", "string")


def field_double(v: Column, field: str) -> Column:
    """A numeric field of a decoded record; numeric text is converted, anything else is null."""
    return F.try_variant_get(v, f"$['{field}']", "double")


def object_entries(v: Column) -> Column:
    """The (key, value) entries of a decoded object as MAP<STRING, VARIANT>."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def object_keys(v: Column) -> Column:
    """The keys of a decoded object (null for anything else), without decoding its values."""
    return F.map_keys(F.try_variant_get(v, "$", "map<string,struct<>>"))
