"""Column expressions for reading loosely typed JSON messages.

Messages are parsed once into a VARIANT (``try_parse_json``); fields are then
read by exact name with ``try_variant_get``, which is a cheap offset lookup in
the binary variant rather than a second text parse.  All of it stays inside
the JVM and whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def with_columns_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add columns that are computed exactly once per row.

    The optimizer inlines a projected expression into every filter that reads
    it, so a filter on a parsed field would parse the text again (and, pushed
    below a repartition, in the scan's few tasks).  Emitting the columns from a
    one-row generator stops that: filters on a generator's output stay above it.
    """
    row = F.struct(*[col.alias(name) for name, col in columns.items()])
    return df.select("*", F.inline(F.array(row)))


def decode_utf8(col: Column | str) -> Column:
    """Binary message payload as text; null if the bytes are not valid UTF-8."""
    c = F.col(col) if isinstance(col, str) else col
    text = c.cast("string")
    return F.when(F.is_valid_utf8(text), text)


#: Follows a text in the array that it is parsed in; it comes second only if the text is one JSON value.
_END = "end of the text"


def _whole(parsed: Column, at: str) -> Column:
    return F.try_variant_get(parsed, at, "variant")


def parse_json(text: Column, read: Callable[[Column, str], Column] = _whole) -> Column:
    """Text to VARIANT, or to what ``read`` takes from it; SQL null when the text is not one JSON value.

    The parser stops after a complete value, whatever follows.  A text whose only
    ``}`` is its end is safe from that; any other is read as the first element of an
    array, and must leave the second one in its place.  Of a repeated key the last
    value counts, which is a setting of the session: it is turned on here, and stays on.
    The lambda binds that array, which would else be parsed again for each look at it.

    ``read`` gets a variant and the path of the text's value in it.  A reader of one part
    spares the copy of the whole value.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")

    def first_if_alone(listed: Column) -> Column:
        alone = (F.try_variant_get(listed, "$[1]", "string") == _END) & F.try_variant_get(listed, "$[2]", "variant").isNull()
        return F.when(alone, read(listed, "$[0]"))

    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f'\n,"{_END}"]')))
    flat = text.rlike(r"^[ \t\r\n]*\{[^}]*\}[ \t\r\n]*\z")
    parsed = F.try_parse_json(text)
    return F.when(flat, parsed if read is _whole else read(parsed, "$")).otherwise(F.transform(F.array(listed), first_if_alone)[0])


def is_json_object(variant: Column, text: Column) -> Column:
    """True when ``text`` parsed (``variant`` not null) and is a JSON object.

    A parsed JSON text is an object exactly when its first non-blank character
    is ``{``; testing that is far cheaper than inspecting the variant.
    """
    return variant.isNotNull() & F.coalesce(text.rlike(r"^[ \t\r\n]*\{"), F.lit(False))


def is_json_array(variant: Column, text: Column) -> Column:
    """True when ``text`` parsed and is a JSON array."""
    return variant.isNotNull() & F.coalesce(text.rlike(r"^[ \t\r\n]*\["), F.lit(False))


def _path(field: str | None) -> str:
    return "$" if field is None else f"$.{field}"


def json_text(variant: Column, field: str | None = None) -> Column:
    """A field, or the variant itself, as text: strings as given, any other JSON value as its JSON text.

    JSON null and absent fields give SQL null.
    """
    return F.try_variant_get(variant, _path(field), "string")


def json_type(variant: Column, field: str | None = None) -> Column:
    """The JSON type of a field, or of the variant itself (``BIGINT``, ``STRING``, ``OBJECT<...>``, ``VOID``...)."""
    return F.schema_of_variant(variant if field is None else F.try_variant_get(variant, _path(field), "variant"))


def json_integer(variant: Column, field: str | None = None) -> Column:
    """A count: a JSON integer or a string of digits, otherwise SQL null.

    A quoted value must be plain digits (no sign); values beyond 64 bits are
    null as well, and so are numbers with a fraction, even ``5.0``.
    """
    text = json_text(variant, field)
    kind = json_type(variant, field)
    return (F.when(kind == F.lit("BIGINT"), F.try_variant_get(variant, _path(field), "bigint"))
            .when((kind == F.lit("STRING")) & text.rlike(r"^[0-9]+\z"), text.try_cast("bigint")))


def json_count(variant: Column, field: str | None = None) -> Column:
    """A count with the consumer default: anything unreadable reads as 0."""
    return F.coalesce(json_integer(variant, field), F.lit(0).cast("bigint"))


def json_array(variant: Column, field: str, at: str = "$", element: str = "variant") -> Column:
    """A field holding a JSON array, as an array of ``element``; null for anything else.

    ``at`` is the path of the object that has the field.  With a struct of variants as
    ``element``, the fields it names are picked in one pass over each object of the array.
    """
    return F.try_variant_get(variant, f"{at}.{field}", f"array<{element}>")
