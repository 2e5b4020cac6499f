"""JSON encoding and strict, typed JSON decoding as native expressions.

Decoding goes through ``try_parse_json`` into a VARIANT, so a member's JSON
type is known exactly: a quoted number stays a string and is not silently
converted, as a schema-driven ``from_json`` would do.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: VARIANT type names of JSON integers that fit in 64 bits.
INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
#: A JSON text that is one object: ``{`` ... ``}`` with only JSON whitespace around.
OBJECT_SHAPE = r"^[ \t\n\r]*\{[\s\S]*\}[ \t\n\r]*\z"


def to_json_object(*columns: str | Column) -> Column:
    """A JSON object of the given columns; members whose value is null are left out."""
    return F.to_json(F.struct(*[F.col(c) if isinstance(c, str) else c for c in columns]))


def parse_object(text: Column) -> Column:
    """``text`` as a VARIANT when it is exactly one JSON object, else null.

    The parser stops after the first value and ignores what follows.  Inside an
    array and inside an object, text after the value is an error, and no text
    can close both and stay valid.
    """
    v = F.try_parse_json(text)
    alone = (F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).isNotNull()
             & F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull())
    is_object = F.schema_of_variant(v).startswith("OBJECT<")
    return F.when(text.rlike(OBJECT_SHAPE) & is_object & alone, v)


def member_type(v: Column, name: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(v, f"$.{name}", "variant"))


def string_member(v: Column, name: str) -> Column:
    """Member ``name`` when it is a JSON string, else null."""
    return F.when(member_type(v, name) == F.lit("STRING"), F.try_variant_get(v, f"$.{name}", "string"))


def integer_member(v: Column, name: str) -> Column:
    """Member ``name`` when it is a JSON integer within 64 bits, else null."""
    return F.when(member_type(v, name).isin(*INTEGER_TYPES), F.try_variant_get(v, f"$.{name}", "bigint"))


def number_member(v: Column, name: str) -> Column:
    """Member ``name`` as a double when it is any JSON number, else null."""
    t = member_type(v, name)
    numeric = t.isin(*INTEGER_TYPES, "FLOAT", "DOUBLE") | t.startswith("DECIMAL")
    return F.when(numeric, F.try_variant_get(v, f"$.{name}", "double"))
