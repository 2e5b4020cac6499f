"""String hashes as native column expressions.

Both hashes are polynomial rolling hashes, evaluated with ``aggregate``
over the characters so they stay inside whole-stage code generation.  The
running value is reduced at every step, so no intermediate overflows (ANSI
mode turns long overflow into an error).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = 1 << 32


def utf16_units(s: Column) -> Column:
    """The UTF-16 code units of ``s`` as an array of ints."""
    quads = F.regexp_extract_all(F.hex(F.encode(s, "UTF-16BE")), F.lit("(.{4})"), 1)
    return F.transform(quads, lambda q: F.conv(q, 16, 10).cast("long"))


def java_string_hash(s: Column, factor: int = 1) -> Column:
    """Java's ``String.hashCode()`` of ``s`` times ``factor``, wrapped to a signed int.

    ``h = 31 * h + u`` over the UTF-16 code units ``u``; null gives null.
    """
    h = F.aggregate(utf16_units(s), F.lit(0).cast("long"),
                    lambda acc, u: F.pmod(acc * F.lit(31) + u, F.lit(_TWO_32)))
    return (F.pmod(h * F.lit(factor) + F.lit(1 << 31), F.lit(_TWO_32)) - F.lit(1 << 31)).cast("int")


def bitmap_slot(s: Column, bits: int = 29, multiplier: int = 3421) -> Column:
    """Slot of ``s`` in a bitmap of ``2**bits`` slots.

    ``h = h * multiplier + code(c)`` over the characters of ``s``, taken
    modulo ``2**bits`` (the exact residue of the unbounded polynomial).
    """
    size = 1 << bits
    codes = F.transform(F.split(s, ""), lambda c: F.ascii(c).cast("long"))
    return F.aggregate(codes, F.lit(0).cast("long"),
                       lambda acc, c: F.pmod(acc * F.lit(multiplier) + c, F.lit(size)))
