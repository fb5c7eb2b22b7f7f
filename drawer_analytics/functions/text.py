"""Column expressions for money text, dates, padding, names and XML.

All are built-in Spark expressions, so they run inside whole-stage code
generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..sources.schemas import MONEY


def format_money(c: Column) -> Column:
    """Two decimals, thousands commas, half away from zero, never ``-0.00``.

    ``format_number`` alone rounds half to even; rounding the decimal first
    (half up) leaves it nothing to round. NULL stays NULL.
    """
    rounded = F.round(c.cast(MONEY), 2)
    return F.format_number(rounded, 2)


# Longest leading number: sign, digits with single underscores, fraction, exponent.
_LEADING_NUMBER = (r"^([+-]?)(?=\.?\d)(\d+(?:_\d+)*)?(?:\.(\d+(?:_\d+)*))?"
                   r"(?:[eE]([+-]?\d+(?:_\d+)*))?")


def parse_money(c: Column) -> Column:
    """Read the leading number of a text, commas dropped; no number gives 0.

    Leading white space is skipped; NULL gives NULL. The exponent moves the point
    first; then the digits past the fifth decimal, which cannot change the result,
    are cut and the rest is rounded half away from zero to four decimals. A number
    too large for an amount gives NULL rather than failing the query.
    """
    text = F.regexp_replace(F.regexp_replace(c, ",", ""), r"^\s+", "")

    def part(group: int) -> Column:
        return F.replace(F.regexp_extract(text, _LEADING_NUMBER, group), F.lit("_"))

    exponent = part(4)
    # An exponent beyond 64 bits moves the point as far as any text is long.
    beyond = F.when(exponent.startswith("-"), -(1 << 40)).otherwise(1 << 40)
    moved = F.when(exponent == "", 0).otherwise(F.coalesce(exponent.try_cast("bigint"), beyond))
    point = F.length(part(2)) + F.least(F.greatest(moved, F.lit(-(1 << 40))), F.lit(1 << 40))
    zeros = [F.repeat(F.lit("0"), F.least(F.greatest(n, F.lit(0)), F.lit(40)).cast("int"))
             for n in (-point, point - F.length(part(2)) - F.length(part(3)))]
    digits = F.concat(zeros[0], part(2), part(3), zeros[1])
    whole = F.least(F.greatest(point, F.lit(0)), F.length(digits)).cast("int")
    number = F.concat(part(1), F.lit("0"), F.left(digits, whole), F.lit("."),
                      F.substr(digits, whole + 1, F.lit(5)), F.lit("0"))
    return (F.when(c.isNull(), F.lit(None).cast(MONEY))
            .when(F.concat(part(2), part(3)) == "", F.lit(0).cast(MONEY))
            .otherwise(number.try_cast("decimal(38,10)").try_cast(MONEY)))


def justified(left: Column, right: Column, width: int | Column = 50) -> Column:
    """``left`` flush left and ``right`` flush right in ``width`` characters.

    NULL prints as empty text; when both together are already as wide as
    the line they are joined with nothing cut.
    """
    left = F.coalesce(left, F.lit(""))
    right = F.coalesce(right, F.lit(""))
    width = F.lit(width) if isinstance(width, int) else width
    gap = F.greatest(width - F.length(left) - F.length(right), F.lit(0))
    return F.concat(left, F.repeat(F.lit(" "), gap), right)


def request_date(c: Column) -> Column:
    """A business date written ``yyyy-MM-dd`` or ``yyyy/MM/dd``; else NULL."""
    dashed = F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(c, "yyyy-MM-dd"))
    slashed = F.when(c.rlike(r"^\d{4}/\d{2}/\d{2}$"), F.try_to_date(c, "yyyy/MM/dd"))
    return F.coalesce(dashed, slashed)


def shown_date(c: Column) -> Column:
    """A date as the receipt shows it: ``yyyy/MM/dd``."""
    return F.date_format(c, "yyyy/MM/dd")


def print_stamp(c: Column, separator: str = "   at ") -> Column:
    """Print time as ``yyyy/MM/dd``, the profile's separator, ``HH:mm:ss``."""
    return F.concat(F.date_format(c, "yyyy/MM/dd"), F.lit(separator),
                    F.date_format(c, "HH:mm:ss"))


def report_name(store: Column, day: Column, ws: Column, kind: Column) -> Column:
    """``<store>_<yyyy_MM_dd>_<ws>.txt`` for receipts, ``.pdf`` for reports."""
    ext = (F.when(F.lower(kind) == "receipt", F.lit(".txt"))
           .when(F.lower(kind) == "report", F.lit(".pdf")))
    return F.concat(store, F.lit("_"), F.date_format(day, "yyyy_MM_dd"), F.lit("_"), ws, ext)


_NOT_IN_XML = r"[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]"


def xml_attr(c: Column) -> Column:
    """Escape text for an XML attribute value (``& < > "`` and ``'``).

    Characters that XML 1.0 cannot hold even escaped are left out.
    """
    out = F.regexp_replace(F.coalesce(c, F.lit("")), _NOT_IN_XML, "")
    for raw, escaped in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"),
                         ("'", "&apos;")):
        out = F.replace(out, F.lit(raw), F.lit(escaped))
    return out
