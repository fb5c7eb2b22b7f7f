"""Receipts rendered from the formatted report document, one array per drawer.

Every receipt is a Spark array of lines built with ``concat``,
``transform`` and ``flatten`` over the document's sections and operators;
the whole rendering is one projection per drawer row, with no Python on
the rows. The plain receipt keeps the printer's layout markers
(``<center>``, ``<b>``, ``<normal>``, ``<cut>``); the XML receipt is a
``<doc><page>`` with one ``<l t="..."/>`` element per printed line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import K
from ..functions.text import justified, print_stamp, shown_date, xml_attr
from .profiles import STANDARD, Profile

STARS_PLAIN = "*" * 38
STARS_XML = "*" * 41
SECTION_RULE = "-" * 35


def _s(c: Column) -> Column:
    """NULL prints as empty text."""
    return F.coalesce(c.cast("string"), F.lit(""))


def _lines(*parts: Column) -> Column:
    """Concatenate line arrays and single lines into one array of text."""
    arrays = [p if p is not None else F.array() for p in parts]
    return F.flatten(F.array(*arrays))


def _one(*text: Column | str) -> Column:
    return F.array(F.concat(*[F.lit(t) if isinstance(t, str) else _s(t) for t in text]))


def _row(label: str | Column, value: Column, width: int) -> Column:
    left = F.lit(label) if isinstance(label, str) else label
    return justified(left, _s(value), width)


def _line_value(line: Column, profile: Profile) -> Column:
    """Tender-line amount text; the rule line prints a run of dashes."""
    return F.when(line["kind"] == "rule", F.lit("-" * profile.rule_dashes)).otherwise(
        _s(line["amount"]))


def _header_block(doc: str, stars: str, centred: bool) -> list[Column]:
    h = F.col(f"{doc}.header")
    c = "<center>" if centred else ""
    return [
        _one(f"{c}<b>" if centred else "", h["title"]),
        _one(c, h["street"]),
        _one(c, h["city"], ", ", h["prov"], ", ", h["postcode"]),
        _one(c, "(", h["phone_area"], ")", h["phone_num"], " HST#", h["tax_number"]),
        _one(c + stars),
        _one(h["homepage"]),
        _one(c + stars),
    ]


def plain_lines(doc: str = "doc", profile: Profile = STANDARD, width: int = 30) -> Column:
    """The plain receipt of one formatted document row, as an array of text.

    Expects struct column ``doc`` (formatted document) and columns
    ``print_at`` and ``print_by``.
    """
    m = F.col(f"{doc}.measures")
    payments = F.col(f"{doc}.payments")
    operators = F.col(f"{doc}.operators")
    # The printer layout leaves a blank line after each tender line and operator
    # block, and two after each section.
    section = lambda s: F.flatten(F.array(
        F.array(F.concat(F.lit(" "), _s(s["label"]))),
        F.flatten(F.transform(s["lines"], lambda ln: F.array(
            _row(ln["label"], _line_value(ln, profile), width), F.lit("")))),
        F.array(F.lit(SECTION_RULE), _row("Total", s["total"], width), F.lit(""), F.lit("")),
    ))
    operator = lambda o: F.flatten(F.array(
        F.array(F.concat(F.lit("Operator : "), _s(o["emp"]))),
        F.transform(o["lines"], lambda ln: F.concat(F.lit("  "),
                                                    _row(ln["label"], ln["amount"], width))),
        F.array(F.lit("")),
    ))
    return _lines(
        *_header_block(doc, STARS_PLAIN, centred=True),
        _one("<normal>WS# ", F.col("ws"), " " * 17, m["first_emp"]),
        _one("-----Daily Cash Drawer Summary-------"),
        _one("--------of Date: ", shown_date(F.col("dt")), "--------"),
        F.array(F.lit("")),
        _one("Printed on ", print_stamp(F.col("print_at"), profile.stamp_separator)),
        _one("PRINTED BY: ", F.col("print_by")),
        F.array(F.lit("========== PAYMENT SUMMARY ========"), F.lit("")),
        F.flatten(F.transform(payments, section)),
        F.array(F.lit("=========== SALES SUMMARY =========")),
        F.array(_row(" Num of Txn", m["num_txn"], width), F.lit(""),
                _row(" Start Time", m["start_time"], width), F.lit(""),
                _row(" Pay Out", m["payout"], width), F.lit(""),
                _row(" Retail Sales", m["retail_sales"], width),
                _row(" HST", m["tax1"], width),
                _row(" hst5%", m["tax2"], width),
                _row(" Net Sales", m["net_sales"], width), F.lit(""),
                _row("5c Rounding", m["rounding"], width), F.lit(""), F.lit(""),
                _row("Coupon :", m["coupon"], width), F.lit(""), F.lit("")),
        F.flatten(F.transform(operators, operator)),
        F.array(F.lit(""), F.lit(""), F.lit("<center>THANK YOU FOR SHOPPING AT")),
        _one("<center>******** ", F.col(f"{doc}.header.title"), " ********"),
        F.array(F.lit("<cut>")),
    )


def _spacer_after(line: Column, value: Column, negative_net_cash_spacer: bool) -> Column:
    keep = (~line["label"].isin("Pay Out", "Sales Cash")) & ~value.startswith("-")
    if negative_net_cash_spacer:
        keep = keep | ((line["label"] == "Net Cash") & value.startswith("-"))
    return keep


def xml_lines(doc: str = "doc", profile: Profile = STANDARD, width: int = 34,
              negative_net_cash_spacer: bool = False) -> Column:
    """The ``t`` texts of the XML receipt's line elements, in order.

    A blank line follows each tender line except Pay Out, Sales Cash and
    values starting with a minus (the rule and negative amounts);
    ``negative_net_cash_spacer`` adds one after a negative Net Cash too.
    The sales block hides a zero payout line.
    """
    m = F.col(f"{doc}.measures")
    blank = F.lit(" ")

    def tender(ln: Column) -> Column:
        value = _line_value(ln, profile)
        text = _row(ln["label"], value, width)
        return F.when(_spacer_after(ln, value, negative_net_cash_spacer),
                      F.array(text, blank)).otherwise(F.array(text))

    section = lambda s: F.flatten(F.array(
        F.array(_s(s["label"])),
        F.flatten(F.transform(s["lines"], tender)),
        F.array(F.lit(SECTION_RULE), _row("Total", s["total"], width), blank, blank, blank),
    ))
    operator = lambda o: F.flatten(F.array(
        F.array(blank, F.concat(F.lit("Operator : "), _s(o["emp"]))),
        F.transform(o["lines"], lambda ln: _row(ln["label"], ln["amount"], width)),
    ))
    h = F.col(f"{doc}.header")
    pad = " " * 11
    payout = F.when(m["payout"] != "0.00",
                    F.array(_row(" Pay Out", m["payout"], width), blank)).otherwise(F.array())
    return _lines(
        _one(h["title"]),
        _one(pad, h["street"]),
        _one(pad, h["city"], ", ", h["prov"], ", ", h["postcode"]),
        _one(pad, "(", h["phone_area"], ")", h["phone_num"], " HST#", h["tax_number"]),
        _one(STARS_XML), _one(h["homepage"]), _one(STARS_XML),
        F.array(blank),
        _one("WS# ", F.col("ws"), " " * 17, m["first_emp"]),
        F.array(blank, blank, F.lit("-----Daily Cash Drawer Summary-------")),
        _one("--------of Date: ", shown_date(F.col("dt")), "----------"),
        F.array(blank),
        _one("Printed on ", print_stamp(F.col("print_at"), profile.stamp_separator)),
        _one("PRINTED BY: ", F.col("print_by")),
        F.array(blank, F.lit("========== PAYMENT SUMMARY =========="), blank),
        F.flatten(F.transform(F.col(f"{doc}.payments"), section)),
        F.array(F.lit("=========== SALES SUMMARY ========="), blank,
                _row(" Num of Txn", m["num_txn"], width), blank,
                _row(" Start Time", m["start_time"], width), blank, blank),
        payout,
        F.array(_row(" Retail Sales", m["retail_sales"], width),
                _row(" HST", m["tax1"], width),
                _row(" hst5%", m["tax2"], width),
                _row(" Net Sales", m["net_sales"], width), blank,
                _row("5c Rounding", m["rounding"], width), blank, blank, blank,
                _row("Coupon :", m["coupon"], width), blank),
        F.flatten(F.transform(F.col(f"{doc}.operators"), operator)),
        F.array(blank, blank, blank, blank, F.lit("      THANK YOU FOR SHOPPING AT")),
        _one("****** ", h["title"], " ******"),
    )


# The first line is the title, the next three are the store's address.
TITLE_STYLE = ' font_family="Arial" font_size="13.5" font_style="bold" align="center" ls="24"'
ADDRESS_STYLE = ' align="center"'


def xml_document(lines: Column) -> Column:
    """``<doc><page>`` text with one escaped ``<l t="..."/>`` per line."""
    def element(t: Column, i: Column) -> Column:
        style = (F.when(i == 0, F.lit(TITLE_STYLE)).when(i <= 3, F.lit(ADDRESS_STYLE))
                 .otherwise(F.lit("")))
        return F.concat(F.lit('    <l t="'), xml_attr(t), F.lit('"'), style, F.lit("/>"))

    elements = F.transform(lines, element)
    return F.concat(
        F.lit('<doc>\n  <default font_family="Courier New" ls="13.2"/>\n'
              '  <page width="280" height="2000">\n'),
        F.array_join(elements, "\n"),
        F.lit("\n  </page>\n</doc>\n"),
    )


def printed_documents(formatted: DataFrame) -> DataFrame:
    """Formatted documents as one struct ``doc`` per drawer."""
    return formatted.select(*K, F.struct(*[c for c in formatted.columns if c not in K]).alias("doc"))


def with_print_metadata(formatted: DataFrame, metadata: DataFrame, as_of) -> DataFrame:
    """Formatted documents as struct ``doc`` beside ``print_at``, ``print_by``.

    Drawers no request names print with the as-of time and no login.
    """
    meta = metadata.select(*K, "print_by", "print_at")
    return (printed_documents(formatted).join(meta, list(K), "left")
            .withColumn("print_at", F.coalesce(F.col("print_at"), F.lit(as_of))))


def receipt_text(docs: DataFrame, profile: Profile = STANDARD) -> DataFrame:
    """One row per printed line: ``store, dt, ws, pos, line``."""
    return (docs.select(*K, F.posexplode(plain_lines("doc", profile)).alias("pos", "line"))
            .withColumn("pos", (F.col("pos") + 1).cast("int")))


def receipt_xml(docs: DataFrame, profile: Profile = STANDARD,
                negative_net_cash_spacer: bool = False) -> DataFrame:
    """One row per drawer: ``store, dt, ws, xml``."""
    return docs.select(*K, xml_document(xml_lines("doc", profile,
                                                  negative_net_cash_spacer=negative_net_cash_spacer))
                       .alias("xml"))


def receipt_body(docs: DataFrame, profile: Profile = STANDARD) -> DataFrame:
    """One row per drawer: ``store, dt, ws, text``, the plain receipt joined by newlines."""
    return docs.select(*K, F.concat(F.array_join(plain_lines("doc", profile), "\n"),
                                    F.lit("\n")).alias("text"))
