"""Reusable native column expressions: text, dates, money and lookups."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Board API employment types: the five standard labels and their codes.
EMPLOYMENT_TYPE_CODES = {
    "Full-time": "FULL_TIME",
    "Part-time": "PART_TIME",
    "Contract": "CONTRACT",
    "Temporary": "TEMPORARY",
    "Internship": "INTERNSHIP",
}


def blank_to_null(c: Column) -> Column:
    """NULL for NULL or ''."""
    return F.when(c != "", c)


def is_blank(c: Column) -> Column:
    return c.isNull() | (c == "")


def join_present(*cols: Column, sep: str = ", ") -> Column:
    """Join the parts that are neither NULL nor '' ('' when none)."""
    return F.concat_ws(sep, *[blank_to_null(c) for c in cols])


def location(city: Column, state: Column, country: Column) -> Column:
    return join_present(city, state, country)


def feed_date(ts: Column) -> Column:
    """RFC 822 style text with a literal GMT, e.g. 'Mon, 01 Jun 2026 00:00:00 GMT'."""
    return F.concat(F.date_format(ts, "EEE, dd MMM yyyy HH:mm:ss"), F.lit(" GMT"))


def amount_text(amount: Column) -> Column:
    """A DECIMAL amount with exactly two decimals and no grouping."""
    return amount.cast("decimal(18,2)").cast("string")


def has_salary(lo: Column, hi: Column) -> Column:
    return lo.isNotNull() & hi.isNotNull() & (lo != 0) & (hi != 0)


def feed_salary(lo: Column, hi: Column) -> Column:
    """'lo-hi' with two decimals when both bounds are present and non-zero."""
    return F.when(has_salary(lo, hi), F.concat(amount_text(lo), F.lit("-"), amount_text(hi)))


def ledger_salary(lo: Column, hi: Column, symbol: Column) -> Column:
    """'<sym>lo - <sym>hi' when both bounds are present and non-zero."""
    sym = F.coalesce(symbol, F.lit(""))
    return F.when(
        has_salary(lo, hi),
        F.concat(sym, amount_text(lo), F.lit(" - "), sym, amount_text(hi)),
    )


def employment_type_code(c: Column) -> Column:
    """Map the five standard labels to board codes; anything else is FULL_TIME."""
    lookup = F.create_map(*[F.lit(x) for kv in EMPLOYMENT_TYPE_CODES.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, c), F.lit("FULL_TIME"))


def safe_file_stem(name: Column) -> Column:
    """Keep letters, digits, space, '-' and '_'; trim the right end."""
    return F.rtrim(F.regexp_replace(name, r"[^\p{L}\p{N} _-]", ""))


def percent(part: Column, whole: Column) -> Column:
    """100 * part / whole, 0 when whole is 0 or NULL."""
    return F.coalesce(F.try_divide(part * F.lit(100.0), whole.cast("double")), F.lit(0.0))


def count_where(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def week_start(ts: Column) -> Column:
    """The Monday on or before the calendar date of ts."""
    return F.date_trunc("week", ts).cast("date")


# Characters XML 1.0 cannot hold, even as references: C0 controls other than tab,
# line feed and carriage return, and the two non-characters U+FFFE and U+FFFF.
XML_INVALID = r"[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]"


def xml_text(c: Column) -> Column:
    """Escape text for an XML element: &, <, > and carriage returns.

    Characters XML 1.0 cannot represent are dropped, so every document stays
    well-formed.
    """
    out = F.regexp_replace(c, XML_INVALID, "")
    out = F.replace(out, F.lit("&"), F.lit("&amp;"))
    out = F.replace(out, F.lit("<"), F.lit("&lt;"))
    out = F.replace(out, F.lit(">"), F.lit("&gt;"))
    return F.replace(out, F.lit("\r"), F.lit("&#13;"))


def xml_element(tag: str, c: Column) -> Column:
    """'<tag>text</tag>', or '' when the value is NULL."""
    return F.coalesce(F.concat(F.lit(f"<{tag}>"), xml_text(c), F.lit(f"</{tag}>")), F.lit(""))
