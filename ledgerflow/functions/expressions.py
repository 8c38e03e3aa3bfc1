"""Column expressions shared by the jobs.  All are built-in Spark functions, so they stay
inside whole-stage code generation; no Python runs per row."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.functions.codes import INVESTMENT_GRADE_RATINGS, LOW_GRADE_RATINGS


def col_or_name(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode(c: Column | str, mapping: Mapping[str, str]) -> Column:
    """Exact-match code to label; an unknown code (any other case included) gives NULL."""
    c = col_or_name(c)
    expr = None
    for code, label in mapping.items():
        expr = F.when(c == F.lit(code), F.lit(label)) if expr is None else \
            expr.when(c == F.lit(code), F.lit(label))
    return expr.otherwise(F.lit(None).cast("string"))


def blank_to_null(c: Column | str) -> Column:
    """Empty string becomes NULL, so a later fill treats it as "not sent"."""
    c = col_or_name(c)
    return F.nullif(c, F.lit(""))


def whole_number(c: Column | str, type_name: str = "bigint") -> Column:
    """A text that is a whole decimal number after trimming blanks, else NULL."""
    t = F.trim(col_or_name(c))
    return F.when(t.rlike(r"^[0-9]+$"), t.try_cast(type_name))


def yyyymmdd_date(c: Column | str) -> Column:
    """An 8-digit yyyyMMdd text as a date; blanks and malformed texts give NULL."""
    t = F.trim(col_or_name(c))
    return F.when(t.rlike(r"^[0-9]{8}$"), F.try_to_timestamp(t, F.lit("yyyyMMdd")).cast("date"))


def iso_date(c: Column | str) -> Column:
    """A 'yyyy-MM-dd' text as a date; anything else gives NULL."""
    t = col_or_name(c)
    return F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                  F.try_to_timestamp(t, F.lit("yyyy-MM-dd")).cast("date"))


def date_key(c: Column | str) -> Column:
    """yyyyMMdd of a date or timestamp as a bigint key; NULL stays NULL."""
    c = col_or_name(c)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("bigint")


def time_key(c: Column | str) -> Column:
    """HHmmss of a timestamp as a bigint key; NULL stays NULL."""
    c = col_or_name(c)
    return (F.hour(c) * 10000 + F.minute(c) * 100 + F.second(c)).cast("bigint")


def date_of_key(c: Column | str) -> Column:
    """The date that a yyyyMMdd bigint key names; NULL if there is no such date."""
    c = col_or_name(c)
    year, month, day = F.floor(c / 10000), F.floor(c / 100) % 100, c % 100
    first = F.make_date(F.when(year.between(1000, 9999), year).cast("int"),
                        F.when(month.between(1, 12), month).cast("int"), F.lit(1))
    # A day that its month doesn't have leads into another month.
    date = F.date_add(first, day.cast("int") - 1)
    return F.when(F.month(date) == month, date)


def version_key(effective: Column | str, natural_key: Column | str) -> Column:
    """Surrogate key of a version: the digits of its effective date followed by the
    natural key.  Overflow raises under ANSI mode rather than wrapping."""
    return F.concat(F.date_format(col_or_name(effective), "yyyyMMdd"),
                    col_or_name(natural_key).cast("string")).cast("bigint")


def text_key(*cols: Column | str) -> Column:
    """Stable bigint id of a version whose natural key is text: the first 15 hex digits
    of the MD5 of the '|'-joined key parts."""
    joined = F.concat_ws("|", *[col_or_name(c).cast("string") for c in cols])
    return F.conv(F.substring(F.md5(joined), 1, 15), 16, 10).cast("bigint")


def format_phone(country: Column | str, area: Column | str, local: Column | str,
                 ext: Column | str) -> Column:
    """'+C (A) LOCAL' with the extension appended directly; absent parts are skipped and
    the whole number is NULL without a local part."""
    country, area, local, ext = (blank_to_null(x) for x in (country, area, local, ext))
    return F.when(
        local.isNotNull(),
        F.concat(
            F.coalesce(F.concat(F.lit("+"), country, F.lit(" ")), F.lit("")),
            F.coalesce(F.concat(F.lit("("), area, F.lit(") ")), F.lit("")),
            local,
            F.coalesce(ext, F.lit("")),
        ))


def normalized_gender(c: Column | str) -> Column:
    """Upper-cased gender; anything but M or F becomes U."""
    g = F.upper(col_or_name(c))
    return F.when(g.isin("M", "F"), g).otherwise(F.lit("U"))


def clean_rating(c: Column | str) -> Column:
    """A rating among the 22 valid ones, exact case; else NULL."""
    c = col_or_name(c)
    return F.when(c.isin(*INVESTMENT_GRADE_RATINGS, *LOW_GRADE_RATINGS), c)


def is_low_grade(rating: Column | str) -> Column:
    """False for investment grade, true for the rest, NULL for no valid rating."""
    r = col_or_name(rating)
    return (F.when(r.isin(*INVESTMENT_GRADE_RATINGS), F.lit(False))
            .when(r.isin(*LOW_GRADE_RATINGS), F.lit(True)))


def marketing_nameplate(networth: Column | str, income: Column | str,
                        numberchildren: Column | str, numbercreditcards: Column | str,
                        age: Column | str, creditrating: Column | str,
                        numbercars: Column | str) -> Column:
    """The '+'-joined labels of the demographic rules a prospect meets, in rule order.

    ``income`` is the raw text; it counts only when it is a whole number after trimming
    blanks.  A test with a NULL operand is false, and no label at all gives ''.
    """
    nw, kids, cards, age_c, credit, cars = (col_or_name(x) for x in
                                            (networth, numberchildren, numbercreditcards,
                                             age, creditrating, numbercars))
    inc = whole_number(income)

    def label(cond: Column, name: str) -> Column:
        return F.when(F.coalesce(cond, F.lit(False)), F.lit(name))

    return F.concat_ws(
        "+",
        label((nw > 1000000) | (inc > 200000), "HighValue"),
        label((kids > 3) | (cards > 5), "Expenses"),
        label(age_c > 45, "Boomer"),
        label((inc < 50000) | (credit < 600) | (nw < 100000), "MoneyAlert"),
        label((cars > 3) | (cards > 7), "Spender"),
        label((age_c < 25) & (nw > 1000000), "Inherited"),
    )
