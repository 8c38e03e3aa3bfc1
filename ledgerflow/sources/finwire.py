"""Fixed-width financial news lines: classify by record type and slice by layout.

Each line starts with a posting time (``yyyyMMdd-HHmmss``, characters 1-15) and a record
type (characters 16-18).  Layouts give (column, 1-based start on the whole line, width,
type); slicing is one ``select`` of ``substring`` + ``trim`` + casts, so it runs as a
narrow, code-generated projection right after the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.expressions import yyyymmdd_date

Layout = Sequence[tuple[str, int, int, str]]

# Company records: name, id (cik), status, industry, rating, founding date, address, CEO.
CMP_LAYOUT: Layout = (
    ("companyname", 19, 60, "string"),
    ("cik", 79, 10, "string"),
    ("status", 89, 4, "string"),
    ("industryid", 93, 2, "string"),
    ("sprating", 95, 4, "string"),
    ("foundingdate", 99, 8, "date"),
    ("addrline1", 107, 80, "string"),
    ("addrline2", 187, 80, "string"),
    ("postalcode", 267, 12, "string"),
    ("city", 279, 25, "string"),
    ("stateprovince", 304, 20, "string"),
    ("country", 324, 24, "string"),
    ("ceoname", 348, 46, "string"),
    ("description", 394, 150, "string"),
)

# Security records: symbol, issue, status, name, exchange, shares, first trade dates,
# dividend and the issuer (company id or name).
SEC_LAYOUT: Layout = (
    ("symbol", 19, 15, "string"),
    ("issue", 34, 6, "string"),
    ("status", 40, 4, "string"),
    ("name", 44, 70, "string"),
    ("exchangeid", 114, 6, "string"),
    ("sharesoutstanding", 120, 13, "bigint"),
    ("firsttrade", 133, 8, "date"),
    ("firsttradeonexchange", 141, 8, "date"),
    ("dividend", 149, 12, "double"),
    ("company_ref", 161, 60, "string"),
)

# Quarterly financial reports: year, quarter, quarter start, eight figures, two share
# counts and the company (id or name).
FIN_LAYOUT: Layout = (
    ("fi_year", 19, 4, "int"),
    ("fi_qtr", 23, 1, "int"),
    ("fi_qtr_start_date", 24, 8, "date"),
    ("fi_revenue", 40, 17, "double"),
    ("fi_net_earn", 57, 17, "double"),
    ("fi_basic_eps", 74, 12, "double"),
    ("fi_dilut_eps", 86, 12, "double"),
    ("fi_margin", 98, 12, "double"),
    ("fi_inventory", 110, 17, "double"),
    ("fi_assets", 127, 17, "double"),
    ("fi_liability", 144, 17, "double"),
    ("fi_out_basic", 161, 13, "bigint"),
    ("fi_out_dilut", 174, 13, "bigint"),
    ("company_ref", 187, 60, "string"),
)

FIN_COMPANY_REF = (187, 60)


def field(line: Column, start: int, width: int, type_name: str) -> Column:
    """One trimmed fixed-width field, cast leniently: a value that does not parse is NULL."""
    text = F.trim(F.substring(line, start, width))
    if type_name == "string":
        return text
    if type_name == "date":
        return yyyymmdd_date(text)
    return F.nullif(text, F.lit("")).try_cast(type_name)


def posting_time(line: Column) -> Column:
    return F.try_to_timestamp(F.substring(line, 1, 15), F.lit("yyyyMMdd-HHmmss")).cast("timestamp_ntz")


def record_type(line: Column) -> Column:
    return F.substring(line, 16, 3)


def is_whole_number(text: Column) -> Column:
    return text.rlike(r"^[0-9]+$")


def split_record_types(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Classify lines: CMP and SEC by their type; FIN into FIN_COMPANYID or FIN_NAME by
    whether the company reference is a whole number.  Adds ``rectype``, ``recdate`` (the
    posting date) and ``value`` (the line from character 19 on)."""
    line = F.col(line_col)
    rtype = record_type(line)
    ref = F.trim(F.substring(line, *FIN_COMPANY_REF))
    return lines.withColumns({
        "rectype": F.when(rtype == "FIN",
                          F.when(is_whole_number(ref), F.lit("FIN_COMPANYID"))
                          .otherwise(F.lit("FIN_NAME"))).otherwise(rtype),
        "recdate": yyyymmdd_date(F.substring(line, 1, 8)),
        "value": line.substr(F.lit(19), F.length(line)),
    })


def parse_fixed_width(lines: DataFrame, layout: Layout, line_col: str = "line",
                      keep: Sequence[str] = ()) -> DataFrame:
    """Slice each line into the layout's typed columns, plus posting time and date."""
    line = F.col(line_col)
    return lines.select(
        *keep,
        posting_time(line).alias("posted_at"),
        yyyymmdd_date(F.substring(line, 1, 8)).alias("posted_on"),
        *[field(line, s, w, t).alias(name) for name, s, w, t in layout])


def records(finwire: DataFrame, rectype: str, layout: Layout) -> DataFrame:
    """Distinct lines of one record type, parsed.  Identical repeated lines count once."""
    lines = finwire.select("line").where(record_type(F.col("line")) == rectype).distinct()
    return parse_fixed_width(lines, layout, keep=["line"])
