"""Company, security and financial-report tables from the fixed-width news lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.codes import ENTITY_STATUS_LABELS
from ledgerflow.functions.expressions import (clean_rating, decode, is_low_grade, text_key,
                                              version_key)
from ledgerflow.operators.temporal import as_of_join, interval_overlap_join, versions_from_log
from ledgerflow.sources.finwire import CMP_LAYOUT, FIN_LAYOUT, SEC_LAYOUT, records
from ledgerflow.sources.tables import END_OF_TIME

DIM_COMPANY_COLUMNS = (
    "sk_companyid", "companyid", "status", "name", "industry", "sprating", "islowgrade", "ceo",
    "addressline1", "addressline2", "postalcode", "city", "stateprov", "country", "description",
    "foundingdate", "iscurrent", "batchid", "effectivedate", "enddate",
)

DIM_SECURITY_COLUMNS = (
    "sk_securityid", "symbol", "issue", "status", "name", "exchangeid", "sk_companyid",
    "sharesoutstanding", "firsttrade", "firsttradeonexchange", "dividend", "iscurrent",
    "batchid", "effectivedate", "enddate",
)

FINANCIAL_COLUMNS = (
    "sk_companyid", "fi_year", "fi_qtr", "fi_qtr_start_date", "fi_revenue", "fi_net_earn",
    "fi_basic_eps", "fi_dilut_eps", "fi_margin", "fi_inventory", "fi_assets", "fi_liability",
    "fi_out_basic", "fi_out_dilut",
)


def _is_current() -> F.Column:
    return F.col("enddate") == F.lit(END_OF_TIME).cast("date")


def dim_company(finwire: DataFrame, industry: DataFrame) -> DataFrame:
    """DimCompany: type-2 history per company id from CMP lines.

    Lines with an unknown industry are dropped before versioning; a version ends at the
    posting date of the company's next line, and the day's last line wins.
    """
    cmp = records(finwire, "CMP", CMP_LAYOUT)
    joined = cmp.join(industry, cmp["industryid"] == industry["in_id"])
    versions = versions_from_log(
        joined.withColumn("companyid", F.col("cik").try_cast("bigint")),
        ["companyid"], ["posted_at", "line"], "posted_at")
    return versions.select(
        version_key("effectivedate", "companyid").alias("sk_companyid"),
        "companyid",
        decode("status", ENTITY_STATUS_LABELS).alias("status"),
        F.col("companyname").alias("name"),
        F.col("in_name").alias("industry"),
        clean_rating("sprating").alias("sprating"),
        is_low_grade("sprating").alias("islowgrade"),
        F.col("ceoname").alias("ceo"),
        F.col("addrline1").alias("addressline1"),
        F.col("addrline2").alias("addressline2"),
        "postalcode", "city",
        F.col("stateprovince").alias("stateprov"),
        "country", "description", "foundingdate",
        _is_current().alias("iscurrent"),
        F.lit(1).alias("batchid"),
        "effectivedate", "enddate")


def company_names(companies: DataFrame) -> DataFrame:
    """Distinct (name, companyid) pairs over all versions, for name references."""
    return companies.select(F.col("name").alias("ref_name"),
                            F.col("companyid").alias("ref_companyid")).distinct()


def resolve_company(lines: DataFrame, names: DataFrame, ref: str = "company_ref",
                    out: str = "companyid") -> DataFrame:
    """Company id of a reference that holds either a zero-padded id or a name.

    Instead of an OR join, numeric references are cast and only name references look up
    the name table (a plain equi-join); unresolved names give NULL.  Numeric references get
    keys of their own that match no name, so they spread over all partitions.
    """
    numeric = F.col(ref).rlike(r"^[0-9]+$")
    keyed = lines.withColumn("__by_name", F.when(numeric, F.concat(F.lit("\0"), F.col(ref))).otherwise(F.col(ref)))
    joined = keyed.join(names, keyed["__by_name"] == names["ref_name"], "left")
    return (joined.withColumn(out, F.when(numeric, F.col(ref).try_cast("bigint"))
                              .otherwise(F.col("ref_companyid")))
            .drop("__by_name", "ref_name", "ref_companyid"))


def dim_security(finwire: DataFrame, companies: DataFrame) -> DataFrame:
    """DimSecurity: type-2 history per symbol, split again at every version of the
    issuing company (strict overlap, clipped to the intersection)."""
    sec = records(finwire, "SEC", SEC_LAYOUT)
    versions = versions_from_log(sec, ["symbol"], ["posted_at", "line"], "posted_at")
    resolved = resolve_company(versions, company_names(companies))
    company_versions = companies.select(
        F.col("companyid").alias("c_companyid"), "sk_companyid",
        F.col("effectivedate").alias("c_eff"), F.col("enddate").alias("c_end"))
    split = interval_overlap_join(resolved, company_versions, [("companyid", "c_companyid")],
                                  ("effectivedate", "enddate"), ("c_eff", "c_end"))
    return split.select(
        text_key("symbol", "effectivedate").alias("sk_securityid"),
        "symbol", "issue",
        decode("status", ENTITY_STATUS_LABELS).alias("status"),
        "name", "exchangeid", "sk_companyid", "sharesoutstanding", "firsttrade",
        "firsttradeonexchange", "dividend",
        _is_current().alias("iscurrent"),
        F.lit(1).alias("batchid"),
        "effectivedate", "enddate")


def financial_lines(finwire: DataFrame, companies: DataFrame) -> DataFrame:
    """Parsed FIN lines (distinct) with the resolved company id; unresolved are dropped."""
    fin = records(finwire, "FIN", FIN_LAYOUT)
    return resolve_company(fin, company_names(companies)).where(F.col("companyid").isNotNull())


def financial(finwire: DataFrame, companies: DataFrame) -> DataFrame:
    """Financial: each report tied to the company version valid on its posting date."""
    fin = financial_lines(finwire, companies)
    versions = companies.select(F.col("companyid").alias("c_companyid"), "sk_companyid",
                                "effectivedate", "enddate")
    joined = as_of_join(fin, versions, [("companyid", "c_companyid")], F.col("posted_on"))
    return joined.select(*FINANCIAL_COLUMNS)


def company_ids_from_lines(finwire: DataFrame) -> DataFrame:
    """(name, cik) of every CMP line, for resolving FIN lines without the dimension."""
    cmp = records(finwire, "CMP", CMP_LAYOUT)
    return cmp.select(F.col("companyname").alias("ref_name"),
                      F.col("cik").try_cast("bigint").alias("ref_companyid")).distinct()


def fin_records_by_company(finwire: DataFrame) -> DataFrame:
    """Distinct FIN lines with company id: the numeric reference, or the cik of CMP lines
    with that exact name; lines naming no known company are dropped."""
    fin = records(finwire, "FIN", FIN_LAYOUT)
    return resolve_company(fin, company_ids_from_lines(finwire)).where(F.col("companyid").isNotNull())
