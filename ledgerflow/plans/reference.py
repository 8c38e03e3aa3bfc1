"""Static lookups and the broker dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.codes import BROKER_JOB_CODE
from ledgerflow.sources.tables import END_OF_TIME, FIRST_DAY


def tax_rates(ref_codes: DataFrame) -> DataFrame:
    """TaxRate: one row per TAX code, copied exactly."""
    return (ref_codes.where(F.col("kind") == "TAX")
            .select(F.col("code").alias("tx_id"), F.col("name").alias("tx_name"),
                    F.col("rate").cast("float").alias("tx_rate")))


def industries(ref_codes: DataFrame) -> DataFrame:
    """Industry: one row per INDUSTRY code with its sector."""
    return (ref_codes.where(F.col("kind") == "INDUSTRY")
            .select(F.col("code").alias("in_id"), F.col("name").alias("in_name"),
                    F.col("parent_code").alias("in_sc_id")))


def dim_broker(hr_employees: DataFrame) -> DataFrame:
    """DimBroker: employees whose job code reads as 314, one open version each, valid
    from the first calendar date."""
    code = F.trim(F.col("employeejobcode"))
    is_broker = code.rlike(r"^[+-]?[0-9]+$") & (code.try_cast("int") == BROKER_JOB_CODE)
    return hr_employees.where(is_broker).select(
        F.col("employeeid").alias("sk_brokerid"),
        F.col("employeeid").alias("brokerid"),
        "managerid",
        F.col("employeefirstname").alias("firstname"),
        F.col("employeelastname").alias("lastname"),
        F.col("employeemi").alias("middleinitial"),
        F.col("employeebranch").alias("branch"),
        F.col("employeeoffice").alias("office"),
        F.col("employeephone").alias("phone"),
        F.lit(True).alias("iscurrent"),
        F.lit(1).alias("batchid"),
        F.lit(FIRST_DAY).cast("date").alias("effectivedate"),
        F.lit(END_OF_TIME).cast("date").alias("enddate"))
