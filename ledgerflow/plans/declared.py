"""Warehouse tables written under declared schemas.

The key columns of a table are required.  Rows that lack one are set apart instead of written, and
a NULL that still reaches a required column fails the write.  Repeated keys and references without
a parent can't be refused by plain files, so they are measured.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from ledgerflow.plans.audit import VERSION_KEYS
from ledgerflow.plans.schemas import schema_of
from ledgerflow.plans.warehouse import Warehouse
from ledgerflow.sources.storage import TableStore

KEYS = {
    "DimBroker": ("sk_brokerid",),
    "DimCompany": ("sk_companyid",),
    "DimSecurity": ("sk_securityid",),
    "DimCustomer": ("sk_customerid",),
    "DimAccount": ("sk_accountid",),
    "Prospect": ("agencyid",),
    "Financial": ("sk_companyid", "fi_year", "fi_qtr"),
    "DimTrade": ("tradeid",),
    "FactCashBalances": ("sk_customerid", "sk_accountid", "sk_dateid"),
    "FactMarketHistory": ("sk_securityid", "sk_dateid"),
    "FactWatches": ("sk_customerid", "sk_securityid"),
}


def declared_schema(name: str) -> StructType:
    """The table's columns and types, its key columns as required ones."""
    return StructType([StructField(f.name, f.dataType, f.name not in KEYS[name]) for f in schema_of(name)])


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """The declared columns in their order and types.  A NULL in a required one fails the job."""
    def column(field: StructField) -> Column:
        value = F.col(field.name).cast(field.dataType)
        if not field.nullable:
            refused = F.raise_error(F.lit(f"NULL in required column {field.name}")).cast(field.dataType)
            value = F.coalesce(value, refused)
        return value.alias(field.name)

    return df.select(*map(column, schema))


def _measured(name: str, written: DataFrame, dimensions: dict[str, DataFrame]) -> list[DataFrame]:
    """Parts of a table's row in the report: its keys, and its rows without a parent."""
    keys = written.groupBy(*KEYS[name]).agg(F.count(F.lit(1)).alias("n")).agg(
        F.sum("n").alias("written"), (F.sum("n") - F.count(F.lit(1))).alias("repeated"))
    references = [key for key, parent in VERSION_KEYS.items() if key in written.columns and parent != name]
    if not references:
        return [keys]
    rows = written.select(*references)
    for key in references:
        parents = dimensions[VERSION_KEYS[key]].select(key).distinct().withColumn(f"{key}_found", F.lit(True))
        rows = rows.join(parents, key, "left")
    lost = reduce(Column.__or__, [F.col(key).isNotNull() & F.col(f"{key}_found").isNull() for key in references])
    return [keys, rows.agg(F.count_if(lost).alias("orphans"))]


def write_declared(wh: Warehouse, store: TableStore, batch: int | None = None) -> DataFrame:
    """Write every table of KEYS, as it stands after ``batch``, to ``store`` under its declared schema.

    Rows with a NULL key column go to ``<table>.quarantine``.  Returns one row per table:
    ``written`` and ``quarantined`` rows, ``repeated`` rows beyond the first of each key, and
    ``orphans``, whose surrogate keys aren't all found in the written dimensions.
    """
    written, parts = {}, []
    for name, keys in KEYS.items():
        rows = wh.table(name, batch)
        incomplete = reduce(Column.__or__, [F.col(key).isNull() for key in keys])
        written[name] = store.write(name, conform(rows.where(~incomplete), declared_schema(name)))
        apart = store.write(f"{name}.quarantine", rows.where(incomplete))
        parts.append((name, apart.agg(F.count(F.lit(1)).alias("quarantined"))))
    for name, rows in written.items():
        parts += [(name, part) for part in _measured(name, rows, written)]
    report = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True),
                    [part.withColumn("table_name", F.lit(name)) for name, part in parts])
    return report.groupBy("table_name").agg(*[
        F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("written", "quarantined", "repeated", "orphans")])
