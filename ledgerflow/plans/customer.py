"""Customer action staging, the customer dimension and the prospect table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.codes import ENTITY_STATUS_LABELS, INACTIVATING_ACTIONS
from ledgerflow.functions.expressions import (blank_to_null, date_key, decode, format_phone,
                                              iso_date, normalized_gender, version_key)
from ledgerflow.operators.rollups import latest_record
from ledgerflow.operators.temporal import forward_fill, versions_from_log
from ledgerflow.plans.analytics import PROSPECT_ATTRIBUTES, nameplate_of
from ledgerflow.plans.calendar import BatchCalendar, date_of
from ledgerflow.sources.tables import END_OF_TIME

STAGED_ACTION_COLUMNS = (
    "customerid", "accountid", "brokerid", "taxid", "accountdesc", "taxstatus", "status",
    "lastname", "firstname", "middleinitial", "gender", "tier", "dob", "addressline1",
    "addressline2", "postalcode", "city", "stateprov", "country", "phone1", "phone2", "phone3",
    "email1", "email2", "lcl_tx_id", "nat_tx_id", "update_ts", "actiontype",
)

# Descriptive customer columns that sparse actions send only when changed.
CUSTOMER_FILL_COLUMNS = (
    "taxid", "lastname", "firstname", "middleinitial", "gender", "tier", "dob", "addressline1",
    "addressline2", "postalcode", "city", "stateprov", "country", "phone1", "phone2", "phone3",
    "email1", "email2", "lcl_tx_id", "nat_tx_id",
)

DIM_CUSTOMER_COLUMNS = (
    "sk_customerid", "customerid", "taxid", "status", "lastname", "firstname", "middleinitial",
    "gender", "tier", "dob", "addressline1", "addressline2", "postalcode", "city", "stateprov",
    "country", "phone1", "phone2", "phone3", "email1", "email2", "nationaltaxratedesc",
    "nationaltaxrate", "localtaxratedesc", "localtaxrate", "agencyid", "creditrating",
    "networth", "marketingnameplate", "iscurrent", "batchid", "effectivedate", "enddate",
)

DEMOGRAPHICS = ("agencyid", "creditrating", "networth", "marketingnameplate")

PROSPECT_COLUMNS = (
    "agencyid", "sk_recorddateid", "sk_updatedateid", "batchid", "iscustomer", "lastname",
    "firstname", "middleinitial", "gender", "addressline1", "addressline2", "postalcode", "city",
    "state", "country", "phone", "income", "numbercars", "numberchildren", "maritalstatus", "age",
    "creditrating", "ownorrentflag", "employer", "numbercreditcards", "networth",
    "marketingnameplate",
)


def _text(path: str) -> Column:
    return blank_to_null(F.col(path))


def _phone(n: int) -> Column:
    base = f"customer.contact_info.c_phone_{n}"
    return format_phone(F.col(f"{base}.c_ctry_code"), F.col(f"{base}.c_area_code"),
                        F.col(f"{base}.c_local"), F.col(f"{base}.c_ext"))


def stage_customer_actions(customer_mgmt: DataFrame, *also: Column) -> DataFrame:
    """One flat, typed row per customer action, with any columns asked for besides.

    Nested leaves become flat columns (a missing branch gives NULL), empty strings become
    NULL, numbers and dates that do not parse become NULL, phones are formatted, and the
    action's status is Inactive for CLOSEACCT and INACT, else Active.
    """
    c = "customer"
    return customer_mgmt.select(
        F.col(f"{c}.c_id").alias("customerid"),
        F.col(f"{c}.account.ca_id").alias("accountid"),
        F.col(f"{c}.account.ca_b_id").alias("brokerid"),
        _text(f"{c}.c_tax_id").alias("taxid"),
        _text(f"{c}.account.ca_name").alias("accountdesc"),
        _text(f"{c}.account.ca_tax_st").try_cast("tinyint").alias("taxstatus"),
        F.when(F.col("action_type").isin(*INACTIVATING_ACTIONS), F.lit("Inactive"))
        .otherwise(F.lit("Active")).alias("status"),
        _text(f"{c}.name.c_l_name").alias("lastname"),
        _text(f"{c}.name.c_f_name").alias("firstname"),
        _text(f"{c}.name.c_m_name").alias("middleinitial"),
        _text(f"{c}.c_gndr").alias("gender"),
        _text(f"{c}.c_tier").try_cast("tinyint").alias("tier"),
        iso_date(_text(f"{c}.c_dob")).alias("dob"),
        _text(f"{c}.address.c_adline1").alias("addressline1"),
        _text(f"{c}.address.c_adline2").alias("addressline2"),
        _text(f"{c}.address.c_zipcode").alias("postalcode"),
        _text(f"{c}.address.c_city").alias("city"),
        _text(f"{c}.address.c_state_prov").alias("stateprov"),
        _text(f"{c}.address.c_ctry").alias("country"),
        _phone(1).alias("phone1"), _phone(2).alias("phone2"), _phone(3).alias("phone3"),
        _text(f"{c}.contact_info.c_prim_email").alias("email1"),
        _text(f"{c}.contact_info.c_alt_email").alias("email2"),
        _text(f"{c}.tax_info.c_lcl_tx_id").alias("lcl_tx_id"),
        _text(f"{c}.tax_info.c_nat_tx_id").alias("nat_tx_id"),
        F.col("action_ts").alias("update_ts"),
        F.col("action_type").alias("actiontype"),
        *also,
    )


# -- prospects --------------------------------------------------------------------------
def match_key(prefix: str = "") -> list[Column]:
    """Name-and-address key matching prospects to customers: upper-cased last name, first
    name, address line 1, postal code and address line 2 with NULL as ''."""
    return [F.upper(F.col(prefix + "lastname")), F.upper(F.col(prefix + "firstname")),
            F.upper(F.col(prefix + "addressline1")), F.upper(F.col(prefix + "postalcode")),
            F.upper(F.coalesce(F.col(prefix + "addressline2"), F.lit("")))]


MATCH_COLS = ("__m_last", "__m_first", "__m_addr1", "__m_zip", "__m_addr2")


def prospect_demographics(prospects: DataFrame, batch: int) -> DataFrame:
    """Per match key, the demographics of the lowest agency id in snapshot ``batch``."""
    snap = prospects.where(F.col("batchid") == batch)
    keyed = snap.select(*[k.alias(n) for k, n in zip(match_key(), MATCH_COLS)],
                        F.struct("agencyid", "creditrating", "networth",
                                 nameplate_of(snap).alias("marketingnameplate")).alias("__p"))
    best = keyed.groupBy(*MATCH_COLS).agg(F.min("__p").alias("__p"))
    return best.select(*MATCH_COLS, *[F.col(f"__p.{c}").alias(c) for c in DEMOGRAPHICS])


def attach_demographics(customers: DataFrame, demographics: DataFrame) -> DataFrame:
    """Left join customers to prospect demographics on the name-and-address key."""
    keyed = customers.withColumns(dict(zip(MATCH_COLS, match_key())))
    return keyed.join(demographics, list(MATCH_COLS), "left").drop(*MATCH_COLS)


def attach_tax_rates(customers: DataFrame, tax_rates: DataFrame, how: str = "inner") -> DataFrame:
    """Local and national tax descriptions and rates; an unknown code drops the row
    (inner) or leaves NULLs (left)."""
    lcl = tax_rates.select(F.col("tx_id").alias("__l_id"), F.col("tx_name").alias("localtaxratedesc"),
                           F.col("tx_rate").alias("localtaxrate"))
    nat = tax_rates.select(F.col("tx_id").alias("__n_id"), F.col("tx_name").alias("nationaltaxratedesc"),
                           F.col("tx_rate").alias("nationaltaxrate"))
    out = customers.join(lcl, customers["lcl_tx_id"] == lcl["__l_id"], how)
    out = out.join(nat, out["nat_tx_id"] == nat["__n_id"], how)
    return out.drop("__l_id", "__n_id")


def _finish_customer(df: DataFrame) -> DataFrame:
    """Derived columns of a customer version, in table order."""
    derived = {
        "sk_customerid": version_key("effectivedate", "customerid"),
        "gender": normalized_gender("gender"),
        "iscurrent": F.col("enddate") == F.lit(END_OF_TIME).cast("date"),
        "batchid": F.col("batchid").cast("int"),
    }
    return df.select(*[derived.get(c, F.col(c)).alias(c) for c in DIM_CUSTOMER_COLUMNS])


def dim_customer(staged: DataFrame, tax_rates: DataFrame, prospects: DataFrame) -> DataFrame:
    """DimCustomer after batch 1: versions of NEW, UPDCUST and INACT actions, each column
    forward-filled, with tax rates (unknown code drops the version) and the demographics
    of the matching batch-1 prospect."""
    actions = staged.where(F.col("actiontype").isin("NEW", "UPDCUST", "INACT"))
    order = ["update_ts", "actiontype"]
    filled = forward_fill(actions, ["customerid"], order, CUSTOMER_FILL_COLUMNS)
    versions = versions_from_log(filled, ["customerid"], order, "update_ts")
    with_tax = attach_tax_rates(versions.withColumn("batchid", F.lit(1)), tax_rates)
    with_demo = attach_demographics(with_tax, prospect_demographics(prospects, 1))
    return _finish_customer(with_demo)


def customer_feed_images(customer_feed: DataFrame, batch: int) -> DataFrame:
    """The full-image customer rows of one batch, latest sequence per customer, shaped
    like staged actions (status decoded, phones formatted)."""
    rows = customer_feed.where(F.col("batchid") == batch)
    keep = ["customerid", "taxid", "status", "lastname", "firstname", "middleinitial", "gender",
            "tier", "dob", "addressline1", "addressline2", "postalcode", "city", "stateprov",
            "country", "c_ctry_1", "c_area_1", "c_local_1", "c_ext_1", "c_ctry_2", "c_area_2",
            "c_local_2", "c_ext_2", "c_ctry_3", "c_area_3", "c_local_3", "c_ext_3", "email1",
            "email2", "lcl_tx_id", "nat_tx_id"]
    latest = latest_record(rows, ["customerid"], ["cdc_dsn"], [c for c in keep if c != "customerid"]
                           + ["cdc_flag"])
    return latest.select(
        "customerid", "taxid", decode("status", ENTITY_STATUS_LABELS).alias("status"),
        "lastname", "firstname", "middleinitial", "gender", "tier", "dob", "addressline1",
        "addressline2", "postalcode", "city", "stateprov", "country",
        *[format_phone(f"c_ctry_{n}", f"c_area_{n}", f"c_local_{n}", f"c_ext_{n}").alias(f"phone{n}")
          for n in (1, 2, 3)],
        "email1", "email2", "lcl_tx_id", "nat_tx_id", "cdc_flag")


def dim_customer_incremental(dim: DataFrame, customer_feed: DataFrame, tax_rates: DataFrame,
                             prospects: DataFrame, batch: int, day: date) -> DataFrame:
    """Apply the full-image customer changes (and prospect changes) of ``batch``, dated ``day``, to
    the dimension; returns the whole dimension after it.

    A change closes the customer's open version at the batch date and opens a new one;
    a change with an unknown tax code is skipped.  A change already applied (the open
    version started at this batch) is skipped too, so re-applying a batch changes nothing.
    Current customers without a row in the feed take the demographics of the batch's prospects.
    """
    d = F.lit(day)
    eot = F.lit(END_OF_TIME).cast("date")
    demo = prospect_demographics(prospects, batch)
    images = customer_feed_images(customer_feed, batch).drop("cdc_flag")
    changes = attach_tax_rates(images, tax_rates)
    current = dim.where(F.col("iscurrent"))
    applied = current.where((F.col("effectivedate") == d) & (F.col("batchid") == batch)) \
        .select("customerid")
    changes = changes.join(applied, "customerid", "left_anti")
    new_versions = attach_demographics(changes, demo).withColumns({
        "batchid": F.lit(batch), "effectivedate": d, "enddate": eot})
    new_versions = _finish_customer(new_versions)

    changed_ids = changes.select("customerid")
    closed = (current.join(changed_ids, "customerid", "left_semi")
              .withColumns({"enddate": d, "iscurrent": F.lit(False)}))
    sent = images.select("customerid")
    refreshed = attach_demographics(current.join(sent, "customerid", "left_anti").drop(*DEMOGRAPHICS), demo) \
        .select(*DIM_CUSTOMER_COLUMNS)
    skipped = (current.join(sent, "customerid", "left_semi").join(changed_ids, "customerid", "left_anti")
               .select(*DIM_CUSTOMER_COLUMNS))
    history = dim.where(~F.col("iscurrent"))
    return (history.unionByName(closed.select(*DIM_CUSTOMER_COLUMNS))
            .unionByName(refreshed).unionByName(skipped).unionByName(new_versions))


# -- prospect table ------------------------------------------------------------------------
def prospect_state(prospects: DataFrame, batch: int, before: DataFrame | None = None) -> DataFrame:
    """The snapshot of ``batch`` with the ``first_batch`` since which each prospect has its values.

    ``before`` is the state after the batch before it, if there was one; a prospect that it lacks
    or has with other values starts anew.
    """
    snapshot = prospects.where(F.col("batchid") == batch).select("agencyid", *PROSPECT_ATTRIBUTES)
    if before is None:
        return snapshot.withColumn("first_batch", F.lit(batch))
    earlier = before.select("agencyid", F.struct(*PROSPECT_ATTRIBUTES).alias("__was"), F.col("first_batch").alias("__since"))
    same = F.col("__since").isNotNull() & F.col("__was").eqNullSafe(F.struct(*PROSPECT_ATTRIBUTES))
    return (snapshot.join(earlier, "agencyid", "left")
            .withColumn("first_batch", F.when(same, F.col("__since")).otherwise(F.lit(batch)))
            .drop("__was", "__since"))


def prospect_table(state: DataFrame, current_customers: DataFrame, batch: int, calendar: BatchCalendar) -> DataFrame:
    """Prospect as of ``batch``, from its ``prospect_state``: with the batch their values last
    changed, date keys, marketing tags and whether a current customer matches."""
    cust_keys = current_customers.select(*[k.alias(n) for k, n in zip(match_key(), MATCH_COLS)]) \
        .distinct().withColumn("__is_customer", F.lit(True))
    keyed = state.withColumns(dict(zip(MATCH_COLS, match_key())))
    matched = keyed.join(cust_keys, list(MATCH_COLS), "left")
    return matched.select(
        "agencyid",
        date_key(F.lit(calendar[batch])).alias("sk_recorddateid"),
        date_key(date_of(F.col("first_batch"), calendar)).alias("sk_updatedateid"),
        F.col("first_batch").alias("batchid"),
        F.coalesce(F.col("__is_customer"), F.lit(False)).alias("iscustomer"),
        *[c for c in PROSPECT_ATTRIBUTES],
        nameplate_of(matched).alias("marketingnameplate"),
    ).select(*PROSPECT_COLUMNS)
