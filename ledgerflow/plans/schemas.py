"""Typed definitions of every warehouse table, used to create the empty warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

WAREHOUSE_DDL = {
    "TaxRate": "tx_id string, tx_name string, tx_rate float",
    "Industry": "in_id string, in_name string, in_sc_id string",
    "BatchDate": "batchid int, batchdate date",
    "DimBroker": (
        "sk_brokerid bigint, brokerid bigint, managerid bigint, firstname string, lastname string, "
        "middleinitial string, branch string, office string, phone string, iscurrent boolean, "
        "batchid int, effectivedate date, enddate date"),
    "DimCompany": (
        "sk_companyid bigint, companyid bigint, status string, name string, industry string, "
        "sprating string, islowgrade boolean, ceo string, addressline1 string, addressline2 string, "
        "postalcode string, city string, stateprov string, country string, description string, "
        "foundingdate date, iscurrent boolean, batchid int, effectivedate date, enddate date"),
    "DimSecurity": (
        "sk_securityid bigint, symbol string, issue string, status string, name string, "
        "exchangeid string, sk_companyid bigint, sharesoutstanding bigint, firsttrade date, "
        "firsttradeonexchange date, dividend double, iscurrent boolean, batchid int, "
        "effectivedate date, enddate date"),
    "Financial": (
        "sk_companyid bigint, fi_year int, fi_qtr int, fi_qtr_start_date date, fi_revenue double, "
        "fi_net_earn double, fi_basic_eps double, fi_dilut_eps double, fi_margin double, "
        "fi_inventory double, fi_assets double, fi_liability double, fi_out_basic bigint, "
        "fi_out_dilut bigint"),
    "DimCustomer": (
        "sk_customerid bigint, customerid bigint, taxid string, status string, lastname string, "
        "firstname string, middleinitial string, gender string, tier tinyint, dob date, "
        "addressline1 string, addressline2 string, postalcode string, city string, "
        "stateprov string, country string, phone1 string, phone2 string, phone3 string, "
        "email1 string, email2 string, nationaltaxratedesc string, nationaltaxrate float, "
        "localtaxratedesc string, localtaxrate float, agencyid string, creditrating int, "
        "networth int, marketingnameplate string, iscurrent boolean, batchid int, "
        "effectivedate date, enddate date"),
    "DimAccount": (
        "sk_accountid bigint, accountid bigint, sk_brokerid bigint, sk_customerid bigint, "
        "accountdesc string, taxstatus tinyint, status string, iscurrent boolean, batchid int, "
        "effectivedate date, enddate date"),
    "Prospect": (
        "agencyid string, sk_recorddateid bigint, sk_updatedateid bigint, batchid int, "
        "iscustomer boolean, lastname string, firstname string, middleinitial string, "
        "gender string, addressline1 string, addressline2 string, postalcode string, city string, "
        "state string, country string, phone string, income string, numbercars int, "
        "numberchildren int, maritalstatus string, age int, creditrating int, "
        "ownorrentflag string, employer string, numbercreditcards int, networth int, "
        "marketingnameplate string"),
    "DimTrade": (
        "tradeid bigint, sk_brokerid bigint, sk_createdateid bigint, sk_createtimeid bigint, "
        "sk_closedateid bigint, sk_closetimeid bigint, status string, type string, "
        "cashflag boolean, sk_securityid bigint, sk_companyid bigint, quantity int, "
        "bidprice double, sk_customerid bigint, sk_accountid bigint, executedby string, "
        "tradeprice double, fee double, commission double, tax double, batchid int, "
        "closed boolean"),
    "FactCashBalances": (
        "sk_customerid bigint, sk_accountid bigint, sk_dateid bigint, cash double, batchid int"),
    "FactMarketHistory": (
        "sk_securityid bigint, sk_companyid bigint, sk_dateid bigint, peratio double, "
        "yield double, fiftytwoweekhigh double, sk_fiftytwoweekhighdate bigint, "
        "fiftytwoweeklow double, sk_fiftytwoweeklowdate bigint, closeprice double, "
        "dayhigh double, daylow double, volume int, batchid int"),
    "FactWatches": (
        "sk_customerid bigint, sk_securityid bigint, sk_dateid_dateplaced bigint, "
        "sk_dateid_dateremoved bigint, batchid int, removed boolean"),
    "FactHoldings": (
        "tradeid bigint, currenttradeid bigint, sk_customerid bigint, sk_accountid bigint, "
        "sk_securityid bigint, sk_companyid bigint, sk_dateid bigint, sk_timeid bigint, "
        "currentprice double, currentholding int, batchid int"),
    "DImessages": (
        "messagedateandtime timestamp_ntz, batchid int, messagesource string, "
        "messagetext string, messagetype string, messagedata string"),
}


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(WAREHOUSE_DDL[name])


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], schema_of(name))
