"""Reports over the loaded warehouse: revenue with subtotals, records left out, published changes."""

from __future__ import annotations

from itertools import combinations

from ledgerflow.plans import jobs
from ledgerflow.plans.revenue import DIMENSIONS, trade_revenue_cube
from ledgerflow.plans.unloaded import unloaded_records
from ledgerflow.sources.tables import FEEDS, read_feed


def test_revenue_equals_sums_over_every_subset(spark):
    brokers = {1: "NORTH", 2: None}
    customers = {10: (7, 1), 11: (7, 2), 12: (8, None)}
    companies = {100: "Banks", 101: "Mines"}
    trades = [(20170105, 1, 10, 100, 2.5, 10, 1.0, None), (20170131, 2, 11, 101, None, 10, 1.0, 0.5),
              (20170201, 9, 12, 100, 4.0, 3, None, None), (20170201, 1, 10, 999, 4.0, 3, 2.0, 2.0)]
    got = trade_revenue_cube(
        spark.createDataFrame(trades, "sk_createdateid long, sk_brokerid long, sk_customerid long, sk_companyid long, "
                                      "tradeprice double, quantity int, commission double, fee double"),
        spark.createDataFrame([*brokers.items()], "sk_brokerid long, branch string"),
        spark.createDataFrame([(k, *v) for k, v in customers.items()], "sk_customerid long, customerid long, tier tinyint"),
        spark.createDataFrame([*companies.items()], "sk_companyid long, industry string")).collect()
    want = {}
    for day, broker, customer, company, price, quantity, commission, fee in trades:
        values = (f"{day // 10000}-{day // 100 % 100:02}-01", brokers.get(broker), customers[customer][1], companies.get(company))
        for size in range(5):
            for kept in combinations(range(4), size):
                key = ("+".join(DIMENSIONS[i] for i in kept), *[v if i in kept else None for i, v in enumerate(values)])
                sums = want.setdefault(key, [0, set(), 0.0, 0.0])
                sums[0] += 1
                sums[1].add(customers[customer][0])
                sums[2] += (price or 0) * quantity
                sums[3] += (commission or 0) + (fee or 0)
    assert len(got) == len(want)
    for row in got:
        count, who, value, earned = want[(row["grouped_by"], str(row["month"]) if row["month"] else None, *row[2:5])]
        assert tuple(row[5:]) == (count, len(who), value, earned)


class Loaded:
    """The given feeds and a few fixed rows in place of the tables loaded from them."""

    def __init__(self, spark, feeds, tables):
        self.spark, self.feeds, self.tables = spark, feeds, tables

    def feed(self, name):
        return self.feeds[name]

    def table(self, name):
        rows, schema = self.tables[name]
        return self.spark.createDataFrame(rows, schema)


def test_reasons_of_records_left_out(spark, small_tables_dir):
    feeds = {name: read_feed(spark, small_tables_dir, name).limit(0) for name in FEEDS}

    def rows(name, *values):
        feeds[name] = spark.createDataFrame([], feeds[name].schema).unionByName(
            spark.createDataFrame([{"batchid": 1, **v} for v in values]) if name != "trade_history"
            else spark.createDataFrame([*values]), allowMissingColumns=True)

    rows("trades", {"t_id": 1, "t_ca_id": 4, "t_s_symb": "A"}, {"t_id": 2, "t_ca_id": 5, "t_s_symb": "B"},
         {"t_id": 3, "t_ca_id": 4, "t_s_symb": "B"}, {"t_id": 4, "t_ca_id": 4, "t_s_symb": "A"},
         {"t_id": 4, "t_ca_id": 4, "t_s_symb": "A"}, {"t_id": 5, "t_ca_id": 4, "t_s_symb": "A"})
    rows("trade_history", {"tradeid": 5, "status": "SBMT"})
    rows("customer_feed", {"customerid": 7}, {"customerid": 8}, {"customerid": 8})
    rows("account_feed", {"accountid": 4}, {"accountid": 5})
    wh = Loaded(spark, feeds, {
        "DimCompany": ([], "companyid long"), "DimSecurity": ([(50, "A")], "sk_securityid long, symbol string"),
        "DimCustomer": ([(70, 7)], "sk_customerid long, customerid long"),
        "DimAccount": ([(40, 4)], "sk_accountid long, accountid long"), "DimTrade": ([(1,)], "tradeid long"),
        "FactCashBalances": ([], "sk_accountid long, sk_dateid long"),
        "FactMarketHistory": ([], "sk_securityid long, sk_dateid long"),
        "FactWatches": ([], "sk_customerid long, sk_securityid long")})
    assert sorted(tuple(r) for r in unloaded_records(wh).collect()) == [
        ("DimAccount", "5", "code"), ("DimCustomer", "8", "code"), ("DimTrade", "2", "account"),
        ("DimTrade", "3", "security"), ("DimTrade", "4", "history"), ("DimTrade", "5", "version")]


class Batches:
    """Fixed states of two tables after each batch."""

    calendar = {1: None, 2: None}

    def __init__(self, spark, **states):
        self.spark, self.states = spark, states

    def table(self, name, batch, since=1):
        return self.spark.createDataFrame(self.states[name][batch], "a int")


def test_every_sent_trade_is_loaded_or_listed(spark, small_tables_dir):
    wh = jobs.loaded_warehouse(spark, small_tables_dir)
    listed = jobs.unloaded_records(spark, small_tables_dir)
    keys = listed.where("table_name = 'DimTrade'").select("record_key")
    assert listed.count() == listed.select("table_name", "record_key").distinct().count()
    assert keys.count() + wh.table("DimTrade").count() == wh.feed("trades").select("t_id").distinct().count()
    total = jobs.trade_revenue_cube(spark, small_tables_dir).where("grouped_by = ''").collect()
    assert [r["trades"] for r in total] == [wh.table("DimTrade").count()]
