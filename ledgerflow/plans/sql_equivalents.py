"""The results of several jobs stated independently in plain SQL (DuckDB dialect), over the
raw feed tables registered as views under their own names.  Tests run these next to the
Spark jobs and compare the two results as bags of rows."""

from __future__ import annotations

from ledgerflow.plans.analytics import PROSPECT_ATTRIBUTES

# Marketing labels per prospect snapshot row.
PROSPECT_MARKETING_TAGS = """
WITH p AS (
  SELECT agencyid, batchid, networth, numberchildren, numbercreditcards, age, creditrating,
         numbercars,
         CASE WHEN regexp_full_match(trim(income, ' '), '[0-9]+')
              THEN TRY_CAST(trim(income, ' ') AS BIGINT) END AS inc
  FROM prospects)
SELECT agencyid, batchid,
  concat_ws('+',
    CASE WHEN coalesce(networth > 1000000 OR inc > 200000, false) THEN 'HighValue' END,
    CASE WHEN coalesce(numberchildren > 3 OR numbercreditcards > 5, false) THEN 'Expenses' END,
    CASE WHEN coalesce(age > 45, false) THEN 'Boomer' END,
    CASE WHEN coalesce(inc < 50000 OR creditrating < 600 OR networth < 100000, false)
         THEN 'MoneyAlert' END,
    CASE WHEN coalesce(numbercars > 3 OR numbercreditcards > 7, false) THEN 'Spender' END,
    CASE WHEN coalesce(age < 25 AND networth > 1000000, false) THEN 'Inherited' END
  ) AS marketingnameplate
FROM p
"""

# 52-week (365-row) extremes with the earliest date of each, by a plain sliding frame.
FIFTY_TWO_WEEK_EXTREMES = """
WITH m AS (SELECT DISTINCT * FROM daily_market),
w AS (
  SELECT dm_s_symb, dm_date,
         max({'v': dm_high, 'd': -(dm_date - DATE '1970-01-01')}) OVER win AS hi,
         min({'v': dm_low, 'd': (dm_date - DATE '1970-01-01')}) OVER win AS lo
  FROM m
  WINDOW win AS (PARTITION BY dm_s_symb
                 ORDER BY dm_date, dm_high, dm_low, dm_close, dm_vol NULLS FIRST, batchid
                 ROWS BETWEEN 364 PRECEDING AND CURRENT ROW))
SELECT dm_s_symb, dm_date,
       hi.v AS high52, DATE '1970-01-01' + CAST(-hi.d AS INTEGER) AS high52_date,
       lo.v AS low52, DATE '1970-01-01' + CAST(lo.d AS INTEGER) AS low52_date
FROM w
"""

# Sum of the four previous reports' basic EPS per company.
TRAILING_EPS = """
WITH fin AS (SELECT DISTINCT line FROM finwire WHERE substr(line, 16, 3) = 'FIN'),
cmp AS (
  SELECT DISTINCT trim(substr(line, 19, 60), ' ') AS name,
         TRY_CAST(trim(substr(line, 79, 10), ' ') AS BIGINT) AS cik
  FROM finwire WHERE substr(line, 16, 3) = 'CMP'),
f AS (
  SELECT trim(substr(line, 187, 60), ' ') AS ref,
         TRY_CAST(trim(substr(line, 19, 4), ' ') AS INTEGER) AS fi_year,
         TRY_CAST(trim(substr(line, 23, 1), ' ') AS INTEGER) AS fi_qtr,
         CAST(TRY_STRPTIME(trim(substr(line, 24, 8), ' '), '%Y%m%d') AS DATE) AS fi_qtr_start_date,
         TRY_CAST(trim(substr(line, 74, 12), ' ') AS DOUBLE) AS eps,
         TRY_STRPTIME(substr(line, 1, 15), '%Y%m%d-%H%M%S') AS posted
  FROM fin),
r AS (
  SELECT CASE WHEN regexp_full_match(f.ref, '[0-9]+') THEN CAST(f.ref AS BIGINT) ELSE cmp.cik END
           AS companyid, f.*
  FROM f LEFT JOIN cmp ON NOT regexp_full_match(f.ref, '[0-9]+') AND cmp.name = f.ref)
SELECT companyid, fi_year, fi_qtr, fi_qtr_start_date, eps,
       sum(eps) OVER (PARTITION BY companyid ORDER BY fi_qtr_start_date, posted
                      ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS eps4
FROM r WHERE companyid IS NOT NULL
"""

# Daily net movement and running balance per account.
RUNNING_CASH_BALANCE = """
WITH c AS (SELECT DISTINCT accountid, ct_dts, ct_amt, ct_name FROM cash_transactions),
d AS (
  SELECT accountid, CAST(ct_dts AS DATE) AS day, sum(CAST(ct_amt AS DECIMAL(18, 2))) AS daily_total
  FROM c GROUP BY accountid, CAST(ct_dts AS DATE))
SELECT accountid, day, CAST(daily_total AS DOUBLE) AS daily_total,
       CAST(sum(daily_total) OVER (PARTITION BY accountid ORDER BY day) AS DOUBLE) AS balance
FROM d
"""

# Trade status-history summary.
TRADE_LIFECYCLE = """
WITH h AS (SELECT DISTINCT tradeid, th_dts, status FROM trade_history),
g AS (SELECT tradeid, min(th_dts) AS create_ts, max(th_dts) AS last_ts, count(*) AS changes
      FROM h GROUP BY tradeid),
l AS (SELECT h.tradeid, max(h.status) AS last_status
      FROM h JOIN g ON h.tradeid = g.tradeid AND h.th_dts = g.last_ts GROUP BY h.tradeid)
SELECT g.tradeid, create_ts, last_ts, last_status,
       CASE WHEN last_status IN ('CMPT', 'CNCL') THEN last_ts END AS close_ts, changes
FROM g JOIN l ON g.tradeid = l.tradeid
"""

# Latest whole record per trade.
LATEST_TRADE_STATE = """
WITH t AS (SELECT DISTINCT * FROM trades),
r AS (
  SELECT *,
    row_number() OVER (PARTITION BY t_id ORDER BY t_dts DESC, cdc_dsn DESC NULLS LAST) AS rn,
    min(t_dts) OVER (PARTITION BY t_id) AS first_dts,
    min(batchid) OVER (PARTITION BY t_id) AS first_batch,
    max(batchid) OVER (PARTITION BY t_id) AS last_batch,
    count(*) OVER (PARTITION BY t_id) AS n_rows
  FROM t)
SELECT t_id, t_dts, t_st_id, t_tt_id, t_is_cash, t_s_symb, quantity, bidprice, t_ca_id,
       executedby, tradeprice, fee, commission, tax, first_dts, first_batch, last_batch,
       cdc_flag AS last_flag, n_rows AS rows
FROM r WHERE rn = 1
"""

# Runs of unchanged prospect snapshots over consecutive batches.
PROSPECT_SNAPSHOT_RUNS = """
WITH s AS (
  SELECT p.agencyid, p.batchid, CASE WHEN q.agencyid IS NULL THEN 1 ELSE 0 END AS is_start
  FROM prospects p LEFT JOIN prospects q
    ON q.agencyid = p.agencyid AND q.batchid = p.batchid - 1
   AND """ + "\n   AND ".join(f"q.{a} IS NOT DISTINCT FROM p.{a}" for a in PROSPECT_ATTRIBUTES) + """),
g AS (SELECT agencyid, batchid,
             sum(is_start) OVER (PARTITION BY agencyid ORDER BY batchid) AS grp FROM s)
SELECT agencyid, min(batchid) AS first_batch, max(batchid) AS last_batch
FROM g GROUP BY agencyid, grp
"""

# Record type, posting date and payload of every financial news line.
FINWIRE_RECORD_SPLIT = """
SELECT file_name,
       CASE WHEN substr(line, 16, 3) = 'FIN' THEN
              CASE WHEN regexp_full_match(trim(substr(line, 187, 60), ' '), '[0-9]+')
                   THEN 'FIN_COMPANYID' ELSE 'FIN_NAME' END
            ELSE substr(line, 16, 3) END AS rectype,
       CAST(TRY_STRPTIME(substr(line, 1, 8), '%Y%m%d') AS DATE) AS recdate,
       substr(line, 19) AS value
FROM finwire
"""

# Tax-rate lookup table.
REFERENCE_TABLES = """
SELECT code AS tx_id, name AS tx_name, rate AS tx_rate FROM ref_codes WHERE kind = 'TAX'
"""

# Broker dimension.
DIM_BROKER = """
SELECT employeeid AS sk_brokerid, employeeid AS brokerid, managerid,
       employeefirstname AS firstname, employeelastname AS lastname,
       employeemi AS middleinitial, employeebranch AS branch, employeeoffice AS office,
       employeephone AS phone, true AS iscurrent, 1 AS batchid,
       DATE '1950-01-01' AS effectivedate, DATE '9999-12-31' AS enddate
FROM hr_employees
WHERE regexp_full_match(trim(employeejobcode, ' '), '[+-]?[0-9]+')
  AND TRY_CAST(trim(employeejobcode, ' ') AS INTEGER) = 314
"""


def _phone_sql(n: int) -> str:
    p = f"customer.contact_info.c_phone_{n}"
    return (f"CASE WHEN NULLIF({p}.c_local, '') IS NULL THEN NULL ELSE "
            f"coalesce('+' || NULLIF({p}.c_ctry_code, '') || ' ', '') || "
            f"coalesce('(' || NULLIF({p}.c_area_code, '') || ') ', '') || "
            f"{p}.c_local || coalesce(NULLIF({p}.c_ext, ''), '') END AS phone{n}")


# One flat, typed row per customer action.
STAGE_CUSTOMER_ACTIONS = """
SELECT customer.c_id AS customerid, customer.account.ca_id AS accountid,
       customer.account.ca_b_id AS brokerid, NULLIF(customer.c_tax_id, '') AS taxid,
       NULLIF(customer.account.ca_name, '') AS accountdesc,
       TRY_CAST(NULLIF(customer.account.ca_tax_st, '') AS TINYINT) AS taxstatus,
       CASE WHEN action_type IN ('CLOSEACCT', 'INACT') THEN 'Inactive' ELSE 'Active' END AS status,
       NULLIF(customer.name.c_l_name, '') AS lastname, NULLIF(customer.name.c_f_name, '') AS firstname,
       NULLIF(customer.name.c_m_name, '') AS middleinitial, NULLIF(customer.c_gndr, '') AS gender,
       TRY_CAST(NULLIF(customer.c_tier, '') AS TINYINT) AS tier,
       CASE WHEN regexp_full_match(customer.c_dob, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN TRY_CAST(customer.c_dob AS DATE) END AS dob,
       NULLIF(customer.address.c_adline1, '') AS addressline1,
       NULLIF(customer.address.c_adline2, '') AS addressline2,
       NULLIF(customer.address.c_zipcode, '') AS postalcode,
       NULLIF(customer.address.c_city, '') AS city,
       NULLIF(customer.address.c_state_prov, '') AS stateprov,
       NULLIF(customer.address.c_ctry, '') AS country,
       """ + ",\n       ".join(_phone_sql(n) for n in (1, 2, 3)) + """,
       NULLIF(customer.contact_info.c_prim_email, '') AS email1,
       NULLIF(customer.contact_info.c_alt_email, '') AS email2,
       NULLIF(customer.tax_info.c_lcl_tx_id, '') AS lcl_tx_id,
       NULLIF(customer.tax_info.c_nat_tx_id, '') AS nat_tx_id,
       action_ts AS update_ts, action_type AS actiontype
FROM customer_mgmt
"""

_RATINGS = "'AAA','AA+','AA','AA-','A+','A','A-','BBB+','BBB','BBB-'"
_LOW_RATINGS = "'BB+','BB','BB-','B+','B','B-','CCC+','CCC','CCC-','CC','C','D'"


def _field(start: int, width: int) -> str:
    return f"trim(substr(line, {start}, {width}), ' ')"


# Company versions from fixed-width CMP lines.
DIM_COMPANY = f"""
WITH l AS (SELECT DISTINCT line FROM finwire WHERE substr(line, 16, 3) = 'CMP'),
c AS (
  SELECT line, TRY_STRPTIME(substr(line, 1, 15), '%Y%m%d-%H%M%S') AS pts,
         {_field(19, 60)} AS name, TRY_CAST({_field(79, 10)} AS BIGINT) AS companyid,
         {_field(89, 4)} AS st, {_field(93, 2)} AS ind, {_field(95, 4)} AS rating,
         CASE WHEN regexp_full_match({_field(99, 8)}, '[0-9]{{8}}')
              THEN CAST(TRY_STRPTIME({_field(99, 8)}, '%Y%m%d') AS DATE) END AS foundingdate,
         {_field(107, 80)} AS addressline1, {_field(187, 80)} AS addressline2,
         {_field(267, 12)} AS postalcode, {_field(279, 25)} AS city, {_field(304, 20)} AS stateprov,
         {_field(324, 24)} AS country, {_field(348, 46)} AS ceo, {_field(394, 150)} AS description
  FROM l),
j AS (SELECT c.*, r.name AS industry FROM c JOIN ref_codes r ON r.kind = 'INDUSTRY' AND r.code = c.ind),
v AS (SELECT *, CAST(pts AS DATE) AS effectivedate,
             coalesce(lead(CAST(pts AS DATE)) OVER (PARTITION BY companyid ORDER BY pts, line),
                      DATE '9999-12-31') AS enddate
      FROM j)
SELECT CAST(strftime(effectivedate, '%Y%m%d') || CAST(companyid AS VARCHAR) AS BIGINT) AS sk_companyid,
       companyid,
       CASE st WHEN 'ACTV' THEN 'Active' WHEN 'INAC' THEN 'Inactive' END AS status,
       name, industry,
       CASE WHEN rating IN ({_RATINGS}, {_LOW_RATINGS}) THEN rating END AS sprating,
       CASE WHEN rating IN ({_RATINGS}) THEN false WHEN rating IN ({_LOW_RATINGS}) THEN true END AS islowgrade,
       ceo, addressline1, addressline2, postalcode, city, stateprov, country, description,
       foundingdate, enddate = DATE '9999-12-31' AS iscurrent, 1 AS batchid, effectivedate, enddate
FROM v WHERE effectivedate < enddate
"""


def _num(start: int, width: int, kind: str) -> str:
    return f"TRY_CAST(NULLIF({_field(start, width)}, '') AS {kind})"


# Quarterly reports tied to the company version valid on the posting date.
FINANCIAL = f"""
WITH dc AS ({DIM_COMPANY}),
f AS (SELECT DISTINCT line FROM finwire WHERE substr(line, 16, 3) = 'FIN'),
p AS (
  SELECT CAST(TRY_STRPTIME(substr(line, 1, 8), '%Y%m%d') AS DATE) AS posted,
         {_field(187, 60)} AS ref,
         {_num(19, 4, 'INTEGER')} AS fi_year, {_num(23, 1, 'INTEGER')} AS fi_qtr,
         CAST(TRY_STRPTIME({_field(24, 8)}, '%Y%m%d') AS DATE) AS fi_qtr_start_date,
         {_num(40, 17, 'DOUBLE')} AS fi_revenue, {_num(57, 17, 'DOUBLE')} AS fi_net_earn,
         {_num(74, 12, 'DOUBLE')} AS fi_basic_eps, {_num(86, 12, 'DOUBLE')} AS fi_dilut_eps,
         {_num(98, 12, 'DOUBLE')} AS fi_margin, {_num(110, 17, 'DOUBLE')} AS fi_inventory,
         {_num(127, 17, 'DOUBLE')} AS fi_assets, {_num(144, 17, 'DOUBLE')} AS fi_liability,
         {_num(161, 13, 'BIGINT')} AS fi_out_basic, {_num(174, 13, 'BIGINT')} AS fi_out_dilut
  FROM f),
names AS (SELECT DISTINCT name, companyid FROM dc),
r AS (SELECT p.*, CASE WHEN regexp_full_match(p.ref, '[0-9]+') THEN TRY_CAST(p.ref AS BIGINT)
                       ELSE names.companyid END AS cid
      FROM p LEFT JOIN names ON NOT regexp_full_match(p.ref, '[0-9]+') AND names.name = p.ref)
SELECT dc.sk_companyid, fi_year, fi_qtr, fi_qtr_start_date, fi_revenue, fi_net_earn, fi_basic_eps,
       fi_dilut_eps, fi_margin, fi_inventory, fi_assets, fi_liability, fi_out_basic, fi_out_dilut
FROM r JOIN dc ON dc.companyid = r.cid AND dc.effectivedate <= r.posted AND r.posted < dc.enddate
"""


def _nameplate_sql(p: str) -> str:
    inc = (f"(CASE WHEN regexp_full_match(trim({p}.income, ' '), '[0-9]+') "
           f"THEN TRY_CAST(trim({p}.income, ' ') AS BIGINT) END)")
    return ("concat_ws('+', "
            f"CASE WHEN coalesce({p}.networth > 1000000 OR {inc} > 200000, false) THEN 'HighValue' END, "
            f"CASE WHEN coalesce({p}.numberchildren > 3 OR {p}.numbercreditcards > 5, false) THEN 'Expenses' END, "
            f"CASE WHEN coalesce({p}.age > 45, false) THEN 'Boomer' END, "
            f"CASE WHEN coalesce({inc} < 50000 OR {p}.creditrating < 600 OR {p}.networth < 100000, false) "
            "THEN 'MoneyAlert' END, "
            f"CASE WHEN coalesce({p}.numbercars > 3 OR {p}.numbercreditcards > 7, false) THEN 'Spender' END, "
            f"CASE WHEN coalesce({p}.age < 25 AND {p}.networth > 1000000, false) THEN 'Inherited' END)")


_FILLED = ("taxid", "lastname", "firstname", "middleinitial", "gender", "tier", "dob",
           "addressline1", "addressline2", "postalcode", "city", "stateprov", "country", "phone1",
           "phone2", "phone3", "email1", "email2", "lcl_tx_id", "nat_tx_id")

# Customer versions of batch 1.
DIM_CUSTOMER = f"""
WITH s AS ({STAGE_CUSTOMER_ACTIONS}),
a AS (SELECT * FROM s WHERE actiontype IN ('NEW', 'UPDCUST', 'INACT')),
f AS (
  SELECT customerid, status, update_ts, actiontype,
         """ + ",\n         ".join(f"last_value({c} IGNORE NULLS) OVER w AS {c}" for c in _FILLED) + f"""
  FROM a
  WINDOW w AS (PARTITION BY customerid ORDER BY update_ts, actiontype
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
v AS (SELECT *, CAST(update_ts AS DATE) AS effectivedate,
             coalesce(lead(CAST(update_ts AS DATE)) OVER (PARTITION BY customerid ORDER BY update_ts, actiontype),
                      DATE '9999-12-31') AS enddate
      FROM f),
best AS (
  SELECT upper(lastname) AS l, upper(firstname) AS fn, upper(addressline1) AS a1,
         upper(postalcode) AS z, upper(coalesce(addressline2, '')) AS a2, min(agencyid) AS agencyid
  FROM prospects WHERE batchid = 1 GROUP BY ALL),
pd AS (SELECT best.*, p.creditrating, p.networth, {_nameplate_sql('p')} AS marketingnameplate
       FROM best JOIN prospects p ON p.batchid = 1 AND p.agencyid = best.agencyid)
SELECT CAST(strftime(effectivedate, '%Y%m%d') || CAST(customerid AS VARCHAR) AS BIGINT) AS sk_customerid,
       customerid, taxid, status, lastname, firstname, middleinitial,
       CASE WHEN upper(gender) IN ('M', 'F') THEN upper(gender) ELSE 'U' END AS gender,
       tier, dob, addressline1, addressline2, postalcode, city, stateprov, country,
       phone1, phone2, phone3, email1, email2,
       nt.name AS nationaltaxratedesc, nt.rate AS nationaltaxrate,
       lt.name AS localtaxratedesc, lt.rate AS localtaxrate,
       pd.agencyid, pd.creditrating, pd.networth, pd.marketingnameplate,
       enddate = DATE '9999-12-31' AS iscurrent, 1 AS batchid, effectivedate, enddate
FROM v
JOIN ref_codes lt ON lt.kind = 'TAX' AND lt.code = v.lcl_tx_id
JOIN ref_codes nt ON nt.kind = 'TAX' AND nt.code = v.nat_tx_id
LEFT JOIN pd ON pd.l = upper(v.lastname) AND pd.fn = upper(v.firstname)
            AND pd.a1 = upper(v.addressline1) AND pd.z = upper(v.postalcode)
            AND pd.a2 = upper(coalesce(v.addressline2, ''))
WHERE effectivedate < enddate
"""


def _date8(expr: str) -> str:
    return (f"CASE WHEN regexp_full_match({expr}, '[0-9]{{8}}') "
            f"THEN CAST(TRY_STRPTIME({expr}, '%Y%m%d') AS DATE) END")


def _key(expr: str, fmt: str = "%Y%m%d") -> str:
    return f"CAST(strftime({expr}, '{fmt}') AS BIGINT)"


_EOT = "DATE '9999-12-31'"

# Security versions split at every version of the issuing company.
DIM_SECURITY = f"""
WITH dc AS ({DIM_COMPANY}),
l AS (SELECT DISTINCT line FROM finwire WHERE substr(line, 16, 3) = 'SEC'),
s AS (
  SELECT line, TRY_STRPTIME(substr(line, 1, 15), '%Y%m%d-%H%M%S') AS pts,
         {_field(19, 15)} AS symbol, {_field(34, 6)} AS issue, {_field(40, 4)} AS st,
         {_field(44, 70)} AS name, {_field(114, 6)} AS exchangeid,
         {_num(120, 13, 'BIGINT')} AS sharesoutstanding,
         {_date8(_field(133, 8))} AS firsttrade, {_date8(_field(141, 8))} AS firsttradeonexchange,
         {_num(149, 12, 'DOUBLE')} AS dividend, {_field(161, 60)} AS ref
  FROM l),
v AS (SELECT *, CAST(pts AS DATE) AS eff,
             coalesce(lead(CAST(pts AS DATE)) OVER (PARTITION BY symbol ORDER BY pts, line), {_EOT}) AS en
      FROM s),
names AS (SELECT DISTINCT name, companyid FROM dc),
r AS (SELECT v.*, CASE WHEN regexp_full_match(v.ref, '[0-9]+') THEN TRY_CAST(v.ref AS BIGINT)
                       ELSE names.companyid END AS cid
      FROM v LEFT JOIN names ON NOT regexp_full_match(v.ref, '[0-9]+') AND names.name = v.ref
      WHERE v.eff < v.en),
x AS (SELECT r.*, dc.sk_companyid, greatest(r.eff, dc.effectivedate) AS effectivedate,
             least(r.en, dc.enddate) AS enddate
      FROM r JOIN dc ON dc.companyid = r.cid AND r.eff < dc.enddate AND dc.effectivedate < r.en)
SELECT ('0x' || substr(md5(symbol || '|' || strftime(effectivedate, '%Y-%m-%d')), 1, 15))::BIGINT AS sk_securityid,
       symbol, issue, CASE st WHEN 'ACTV' THEN 'Active' WHEN 'INAC' THEN 'Inactive' END AS status,
       name, exchangeid, sk_companyid, sharesoutstanding, firsttrade, firsttradeonexchange, dividend,
       enddate = {_EOT} AS iscurrent, 1 AS batchid, effectivedate, enddate
FROM x
"""

_BROKERS = ("SELECT employeeid FROM hr_employees "
            "WHERE regexp_full_match(trim(employeejobcode, ' '), '[+-]?[0-9]+') "
            "AND TRY_CAST(trim(employeejobcode, ' ') AS INTEGER) = 314")

# Account versions of batch 1, split at every overlapping customer version.
DIM_ACCOUNT = f"""
WITH s AS ({STAGE_CUSTOMER_ACTIONS}),
cust AS ({DIM_CUSTOMER}),
a AS (SELECT * FROM s WHERE actiontype IN ('NEW', 'ADDACCT', 'UPDACCT', 'CLOSEACCT')
                          AND accountid IS NOT NULL),
f AS (
  SELECT accountid, status, update_ts, actiontype,
         """ + ",\n         ".join(f"last_value({c} IGNORE NULLS) OVER w AS {c}"
                                    for c in ("accountdesc", "taxstatus", "brokerid", "customerid")) + f"""
  FROM a
  WINDOW w AS (PARTITION BY accountid ORDER BY update_ts, actiontype
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
v AS (SELECT *, CAST(update_ts AS DATE) AS eff,
             coalesce(lead(CAST(update_ts AS DATE)) OVER (PARTITION BY accountid ORDER BY update_ts, actiontype),
                      {_EOT}) AS en
      FROM f),
x AS (SELECT v.*, c.sk_customerid,
             CASE WHEN c.customerid IS NULL THEN v.eff ELSE greatest(v.eff, c.effectivedate) END AS effectivedate,
             CASE WHEN c.customerid IS NULL THEN v.en ELSE least(v.en, c.enddate) END AS enddate
      FROM v LEFT JOIN cust c
        ON c.customerid = v.customerid AND v.eff < c.enddate AND c.effectivedate < v.en
      WHERE v.eff < v.en)
SELECT CAST(strftime(effectivedate, '%Y%m%d') || CAST(accountid AS VARCHAR) AS BIGINT) AS sk_accountid,
       accountid, b.employeeid AS sk_brokerid, sk_customerid, accountdesc, taxstatus, status,
       enddate = {_EOT} AS iscurrent, 1 AS batchid, effectivedate, enddate
FROM x JOIN ({_BROKERS}) b ON b.employeeid = x.brokerid
"""

# End-of-day balances of batch 1, keyed to the account version of the day.
FACT_CASH_BALANCES = f"""
WITH acct AS ({DIM_ACCOUNT}),
c AS (SELECT DISTINCT accountid, ct_dts, ct_amt, ct_name FROM cash_transactions WHERE batchid = 1),
d AS (SELECT accountid, CAST(ct_dts AS DATE) AS day, sum(CAST(ct_amt AS DECIMAL(18, 2))) AS t
      FROM c GROUP BY accountid, CAST(ct_dts AS DATE)),
b AS (SELECT accountid, day, sum(t) OVER (PARTITION BY accountid ORDER BY day) AS bal FROM d)
SELECT a.sk_customerid, a.sk_accountid, {_key('b.day')} AS sk_dateid, CAST(bal AS DOUBLE) AS cash,
       1 AS batchid
FROM b JOIN acct a ON a.accountid = b.accountid AND a.effectivedate <= b.day AND b.day < a.enddate
"""

# Watches of batch 1 with the versions valid on the placing date.
FACT_WATCHES = f"""
WITH cust AS ({DIM_CUSTOMER}),
sec AS ({DIM_SECURITY}),
w AS (SELECT DISTINCT * FROM watch_history WHERE batchid = 1),
g AS (SELECT w_c_id, w_s_symb, CAST(min(w_dts) AS DATE) AS placed,
             CAST(max(CASE WHEN w_action = 'CNCL' THEN w_dts END) AS DATE) AS removed_on
      FROM w GROUP BY w_c_id, w_s_symb)
SELECT c.sk_customerid, s.sk_securityid, {_key('placed')} AS sk_dateid_dateplaced,
       {_key('removed_on')} AS sk_dateid_dateremoved, 1 AS batchid, removed_on IS NOT NULL AS removed
FROM g
JOIN cust c ON c.customerid = g.w_c_id AND c.effectivedate <= placed AND placed < c.enddate
JOIN sec s ON s.symbol = g.w_s_symb AND s.effectivedate <= placed AND placed < s.enddate
"""

_TRADE_VALUES = ("t_st_id", "t_tt_id", "t_is_cash", "t_s_symb", "quantity", "bidprice", "t_ca_id",
                 "executedby", "tradeprice", "fee", "commission", "tax")

# Trades of batch 1 with lifecycle times and keys of the versions valid on creation.
DIM_TRADE = f"""
WITH sec AS ({DIM_SECURITY}),
acct AS ({DIM_ACCOUNT}),
t AS (SELECT DISTINCT * FROM trades WHERE batchid = 1),
tl AS (SELECT * FROM t QUALIFY row_number() OVER (
         PARTITION BY t_id ORDER BY t_dts DESC, """ + ", ".join(f"{c} DESC NULLS LAST" for c in _TRADE_VALUES) + f""") = 1),
h AS ({TRADE_LIFECYCLE}),
x AS (SELECT tl.*, h.create_ts, h.last_status, h.close_ts, CAST(h.create_ts AS DATE) AS cd
      FROM tl JOIN h ON h.tradeid = tl.t_id)
SELECT x.t_id AS tradeid, a.sk_brokerid,
       {_key('create_ts')} AS sk_createdateid, {_key('create_ts', '%H%M%S')} AS sk_createtimeid,
       {_key('close_ts')} AS sk_closedateid, {_key('close_ts', '%H%M%S')} AS sk_closetimeid,
       CASE last_status WHEN 'CMPT' THEN 'Completed' WHEN 'CNCL' THEN 'Canceled' WHEN 'PNDG' THEN 'Pending'
                        WHEN 'SBMT' THEN 'Submitted' WHEN 'ACTV' THEN 'Active' WHEN 'INAC' THEN 'Inactive' END AS status,
       CASE t_tt_id WHEN 'TMB' THEN 'Market Buy' WHEN 'TMS' THEN 'Market Sell' WHEN 'TSL' THEN 'Stop Loss'
                    WHEN 'TLS' THEN 'Limit Sell' WHEN 'TLB' THEN 'Limit Buy' END AS type,
       t_is_cash = 1 AS cashflag, s.sk_securityid, s.sk_companyid, quantity, bidprice,
       a.sk_customerid, a.sk_accountid, executedby, tradeprice, fee, commission, tax, 1 AS batchid,
       close_ts IS NOT NULL AS closed
FROM x
JOIN sec s ON s.symbol = x.t_s_symb AND s.effectivedate <= cd AND cd < s.enddate
JOIN acct a ON a.accountid = x.t_ca_id AND a.effectivedate <= cd AND cd < a.enddate
"""

# Daily market rows of batch 1 with 52-week extremes, P/E and yield.
FACT_MARKET_HISTORY = f"""
WITH sec AS ({DIM_SECURITY}),
fin AS ({FINANCIAL}),
dc AS ({DIM_COMPANY}),
m AS (SELECT DISTINCT * FROM daily_market WHERE batchid = 1),
w AS (
  SELECT m.*,
         max({{'v': dm_high, 'd': -(dm_date - DATE '1970-01-01')}}) OVER win AS hi,
         min({{'v': dm_low, 'd': (dm_date - DATE '1970-01-01')}}) OVER win AS lo
  FROM m
  WINDOW win AS (PARTITION BY dm_s_symb
                 ORDER BY dm_date, dm_high, dm_low, dm_close, dm_vol NULLS FIRST, batchid
                 ROWS BETWEEN 364 PRECEDING AND CURRENT ROW)),
e AS (SELECT fin.sk_companyid, fin.fi_qtr_start_date,
             sum(fin.fi_basic_eps) OVER (PARTITION BY dc.companyid
                                         ORDER BY fin.fi_qtr_start_date, fin.fi_year, fin.fi_qtr,
                                                  fin.sk_companyid, fin.fi_basic_eps
                                         ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS eps4
      FROM fin JOIN dc ON dc.sk_companyid = fin.sk_companyid)
SELECT s.sk_securityid, s.sk_companyid, {_key('dm_date')} AS sk_dateid,
       CASE WHEN eps4 = 0 THEN NULL ELSE dm_close / eps4 END AS peratio,
       (CASE WHEN dm_close = 0 THEN NULL ELSE s.dividend / dm_close END) / 100 AS yield,
       hi.v AS fiftytwoweekhigh, {_key("DATE '1970-01-01' + CAST(-hi.d AS INTEGER)")} AS sk_fiftytwoweekhighdate,
       lo.v AS fiftytwoweeklow, {_key("DATE '1970-01-01' + CAST(lo.d AS INTEGER)")} AS sk_fiftytwoweeklowdate,
       dm_close AS closeprice, dm_high AS dayhigh, dm_low AS daylow, dm_vol AS volume, 1 AS batchid
FROM w
JOIN sec s ON s.symbol = w.dm_s_symb AND s.effectivedate <= dm_date AND dm_date < s.enddate
LEFT JOIN e ON e.sk_companyid = s.sk_companyid AND year(e.fi_qtr_start_date) = year(dm_date)
           AND quarter(e.fi_qtr_start_date) = quarter(dm_date)
"""


def _feed_batch_date(col: str) -> str:
    return (f"CASE {col} WHEN 1 THEN DATE '2017-07-07' WHEN 2 THEN DATE '2017-07-08' "
            f"WHEN 3 THEN DATE '2017-07-09' END")


# Per-batch control totals recomputed from the raw feeds.
SOURCE_CONTROL_TOTALS = f"""
WITH s AS ({STAGE_CUSTOMER_ACTIONS}),
cust_days AS (SELECT customerid, CAST(update_ts AS DATE) AS d, count(*) AS n FROM s
              WHERE actiontype IN ('NEW', 'UPDCUST', 'INACT') GROUP BY ALL),
acct_days AS (SELECT accountid, CAST(update_ts AS DATE) AS d, count(*) AS n FROM s
              WHERE actiontype IN ('NEW', 'ADDACCT', 'UPDACCT', 'CLOSEACCT') AND accountid IS NOT NULL
              GROUP BY ALL),
cf AS (SELECT *, {_feed_batch_date('batchid')} AS bd FROM customer_feed),
cf_rep AS (SELECT batchid, customerid, count(*) AS n FROM customer_feed GROUP BY ALL),
af_rep AS (SELECT batchid, accountid, count(*) AS n FROM account_feed GROUP BY ALL)
SELECT 'DimBroker' AS dataset, 1 AS batchid, 'HR_BROKERS' AS attribute, count(*) AS value
FROM ({_BROKERS})
UNION ALL SELECT 'DimCustomer', 1, 'C_NEW', count(*) FILTER (WHERE actiontype = 'NEW') FROM s
UNION ALL SELECT 'DimCustomer', 1, 'C_UPDCUST', count(*) FILTER (WHERE actiontype = 'UPDCUST') FROM s
UNION ALL SELECT 'DimCustomer', 1, 'C_INACT', count(*) FILTER (WHERE actiontype = 'INACT') FROM s
UNION ALL SELECT 'DimCustomer', 1, 'C_ID_HIST', coalesce(sum(n - 1), 0) FROM cust_days
UNION ALL SELECT 'DimCustomer', 1, 'C_TIER_INV', count(*) FROM customer_mgmt
          WHERE (action_type = 'NEW' AND customer.c_tier IS NULL)
             OR (action_type IN ('NEW', 'UPDCUST') AND customer.c_tier NOT IN ('1', '2', '3'))
UNION ALL SELECT 'DimCustomer', 1, 'C_DOB_TO', count(*) FROM s
          WHERE dob <= DATE '2017-07-07' - INTERVAL 100 YEAR
UNION ALL SELECT 'DimCustomer', 1, 'C_DOB_TY', count(*) FROM s WHERE dob > DATE '2017-07-07'
UNION ALL SELECT 'DimCustomer', batchid, 'C_NEW', count(*) FILTER (WHERE cdc_flag = 'I') FROM cf GROUP BY batchid
UNION ALL SELECT 'DimCustomer', batchid, 'C_UPDCUST', count(*) FILTER (WHERE cdc_flag = 'U' AND status <> 'INAC') FROM cf GROUP BY batchid
UNION ALL SELECT 'DimCustomer', batchid, 'C_INACT', count(*) FILTER (WHERE status = 'INAC') FROM cf GROUP BY batchid
UNION ALL SELECT 'DimCustomer', batchid, 'C_TIER_INV', count(*) FILTER (WHERE tier IS NULL OR tier NOT IN (1, 2, 3))
          FROM cf GROUP BY batchid
UNION ALL SELECT 'DimCustomer', batchid, 'C_DOB_TO', count(*) FILTER (WHERE dob <= bd - INTERVAL 100 YEAR)
          FROM cf GROUP BY batchid
UNION ALL SELECT 'DimCustomer', batchid, 'C_DOB_TY', count(*) FILTER (WHERE dob > bd) FROM cf GROUP BY batchid
UNION ALL SELECT 'DimCustomer', batchid, 'C_ID_HIST', sum(n - 1) FROM cf_rep GROUP BY batchid
UNION ALL SELECT 'DimAccount', 1, 'CA_ADDACCT', count(*) FILTER (WHERE actiontype IN ('NEW', 'ADDACCT')) FROM s
UNION ALL SELECT 'DimAccount', 1, 'CA_UPDACCT', count(*) FILTER (WHERE actiontype = 'UPDACCT') FROM s
UNION ALL SELECT 'DimAccount', 1, 'CA_CLOSEACCT', count(*) FILTER (WHERE actiontype = 'CLOSEACCT') FROM s
UNION ALL SELECT 'DimAccount', 1, 'CA_ID_HIST', coalesce(sum(n - 1), 0) FROM acct_days
UNION ALL SELECT 'DimAccount', batchid, 'CA_ADDACCT', count(*) FILTER (WHERE cdc_flag = 'I') FROM account_feed GROUP BY batchid
UNION ALL SELECT 'DimAccount', batchid, 'CA_UPDACCT', count(*) FILTER (WHERE cdc_flag = 'U' AND status = 'ACTV')
          FROM account_feed GROUP BY batchid
UNION ALL SELECT 'DimAccount', batchid, 'CA_CLOSEACCT', count(*) FILTER (WHERE cdc_flag = 'U' AND status = 'INAC')
          FROM account_feed GROUP BY batchid
UNION ALL SELECT 'DimAccount', batchid, 'CA_ID_HIST', sum(n - 1) FROM af_rep GROUP BY batchid
UNION ALL SELECT 'DimCompany', 1, 'FW_CMP', count(*) FILTER (WHERE substr(line, 16, 3) = 'CMP') FROM finwire
UNION ALL SELECT 'DimSecurity', 1, 'FW_SEC', count(*) FILTER (WHERE substr(line, 16, 3) = 'SEC') FROM finwire
UNION ALL SELECT 'Financial', 1, 'FW_FIN', count(*) FILTER (WHERE substr(line, 16, 3) = 'FIN') FROM finwire
UNION ALL SELECT 'DimTrade', batchid, 'T_NEW', count(*) FILTER (WHERE batchid = 1 OR cdc_flag = 'I') FROM trades GROUP BY batchid
UNION ALL SELECT 'DimTrade', batchid, 'T_CanceledTrades', count(*) FILTER (WHERE t_st_id = 'CNCL') FROM trades GROUP BY batchid
UNION ALL SELECT 'DimTrade', batchid, 'T_InvalidCommision', count(*) FILTER (WHERE commission > tradeprice * quantity)
          FROM trades GROUP BY batchid
UNION ALL SELECT 'DimTrade', batchid, 'T_InvalidCharge', count(*) FILTER (WHERE fee > tradeprice * quantity)
          FROM trades GROUP BY batchid
UNION ALL SELECT 'FactWatches', batchid, 'WH_ACTIVE', count(*) FILTER (WHERE w_action = 'ACTV')
          FROM watch_history GROUP BY batchid
UNION ALL SELECT 'FactWatches', batchid, 'WH_RECORDS', count(*) FROM watch_history GROUP BY batchid
UNION ALL SELECT 'FactMarketHistory', batchid, 'DM_RECORDS', count(*) FROM daily_market GROUP BY batchid
"""

# Monthly statements, valuing every position anew at each statement's month end.
MONTHLY_ACCOUNT_STATEMENTS = """
WITH cash AS (
  SELECT DISTINCT accountid, ct_dts, ct_amt::DECIMAL(20, 2) AS amt FROM cash_transactions),
done AS (
  SELECT t_id, t_dts, t_ca_id, t_s_symb FROM trades WHERE t_st_id = 'CMPT'
  QUALIFY row_number() OVER (PARTITION BY t_id ORDER BY t_dts, t_ca_id, t_s_symb) = 1),
moves AS (
  SELECT d.t_ca_id AS accountid, d.t_s_symb AS symbol, d.t_dts AS moved_at, h.hh_after_qty - h.hh_before_qty AS qty
  FROM (SELECT DISTINCT * FROM holding_history) h JOIN done d ON h.hh_t_id = d.t_id),
months AS (
  SELECT accountid, date_trunc('month', ct_dts)::DATE AS month FROM cash
  UNION SELECT accountid, date_trunc('month', moved_at)::DATE FROM moves),
held AS (
  SELECT m.accountid, m.month, v.symbol, sum(v.qty) AS position
  FROM months m JOIN moves v ON v.accountid = m.accountid AND v.moved_at < m.month + INTERVAL 1 MONTH
  GROUP BY ALL HAVING sum(v.qty) <> 0),
closes AS (
  SELECT dm_s_symb AS symbol, dm_date, max(dm_close) AS price FROM daily_market GROUP BY ALL),
valued AS (
  SELECT h.accountid, h.month, count(*) AS positions,
         sum(h.position * coalesce(c.price, 0)::DECIMAL(18, 4)) AS market_value
  FROM (SELECT *, (month + INTERVAL 1 MONTH - INTERVAL 1 DAY)::DATE AS month_end FROM held) h
  ASOF LEFT JOIN closes c ON h.symbol = c.symbol AND h.month_end >= c.dm_date
  GROUP BY ALL),
flows AS (
  SELECT m.accountid, m.month,
         sum(CASE WHEN c.amt > 0 AND date_trunc('month', c.ct_dts) = m.month THEN c.amt END) AS cash_in,
         sum(CASE WHEN c.amt < 0 AND date_trunc('month', c.ct_dts) = m.month THEN c.amt END) AS cash_out,
         sum(c.amt) AS cash_balance
  FROM months m LEFT JOIN cash c ON c.accountid = m.accountid AND c.ct_dts < m.month + INTERVAL 1 MONTH
  GROUP BY ALL)
SELECT f.accountid, f.month, coalesce(cash_in, 0)::DOUBLE AS cash_in,
       coalesce(cash_out, 0)::DOUBLE AS cash_out, coalesce(cash_balance, 0)::DOUBLE AS cash_balance,
       coalesce(v.positions, 0) AS positions, coalesce(v.market_value, 0)::DOUBLE AS market_value
FROM flows f LEFT JOIN valued v USING (accountid, month)
"""

# Each account's events in UTC; the summer time rule since 2007 is written out.
ACCOUNT_ACTIVITY_TIMELINE = """
WITH owners AS (SELECT t_id, min(t_ca_id) AS accountid FROM trades GROUP BY t_id),
statuses AS (
  SELECT tradeid, th_dts AS moment, status FROM trade_history
  UNION ALL SELECT t_id, t_dts, t_st_id FROM trades WHERE batchid > 1),
events AS (
  SELECT accountid, ct_dts AS moment, 'cash' AS kind, ct_name AS detail, ct_amt AS amount FROM cash_transactions
  UNION ALL SELECT o.accountid, s.moment, 'trade', s.tradeid || ' ' || s.status, NULL
            FROM statuses s JOIN owners o ON s.tradeid = o.t_id
  UNION ALL SELECT customer.account.ca_id, action_ts, 'account', action_type, NULL
            FROM customer_mgmt WHERE customer.account.ca_id IS NOT NULL),
turns AS (
  SELECT *, make_date(year(moment), 3, 8) AS march, make_date(year(moment), 11, 1) AS november FROM events),
utc AS (
  SELECT DISTINCT accountid, kind, detail, amount,
         moment + CASE WHEN moment >= march + CAST((7 - dayofweek(march)) % 7 AS INTEGER) + INTERVAL 3 HOUR
                    AND moment < november + CAST((7 - dayofweek(november)) % 7 AS INTEGER) + INTERVAL 2 HOUR
                   THEN INTERVAL 4 HOUR ELSE INTERVAL 5 HOUR END AS event_utc
  FROM turns)
SELECT accountid, row_number() OVER w AS seq, event_utc, kind, detail, amount,
       CAST(floor((epoch_us(event_utc) - epoch_us(lag(event_utc) OVER w)) / 1000000) AS BIGINT) AS idle_seconds
FROM utc WINDOW w AS (PARTITION BY accountid ORDER BY event_utc, kind, detail, amount)
"""

# Every buying trade against every selling one whose share numbers overlap its own.
REALIZED_GAINS = """
WITH ended AS (
  SELECT * FROM trades WHERE t_st_id IN ('CMPT', 'CNCL')
  QUALIFY row_number() OVER (PARTITION BY t_id ORDER BY t_dts, t_st_id, t_ca_id, t_s_symb, t_tt_id, quantity,
                             tradeprice NULLS LAST) = 1),
done AS (
  SELECT *, t_tt_id IN ('TMB', 'TLB') AS buys FROM ended
  WHERE t_st_id = 'CMPT' AND quantity > 0 AND t_tt_id IN ('TMB', 'TLB', 'TMS', 'TLS', 'TSL')),
numbered AS (
  SELECT *, sum(quantity) OVER (PARTITION BY t_ca_id, t_s_symb, buys ORDER BY t_dts, t_id ROWS UNBOUNDED PRECEDING) AS upto
  FROM done)
SELECT b.t_ca_id AS accountid, b.t_s_symb AS symbol, b.t_id AS buytradeid, s.t_id AS selltradeid,
       CAST(least(b.upto, s.upto) - greatest(b.upto - b.quantity, s.upto - s.quantity) AS BIGINT) AS quantity,
       (least(b.upto, s.upto) - greatest(b.upto - b.quantity, s.upto - s.quantity))::DOUBLE
         * (s.tradeprice - b.tradeprice) AS gain,
       CAST(greatest(b.t_dts, s.t_dts) AS DATE) AS closed_on, (s.t_dts, s.t_id) < (b.t_dts, b.t_id) AS is_short
FROM numbered b JOIN numbered s
  ON b.buys AND NOT s.buys AND b.t_ca_id = s.t_ca_id AND b.t_s_symb = s.t_s_symb
 AND b.upto - b.quantity < s.upto AND s.upto - s.quantity < b.upto
"""
