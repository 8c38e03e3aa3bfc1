"""Code tables of the brokerage feeds, as plain values.

These are the labels and domains the warehouse rules fix; they are small, so jobs turn them
into inline CASE expressions rather than joins.
"""

from __future__ import annotations

# Trade and account status codes and their labels.
STATUS_LABELS = {
    "CMPT": "Completed",
    "CNCL": "Canceled",
    "PNDG": "Pending",
    "SBMT": "Submitted",
    "ACTV": "Active",
    "INAC": "Inactive",
}

# Trade type codes and their labels.
TRADE_TYPE_LABELS = {
    "TMB": "Market Buy",
    "TMS": "Market Sell",
    "TSL": "Stop Loss",
    "TLS": "Limit Sell",
    "TLB": "Limit Buy",
}

# Trade types that are limit orders (an open one may predate its batch).
LIMIT_ORDER_LABELS = ("Limit Buy", "Limit Sell", "Stop Loss")

# Company and account status codes of the change feeds.
ENTITY_STATUS_LABELS = {"ACTV": "Active", "INAC": "Inactive"}

# The 22 valid credit ratings, investment grade first.
INVESTMENT_GRADE_RATINGS = ("AAA", "AA+", "AA", "AA-", "A+", "A", "A-", "BBB+", "BBB", "BBB-")
LOW_GRADE_RATINGS = ("BB+", "BB", "BB-", "B+", "B", "B-", "CCC+", "CCC", "CCC-", "CC", "C", "D")
VALID_RATINGS = INVESTMENT_GRADE_RATINGS + LOW_GRADE_RATINGS

# Customer action types of the nested action log; the last two make the customer or the
# account inactive.
ACTION_TYPES = ("NEW", "ADDACCT", "UPDACCT", "UPDCUST", "CLOSEACCT", "INACT")
INACTIVATING_ACTIONS = ("CLOSEACCT", "INACT")

# Job code of brokers in the employee extract.
BROKER_JOB_CODE = 314

# Domains the audit accepts.
GENDERS = ("M", "F", "U")
COUNTRIES = ("United States of America", "Canada")
TAX_STATUSES = (0, 1, 2)
EXCHANGES = ("NYSE", "NASDAQ", "AMEX", "PCX")
ISSUES = ("COMMON", "PREF_A", "PREF_B", "PREF_C", "PREF_D")
TRADE_STATUS_DOMAIN = ("Canceled", "Pending", "Submitted", "Active", "Completed")
