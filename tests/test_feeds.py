"""Delimited extracts, Parquet conversion and spec-driven ingest."""

from __future__ import annotations

import os

import pytest
from ledgerflow.sources.finwire import split_record_types


def test_long_lines_keep_their_whole_value(spark):
    line = "20170101-000000CMP" + "x" * (1 << 20) + "end"
    row = split_record_types(spark.createDataFrame([(line,), ("short",)], "line string")).select("value").collect()
    assert [r["value"] for r in row] == [line[18:], ""]
