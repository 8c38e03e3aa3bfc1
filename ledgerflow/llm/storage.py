"""Intermediate results of the corpus jobs, kept in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerflow.session import new_run_root


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and read it back.  The work before it
    then runs once, and a lost executor costs no more than its unfinished tasks."""
    path = new_run_root(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
