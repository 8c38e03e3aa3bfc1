"""End-to-end loads of the warehouse from raw feeds."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Sequence
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.plans.audit import audit_report
from ledgerflow.plans.quality import quality_alerts, source_control_totals, visibility_snapshot
from ledgerflow.plans.warehouse import Warehouse, run_together
from ledgerflow.sources.delimited import read_control_totals
from ledgerflow.sources.extracts import read_extract
from ledgerflow.sources.storage import TableStore
from ledgerflow.sources.tables import FEEDS


def _now() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)


def load_batches(wh: Warehouse, batches: Sequence[int] | None = None,
                 around: Callable[[Callable[[], None]], None] | None = None) -> list[int]:
    """Load the batches that aren't complete yet, one after another, and mark each complete.

    By default these are all batches that the feeds hold.  A restart resumes at the first batch
    without a completion record, and so does a later call once more batches have arrived.
    ``around`` runs the load of a batch, for instance to log what readers see.  Returns all
    ``batches`` in order.
    """
    done = wh.completed_batches() if wh.store.has("DImessages") else set()
    if 0 not in done:
        wh.init()
        wh.validate(0)
    calendar = wh.read_calendar()
    batches = sorted(batches or calendar)
    for batch in batches:
        if batch in done:
            continue

        def load(batch: int = batch) -> None:
            if batch == 1:
                wh.build_staging()
                wh.load_history()
            else:
                wh.apply_batch(batch)

        around(load) if around else load()
        wh.validate(batch)
    return batches


def load_incremental(wh: Warehouse, batches: Sequence[int] | None = None,
                     snapshots: bool = False, totals: DataFrame | None = None) -> DataFrame:
    """The audited load: reset and log batch 0, load every batch (see ``load_batches``), then raise
    the quality alerts and write the control totals and the audit report.  Returns each table's
    final count.

    With ``snapshots``, what readers see is logged before each batch and after every table
    write.  The audit compares with the control totals ``totals``, by default counted in the feeds.
    """
    snapshot_turn = Lock()

    def log_snapshot() -> None:
        with snapshot_turn:  # tables are written side by side
            log_visibility(wh, joined=False)

    def watched(load: Callable[[], None]) -> None:
        log_snapshot()
        wh.after_write = log_snapshot
        load()
        wh.after_write = None

    last = load_batches(wh, batches, watched if snapshots else None)[-1]
    # Alerts go to the message log and totals to their own table, so they run side by side;
    # the audit reads both and comes after.
    run_together([lambda: wh.log("alerts", quality_alerts(wh, _now(), last)),
                  lambda: wh.store.write("ControlTotals", totals or source_control_totals(wh))])
    totals = wh.store.read("ControlTotals")
    alerts = wh.messages().where(F.col("messagetype") == "Alert")
    # The report is a few hundred counts, so one task puts them in order; a sort over all tasks would
    # work out the last step of every check twice.
    report = audit_report(wh, totals, wh.messages(), alerts).coalesce(1).sortWithinPartitions("test", "batch")
    wh.store.write("AuditReport", report)
    return wh.row_counts(last)


def load_extracts(spark: SparkSession, extracts_dir: str, root: str) -> Warehouse:
    """The audited load from raw extract files alone (see ``ledgerflow.sources.extracts``).

    Each feed is parsed once into a Parquet table under ``root``, so later steps read only the
    columns and batches they need; the audit takes its control totals from the files.
    """
    feeds = TableStore(spark, f"{root.rstrip('/')}/feeds")

    def parse(name: str) -> None:
        rows = read_extract(spark, extracts_dir, name)
        if rows is not None:
            feeds.write(f"{name}.parquet", rows)

    run_together([partial(parse, name) for name in FEEDS if not feeds.has(f"{name}.parquet")] or [lambda: None])
    wh = Warehouse(spark, feeds.root, f"{root.rstrip('/')}/warehouse")
    load_incremental(wh, totals=read_control_totals(spark, extracts_dir).select(
        "dataset", "batchid", "attribute", "value"))
    return wh


def log_visibility(wh: Warehouse, joined: bool) -> DataFrame:
    """Append a timestamped visibility snapshot to the message log."""
    at = _now()
    rows = visibility_snapshot(wh, joined, at)
    step = f"visibility-{'joined' if joined else 'plain'}-{at.strftime('%Y%m%d%H%M%S%f')}"
    wh.log(step, rows)
    return rows
