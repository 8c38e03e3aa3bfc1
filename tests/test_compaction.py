"""Many small files rewritten near a chosen size, without a changed row."""

from __future__ import annotations
from ledgerflow.session import new_run_root
from ledgerflow.sources.compaction import compact, file_sizes
from ledgerflow.sources.storage import TableStore


def test_a_few_rows_fill_one_file(spark):
    store = TableStore(spark, new_run_root(spark, "compaction"))
    spark.range(90).repartition(9).write.parquet(f"{store.root}/small")
    assert compact(store, "Rows", f"{store.root}/small", ["id"]).count() == 90
    assert file_sizes(spark, store.path("Rows")).count() == 1
