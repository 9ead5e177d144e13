"""Tests for Parquet sources, CSV files, scratch storage and the table store."""

from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path
from random import Random
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, raise_error

from stockweave import jobs
from stockweave.sources import store as store_module
from stockweave.sources.literals import create_literal_df
from stockweave.sources.parquet import read_table, stream_table
from stockweave.sources.retention import RetentionPolicy
from stockweave.sources.schemas import LONG, TEXT, SchemaError, columns
from stockweave.sources.scratch import materialize, scratch_scope, get_checkpoint_dir
from stockweave.sources.store import Store
from tests.comparing import collect_sorted_rows
from tests.tables import rows, utc, write_table

KEY_VALUE_SCHEMA = columns(key=TEXT, value=LONG)


@pytest.fixture
def pairs(spark):
    return lambda *records: create_literal_df(spark, records, KEY_VALUE_SCHEMA)


@pytest.fixture
def work(spark, store, pairs):
    table_store = Store(spark, store)
    with table_store.change() as txn:
        txn.append("t", pairs(("a", 1), ("a", 2), ("b", 3), (None, 4)))
    return table_store


@pytest.mark.parametrize("column", ["status", "order_id", "amount", "generated_on"])
def test_missing_column_in_part_file_fails_job_before_any_write(
    spark, store, tmp_path, column
):
    table_dir = tmp_path / "extract" / "erp_suggestions.parquet"
    write_table(
        table_dir.parent / "pick_queue.parquet",
        "pick_queue",
        rows("order_id", "1", "2"),
    )
    for order_id in "12":
        part_path = write_table(
            table_dir / f"part {order_id}.parquet",
            "erp_suggestions",
            rows("order_id", order_id),
        )
    assert jobs.purge_closed_orders(spark, str(table_dir.parent)).count() == 2

    pq.write_table(pq.read_table(part_path).drop([column]), part_path)
    with pytest.raises(SchemaError, match=f"{column} .* missing, in .*2.parquet"):
        jobs.purge_closed_orders(spark, str(table_dir.parent), store=store)
    assert Store(spark, store).read("pick_queue").count() == 2


def test_read_table_rejects_later_part_with_missing_timestamp_or_wrong_type(
    spark, tmp_path
):
    scans = rows("barcode read_at", ("a", utc(2024, 1, 1)))
    paths = [
        write_table(tmp_path / f"{n}.parquet", "erp_tag_reads", scans) for n in range(2)
    ]
    valid = pq.read_table(paths[0])
    for invalid in (
        valid.drop(["read_at"]),
        valid.set_column(1, "company", pa.array(["1"])),
    ):
        pq.write_table(invalid, paths[1])
        with pytest.raises(SchemaError, match="read_at|company"):
            read_table(spark, "erp_tag_reads", str(tmp_path))


def test_stream_table_accepts_empty_directory_but_rejects_schema_mismatch(
    spark, tmp_path
):
    assert stream_table(spark, "erp_tag_epcs", str(tmp_path)).isStreaming
    pq.write_table(pa.table({"epc_id": ["1||A"]}), tmp_path / "delivery.parquet")
    with pytest.raises(SchemaError, match="barcode"):
        stream_table(spark, "erp_tag_epcs", str(tmp_path))


def test_materialized_files_use_checkpoint_dir_and_are_deleted_on_scope_exit(
    spark, pairs
):
    with scratch_scope(spark):
        [file_uri] = materialize(pairs(("a", 1))).inputFiles()
        path = Path(urlparse(file_uri).path)
        assert (
            path.is_relative_to(urlparse(get_checkpoint_dir(spark)).path)
            and path.exists()
        )
    assert not path.exists()


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_upserts_and_deletes_affect_only_previously_written_rows(work, pairs):
    with work.change() as txn:
        txn.delete("t", pairs(("a", None)), ["key"])
        txn.append("t", pairs(("a", 5)))
        txn.upsert(
            "t", pairs((None, 6), ("b", 0), ("c", 7)), ["key"], col("value") == 0
        )
    assert collect_sorted_rows(work.read("t")) == [(None, 6), ("a", 5), ("c", 7)]


def test_failed_transaction_leaves_all_tables_unchanged(work, pairs):
    rows_before = collect_sorted_rows(work.read("t"))
    with pytest.raises(Exception, match="disk full"), work.change() as txn:
        txn.replace("t", pairs(("x", 1)))
        txn.append("other", pairs(("y", 2)).filter(raise_error("disk full").isNull()))
    assert (
        list(work.snapshot()) == ["t"]
        and collect_sorted_rows(work.read("t")) == rows_before
    )
    assert (
        work.unused_folders()
        and not set(work.unused_folders()) & work.snapshot().folders()
    )


def test_reads_are_snapshot_isolated(work, pairs):
    snapshot_df = work.read("t")
    with work.change() as txn:
        txn.replace("t", pairs())
    assert (snapshot_df.count(), work.read("t").count()) == (4, 0)


def test_concurrent_writers_do_not_lose_updates(work):
    def increment_counter(writer_id):
        for _ in range(10):
            with work.change() as txn:
                txn.marks[writer_id] = txn.marks.get(writer_id, 0) + 1

    with ThreadPoolExecutor() as pool:
        list(pool.map(increment_counter, "abcdef"))
    assert work.snapshot().marks == dict.fromkeys("abcdef", 10)


def test_append_rejects_schema_mismatch(work, pairs):
    with pytest.raises(SchemaError), work.change() as txn:
        txn.append("t", pairs(("a", 1)).drop("value"))


def test_fragmented_table_is_compacted_only_on_request(work, pairs):
    initial_folders = work.snapshot().folders()
    for value in range(40):
        assert value > store_module.MAX_FOLDERS - 1 or work.compact() == []
        with work.change() as txn:
            txn.upsert("t", pairs(("a", value)), ["key"])
    assert initial_folders < work.snapshot().folders() and not work.unused_folders()

    assert work.compact() == ["t"] and len(work.snapshot().folders()) == 1
    assert collect_sorted_rows(work.read("t")) == [(None, 4), ("a", 39), ("b", 3)]
    assert len(work.unused_folders()) == 41 and not work.unused_folders(
        timedelta(hours=1)
    )


@pytest.mark.parametrize(
    ("min_age", "spared"), [(timedelta(0), 0), (timedelta(hours=1), 2)]
)
def test_retention_deletes_only_superseded_versions_from_current_run(
    work, pairs, min_age, spared
):
    prior_run_folders = work.snapshot().folders()
    retention = RetentionPolicy(work, min_age)
    for value in range(3):
        with retention.sweeping(), work.change() as txn:
            txn.replace("t", pairs(("a", value)))
    assert collect_sorted_rows(work.read("t")) == [("a", 2)]
    assert (
        prior_run_folders <= set(work.unused_folders())
        and len(work.unused_folders()) == 1 + spared
    )
