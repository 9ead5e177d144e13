"""Tests for batch ingestion: scans into the archive, and production moves from CSV."""

from datetime import date

from stockweave.plans.production.moves import LOADED, QUARANTINE, load_delivery
from stockweave.plans.tracking.archive import ScanArchive
from stockweave.sources.store import Store
from tests.comparing import collect_sorted_rows
from tests.tables import rows, utc, write_table


def test_archive_handles_late_and_duplicate_scans_without_rewriting_files(
    spark, tmp_path
):
    january = utc(2024, 1, 31, 23, 59, 59, 999_999)
    february = utc(2024, 2, 1)
    batches = [
        [
            ("a", None, january),
            ("a", None, february),
            (None, "L", january),
            (None, "L", january),
        ],
        [
            ("a", None, january),
            ("a", "L", january),
            ("a ", None, january),
            ("b", None, None),
        ],
    ]
    first_path, second_path = (
        write_table(
            tmp_path / f"{n}.parquet",
            "erp_tag_reads",
            rows("barcode lot read_at", *scans),
        )
        for n, scans in enumerate(batches)
    )
    archive = ScanArchive(spark, str(tmp_path / "archive"))

    def get_file_mtimes(pattern):
        return {
            path: path.stat().st_mtime_ns
            for path in (tmp_path / "archive").rglob(pattern)
        }

    archive.load(first_path)
    partition_mtimes = get_file_mtimes("read_on=2024-02-01/*.parquet")
    archive.load(second_path)
    assert (
        partition_mtimes
        and get_file_mtimes("read_on=2024-02-01/*.parquet") == partition_mtimes
    )

    all_mtimes = get_file_mtimes("*.parquet")
    archive.load(first_path)
    assert get_file_mtimes("*.parquet") == all_mtimes
    assert collect_sorted_rows(archive.quarantined(), "barcode") == [
        (None,),
        (None,),
        ("b",),
    ]
    assert collect_sorted_rows(archive.daily_totals()) == [
        (date(2024, 1, 31), 3, 2, january, january),
        (date(2024, 2, 1), 1, 1, february, february),
    ]


def test_load_does_not_commit_temporary_files_from_killed_load(spark, tmp_path):
    scans = rows("barcode read_at", ("a", utc(2024, 2, 1)))
    committed_task_dir = (
        tmp_path / "history" / "_temporary" / "0" / "task_1_0001_m_000000"
    )
    partition_dir = committed_task_dir / "read_month=2024-02-01" / "read_on=2024-02-01"
    write_table(partition_dir / "part-0.parquet", "erp_tag_reads", scans)
    archive = ScanArchive(spark, str(tmp_path))
    archive.load(write_table(tmp_path / "delivery.parquet", "erp_tag_reads", scans))
    assert archive.history.read().count() == 1


def test_moves_with_invalid_piece_counts_are_quarantined(spark, tmp_path, store):
    raw_counts = [" 12 ", "", '""', '"12,5"', "-3"]
    lines = [f"007,1,236,{count},2024-01-31T08:05:59.000001Z\n" for count in raw_counts]
    csv_path = tmp_path / "moves.csv"
    csv_path.write_text(
        "".join(["production_order,company,phase,pieces,moved_at\n", *lines])
    )

    table_store = Store(spark, store)
    assert load_delivery(table_store, str(csv_path)) == {
        "ok": 1,
        "defaulted": 2,
        "rejected": 2,
    }
    loaded_rows = collect_sorted_rows(
        table_store.read(LOADED), "raw_pieces", "piece_count"
    )
    assert loaded_rows == [(None, 0), ("", 0), (" 12 ", 12)]
    assert collect_sorted_rows(table_store.read(QUARANTINE)) == [
        ("007", 1, 236, utc(2024, 1, 31, 8, 5, 59, 1), count, None, "rejected")
        for count in ("-3", "12,5")
    ]
