import json

import pytest

from stockweave import jobs
from stockweave.cli import main
from stockweave.plans.tracking.archive import ScanArchive
from tests.tables import rows, utc, write_table

pytestmark = pytest.mark.usefixtures("spark")


def test_list_prints_all_job_names(capsys):
    assert main(["list"]) == 0
    assert [
        line.split()[0] for line in capsys.readouterr().out.splitlines()
    ] == jobs.__all__


def test_schedule_continues_after_failed_cycles_and_exits_with_1(
    tmp_path, store, caplog
):
    path_args = ["--source", str(tmp_path / "missing"), "--store", store]
    assert main(["schedule", "--cycles", "2", "--interval", "0.1", *path_args]) == 1
    assert sum(message.endswith("failed") for message in caplog.messages) == 2


def test_ingested_files_can_be_read_back(spark, store, tmp_path, capsys):
    scans = rows("barcode read_at", ("a", utc(2024, 1, 1)))
    scans_path = write_table(tmp_path / "scans.parquet", "erp_tag_reads", scans)
    assert (
        main(["archive-scans", "--archive", str(tmp_path), scans_path, scans_path]) == 0
    )
    assert ScanArchive(spark, str(tmp_path)).history.read().count() == 1

    moves_path = tmp_path / "moves.csv"
    moves_path.write_text(
        "production_order,company,phase,pieces,moved_at\nP1,1,236,n/d,\n"
    )
    assert main(["load-moves", "--store", store, str(moves_path)]) == 0
    assert json.loads(capsys.readouterr().out)["rejected"] == 1
    assert main(["read", "production_moves_quarantine", "--store", store]) == 0
    assert "n/d" in capsys.readouterr().out
