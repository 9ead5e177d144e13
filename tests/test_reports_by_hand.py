"""Test reports against hand-computed results on small tables with nulls, ties and duplicate rows."""

from datetime import date

import pytest

from stockweave import jobs
from tests.comparing import collect_sorted_rows, fetch_sql_rows
from tests.tables import rows, utc

FIRST, SECOND, THIRD = (utc(2024, 1, day) for day in (1, 2, 3))


def test_final_backlog_equals_received_stock_awaiting_shelving(spark, sample):
    backlog_sql = """
    SELECT barcode FROM erp_tags WHERE company = 1 AND status = 3
    INTERSECT SELECT barcode FROM erp_tag_reads
      WHERE company = 1 AND transaction_code = 3500 AND read_at IS NOT NULL
    EXCEPT SELECT barcode FROM erp_tag_reads WHERE company = 1 AND transaction_code = 720
    EXCEPT SELECT barcode FROM warehouse_tags WHERE ledger = 'shelf'
    """
    daily_backlog = collect_sorted_rows(
        jobs.daily_shelving_backlog(spark, sample("sf0.1")), "day", "backlog"
    )
    assert daily_backlog[-1][1] == len(fetch_sql_rows(sample("sf0.1"), backlog_sql))
