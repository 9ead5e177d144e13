"""Helpers for building small source tables in tests."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from stockweave.sources.schemas import SCHEMAS

Row = dict[str, Any]

# Synthetic strings that exercise quoting, escaping, whitespace and Unicode handling.
EDGE_CASE_STRINGS = [
    *(
        "",
        " ",
        "  padded  ",
        "007",
        "AÇÃO",
        "a,b",
        'say "hi"',
        '"',
        '""',
        "back\\slash\\",
        '\\"',
    ),
    *(
        "two\nlines",
        "cr\rhere",
        "crlf\r\nhere",
        "\n",
        "\ttab",
        "# hash",
        "null",
        "\\N",
        "😀",
        "￮",
    ),
    "long " * 600,
]

# Default values unless a test overrides them: our company, saleable, in stock, open, shelf ledger.
_COLUMN_DEFAULTS = {
    "erp_masters": {"company": 1},
    "erp_tags": {"company": 1, "stock_nature": 5, "status": 3},
    "erp_production_moves": {"company": 1, "phase": 236},
    "erp_tag_reads": {"company": 1, "transaction_code": 3500, "lot": "23A"},
    "erp_orders": {"company": 1},
    "erp_suggestions": {"company": 1, "status": 2},
    "erp_suggestion_lines": {"company": 1, "suggested_qty": 1, "confirmed_qty": 0},
    "warehouse_tags": {"ledger": "shelf"},
}


def utc(*fields: int) -> datetime:
    return datetime(*fields, tzinfo=UTC)


def rows(column_names: str, *values: Any) -> list[Row]:
    """Build row dicts from space-separated column names and one tuple or scalar per row."""
    columns = column_names.split()
    tuples = (value if isinstance(value, tuple) else (value,) for value in values)
    return [dict(zip(columns, value, strict=True)) for value in tuples]


def write_table(path: Path, table_name: str, table_rows: Iterable[Row]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    rows_with_defaults = [
        _COLUMN_DEFAULTS.get(table_name, {}) | row for row in table_rows
    ]
    assert all(
        row.keys() <= set(SCHEMAS[table_name].names) for row in rows_with_defaults
    )
    pq.write_table(
        pa.Table.from_pylist(rows_with_defaults, to_arrow_schema(SCHEMAS[table_name])),
        path,
    )
    return str(path)


def make_messy_tables(seed: int) -> dict[str, list[Row]]:
    """Generate random tables with nulls, duplicates, ties and near-matching keys.

    Each column is skewed toward its first candidate value to create hot keys.
    """
    rng = Random(seed)

    def skewed_choice(values: Sequence[Any]) -> Any:
        return values[0] if rng.random() < 1 / 3 else rng.choice(values)

    def generate_rows(
        num_rows: int, non_null_columns: str, **choices: Sequence[Any]
    ) -> list[Row]:
        def generate_value(name: str) -> Any:
            is_null = name not in non_null_columns.split() and rng.random() < 0.08
            return None if is_null else skewed_choice(choices[name])

        return [
            {name: generate_value(name) for name in choices} for _ in range(num_rows)
        ]

    def deduplicate(table_rows: list[Row], *key_columns: str) -> list[Row]:
        return list(
            {
                tuple(row[name] for name in key_columns): row for row in table_rows
            }.values()
        )

    def with_duplicates(table_rows: list[Row]) -> list[Row]:
        return table_rows + rng.choices(table_rows, k=len(table_rows) // 8)

    def with_line_ids(table_rows: list[Row]) -> list[Row]:
        return [
            row | {"line_id": 2**62 + number} for number, row in enumerate(table_rows)
        ]

    companies = [1, 1, 1, 1, 2]
    barcodes = [f"{number:04d}" for number in range(260)] + ["0001 ", " 0002", "", "1"]
    skus = [f"S{number}" for number in range(22)] + ["s1", "S1 ", ""]
    order_ids = [str(number) for number in range(5, 125)] + [
        "7 ",
        "07",
        "",
        "o'1",
        "😀",
        "￮",
    ]
    production_orders = [f"P{number}" for number in range(30)] + [""]
    party_ids = [f"C{number}" for number in range(12)] + ["", "7"]
    sizes = ["1", "2", "3", "4"]
    bins = [
        "A-1",
        "A-2",
        "A-10",
        "B-1",
        "B-2",
        "a-1",
        "A-1 ",
        "-",
        "DOCA",
        "",
        "a calcular",
    ]
    users = ["ana", "bo", "Bo", ""]
    dates = [
        date(2024, 1, 30) - timedelta(days_ago)
        for days_ago in (0, -1, 1, 27, 28, 55, 56, 100, 300)
    ]
    timestamps = [
        start + timedelta(seconds=seconds)
        for start in (
            utc(2024, 1, 28, 8, 5, 59),
            utc(2023, 8, 31, 23, 59),
            utc(2023, 9, 3, 23, 59),
        )
        for seconds in (
            0,
            0.000001,
            30,
            60,
            120,
            180.000001,
            1800,
            3600,
            5400.000001,
            90_000,
        )
    ]
    raw_load_times = [
        "24/01/2024 08:05",
        "24/01/2024 08:06",
        "31/01/2024 08:05",
        "01/03/2024 00:00",
    ]
    raw_load_times += [
        "05/06/2023 14:30",
        "5/6/2023 14:30",
        "31/02/2023 10:15",
        "01/01/2023 24:00",
    ]
    raw_load_times += [
        "05/06/2023 14:30\n",
        " 05/06/2023 14:30",
        "2023-06-05 14:30",
        "",
    ]
    raw_counts = [
        "12",
        "7",
        "0",
        " 30 ",
        "007",
        "",
        " ",
        "n/d",
        "12,5",
        "-3",
        "+4",
        "1234567890",
    ]
    raw_counts += ["5\n", "\t6", "٣"]
    amounts = [
        Decimal("10.50"),
        Decimal("0.01"),
        Decimal("-3.00"),
        Decimal("9999999999999999.99"),
    ]
    quantities = [1, 1, 2, 2, 3, 7, 0, -1]
    order_values = {
        "order_id": order_ids,
        "generated_on": dates,
        "priority": [0, 1],
        "amount": amounts,
        "status": [2, 0, 3, 5, 9],
        "expected_invoice_on": dates,
    }

    masters = [
        row | {"kind": kind, "code": code, "company": company}
        for kind, codes in zip(
            ["item", "variant", "size", "customer", "rep"],
            [skus, skus, sizes, party_ids, party_ids],
        )
        for code in codes
        for company in (0, 1, 2)
        for row in generate_rows(
            int(rng.random() < 0.85),
            "",
            description=EDGE_CASE_STRINGS,
            color=["01", "02", ""],
            size_code=sizes,
            city=["X", "Y", ""],
            state=["N", "S"],
        )
    ]
    tags = generate_rows(
        600,
        "barcode company",
        barcode=barcodes,
        company=companies,
        stock_nature=[5, 5, 5, 7],
        status=[3, 3, 3, 1, 4],
        style_code=["E1", "E2", "E3", "E4", ""],
        sku=skus + ["N1", "N2"],
        production_order=production_orders,
    )
    moves = generate_rows(
        300,
        "production_order company phase",
        production_order=production_orders,
        company=companies,
        phase=[236, 10, 10, 100, 150],
        pieces=raw_counts,
        moved_at=timestamps,
    )
    tag_reads = generate_rows(
        900,
        "company",
        barcode=barcodes,
        company=companies,
        transaction_code=[3500, 501, 100, 720],
        lot=["23A", "22", "24B", "25C", "21D", " 23A", "X23", ""],
        read_at=timestamps,
    )
    epc_formats = [
        "1||{}",
        "2||{}",
        "3||{}",
        "||{}",
        "1||7||{}",
        "1|||{}",
        "{}",
        "{}||",
    ]
    tag_epcs = generate_rows(
        600,
        "epc_id",
        epc_id=[
            template.format(serial) for template in epc_formats for serial in range(90)
        ],
        barcode=barcodes,
    )
    order_headers = generate_rows(
        400,
        "order_id company",
        order_id=order_ids,
        company=companies,
        customer_id=party_ids,
        rep_id=party_ids,
        invoice_type=["1", "4", "12", "", "9"],
        terms_key=["1||5", "1||8", "1||", "2||5", "5"],
        invoice_type_label=[
            "1 - SALE",
            "1 - Sale",
            "12 - A - B",
            "4-X",
            " - NONE",
            "4  - Y",
            "9",
        ],
        terms_label=["5 - 28 DAYS", "5 - OLD", "8", " - NONE", ""],
    )
    suggestions = generate_rows(
        400, "order_id company", company=companies, **order_values
    )
    line_values = {
        "sku": skus,
        "suggested_qty": quantities,
        "confirmed_qty": [0, 0, 1, 3],
    }
    lines = generate_rows(
        600, "company order_id", company=companies, order_id=order_ids, **line_values
    )
    prepack_lines = [
        (f"pack{order}", sku) for order in range(9) for sku in skus[: 3 + order // 3]
    ]
    lines = with_line_ids(lines + rows("order_id sku", *prepack_lines))
    stored_lines = generate_rows(
        500,
        "order_id",
        order_id=order_ids[:80],
        need=quantities,
        bin=bins,
        **line_values,
    )
    copied_columns = ["order_id", "sku", "suggested_qty", "confirmed_qty"]
    stored_lines = [
        (
            row
            | {name: line[name] for name in copied_columns[: rng.choice([0, 2, 4, 4])]}
            if line["order_id"] in order_ids[:80]
            else row
        )
        for row, line in zip(with_line_ids(stored_lines), lines)
    ]
    warehouse_tags = generate_rows(
        330,
        "ledger",
        barcode=barcodes[:170] + barcodes[-4:],
        ledger=["shelf", "shelf", "shelf", "shelf", "stocktake", "returns"],
        user_name=users,
        bin=bins,
        sku=skus[:16] + skus[-3:],
        scanned_at=timestamps,
    )
    queued_tags = generate_rows(
        220,
        "",
        barcode=barcodes[::-1][4:] + barcodes[-4:],
        sku=skus + ["N1", "N3"],
        description=EDGE_CASE_STRINGS,
        production_order=production_orders,
        production_total=[0, 5],
        user_name=[None, *users],
        queue_status=["Reposição não Iniciada", "Reposto", "", None],
        epc=[None, "", "OLD"],
        loaded_at=raw_load_times,
    )
    queued_orders = generate_rows(
        110,
        "",
        customer_id=party_ids,
        order_group=["5/6", "7", "10/9", "", None],
        loaded_at=raw_load_times,
        **order_values
        | {"order_id": ["9", "5", "5", *order_ids[:100], *order_ids[-6:]]},
    )
    bin_locations = generate_rows(
        9, "bin x_cm y_cm", bin=bins[:8], x_cm=[-300, 0, 300], y_cm=[0, 100, 900]
    )
    return {
        "storage_bins": deduplicate(bin_locations, "bin"),
        "erp_masters": masters,
        "erp_tags": with_duplicates(deduplicate(tags, "barcode", "company")),
        "erp_production_moves": with_duplicates(moves),
        "erp_tag_reads": with_duplicates(tag_reads),
        "erp_tag_epcs": deduplicate(tag_epcs, "epc_id"),
        "erp_orders": deduplicate(order_headers, "order_id", "company"),
        "erp_suggestions": deduplicate(suggestions, "order_id", "company"),
        "erp_suggestion_lines": lines,
        "warehouse_tags": with_duplicates(warehouse_tags),
        "tag_queue": with_duplicates(queued_tags),
        "pick_queue": with_duplicates(queued_orders),
        "order_lines": stored_lines,
    }
