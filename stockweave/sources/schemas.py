"""Schemas of the ERP tables and the warehouse work tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
FLAG = BooleanType()
DATE = DateType()
TIME = TimestampType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
MONEY = DecimalType(18, 2)


class SchemaError(ValueError):
    """Raised when a declared column is missing or has the wrong type."""


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


_ORDER_LINE_SCHEMA = columns(
    line_id=LONG,
    order_id=TEXT,
    sku=TEXT,
    suggested_qty=LONG,
    confirmed_qty=LONG,
    need=LONG,
    loaded_at=TEXT,
    bin=TEXT,
)

SCHEMAS: dict[str, StructType] = {
    "erp_masters": columns(
        kind=TEXT,
        company=INT,
        code=TEXT,
        description=TEXT,
        color=TEXT,
        size_code=TEXT,
        city=TEXT,
        state=TEXT,
    ),
    "erp_tags": columns(
        barcode=TEXT,
        company=INT,
        stock_nature=INT,
        status=INT,
        style_code=TEXT,
        sku=TEXT,
        production_order=TEXT,
    ),
    "erp_production_moves": columns(
        production_order=TEXT, company=INT, phase=INT, pieces=TEXT, moved_at=TIME
    ),
    "erp_tag_reads": columns(
        barcode=TEXT, company=INT, transaction_code=INT, lot=TEXT, read_at=TIME
    ),
    "erp_tag_epcs": columns(epc_id=TEXT, barcode=TEXT),
    "erp_orders": columns(
        order_id=TEXT,
        company=INT,
        customer_id=TEXT,
        rep_id=TEXT,
        invoice_type=TEXT,
        terms_key=TEXT,
        invoice_type_label=TEXT,
        terms_label=TEXT,
    ),
    "erp_suggestions": columns(
        order_id=TEXT,
        company=INT,
        generated_on=DATE,
        priority=INT,
        amount=MONEY,
        status=INT,
        expected_invoice_on=DATE,
    ),
    "erp_suggestion_lines": columns(
        line_id=LONG,
        company=INT,
        order_id=TEXT,
        sku=TEXT,
        suggested_qty=LONG,
        confirmed_qty=LONG,
    ),
    "warehouse_tags": columns(
        barcode=TEXT, ledger=TEXT, user_name=TEXT, bin=TEXT, sku=TEXT, scanned_at=TIME
    ),
    "tag_queue": columns(
        barcode=TEXT,
        stock_nature=TEXT,
        style_code=TEXT,
        sku=TEXT,
        description=TEXT,
        production_order=TEXT,
        color=TEXT,
        size_label=TEXT,
        production_total=LONG,
        user_name=TEXT,
        queue_status=TEXT,
        epc=TEXT,
        loaded_at=TEXT,
    ),
    "pick_queue": columns(
        order_id=TEXT,
        generated_on=DATE,
        priority=INT,
        amount=MONEY,
        status=INT,
        expected_invoice_on=DATE,
        customer_id=TEXT,
        customer_name=TEXT,
        rep_name=TEXT,
        city=TEXT,
        state=TEXT,
        rep_id=TEXT,
        invoice_type=TEXT,
        terms_key=TEXT,
        invoice_type_label=TEXT,
        terms_label=TEXT,
        loaded_at=TEXT,
        customer_order_count=LONG,
        order_group=TEXT,
    ),
    "storage_bins": columns(bin=TEXT, x_cm=INT, y_cm=INT, capacity=INT),
    "order_lines": _ORDER_LINE_SCHEMA,
    "demand_snapshot": _ORDER_LINE_SCHEMA,
}


def validate_columns(
    table: str, actual_schema: StructType, expected_schema: StructType
) -> None:
    """Raise :class:`SchemaError` if an expected column is missing or has the wrong type.

    Spark would read a missing column as nulls, which a sync would then write to the work tables
    as valid data. Extra columns are allowed, and column names are case-insensitive.
    """
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in actual_schema
    }
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} "
        f"but is {actual_types.get(field.name, 'missing')}"
        for field in expected_schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaError(f"table {table}: {'; '.join(mismatches)}")


def conform_to_schema(table: str, df: DataFrame) -> DataFrame:
    """Validate ``df`` against the table's schema and select the declared columns in order."""
    validate_columns(table, df.schema, SCHEMAS[table])
    return df.selectExpr(*SCHEMAS[table].names)
