"""DuckDB reference queries that define the expected output of the audits."""

_KEYS = {
    "erp_tags": "company, barcode",
    "erp_production_moves": "company, production_order, phase",
    "erp_tag_epcs": "barcode",
    "erp_suggestion_lines": "company, order_id, sku",
    "warehouse_tags": "ledger, barcode",
    "tag_queue": "barcode",
    "pick_queue": "order_id",
    "order_lines": "order_id, sku",
}

AUDIT_SOURCE_KEYS_SQL = "UNION ALL".join(f"""
    SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS row_count,
           ((SELECT count(*) FROM {table}) - coalesce(sum(copies), 0))::BIGINT AS null_key_rows,
           count(*) AS distinct_keys, count(*) FILTER (copies > 1) AS repeated_keys,
           count(*) FILTER (versions > 1) AS conflicting_keys,
           coalesce(max(copies), 0)::BIGINT AS max_rows_per_key
    FROM (
      SELECT sum(repeats) AS copies, count(*) AS versions
      FROM (SELECT *, count(*) AS repeats FROM {table} GROUP BY ALL)
      WHERE {key.replace(",", " IS NOT NULL AND")} IS NOT NULL
      GROUP BY {key}
    )
    """ for table, key in _KEYS.items())

_MASTER = "SELECT code FROM erp_masters WHERE kind = '{}' AND company = {}"

# Referential integrity checks: name -> (child table, foreign key column, query for parent keys).
_CHECKS = {
    "tag_item": ("erp_tags", "sku", _MASTER.format("item", 0)),
    "tag_variant": ("erp_tags", "sku", _MASTER.format("variant", 1)),
    "variant_size": (
        "(FROM erp_masters WHERE kind = 'variant')",
        "size_code",
        _MASTER.format("size", 1),
    ),
    "order_customer": ("erp_orders", "customer_id", _MASTER.format("customer", 1)),
    "order_rep": ("erp_orders", "rep_id", _MASTER.format("rep", 1)),
    "suggestion_order": (
        "erp_suggestions",
        "order_id",
        "SELECT order_id FROM erp_orders WHERE company = 1",
    ),
    "line_suggestion": (
        "erp_suggestion_lines",
        "order_id",
        "SELECT order_id FROM erp_suggestions WHERE company = 1",
    ),
    "read_tag": (
        "erp_tag_reads",
        "barcode",
        "SELECT barcode FROM erp_tags WHERE company = 1",
    ),
}

AUDIT_REFERENCES_SQL = "UNION ALL".join(f"""
    SELECT '{check_name}' AS check_name, {column} AS missing_value, count(*) AS row_count
    FROM {table} WHERE company = 1 AND {column} IS NOT NULL AND {column} NOT IN ({parent_keys_sql})
    GROUP BY {column}
    """ for check_name, (table, column, parent_keys_sql) in _CHECKS.items())
