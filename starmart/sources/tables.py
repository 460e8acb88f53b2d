"""The raw extracts of the wholesale sales mart and where to find them.

A source folder holds one Parquet dataset per raw table, named ``<table>.parquet``.
Columns are read by name, so extra columns in a delivery are ignored and Parquet scans
read only the columns a job uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Columns each job reads from each raw table; a source lacking one cannot be loaded.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "code_lists": ("list_name", "code_id", "code_name"),
    "countries": ("country_id", "country_name", "formal_name", "continent", "region", "subregion"),
    "state_provinces": ("state_province_id", "state_province_code", "state_province_name", "country_id",
                        "sales_territory"),
    "cities": ("city_id", "city_name", "state_province_id", "latitude", "longitude", "latest_recorded_population"),
    "people": ("person_id", "full_name", "preferred_name", "is_employee", "is_salesperson"),
    "stock_items": ("stock_item_id", "stock_item_name", "supplier_id", "color_id", "unit_package_id",
                    "outer_package_id", "brand", "size", "barcode", "lead_time_days", "quantity_per_outer",
                    "is_chiller_stock", "tax_rate", "unit_price", "recommended_retail_price",
                    "typical_weight_per_unit"),
    "stock_item_groups": ("stock_item_stock_group_id", "stock_item_id", "stock_group_id"),
    "customers": ("customer_id", "extract_no", "extracted_at", "customer_name", "bill_to_customer_id",
                  "customer_category_id", "buying_group_id", "primary_contact_person_id",
                  "alternate_contact_person_id", "delivery_method_id", "delivery_city_id", "credit_limit",
                  "account_opened_date", "standard_discount_percentage", "is_statement_sent",
                  "is_on_credit_hold", "payment_days", "phone_number", "website_url", "delivery_address_line"),
    "sales_orders": ("order_id", "customer_id", "salesperson_person_id", "picked_by_person_id",
                     "contact_person_id", "backorder_order_id", "order_date", "expected_delivery_date",
                     "customer_purchase_order_number", "is_undersupply_backordered", "picking_completed_when",
                     "last_edited_when"),
    "order_lines": ("order_line_id", "order_id", "stock_item_id", "description", "package_type_id", "quantity",
                    "unit_price", "tax_rate", "picked_quantity", "picking_completed_when", "last_edited_when"),
    "invoices": ("invoice_id", "customer_id", "bill_to_customer_id", "order_id", "delivery_method_id",
                 "contact_person_id", "accounts_person_id", "salesperson_person_id", "packed_by_person_id",
                 "invoice_date", "customer_purchase_order_number", "delivery_instructions", "total_dry_items",
                 "total_chiller_items", "confirmed_delivery_time", "confirmed_received_by", "last_edited_when"),
    "invoice_lines": ("invoice_line_id", "invoice_id", "stock_item_id", "description", "package_type_id",
                      "quantity", "unit_price", "tax_rate", "tax_amount", "line_profit", "extended_price",
                      "last_edited_when"),
}

SOURCE_TABLES: tuple[str, ...] = tuple(REQUIRED_COLUMNS)

# First column of each table that has a single-column primary key.
PRIMARY_KEYS: dict[str, str] = {
    "countries": "country_id",
    "state_provinces": "state_province_id",
    "cities": "city_id",
    "people": "person_id",
    "stock_items": "stock_item_id",
    "stock_item_groups": "stock_item_stock_group_id",
    "customers": "customer_id",
    "sales_orders": "order_id",
    "order_lines": "order_line_id",
    "invoices": "invoice_id",
    "invoice_lines": "invoice_line_id",
}


def raw_type(column: str) -> str:
    """The type of a column of a raw table, by its name; what isn't clean at the source stays text."""
    if column.endswith("_id"):
        return "bigint"
    return {"extract_no": "int", "extracted_at": "timestamp_ntz", "last_edited_when": "timestamp_ntz"}.get(column, "string")


def source_path(folder: str, table: str, suffix: str = ".parquet") -> str:
    """Location of a raw table inside a source folder."""
    return f"{folder.rstrip('/')}/{table}{suffix}"


def read_source(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Reads one raw table of a source folder, keeping the columns the jobs use."""
    df = spark.read.parquet(source_path(folder, table))
    wanted = REQUIRED_COLUMNS.get(table)
    if wanted and all(c in df.columns for c in wanted):
        return df.select(*wanted)
    return df
