"""Declared schemas of the source tables and the warehouse targets.

Schemas are fixed in code and imposed on every read and write of the stage
(``conform``); nothing is inferred.  ``TableSpec`` also carries the column
roles the loaders need: the primary key, the audit timestamps, the parent
link and the cross references.
"""

from __future__ import annotations

from dataclasses import dataclass, field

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
    TimestampNTZType,
)

# Column types used by the declared schemas, by their SQL names.
_TYPES: dict[str, DataType] = {
    "BIGINT": LongType(),
    "INT": IntegerType(),
    "STRING": StringType(),
    "DOUBLE": DoubleType(),
    "BOOLEAN": BooleanType(),
    "DATE": DateType(),
    "TIMESTAMP_NTZ": TimestampNTZType(),
    "DECIMAL(18,2)": DecimalType(18, 2),
}


def _schema(columns: str) -> StructType:
    """Build a schema from ``"name TYPE, name TYPE"`` without needing a session."""
    fields = []
    for item in columns.split(", "):
        name, type_name = item.split(" ")
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: StructType
    key: str
    updated_at: str
    inserted_at: str
    batch_column: str = "batch_id"
    parent: tuple[str, str, str] | None = None  # (column, table, column)
    references: tuple[tuple[str, str, str], ...] = ()
    lengths: dict[str, int] = field(default_factory=dict)
    default_length: int = 80
    mutable: tuple[str, ...] = ()
    defaults: dict[str, object] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def string_limit(self, column: str) -> int:
        return self.lengths.get(column, self.default_length)

    def field(self, name: str) -> StructField:
        return self.schema[name]


ECOM_CUSTOMER = TableSpec(
    name="ecom_customer",
    schema=_schema(
        "customer_id BIGINT, customer_name STRING, customer_user_id STRING, customer_password STRING, "
        "customer_email STRING, customer_referral_type STRING, customer_sex STRING, "
        "customer_date_of_birth DATE, customer_loyalty_number BIGINT, customer_credit_card_number STRING, "
        "customer_is_preferred BOOLEAN, customer_is_active BOOLEAN, customer_inserted_at TIMESTAMP_NTZ, "
        "customer_updated_at TIMESTAMP_NTZ, batch_id BIGINT"
    ),
    key="customer_id",
    inserted_at="customer_inserted_at",
    updated_at="customer_updated_at",
    mutable=("customer_email",),
    defaults={"customer_referral_type": "OA", "customer_sex": "F"},
)

CUSTOMER_ADDRESS = TableSpec(
    name="customer_address",
    schema=_schema(
        "customer_id BIGINT, customer_address_id BIGINT, customer_address STRING, "
        "customer_address_type STRING, customer_address_inserted_at TIMESTAMP_NTZ, "
        "customer_address_updated_at TIMESTAMP_NTZ, batch_id BIGINT"
    ),
    key="customer_address_id",
    inserted_at="customer_address_inserted_at",
    updated_at="customer_address_updated_at",
    parent=("customer_id", "ecom_customer", "customer_id"),
    lengths={"customer_address": 255},
    mutable=("customer_address",),
    defaults={"customer_address_type": "S"},
)

ORDER1 = TableSpec(
    name="order1",
    schema=_schema(
        "order_id BIGINT, customer_id BIGINT, order_shipping_address_id BIGINT, "
        "order_special_instructions STRING, order_shipping_cost DOUBLE, "
        "order_execution_time TIMESTAMP_NTZ, order_cancelled BOOLEAN, "
        "order_line_item_inserted_at TIMESTAMP_NTZ, order_line_item_updated_at TIMESTAMP_NTZ, batch_id BIGINT"
    ),
    key="order_id",
    inserted_at="order_line_item_inserted_at",
    updated_at="order_line_item_updated_at",
    references=(
        ("customer_id", "ecom_customer", "customer_id"),
        ("order_shipping_address_id", "customer_address", "customer_address_id"),
    ),
    lengths={"order_special_instructions": 200},
    mutable=("order_special_instructions",),
)

ORDER_LINE_ITEM = TableSpec(
    name="order_line_item",
    schema=_schema(
        "order_line_item_id BIGINT, order_id BIGINT, order_line_item_product_id BIGINT, "
        "order_line_item_quantity BIGINT, order_line_item_unit_price DOUBLE, "
        "order_line_item_total_price DOUBLE, order_line_comments STRING, "
        "order_line_item_inserted_at TIMESTAMP_NTZ, order_line_item_updated_at TIMESTAMP_NTZ, batch_id BIGINT"
    ),
    key="order_line_item_id",
    inserted_at="order_line_item_inserted_at",
    updated_at="order_line_item_updated_at",
    parent=("order_id", "order1", "order_id"),
    references=(("order_line_item_product_id", "product", "product_id"),),
    mutable=("order_line_comments",),
)

PRODUCT = TableSpec(
    name="product",
    schema=_schema(
        "product_id BIGINT, product_name STRING, product_description STRING, product_category STRING, "
        "product_brand STRING, product_preferred_supplier_id BIGINT, product_unit_cost DOUBLE, "
        "product_dimension_length DOUBLE, product_dimension_width DOUBLE, product_dimension_height DOUBLE, "
        "product_introduced_date DATE, product_discontinued BOOLEAN, product_no_longer_offered BOOLEAN, "
        "product_inserted_at TIMESTAMP_NTZ, product_updated_at TIMESTAMP_NTZ, batch_id BIGINT"
    ),
    key="product_id",
    inserted_at="product_inserted_at",
    updated_at="product_updated_at",
    references=(("product_preferred_supplier_id", "inv_supplier", "supplier_id"),),
    mutable=("product_category",),
)

INV_SUPPLIER = TableSpec(
    name="inv_supplier",
    schema=_schema(
        "supplier_id BIGINT, supplier_name STRING, supplier_address STRING, "
        "supplier_primary_contact_name STRING, supplier_primary_contact_phone STRING, "
        "supplier_secondary_contact_name STRING, supplier_secondary_contact_phone STRING, "
        "supplier_web_site STRING, supplier_introduction_date DATE, supplier_is_preferred BOOLEAN, "
        "supplier_is_active BOOLEAN, supplier_inserted_at TIMESTAMP_NTZ, "
        "supplier_updated_at TIMESTAMP_NTZ, batch_id BIGINT"
    ),
    key="supplier_id",
    inserted_at="supplier_inserted_at",
    updated_at="supplier_updated_at",
    mutable=("supplier_primary_contact_name",),
)

STORE = TableSpec(
    name="store",
    schema=_schema(
        "store_id BIGINT, store_name STRING, store_manager_name STRING, store_number_of_employees BIGINT, "
        "store_opened_date DATE, store_closed_date DATE, store_inserted_at TIMESTAMP_NTZ, "
        "store_updated_at TIMESTAMP_NTZ, batch_id BIGINT"
    ),
    key="store_id",
    inserted_at="store_inserted_at",
    updated_at="store_updated_at",
    mutable=("store_manager_name",),
)

STORE_LOCATION = TableSpec(
    name="store_location",
    schema=_schema(
        "store_location_id BIGINT, store_id BIGINT, store_location_street_address STRING, "
        "store_location_city STRING, store_location_state STRING, store_location_zip_code STRING, "
        "store_location_sq_footage DOUBLE, store_inserted_at TIMESTAMP_NTZ, "
        "store_updated_at TIMESTAMP_NTZ, batch_id BIGINT"
    ),
    key="store_location_id",
    inserted_at="store_inserted_at",
    updated_at="store_updated_at",
    parent=("store_id", "store", "store_id"),
    mutable=("store_location_street_address",),
)

STORE_SALES = TableSpec(
    name="store_sales",
    schema=_schema(
        "store_sales_id BIGINT, store_sales_store_id BIGINT, store_sales_product_id BIGINT, "
        "store_sales_quantity BIGINT, store_sales_unit_price DOUBLE, store_sales_total_price DOUBLE, "
        "store_sales_transaction_type STRING, store_sales_transaction_date DATE, "
        "store_sales_cc_number STRING, store_sales_loyalty_number BIGINT, "
        "store_sales_inserted_at TIMESTAMP_NTZ, store_sales_updated_at TIMESTAMP_NTZ, batch_id BIGINT"
    ),
    key="store_sales_id",
    inserted_at="store_sales_inserted_at",
    updated_at="store_sales_updated_at",
    references=(
        ("store_sales_store_id", "store", "store_id"),
        ("store_sales_product_id", "product", "product_id"),
    ),
    mutable=("store_sales_cc_number",),
)

# The nine change tables in source-system order.
SOURCE_TABLES: tuple[TableSpec, ...] = (
    ECOM_CUSTOMER,
    CUSTOMER_ADDRESS,
    ORDER1,
    ORDER_LINE_ITEM,
    PRODUCT,
    INV_SUPPLIER,
    STORE,
    STORE_LOCATION,
    STORE_SALES,
)

SPECS: dict[str, TableSpec] = {s.name: s for s in SOURCE_TABLES}

ECOM_FEED_SCHEMA = _schema(
    "msg_topic STRING, msg_partition INT, msg_offset BIGINT, msg_key STRING, msg_value STRING, "
    "msg_timestamp TIMESTAMP_NTZ"
)

INVENTORY_DROP_SCHEMA = _schema("file_name STRING, line_number BIGINT, line STRING")

INVENTORY_EVENT_SCHEMA = _schema(
    "inventory_event_id BIGINT, inventory_event_type STRING, inventory_product_id BIGINT, "
    "inventory_supplier_id BIGINT, inventory_warehouse_id BIGINT, inventory_quantity BIGINT, "
    "inventory_ship_address STRING, inventory_ship_customer_id BIGINT, "
    "inventory_inserted_at TIMESTAMP_NTZ, inventory_updated_at TIMESTAMP_NTZ"
)

CUSTOMER_DIM_SCHEMA = _schema(
    "surrogate_key BIGINT, effective_date DATE, expiration_date DATE, is_current_row BOOLEAN, "
    "customer_key BIGINT, name STRING, user_id STRING, password STRING, email STRING, "
    "referral_type STRING, sex STRING, date_of_birth DATE, age_cohort STRING, loyalty_number BIGINT, "
    "credit_card_number STRING, is_preferred BOOLEAN, is_active BOOLEAN, activation_date DATE, "
    "deactivation_date DATE, start_date DATE, last_update_date DATE, billing_name STRING, "
    "billing_street_number STRING, billing_city STRING, billing_state STRING, billing_zip STRING, "
    "shipping_name STRING, shipping_street_number STRING, shipping_city STRING, shipping_state STRING, "
    "shipping_zip STRING"
)

PRODUCT_DIM_SCHEMA = _schema(
    "product_surrogate_key BIGINT, product_id BIGINT, product_name STRING, product_category STRING, product_brand STRING, "
    "product_unit_cost DOUBLE, product_discontinued BOOLEAN, product_no_longer_offered BOOLEAN, "
    "product_preferred_supplier_id BIGINT, supplier_name STRING, supplier_is_active BOOLEAN, start_date DATE, last_update_date DATE"
)

STORE_DIM_SCHEMA = _schema(
    "store_surrogate_key BIGINT, store_id BIGINT, store_name STRING, store_manager_name STRING, store_number_of_employees BIGINT, "
    "store_opened_date DATE, store_closed_date DATE, store_location_id BIGINT, street_address STRING, city STRING, state STRING, "
    "zip_code STRING, sq_footage DOUBLE"
)

DATE_DIM_SCHEMA = _schema(
    "date_key INT, calendar_date DATE, year INT, quarter INT, month INT, month_name STRING, day_of_month INT, iso_day_of_week INT, "
    "iso_week INT, iso_year INT, is_weekend BOOLEAN"
)

SALES_FACT_SCHEMA = _schema(
    "channel STRING, source_id BIGINT, order_id BIGINT, date_key INT, customer_key BIGINT, "
    "product_key BIGINT, store_key BIGINT, quantity BIGINT, unit_price DECIMAL(18,2), "
    "amount DECIMAL(18,2), transaction_type STRING, is_cancelled BOOLEAN"
)

# Customer attributes copied from customer_<name> into the dimension.
CUSTOMER_ATTRIBUTES = (
    "name",
    "user_id",
    "password",
    "email",
    "referral_type",
    "sex",
    "date_of_birth",
    "loyalty_number",
    "credit_card_number",
    "is_preferred",
    "is_active",
)

ADDRESS_PARTS = ("name", "street_number", "city", "state", "zip")
ADDRESS_ROLES = {"billing": "B", "shipping": "S"}
ADDRESS_COLUMNS = tuple(f"{role}_{part}" for role in ADDRESS_ROLES for part in ADDRESS_PARTS)
