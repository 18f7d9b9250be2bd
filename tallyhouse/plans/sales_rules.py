"""Sales database constraints (primary key, not-null, length, foreign key) and storage layouts."""

from tallyhouse.errors import SchemaMismatch
from tallyhouse.operators.constraints import ForeignKey, TableConstraints
from tallyhouse.sources.layouts import Layout

# Code tables with their own constraints, mapped to the filter that selects them from ``lookups``.
CODE_TABLES = {"categories": "kind = 'category'", "shippers": "kind = 'shipper'"}

TABLE_CONSTRAINTS = {
    "categories": TableConstraints(
        ("lookup_id",), required=("name",), max_lengths={"name": 50}
    ),
    "shippers": TableConstraints(("lookup_id",), required=("name",)),
    "employees": TableConstraints(
        ("employee_id",), max_lengths={"title": 50, "city": 30, "country": 20}
    ),
    "trade_customers": TableConstraints(
        ("customer_id",),
        required=("company_name", "contact_name"),
        max_lengths={
            "customer_id": 5,
            "company_name": 50,
            "contact_name": 50,
            "city": 50,
            "country": 50,
        },
    ),
    "products": TableConstraints(
        ("product_id",), required=("product_name", "quantity_per_unit", "unit_price")
    ),
    "trade_orders": TableConstraints(
        ("order_id",), required=("order_date", "required_date", "shipped_date")
    ),
    "order_details": TableConstraints(("order_id", "product_id")),
}
STAGED_PRODUCT_LENGTHS = {"product_name": 50, "quantity_per_unit": 20}
CUSTOMER_CODE_WIDTH = TABLE_CONSTRAINTS["trade_customers"].max_lengths["customer_id"]

PRODUCT_CATEGORY = ForeignKey(
    "products",
    "category_id",
    "lookups",
    "lookup_id",
    CODE_TABLES["categories"],
    "cascade",
)
ORDER_CUSTOMER = ForeignKey(
    "trade_orders",
    "customer_id",
    "trade_customers",
    "customer_id",
    on_delete="set_null",
)
ORDER_EMPLOYEE = ForeignKey("trade_orders", "employee_id", "employees", "employee_id")
ORDER_SHIPPER = ForeignKey(
    "trade_orders", "ship_via", "lookups", "lookup_id", CODE_TABLES["shippers"]
)
LINE_ORDER = ForeignKey("order_details", "order_id", "trade_orders", "order_id")
LINE_PRODUCT = ForeignKey(
    "order_details", "product_id", "products", "product_id", on_delete="cascade"
)
FOREIGN_KEYS = (
    PRODUCT_CATEGORY,
    ORDER_CUSTOMER,
    ORDER_EMPLOYEE,
    ORDER_SHIPPER,
    LINE_ORDER,
    LINE_PRODUCT,
)

# Orders and lines are co-bucketed, and each is sliced by the foreign key used to cascade changes.
LAYOUTS = {
    "products": Layout(bucket_by="product_id"),
    "trade_customers": Layout(bucket_by="customer_id"),
    "trade_orders": Layout(bucket_by="order_id", slice_by="customer_id"),
    "order_details": Layout(bucket_by="order_id", slice_by="product_id"),
}


def get_constraints(table: str) -> TableConstraints:
    """Return the constraints of a writable table. Code tables are modified through ``lookups``."""
    if table == "lookups":
        return TableConstraints(("lookup_id",))
    if table not in TABLE_CONSTRAINTS or table in CODE_TABLES:
        raise SchemaMismatch(
            f"{table!r} is no sales table that can be changed directly"
        )
    return TABLE_CONSTRAINTS[table]


def get_foreign_keys(table: str) -> list[ForeignKey]:
    """Return the foreign keys defined on a table."""
    return [foreign_key for foreign_key in FOREIGN_KEYS if foreign_key.table == table]


def loaded_parent(link: ForeignKey) -> str:
    """Return the name of the table in ``TABLE_CONSTRAINTS`` that a foreign key references."""
    table_by_filter = {condition: table for table, condition in CODE_TABLES.items()}
    return table_by_filter.get(link.parent_filter, link.parent)
