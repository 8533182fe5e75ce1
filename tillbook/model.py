"""The retail data model: six source entities, their fixed schemas and their foreign key relationships."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

ID = "bigint"
COUNT = "bigint"
TEXT = "string"
MONEY = "decimal(10,2)"
TIME = "timestamp_ntz"

# Accepted values for order_status.
ORDER_STATUSES = (
    "CLOSED",
    "COMPLETE",
    "PENDING_PAYMENT",
    "PROCESSING",
    "PENDING",
    "ON_HOLD",
    "CANCELED",
    "SUSPECTED_FRAUD",
    "PAYMENT_REVIEW",
)


@dataclass(frozen=True, eq=False, kw_only=True)
class Entity:
    """A source table. ``columns`` maps names to SQL types in file order; the first column is the natural key."""

    name: str
    columns: Mapping[str, str]
    audit_columns: Mapping[str, str] = field(default_factory=lambda: {"run_ts": TIME})

    @property
    def key(self) -> str:
        return next(iter(self.columns))

    @property
    def raw_name(self) -> str:
        return f"raw_{self.name}"

    @property
    def staging_name(self) -> str:
        return f"stg_{self.name}"

    @property
    def raw_schema(self) -> str:
        """The DDL schema of the raw table: business columns followed by audit columns."""
        return ", ".join(
            f"{name} {dtype}"
            for name, dtype in {**self.columns, **self.audit_columns}.items()
        )


@dataclass(frozen=True, eq=False, kw_only=True)
class Master(Entity):
    """A master data entity delivered as full extracts, with changes tracked as SCD Type 2 history."""

    surrogate_key: str
    secrets: tuple[str, ...] = ()
    dimension_renames: Mapping[str, str] = field(default_factory=dict)

    @property
    def tracked(self) -> tuple[str, ...]:
        """The columns whose changes create a new version. Secret columns never leave the staging layer."""
        return tuple(
            name
            for name in self.columns
            if name != self.key and name not in self.secrets
        )

    @property
    def snapshot_name(self) -> str:
        return f"snap_{self.name}"

    @property
    def dimension_name(self) -> str:
        return f"dim_{self.name}"


ORDERS = Entity(
    name="orders",
    columns={
        "order_id": ID,
        "order_date": TIME,
        "order_customer_id": ID,
        "order_status": TEXT,
    },
)
ORDER_ITEMS = Entity(
    name="order_items",
    columns={
        "order_item_id": ID,
        "order_item_order_id": ID,
        "order_item_product_id": ID,
        "order_item_quantity": COUNT,
        "order_item_subtotal": MONEY,
        "order_item_product_price": MONEY,
    },
)
CUSTOMERS = Master(
    name="customers",
    columns={
        "customer_id": ID,
        "customer_fname": TEXT,
        "customer_lname": TEXT,
        "customer_email": TEXT,
        "customer_password": TEXT,
        "customer_street": TEXT,
        "customer_city": TEXT,
        "customer_state": TEXT,
        "customer_zipcode": TEXT,
    },
    audit_columns={"updated_at": TIME, "run_ts": TIME},
    surrogate_key="customer_key",
    secrets=("customer_password",),
)
PRODUCTS = Master(
    name="products",
    columns={
        "product_id": ID,
        "product_category_id": ID,
        "product_name": TEXT,
        "product_description": TEXT,
        "product_price": MONEY,
        "product_image": TEXT,
    },
    surrogate_key="product_key",
    dimension_renames={"product_category_id": "category_id"},
)
CATEGORIES = Master(
    name="categories",
    columns={"category_id": ID, "category_department_id": ID, "category_name": TEXT},
    surrogate_key="category_key",
    dimension_renames={"category_department_id": "department_id"},
)
DEPARTMENTS = Master(
    name="departments",
    columns={"department_id": ID, "department_name": TEXT},
    surrogate_key="department_key",
)

# Full order headers, resent after an update. A higher correction_id is more recent.
ORDER_CORRECTIONS = Entity(
    name="order_corrections", columns={"correction_id": ID, **ORDERS.columns}
)

TRANSACTIONS = (ORDERS, ORDER_ITEMS)
CATALOGUE = (PRODUCTS, CATEGORIES, DEPARTMENTS)
MASTERS = (CUSTOMERS, *CATALOGUE)
ENTITIES = (*TRANSACTIONS, *MASTERS)

# Natural key relationships, as (child entity, foreign key column, parent entity).
FOREIGN_KEYS = (
    (ORDERS, "order_customer_id", CUSTOMERS),
    (ORDER_ITEMS, "order_item_order_id", ORDERS),
    (ORDER_ITEMS, "order_item_product_id", PRODUCTS),
    (PRODUCTS, "product_category_id", CATEGORIES),
    (CATEGORIES, "category_department_id", DEPARTMENTS),
)
