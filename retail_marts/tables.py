"""Specifications of the six shop tables.

A specification is data: the fixed positional schema of the source file,
its separator, and the row rules the silver layer applies. Readers,
cleaners, quarantine and rejection reports are all driven by these, so a
rule is stated once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Rule:
    """One silver row rule on one column.

    ``kind`` is ``"not null"`` or ``"positive"``; a positive rule also fails
    on null. ``name`` is the label used in quarantine tables.
    """

    column: str
    kind: str
    name: str


@dataclass(frozen=True)
class TableSpec:
    name: str            # lake and database table name
    raw_name: str        # name of the raw snapshot table
    entity: str          # entity tag of landed source files
    schema: T.StructType
    sep: str
    rules: tuple[Rule, ...]

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def key(self) -> str:
        """The table's id column, always its first column."""
        return self.schema.fields[0].name

    @property
    def ddl(self) -> str:
        return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in self.schema.fields)


_TYPES = {"bigint": T.LongType(), "int": T.IntegerType(), "string": T.StringType(),
          "double": T.DoubleType(), "date": T.DateType()}


def _schema(columns: str) -> T.StructType:
    """Nullable schema from ``"name type, name type"`` with the five types used here."""
    fields = []
    for item in columns.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


def _nn(column: str, name: str) -> Rule:
    return Rule(column, "not null", name)


def _pos(column: str, name: str) -> Rule:
    return Rule(column, "positive", name)


CATEGORIES = TableSpec(
    name="categories", raw_name="categories", entity="categories",
    schema=_schema("category_id bigint, category_department_id bigint, category_name string"),
    sep=",",
    rules=(_nn("category_id", "category_id_null"),
           _nn("category_department_id", "department_id_null"),
           _nn("category_name", "name_null")),
)

CUSTOMER = TableSpec(
    name="customer", raw_name="customers", entity="customer",
    schema=_schema(
        "customer_id bigint, customer_fname string, customer_lname string, "
        "custome_email string, customer_password string, customer_street string, "
        "customer_city string, customer_state string, customer_zipcode string"),
    sep="|",
    rules=(_nn("customer_id", "customer_id_null"),
           _nn("customer_fname", "fname_null"),
           _nn("custome_email", "email_null"),
           _nn("customer_password", "password_null")),
)

DEPARTMENTS = TableSpec(
    name="departments", raw_name="departments", entity="departments",
    schema=_schema("department_id bigint, department_name string"),
    sep="|",
    rules=(_nn("department_id", "department_id_null"),
           _nn("department_name", "name_null")),
)

ORDER_ITEMS = TableSpec(
    name="order_items", raw_name="order_items", entity="order_items",
    schema=_schema(
        "order_item_id bigint, order_item_order_id bigint, order_item_product_id bigint, "
        "order_item_quantity int, order_item_subtotal double, order_item_product_price double"),
    sep="|",
    rules=(_nn("order_item_id", "item_id_null"),
           _nn("order_item_order_id", "order_id_null"),
           _nn("order_item_product_id", "product_id_null"),
           _pos("order_item_quantity", "quantity_not_positive"),
           _pos("order_item_subtotal", "subtotal_not_positive"),
           _pos("order_item_product_price", "price_not_positive")),
)

ORDERS = TableSpec(
    name="orders", raw_name="shop_orders", entity="orders",
    schema=_schema("order_id bigint, order_date date, order_customer_id bigint, order_status string"),
    sep="|",
    rules=(_nn("order_id", "order_id_null"),
           _nn("order_date", "order_date_null"),
           _nn("order_customer_id", "customer_id_null")),
)

PRODUCTS = TableSpec(
    name="products", raw_name="products", entity="products",
    schema=_schema(
        "product_id bigint, product_category_id bigint, product_name string, "
        "product_description string, product_price double, product_image string"),
    sep="|",
    rules=(_nn("product_id", "product_id_null"),
           _nn("product_category_id", "category_id_null"),
           _nn("product_name", "name_null"),
           _pos("product_price", "price_not_positive")),
)

ALL = (CATEGORIES, CUSTOMER, DEPARTMENTS, ORDER_ITEMS, ORDERS, PRODUCTS)
BY_NAME = {spec.name: spec for spec in ALL}
BY_ENTITY = {spec.entity: spec for spec in ALL}
BY_RAW_NAME = {spec.raw_name: spec for spec in ALL}
