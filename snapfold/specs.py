"""Declarations of the five CRM entities and the warehouse tables they feed.

An entity names its landed object table, its natural key, the properties and
association lists that must be present on every object, and the stored
columns derived from them.  Operators are generic over these declarations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

KEY_TYPE = T.DecimalType(38, 0)

# Column kinds and the warehouse type each one is stored as.
KEY = "key"      # numeric natural or foreign key: 1 to 38 ASCII digits
TEXT = "text"    # varchar(255): longer only by trailing spaces, which are cut
REAL = "real"    # single-precision float
INT = "int"      # 32-bit integer

STORED_TYPE = {KEY: KEY_TYPE, TEXT: T.StringType(), REAL: T.FloatType(), INT: T.IntegerType()}


@dataclass(frozen=True)
class Column:
    """A stored column and where its raw text comes from on a landed object.

    ``source`` is ``("id",)`` for the object's own id, ``("prop", name)`` for
    a property value, or ``("first", list_column)`` for the first element of
    an association list.
    """

    name: str
    kind: str
    source: tuple


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str  # entity name


@dataclass(frozen=True)
class Entity:
    name: str
    objects_table: str
    dimension: str
    key: str
    columns: tuple
    required_properties: tuple = ()
    required_lists: tuple = ()
    list_columns: tuple = ()
    foreign_keys: tuple = ()

    @property
    def attributes(self) -> list[str]:
        return [c.name for c in self.columns if c.name != self.key]

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)

    def table_schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField(c.name, STORED_TYPE[c.kind], c.name != self.key) for c in self.columns]
        )


CONTACTS = Entity(
    name="contacts",
    objects_table="contact_objects",
    dimension="dim_contacts",
    key="contact_id",
    columns=(
        Column("contact_id", KEY, ("id",)),
        Column("firstname", TEXT, ("prop", "firstname")),
        Column("lastname", TEXT, ("prop", "lastname")),
        Column("email", TEXT, ("prop", "email")),
    ),
    required_properties=("firstname", "lastname", "email"),
)

COMPANIES = Entity(
    name="companies",
    objects_table="company_objects",
    dimension="dim_companies",
    key="company_id",
    columns=(
        Column("company_id", KEY, ("id",)),
        Column("name", TEXT, ("prop", "name")),
    ),
    required_properties=("name",),
)

DEALS = Entity(
    name="deals",
    objects_table="deal_objects",
    dimension="dim_deals",
    key="deal_id",
    columns=(
        Column("deal_id", KEY, ("id",)),
        Column("contact_id", KEY, ("first", "contact_ids")),
        Column("company_id", KEY, ("first", "company_ids")),
    ),
    required_lists=("contact_ids", "company_ids"),
    list_columns=("contact_ids", "company_ids"),
    foreign_keys=(ForeignKey("contact_id", "contacts"), ForeignKey("company_id", "companies")),
)

PRODUCTS = Entity(
    name="products",
    objects_table="product_objects",
    dimension="dim_products",
    key="product_id",
    columns=(
        Column("product_id", KEY, ("id",)),
        Column("name", TEXT, ("prop", "name")),
        Column("description", TEXT, ("prop", "description")),
        Column("price", REAL, ("prop", "price")),
    ),
    required_properties=("name", "description", "price"),
)

LINE_ITEMS = Entity(
    name="line_items",
    objects_table="line_item_objects",
    dimension="fact_line_items",
    key="line_item_id",
    columns=(
        Column("line_item_id", KEY, ("id",)),
        Column("deal_id", KEY, ("first", "deal_ids")),
        Column("product_id", KEY, ("prop", "hs_product_id")),
        Column("quantity", INT, ("prop", "quantity")),
    ),
    required_properties=("hs_product_id", "quantity"),
    required_lists=("deal_ids",),
    list_columns=("deal_ids", "product_ids"),
    foreign_keys=(ForeignKey("deal_id", "deals"), ForeignKey("product_id", "products")),
)

# Star-load order: parents before the tables that reference them.
STAR_ENTITIES = (CONTACTS, COMPANIES, DEALS, PRODUCTS, LINE_ITEMS)
ENTITIES = {e.name: e for e in STAR_ENTITIES}

# Tracked attributes of the product history (type 2) and previous-value (type 3) tables.
PRODUCT_TRACKED = ("name", "description", "price")

DIM2_PRODUCTS_SCHEMA = T.StructType(
    [
        T.StructField("surrogate_key", T.LongType(), False),
        T.StructField("product_id", KEY_TYPE, True),
        T.StructField("name", T.StringType(), True),
        T.StructField("description", T.StringType(), True),
        T.StructField("price", T.FloatType(), True),
        T.StructField("start_date", T.TimestampNTZType(), True),
        T.StructField("end_date", T.TimestampNTZType(), True),
    ]
)

DIM3_PRODUCTS_SCHEMA = T.StructType(
    [
        T.StructField("product_id", KEY_TYPE, False),
        T.StructField("previous_name", T.StringType(), True),
        T.StructField("name", T.StringType(), True),
        T.StructField("previous_description", T.StringType(), True),
        T.StructField("description", T.StringType(), True),
        T.StructField("previous_price", T.FloatType(), True),
        T.StructField("price", T.FloatType(), True),
    ]
)

STG_PRODUCTS_SCHEMA = PRODUCTS.table_schema()
