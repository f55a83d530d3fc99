"""Table specifications of the retail model.

A :class:`TableSpec` names a table, its declared columns, its primary key and its
foreign keys.  The nine raw extracts, the nine operational tables and the seven
captured change topics are each one list of specs, so jobs iterate over specs rather
than hard-coding tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

STRING = T.StringType()
INT = T.IntegerType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(18, 2)
COORD = T.DecimalType(38, 20)


@dataclass(frozen=True)
class ForeignKey:
    """``child.column`` references ``parent`` on the parent's column of the same name."""

    column: str
    parent: str

    def name(self, child: str) -> str:
        return f"{child}.{self.column}"


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    key: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    audited: bool = False

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, t, True) for c, t in self.columns])

    def type_of(self, column: str) -> T.DataType:
        return dict(self.columns)[column]


def _cols(*pairs: tuple[str, T.DataType]) -> tuple[tuple[str, T.DataType], ...]:
    return tuple(pairs)


# ---------------------------------------------------------------------------
# Raw extracts, in file column order.  Product headers keep the source's spelling.
# ---------------------------------------------------------------------------
EXTRACTS: dict[str, TableSpec] = {
    s.name: s
    for s in [
        TableSpec(
            "product_categories",
            _cols(("product_category_name", STRING), ("product_category_name_english", STRING)),
            key=("product_category_name",),
        ),
        TableSpec(
            "geolocations",
            _cols(
                ("geolocation_zip_code_prefix", STRING),
                ("geolocation_lat", COORD),
                ("geolocation_lng", COORD),
                ("geolocation_city", STRING),
                ("geolocation_state", STRING),
            ),
        ),
        TableSpec(
            "customers",
            _cols(
                ("customer_id", STRING),
                ("customer_unique_id", STRING),
                ("customer_zip_code_prefix", STRING),
                ("customer_city", STRING),
                ("customer_state", STRING),
            ),
            key=("customer_id",),
        ),
        TableSpec(
            "sellers",
            _cols(
                ("seller_id", STRING),
                ("seller_zip_code_prefix", STRING),
                ("seller_city", STRING),
                ("seller_state", STRING),
            ),
            key=("seller_id",),
        ),
        TableSpec(
            "products",
            _cols(
                ("product_id", STRING),
                ("product_category_name", STRING),
                ("product_name_lenght", INT),
                ("product_description_lenght", INT),
                ("product_photos_qty", INT),
                ("product_weight_g", INT),
                ("product_length_cm", INT),
                ("product_height_cm", INT),
                ("product_width_cm", INT),
            ),
            key=("product_id",),
            foreign_keys=(ForeignKey("product_category_name", "product_categories"),),
        ),
        TableSpec(
            "order_headers",
            _cols(
                ("order_id", STRING),
                ("customer_id", STRING),
                ("order_status", STRING),
                ("order_purchase_timestamp", TS),
                ("order_approved_at", TS),
                ("order_delivered_carrier_date", TS),
                ("order_delivered_customer_date", TS),
                ("order_estimated_delivery_date", TS),
            ),
            key=("order_id",),
            foreign_keys=(ForeignKey("customer_id", "customers"),),
        ),
        TableSpec(
            "order_items",
            _cols(
                ("order_id", STRING),
                ("order_item_id", INT),
                ("product_id", STRING),
                ("seller_id", STRING),
                ("shipping_limit_date", TS),
                ("price", MONEY),
                ("freight_value", MONEY),
            ),
            key=("order_id", "order_item_id"),
            foreign_keys=(
                ForeignKey("order_id", "order_headers"),
                ForeignKey("product_id", "products"),
                ForeignKey("seller_id", "sellers"),
            ),
        ),
        TableSpec(
            "order_payments",
            _cols(
                ("order_id", STRING),
                ("payment_sequential", INT),
                ("payment_type", STRING),
                ("payment_installments", INT),
                ("payment_value", MONEY),
            ),
            key=("order_id", "payment_sequential"),
            foreign_keys=(ForeignKey("order_id", "order_headers"),),
        ),
        TableSpec(
            "order_reviews",
            _cols(
                ("review_id", STRING),
                ("order_id", STRING),
                ("review_score", INT),
                ("review_comment_title", STRING),
                ("review_comment_message", STRING),
                ("review_creation_date", TS),
                ("review_answer_timestamp", TS),
            ),
            key=("review_id",),
            foreign_keys=(ForeignKey("order_id", "order_headers"),),
        ),
    ]
}

# Extracts whose key a change topic carries, in the order the load visits them.
KEYED_EXTRACTS = [
    "product_categories",
    "customers",
    "sellers",
    "products",
    "order_headers",
    "order_items",
    "order_payments",
    "order_reviews",
]

# The seven foreign keys of the model, over extract names (child, fk).
RELATIONSHIPS: list[tuple[str, ForeignKey]] = [
    (name, fk) for name in KEYED_EXTRACTS for fk in EXTRACTS[name].foreign_keys
]

# ---------------------------------------------------------------------------
# Operational tables: renamed product columns, decimal measures, audit columns.
# Names follow the operational model; ``source`` maps each to its extract.
# ---------------------------------------------------------------------------
AUDIT_COLUMNS = (("created_at", TS), ("updated_at", TS))


def _operational(name: str, columns, key, fks=(), audited=True) -> TableSpec:
    cols = tuple(columns) + (AUDIT_COLUMNS if audited else ())
    return TableSpec(name, cols, key=tuple(key), foreign_keys=tuple(fks), audited=audited)


PRODUCT_COLUMNS = _cols(
    ("product_id", STRING),
    ("product_category_name", STRING),
    ("product_name_length", INT),
    ("product_description_length", INT),
    ("product_photos_qty", INT),
    ("product_weight_g", MONEY),
    ("product_length_cm", MONEY),
    ("product_height_cm", MONEY),
    ("product_width_cm", MONEY),
)

# operational table name -> extract name
SOURCE_OF: dict[str, str] = {
    "categories": "product_categories",
    "geolocations": "geolocations",
    "customers": "customers",
    "sellers": "sellers",
    "products": "products",
    "orders": "order_headers",
    "order_items": "order_items",
    "order_payments": "order_payments",
    "order_reviews": "order_reviews",
}

OPERATIONAL: dict[str, TableSpec] = {
    s.name: s
    for s in [
        _operational("categories", EXTRACTS["product_categories"].columns,
                     ("product_category_name",), audited=False),
        _operational("geolocations", EXTRACTS["geolocations"].columns, (),
                     audited=False),
        _operational("customers", EXTRACTS["customers"].columns, ("customer_id",)),
        _operational("sellers", EXTRACTS["sellers"].columns, ("seller_id",)),
        _operational("products", PRODUCT_COLUMNS, ("product_id",),
                     [ForeignKey("product_category_name", "categories")]),
        _operational("orders", EXTRACTS["order_headers"].columns, ("order_id",),
                     [ForeignKey("customer_id", "customers")]),
        _operational("order_items", EXTRACTS["order_items"].columns,
                     ("order_id", "order_item_id"),
                     [ForeignKey("order_id", "orders"), ForeignKey("product_id", "products"),
                      ForeignKey("seller_id", "sellers")]),
        _operational("order_payments", EXTRACTS["order_payments"].columns,
                     ("order_id", "payment_sequential"), [ForeignKey("order_id", "orders")]),
        _operational("order_reviews", EXTRACTS["order_reviews"].columns,
                     ("review_id",), [ForeignKey("order_id", "orders")]),
    ]
}

# Parents before children.
LOAD_ORDER = list(OPERATIONAL)

# Product columns renamed from the extract's spelling to the operational one.
PRODUCT_RENAMES = {
    "product_name_lenght": "product_name_length",
    "product_description_lenght": "product_description_length",
}

# ---------------------------------------------------------------------------
# Change topics: seven captured operational tables; values are flattened rows.
# ---------------------------------------------------------------------------
TOPIC_PREFIX = "retail"
SCHEMA = "oltp"
CAPTURED = ["customers", "sellers", "products", "orders", "order_items", "order_payments",
            "order_reviews"]
CAPTURE_PATTERN = r"oltp\.(customers|sellers|products|orders|order_items|order_payments|order_reviews)"


def topic_of(table: str) -> str:
    return f"{TOPIC_PREFIX}.{SCHEMA}.{table}"


def change_spec(table: str) -> TableSpec:
    """Spec of the flattened change value of a captured table."""
    return OPERATIONAL[table]


LOG_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]
LOG_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", STRING),
        T.StructField("partition", INT),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", INT),
    ]
)
POSITION = ["topic", "partition", "offset"]
