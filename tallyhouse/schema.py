"""Schemas for all tables the library reads or writes: columns, string widths and keys."""

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Field:
    """A column with its Spark SQL type and, for strings, its width in code points."""

    name: str
    type: str
    width: int | None = None


@dataclass(frozen=True)
class ForeignKey:
    """A column whose non-null values must occur in the same column of the ``parent`` table."""

    name: str
    column: str
    parent: str


@dataclass(frozen=True)
class TableSpec:
    """A table's name, ordered columns, primary key and foreign keys."""

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...]
    foreign_keys: tuple[ForeignKey, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{field.name}` {field.type}" for field in self.fields)

    @property
    def data_fields(self) -> list[Field]:
        """The fields supplied by the feed, in the order used to compute the row hash."""
        return [
            field for field in self.fields if field not in (EVENT_ID, *AUDIT_FIELDS)
        ]

    @property
    def data_columns(self) -> list[str]:
        return [field.name for field in self.data_fields]

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]


def text(name: str, width: int | None = None) -> Field:
    return Field(name, "string", width)


def make_fields(type_name: str, *names: str) -> tuple[Field, ...]:
    return tuple(Field(name, type_name) for name in names)


def get_archive_spec(staging: TableSpec) -> TableSpec:
    """Return the duplicate archive spec: the staging columns, with one row per key and load."""
    return replace(
        staging,
        name=f"{staging.name}_duplicate_archive",
        key=(*staging.key, "dv_load_timestamp"),
    )


# Columns added on load: a surrogate key for web sessions, the row hash and the load timestamp.
EVENT_ID = text("event_id", 36)
AUDIT_FIELDS = (text("md5_hash", 32), text("dv_load_timestamp", 32))

# Raw feed data awaiting ingestion.

FEED_LOADS = TableSpec(
    "feed_loads",
    (
        Field("load_id", "bigint"),
        *make_fields("string", "feed", "channel", "dv_load_timestamp", "header_line"),
    ),
    key=("load_id",),
)
CSV_LINES = TableSpec(
    "csv_lines",
    (*make_fields("bigint", "line_id", "load_id"), text("line_text")),
    key=("line_id",),
)
JSON_PAYLOADS = TableSpec(
    "json_payloads",
    (*make_fields("bigint", "payload_id", "load_id"), text("body")),
    key=("payload_id",),
)

# Staging tables are insert-only, so the first record for a key is never overwritten.

STAGE_USERS = TableSpec(
    "stage_users",
    (
        text("user_name", 32),
        text("customer_zip_code", 16),
        text("customer_city", 64),
        text("customer_state", 64),
        *AUDIT_FIELDS,
    ),
    key=("user_name",),
)
STAGE_SELLERS = TableSpec(
    "stage_sellers",
    (
        text("seller_id", 32),
        text("seller_zip_code", 16),
        text("seller_city", 64),
        text("seller_state", 64),
        *AUDIT_FIELDS,
    ),
    key=("seller_id",),
)
STAGE_PRODUCTS = TableSpec(
    "stage_products",
    (
        text("product_id", 32),
        text("product_category", 64),
        *make_fields(
            "int",
            "product_name_length",
            "product_description_length",
            "product_photos_qty",
            "product_weight_g",
            "product_length_cm",
            "product_height_cm",
            "product_width_cm",
        ),
        *AUDIT_FIELDS,
    ),
    key=("product_id",),
)
STAGE_ORDERS = TableSpec(
    "stage_orders",
    (
        text("order_id", 32),
        text("user_name", 32),
        text("order_status", 11),
        text("order_date", 16),
        text("order_approved_date", 16),
        text("pickup_date", 16),
        text("delivered_date", 16),
        text("estimated_time_delivery", 16),
        *AUDIT_FIELDS,
    ),
    key=("order_id",),
)
STAGE_ORDER_ITEMS = TableSpec(
    "stage_order_items",
    (
        text("order_id", 32),
        Field("order_item_id", "int"),
        text("product_id", 32),
        text("seller_id", 32),
        text("pickup_limit_date", 26),
        *make_fields("int", "price", "shipping_cost"),
        *AUDIT_FIELDS,
    ),
    key=("order_id", "order_item_id"),
)
STAGE_PAYMENTS = TableSpec(
    "stage_payments",
    (
        text("order_id", 32),
        Field("payment_sequential", "int"),
        text("payment_type", 32),
        *make_fields("int", "payment_installments", "payment_value"),
        *AUDIT_FIELDS,
    ),
    key=("order_id", "payment_sequential"),
)
STAGE_FEEDBACK = TableSpec(
    "stage_feedback",
    (
        text("feedback_id", 32),
        text("order_id", 32),
        Field("feedback_score", "int"),
        text("feedback_form_sent_date", 26),
        text("feedback_answer_date", 26),
        *AUDIT_FIELDS,
    ),
    key=("feedback_id",),
)
STAGE_SESSIONS = TableSpec(
    "stage_sessions",
    (
        EVENT_ID,
        Field("administrative", "int"),
        Field("administrative_duration", "double"),
        Field("informational", "int"),
        Field("informational_duration", "double"),
        Field("product_related", "int"),
        Field("product_related_duration", "double"),
        *make_fields(
            "double", "bounce_rates", "exit_rates", "page_values", "special_day"
        ),
        text("visit_month", 3),
        *make_fields(
            "int", "operating_systems", "browser", "region_code", "traffic_type"
        ),
        text("visitor_type", 32),
        text("weekend", 5),
        text("revenue", 5),
        *AUDIT_FIELDS,
    ),
    key=("event_id",),
)
ORDER_ARCHIVE = get_archive_spec(STAGE_ORDERS)

# Staging tables whose feeds provide natural keys.
KEYED_STAGING = (
    STAGE_USERS,
    STAGE_SELLERS,
    STAGE_PRODUCTS,
    STAGE_ORDERS,
    STAGE_ORDER_ITEMS,
    STAGE_PAYMENTS,
    STAGE_FEEDBACK,
)

# Maps each staging or archive table to the staging table it is stored with.
STAGING_BY_TABLE = {
    table: staging
    for staging in (*KEYED_STAGING, STAGE_SESSIONS)
    for table in (staging, get_archive_spec(staging))
}

# The warehouse's star schema.

DIM_USER = TableSpec(
    "Dim_User",
    (
        text("UserID", 32),
        text("UserCity", 64),
        text("UserState", 64),
        text("UserZIPCode", 16),
    ),
    key=("UserID",),
)
DIM_SELLER = TableSpec(
    "Dim_Seller",
    (
        text("SellerID", 32),
        text("SellerCity", 64),
        text("SellerState", 64),
        text("SellerZIPCode", 16),
    ),
    key=("SellerID",),
)
DIM_PRODUCT = TableSpec(
    "Dim_Product",
    (
        text("ProductID", 32),
        text("ProductCategory", 64),
        *make_fields(
            "int",
            "ProductNameLength",
            "ProductDescriptionLength",
            "ProductPhotosQty",
            "ProductWeight_g",
            "ProductLength_cm",
            "ProductHeight_cm",
            "ProductWidth_cm",
        ),
    ),
    key=("ProductID",),
)
DIM_ORDER = TableSpec(
    "Dim_Order",
    (
        text("OrderID", 32),
        text("UserID", 32),
        text("OrderStatus", 11),
        *make_fields(
            "timestamp_ntz",
            "OrderDate",
            "OrderApprovedDate",
            "PickupDate",
            "DeliveredDate",
            "EstimatedTimeDelivery",
        ),
    ),
    key=("OrderID",),
)
DIM_TIME = TableSpec(
    "Dim_Time",
    (
        Field("TimeKey", "int"),
        Field("FullDate", "date"),
        *make_fields("int", "Year", "Quarter", "Month", "Day", "DayOfWeek"),
    ),
    key=("TimeKey",),
)
DIM_SESSIONS = replace(STAGE_SESSIONS, name="Dim_online_shoppers_intention")
FACT_PAYMENT = TableSpec(
    "Fact_Payment",
    (
        Field("PaymentID", "bigint"),
        text("OrderID", 32),
        Field("PaymentSequential", "int"),
        text("PaymentType", 32),
        *make_fields("int", "PaymentInstallments", "PaymentValue"),
    ),
    key=("PaymentID",),
)
FACT_FEEDBACK = TableSpec(
    "Fact_Feedback",
    (
        text("FeedbackID", 32),
        text("OrderID", 32),
        Field("FeedbackScore", "int"),
        *make_fields("timestamp_ntz", "FeedbackFormSentDate", "FeedbackAnswerDate"),
    ),
    key=("FeedbackID",),
)
FACT_SALES = TableSpec(
    "Fact_SalesLineItem",
    (
        text("OrderID", 32),
        text("ProductID", 32),
        Field("LineItemNumber", "int"),
        text("UserID", 32),
        text("SellerID", 32),
        Field("TimeKey", "int"),
        *make_fields("decimal(10,2)", "Price", "ShippingCost"),
    ),
    key=("OrderID", "LineItemNumber"),
    foreign_keys=(
        ForeignKey("fk_order", "OrderID", DIM_ORDER.name),
        ForeignKey("fk_product", "ProductID", DIM_PRODUCT.name),
        ForeignKey("fk_user", "UserID", DIM_USER.name),
        ForeignKey("fk_seller", "SellerID", DIM_SELLER.name),
        ForeignKey("fk_time", "TimeKey", DIM_TIME.name),
    ),
)

# Tables in the daily rebuild. Web sessions are unrelated to these and are built separately.
STAR_TABLES = (
    DIM_USER,
    DIM_SELLER,
    DIM_PRODUCT,
    DIM_ORDER,
    DIM_TIME,
    FACT_PAYMENT,
    FACT_FEEDBACK,
    FACT_SALES,
)
WAREHOUSE_TABLES = (*STAR_TABLES, DIM_SESSIONS)
