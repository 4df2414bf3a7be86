"""Source schemas and star schema table definitions, including their constraints."""

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Source tables: raw strings, typed values, and raw strings with a delivery timestamp.
RAW_TABLE = "price_raw"
HISTORY_TABLE = "price_history"
ARRIVALS_TABLE = "price_arrivals"

# Label values with special business meaning.
ORDINARY_EVENT = "None"
BLANK_EVENT = "No Event"
LOW_STOCK = "Low Stock"
OUT_OF_STOCK = "Out of Stock"
MAIN_PLATFORMS = ("Amazon", "Flipkart")

AMOUNT_TYPE = DecimalType(18, 2)
METRIC_TYPE = DecimalType(10, 2)
PRECISE_METRIC_TYPE = DecimalType(18, 6)
RATING_TYPE = DecimalType(4, 2)

PRODUCT_COLUMNS = ("product_category", "model_name")
LISTING_COLUMNS = (*PRODUCT_COLUMNS, "platform", "condition")
LABEL_COLUMNS = (*LISTING_COLUMNS, "sale_event", "stock_status")
REQUIRED_LABEL_COLUMNS = (*LISTING_COLUMNS, "stock_status")

# Maximum length of each label in the warehouse, in characters.
MAX_LABEL_LENGTHS = dict.fromkeys(LABEL_COLUMNS, 100) | {"model_name": 200}

MEASURE_TYPES: dict[str, DataType] = {
    "launch_price_usd": AMOUNT_TYPE,
    "launch_price_inr": AMOUNT_TYPE,
    "current_price_usd": AMOUNT_TYPE,
    "current_price_inr": AMOUNT_TYPE,
    "discount_pct": METRIC_TYPE,
    "rating": RATING_TYPE,
    "reviews_count": LongType(),
}
MEASURES = tuple(MEASURE_TYPES)
SOURCE_COLUMNS = ("date", *LABEL_COLUMNS, *MEASURES)


def _required_fields(**column_types: DataType) -> list[StructField]:
    return [
        StructField(name, dtype, nullable=False) for name, dtype in column_types.items()
    ]


def _nullable_fields(**column_types: DataType) -> list[StructField]:
    return [StructField(name, dtype) for name, dtype in column_types.items()]


RAW_SCHEMA = StructType(_nullable_fields(**dict.fromkeys(SOURCE_COLUMNS, StringType())))
ARRIVALS_SCHEMA = StructType(
    _nullable_fields(delivered_at=TimestampType()) + RAW_SCHEMA.fields
)
HISTORY_SCHEMA = StructType(
    _nullable_fields(
        date=DateType(), **dict.fromkeys(LABEL_COLUMNS, StringType()), **MEASURE_TYPES
    )
)


@dataclass(frozen=True)
class Table:
    """A warehouse table definition. The first column is the primary key.

    `natural_key` lists the columns that together must uniquely identify a dimension member.
    `labels` lists the corresponding source columns, in the same order.
    """

    name: str
    schema: StructType
    natural_key: tuple[str, ...] = ()
    labels: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        return self.schema.names[0]

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def required_columns(self) -> list[str]:
        return [field.name for field in self.schema if not field.nullable]

    @property
    def length_limits(self) -> dict[str, int]:
        return {
            column: MAX_LABEL_LENGTHS[label]
            for column, label in zip(self.natural_key, self.labels)
        }


def _build_lookup_dimension(label: str) -> Table:
    key_column = f"{label}_key"
    name_column = f"{label}_name"
    fields = _required_fields(
        **{key_column: LongType(), name_column: StringType()},
        created_at=TimestampType(),
    )
    return Table(
        f"dim_{label}", StructType(fields), natural_key=(name_column,), labels=(label,)
    )


DIM_DATE = Table(
    "dim_date",
    StructType(
        _required_fields(
            date_key=DateType(),
            year=IntegerType(),
            quarter_number=IntegerType(),
            quarter_name=StringType(),
            month_number=IntegerType(),
            month_name=StringType(),
            year_month=StringType(),
            year_month_number=IntegerType(),
            day_number=IntegerType(),
            day_name=StringType(),
            day_of_week_number=IntegerType(),
            week_number=IntegerType(),
            is_weekend=BooleanType(),
            created_at=TimestampType(),
        )
    ),
)
DIM_PRODUCT = Table(
    "dim_product",
    StructType(
        _required_fields(
            product_key=LongType(),
            product_category=StringType(),
            model_name=StringType(),
        )
        + _nullable_fields(first_seen_date=DateType(), last_seen_date=DateType())
        + _required_fields(created_at=TimestampType())
        + _nullable_fields(updated_at=TimestampType())
    ),
    natural_key=PRODUCT_COLUMNS,
    labels=PRODUCT_COLUMNS,
)
DIM_PLATFORM = _build_lookup_dimension("platform")
DIM_CONDITION = _build_lookup_dimension("condition")
DIM_SALE_EVENT = _build_lookup_dimension("sale_event")
DIM_STOCK_STATUS = _build_lookup_dimension("stock_status")

LOOKUP_DIMENSIONS = (DIM_PLATFORM, DIM_CONDITION, DIM_SALE_EVENT, DIM_STOCK_STATUS)
KEYED_DIMENSIONS = (DIM_PRODUCT, *LOOKUP_DIMENSIONS)
DIMENSIONS = (DIM_DATE, *KEYED_DIMENSIONS)

# Each foreign key has the same name as the primary key it references.
FOREIGN_KEYS = tuple(dimension.key for dimension in DIMENSIONS)

FACT = Table(
    "fact_price_snapshot",
    StructType(
        _required_fields(price_snapshot_key=LongType())
        + [dimension.schema[dimension.key] for dimension in DIMENSIONS]
        + _nullable_fields(product_age_month=IntegerType(), **MEASURE_TYPES)
        + _required_fields(loaded_at=TimestampType())
    ),
)
STAR_SCHEMA = (*DIMENSIONS, FACT)
