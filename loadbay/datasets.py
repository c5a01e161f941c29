"""Definitions of the three source datasets: schemas, keys, cleaning rules and table layout."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Row-level lineage. `event_id` is set only when an arrival event triggered the load.
LINEAGE_SCHEMA = build_schema(
    arrived_at=TimestampType(),
    event_id=LongType(),
    file_id=LongType(),
    row_no=LongType(),
)


@dataclass(frozen=True)
class Dataset:
    """Load configuration for a dataset.

    Attributes:
        name: The landing directory for the dataset's source files.
        table: The curated table that the files are merged into.
        key: The primary key column.
        schema: The required columns, in order, with their curated types.
        converted_late: Columns kept as strings until a row passes validation, so that the reject
            log and the history retain the raw values.
        partition_by: The date column that the table is partitioned by, if any.
        dedup_first: Whether to deduplicate before validation, which collapses all of a file's
            rows with a missing key into a single rejected row.
        rejects_empty_key: Whether the empty string counts as a missing key.
    """

    name: str
    table: str
    key: str
    schema: StructType
    converted_late: tuple[str, ...] = ()
    partition_by: str | None = None
    dedup_first: bool = True
    rejects_empty_key: bool = False

    @property
    def columns(self) -> list[str]:
        """The required column names, in order."""
        return self.schema.fieldNames()

    @property
    def value_columns(self) -> list[str]:
        """The required non-key columns."""
        return [name for name in self.columns if name != self.key]

    @property
    def delivered_schema(self) -> StructType:
        """The schema of rows after reading and before validation."""
        return StructType(
            [
                (
                    StructField(field.name, StringType())
                    if field.name in self.converted_late
                    else field
                )
                for field in self.schema
            ]
        )

    @property
    def stored_schema(self) -> StructType:
        """The schema of the table's data files: lineage columns followed by curated columns."""
        return StructType([*LINEAGE_SCHEMA, *self.schema])


PRODUCTS = Dataset(
    name="products",
    table="products",
    key="product_id",
    schema=build_schema(
        product_id=StringType(),
        department_id=StringType(),
        department=StringType(),
        product_name=StringType(),
    ),
    dedup_first=False,
    rejects_empty_key=True,
)

ORDERS = Dataset(
    name="orders",
    table="orders",
    key="order_id",
    schema=build_schema(
        order_num=IntegerType(),
        order_id=StringType(),
        user_id=StringType(),
        order_timestamp=TimestampType(),
        total_amount=DoubleType(),
        date=DateType(),
    ),
    converted_late=("order_timestamp", "date"),
    partition_by="date",
)

ORDER_ITEMS = Dataset(
    name="order-items",
    table="order_items",
    key="id",
    schema=build_schema(
        id=StringType(),
        order_id=StringType(),
        user_id=StringType(),
        days_since_prior_order=DoubleType(),
        product_id=StringType(),
        add_to_cart_order=IntegerType(),
        reordered=IntegerType(),
        order_timestamp=TimestampType(),
        date=DateType(),
    ),
    converted_late=("days_since_prior_order", "order_timestamp", "date"),
    partition_by="date",
)

# In routing order: an object key that matches multiple dataset directories routes to the first.
DATASETS = (PRODUCTS, ORDERS, ORDER_ITEMS)
