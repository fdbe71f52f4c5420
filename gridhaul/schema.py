"""Schema definitions for the network tables and the request log."""

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


@dataclass(frozen=True)
class ColumnType:
    """A column's Spark type and, for strings, its maximum length in code points."""

    type: DataType
    limit: int | None = None


NAME = ColumnType(StringType(), 40)
TITLE = ColumnType(StringType(), 100)
ADDRESS = ColumnType(StringType(), 500)
TEXT = ColumnType(StringType())
LIST = ColumnType(ArrayType(StringType()))
NUMBER = ColumnType(LongType())
BOOLEAN = ColumnType(BooleanType())
DATE = ColumnType(DateType())
TIMESTAMP = ColumnType(TimestampNTZType())


class TableSchema:
    """A table's primary key and its columns, in storage order."""

    def __init__(self, *key: str, **columns: ColumnType):
        self.key = list(key)
        self.columns = list(columns)
        self.limits = {
            name: col_type.limit for name, col_type in columns.items() if col_type.limit
        }
        self.schema = StructType(
            [StructField(name, col_type.type) for name, col_type in columns.items()]
        )


SNAPSHOT_SCHEMAS = {
    "users": TableSchema(
        "username",
        username=NAME,
        first_name=TITLE,
        last_name=TITLE,
        address=ADDRESS,
        birthdate=DATE,
        is_owner=BOOLEAN,
    ),
    "employees": TableSchema(
        "username",
        username=NAME,
        tax_id=NAME,
        hired=DATE,
        experience=NUMBER,
        salary=NUMBER,
    ),
    "drivers": TableSchema(
        "username",
        username=NAME,
        license_id=NAME,
        license_type=NAME,
        successful_trips=NUMBER,
    ),
    "workers": TableSchema(
        "username", username=NAME, work_for=LIST, trainers=LIST, certifications=LIST
    ),
    "locations": TableSchema(
        "label", label=NAME, x_coord=NUMBER, y_coord=NUMBER, space=NUMBER
    ),
    "businesses": TableSchema(
        "long_name", long_name=NAME, rating=NUMBER, spent=NUMBER, location=NAME
    ),
    "delivery_services": TableSchema(
        "id", id=NAME, long_name=TITLE, home_base=NAME, manager=NAME
    ),
    "products": TableSchema("barcode", barcode=NAME, iname=TITLE, weight=NUMBER),
    "vans": TableSchema(
        "id",
        "tag",
        id=NAME,
        tag=NUMBER,
        fuel=NUMBER,
        capacity=NUMBER,
        sales=NUMBER,
        driven_by=NAME,
        located_at=NAME,
    ),
    "contain": TableSchema(
        "id",
        "tag",
        "barcode",
        id=NAME,
        tag=NUMBER,
        barcode=NAME,
        quantity=NUMBER,
        price=NUMBER,
    ),
    "fund": TableSchema(
        "username",
        "business",
        username=NAME,
        invested=NUMBER,
        invested_date=DATE,
        business=NAME,
    ),
}

VAN_KEY = SNAPSHOT_SCHEMAS["vans"].key
LINE_KEY = SNAPSHOT_SCHEMAS["contain"].key

REQUESTS_SCHEMA = TableSchema(
    "seq",
    seq=NUMBER,
    op=TEXT,
    issued_at=TIMESTAMP,
    received_at=TIMESTAMP,
    username=NAME,
    id=NAME,
    tag=NUMBER,
    barcode=NAME,
    long_name=NAME,
    label=NAME,
    quantity=NUMBER,
    price=NUMBER,
    fuel=NUMBER,
    first_name=TITLE,
    last_name=TITLE,
    address=ADDRESS,
    birthdate=DATE,
    tax_id=NAME,
    hired=DATE,
    experience=NUMBER,
    salary=NUMBER,
    license_id=NAME,
    license_type=NAME,
    iname=TITLE,
    weight=NUMBER,
    capacity=NUMBER,
    sales=NUMBER,
    rating=NUMBER,
    spent=NUMBER,
    x_coord=NUMBER,
    y_coord=NUMBER,
    space=NUMBER,
    invested=NUMBER,
    invested_date=DATE,
)
