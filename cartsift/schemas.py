"""Schema definitions for the input tables and JSON documents."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _struct_type(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


USER_SCHEMA = _struct_type(
    id=LongType(),
    user_name=StringType(),
    age=LongType(),
    income=DoubleType(),
    gender=StringType(),
    registration_date=StringType(),
    last_login=StringType(),
    purchase_history=StringType(),
    login_history=StringType(),
    phone_number=StringType(),
    newsletter=BooleanType(),
    shard=IntegerType(),
)

# Columns that must be populated in every user row.
REQUIRED_COLUMNS = (
    "id",
    "age",
    "income",
    "gender",
    "registration_date",
    "last_login",
    "purchase_history",
)

CATALOG_DOCUMENT_SCHEMA = _struct_type(
    products=ArrayType(
        _struct_type(id=LongType(), category=StringType(), price=DoubleType())
    )
)
CATALOG_RELEASE_SCHEMA = _struct_type(release_no=LongType(), document=StringType())
TAXONOMY_ENTRY_SCHEMA = _struct_type(
    entry_no=LongType(), category=StringType(), major_category=StringType()
)
CODE_LABEL_SCHEMA = _struct_type(
    code=StringType(), kind=StringType(), label=StringType()
)

ORDER_SCHEMA = _struct_type(
    items=ArrayType(
        _struct_type(
            category=StringType(),
            price=DoubleType(),
            major_category=StringType(),
            id=LongType(),
        )
    ),
    payment_method=StringType(),
    payment_status=StringType(),
    purchase_date=StringType(),
    item_count=LongType(),
)
STORED_ORDER_SCHEMA = StructType(
    [StructField("order_no", LongType()), *ORDER_SCHEMA.fields]
)
ORDER_LINE_SCHEMA = _struct_type(
    line_no=LongType(), shard=IntegerType(), line_text=StringType()
)

# Subset of order fields used for association rule mining; the JSON parser skips the rest.
MINED_ORDER_SCHEMA = _struct_type(
    items=ArrayType(_struct_type(price=DoubleType(), major_category=StringType())),
    payment_method=StringType(),
    payment_status=StringType(),
    purchase_date=StringType(),
)
