"""A short way to declare schemas that, unlike DDL text, needs no running session."""

from pyspark.sql.types import (
    BooleanType,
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

TEXT = StringType()
INTEGER = IntegerType()
COUNT = LongType()
NUMBER = DoubleType()
FLAG = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()


def struct(*leading: StructField, **fields: DataType) -> StructType:
    """A struct of the given fields, in order and all nullable."""
    return StructType(
        [*leading, *(StructField(name, kind) for name, kind in fields.items())]
    )
