"""Schema definitions for the ticket document and the five input tables."""

from collections.abc import Iterable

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
    TimestampNTZType,
)


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


_VALUE_STRUCT = _struct(value=StringType())
_NUMBER_VALUE_STRUCT = _struct(number=StringType(), value=StringType())

ITEM_LINE_SCHEMA = _struct(
    type=StringType(),
    trlUPC=StringType(),
    trlDesc=StringType(),
    trlDept=_NUMBER_VALUE_STRUCT,
    trlCat=_NUMBER_VALUE_STRUCT,
    trlQty=DoubleType(),
    trlLineTot=DoubleType(),
    trlFuel=_struct(fuelProd=_VALUE_STRUCT, fuelVolume=DoubleType()),
    trloPPGDisc=ArrayType(_struct(programID=StringType(), PPGTotDisc=DoubleType())),
)

PAYMENT_LINE_SCHEMA = _struct(
    trpPayCode=_VALUE_STRUCT,
    trpCardInfo=_struct(
        trpcCCName=_VALUE_STRUCT, trpcEntryMeth=StringType(), trpcAccount=StringType()
    ),
)

TICKET_SCHEMA = _struct(
    type=StringType(),
    trHeader=_struct(
        date=StringType(),
        duration=DoubleType(),
        cashier=_VALUE_STRUCT,
        trTickNum=_struct(trSeq=LongType()),
    ),
    trValue=_struct(trTotWTax=DoubleType()),
    trLines=_struct(trLine=ArrayType(ITEM_LINE_SCHEMA)),
    trPaylines=_struct(trPayline=ArrayType(PAYMENT_LINE_SCHEMA)),
)

DOCUMENT_SCHEMA = _struct(
    doc_id=LongType(),
    site_id=StringType(),
    loaded_at=TimestampNTZType(),
    trans=TICKET_SCHEMA,
)

REVISION_SCHEMA = _struct(
    revision_id=LongType(),
    doc_id=LongType(),
    site_id=StringType(),
    revised_at=TimestampNTZType(),
    is_deleted=BooleanType(),
    trans=TICKET_SCHEMA,
)

RAW_FEED_SCHEMA = _struct(
    msg_id=LongType(),
    site_id=StringType(),
    received_at=TimestampNTZType(),
    body=StringType(),
)

OBSERVATION_SCHEMA = _struct(
    QtySold=IntegerType(),
    Discount=DoubleType(),
    TotCustCount=IntegerType(),
    Day=StringType(),
    IndoorCustCount=IntegerType(),
)

DEMAND_HISTORY_SCHEMA = StructType(
    [*_struct(row_id=LongType(), site_id=StringType()), *OBSERVATION_SCHEMA]
)

DEMAND_SHEET_SCHEMA = _struct(
    sheet_id=LongType(), site_id=StringType(), csv_text=StringType()
)


def to_struct_type(schema: StructType | str) -> StructType:
    """Return the schema as a StructType, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def prune_schema(schema: DataType, paths: Iterable[str]) -> DataType:
    """Prune a nested schema to the given dotted field paths, descending into array elements."""
    paths = list(paths)
    if isinstance(schema, ArrayType):
        return ArrayType(prune_schema(schema.elementType, paths))
    selected_fields = {}
    for field in schema:
        child_paths = [
            path.partition(".")[2]
            for path in paths
            if path.startswith(f"{field.name}.")
        ]
        if field.name in paths:
            selected_fields[field.name] = field.dataType
        elif child_paths:
            selected_fields[field.name] = prune_schema(field.dataType, child_paths)
    return _struct(**selected_fields)


def has_path(schema: DataType, path: str) -> bool:
    """Return whether a dotted field path exists in the schema, descending into array elements."""
    for name in path.split("."):
        while isinstance(schema, ArrayType):
            schema = schema.elementType
        if not isinstance(schema, StructType) or name not in schema.names:
            return False
        schema = schema[name].dataType
    return True
