"""Schema definitions and schema validation for all inputs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    CharType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
STRING = StringType()
TIMESTAMP = TimestampType()


class SchemaMismatchError(ValueError):
    """Raised when an input's columns or types do not match its expected schema."""


def schema_of(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SOURCE_SCHEMAS = {
    "product": schema_of(
        sku=BIGINT,
        name=STRING,
        name_en=STRING,
        catalogue_num=STRING,
        sub_catalogue_num=STRING,
        department_label=STRING,
        category_label=STRING,
        sub_category_label=STRING,
        segment=STRING,
        buyer_id=BIGINT,
        buyer_name=STRING,
        storage_type=STRING,
        status=STRING,
        tier=STRING,
        storage_class=BIGINT,
        category_id=BIGINT,
        check_shelf_life=BIGINT,
        shelf_life=BIGINT,
        outbound_days=BIGINT,
        receiving_days=BIGINT,
        reminder_days=BIGINT,
        exempt_from=STRING,
        floor_price=DOUBLE,
    ),
    "warehouse_dim": schema_of(
        warehouse_id=BIGINT,
        org=BIGINT,
        title=STRING,
        status=STRING,
        is_active=BIGINT,
        time_zone=STRING,
        map_org=BIGINT,
        inventory_id=BIGINT,
    ),
    "product_price": schema_of(
        price_id=BIGINT,
        sku=BIGINT,
        org=BIGINT,
        price=DOUBLE,
        base_price=DOUBLE,
        cost=DOUBLE,
        price_code=STRING,
        has_cost_record=BOOLEAN,
        avg_cost=DOUBLE,
    ),
    "promotion": schema_of(
        promotion_id=BIGINT,
        price_id=BIGINT,
        discount_pct=DOUBLE,
        start_epoch=BIGINT,
        end_epoch=BIGINT,
        is_flash=STRING,
        limit_quantity=BIGINT,
        max_order_quantity=BIGINT,
        reason=STRING,
    ),
    "inventory": schema_of(sku=BIGINT, warehouse_id=BIGINT, available_qty=BIGINT),
    "forecast": schema_of(
        sku=BIGINT,
        warehouse_id=BIGINT,
        week_start=DATE,
        selling_local=STRING,
        sold_this_week=BIGINT,
        sold_last_week=BIGINT,
    ),
    "cost_history": schema_of(
        sku=BIGINT, warehouse_id=BIGINT, day=DATE, avg_cost=DOUBLE
    ),
    "listing_history": schema_of(
        sku=BIGINT, org=BIGINT, day=DATE, created_at=TIMESTAMP, available=BIGINT
    ),
    "stock_batch": schema_of(
        batch_id=BIGINT,
        sku=BIGINT,
        warehouse_id=BIGINT,
        location_no=STRING,
        location_type=BIGINT,
        expire_epoch=BIGINT,
    ),
    "stock_balance": schema_of(
        sku=BIGINT,
        warehouse_id=BIGINT,
        location_no=STRING,
        quantity=BIGINT,
        allocated_qty=BIGINT,
    ),
    "inbound_item": schema_of(
        rec_id=BIGINT,
        inbound_id=BIGINT,
        warehouse_id=BIGINT,
        sku=BIGINT,
        quantity=BIGINT,
        received_epoch=BIGINT,
        expire_epoch=BIGINT,
    ),
    "order_line": schema_of(
        line_id=BIGINT,
        order_id=BIGINT,
        sku=BIGINT,
        org=BIGINT,
        order_day=DATE,
        delivery_day=DATE,
        quantity=BIGINT,
        unit_price=DOUBLE,
        payment_mode=STRING,
        storage_type=STRING,
        department=STRING,
        ordered_at=TIMESTAMP,
        loaded_at=TIMESTAMP,
    ),
}

# Lookup tables maintained by merchandisers. Derived from the source tables unless a run overrides them.
LOOKUP_SCHEMAS = {
    "warehouse_map": schema_of(
        warehouse_id=BIGINT, map_org=BIGINT, inventory_id=BIGINT
    ),
    "exemptions": schema_of(sku=BIGINT, exempt_from=STRING),
    "price_floors": schema_of(sku=BIGINT, floor_price=DOUBLE),
}

# Types returned by database sources that are accepted in place of each expected type.
_COMPATIBLE_TYPES = {
    BIGINT: IntegralType,
    DOUBLE: DecimalType,
    STRING: (VarcharType, CharType),
    TIMESTAMP: TimestampNTZType,
}


def check_schema(df: DataFrame, schema: StructType, source: str) -> DataFrame:
    """Validate `df` and conform it to `schema`, or raise `SchemaMismatchError` listing every mismatch."""
    actual_types = {field.name: field.dataType for field in df.schema}
    errors = []
    for field in schema:
        actual = actual_types.get(field.name)
        expected = field.dataType
        if actual is None:
            errors.append(f"{field.name} is missing")
        elif actual != expected and not isinstance(
            actual, _COMPATIBLE_TYPES.get(expected, ())
        ):
            errors.append(
                f"{field.name} is {actual.simpleString()}, not {expected.simpleString()}"
            )
    if errors:
        raise SchemaMismatchError(f"{source}: {'; '.join(errors)}")
    if list(actual_types.items()) == [(field.name, field.dataType) for field in schema]:
        doubles = [field.name for field in schema if field.dataType == DOUBLE]
        return (
            df.withColumns(
                {name: conform_value(F.col(name), DOUBLE, DOUBLE) for name in doubles}
            )
            if doubles
            else df
        )
    return conform_columns(df, schema)


def conform_columns(
    df: DataFrame, schema: StructType, renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Rename, select and cast source columns to match `schema`. Values that cannot be cast become null."""
    renamed_df = df.withColumnsRenamed(dict(renames or {}))
    dtypes = {field.name: field.dataType for field in renamed_df.schema}
    return renamed_df.select(
        [
            conform_value(F.col(field.name), dtypes[field.name], field.dataType).alias(
                field.name
            )
            for field in schema
        ]
    )


def conform_value(
    value: Column, source_type: DataType, target_type: DataType
) -> Column:
    """Cast `value` to `target_type`, treating NaN as null and timestamps without a time zone as UTC."""
    if target_type == DOUBLE:
        return F.nanvl(value.try_cast(DOUBLE), F.lit(None))
    if target_type == TIMESTAMP and isinstance(source_type, TimestampNTZType):
        return F.concat(value.cast(STRING), F.lit("Z")).cast(TIMESTAMP)
    return value if source_type == target_type else value.try_cast(target_type)


def is_malformed_integer(text: Column) -> Column:
    """Return whether `text` is neither a valid integer nor blank. Surrounding spaces are ignored."""
    return text.try_cast(BIGINT).isNull() & (F.trim(text) != "")
