"""Test data builders. Each row builder returns a valid row with optional overrides. All personal data is synthetic."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoptally.config import REPORT_TIME, utc
from shoptally.sources.schemas import RAW_SCHEMAS

NOON = utc(2024, 6, 10, 12)


def minutes_after_noon(minutes: float):
    """Return ``NOON`` offset by the given number of minutes."""
    return NOON + timedelta(minutes=minutes)


def event_id(number: int) -> str:
    return str(uuid.UUID(int=number))


def customer(customer_id, **values) -> dict:
    defaults = {
        "first_name": "Ada",
        "last_name": "Moss",
        "email": "ada@example.com",
        "signup_date": date(2021, 3, 4),
    }
    return {
        "customer_id": customer_id,
        **defaults,
        "country": "USA",
        "customer_segment": "standard",
        **values,
    }


def order(order_id, customer_id=1, **values) -> dict:
    defaults = {
        "order_date": date(2024, 6, 20),
        "order_status": "completed",
        "payment_method": "cc",
    }
    amounts = {"order_total": 100, "shipping_cost": 10}
    return {
        "order_id": order_id,
        "customer_id": customer_id,
        **defaults,
        **amounts,
        "loaded_at": REPORT_TIME,
        **values,
    }


def product(product_id, **values) -> dict:
    defaults = {
        "product_name": "Kettle",
        "category": "Kitchen",
        "unit_price": 50,
        "cost": 30,
        "supplier": "Tinworks",
    }
    return {"product_id": product_id, **defaults, **values}


def line(order_id, product_id, quantity=1) -> dict:
    return {
        "order_id": order_id,
        "line_no": 1,
        "product_id": product_id,
        "quantity": quantity,
    }


def event(ingest_id, event_type="page_view", **values) -> dict:
    base_fields = {
        "ingest_id": ingest_id,
        "event_id": event_id(ingest_id),
        "event_type": event_type,
    }
    return {
        **base_fields,
        **_default_visitor_fields(),
        "event_time": NOON,
        "created_at": NOON,
        **values,
    }


def purchase(ingest_id, **values) -> dict:
    return event(
        ingest_id,
        "purchase",
        **{"product_id": "prod_101", "price": 10, "quantity": 2, **values},
    )


def payload(receipt_id, without: Sequence[str] = (), **fields) -> dict:
    """Build a page view payload row, overriding ``fields`` in its JSON body and omitting the keys in ``without``."""
    defaults = {
        "event_id": event_id(receipt_id),
        "event_type": "page_view",
        "timestamp": "2024-06-10T12:00:00Z",
    }
    body = {
        name: value
        for name, value in {**defaults, **_default_visitor_fields(), **fields}.items()
        if name not in without
    }
    return receipt(receipt_id, json.dumps(body))


def receipt(receipt_id, body: str | None) -> dict:
    return {"receipt_id": receipt_id, "batch_id": 1, "received_at": NOON, "body": body}


def create_dataframe(
    spark: SparkSession, rows: Iterable[Mapping | Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from ``rows``. ``schema`` is a DDL string or the name of a raw table."""
    return spark.createDataFrame(_to_arrow_table(rows, RAW_SCHEMAS.get(schema, schema)))


def append_raw_file(folder: Path | str, table: str, rows: Iterable[Mapping]) -> str:
    """Append ``rows`` as a new Parquet file to a raw table in the lake folder and return the table path."""
    path = Path(folder) / f"{table}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(rows, RAW_SCHEMAS[table]),
        path / f"{len(list(path.iterdir())):03}.parquet",
    )
    return str(path)


def write_lake(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all raw tables to a lake folder and return its path. Unspecified tables are written empty."""
    for table in RAW_SCHEMAS:
        append_raw_file(folder, table, tables.get(table, ()))
    return str(folder)


def _default_visitor_fields() -> dict:
    context_fields = {
        "page_url": "/",
        "device_type": "mobile",
        "country": "US",
        "ip_address": "192.0.2.1",
    }
    return {"user_id": "user_1", "session_id": "s1", **context_fields}


def _to_arrow_table(rows: Iterable[Mapping | Sequence], ddl: str) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [
        dict(row if isinstance(row, Mapping) else zip(schema.names, row, strict=True))
        for row in rows
    ]
    for name in (field.name for field in schema if pa.types.is_decimal(field.type)):
        for record in records:
            record[name] = (
                None if record.get(name) is None else Decimal(str(record[name]))
            )
    return pa.Table.from_pylist(records, schema)
