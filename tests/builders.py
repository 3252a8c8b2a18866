"""Test builders for payments, export files, requests and data directories. All data is synthetic."""

import json
import shutil
from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ledgerscore.schema import FIELDS
from ledgerscore.sources.tables import SCHEMAS

HEADER = ",".join(field.wire_name for field in FIELDS)
MODEL_TABLES = (
    "model_features",
    "model_woe",
    "model_trees",
    "model_segments",
    "run_weights",
    "run_trees",
)
DATA_TABLES = (
    "payments",
    "payment_lines",
    "score_requests",
    "risk_labels",
    "run_predictions",
    "training_runs",
)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_DEFAULT_PAYMENT = {
    "transaction_id": "tx-1",
    "batch_id": "bt-1",
    "account_id": "ac-1",
    "subscription_id": "sub-1",
    "customer_id": "A",
    "currency_code": "XTS",
    "country_code": 999,
    "provider_id": 3,
    "product_id": "prod-1",
    "product_category": "bus_fare",
    "channel_id": 1,
    "amount": 100.0,
    "txn_value": 100.0,
    "start_time": "2024-03-10T12:00:00",
    "pricing_strategy": 1,
    "fraud_result": 0,
}


def utc(text):
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def make_payment(**overrides):
    row = _DEFAULT_PAYMENT | overrides
    return (
        row | {"start_time": utc(row["start_time"])}
        if isinstance(row["start_time"], str)
        else row
    )


def with_row_seq(payments):
    """Add a 1-based ``row_seq`` by position to each payment that does not already have one."""
    return [{"row_seq": row_seq} | row for row_seq, row in enumerate(payments, 1)]


def make_export_line(**overrides):
    return ",".join(str(value) for value in (_DEFAULT_PAYMENT | overrides).values())


def write_export(folder, file_name, lines):
    Path(folder).mkdir(parents=True, exist_ok=True)
    Path(folder, file_name).write_text(
        "".join(f"{line}\n" for line in [HEADER, *lines]), encoding="utf-8"
    )


def write_archive_as_files(folder, lines):
    """Reconstruct the source export files from ``payment_lines`` rows."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for line in sorted(lines, key=lambda line: line["line_no"]):
        with Path(folder, line["file_name"]).open("a", encoding="utf-8") as file:
            file.write(line["line_text"] + "\n")
    return str(folder)


def make_item(without=(), **overrides):
    item = {
        field.wire_name: _DEFAULT_PAYMENT[field.name] for field in FIELDS
    } | overrides
    return {name: value for name, value in item.items() if name not in without}


def make_request(request_id, payload, received_at="2024-07-01T10:15:00"):
    """Build a request log row. A list payload is serialised to JSON under the ``transactions`` key."""
    text = (
        json.dumps({"transactions": payload}) if isinstance(payload, list) else payload
    )
    return {"request_id": request_id, "received_at": utc(received_at), "payload": text}


def make_arrow_table(name, rows):
    columns = (column.split() for column in SCHEMAS[name].split(", "))
    return pa.Table.from_pylist(
        list(rows),
        pa.schema((column, _ARROW_TYPES[dtype]) for column, dtype in columns),
    )


def table(spark, name, rows):
    return spark.createDataFrame(make_arrow_table(name, rows))


def make_ledger(spark, payments):
    return table(spark, "payments", with_row_seq(payments))


def read_rows(data_dir, name):
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def write_rows(path, name, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(name, rows), path)


def make_data_folder(folder, models_dir, **tables):
    """Write the given tables to a directory, leaving other data tables empty and copying other model tables."""
    for name in {*DATA_TABLES, *tables}:
        write_rows(Path(folder, f"{name}.parquet"), name, tables.get(name, []))
    for name in set(MODEL_TABLES) - set(tables):
        shutil.copyfile(
            Path(models_dir, f"{name}.parquet"), Path(folder, f"{name}.parquet")
        )
    return str(folder)


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame as sorted tuples, with nulls last and timestamps in UTC."""
    rows = (df.select(*columns) if columns else df).toArrow().to_pylist()
    return sorted(
        (tuple(row.values()) for row in rows),
        key=lambda row: [(value is None, value) for value in row],
    )
