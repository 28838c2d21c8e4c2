"""Write Python rows as warehouse tables."""

import datetime
from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from clinilake.schema import AUXILIARY_TABLES, STORED_TABLES, get_table_spec

INPUT_TABLES = (*STORED_TABLES, *AUXILIARY_TABLES)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "time": pa.string(),
    "timestamp": pa.timestamp("us"),
}


def write_rows(path: Path, table: str, rows: Iterable[tuple | dict]) -> None:
    """Write rows (dicts, or tuples in column order) to Parquet. Omitted columns are null."""
    columns = get_table_spec(table).columns
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in columns.items()}
    )
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_input_tables(directory: Path, tables: Mapping[str, Iterable]) -> str:
    for name in INPUT_TABLES:
        write_rows(Path(directory) / f"{name}.parquet", name, tables.get(name, ()))
    return str(directory)


def make_calendar_rows(start_date: str, num_days: int) -> list[tuple]:
    """Return calendar rows for consecutive days, with ids starting at 0."""
    days = (
        datetime.date.fromisoformat(start_date) + datetime.timedelta(n)
        for n in range(num_days)
    )
    return [(date_id, day.day, day.month, day.year) for date_id, day in enumerate(days)]


def make_booking(
    booking_id: int, day: int | None, status: str | None = "Atendido", **overrides
) -> dict:
    defaults = {"patient_id": 1, "doctor_specialty_id": 1, "facility_id": 1}
    return {
        "appointment_id": booking_id,
        "scheduled_date_id": day,
        "status": status,
        **defaults,
        **overrides,
    }


def message(
    message_id: int,
    table: str | None,
    raw_line: str | None,
    change_kind: str = "insert",
    *,
    batch: int = 1,
    sent: str = "2025-01-15",
    changed: str | None = None,
) -> dict:
    return {
        "message_id": message_id,
        "batch_id": batch,
        "sent_at": datetime.datetime.fromisoformat(sent),
        "changed_at": changed and datetime.datetime.fromisoformat(changed),
        "target_table": table,
        "change_kind": change_kind,
        "raw_line": raw_line,
    }
