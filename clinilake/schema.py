"""Schemas, primary keys and foreign keys of the thirteen warehouse tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# "time" is a time of day with a UTC offset, such as 09:30:00-03. Spark has no such type.
SPARK_TYPES = {
    "bigint": LongType(),
    "int": IntegerType(),
    "boolean": BooleanType(),
    "string": StringType(),
    "time": StringType(),
    "timestamp": TimestampNTZType(),
}


@dataclass(frozen=True)
class TableSpec:
    """A table definition. The first column is the primary key and the only required column.

    ``links`` maps each foreign key column to the table it references. ``identity`` means the
    warehouse generates a surrogate key for rows that arrive without one.
    """

    name: str
    columns: Mapping[str, str]
    links: Mapping[str, str] = field(default_factory=dict)
    identity: bool = True

    @property
    def key(self) -> str:
        return next(iter(self.columns))

    @property
    def schema(self) -> StructType:
        return StructType(
            [
                StructField(name, SPARK_TYPES[dtype])
                for name, dtype in self.columns.items()
            ]
        )


class ForeignKey(NamedTuple):
    """A foreign key: ``table.column`` must be null or match a primary key of ``parent``."""

    table: str
    column: str
    parent: str


_SPECS = (
    TableSpec(
        "calendar",
        {"date_id": "bigint", "day_no": "int", "month_no": "int", "year_no": "int"},
    ),
    TableSpec(
        "locality",
        {"locality_id": "bigint", "locality_name": "string", "postal_code": "string"},
    ),
    TableSpec("specialty", {"specialty_id": "bigint", "specialty_name": "string"}),
    TableSpec("cancellation_reason", {"reason_id": "bigint", "reason_name": "string"}),
    TableSpec(
        "medication",
        {
            "medication_id": "bigint",
            "medication_name": "string",
            "current_price": "int",
        },
    ),
    TableSpec(
        "doctor",
        {"doctor_id": "bigint", "first_name": "string", "last_name": "string"},
        identity=False,
    ),
    TableSpec(
        "facility",
        {"facility_id": "bigint", "locality_id": "bigint", "facility_name": "string"},
        links={"locality_id": "locality"},
    ),
    TableSpec(
        "doctor_specialty",
        {
            "doctor_specialty_id": "bigint",
            "doctor_id": "bigint",
            "specialty_id": "bigint",
        },
        links={"doctor_id": "doctor", "specialty_id": "specialty"},
    ),
    TableSpec(
        "patient",
        {
            "patient_id": "bigint",
            "locality_id": "bigint",
            "first_name": "string",
            "last_name": "string",
            "birth_date_id": "bigint",
            "has_coverage": "boolean",
        },
        links={"locality_id": "locality", "birth_date_id": "calendar"},
        identity=False,
    ),
    TableSpec(
        "prescription",
        {"prescription_id": "bigint", "date_id": "bigint"},
        links={"date_id": "calendar"},
    ),
    TableSpec(
        "prescription_item",
        {
            "item_id": "bigint",
            "prescription_id": "bigint",
            "medication_id": "bigint",
            "price": "int",
        },
        links={"prescription_id": "prescription", "medication_id": "medication"},
    ),
    TableSpec(
        "payment",
        {
            "payment_id": "bigint",
            "prescription_id": "bigint",
            "date_id": "bigint",
            "amount": "int",
        },
        links={"prescription_id": "prescription", "date_id": "calendar"},
    ),
    TableSpec(
        "appointment",
        {
            "appointment_id": "bigint",
            "patient_id": "bigint",
            "doctor_specialty_id": "bigint",
            "facility_id": "bigint",
            "scheduled_date_id": "bigint",
            "attended_date_id": "bigint",
            "requested_date_id": "bigint",
            "reason_id": "bigint",
            "prescription_id": "bigint",
            "status": "string",
            "scheduled_time": "time",
            "attended_time": "time",
        },
        # The scheduled and attended dates also reference the calendar, but are not enforced.
        links={
            "patient_id": "patient",
            "doctor_specialty_id": "doctor_specialty",
            "facility_id": "facility",
            "requested_date_id": "calendar",
            "reason_id": "cancellation_reason",
            "prescription_id": "prescription",
        },
    ),
)

TABLES = {spec.name: spec for spec in _SPECS}

FOREIGN_KEYS = tuple(
    ForeignKey(spec.name, column, parent)
    for spec in _SPECS
    for column, parent in spec.links.items()
)

# Every column that references the calendar, whether or not it is a declared foreign key.
DATE_COLUMNS = {
    "appointment": ("scheduled_date_id", "attended_date_id", "requested_date_id"),
    "prescription": ("date_id",),
    "payment": ("date_id",),
    "patient": ("birth_date_id",),
}

# No report reads these two tables, so they may be missing until a load populates them.
OPTIONAL_TABLES = ("doctor", "locality")
STORED_TABLES = tuple(name for name in TABLES if name not in OPTIONAL_TABLES)

# Landing table: one raw text line per change event sent by a facility.
INTAKE = TableSpec(
    "intake",
    {
        "message_id": "bigint",
        "batch_id": "bigint",
        "facility_id": "bigint",
        "sent_at": "timestamp",
        "changed_at": "timestamp",
        "target_table": "string",
        "change_kind": "string",
        "raw_line": "string",
    },
    identity=False,
)

# One row per file in a CSV export of the thirteen tables.
EXPORT_FILE = TableSpec(
    "export_file", {"file_id": "bigint", "table_name": "string", "csv_text": "string"}
)

# Patient capacity per doctor, facility and day.
SESSION_CAPACITY = TableSpec(
    "session_capacity",
    {
        "capacity_id": "bigint",
        "doctor_id": "bigint",
        "facility_id": "bigint",
        "date_id": "bigint",
        "capacity": "int",
    },
)

# Medication line items recorded only by the pharmacy.
PHARMACY_ITEM = TableSpec(
    "pharmacy_item",
    {
        "pharmacy_item_id": "bigint",
        "prescription_id": "bigint",
        "medication_id": "bigint",
        "price": "int",
    },
)

AUXILIARY_TABLES = {
    spec.name: spec for spec in (INTAKE, EXPORT_FILE, SESSION_CAPACITY, PHARMACY_ITEM)
}


def get_table_spec(name: str) -> TableSpec:
    """Return the spec of a warehouse or auxiliary table."""
    return AUXILIARY_TABLES.get(name) or TABLES[name]


def link_depth(name: str) -> int:
    """Return the length of a table's longest foreign key chain; lower depths load first."""
    return max(
        (1 + link_depth(parent) for parent in TABLES[name].links.values()), default=0
    )
