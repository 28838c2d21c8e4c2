"""Enrich fact rows with dates, doctors, specialties, names and coverage.

The lookup functions take ``how``: an inner join drops rows whose foreign key is null or unmatched,
and a left join keeps them with nulls.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinilake.functions.dates import date_or_raise, date_or_null
from clinilake.functions.measures import assign_band
from clinilake.operators.bloom import BloomFilter
from clinilake.operators.joins import (
    BROADCAST_LIMIT_BYTES,
    estimated_bytes,
    is_auto_broadcast,
    salted_join,
)
from clinilake.schema import FOREIGN_KEYS, TABLES
from clinilake.sources.warehouse import Warehouse

# Inclusive upper bound of each age band.
AGE_BANDS = {"0-14": 14, "15-39": 39, "40-64": 64, "65+": 110}

# Config key for the doctor-specialty bridge table's broadcast threshold, in Parquet bytes.
BRIDGE_LIMIT_SETTING = "spark.clinilake.bridgeBroadcastBytes"

# Minimum stored size of a patient row, used to bound the row count without running a count.
_MIN_PATIENT_BYTES = 8

_DATE_PARTS = ("year_no", "month_no", "day_no")
_NAME_COLUMNS = {
    "specialty": "specialty_name",
    "facility": "facility_name",
    "medication": "medication_name",
    "cancellation_reason": "reason_name",
}


def join_parent(
    rows: DataFrame, wh: Warehouse, parent: str, details: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` by foreign key to ``details``, a projection of a potentially large parent table.

    Spark broadcasts ``parent`` while it is small. Otherwise, fact rows are salted on the foreign
    key's hot values. AQE is not enough here: it detects skew by bytes, and repeated rows compress
    to almost nothing. Salting is skipped for already aggregated rows, which have no row id, and
    for tables bucketed by the foreign key.
    """
    key = TABLES[parent].key
    child_tables = (TABLES[fk.table] for fk in FOREIGN_KEYS if fk.parent == parent)
    fact_table = next(
        (child for child in child_tables if child.key in rows.columns), None
    )
    if (
        fact_table is None
        or is_auto_broadcast(wh[parent])
        or wh.is_bucketed(fact_table.name, key)
    ):
        return rows.join(details, key, how)
    return salted_join(
        rows, details, key, wh.is_hot(fact_table.name, key), fact_table.key, how
    )


def calendar_date() -> Column:
    """Return the date of a calendar row, or null if it is incomplete or invalid."""
    return date_or_null(*map(F.col, _DATE_PARTS))


def with_date(
    rows: DataFrame, wh: Warehouse, date_key: str, output_col: str, how: str = "inner"
) -> DataFrame:
    """Replace ``date_key`` with its valid calendar date, named ``output_col``."""
    dates = wh.dimension("calendar").select(
        F.col("date_id").alias(date_key), calendar_date().alias(output_col)
    )
    return rows.join(dates.filter(F.col(output_col).isNotNull()), date_key, how).drop(
        date_key
    )


def with_year_and_month(
    rows: DataFrame, wh: Warehouse, date_key: str, how: str = "inner"
) -> DataFrame:
    """Replace ``date_key`` with the stored ``year`` and ``month``, without validating them."""
    months = wh.dimension("calendar").select("date_id", "year_no", "month_no")
    return rows.join(months.toDF(date_key, "year", "month"), date_key, how).drop(
        date_key
    )


def with_calendar_row(
    rows: DataFrame, wh: Warehouse, date_key: str, output_col: str, how: str = "inner"
) -> DataFrame:
    """Replace ``date_key`` with its unvalidated calendar row, as a struct for ``date_of`` to read."""
    calendar_struct = F.struct(calendar_date().alias("date"), *_DATE_PARTS)
    dates = wh.dimension("calendar").select(
        F.col("date_id").alias(date_key), calendar_struct.alias(output_col)
    )
    return rows.join(dates, date_key, how).drop(date_key)


def date_of(calendar_col: str) -> Column:
    """Return the date of a joined calendar row: null if incomplete, raising an error if invalid.

    Apply it after the last join so that only rows in the final result can fail the job.
    """
    calendar_struct = F.col(calendar_col)
    return date_or_raise(
        calendar_struct["date"], *[calendar_struct[part] for part in _DATE_PARTS]
    )


def with_doctor_specialty(
    rows: DataFrame, wh: Warehouse, *id_cols: str, how: str = "inner"
) -> DataFrame:
    """Replace ``doctor_specialty_id`` with ``doctor_id``, ``specialty_id`` or both.

    An inner join also drops rows where any requested id is null. The bridge table grows with the
    care network but has only three numeric columns, so it has its own broadcast threshold.
    """
    bridge = wh["doctor_specialty"].select("doctor_specialty_id", *id_cols)
    if how == "inner":
        bridge = bridge.dropna()
    max_bytes = int(wh.spark.conf.get(BRIDGE_LIMIT_SETTING, str(BROADCAST_LIMIT_BYTES)))
    if estimated_bytes(wh["doctor_specialty"]) <= max_bytes:
        joined = rows.join(F.broadcast(bridge), "doctor_specialty_id", how)
    else:
        joined = join_parent(rows, wh, "doctor_specialty", bridge, how)
    return joined.drop("doctor_specialty_id")


def with_name(
    rows: DataFrame, wh: Warehouse, table: str, how: str = "inner"
) -> DataFrame:
    """Add the name of each row's specialty, facility, medication or cancellation reason."""
    key = TABLES[table].key
    return rows.join(wh.dimension(table).select(key, _NAME_COLUMNS[table]), key, how)


def with_specialty_name(
    rows: DataFrame, wh: Warehouse, how: str = "inner"
) -> DataFrame:
    """Replace ``doctor_specialty_id`` with the specialty name."""
    with_specialty_id = with_doctor_specialty(rows, wh, "specialty_id", how=how)
    return with_name(with_specialty_id, wh, "specialty", how).drop("specialty_id")


def canonicalize_keys_by_name(
    rows: DataFrame, wh: Warehouse, table: str, how: str = "inner"
) -> DataFrame:
    """Replace a dimension key with the lowest key that has the same name, or null for a null name.

    Grouping by that key is equivalent to grouping by name, but avoids shuffling long strings.
    """
    key = TABLES[table].key
    name_col = _NAME_COLUMNS[table]
    canonical_key = F.when(
        F.col(name_col).isNotNull(), F.min(key).over(Window.partitionBy(name_col))
    )
    key_mapping = wh.dimension(table).select(key, canonical_key.alias("_lowest"))
    return rows.join(key_mapping, key, how).drop(key).withColumnRenamed("_lowest", key)


def with_canonical_specialty(
    rows: DataFrame, wh: Warehouse, how: str = "inner"
) -> DataFrame:
    """Replace ``doctor_specialty_id`` with the canonical ``specialty_id`` for its specialty name."""
    return canonicalize_keys_by_name(
        with_doctor_specialty(rows, wh, "specialty_id", how=how), wh, "specialty", how
    )


def with_birth_date(
    patients: DataFrame, wh: Warehouse, how: str = "inner"
) -> DataFrame:
    return with_date(patients, wh, "birth_date_id", "born_on", how)


def age_band(age: Column) -> Column:
    """Return the band for an age in years, or ``unknown`` if it is null or out of range."""
    return assign_band(F.when(age >= 0, age), AGE_BANDS, "unknown")


def with_coverage(rows: DataFrame, wh: Warehouse, how: str = "inner") -> DataFrame:
    """Add the patient's ``has_coverage``."""
    return join_parent(
        rows, wh, "patient", wh["patient"].select("patient_id", "has_coverage"), how
    )


def filter_covered_patients(rows: DataFrame, wh: Warehouse) -> DataFrame:
    """Keep rows whose patient is known to have coverage."""
    return with_coverage(rows, wh).filter("has_coverage").drop("has_coverage")


def prefilter_covered_patients(rows: DataFrame, wh: Warehouse) -> DataFrame:
    """Keep covered patients' rows using a Bloom filter, with no shuffle but some false positives.

    Use it before a shuffle on another key, then apply ``filter_covered_patients`` to the reduced data.
    """
    covered_ids = wh["patient"].filter("has_coverage").select("patient_id")
    max_patients = estimated_bytes(wh["patient"]) // _MIN_PATIENT_BYTES
    return BloomFilter(covered_ids, max_patients).passing(rows, "patient_id")
