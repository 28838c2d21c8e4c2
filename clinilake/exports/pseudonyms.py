"""Export a pseudonymized copy of the warehouse with direct identifiers removed or replaced."""

import hashlib
import secrets

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinilake.operators.joins import broadcast_if_small
from clinilake.plans.dimensions import (
    join_parent,
    with_birth_date,
    with_doctor_specialty,
)
from clinilake.schema import STORED_TABLES, TABLES
from clinilake.sources.handover import publish_output
from clinilake.sources.parallel import run_concurrently
from clinilake.sources.scratch import materialize, resolve_output_folder
from clinilake.sources.warehouse import Source, Warehouse

SECRET_CONFIG_KEY = "spark.clinilake.pseudonym.secret"
NATIONAL_ID_COLUMNS = ("patient_id", "doctor_id")

_FEISTEL_ROUNDS = 8


def _feistel_permute(value: Column, key: Column) -> Column:
    """Apply a keyed permutation of the 64-bit integers, using a Feistel network over SHA-256."""
    low_mask = F.lit(0xFFFFFFFF)

    def apply_round(block: Column, round_number: Column) -> Column:
        digest = F.sha2(
            F.concat_ws(":", key, round_number, block.bitwiseAND(low_mask)), 256
        )
        round_output = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
        return F.shiftleft(block, 32).bitwiseOR(
            F.shiftrightunsigned(block, 32).bitwiseXOR(round_output)
        )

    return F.aggregate(F.sequence(F.lit(1), F.lit(_FEISTEL_ROUNDS)), value, apply_round)


def _pseudonymize(df: DataFrame, secret: str) -> DataFrame:
    # Pass the key as data, because a literal would be exposed in every printed query plan.
    key_table = pa.table({"key": [hashlib.sha256(secret.encode()).hexdigest()]})
    for id_col in sorted(set(NATIONAL_ID_COLUMNS) & set(df.columns)):
        # An id maps to itself with probability 1 in 2^64. Fail the job rather than leak it.
        pseudonym = F.col("_new")
        fixed_point_error = F.raise_error("an id maps to itself; choose another secret")
        df = (
            df.withColumn("_key", df.sparkSession.createDataFrame(key_table).scalar())
            .withColumn(
                "_new", _feistel_permute(F.col(id_col), F.concat("_key", F.lit(id_col)))
            )
            .withColumn(
                id_col,
                F.when(pseudonym == F.col(id_col), fixed_point_error).otherwise(
                    pseudonym
                ),
            )
            .drop("_key", "_new")
        )
    return df


def _pseudonymize_and_sort(df: DataFrame, key_col: str, secret: str) -> DataFrame:
    """Pseudonymize ids and sort by the output key, since the source may be ordered by real ids."""
    if key_col in NATIONAL_ID_COLUMNS:
        return _pseudonymize(df, secret).orderBy(key_col)
    return _pseudonymize(df.orderBy(key_col), secret)


def _generalize_patients(wh: Warehouse, min_patients: int) -> DataFrame:
    """Remove names, generalize birth dates to decades and suppress small groups' quasi-identifiers."""
    birth_year = F.year("born_on")
    quasi_identifiers = F.struct("birth_decade", "locality_id")
    patients = (
        with_birth_date(wh["patient"], wh, "left")
        .withColumn("birth_decade", birth_year - birth_year % 10)
        .withColumn("group", quasi_identifiers)
    )
    small_groups = materialize(
        patients.groupBy("group").count().filter(F.col("count") < min_patients)
    )
    meets_min_size = F.col("count").isNull()
    patient_schema = TABLES["patient"].schema
    pii_cols = ("first_name", "last_name", "birth_date_id")
    return (
        patients.join(broadcast_if_small(small_groups), "group", "left")
        .withColumns(
            {name: F.lit(None).cast(patient_schema[name].dataType) for name in pii_cols}
        )
        .withColumn("locality_id", F.when(meets_min_size, F.col("locality_id")))
        .select(
            *patient_schema.names,
            F.when(meets_min_size, F.col("birth_decade")).alias("birth_decade"),
        )
    )


def pseudonymize_warehouse(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    secret: str = "",
    min_patients: int = 5,
) -> DataFrame:
    """Copy the warehouse to ``output/pseudonymized`` without national ids, names or birth dates.

    Patient and doctor ids are permuted under ``secret``, which preserves referential integrity, so
    every report runs on the copy. A patient's birth decade and locality are kept only if at least
    ``min_patients`` patients share both. The secret can also be set through
    ``spark.clinilake.pseudonym.secret``. Without one, a random secret is used and discarded, so
    the copy cannot be linked to any other. Each table is sorted by its output key to avoid leaking
    the source row order.

    Returns each booking in the copy with its pseudonyms and remaining patient attributes.
    """
    secret = secret or spark.conf.get(SECRET_CONFIG_KEY, None) or secrets.token_hex()
    wh = Warehouse(spark, source).verify()
    tables = {name: wh[name] for name in reversed(STORED_TABLES)}
    tables["patient"] = _generalize_patients(wh, min_patients)

    def write_tables(folder: str) -> None:
        def write_table(name: str) -> None:
            df = _pseudonymize_and_sort(tables[name], TABLES[name].key, secret)
            df.write.parquet(f"{folder}/{name}.parquet")

        run_concurrently(spark, tables, write_table)

    folder = publish_output(
        spark, resolve_output_folder(spark, output), "pseudonymized", write_tables
    )
    output_wh = Warehouse(spark, folder)
    patients = spark.read.parquet(f"{folder}/patient.parquet")
    bookings = with_doctor_specialty(
        output_wh["appointment"], output_wh, "doctor_id", how="left"
    )
    return join_parent(bookings, output_wh, "patient", patients, "left").select(
        "appointment_id",
        F.col("patient_id").alias("patient_pseudonym"),
        F.col("doctor_id").alias("doctor_pseudonym"),
        "birth_decade",
        "locality_id",
        "has_coverage",
    )
