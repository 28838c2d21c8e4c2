"""Import a database's CSV export and compare it with the warehouse.

The export is the table ``export_file``, with one row per file: its ``table_name`` and its full
contents as ``csv_text``.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinilake.functions import csv_text, lines
from clinilake.loading.conform import QUARANTINE
from clinilake.operators.frames import union_all
from clinilake.operators.hot_keys import detect_hot_keys, null_safe_isin
from clinilake.schema import EXPORT_FILE, STORED_TABLES, TABLES, TableSpec
from clinilake.sources.scratch import resolve_output_folder, new_staging_path
from clinilake.sources.tables import Table
from clinilake.sources.warehouse import Source, Warehouse, write_tables

_LOADED = "loaded"


def _is_valid_record(spec: TableSpec) -> Column:
    values = [F.get("values", index) for index in range(len(spec.columns))]
    checks = [
        lines.is_valid(value, col_type)
        for value, col_type in zip(values, spec.columns.values())
    ]
    # Checks on null values evaluate to null, which ``least`` ignores.
    return F.least(values[0].isNotNull(), *checks)


def _classify_records(wh: Warehouse) -> Table:
    """Stage every record with its ``outcome``, in a partition for its table or the quarantine."""
    expected_columns = lines.by_target_table(lambda spec: F.lit(list(spec.columns)))
    header = csv_text.values(F.get("records", 0))
    exploded_records = F.posexplode("records").alias("at", "raw_record")
    has_valid_header = F.col("is_good")
    values = F.col("values")
    outcome = (
        F.when(~has_valid_header, "bad_file")
        .when(
            values.isNull() | (F.size(values) != F.size(expected_columns)), "malformed"
        )
        .when(lines.by_target_table(_is_valid_record), _LOADED)
        .otherwise("bad_value")
    )
    classified = (
        wh.verify([EXPORT_FILE.name])[EXPORT_FILE.name]
        .withColumnRenamed("table_name", "target_table")
        .withColumn("records", csv_text.split_records(F.col("csv_text")))
        .withColumn("is_good", F.coalesce(header == expected_columns, F.lit(False)))
        .select("file_id", "target_table", has_valid_header, exploded_records)
        .filter(~has_valid_header | (F.col("at") > 0))
        .withColumn(
            "values", F.when(has_valid_header, csv_text.values(F.col("raw_record")))
        )
        .withColumn("outcome", outcome)
    )
    partition_col = F.when(
        F.col("outcome") == _LOADED, F.col("target_table")
    ).otherwise(QUARANTINE)
    return Table(wh.spark, new_staging_path(wh.spark)).replace(
        classified, partition=partition_col
    )


def _read_typed_rows(staged: Table, name: str) -> DataFrame:
    fields = enumerate(TABLES[name].schema)
    typed_cols = [
        F.get("values", index).cast(field.dataType).alias(field.name)
        for index, field in fields
    ]
    return staged.read([name]).select(*typed_cols)


def import_warehouse(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Build a warehouse of thirteen typed tables in ``output`` from a database's CSV export.

    A record goes to ``output/quarantine`` as ``bad_file`` if its file has an unknown table name or
    the wrong header, as ``malformed`` if it cannot be parsed into that table's fields, and as
    ``bad_value`` if its key is missing or a value is invalid. Duplicate keys are kept, and foreign
    keys are not checked.

    Returns every record as read back from the output: ``row_values`` as strings for loaded
    records, or ``file_id`` and ``raw_record`` for rejected ones.
    """
    folder = resolve_output_folder(spark, output)
    staged = _classify_records(Warehouse(spark, source))
    rejected = staged.read([QUARANTINE]).select(
        F.col("target_table").alias("table_name"), "outcome", "file_id", "raw_record"
    )
    typed_tables = {name: _read_typed_rows(staged, name) for name in reversed(TABLES)}
    written = write_tables(spark, folder, {**typed_tables, QUARANTINE: rejected})
    loaded = [
        written[name].select(
            F.lit(name).alias("table_name"),
            F.lit(_LOADED).alias("outcome"),
            F.array([F.col(column).cast("string") for column in spec.columns]).alias(
                "row_values"
            ),
        )
        for name, spec in TABLES.items()
    ]
    return union_all([*loaded, Table(spark, f"{folder}/{QUARANTINE}").read()])


def _hot_key_predicates(exported: Mapping[str, DataFrame]) -> dict[str, Column]:
    """Return a predicate per table that matches the hot (heavily duplicated) keys in its export."""
    keys = union_all(
        df.select(F.lit(name).alias("table"), F.col(TABLES[name].key).alias("key"))
        for name, df in exported.items()
    )
    hot_keys = detect_hot_keys(
        keys.select(F.struct("table", "key").alias("table_key")), "table_key"
    )
    return {
        name: null_safe_isin(
            TABLES[name].key, [key for table, key in hot_keys if table == name]
        )
        for name in exported
    }


def _key_aggregates(
    spec: TableSpec, per_key: Callable[[Column], Column]
) -> list[Column]:
    """Build the per-key summary columns. ``per_key`` applies an aggregate to one key's rows."""
    key, *non_key_cols = spec.columns
    row_count = per_key(F.count("*"))
    stored_count = per_key(F.count("is_stored"))

    def has_multiple_values(name: str) -> Column:
        is_partly_null = per_key(F.count(name)).between(1, row_count - 1)
        return (per_key(F.min(name)) != per_key(F.max(name))) | is_partly_null

    return [
        per_key(F.first(key)).alias("row_key"),
        (stored_count > 0).alias("is_stored"),
        F.array_compact(
            F.array([F.when(has_multiple_values(name), name) for name in non_key_cols])
        ).alias("varied"),
        (row_count - stored_count).alias("exported_rows"),
    ]


def _diff_table(
    spec: TableSpec, stored: DataFrame, exported: DataFrame, is_hot: Column
) -> DataFrame:
    """Diff stored and exported rows by key, shuffling rows once and pre-aggregating only hot keys.

    Most keys have one row on each side, so they use a window. Partial aggregation would not combine
    any of their rows, and would shuffle a minimum, a maximum and a count in place of every value.
    """
    combined = union_all([stored.withColumn("is_stored", F.lit(True)), exported])
    key_window = Window.partitionBy(spec.key).orderBy(spec.key)
    full_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_aggs = _key_aggregates(spec, lambda aggregate: aggregate.over(full_window))
    non_hot_df = combined.filter(~is_hot).select(
        *window_aggs, F.row_number().over(key_window).alias("place")
    )
    hot_df = (
        combined.filter(is_hot)
        .groupBy(spec.key)
        .agg(*_key_aggregates(spec, lambda aggregate: aggregate))
    )
    key_summaries = union_all([non_hot_df.filter(F.col("place") == 1), hot_df])
    difference = (
        F.when(~F.col("is_stored"), "export_only")
        .when(F.col("exported_rows") == 0, "stored_only")
        .when(F.size("varied") > 0, "changed")
    )
    return key_summaries.filter(difference.isNotNull()).select(
        F.lit(spec.name).alias("table_name"),
        "row_key",
        difference.alias("difference"),
        F.when(F.col("is_stored"), F.col("varied"))
        .otherwise(F.array())
        .alias("changed_columns"),
        "exported_rows",
    )


def changes_since_export(spark: SparkSession, source: Source) -> DataFrame:
    """Return each key whose stored row differs from what ``import_warehouse`` would load.

    ``difference`` is ``stored_only``, ``export_only`` or ``changed``. For ``changed``,
    ``changed_columns`` lists the columns in which any of the ``exported_rows`` differs. Comparisons
    are null-safe, and strings must match exactly.
    """
    wh = Warehouse(spark, source)
    staged = _classify_records(wh)
    exported = {name: _read_typed_rows(staged, name) for name in STORED_TABLES}
    hot_predicates = _hot_key_predicates(exported)
    return union_all(
        _diff_table(TABLES[name], wh[name], exported[name], hot_predicates[name])
        for name in STORED_TABLES
    )
