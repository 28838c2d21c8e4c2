"""Entity resolution: find patient records that belong to the same person.

First and last names are trimmed, joined with a space and lowercased. Matching is sensitive to
accents, inner spaces and Unicode form. Identical names are deduplicated before fuzzy matching.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinilake.operators.frames import union_all
from clinilake.operators.graphs import connected_components
from clinilake.operators.hot_keys import is_hot_key
from clinilake.operators.joins import skew_join
from clinilake.operators.similarity import find_similar_pairs
from clinilake.plans.dimensions import join_parent, with_birth_date
from clinilake.sources.scratch import materialize, resolve_output_folder
from clinilake.sources.warehouse import Source, Warehouse, write_tables

# Exact-match groups are split into tiles of about this many records when generating pairs.
RECORDS_PER_TILE = 1000


def _patients_with_full_name(wh: Warehouse) -> DataFrame:
    """Return ``patient_id``, ``full_name`` and ``born_on`` (if valid) for patients with both names."""
    first_name = F.trim("first_name")
    last_name = F.trim("last_name")
    patients = wh["patient"].filter((first_name != "") & (last_name != ""))
    full_name = F.lower(F.concat_ws(" ", first_name, last_name)).alias("full_name")
    return with_birth_date(patients, wh, "left").select(
        "patient_id", full_name, "born_on"
    )


def _with_group_min_id(patients: DataFrame, *group_cols: str) -> DataFrame:
    """Add the minimum id (``lowest_id``) and row count (``records``) of each ``group_cols`` group.

    Nearly every group has one patient, where a window needs one shuffle and an aggregate-and-join
    needs three. Only hot keys use the join, since a window would send each to a single task.
    """
    aggs = {"lowest_id": F.min("patient_id"), "records": F.count("*")}
    hashed = patients.dropna(subset=group_cols).withColumn(
        "hash", F.xxhash64(*group_cols)
    )
    is_hot = is_hot_key(hashed, "hash")
    window = Window.partitionBy(*group_cols)
    cold_df = hashed.filter(~is_hot).withColumns(
        {name: agg.over(window) for name, agg in aggs.items()}
    )
    hot_df = hashed.filter(is_hot)
    hot_stats = hot_df.groupBy("hash", *group_cols).agg(
        *[agg.alias(name) for name, agg in aggs.items()]
    )
    return union_all(
        [cold_df, skew_join(hot_df, hot_stats, ["hash", *group_cols])]
    ).drop("hash")


def _group_exact_matches(patients: DataFrame) -> DataFrame:
    """Tag patients that have a birth date with the lowest id sharing their name and birth date."""
    return materialize(_with_group_min_id(patients.dropna(), "born_on", "full_name"))


def _find_fuzzy_matches(exact_groups: DataFrame, max_edits: int) -> DataFrame:
    """Return ``lowest_id`` pairs with the same birth date and names within ``max_edits`` edits."""
    representatives = exact_groups.filter(F.col("patient_id") == F.col("lowest_id"))
    names = representatives.select("lowest_id", "born_on", "full_name").toDF(
        "id", "block", "text"
    )
    return find_similar_pairs(names, max_edits)


def duplicate_patient_pairs(
    spark: SparkSession, source: Source, *, max_edits: int = 2
) -> DataFrame:
    """Find record pairs with the same birth date and names at most ``max_edits`` edits apart.

    Matched groups are expanded to record pairs last, in tiles, so that a very frequent name is
    spread across many tasks and every generated row is part of the result.
    """
    exact_groups = _group_exact_matches(
        _patients_with_full_name(Warehouse(spark, source))
    )
    duplicate_groups = exact_groups.filter("patient_id = lowest_id AND records > 1")
    exact_matches = duplicate_groups.select("lowest_id", "lowest_id", F.lit(0)).toDF(
        "id_a", "id_b", "distance"
    )
    matches = union_all([exact_matches, _find_fuzzy_matches(exact_groups, max_edits)])

    tile = F.pmod(F.xxhash64("patient_id"), F.ceil(F.col("records") / RECORDS_PER_TILE))
    right_records = exact_groups.select("lowest_id", tile.alias("tile"), "patient_id")
    tiles = right_records.select(F.col("lowest_id").alias("id_b"), "tile").distinct()
    left_records = exact_groups.select("lowest_id", "patient_id", "born_on").toDF(
        "id_a", "one", "born_on"
    )
    return (
        matches.join(tiles, "id_b")
        .join(left_records, "id_a")
        .join(right_records.toDF("id_b", "tile", "other"), ["id_b", "tile"])
        .filter((F.col("distance") > 0) | (F.col("one") < F.col("other")))
        .select(
            F.least("one", "other").alias("patient_id_a"),
            F.greatest("one", "other").alias("patient_id_b"),
            "born_on",
            "distance",
        )
    )


def _find_duplicate_patients(wh: Warehouse) -> DataFrame:
    """Map ``patient_id`` to ``person_id`` for every record except the lowest id in each cluster."""
    patients = _patients_with_full_name(wh)
    exact_groups = _group_exact_matches(patients)
    document_no = F.col("patient_id").cast("decimal(20,0)")
    with_stem = patients.withColumn(
        "document_stem", document_no - F.pmod(document_no, F.lit(10))
    )
    document_groups = _with_group_min_id(with_stem, "document_stem", "full_name")
    match_pairs = [
        exact_groups.select("patient_id", "lowest_id"),
        document_groups.select("patient_id", "lowest_id"),
        _find_fuzzy_matches(exact_groups, max_edits=1).select("id_a", "id_b"),
    ]
    edges = union_all(pairs.toDF("a", "b") for pairs in match_pairs)
    return connected_components(edges).toDF("patient_id", "person_id")


def patient_identity_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster patient records by person, using each cluster's lowest id as ``person_id``.

    Two records match if they share a birth date and their names are at most one edit apart, or if
    their names are equal and their document numbers differ only in the last digit. Matches are
    transitive. Exact-match groups are linked as a star graph rather than pairwise.
    """
    wh = Warehouse(spark, source)
    duplicates = _find_duplicate_patients(wh)
    cluster_sizes = duplicates.groupBy("person_id").agg(
        (F.count("*") + 1).alias("records")
    )
    assignments = (
        wh["patient"]
        .join(duplicates, "patient_id", "left")
        .select("patient_id", F.coalesce("person_id", "patient_id").alias("person_id"))
    )
    return skew_join(assignments, cluster_sizes, "person_id", "left").fillna(
        1, "records"
    )


def merge_duplicate_patients(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the patient and appointment tables to ``output`` with one record per person.

    Uses the same clusters as ``patient_identity_clusters``. The record with the lowest id is kept
    unchanged, and its duplicates' bookings are reassigned to it. Returns each removed record with
    its number of reassigned bookings.
    """
    wh = Warehouse(spark, source)
    duplicates = _find_duplicate_patients(wh)
    bookings = wh["appointment"]
    reassigned = join_parent(bookings, wh, "patient", duplicates, "left").withColumn(
        "patient_id", F.coalesce("person_id", "patient_id")
    )
    merged_tables = {
        "appointment": reassigned.select(*bookings.columns),
        "patient": wh["patient"].join(duplicates, "patient_id", "anti"),
    }
    write_tables(spark, resolve_output_folder(spark, output), merged_tables)
    booking_counts = bookings.groupBy("patient_id").agg(
        F.count("*").alias("moved_appointments")
    )
    return duplicates.join(booking_counts, "patient_id", "left").fillna(0)
