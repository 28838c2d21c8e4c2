import random
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from clinilake import llm
from clinilake.llm.filter_audit import COMMON_FILTERS
from tests.llm.support import make_documents_df
from tests.support.comparing import assert_same_rows

LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def apply_filters_sequentially(
    partition: str, rows: list[dict], names: str
) -> list[tuple]:
    """Apply the filters to the rows in every order and return the expected audit rows."""
    steps, total_removed = [], Counter()
    for order in permutations(names):
        remaining = rows
        for step, name in enumerate(order, 1):
            removed = [row for row in remaining if row[name]]
            remaining = [row for row in remaining if not row[name]]
            failing = [row for row in rows if row[name]]
            n_exclusive = sum(
                sum(bool(row[other]) for other in names) == 1 for row in failing
            )
            n_good_removed = sum(bool(row["good"]) for row in removed)
            total_removed[name] += len(removed)
            counts = (
                len(remaining),
                len(removed),
                len(failing) - len(removed),
                n_exclusive,
                n_good_removed,
            )
            steps.append((partition, ">".join(order), step, *counts, name))
    return [(*fields, total_removed[name], name) for *fields, name in steps]


@pytest.mark.parametrize("names", ["v", "vwx", "vwxyz"])
def test_audit_matches_sequential_filtering_in_every_order(spark, names):
    rng, flags = random.Random(0), [*names, "good"]
    rows = [
        {"part": rng.choice(["en", "en", "", None])}
        | {name: rng.choice([True, False, False, None]) for name in flags}
        for _ in range(300)
    ]
    rows.append({"part": "rare"} | dict.fromkeys(flags, False))
    df = spark.createDataFrame(
        rows, "part string, " + ", ".join(f"{n} boolean" for n in flags)
    )
    audit = llm.audit_filters(df, {name: F.col(name) for name in names}, ["good"], ">")
    expected = [
        step
        for partition in ("en", "", "rare")
        for step in apply_filters_sequentially(
            partition, [r for r in rows if (r["part"] or "") == partition], names
        )
    ]
    assert_same_rows(audit, expected)


def test_common_filters_at_boundary_values(spark):
    def make_text(count: int, distinct: int = 1000, prefix: str = "w") -> str:
        return prefix + " ".join(f"{n % distinct:04}" for n in range(count))

    cases = [
        (1, make_text(200), ""),
        (2, make_text(199), "A"),
        (3, make_text(200, 100, ""), ""),
        (4, make_text(200, 99, ""), "B"),
        (5, make_text(200, prefix="É" * 68 + "Z" * 33), ""),
        (6, make_text(200, prefix="É" * 67 + "Z" * 33), "C"),
        (7, make_text(200, prefix="|"), "D"),
        (8, make_text(200), "E"),
        (1, make_text(200), ""),
        (None, make_text(200), ""),
        (9, make_text(200, prefix="W"), ""),
        (10, None, "A"),
        (11, "", "AE"),
    ]
    labels = spark.createDataFrame([], LABELS_SCHEMA)
    evidence = llm.filter_evidence(
        make_documents_df(spark, cases), F.lit("all"), labels
    )
    failed = F.concat_ws(
        "", *[F.when(F.expr(sql), name) for name, sql in COMMON_FILTERS.items()]
    )
    assert_same_rows(
        evidence.select("doc_id", failed), [(n, expected) for n, _, expected in cases]
    )


def test_counts_are_exact_with_skewed_id_and_text(spark):
    rows = [(1, f"own {n}") for n in range(600)] + [(n, "copy") for n in range(2, 602)]
    labels = spark.createDataFrame([(1, 1, 0), (1, 0, 1), (5, 1, 0)], LABELS_SCHEMA)
    evidence = llm.filter_evidence(make_documents_df(spark, rows), F.lit(None), labels)
    totals = evidence.agg(F.count("*"), *map(F.count_if, ["is_copy", "good", "toxic"]))
    assert_same_rows(totals, [(1200, 599, 601, 600)])


@pytest.mark.parametrize("count", [0, 8])
def test_rejects_invalid_filter_count(spark, count):
    with pytest.raises(ValueError, match="1 to 7"):
        llm.audit_filters(
            make_documents_df(spark, []), {str(n): "true" for n in range(count)}
        )
