"""Audit how document filters overlap, in every order in which they could be applied.

The number of documents a filter removes depends on its position in the pipeline. All orderings can
be evaluated in one pass: Spark counts the documents in each ``part`` by which filters they fail,
giving a tensor with one axis of length 2 per filter. Each per-step metric is then a contraction of
that tensor with one vector per axis, which selects the passing, the failing or all documents.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinilake.llm.arrays import flatten_binary, run_distinct_and_mode_counts
from clinilake.llm.corpus import join_groups, stage, text_or_empty
from clinilake.llm.tasks import Columns, map_groups, map_texts
from clinilake.llm.words import Words

# Failure conditions of five common filters, as SQL over the ``filter_evidence`` columns.
COMMON_FILTERS = {
    "A": "n_words < 200",
    "B": "100 * n_distinct < 50 * n_words",
    "C": "100 * n_capitals > 3 * n_characters",
    "D": "n_symbols > 0",
    "E": "is_copy",
}
SYMBOL_BYTES = b"#$%&*|"

# Seven filters have 5,040 orderings, which produce 35,280 rows per part.
MAX_FILTERS = 7

_PASS, _FAIL, _ALL = np.array([[1, 0], [0, 1], [1, 1]])
_UPPERCASE_BYTES = bytes(range(ord("A"), ord("Z") + 1))


def filter_evidence(documents: DataFrame, part: Column, labels: DataFrame) -> DataFrame:
    """Compute the features that filters use, along with ``doc_id`` and ``part``, for each row.

    ``n_words`` and ``n_distinct`` count case-sensitive words, split on ASCII whitespace.
    ``n_characters``, ``n_capitals`` (A-Z) and ``n_symbols`` count code points. ``is_copy`` is true
    if a smaller id, in any part, has identical text. ``good`` and ``toxic`` are true if ``labels``
    has a row for the id with a ``quality`` or ``toxic`` of 1, respectively.

    Null text is treated as empty, and texts are never truncated. Rows that share an id are not
    duplicates of each other. A row with a null id is never labelled or matched as a duplicate.
    Duplicate labels count once. Empty input returns no rows, and other columns are ignored.
    """
    texts = documents.select(
        F.col("doc_id").cast("long"),
        part.cast("string").alias("part"),
        F.unhex(F.sha2(text_or_empty(), 256)).alias("digest"),
        text_or_empty(),
    )
    count_cols = ("n_words", "n_distinct", "n_characters", "n_capitals", "n_symbols")
    rows = stage(
        map_texts(
            texts,
            _compute_text_counts,
            ", ".join(f"{name} long" for name in count_cols),
        )
    )
    duplicate_groups = stage(
        rows.groupBy("digest")
        .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("group_size"))
        .filter(F.col("group_size") > 1)
    )
    labelled_df = stage(
        join_groups(rows, _aggregate_labels(rows, labels), ["doc_id"], "left")
    )
    return (
        join_groups(
            labelled_df.drop("group_size"), duplicate_groups, ["digest"], "left"
        )
        .withColumn("is_copy", F.col("doc_id") > F.col("first_id"))
        .select("doc_id", "part", *count_cols, "is_copy", "good", "toxic")
        .fillna(False, ["is_copy", "good", "toxic"])
    )


def _aggregate_labels(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row per id labelled good or toxic, with the number of documents with that id."""
    label_flags = labels.select(
        F.col("doc_id").cast("long"),
        F.col("quality") == 1,
        F.col("toxic") == 1,
        F.lit(0),
    )
    return stage(
        rows.select("doc_id", F.lit(False), F.lit(False), F.lit(1))
        .union(label_flags)
        .toDF("doc_id", "good", "toxic", "rows")
        .groupBy("doc_id")
        .agg(F.bool_or("good"), F.bool_or("toxic"), F.sum("rows"))
        .toDF("doc_id", "good", "toxic", "group_size")
        .filter("doc_id IS NOT NULL AND (good OR toxic)")
    )


def _compute_text_counts(texts: pa.Array) -> Columns:
    words, (data, offsets) = Words.split(texts, fold_case=False), flatten_binary(texts)
    content = data.tobytes()

    def count_bytes(byte_set: bytes) -> np.ndarray:
        mask = content.translate(bytes(byte in byte_set for byte in range(256)))
        return np.diff(
            np.searchsorted(np.flatnonzero(np.frombuffer(mask, bool)), offsets)
        )

    return {
        "n_words": words.lengths,
        "n_distinct": run_distinct_and_mode_counts(words.codes, words.lengths)[0],
        "n_characters": pc.utf8_length(texts),
        "n_capitals": count_bytes(_UPPERCASE_BYTES),
        "n_symbols": count_bytes(SYMBOL_BYTES),
    }


def audit_filters(
    rows: DataFrame,
    filters: Mapping[str, Column | str] = COMMON_FILTERS,
    watched: Sequence[str] = (),
    separator: str = "",
) -> DataFrame:
    """Compute removal metrics per ``part``, filter ordering and step, including zero counts.

    ``filters`` maps each name to its failure condition, as a Column or SQL. ``watched`` lists
    boolean columns that flag rows whose removal should be tracked. Returns ``part``,
    ``filter_order`` (the names joined by ``separator``), ``step`` (1-based), the following counts,
    and finally the step's ``filter``:

    - ``kept`` and ``removed``: rows remaining after the step, and rows it removed;
    - ``redundant``: rows that fail this filter but were removed by an earlier step;
    - ``unique_fails``: rows that fail only this filter;
    - ``<name>_lost``: removed rows flagged by that ``watched`` column;
    - ``shapley``: rows this filter removes, summed over all orderings. Dividing by the number of
      orderings gives the filter's Shapley value.

    A null part becomes an empty string. Null conditions and flags count as false. Duplicate rows
    are all counted, empty input returns no rows, and other columns are ignored.
    """
    if not 0 < len(filters) <= MAX_FILTERS:
        raise ValueError(f"an audit takes 1 to {MAX_FILTERS} filters")
    conditions = (
        F.expr(cond) if isinstance(cond, str) else cond for cond in filters.values()
    )
    bits = (1 << position for position in reversed(range(len(filters))))
    failure_mask = sum(
        F.when(cond, bit).otherwise(0) for cond, bit in zip(conditions, bits)
    )
    part = F.coalesce(F.col("part").cast("string"), F.lit(""))
    cell_counts = rows.groupBy(part.alias("part"), failure_mask.alias("cell")).agg(
        F.array(F.count("*"), *map(F.count_if, watched)).alias("counts")
    )
    loss_cols = [f"{name}_lost" for name in watched]
    metric_cols = (
        "kept",
        "removed",
        "redundant",
        "unique_fails",
        *loss_cols,
        "shapley",
    )
    metrics_schema = ", ".join(f"{name} long" for name in metric_cols)
    return map_groups(
        cell_counts,
        "part",
        partial(_audit_partition, list(filters), loss_cols, separator),
        f"part string, filter_order string, step int, {metrics_schema}, filter string",
    )


def _contract_tensor(tensor: np.ndarray, selectors: np.ndarray) -> np.ndarray:
    """Contract ``tensor[measure, *axes]`` with ``selectors[row, axis, outcome]``.

    The result is indexed by ``[measure, row]``.
    """
    axes = range(tensor.ndim - 1)
    measure_axis, row_axis = len(axes), len(axes) + 1
    operands = [
        operand for axis in axes for operand in (selectors[:, axis], [row_axis, axis])
    ]
    return np.einsum(tensor, [measure_axis, *axes], *operands, [measure_axis, row_axis])


def _audit_partition(
    names: list[str], losses: list[str], separator: str, cells: pa.Table
) -> Iterator[Columns]:
    num_filters = len(names)
    counts = np.zeros((1 + len(losses), 2**num_filters), np.int64)
    counts[:, cells["cell"].to_numpy()] = np.transpose(cells["counts"].to_pylist())
    tensor = counts.reshape(-1, *[2] * num_filters)

    orders = np.repeat(list(permutations(range(num_filters))), num_filters, axis=0)
    steps = np.tile(np.arange(num_filters), math.factorial(num_filters))
    step_filters = orders[np.arange(len(steps)), steps]
    # For each row and filter: 0 if it runs before the row's step, 1 if at it, 2 if after it.
    relative_position = 1 + np.sign(np.argsort(orders, axis=1) - steps[:, None])

    def count_rows(
        *, earlier: np.ndarray, current: np.ndarray, later: np.ndarray
    ) -> np.ndarray:
        return _contract_tensor(
            tensor, np.stack([earlier, current, later])[relative_position]
        )

    removed, *loss_counts = count_rows(earlier=_PASS, current=_FAIL, later=_ALL)
    shapley_totals = np.zeros(num_filters, np.int64)
    np.add.at(shapley_totals, step_filters, removed)
    yield {
        "filter_order": [
            separator.join(names[axis] for axis in order) for order in orders
        ],
        "part": cells["part"][0].as_py(),
        "step": steps + 1,
        "kept": count_rows(earlier=_PASS, current=_PASS, later=_ALL)[0],
        "removed": removed,
        "redundant": count_rows(earlier=_ALL, current=_FAIL, later=_ALL)[0] - removed,
        "unique_fails": count_rows(earlier=_PASS, current=_FAIL, later=_PASS)[0],
        **dict(zip(losses, loss_counts)),
        "shapley": shapley_totals[step_filters],
        "filter": [names[axis] for axis in step_filters],
    }
