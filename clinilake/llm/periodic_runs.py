"""Detect periodic runs of words in a text and collapse each run to a single period.

Looping generators, broken scrapers and keyword spam all produce spans in which the same words
repeat. Each text is processed independently, so this takes a single scan and no shuffle.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clinilake.llm.arrays import list_array
from clinilake.llm.corpus import select_texts
from clinilake.llm.minimizers import Runs, find_runs
from clinilake.llm.tasks import Columns, map_texts
from clinilake.llm.words import Words

_RESULT_SCHEMA = (
    "n_words long, n_dropped long, "
    "runs array<struct<start: long, length: long, period: long>>, text string"
)


def collapse_periodic_runs(documents: DataFrame, min_words: int = 12) -> DataFrame:
    """Find all periodic runs in each text and drop the words after each run's first period.

    Words are split on ASCII whitespace and compared without normalization. A run is a maximal span
    of at least ``min_words`` words and two periods, in which words one period apart are equal. The
    smallest period is reported, with no limit on its length. Runs may overlap or be nested.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_dropped``, ``runs`` (zero-based
    ``start``, ``length`` and ``period``; sorted by start, then period) and ``text``, the remaining
    words joined by single spaces.

    Null or empty texts have no words and no runs, and long texts are never truncated. IDs are
    passed through, so null IDs and duplicate rows each produce their own output row. Empty input
    returns no rows, and other columns are ignored.
    """
    return map_texts(
        select_texts(documents), partial(_collapse_runs, min_words), _RESULT_SCHEMA
    )


def _kept_positions(words: Words, runs: Runs) -> np.ndarray:
    starts = words.offsets[runs.text] + runs.start
    size = len(words.codes) + 1
    drop_starts = np.bincount(starts + runs.period, minlength=size)
    drop_ends = np.bincount(starts + runs.length, minlength=size)
    return np.flatnonzero(np.cumsum(drop_starts - drop_ends)[:-1] == 0)


def _collapse_runs(min_words: int, texts: pa.Array) -> Columns:
    words = Words.split(texts, fold_case=False)
    runs = find_runs(words.codes, words.offsets, min_words)
    kept_positions = _kept_positions(words, runs)
    kept_offsets = np.searchsorted(kept_positions, words.offsets)
    run_structs = pa.StructArray.from_arrays(runs[1:], runs._fields[1:])
    return {
        "n_words": words.lengths,
        "n_dropped": words.lengths - np.diff(kept_offsets),
        "runs": list_array(
            run_structs, np.searchsorted(runs.text, np.arange(len(texts) + 1))
        ),
        "text": words.joined(kept_positions, kept_offsets),
    }
