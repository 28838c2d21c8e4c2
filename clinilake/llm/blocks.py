"""Store a corpus as blocks of tokenized documents, for jobs that aggregate over every n-gram.

Each block emits its distinct n-grams once, so even an n-gram found in a third of all documents
costs only one entry per block. Results are routed back to the block, which has a fixed size.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinilake.llm.arrays import list_array, pack_by_key
from clinilake.llm.corpus import get_num_buckets, numbered, stage
from clinilake.llm.tasks import Columns, map_batches, map_groups, text_slices
from clinilake.llm.words import Words
from clinilake.operators.frames import collect_aggregates, union_all

BLOCK_BYTES = 4 * 1024 * 1024
ENTRIES_PER_BUCKET = 250_000

# Blocks and buckets have a fixed size, so these bound task input regardless of corpus size.
BLOCKS_PER_TASK, BUCKETS_PER_TASK = 2, 4

# Returns a boolean mask of the fingerprints that belong to the current wave.
KeySelector = Callable[[np.ndarray], np.ndarray]


@dataclass
class Block:
    """A batch of documents sorted by id, stored as their non-text columns and tokenized words."""

    rows: pa.RecordBatch
    words: Words

    def to_bytes(self) -> bytes:
        encoded = pa.DictionaryArray.from_arrays(
            self.words.codes, self.words.vocabulary
        )
        batch = self.rows.append_column(
            "words", list_array(encoded, self.words.offsets)
        )
        sink = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
            writer.write_batch(batch)
        return sink.getvalue().to_pybytes()

    @classmethod
    def read(cls, content: pa.Scalar) -> "Block":
        options = pa.ipc.IpcReadOptions(use_threads=False)
        batch = pa.ipc.open_stream(
            content.as_buffer(), options=options
        ).read_next_batch()
        encoded = batch["words"].values
        offsets = batch["words"].offsets.to_numpy()
        words = Words(encoded.dictionary, encoded.indices.to_numpy(), offsets)
        return cls(batch.drop_columns("words"), words)


def stage_blocks(
    rows: DataFrame, fold_case: bool, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Tokenize ``text`` on whitespace and stage ``block``, ``n_tokens`` and ``content``."""

    def build_blocks(batch: pa.RecordBatch) -> Iterator[Columns]:
        for chunk in text_slices(batch, block_bytes):
            chunk = chunk.sort_by("doc_id")
            words = Words.split(chunk["text"], fold_case=fold_case)
            content = Block(chunk.drop_columns("text"), words).to_bytes()
            yield {"n_tokens": [len(words.codes) + len(chunk)], "content": [content]}

    blocks = numbered(map_batches(rows, build_blocks, "n_tokens long, content binary"))
    return blocks.withColumnRenamed("row_no", "block")


def get_num_tasks(blocks: DataFrame) -> int:
    """Return the number of tasks to use for a per-block step."""
    return get_num_buckets(blocks.sparkSession, blocks.count(), BLOCKS_PER_TASK)


@dataclass(frozen=True)
class Census:
    """Aggregates entries from all blocks by 64-bit fingerprint.

    Fingerprints are range-partitioned into ``buckets`` of bounded size. These are processed in
    ``waves``, each releasing its shuffle files before the next starts, which reduces disk usage
    at the cost of extra passes over the blocks.
    """

    buckets: int
    waves: int

    @classmethod
    def sized_for(
        cls, blocks: DataFrame, entries_per_token: int, waves: int
    ) -> "Census":
        num_tokens = collect_aggregates(blocks, tokens=F.sum("n_tokens"))["tokens"] or 0
        num_buckets = num_tokens * entries_per_token // ENTRIES_PER_BUCKET + 1
        return cls(num_buckets, min(waves, num_buckets))

    def take(
        self,
        blocks: DataFrame,
        map_fn: Callable[[Block, KeySelector], dict[str, np.ndarray]],
        fields: Iterable[str],
        reduce_fn: Callable[[pa.Table], Iterable[Columns]],
        schema: str,
    ) -> DataFrame:
        """Apply ``map_fn`` to each block and ``reduce_fn`` to each bucket, and stage the results.

        ``map_fn`` returns a block's distinct fingerprints (``prints``) for the current wave, plus
        one array per field. ``reduce_fn`` receives one row per block: ``bucket``, ``block`` and
        those arrays as binary columns.
        """
        packed_schema = ", ".join(f"{name} binary" for name in ("prints", *fields))
        results = []
        num_tasks = get_num_buckets(
            blocks.sparkSession, self.buckets, self.waves * BUCKETS_PER_TASK
        )
        for wave in range(self.waves):
            emit_entries = partial(self._send, map_fn, wave)
            entries = map_batches(
                blocks, emit_entries, f"bucket long, block long, {packed_schema}"
            )
            results.append(
                stage(map_groups(entries, "bucket", reduce_fn, schema, num_tasks))
            )
        return union_all(results)

    def _bucket_of(self, prints: np.ndarray) -> np.ndarray:
        return ((prints >> 32) * self.buckets >> 32).astype(
            np.min_scalar_type(self.buckets)
        )

    def _send(
        self, map_fn: Callable, wave: int, batch: pa.RecordBatch
    ) -> Iterator[Columns]:
        start, end = (index * self.buckets // self.waves for index in (wave, wave + 1))

        def is_in_wave(prints: np.ndarray) -> np.ndarray:
            buckets = self._bucket_of(prints)
            return (buckets >= start) & (buckets < end)

        for block_id, content in zip(batch["block"].to_pylist(), batch["content"]):
            entries = map_fn(Block.read(content), is_in_wave)
            buckets = self._bucket_of(entries["prints"])
            yield pack_by_key("bucket", buckets, **entries) | {"block": block_id}
