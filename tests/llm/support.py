"""Small test corpora and reference helpers for verifying the operators."""

import random
import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from clinilake.sql import build_sql

# Column names that the operators use internally.
COLLIDING_COLUMNS = (
    "row row_no text_hash found_id digest kept score label node size shard words value count lane "
    "part cell good toxic n_words runs stem salt kind start"
).split()


def prose(seed: int, length: int, vocab_size: int = 5000) -> str:
    """Generate a text of ``length`` random synthetic words."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(length))


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def table(rows, id_column: str = "doc_id") -> pa.Table:
    """Build an Arrow table from (id, text) pairs."""
    schema = pa.schema({id_column: pa.int64(), "text": pa.string()})
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_documents_df(
    spark: SparkSession, rows, id_column: str = "doc_id", partitions: int = 3
) -> DataFrame:
    return spark.createDataFrame(table(rows, id_column)).repartition(partitions)


def edge_case_documents() -> list[tuple]:
    """Return rows covering nulls, duplicates, blank and very long texts, and special characters."""
    shared_text = prose(1, 60)
    long_text = prose(2, 30_000)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, shared_text),
        (4, shared_text),
        (5, shared_text.upper()),
        (5, prose(3, 40)),
        (None, shared_text),
        (None, prose(4, 40)),
        (None, None),
        (6, f"{prose(5, 30)} {shared_text} {prose(4, 40)}"),
        (7, long_text),
        (8, f"{long_text} and more"),
        (9, "Ünï ÜNÏ İ ΟΔΟΣ é no\xa0break wide \x00 \x1c 😀 漢 <|endoftext|>"),
        (10, "one"),
        (11, "ONE\n"),
        (12, "echo " * 200),
        (13, "echo " * 14),
        (-(2**63), prose(6, 20)),
        (2**63 - 1, prose(6, 20)),
    ]


EDGE_CASE_ITEMS = [
    (10, prose(1, 20)),
    (9, prose(1, 15)),
    (9, prose(1, 15)),
    (None, prose(3, 14)),
    (2, "One!"),
    (3, "echo, echo"),
    (4, None),
    (5, "?!"),
]


def write_corpus(folder: Path, documents=(), items=(), labels=()) -> str:
    """Write a source folder, adding all-null metadata and colliding columns to the documents."""
    docs_table = table(documents)
    for name in ("lang", "source", *COLLIDING_COLUMNS):
        docs_table = docs_table.append_column(
            name, pa.nulls(len(docs_table), pa.string())
        )
    label_schema = pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    )
    pq.write_table(docs_table, folder / "documents.parquet")
    pq.write_table(table(items, "item_id"), folder / "benchmark.parquet")
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(label_schema.names, row)) for row in labels], label_schema
        ),
        folder / "labels.parquet",
    )
    return str(folder)


def read_documents(folder: str) -> list[tuple]:
    rows = pq.read_table(f"{folder}/documents.parquet", columns=["doc_id", "text"])
    return list(zip(*rows.to_pydict().values()))


def run_reference_sql(query, folder: str) -> pa.Table:
    """Run the query's reference SQL in DuckDB and return the result."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in ("documents", "benchmark", "labels"):
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(build_sql(query)).to_arrow_table()
