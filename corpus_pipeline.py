"""From raw documents to token ids: filter by quality, deduplicate, decontaminate, encode.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <source> <output>

The source folder contains ``documents.parquet``, ``labels.parquet`` and ``benchmark.parquet``. The
``TOKENIZER_DIR`` environment variable points to the folder containing the tokenizer file.

Every stage except the last only filters rows and preserves all input columns. In all stages, null
text is treated as empty, text is never truncated, ids may be null or duplicated, and empty input
produces empty output.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinilake import llm
from clinilake.llm.corpus import WRITER_OPTIONS
from clinilake.llm.queries import ENCODING_TOKENIZER, read_table, read_training_labels
from clinilake.llm.session import corpus_job, pipeline_stage
from clinilake.llm.tokenizer_files import tokenizer_path
from clinilake.sources.scratch import IterationStore, cleanup_staging


@pipeline_stage
def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the fitted quality rules.

    Identical texts get the same verdict. If there are no labels, all documents are kept.
    """
    model = llm.fit_quality_rules(docs, read_training_labels(spark, sf_dir))
    return llm.filter_quality(docs, model)


@pipeline_stage
def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping one row with the largest id."""
    return llm.keep_rows(docs, llm.exact_duplicates(docs))


@pipeline_stage
def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the smallest id, from each cluster of near-duplicates.

    Documents are linked when their 5-word shingles have a Jaccard similarity of at least 80%.
    Texts without words are never linked, so they are all kept.
    """
    return llm.keep_rows(docs, llm.near_duplicates(docs))


@pipeline_stage
def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap benchmark passages."""
    overlaps = llm.find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return llm.keep_rows(docs, overlaps.withColumn("kept", ~F.col("contaminated")))


@pipeline_stage
def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, with SHA-256 digests of the ids and the decoded text."""
    outputs = ["token_ids", "packed_ids", "decoded"]
    return llm.encode_documents(
        docs, tokenizer_path(ENCODING_TOKENIZER), outputs
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("bpe_encoding", encode),
]


@corpus_job
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``. Each reads the previous stage's output from Parquet.

    Once a stage's output is written, its input and its intermediate tables are deleted, so the
    shared folder never holds more than two copies of the corpus.
    """
    docs = read_table(spark, sf_dir)
    store = IterationStore(WRITER_OPTIONS)
    *filter_stages, (_, final_stage) = STAGES
    for _, stage in filter_stages:
        docs = store.advance(docs, partial(stage, spark, sf_dir=sf_dir))
    return final_stage(spark, docs, sf_dir)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("source", help="the folder that holds the tables")
    parser.add_argument("output", help="a new folder for the token ids")
    args = parser.parse_args()
    try:
        run(llm.build_session(), args.source).write.parquet(args.output)
    finally:
        cleanup_staging()


if __name__ == "__main__":
    main()
