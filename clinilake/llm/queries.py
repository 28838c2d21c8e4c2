"""Jobs that run each corpus operator on the full tables in a source directory.

The directory contains ``documents.parquet`` and, where needed, ``labels.parquet`` and
``benchmark.parquet``. The jobs return digests instead of texts and token lists, so the outputs of
two runs are cheap to compare.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinilake.llm.bpe import encode_documents
from clinilake.llm.corpus import in_fold
from clinilake.llm.decontamination import find_contamination
from clinilake.llm.exact_dedup import exact_duplicates
from clinilake.llm.filter_audit import audit_filters, filter_evidence
from clinilake.llm.lm_scoring import score_language_model
from clinilake.llm.near_dedup import near_duplicates
from clinilake.llm.quality import fit_quality_rules, score_quality
from clinilake.llm.secret_examples import starter_findings
from clinilake.llm.secret_scan import fit_secret_forest, scan_secrets
from clinilake.llm.session import corpus_job
from clinilake.llm.sharding import assign_shards
from clinilake.llm.shingle_sets import Similarity
from clinilake.llm.substring_dedup import remove_repeated_passages
from clinilake.llm.token_counts import count_tokens
from clinilake.llm.tokenizer_files import tokenizer_path
from clinilake.llm.toxicity import fit_toxicity, score_toxicity, toxic_share

COUNTING_TOKENIZER = "byte_bpe_50k.json"
ENCODING_TOKENIZER = "word_bpe_49k.json"

# Number of folds per model. One fold is held out of training.
QUALITY_FOLDS = 3
LANGUAGE_MODEL_FOLDS = 5
TOXICITY_FOLDS = 5


def read_table(spark: SparkSession, source: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{str(source).rstrip('/')}/{name}.parquet")


def read_training_labels(spark: SparkSession, source: str) -> DataFrame:
    """Read the quality labels, excluding the held-out fold."""
    return read_table(spark, source, "labels").filter(~in_fold(QUALITY_FOLDS))


@corpus_job
def exact_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the largest ID as the one to keep."""
    return exact_duplicates(read_table(spark, source)).drop("text_hash")


@corpus_job
def repeated_passage_removals(
    spark: SparkSession, source: str, *, window: int = 13
) -> DataFrame:
    """Count the words removed as duplicates of earlier documents and hash the remaining text."""
    cleaned = remove_repeated_passages(read_table(spark, source), window)
    digest = F.sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


@corpus_job
def benchmark_overlaps(
    spark: SparkSession, source: str, *, window: int = 13
) -> DataFrame:
    """Count each document's words that overlap the benchmark, and the benchmark items matched."""
    benchmark = read_table(spark, source, "benchmark")
    sorted_item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return find_contamination(read_table(spark, source), benchmark, window).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(sorted_item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
    )


@corpus_job
def secret_findings(spark: SparkSession, source: str) -> DataFrame:
    """Classify every candidate credential with a forest trained on the starter findings.

    The document path is read from the ``path`` column, falling back to ``source``, if either exists.
    """
    documents = read_table(spark, source)
    path_column = next(
        (name for name in ("path", "source") if name in documents.columns), None
    )
    return scan_secrets(
        documents, fit_secret_forest(starter_findings(spark)), path_column
    )


@corpus_job
def shard_placement(spark: SparkSession, source: str, *, shards: int = 24) -> DataFrame:
    """Assign documents to shards balanced by byte size, with identical texts in the same shard."""
    return assign_shards(read_table(spark, source), shards=shards).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


@corpus_job
def language_model_scores(
    spark: SparkSession, source: str, *, order: int = 3
) -> DataFrame:
    """Return each document's log10 probability under a model trained on 80% of the corpus."""
    is_training = ~in_fold(LANGUAGE_MODEL_FOLDS)
    return score_language_model(read_table(spark, source), is_training, order).select(
        "doc_id",
        (~F.col("trained")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


@corpus_job
def document_token_counts(
    spark: SparkSession,
    source: str,
    *,
    limit: int = 512,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those over a ``limit``-token context."""
    tokenizer = tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    counts = count_tokens(read_table(spark, source), tokenizer).drop("n_chunks")
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


@corpus_job
def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's quality with rules fitted on the training labels."""
    documents = read_table(spark, source)
    model = fit_quality_rules(documents, read_training_labels(spark, source))
    return score_quality(documents, model).select(
        "doc_id",
        in_fold(QUALITY_FOLDS).alias("held_out"),
        "score",
        F.col("kept").cast("int").alias("predicted"),
    )


@corpus_job
def encoding_digests(
    spark: SparkSession, source: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token IDs and decoded text."""
    tokenizer = tokenizer_path(ENCODING_TOKENIZER, tokenizer_dir)
    return encode_documents(
        read_table(spark, source), tokenizer, ["packed_ids", "decoded"]
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


@corpus_job
def near_duplicate_components(
    spark: SparkSession, source: str, *, percent: int = 85
) -> DataFrame:
    """Return each document's near-duplicate component, marking the smallest ID as kept."""
    components = near_duplicates(read_table(spark, source), Similarity(percent))
    is_representative = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return components.select(
        "doc_id", "n_shingles", "component_id", is_representative.alias("kept")
    )


@corpus_job
def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's toxicity with a model fitted on the positive training labels.

    Non-toxic labels are used only to estimate the class prior.
    """
    documents = read_table(spark, source)
    held_out = in_fold(TOXICITY_FOLDS, 0)
    labels = read_table(spark, source, "labels").filter(~held_out)
    model = fit_toxicity(
        documents, labels.filter(F.col("toxic") == 1), toxic_share(labels)
    )
    return score_toxicity(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        F.col("toxic").cast("int").alias("predicted"),
    )


@corpus_job
def filter_interactions(spark: SparkSession, source: str) -> DataFrame:
    """Report what five common filters remove per language, at each step of all 120 orderings."""
    labels = read_table(spark, source, "labels")
    evidence = filter_evidence(read_table(spark, source), F.col("lang"), labels)
    return audit_filters(evidence, watched=["good", "toxic"])
