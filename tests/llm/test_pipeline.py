import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from clinilake import llm
from clinilake.llm import corpus, queries
from clinilake.llm.tokenizer_files import tokenizer_path
from tests.llm.support import (
    COLLIDING_COLUMNS,
    EDGE_CASE_ITEMS,
    make_documents_df,
    edge_case_documents,
    prose,
    write_corpus,
)
from tests.support.comparing import assert_same_rows
from tests.support.faults import NO_BROADCAST_SETTINGS, settings


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    clean_rows = [(n, prose(n, 200 + n)) for n in range(60)]
    # Synthetic, deliberately corrupted text.
    spam_rows = [(100 + n, "BUY!!! " * (100 + 7 * n)) for n in range(30)]
    injected_rows = [
        (200, clean_rows[0][1]),
        (201, f"{clean_rows[1][1]} w1 w2"),
        (202, f"{prose(500, 200)} {prose(501, 30)}"),
    ]
    labels = [*((n, 1) for n, _ in clean_rows), *((n, 0) for n, _ in spam_rows)]
    corpus_dir = write_corpus(
        tmp_path, clean_rows + spam_rows + injected_rows, [(1, prose(501, 30))], labels
    )

    docs, removed_ids = queries.read_table(spark, corpus_dir), []
    for _, step in corpus_pipeline.STAGES[:-1]:
        filtered_df = corpus.stage(step(spark, docs, corpus_dir))
        assert filtered_df.dtypes == docs.dtypes
        removed_ids.append(
            {row.doc_id for row in docs.exceptAll(filtered_df).collect()}
        )
        docs = filtered_df
    assert removed_ids == [{n for n, _ in spam_rows}, {0}, {201}, {202}]
    encoded = corpus_pipeline.encode(spark, docs, corpus_dir).collect()
    assert sorted(row.doc_id for row in encoded) == [*range(1, 60), 200]
    assert all(len(row.token_ids) == row.n_tokens > 200 for row in encoded)


def test_run_encodes_labeled_edge_cases_and_keeps_only_last_checkpoint(spark, tmp_path):
    # Synthetic, deliberately corrupted text.
    spam_rows = [(100 + n, "$$$ " * (50 + n)) for n in range(30)]
    clean_rows = edge_case_documents() + [
        (200 + n, prose(200 + n, 3 * n + 1)) for n in range(30)
    ]
    labels = [
        *((n, 1) for n, _ in clean_rows),
        *((n, 0) for n, _ in spam_rows),
        (7, None),
        (99, 7),
    ]
    corpus_dir = write_corpus(tmp_path, clean_rows + spam_rows, EDGE_CASE_ITEMS, labels)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("clinilake/stage-*"))

    encoded = corpus_pipeline.run(spark, corpus_dir)
    assert (
        len(set(checkpoint_dir.glob("clinilake/stage-*")) - existing_checkpoints) == 1
    )
    texts = dict(clean_rows) | {None: prose(4, 40)}
    encode = Tokenizer.from_file(tokenizer_path(queries.ENCODING_TOKENIZER)).encode
    expected_ids = [2, 3, None, 7, 9, 2**63 - 1, *range(200, 230)]
    expected = [
        (n, encode(texts[n], add_special_tokens=False).ids) for n in expected_ids
    ]
    assert_same_rows(encoded.select("doc_id", "token_ids"), expected)


def test_encodes_all_edge_case_rows(spark, odd_corpus):
    encoded = corpus_pipeline.encode(
        spark, queries.read_table(spark, odd_corpus), odd_corpus
    )
    encode = Tokenizer.from_file(tokenizer_path(queries.ENCODING_TOKENIZER)).encode
    expected = [
        (n, encode(text or "", add_special_tokens=False).ids)
        for n, text in edge_case_documents()
    ]
    assert_same_rows(encoded.select("doc_id", "token_ids"), expected)


def test_empty_corpus_returns_empty_result(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()


@pytest.mark.parametrize(
    ("step", "kept"),
    [
        (corpus_pipeline.drop_exact_copies, [2, 3, 5, None, *range(5, 14), 2**63 - 1]),
        (
            corpus_pipeline.drop_near_copies,
            [1, 2, 3, 4, 5, None, None, 6, 7, 9, 10, 12, -(2**63)],
        ),
        (
            corpus_pipeline.drop_contaminated,
            [1, 2, 3, None, None, 7, 8, 9, -(2**63), 2**63 - 1],
        ),
    ],
)
def test_stage_keeps_expected_edge_case_rows(spark, odd_corpus, step, kept):
    docs = queries.read_table(spark, odd_corpus)
    result = step(spark, docs, odd_corpus)
    assert result.columns == docs.columns and set(COLLIDING_COLUMNS) < set(
        result.columns
    )
    assert_same_rows(result.select("doc_id"), [(doc_id,) for doc_id in kept])


def test_quality_stage_keeps_all_edge_case_rows_without_labels(
    spark, odd_corpus, empty_corpus
):
    docs = queries.read_table(spark, odd_corpus)
    assert_same_rows(corpus_pipeline.drop_low_quality(spark, docs, empty_corpus), docs)


def test_keep_rows_filters_correctly_above_broadcast_threshold(spark, monkeypatch):
    monkeypatch.setattr(corpus, "BROADCAST_ROWS", -1)
    rows = [
        (1, "all"),
        (1, "all"),
        (1, "none"),
        (None, "one"),
        (None, "one"),
        (None, None),
    ]
    keep_flags = [True, True, False, True, False, False]
    decisions_df = spark.createDataFrame(
        [
            (doc_id, text or "", is_kept)
            for (doc_id, text), is_kept in zip(rows, keep_flags)
        ],
        "doc_id long, text string, kept boolean",
    ).withColumn("text_hash", F.xxhash64("text"))
    filtered_df = llm.keep_rows(make_documents_df(spark, rows), decisions_df)
    assert_same_rows(filtered_df, [(1, "all"), (1, "all"), (None, "one")])


def test_texts_are_prefiltered_before_shuffle_above_broadcast_threshold(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(corpus, "BROADCAST_ROWS", -1)
    rows = [(n, prose(n, 5)) for n in range(5000)]
    documents = queries.read_table(spark, write_corpus(tmp_path, rows))
    decisions_df = corpus.stage(corpus.identified(documents).drop("text"))
    decisions_df = decisions_df.withColumn("kept", F.col("doc_id") % 10 > 0)
    with settings(spark, NO_BROADCAST_SETTINGS):
        fetched_df = corpus.fetch_texts(documents, decisions_df.filter("NOT kept"))
        filtered_df = llm.keep_rows(documents, decisions_df)
        for result, expected in (
            (fetched_df, rows[::10]),
            (filtered_df, set(rows) - set(rows[::10])),
        ):
            plan = result._jdf.queryExecution().executedPlan().toString()
            *plan_segments, _ = re.split(r"FileScan parquet \[doc_id#\w+,text#", plan)
            assert plan_segments and all(
                "_page#" in segment.split("Exchange")[-1] for segment in plan_segments
            )
            assert_same_rows(result.select("doc_id", "text"), expected)
