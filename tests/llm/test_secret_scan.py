"""All credentials in these tests are synthetic and come from a seeded random generator."""

import dataclasses
import hashlib
import json
import random
import re
import string

import pytest
from pyspark.sql import functions as F

from clinilake import llm
from clinilake.llm import queries, secret_scan
from clinilake.llm.secret_examples import ASSIGNMENT_TEMPLATES
from clinilake.llm.trees import Split
from tests.llm import unseen_secrets
from tests.llm.support import read_documents, make_documents_df, prose
from tests.support.comparing import assert_same_rows


def generate_synthetic_files(spark, seed: int, count: int):
    """Generate files where even IDs contain a secret and odd IDs differ only in value, context or path."""
    rng = random.Random(seed)

    def random_key(alphabet: str = string.ascii_letters + string.digits) -> str:
        return "".join(rng.choices(alphabet, k=rng.randrange(24, 44)))

    def random_placeholder() -> str:
        return "_".join(
            rng.choices(["your", "token", "here", "example", "replace"], k=5)
        )

    cases = [
        lambda: (f'token = "{random_key()}"', "app/settings.py"),
        lambda: (f'token = "{random_placeholder()}"', "app/settings.py"),
        lambda: (f"secret: {random_key('0123456789abcdef')}", None),
        lambda: (f"commit: {random_key('0123456789abcdef')}", None),
        lambda: (f"password={random_key()}", "deploy/run.sh"),
        lambda: (f"password={random_key()}", "fixtures/run.sh"),
    ]
    rows = [(n, *cases[n % len(cases)]()) for n in range(count)]
    return spark.createDataFrame(rows, "doc_id long, text string, file string")


@pytest.fixture(scope="module")
def model(spark) -> llm.SecretForest:
    findings = llm.find_candidates(generate_synthetic_files(spark, 1, 600), "file")
    fitted = llm.fit_secret_forest(
        findings.withColumn("is_secret", F.col("doc_id") % 2 == 0)
    )
    return llm.SecretForest(**json.loads(json.dumps(dataclasses.asdict(fitted))))


@pytest.fixture(scope="module")
def starter_findings(spark):
    return llm.starter_findings(spark)


@pytest.fixture(scope="module")
def starter_model(starter_findings) -> llm.SecretForest:
    return llm.fit_secret_forest(starter_findings)


def test_candidates_include_offsets_and_context(spark):
    text = "é😀 A_VERY_LONG_VARIABLE=abcdEFGH1234ijkl== 'x', "
    text += "pw: 'p@ss w' pw: 'p@ssw0rd' fifteen_letters"
    candidates = (
        llm.find_candidates(make_documents_df(spark, [(1, text)]))
        .orderBy("start")
        .collect()
    )
    values = [row.value for row in candidates]
    assert values == [
        "A_VERY_LONG_VARIABLE",
        "abcdEFGH1234ijkl==",
        "p@ss w",
        "p@ssw0rd",
    ]
    assert all(text[row.start : row.end] == row.value for row in candidates)
    assert all(row.before == text[: row.start][-48:] for row in candidates)
    assert candidates[3].after == "' fifteen_letters"


def test_structural_patterns_match_values_of_any_length(spark):
    body = "QUJD" * 16 + "\n" + "REVG" * 16 + "\nR0g=\n"
    cases = {
        "PIN=7": [("assignment", "7")],
        'pw   =   "a" # why': [("assignment", "a")],
        "env: DB_PASSWORD=ab, x": [("assignment", "ab")],
        'url = "pg://me:p@w@db"': [("assignment", "pg"), ("url", "p@w")],
        "'Server=a;Password=b;'": [("assignment", "a"), ("assignment", "b")],
        "Authorization: Bearer t": [("assignment", "t")],
        "login('me', 'pw')": [("argument", "me"), ("argument", "pw")],
        "<pw>a</pw>": [("element", "a")],
        "run --password a. My password is b": [("keyword", "a"), ("keyword", "b")],
        f"-----BEGIN EC PRIVATE KEY-----\n{body}-----END EC": [("block", body)],
        "ab12cd34 abcdefgh 12345678 ab12cd3": [("token", "ab12cd34")],
    }
    candidates = llm.find_candidates(make_documents_df(spark, enumerate(cases))).select(
        "doc_id", "kind", "value"
    )
    assert_same_rows(
        candidates,
        [(n, *match) for n, case in enumerate(cases.values()) for match in case],
    )


def test_offsets_are_correct_for_text_with_many_candidates(spark):
    text = "".join(f"é={n:05}\n" for n in range(70_000))
    candidates = llm.find_candidates(make_documents_df(spark, [(1, text)]))
    assert (
        candidates.filter(F.col("start") == 8 * F.col("value").cast("int") + 2).count()
        == 70_000
    )


@pytest.mark.parametrize(
    "forms",
    [
        (unseen_secrets.SECRET_TEMPLATES, unseen_secrets.BENIGN_TEMPLATES),
        (unseen_secrets.EXTRA_SECRET_TEMPLATES, unseen_secrets.EXTRA_BENIGN_TEMPLATES),
    ],
    ids=["first", "later"],
)
def test_starter_model_generalizes_to_handwritten_templates(
    spark, starter_model, forms
):
    files = unseen_secrets.generate_holdout_files(*forms)
    secret_spans = {doc_id: span for doc_id, *_, span in files if span}
    flagged = (
        llm.scan_secrets(make_documents_df(spark, files), starter_model)
        .filter("is_secret")
        .collect()
    )
    true_positives = [
        row.doc_id
        for row in flagged
        if (span := secret_spans.get(row.doc_id))
        and row.start < span[1]
        and row.end > span[0]
    ]
    recall = len(set(true_positives)) / len(secret_spans)
    precision = len(true_positives) / len(flagged)
    print(f"recall {recall:.3f}, precision {precision:.3f}")
    assert min(recall, precision) >= 0.9


def test_model_generalizes_to_held_out_assignment_templates(spark):
    train_templates = ASSIGNMENT_TEMPLATES[1::2]
    holdout_templates = ASSIGNMENT_TEMPLATES[::2]
    model = llm.fit_secret_forest(
        llm.starter_findings(spark, notations=train_templates)
    )
    holdout_df = llm.starter_findings(spark, 3000, holdout_templates, seed=1)
    scored_df = model.with_score(
        holdout_df.filter(F.col("form").isin(*holdout_templates))
    )
    conditions = map(
        F.expr, ["is_secret", "score >= 0.5", "is_secret AND score >= 0.5"]
    )
    num_secrets, num_flagged, true_positives = scored_df.agg(
        *map(F.count_if, conditions)
    ).first()
    print(
        f"recall {true_positives / num_secrets:.3f}, precision {true_positives / num_flagged:.3f}"
    )
    assert true_positives >= 0.9 * max(num_secrets, num_flagged)


def test_query_finds_corpus_tokens_with_or_without_path_column(
    spark, data_dir, starter_findings, starter_model, monkeypatch, tmp_path
):
    monkeypatch.setattr(queries, "starter_findings", lambda _: starter_findings)
    monkeypatch.setattr(queries, "fit_secret_forest", lambda _: starter_model)
    source_dir = str(data_dir / "sf0.1")
    token_spans = {
        (doc_id, *match.span(1))
        for doc_id, text in read_documents(source_dir)
        for match in re.finditer('"([0-9a-fA-F]{40})"', text)
    }
    queries.read_table(spark, source_dir).drop("source").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    for corpus_dir in (source_dir, tmp_path):
        findings = queries.secret_findings(spark, corpus_dir).collect()
        assert len(findings) > 5 * len(token_spans) > 500
        assert {
            (row.doc_id, row.start, row.end) for row in findings if row.is_secret
        } == token_spans


def test_compiled_score_equals_mean_of_tree_predictions(spark, monkeypatch):
    forest, original_fit = [], secret_scan.fit_forest

    def spy_fit(*args, **kwargs):
        forest.extend(original_fit(*args, **kwargs))
        return forest

    monkeypatch.setattr(secret_scan, "fit_forest", spy_fit)
    findings = llm.find_candidates(generate_synthetic_files(spark, 1, 300), "file")
    model = llm.fit_secret_forest(
        findings.selectExpr("*", "doc_id % 4 = 0 is_secret"), trees=5
    )

    def predict_tree(node, row) -> float:
        while isinstance(node, Split):
            node = node.low if row[node.feature] <= node.threshold else node.high
        return node

    rows = model.with_features(model.with_score(findings)).collect()
    expected = [
        sum(predict_tree(tree, row) for tree in forest) / len(forest) for row in rows
    ]
    assert [row.score for row in rows] == pytest.approx(expected) and len(
        set(expected)
    ) > 3


def test_model_keeps_all_predictive_context_words(spark):
    names = ["".join(random.Random(n).choices("abcdefghij", k=9)) for n in range(300)]
    rows = [
        (n, f"{name}=abc{suffix}")
        for n, name in enumerate(names)
        for suffix in range(12)
    ]
    findings = llm.find_candidates(make_documents_df(spark, rows))
    model = llm.fit_secret_forest(
        findings.selectExpr("*", "doc_id % 2 = 0 is_secret"), trees=5
    )
    assert set(model.neighbour_odds) == {f"1:{name}" for name in names}
    scanned = llm.scan_secrets(make_documents_df(spark, rows), model)
    assert scanned.filter(F.col("is_secret") != (F.col("doc_id") % 2 == 0)).isEmpty()


def test_value_context_and_path_are_each_predictive_on_held_out_files(spark, model):
    scanned = llm.scan_secrets(generate_synthetic_files(spark, 2, 600), model, "file")
    is_correct = (F.col("is_secret") == (F.col("doc_id") % 2 == 0)).cast("int")
    correct_by_case = (
        scanned.groupBy(F.col("doc_id") % 6).agg(F.sum(is_correct)).collect()
    )
    assert (
        len(correct_by_case) == 6
        and min(num_correct for _, num_correct in correct_by_case) >= 95
    )


def test_fully_scans_edge_case_rows_without_python_udf_or_shuffle(
    spark, model, tmp_path
):
    value = "q7Zp2LmX9vRt4KsB8nWc3YhD6fGj"
    line = f'token = "{value}"'
    long_text = prose(1, 100_000)
    rows = [
        (1, None),
        (2, ""),
        (None, line),
        (3, line),
        (3, line),
        (4, f"{long_text} {line}"),
    ]
    make_documents_df(spark, rows).withColumn("value", F.lit(1)).write.parquet(
        f"{tmp_path}/odd"
    )
    scanned = llm.scan_secrets(spark.read.parquet(f"{tmp_path}/odd"), model)
    digest = hashlib.sha256(value.encode()).hexdigest()
    assert_same_rows(
        scanned.select("doc_id", "start", "value_sha256", "is_secret"),
        [
            (n, start, digest, True)
            for n, start in [(None, 9), (3, 9), (3, 9), (4, len(long_text) + 10)]
        ],
    )
    plan = scanned._jdf.queryExecution().executedPlan().toString()
    assert not any(
        name in plan for name in ("Python", "Arrow", "Pandas", "UDF", "Exchange")
    )


def test_handles_very_long_tokens_and_empty_tables(spark, model, empty_corpus):
    rows = [
        (1, "a" * 300_000),
        (2, "= '" + "!" * 300_000),
        (3, ("b" * 20 + ".") * 3000),
    ]
    counts_df = (
        llm.scan_secrets(make_documents_df(spark, rows), model)
        .groupBy("doc_id")
        .agg(F.count("score"))
    )
    assert_same_rows(counts_df, [(1, 1), (2, 1), (3, 1000)])
    assert llm.scan_secrets(
        queries.read_table(spark, empty_corpus), model, "source"
    ).isEmpty()


def test_training_requires_both_classes(spark):
    findings = llm.find_candidates(generate_synthetic_files(spark, 1, 6)).withColumn(
        "is_secret", F.lit(True)
    )
    with pytest.raises(ValueError, match="both"):
        llm.fit_secret_forest(findings)
