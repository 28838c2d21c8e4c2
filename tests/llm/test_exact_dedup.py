import hashlib
from collections import defaultdict

import numpy as np
import pytest

from clinilake import llm
from clinilake.llm import corpus as corpus_steps
from clinilake.llm import queries
from clinilake.llm.fuse_filter import FuseFilter
from tests.llm.support import read_documents, ascii_lower, make_documents_df
from tests.support.comparing import assert_same_rows


@pytest.mark.parametrize("size", [0, 1, 2, 3, 10, 1000, 200_000])
def test_fuse_filter_has_no_false_negatives_and_bounded_false_positive_rate(size):
    keys = np.random.default_rng(size).integers(0, 2**64, size + 100_000, np.uint64)
    members, non_members = keys[:size], keys[size:]
    fuse_filter = FuseFilter.build(np.concatenate([members, members[:5]]))
    assert fuse_filter.may_contain(members).all()
    assert fuse_filter.may_contain(non_members).mean() < 1.3 / 256
    assert size < 200_000 or 8 * fuse_filter.cells.nbytes / size < 9.6


def test_batch_is_deduplicated_against_stored_snapshots(spark, tmp_path):
    january = make_documents_df(spark, [(1, "Old"), (2, None)])
    february = make_documents_df(spark, [(3, "older")])
    llm.index_snapshot(january, f"{tmp_path}/january")
    snapshots = [
        llm.open_snapshot(january, f"{tmp_path}/january"),
        llm.index_snapshot(february),
    ]
    batch = [
        (4, "OLD"),
        (5, ""),
        (6, "older"),
        (7, "new"),
        (8, "New"),
        (8, "New"),
        (9, "new "),
    ]
    unseen = llm.unseen_documents(make_documents_df(spark, batch), snapshots)
    assert_same_rows(unseen, [(8, "New"), (9, "new ")])


def test_hash_collision_does_not_merge_different_texts(spark, tmp_path):
    llm.index_snapshot(
        make_documents_df(spark, [(1, "same"), (2, "forged")]), f"{tmp_path}/index"
    )
    # Simulate a hash collision: alter the index so that another text has the digest of "forged".
    index = llm.open_snapshot(
        make_documents_df(spark, [(1, "same"), (2, "other")]), f"{tmp_path}/index"
    )
    colliding_groups = index.groups.selectExpr(
        "* EXCEPT (text_hash)",
        "if(doc_id = 2, xxhash64('other'), text_hash) AS text_hash",
    )
    snapshot = type(index)(index.documents, index.rows, colliding_groups, index.filters)
    result = llm.exact_duplicates(
        make_documents_df(spark, [(3, "SAME"), (4, "forged")]), snapshot
    )
    assert_same_rows(
        result.select("doc_id", "keep_id", "group_size", "kept"),
        [(1, 3, 2, False), (3, 3, 2, True), (2, 2, 1, True), (4, 4, 1, True)],
    )


def test_handles_skewed_duplicate_group(spark):
    rows = [(n, "É" if n % 3 == 0 else f"é{n}") for n in range(3000)]
    result = llm.exact_duplicates(make_documents_df(spark, rows)).select(
        "doc_id", "keep_id", "group_size"
    )
    assert_same_rows(
        result, [(n, n, 1) if n % 3 else (n, 2997, 1000) for n in range(3000)]
    )


def test_duplicate_groups_match_grouping_by_full_text(spark, corpus, monkeypatch):
    monkeypatch.setattr(corpus_steps, "BROADCAST_ROWS", -1)
    groups, expected = defaultdict(list), []
    for doc_id, text in read_documents(corpus):
        groups[ascii_lower(text)].append(doc_id)
    for text, ids in groups.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected += [
            (doc_id, ids[0], len(ids), n == 0, digest) for n, doc_id in enumerate(ids)
        ]
    assert_same_rows(queries.exact_duplicate_groups(spark, corpus), expected)


def test_unseen_documents_handles_empty_snapshot_and_empty_batch(spark):
    empty_df = make_documents_df(spark, [])
    batch = make_documents_df(spark, [(None, "a"), (1, "A"), (2, None), (None, "b")])
    unseen = llm.unseen_documents(batch, [llm.index_snapshot(empty_df)])
    assert_same_rows(unseen, [(1, "A"), (2, None), (None, "b")])
    assert llm.unseen_documents(empty_df, [llm.index_snapshot(batch)]).isEmpty()
