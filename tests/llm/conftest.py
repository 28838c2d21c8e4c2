import pytest

from tests.llm.support import EDGE_CASE_ITEMS, edge_case_documents, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    labels = [
        (1, 0, 1),
        (4, 1, 0),
        (4, 1, 0),
        (5, 1, 0),
        (5, 0, 1),
        (6, 1, None),
        (12, 0, 1),
    ]
    labels += [(7, None, 0), (13, None, 1), (None, 1, 1), (99, 7, 7)]
    return write_corpus(
        tmp_path_factory.mktemp("odd"), edge_case_documents(), EDGE_CASE_ITEMS, labels
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "odd_corpus", "empty_corpus"])
def corpus(request) -> str:
    """Parametrized source folder: realistic, edge cases with colliding column names, or empty."""
    return request.getfixturevalue(request.param)
