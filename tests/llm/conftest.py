import pytest

from tests.support.compare import stored


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def sample_rows(sample_dir):
    return [(row["doc_id"], row["text"]) for row in stored(sample_dir, "documents")]


@pytest.fixture(scope="session")
def sample_quality(sample_dir):
    return {row["doc_id"]: row["quality"] for row in stored(sample_dir, "labels")}
