import pytest

from tests.llm.corpus import make_edge_case_rows, read_recorded_rows, write_documents


@pytest.fixture(scope="session")
def mixed_rows(small_dir):
    """Return (doc_id, text, source) for recorded documents plus edge cases with a null source."""
    return read_recorded_rows(small_dir) + [
        (doc_id, text, None) for doc_id, text in make_edge_case_rows()
    ]


@pytest.fixture(scope="session")
def mixed_dir(tmp_path_factory, mixed_rows):
    return write_documents(tmp_path_factory.mktemp("mixed"), mixed_rows)
