from functools import partial

import pytest

from tests.llm.corpora import write_documents


@pytest.fixture
def documents(spark, tmp_path):
    """Return a factory that writes (id, text) rows as the `documents` table under `tmp_path`."""
    return partial(write_documents, spark, tmp_path)
