import os

import pytest

from haulwatch.llm.corpus import CorpusFolder
from haulwatch.session import create_local_frame
from tests.llm.builders import DOCUMENT_SCHEMA, generate_text, with_clashing_columns


@pytest.fixture(scope="session")
def corpus(spark):
    return CorpusFolder(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def small_corpus(spark):
    return CorpusFolder(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Build documents with nulls, empty and very long texts, duplicate rows and IDs, and column name collisions."""
    duplicate_row = (5, generate_text(5, 40), "en", "a", 1)
    rows = [
        (1, None, None, None, None),
        (2, "", "en", "a", 0),
        (3, " \t\n", "en", None, 3),
        (4, generate_text(4, 150_000), None, "b", 1),
        duplicate_row,
        duplicate_row,
        (6, generate_text(6, 30), "de", "b", 1),
        (6, generate_text(7, 30), "de", "b", 1),
        (None, "İstanbul ΟΔΟΣ 🙂 é 東京\x00", "el", "a", 1),
    ]
    return with_clashing_columns(create_local_frame(spark, rows, DOCUMENT_SCHEMA))
