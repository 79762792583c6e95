import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import DOCS_SCHEMA
from tests.support import get_sample_data_dir

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "_key",
    "_finding",
    "row",
    "node",
    "size",
    "start",
    "count",
    "kept",
    "score",
    "host",
    "a.b",
)


@pytest.fixture(autouse=True)
def few_tasks(setting):
    setting("spark.sql.shuffle.partitions", "3")


@pytest.fixture(scope="session")
def documents(frame):
    """Return a factory for document DataFrames with extra conflicting columns, each set to ``mine``."""
    return (
        lambda rows=(): frame(DOCS_SCHEMA, rows)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("mine")))
        .coalesce(3)
    )


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return get_sample_data_dir("sf0.01")
