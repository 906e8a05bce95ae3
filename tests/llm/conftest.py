"""Fixtures providing synthetic corpora as DataFrames and sample tables as lists of tuples."""

import pyarrow.parquet as pq
import pytest

from tests.compare import rows_of
from tests.llm import made_up


@pytest.fixture(scope="session")
def frame(spark):
    """Return a DataFrame factory (documents by default) that adds conflicting column names."""

    def create_df(rows, schema=made_up.DOCUMENTS_SCHEMA, partitions=3):
        table = made_up.with_conflicting_columns(made_up.table(rows, schema))
        return spark.createDataFrame(table).repartition(partitions)

    return create_df


@pytest.fixture(scope="session")
def awkward_rows():
    return made_up.make_edge_case_documents()


@pytest.fixture(scope="session")
def awkward_docs(frame, awkward_rows):
    return frame(awkward_rows)


@pytest.fixture(scope="session")
def sample(sample_dir):
    """Return a function that reads the rows of a sample table by name."""
    return lambda name: rows_of(pq.read_table(f"{sample_dir}/{name}.parquet"))
