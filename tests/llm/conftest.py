"""Shared fixtures for the corpus tests."""

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql.classic.dataframe import DataFrame

from shelfspan.llm.queries import BYTE_TOKENIZER
from shelfspan.llm.token_ids import resolve_tokenizer_path


@pytest.fixture(scope="session")
def byte_tokenizer() -> str:
    return resolve_tokenizer_path(BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def stored_texts(small_data) -> dict[int, str]:
    table = pq.read_table(f"{small_data}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(params=["steady", "retried"])
def attempts(request, monkeypatch) -> str:
    """Run a test with and without task retries.

    In the retried case, the first task of each `mapInArrow` fails once after finishing its work.
    """
    original_map_in_arrow = DataFrame.mapInArrow

    def map_and_fail_once(df, func, schema):
        def wrapper(batches):
            yield from func(batches)
            if (
                TaskContext.get().partitionId()
                == TaskContext.get().attemptNumber()
                == 0
            ):
                raise OSError("A failure made up for the test")

        return original_map_in_arrow(df, wrapper, schema)

    if request.param == "retried":
        monkeypatch.setattr(DataFrame, "mapInArrow", map_and_fail_once)
    return request.param
