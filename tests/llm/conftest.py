import os

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sample(sample_dir):
    """Return a function that reads a sample table column into a dict keyed by the table's first column."""

    def read_column(table_name: str, column: str) -> dict:
        arrow_table = pq.read_table(f"{sample_dir}/{table_name}.parquet")
        return dict(
            zip(arrow_table.column(0).to_pylist(), arrow_table[column].to_pylist())
        )

    return read_column


@pytest.fixture(scope="session")
def word_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
