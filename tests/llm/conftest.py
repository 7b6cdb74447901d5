"""Fixtures for writing small corpus datasets."""

from collections.abc import Callable

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    },
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "embeddings": {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float32()),
        "label": pa.int32(),
    },
    "pages": {"page_id": pa.int64(), "url": pa.string()},
}


@pytest.fixture(scope="session")
def write_corpus(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., str]:
    """Return a function that writes the four corpus tables from dicts to a new directory.

    Each column in ``extra_columns`` is filled with its own name.
    """

    def write(extra_columns: tuple[str, ...] = (), **rows_by_table: list[dict]) -> str:
        corpus_dir = tmp_path_factory.mktemp("corpus")
        for name, fields in SCHEMAS.items():
            extras = {
                column: column for column in extra_columns if column not in fields
            }
            schema = pa.schema(fields | dict.fromkeys(extras, pa.string()))
            rows = [row | extras for row in rows_by_table.get(name, [])]
            pq.write_table(
                pa.Table.from_pylist(rows, schema), corpus_dir / f"{name}.parquet"
            )
        return str(corpus_dir)

    return write
