import pyarrow.parquet as pq
import pytest

from ledgercast.llm import frames


@pytest.fixture(scope="session")
def given_rows(given_tables) -> list[tuple[int, str]]:
    table = pq.read_table(f"{given_tables}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture
def no_broadcast(monkeypatch, set_conf):
    """Disable broadcast joins and lower the skewed-key threshold to 20 rows."""
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(frames, "ROWS_PER_SLICE", 20)
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
