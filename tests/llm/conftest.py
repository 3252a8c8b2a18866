import pytest


@pytest.fixture(autouse=True)
def narrow_shuffles(setting):
    setting("spark.sql.shuffle.partitions", "3")


@pytest.fixture
def everything_is_hot(monkeypatch):
    """Lower the skew thresholds so that tiny groups are salted and sliced like hot keys with millions of rows."""
    monkeypatch.setattr("ledgerscore.llm.suffix_array.MIN_SLICE_WIDTH", 1)
    monkeypatch.setattr("ledgerscore.operators.joins.ROWS_PER_SALT", 3)
