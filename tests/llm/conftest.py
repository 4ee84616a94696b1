from collections.abc import Iterator

import pytest

from tests.support import override_spark_conf


@pytest.fixture
def as_if_large(spark, monkeypatch) -> Iterator[None]:
    """Disable broadcast joins so that queries use the same join strategy as on a large corpus."""
    monkeypatch.setattr("starprofile.operators.joins.MAX_BROADCAST_FILE_BYTES", 0)
    monkeypatch.setattr("starprofile.operators.joins.MAX_BROADCAST_ROWS", 0)
    with override_spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
