from __future__ import annotations

import pytest

from skyledger.operators.sizing import BROADCAST_LIMIT_SETTING


@pytest.fixture(scope="package")
def shuffling_spark(spark):
    """A session with broadcast joins disabled, to simulate a large corpus."""
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, "-1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="package")
def corpus_dir(data_root) -> str:
    return str(data_root / "sf0.01")
