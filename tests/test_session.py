"""The shared folder of a session."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from wonlens.session import shared_dir


def test_shared_folder_comes_from_the_session(spark):
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    expected = configured.rstrip("/") if configured else spark.sparkContext.getCheckpointDir().rstrip("/")
    assert shared_dir(spark) == expected == shared_dir(spark)


def test_no_shared_folder_is_an_error():
    class Nowhere:
        sparkContext = SimpleNamespace(getConf=dict, getCheckpointDir=lambda: None)

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_dir(Nowhere)
