"""Scratch folders go after success and stay after a failure."""

import pytest

from clickfold.sources.scratch import scratch_scope, stored
from clickfold.sources.storage import table_exists


def test_scratch_folders_outlive_a_failure_only(spark):
    with scratch_scope(spark) as made:
        stored(spark.range(3), "copy")
    assert len(made) == 1 and not table_exists(spark, made[0])
    with pytest.raises(RuntimeError), scratch_scope(spark) as made:
        stored(spark.range(3), "copy")
        raise RuntimeError("the table could not be replaced")
    assert spark.read.parquet(made[0]).count() == 3
