"""Tests that concurrently fitted regressors prepare their training data once and do not block each other."""

import time

import numpy as np
import pytest
from pyspark.sql.functions import expr
from fridaycast.stacking.blocks import Blocks
from fridaycast.stacking.encoding import Scaling
from fridaycast.stacking.training import TrainingSet
from tests.test_regressors import to_spark_df, make_examples


@pytest.fixture(scope="module")
def new_training(spark):
    df = to_spark_df(spark, make_examples(120, seed=0)).withColumn(
        "fold", expr("int(entry_id % 2)")
    )
    scaling = Scaling.fit(df.drop("fold"))
    return lambda: TrainingSet.of(df, scaling, members=2)


def test_closing_blocks_preserves_shared_cache_still_in_use(new_training):
    training_set = new_training()
    with Blocks(training_set) as active_blocks:
        with Blocks(training_set):
            pass
        assert active_blocks._rows.storageLevel.useMemory
