"""The shared folder jobs write under."""

import os

from flowlens.session import fresh_dir, shared_dir


def test_shared_dir_is_the_checkpoint_dir_and_fresh_dirs_are_new(spark):
    base = shared_dir(spark)
    assert base == spark.sparkContext.getCheckpointDir()
    a, b = fresh_dir(spark, "job"), fresh_dir(spark, "job")
    assert a != b and os.path.dirname(a) == base.rstrip("/")
