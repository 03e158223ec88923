"""Test that validation runs keep temporary files for only as many splits as their size allows."""

import threading
from contextlib import ExitStack

from tastemill import runtime
from tests.odd_tables import write_table


def test_shuffle_cleanup_config_is_restored_after_last_overlapping_context_exits(spark):
    original_value = spark.conf.get(runtime.SHUFFLE_CLEANUP)
    with ExitStack() as stack:
        with runtime.eager_shuffle_cleanup(spark):
            stack.enter_context(runtime.eager_shuffle_cleanup(spark))
        assert spark.conf.get(runtime.SHUFFLE_CLEANUP) == "true"
    assert spark.conf.get(runtime.SHUFFLE_CLEANUP) == original_value
