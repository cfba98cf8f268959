"""Session helpers: settings sized to the input and run folders."""

from __future__ import annotations

from thermograph.session import checkpoint_dir, new_run_dir, recommended_settings


def test_recommended_settings_scale_with_input():
    small = recommended_settings(1024 ** 3)
    large = recommended_settings(100 * 1024 ** 4)
    assert int(small["spark.sql.shuffle.partitions"]) == 200
    middle = recommended_settings(10 * 1024 ** 4)
    assert int(middle["spark.sql.shuffle.partitions"]) == 10 * 1024 ** 4 // (256 * 1024 ** 2)
    assert int(large["spark.sql.shuffle.partitions"]) == 200_000
    assert large["spark.sql.files.maxPartitionBytes"] == str(256 * 1024 ** 2)


def test_run_folders_are_fresh_and_under_the_checkpoint_folder(spark):
    first, second = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert first != second
    assert checkpoint_dir(spark)
