"""Tests that scratch tables release their disk space."""

from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import functions as F

from postlane.scratch import Shares
from tests.samples import column


def test_each_partition_is_deleted_before_next_is_processed(spark):
    with Shares(spark, F.col("id") % 3) as partitions:
        partitions.add(spark.range(4))
        assert sorted(column(partitions.add(spark.range(4, 6)), "id")) == list(range(6))
        ids_by_partition, files = [], []
        for partition_df in partitions.use_up():
            assert not any(file.exists() for file in files)
            ids_by_partition.append(sorted(column(partition_df, "id")))
            files = [Path(urlparse(file).path) for file in partition_df.inputFiles()]
            assert all(file.exists() for file in files)
    assert (
        ids_by_partition == [[0, 3], [1, 4], [2, 5]]
        and not files[0].parents[1].exists()
    )
