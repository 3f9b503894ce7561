"""Tests that the partition count for many small files depends on total size rather than file count."""

import pytest
from pyspark.sql.functions import spark_partition_id

from cohortmill.sources import deliveries
from tests.support.frames import settings


@pytest.mark.parametrize(
    "read", [deliveries.read_csv, deliveries.read_folder, deliveries.read_filled_files]
)
def test_small_files_share_partitions_without_modifying_session(spark, tmp_path, read):
    cores = spark.sparkContext.defaultParallelism
    open_cost = spark.conf.get("spark.sql.files.openCostInBytes")
    for file_id in range(40 * cores):
        (tmp_path / f"{file_id}.csv").write_text(f"annee\n{file_id}\n")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "16m"}):
        files_df = read(spark, str(tmp_path))
        rows = files_df.select("file_id", spark_partition_id().alias("task")).collect()
    assert sorted(row.file_id for row in rows) == list(range(40 * cores))
    assert len({row.task for row in rows}) <= cores + 1
    assert (
        files_df.sparkSession is spark
        and spark.conf.get("spark.sql.files.openCostInBytes") == open_cost
    )
    assert not spark.sql("SHOW VIEWS IN global_temp LIKE 'cohortmill_*'").collect()
