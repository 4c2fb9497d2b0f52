"""The shared folder comes from the session's checkpoint setting and is never replaced."""

from types import SimpleNamespace

import pytest

from lakeshore.session import run_dir, shared_dir, table_path


def test_shared_folder_is_the_configured_checkpoint_folder(spark):
    configured = spark.sparkContext.getCheckpointDir()
    assert configured and shared_dir(spark) == configured.rstrip("/")
    assert shared_dir(spark) == shared_dir(spark)


def test_each_run_gets_its_own_folder(spark):
    first, second = run_dir(spark, "job"), run_dir(spark, "job")
    assert first != second and first.startswith(shared_dir(spark))


def test_a_cluster_without_a_shared_folder_is_refused():
    context = SimpleNamespace(getCheckpointDir=lambda: None, master="spark://host:7077")
    session = SimpleNamespace(sparkContext=context, conf={})
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_dir(session)


def test_table_path_accepts_uris():
    assert table_path("s3a://bucket/tables/", "market_feed") == "s3a://bucket/tables/market_feed.parquet"
