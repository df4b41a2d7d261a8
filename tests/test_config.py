"""Storage settings and the size-checked broadcast."""

from touchline.config import checkpoint_root, join_path, warehouse_root
from touchline.operators.joins import broadcast_if_small, table_bytes


def test_checkpoint_root_is_read_from_the_session(spark):
    assert checkpoint_root(spark) == spark.sparkContext.getCheckpointDir()


def test_warehouse_root_follows_the_session_setting(spark):
    assert warehouse_root(spark).endswith(spark.conf.get("spark.sql.warehouse.dir").split("/")[-1])


def test_broadcast_only_within_the_bound(spark):
    df = spark.range(3)
    assert broadcast_if_small(df, 1) is df
    assert broadcast_if_small(df, 3) is df  # three rows take more than three bytes
    assert broadcast_if_small(df, table_bytes(df)) is not df


def test_join_path_keeps_scheme():
    assert join_path("s3a://bucket/root/", "/a/", "b") == "s3a://bucket/root/a/b"
