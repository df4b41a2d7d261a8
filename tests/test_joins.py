"""The size check before a broadcast."""

from touchline.operators.joins import broadcast_if_small, table_bytes


def _hinted(df) -> bool:
    return "ResolvedHint" in df._jdf.queryExecution().analyzed().toString()


def test_long_texts_count_towards_the_size(spark):
    short = spark.createDataFrame([(1, "a"), (2, None)], "id long, name string")
    long = spark.createDataFrame([(1, "é" * 500)], "id long, name string")
    assert table_bytes(short) == 2 * 24 + 1 + 1 + 1
    assert table_bytes(long) == 24 + 1 + 1000
    assert table_bytes(short.where("false")) == 0
    assert _hinted(broadcast_if_small(short, 1000)) and not _hinted(broadcast_if_small(long, 1000))
