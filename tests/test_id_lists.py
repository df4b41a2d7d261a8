"""Named id lists are the same whether the lookup is small enough for a map or not."""

import pytest

from touchline.operators.legacy import named_id_lists


@pytest.mark.parametrize("mapped_types", [500, 0])
def test_names_follow_the_list(spark, mapped_types):
    rows = spark.createDataFrame([(1, "[2,0,2]"), (2, '["0","9"]'), (3, "[]"), (4, None), (5, "[2,0,2]")], "id int, listed_ids string")
    types = spark.createDataFrame([(0, "touches"), (2, "turnover"), (None, "unused")], "event_type_id long, event_type string")
    found = named_id_lists(rows, "listed_ids", types, mapped_types)
    assert found.columns == ["id", "listed_ids", "type_ids", "type_names"]
    assert {row["id"]: (row["type_ids"], row["type_names"]) for row in found.collect()} == {
        1: ([2, 0, 2], ["turnover", "touches", "turnover"]), 2: ([0, 9], ["touches", None]), 3: ([], []), 4: (None, None),
        5: ([2, 0, 2], ["turnover", "touches", "turnover"])}
