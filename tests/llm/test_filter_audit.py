"""The filter audit against counts made document by document (made-up texts)."""

import re
from itertools import permutations
from math import factorial

from touchline.llm.filter_audit import audit_filters, count_failures, edge_weights


def _fails(docs):
    """The letters of the filters that each document fails, worked out one by one."""
    found = []
    for doc_id, text, _ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        tests = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": re.search(r"[#$%&*|]", text),
                 "E": any((other[1] or "") == text and other[0] < doc_id for other in docs)}
        found.append({name for name, failed in tests.items() if failed})
    return found


def _documents():
    long = " ".join(f"word{number}" for number in range(60))
    texts = [long, long, long.upper(), "same " * 70, "same " * 70, "Short", "", None, " \t\n", long + " # more", "SHORT #",
             long + " 😀", "x" * 100_000, long]
    return [(number, text, [None, "", "web", "books"][number % 4]) for number, text in enumerate(texts)]


def test_every_step_equals_a_count_by_hand(spark):
    docs = _documents()
    labels = [(number, number % 2, number % 3 // 2) for number in range(10)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, source string").selectExpr("*", "'other' AS fails", "1 AS part")
    found = audit_filters(count_failures(frame, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")), "ABCDE")
    rows = {(row["part"], row["filter_order"], row["step"]): tuple(row)[3:] for row in found.collect()}
    fails, quality, toxic = _fails(docs), {own[0] for own in labels if own[1]}, {own[0] for own in labels if own[2]}
    expected, removed_by = {}, {}
    for part in ("", "web", "books"):
        for order in map("".join, permutations("ABCDE")):
            for step, name in enumerate(order, 1):
                own = [(doc[0], failed) for doc, failed in zip(docs, fails) if (doc[2] or "") == part]
                left = [(doc, failed) for doc, failed in own if not failed & set(order[:step - 1])]
                gone = {doc for doc, failed in left if name in failed}
                expected[part, order, step] = (
                    len(left) - len(gone), len(gone), sum(name in failed for _, failed in own) - len(gone),
                    sum(failed == {name} for _, failed in own), len(gone & quality), len(gone & toxic))
                removed_by[part, name] = removed_by.get((part, name), 0) + len(gone)
    assert rows == {key: (*values, removed_by[key[0], key[1][key[2] - 1]]) for key, values in expected.items()}


def test_all_orders_pass_each_level_of_the_lattice():
    for size in (1, 3, 6):
        weights = edge_weights(size)
        for level in range(size):
            assert sum(weight for edge, weight in enumerate(weights) if (edge // size).bit_count() == level) == factorial(size)


def test_empty_tables_repeated_rows_and_chosen_orders(spark):
    docs = spark.createDataFrame([(1, "a", "web"), (1, "a", "web"), (None, "a", "web")], "doc_id long, text string, source string")
    labels = spark.createDataFrame([(1, 1, None), (1, 0, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    rows = audit_filters(count_failures(docs, labels), "ABCDE", ["E"]).collect()
    assert [tuple(row)[:5] for row in rows] == [("web", "E", 1, 1, 2)]
    assert not audit_filters(count_failures(docs.limit(0), labels.limit(0)), "ABCDE").count()
    assert audit_filters(count_failures(docs, labels.limit(0)), "ABCDE").count() == 600
