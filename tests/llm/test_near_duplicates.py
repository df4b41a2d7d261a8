"""Near-duplicate groups against all pairs."""

import random

from touchline.llm.components import connected_components
from touchline.llm.near_duplicates import (PARITY_LONGS, NearDuplicateSettings, near_duplicates,
                                           pairs_between_groups, possible_links, sketch_documents)
from touchline.llm.words import shingle_set


def _plain_shingles(text):
    words = text.encode().lower().split()
    return {tuple(words[at:at + 5]) for at in range(max(1, len(words) - 4))} if words else set()


def test_groups_equal_those_of_all_pairs(spark):
    choose = random.Random(4)
    texts = []
    for _ in range(12):
        base = [f"w{choose.randrange(2000)}" for _ in range(150)]
        for copy in range(8):
            changed = [word if choose.random() > 0.004 * copy else "other" for word in base]
            texts.append(" ".join(changed))
    texts += [texts[0], "A b", "a B", "a b c", ""]
    sets = [_plain_shingles(text) for text in texts]
    group = list(range(len(texts)))
    for right in range(len(texts)):
        for left in range(right):
            both = len(sets[left] & sets[right])
            if both and 100 * both >= 85 * len(sets[left] | sets[right]):
                old, new = max(group[left], group[right]), min(group[left], group[right])
                group = [new if own == old else own for own in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row["doc_id"]: row for row in near_duplicates(docs, NearDuplicateSettings(percent=85)).collect()}
    assert [found[number]["component_id"] for number in range(len(texts))] == group
    assert [found[number]["n_shingles"] for number in range(len(texts))] == [len(own) for own in sets]
    assert len(shingle_set("a b c d e f", 5)) == 2


def test_odd_documents(spark, odd_documents):
    found = {(row["doc_id"], row["component_id"], row["kept"]) for row in near_duplicates(odd_documents).collect()}
    assert found == {(1, 1, True), (2, 2, True), (3, 3, True), (4, 4, True), (5, 5, True), (6, 6, True), (7, 4, False)}
    assert near_duplicates(odd_documents.limit(0)).isEmpty()


def test_components_of_a_long_path_and_a_star(spark):
    links = [(n, n + 1) for n in range(40)] + [(100, n) for n in range(101, 140)] + [(7, 7), (None, 3)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {tuple(row) for row in found} == {(n, 0) for n in range(41)} | {(n, 100) for n in range(100, 140)}
    assert len(found) == 81


def test_members_that_no_hub_joins_are_compared_with_each_other(spark):
    """One key holds eight documents, of which the first three form a group."""
    entries = spark.createDataFrame([(n, 100, 1, 8) for n in range(8)], "doc_id long, n_shingles long, key long, members long")
    groups = spark.createDataFrame([(n, 0 if n < 3 else n) for n in range(8)], "doc_id long, group long")
    sketches = spark.createDataFrame([(n, [0] * PARITY_LONGS) for n in range(8)], "doc_id long, parity array<long>")
    found = {tuple(row) for row in
             pairs_between_groups(entries, groups, sketches, NearDuplicateSettings()).collect()}
    assert found == {(a, b) for b in range(3, 8) for a in range(b)}


def test_possible_links_hold_every_link_and_few_others(spark):
    """Texts that differ from the first in ever more words; a link is never ruled out."""
    choose = random.Random(9)
    base = [f"w{number}" for number in range(400)]
    texts = [" ".join(word if choose.random() > 0.001 * copy else f"x{copy}" for word in base) for copy in range(120)]
    sets = [_plain_shingles(text) for text in texts]
    linked = {copy for copy in range(1, 120) if 100 * len(sets[0] & sets[copy]) >= 80 * len(sets[0] | sets[copy])}
    settings = NearDuplicateSettings()
    sketches = sketch_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), settings)
    pairs = spark.createDataFrame([(0, copy) for copy in range(1, 120)], "a long, b long")
    possible = {row["b"] for row in possible_links(pairs, sketches, settings).collect()}
    assert linked <= possible
    assert len(possible - linked) < 10 < len(linked)
