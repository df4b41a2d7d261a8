"""The corpus pipeline on a small corpus made up for the test."""

import random
import tempfile

import corpus_pipeline
from touchline.llm.mixing import mix_sources


def test_each_stage_takes_effect(spark):
    choose = random.Random(9)
    words = [f"calm{chr(97 + n % 26)}{chr(97 + n // 26)}" for n in range(400)]
    texts = {number: " ".join(choose.choice(words) for _ in range(80)) for number in range(200)}
    toxic = set(range(0, 200, 8))
    for number in toxic:  # an invented insult
        texts[number] += " grobble you grobble"
    # An exact copy, a text without letters and a near copy with some words more.
    texts[201], texts[202], texts[203] = texts[1], "123 456", texts[2] + " " + texts[3][:60]
    item = " ".join(choose.choice(words) for _ in range(30))
    texts[204] = texts[5][:200] + " " + item
    folder = tempfile.mkdtemp(prefix="corpus-")
    docs = spark.createDataFrame([(n, text, "en", "ab"[n % 2], len(text)) for n, text in texts.items()],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(n, int(n in toxic)) for n in range(200)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    left = docs
    for (_, stage), dropped in zip(corpus_pipeline.STAGES[:4], (toxic, {202}, {201, 203}, {204})):
        before = {row["doc_id"] for row in left.collect()}
        left = stage(spark, left, folder)
        assert left.columns == docs.columns
        assert before - {row["doc_id"] for row in left.collect()} == dropped
    mixed = corpus_pipeline.run(spark, folder)
    assert mixed.where("taken > 0").count() == mixed.count() > 0


def test_extra_columns_stay_and_other_languages_go(spark):
    """Columns with the names that the operators use, and a row without an id; made up for the test."""
    words = "the of and to in that was his with for as had you not be her on at by which".split()
    choose = random.Random(3)
    rows = [(n, " ".join(choose.choice(words) for _ in range(60)), "en") for n in range(40)]
    rows += [(40, "текст на другом языке который здесь никто не учил", None), (None, rows[0][1] + " end", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr(
        "*", "'a' AS source", "77.0 AS score", "'x' AS toxicity", "'y' AS lang_pred", "5 AS distance", "'z' AS taken", "2 AS first_slot")
    folder = tempfile.mkdtemp(prefix="corpus-")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, 0), (2, 1)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    left = corpus_pipeline.drop_unknown_languages(spark, docs, folder)
    assert {row["doc_id"] for row in left.collect()} == {*range(40), None}
    mixed = corpus_pipeline.run(spark, folder)
    assert mixed.columns == docs.columns
    found = mixed.collect()
    assert {row["doc_id"] for row in found} == set(range(40))
    assert {(row["score"], row["toxicity"], row["lang_pred"], row["distance"]) for row in found} == {(77, "x", "y", 5)}
    assert sum(row["taken"] for row in found) == 40 * 60 * 1.5


def test_texts_with_letters_stay_when_no_language_is_named(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "123 456", None), (3, None, None), (4, "слова", None)],
                                 "doc_id long, text string, lang string")
    left = corpus_pipeline.drop_unknown_languages(spark, docs, "")
    assert {row["doc_id"] for row in left.collect()} == {1, 4}


def test_repeated_rows_count_once(spark):
    rows = [(1, "one two three four five six", "a")] * 3 + [(2, "seven eight nine ten", "a"), (None, "no id", "a"), (None, "nor here", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted(row["text"] for row in left.collect()) == sorted({text for _, text, _ in rows})
    named = docs.where("doc_id IS NOT NULL")
    mixed = corpus_pipeline.mix(spark, named, "").collect()
    assert sorted(row["doc_id"] for row in mixed) == [1, 2]
    assert sum(row["taken"] for row in mixed) == mix_sources(named).agg({"taken": "sum"}).first()[0]
