"""Decontamination, language, quality, toxicity and the word model on made-up texts."""

import math
import random
from collections import Counter

import numpy as np

from touchline.llm import language_model, text_quality
from touchline.llm.decontamination import benchmark_overlaps, without_benchmark_text
from touchline.llm.label_model import ABSTAIN, fit_label_model
from touchline.llm.language import ProfileSettings, fit_profiles, gram_counts, identify_languages
from touchline.llm.language_model import discounts, fit_word_model, score_texts
from touchline.llm.text_quality import score_quality
from touchline.llm.toxicity import fit_toxicity, score_toxicity
from touchline.llm.words import word_hashes


def _prose(choose, words, count):
    return " ".join(choose.choice(words) for _ in range(count))


def test_benchmark_text_is_found_with_replaced_words(spark, odd_documents):
    choose = random.Random(1)
    words = [f"w{number}" for number in range(500)]
    item = _prose(choose, words, 40).split()
    replaced = [word if place % 9 else "other" for place, word in enumerate(item)]
    around = _prose(choose, words, 300)
    docs = spark.createDataFrame([(1, f"{around} {' '.join(item).upper()}, {around}"), (2, f"{around} {' '.join(replaced)} {around}"),
                                  (3, around), (4, " ".join(item[:8])), (5, None)], "doc_id long, text string")
    items = spark.createDataFrame([(9, " ".join(item)), (8, None), (7, "short")], "item_id long, text string")
    found = {row["doc_id"]: row for row in benchmark_overlaps(docs, items).collect()}
    assert set(found) == {1, 2}
    assert (found[1]["doc_word"], found[1]["item_word"], found[1]["length"], found[1]["equal_words"]) == (300, 0, 40, 40)
    assert found[2]["equal_words"] == 35
    assert {row["doc_id"] for row in without_benchmark_text(docs, items).collect()} == {3, 4, 5}
    assert benchmark_overlaps(odd_documents, items).isEmpty()
    assert benchmark_overlaps(docs, items.limit(0)).isEmpty()


def test_languages_are_told_apart(spark, odd_documents):
    choose = random.Random(2)
    tongues = {"xx": ["the", "thing", "with", "that"], "yy": ["über", "schön", "nicht", "ein"]}
    rows = [(lang, _prose(choose, tongues[lang], 40)) for lang in tongues for _ in range(30)]
    profiles = fit_profiles(spark.createDataFrame(rows, "lang string, text string"))
    texts = [(lang, _prose(choose, words, 5)) for lang, words in tongues.items()] + [("und", None), ("und", "12 !?"), ("und", "")]
    texts += [("und", "\U0001F600 12 \u2764\uFE0F!"), ("und", "\u0301 7")]
    found = identify_languages(spark.createDataFrame(texts, "lang string, text string"), profiles).collect()
    assert all(row["lang"] == row["lang_pred"] and 0 <= row["score"] <= 1 for row in found)
    assert identify_languages(odd_documents, profiles).count() == 8
    none = identify_languages(odd_documents, profiles.limit(0)).collect()
    assert {row["lang_pred"] for row in none} == {"und"}


def test_letters_of_all_planes_and_their_marks_make_words():
    settings = ProfileSettings()
    assert gram_counts("\U00010330\U00010331", settings) is not None
    assert gram_counts("\U0001F600\uFE0F 3\u20E3", settings) is None
    plain, marked = gram_counts("ab", settings), gram_counts("\u2764\uFE0F ab", settings)
    assert (plain == marked).all()
    assert gram_counts("a\u0301b", settings).sum() == gram_counts("acb", settings).sum()


def test_label_model_finds_reliable_voters():
    draw = np.random.Generator(np.random.PCG64(1))
    truth = draw.random(20_000) < 0.3
    right = np.array([0.95, 0.9, 0.9, 0.6])
    votes = np.where(draw.random((len(truth), 4)) < right, truth[:, None], ~truth[:, None]).astype(int)
    votes[draw.random(votes.shape) < 0.2] = ABSTAIN
    patterns, place, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    for correlated in (False, True):
        model = fit_label_model(patterns, counts, correlated=correlated)
        assert ((model.posterior(patterns)[place.ravel()] > 0.5) == truth).mean() > 0.93
        assert np.allclose(model.accuracies(patterns, counts), right, atol=0.06)


def test_quality_prefers_prose(spark, odd_documents):
    choose = random.Random(3)
    words = ["the", "of", "river", "stone", "and", "walked", "evening", "a", "to", "house", "garden", "slowly"]
    good = [(1, ". ".join(_prose(choose, words + [f"name{n}" for n in range(40)], 12).capitalize() for _ in range(6)) + ".") for _ in range(80)]
    poor = [(0, " | ".join(f"{choose.choice('XYZ')}{choose.randrange(99)}###" for _ in range(60))) for _ in range(20)]
    found = score_quality(spark.createDataFrame(good + poor, "label int, text string")).collect()
    assert np.mean([row["good"] == bool(row["label"]) for row in found]) > 0.95
    odd = {row["doc_id"]: row for row in score_quality(odd_documents).collect()}
    assert not odd[1]["good"] and odd[2]["quality"] == 0
    assert score_quality(odd_documents.limit(0)).isEmpty()


def test_quality_is_learnt_from_different_texts(spark, monkeypatch):
    learnt, train = [], text_quality.train_scorer

    def watched(labelled, settings):
        learnt.extend(row["text"] for row in labelled.collect())
        return train(labelled, settings)

    monkeypatch.setattr(text_quality, "train_scorer", watched)
    texts = [None] * 50 + [" \u2003\n"] * 50 + ["The same words again."] * 50 + [f"A text about {number}." for number in range(50)]
    found = score_quality(spark.createDataFrame([(text,) for text in texts], "text string"))
    assert found.count() == 200
    assert sorted(learnt) == sorted({text for text in texts if text and text.strip()})


def test_toxic_words_are_learnt_from_labels(spark, odd_documents):
    """The insults are invented words."""
    choose = random.Random(5)
    words, insults = [f"calm{number}" for number in range(300)], ["grobble", "snarkweed", "vilefoot", "vilehand"]
    rows = []
    for number in range(400):
        text = _prose(choose, words, 60).split()
        if number % 5 == 0:
            for _ in range(3):
                text.insert(choose.randrange(60), choose.choice(insults))
        rows.append((int(number % 5 == 0), " ".join(text)))
    known, held_out = (spark.createDataFrame(part, "toxic int, text string") for part in (rows[:300], rows[300:]))
    weights = fit_toxicity(known)
    assert all((row["toxicity"] >= 0.5) == bool(row["toxic"]) for row in score_toxicity(held_out, weights).collect())
    assert all(0 <= row["toxicity"] < 0.5 for row in score_toxicity(odd_documents, weights).collect())
    assert fit_toxicity(known.limit(0)) == {"": -5.0}


def test_word_model_is_a_distribution_and_beats_single_words(spark, odd_documents):
    choose = random.Random(6)
    follows = {word: choose.sample("abcdefgh", 2) for word in "abcdefgh"}

    def walk():
        words = ["a"]
        while len(words) < 12:
            words.append(choose.choice(follows[words[-1]]))
        return " ".join(words)

    texts = [walk() for _ in range(200)]
    model = fit_word_model(spark.createDataFrame([(text,) for text in texts], "text string"))
    counts = Counter(word for text in texts for word in [*text.split(), ""])
    assert (model.tokens, model.vocabulary) == (sum(counts.values()), len(counts))
    numbers = np.arange(-1, model.vocabulary)
    for word in "abc":
        left = model.numbers(word_hashes(word))[0]
        total = sum(10 ** model.log_probabilities(np.array([left, right]), np.array([1]))[1] for right in numbers)
        assert math.isclose(total, 1, abs_tol=1e-9)
    new = spark.createDataFrame([(walk() + " unseen",)], "text string")
    row = score_texts(new, model).first()
    words = [*new.first()["text"].split(), ""]
    base = sum(math.log10((counts[word] + 1) / (model.tokens + model.vocabulary + 1)) for word in words)
    assert math.isclose(row["base_score"], base) and row["score"] > row["base_score"]
    assert (row["n_tokens"], row["n_known"]) == (14, 13)
    assert score_texts(odd_documents.select("doc_id", "text"), model).count() == 8
    empty = fit_word_model(odd_documents.limit(0))
    assert score_texts(new, empty).first()["n_known"] == 0


def test_word_model_follows_its_formula_with_two_words_of_context(spark):
    choose = random.Random(11)
    texts = [[choose.choice("abcd") for _ in range(choose.randrange(9))] for _ in range(60)] + [["x", "m", "p"], ["y", "m", "q"]] * 9
    model = fit_word_model(spark.createDataFrame([(" ".join(text),) for text in texts], "text string"))
    runs = [["<", *text, ">"] for text in texts]
    triples = Counter(tuple(run[at:at + 3]) for run in runs for at in range(len(run) - 2))
    raw_pairs = Counter(tuple(run[at:at + 2]) for run in runs for at in range(len(run) - 1))
    pairs = Counter(triple[1:] for triple in triples) + Counter({pair: n for pair, n in raw_pairs.items() if pair[0] == "<"})
    words = Counter(right for _, right in raw_pairs)

    def chance(context, word):
        counts = (words, pairs, triples)[len(context)]
        off = discounts([list(counts.values()).count(number) for number in (1, 2, 3, 4)])
        here = counts if not context else {run[-1]: n for run, n in counts.items() if run[:-1] == context}
        below = chance(context[1:], word) if context else 1 / (len(words) + 1)
        if not here:
            return below
        own = here.get(word, 0)
        return (own - off[min(own, 3)] + sum(off[min(n, 3)] for n in here.values()) * below) / sum(here.values())

    new = [["x", "m", "p"], ["x", "m", "q"], ["a", "b", "c", "d", "a"], ["p", "a", "new", "b", "b"], []]
    found = score_texts(spark.createDataFrame([(" ".join(text),) for text in new], "text string"), model).collect()
    for text, row in zip(new, found):
        run = ["<", *text, ">"]
        expected = sum(math.log10(chance(tuple(run[max(0, at - 2):at]), run[at])) for at in range(1, len(run)))
        assert math.isclose(row["score"], expected, rel_tol=1e-9)
    assert found[0]["score"] > found[1]["score"] + 0.5


def test_length_alone_changes_no_vote():
    """Made-up texts of one repeated word, of just under and just over 2,000 words, and varied ones."""
    assert text_quality.votes("spam " * 1999) == text_quality.votes("spam " * 2000)
    varied = [f"word{number}" for number in range(5000)]
    assert text_quality.distinct_share(varied) == text_quality.distinct_share(varied[:50]) == 1
    assert text_quality.distinct_share(["a"] * 400) == 0.005


def test_short_benchmark_items_are_found_whole(spark):
    """Items and documents made up for the test."""
    items = spark.createDataFrame([(1, "Which river crosses Vienna?"), (2, "so it is"), (3, "a b c d e f g")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "Asked: which river crosses Vienna"), (2, "which river crosses old Vienna so it is"),
                                  (3, "a b c d e f g"), (4, "a b c d e f h")], "doc_id long, text string")
    assert {(row["doc_id"], row["item_id"]) for row in benchmark_overlaps(docs, items).collect()} == {(1, 1), (3, 3)}


def test_many_small_ranges_give_the_same_scores_with_few_open_files(spark, monkeypatch):
    choose = random.Random(12)
    texts = [" ".join(f"w{int(choose.expovariate(0.05))}" for _ in range(choose.randrange(60))) for _ in range(150)]
    docs = spark.createDataFrame([(number, text) for number, text in enumerate(texts)], "doc_id long, text string").selectExpr("*", "'x' AS score")
    one, many = (fit_word_model(docs.where("doc_id < 100"), range_characters=size) for size in (10 ** 9, 200))
    assert many.bits > 5 and (one.vocabulary, one.pairs) == (many.vocabulary, many.pairs)
    found = [{row["doc_id"]: tuple(row)[1:] for row in score_texts(docs, model).drop("text").collect()} for model in (one, many)]
    assert all(np.allclose(found[0][number], found[1][number], rtol=1e-9) for number in range(150))
    monkeypatch.setattr(language_model, "_OPEN_FILES", 20)
    words, ends = next(language_model._chunks(iter([texts])))
    many.log_probabilities(many.numbers(words), ends)
    assert len(many._maps) <= 20


def test_word_model_reads_the_header_of_each_file_once(spark, monkeypatch):
    model = fit_word_model(spark.createDataFrame([("a b c a b d",), ("b c a",)], "text string"))
    monkeypatch.setattr(language_model, "_OPEN_FILES", 1)
    read, load = [], np.load
    monkeypatch.setattr(np, "load", lambda path, **options: read.append(path) or load(path, **options))
    words, ends = next(language_model._chunks(iter([["a b c", "c a x", ""]])))
    first, again = (model.log_probabilities(model.numbers(words), ends) for _ in range(2))
    assert (first == again).all() and len(read) == len(set(read)) > 1
    numbers = np.array([5, -1, 5, 2 ** 62, 0, -1])
    assert all((own == wanted).all() for own, wanted in
               zip(language_model._distinct(numbers), np.unique(numbers, return_inverse=True)))


def test_word_model_looks_up_repeated_runs_once(spark, monkeypatch):
    model = fit_word_model(spark.createDataFrame([("a b c d",)] * 3, "text string"))
    sought, place_in = [], language_model._place_in
    monkeypatch.setattr(language_model, "_place_in", lambda *asked: sought.append(len(asked[-1])) or place_in(*asked))
    words, ends = next(language_model._chunks(iter([["a b c d"] * 50])))
    found = model.log_probabilities(model.numbers(words), ends).reshape(50, 5)
    assert (found == found[0]).all() and sum(sought) == 5 + 4  # pairs, and the runs of three they begin
