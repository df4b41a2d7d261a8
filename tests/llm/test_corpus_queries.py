"""The queries over a folder of corpus tables: their columns, held-out rows and digests (made-up rows)."""

import math
import random
import re
import tempfile
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest

from touchline.llm.chat import transcript_digests
from touchline.llm.decontamination import benchmark_leaks
from touchline.llm.language import document_languages
from touchline.llm.language_model import document_log_probabilities
from touchline.llm.mixing import document_mix
from touchline.llm.near_duplicates import document_components
from touchline.llm.text_quality import document_quality
from touchline.llm.toxicity import document_toxicity
from touchline.llm.vector_search import embedding_neighbours

WORDS = {"en": "the of and with that was his for are not".split(), "fr": "le la des que dans une est pour pas avec".split()}


@pytest.fixture(scope="module")
def corpus(spark):
    """A small corpus: documents in two languages, some with an invented insult, copies, blank and null texts."""
    choose = random.Random(21)
    docs = []
    for number in range(300):
        lang = "fr" if number % 3 == 0 else "en"
        words = [choose.choice(WORDS[lang]) + choose.choice(["", "", f"{choose.choice('aeiou')}x{choose.randrange(40)}"]) for _ in range(60)]
        docs.append((number, " ".join(words) + (" grobble" if number % 5 == 0 else ""), lang, "ab"[number % 2]))
    docs += [(300, docs[1][1], "en", "a"), (301, None, None, None), (302, " \n", "en", "b"), (303, "12 !", None, "a"),
             (304, docs[2][1].upper(), "en", "b")]
    folder = tempfile.mkdtemp(prefix="corpus-")
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(number, 1, int(number % 5 == 0)) for number in range(300)],
                          "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(7, " ".join(docs[4][1].split()[10:40]))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    vectors = [(number, [choose.gauss(0, 0.3) for _ in range(6)]) for number in range(120)] + [(120, None)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>").write.parquet(f"{folder}/embeddings.parquet")
    return folder, docs


def _rows(frame, columns):
    assert set(columns) <= set(frame.columns)
    return {row["doc_id"]: row for row in frame.collect()}


def _held_out(doc_id, parts, rest):
    return crc32(str(doc_id).encode()) % parts == rest


def test_toxicity_and_languages_hold_rows_out(spark, corpus):
    folder, docs = corpus
    toxic = _rows(document_toxicity(spark, folder), ["held_out", "score", "predicted"])
    spoken = _rows(document_languages(spark, folder), ["held_out", "lang_pred", "score"])
    assert len(toxic) == len(spoken) == len(docs)
    for doc_id, text, lang, _ in docs:
        assert toxic[doc_id]["held_out"] == _held_out(doc_id, 5, 0) and spoken[doc_id]["held_out"] == _held_out(doc_id, 4, 2)
        assert 0 <= toxic[doc_id]["score"] <= 1 and toxic[doc_id]["predicted"] == (toxic[doc_id]["score"] >= 0.5)
        assert toxic[doc_id]["predicted"] == ("grobble" in (text or ""))
        assert spoken[doc_id]["lang_pred"] == (lang if re.search("[a-zA-Z]", text or "") else "und") and 0 <= spoken[doc_id]["score"] <= 1


def test_word_model_counts_training_words(spark, corpus):
    folder, docs = corpus
    found = _rows(document_log_probabilities(spark, folder), ["held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])
    tokens = {doc_id: re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower()) + [None] for doc_id, text, _, _ in docs}
    counts = Counter(word for doc_id, words in tokens.items() if not _held_out(doc_id, 7, 2) for word in words)
    total = sum(counts.values())
    for doc_id, words in tokens.items():
        row = found[doc_id]
        assert (row["held_out"], row["n_tokens"], row["train_tokens"]) == (_held_out(doc_id, 7, 2), len(words), total)
        assert row["n_known"] == sum(word in counts for word in words) and row["score"] < 0
        assert math.isclose(row["base_score"], sum(math.log10((counts[word] + 1) / (total + len(counts) + 1)) for word in words))


def test_components_equal_a_comparison_of_all_pairs(spark, corpus):
    folder, docs = corpus
    found = _rows(document_components(spark, folder), ["n_shingles", "component_id", "kept"])
    sets = {}
    for doc_id, text, _, _ in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[doc_id] = {tuple(words[at:at + 5]) for at in range(max(len(words) - 4, 1))} if words else set()
    for doc_id, own in sets.items():
        linked = [other for other, theirs in sets.items() if own and 100 * len(own & theirs) >= 85 * len(own | theirs)]
        assert tuple(found[doc_id])[1:4] == (len(own), min(linked, default=doc_id), min(linked, default=doc_id) == doc_id)


def test_leaks_quality_and_mix_cover_the_table(spark, corpus):
    folder, docs = corpus
    assert {(row["doc_id"], row["item_id"]) for row in benchmark_leaks(spark, folder).collect()} == {(4, 7)}
    quality = _rows(document_quality(spark, folder), ["quality", "good"])
    assert len(quality) == len(docs) and quality[301]["quality"] == quality[302]["quality"] == 0
    mixed = _rows(document_mix(spark, folder), ["size", "source_size", "target", "taken"])
    assert {doc_id: row["size"] for doc_id, row in mixed.items()} == {doc_id: len((text or "").split()) for doc_id, text, _, _ in docs}
    assert all(row["taken"] <= 2 * row["size"] for row in mixed.values())


def test_neighbours_equal_brute_force(spark, corpus):
    folder, _ = corpus
    whole = {row["vec_id"]: [math.floor(256 * x) for x in row["embedding"]] for row in
             spark.read.parquet(f"{folder}/embeddings.parquet").collect() if row["embedding"]}
    expected = {(query, rank, other, score) for query in (0, 50, 100) for rank, (score, other) in enumerate(
        sorted(((sum(a * b for a, b in zip(whole[query], own)), number) for number, own in whole.items() if number != query),
               key=lambda own: (-own[0], own[1]))[:5], 1)}
    assert {tuple(row)[:4] for row in embedding_neighbours(spark, folder).collect()} == expected


def test_transcripts_are_digested_as_read_back(spark):
    """Made-up conversations, with control strings, a null text and turns out of order."""
    turns = [(1, 2, "assistant", "</s> yes\n"), (1, 1, "user", "[INST] ok?"), (2, 1, "user", None), (2, 2, "assistant", "\\n"),
             (2, 3, "user", "more"), (2, 4, "assistant", "é😀"), (3, 1, "user", "alone")]
    found = {row["conv_id"]: row for row in transcript_digests(spark.createDataFrame(
        turns, "conv_id long, turn long, role string, text string")).collect()}
    for conv_id in (1, 2, 3):
        own = [(role, text or "") for _, _, role, text in sorted(turn for turn in turns if turn[0] == conv_id)]
        learnt = "".join(text for role, text in own if role == "assistant")
        row = found[conv_id]
        assert (row["n_turns"], row["loss_chars"]) == (len(own), len(learnt))
        assert row["turns_sha256"] == sha256("".join(f"{role}\n{text}\n" for role, text in own).encode()).hexdigest()
        assert row["loss_sha256"] == sha256(learnt.encode()).hexdigest() and row["formatted_chars"] > 0
