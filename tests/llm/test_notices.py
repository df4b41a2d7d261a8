"""License notices against a plain search and against planted misspellings (made-up texts)."""

import random
import re

from touchline.llm.notices import LICENSE_NAMES, LICENSE_NOTICES, NoticeSearch, find_notices

ALL = LICENSE_NAMES + LICENSE_NOTICES


def test_unchanged_phrases_equal_a_plain_search():
    words = ["mit", "license", "apache", "general", "public", "MIT", "License", "permit", "licenses", "ä", "x-", "\x00", "0"]
    draw, search = random.Random(4), NoticeSearch(ALL)
    for length in [0, 1, 2, 5, 40, 3000]:
        text = "".join(draw.choice(words) + draw.choice([" ", "\n", ", ", "-", "  "]) for _ in range(length))
        plain = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda own: own[0].lower(), text))
        expected = [(at, own.label) for at in range(len(plain)) for own in LICENSE_NAMES
                    if plain[at:at + own.text.count(" ") + 1] == own.text.split()]
        count, found = search.find(text)
        assert count == len(plain)
        assert [(row[3], row[1]) for row in found if row[0] < len(LICENSE_NAMES) and not row[2]] == expected


def test_planted_misspellings_are_found_with_their_spans():
    draw, search = random.Random(5), NoticeSearch(ALL)
    for notice in (own for own in ALL if own.edits):
        for _ in range(20):
            letters = list(notice.text)
            places = [match.start() + 1 for match in re.finditer(r"\w{5,}", notice.text)]
            for place in draw.sample(places, min(notice.edits, len(places))):
                letters[place] = "é"
            changed = "".join(letters).upper() if draw.random() < 0.5 else "".join(letters)
            text = f"Some words; {changed}. More words"
            rows = [row for row in search.find(text)[1] if ALL[row[0]] == notice]
            assert [text[row[5]:row[6]] for row in rows] == [changed] and rows[0][3] == 2


def test_words_that_only_resemble_a_short_name_are_no_notice():
    search = NoticeSearch(ALL)
    for text in ("they make it license free", "a permit license", "the mid license", "public licensing"):
        assert search.find(text)[1] == []
    assert [row[1:3] for row in search.find("the MIT licence")[1]] == [("mit", 1)]


def test_odd_rows(spark, odd_documents):
    rows = find_notices(odd_documents.selectExpr("*", "'other' AS notices"), ALL).collect()
    assert len(rows) == odd_documents.count()
    assert {(row["doc_id"], row["n_words"]) for row in rows} == {(1, 0), (2, 0), (3, 0), (4, 1), (5, 30_000), (6, 1), (7, 1)}
    assert not any(row["notices"] for row in rows)
    assert not find_notices(odd_documents.limit(0), ALL).count()
