"""Exact search, source mixing, chat transcripts and WARC records on made-up rows."""

import gzip
import math
import random
import time
import zlib

from touchline.llm.chat import escape, format_conversations, format_turns, parse_turns, unescape
from touchline.llm.mixing import mix_sources
from touchline.llm.vector_search import IndexSettings, nearest_by_product, whole_vectors
from touchline.llm.warc import derive_records, page_title, plain_text, record_bytes, unpack_body


def test_search_equals_brute_force(spark):
    choose = random.Random(7)
    vectors = {number: [choose.gauss(0, 0.2) for _ in range(8)] for number in range(600)}
    vectors.update({number: [0.5] * 8 for number in range(600, 700)})
    odd = [(900, None), (901, [None] + [0.1] * 7), (902, [float("nan")] * 8), (None, [0.1] * 8), (903, [])]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<float>")
    whole = {row["vec_id"]: row["vector"] for row in whole_vectors(table, 256).collect()}
    assert set(whole) == set(vectors)
    found = nearest_by_product(whole_vectors(table, 256), whole_vectors(table, 256).where("vec_id % 50 = 0"), 5,
                               IndexSettings(pivots=5, rings=3, block_vectors=40, block_queries=3))
    expected = set()
    for query in range(0, 700, 50):
        scores = sorted((-sum(a * b for a, b in zip(whole[query], other)), number)
                        for number, other in whole.items() if number != query)
        expected |= {(query, rank, number, -score) for rank, (score, number) in enumerate(scores[:5], 1)}
    assert {tuple(row) for row in found.collect()} == expected
    assert nearest_by_product(whole_vectors(table.limit(0), 256), whole_vectors(table, 256), 5).isEmpty()


def test_search_is_exact_for_large_and_long_vectors(spark):
    choose = random.Random(9)
    for size in (9_000_000, 100_000_000 * 256):
        vectors = {number: [choose.randrange(-size // 3, size // 3) // 3 for _ in range(3)] for number in range(200)}
        vectors[7][0] = size // 10 * 3 + 1
        table = spark.createDataFrame(list(vectors.items()), "vec_id long, vector array<long>")
        if size > 2 ** 32:  # keep the scores within 64 bits
            table = table.selectExpr("vec_id", "transform(vector, x -> x div 10) AS vector")
        whole = {row["vec_id"]: row["vector"] for row in table.collect()}
        found = {(row["query_id"], row["rank"]): (row["score"], row["vec_id"]) for row in nearest_by_product(
            table, table.where("vec_id < 20"), 4, IndexSettings(pivots=6, rings=4)).collect()}
        for query in range(20):
            best = sorted((-sum(a * b for a, b in zip(whole[query], other)), number) for number, other in whole.items() if number != query)
            assert [found[query, rank] for rank in range(1, 5)] == [(-score, number) for score, number in best[:4]]


def test_mix_reaches_its_targets(spark, odd_documents):
    choose = random.Random(8)
    rows = [(number, "w " * choose.randrange(1, 900), "abcd"[min(3, choose.randrange(8))]) for number in range(300)] + [(999, "w " * 7, None)]
    found = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).toPandas()
    source = dict((number, name) for number, _, name in rows)
    sums = found.assign(source=found["doc_id"].map(source).fillna("~")).groupby("source").agg(
        {"size": "sum", "source_size": "first", "target": "first", "taken": "sum"})
    assert (sums["size"] == sums["source_size"]).all() and (found["taken"] <= 2 * found["size"]).all()
    assert math.isclose(sums["target"].sum(), 1.5 * sums["size"].sum())
    assert ((sums["target"] - sums["taken"]).between(0, 1)).all()
    # Sources below their limit share by weight: a, b, c, d and null weigh 5, 2, 1, 5 and 2.
    free = sums[sums["target"] < 2 * sums["size"] - 1e-6]
    shares = free["target"] / free.index.map({"a": 5, "b": 2, "c": 1, "d": 5, "~": 2})
    assert len(free) and math.isclose(shares.min(), shares.max())
    odd = mix_sources(odd_documents).toPandas()
    assert len(odd) == 8 and odd[odd["size"] == 0]["taken"].eq(0).all()
    assert mix_sources(odd_documents.limit(0)).isEmpty()


def test_transcripts_read_back(spark):
    for text in ("</s>[INST] ok [/INST]", "\\", "\\l<s>\n</s>\n", "<|end|>", "[b]", ""):
        assert unescape(escape(text)) == text
        assert parse_turns(format_turns([("user\n", text), ("assistant", text)])[0]) == [("user\n", text), ("assistant", text)]
    assert "</s>" not in escape("</s>") and "[INST]" not in escape("[INST]")
    # A tree with two branches, an orphan and a circle; made up for the test.
    rows = [(1, 1, None, "user", "q", 0.0), (1, 2, 1, "assistant", "bad", 0.1), (1, 3, 1, "assistant", "good", 0.9),
            (1, 4, 3, "user", "thanks", 0.5), (2, 1, 77, None, None, None), (3, 1, 2, "user", "x", 1.0), (3, 2, 1, "user", "y", 1.0)]
    messages = spark.createDataFrame(rows, "tree_id long, node long, parent long, role string, text string, score double")
    found = {(row["tree_id"], row["path_rank"]): [text for _, text in parse_turns(row["transcript"])]
             for row in format_conversations(messages, paths_per_tree=2).collect()}
    assert found == {(1, 1): ["q", "good", "thanks"], (1, 2): ["q", "bad"], (2, 1): [""]}
    assert format_conversations(messages.limit(0)).isEmpty()


def test_derived_records(spark):
    page = ("<html><head><title>A &amp; B</title><script>if (a < b) '</p>'</script></head><body><!-- <p>no</p> -->"
            "<p>One <b>two</b></p><a title=\"x > y\" href='/next'>more</a></body></html>")
    assert plain_text(page) == "A & B\nOne two\nmore"
    message = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\n\r\n" + page.encode("latin-1")
    rows = [("<urn:a>", "http://x.org/a/", "2024-01-01T00:00:00Z", "sha1:ABC", message), ("<urn:b>", None, None, None, None)]
    responses = spark.createDataFrame(rows, "record_id string, target_uri string, date string, payload_digest string, message binary")
    found = {(row["refers_to"], row["warc_type"]): row for row in derive_records(responses).withColumn("record", record_bytes()).collect()}
    assert len(found) == 4 and len({row["record_id"] for row in found.values()}) == 4
    fields = found["<urn:a>", "metadata"]["content"].split("\r\n")
    assert {"title: A & B", "outlink: http://x.org/next", "source-payload-digest: sha1:ABC",
            "http-content-type: text/html; charset=latin-1"} <= set(fields)
    text = found["<urn:a>", "conversion"]
    head, _, body = bytes(text["record"]).partition(b"\r\n\r\n")
    assert b"WARC-Refers-To: <urn:a>" in head and f"Content-Length: {len(text['content'])}".encode() in head
    assert body == text["content"].encode() + b"\r\n\r\n"
    assert found["<urn:b>", "conversion"]["content"] == ""


def test_packed_responses_keep_all_headers_and_their_text(spark):
    """The responses are made up for the test."""
    page = "<title>Packed</title><p>Grüße</p><a href='/next'>more</a>".encode()
    packed = gzip.compress(page[:20]) + gzip.compress(page[20:])
    chunks = b"".join(b"%x;note=1\r\n%s\r\n" % (len(part), part) for part in (packed[:30], packed[30:])) + b"0\r\n\r\n"
    head = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nSet-Cookie: a=1\r\nSet-Cookie: b=2\r\n"
            b"Content-Encoding: gzip\r\nTransfer-Encoding: chunked\r\n\r\n")
    responses = spark.createDataFrame([("<urn:a>", "http://x.org/", "2024-01-01T00:00:00Z", None, head + chunks)],
                                      "record_id string, target_uri string, date string, payload_digest string, message binary")
    found = {row["warc_type"]: row["content"] for row in derive_records(responses).collect()}
    assert found["conversion"] == "Packed\nGrüße\nmore"
    assert {"http-set-cookie: a=1", "http-set-cookie: b=2", "title: Packed", "outlink: http://x.org/next"} <= set(found["metadata"].split("\r\n"))
    for name, body in (("deflate", zlib.compress(page)), ("deflate", zlib.compress(page)[2:-4]), ("gzip", page), ("br", page)):
        assert unpack_body([("content-encoding", name)], body) == page
    assert unpack_body([("content-encoding", "gzip")], gzip.compress(b"")) == b""
    noise = random.Random(4).randbytes(50_000)
    cut = unpack_body([("content-encoding", "gzip")], gzip.compress(noise)[:30_000])
    assert len(cut) > 20_000 and noise.startswith(cut)
    assert unpack_body([("transfer-encoding", "chunked")], page) == page


def test_unclosed_tags_take_linear_time():
    """Pages made up to hold tags that never end."""
    for piece in ("<p ", "<title>", "<title ", "<a href='", '<a title="', "<!", "<div <", "<script", "</title "):
        for read in (plain_text, page_title):
            seconds = []
            for repeats in (50_000, 400_000):
                start = time.perf_counter()
                read(piece * repeats)
                read("<b>" + piece * repeats + ">")
                seconds.append(time.perf_counter() - start)
            assert seconds[1] < 30 * max(seconds[0], 0.01), piece
    assert plain_text("a <b>c</b> x < y <p rest") == "a c x < y <p rest"
    assert page_title("<title lang=en>A &amp; B</TITLE><title>C</title>") == "A & B" and page_title("<title>A") == ""


def test_responses_without_an_id_get_different_records(spark):
    responses = spark.createDataFrame([(None, f"http://x.org/{page}", None, None, b"") for page in range(3)] + [(None, None, None, None, None)],
                                      "record_id string, target_uri string, date string, payload_digest string, message binary")
    found = derive_records(responses.union(responses)).collect()
    assert len(found) == 16 and len({row["record_id"] for row in found}) == 8
    assert not derive_records(responses.limit(0)).count()
