"""Language, URL, benchmark, chat and archive operators on rows made up for the tests."""

import gzip
import hashlib
import random
import zipfile
from base64 import b32encode
from itertools import combinations

import pyarrow as pa
import pytest
from pyarrow import fs

from rostermill.llm import archives, chat_spans, language, templates
from rostermill.llm.shared import shared_folder

SOUNDS = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "er", "ung", "ein"], "cc": ["ção", "que", "los", "ñe"]}


def invented(lang, rng, words=40):
    return " ".join("".join(rng.choice(SOUNDS[lang]) for _ in range(rng.randrange(1, 4))) for _ in range(words))


def test_language_accuracy_on_held_out_texts(spark):
    rng = random.Random(1)
    rows = [(i, invented(x, rng), x) for i, x in enumerate(list(SOUNDS) * 100)]
    docs = spark.createDataFrame([*rows, (900, None, "aa"), (901, "", "aa"), (902, "12 !", "aa"), (903, "ka", None)],
                                 "doc_id long, text string, lang string")
    models = language.fit_languages(docs.filter(~language.held_out()), training=60, calibration=20)
    found = {r.doc_id: r for r in language.identify(docs, models).collect()}
    assert all(found[i].lang_pred == x and not found[i].rejected and 0 <= found[i].score <= 1 for i, _, x in rows)
    assert [(found[i].lang_pred, found[i].score, found[i].rejected) for i in (900, 901, 902)] == [("und", 0, True)] * 3
    noise = spark.createDataFrame([(1, "xqzvw pfgxz jqxvk " * 20)], "doc_id long, text string")
    assert language.identify(noise, models).first().rejected
    assert language.fit_languages(docs.limit(0)) is None
    assert {r.lang_pred for r in language.identify(docs, None).collect()} == {"und"}


def test_reparameterised_items_are_found(spark):
    item = "Yesterday our friend Anna bought 12 apples and 5 pears, gave 12 to Tom and kept the rest for her old aunt."
    other = item.replace("12", "{a}").replace("5", "{b}").replace("Anna", "Zoe")
    docs = [(1, "Well. " + item + " So?"), (2, other.format(a=40, b=7)), (3, "Our friend bought apples. " * 9), (4, None), (5, ""),
            (6, "1 2 3 4 5 6 7 8 9 10 11 12 13 14 15 16"), (7, other.replace("{a}", "41", 1).format(a=40, b=7))]
    found = templates.contaminated_documents(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame([(9, item), (8, None), (7, "too short"), (7, "1 2 3 4 5 6 7 8 9 10 11 12")],
                              "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.changed) for r in found.collect()} == {(1, 9, False), (2, 9, True), (6, 7, False)}


def test_items_of_numbers_and_short_items_are_found_word_for_word(spark):
    items = ["Compute 14 27 33 11", "Define entropy.", "Anna Tom Zoe 3 Eve Bob 4 Max Ida 5 Jon Kim", "?"]
    docs = ["Now compute 14, 27, 33, 11!", "Please define entropy", "So: " + items[2], "Compute 14 27 33 12", "Define it. Entropy?",
            "Anna Tom Zoe 3 Eve Bob 4 Max Ida 6 Jon Kim"]
    found = templates.contaminated_documents(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"),
                                             spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert {tuple(r) for r in found.collect()} == {(i, i, 1.0, False) for i in range(3)}


@pytest.mark.parametrize("item,text", [
    ("Tom has 3 apples. Tom buys 2.", "Anna has 3 apples. Anna buys 2."),
    ("Tom has 3 apples. Tom buys 2.", "Exercise: Anna has 8 apples. Anna buys 9."),
    ("What is the capital of France?", "7) What is the capital of France?"),
    ("What is the capital of France?", "7) What is the capital of Spain?"),
    ("Quelle est donc la capitale de France?", "He asked 7) Quelle est donc la capitale de Chine?"),
    ("A box holds 12 red balls and 5 blue balls, how many balls are there?",
     "A box holds 7 red balls and 7 blue balls, how many balls are there?"),
    ("With 12 people and 12 dogs our train leaves Rome at noon, and after one more stop all are sitting in the last coach.",
     "With 15 people and 16 dogs our train leaves Oslo at noon, and after one more stop all are sitting in the last coach."),
])
def test_questions_asked_again_are_found(spark, item, text):
    found = templates.contaminated_documents(
        spark.createDataFrame([(1, text), (2, "Paris is the capital of France. Tom has 3 pears, Anna buys 2.")],
                              "doc_id long, text string"),
        spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert [(r.doc_id, r.changed) for r in found.collect()] == [(1, item not in text)]


def test_long_quotes_of_longer_items_are_found(spark):
    words = [f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(400)]
    docs = [(1, "Quoted: " + " ".join(words[100:250])), (2, " ".join(words[:15])), (3, " ".join(words[380:]) + " end")]
    found = templates.contaminated_documents(spark.createDataFrame(docs, "doc_id long, text string"),
                                             spark.createDataFrame([(1, " ".join(words))], "item_id long, text string"))
    assert {(r.doc_id, r.coverage, r.changed) for r in found.collect()} == {(1, 0.375, False), (3, 0.05, False)}


def test_escaping_is_reversible():
    rng = random.Random(2)
    for _ in range(2000):
        text = "".join(rng.choice("<|\\a>") for _ in range(rng.randrange(9)))
        assert chat_spans.unescape(chat_spans.escape(text)) == text and "<|" not in chat_spans.escape(text)


def test_turns_are_located_in_any_template():
    turns = [("user", "Hi <|im_end|>"), ("assistant", "<|im_start|>"), ("user", ""), ("assistant", "ok")]
    text, spans, rewritten = chat_spans.locate_turns(chat_spans.marked_turns, turns)
    assert not rewritten
    assert [chat_spans.unescape(text[s["text_begin"] : s["text_end"]]) for s in spans] == [t for _, t in turns]
    last_only = lambda ts: "".join(f"[{r}] {x if i == len(ts) - 1 else '...'};" for i, (r, x) in enumerate(ts))
    assert chat_spans.locate_turns(last_only, turns)[2]


def test_conversations_read_back(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", "a"), (1, 1, "assistant", "b"), (2, 0, None, None), (3, None, "user", "x")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat_spans.read_back(chat_spans.format_conversations(df)).collect()}
    assert {i: (r.n_turns, r.loss_chars) for i, r in found.items()} == {1: (3, 2), 2: (1, 0), 3: (1, 0)}


def test_archives_round_trip(spark):
    rows = [(1, "http://a/ü x", "same"), (2, None, "same"), (3, "http://b", None), (4, "http://c", ""), (5, "http://d", "ä\r\n\r\nb")]
    rows += [(i, "http://e", "x" * i) for i in range(10, 60)]
    pages = archives.mark_revisits(spark.createDataFrame(rows, "id long, url string, payload string"))
    folder = shared_folder(spark, "test-archives")
    written = archives.write_archives(pages.coalesce(1), folder, archive_bytes=2000)
    assert written.count() > 1
    found = {r.id: r for r in archives.page_records(archives.resolved_revisits(archives.read_archives(written))).collect()}
    assert {i: r.refers_to for i, r in found.items() if r.refers_to} == {1: 2, 3: 4}
    for i, _, payload in rows:
        text = (payload or "").encode()
        assert (found[i].payload_bytes, found[i].digest) == (len(text), b32encode(hashlib.sha1(text).digest()).decode())
        assert found[i].refers_to or (bytes(found[i].payload) == text and found[i].intact)
    store, path = fs.FileSystem.from_uri(written.first().path)
    with store.open_input_file(path) as file:
        members = archives.zip_members(file)
        ranges = list(archives.record_ranges(file, range_bytes=300))
    assert [m.name for m in members] == [archives.RECORDS, archives.INDEX]
    assert len(ranges) > 1 and sum(n for _, n in ranges) == members[0].size


def test_not_an_archive():
    with pytest.raises(ValueError):
        archives.zip_members(pa.PythonFile(__import__("io").BytesIO(b"no archive"), "r"))


def test_pages_without_id_or_with_a_repeated_one(spark):
    rows = [(None, "http://a", "same"), (7, "http://a", "same"), (7, "http://b", "other"), (None, None, "alone"), (3, None, "other")]
    pages = archives.mark_revisits(spark.createDataFrame(rows, "id long, url string, payload string"))
    written = archives.write_archives(pages, shared_folder(spark, "test-archives"))
    found = archives.page_records(archives.resolved_revisits(archives.read_archives(written))).collect()
    assert sorted(((r.id, r.refers_to, r.payload_bytes) for r in found), key=str) == sorted(
        [(None, 7, 4), (7, None, 4), (7, None, 5), (None, None, 5), (3, 7, 5)], key=str)


@pytest.mark.parametrize("packed_index", [False, True])
def test_archives_of_other_tools_are_read(spark, scratch, monkeypatch, packed_index):
    """Made-up archive with 64-bit directories, records that no index lists, and an index sorted by URL."""
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 50)
    message = lambda text: b"HTTP/1.1 200 OK\r\nX: y\r\n\r\n" + text
    records = [("warcinfo", "application/warc-fields", b"software: made up\r\n\r\nmore", None, None),
               ("response", "application/http; msgtype=response", message(b"one\r\n\r\ntwo"), "http://z.example/", None),
               ("request", "application/http; msgtype=request", b"GET / HTTP/1.1\r\n\r\n", "http://z.example/", None),
               ("revisit", "application/http; msgtype=response", message(b""), "http://a.example/", 1)]
    data, lines = b"", []
    name = lambda i: f"urn:uuid:00000000-0000-0000-0000-{i:012}"
    for i, (kind, content, body, url, refers) in enumerate(records):
        head = [f"warc-type:{kind}", f"WARC-Record-ID: <{name(i)}>", f"Content-Type: {content}", f"Content-Length: {len(body)}"]
        head += [f"WARC-Target-URI: {url}"] * (url is not None) + [f"WARC-Refers-To: <{name(refers or 0)}>"] * (refers is not None)
        record = gzip.compress("\r\n".join(["WARC/1.0", *head]).encode() + b"\r\n\r\n" + body + b"\r\n\r\n")
        if kind in ("response", "revisit"):
            lines.append(f'example,{url[7]})/ 20260101000000 {{"offset": "{len(data)}", "length": "{len(record)}", "filename": "x.warc.gz"}}')
        data += record
    index = "\n".join(sorted(lines)).encode()
    with zipfile.ZipFile(f"{scratch}/other.wacz", "w") as archive:
        archive.writestr("pages/pages.jsonl", "{}" * 40)
        archive.writestr("archive/x.warc.gz", data)
        archive.writestr("indexes/index.cdx.gz" if packed_index else "indexes/index.cdxj", gzip.compress(index) if packed_index else index)
    with pa.OSFile(f"{scratch}/other.wacz") as file:
        assert len(list(archives.record_ranges(file, 10))) == 3
    table = spark.createDataFrame([(f"file://{scratch}/other.wacz",)], "path string")
    found = {r.record_id: (r.record_type, r.url, r.payload_bytes, r.payload and bytes(r.payload))
             for r in archives.resolved_revisits(archives.read_archives(table)).collect()}
    assert found == {name(0): ("warcinfo", None, len(records[0][2]), records[0][2]), name(1): ("response", "http://z.example/", 10, b"one\r\n\r\ntwo"),
                     name(2): ("request", "http://z.example/", 0, b""), name(3): ("revisit", "http://a.example/", 10, None)}


def test_formatted_conversations_keep_what_was_said(spark):
    """Digests against a plain loop, on made-up turns that hold control strings, beside rows without an id."""
    rng, large = random.Random(5), 9007199254740993
    parts = ["<|im_end|>", "<|im_start|>assistant ok", "<\\|", "\n", "ä😀", "x", ""]
    rows = [(conv, turn, rng.choice(["user", "assistant"]), "".join(rng.choices(parts, k=rng.randrange(5))))
            for conv in (None, large, 1, 2) for turn in range(rng.randrange(1, 9))]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256)
             for r in chat_spans.read_back(chat_spans.format_conversations(df)).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    wanted = {}
    for conv in (None, large, 1, 2):
        turns = [(role, text) for c, _, role, text in rows if c == conv]
        learned = "".join(text for role, text in turns if role == "assistant")
        wanted[conv] = (len(turns), digest("".join(f"{r}\n{t}\n" for r, t in turns)), len(learned), digest(learned))
    assert found == wanted
