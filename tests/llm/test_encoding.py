"""Token counts and encodings against the tokenizers library; texts are made up."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from rostermill.llm.chunk_reuse import _reused, encode_documents, encode_texts, encoding_digests
from rostermill.llm.codec import Codec, codec, default_tokenizer
from rostermill.llm.token_counts import count_tokens, encode_spliced

RNG = random.Random(4)
TEXTS = [
    "", " ", "a" * 5000, " " * 5000 + "x", "<|endoftext|>" * 3 + " x <|endoftext|>", "ü¿漢字" * 900, "\n \t" * 900,
    "word " * 900 + "<|endoftext|>" + "x y\n\n  z" * 900, "don't we'll x  y" * 400,
    *("".join(RNG.choice("ab 1\n'é漢😀.<|>\t ") for _ in range(RNG.randrange(1, 700))) for _ in range(150)),
]


@pytest.fixture(scope="module")
def expected():
    library = Tokenizer.from_file(default_tokenizer())
    return [library.encode(t, add_special_tokens=False).ids for t in TEXTS]


@pytest.mark.parametrize("chunk,overlap", [(60, 8), (500, 16), (1 << 15, 256)])
def test_spliced_chunks_equal_the_whole(expected, chunk, overlap):
    for text, ids in zip(TEXTS, expected):
        pieces = []
        assert encode_spliced(codec(default_tokenizer()), text, chunk, overlap, pieces.append) == len(ids)
        assert np.concatenate(pieces).tolist() == ids


@pytest.mark.parametrize("mask", [15, 127, 1023])
def test_reused_chunks_equal_the_whole(expected, mask):
    _reused.clear()
    for _ in range(2):  # the second time from the known chunks
        assert [x.tolist() for x in encode_texts(pa.array(TEXTS), default_tokenizer(), mask)] == expected
    assert _reused[default_tokenizer()].hits > 0


def test_other_kinds_of_tokenizer_are_refused():
    with pytest.raises(ValueError):
        Codec(default_tokenizer("word_bpe_49k.json"))


def test_queries_on_odd_rows(spark, expected):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(900, None, None), (901, "a b", "x"), (901, "a b", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    counts = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in count_tokens(docs).collect()}
    digests = encoding_digests(docs).collect()
    assert len(digests) == len(rows) and counts[900] == (0, 0, False)
    found = {r.doc_id: r for r in digests}
    for i, (text, ids) in enumerate(zip(TEXTS, expected)):
        assert counts[i] == (len(text.encode()), len(ids), len(ids) > 1024)
        assert found[i].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert found[i].decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert {r.doc_id: r.ids for r in encode_documents(docs).collect()}[3] == expected[3]
    assert count_tokens(docs.limit(0)).count() == encoding_digests(docs.limit(0)).count() == 0
