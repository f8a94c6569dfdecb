"""Token ids against the tiktoken library, and exact round trips."""

import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from billwise.llm.bpe import SPLIT, Transducer, decode, encode, encoder, read_ranks, stream_decode

PARTS = ["a", "e", "th", "ing", "er", "A", "aa", "é", "ñ", "0", "12", "$", "***", " ", "  ", "\n", "\t", "\r\n", "中", "😀",
         "́", "\x1c", "\xa0", "　", "'s", "'", ".", "ion", "<|endoftext|>", "\x00", "Ελλ", "ß"]


@pytest.fixture(scope="module")
def reference(vocabulary):
    return tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=Transducer(read_ranks(vocabulary)).rank, special_tokens={})


def texts(seed, n, most=40):
    rnd = random.Random(seed)
    return ["".join(rnd.choices(PARTS, k=rnd.randrange(most))) for _ in range(n)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def test_ids_match_the_library(name):
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], name))
    library = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=Transducer(ranks).rank, special_tokens={})
    code = encoder(ranks)
    many = texts(1, 4000) + ["a" * 9000, " " * 2000 + "x", "ab" * 5000, "🤷" * 500, ""]
    for text, ids in zip(many, code(many), strict=True):
        assert np.frombuffer(ids, "i4").tolist() == library.encode_ordinary(text), text[:50]
    assert code([]) == []


def test_forgetting_states_changes_nothing(vocabulary):
    ranks = read_ranks(vocabulary)
    forgetful, coder = Transducer(ranks, most=50), Transducer(ranks)
    for text in texts(2, 500, 8):
        ids = list(coder.encode(text.encode()))
        assert list(forgetful.encode(text.encode())) == list(coder.encode(text.encode(), block=3)) == ids
        assert [np.frombuffer(x, "i4").tolist() for x in forgetful.encode_all([text.encode()])] == [ids]


def test_columns_round_trip(spark, documents, vocabulary, reference):
    rows = list(enumerate([None, "", "word " * 30_000, *texts(3, 200)]))
    coded = documents(rows).withColumn("ids", encode(spark, F.col("text"), vocabulary))
    got = coded.withColumn("back", decode(spark, F.col("ids"), vocabulary, chunk=3)).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.back == (r.text or "") and r.ids == reference.encode_ordinary(r.text or "")
    assert documents([]).select(encode(spark, F.col("text"), vocabulary)).count() == 0


def test_decoding_a_stream_that_breaks_inside_characters():
    data = "aé中😀b".encode()
    assert "".join(stream_decode(data[i:i + 1] for i in range(len(data)))) == "aé中😀b"
    assert "".join(stream_decode([b"a\xe4\xb8", b"b\xff", b"\xf0\x9f"])) == "a�b��"
