"""Tokenizer jobs against the public libraries for the same files, on words and odd characters."""

import os
import random

import numpy as np
import pytest
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import functions as F

from dimflow.llm import byte_tokens, columns, packing, token_counts
from dimflow.llm.bpe import PrefixTokens

# Invented texts: words, runs of spaces, control characters, accents apart from their letters.
PARTS = ["the ", "and", "thereon. ", "  ", "\n\t", "aaaa", "ß漢字🎉", "e\u0301", "\x1c\x85\u3000", "▁ ▁", "'s 'LL", "<|endoftext|>", "½² 12", "<s>"]


def texts(n=150, seed=5):
    draw = random.Random(seed)
    return ["", "A", *("".join(draw.choices(PARTS, k=draw.randrange(30))) for _ in range(n)), "x" * 9000, "word " * 3000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, i) for i, t in enumerate(texts())] + [(900, None, 0), (1, "A", 1)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, ids int")


def test_bytes_round_trip_and_library(docs):
    path = byte_tokens.default_vocabulary()
    tokens = byte_tokens.ByteTokens(byte_tokens.read_vocabulary(path))
    library = tiktoken.Encoding("own", pat_str=byte_tokens.SPLIT, mergeable_ranks=tokens.ids, special_tokens={})
    rows = byte_tokens.encode_column(docs, path).select("text", "ids", byte_tokens.decode(F.col("ids"), path).alias("back"), byte_tokens.decimals(F.col("ids"), path).alias("said")).collect()
    assert len(rows) == docs.count()
    for r in rows:
        want = library.encode_ordinary(r.text or "")
        assert np.frombuffer(r.ids, "<i4").tolist() == want
        assert bytes(r.back) == (r.text or "").encode() and r.said == " ".join(map(str, want))


def test_edits_give_what_a_new_encoding_gives():
    table = byte_tokens.ByteTokens(byte_tokens.read_vocabulary(byte_tokens.default_vocabulary())).table
    draw = random.Random(2)
    for text in texts(80):
        data = text.encode()[:600]
        start = draw.randrange(len(data) + 1)
        stop, new = min(len(data), start + draw.randrange(5)), draw.choice([b"", b" th", b"e"])
        edited = PrefixTokens(table, data[: len(data) // 2])
        edited.append(data[len(data) // 2 :])
        edited.replace(start, stop, new)
        assert edited.last == PrefixTokens(table, data[:start] + new + data[stop:]).last


def test_counts_equal_the_library(docs):
    path = token_counts.default_model()
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    for r in docs.select("text", token_counts.token_count(F.col("text"), path).alias("n")).collect():
        assert r.n == len(library.encode(r.text or "")), r.text


def test_sequences_are_full_and_hold_every_token_once(docs):
    path = packing.default_tokenizer()
    library = tokenizers.Tokenizer.from_file(path)
    pieces = packing.pack(docs.repartition(3), path, length=64)
    whole = {r.sequence_id: len(r.ids) // 4 for r in packing.sequences(pieces).collect()}
    assert sorted(whole) == list(range(len(whole))) and {whole[i] for i in range(len(whole) - 1)} == {64}
    found = {}
    for r in sorted(pieces.collect(), key=lambda r: (r.doc_id, r.sequence_id)):
        assert len(r.ids) == 4 * r.length and 0 <= r.offset < 64
        found.setdefault(r.doc_id, []).append(bytes(r.ids))
    for r in docs.where("doc_id <> 1").collect():
        want = [*library.encode(r.text or "", add_special_tokens=False).ids, 1]
        assert np.frombuffer(b"".join(found[r.doc_id]), "<u4").tolist() == want
    assert packing.pack(docs.limit(0), path).count() == 0
    assert os.path.exists(path)


def test_word_ids_do_not_depend_on_what_is_remembered():
    with open(packing.default_tokenizer(), "rb") as f:
        words = packing.WordIds(f.read())
    words.known.most = 5  # so that the memory starts anew again and again
    texts = ["Don't stop, stop. İstanbul Über über", "", "stop a\x0bb naïve <|endoftext|> x1. ., 中文", "one two three four five six seven one"]
    for part in (texts, texts[::-1], texts[:1]):
        want = [words.tokenizer.encode(t, add_special_tokens=False).ids for t in part]
        assert [list(memoryview(x).cast("I")) for x in words.encode(part)] == want


def test_cutting_frees_what_tokenizing_has_kept():
    columns.kept(dict)
    assert list(packing.cut(iter([]), 8)) == []
    assert not columns._kept
