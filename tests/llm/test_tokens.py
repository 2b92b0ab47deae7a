"""Token ids against the tokenizer libraries, and exact round trips of the file format."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from pricelake.llm import byte_bpe, token_files

SCHEMA = "doc_id bigint, text string"
# Pieces of every kind that a split pattern tells apart.
PIECES = [
    "a", "Zebra", "don't", "I'LL", "'s", "''", "7", "2024", " ", "  ", "\n", "\t", "\r\n", "\x0b", "\x00", "\x1c", "\x7f", "\x85", " ", " ", "　", "​",
    ".", "...", "!?", "<|endoftext|>", "é", "é", "ß", "Ω", "я", "中文", "한", "😀", "👩‍💻", "½", "٣", "²", "_", "(x)", "$5", "﻿", " ", "�",
]


def odd_texts(n=400):
    """Made-up texts of pieces in random order, and odd ones."""
    rng = random.Random(0)
    return [None, "", " ", "\n\n", "word " * 3000, "x" * 3000, *("".join(rng.choices(PIECES, k=rng.randint(1, 40))) for _ in range(n))]


@pytest.mark.parametrize("high", [1, 2, 50_000, 1 << 33, 1 << 64])
def test_simple_8b_round_trip(high):
    rng = random.Random(high)
    lengths = np.array([rng.choice([0, 1, 7, 59, 60, 61, 1024]) for _ in range(40)])
    ids = np.array([rng.randrange(high) >> rng.choice([0, 0, 8, 40]) for _ in range(lengths.sum())], np.uint64)
    words, n_words = token_files.encode_ids(ids, lengths)
    assert n_words.sum() == len(words)
    assert (token_files.decode_ids(words, n_words, lengths) == ids).all()


def test_token_files_hold_the_ids_of_the_library(spark, workdir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    texts = odd_texts()
    docs = spark.createDataFrame([(3 * i, t) for i, t in enumerate(texts)][::-1], SCHEMA)
    token_files.write_token_files(docs, f"{workdir}/tokens", path)
    want, start = [], 0
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        want.append((3 * i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    got = token_files.checksums(token_files.read_token_files(spark, f"{workdir}/tokens")).collect()
    assert sorted(tuple(r) for r in got) == want


def test_bpe_ids_equal_the_library_and_decode_to_the_text(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    texts = odd_texts()
    rows = byte_bpe.encode_and_decode(spark.createDataFrame(list(enumerate(texts)), SCHEMA)).collect()
    encoding = byte_bpe.load_encoding(path)
    assert {r.doc_id: r.ids for r in rows} == {i: encoding.encode_ordinary(t or "") for i, t in enumerate(texts)}
    assert all(bytes(r.decoded) == (texts[r.doc_id] or "").encode() for r in rows)
    apart = byte_bpe.decode_documents(byte_bpe.encode_documents(spark.createDataFrame(list(enumerate(texts)), SCHEMA), path), path)
    assert sorted(apart.collect()) == sorted(rows)


def test_empty_table_and_repeated_rows(spark, workdir):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (2, None)], SCHEMA)
    assert sorted(len(r.ids) for r in byte_bpe.encode_and_decode(docs).collect()) == [0, 2, 2]
    assert byte_bpe.encode_and_decode(docs.limit(0)).count() == 0
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    for name, table in (("some", docs), ("none", docs.limit(0))):
        token_files.write_token_files(table, f"{workdir}/{name}", path)
        assert token_files.checksums(token_files.read_token_files(spark, f"{workdir}/{name}")).count() == table.count()
