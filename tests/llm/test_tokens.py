"""Token files and byte-level BPE against the tokenizer libraries, and round trips."""

import base64
import os
import random
import string
import tempfile
import zlib
from types import SimpleNamespace

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from cellmeter.llm import byte_bpe
from cellmeter.llm.token_files import ROWS_PER_CALL, _encoder, pack, read_documents, unpack, write_tokens
from tests.llm.conftest import TEXTS

FOLDER = os.environ["TOKENIZER_DIR"]


def test_any_run_of_packed_ids_can_be_read():
    numbers = np.random.default_rng(0)
    for width in (1, 3, 8, 13, 16, 17, 32):
        for n in (0, 1, 8, 9, 1000):
            ids = numbers.integers(0, 2**width, n, dtype=np.uint64)
            packed = pack(ids, width)
            assert len(packed) == -(-n * width // 8)
            for start in (0, n // 3, n):
                assert (unpack(packed, width, start, n) == ids[start:]).all()


def test_the_tokenizer_gets_few_texts_at_a_time(monkeypatch):
    file, sizes = f"{FOLDER}/byte_bpe_50k.json", []
    inner = Tokenizer.from_file(file)

    def encode(texts, **options):
        sizes.append(len(texts))
        return inner.encode_batch_fast(texts, **options)

    watched = SimpleNamespace(encode_batch_fast=encode, get_vocab=inner.get_vocab, get_vocab_size=inner.get_vocab_size)
    monkeypatch.setenv("TOKENIZERS_PARALLELISM", "true")
    monkeypatch.setattr("tokenizers.Tokenizer", SimpleNamespace(from_file=lambda _: watched))
    words = [f" w{i}" for i in range(50_000)]
    assert _encoder.__wrapped__(file)[0]._encode(words) == [
        np.array(e.ids, "<u4").tobytes() for e in inner.encode_batch(words, add_special_tokens=False)]
    assert max(sizes) <= ROWS_PER_CALL and os.environ["TOKENIZERS_PARALLELISM"] == "false"


def test_token_files_hold_what_the_library_returns(spark, docs, none, scratch_root):
    file = f"{FOLDER}/byte_bpe_50k.json"
    tokenizer, at = Tokenizer.from_file(file), 0
    tokenizer.encode_special_tokens = True
    path = tempfile.mkdtemp(prefix="run-", dir=scratch_root)
    write_tokens(docs, f"{path}/tokens", file, 2, block_ids=50)
    found = {r.doc_id: r for r in read_documents(spark.read.parquet(f"{path}/tokens")).collect()}
    for i, text in enumerate(TEXTS):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert found[i][1:] == (at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())), text
        at += len(ids)
    write_tokens(none, f"{path}/none", file, 2)
    assert read_documents(spark.read.parquet(f"{path}/none")).count() == 0


def test_merges_equal_the_library_and_decode_to_the_text(docs, none):
    file = f"{FOLDER}/byte_bpe_50k.tiktoken"
    with open(file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    library = tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = byte_bpe.round_trip(docs, file).collect()
    assert sorted(rows) == sorted(byte_bpe.decode(byte_bpe.encode(docs, file), file).collect())
    for row in rows:
        text = TEXTS[row.doc_id] or ""
        assert row.ids == library.encode_ordinary(text)
        assert bytes(row.bytes) == text.encode()
    assert byte_bpe.decode(byte_bpe.encode(none, file), file).count() == 0


def test_long_pieces_equal_the_library(spark):
    draw = random.Random(3)
    # made-up data without blanks, as encoded files on web pages have it
    texts = ["".join(draw.choices(alphabet, k=n)) for alphabet, n in
             [(string.ascii_letters, 200_000), (string.ascii_lowercase, 3_000), ("a", 5_000), ("ab", 2_000), ("é", 700)]]
    path = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, special_tokens={},
                                mergeable_ranks={token: i for i, token in enumerate(byte_bpe.read_ranks(path))})
    found = byte_bpe.encode(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path)
    assert {r.doc_id: r.ids for r in found.collect()} == {i: library.encode_ordinary(t) for i, t in enumerate(texts)}
