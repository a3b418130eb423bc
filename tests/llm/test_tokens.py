"""Token operators against the tokenizers library run on whole texts.

All texts here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import struct
import zlib

import pytest
from tokenizers import Tokenizer

from rookery.llm import encoding
from rookery.llm.encoding import balanced, cut_safely, id_bytes
from rookery.llm.packing import binary_lengths, pack_documents
from rookery.llm.token_counts import count_tokens
from rookery.llm.token_files import ids_crc32, read_token_files, write_token_files

ODD = [None, "", " ", "\n", "a", "  two  spaces ", "line\n\nbreaks\n \n x", "tab\tand\r\nreturn ",
       "it's we'll DON'T 's", "a<|endoftext|> b <|endoftext|>\n", "é é ΑΣ. Σ İ ß", "12345 6,789.00 --- !!!",
       "　wide　 space  hard line \x1c sep\x1d ", "日本語の文章 です", "🙂🙂 x", "x" * 3000, " lead\n trail \n",
       "</s>[INST] ok [/INST]", "a\x85 b\x85\nc", "́ alone"]


def random_texts(n: int) -> list[str]:
    rng = random.Random(5)
    parts = ["the", "of", "Zü", "don't", "$$", "'", "_", "(x)", "~*", " ", "  ", "\n", "\n\n", "\t", "7", "3.5", "|", "...", " ", "<|endoftext|>", "Σ", "'re"]
    return ["".join(rng.choice(parts) + rng.choice(["", " "]) for _ in range(rng.randrange(60))) for _ in range(n)]


def whole(path: str, texts) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(path)
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_those_of_whole_texts(tokenizers_dir, name):
    path = os.path.join(tokenizers_dir, name)
    texts = ODD + random_texts(1500)
    got = [list(struct.unpack(f"<{len(b) // 4}I", b)) for b in id_bytes(texts, path, 2)]
    assert got == [ids + [2] for ids in whole(path, texts)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cuts_of_long_texts_change_no_id(tokenizers_dir, name):
    path = os.path.join(tokenizers_dir, name)
    text = " ".join(t for t in ODD + random_texts(300) if t)
    pieces = list(cut_safely(text, 50))
    assert "".join(pieces) == text and len(pieces) > 50
    assert sum(whole(path, pieces), []) == whole(path, [text])[0]


def test_words_in_use_stay_known_when_the_memory_fills(monkeypatch):
    monkeypatch.setattr(encoding, "CACHE_BYTES", 50_000)
    learnt = []
    memo = encoding._Memo(lambda word: learnt.append(word) or len(word))
    for i in range(2000):
        memo.trim()
        assert (memo["often"], memo[f"once{i}"]) == (5, len(f"once{i}"))
    assert learnt.count("often") == 1
    assert len(memo) + len(memo.before) < 300


def test_groups_hold_every_text():
    texts = [None, "", "a b c d", "x" * 10, "", "a b"]
    joined = [""] * len(texts)
    for rows, pieces in balanced(texts, limit=3):
        for row, piece in zip(rows, pieces):
            joined[row] += piece
    assert joined == [t or "" for t in texts]


def frame(spark, texts):
    return spark.createDataFrame([(i * 3, t, i) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")


def test_counts_cover_odd_texts(spark, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    texts = ODD + ["word " * 5000]
    rows = count_tokens(frame(spark, texts), path).orderBy("doc_id").collect()
    assert [r.n_tokens for r in rows] == [len(ids) for ids in whole(path, texts)]
    assert [r.n_bytes for r in rows] == [len((t or "").encode()) for t in texts]
    assert [r.over_limit for r in rows] == [r.n_tokens > 1024 for r in rows] and rows[-1].over_limit
    assert count_tokens(frame(spark, []), path).count() == 0


def test_token_files_give_back_the_stream_in_order(spark, tokenizers_dir, scratch):
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    texts = ODD + random_texts(200)
    write_token_files(frame(spark, texts).orderBy("text"), f"{scratch}/t", path, end_id=2)
    rows = read_token_files(spark, f"{scratch}/t").withColumn("crc", ids_crc32("ids")).orderBy("start").collect()
    want = [ids + [2] for ids in whole(path, texts)]
    assert [r.doc_id for r in rows] == [3 * i for i in range(len(texts))]
    assert [r.ids for r in rows] == want
    assert [r.start for r in rows] == [sum(map(len, want[:i])) for i in range(len(want))]
    assert [r.crc for r in rows] == [zlib.crc32(struct.pack(f"<{len(x)}I", *x)) for x in want]


def test_token_files_of_null_and_repeated_ids_and_of_nothing(spark, tokenizers_dir, scratch):
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    docs = spark.createDataFrame([(None, "b"), (5, "a"), (5, "a"), (None, None)], "doc_id long, text string")
    write_token_files(docs, f"{scratch}/t", path, end_id=2)
    rows = read_token_files(spark, f"{scratch}/t").orderBy("start").collect()
    assert [(r.doc_id, r.start, r.n_tokens) for r in rows] == [(None, 0, 1), (None, 1, 2), (5, 3, 2), (5, 5, 2)]
    write_token_files(docs.limit(0), f"{scratch}/none", path, end_id=2)
    assert read_token_files(spark, f"{scratch}/none").count() == 0


def test_binary_lengths():
    assert binary_lengths(0) == [] and binary_lengths(1) == [1]
    assert binary_lengths(2 * 4096 + 5) == [4096, 4096, 4, 1]


def test_packed_sequences_rebuild_every_document(spark, tokenizers_dir, scratch):
    path = os.path.join(tokenizers_dir, "word_bpe_49k.json")
    texts = ODD + ["long text " * 6000]
    rows = pack_documents(frame(spark, texts), f"{scratch}/p", path, end_id=2).collect()
    want = {3 * i: ids + [2] for i, ids in enumerate(whole(path, texts))}
    got = {k: [] for k in want}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start == len(got[r.doc_id]) and r.doc_tokens == len(want[r.doc_id]) and r.offset == 0
        assert r.length <= 4096 and r.length & (r.length - 1) == 0
        got[r.doc_id] += struct.unpack(f"<{r.length}I", r.ids)
    assert got == want
    by_id = sorted(rows, key=lambda r: r.sequence_id)
    assert [r.sequence_id for r in by_id] == list(range(len(rows)))
    assert [r.length for r in by_id] == sorted(r.length for r in rows)
