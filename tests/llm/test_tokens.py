"""Token ids, token files and packing against the tokenizer's own output."""

from __future__ import annotations

import tracemalloc
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wonlens.llm import packing, token_files
from wonlens.llm.batches import text_slices
from wonlens.llm.queries import tokenizer_file
from wonlens.llm.tokens import REMEMBERED_WORDS, TextEncoder, little_endian, text_encoder
from wonlens.session import new_output_dir


def plain_ids(rows, end):
    encoder = Tokenizer.from_file(tokenizer_file())
    return [(r[0], encoder.encode(r[1] or "", add_special_tokens=False).ids + [end]) for r in rows]


@settings(max_examples=300, deadline=None)
@given(st.text(st.one_of(st.sampled_from("abÉßΣİ's.,!<|12 \ń 서"), st.characters(codec="utf-8")), max_size=40))
def test_remembered_words_give_the_same_ids(text):
    encoder = text_encoder(tokenizer_file())
    assert encoder(text.encode()) == little_endian(encoder.tokenizer.encode(text, add_special_tokens=False).ids)


def test_special_token_text_is_encoded_as_the_library_does():
    encoder = text_encoder(tokenizer_file())
    for text in ("a <|endoftext|> b", "a <|ENDOFTEXT|> b"):
        assert encoder(text.encode()) == little_endian(encoder.tokenizer.encode(text, add_special_tokens=False).ids)


def test_documents_come_back_from_token_files(spark, odd, odd_rows, tokenizer):
    path = new_output_dir(spark, "tokens")
    token_files.write_token_files(odd, path, tokenizer, end_id=1, length=64, tokens_per_file=2000)
    got = token_files.document_index(spark, path).orderBy("start").collect()
    want = sorted(plain_ids(odd_rows, 1), key=lambda r: r[0])
    assert [r["doc_id"] for r in got] == [i for i, _ in want]
    assert [r["n_tokens"] for r in got] == [len(ids) for _, ids in want]
    assert [r["start"] for r in got] == list(np.cumsum([0, *(len(ids) for _, ids in want)])[:-1])
    assert [r["ids_crc32"] for r in got] == [zlib.crc32(little_endian(ids)) for _, ids in want]


def test_sequences_are_slices_of_the_file():
    stream = token_files.to_stream([(4, np.arange(5, dtype="uint16")), (None, np.arange(6, dtype="uint16"))], 4, {"part": "0", "number": "0"})
    buffer = pa.py_buffer(stream)
    batch = next(pa.ipc.open_stream(buffer))
    third = batch.column("ids")[2].values.to_numpy()
    assert list(third) == [3, 4, 5, 0] and buffer.address <= third.ctypes.data < buffer.address + buffer.size
    assert batch.column("filled")[2].as_py() == [True, True, True, False]
    assert [(i, list(ids)) for i, ids in token_files.from_stream(buffer)] == [(4, [0, 1, 2, 3, 4]), (None, [0, 1, 2, 3, 4, 5])]


def test_packed_pieces_fill_sequences_without_gaps(odd, odd_rows, tokenizer):
    pieces = packing.token_pieces(odd, tokenizer, end_id=0, capacity=100).checkpoint()
    packed = packing.pack(pieces, 100)
    rows = packed.collect()
    want = [(i, a // 100, a, little_endian(ids[a : a + 100])) for i, ids in plain_ids(odd_rows, 0) for a in range(0, len(ids), 100)]
    assert sorted((r["doc_id"], r["piece"], r["start"], bytes(r["ids"])) for r in rows) == sorted(want)
    places = defaultdict(list)
    for r in rows:
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    for inside in places.values():
        ends = np.cumsum([length for _, length in sorted(inside)])
        assert [offset for offset, _ in sorted(inside)] == [0, *ends[:-1]] and ends[-1] <= 100
    assert len(places) <= 1.05 * sum(r["length"] for r in rows) / 100 + 1
    joined = {r["sequence_id"]: bytes(r["ids"]) for r in packing.sequences(packed).collect()}
    by_place = {(r["sequence_id"], r["offset"]): bytes(r["ids"]) for r in rows}
    assert all(joined[s] == b"".join(by_place[s, o] for o, _ in sorted(inside)) for s, inside in places.items())


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(1, 60), st.integers(1, 50), min_size=1))
def test_every_piece_has_one_place_in_the_plan(counts):
    runs = sorted(packing.plan_packing(counts, 60))
    used = defaultdict(int)
    for (length, first, sequence, offset), after in zip(runs, [*runs[1:], None]):
        last = after[1] if after and after[0] == length else counts[length]
        for k in range(last - first):
            used[sequence + k] += length
            assert offset + length <= 60
    assert max(used.values()) <= 60 and sum(used.values()) == sum(length * n for length, n in counts.items())


def test_an_empty_table_packs_to_nothing(none, tokenizer):
    assert packing.pack(packing.token_pieces(none, tokenizer, 0, 100), 100).count() == 0


def test_texts_without_spaces_are_not_remembered(tokenizer):
    encoder = TextEncoder(tokenizer)
    first = encoder("서울".encode() * 1000)
    tracemalloc.start()
    for i in range(300):
        encoder(("서울" * 1000 + str(i)).encode())
    kept = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert kept < 1e6 and first == encoder("서울".encode() * 1000)


def test_words_met_early_stay_when_the_memory_is_full(tokenizer):
    words = TextEncoder(tokenizer).words
    ids = words[b"often"]
    words.update((b"%d" % n, b"") for n in range(REMEMBERED_WORDS))  # made-up words that fill the memory
    assert words[b"seldom"] and len(words) == REMEMBERED_WORDS // 2 + 1
    assert dict.get(words, b"often") == ids


def test_slices_are_bounded_by_bytes():
    texts = ["a" * n for n in (10, 5000, 10, 10, 900, 900)] + [None, ""]
    batch = pa.record_batch([pa.array(range(8)), pa.array(texts)], ["doc_id", "text"])
    parts = list(text_slices([batch], most=1000))
    assert pa.Table.from_batches(parts).to_pylist() == batch.to_pylist()
    assert all(sum(len(t or "") for t in p.column(1).to_pylist()[1:]) < 1000 for p in parts) and len(parts) > 2
    assert list(text_slices([batch.slice(0, 0)])) == []
