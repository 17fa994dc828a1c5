"""Token operators against the tokenizer libraries, as exact round trips. All texts are made up."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest

from wardstat.llm.packing import pack, pack_documents, packed_documents, plan_sequences, sequences
from wardstat.llm.pieces import decode_documents, encode_documents, piece_round_trip
from wardstat.llm.token_files import compress, expand, read_token_files, with_corpus_start, write_token_files
from wardstat.llm.tokens import TextEncoder, load_tokenizer, tokenizer_path

TEXTS = ["The quick  brown fox,\n  and  a dog.", "", None, "héé 漢字 😀 don't", "word " * 3000, "x" * 400, " <|endoftext|> ", "a\x00b c"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, ids int")


def library_ids(name: str, end_id: int) -> dict[int, list[int]]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, end_id] for i, t in enumerate(TEXTS)}


def test_packed_pieces_hold_the_library_ids(spark, docs, scratch):
    expected, rows = library_ids("byte_bpe_50k.json", 2), pack_documents(docs).collect()
    for r in rows:
        ids = expected[r["doc_id"]][r["start"] : r["start"] + r["length"]]
        assert np.frombuffer(r["ids"], "<u4").tolist() == ids
    assert sum(r["length"] for r in rows) == sum(map(len, expected.values()))
    filled = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert filled.get(r["sequence_id"], 0) == r["offset"]
        filled[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(filled.values()) <= 1024
    docs.write.parquet(f"{scratch}/documents.parquet")
    for r in packed_documents(spark, scratch).collect():
        ids = expected[r["doc_id"]][r["start"] : r["start"] + r["length"]]
        assert zlib.crc32(np.array(ids, "<u4").tobytes()) == r["ids_crc32"]
    whole = {r["sequence_id"]: np.frombuffer(r["ids"], "<u4") for r in sequences(pack_documents(docs)).collect()}
    assert {i: len(ids) for i, ids in whole.items()} == filled
    assert all(whole[r["sequence_id"]][r["offset"] : r["offset"] + r["length"]].tobytes() == r["ids"] for r in rows)
    assert pack_documents(docs.limit(0)).collect() == []


def test_words_are_encoded_as_in_the_whole_text():
    from tokenizers import Tokenizer

    odd = ["a  b", " x", "x ", "  ", None, "it's a  test 's  x\n y", "b  c \u3000d", "▁ a▁ b ▁c", " a\u0085 b", "\n\n  z 12345 1 2", *TEXTS] * 2
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        tokenizer = Tokenizer.from_file(tokenizer_path(name))
        tokenizer.encode_special_tokens = True
        ids, ends = TextEncoder(load_tokenizer(tokenizer_path(name))).encode(pa.array(odd), 7)
        expected = [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 7] for t in odd]
        assert [ids[a:b].tolist() for a, b in zip(ends, ends[1:])] == expected


def test_parts_of_words_are_encoded_once_and_as_in_the_whole_text():
    from tokenizers import Tokenizer

    path, rng = tokenizer_path("word_bpe_49k.json"), np.random.default_rng(5)
    signs = [*"e5H(=.'\n _kÉ×÷²ßİ漢", "'s", "'S", "'ll", "\u0301", "\u0338", "\u0331", "\x01", "\x85", "\u3000"]
    odd = ["".join(rng.choice(signs, n)) for n in rng.integers(1, 14, 5000)]
    encoder, tokenizer = TextEncoder(load_tokenizer(path)), Tokenizer.from_file(path)
    ids, ends = encoder.encode(pa.array(odd))
    assert [ids[a:b].tolist() for a, b in zip(ends, ends[1:])] == [tokenizer.encode(t, add_special_tokens=False).ids for t in odd]
    encoder = TextEncoder(load_tokenizer(path))
    encoder.encode(pa.array(["one two, (one) two. one, two"]))
    assert sorted(p for p in encoder.parts.words.to_pylist() if p.isalpha()) == ["one", "two"]


def test_two_better_fitting_pieces_replace_the_smallest():
    # 6 + 3 leaves 1 free; 2 + 2 in place of 3 fill the sequence.
    assert [(r[0], r[3]) for r in plan_sequences({6: 1, 3: 1, 2: 2}, 10) if r[4] == 0] == [(6, 1), (2, 2)]


def test_pieces_longer_than_a_sequence_are_refused(spark):
    with pytest.raises(ValueError):
        pack(spark.createDataFrame([(11, 0, 0)], "length long, task int, number long"), 10)


def test_token_files_read_back_what_was_written(spark, docs, scratch):
    expected = library_ids("word_bpe_49k.json", 1)
    write_token_files(docs, scratch, tokenizer_path("word_bpe_49k.json"), 1, shard_tokens=500)
    at = 0
    for r in with_corpus_start(spark, scratch, read_token_files(spark, scratch)).orderBy("doc_id").collect():
        assert np.frombuffer(r["ids"], "<u4").tolist() == expected[r["doc_id"]] and r["start"] == at
        at += r["n_tokens"]
    assert at == sum(map(len, expected.values()))


@pytest.mark.parametrize("kinds", [1, 2, 40])
def test_grammar_compression_round_trip(kinds):
    ids = np.random.default_rng(kinds).integers(0, kinds, 20_000).astype(np.uint32)
    made = compress(ids, np.array([7, 8, 9000, 20_000]))
    assert (expand(made["symbols"], made["base"], made["rules"]) == ids).all()
    assert len(made["doc_ends"]) == 4 and len(made["symbols"]) < len(ids)


def test_pieces_equal_the_library_and_decode_to_the_text(spark, docs):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    encoded = encode_documents(docs.where("doc_id != 7"), path)
    for r in encoded.collect():
        assert np.frombuffer(r["ids"], "<i4").tolist() == model.encode(TEXTS[r["doc_id"]] or "")
    assert {r["doc_id"]: r["text"] for r in decode_documents(encoded, path).collect()} == {i: t or "" for i, t in enumerate(TEXTS) if i != 7}


def test_pieces_equal_the_library_on_joined_pieces(spark):
    import sentencepiece

    path = tokenizer_path("piece_bpe_32k.model")
    model, rng = sentencepiece.SentencePieceProcessor(model_file=path), np.random.default_rng(3)
    known = [model.id_to_piece(i).replace("▁", " ") for i in range(259, model.get_piece_size())]
    texts = ["".join(rng.choice(known, n)) for n in rng.integers(1, 30, 400)] + [" " * n + "a" + " " * (n // 2) for n in range(60)]
    rows = encode_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path).collect()
    assert all(np.frombuffer(r["ids"], "<i4").tolist() == model.encode(texts[r["doc_id"]]) for r in rows) and len(rows) == len(texts)


def test_pieces_are_encoded_without_a_shuffle(spark, docs):
    plan = encode_documents(docs, tokenizer_path("piece_bpe_32k.model"))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_piece_round_trip_keeps_every_row(spark, tmp_path):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model"))
    rows = [(1, "a\uffffb \uffff c"), (1, "another text"), (None, "no id"), (None, None), (2, ""), (3, " two  spaces "), (4, "same"), (4, "same"), (5, "y" * 70 + " end")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = [(r["doc_id"], r["n_pieces"], r["ids_crc32"], r["same_text"]) for r in piece_round_trip(spark, str(tmp_path)).collect()]
    ids = [(i, np.array(model.encode(t or ""), "<i4")) for i, t in rows]
    assert sorted(found, key=str) == sorted(((i, len(x), zlib.crc32(x.tobytes()), True) for i, x in ids), key=str)
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/none/documents.parquet")
    assert piece_round_trip(spark, f"{tmp_path}/none").collect() == []
