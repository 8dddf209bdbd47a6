"""Token ids against the tokenizers library, over made-up texts and stored documents."""

import hashlib
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from almanac.llm import queries
from almanac.llm.byte_bpe import decode_ids, encode_texts, text_chunks
from almanac.llm.token_files import read_token_files, write_token_files
from almanac.llm.words import split_words
from almanac.session import checkpoint_root

ODD_TEXTS = [
    None, "", " ", "  \n\t x  y ", "it's we'll DON'T", "<|endoftext|>", "a<|endoftext|>b <|startoftext|>c", "é ü ß 漢字かな交じり文 emoji 👩‍👩‍👧", "x" * 30000,
    "word " * 9000, "   wide　space", "line\r\nbreak\x0b\x0c", "é combining ́mark", "123 4567 8,9.0 ... !!??", "ΑΣ ΣΑΣ İI",
    "İzmir, क़लम ﬁne Ǆ! stop. (x) it's, ª² 한글, e\u0301e. " + " ".join(f"{a}{b}{c}" for a in "xyzé" for b in "abcdefgh" for c in ("", ".", "!?", "'s", "İ")),
]


def tokenizer(name):
    return Tokenizer.from_file(queries.vocabulary(name))


def test_token_files_hold_the_library_ids(documents, spark, workdir):
    rows = [(100 - i, text) for i, text in enumerate(ODD_TEXTS)]
    write_token_files(documents(rows), queries.vocabulary("word_bpe_49k.json"), f"{workdir}/tokens", 2)
    known, start = tokenizer("word_bpe_49k.json"), 0
    found = sorted(read_token_files(spark, f"{workdir}/tokens").collect())
    assert len(found) == len(rows)
    for row, (doc_id, text) in zip(found, sorted(rows), strict=True):
        ids = [*known.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row["doc_id"], row["start"], row["n_tokens"], row["tokens"]) == (doc_id, start, len(ids), ids)
        start += len(ids)


def test_byte_tokens_equal_the_library_ids(documents):
    shared = " ".join(f"shared{i % 97} words{i % 89}" for i in range(3000))
    rows = list(enumerate([*ODD_TEXTS, shared, "before " + shared, shared + "after", shared[:9000] + " " + shared[2000:], shared]))
    by_row, texts = encode_texts(documents(rows), queries.vocabulary("byte_bpe_50k.tiktoken"))
    texts = texts.withColumn("decoded", decode_ids(texts.ids, queries.vocabulary("byte_bpe_50k.tiktoken")))
    found = {r["text_key"]: r for r in texts.collect()}
    known = tokenizer("byte_bpe_50k.json")
    assert by_row.count() == len(rows)
    for row in by_row.collect():
        text = dict(rows)[row["doc_id"]] or ""
        ids = known.encode(text, add_special_tokens=False).ids
        assert found[row["text_key"]]["ids"] == ids
        assert found[row["text_key"]]["decoded"] == known.decode(ids, skip_special_tokens=False)


def test_ids_of_texts_are_not_stored_on_the_way(documents, spark):
    # Made-up texts of random words; every other one ends in a passage that all of those share.
    rng = random.Random(5)
    words = lambda n: " ".join(f"w{rng.randrange(99999)}" for _ in range(n))
    passage = words(500)
    rows = [(i, words(2000) + i % 2 * f" {passage}") for i in range(100)]
    stored = lambda: sum(p.stat().st_size for p in Path(checkpoint_root(spark).removeprefix("file:")).rglob("*.parquet"))
    before = stored()
    _, texts = encode_texts(documents(rows), queries.vocabulary("byte_bpe_50k.tiktoken"))
    found, known = {r["doc_id"]: r["ids"] for r in texts.collect()}, tokenizer("byte_bpe_50k.json")
    assert found == {doc_id: known.encode(text, add_special_tokens=False).ids for doc_id, text in rows}
    assert stored() - before < 0.2 * sum(len(text) for _, text in rows)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_queries_digest_the_library_ids(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    texts = {r["doc_id"]: r["text"] or "" for r in queries.documents(spark, folder).collect()}
    files = {r["doc_id"]: r for r in queries.token_files(spark, folder).collect()}
    tokens = {r["doc_id"]: r for r in queries.byte_tokens(spark, folder).collect()}
    words, data, start = tokenizer("word_bpe_49k.json"), tokenizer("byte_bpe_50k.json"), 0
    assert texts.keys() == files.keys() == tokens.keys()
    for doc_id, text in sorted(texts.items()):
        ids = [*words.encode(text, add_special_tokens=False).ids, 2]
        assert files[doc_id][1:] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
        ids = data.encode(text, add_special_tokens=False).ids
        sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
        assert tuple(tokens[doc_id][c] for c in ("n_tokens", "ids_sha256", "decoded_sha256")) == (
            len(ids), sha(",".join(map(str, ids))), sha(data.decode(ids, skip_special_tokens=False)),
        )


def test_empty_tables(documents, spark, workdir):
    write_token_files(documents([]), queries.vocabulary("word_bpe_49k.json"), f"{workdir}/none", 2)
    assert read_token_files(spark, f"{workdir}/none").collect() == []
    by_row, texts = encode_texts(documents([]), queries.vocabulary("byte_bpe_50k.tiktoken"))
    assert by_row.collect() == texts.collect() == []


def test_long_words_differ_by_their_letters():
    # Two words of 1,024 letters whose sums agree modulo 2 ** 64: "abba baab ..." and its inverse.
    word = "".join("ab"[i.bit_count() % 2] for i in range(1024))
    other = word.translate(str.maketrans("ab", "ba"))
    hashes = split_words(pa.array([f"x {word} {other} y", f"{word} x {other}"])).hashes
    assert len(set(hashes.tolist())) == 4
    assert hashes[[0, 1, 2]].tolist() == hashes[[5, 4, 6]].tolist()


def test_texts_of_usual_length_share_chunks():
    # Made-up texts of about 1,700 bytes; all but the first words are the same in ten of them.
    rng, texts = random.Random(3), []
    for _ in range(20):
        passage = " ".join(f"w{rng.randrange(9999)}" for _ in range(280))
        texts += [f"text {len(texts) + i} {passage}" for i in range(10)]
    chunks = [c for own in text_chunks(pa.array(texts)) for c in own]
    assert sum(map(len, set(chunks))) < 0.6 * sum(map(len, chunks))
