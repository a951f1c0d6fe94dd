"""Token files read back as what the tokenizer gives for each whole text."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from lakestrata.llm import token_files
from lakestrata.session import scratch_path

FOLDER = os.environ["TOKENIZER_DIR"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_round_trip(spark, odd_docs, name):
    path = os.path.join(FOLDER, name)
    manifest = token_files.write_token_files(odd_docs, scratch_path(spark, "tokens"), path, 2)
    got = token_files.map_token_files(manifest, "doc_id long, ids array<long>", "doc_id",
                                      lambda ids: {"ids": ids.tolist()}).collect()
    plain = Tokenizer.from_file(path)
    rows = sorted(((r.doc_id is not None, r.doc_id, r.text or "") for r in odd_docs.collect()))
    expected, start = [], 0
    for _, key, text in rows:
        ids = [*plain.encode(text, add_special_tokens=False).ids, 2]
        expected.append((key, start, len(ids), ids))
        start += len(ids)
    assert sorted((tuple(r) for r in got), key=lambda r: r[1]) == expected
    sums = {r.start: r.ids_crc32 for r in token_files.checksums(manifest).collect()}
    assert sums == {s: zlib.crc32(np.array(ids, "<u4").tobytes()) for _, s, _, ids in expected}


def test_pieces_do_not_change_ids():
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    encode, plain = token_files.Encoder(path), Tokenizer.from_file(path)
    texts = ["it's we'll", "a\nb", "a\n\nb", "a \nb", "a\n b", " a", "a ", "x  y", "1 2\n3", "", "\n", " ",
             "end<|endoftext|>more", "a\0b \0c", "ab  cd", "tab\tx y", "é  è", "...\n'Tis 'tis",
             "a, b. c.\nd,\ne", "(a), b!. c", "x., y ., z", ", a", ". ", "a,", "1, 2. \u0301, é, b", "a\1 b", "a,  b"]
    for _ in range(2):
        assert [i.tolist() for i in encode(texts)] == [
            plain.encode(t, add_special_tokens=False).ids for t in texts]


def test_no_documents(spark, no_docs):
    manifest = token_files.write_token_files(no_docs, scratch_path(spark, "tokens"),
                                             os.path.join(FOLDER, "byte_bpe_50k.json"), 2)
    assert token_files.checksums(manifest).count() == 0
