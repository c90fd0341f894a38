import json
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from chainledger.llm.bpe import BytePairEncoding, byte_characters, default_tokenizer, with_decoded_text, with_token_ids
from chainledger.llm.pieces import PieceIds
from chainledger.llm.token_files import JoinedEncoder, read_documents, stored_documents, write_token_files

# Made-up texts that try the borders of words: white space of all kinds, marks, a special token.
PARTS = ["a", "b", "'s", "'ll", " the", "\n", "\t", "\r\n", "  ", "\x1c", "\x85", "\xa0", "\N{EM SPACE}", "\N{IDEOGRAPHIC SPACE}", "\N{ZERO WIDTH SPACE}", "1", "½", "é", "ß", "漢", "😀", "!", ".-", "<|endoftext|>", "aaaa"]


def odd_texts(n, seed=5):
    source = random.Random(seed)
    return ["".join(source.choices(PARTS, k=source.randrange(12))) for _ in range(n)] + ["", "x" * 5000, " " * 300, "word " * 800]


@pytest.fixture(scope="module")
def library():
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_file(default_tokenizer())


def test_ids_equal_the_tokenizers_library(library):
    with open(default_tokenizer(), encoding="utf-8") as file:
        own = BytePairEncoding(file.read())
    texts = odd_texts(2000)
    for text, ids in zip(texts, own.encode(texts)):
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids, text
    source = random.Random(1)
    for _ in range(300):  # also ids that are no whole characters
        ids = source.choices(range(50257), k=6)
        assert own.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_joined_pieces_equal_single_texts(library):
    with open(default_tokenizer(), encoding="utf-8") as file:
        encode = PieceIds(JoinedEncoder(file.read()))
    texts = odd_texts(2000, seed=6)
    for text, ids in zip(texts, encode(texts)):
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_merges_must_be_in_order():
    vocabulary = {c: i for i, c in enumerate(byte_characters())} | {"ab": 256, "abc": 257}
    with pytest.raises(ValueError):
        BytePairEncoding(json.dumps({"model": {"vocab": vocabulary, "merges": ["ab c", "a b"]}}))


def test_columns_round_trip(frame):
    df = frame([(1, "Some text", 5), (2, None, 6), (None, "", 7), (1, "Some text", 5)], "doc_id long, text string, token_ids int")
    ids = with_token_ids(df)
    assert ids.columns == ["doc_id", "text", "token_ids"]
    assert sorted((r["doc_id"] or 0, r["text"]) for r in with_decoded_text(ids).collect()) == [(0, ""), (1, "Some text"), (1, "Some text"), (2, "")]
    assert with_token_ids(frame([], "doc_id long, text string")).collect() == []


def test_token_files_hold_all_ids_in_order(frame, library, tmp_path):
    rows = [(100 - i, t) for i, t in enumerate(odd_texts(60))] + [(None, "last"), (200, None)]
    files = write_token_files(frame(rows, "doc_id long, text string"), f"{tmp_path}/tokens", length=16)
    got = {r["doc_id"]: (r["start"], r["n_tokens"], r["ids_crc32"]) for r in stored_documents(files).collect()}
    start, expected = 0, {}
    for doc, text in sorted(rows, key=lambda r: (r[0] is None, r[0])):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        expected[doc] = start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert got == expected
    listed = files.collect()
    assert sum(r["n_tokens"] for r in listed) == start and sum(len(list(read_documents(r["path"]))) for r in listed) == len(rows)


def test_no_documents_make_no_files(frame, tmp_path):
    assert stored_documents(write_token_files(frame([], "doc_id long, text string"), f"{tmp_path}/none")).collect() == []
