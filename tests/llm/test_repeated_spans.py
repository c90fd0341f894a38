import os
import random

import numpy as np

from chainledger.llm import repeated_spans
from chainledger.llm.repeated_spans import without_repeated_spans
from chainledger.llm.suffixes import common_prefixes, suffix_array


def test_suffixes_are_in_order():
    source = np.random.default_rng(0)
    for _ in range(400):
        text = np.append(source.integers(1, source.integers(2, 6), source.integers(0, 40)), 0).astype(np.uint16)
        order = sorted(range(len(text)), key=lambda i: text[i:].tolist())
        assert suffix_array(text).tolist() == order
        common = [len(os.path.commonprefix([text[a:].tolist(), text[b:].tolist()])) for a, b in zip(order, order[1:])]
        assert common_prefixes(text, np.array(order)).tolist() == common


def brute_force(texts, length):
    places = {}
    for i, text in enumerate(texts):
        for at in range(len(text) - length + 1):
            places.setdefault(text[at:at + length], []).append((i, at))
    covered = [[False] * len(t) for t in texts]
    for spots in places.values():
        for i, at in spots if len(spots) > 1 else ():
            covered[i][at:at + length] = [True] * length
    return [bytes(b for b, c in zip(t, own) if not c) for t, own in zip(texts, covered)]


def made_up_texts():
    source = random.Random(2)
    passage = "".join(source.choices("abcdefghij ", k=400))
    texts = ["".join(source.choices("klmnopqrst é", k=source.randrange(300))) for _ in range(40)]
    for i in range(0, 40, 2):  # parts of one passage within other text
        start = source.randrange(250)
        texts[i] += passage[start:start + source.randrange(30, 150)] + texts[i][:20]
    return texts + ["ab" * 200, "x" * 300, texts[1], texts[1], passage + passage, "", "short"]


def check(frame, texts):
    out = without_repeated_spans(frame(list(enumerate(texts)), "doc_id long, text string"), length=60).collect()
    assert [bytes(r["text"]) for r in sorted(out)] == brute_force([t.encode() for t in texts], 60)


def test_repeats_match_brute_force(frame):
    check(frame, made_up_texts())


def test_crowded_anchors_match_brute_force(frame, monkeypatch):
    monkeypatch.setattr(repeated_spans, "SHARD_CUTTINGS", 1)
    check(frame, made_up_texts())


def test_nulls_and_repeated_rows(frame):
    one, two = "".join(random.Random(3).choices("abcdefgh", k=250)), "".join(random.Random(4).choices("abcdefgh", k=250))
    rows = [(1, one, "a"), (1, one, "a"), (2, None, "b"), (None, two, "c"), (3, two, "d")]
    out = without_repeated_spans(frame(rows, "doc_id long, text string, doc string"))
    assert sorted((r["doc"], None if r["text"] is None else len(r["text"])) for r in out.collect()) == [("a", 250), ("a", 250), ("b", None), ("c", 0), ("d", 0)]
    assert without_repeated_spans(frame([], "doc_id long, text string")).collect() == []
