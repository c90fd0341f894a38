import random

import numpy as np

from chainledger.llm import near_dedup
from chainledger.llm.components import connected_components
from chainledger.llm.near_dedup import near_duplicates, registers, estimate, without_near_duplicates


def brute_force(texts, words, threshold=80):
    sets = {}
    for i, t in texts.items():
        w = t.lower().split()
        sets[i] = {tuple(w[j:j + words]) for j in range(max(1, len(w) - words + 1))} if w else set()
    part = {i: i for i in texts}
    for a in sorted(sets):
        for b in sorted(sets):
            both = len(sets[a] & sets[b])
            if a < b and both and both * 100 >= threshold * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((part[a], part[b]))
                part = {k: low if v == high else v for k, v in part.items()}
    return {i: (len(sets[i]), part[i]) for i in texts}


def family(source, size, changes):
    """Copies of one made-up text, each with some words changed."""
    base = [f"word{i}" for i in range(150)]
    for _ in range(size):
        copy = list(base)
        for _ in range(source.randrange(changes)):
            copy[source.randrange(150)] = f"new{source.randrange(10 ** 6)}"
        yield " ".join(copy)


def check(frame, texts, words=4):
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(frame(list(texts.items()), "doc_id long, text string"), words).collect()}
    assert got == brute_force(texts, words)


def test_groups_match_brute_force(frame, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_ITEMS", 2000)  # several blocks for the family
    source = random.Random(4)
    texts = [*family(source, 70, 9), "", "  \n", "one two", "ONE two", "one two three", "a b c d", "a b c d", "a b c d e"]
    texts += [" ".join(source.choices("abcdefgh", k=30)) for _ in range(30)]
    source.shuffle(texts)
    check(frame, dict(enumerate(texts)))


def test_small_sets_at_the_threshold(frame):
    words = "a b c d e f g h i j k l m n".split()
    check(frame, {i: " ".join(words[:i]) for i in range(14)})


def test_one_row_of_each_group_stays(frame):
    rows = [(2, "p q r s t u", 1), (1, "p q r s t u", 2), (None, "p q r s t u", 3), (None, "other words are in this", 4), (5, None, 5), (6, "", 6), (6, "", 6)]
    kept = without_near_duplicates(frame(rows, "doc_id long, text string, doc int")).collect()
    assert sorted(r["doc"] for r in kept) == [2, 4, 5, 6, 6]
    assert without_near_duplicates(frame([], "doc_id long, text string")).collect() == []


def test_rows_without_an_id_are_documents_of_their_own(frame):
    a, b = (" ".join(f"{c}{i}" for i in range(40)) for c in "ab")
    rows = [(3, a, 1), (None, a + " end", 2), (8, b, 3), (None, b + " end", 4), (None, "some other words that nobody else has", 5), (None, None, 6), (None, " ", 7), (None, " ", 8)]
    rows += [(None, "the same words in two rows", 9), (None, "the same words in two rows", 9), (None, "THE same words in two rows", 9)]
    docs = frame(rows, "doc_id long, text string, doc int")
    assert sorted(r["doc"] for r in without_near_duplicates(docs).collect()) == [1, 3, 5, 6, 7, 8, 9]
    groups = sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in near_duplicates(docs).collect())
    assert groups == [(0, 0)] * 7 + [(0, 3), (0, 8), (3, 3), (8, 8)]


def test_estimates_follow_the_similarity():
    source = np.random.default_rng(3)
    for share in (0.5, 0.8, 0.95):
        items = source.integers(0, 2 ** 63, 4000, dtype=np.uint64)
        own = int(4000 * (1 - share) / (1 + share))
        a, b = items[own:], np.concatenate([items[2 * own:], source.integers(0, 2 ** 63, own, dtype=np.uint64)])
        true = len(np.intersect1d(a, b)) / len(np.union1d(a, b))
        assert abs(estimate(registers(a)[None], registers(b)[None], np.array([len(a)]), np.array([len(b)]))[0] - true) < 0.15


def test_components_of_long_paths_and_stars(frame):
    edges = [(i, i + 1) for i in range(100, 130)] + [(500, i) for i in range(501, 560)] + [(7, 7), (None, 3), (3, 2), (2, 3)]
    got = {tuple(r) for r in connected_components(frame(edges, "a long, b long")).collect()}
    assert got == {(i, 100) for i in range(101, 131)} | {(i, 500) for i in range(501, 560)} | {(3, 2)}
