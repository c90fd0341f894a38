import hashlib
import random
from fractions import Fraction

import pytest

from chainledger.llm.word_runs import runs_of, with_word_runs, without_repeats, word_run_digests


def all_runs(words):
    """Every run, by comparing all words at each distance."""
    found = {}
    for period in range(len(words) - 1, 0, -1):
        start = None
        for i in range(len(words) - period + 1):
            if i < len(words) - period and words[i] == words[i + period]:
                start = i if start is None else start
            elif start is not None:
                if i - start + period >= max(24, 3 * period):
                    found[start, i - start + period] = period
                start = None
    return sorted((start, length, period) for (start, length), period in found.items())


def repeating(source, letters):
    """Words with runs of many periods, some within others and some broken by one word."""
    words = []
    while len(words) < source.randrange(20, 500):
        part = [b"%d" % source.randrange(letters) for _ in range(source.randrange(1, 60))]
        if source.random() < 0.3:
            part = part * source.randrange(2, 4) + part[:source.randrange(len(part))]
        words += part * source.randrange(1, 6) + part[:source.randrange(len(part) + 1)]
        if source.random() < 0.3:
            words[source.randrange(len(words))] = b"x"
    return words


@pytest.mark.parametrize("letters", [1, 2, 3, 50, 5000])
def test_runs_equal_brute_force(letters):
    source = random.Random(letters)
    texts = [[], [b"a"], [b"a"] * 23, [b"a"] * 24, *(repeating(source, letters) for _ in range(40))]
    got = runs_of(texts)
    assert [sorted(map(tuple, r.tolist())) for r in got] == [all_runs(t) for t in texts]
    for text, runs in zip(texts, got):
        dropped = {i for start, length, period in runs.tolist() for i in range(start + period, start + length)}
        assert without_repeats(text, runs) == [w for i, w in enumerate(text) if i not in dropped]


def test_long_periods():
    source = random.Random(3)
    part = [b"%d" % source.randrange(10 ** 6) for _ in range(7001)]
    text = [b"start", *part, *part, *part, b"end"]
    assert runs_of([text, part, text[2:]])[0].tolist() == [[1, 21003, 7001]]
    assert [len(r) for r in runs_of([part, text[2:]])] == [0, 0]


def test_digests_and_odd_rows(frame):
    source = random.Random(5)
    rows = [(i, " \t\n"[i % 3].join(w.decode() for w in repeating(source, 4)), "x") for i in range(30)]
    rows += [(None, None, "x"), (None, "a " * 30, "x"), (40, "", None), (40, " \n ", None), (1, "é" + " é" * 40, "y"), (41, "a a " * 30, "y")]
    df = frame(rows, "doc_id long, text string, runs string")
    assert with_word_runs(df).columns == ["doc_id", "text", "runs", "collapsed"] and with_word_runs(df.limit(0)).collect() == []
    want = []
    for doc, text, _ in rows:
        words = (text or "").encode().split()
        runs = sorted(all_runs(words), key=lambda r: (r[0], r[2]))
        most = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=None)
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
        kept = b" ".join(w for i, w in enumerate(words) if i not in dropped)
        want.append((doc, len(runs), *(most or (None,) * 3), most and 1000 * most[1] // most[2], hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(kept).hexdigest()))
    assert sorted(map(str, (tuple(r) for r in word_run_digests(df).collect()))) == sorted(map(str, want))
