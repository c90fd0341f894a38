"""Stretches of text that repeat with a period, found by minimizers at many scales.

A run is a stretch of words with smallest period q, so that words q apart are equal, that is at
least 3 q and at least 24 words long and that no neighbouring word extends. Runs may overlap.

Periods up to SHORT are found by comparing each word with the one q words on. Longer ones are
looked for scale by scale: a scale takes all stretches of g words and keeps those with the smallest
hash of a window. Within a run of a period between the last scale's g and this one's, the same
ones are kept in each period, and no other stretch between them is equal. So each such run
shows as two equal neighbours q apart, from which it is extended to both sides. Every run of
every period is found; what the neighbours suggest is always checked word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainledger.llm.frames import bounded_batches, byte_slices, byte_texts

SHORT = 8
PERIODS = 3
WORDS = 24
#: Bytes of text whose words are laid out side by side.
TOGETHER = 4 << 20
_RUNS = T.ArrayType(T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")]))


def _shortest(period: int) -> int:
    """The fewest words of a run with this period."""
    return max(WORDS, PERIODS * period)


def _joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A hash of each pair of hashes."""
    x = a * np.uint64(0x9E3779B97F4A7C15) + b
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    return x


def _extremes(x: np.ndarray, window: int, of: np.ufunc) -> np.ndarray:
    """The least or greatest of each `window` neighbours, by joining windows half as long."""
    size = 1
    while 2 * size <= window:
        x, size = of(x[size:], x[:-size]), 2 * size
    rest = window - size
    return of(x[rest:], x[:-rest]) if rest else x


def _minimizers(x: np.ndarray, window: int) -> np.ndarray:
    """The positions of values that are the least of some `window` neighbours."""
    least = _extremes(x, window, np.minimum)
    edge = np.zeros(window - 1, x.dtype)
    return np.flatnonzero(_extremes(np.concatenate([edge, least, edge]), window, np.maximum) == x)


def _equal_stretch(words: np.ndarray, at: int, lag: int) -> tuple[int, int]:
    """The longest [start, end) around `at` in which each word equals the one `lag` on."""
    start, end, step = at, at, 64
    while True:
        part = words[end:end + step]
        part = part[:max(0, len(words) - lag - end)]
        differs = np.flatnonzero(part != words[end + lag:end + lag + len(part)])
        if len(differs) or not len(part):
            end += int(differs[0]) if len(differs) else 0
            break
        end, step = end + len(part), 2 * step
    step = 64
    while start:
        low = max(0, start - step)
        differs = np.flatnonzero(words[low:start] != words[low + lag:start + lag])
        if len(differs):
            start = low + int(differs[-1]) + 1
            break
        start, step = low, 2 * step
    return start, end


def _short_runs(words: np.ndarray) -> Iterator[tuple[int, int, int]]:
    for period in range(1, min(SHORT, len(words) - 1) + 1):
        breaks = np.concatenate([[-1], np.flatnonzero(words[period:] != words[:-period]), [len(words) - period]])
        equal = np.diff(breaks) - 1
        for i in np.flatnonzero(equal + period >= _shortest(period)):
            yield int(breaks[i]) + 1, int(equal[i]) + period, period


def _long_runs(words: np.ndarray, reach: list[tuple[int, int]]) -> Iterator[tuple[int, int, int]]:
    """`reach` gives, for texts from the longest on, their number of words and where they end."""
    below, names, size = SHORT, words, 1
    while True:
        stretch = below + below // 2
        end = max((stop for n, stop in reach if n >= _shortest(below + 1)), default=0)
        if not end:
            return
        names = names[:end - size + 1]
        while 2 * size <= stretch:
            names, size = _joined(names[:-size], names[size:]), 2 * size
        # A stretch is told by its first and last 2^k words, which overlap.
        rest = stretch - size
        hashes = _joined(names[:end - stretch + 1], names[rest:end - size + 1])
        kept = _minimizers(hashes, 2 * (below + 1) - stretch + 1)
        order = np.argsort(hashes[kept], kind="stable")
        places, values = kept[order], hashes[kept][order]
        lags = np.diff(places)
        seeds = np.flatnonzero((values[1:] == values[:-1]) & (lags > below) & (lags <= stretch))
        done: dict[int, int] = {}
        for at, lag in sorted(zip(places[seeds].tolist(), lags[seeds].tolist())):
            if at < done.get(lag, 0):
                continue  # within the stretch extended last
            first, last = _equal_stretch(words, at, lag)
            done[lag] = last
            if last - first + lag >= _shortest(lag):
                yield first, last - first + lag, lag
        below = stretch


def runs_of(texts: list[list[bytes]]) -> list[np.ndarray]:
    """The runs of each text, given as its words: rows of start, length and period, by start, then period."""
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    # Texts lie side by side, each closed by a number of its own, so that no run spans two.
    parts, reach, end = [], [], 0
    for i in order:
        parts += [np.fromiter(map(hash, texts[i]), np.int64, len(texts[i])), np.array([i])]
        end += len(texts[i]) + 1
        reach.append((len(texts[i]), end))
    words = np.concatenate([*parts, np.empty(0, np.int64)]).view(np.uint64)
    found: dict[tuple[int, int], int] = {}
    for start, length, period in (*_short_runs(words), *_long_runs(words, reach)):
        # A stretch with period q also has the periods 2 q, 3 q and so on.
        found[start, length] = min(period, found.get((start, length), period))
    rows = np.array(sorted((start, period, length) for (start, length), period in found.items()), np.int64).reshape(-1, 3)[:, [0, 2, 1]]
    out, ends = [np.empty((0, 3), np.int64)] * len(texts), np.array([stop for _, stop in reach], np.int64)
    owner = np.searchsorted(ends, rows[:, 0], "right")
    for k in np.unique(owner):
        out[order[k]] = rows[owner == k] - [ends[k] - 1 - reach[k][0], 0, 0]
    return out


def without_repeats(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words that no run holds after its first period."""
    if not len(runs):
        return words
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]


def with_word_runs(docs: DataFrame, runs: str = "runs", collapsed: str = "collapsed") -> DataFrame:
    """Every row of `docs` with the runs of its text and the text without their repeats.

    Column `runs` is a list of (start, length, period) in words from 0, by start, then period.
    Column `collapsed` has the words that no run holds after its first period, joined by single
    spaces. Both replace columns of these names. Words are what ASCII white space separates; a
    null or blank text has no runs and collapses to an empty one. Rows are treated one by one, so
    repeated rows and missing ids change nothing.
    """
    bounded_batches(docs.sparkSession)
    docs = docs.drop(runs, collapsed)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, found, kept = byte_texts(batch.column("text")), [], []
            for start, end in byte_slices(texts, TOGETHER):
                words = [t.split() for t in texts[start:end]]
                some = runs_of(words)
                found += some
                kept += [b" ".join(without_repeats(w, r)).decode() for w, r in zip(words, some)]
            rows = np.concatenate([np.empty((0, 3), np.int64), *found])
            structs = pa.StructArray.from_arrays([pa.array(rows[:, i]) for i in range(3)], ["start", "length", "period"])
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, found)]), pa.int32()), structs)
            yield pa.RecordBatch.from_arrays([*batch.columns, lists, pa.array(kept, pa.string())], [*batch.schema.names, runs, collapsed])

    return docs.mapInArrow(find, T.StructType([*docs.schema.fields, T.StructField(runs, _RUNS), T.StructField(collapsed, T.StringType())]))


def word_run_digests(docs: DataFrame) -> DataFrame:
    """For each document: n_runs, the run with the most periods (start, length, period, exponent_milli), and digests.

    exponent_milli is 1000 times length by period, rounded down. Among equals the first run counts,
    then that with the shortest period; without a run the four are null. runs_sha256 is that of
    all runs as lines `start,length,period`, collapsed_sha256 that of the text without repeats.
    """
    found = with_word_runs(docs.select("doc_id", "text")).drop("text")
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))

    def more_periods(a, b):
        order = b["length"] * a["period"] - a["length"] * b["period"]
        return F.when(order != 0, F.signum(order)).when(a["start"] != b["start"], F.signum(a["start"] - b["start"])).otherwise(F.signum(a["period"] - b["period"])).cast("int")

    most = F.get(F.array_sort("runs", more_periods), F.lit(0))
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), most.alias("most"), F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")).select(
        "doc_id", "n_runs", "most.start", "most.length", "most.period", F.expr("1000 * most.length div most.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
