"""Finds passages of a benchmark in documents, also slightly edited ones.

Texts are compared by their letters and digits alone, in lower case. If a document holds an item
with at most e edits, both share at least n + 1 - q - q * e of the item's q-grams, and these
lie within e diagonals of each other (a diagonal being the distance between the two positions).
So shared q-grams are counted in overlapping bands of diagonals; only bands that reach this
count are aligned, by edit distance within the band.

Documents also quote items in part, or lose some of their lines. So longer items are looked for
in overlapping parts as well; neighbouring parts that are found are joined to one passage.

Short items have too few q-grams for that. They are looked for as they are, as whole words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainledger.llm.frames import bounded_batches, byte_slices, byte_texts, free_name, text_key

Q = 8
#: Edits allowed in each letter of an item.
EDIT_RATE = 0.08
#: Items with fewer letters and digits also turn up in ordinary text; they are found without edits only.
MIN_LETTERS = 24
#: From here on come scripts whose words aren't set apart: each character may begin or end one.
_IDEOGRAPHS = 0x2E80
#: Letters and digits in a part of an item, and between the starts of two parts. The last part ends with the item.
PART, STEP = 60, 30
#: Benchmark characters compared in one pass over the documents.
BLOCK_CHARS = 2_000_000
_SLICE_BYTES, _WINDOW = 4 << 20, 1 << 20
_K = np.uint64(0x9E3779B97F4A7C15)
_FILTER_BITS = 21


@cache
def _letters() -> np.ndarray:
    """For each UTF-16 unit, its letter in lower case or its digit; 0 for all else."""
    return np.array([ord(c.lower()[0]) if c.isalnum() else 0 for c in map(chr, range(1 << 16))], np.uint16)


def _units(text: bytes) -> bytes:
    return text.decode("utf-8", "replace").encode("utf-16-le")


def _codes(units: np.ndarray) -> np.ndarray:
    """The letter or digit of each unit, else 0. Rare ideographs, in planes 2 and 3, are two units, both kept."""
    codes = _letters()[units]
    second = np.flatnonzero((units[1:] >> 10 == 0x37) & (units[:-1] >> 6 >= 0x361) & (units[:-1] >> 10 == 0x36)) + 1
    codes[second], codes[second - 1] = units[second], units[second - 1]
    return codes


def letters(text: bytes) -> np.ndarray:
    """The letters and digits of a text."""
    codes = _codes(np.frombuffer(_units(text), np.uint16))
    return codes[codes > 0]


def grams(codes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the Q codes from each position on, built from halves."""
    if len(codes) < Q:
        return np.empty(0, np.uint64)
    h, size = codes.astype(np.uint64), 1
    while size < Q:
        h, size = h[:-size] * np.uint64(pow(int(_K), size, 1 << 64)) + h[size:], 2 * size
    return h


def _cell(h: np.ndarray) -> np.ndarray:
    return (h * _K) >> np.uint64(64 - _FILTER_BITS)


def align(item: np.ndarray, text: np.ndarray, width: int) -> tuple[int, int]:
    """Fewest edits that turn `item` into a part of `text` starting at one of its first `width` positions, and where that part ends.

    Row i holds the edits for the first i codes of the item, by diagonal; only `width` of them are kept.
    """
    far = len(item) + len(text)
    padded = np.concatenate([text, np.zeros(max(0, len(item) + width - len(text)), text.dtype)])
    steps, row = np.arange(width), np.where(np.arange(width) <= len(text), 0, far)
    for i, code in enumerate(item):
        new = np.minimum(row + (padded[i:i + width] != code), np.append(row[1:], far) + 1)
        row = np.minimum.accumulate(new - steps) + steps
        row[max(0, len(text) - i):] = far
    best = int(row.argmin())
    return int(row[best]), len(item) + best


@dataclass
class BenchmarkIndex:
    """The q-grams of a block of benchmark items, sorted. Parts of items follow the whole ones, as items of their own."""

    names: list
    items: list[np.ndarray]
    whole: np.ndarray  # for each item itself, for each part the item it is of
    offset: np.ndarray  # and where in that it starts
    hashes: np.ndarray
    item: np.ndarray
    position: np.ndarray
    edits: np.ndarray  # for each item the edits allowed
    least: np.ndarray  # and the shared q-grams these leave
    filter: np.ndarray
    short: dict[int, dict[bytes, list]]  # names of the short items, by their size and letters

    @classmethod
    def of(cls, names: list, texts: list[bytes], edit_rate: float) -> BenchmarkIndex:
        found, short = [], {}
        for name, x in zip(names, map(letters, texts)):
            if len(x) >= MIN_LETTERS:
                found.append((name, x))
            elif len(x):
                short.setdefault(len(x), {}).setdefault(x.tobytes(), []).append(name)
        parts = [(i, start) for i, (_, x) in enumerate(found) if len(x) > PART for start in (*range(0, len(x) - PART, STEP), len(x) - PART)]
        items = [x for _, x in found] + [found[i][1][start:start + PART] for i, start in parts]
        whole, offset = np.array([*((i, 0) for i in range(len(found))), *parts], int).reshape(-1, 2).T
        size = np.array([len(x) for x in items], int)
        each = [grams(x) for x in items]
        hashes = np.concatenate([np.empty(0, np.uint64), *each])
        order = np.argsort(hashes, kind="stable")
        marked = np.zeros(1 << _FILTER_BITS, bool)
        marked[_cell(hashes)] = True
        edits = np.minimum((size * edit_rate).astype(int), (size - Q) // Q)
        position = np.concatenate([np.empty(0, int), *(np.arange(len(x)) for x in each)])
        return cls([n for n, _ in found], items, whole, offset, hashes[order], np.repeat(np.arange(len(items)), [len(x) for x in each])[order], position[order], edits, size + 1 - Q - Q * edits, marked, short)

    def shared(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Item and diagonal of each q-gram that `codes` share with an item."""
        items, diagonals = [], []
        for start in range(0, len(codes), _WINDOW):
            h = grams(codes[start:start + _WINDOW + Q - 1])
            at = np.flatnonzero(self.filter[_cell(h)])
            low, high = np.searchsorted(self.hashes, h[at], "left"), np.searchsorted(self.hashes, h[at], "right")
            n = high - low
            entry = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
            items.append(self.item[entry])
            diagonals.append(np.repeat(at + start, n) - self.position[entry])
        return np.concatenate(items), np.concatenate(diagonals)

    def short_passages(self, codes: np.ndarray, there: np.ndarray, borders: np.ndarray) -> Iterator[tuple[int, object, int, int, int]]:
        """Short items among the letters `codes` at `there`, as whole words: number of the text, item, start and end, no edits."""
        border = np.ones(len(codes) + 1, bool)
        border[1:-1] = (np.diff(there) > 1) | (codes[1:] >= _IDEOGRAPHS) | (codes[:-1] >= _IDEOGRAPHS)
        border[borders] = True
        weights = np.cumprod(np.full(MIN_LETTERS, _K))
        for size, names in self.short.items():
            wanted = [(np.frombuffer(x, codes.dtype) * weights[:size]).sum() for x in names]
            at = np.flatnonzero(border[:-size] & border[size:])
            keys = np.zeros(len(at), np.uint64)
            for i in range(size):
                keys += codes[at + i] * weights[i]
            for start in at[np.isin(keys, np.array(wanted, np.uint64))].tolist():
                doc = int(np.searchsorted(borders, start, "right")) - 1
                if start + size <= borders[doc + 1]:
                    yield from ((doc, name, start, start + size, 0) for name in names.get(codes[start:start + size].tobytes(), ()))

    def find(self, texts: list[bytes]) -> list[tuple[int, object, int, int, int]]:
        """Passages of items in texts: number of the text, item, start and end in code points, edits."""
        units = [_units(t) for t in texts]
        offsets = np.cumsum([0, *(len(u) // 2 for u in units)])
        all_units = np.frombuffer(b"".join(units), np.uint16)
        codes = _codes(all_units)
        there = np.flatnonzero(codes)
        codes, borders = codes[there], np.searchsorted(there, offsets)
        rows = [*self.short_passages(codes, there, borders), *self.long_passages(codes, borders)]
        return [(doc, name, *(self._points(all_units[offsets[doc]:x]) for x in (there[start], there[end - 1] + 1)), edits) for doc, name, start, end, edits in rows]

    def long_passages(self, codes: np.ndarray, borders: np.ndarray) -> list[tuple[int, object, int, int, int]]:
        """Longer items and parts of them among the letters of texts that begin at `borders`: number of the text, item, start, end, edits."""
        if len(codes) < Q or not self.items:
            return []
        item, diagonal = self.shared(codes)
        width = 2 * self.edits + 1
        band = diagonal // width[item]
        # Bands of two widths, each overlapping the next by one, hold any stretch of one width whole.
        key, count = np.unique(np.concatenate([item * (1 << 40) + band, item * (1 << 40) + band - 1]) + (1 << 39), return_counts=True)
        item, band = key >> 40, (key & ((1 << 40) - 1)) - (1 << 39)
        found = set()
        for i, b in zip(*(x[count >= self.least[item]] for x in (item, band))):
            e, w, code = int(self.edits[i]), int(width[i]), self.items[i]
            low, high = b * w - e, (b + 2) * w + len(code) + e
            first, last = np.searchsorted(borders, [max(low, 0), high], "right") - 1
            for doc in range(first, min(last, len(borders) - 2) + 1):
                start, stop = max(low, borders[doc]), min(high, borders[doc + 1])
                if stop - start < len(code) - e:
                    continue
                # Blanks before the text stand for letters of the item that it lacks there.
                blank = np.zeros(e, codes.dtype)
                edits, end = align(code, np.concatenate([blank, codes[start:stop]]), 2 * w + 3 * e + 1)
                if edits > e:
                    continue
                end = min(start + end - e, stop)
                _, length = align(code[::-1], np.concatenate([blank, codes[start:end][::-1]]), 2 * e + 1)
                found.add((doc, i, edits, max(start, end + e - length), end))
        passages: dict[tuple[int, int], list[tuple[int, int, int]]] = {}
        # Neighbouring bands may align one passage in two ways: the one with fewer edits counts.
        for doc, i, edits, start, end in sorted(found):
            own = passages.setdefault((doc, i), [])
            if not any(start < e and s < end for s, e, _ in own):
                own.append((start, end, edits))
        parts: dict[tuple[int, int], list[tuple[int, int, int, int]]] = {}
        for (doc, i), own in passages.items():
            if i >= len(self.names):
                of = int(self.whole[i])
                entire = passages.get((doc, of), [])
                parts.setdefault((doc, of), []).extend((s, e, int(self.offset[i]), n) for s, e, n in own if not any(s < y and x < e for x, y, _ in entire))
        rows = [(doc, i, *passage) for (doc, i), own in passages.items() if i < len(self.names) for passage in own]
        rows += [(doc, i, *passage) for (doc, i), own in parts.items() for passage in self._joined(self.items[i], codes, own)]
        return [(doc, self.names[i], start, end, edits) for doc, i, start, end, edits in sorted(rows)]

    @staticmethod
    def _joined(item: np.ndarray, codes: np.ndarray, parts: list[tuple[int, int, int, int]]) -> Iterator[tuple[int, int, int]]:
        """Passages, as start, end and edits, from parts of one item, as start, end, offset in the item and edits: those that go on in text and item are one."""
        runs: list[list[int]] = []
        for start, end, offset, edits in sorted(parts):
            for run in runs:
                # Both shift by the same distance, up to the edits between.
                if start < run[1] and abs((start - run[0]) - (offset - run[2])) <= run[4] + edits:
                    run[1], run[3], run[4] = max(run[1], end), max(run[3], offset + PART), run[4] + edits
                    break
            else:
                runs.append([start, end, offset, offset + PART, edits])
        for start, end, first, last, most in runs:
            # Parts overlap, so their edits may count twice.
            text = np.concatenate([np.zeros(most, codes.dtype), codes[start:end]])
            yield start, end, min(most, align(item[first:last], text, 2 * most + 1)[0])

    @staticmethod
    def _points(units: np.ndarray) -> int:
        """Code points in UTF-16 units: a pair of surrogates is one."""
        return len(units) - int(((units >= 0xD800) & (units < 0xDC00)).sum())


def _blocks(benchmark: DataFrame, edit_rate: float, short_items: bool) -> Iterator[BenchmarkIndex]:
    """The benchmark in parts of about BLOCK_CHARS, each small enough to send to every task."""
    items = benchmark.select("item_id", "text").where("text is not null").distinct()
    parts = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).orderBy("item_id", "text").toArrow()
        index = BenchmarkIndex.of(rows.column("item_id").to_pylist(), byte_texts(rows.column("text").combine_chunks()), edit_rate)
        yield index if short_items else replace(index, short={})


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, edit_rate: float = EDIT_RATE, short_items: bool = True) -> DataFrame:
    """Every passage of `docs` that is an item of `benchmark`, or a long part of one, up to `edit_rate` edits a letter: doc_id, item_id, start, end, edits.

    Parts are long enough if they hold the first or last PART letters and digits of the item, or
    any PART + STEP in a row; `start` and `end` then enclose the parts compared, and what is left
    of a quote beyond them is less than STEP. `start` and `end` count code points of the text. Only doc_id and text, and item_id and text,
    are read. Null or empty texts hold nothing; documents without an id are found under a null
    id; repeated rows are found as often as they occur; an item whose text repeats under other
    ids is found under each. Items of fewer than MIN_LETTERS letters and digits are found where
    these follow each other without edits, from the beginning of a word to the end of one, unless
    `short_items` is off. Items without letters and digits are nowhere.
    """
    bounded_batches(docs.sparkSession)
    item_type = benchmark.schema["item_id"].dataType.simpleString()
    texts, found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), None
    for index in _blocks(benchmark, edit_rate, short_items):

        def search(batches: Iterator[pa.RecordBatch], index: BenchmarkIndex = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids, texts = batch.column("doc_id").to_pylist(), byte_texts(batch.column("text"))
                for low, high in byte_slices(texts, _SLICE_BYTES):
                    if rows := [(ids[low + i], *rest) for i, *rest in index.find(texts[low:high])]:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), None, pa.int32(), pa.int32(), pa.int32()))], ["doc_id", "item_id", "start", "end", "edits"])

        part = texts.mapInArrow(search, f"doc_id long, item_id {item_type}, start int, end int, edits int")
        found = part if found is None else found.unionByName(part)
    return found


def without_benchmark_documents(docs: DataFrame, benchmark: DataFrame, edit_rate: float = EDIT_RATE) -> DataFrame:
    """The rows of `docs` whose document holds no passage of `benchmark`, all columns as they are. A row without an id is judged by its own text.

    An item of fewer than MIN_LETTERS letters and digits, such as "Yes" or "In which year?", costs
    no document its place: ordinary text says the same.
    """
    doc = free_name(docs, "doc")
    keyed = docs.select(text_key().alias("doc_id"), "text")
    gone = benchmark_passages(keyed, benchmark, edit_rate, short_items=False).select(F.col("doc_id").alias(doc)).distinct()
    return docs.withColumn(doc, text_key()).join(gone.hint("shuffle_hash"), doc, "left_anti").drop(doc)


def leaked_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of the benchmark in all documents."""
    return benchmark_passages(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
