"""Turns documents into fill-in-the-middle examples for training.

A text is cut at two line ends into prefix, middle and suffix, and put together again with the
middle last, so that a model learns to fill a gap from both sides. The cuts are drawn as numbers
of lines; an indexable skip list over the lines tells how many characters lie before them.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainledger.llm.frames import bounded_batches, free_name

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
LINES = r"[^\n]*\n|[^\n]+"
SKIP = 8
_MARK = re.compile("|".join(map(re.escape, (PREFIX, SUFFIX, MIDDLE))))


class UnitList:
    """An indexable skip list over the units of a text, such as its lines.

    The lowest lane has a link for each unit; each lane above skips SKIP links of the one below.
    A link carries its width in units and in characters.
    """

    def __init__(self, units: list[str]):
        self._lanes = [[(1, len(u)) for u in units]]
        while len(below := self._lanes[-1]) > SKIP:
            some = (below[i:i + SKIP] for i in range(0, len(below), SKIP))
            self._lanes.append([(sum(n for n, _ in links), sum(chars for _, chars in links)) for links in some])

    def characters_before(self, rank: int) -> int:
        """The characters of the first `rank` units: go along the top lane while its links don't pass `rank`, then down a lane, and so on."""
        at = passed = characters = 0
        for lane in reversed(self._lanes):
            at *= SKIP
            while at < len(lane) and passed + lane[at][0] <= rank:
                passed, characters, at = passed + lane[at][0], characters + lane[at][1], at + 1
        return characters


def draws(seed: int, document: str) -> list[int]:
    """Four numbers below 2^32 that depend on the seed and the document alone."""
    digest = hashlib.sha256(f"{seed}:{document}".encode()).digest()
    return [int.from_bytes(digest[i:i + 4], "big") for i in range(0, 16, 4)]


def with_middle_last(docs: DataFrame, seed: int = 7, percent: int = 100, suffix_first: int = 50, unit: str = LINES, out: str = "fim") -> DataFrame:
    """Every row of `docs` with its text turned into an example, in a struct column `out`, which replaces a column of that name.

    Fields: `text`; `form`, which is psm (prefix, suffix, middle), spm (suffix first) or plain (the
    text as it was); `n_units`; `prefix_chars` and `middle_chars`, null if plain. `percent` of the
    documents are cut, `suffix_first` percent of these take the form spm. `unit` is a pattern
    that matches the units one after another. Cuts may meet or lie at an end, so a part may be empty.

    A null or empty text stays plain and is empty, as does a text that holds one of the marks: it couldn't
    be put together again. A row's draws depend on its doc_id, so repeated rows are cut alike; without one, on its text.
    """
    bounded_batches(docs.sparkSession)
    docs, units = docs.drop(out), re.compile(unit)
    names = [*docs.columns]
    key = free_name(docs, "document")

    def example(text: str, document: str) -> tuple[str, str, int, int | None, int | None]:
        parts = units.findall(text)
        first, second, cut, order = draws(seed, document)
        if not text or cut % 100 >= percent or _MARK.search(text):
            return text, "plain", len(parts), None, None
        listed = UnitList(parts)
        start, end = sorted(listed.characters_before(x % (len(parts) + 1)) for x in (first, second))
        prefix, middle, suffix = text[:start], text[start:end], text[end:]
        if order % 100 < suffix_first:
            return f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}", "spm", len(parts), start, end - start
        return f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}", "psm", len(parts), start, end - start

    fields = T.StructType([T.StructField("text", T.StringType()), T.StructField("form", T.StringType()), *(T.StructField(c, T.LongType()) for c in ("n_units", "prefix_chars", "middle_chars"))])
    kinds = [pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64()]

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [example(t or "", d) for t, d in zip(batch.column("text").to_pylist(), batch.column(key).to_pylist())]
            columns = zip(*rows) if rows else [[]] * len(kinds)
            made = pa.StructArray.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], fields.names)
            yield pa.RecordBatch.from_arrays([*map(batch.column, names), made], [*names, out])

    keyed = docs.withColumn(key, F.coalesce(F.col("doc_id").cast("string"), F.sha2("text", 256), F.lit("")))
    return keyed.mapInArrow(turn, T.StructType([*docs.schema.fields, T.StructField(out, fields)]))


def original_text(text: Column, form: Column) -> Column:
    """The text that an example was made from."""
    # The marks occur only where the parts were joined.
    parts = F.split(text, _MARK.pattern)
    return F.when(form == "psm", F.concat(parts[1], parts[3], parts[2])).when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(text)


def fill_in_middle_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turn all documents into examples: doc_id, n (lines), form, prefix_chars, middle_chars, output_sha256 and restored_sha256, of the text rebuilt from the example."""
    made = with_middle_last(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")).select("doc_id", "fim.*")
    return made.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars", F.sha2("text", 256).alias("output_sha256"),
                       F.sha2(original_text(F.col("text"), F.col("form")), 256).alias("restored_sha256"))
