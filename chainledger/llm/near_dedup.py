"""Near-duplicate documents: shared word shingles, found through HyperMinHash registers.

Each document's set of shingles is dealt into buckets by hash. A bucket keeps the smallest
hash only, as its count of leading zeros and ten bits of what follows: two bytes instead of
eight. Documents that agree in all registers of a band are candidates. Their agreement over all
registers, less the agreement that shortened hashes have by chance, estimates the similarity;
pairs that can reach the threshold are verified on the full sets.

With 32 bands of 5 registers, a pair at the threshold of 0.8 shares no band once in 300,000
times. Equal sets are joined first and compared as one. In a band that many documents share,
each is first compared with one member only. Those still apart from the largest part that this
makes are then counted against all of that part and each other, by an index of the shingles in
blocks of bounded size. So no link is given up for speed, and no list of all pairs is made.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainledger.llm.components import connected_components
from chainledger.llm.frames import bounded_batches, byte_texts, free_name, kept, remembered, text_key, written

BANDS, ROWS = 32, 5
REGISTERS = BANDS * ROWS
MANTISSA = 10
#: Six times the estimate's standard error at a similarity of 0.8.
SLACK = 0.2
#: Shingles in a block of documents that are compared with others in one place.
BLOCK_ITEMS = 1_000_000
#: Documents go to all blocks of a group once this takes no more copies of each, on average.
MOST_COPIES = 4
MEMO_WORDS = 400_000
_ODD = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)
# For each register the order in which it looks for a filled one to copy when its bucket is empty.
_ORDERS = np.random.default_rng(1).permuted(np.tile(np.arange(REGISTERS), (REGISTERS, 1)), axis=1)


class WordHashes(dict):
    """64-bit hashes of words, remembered."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > MEMO_WORDS:
            self.clear()
        self[word] = h = xxhash.xxh3_64_intdigest(word)
        return h


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * _ODD[1]
    x = (x ^ (x >> np.uint64(27))) * _ODD[2]
    return x ^ (x >> np.uint64(31))


def shingles(text: bytes, size: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of `size` words; of the whole sequence where there are fewer words."""
    words = text.lower().split()
    w = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    if not len(w):
        return w
    size = min(size, len(w))
    total = np.full(len(w) - size + 1, size, np.uint64)
    for i in range(size):
        total = total * _ODD[0] + w[i:len(w) - size + 1 + i]
    return np.unique(_mix(total))


def registers(items: np.ndarray) -> np.ndarray:
    """The compressed minimum of each bucket; an empty bucket copies another, the same for equal sets."""
    low = np.full(REGISTERS, np.iinfo(np.uint64).max, np.uint64)
    np.minimum.at(low, ((items >> np.uint64(32)) * np.uint64(REGISTERS)) >> np.uint64(32), _mix(items + _ODD[0]) >> np.uint64(11))
    full = low != np.iinfo(np.uint64).max
    orders = _ORDERS[~full]
    low[~full] = low[orders[np.arange(len(orders)), full[orders].argmax(1)]]
    part, bits = np.frexp(low.astype(np.float64))
    return ((53 - bits) * (1 << MANTISSA) + ((2 * part - 1).clip(0) * (1 << MANTISSA)).astype(np.int64)).astype(np.uint16)


def bands(signatures: np.ndarray) -> np.ndarray:
    """A 64-bit key for each band of each row of registers; keys of different bands differ."""
    key = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (len(signatures), BANDS))
    for i in range(ROWS):
        key = _mix(key * _ODD[0] + signatures[:, i::ROWS])
    return key


def estimate(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Similarity of sets from their registers, corrected for registers of different minima that agree by chance.

    Two minima of sets of m and n items fall into one cell of relative width 2^-MANTISSA with a
    probability of about 0.72 * 2^-MANTISSA * m * n / (m + n)^2.
    """
    chance = 0.7213 / (1 << MANTISSA) * size_a * size_b / (size_a + size_b) ** 2.0
    return ((a == b).mean(1) - chance) / (1 - chance)


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """For each row of `docs`: doc, whether that is an id (`named`), n_shingles, a 128-bit hash of the set in two longs, and the registers (null for an empty set)."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = remembered("word hashes", WordHashes)
        for batch in batches:
            sets = [shingles(t, words, hashes) for t in byte_texts(batch.column("text"))]
            whole = np.frombuffer(b"".join(xxhash.xxh3_128_digest(s.tobytes()) for s in sets), "<i8").reshape(-1, 2)
            signed = pa.array([registers(s).tobytes() if len(s) else None for s in sets], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc"), batch.column("named"), pa.array([len(s) for s in sets], pa.int64()), *map(pa.array, whole.T.copy()), signed], ["doc", "named", "n_shingles", "high", "low", "registers"])

    return docs.select(text_key().alias("doc"), F.col("doc_id").isNotNull().alias("named"), "text").mapInArrow(sign, "doc long, named boolean, n_shingles long, high long, low long, registers binary")


def _band_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            signed = np.frombuffer(b"".join(batch.column("registers").to_pylist()), np.uint16).reshape(-1, REGISTERS)
            yield pa.RecordBatch.from_arrays([pa.array(bands(signed).view(np.int64).ravel()), pa.array(np.repeat(batch.column("doc").to_numpy(), BANDS))], ["band", "doc"])


def _verified(pairs: DataFrame, signed: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Those of the candidate pairs (a, b) that are similar enough: by their registers first, then by their full sets."""
    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, REGISTERS) for c in ("registers_a", "registers_b"))
                n, m = (batch.column(c).to_numpy().astype(float) for c in ("n_shingles_a", "n_shingles_b"))
                good = (estimate(a, b, n, m) >= threshold - SLACK) & (np.minimum(n, m) >= threshold * np.maximum(n, m) - 1e-6)
                yield batch.select(["a", "b"]).filter(pa.array(good))

    def ends(pairs: DataFrame, table: DataFrame) -> DataFrame:
        for side in "ab":
            pairs = pairs.join(table.select(F.col("doc").alias(side), *(F.col(c).alias(f"{c}_{side}") for c in table.columns if c != "doc")), side)
        return pairs

    close = ends(ends(pairs, signed).mapInArrow(likely, "a long, b long"), sets)
    both = F.size(F.array_intersect("items_a", "items_b"))
    return kept(close.where(both * 100 >= (F.size("items_a") + F.size("items_b") - both) * round(threshold * 100)).select("a", "b"))


def _parts(links: DataFrame) -> DataFrame:
    return links.select(F.col("a").alias("doc"), F.col("b").alias("part"))


def _blocks(outside: DataFrame, one: DataFrame, links: DataFrame) -> DataFrame:
    """Who is compared with whom: each part that is the main one of a band, with the documents outside it that share a band with it.

    These are dealt into `chunks` blocks of about BLOCK_ITEMS items; `own` is a document's block.
    Those from outside `asks` in all blocks of their part.
    """
    outer = outside.select("doc", "main").distinct().withColumn("asks", F.lit(True))
    mains = outer.select("main").distinct()
    inner = _parts(links).join(mains, F.col("part") == F.col("main"), "left_semi").select("doc", F.col("part").alias("main"))
    # The smallest document of a part has no link of its own.
    inner = inner.union(mains.select("main", "main")).withColumn("asks", F.lit(False))
    group = outer.union(inner).join(one.groupBy("doc").agg(F.max("n_shingles").alias("n_shingles")), "doc")
    chunks = group.groupBy("main").agg(F.ceil(F.sum("n_shingles") / BLOCK_ITEMS).cast("int").alias("chunks"))
    return group.join(chunks, "main").select("doc", "main", "asks", "chunks", F.pmod(F.xxhash64("doc"), F.col("chunks")).cast("int").alias("own"))


def _compared(rows: Iterator[pa.RecordBatch], threshold: int) -> Iterator[pa.RecordBatch]:
    """Links within blocks. A block's members come first and are indexed by item; each row that `asks` is counted against the index."""
    block, docs, items, index = None, [], [], None

    def links(doc: int, own: np.ndarray) -> pa.RecordBatch:
        sorted_items, owners, sizes, ids = index
        low, high = np.searchsorted(sorted_items, own, "left"), np.searchsorted(sorted_items, own, "right")
        n = high - low
        both = np.bincount(owners[np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())], minlength=len(ids))
        near = ids[(both * 100 >= (sizes + len(own) - both) * threshold) & (ids != doc)]
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(near), doc)), pa.array(near)], ["a", "b"])

    def close_members() -> Iterator[pa.RecordBatch]:
        nonlocal index
        sizes = np.array([len(x) for _, x in items], np.int64)
        together, owners = np.concatenate([np.empty(0, np.int64), *(x for _, x in items)]), np.repeat(np.arange(len(items)), sizes)
        order = np.argsort(together, kind="stable")
        index = together[order], owners[order], sizes, np.array(docs, np.int64)
        for doc, (asks, own) in zip(docs, items):
            if asks:
                yield links(doc, own)

    for batch in rows:
        for part, chunk, member, asks, doc, own in zip(*(batch.column(c).to_pylist() for c in ("main", "chunk", "member", "asks", "doc")), batch.column("items")):
            if block != (part, chunk):
                if index is None and block is not None:
                    yield from close_members()
                block, docs, items, index = (part, chunk), [], [], None
            if member:
                docs.append(doc)
                items.append((asks, own.values.to_numpy()))
                continue
            if index is None:
                yield from close_members()
            yield links(doc, own.values.to_numpy())
    if index is None and block is not None:
        yield from close_members()


def _grouped(docs: DataFrame, words: int, threshold: float) -> DataFrame:
    """For each row of `docs`: doc_id, n_shingles and component_id as near_duplicates gives them, its key `doc`, and `first`, the key of the document that stands for its group."""
    bounded_batches(docs.sparkSession)
    signed = written(signatures(docs, words), "registers")
    # One document stands for all with the same set.
    classes = signed.where("n_shingles > 0").groupBy("high", "low").agg(F.min(F.struct("doc", "n_shingles", "registers")).alias("one"))
    one = written(classes.select("high", "low", "one.*"), "distinct-sets")
    rows = one.select("doc", "registers").mapInArrow(_band_rows, "band long, doc long")
    shared = rows.groupBy("band").agg(F.min("doc").alias("centre"), F.count("*").alias("n")).where("n > 1").drop("n")
    members = written(rows.join(shared, "band"), "shared-bands")
    candidates = members.select("doc").distinct()

    def item_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = remembered("word hashes", WordHashes)
        for batch in batches:
            items = pa.array([shingles(t, words, hashes).view(np.int64) for t in byte_texts(batch.column("text"))], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column("doc"), items], ["doc", "items"])

    texts = docs.select(text_key().alias("doc"), "text").join(candidates.hint("shuffle_hash"), "doc", "left_semi")
    sets = written(texts.mapInArrow(item_sets, "doc long, items array<long>"), "item-sets")
    signs = one.select("doc", "n_shingles", "registers").join(candidates, "doc", "left_semi")

    pairs, links, turn = members.where("doc != centre").select(F.col("doc").alias("a"), F.col("centre").alias("b")), None, 0
    while True:
        new = _verified(pairs.distinct(), signs, sets, threshold)
        found = not new.isEmpty()
        if links is None or found:
            links = connected_components(new if links is None else links.union(new))
        # In each band, the largest part and one of its members, another one each time.
        labelled = members.select("band", "doc").join(_parts(links), "doc", "left").select("band", "doc", F.coalesce("part", "doc").alias("part"))
        sizes = labelled.groupBy("band", "part").agg(F.count("*").alias("n"), F.min(F.struct(F.xxhash64("doc", "band", F.lit(turn)), "doc"))["doc"].alias("centre"))
        main = sizes.groupBy("band").agg(F.max(F.struct("n", "part", "centre")).alias("main"), F.sum("n").alias("rows")).where("rows > main.n")
        outside = kept(labelled.join(main.select("band", F.col("main.part").alias("main"), "main.centre"), "band").where("part != main").select("doc", "main", "centre").distinct())
        blocks = kept(_blocks(outside, one, links))
        rows_compared, members_compared = blocks.agg(F.sum(F.when(F.col("asks"), F.col("chunks")).otherwise(1)), F.count("*")).first()
        if not found or (rows_compared or 0) <= MOST_COPIES * members_compared:
            break
        pairs, turn = outside.select(F.col("doc").alias("a"), F.col("centre").alias("b")), turn + 1
    if members_compared:
        chunk = F.explode(F.when(F.col("asks"), F.sequence(F.lit(0), F.col("chunks") - 1)).otherwise(F.array("own"))).alias("chunk")
        spread = blocks.select("doc", "main", "asks", "own", chunk).withColumn("member", F.col("own") == F.col("chunk")).join(sets, "doc")
        spread = spread.repartition("main", "chunk").sortWithinPartitions("main", "chunk", F.desc("member"), "doc")
        percent = round(threshold * 100)
        links = connected_components(links.union(spread.mapInArrow(lambda b: _compared(b, percent), "a long, b long")))

    component = one.select("high", "low", "doc").join(_parts(links), "doc", "left").select("high", "low", F.coalesce("part", "doc").alias("component"))
    out = signed.select("doc", "named", "n_shingles", "high", "low").join(component, ["high", "low"], "left")
    out = out.select("doc", "named", "n_shingles", F.when(F.col("n_shingles") == 0, F.col("doc")).otherwise(F.col("component")).alias("first"))
    component_id = F.col("first")
    if not signed.where("not named").isEmpty():
        # The smallest key of a group can be a hash; its smallest id, if it has any, stands for it instead.
        mixed = out.groupBy("first").agg(F.min(F.when(F.col("named"), F.col("doc"))).alias("smallest"), F.bool_and("named").alias("all_named")).where("not all_named")
        out = out.join(mixed, "first", "left")
        component_id = F.when(F.col("all_named").isNull(), F.col("first")).otherwise(F.col("smallest"))
    return out.select("doc", F.when(F.col("named"), F.col("doc")).alias("doc_id"), "n_shingles", component_id.alias("component_id"), F.coalesce(component_id, "first").alias("first"))


def near_duplicates(docs: DataFrame, words: int = 5, threshold: float = 0.8) -> DataFrame:
    """For each row of `docs`: doc_id, n_shingles and component_id, the smallest id it is linked to, directly or through others.

    Two documents are linked when their sets of distinct shingles of `words` words (ASCII white
    space apart, A-Z in lower case) have a Jaccard similarity of at least `threshold`, given in
    whole hundredths. A text with fewer words is one shingle; without words it is linked with
    nothing. Only `doc_id` and `text` are read. Rows with one id are one document; so are
    those without an id that have one text. The latter get a null component unless linked with an id.
    """
    return _grouped(docs, words, threshold).select("doc_id", "n_shingles", "component_id")


def without_near_duplicates(docs: DataFrame, words: int = 5, threshold: float = 0.8) -> DataFrame:
    """The rows of `docs` whose document has the smallest id of its group; all columns as they are.

    Rows with one id stay or go together. Rows without an id go if they are linked with an id; of
    a group without any id, one row stays.
    """
    doc, own = free_name(docs, "doc"), _grouped(docs, words, threshold)
    gone = own.where("doc != first").select(F.col("doc").alias(doc)).distinct()
    left = docs.withColumn(doc, text_key()).join(gone.hint("shuffle_hash"), doc, "left_anti")
    # Equal texts without an id share a key, so they are still all here.
    copies = F.col("doc_id").isNull() & F.coalesce(F.col("text").rlike(r"[^ \t\n\r\f\x0B]"), F.lit(False))
    return left.where(~copies).union(left.where(copies).dropDuplicates([doc])).drop(doc)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents linked by 80 % of their four-word shingles: doc_id, n_shingles, component_id (smallest id of the group) and whether the document is kept."""
    found = _grouped(spark.read.parquet(f"{data_dir}/documents.parquet"), 4, threshold=0.8)
    return found.select("doc_id", "n_shingles", "component_id", (F.col("doc") == F.col("first")).alias("kept"))
