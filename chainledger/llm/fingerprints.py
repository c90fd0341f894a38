"""SimHash fingerprints of documents, and the search for near ones; all in Spark SQL.

Every word votes with its length on each of 64 bits, for or against, as its hash has it; the sign
of the sum is the fingerprint's bit. Texts that share much of their wording differ in few bits.

Near fingerprints are found in permuted block tables. The 64 bits are cut into r + a blocks;
two fingerprints within a Hamming distance of r agree in a of them at least. There is a table
for each choice of a blocks, keyed by what a fingerprint has in them. The more fingerprints there
are, the more blocks make a key, so that few share one; what is found is the same.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 64
#: Nearly all texts that share 80 % of their five-word runs are this near, and hardly any others.
RADIUS = 6
#: Known fingerprints for each key that a block table could have.
CROWD = 16
#: A bit of each half of a hash; sums of such pairs stay apart, as no text weighs 2^32.
_PAIR = (1 << 32) + 1


def fingerprints(texts: DataFrame, text: str, *keys: str) -> DataFrame:
    """`keys` and the fingerprint, a long, of each row's text. Rows with equal keys are one; a text without words has fingerprint 0."""
    words = F.split(F.lower(text), r"[^\p{L}\p{N}]+")
    terms = texts.select(*keys, F.explode(words).alias("term"))
    votes = terms.select(*keys, F.xxhash64("term").alias("hash"), F.length("term").cast("long").alias("weight"))
    sums = [F.sum(F.shiftrightunsigned("hash", i).bitwiseAND(F.lit(_PAIR)) * F.col("weight")).alias(f"for_{i}") for i in range(BITS // 2)]
    counted = votes.groupBy(*keys).agg(F.sum("weight").alias("weight"), *sums)

    def bit(i: int) -> Column:
        votes_for = F.shiftrightunsigned(f"for_{i % 32}", i // 32 * 32).bitwiseAND(F.lit((1 << 32) - 1))
        return F.when(votes_for * 2 > F.col("weight"), F.lit((1 << i) - (1 << 64) * (i == 63))).otherwise(F.lit(0))

    return counted.select(*keys, reduce(Column.bitwiseOR, map(bit, range(BITS))).alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / BITS


def block_masks(radius: int, agreeing: int) -> list[int]:
    """For each choice of `agreeing` blocks out of `radius` + `agreeing`, the bits they have, as a signed long."""
    borders = [BITS * i // (radius + agreeing) for i in range(radius + agreeing + 1)]
    blocks = [(1 << end) - (1 << start) for start, end in zip(borders, borders[1:])]
    return [mask - (mask >> BITS - 1 << BITS) for mask in map(sum, combinations(blocks, agreeing))]


def blocks_to_agree(radius: int, fingerprints: int) -> int:
    """The fewest blocks whose keys are long enough for so many fingerprints."""
    return next(a for a in range(1, BITS - radius + 1) if CROWD << BITS * a // (radius + a) >= fingerprints)


def near_fingerprints(queries: DataFrame, known: DataFrame, radius: int = RADIUS) -> DataFrame:
    """For each distinct fingerprint in `queries`, all distinct ones in `known` within `radius` bits: query, fingerprint, distance.

    Both tables have a column `fingerprint`; nulls find nothing. Equal fingerprints are looked up
    once, however many documents have them. For a radius of 6 and a million of them there are 28
    tables with keys of 16 bits.
    """
    masks = numbers(block_masks(radius, blocks_to_agree(radius, known.select("fingerprint").distinct().count())))
    differ = F.col("query").bitwiseXOR(F.col("fingerprint"))
    tasks = int(known.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def keyed(table: DataFrame, name: str) -> DataFrame:
        # Few numbers become many rows here, so they are spread over a fixed number of tasks first.
        values = table.select(F.col("fingerprint").alias(name)).dropna().distinct().repartition(tasks, name)
        keys = F.posexplode(F.transform(masks, lambda mask: F.xxhash64(mask, F.col(name).bitwiseAND(mask))))
        return values.select(name, keys.alias("table", "key"))

    # Two fingerprints may meet in several tables; only the first one counts.
    first = F.array_position(F.transform(masks, lambda mask: differ.bitwiseAND(mask) == 0), True) - 1
    # Spark takes the tables for as small as the numbers they come from, and would broadcast one.
    tables = keyed(known, "fingerprint").drop("table").hint("shuffle_hash")
    found = keyed(queries, "query").join(tables, "key").where((F.bit_count(differ) <= radius) & (first == F.col("table")))
    return found.select("query", "fingerprint", F.bit_count(differ).alias("distance"))


def near_counts(queries: DataFrame, known: DataFrame, radius: int = RADIUS) -> DataFrame:
    """For each distinct fingerprint of `queries`, a part of `known`, how many other rows of `known` have one within `radius` bits: fingerprint, n_near."""
    sizes = known.groupBy("fingerprint").agg(F.count("*").alias("n"))
    found = near_fingerprints(queries, known, radius).join(sizes, "fingerprint")
    return found.groupBy(F.col("query").alias("fingerprint")).agg((F.sum("n") - 1).alias("n_near"))


def numbers(values: list[int]) -> Column:
    """A constant array; as one text, a long list is no large expression."""
    return F.filter(F.split(F.lit(",".join(map(str, values))), ","), lambda x: x != "").cast("array<long>")


def hex_text(fingerprint: str) -> Column:
    """A fingerprint as 16 hexadecimal digits."""
    return F.lpad(F.hex(fingerprint), 16, "0")
