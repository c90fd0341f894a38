import random
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from chainledger.llm.fingerprints import RADIUS, fingerprints, near_fingerprints
from chainledger.llm.sharding import lookup_table, with_shards


def test_shards_have_equal_shares_and_keep_their_slots():
    names = [f"s{i}" for i in range(30)]
    table = lookup_table(names)
    shares = [table.count(i) for i in range(30)]
    assert max(shares) - min(shares) <= 1
    fewer = lookup_table(names[:-1])
    moved = sum(a != b for a, b in zip(table, fewer) if a != 29)
    assert moved < 0.1 * len(table)


def test_every_row_gets_a_shard(frame):
    rows = [(i % 50, i) for i in range(100)] + [(None, 1), (None, 2)]
    out = with_shards(frame(rows, "doc_id long, slot int"), "doc_id", ["a", "b", "c"])
    assert out.columns == ["doc_id", "slot", "shard"] and out.count() == 102
    assert out.groupBy("doc_id").agg(F.count_distinct("shard").alias("n")).where("n > 1").count() == 0
    assert with_shards(frame([], "doc_id long"), "doc_id", ["a"]).collect() == []
    with pytest.raises(ValueError):
        with_shards(out, "doc_id", ["a", "a"])


def test_near_texts_have_near_fingerprints(frame):
    source = random.Random(6)
    text = " ".join(f"word{source.randrange(500)}" for _ in range(400))
    rows = [(1, text), (2, text + " and a little more"), (3, text.upper()), (4, " ".join(f"term{source.randrange(500)}" for _ in range(400))), (5, ""), (6, None), (7, "?!")]
    got = {r["id"]: r["fingerprint"] for r in fingerprints(frame(rows, "id long, text string").na.fill(""), "text", "id").collect()}
    distance = lambda a, b: bin((got[a] ^ got[b]) & (1 << 64) - 1).count("1")
    assert got[1] == got[3] and distance(1, 2) <= 6 and distance(1, 4) > 15 and got[5] == got[6] == got[7] == 0


def test_near_copies_are_within_the_radius(frame):
    source = random.Random(9)
    rows = []
    for i in range(40):
        words = [f"word{min(source.randrange(400), source.randrange(400))}" for _ in range(300)]
        copy = list(words)
        for at in source.sample(range(300), 6):
            copy[at] = f"new{source.randrange(1000)}"
        rows += [(i, " ".join(words)), (100 + i, " ".join(copy))]
    got = fingerprints(frame(rows, "id long, text string"), "text", "id")
    originals, copies = (got.where(c).select("fingerprint", "id") for c in ("id < 100", "id >= 100"))
    found = near_fingerprints(originals, copies).join(originals.toDF("query", "a"), "query").join(copies.toDF("fingerprint", "b"), "fingerprint")
    assert found.where("b = a + 100").count() >= 38


@pytest.mark.parametrize("radius", [3, RADIUS])
def test_search_finds_all_within_the_radius(frame, radius):
    source = random.Random(8)
    known = [source.getrandbits(64) for _ in range(60)]
    for value in known[:40]:
        for bit in source.sample(range(64), source.randrange(2 * radius)):
            value ^= 1 << bit
        known.append(value)
    signed = lambda v: v - (1 << 64) * (v >> 63)
    df = frame([(signed(v),) for v in [*known, known[0]]] + [(None,)], "fingerprint long")
    got = {(r["query"], r["fingerprint"]) for r in near_fingerprints(df, df, radius).collect()}
    assert got == {(signed(a), signed(b)) for a in known for b in known if bin(a ^ b).count("1") <= radius}


def test_near_documents_have_near_fingerprints(spark, data_root):
    """Nearly all documents with 80 % of their five-word runs in common are found within the radius."""
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").select(F.col("doc_id").alias("id"), "text")
    sets, holders = {}, defaultdict(list)
    for row in docs.collect():
        words = row["text"].lower().split()
        sets[row["id"]] = {hash(tuple(words[i:i + 5])) for i in range(len(words) - 4)}
        for run in sets[row["id"]]:
            holders[run].append(row["id"])
    # Passages in very many documents don't tell which are near.
    pairs = {(a, b) for own in holders.values() if len(own) < 50 for a, b in combinations(sorted(own), 2)}
    near = [(a, b) for a, b in pairs if sets[a] != sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    got = {r["id"]: r["fingerprint"] for r in fingerprints(docs, "text", "id").collect()}
    close = sum(bin((got[a] ^ got[b]) & (1 << 64) - 1).count("1") <= RADIUS for a, b in near)
    assert len(near) > 100 and close >= 0.9 * len(near)
