import hashlib
import random
import re

from chainledger.llm.fill_in_middle import UnitList, fill_in_middle_digests, original_text, with_middle_last
from pyspark.sql import functions as F


def test_characters_before_each_rank():
    source = random.Random(1)
    for n in (0, 1, 7, 8, 9, 63, 64, 65, 700):
        units = ["x" * source.randrange(1, 50) for _ in range(n)]
        listed, before = UnitList(units), 0
        for rank in range(n + 1):
            assert listed.characters_before(rank) == before
            before += len(units[rank]) if rank < n else 0


def by_hand(doc, text):
    """The example by its definition, without a list of units."""
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digits = hashlib.sha256(f"7:{doc}".encode()).hexdigest()
    a, b, _, order = (int(digits[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")):
        return text, "plain", len(lines), None, None
    low, high = sorted((a % (len(lines) + 1), b % (len(lines) + 1)))
    prefix, middle, suffix = "".join(lines[:low]), "".join(lines[low:high]), "".join(lines[high:])
    form, made = ("spm", f"<S>{suffix}<P>{prefix}<M>{middle}") if order % 100 < 50 else ("psm", f"<P>{prefix}<S>{suffix}<M>{middle}")
    return made, form, len(lines), len(prefix), len(middle)


ROWS = [(i, "\n".join(f"line {j} of <{i}> é𝄞" for j in range(i % 23)) + "\n" * (i % 3), "x") for i in range(120)] + [
    (200, None, "x"), (201, "", "x"), (202, "\n\n\n", "x"), (203, "one <S> mark", "x"), (204, "ends with <", "x"), (204, "ends with <", "x"), (205, "a\rb c\n" * 5, "x")]


def test_examples_and_restored_texts(frame, tmp_path):
    df = frame(ROWS, "doc_id long, text string, fim string")
    got = with_middle_last(df)
    assert got.columns == ["doc_id", "text", "fim"]
    assert sorted(map(str, (tuple(r["fim"]) for r in got.collect()))) == sorted(str(by_hand(d, t)) for d, t, _ in ROWS)
    assert got.where(original_text(F.col("fim.text"), F.col("fim.form")) != F.coalesce("text", F.lit(""))).count() == 0
    df.write.parquet(f"{tmp_path}/documents.parquet")
    want = []
    for doc, text, _ in ROWS:
        made, form, n, prefix, middle = by_hand(doc, text)
        want.append((doc, n, form, prefix, middle, *(hashlib.sha256(x.encode()).hexdigest() for x in (made, text or ""))))
    assert sorted(map(str, (tuple(r) for r in fill_in_middle_digests(df.sparkSession, str(tmp_path)).collect()))) == sorted(map(str, want))


def test_shares_and_missing_ids(frame):
    df = frame([(None, f"a\nb\nc\n{i}") for i in range(400)] + [(None, None)], "doc_id long, text string")
    forms = {r["form"]: r["count"] for r in with_middle_last(df, percent=50, suffix_first=0).groupBy("fim.form").count().collect()}
    assert forms.keys() == {"plain", "psm"} and 150 < forms["psm"] < 250
    assert with_middle_last(df.limit(0)).collect() == []
