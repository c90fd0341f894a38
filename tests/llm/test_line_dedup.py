import random

from chainledger.llm.line_dedup import line_bitmaps, without_repeated_lines

SCHEMA = "doc_id long, text string, keep string"


def expected(rows):
    first = {}
    key = lambda line: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(" \t\n\v\f\r"))
    number = lambda doc: float("inf") if doc is None else doc
    for doc, text, _ in rows:
        for line in (text or "").split("\n"):
            first[key(line)] = min(first.get(key(line), float("inf")), number(doc))
    return sorted((number(doc), None if text is None else "\n".join(x for x in text.split("\n") if len(key(x)) < 10 or first[key(x)] == number(doc))) for doc, text, _ in rows)


def found(df):
    return sorted((float("inf") if r["doc_id"] is None else r["doc_id"], r["text"]) for r in df.collect())


def test_lines_stay_in_the_first_document_only(frame):
    rows = [(3, "Shared line here\nown", "x"), (1, "  shared LINE here\t\nshared line here\nshort", "x"), (2, "short\nélan vital", "x"),
            (4, "élan vital\nÉlan vital", "x"), (None, "shared line here\nonly in the last", "x"), (7, "", "x"), (8, "\n\n", "x"), (9, "shared line here", "x")]
    got = found(without_repeated_lines(frame(rows, SCHEMA)))
    assert got == [(float(d) if d == float("inf") else d, t) for d, t in expected(rows)]


def test_random_documents_match_brute_force(frame):
    words = random.Random(1)
    lines = [f"line number {i}" for i in range(12)] + ["tiny", "", "ß" * 9, "ß" * 10]
    rows = [(i, "\n".join(words.choices(lines, k=words.randrange(1, 9))), "x") for i in range(60)]
    assert found(without_repeated_lines(frame(rows, SCHEMA))) == expected(rows)


def test_a_hot_line_over_many_partitions(frame, spark):
    rows = [(i, f"the line that all documents have\nown line of {i}", "x") for i in range(400)]
    marks = line_bitmaps(frame(rows, SCHEMA)).select("doc", "n_dropped").collect()
    assert sorted(r["doc"] for r in marks) == list(range(1, 400)) and {r["n_dropped"] for r in marks} == {1}


def test_null_texts_repeated_rows_and_clashing_columns(frame):
    df = frame([(1, None, "a"), (2, "same line in both", "b"), (2, "same line in both", "b"), (5, "same line in both", "c")], SCHEMA)
    out = without_repeated_lines(df, dropped="n_dropped")
    assert out.columns == ["doc_id", "text", "keep", "n_dropped"]
    assert sorted(out.collect(), key=str) == sorted([(1, None, "a", 0), (2, "same line in both", "b", 0), (2, "same line in both", "b", 0), (5, "", "c", 1)], key=str)
    assert without_repeated_lines(frame([], SCHEMA)).collect() == []
