import random
import re

from chainledger.llm.decontaminate import BenchmarkIndex, benchmark_passages, without_benchmark_documents

ITEMS = [(1, "Which of the seven rivers, named above, has its source in the northern hills?"), (2, "Ñandú y cigüeña: ¿cuál de las dos aves corre más rápido que un caballo?"), (3, "too short"), (4, None)]
FILLER = "Nothing of note happened on that day, or on any other day of that long summer. "


def edited(text, edits, seed):
    source, letters = random.Random(seed), list(text)
    for _ in range(edits):
        at = source.randrange(len(letters))
        letters[at:at + source.randrange(2)] = source.choices("abcdef", k=source.randrange(2))
    return "".join(letters)


def test_items_are_found_with_a_few_edits(frame):
    rows = [(0, FILLER * 3), (1, FILLER + ITEMS[0][1] + FILLER), (2, "😀" + ITEMS[1][1].upper().replace(" ", "\n ")), (3, FILLER + edited(ITEMS[0][1], 3, 1)), (4, ITEMS[0][1][:40] + FILLER),
            (5, ITEMS[0][1] + FILLER + ITEMS[1][1]), (6, None), (7, ""), (8, "too short"), (None, ITEMS[1][1]), (1, FILLER + ITEMS[0][1] + FILLER)]
    found = benchmark_passages(frame(rows, "doc_id long, text string"), frame(ITEMS, "item_id long, text string")).collect()
    assert sorted((-1 if r["doc_id"] is None else r["doc_id"], r["item_id"]) for r in found) == [(-1, 2), (1, 1), (1, 1), (2, 2), (3, 1), (5, 1), (5, 2), (8, 3)]
    exact = next(r for r in found if r["doc_id"] == 1)
    assert exact["edits"] == 0 and (FILLER + ITEMS[0][1])[exact["start"]:exact["end"]] == ITEMS[0][1].rstrip("?")
    astral = next(r for r in found if r["doc_id"] == 2)
    assert rows[2][1][astral["start"]] == "Ñ"


def test_long_parts_of_items_are_found(frame):
    item = "The old ferry left the harbour at dawn,\nwith nine sacks of barley under its torn sail.\nHalfway over, a grey heron came down upon the mast\nand would not leave before they had reached the other shore.\nHow many sacks did the miller find?"
    lines = item.split("\n")
    rows = [(1, FILLER + "\n".join(lines[:2]) + "\n" + FILLER), (2, "\n".join(lines[:1] + lines[3:])), (3, FILLER + item[60:170] + FILLER), (4, FILLER + edited(item[:120], 4, 3) + FILLER), (5, lines[0] + "\n" + FILLER), (6, FILLER + item), (7, item[2:])]
    docs, items = frame(rows, "doc_id long, text string"), frame([(1, item)], "item_id long, text string")
    found = {r["doc_id"]: r for r in benchmark_passages(docs, items).collect()}
    assert sorted(found) == [1, 2, 3, 4, 6, 7] and benchmark_passages(docs, items).count() == 6
    quoted = lambda i: rows[i - 1][1][found[i]["start"]:found[i]["end"]]
    assert quoted(6) == item[:-1] and found[6]["edits"] == 0 and quoted(7) == item[2:-1] and found[7]["edits"] == 2
    assert quoted(1) in item and len(quoted(1)) > 70 and found[1]["edits"] == 0
    assert [r["doc_id"] for r in without_benchmark_documents(docs, items).collect()] == [5]


def test_short_items_are_found_as_whole_words(frame):
    items = [(1, "Who wrote it?"), (2, "东京在哪里？"), (3, "7"), (4, "Who wrote it"), (5, "𠀀𪛖"), (6, "?!"), (7, "")]
    rows = [(1, "He asked: who  WROTE it, and when?"), (2, "Who wrote item 7 of 17?"), (3, "请问东京在哪里啊"), (4, "who wrote"), (5, "it. 7"), (6, "x𠀀𪛖y 😀"), (7, None), (8, "𠀀 𪛗")]
    docs, items = frame(rows, "doc_id long, text string"), frame(items, "item_id long, text string")
    found = sorted((r["doc_id"], r["item_id"], rows[r["doc_id"] - 1][1][r["start"]:r["end"]]) for r in benchmark_passages(docs, items).collect())
    assert found == [(1, 1, "who  WROTE it"), (1, 4, "who  WROTE it"), (2, 3, "7"), (3, 2, "东京在哪里"), (5, 3, "7"), (6, 5, "𠀀𪛖")]
    assert without_benchmark_documents(docs, items).count() == len(rows)


def test_short_items_match_brute_force():
    source = random.Random(5)
    texts = ["".join(source.choices("ab .", k=source.randrange(60))) for _ in range(200)]
    items = sorted({"".join(source.choices("ab", k=source.randrange(1, 6))) for _ in range(30)})
    index = BenchmarkIndex.of(items, [x.encode() for x in items], 0.0)
    wanted = [(i, item, m.start(1), m.end(1)) for i, text in enumerate(texts) for item in items for m in re.finditer(rf"(?<![ab])(?=({'[ .]*'.join(item)})(?![ab]))", text)]
    assert sorted(x[:4] for x in index.find([t.encode() for t in texts])) == sorted(wanted) and len(wanted) > 100


def test_documents_with_items_go(frame):
    rows = [(1, FILLER, "a"), (2, ITEMS[0][1], "b"), (None, FILLER, "c"), (3, None, "d"), (None, FILLER + ITEMS[1][1], "e")]
    kept = without_benchmark_documents(frame(rows, "doc_id long, text string, doc string"), frame(ITEMS, "item_id long, text string"))
    assert sorted(r["doc"] for r in kept.collect()) == ["a", "c", "d"]


def test_empty_tables(frame):
    docs, items = frame([(1, FILLER)], "doc_id long, text string"), frame([], "item_id long, text string")
    assert benchmark_passages(docs, items).collect() == [] and benchmark_passages(docs.limit(0), frame(ITEMS, "item_id long, text string")).collect() == []
