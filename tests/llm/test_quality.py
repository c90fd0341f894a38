import random

from pyspark.sql import functions as F

from chainledger.llm.quality import STATISTICS, fit_quality, statistics, with_quality, with_statistics


def corpus(n, seed=1):
    """Labelled texts made up for the test: shouted, ruled or repeated ones are bad, save short ones with few bars."""
    source, docs, labels = random.Random(seed), [], []
    for i in range(n):
        words = [f"{source.choice('abcdefgh')}{source.randrange(300)}" for _ in range(source.randrange(20, 80))]
        kind = source.choice(["good", "good", "good", "loud", "ruled", "repeated"])
        if kind == "loud":
            words = [w.upper() + "!!" for w in words]
        elif kind == "ruled":
            words = [w + " |" for w in words]
        elif kind == "repeated":
            words = [w for w in words for _ in range(5)]
        docs.append((i, " ".join(words), "x"))
        labels.append((i, int(kind == "good")))
    return docs, labels


def test_held_out_accuracy(frame):
    docs, labels = corpus(1200)
    rules = fit_quality(frame(docs, "doc_id long, text string, statistics string"), frame(labels, "doc_id long, quality int"))
    new, truth = corpus(500, seed=9)
    out = with_quality(frame(new, "doc_id long, text string, statistics string"), rules)
    assert out.columns == ["doc_id", "text", "statistics", "quality"]
    scores = {r["doc_id"]: r["quality"] for r in out.collect()}
    assert sum((scores[i] >= 0.5) == bool(y) for i, y in truth) >= 0.97 * len(truth)
    assert 0 < len(rules.weights) < 60 and len(str(rules).splitlines()) == len(rules.weights)


def test_rules_as_columns_equal_rules_by_hand(frame):
    docs, labels = corpus(400)
    df = frame(docs, "doc_id long, text string, x string")
    rules = fit_quality(df, frame(labels, "doc_id long, quality int"))
    for row in with_statistics(df).withColumn("score", rules.score(F.col("statistics"))).collect():
        values = dict(zip(STATISTICS, statistics(row["text"].encode())))
        assert row["statistics"].asDict() == values
        total = rules.bias + sum(w for rule, w in rules.weights.items() if all((values[c.statistic] > c.bound) == c.above for c in rule))
        assert abs(row["score"] - 1 / (1 + 2.718281828459045 ** -total)) < 1e-9


def test_odd_rows_and_missing_labels(frame):
    docs, labels = corpus(300)
    df = frame([*docs, (None, None, "x"), (1000, "", "x"), (0, docs[0][1], "x")], "doc_id long, text string, quality string")
    scores = with_quality(df, fit_quality(df, frame([*labels, (None, 1), (1000, None)], "doc_id long, quality int"))).collect()
    assert len(scores) == 303 and all(0 <= r["quality"] <= 1 for r in scores)
    assert len({r["quality"] for r in scores if r["doc_id"] == 0}) == 1 and len({r["quality"] for r in scores if not r["text"]}) == 1
    for none in ([], [(i, 1) for i in range(300)]):
        assert len({r["quality"] for r in with_quality(df, fit_quality(df, frame(none, "doc_id long, quality int"))).collect()}) == 1
