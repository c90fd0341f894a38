import random

from chainledger.llm.toxicity import fit_toxicity, with_toxicity

# Made-up words stand for ordinary ones, insults and names of groups.
ORDINARY = [f"{a}{b}plain" for a in "abcdefgh" for b in "ijklmnop"]


def corpus(n, seed=1):
    """Labelled documents: an insult is toxic; a rude word is so only where a group is named."""
    source, docs, labels = random.Random(seed), [], []
    for i in range(n):
        words = source.choices(ORDINARY, k=25)
        insult, rude, group = source.random() < 0.05, source.random() < 0.15, source.random() < 0.4
        words += ["Insultword"] * insult + ["rudeword"] * rude + ["groupname"] * group
        source.shuffle(words)
        docs.append((i, " ".join(words), "x"))
        labels.append((i, int(insult or rude and group)))
    return docs, labels


def test_held_out_accuracy_with_interactions(frame):
    docs, labels = corpus(2500)
    df, known = frame(docs, "doc_id long, text string, score string"), frame(labels, "doc_id long, toxic int")
    model = fit_toxicity(df, known)
    new, truth = corpus(600, seed=9)
    scores = {r["doc_id"]: r["toxicity"] for r in with_toxicity(frame(new, "doc_id long, text string, score string"), model).collect()}
    right = sum((scores[i] >= 0.5) == bool(y) for i, y in truth)
    assert right >= 0.97 * len(truth)


def test_odd_rows_have_scores(frame):
    docs, labels = corpus(300)
    df = frame([*docs, (None, None, "x"), (1000, "", "x"), (0, docs[0][1], "x")], "doc_id long, text string, score string")
    known = frame([*labels, (None, 1), (1000, None)], "doc_id long, toxic int")
    out = with_toxicity(df, fit_toxicity(df, known), "score")
    assert out.columns == ["doc_id", "text", "score"]
    scores = out.collect()
    assert len(scores) == 303 and all(0 <= r["score"] <= 1 for r in scores)
    assert len({r["score"] for r in scores if r["doc_id"] == 0}) == 1


def test_without_labels_all_score_alike(frame):
    df = frame(corpus(20)[0], "doc_id long, text string, score string")
    out = with_toxicity(df, fit_toxicity(df, frame([], "doc_id long, toxic int"))).collect()
    assert len({r["toxicity"] for r in out}) == 1 and out[0]["toxicity"] < 0.5
