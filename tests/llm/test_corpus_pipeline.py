import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


@pytest.fixture(scope="module")
def corpus():
    """Documents and labels made up for the test, with toxic, copied and leaked ones among clean ones."""
    source = random.Random(3)

    def prose(n):
        return "\n".join(" ".join(f"{source.choice('bcdfgh')}{source.choice('aeiou')}{source.randrange(400)}" for _ in range(12)) for _ in range(n))

    clean = {i: prose(8) for i in range(400)}
    toxic = {i: prose(3) + "\nyou Insultword " + prose(3) for i in range(400, 520)}
    question = " ".join(f"asked{source.randrange(1000)}" for _ in range(40))
    leaked = {520: prose(3) + "\n" + question + "\n" + prose(2), 521: question}
    # A text of one line, since lines that both had would be gone before.
    clean[7] = clean[7].replace("\n", " ")
    near = clean[7].split(" ")
    near[40] = "changed"
    copies = {600: clean[5], 601: " ".join(near), 602: clean[9].split("\n")[0] + "\n" + prose(6)}
    return clean, toxic, leaked, copies, question


def test_each_stage_takes_effect(spark, corpus, tmp_path):
    clean, toxic, leaked, copies, question = corpus
    every = clean | toxic | leaked | copies
    rows = [(i, t, "en", "made", len(t)) for i, t in every.items()] + [(700, "", "en", "made", 0), (701, None, None, None, None)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, int(i in toxic)) for i in (*clean, *toxic) if i % 7]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    out = {r["doc_id"]: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert not out.keys() & (toxic.keys() | leaked.keys() | {600, 601})
    assert out.keys() >= clean.keys() | {602}
    assert all(out[i]["text"] == t and out[i]["token_ids"] for i, t in clean.items())
    assert out[602]["text"] == copies[602].split("\n", 1)[1] and out[602]["n_chars"] == len(out[602]["text"])
    assert [name for name, _ in corpus_pipeline.STAGES] == ["toxicity", "line dedup", "near dedup", "benchmark decontamination", "token ids"]


def test_stages_keep_the_columns_of_documents(spark, tmp_path):
    empty = spark.createDataFrame([], SCHEMA)
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, empty, str(tmp_path))
        assert out.columns == empty.columns and out.collect() == []
