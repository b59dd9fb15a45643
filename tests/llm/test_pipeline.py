"""The corpus pipeline from end to end on a small made-up corpus."""

import random

import corpus_pipeline
from periodix.session import run_folder


def test_every_stage_takes_effect_and_clean_documents_stay(spark):
    rng = random.Random(3)

    def words(n):
        return " ".join("".join(rng.choice("abcdefghiklmnoprstu") for _ in range(rng.randrange(3, 9))) for _ in range(n))

    passage, line = words(40), words(12)
    texts = {i: words(60) for i in range(40)}
    texts |= {40: texts[0], 41: texts[1] + " end", 42: f"{words(5)} {passage}", 43: None, 44: ""}
    texts |= {45: f"{line}\n{words(50)}", 46: f"{line}\n{words(50)}"}
    # "vilewordx" stands for an expression that marks toxic text.
    texts |= {i: f"{words(20)} vilewordx {words(20)}" for i in range(100, 130)}
    root = run_folder(spark, "small-corpus")
    docs = [(i, t, "en", "web", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{root}/documents.parquet")
    labels = [(i, 1, int(i >= 100)) for i in texts if i % 5]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")

    kept = corpus_pipeline.run(spark, root).collect()
    ids = {r.doc_id for r in kept}
    # The classifier has seen two dozen toxic texts only, so it may miss one of them.
    assert len([i for i in ids if i >= 100]) <= 2
    assert not ids & {40, 41, 42}
    assert set(range(40)) <= ids
    by_id = {r.doc_id: r.text for r in kept}
    assert by_id[45] == texts[45]
    assert by_id[46] == texts[46].split("\n")[1]
    assert all(r.copy in (1, 2) for r in kept)
