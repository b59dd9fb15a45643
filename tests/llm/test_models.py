"""Trained corpus operators: accuracy on texts that they have not seen, and odd rows."""

import random

from pyspark.sql import functions as F

from periodix.llm import language, quality, toxicity


def sentences(rng, parts, n, extra=()):
    """Text of invented words, with some of ``extra`` put in."""
    words = ["".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(n)]
    for word in extra:
        words.insert(rng.randrange(len(words)), word)
    return " ".join(words)


def test_language_of_unseen_and_mixed_texts(spark):
    rng = random.Random(1)
    parts = {"xx": ["tha", "ing", "er", "on", "wh"], "yy": ["ción", "os", "ar", "lla", "que"]}
    model = language.train([(lang, sentences(rng, p, 80)) for lang, p in parts.items() for _ in range(40)])
    texts = [(lang, sentences(rng, p, 40)) for lang, p in parts.items() for _ in range(20)]
    texts += [("und", None), ("und", ""), ("und", "12 34 !"), ("xx", sentences(rng, parts["xx"], 60) + " " + sentences(rng, parts["yy"], 20))]
    found = language.identify(spark.createDataFrame(texts, "lang string, text string"), model)
    assert found.where("lang != lang_pred or score < 0 or score > 1").count() == 0
    assert found.where("lang = 'und' and score != 0").count() == 0
    assert language.identify(found.select("text"), language.train([])).where("lang_pred != 'und' and text is null").count() == 0


def test_toxic_words_are_recognised_in_unseen_texts(spark):
    rng = random.Random(2)
    parts, bad = ["tha", "ing", "er", "on", "wh", "re", "st"], ["grumbleflop", "zankwort", "mugglepuf"]
    make = lambda toxic: sentences(rng, parts, 60, rng.sample(bad, 2) if toxic else ())
    model = toxicity.train([make(True) for _ in range(120)], [make(False) for _ in range(240)])
    rows = [(int(t), make(t)) for t in [True, False] * 50] + [(0, None), (0, "")]
    found = toxicity.score_texts(spark.createDataFrame(rows, "toxic int, text string"), model)
    wrong = found.where((F.col("score") >= 0.5).cast("int") != F.col("toxic")).count()
    assert wrong <= 5 and found.where("score between 0 and 1").count() == len(rows)
    assert toxicity.train([], []).scorer()("anything") == 0.0


def test_origin_moves_a_doubtful_document(spark):
    rng = random.Random(3)
    good = [sentences(rng, ["tha", "ing", "er"], 50) for _ in range(60)]
    poor = ["GO NOW!! " * 20 + sentences(rng, ["tha"], 5) for _ in range(60)]
    rows = [(i, t, "fine" if i < 60 else "junk", None) for i, t in enumerate(good + poor)]
    rows += [(900, None, "fine", "a"), (901, None, "junk", "a"), (902, "", None, None)]
    docs = quality.with_features(spark.createDataFrame(rows, "doc_id int, text string, source string, lang string"))
    seen = docs.where("doc_id < 120 and doc_id % 2 = 0").collect()
    model = quality.train([(r.features, int(r.doc_id < 60)) for r in seen])
    found = {r.doc_id: r for r in quality.score_quality(docs, model, F.col("source"), F.col("lang")).collect()}
    assert len(found) == len(rows)
    assert all((found[i].score > 0.5) == (i < 60) for i in range(120))
    assert found[900].prior > 0.6 > 0.4 > found[901].prior
