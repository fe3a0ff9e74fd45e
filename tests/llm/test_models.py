import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from wardline.llm import language_id, quality_classifier, toxicity

ODD = [(900, None), (901, ""), (902, " \n "), (903, "123 !?"), (904, "word " * 30000)]


def _text(r: random.Random, letters: str, n: int) -> str:
    return " ".join("".join(r.choice(letters) for _ in range(r.randrange(2, 8))) for _ in range(n))


def test_quality_classifier_separates_held_out_texts(spark):
    r = random.Random(1)
    made = [(k, _text(r, "abcdefgh", 60) + (" *** $$$" * 20 if k % 2 else ""), 1 - k % 2) for k in range(300)]
    weights = quality_classifier.fit(pd.DataFrame(made[:200], columns=["id", "text", "label"]))
    rows = spark.createDataFrame([x[:2] for x in made[200:]] + ODD, "doc_id long, text string").withColumn("score", F.lit("clash"))
    scores = {x.doc_id: x.score for x in quality_classifier.score(rows, weights).collect()}
    assert len(scores) == 105 and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[k] > 0.5) == (label == 1) for k, _, label in made[200:])


def test_language_id_on_held_out_texts(spark):
    r = random.Random(2)
    letters = {"xx": "abcde", "yy": "defgh", "zz": "ijkl\u00e9"}
    made = [(k, _text(r, letters[lang], 40), lang) for k in range(300) for lang in [sorted(letters)[k % 3]]]
    model = language_id.fit(pd.DataFrame(made[:200], columns=["id", "text", "label"]), steps=4000)
    rows = spark.createDataFrame([x[:2] for x in made[200:]] + ODD, "doc_id long, text string")
    found = {x.doc_id: x for x in language_id.identify(rows, model).collect()}
    assert sum(found[k].lang_pred == lang for k, _, lang in made[200:]) >= 98
    assert [found[k].lang_pred for k in (900, 901, 902, 903)] == ["und"] * 4 and found[904].lang_pred in letters


def test_toxicity_finds_a_marked_word_anywhere(spark):
    # "grobble" stands for a toxic word; it is made up for the test.
    r = random.Random(3)
    made = []
    for k in range(300):
        words = _text(r, "abcdefgh", 150).split()
        for _ in range(3 * (k % 2)):
            words[r.randrange(150)] = "grobble"
        made.append((k, " ".join(words), k % 2))
    net = toxicity.fit(pd.DataFrame(made[:200], columns=["id", "text", "label"]), rounds=3, steps=60)
    rows = spark.createDataFrame([x[:2] for x in made[200:]] + ODD, "doc_id long, text string")
    scores = {x.doc_id: x.score for x in toxicity.score(rows, net).collect()}
    assert len(scores) == 105 and [scores[k] for k in (900, 901, 902)] == [0, 0, 0]
    assert sum((scores[k] >= 0.7) == (label == 1) for k, _, label in made[200:]) >= 95


def test_toxicity_gradients_match_differences():
    random_ = np.random.default_rng(0)
    net = {k: v.astype(np.float64) for k, v in toxicity.new_network().items()}
    inputs = random_.normal(size=(3, toxicity.WINDOW, toxicity.WORD_SIZE + toxicity.CHARACTER_SIZE))
    mask, labels = np.ones((3, toxicity.WINDOW), bool), np.array([0.0, 1.0, 1.0])
    mask[1, 20:] = False

    def loss() -> float:
        gates = {s: inputs @ net[f"in_{s}"] + net[f"bias_{s}"] for s in "fb"}
        score = toxicity.forward(net, gates, mask)
        return float(np.mean(np.log1p(np.exp(score)) - labels * score))

    grads, _ = toxicity._gradients(net, inputs, mask, labels)
    for name in ("in_f", "state_b", "attend", "focus", "out", "bias_f"):
        at = tuple(int(random_.integers(n)) for n in net[name].shape)
        net[name][at] += 1e-3
        up = loss()
        net[name][at] -= 2e-3
        down = loss()
        net[name][at] += 1e-3
        assert abs((up - down) / 2e-3 - grads[name][at]) < 1e-3, name
