import itertools
import os
import random
import re

from pyspark.sql import functions as F

from wardline.llm.components import connected_components
from wardline.llm.near_duplicates import near_duplicate_components

BLANKS = r"[^\x20\x09-\x0D]+"


def brute_force(texts: dict, words: int, percent: int) -> dict:
    sets = {}
    for id, text in texts.items():
        w = re.findall(BLANKS, (text or "").lower())
        sets[id] = {tuple(w[k : k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
    root = {id: id for id in sets}
    for _ in sets:
        for a, b in itertools.combinations(sorted(sets), 2):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
    return {id: (len(sets[id]), root[id]) for id in sets}


def test_components_match_brute_force(spark):
    r = random.Random(4)
    base = [f"w{r.randrange(500)}" for _ in range(120)]
    texts = {1: None, 2: "", 3: " \n\t", 4: "one", 5: "One", 6: "two words", 7: "a b c", 8: "a b c d", 9: "x\u00a0y z q"}
    for id in range(20, 90):  # copies with zero to eight changed words
        w = list(base)
        for _ in range(r.randrange(9)):
            w[r.randrange(len(w))] = f"v{r.randrange(10**6)}"
        texts[id] = " ".join(w)
    for id in range(100, 120):
        texts[id] = " ".join(f"u{r.randrange(10**6)}" for _ in range(r.randrange(1, 80)))
    for id in range(200, 230):
        texts[id] = texts[20]
    texts[300] = " ".join(f"t{k}" for k in range(30_000))
    texts[301] = texts[300] + " tail"
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string").withColumn("id", F.lit("clash"))
    for words, percent in ((3, 85), (5, 80)):
        got = {x.doc_id: (x.n_shingles, x.component_id) for x in near_duplicate_components(rows, words, percent).collect()}
        assert got == brute_force(texts, words, percent)


def test_empty_table_and_repeated_ids(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicate_components(empty).collect() == []
    rows = spark.createDataFrame([(5, "a b c d e f"), (5, "a b c d e f"), (9, "a b c d e f"), (None, "a b c d e f")], "doc_id long, text string")
    assert sorted((x.doc_id, x.component_id) for x in near_duplicate_components(rows).collect()) == [(5, 5), (5, 5), (9, 5)]


def test_connected_components_of_a_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 130)] + [(7, 7), (200, 200), (None, 3)]
    found = {x.id: x.component for x in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {k: 0 for k in range(41)} | {k: 100 for k in range(100, 130)} | {200: 200}


def _shuffled_bytes(spark) -> int:
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
    files = [os.path.join(at, name) for folder in folders for at, _, names in os.walk(folder.getPath()) for name in names]
    return sum(os.path.getsize(f) for f in files if f.endswith(".data") and os.path.exists(f))


def test_only_likely_copies_are_shuffled(spark):
    r = random.Random(5)
    text = lambda n: " ".join(f"w{r.randrange(10**6)}" for _ in range(n))
    # Texts that have three quarters of their words in common with another one share bands, but aren't near copies.
    starts = [text(225) for _ in range(1000)]
    documents = [(k, f"{starts[k % 1000]} {text(75)}") for k in range(2000)] + [(2000, starts[0] + " " + text(2)), (2001, starts[0])]
    rows = spark.createDataFrame(documents, "doc_id long, text string").repartition(4).checkpoint()
    before = _shuffled_bytes(spark)
    found = near_duplicate_components(rows).where("NOT kept").collect()
    assert [(x.doc_id, x.component_id) for x in found] == [(2001, 2000)]
    assert _shuffled_bytes(spark) - before < sum(len(t) for _, t in documents) / 2
