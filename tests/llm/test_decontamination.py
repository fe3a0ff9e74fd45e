"""Benchmark items are found as by aligning every item with every document."""

import random
import time

import numpy as np
import pyarrow as pa

from wardline.llm.decontamination import _hashed, align, find_benchmark_items

ODD = [(900, None), (901, ""), (902, " \n "), (903, "123 !?"), (904, "word " * 30000)]


def _text(r: random.Random, letters: str, n: int) -> str:
    return " ".join("".join(r.choice(letters) for _ in range(r.randrange(2, 8))) for _ in range(n))


def _edited(r: random.Random, words: list[str], kind: int) -> list[str]:
    """A copy with words changed, left out, put in between or cut off; how many is up to chance."""
    rate, out = r.random() * 0.7, []
    for k, word in enumerate(words):
        if kind == 0:
            out.append(word if r.random() > rate else "new")
        elif kind == 1:
            out += [word] if r.random() > rate else []
        elif kind == 2:
            out += [word, "more"] if r.random() < rate else [word]
        elif k >= rate * len(words):
            out.append(word)
    return out


def test_equals_aligning_every_pair(spark):
    r = random.Random(11)
    vocabulary = [f"w{int(r.paretovariate(0.4)) % 3000}" for _ in range(3000)]  # a few words are very common
    items = [(k, " ".join(r.choices(vocabulary, k=r.randrange(2, 60)))) for k in range(40)]
    items[1] = (1, "two words")
    items[2] = (2, " ".join(f"third{k}" for k in range(30)))
    documents = []
    for k in range(250):
        copy = _edited(r, r.choice(items)[1].split(), k % 4)
        documents.append((k, " ".join([*r.choices(vocabulary, k=r.randrange(150)), *copy, *r.choices(vocabulary, k=r.randrange(50))])))
    documents[0] = (0, "here are two words in a text")
    documents[1] = (1, "a b " + " ".join("other" if k % 3 == 2 else f"third{k}" for k in range(30)))
    hashed = lambda texts: [w[a:b] for _, w, f in _hashed(pa.array(texts)) for a, b in zip(f[:-1], f[1:])]
    item_words, document_words = hashed([t for _, t in items]), hashed([t for _, t in documents])
    want = {(d, i): align(x, y)[0] / len(x) for d, y in enumerate(document_words) for i, x in enumerate(item_words)}
    want = {k: v for k, v in want.items() if v >= 0.5}
    rows, benchmark = spark.createDataFrame(documents, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    found = {(x.doc_id, x.item_id): x.similarity for x in find_benchmark_items(rows, benchmark).collect()}
    assert (0, 1) in found and round(found[1, 2], 3) == 0.517
    assert len(found.keys() & want.keys()) >= 0.98 * len(want) and len(want) > 150
    assert all(abs(want[k] - v) < 1e-9 for k, v in found.items())


def test_a_phrase_that_many_items_share_costs_little(spark):
    r = random.Random(12)
    phrase = "which of these is true"
    documents = [(k, " ".join(f"{_text(r, 'mnopqrst', 20)} {phrase}" for _ in range(20))) for k in range(200)]
    rows, took = spark.createDataFrame(documents, "doc_id long, text string").repartition(4).checkpoint(), {}
    for size in (500, 500, 8000):  # the first run only starts the workers
        items = spark.createDataFrame([(k, f"{phrase} {_text(r, 'abcdefghijkl', 25)}") for k in range(size)], "item_id long, text string")
        began = time.monotonic()
        assert find_benchmark_items(rows, items).collect() == []
        took[size] = time.monotonic() - began
    assert took[8000] < 3 * took[500] + 2


def test_benchmark_items_are_found_edited_or_not(spark):
    r = random.Random(5)
    items = [(k, _text(r, "abcdefghijkl", 30)) for k in range(20)] + [(50, ""), (51, None)]
    filler = lambda n: _text(r, "mnopqrst", n)
    edited = items[3][1].split()
    edited[5:7], edited[15], edited[22:22] = ["new"], "other", ["more", "words"]
    documents = [(1, f"{filler(50)} {items[0][1].upper()} {filler(9)}"), (2, filler(80)), (3, f"{filler(400)} {' '.join(edited)}"), *ODD]
    documents += [(k, f"{filler(5)} {items[7][1]}") for k in range(100, 160)]  # one item that many documents quote
    rows, benchmark = spark.createDataFrame(documents, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    found = {(x.doc_id, x.item_id): x for x in find_benchmark_items(rows, benchmark).collect()}
    assert set(found) == {(1, 0), (3, 3)} | {(k, 7) for k in range(100, 160)}
    assert found[1, 0].similarity == 1 and (found[1, 0].first_word, found[1, 0].last_word) == (50, 79)
    assert 0.7 < found[3, 3].similarity < 1
    assert find_benchmark_items(rows, benchmark.limit(0)).collect() == []
    assert find_benchmark_items(rows.limit(0), benchmark).collect() == []


def test_altered_items_are_found_however_many_documents_share_them(spark):
    r = random.Random(7)
    items = [(k, _text(r, "abcdefghijkl", 30)) for k in range(4)]
    filler = lambda n: _text(r, "mnopqrst", n)
    # Copies with the same changed word, and copies of the first 60 %; item 3 also has many whole copies.
    changed = {k: " ".join([*items[k][1].split()[:14], "other", *items[k][1].split()[15:]]) for k in (0, 3)}
    cut = {k: " ".join(items[k][1].split()[:18]) for k in (1, 2)}
    passages = [(0, changed[0])] * 21 + [(1, cut[1])] * 21 + [(2, cut[2])] * 1000 + [(3, changed[3])] * 1000 + [(3, items[3][1])] * 50
    documents = [(k, f"{filler(20)} {text} {filler(5)}") for k, (_, text) in enumerate(passages)]
    rows, benchmark = spark.createDataFrame(documents, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    found = {(x.doc_id, x.item_id): x.similarity for x in find_benchmark_items(rows, benchmark).collect()}
    assert set(found) == {(k, i) for k, (i, _) in enumerate(passages)}
    assert {round(found[k, i], 2) for k, (i, _) in enumerate(passages)} == {0.6, 0.95, 1.0}


def test_alignment_scores():
    a = np.arange(10)
    assert align(a, a) == (10.0, 10)
    assert align(a, np.array([99, 0, 1, 2, 50, 4, 5])) == (4.5, 7)
    assert align(a, a[:0]) == (0.0, 0)
