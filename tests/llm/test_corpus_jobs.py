"""The corpus jobs over whole tables, against plain Python and held-out labels."""

import collections
import os
import zlib

import pyarrow.parquet as pq
import pytest

from wardline.llm.language_id import corpus_languages
from wardline.llm.quality_classifier import corpus_quality_scores
from wardline.llm.sharding import sharded_corpus
from wardline.llm.toxicity import corpus_toxicity

from ..conftest import DATA_DIR

MEDIUM = os.path.join(DATA_DIR, "sf0.01")
# Enough labels to learn from.
LARGE = os.path.join(DATA_DIR, "sf0.1")


def _table(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def _held_out(doc_id: int, folds: int, fold: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % folds == fold


def _ranking_quality(scores: dict, labels: dict) -> float:
    """Chance that a text labelled 1 scores above one labelled 0."""
    good, bad = ([scores[k] for k, label in labels.items() if label == wanted] for wanted in (1, 0))
    return sum((g > b) + (g == b) / 2 for g in good for b in bad) / (len(good) * len(bad))


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_shards_of_the_corpus(spark, name):
    folder = os.path.join(DATA_DIR, name)
    texts = [(x["doc_id"], (x["text"] or "").encode()) for x in _table(folder, "documents")]
    found = sharded_corpus(spark, folder).collect()
    expected = collections.Counter((id, len(text) + 1, zlib.crc32(text)) for id, text in texts)
    assert collections.Counter((x.doc_id, x.size, x.text_crc32) for x in found) == expected
    slots, sizes = collections.defaultdict(list), collections.Counter()
    for x in found:
        assert (x.law, x.grown_shard) == ("bytes", None) and 0 <= x.shard < 16
        slots[x.shard].append(x.slot)
        sizes[x.shard] += x.size
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    # Each of the four levels may be off by one row.
    assert max(sizes.values()) - sum(sizes.values()) / 16 <= 4 * max(x.size for x in found)


def test_quality_of_held_out_documents(spark):
    found = {x.doc_id: x for x in corpus_quality_scores(spark, LARGE).collect()}
    assert sorted(found) == sorted(x["doc_id"] for x in _table(LARGE, "documents"))
    for id, x in found.items():
        assert x.held_out == _held_out(id, 5, 0) and 0 <= x.score <= 1 and x.predicted == (x.score >= 0.3)
    labels = {x["doc_id"]: x["quality"] for x in _table(LARGE, "labels") if x["doc_id"] in found and _held_out(x["doc_id"], 5, 0)}
    assert _ranking_quality({k: x.score for k, x in found.items()}, labels) >= 0.85


def test_toxicity_of_held_out_documents(spark):
    found = {x.doc_id: x for x in corpus_toxicity(spark, LARGE).collect()}
    assert sorted(found) == sorted(x["doc_id"] for x in _table(LARGE, "documents"))
    for id, x in found.items():
        assert x.held_out == _held_out(id, 3, 1) and 0 <= x.score <= 1 and x.predicted == (x.score >= 0.7)
    labels = {x["doc_id"]: x["toxic"] for x in _table(LARGE, "labels") if x["doc_id"] in found and _held_out(x["doc_id"], 3, 1)}
    assert _ranking_quality({k: x.score for k, x in found.items()}, labels) >= 0.85


def test_languages_of_held_out_documents(spark):
    documents = {x["doc_id"]: x for x in _table(MEDIUM, "documents")}
    found = {x.doc_id: x for x in corpus_languages(spark, MEDIUM).collect()}
    assert sorted(found) == sorted(documents)
    judged = []
    for id, x in found.items():
        text, lang = documents[id]["text"], documents[id]["lang"]
        assert x.held_out == _held_out(id, 4, 2) and 0 <= x.score <= 1
        lettered = any(c.isalpha() for c in text or "")
        assert (x.lang_pred == "und") == (not lettered)
        if x.held_out and lettered and lang is not None:
            judged.append(x.lang_pred == lang)
    assert sum(judged) >= 0.95 * len(judged) > 0
