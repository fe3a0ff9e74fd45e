"""Find benchmark items inside documents, also edited ones.

1. Every item is represented by its pairs of neighbouring words.  Pairs that many items share
   are left out as long as no copy can go unnoticed without them; the rest are its seeds.
   Of an item so short that one word reaches the smallest score, every word is a seed.
2. Documents are searched for seeds, also with one word put between the two.  Each one found
   marks the passage where its item would lie.  Passages with too few seeds, or too few of
   the item's words, can't reach the smallest score and are dropped.
3. In the others, the item's words are aligned with the document's by Smith-Waterman, which
   allows for changed, missing and added words.  The score is the alignment's share of a
   perfect copy's.

What is found in a document doesn't depend on the other documents, which are read once and
never shuffled.  A benchmark too large for a task's memory is searched for in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.words import mix, text_slices, word_hashes, word_spans
from wardline.session import shared_dir

# A pair of words is common if more items than this have it.
COMMON = 20
BLOCK_BYTES = 16 << 20
# Seeds found, or words of passages, that are looked at together.
PORTION = 1 << 20
MATCH, MISMATCH, GAP = 1.0, -0.5, -0.5
HITS = "doc_id long, item_id long, similarity double, first_word long, last_word long"


def align(item: np.ndarray, passage: np.ndarray) -> tuple[float, int]:
    """Best local alignment score of two word sequences (Smith-Waterman), and its end in `passage`."""
    steps = -GAP * np.arange(len(passage) + 1)
    row, best, end = np.zeros(len(passage) + 1), 0.0, 0
    for word in item:
        new = np.maximum(0.0, row + GAP)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(passage == word, MATCH, MISMATCH))
        # A gap in the item costs the same for each word, so a running maximum finds the best start.
        row = np.maximum.accumulate(new + steps) - steps
        top = int(row.argmax())
        if row[top] > best:
            best, end = float(row[top]), top
    return best, end


def _hashed(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (index of the first text, its and the next texts' words, index of each text's first word)."""
    for first, data, offsets in text_slices(column):
        starts, ends, firsts = word_spans(data, offsets)
        yield first, word_hashes(data, starts, ends), firsts


def _pairs(words: np.ndarray, firsts: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the pairs of words that lie `distance` apart in one text, and their places; at 0 a word is its own partner.

    A text of one word has a pair of that word and nothing.
    """
    text = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    places = np.arange(len(words))
    inside = places + distance < firsts[text + 1]
    second = np.zeros(len(words), np.uint64)
    second[inside] = words[places[inside] + distance]
    if distance == 1:
        inside |= np.diff(firsts)[text] == 1
    return mix(words * np.uint64(0x9E3779B97F4A7C15) + second * np.uint64(0xC2B2AE3D27D4EB4F))[inside], places[inside]


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its length says, one range after the other."""
    return np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)


def _portions(sizes: np.ndarray) -> Iterator[slice]:
    """Cut a list into parts whose sizes add up to about PORTION; an element is never cut."""
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // PORTION)) + 1
    for a, b in zip([0, *cuts], [*cuts, len(sizes)]):
        yield slice(int(a), int(b))


@dataclass
class Items:
    """A block of benchmark items, ready to be searched for."""

    ids: list[int]
    words: np.ndarray
    firsts: np.ndarray  # of each item's words
    seeds: np.ndarray  # ascending hashes, with the item and the place in it of each
    owners: np.ndarray
    places: np.ndarray
    needed: np.ndarray  # seeds that a copy of each item has at least
    maybe: np.ndarray  # whether a hash with these last 22 bits is a seed
    distances: tuple[int, ...]  # between the words that documents are searched for; 0 for single ones


def _seeds(pairs: np.ndarray, spread: np.ndarray, length: int, least: float) -> tuple[np.ndarray, int]:
    """Which of an item's pairs are seeds, and how many of them a copy scoring `least` has.

    Words outside of shared pairs stand alone between edits, and add at most a quarter of
    their number to a score.  So common pairs may be left out while they cover so few words
    that these and lone words can't make up a score.
    """
    seeds, covered = np.ones(len(pairs), bool), np.zeros(len(pairs) + 1, bool)
    room = (least * length - 0.5 - length / 4) / 0.75
    for k in np.argsort(-spread, kind="stable"):
        before = covered.copy()
        covered[k : k + 2] = True
        if spread[k] <= COMMON or covered.sum() >= room:
            covered = before
            break
        seeds[k] = False
    return seeds, max(1, int((room - covered.sum()) / 2))


def _prepared(rows: list[tuple[int, str]], least: float) -> Items:
    words = [found[a:b] for _, found, firsts in _hashed(pa.array([t for _, t in rows], pa.string())) for a, b in zip(firsts[:-1], firsts[1:])]
    single = [len(w) > 1 and least * len(w) <= 1 for w in words]
    pairs = [_pairs(w, np.array([0, len(w)]), 0 if one else 1)[0] for w, one in zip(words, single)]
    known, counts = np.unique(np.concatenate([np.unique(p) for p in pairs]), return_counts=True)
    seeds, owners, places, needed = [], [], [], []
    for k, found in enumerate(pairs):
        chosen, n = _seeds(found, counts[np.searchsorted(known, found)], len(words[k]), least)
        seeds.append(found[chosen])
        owners.append(np.full(chosen.sum(), k))
        places.append(np.flatnonzero(chosen))
        needed.append(n)
    seeds = np.concatenate(seeds)
    order = np.argsort(seeds, kind="stable")
    maybe = np.zeros(1 << 22, bool)
    maybe[seeds & np.uint64((1 << 22) - 1)] = True
    firsts = np.concatenate([[0], np.cumsum([len(w) for w in words])])
    return Items([i for i, _ in rows], np.concatenate(words), firsts, seeds[order], np.concatenate(owners)[order], np.concatenate(places)[order], np.array(needed), maybe, (0, 1, 2) if any(single) else (1, 2))


def _passages(items: Items, words: np.ndarray, firsts: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (texts, items, first words, ends) of the passages where items may lie, all of a text's at once."""
    hashes, at = (np.concatenate(x) for x in zip(*(_pairs(words, firsts, distance) for distance in items.distances)))
    near = np.flatnonzero(items.maybe[hashes & np.uint64(len(items.maybe) - 1)])
    hashes, at = hashes[near], at[near]
    low = np.searchsorted(items.seeds, hashes)
    times = np.searchsorted(items.seeds, hashes, "right") - low
    owner = np.searchsorted(firsts, at, "right") - 1
    order = np.lexsort((at, owner))[: len(at)]
    order = order[times[order] > 0]
    low, times, at, owner = low[order], times[order], at[order], owner[order]
    for part in _portions(np.bincount(owner, times, len(firsts) - 1).astype(np.int64)):
        some = slice(*np.searchsorted(owner, [part.start, part.stop]))
        seed = _ranges(low[some], times[some])
        place, text = np.repeat(at[some], times[some]), np.repeat(owner[some], times[some])
        item = items.owners[seed]
        length = items.firsts[item + 1] - items.firsts[item]
        # Where the whole item would lie if it were copied around this seed, and its length on both sides.
        start = place - items.places[seed]
        order = np.lexsort((start, item, text))
        text, item, start, length = text[order], item[order], start[order], length[order]
        begin, end = np.maximum(firsts[text], start - length), np.minimum(firsts[text + 1], start + 2 * length)
        fresh = np.ones(len(text) + 1, bool)
        fresh[1:-1] = (text[1:] != text[:-1]) | (item[1:] != item[:-1]) | (begin[1:] > end[:-1])
        heads = np.flatnonzero(fresh)
        enough = np.diff(heads) >= items.needed[item[heads[:-1]]]
        first, last = heads[:-1][enough], heads[1:][enough] - 1
        yield text[first], item[first], begin[first], end[last]


def _words_held(items: Items, found: np.ndarray, words: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """How many words of its item each passage has; no alignment can match more."""
    lengths, held = items.firsts[found + 1] - items.firsts[found], np.zeros(len(found), np.int64)
    for part in _portions(lengths + ends - begins):
        wanted, there = lengths[part], (ends - begins)[part]
        # Words of different passages must not meet.
        salts = np.arange(len(wanted), dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        left = items.words[_ranges(items.firsts[found[part]], wanted)] + np.repeat(salts, wanted)
        right = words[_ranges(begins[part], there)] + np.repeat(salts, there)
        held[part] = np.bincount(np.repeat(np.arange(len(wanted)), wanted), np.isin(left, right), len(wanted))
    return held


def _search(documents: DataFrame, rows: list[tuple[int, str]], least: float) -> DataFrame:
    shared = documents.sparkSession.sparkContext.broadcast(_prepared(rows, least))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value
        for batch in batches:
            out = []
            for first, words, firsts in _hashed(batch.column("text")):
                best: dict[tuple[int, int], tuple[float, int, int]] = {}
                for texts, found, begins, ends in _passages(items, words, firsts):
                    held = _words_held(items, found, words, begins, ends)
                    near = np.flatnonzero(held / (items.firsts[found + 1] - items.firsts[found]) >= least)
                    for text, item, a, b in zip(*(x[near].tolist() for x in (texts, found, begins, ends))):
                        score, end = align(items.words[items.firsts[item] : items.firsts[item + 1]], words[a:b])
                        if score > best.get((text, item), (0.0,))[0]:
                            best[text, item] = (score, a, a + end)
                for (text, item), (score, a, b) in best.items():
                    whole = items.words[items.firsts[item] : items.firsts[item + 1]]
                    similarity = score / (MATCH * len(whole))
                    if similarity >= least:
                        _, back = align(whole[::-1], words[a:b][::-1])
                        out.append((batch.column("id")[first + text].as_py(), items.ids[item], similarity, int(b - back - firsts[text]), int(b - 1 - firsts[text])))
            columns = list(zip(*out)) or [[]] * 5
            kinds = (pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["doc_id", "item_id", "similarity", "first_word", "last_word"])

    return documents.mapInArrow(search, HITS)


def find_benchmark_items(documents: DataFrame, benchmark: DataFrame, least: float = 0.5, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Return one row for each document and benchmark item that it holds: (doc_id, item_id, similarity, first_word, last_word).

    similarity is 1 for a whole copy; `least` is the smallest reported.  The words are the
    best alignment's, counted from 0 in the document.  `benchmark` has item_id and text;
    items without words and null or empty documents match nothing.  An item of one word is
    matched only by documents that consist of it.  Rows that repeat a document or an item
    each give their own rows.
    """
    shared_dir(documents.sparkSession)
    documents = documents.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    benchmark = benchmark.where(F.col("text").rlike(r"[^\x20\x09-\x0D]")).select("item_id", "text")
    blocks = 1 + (benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    found = documents.sparkSession.createDataFrame([], HITS)
    for block in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).orderBy("item_id").collect()
        if rows:
            found = found.union(_search(documents, [tuple(r) for r in rows], least))
    return found


def corpus_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of the documents table that hold items of the benchmark table."""
    return find_benchmark_items(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
