"""Pack tokenized documents into as few fixed-length sequences as possible.

Only the number of pieces of each length matters for a packing plan, and there are at
most `capacity` lengths, so the plan's size doesn't follow the corpus.  The plan is made
in two steps on those counts:

1. Dominance reduction (Martello and Toth): while a piece, longest first, has a partner
   that no other choice can beat, the pair is fixed, for all such pieces at once.
2. The rest is packed best-fit, longest first.

Pieces are then numbered within their length, and each number looks up its place.
"""

from __future__ import annotations

import bisect
import functools
import os
import string
import struct
import unicodedata
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.numbering import number_within
from wardline.session import shared_dir

# Words that a Python worker gathers, over all its tasks, before it forgets those not met since the last time.
REMEMBERED_WORDS = 250_000
# Put between words that are encoded together; it always gives the same single id.
MARK = "\x01"
TEXTS_AT_ONCE = 100
PIECES = "id long, piece int, start long, length long, ids_crc32 long"


class WordIds:
    """Ids (as little-endian bytes) of the words that a worker has met, each encoded once."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.mark = self.tokenizer.encode(MARK, add_special_tokens=False).ids
        self.known: dict[str, bytes] = {"": b""}
        self.older: dict[str, bytes] = {}

    def _learn(self, words: set[str]) -> None:
        """Remember the ids of words; many are encoded in one call, but those of a to z go straight to the model."""
        known, model = self.known, self.tokenizer.model
        simple = {w for w in words if w.isascii() and w.isalpha() and w.islower()}
        for word in simple:
            ids = [t.id for t in model.tokenize(word)]
            known[word] = struct.pack(f"<{len(ids)}I", *ids)
        words = words - simple
        plain = [w for w in words if MARK not in w]
        ids = np.array(self.tokenizer.encode_batch_fast([f" {MARK} ".join(plain)], add_special_tokens=False)[0].ids, "<u4")
        cuts = np.flatnonzero(ids == self.mark[0])
        if len(self.mark) == 1 and len(cuts) == len(plain) - 1:
            data, cuts = ids.tobytes(), [-1, *cuts.tolist(), len(ids)]
            known.update((w, data[4 * a + 4 : 4 * b]) for w, a, b in zip(plain, cuts, cuts[1:]))
            words = words - set(plain)
        for word in words:
            known[word] = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def _not_met(self, words: set[str]) -> set[str]:
        """Those of `words` without known ids; what was met before the last time of forgetting is known again."""
        missing = words.difference(self.known)
        new = missing.difference(self.older)
        again = missing - new
        self.known.update(zip(again, map(self.older.__getitem__, again)))
        return new

    def of(self, words: set[str]) -> dict[str, bytes]:
        """A table that holds the ids of all of `words`."""
        if len(self.known) > REMEMBERED_WORDS:
            self.older, self.known = self.known, {"": b""}
        new, known, parts = self._not_met(words), self.known, {}
        for word in new:
            # Letters are encoded apart from the signs after them, and ASCII ones in lower case.
            letters = word.rstrip(string.punctuation)
            base = letters.lower() if letters.isascii() else letters
            if base != word and unicodedata.normalize("NFC", letters).lower().isalpha():
                parts[word] = (base, word[len(letters) :])
        unknown = self._not_met(new.difference(parts).union(*parts.values()))
        if unknown:
            self._learn(unknown)
        known.update((w, known[a] + known[b]) for w, (a, b) in parts.items())
        return known


@functools.lru_cache(maxsize=1)
def _word_ids(tokenizer_file: str) -> WordIds:
    return WordIds(tokenizer_file)


def _cutter(tokenizer_file: str, end_id: int, capacity: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_ids, end = _word_ids(tokenizer_file), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            out: list[tuple] = []
            for first in range(0, len(batch), TEXTS_AT_ONCE):
                rows = batch.slice(first, TEXTS_AT_ONCE)
                texts = [(text or "").replace("\n", " ").split(" ") for text in rows.column(1).to_pylist()]
                known = word_ids.of(set().union(*texts))
                for id, words in zip(rows.column(0).to_pylist(), texts):
                    ids = b"".join(map(known.__getitem__, words)) + end
                    for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                        part = ids[at : at + 4 * capacity]
                        out.append((id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = list(zip(*out)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                ["id", "piece", "start", "length", "ids_crc32"],
            )

    return cut


def tokenized_pieces(documents: DataFrame, tokenizer_file: str, end_id: int, capacity: int, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Token pieces of each document: id, piece (from 0), start, length and the CRC-32 of its ids.

    A document's ids are those of its text and then `end_id`; a null text has only the
    latter.  Documents over `capacity` ids are cut into pieces of that length.  The
    tokenizer must treat white space as a boundary that leaves no token, as
    lower-casing word vocabularies do.
    """
    return documents.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text")).mapInArrow(
        _cutter(tokenizer_file, end_id, capacity), PIECES
    )


@dataclass
class Pattern:
    """`times` sequences filled alike: runs of (length, copies)."""

    times: int
    runs: list[tuple[int, int]]


def _dominating_set(length: int, lengths: list[int], counts: dict[int, int], capacity: int) -> list[int] | None:
    """Partners for a piece that are at least as good as any other choice; None if none is provably so.

    `lengths` are ascending; the piece itself is taken out of `counts`.
    """
    room = capacity - length
    fit = bisect.bisect_right(lengths, room)
    while fit and not counts[lengths[fit - 1]]:
        fit -= 1
    if not fit:
        return []
    best = lengths[fit - 1]
    if best == room:
        return [best]
    smallest = []
    for x in lengths[:fit]:
        smallest += [x] * min(counts[x], 3 - len(smallest))
        if len(smallest) == 3:
            break
    if len(smallest) < 2 or smallest[0] + smallest[1] > room:
        return [best]  # only one more piece fits, and this is the largest
    if len(smallest) < 3 or sum(smallest) > room:
        # Two at most fit: one piece as long as any fitting pair beats every pair.
        pair, low, high = 0, 0, fit - 1
        while low <= high and pair < best:
            total = lengths[low] + lengths[high]
            usable = counts[lengths[low]] and counts[lengths[high]] and (low != high or counts[lengths[low]] > 1)
            if total > room or not counts[lengths[high]]:
                high -= 1
            else:
                pair, low = max(pair, total if usable else 0), low + 1
        if best >= pair:
            return [best]
    return None


def packing_plan(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Fill sequences of `capacity` with `counts[length]` pieces of each length (1 to capacity)."""
    counts = {length: n for length, n in counts.items() if n}
    lengths = sorted(counts)
    patterns: list[Pattern] = []
    for length in reversed(lengths):
        while counts[length]:
            counts[length] -= 1
            partners = _dominating_set(length, lengths, counts, capacity)
            counts[length] += 1
            if partners is None:
                break
            mate = partners[0] if partners else None
            times = counts[length] if mate is None else counts[length] // 2 if mate == length else min(counts[length], counts[mate])
            patterns.append(Pattern(times, [(length, 1)] + ([(mate, 1)] if mate else [])))
            counts[length] -= times
            if mate:
                counts[mate] -= times
    # Best fit: the fullest open sequences that still take the piece come first.
    open_by_room: dict[int, list[Pattern]] = {}
    rooms: list[int] = []

    def put(room: int, pattern: Pattern) -> None:
        if room not in open_by_room:
            open_by_room[room] = []
            bisect.insort(rooms, room)
        open_by_room[room].append(pattern)

    for length in reversed(lengths):
        left = counts[length]
        while left:
            at = bisect.bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                pattern = open_by_room[room].pop()
                if not open_by_room[room]:
                    del open_by_room[room], rooms[at]
            else:
                room, pattern = capacity, Pattern(left, [])
            copies = min(room // length, left)
            times = min(pattern.times, left // copies)
            if times < pattern.times and pattern.runs:
                put(room, Pattern(pattern.times - times, list(pattern.runs)))
            put(room - copies * length, Pattern(times, [*pattern.runs, (length, copies)]))
            left -= times * copies
    return patterns + [p for group in open_by_room.values() for p in group]


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add sequence_id and offset to `pieces` (id, piece, start, length, ...): its sequence and its place there.

    Sequences hold at most `capacity` tokens and are filled from 0 without gaps.  Equal
    lengths are interchangeable.  An empty table gives an empty table.
    """
    spark = pieces.sparkSession
    shared_dir(spark)
    # Range partitioning reads its input twice; the texts are to be tokenized once.
    numbered = number_within(pieces.checkpoint(), "length", ["id", "piece", "start"], "_rank").checkpoint()
    counts = {r["length"]: r["n"] for r in numbered.groupBy("length").agg(F.count("*").alias("n")).collect()}
    used = dict.fromkeys(counts, 0)
    rows, sequence = [], 0
    for pattern in packing_plan(counts, capacity):
        offset = 0
        for length, copies in pattern.runs:
            rows.append((length, used[length], copies, sequence, offset))
            used[length] += copies * pattern.times
            offset += copies * length
        sequence += pattern.times
    # One row for each run: the ranks from `_from` on take `_copies` places in each sequence from `_sequence` on.
    starts: dict[int, list] = {}
    for length, first, copies, sequence, offset in rows:
        starts.setdefault(length, []).append((first, copies, sequence, offset))
    plan = spark.createDataFrame(
        [(length, sorted(runs)) for length, runs in starts.items()],
        "_length long, _runs array<struct<first:long,copies:long,sequence:long,offset:long>>",
    )
    placed = numbered.join(F.broadcast(plan), F.col("length") == F.col("_length"))
    placed = placed.withColumn("_run", F.expr("element_at(filter(_runs, r -> r.first <= _rank), -1)"))
    return placed.select(
        *pieces.columns,
        F.expr("_run.sequence + (_rank - _run.first) div _run.copies").alias("sequence_id"),
        F.expr("_run.offset + (_rank - _run.first) % _run.copies * length").alias("offset"),
    )


def packed_corpus(spark: SparkSession, folder: str, tokenizer_dir: str | None = None, capacity: int = 4096) -> DataFrame:
    """Every document of the documents table in sequences of 4096 tokens of the lower-casing word vocabulary."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = tokenized_pieces(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer, 1, capacity)
    return pack(pieces, capacity).withColumnRenamed("id", "doc_id")
