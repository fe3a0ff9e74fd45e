"""Toxicity of documents: a bidirectional gated recurrent network with attention pooling.

Every word enters as two vectors: its own hashed embedding, and the mean of its hashed
character trigrams' embeddings, which also covers misspelt words.  The network reads
windows of 32 words, each overlapping the next by half, over the whole text; attention
weighs the words of a window, and the most toxic window gives the document's score.

Only whole documents are labelled.  Training therefore starts on all windows of the
labelled documents and then goes on with each document's highest-scoring windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.samples import labelled_texts
from wardline.llm.words import lower_case, mix, text_slices, word_hashes, word_spans

WINDOW, STRIDE = 32, 16
WORDS, TRIGRAMS = 1 << 14, 1 << 13
WORD_SIZE, CHARACTER_SIZE, HIDDEN = 12, 8, 8
WINDOWS_AT_ONCE = 4096
FEW_TEXTS = 8


def new_network(seed: int = 5) -> dict[str, np.ndarray]:
    random, inputs = np.random.default_rng(seed), WORD_SIZE + CHARACTER_SIZE
    shapes = {"word": (WORDS, WORD_SIZE), "character": (TRIGRAMS, CHARACTER_SIZE), "attend": (2 * HIDDEN, HIDDEN), "focus": (HIDDEN,), "out": (2 * HIDDEN,)}
    for side in "fb":
        shapes |= {f"in_{side}": (inputs, 3 * HIDDEN), f"state_{side}": (HIDDEN, 3 * HIDDEN), f"bias_{side}": (3 * HIDDEN,)}
    net = {k: random.normal(0, 0.3, s).astype(np.float32) for k, s in shapes.items()}
    # Words never trained on count for nothing.
    return net | {"word": np.zeros(shapes["word"], np.float32), "character": 0.1 * net["character"], "bias": np.zeros(1, np.float32)}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def vocabulary(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words of a run of texts: their bucket, trigram buckets and where each word's begin; each position's word; texts' first words."""
    starts, ends, firsts = word_spans(data, offsets)
    distinct, at, place = np.unique(word_hashes(data, starts, ends), return_index=True, return_inverse=True)
    starts, lengths = starts[at], (ends - starts)[at]
    heads = np.concatenate([[0], np.cumsum(lengths)])
    inside = np.arange(heads[-1]) - np.repeat(heads[:-1], lengths)
    position, left = np.repeat(starts, lengths) + inside, np.repeat(lengths, lengths) - inside
    low = np.append(lower_case(data), np.zeros(2, np.uint8)).astype(np.uint64)
    code = low[position] + np.where(left > 1, low[position + 1], 0) * np.uint64(256) + np.where(left > 2, low[position + 2], 0) * np.uint64(65536)
    return (distinct % np.uint64(WORDS)).astype(np.int64), (mix(code) % np.uint64(TRIGRAMS)).astype(np.int64), heads, place, firsts


def word_inputs(net: dict[str, np.ndarray], words: np.ndarray, trigrams: np.ndarray, heads: np.ndarray) -> np.ndarray:
    """Input vectors of distinct words."""
    if not len(words):
        return np.zeros((0, WORD_SIZE + CHARACTER_SIZE), np.float32)
    characters = np.add.reduceat(net["character"][trigrams], heads[:-1]) / np.diff(heads)[:, None]
    return np.concatenate([net["word"][words], characters.astype(np.float32)], axis=1)


def windows(firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word positions of all windows (-1 past a text's end), and each window's text."""
    counts = np.diff(firsts)
    each = np.where(counts > 0, 1 + np.maximum(0, -(-(counts - WINDOW) // STRIDE)), 0)
    text = np.repeat(np.arange(len(counts)), each)
    number = np.arange(len(text)) - np.repeat(np.cumsum(each) - each, each)
    at = (firsts[text] + number * STRIDE)[:, None] + np.arange(WINDOW)
    return np.where(at < firsts[text + 1][:, None], at, -1), text


def forward(net: dict[str, np.ndarray], gates: dict[str, np.ndarray], mask: np.ndarray, keep: list | None = None) -> np.ndarray:
    """Score before the sigmoid of each window; `gates` are the words' parts of the gates, (windows, words, 3 * HIDDEN)."""
    n = len(mask)
    states = np.zeros((n, WINDOW, 2 * HIDDEN), np.float32)
    for side, order in (("f", range(WINDOW)), ("b", range(WINDOW - 1, -1, -1))):
        h, weights = np.zeros((n, HIDDEN), np.float32), net[f"state_{side}"]
        for t in order:
            x, own = gates[side][:, t], h @ weights
            zr = _sigmoid(x[:, : 2 * HIDDEN] + own[:, : 2 * HIDDEN])
            z, r = zr[:, :HIDDEN], zr[:, HIDDEN:]
            c = np.tanh(x[:, 2 * HIDDEN :] + r * own[:, 2 * HIDDEN :])
            z = z * mask[:, t, None]  # past the end of a text the state stays as it is
            if keep is not None:
                keep.append((side, t, h, z, zr, c, own[:, 2 * HIDDEN :]))
            h = h + z * (c - h)
            states[:, t, HIDDEN * (side == "b") :][:, :HIDDEN] = h
    seen = np.tanh(states @ net["attend"])
    focus = np.where(mask, seen @ net["focus"], -1e9)
    focus = np.exp(focus - focus.max(axis=1, keepdims=True))
    focus /= focus.sum(axis=1, keepdims=True)
    pooled = np.einsum("nt,nth->nh", focus, states)
    if keep is not None:
        keep.append((states, seen, focus, pooled))
    return pooled @ net["out"] + net["bias"]


def _gradients(net: dict[str, np.ndarray], inputs: np.ndarray, mask: np.ndarray, labels: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Gradients of the mean log loss by parameter, and by the windows' input vectors."""
    keep: list = []
    gates = {s: inputs @ net[f"in_{s}"] + net[f"bias_{s}"] for s in "fb"}
    score = forward(net, gates, mask, keep)
    states, seen, focus, pooled = keep.pop()
    error = ((_sigmoid(score) - labels) / len(labels)).astype(np.float32)
    out = {"out": pooled.T @ error, "bias": error.sum(keepdims=True)}
    d_pooled = error[:, None] * net["out"]
    d_states = focus[:, :, None] * d_pooled[:, None]
    d_focus = np.einsum("nth,nh->nt", states, d_pooled)
    d_focus = focus * (d_focus - (focus * d_focus).sum(axis=1, keepdims=True))
    out["focus"] = np.einsum("nt,nth->h", d_focus, seen)
    d_seen = d_focus[:, :, None] * net["focus"] * (1 - seen**2)
    out["attend"] = np.einsum("nti,ntj->ij", states, d_seen)
    d_states += d_seen @ net["attend"].T
    d_gates = {s: np.zeros_like(gates[s]) for s in "fb"}
    back = {s: np.zeros((len(mask), HIDDEN), np.float32) for s in "fb"}
    out |= {f"state_{s}": np.zeros_like(net[f"state_{s}"]) for s in "fb"}
    for side, t, h, z, zr, c, own in reversed(keep):
        d_h = back[side] + d_states[:, t, HIDDEN * (side == "b") :][:, :HIDDEN]
        r = zr[:, HIDDEN:]
        d_c = d_h * z * (1 - c**2)
        d_z = d_h * (c - h) * mask[:, t, None] * zr[:, :HIDDEN] * (1 - zr[:, :HIDDEN])
        d_r = d_c * own * r * (1 - r)
        d_gates[side][:, t] = np.concatenate([d_z, d_r, d_c], axis=1)
        d_own = np.concatenate([d_z, d_r, d_c * r], axis=1)
        out[f"state_{side}"] += h.T @ d_own
        back[side] = d_h * (1 - z) + d_own @ net[f"state_{side}"].T
    d_inputs = 0
    for s in "fb":
        out[f"in_{s}"] = np.einsum("nti,ntj->ij", inputs, d_gates[s])
        out[f"bias_{s}"] = d_gates[s].sum(axis=(0, 1))
        d_inputs = d_inputs + d_gates[s] @ net[f"in_{s}"].T
    return out, d_inputs


def fit(sample: pd.DataFrame, rounds: int = 3, batch: int = 256, steps: int = 80, rate: float = 0.01) -> dict[str, np.ndarray]:
    """Train on columns text and label (0 or 1)."""
    net, random = new_network(), np.random.default_rng(1)
    labels = sample["label"].to_numpy(np.float32)
    if len(set(labels.tolist())) < 2:
        return net | {"out": np.zeros_like(net["out"])}
    data = np.frombuffer("".join(sample["text"]).encode("utf-8", "replace"), np.uint8)
    offsets = np.concatenate([[0], np.cumsum([len(t.encode("utf-8", "replace")) for t in sample["text"]])])
    words, trigrams, heads, place, firsts = vocabulary(data, offsets)
    at, text = windows(firsts)
    # Words of few texts would only be learnt by heart.
    seen_in = np.unique(place * len(labels) + np.repeat(np.arange(len(labels)), np.diff(firsts))) // len(labels)
    rare = np.bincount(words[seen_in], minlength=WORDS) < FEW_TEXTS
    first, second = ({k: np.zeros_like(v) for k, v in net.items()} for _ in range(2))
    step = 0
    for turn in range(rounds):
        chosen = np.arange(len(at))
        if turn:  # the highest-scoring window of each toxic document, the three highest of the others
            scores = _window_scores(net, words, trigrams, heads, place, at)
            order = np.lexsort((-scores, text))
            rank = np.arange(len(order)) - np.searchsorted(text[order], text[order])
            chosen = order[rank < np.where(labels[text[order]] > 0, 1, 3)]
        pools = [chosen[labels[text[chosen]] == y] for y in (0, 1)]
        for _ in range(steps):
            picked = np.concatenate([random.choice(p, batch // 2) for p in pools if len(p)])
            mask, here = at[picked] >= 0, place[at[picked]]
            found, inverse = np.unique(here, return_inverse=True)
            parts = np.diff(heads)[found]
            own_heads = np.concatenate([[0], np.cumsum(parts)])
            own = trigrams[np.repeat(heads[found] - own_heads[:-1], parts) + np.arange(own_heads[-1])]
            inputs = word_inputs(net, words[found], own, own_heads)[inverse.reshape(here.shape)]
            grads, d_inputs = _gradients(net, inputs, mask, labels[text[picked]])
            by_word = np.zeros((len(found), inputs.shape[2]), np.float32)
            np.add.at(by_word, inverse.ravel(), d_inputs.reshape(-1, inputs.shape[2]))
            grads["word"], grads["character"] = np.zeros_like(net["word"]), np.zeros_like(net["character"])
            np.add.at(grads["word"], words[found], by_word[:, :WORD_SIZE])
            grads["word"][rare] = 0
            np.add.at(grads["character"], own, np.repeat(by_word[:, WORD_SIZE:] / parts[:, None], parts, axis=0))
            step += 1
            for k, g in grads.items():  # Adam
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.01 * (g * g - second[k])
                net[k] -= rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-6)
    # Long texts have many windows: shift the scores until one clean document in 200 reaches 0.7.
    best = np.full(len(labels), -np.inf)
    np.maximum.at(best, text, _window_scores(net, words, trigrams, heads, place, at))
    clean = best[(labels == 0) & np.isfinite(best)]
    if len(clean):
        net["bias"] += np.float32(min(0.0, np.log(0.7 / 0.3) - np.quantile(clean, 0.995)))
    return net


def _window_scores(net: dict[str, np.ndarray], words: np.ndarray, trigrams: np.ndarray, heads: np.ndarray, place: np.ndarray, at: np.ndarray) -> np.ndarray:
    inputs = word_inputs(net, words, trigrams, heads)
    gates = {s: inputs @ net[f"in_{s}"] + net[f"bias_{s}"] for s in "fb"}
    scores = np.zeros(len(at), np.float32)
    for k in range(0, len(at), WINDOWS_AT_ONCE):
        part = at[k : k + WINDOWS_AT_ONCE]
        here = place[part]
        scores[k : k + WINDOWS_AT_ONCE] = forward(net, {s: gates[s][here] for s in "fb"}, part >= 0)
    return scores


def score(documents: DataFrame, net: dict[str, np.ndarray], id: str = "doc_id", text: str = "text") -> DataFrame:
    """Return (id, score): the chance that the most toxic window is toxic; 0 for a text without words."""
    shared = documents.sparkSession.sparkContext.broadcast(net)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(1)):
                words, trigrams, heads, place, firsts = vocabulary(data, offsets)
                at, owner = windows(firsts)
                best = np.full(len(offsets) - 1, -np.inf)
                if len(at):
                    np.maximum.at(best, owner, _window_scores(shared.value, words, trigrams, heads, place, at))
                chance = np.where(np.isinf(best), 0.0, _sigmoid(best))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(best)), pa.array(chance)], [id, "score"])

    return documents.select(F.col(id).cast("long").alias(id), text).mapInArrow(scored, f"`{id}` long, score double")


def corpus_toxicity(spark: SparkSession, folder: str, per_label: int = 800) -> DataFrame:
    """Toxicity of every document; the labels of one id in three (by CRC-32) are held out of the training."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out)
    sample = labelled_texts(documents.withColumnRenamed("doc_id", "id"), labels.select(F.col("doc_id").alias("id"), F.col("toxic").alias("label")), per_label)
    scored = score(documents, fit(sample))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
