import collections
import os
import random
import zlib

import numpy as np
import pytest

from wardline.llm.packing import pack, packing_plan, tokenized_pieces
from wardline.llm.sharding import kd_tree_shards

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def test_plan_places_every_piece_and_is_tight():
    r = random.Random(1)
    cases = [{}, {2048: 5}, {4096: 3}, {1500: 7, 1300: 9, 2596: 3}, {1: 10**9}]
    cases += [{r.randint(1, 4096): r.randint(1, 10**6) for _ in range(2000)} for _ in range(3)]
    for counts in cases:
        used = collections.Counter()
        plan = packing_plan(dict(counts), 4096)
        for pattern in plan:
            assert pattern.times > 0 and sum(length * n for length, n in pattern.runs) <= 4096
            for length, n in pattern.runs:
                used[length] += n * pattern.times
        assert used == collections.Counter(counts)
    many = {r.randint(1, 1500): r.randint(1, 1000) for _ in range(900)}
    bound = -(-sum(length * n for length, n in many.items()) // 4096)
    assert sum(p.times for p in packing_plan(dict(many), 4096)) <= bound * 1.01 + 1


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs the public tokenizer files")
def test_pieces_and_places(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    texts = {1: None, 2: "", 3: "It's  a\ttest,\nisn't it?\r\n", 4: "Éa\u0301 x\u00a0y \u2003z", 5: "long words " * 3000, 6: "<|endoftext|> x", 7: "a b", 8: "a b", 9: "Isn't it's It'!! WORD.*** Word,'s end.<|endoftext|> $$$ a'. don'T", 10: "\u0130. \u0130< \u0915\u093c, \u0958, \u03a3\u03c3\u03c2. \u00c9! \u00e9\u0338."}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = pack(tokenized_pieces(rows, TOKENIZER, 1, 512), 512).collect()
    places = collections.defaultdict(list)
    by_piece = {(x.id, x.piece): x for x in found}
    assert len(by_piece) == len(found)
    for id, text in texts.items():
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        for piece, at in enumerate(range(0, len(ids), 512)):
            x, part = by_piece.pop((id, piece)), ids[at : at + 512]
            assert (x.start, x.length, x.ids_crc32) == (at, len(part), zlib.crc32(part.tobytes()))
            places[x.sequence_id].append((x.offset, x.length))
    assert not by_piece
    for runs in places.values():
        end = 0
        for offset, length in sorted(runs):
            assert offset == end
            end += length
        assert end <= 512
    assert pack(tokenized_pieces(rows.limit(0), TOKENIZER, 1, 512), 512).collect() == []


def test_shards_hold_near_equal_bytes_despite_a_hot_value(spark):
    r = random.Random(2)
    rows = [(k, r.randrange(1, 100), 7.0 if k % 3 == 0 else r.random() * 100, None if k % 50 == 0 else k % 4) for k in range(4000)]
    table = spark.createDataFrame(rows, "id long, size long, length double, kind long")
    for wanted in ({"shards": 16}, {"shards": 5}, {"target_bytes": 30_000}):
        sizes = collections.Counter()
        for x in kd_tree_shards(table, ["length", "kind"], **wanted).collect():
            sizes[x.shard] += x.size
        assert len(sizes) == wanted.get("shards", -(-sum(x[1] for x in rows) // 30_000))
        assert max(sizes.values()) - min(sizes.values()) <= 5 * 100
    assert kd_tree_shards(table.limit(0), ["length", "kind"], shards=4).collect() == []
