import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_rows_are_judged_one_by_one_whatever_their_ids(spark, tmp_path):
    r = random.Random(9)
    word = lambda: "".join(r.choice("aeinorst") for _ in range(r.randrange(3, 9)))
    prose = lambda: " ".join(f"the {word()} of {word()}, and {word()}." for _ in range(30))
    item = " ".join(word() for _ in range(30))
    twice, unnamed = prose(), prose()
    # Made-up documents: repeated ids, null ids, too short texts and a benchmark item.
    documents = [(k, prose()) for k in range(10, 30)]
    documents += [(1, twice), (1, twice), (2, "short"), (2, prose()), (3, f"{prose()} {item}"), (3, prose())]
    documents += [(None, "short"), (None, unnamed), (None, unnamed), (None, f"{prose()} {item}"), (4, documents[0][1])]
    wanted = [*documents[1:20], (1, twice), documents[23], documents[25], (None, unnamed), documents[-1]]
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(k, text, "en", "web", len(text)) for k, text in documents], "doc_id long, text string, lang string, source string, n_chars long")
    # Columns that bear names used inside do no harm.
    docs = docs.withColumns({c: F.lit(7) for c in ("row_key", "spans", "_text")})
    names = docs.columns
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:3]):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        assert docs.columns == [*names, "row_key_"]
    assert sorted((x.doc_id or 0, x.text) for x in docs.collect()) == sorted((k or 0, text) for k, text in wanted)
    assert docs.where("row_key = 7 AND spans = 7 AND _text = 7").count() == len(wanted)
    clean = corpus_pipeline.redact_personal_data(spark, docs, str(tmp_path))
    assert clean.columns == docs.columns and clean.where("spans = 7").count() == len(wanted)
    packed = corpus_pipeline.pack_sequences(spark, docs, str(tmp_path)).collect()
    # Pieces of rows that share a doc_id can be told apart.
    assert {(p.row_key_, p.doc_id) for p in packed} == {(x.row_key_, x.doc_id) for x in docs.collect()}
