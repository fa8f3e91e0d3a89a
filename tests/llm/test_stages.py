"""Every stage of the corpus pipeline on odd rows: nulls, empty and long texts, repeats, clashing names."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, found string, hash long, node int, n_chars long"


def tables(spark, folder):
    """Made-up labels for texts with a word that stands for insults, and a benchmark of one passage."""
    draw = random.Random(4)
    plain = lambda: " ".join(f"w{draw.randrange(300)}" for _ in range(40))
    passage = " ".join(f"q{i}" for i in range(12))
    train = [(i, plain() + (" slurry" if i % 4 == 0 else "")) for i in range(400)]
    odd = [(1000, None), (1001, ""), (1002, plain()), (1002, None), (None, plain()), (1003, "long words " * 40_000),
           (1004, plain() + " slurry slurry"), (1005, f"{plain()} {passage.upper()}."), (1006, "token: abcdef123456 " + plain())]
    odd += [odd[2]] * 2
    spark.createDataFrame([(i, i % 4 == 0) for i, _ in train], "doc_id long, toxic boolean").selectExpr(
        "doc_id", "cast(toxic as int) toxic", "1 quality").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("1", passage), (None, None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return spark.createDataFrame([(*r, "f", 1, 2, 3) for r in train + odd], SCHEMA), dict(odd[4:])


def test_stages_on_odd_rows(spark, scratch):
    docs, odd = tables(spark, scratch)
    left = {}
    for name, step in corpus_pipeline.STAGES:
        after = step(spark, docs, scratch)
        assert step(spark, docs.limit(0), scratch).count() == 0, name
        if name == "packing":
            break
        assert after.columns == docs.columns, name
        after.write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        left[name] = sorted((r.doc_id for r in docs.collect() if r.doc_id is None or r.doc_id >= 1000), key=str)
    assert 1004 not in left["toxicity"] and left["toxicity"].count(1002) == 4
    assert left["near_duplicates"].count(1002) == 2  # two different texts under one id
    assert 1005 not in left["benchmark"] and {1000, 1001, 1002, 1003, 1006, None} <= set(left["benchmark"])
    text = {r.doc_id: r.text for r in docs.collect()}
    assert text[1006].startswith("[SECRET] w") and text[1003] == odd[1003]
    assert sum(r.length for r in after.collect() if r.doc_id == 1003) > 40_000
