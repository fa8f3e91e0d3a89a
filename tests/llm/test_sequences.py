"""Packing, token totals, chat formatting and vector search on made-up rows."""

import hashlib
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from tidewater.llm import chat, packing, token_totals, vectors
from tidewater.llm.tokens import TokenIds

TEXTS = ["", "One two  three", " lead", "trail ", "a\n\n b\t c", "it's 12% é 漢字 🙂", "<|endoftext|> x", "x" * 3000, "word " * 2500]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def whole_ids(path):
    import tokenizers
    encode = tokenizers.Tokenizer.from_file(path).encode
    return lambda text: encode(text, add_special_tokens=False).ids


def test_ids_equal_the_tokenizer(vocabulary):
    plain, fast, draw = whole_ids(vocabulary), TokenIds(vocabulary, memory=3), random.Random(4)
    mixed = ["".join(draw.choices(["a", "B", " ", "\n", "'s", "1", "é", " ", ".", "\t", "\x1c"], k=40)) for _ in range(300)]
    for text in TEXTS + mixed:
        assert np.frombuffer(fast.encode(text), "<u4").tolist() == plain(text), repr(text)


def test_packing_fills_sequences_without_gaps(spark, vocabulary):
    rows = [(i, t) for i, t in enumerate(TEXTS * 4)] + [(None, None), (3, TEXTS[3])]
    out = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), vocabulary, keep_ids=True).collect()
    ids, places = whole_ids(vocabulary), defaultdict(list)
    for r in out:
        places[r.sequence_id].append((r.offset, r.length))
        assert len(r.input_ids) == r.length and zlib.crc32(np.array(r.input_ids, "<u4").tobytes()) == r.ids_crc32
    for placed in places.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= 1024
    for i, text in enumerate(TEXTS):
        pieces = sorted((r.start, r.input_ids) for r in out if r.doc_id == i + len(TEXTS))
        assert sum((p for _, p in pieces), []) == ids(text) + [2]
        assert all(len(p) == 1024 for _, p in pieces[1:])
    assert len(places) <= 1.1 * sum(r.length for r in out) / 1024 + 1


def test_plan_gives_every_rank_one_place():
    draw = random.Random(6)
    histogram = {n: draw.randrange(1, 40) for n in draw.sample(range(1, 101), 60)}
    taken, ranks = defaultdict(set), defaultdict(list)
    for length, first, places, wide, sequence, at in packing.plan_slots(histogram, 100):
        for k in range(places):
            ranks[length].append(first + k)
            start = at + length * (k // wide)
            spot = set(range(start, start + length))
            assert start + length <= 100 and not spot & taken[sequence + k % wide]
            taken[sequence + k % wide] |= spot
    assert {n: sorted(r) for n, r in ranks.items()} == {n: list(range(c)) for n, c in histogram.items()}


def test_totals_follow_changes_once(spark, vocabulary, scratch):
    doc = "struct<source:string,lang:string,text:string>"
    a, b, none = ("s", "en", "one two"), (None, "en", None), None
    totals = token_totals.TokenTotals(spark, f"{scratch}/totals")
    assert totals.totals().count() == 0
    changes = lambda rows: spark.createDataFrame(rows, f"before {doc}, after {doc}")
    assert totals.apply("first/1", changes([(none, a), (none, a), (none, b)]), vocabulary, "v1")
    assert not totals.apply("first/1", changes([(none, a)]), vocabulary, "v1")
    assert totals.apply("2", changes([(a, none), (a, ("s", "en", "one two three"))]), vocabulary, "v1")
    found = {(r.source, r.lang): (r.documents, r.tokens) for r in totals.totals().collect()}
    assert found == {("s", "en"): (1, 3), (None, "en"): (1, 0)}


def test_folded_totals_equal_the_sum_of_all_batches(spark, vocabulary, scratch):
    doc = "struct<source:string,lang:string,text:string>"
    a, b = ("s", "en", "one two"), ("t", None, "one")
    totals = token_totals.TokenTotals(spark, f"{scratch}/totals", fold_every=2)
    batches = [[(None, a), (None, b)], [(None, a)], [(b, None)], [(a, None), (None, b)], [(None, a)]]
    found = []
    for i, rows in enumerate(batches):
        for again in (False, True):  # every batch is sent twice
            sent = spark.createDataFrame(rows, f"before {doc}, after {doc}")
            assert totals.apply(f"b{9 - i}", sent, vocabulary, "v1") != again
        found.append({r.source: (r.documents, r.tokens) for r in totals.totals().collect()})
    assert found == [{"s": (1, 2), "t": (1, 1)}, {"s": (2, 4), "t": (1, 1)}, {"s": (2, 4)},
                     {"s": (1, 2), "t": (1, 1)}, {"s": (2, 4), "t": (1, 1)}]
    total, held, later = totals._state()
    assert (total, len(held), later) == ("total-000000000004", 4, ["batch-b5"])
    totals.fold()
    totals.fold()
    assert {r.source: (r.documents, r.tokens) for r in totals.totals().collect()} == found[-1]
    assert totals._state()[2] == []


def test_conversations_read_back(spark):
    draw = random.Random(8)
    bits = ["[INST]", " [/INST]", "</s>", " ", "\\", "<", "[\\INST]", "<<SYS>>", "\n<</SYS>>", "[ROLE x] ", "a", "\n", "漢"]
    rows = []  # made-up turns full of format marks
    for conv in range(80):
        for turn in range(draw.randrange(1, 6)):
            role = draw.choice(["user", "assistant", "system", "tool ]%", None])
            rows.append((conv, turn, role, draw.choice([None, "".join(draw.choices(bits, k=draw.randrange(8)))])))
    rows += [(99, 1, "user", "same"), (99, 1, "user", "same"), (None, None, None, None)]
    said = defaultdict(list)
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or 0)):
        said[conv].append((role or "", text or ""))
    out = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert len(out) == len(said)
    for r in out:
        assert [(t.role, t.text) for t in r.parsed] == said[r.conv_id]
        assert sum(run.chars for run in r.loss_runs) == len(r.formatted)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for r in chat.conversation_digests(table).collect():
        learned = "".join(text for role, text in said[r.conv_id] if role == "assistant")
        assert (r.loss_chars, r.loss_sha256) == (len(learned), sha(learned))
        assert r.turns_sha256 == sha("".join(f"{role}\n{text}\n" for role, text in said[r.conv_id]))
    assert chat.format_conversations(table.limit(0)).count() == 0


def test_nearest_vectors_against_brute_force(spark):
    draw = np.random.default_rng(9)
    centres = draw.normal(size=(20, 16))
    data = centres[draw.integers(0, 20, 1500)] + 0.4 * draw.normal(size=(1500, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [(7, data[7].tolist()), (2000, data[0].tolist())]
    odd = [(3000, None), (3001, [0.0] * 16), (3002, [float("nan")] * 16), (3003, [None] * 16), (3004, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in vectors.nearest(table.where("vec_id % 100 = 0"), table).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.score, r.vec_id))
    valid, hits = dict(rows), 0
    for query, near in found.items():
        exact = sorted((float(np.sqrt(((np.array(v) - valid[query]) ** 2).sum())), i) for i, v in valid.items() if i != query)
        assert near == sorted(near) and set(near) <= set(exact) and len(near) == 10
        hits += len(set(near) & set(exact[:10]))
    assert len(found) == 16 and hits >= 0.9 * 160
    assert vectors.nearest(table.limit(0), table.limit(0)).count() == 0
