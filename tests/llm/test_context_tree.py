"""Text probabilities against a plain recursion over contexts, on made-up texts."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tidewater.llm import context_tree


def expected(rows, depth):
    """Scores by id, from counts held in dictionaries."""
    counts, words = defaultdict(lambda: [0, 0]), Counter()
    read = lambda text: b"".join(w + b" " for w in (text or "").encode().lower().split()) + b"\n"

    def decisions(data):
        padded = b"\n" * depth + data
        for i, byte in enumerate(data):
            bits = f"{byte:08b}"
            for k in range(8):
                yield [(bits[:k], padded[i + depth - d:i + depth]) for d in range(depth + 1)], int(bits[k])

    for _, text, learned in rows:
        if learned:
            words.update([*(text or "").encode().lower().split(), b"\n"])
            for nodes, bit in decisions(read(text)):
                for node in nodes:
                    counts[node][bit] += 1
    children = defaultdict(set)
    for prefix, context in counts:
        if context:
            children[prefix, context[1:]].add((prefix, context))
    estimate = lambda n: math.lgamma(n[0] + 0.5) + math.lgamma(n[1] + 0.5) - math.log(math.pi) - math.lgamma(sum(n) + 1)
    weighted, own = {}, {}
    for node in sorted(counts, key=lambda n: -len(n[1])):
        weighted[node], own[node] = estimate(counts[node]), 1.0
        if len(node[1]) < depth:
            mine, below = math.log(0.5) + weighted[node], math.log(0.5) + sum(weighted[c] for c in children[node])
            top = max(mine, below)
            weighted[node] = top + math.log(math.exp(mine - top) + math.exp(below - top))
            own[node] = math.exp(mine - weighted[node])

    def chance(nodes, bit):
        seen = [n for n in nodes if n in counts]
        p = 0.5
        for i, node in enumerate(reversed(seen)):
            here = (counts[node][bit] + 0.5) / (sum(counts[node]) + 1)
            p = here if i == 0 else own[node] * here + (1 - own[node]) * p
        return p

    total, kinds, out = sum(words.values()), len(words), []
    for doc_id, text, learned in rows:
        tokens = [*(text or "").encode().lower().split(), b"\n"]
        base = sum(math.log10((words[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in tokens)
        score = sum(math.log10(chance(nodes, bit)) for nodes, bit in decisions(read(text)))
        out.append((doc_id, learned, len(tokens), sum(words[w] > 0 for w in tokens), total, base, score))
    return out


@pytest.mark.parametrize("part_bytes", [1 << 20, 400])
def test_scores_equal_a_plain_recursion(spark, monkeypatch, part_bytes):
    draw = random.Random(5)
    bits = ["the", "Then", "of", "é", "漢字", "x", " ", "\t\n", "\x1c", "bab"]
    rows = [(i, " ".join(draw.choices(bits, k=draw.randrange(12))), i % 4 != 1) for i in range(90)]
    rows += [(100, None, True), (101, "", False), (102, "unseen words", False), (103, "ab" * 3000, True), rows[0], rows[0]]
    table = spark.createDataFrame([(*r, 0, 1.0) for r in rows], "doc_id int, text string, used boolean, block int, score double")
    stage_blocks = context_tree.stage_blocks
    monkeypatch.setattr(context_tree, "stage_blocks", lambda docs: stage_blocks(docs, 3000))
    found = context_tree.score_texts(table.repartition(3), F.col("used"), depth=3, part_bytes=part_bytes).collect()
    for got, want in zip(sorted(found), sorted(expected(rows, 3)), strict=True):
        assert got[:5] == want[:5] and got[5:] == pytest.approx(want[5:], rel=1e-5)


def test_without_training_rows_every_bit_is_even(spark):
    table = spark.createDataFrame([(1, "ab c"), (2, None)], "doc_id long, text string")
    found = {r.doc_id: r for r in context_tree.score_texts(table, F.lit(None).cast("boolean")).collect()}
    assert found[1].score == pytest.approx(-48 * math.log10(2), rel=1e-6) and found[2].known_tokens == 0
    assert context_tree.score_texts(table.limit(0), F.lit(True)).count() == 0


def test_text_like_the_training_text_is_likelier(spark):
    draw = random.Random(1)  # two made-up languages of syllables
    speak = lambda s: " ".join("".join(draw.choices(s, k=draw.randrange(1, 5))) for _ in range(60))
    own, other = ["the", "in", "er", "on"], ["que", "aux", "le", "oi"]
    rows = [(i, speak(own), i % 5 > 0) for i in range(200)] + [(1000 + i, speak(other), False) for i in range(20)]
    scored = context_tree.score_texts(spark.createDataFrame(rows, "doc_id long, text string, used boolean"), F.col("used"))
    texts = {i: t for i, t, _ in rows}
    bits = {r.doc_id: -r.score / math.log10(2) / len(texts[r.doc_id]) for r in scored.collect() if not r.learned}
    assert max(b for i, b in bits.items() if i < 1000) < 1.2 and min(b for i, b in bits.items() if i >= 1000) > 3
