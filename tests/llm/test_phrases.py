"""Collocations against a plain count, on made-up texts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from tidewater.llm import phrases


def expected(rows, top, least):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = [w for w in re.split("[ \t]+", piece) if w]
            totals[lang] += len(words)
            for n in (1, 2, 3):
                counts[lang].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, c in counts.items():
        frequent = {p: a for p, a in c.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in frequent.items():
            if any(len(q) > len(p) and 100 * b >= 50 * a and any(q[i:i + len(p)] == p for i in range(len(q)))
                   for q, b in frequent.items()):
                continue
            score, _, l, r = min((10**6 * a * a // (c[p[:k]] * c[p[k:]]), k, c[p[:k]], c[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, totals[lang], -s)
                for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top], start=1)]
    return sorted(out)


def test_collocations_equal_a_plain_count(spark):
    draw = random.Random(2)
    vocabulary = ["a", "B", "cd", "é", "漢字", "x-y", "new", "york", "\x1c", " z"]
    def text(size):
        words = draw.choices(vocabulary, range(len(vocabulary), 0, -1), k=size)
        return "".join(w + draw.choice([" ", " ", " ", "  ", "\t", ". ", "\n", ",", "\r\n"]) for w in words)
    rows = [(draw.choice(["en", "fr", None, "und"]), text(draw.randrange(40))) for _ in range(400)]
    rows += [("en", None), ("en", ""), ("fr", "?!"), ("xx", "one two"), ("en", "new york city " * 5000), *[("en", "Same old line.")] * 30]
    table = spark.createDataFrame([(*r, 1, "n") for r in rows], "lang string, text string, rank int, phrase string").repartition(4)
    found = [tuple(r) for r in phrases.collocations(table, top=40).collect()]
    assert sorted(found) == expected(rows, 40, 10)
    assert phrases.collocations(table.limit(0)).count() == 0


def test_summary_keeps_every_frequent_key():
    draw = np.random.default_rng(5)
    keys = np.concatenate([np.repeat(np.arange(50, dtype=np.uint32), 20), draw.integers(100, 1 << 32, 9000, np.uint32)])
    draw.shuffle(keys)
    summary = phrases.MisraGries(len(keys) // 10 + 1)
    other = phrases.MisraGries(len(keys) // 10 + 1)
    for i, part in enumerate(np.array_split(keys, 20)):
        (summary, other)[i % 2].merge(*np.unique(part, return_counts=True))
    summary.merge(other.keys, other.counts, other.missed)
    assert len(summary.keys) <= summary.capacity and summary.missed < 10
    assert set(range(50)) <= set(summary.at_least(10).tolist())
