"""Fill-in-the-middle texts against a plain reading of the rules, on made-up rows."""

import hashlib
import random
import re

import numpy as np
import pytest

from tidewater.llm import infill


def expected(doc_id, text):
    text, digest = text or "", hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, c, d = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    tokens = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    n = len(tokens)
    if not text or re.search("<[PSM]>", text) or c % 100 >= 90:
        return doc_id, n, "plain", None, None, text
    i, j = sorted((a % (n + 1), b % (n + 1)))
    prefix, middle, suffix = "".join(tokens[:i]), "".join(tokens[i:j]), "".join(tokens[j:])
    if d % 100 < 20:
        return doc_id, n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_documents_are_cut_by_the_rules_and_restored(spark):
    draw = random.Random(3)
    bits = ["a", "Bc", " ", "\n", "é", "漢", "🙂", "<", "<P", "P>", "1", "[", "`", "{", "@"]
    rows = [(i, "".join(draw.choices(bits, k=draw.randrange(12)))) for i in range(600)]
    rows += [(700, None), (None, "no id"), (701, "<M> inside"), (702, "x" * 70_000), (703, "a 1 " * 30_000), rows[5], rows[5]]
    table = spark.createDataFrame([(*r, "extra", 9) for r in rows], "doc_id long, text string, output string, units long")
    out = infill.infill_documents(table)
    found = out.select("*", infill.restore(out.output, out.form).alias("restored")).collect()
    key = lambda r: (str(r[0]), r[5])
    assert sorted((tuple(r[:6]) for r in found), key=key) == sorted((expected(*r) for r in rows), key=key)
    assert sorted(r.restored for r in found) == sorted(t or "" for _, t in rows)
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert infill.infill_documents(table.limit(0)).count() == 0


def test_other_units_and_marks(spark):
    assert infill.find_cuts(["  ab cd"], np.array([[0, 1]]), "word").T.tolist() == [[2, 2, 5]]
    assert infill.find_cuts(["", "ab"], np.array([[5, 7], [1, 5]]), "character").T.tolist() == [[0, 0, 0], [2, 1, 2]]
    with pytest.raises(ValueError):
        infill.infill_documents(spark.range(0), marks=("<P>", "<S<", "<M>"))


def test_ranks_equal_counts():
    values = np.random.default_rng(1).integers(0, 8, 1000).astype(np.uint8)
    matrix, places = infill.WaveletMatrix(values, 3), np.array([0, 1, 63, 64, 65, 640, 999, 1000])
    for v in range(8):
        assert matrix.rank(v, places).tolist() == [int((values[:p] == v).sum()) for p in places]
