"""Language of a text by interpolated Kneser-Ney models over the characters of its words.

Each language has its own model, trained on a bounded sample of labelled texts.  Character
n-grams are known by 64-bit hashes; the models of all languages share one sorted hash array per
n-gram length, with a column of log-probabilities for each.  A text gets the language under
which its letters have the lowest mean cross-entropy, and a calibrated chance of being right.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import read_table

ORDER = 4
_WORDS = re.compile(r"[^\W\d_]+")
FOUND = "struct<language:string,score:double,letters:int,gap:double>"


def letters(text: str | None) -> list[str]:
    """Lower-cased runs of letters."""
    found = _WORDS.findall(text.lower()) if text else []
    if all(map(str.isalpha, found)):
        return found
    # The pattern also takes signs such as fractions for letters.
    return "".join(c if c.isalpha() else " " for c in " ".join(found)).split()


def hash_grams(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes by n-gram length (row n: the n characters that end here, row 0 zero), for every
    character of the words and the blanks around them; whether it is scored; its word."""
    text = "".join(" " * (ORDER - 1) + w + " " for w in words)
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    grams = np.zeros((ORDER + 1, len(points)), np.uint64)
    for n in range(1, ORDER + 1):
        longer = np.zeros(len(points), np.uint64)
        longer[1:] = grams[n - 1][:-1]
        grams[n] = (longer + points + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15)
        grams[n] ^= grams[n] >> np.uint64(29)
    sizes = np.array([len(w) + ORDER for w in words], np.int64)
    word = np.repeat(np.arange(len(words)), sizes)
    place = np.arange(len(points)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return grams, place >= ORDER - 1, word


@dataclass
class LanguageModel:
    languages: list[str]
    keys: list[np.ndarray]      # by length - 1: sorted hashes
    seen: list[np.ndarray]      # log-probability of the last character, NaN where unseen
    back: list[np.ndarray]      # log-weight of the shorter context behind this one
    unseen: float               # log-probability of a character that no text had
    slope: float = 1.0
    bias: float = 0.0

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log-probability of each word under each language."""
        grams, scored, word = hash_grams(words)
        out = np.full((grams.shape[1], len(self.languages)), self.unseen)
        back = None
        for n in range(1, ORDER + 1):
            keys = self.keys[n - 1]
            at = np.minimum(np.searchsorted(keys, grams[n]), len(keys) - 1)
            known = (keys[at] == grams[n])[:, None]
            if back is not None:
                out[1:] += back[:-1]
            here = np.where(known, self.seen[n - 1][at], np.nan)
            out = np.where(np.isnan(here), out, here)
            back = np.where(known, self.back[n - 1][at], 0.0)
        total = np.zeros((len(words), len(self.languages)))
        np.add.at(total, word[scored], out[scored])
        return total

    def chance(self, gap: float, count: int) -> float:
        x = self.slope * min(gap, 10.0) * count ** 0.5 + self.bias
        return float(1 / (1 + np.exp(-np.clip(x, -30, 30))))


class _Scorer:
    """Scores of the words met lately, so that each is looked up once."""

    def __init__(self, model: LanguageModel, limit: int = 300_000):
        self.model, self.limit, self.at = model, limit, {}
        self.scores = np.zeros((0, len(model.languages)))

    def texts(self, texts: list[list[str]]) -> list[np.ndarray]:
        fresh = list({w for words in texts for w in words if w not in self.at})
        if len(self.at) + len(fresh) > self.limit:
            self.at, self.scores = {}, self.scores[:0]
            fresh = list({w for words in texts for w in words})
        parts = [self.model.word_scores(fresh[i:i + 20_000]) for i in range(0, len(fresh), 20_000)]
        self.at.update(zip(fresh, range(len(self.at), len(self.at) + len(fresh))))
        self.scores = np.concatenate([self.scores, *parts])
        return [self.scores[[self.at[w] for w in words]].sum(0) if words else None for words in texts]


def language(text: Column, shared) -> Column:
    """Column of language, score (calibrated chance that it is right), letters and gap (to the next
    best language, in nats a letter).  Texts that are null or have no letters are ``und``."""
    @F.arrow_udf(FOUND)
    def detect(texts: pa.Array) -> pa.Array:
        if "memo" not in shared.value:
            shared.value["memo"] = _Scorer(LanguageModel(**shared.value))
        scorer, out = shared.value["memo"], []
        names = scorer.model.languages
        for first in range(0, len(texts), 500):
            words = [letters(t.as_py()) for t in texts[first:first + 500]]
            for found, scores in zip(words, scorer.texts(words) if names else [None] * len(words)):
                if scores is None:
                    out.append({"language": "und", "score": 0.0, "letters": 0, "gap": 0.0})
                    continue
                count = sum(map(len, found)) + len(found)
                order = np.argsort(-scores, kind="stable")
                gap = (scores[order[0]] - scores[order[1]]) / count if len(names) > 1 else 10.0
                out.append({"language": names[order[0]], "score": scorer.model.chance(gap, count - len(found)),
                            "letters": count - len(found), "gap": float(gap)})
        return pa.array(out, pa.struct([("language", pa.string()), ("score", pa.float64()),
                                        ("letters", pa.int32()), ("gap", pa.float64())]))
    return detect(text)


def count_grams(sample: DataFrame) -> DataFrame:
    """Occurrences of the longest n-grams by lang, with the hashes of what they begin and end in."""
    names = [f"g{n}" for n in range(1, ORDER + 1)] + [f"c{n}" for n in range(1, ORDER)]

    def count(batches):
        for batch in batches:
            words: dict[str, Counter] = {}
            for lang, text in zip(batch.column(0), batch.column(1)):
                words.setdefault(lang.as_py(), Counter()).update(letters(text.as_py()))
            for lang, counter in words.items():
                if not counter:
                    continue
                grams, scored, word = hash_grams(list(counter))
                times = np.fromiter(counter.values(), np.int64, len(counter))[word[scored]]
                ends = grams[:, scored]
                begins = grams[:, np.flatnonzero(scored) - 1]
                _, first, group = np.unique(ends[ORDER], return_index=True, return_inverse=True)
                columns = [ends[n][first] for n in range(1, ORDER + 1)] + [begins[n][first] for n in range(1, ORDER)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(first)), *(pa.array(c.view(np.int64)) for c in columns),
                     pa.array(np.bincount(group, times).astype(np.int64))], ["lang", *names, "times"])

    schema = "lang string, " + ", ".join(f"{n} long" for n in names) + ", times long"
    return sample.select("lang", "text").mapInArrow(count, schema).groupBy("lang", *names).agg(F.sum("times").alias("times"))


def kneser_ney(counts: pd.DataFrame, discount: float = 0.75) -> LanguageModel:
    """Interpolated model of every language: long n-grams by occurrences, shorter ones by how many
    different characters they follow."""
    languages = sorted(counts.lang.unique())
    keys, seen, back = [], [], []
    unseen = -np.log(max(2, counts.g1.nunique() + 1)) if len(counts) else 0.0
    tables = {lang: _probabilities(counts[counts.lang == lang], discount, np.exp(unseen)) for lang in languages}
    for n in range(1, ORDER + 1):
        parts = [tables[lang][n - 1] for lang in languages]
        known = np.unique(np.concatenate([np.concatenate([g, c]) for g, _, c, _ in parts] or [np.zeros(1, np.uint64)]))
        p, b = np.full((len(known), len(languages)), np.nan), np.zeros((len(known), len(languages)))
        for k, (grams, logs, contexts, weights) in enumerate(parts):
            p[np.searchsorted(known, grams), k] = logs
            b[np.searchsorted(known, contexts), k] = weights
        keys.append(known), seen.append(p), back.append(b)
    return LanguageModel(languages, keys, seen, back, float(unseen))


def _probabilities(rows: pd.DataFrame, discount: float, uniform: float) -> list[tuple]:
    """By length: n-gram hashes, log-probabilities; context hashes of that length, log-weights."""
    levels, shorter = [], None
    by_length = {ORDER: rows.assign(n=rows.times)}
    for n in range(ORDER - 1, 0, -1):
        longer = by_length[n + 1]
        columns = [f"g{k}" for k in range(1, n + 1)] + [f"c{k}" for k in range(1, n)]
        by_length[n] = longer.groupby(f"g{n}", as_index=False).agg({**{c: "first" for c in columns if c != f"g{n}"}, "n": "size"})
    for n in range(1, ORDER + 1):
        table = by_length[n]
        context = table[f"c{n - 1}"] if n > 1 else pd.Series(0, table.index)
        group = table.groupby(context).n
        total, kinds = group.transform("sum"), group.transform("size")
        lower = table[f"g{n - 1}"].map(shorter).to_numpy() if n > 1 else uniform
        p = (table.n - discount) / total + discount * kinds / total * lower
        shorter = pd.Series(p.to_numpy(), table[f"g{n}"])
        weight = np.log(discount * group.size() / group.sum())
        levels.append([table[f"g{n}"].to_numpy(np.int64).view(np.uint64), np.log(p.to_numpy()), None, None])
        if n > 1:
            levels[n - 2][2:] = weight.index.to_numpy(np.int64).view(np.uint64), weight.to_numpy()
    levels[-1][2:] = np.zeros(0, np.uint64), np.zeros(0)
    return [tuple(level) for level in levels]


def train(docs: DataFrame, texts_per_language: int = 4000) -> LanguageModel:
    """Fit on about ``texts_per_language`` whole texts of every language in ``docs`` (lang, text),
    chosen by hash; of languages with 20 texts or more, a tenth is kept for the calibration.  Rows with null lang or text take
    no part; without any row every text is ``und``."""
    spark = docs.sparkSession
    labelled = docs.where("lang is not null and text is not null").select("lang", "text")
    share = (labelled.groupBy("lang").count()
             .select("lang", F.least(F.lit(1.0), F.lit(float(texts_per_language)) / F.col("count")).alias("share"),
                     (F.col("count") >= 20).alias("many")))
    draw = F.pmod(F.xxhash64("text", F.lit("sample")), F.lit(1_000_000)) / 1_000_000
    sample = (labelled.join(F.broadcast(share), "lang").where(draw < F.col("share"))  # a row per language
              .withColumn("held", F.col("many") & (F.pmod(F.xxhash64("text", F.lit("held")), F.lit(10)) == 0)))
    model = kneser_ney(count_grams(sample.where("not held")).toArrow().to_pandas())
    found = sample.where("held").select("lang", language(F.col("text"), share_model(spark, model)).alias("f"))
    rows = found.select("lang", "f.*").where("language <> 'und'").toArrow().to_pandas()
    x = np.minimum(rows.gap.to_numpy(float), 10) * np.sqrt(rows.letters.to_numpy(float))
    right = (rows.lang == rows.language).to_numpy(float)
    # Two made-up cases, one right far apart and one wrong at no distance, keep the curve finite.
    x1 = np.stack([np.append(x, [0.0, 10.0]), np.ones(len(x) + 2)], 1)
    right, fit = np.append(right, [0.0, 1.0]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x1 @ fit, -30, 30)))
        gain = (x1 * (p * (1 - p))[:, None]).T @ x1 + 0.01 * np.eye(2)
        fit = fit + np.clip(np.linalg.solve(gain, x1.T @ (right - p) - 0.01 * fit), -2, 2)
    model.slope, model.bias = max(0.0, float(fit[0])), float(fit[1])
    return model


def share_model(spark: SparkSession, model: LanguageModel):
    """Send the model to the executors; the training sample bounds its size."""
    return spark.sparkContext.broadcast(dict(vars(model)))


def document_languages(spark: SparkSession, tables: str, least_score: float = 0.5) -> DataFrame:
    """Language of every document, learned from the labelled documents outside the held-out third.
    ``accepted`` tells whether the score reaches ``least_score``."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    docs = read_table(spark, tables, "documents").select("doc_id", "text", "lang")
    shared = share_model(spark, train(docs.where(F.coalesce(~held_out, F.lit(False)))))
    return docs.select("doc_id", held_out.alias("held_out"), language(F.col("text"), shared).alias("found")).select(
        "doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score",
        (F.col("found.score") >= least_score).alias("accepted"))
