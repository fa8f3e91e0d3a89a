"""Probability of a text under a context-tree weighting model of bytes, beside a plain word model.

Every byte is eight binary decisions, and every decision has a counter for each suffix of the bytes
before it, up to a depth.  Krichevsky-Trofimov estimates of all depths are mixed by how well each
predicted the training texts, which gives a code length per byte.

The counts of the whole corpus take part.  They are far too many for one machine, so the n-grams of
the texts are split in ranges of their reversed contexts: nearly every context then lies within one
range and is weighted there.  The few contexts that reach over a split are summed up first.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.blocks import by_block, stage_blocks
from tidewater.llm.common import blank_words, stage
from tidewater.session import read_table

_LOG2 = np.log(2.0)
_END = b"\n"  # follows the last word; no word holds it


def read_text(text: str | None) -> bytes:
    """The bytes that are scored: lower-cased (A-Z) words with a blank after each, and an end."""
    return b"".join(w + b" " for w in blank_words(text)) + _END


def grams(texts: list[bytes], depth: int) -> np.ndarray:
    """For each byte of the texts: the ``depth`` bytes before it, the nearest one highest, then the byte."""
    if not texts:
        return np.zeros(0, np.uint64)
    data = b"".join(_END * depth + t for t in texts) + bytes(8)
    window = np.ndarray((len(data) - 8,), "<u8", data, strides=(1,)).astype(np.uint64)
    inside = np.ones(len(window), bool)  # windows that begin in the last bytes of a text reach into the next
    ends = np.cumsum([len(t) + depth for t in texts])
    inside[(ends[:, None] - np.arange(1, depth + 1)).ravel()] = False
    window = window[inside]
    bits = np.uint64(8 * depth)
    return (window & (np.uint64(1) << bits) - np.uint64(1)) << np.uint64(8) | window >> bits & np.uint64(255)


def _log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log of the Krichevsky-Trofimov probability of so many zeros and ones, in any order."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - np.log(np.pi)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, moved up by six for small numbers."""
    y = x + 6.0
    series = (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5)
    return series - np.log(x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5))


class Weighting:
    """Binary decisions of some n-grams, weighted over all depths, one bit of the byte at a time.

    ``splits`` are the n-grams at which the corpus was split.  A context that holds one has counts
    elsewhere too: ``partial`` collects what this range knows of it and ``shared`` has the whole.
    """

    def __init__(self, keys: np.ndarray, times: np.ndarray, depth: int, splits: np.ndarray, shared: dict | None = None):
        self.keys, self.times, self.depth, self.shared = keys, times.astype(float), depth, shared
        contexts = splits >> np.uint64(8)
        self.open = [np.unique(contexts >> np.uint64(8 * (depth - d))) for d in range(depth + 1)]
        self.partial: list[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = []

    def log_probabilities(self) -> np.ndarray:
        """Log to base 10 of the probability of each n-gram's last byte after the others."""
        return sum((np.log10(self._bit(place)) for place in range(8)), np.zeros(len(self.keys)))

    def _bit(self, place: int) -> np.ndarray:
        """Probability of one bit of each last byte.  Nodes are numbered by the bits before it, then by
        context, so that the contexts of every depth lie together."""
        byte = self.keys & np.uint64(255)
        prefix = (np.uint64(256) | byte) >> np.uint64(8 - place)
        nodes = prefix << np.uint64(8 * self.depth) | self.keys >> np.uint64(8)
        order = np.argsort(nodes, kind="stable")
        nodes, times = nodes[order], self.times[order]
        one = (byte[order] >> np.uint64(7 - place) & np.uint64(1)).astype(bool)
        zeros, ones, below = np.where(one, 0, times), np.where(one, times, 0), np.zeros(len(nodes))
        at, levels = np.arange(len(nodes)), []
        for depth in range(self.depth, -1, -1):
            if depth < self.depth:
                nodes = nodes >> np.uint64(8)
            first = np.diff(nodes, prepend=~nodes[:1]) != 0
            group = np.cumsum(first) - 1
            nodes, at = nodes[first], group[at]
            zeros, ones, below = (np.bincount(group, v, len(nodes)) for v in (zeros, ones, below))
            zeros, ones, weighted, stop = self._weigh(depth, nodes, zeros, ones, below)
            levels.append((at, zeros, ones, stop))
            below = weighted
        chance = np.full(len(at), np.nan)
        for at, zeros, ones, stop in levels:
            count = (zeros + ones)[at]
            here = (np.where(one, ones[at], zeros[at]) + 0.5) / (count + 1)
            # A context that no training text had leaves the decision to the shorter one.
            mixed = np.where(np.isnan(chance), here, stop[at] * here + (1 - stop[at]) * chance)
            chance = np.where(count > 0, mixed, chance)
        out = np.empty(len(order))
        out[order] = np.where(np.isnan(chance), 0.5, chance)
        return out

    def _weigh(self, depth: int, nodes, zeros, ones, below):
        """Counts, log of the weighted probability, and the weight of the node's own estimate."""
        is_open = np.isin(nodes & (np.uint64(1) << np.uint64(8 * depth)) - np.uint64(1), self.open[depth])
        if self.shared is None:
            self.partial.append((depth, *(v[is_open] for v in (nodes, zeros, ones, below))))
        weighted, stop = weigh(zeros, ones, below, depth == self.depth)
        if self.shared is None:
            weighted[is_open] = 0.0  # counted once the whole is known
        elif is_open.any():
            known = self.shared[depth]
            row = np.searchsorted(known["nodes"], nodes[is_open])
            zeros[is_open], ones[is_open], stop[is_open] = (known[c][row] for c in ("zeros", "ones", "stop"))
        return zeros, ones, weighted, stop


def weigh(zeros: np.ndarray, ones: np.ndarray, below: np.ndarray, deepest: bool) -> tuple[np.ndarray, np.ndarray]:
    """Log of half the own estimate plus half the product of the deeper ones, and the own share of it."""
    own = _log_estimate(zeros, ones)
    if deepest:
        return own, np.ones(len(own))
    weighted = np.logaddexp(own, below) - _LOG2
    return weighted, np.exp(own - _LOG2 - weighted)


def whole_contexts(partial: pa.Table, depth: int) -> dict:
    """The contexts over splits, from what each range knows of them, deepest first."""
    found, deeper = {}, (np.zeros(0, np.uint64), np.zeros(0))
    columns = {c: partial[c].to_numpy() for c in partial.column_names}
    for d in range(depth, -1, -1):
        rows = columns["depth"] == d
        nodes = columns["node"][rows].view(np.uint64)
        known, group = np.unique(np.concatenate([nodes, deeper[0] >> np.uint64(8)]), return_inverse=True)
        own = group[:len(nodes)]
        zeros, ones, below = (np.bincount(own, columns[c][rows], len(known)) for c in ("zeros", "ones", "below"))
        below += np.bincount(group[len(nodes):], deeper[1], len(known))
        weighted, stop = weigh(zeros, ones, below, d == depth)
        found[d] = {"nodes": known, "zeros": zeros, "ones": ones, "stop": stop}
        deeper = known, weighted
    return found


def _merged(group: pa.Table) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """The different n-grams that the blocks sent, how often each occurred, and what each row sent."""
    sent = [np.frombuffer(k.as_py(), "<u8") for k in group["grams"]]
    times = np.concatenate([np.frombuffer(t.as_py(), "<u4") for t in group["times"]])
    keys = np.concatenate(sent)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    return keys[first], np.add.reduceat(times[order].astype(np.int64), first), sent


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    values = np.sort(values)
    first = np.flatnonzero(np.diff(values, prepend=~values[:1]))
    return values[first], np.diff(first, append=len(values))


def send_grams(blocks: DataFrame, depth: int, splits: np.ndarray) -> DataFrame:
    """(part, block, grams, times): the n-grams of each block by range, with their training occurrences."""
    def send(batches: Iterator[pa.RecordBatch]):
        for block, pieces in by_block(batches):
            keys, times = np.zeros(0, np.uint64), np.zeros(0, np.int64)
            for piece in pieces:
                texts, learned = [read_text(t.as_py()) for t in piece.column("text")], piece.column("learned").to_pylist()
                for use in (True, False):
                    fresh, counts = _distinct(grams([t for t, u in zip(texts, learned) if u == use], depth))
                    keys, times = np.concatenate([keys, fresh]), np.concatenate([times, counts * use])
                order = np.argsort(keys, kind="stable")
                keys, times = keys[order], times[order]
                first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
                keys, times = keys[first], np.add.reduceat(times, first)
            cuts = np.concatenate([[0], np.searchsorted(keys, splits), [len(keys)]])
            spans = [(k, i, j) for k, (i, j) in enumerate(zip(cuts, cuts[1:])) if i < j]
            yield pa.RecordBatch.from_arrays([
                pa.array([k for k, _, _ in spans], pa.int32()), pa.array([block] * len(spans), pa.int64()),
                pa.array([keys[i:j].astype("<u8").tobytes() for _, i, j in spans], pa.binary()),
                pa.array([times[i:j].astype("<u4").tobytes() for _, i, j in spans], pa.binary())], ["part", "block", "grams", "times"])

    return blocks.select("block", "text", "learned").mapInArrow(send, "part int, block long, grams binary, times binary")


def score_grams(sent: DataFrame, depth: int, splits: np.ndarray) -> DataFrame:
    """(block, grams, logs): the log-probabilities (32-bit floats) of what each block sent."""
    def collect_open(group: pa.Table) -> pa.Table:
        keys, times, _ = _merged(group)
        local = Weighting(keys, times, depth, splits)
        local.log_probabilities()
        depths, *columns = zip(*local.partial)
        nodes, zeros, ones, below = map(np.concatenate, columns)
        return pa.table({"depth": np.repeat(np.array(depths, np.int32), [len(c) for c in columns[0]]),
                         "node": nodes.view(np.int64), "zeros": zeros, "ones": ones, "below": below})

    def score(group: pa.Table) -> pa.Table:
        keys, times, rows = _merged(group)
        logs = Weighting(keys, times, depth, splits, shared.value).log_probabilities().astype("<f4")
        return pa.table({"block": group["block"], "grams": group["grams"],
                         "logs": pa.array([logs[np.searchsorted(keys, r)].tobytes() for r in rows], pa.binary())})

    spark, known = sent.sparkSession, {}
    if len(splits):  # some hundred nodes for each split
        partial = sent.groupBy("part").applyInArrow(collect_open, "depth int, node long, zeros double, ones double, below double")
        known = whole_contexts(partial.groupBy("depth", "node").agg(
            *[F.sum(c).alias(c) for c in ("zeros", "ones", "below")]).toArrow(), depth)
    shared = spark.sparkContext.broadcast(known)
    return sent.groupBy("part").applyInArrow(score, "block long, grams binary, logs binary")


def count_words(blocks: DataFrame, parts: int) -> DataFrame:
    """(block, words, counts): training occurrences of those words of a block that other blocks have too;
    rows without a block hold the training tokens and the different ones of a part."""
    def send(batches: Iterator[pa.RecordBatch]):
        for block, pieces in by_block(batches):
            found = Counter()
            for piece in pieces:
                _count_tokens(piece, found)
            words = pa.array(found.keys(), pa.binary())
            part = np.array([hash_part(w, parts) for w in found], np.int64)
            order = np.argsort(part, kind="stable")
            kinds, first = np.unique(part[order], return_index=True)
            offsets = pa.array([*first, len(order)], pa.int32())
            counts = pa.array(found.values(), pa.int64())
            yield pa.RecordBatch.from_arrays([
                pa.array(kinds.astype(np.int32)), pa.array([block] * len(kinds), pa.int64()),
                pa.ListArray.from_arrays(offsets, words.take(order)), pa.ListArray.from_arrays(offsets, counts.take(order))],
                ["part", "block", "words", "counts"])

    def merge(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        words, counts = (group[c].chunk(0) for c in ("words", "counts"))
        coded = words.flatten().dictionary_encode()
        codes = coded.indices.to_numpy()
        sums = np.bincount(codes, counts.flatten().to_numpy()).astype(np.int64)
        common = np.bincount(codes) > 1
        row, kept = np.repeat(np.arange(len(words)), words.value_lengths().to_numpy()), common[codes]
        offsets = pa.array(np.concatenate([[0], np.cumsum(np.bincount(row[kept], minlength=len(words)))]).astype(np.int32))
        out = [group["block"].chunk(0), pa.ListArray.from_arrays(offsets, coded.dictionary.take(codes[kept])),
               pa.ListArray.from_arrays(offsets, sums[codes[kept]])]
        total = pa.table([[None], [[]], [[int(sums.sum()), int((sums > 0).sum())]]],
                         pa.schema([("block", pa.int64()), ("words", pa.list_(pa.binary())), ("counts", pa.list_(pa.int64()))]))
        return pa.concat_tables([pa.table(out, total.schema), total])

    sent = blocks.select("block", "text", "learned").mapInArrow(send, "part int, block long, words array<binary>, counts array<long>")
    return sent.groupBy("part").applyInArrow(merge, "block long, words array<binary>, counts array<long>")


def hash_part(word: bytes, parts: int) -> int:
    from zlib import crc32
    return crc32(word) % parts


def _tokens(piece: pa.RecordBatch) -> Iterator[list[bytes]]:
    return ([*blank_words(t.as_py()), _END] for t in piece.column("text"))


def _count_tokens(piece: pa.RecordBatch, found: Counter) -> None:
    """Add the training occurrences of all tokens, held-out ones with none."""
    for words, learned in zip(_tokens(piece), piece.column("learned").to_pylist()):
        found.update(words if learned else dict.fromkeys(words, 0))


def score_texts(docs: DataFrame, learned: Column, depth: int = 5, part_bytes: int = 32 << 20,
                sample_bytes: int = 4 << 20) -> DataFrame:
    """(doc_id, learned, tokens, known_tokens, train_tokens, word_score, score) for every row of ``docs``
    (doc_id, text); ``score`` is the log to base 10 of the text's probability under the byte model.

    Both models learn from all rows where ``learned`` is true.  Texts are read as lower-cased (A-Z) words
    and an end.  ``word_score`` adds up log10 of each token's smoothed share of the training tokens.  A
    null text counts as empty, a null ``learned`` as false; repeated rows count each time; without
    training rows every bit is even.  About ``part_bytes`` of text fall to one range of contexts; about
    ``sample_bytes`` of text are drawn to place the splits, which has no effect on the result.
    """
    rows = docs.select("doc_id", F.coalesce(learned, F.lit(False)).alias("learned"), F.coalesce("text", F.lit("")).alias("text"))
    blocks, size = stage_blocks(rows)
    parts = size // part_bytes + 1
    splits = np.zeros(0, np.uint64)
    if parts > 1:
        texts = blocks.select("text").sample(min(1.0, sample_bytes / size), seed=1).toArrow()["text"].to_pylist()
        drawn, _ = _distinct(grams([read_text(t) for t in texts], depth))
        splits = np.unique(drawn[np.arange(1, parts) * len(drawn) // parts]) if len(drawn) else splits
    words = stage(count_words(blocks, parts), "words")
    total = words.where("block is null").agg(F.sum(F.col("counts")[0]), F.sum(F.col("counts")[1])).first()
    tokens, kinds = total[0] or 0, total[1] or 0
    scored = score_grams(stage(send_grams(blocks, depth, splits), "grams"), depth, splits)
    replies = scored.unionByName(words.where("block is not null"), allowMissingColumns=True).select("block", "grams", "logs", "words", "counts")

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        keys = np.concatenate([np.zeros(0, np.uint64), *(np.frombuffer(k.as_py(), "<u8") for k in answers["grams"] if k.is_valid)])
        logs = np.concatenate([np.zeros(0), *(np.frombuffer(v.as_py(), "<f4") for v in answers["logs"] if v.is_valid)])
        order = np.argsort(keys, kind="stable")
        keys, logs = keys[order], logs[order]
        pieces = [p for _, found in by_block(iter(texts.combine_chunks().to_batches())) for p in found]
        counts = Counter()
        for piece in pieces:
            _count_tokens(piece, counts)
        for some, sums in zip(answers["words"], answers["counts"]):
            if some.is_valid:
                dict.update(counts, zip(some.as_py(), sums.as_py()))
        floor, out = np.log10(tokens + 0.5 * (kinds + 1)), []
        for piece in pieces:
            found = [np.fromiter(map(counts.__getitem__, words), float, len(words)) for words in _tokens(piece)]
            sizes = np.array([len(f) for f in found])
            first, seen = np.cumsum(sizes) - sizes, np.concatenate(found)
            read = [read_text(t.as_py()) for t in piece.column("text")]
            lengths = np.array([len(t) for t in read])
            coded = pa.array(grams(read, depth)).dictionary_encode()
            by_byte = logs[np.searchsorted(keys, coded.dictionary.to_numpy())][coded.indices.to_numpy()]
            out.append(pa.table({
                "doc_id": piece.column("doc_id"), "learned": piece.column("learned"), "tokens": sizes.astype(np.int64),
                "known_tokens": np.add.reduceat((seen > 0).astype(np.int64), first),
                "train_tokens": np.full(len(sizes), tokens, np.int64),
                "word_score": np.add.reduceat(np.log10(seen + 0.5), first) - sizes * floor,
                "score": np.add.reduceat(by_byte, np.cumsum(lengths) - lengths)}))
        return pa.concat_tables(out)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return blocks.select("block", "doc_id", "learned", "text").groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(
        score, f"doc_id {kind}, learned boolean, tokens long, known_tokens long, train_tokens long, word_score double, score double")


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Log-probability of every document, learned from the documents outside the held-out fifth."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 1
    rows = score_texts(read_table(spark, tables, "documents").select("doc_id", "text"), ~held_out)
    return rows.select("doc_id", (~F.col("learned")).alias("held_out"), F.col("tokens").alias("n_tokens"),
                       F.col("known_tokens").alias("n_known"), "train_tokens", F.col("word_score").alias("base_score"), "score")
