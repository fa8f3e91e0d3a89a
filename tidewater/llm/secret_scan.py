"""Secrets in documents, found through a trigram index.

Every rule is a regular expression.  From it follows a Boolean query over trigrams that each
match must contain.  The index lists, for those trigrams, the documents that hold them; the
lists are intersected by the queries and only the documents left are searched with the rule.
Rules without a mandatory trigram, such as long runs of hex digits, search every document.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import product
from re import _constants as kind
from re import _parser as regex

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import free_name
from tidewater.session import read_table


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` count if its ``group`` has ``least`` characters or more."""
    name: str
    pattern: str
    group: int = 0
    least: int = 0


#: Assigned values, access keys and long hex strings.
BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
#: Published formats of keys and tokens.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)
RULES = BASE_RULES + FORMAT_RULES


def _strings(items) -> list[set[str] | None]:
    """What a pattern's parts can read, in order; None where that can't be listed."""
    out: list[set[str] | None] = []
    for op, value in items:
        if op is kind.LITERAL:
            out.append({chr(value)})
        elif op is kind.IN and len(value) <= 8 and all(o is kind.LITERAL for o, _ in value):
            out.append({chr(v) for _, v in value})
        elif op is kind.SUBPATTERN:
            out += _strings(value[-1])
        elif op is kind.BRANCH:
            branches = [_join(_strings(b)) for b in value[1]]
            out.append(None if any(len(b) != 1 or b[0] is None for b in branches) else set().union(*(b[0] for b in branches)))
        elif op is kind.MAX_REPEAT and value[:2] == (0, 1):
            inner = _join(_strings(value[2]))
            out.append(inner[0] | {""} if len(inner) == 1 and inner[0] else None)
        else:
            out.append(None)
    return out


def _join(parts: list[set[str] | None], most: int = 64) -> list[set[str] | None]:
    """Neighbouring parts as whole strings, as long as there are few."""
    out: list[set[str] | None] = []
    for part in parts:
        if part and out and out[-1] and len(part) * len(out[-1]) <= most:
            out[-1] = {a + b for a, b in product(out[-1], part)}
        elif part or not out or out[-1]:
            out.append(part)
    return out


def trigram_query(pattern: str) -> list[list[set[str]]]:
    """Lower-case trigrams that every match holds: for each inner list, all of one of its sets."""
    query = []
    for strings in _join(_strings(regex.parse(pattern))):
        grams = [{s[i:i + 3].lower() for i in range(len(s) - 2)} for s in strings or ("",)]
        if all(grams):
            query.append([g for i, g in enumerate(grams)  # a set that holds another adds nothing
                          if not any(h < g or h == g and j < i for j, h in enumerate(grams))])
    return query


def candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """(doc_id, text_hash, rules): documents whose trigrams satisfy the queries of ``rules``."""
    queries = {r.name: trigram_query(r.pattern) for r in rules}
    grams = sorted({g for query in queries.values() for sets in query for s in sets for g in s})
    text = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.lower("text").alias("lower"))
    postings = text.select("doc_id", "text_hash", F.explode(F.array_compact(F.array(
        *(F.when(F.col("lower").contains(g), g) for g in grams)))).alias("gram"))
    held = postings.groupBy("doc_id", "text_hash").agg(F.collect_set("gram").alias("grams"))

    def meets(query: list[list[set[str]]]) -> Column:
        every = lambda s: reduce(Column.__and__, (F.array_contains("grams", g) for g in sorted(s)))
        return reduce(Column.__and__, (reduce(Column.__or__, map(every, sets)) for sets in query))
    met = F.array_compact(F.array(*(F.when(meets(query), name) for name, query in queries.items())))
    return held.select("doc_id", "text_hash", met.alias("rules")).where(F.size("rules") > 0)


def once(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def places(items: Column, move, block: int = 64) -> Column:
    """For every item of an array the number that the items before it lead to: from 0, each item turns
    ``at`` into ``move(at, item)``.  Arrays grow block by block, so the time follows the number of items."""
    def one(state: Column, item: Column) -> Column:
        return F.struct(move(state["at"], item).alias("at"), F.concat(state["seen"], F.array(state["at"])).alias("seen"))

    def blocks(whole: Column) -> Column:
        def some(state: Column, number: Column) -> Column:
            start = F.struct(state["at"].alias("at"), F.expr("cast(array() as array<int>)").alias("seen"))
            inner = F.aggregate(F.slice(whole, number * block + 1, F.lit(block)), start, one)
            return once(inner, lambda r: F.struct(r["at"].alias("at"), F.concat(state["seen"], F.array(r["seen"])).alias("seen")))
        start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<array<int>>)").alias("seen"))
        numbers = F.sequence(F.lit(0), F.floor(F.size(whole) / block).cast("int"))
        return F.flatten(F.aggregate(numbers, start, some, lambda s: s["seen"]))
    return once(items, blocks)


def _spans(text: Column, rule: Rule, order: int) -> Column:
    """Spans of a rule's matches: leftmost first, not overlapping, in characters."""
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    pairs = F.arrays_zip(found.alias("hit"), F.slice(F.split(text, rule.pattern, -1), 1, F.size(found)).alias("gap"))
    sizes = F.transform(pairs, lambda p: F.struct(
        F.length(p["gap"]).alias("gap"), F.length(p["hit"]).alias("hit"),
        F.length(F.regexp_extract(p["hit"], rule.pattern, rule.group)).alias("value")))

    def placed(sizes: Column) -> Column:
        at = places(sizes, lambda at, s: at + s["gap"] + s["hit"])
        return F.zip_with(sizes, at, lambda s, at: F.struct(
            (at + s["gap"]).alias("start"), F.lit(order).alias("kind"), (at + s["gap"] + s["hit"]).alias("end"),
            F.lit(rule.name).alias("name"), s["value"].alias("value")))
    return F.filter(once(sizes, placed), lambda s: s["value"] >= rule.least)


def find_secrets(docs: DataFrame, name: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add array column ``name`` to ``docs`` (doc_id, text, ...) with the spans of all secrets.

    A span has start and end (characters, end exclusive), kind (position of its rule) and name;
    spans are ordered by start, then kind, and those of different rules may overlap.  Null and
    empty texts have none; repeated rows get the same spans each.
    """
    indexed = tuple(r for r in rules if trigram_query(r.pattern))
    hashed, met = free_name(docs, "text_hash"), free_name(docs, "rules")
    found = candidates(docs, indexed).toDF(own := free_name(docs, "id"), free_name(docs, "hash"), met)
    marked = docs.withColumn(hashed, F.xxhash64("text"))
    joined = marked.join(found, marked["doc_id"].eqNullSafe(found[own]) & (marked[hashed] == found[found.columns[1]]), "left")
    parts = [F.when((F.array_contains(met, r.name) if r in indexed else F.lit(True)) & F.col("text").rlike(r.pattern),
                    _spans(F.col("text"), r, i)) for i, r in enumerate(rules)]
    return joined.withColumn(name, F.array_sort(F.flatten(F.array_compact(F.array(*parts))))).select(*docs.columns, name)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["name"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets of every document: counts of the base kinds and all spans."""
    found = find_secrets(read_table(spark, tables, "documents").select("doc_id", "text"), "found")
    count = lambda rule: F.size(F.filter("found", lambda s: s["name"] == rule.name)).cast("long").alias(f"n_{rule.name}")
    base = F.filter("found", lambda s: s["kind"] < len(BASE_RULES))
    return found.select("doc_id", *map(count, BASE_RULES), F.sha2(_listed(base), 256).alias("base_sha256"),
                        _listed(F.col("found")).alias("spans"))


def mask_secrets(spark: SparkSession, docs: DataFrame, tables: str | None = None, mask: str = "[SECRET]") -> DataFrame:
    """The documents with every secret, or run of overlapping ones, replaced by ``mask``; their
    length (n_chars), if they have one, follows."""
    name = free_name(docs, "found")
    # Four bytes a character, so that a piece is found without reading what is before it.  The decoder
    # drops one byte order mark, which is put in front for that.
    order_mark = F.unhex(F.lit("0000FEFF"))

    def cut(wide: Column) -> Column:
        piece = lambda a, b: F.decode(F.concat(order_mark, F.substring(wide, 4 * a + 1, 4 * (b - a))), "UTF-32")
        ends = places(F.col(name), lambda at, span: F.greatest(at, span["end"]))
        gaps = F.zip_with(name, ends, lambda span, at: F.when(span["start"] >= at, F.concat(piece(at, span["start"]), F.lit(mask))))
        last = F.array_max(F.transform(name, lambda span: span["end"]))
        return F.concat(F.array_join(gaps, ""), piece(last, F.length("text")))
    masked = F.when(F.size(name) > 0, once(F.encode("text", "UTF-32"), cut)).otherwise(F.col("text"))
    out = find_secrets(docs, name).withColumn("text", masked).drop(name)
    return out.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else out
