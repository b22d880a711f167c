"""Secrets in texts: known forms by pattern, other random strings by character statistics.

A string is scored by two Markov models over its characters, one of random
strings and one of ordinary identifiers. The sum of the log-likelihood ratios
of its character pairs tells which of the two it more likely is. Everything
runs as Spark expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from granary.llm.common import stash, whole_text

# Kinds with a pattern, the group that holds the secret and its least length, in reporting order.
KINDS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    # A run of hexadecimal digits is taken whole, so shorter runs need not be matched first.
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
# Patterns that no text with a secret of the kind escapes, cheaper than the kind's own.
HINTS = {"assign": r"(?i)(?:pass|secr|toke|api)[a-z_]+[\"']?\x20*[:=]", "access": "AKIA[A-Z0-9]{16}", "hex": "[0-9a-f]{24}"}
RANDOM = "random"
# Runs of characters that keys are written in; the models judge all of them.
CANDIDATE = "[A-Za-z0-9+/_-]{8,}"
# Printable ASCII, from the blank on.
SYMBOLS = 96
# Least ratio in favour of a random string from which a run is reported (natural logarithm), in all and per character, and
# the share of ordinary held-out names that may exceed the threshold of their length. Lengths are told apart in steps, up
# to the last class.
THRESHOLD = 10.0
PER_CHARACTER = 0.9
FALSE_ALARMS = 0.0002
LENGTH_STEP = 4
LENGTH_CLASSES = 12
# Matches handled at a time: results are copied once per match of their block, not of the text.
BLOCK = 64
SPAN = "struct<start:int,end:int,value:string>"


class Model(NamedTuple):
    """Log-likelihood ratio of every character pair, and the least sum reported for every class of lengths."""

    ratios: list[float]
    thresholds: list[float]


def _running(items: Column, part: Callable[[Column], Column], join: Callable[[Column, Column], Column],
             found: Callable[[Column, Column], Column]) -> Column:
    """Spans ``found(number, item)`` of all items, ``number`` being the parts of the items before, joined from 0 on.

    Every block of items starts from the joined parts of the blocks before it.
    """
    state = f"struct<at:int,found:array<{SPAN}>>"

    def step(done: Column, item: Column) -> Column:
        return F.struct(join(done["at"], part(item)).alias("at"), F.concat(done["found"], found(done["at"], item)).alias("found"))

    def cut(xs: Column) -> Column:
        last = F.greatest(F.floor((F.size(xs) - 1) / BLOCK), F.lit(0)).cast("int")
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(xs, i * BLOCK + 1, BLOCK))

    def spans(blocks: Column, totals: Column) -> Column:
        def start(i: Column) -> Column:
            before = F.aggregate(F.slice(totals, F.lit(1), i), F.lit(0), join)
            return F.struct(before.alias("at"), F.array().alias("found")).cast(state)

        return F.flatten(F.transform(blocks, lambda block, i: F.aggregate(block, start(i), step, lambda done: done["found"])))

    def total(block: Column) -> Column:
        return F.aggregate(block, F.lit(0), lambda at, item: join(at, part(item)))

    return _with(_with(items, cut), lambda blocks: _with(F.transform(blocks, total), lambda totals: spans(blocks, totals)))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def find(text: Column, pattern: str, keep: Callable[[Column], Column], hint: str | None = None, group: int = 0) -> Column:
    """Leftmost non-overlapping matches as an array of ``(start, end, value)``, in code points.

    ``value`` is what ``group`` matched; matches for which ``keep(value)`` fails
    are dropped. Texts without ``hint`` are passed over.
    """
    pieces = F.arrays_zip(F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
                          F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.length).alias("all"),
                          F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))

    def length(x: Column) -> Column:
        return x["gap"] + F.coalesce(x["all"], F.lit(0))

    def found(at: Column, x: Column) -> Column:
        span = F.struct((at + x["gap"]).alias("start"), (at + length(x)).alias("end"), x["value"].alias("value"))
        return F.when(x["all"].isNotNull() & keep(x["value"]), F.array(span)).otherwise(F.array())

    spans = _running(pieces, length, lambda at, more: at + more, found)
    return F.when(text.rlike(hint or pattern), spans).otherwise(F.array().cast(f"array<{SPAN}>"))


def base_spans(text: Column) -> dict[str, Column]:
    """Spans of the kinds with a fixed pattern."""
    def long_enough(least: int) -> Callable[[Column], Column]:
        return lambda value: F.length(value) >= least

    return {kind: find(text, pattern, long_enough(least), HINTS[kind], group) for kind, (pattern, group, least) in KINDS.items()}


def _pairs(value: Column) -> Column:
    """Codes of the adjacent character pairs of a string; other characters count as the last symbol."""
    def code(character: Column) -> Column:
        c = F.ascii(character) - 32
        return F.when(c.between(0, SYMBOLS - 1), c).otherwise(SYMBOLS - 1)

    def neighbours(codes: Column) -> Column:
        n = F.size(codes) - 1
        return F.zip_with(F.slice(codes, F.lit(1), n), F.slice(codes, F.lit(2), n), lambda a, b: a * SYMBOLS + b)

    return _with(F.transform(F.split(value, ""), code), neighbours)


def _length_class(value: Column) -> Column:
    return F.least(F.floor(F.length(value) / LENGTH_STEP).cast("int"), F.lit(LENGTH_CLASSES - 1))


def train(samples: DataFrame) -> Model:
    """Learn from ``(value, random)`` samples how random strings differ from ordinary names.

    ``random`` is true for random strings and false for ordinary names. Counts
    are smoothed by one half; pairs never seen in either sample get their due from
    that alone. A fifth of the ordinary names, by hash, is held out to set the
    threshold of each class of lengths. The result has a fixed size.
    """
    samples = stash(samples.where("value IS NOT NULL AND random IS NOT NULL"), "secret-samples")
    held_out = ~F.col("random") & (F.pmod(F.xxhash64("value"), F.lit(5)) == 0)
    ratios = _pair_ratios(samples.where(~held_out))
    scored = samples.where(held_out).select(_length_class(F.col("value")).alias("length"),
                                            likelihood_ratio(F.col("value"), ratios).alias("score"))
    limits = {r.length: r.limit for r in scored.groupBy("length").agg(
        F.percentile("score", F.lit(1 - FALSE_ALARMS)).alias("limit")).collect()}
    return Model(ratios, [max(THRESHOLD, PER_CHARACTER * LENGTH_STEP * length, limits.get(length, THRESHOLD))
                          for length in range(LENGTH_CLASSES)])


def _pair_ratios(samples: DataFrame) -> list[float]:
    pair = F.col("pair")
    counted = (samples.select("random", F.explode(_pairs(F.col("value"))).alias("pair"))
               .groupBy("pair").agg(F.count_if("random").alias("yes"), F.count_if(~F.col("random")).alias("no")))
    every = samples.sparkSession.range(SYMBOLS * SYMBOLS).select(F.col("id").cast("int").alias("pair"))
    first = F.floor(pair / SYMBOLS)
    table = (every.join(counted, "pair", "left").groupBy(first.alias("first"))
             .agg(F.collect_list(F.struct("pair", F.coalesce("yes", F.lit(0)).alias("yes"),
                                          F.coalesce("no", F.lit(0)).alias("no"))).alias("row"),
                  F.sum(F.coalesce("yes", F.lit(0))).alias("all_yes"), F.sum(F.coalesce("no", F.lit(0))).alias("all_no"))
             .select(F.explode("row").alias("x"), "all_yes", "all_no")
             .select("x.pair", (F.log((F.col("x.yes") + 0.5) / (F.col("all_yes") + SYMBOLS / 2))
                                - F.log((F.col("x.no") + 0.5) / (F.col("all_no") + SYMBOLS / 2))).alias("ratio")))
    return [r["ratio"] for r in table.orderBy("pair").collect()]


def _table(numbers: list[float]) -> Column:
    return F.split(F.lit(",".join(f"{x:.5f}" for x in numbers)), ",").cast("array<double>")


def likelihood_ratio(value: Column, ratios: list[float]) -> Column:
    """How much likelier ``value`` is as a random string than as an ordinary name (natural logarithm)."""
    table = _table(ratios)
    return F.aggregate(_pairs(value), F.lit(0.0), lambda total, pair: total + F.get(table, pair))


def is_random(value: Column, model: Model) -> Column:
    """Whether a string scores above the threshold of its length. Digits alone are numbers, not keys."""
    score = likelihood_ratio(value, model.ratios)
    return value.rlike("[A-Za-z]") & (score > F.get(_table(model.thresholds), _length_class(value)))


def _apart(spans: Column, known: Column) -> Column:
    """The ``spans``, none of which overlap each other, that overlap no ``known`` one."""
    def marked(array: Column, is_known: bool) -> Column:
        return F.transform(array, lambda x: F.struct(x["start"].alias("start"), F.lit(is_known).alias("known"), x.alias("span")))

    def with_next(xs: Column) -> Column:
        return F.transform(xs, lambda x, i: F.struct(x["span"].alias("span"), x["known"].alias("known"),
                                                     F.get(xs, i + 1)["start"].alias("next")))

    def known_end(x: Column) -> Column:
        return F.when(x["known"], x["span"]["end"]).otherwise(F.lit(0))

    def free(end: Column, x: Column) -> Column:
        span = x["span"]
        apart = ~x["known"] & (end <= span["start"]) & (x["next"].isNull() | (x["next"] >= span["end"]))
        return F.when(apart, F.array(span)).otherwise(F.array())

    merged = _with(F.array_sort(F.concat(marked(spans, False), marked(known, True))), with_next)
    return F.when((F.size(spans) == 0) | (F.size(known) == 0), spans).otherwise(_running(
        merged, known_end, lambda a, b: F.greatest(a, b), free))


def scan(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Secrets of every whole text: ``doc_id``, one array of spans per kind, and those found as random strings.

    Spans are ``(start, end, value)`` in code points, the end exclusive. A
    random string that touches a span of another kind is part of that span and
    not repeated. NULL counts as the empty text; other columns are ignored.
    """
    text = F.col("text")
    found = docs.select(F.col(id_col).alias("doc_id"), whole_text(text_col).alias("text"))
    found = found.select("doc_id", *(spans.alias(kind) for kind, spans in base_spans(text).items()),
                         find(text, CANDIDATE, lambda value: is_random(value, model)).alias(RANDOM))
    return found.withColumn(RANDOM, _apart(F.col(RANDOM), F.concat(*KINDS)))


def listing(kinds: list[str]) -> Column:
    """Spans of the given kinds as ``kind:start:end`` by start, then in the order of ``kinds``, joined by commas."""
    def named(kind: str, rank: int) -> Column:
        return F.transform(kind, lambda x: F.struct(
            x["start"].alias("start"), F.lit(rank).alias("rank"),
            F.concat_ws(":", F.lit(kind), x["start"], x["end"]).alias("name")))

    spans = F.concat(*(named(kind, rank) for rank, kind in enumerate(kinds)))
    return F.array_join(F.transform(F.array_sort(spans), lambda x: x["name"]), ",")


def corpus_samples(docs: DataFrame, examples: int = 2000, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Labelled samples for ``train`` from at most ``examples`` documents, picked by a hash of their id.

    Ordinary names are the texts' long words without digits, and names made of
    neighbouring words the way files, variables and paths are named, one per pair
    of words: with dates, times and counters. Digests of the ids, in the alphabets that keys are written
    in, are random strings.
    """
    rows = docs.select(F.col(id_col).cast("string").alias("id"), whole_text(text_col).alias("text"))
    # The ids are picked before any text moves; there are at most ``examples``.
    ids = rows.select("id").orderBy(F.xxhash64("id")).limit(examples)
    picked = rows.join(F.broadcast(ids), "id")
    words = picked.select(F.explode(F.regexp_extract_all(
        "text", F.lit(r"(?<![A-Za-z0-9+/_-])[A-Za-z_-]{8,}(?![A-Za-z0-9+/_-])"), F.lit(0))).alias("value"))
    pairs = picked.select(F.explode(F.regexp_extract_all("text", F.lit("([A-Za-z]{2,12})[^A-Za-z0-9]+[A-Za-z]{2,12}"), F.lit(0)))
                          .alias("pair")).select(F.regexp_extract("pair", "^[A-Za-z]+", 0).alias("a"),
                                                 F.regexp_extract("pair", "[A-Za-z]+$", 0).alias("b"), F.abs(F.xxhash64("pair")).alias("n"))
    made = pairs.selectExpr("""elt(int(n % 9) + 1,
        concat_ws('_', upper(left(a, 3)), date_format(date_from_unix_date(int(n % 22000)), 'yyyyMMdd'), lpad(n % 240000, 6, '0')),
        concat(lower(a), initcap(b), n % 1000), concat(lower(a), initcap(b), n % 600, initcap(a)), concat(initcap(a), initcap(b)),
        concat_ws('-', lower(a), lower(b), n % 100), concat_ws('/', '', lower(a), n % 3000, lower(b)), concat_ws('_', upper(a), upper(b)),
        concat(lower(a), '_', lower(b), n % 10), concat(a, '-', date_from_unix_date(int(n % 22000)))) AS value""")
    ordinary = words.union(made.where("length(value) >= 8")).withColumn("random", F.lit(False))
    digest = F.sha2(F.coalesce("id", F.lit("")), 256)
    coded = F.base64(F.unhex(digest))
    keys = F.array(digest, coded, F.translate(coded, "+/=", ""), F.upper(F.translate(coded, "+/=", "")),
                   F.lower(F.translate(coded, "+/=", "")), F.translate(coded, "+/=0123456789", ""))
    return ordinary.union(picked.select(F.explode(keys).alias("value"), F.lit(True).alias("random")))
