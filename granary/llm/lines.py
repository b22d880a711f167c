"""Lines that recur in a corpus with small changes, kept once each.

Equal lines are one from the start. Of the others, each is filed under its rarest
pairs of neighbouring words. A changed word spoils two pairs at most, so lines that
are similar enough always share one of these; they are then compared by edit
distance. Everything runs as Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from granary.functions.joins import rows_with_keys
from granary.llm.common import connected_components, stash, whole_text

SIMILARITY = 0.8
# Words are counted by this many bits of their hash, in one of so many documents. Counts only decide how rare a pair of
# words is taken to be, which changes the work but not the result.
COUNT_BITS = 16
COUNTED = 8
# The first places of all distinct lines are sent to the executors as a bitmap of 16 MB.
PLACE_BITS = 27
# Keys are shuffled without their upper bits, which are mostly zero. A clash only adds a comparison.
KEY_MASK = (1 << 40) - 1


def _plain(text: Column) -> Column:
    """Lower case, with blanks for tabs and carriage returns."""
    return F.lower(F.replace(F.replace(text, F.lit("\t"), F.lit(" ")), F.lit("\r"), F.lit(" ")))


def _word_string(line: Column) -> Column:
    """One character per word of a normalised line (one of 983040, by hash), so that edits are counted in words."""
    def character(word: Column) -> Column:
        return F.decode(F.unhex(F.lpad(F.hex(F.pmod(F.xxhash64(word), F.lit(0xF0000)) + 0x10000), 8, "0")), "UTF-32")

    return F.array_join(F.transform(F.array_remove(F.split(line, " "), ""), character), "")


def _words(line: Column) -> Column:
    """Hashes of the words of a normalised line."""
    return F.transform(F.array_remove(F.split(line, " "), ""), lambda word: F.xxhash64(word))


def _parity(words: Column, half: bool) -> Column:
    """64 bits, each telling whether an odd number of words (or of a fixed half of all words) falls on it."""
    def bit(word: Column) -> Column:
        counted = F.shiftright(word, 6).bitwiseAND(1) if half else F.lit(1).cast("long")
        return F.call_function("shiftleft", counted, word.bitwiseAND(63).cast("int"))

    return F.aggregate(words, F.lit(0).cast("long"), lambda bits, word: bits.bitwiseXOR(bit(word)))


def _places(docs: DataFrame) -> DataFrame:
    """``(id, line, text)`` of every line with words, normalised."""
    lines = docs.select("id", F.posexplode(F.split(_plain(F.col("text")), "\n")).alias("line", "text"))
    return lines.where(F.ltrim("text") != "")


def _hashed(places: DataFrame) -> DataFrame:
    return places.select("id", "line", _words(F.col("text")).alias("words")).select("*", F.xxhash64("words").alias("same"))


def line_table(docs: DataFrame) -> DataFrame:
    """``(id, line, words, same)`` of every line with words: its number, the hashes of its words and one of all."""
    return _hashed(_places(docs))


def _word_counts(lines: DataFrame) -> Column:
    """How often words occur in a part of the documents, as an array of fixed size by hash."""
    some = lines.where(F.pmod(F.xxhash64("id"), F.lit(COUNTED)) == 0)
    words = some.select(F.explode("words").alias("word"))
    found = dict(words.groupBy(F.col("word").bitwiseAND((1 << COUNT_BITS) - 1).alias("at")).count().collect())
    counts = ",".join(str(min(found.get(at, 0), 32767)) for at in range(1 << COUNT_BITS))
    return F.split(F.lit(counts), ",").cast("array<bigint>")


def _keys(words: Column, counts: Column, similarity: float) -> Column:
    """The rarest pairs of neighbouring words of a line, so many that near lines have one in common.

    Of the pairs of the longer line, of n words, at most ``2 * (1 - similarity) * n`` are missing in the other.
    A pair is taken to be as rare as the product of its words' counts, which tells
    far more pairs apart than counts of the pairs themselves would in an array of this size.
    """
    def count(word: Column) -> Column:
        return F.get(counts, word.bitwiseAND((1 << COUNT_BITS) - 1).cast("int"))

    def ranked(one: Column, other: Column) -> Column:
        rank = F.shiftleft(count(one) * count(other), 33).bitwiseOR(F.shiftrightunsigned(F.xxhash64(one, other), 31))
        # Never NULL, so that Spark sorts plain numbers.
        return F.coalesce(rank, F.lit(0).cast("long"))

    pairs = F.greatest(F.size(words) - 1, F.lit(0))
    ranks = F.zip_with(F.slice(words, F.lit(1), pairs), F.slice(words, F.lit(2), pairs), ranked)
    n = F.floor(2 * (1 - similarity) * F.size(words) + 1e-9).cast("int") + 1
    return F.array_distinct(F.slice(F.sort_array(ranks), F.lit(1), n))


def _may_be_near(similarity: float) -> Column:
    """Whether lengths and parities of ``a`` and ``b`` allow the edit distance."""
    longer = F.greatest("a.size", "b.size")
    odd, odd_half = (F.col(f"a.{c}").bitwiseXOR(F.col(f"b.{c}")) for c in ("odd", "odd_half"))
    # Either half of all words has 64 bits of its own. An edit changes two bits at most.
    bits = F.bit_count(odd_half) + F.bit_count(odd.bitwiseXOR(odd_half))
    return (F.least("a.size", "b.size") >= similarity * longer - 1e-9) & (bits <= 2 * (1 - similarity) * longer + 1e-9)


def _pairs(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.col("a.same").alias("a"), F.col("b.same").alias("b"),
                        F.col("a.first").alias("a_first"), F.col("b.first").alias("b_first")).distinct()


def _close(texts: DataFrame, pairs: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``(a, b)`` whose lines are similar by edit distance in words."""
    pairs = stash(pairs, "near-lines")
    wanted = pairs.select("a_first.*").union(pairs.select("b_first.*"))
    # Lines are picked where they lie, so that no whole text is shuffled.
    found = rows_with_keys(_places(texts), wanted, ["id", "line"], PLACE_BITS).select(
        F.struct("id", "line").alias("at"), _word_string(F.col("text")).alias("line"))
    found = stash(found, "near-texts")
    pairs = (pairs.join(found.select(F.col("at").alias("a_first"), F.col("line").alias("one")), "a_first")
             .join(found.select(F.col("at").alias("b_first"), F.col("line").alias("other")), "b_first"))
    edits = (1 - similarity) * F.greatest(F.length("one"), F.length("other"))
    # With a limit the distance is -1 beyond it, and found without filling the whole matrix.
    return (pairs.withColumn("edits", F.floor(edits + 1e-9).cast("int"))
            .where("levenshtein(one, other, edits) >= 0").select("a", "b"))


def near_groups(texts: DataFrame, distinct: DataFrame, similarity: float) -> DataFrame:
    """``(node, component)`` of the lines in ``distinct`` that are near others, named by the smallest ``same``.

    Of the lines that share a key, each is first compared with one of them. Only
    lines that this leaves outside the key's largest group are then compared with
    the rest, since a pair inside one group adds nothing to it.
    """
    # Each distinct line by its first place. A few copies may pass as well; they have the same keys and add nothing.
    once = _hashed(rows_with_keys(_places(texts), distinct.select("first.*"), ["id", "line"], PLACE_BITS))
    keyed = once.select("same", F.explode(_keys(F.col("words"), _word_counts(line_table(texts)), similarity)).alias("key"))
    keyed = keyed.select("same", F.col("key").bitwiseAND(KEY_MASK).alias("key"))
    key = Window.partitionBy("key")
    shared = (keyed.select("*", F.min("same").over(key).alias("lead"), F.max("same").over(key).alias("last"),
                           (F.count("*").over(key) > 2).alias("crowded"))
              .where("lead != last").drop("last").distinct())
    shared = stash(shared, "shared-keys")
    about = distinct.select("same", "size", "odd", "odd_half", "first")
    leads = shared.where("same != lead").select("lead", F.col("same").alias("other")).distinct()
    near = (leads.join(about.alias("a"), F.col("lead") == F.col("a.same"))
            .join(about.alias("b"), F.col("other") == F.col("b.same")).where(_may_be_near(similarity)))
    close = stash(_close(texts, _pairs(near), similarity), "close-lines")
    groups = connected_components(close)
    # Where only two lines share a key, these have been compared.
    named = shared.where("crowded").join(groups, F.col("same") == F.col("node"), "left").select(
        "same", "key", F.coalesce("component", "same").alias("group"))
    main = (named.groupBy("key", "group").agg(F.count("*").alias("n"))
            .groupBy("key").agg(F.max_by("group", F.struct("n", "group")).alias("main"), F.count("*").alias("groups")))
    mixed = stash(named.join(main.where("groups > 1").drop("groups"), "key").join(about, "same"), "mixed-keys")
    late = (mixed.where("group != main").alias("a").join(mixed.alias("b"), F.col("a.key") == F.col("b.key"))
            .where(F.col("a.group") != F.col("b.group")).where(_may_be_near(similarity)))
    return connected_components(close.union(_close(texts, _pairs(late), similarity)))


def remove_near_lines(docs: DataFrame, similarity: float = SIMILARITY, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Drop all but one line of every group of near-equal lines.

    Returns ``doc_id, n_lines, n_removed, text``. Lines are near if their edit
    distance in words, which ignores case and white space, is at most
    ``1 - similarity`` of the longer one; groups are connected through such lines.
    No such pair is missed for a ``similarity`` of 0.7 or more. The first line by
    document id and place stays. Blank lines stay. A NULL text counts as empty; ids must be
    unique; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), whole_text(text_col).alias("text"))
    words = F.col("words")
    lines = stash(line_table(texts).select(
        "id", "line", "same", F.size(words).alias("size"), _parity(words, half=False).alias("odd"),
        _parity(words, half=True).alias("odd_half")), "lines")
    first = F.min(F.struct("id", "line")).alias("first")
    distinct = stash(lines.groupBy("same").agg(
        first, *(F.first(c).alias(c) for c in ("size", "odd", "odd_half")), F.count("*").alias("n")), "distinct-lines")
    return _cut(texts, lines, distinct, near_groups(texts, distinct, similarity))


def _cut(texts: DataFrame, lines: DataFrame, distinct: DataFrame, groups: DataFrame) -> DataFrame:
    named = distinct.join(groups, distinct["same"] == groups["node"], "left").select(
        "same", "first", "n", F.coalesce("component", "same").alias("group"))
    kept = named.groupBy("group").agg(F.min("first").alias("kept"), F.sum("n").alias("n")).where("n > 1")
    dropped = (lines.join(named.join(kept.drop("n"), "group").select("same", "kept"), "same")
               .where(F.struct("id", "line") != F.col("kept"))
               .groupBy("id").agg(F.collect_set("line").alias("dropped")))
    dropped = stash(dropped, "dropped-lines")
    n_lines = (F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1).cast("long")
    split = F.split("text", "\n")
    left = F.filter(split, lambda line, i: ~F.array_contains("dropped", i))
    # Only texts that lose lines are shuffled.
    changed = rows_with_keys(texts, dropped.select("id"), ["id"]).join(dropped, "id", "left")
    others = rows_with_keys(texts, dropped.select("id"), ["id"], others=True).withColumn("dropped", F.lit(None).cast("array<int>"))
    return changed.unionByName(others).select(
        F.col("id").alias("doc_id"), n_lines.alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_removed"),
        F.when(F.col("dropped").isNull(), F.col("text"))
        .otherwise(F.array_join(left, "\n")).alias("text"))
