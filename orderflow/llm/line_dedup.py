"""Remove lines that repeat, also with one word changed, in DataFrame operations alone.

Lines are compared as sequences of words. Equal lines are counted together by
their hash. For lines that differ, every variant with one word left out becomes a
key: two lines of equal length are one changed word apart if they leave out the
same place and agree, and a line is one word longer than another if leaving out
one gives the other. For each key only the earliest lines count, so pairs are never
listed. Variants are only made for lines that share their first or second half with
another line, which any two lines one word apart do.

Lines are decided in order of document id and place: one goes only if an earlier
line that stays is equal or one word apart. Lines with fewer than ``least_words``
words and ``LEAST_BYTES`` bytes always stay. Null and empty texts stay as they are. A document that loses lines
is left out if none of those it keeps has any text. Rows that repeat in full are one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderflow.llm.batches import number_columns, read_table
from orderflow.llm.stored import stored
from orderflow.session import run_root

#: Shorter lines are never removed; lines from the second length on also if one word differs.
LEAST_WORDS = 5
LEAST_WORDS_NEAR = 10
#: Lines of so many bytes count as long enough with fewer words, too: many scripts set no spaces.
LEAST_BYTES = 30


def _words(line: Column) -> Column:
    return F.split(F.trim(F.lower(line)), " ")


def split_lines(documents: DataFrame, *, doc_id: str = "doc_id", text: str = "text", least_words: int = LEAST_WORDS,
                least_bytes: int | None = LEAST_BYTES) -> DataFrame:
    """The lines with enough words or bytes: document, place, text and words.

    ``row`` tells documents with the same id and different texts apart. Lines are
    filtered inside their document's array, where each is split into words once.
    """
    lines = F.transform(F.split(text, "\n"), lambda line, place: F.struct(
        place.alias("place"), line.alias("line"), _words(line).alias("words")))

    def long_enough(line: Column) -> Column:
        words = F.size(line["words"]) >= least_words
        return words | (F.octet_length(F.trim(line["line"])) >= least_bytes) if least_bytes else words

    return documents.select(F.col(doc_id).alias("doc_id"), F.xxhash64(doc_id, text).alias("row"),
                            F.inline(F.filter(lines, long_enough)))


def _half_keys(words: Column) -> Column:
    """Keys of a line's halves, as a line of its length and as one that is a word too long."""
    size = F.size(words)

    def halves(length: Column) -> list[Column]:
        half = F.floor(length / 2).cast("int")
        return [F.xxhash64(length, F.lit(0), F.slice(words, 1, half)),
                F.xxhash64(length, F.lit(1), F.slice(words, size - (length - half) + 1, length - half))]

    return F.array(*halves(size), *halves(size - 1))


def _variants(lines: DataFrame) -> DataFrame:
    """Keys of every line (first, words): same place left out, one word left out, and the line itself.

    The key of a sequence is the exclusive or of its words' hashes with their
    places, so leaving out a word takes two running sums and no copies.
    """
    before = Window.partitionBy("hash", "hash2").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy("hash", "hash2").orderBy("at").rowsBetween(1, Window.unboundedFollowing)
    words = lines.select("hash", "hash2", "first", F.size("words").alias("size"), F.posexplode("words").alias("at", "word"))
    rest = (F.coalesce(F.bit_xor(F.xxhash64("word", "at")).over(before), F.lit(0)).bitwiseXOR(
        F.coalesce(F.bit_xor(F.xxhash64("word", F.col("at") - 1)).over(after), F.lit(0))))
    left_out = words.select("hash", "hash2", "first", "size", "at", rest.alias("rest"))
    changed = left_out.select("hash", "hash2", "first", F.xxhash64(F.lit("changed"), "size", "at", "rest").alias("key"), F.lit(0).alias("side"))
    longer = left_out.select("hash", "hash2", "first", F.xxhash64(F.lit("added"), F.col("size") - 1, "rest").alias("key"), F.lit(1).alias("side"))
    itself = words.groupBy("hash", "hash2", "size").agg(F.first("first").alias("first"), F.bit_xor(F.xxhash64("word", "at")).alias("rest"))
    shorter = itself.select("hash", "hash2", "first", F.xxhash64(F.lit("added"), "size", "rest").alias("key"), F.lit(2).alias("side"))
    return changed.union(longer).union(shorter)


def find_repeats(documents: DataFrame, folder: str, *, least_words: int = LEAST_WORDS,
                 least_words_near: int = LEAST_WORDS_NEAR) -> DataFrame:
    """The lines to remove: (doc_id, row, place, kept_doc_id), the last with the document that keeps the line."""
    lines = split_lines(documents, least_words=least_words)
    place = F.struct("doc_id", "row", "place")
    halves = F.when(F.size("words") >= least_words_near, _half_keys(F.col("words")))
    keyed = stored(lines.select(F.xxhash64("words").alias("hash"), F.xxhash64(F.lit(1), "words").alias("hash2"), "doc_id", "row", "place", halves.alias("halves")), folder, "lines")
    firsts = stored(keyed.groupBy("hash", "hash2").agg(
        F.min(place).alias("first"), F.count("*").alias("times"), F.first("halves").alias("halves")), folder, "distinct-lines")

    half = firsts.where("halves is not null").select("hash", F.explode(F.array_distinct("halves")).alias("half"))
    shared = half.groupBy("half").agg(F.count("*").alias("lines")).where("lines > 1").select("half")
    alike = firsts.join(half.join(shared, "half").select("hash").distinct(), "hash", "left_semi").select(
        F.col("first.row").alias("row"), F.col("first.place").alias("place"), "hash", "hash2", "first")
    texts = split_lines(documents, least_words=least_words_near, least_bytes=None).select("row", "place", "line").join(
        alike, ["row", "place"]).dropDuplicates(["hash", "hash2"]).select("hash", "hash2", "first", _words("line").alias("words"))
    texts = stored(texts, folder, "alike-lines")
    variants = stored(_variants(texts), folder, "variants")
    near = _verified(_beside_staying_lines(variants, folder), texts)

    removed = firsts.join(near, ["hash", "hash2"], "left").where("times > 1 or earlier is not null").select(
        "hash", "hash2", "first", "earlier")
    return keyed.drop("halves").join(removed, ["hash", "hash2"]).where(
        F.col("earlier").isNotNull() | ~(F.col("first.row").eqNullSafe(F.col("row")) & (F.col("first.place") == F.col("place")))
    ).select("doc_id", "row", "place", F.coalesce("earlier.doc_id", "first.doc_id").alias("kept_doc_id"))


def _beside_staying_lines(variants: DataFrame, folder: str) -> DataFrame:
    """The lines (hash, hash2) that share a key with an earlier line that stays, and the first such line.

    A line without earlier neighbours stays, and lines next to it go; what is then
    left without earlier neighbours stays, too, and so on until every line is decided.
    """
    def sides(name: str, state: Column) -> list[Column]:
        return [F.min(F.when(state & (F.col("side") == side), F.col("first"))).alias(f"{name}{side}") for side in range(3)]

    def across(name: str) -> Column:
        return F.when(F.col("side") == 0, F.col(f"{name}0")).when(F.col("side") == 1, F.col(f"{name}2")).otherwise(F.col(f"{name}1"))

    meeting = variants.groupBy("key").agg(*(F.count_if(F.col("side") == side).alias(f"lines{side}") for side in range(3))).where(
        "lines0 > 1 or (lines1 > 0 and lines2 > 0)").select("key")
    links = stored(variants.join(meeting, "key").withColumn("stays", F.lit(False)), folder, "shared-variants")
    gone, step = None, 0
    while True:
        earliest = links.groupBy("key").agg(*sides("staying", F.col("stays")), *sides("open", ~F.col("stays")))
        decided = stored(links.where("not stays").join(earliest, "key").select(
            "hash", "hash2", "first", across("staying").alias("staying"), across("open").alias("open")).groupBy("hash", "hash2").agg(
            F.min(F.when(F.col("staying") < F.col("first"), F.col("staying"))).alias("earlier"),
            F.max(F.coalesce(F.col("open") < F.col("first"), F.lit(False))).alias("waits")), folder, f"decided-{step}")
        found = decided.where("earlier is not null").select("hash", "hash2", "earlier")
        gone = found if gone is None else gone.union(found)
        if decided.where("earlier is null and waits").isEmpty():
            return gone
        links = stored(links.join(decided, ["hash", "hash2"], "left").where("earlier is null").select(
            "hash", "hash2", "first", "key", "side", (F.col("stays") | ~F.col("waits")).alias("stays")), folder, f"shared-variants-{step}")
        step += 1


def _verified(near: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (line, earlier line) whose words are one edit apart."""
    both = near.join(texts.select("hash", "hash2", "words"), ["hash", "hash2"]).join(
        texts.select(F.col("first").alias("earlier"), F.col("words").alias("others")), "earlier")
    size, other = F.size("words"), F.size("others")
    # The words up to the first difference are equal; what follows it must be, too.
    differs = F.filter(F.sequence(F.lit(1), F.least(size, other)), lambda i: F.get("words", i - 1) != F.get("others", i - 1))
    at = F.coalesce(F.get(differs, F.lit(0)), F.least(size, other) + 1)
    rest, others = at + (size >= other).cast("int"), at + (other >= size).cast("int")
    equal = F.slice("words", rest, F.greatest(size - rest + 1, F.lit(0))) == F.slice("others", others, F.greatest(other - others + 1, F.lit(0)))
    return both.where((F.abs(size - other) <= 1) & equal).select("hash", "hash2", "earlier")


def drop_repeated_lines(documents: DataFrame, folder: str, *, least_words: int = LEAST_WORDS) -> DataFrame:
    """The documents without the lines that repeat an earlier one; columns of any name stay."""
    names = documents.columns
    doc_id, text = (f"c{names.index(name)}" for name in ("doc_id", "text"))
    removed = find_repeats(documents, folder, least_words=least_words).groupBy("row").agg(F.collect_set("place").alias("_removed"))
    marked = number_columns(documents).withColumn("_row", F.xxhash64(doc_id, text)).join(removed.withColumnRenamed("row", "_row"), "_row", "left")
    lines = F.filter(F.split(text, "\n"), lambda line, place: ~F.array_contains("_removed", place))
    kept = marked.withColumn("_lines", F.when(F.col("_removed").isNotNull(), lines))
    some = F.col("_lines").isNull() | F.exists("_lines", lambda line: line.rlike(r"\S"))
    return kept.where(some).withColumn(text, F.coalesce(F.array_join("_lines", "\n"), text)).select(
        *(f"c{at}" for at in range(len(names)))).toDF(*names)


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line that repeats an earlier one, with the document that keeps it."""
    return find_repeats(read_table(spark, folder, "documents"), run_root(spark, "lines")).drop("row")
