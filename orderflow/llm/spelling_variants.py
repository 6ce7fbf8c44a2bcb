"""Group the spelling variants of words: pairs of words one letter apart, found by pivotal grams.

Each word's pairs of neighbouring letters (grams) are ranked from rare to frequent
over all words. Its three rarest grams are its prefix, and two of them that don't
overlap are its pivots. One edit changes at most one of two grams that don't
overlap, so of two words one letter apart, the one whose prefix ends earlier in the
ranking has a pivot that stands in the prefix of the other. It can only have moved
there by the edit: it stays in place counted from the start or from the end. The
edit also leaves the first or the last half of the shorter word alone. Pivots are
therefore joined with prefixes on the gram, its place, the word's length and the
letters of either half, and the words that meet are compared letter by letter.

A word's form is a near word that is much more frequent; following forms leads to
the root of a group of variants. Words must be distinct. Those of fewer than five
letters have no near words here. Null words are left out, and other columns are
not looked at.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.batches import map_batches
from orderflow.llm.stored import stored

#: Letters in a gram, and the edits between near words.
GRAM, EDITS = 2, 1
#: Grams in a prefix: however the edits fall, so many hold one more gram than edits without overlap.
PREFIX = GRAM * EDITS + 1
#: Letters that are enough for grams without overlap, one more than there are edits.
LEAST_LETTERS = PREFIX + GRAM
#: How much more frequent a form is than its variant.
RATIO = 10


def choose_pivots(places: list[int], costs: list[int], count: int = EDITS + 1) -> list[int]:
    """The cheapest ``count`` of some grams that don't overlap, by their places in ascending order.

    The best choice among the first grams either leaves out the last of them or
    takes it together with the best choice among those that end before it.
    """
    best: list[list[tuple[int, list[int]] | None]] = [[(0, [])] + [None] * count]
    for number, (place, cost) in enumerate(zip(places, costs, strict=True)):
        free = max((i for i in range(number + 1) if i == 0 or places[i - 1] + GRAM <= place), default=0)
        row = list(best[-1])
        for size in range(1, count + 1):
            before = best[free][size - 1]
            if before and (row[size] is None or before[0] + cost < row[size][0]):
                row[size] = (before[0] + cost, [*before[1], place])
        best.append(row)
    return best[-1][count][1] if best[-1][count] else []


def _grams(words: DataFrame, frequency: dict[str, int]) -> DataFrame:
    """The prefix grams of each word: (word, gram, place, size, pivot, last), the last one's rank with each."""
    rank = {gram: number for number, gram in enumerate(sorted(frequency, key=lambda g: (frequency[g], g)))}

    def placed(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows: list[tuple] = []
        for word in batch.column("word").to_pylist():
            grams = [word[i: i + GRAM] for i in range(len(word) - GRAM + 1)]
            ranks = [rank[gram] for gram in grams]
            last = sorted(ranks)[PREFIX - 1]
            prefix = [i for i, own in enumerate(ranks) if own <= last]  # repeats of the last gram included
            pivots = choose_pivots(prefix, [frequency[grams[i]] for i in prefix])
            rows += [(word, grams[i], i, len(word), i in pivots, last) for i in prefix]
        columns = list(zip(*rows, strict=True)) or [()] * 6
        types = (pa.string(), pa.string(), pa.int32(), pa.int32(), pa.bool_(), pa.int32())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                          ["word", "gram", "place", "size", "pivot", "last"])

    return map_batches(words.select("word"), placed,
                       "word string, gram string, place int, size int, pivot boolean, last int")


def near_words(words: DataFrame, folder: str) -> DataFrame:
    """All ordered pairs (word, near) of distinct words that are one inserted, deleted or replaced letter apart."""
    words = words.where("word IS NOT NULL").select("word")
    grams = words.selectExpr(f"explode(transform(sequence(1, char_length(word) - {GRAM - 1}), "
                             f"i -> substring(word, i, {GRAM}))) AS gram").where(f"char_length(gram) = {GRAM}")
    # There are at most as many grams as pairs of letters, whatever the number of words.
    frequency = dict(grams.groupBy("gram").count().collect())
    prefixes = stored(_grams(words.where(f"char_length(word) >= {LEAST_LETTERS}"), frequency), folder, "grams")
    # Where a gram can stand in a word one edit away, and how long that word is: the edit comes after or before it.
    moves = ", ".join(f"struct({by} AS moved, {grown} AS grown)" for by, grown in ((0, 0), (0, 1), (1, 1), (0, -1), (-1, -1)))
    # Half the letters of the shorter word, which the prefix side doesn't know.
    halves = prefixes.selectExpr("*", "explode(array_distinct(array(size div 2, (size - 1) div 2))) AS half")
    pivots = prefixes.where("pivot").selectExpr("*", f"inline(array({moves}))").selectExpr(
        "*", "least(size, size + grown) div 2 AS half")
    parts = "explode(array(true, false)) AS first"
    letters = "IF(first, left(word, int(half)), right(word, int(half)))"
    # A gram inside the half that the edit leaves alone keeps its place in it.
    possible = ("IF(first, moved = 0 OR place + {0} > half, moved = grown OR size - place > half)").format(GRAM)
    left = halves.selectExpr("*", parts).selectExpr(
        "word", "last", f"xxhash64(gram, place, size, first, {letters}) AS key")
    right = pivots.selectExpr("*", parts).where(possible).selectExpr(
        "word AS other", "last AS other_last", f"xxhash64(gram, place + moved, size + grown, first, {letters}) AS key")
    pairs = left.join(right, "key").where("other_last <= last AND levenshtein(word, other, 1) = 1").select("word", "other")
    return stored(pairs.union(pairs.select("other", "word")).distinct().toDF("word", "near"), folder, "near-words")


def group_variants(words: DataFrame, folder: str, *, ratio: int = RATIO) -> DataFrame:
    """Per word with its count ``n``: its form, the form's count, the root of its group and its near words' number.

    The form is the most frequent near word (on a tie the first in code-point
    order), if it occurs at least ``ratio`` times as often; else null.
    """
    words = stored(words.where("word IS NOT NULL").select("word", "n"), folder, "words")
    counted = near_words(words, folder).join(words.selectExpr("word AS near", "n AS near_n"), "near")
    best = counted.groupBy("word").agg(F.expr("count(1) AS n_near"),
                                       F.expr("min(struct(-near_n AS fewer, near)) AS best"))
    found = stored(words.join(best, "word", "left").selectExpr(
        "word", "n", "coalesce(n_near, 0) AS n_near",
        f"CASE WHEN -best.fewer >= {ratio} * n THEN best.near END AS form",
        f"CASE WHEN -best.fewer >= {ratio} * n THEN -best.fewer END AS form_n"), folder, "forms")
    return found.join(_roots(found.where("form IS NOT NULL").selectExpr("word", "form AS root"), folder), "word", "left") \
        .selectExpr("word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n")


def _roots(steps: DataFrame, folder: str) -> DataFrame:
    """Follow each word's form to the last; every round doubles the steps taken."""
    rounds = 0
    while True:
        further = steps.selectExpr("word AS root", "root AS next")
        longer = stored(steps.join(further, "root", "left").selectExpr(
            "word", "coalesce(next, root) AS root", "next IS NOT NULL AS moved"), folder, f"roots-{rounds}")
        rounds += 1
        steps = longer.select("word", "root")
        if longer.where("moved").isEmpty():
            return steps
