"""Rules on the words and lines of documents, and verdicts on the hosts that they come from.

A document fails when it has few words, or when most of its words stand in runs of
three that repeat. A host whose documents fail too often is judged as a whole, and
its other documents go as well. A host with few documents says little about its
true rate of failures, so rates are shrunk towards the mean of all hosts: a beta
distribution is fitted to the hosts' rates, and each host adds its own counts to it.

A null or empty text has no words and fails. Documents without a host are judged
on their own. Repeated rows count one by one. Only Spark's own functions touch a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.batches import read_table
from orderflow.llm.stored import stored
from orderflow.session import run_root

LEAST_WORDS = 50
#: A document fails above this share of words in repeated runs, in percent.
MOST_REPEATED = 50
#: A host is left out when its shrunk rate of failures is above this.
WORST_RATE = 0.5
RUN = 3

SPACE = r"[ \\t-\\r]"
SYMBOLS = "#*$%&|<>"


def _repeated_words() -> str:
    """SQL for the number of words in runs of three words that occur twice or more.

    The runs are sorted together with their places, so that equal ones are
    neighbours. The places of repeated runs, in order, then say how many words
    they cover: three, or fewer where the next one starts earlier. ``transform``
    over a single value names it, so that it is worked out once.
    """
    runs = ("sort_array(transform(sequence(0, size(words) - 3), "
            "i -> struct(words[i] AS a, words[i + 1] AS b, words[i + 2] AS c, i AS place)))")
    same = "{0}.a = {1}.a AND {0}.b = {1}.b AND {0}.c = {1}.c"
    before = "i > 0 AND " + same.format("x", "runs[i - 1]")
    after = "i < size(runs) - 1 AND " + same.format("x", "runs[i + 1]")
    places = f"transform(array({runs}), runs -> sort_array(filter(runs, (x, i) -> ({before}) OR ({after})).place))[0]"
    covered = ("aggregate(places, struct(0L AS total, -3 AS last), "
               "(sum, x) -> struct(sum.total + least(3, x - sum.last) AS total, x AS last)).total")
    return f"IF(size(words) < 3, 0L, transform(array({places}), places -> {covered})[0])"


def measure(documents: DataFrame, *, text: str = "text") -> DataFrame:
    """The documents with ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``."""
    value = f"coalesce({text}, '')"
    words = f"filter(split({value}, '{SPACE}+'), word -> word <> '')"
    lines = f"filter(split({value}, '\\n'), line -> line RLIKE '[^ \\\\t-\\\\r]')"
    return documents.selectExpr(
        "*", f"transform(array({words}), words -> struct(bigint(size(words)) AS n, {_repeated_words()} AS repeated))[0] AS _found",
        f"bigint(char_length(regexp_replace({value}, '{SPACE}+', ''))) AS word_chars",
        f"bigint(char_length({value}) - char_length(translate({value}, '{SYMBOLS}', ''))) AS n_symbols",
        f"transform(array({lines}), lines -> bigint(size(lines) - size(array_distinct(lines))))[0] AS n_dup_lines",
    ).withColumns({"n_words": F.col("_found.n"), "n_repeat_words": F.col("_found.repeated")}).drop("_found")


def judge(measured: DataFrame, *, host: str = "source", worst_rate: float = WORST_RATE) -> DataFrame:
    """Measured documents with ``base_failed``, their host's ``host_rate`` of failures, and ``kept``."""
    judged = measured.withColumn("base_failed", F.expr(
        f"n_words < {LEAST_WORDS} OR 100 * n_repeat_words > {MOST_REPEATED} * n_words"))
    hosts = judged.where(F.col(host).isNotNull()).groupBy(F.col(host).alias("_host")).agg(
        F.expr("count(1) AS _n"), F.expr("count_if(base_failed) AS _failed"))
    # A beta distribution with the mean and variance of the hosts' rates; equal rates make it as firm as it gets.
    prior = hosts.selectExpr("_failed / _n AS rate").agg(
        F.expr("coalesce(avg(rate), 0) AS mean"), F.expr("coalesce(var_samp(rate), 0) AS variance")).selectExpr(
        "mean", "greatest(1e-3, least(1e6, coalesce(try_divide(mean * (1 - mean), variance), 1e6) - 1)) AS strength")
    rates = hosts.crossJoin(F.broadcast(prior)).selectExpr(
        "_host", "(_failed + strength * mean) / (_n + strength) AS host_rate")
    return judged.join(rates, F.col(host) == F.col("_host"), "left").drop("_host").withColumn(
        "kept", F.expr(f"NOT base_failed AND coalesce(host_rate, 0) <= {worst_rate}"))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: what the rules measured, whether it failed them, and whether it is kept."""
    documents = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    measured = stored(measure(documents).drop("text"), run_root(spark, "quality"), "measured")
    return judge(measured).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                  "base_failed", "kept", "host_rate")
