"""Quality rules on documents, judged by host.

Each document is measured by simple rules.  A host's failure rate for a rule is shrunk towards the rate of
all hosts by a beta prior fitted to the hosts themselves, so that a host with few documents isn't judged by
chance.  Hosts whose shrunk rate is too high are dropped with all their documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.llm.textcols import BLANK, word_array
from refinery.runtime import new_workspace

# Words in the windows whose repetition is counted.
WINDOW = 5
# The rules, and the shrunk failure rate above which a host is dropped.
RULES = {
    "base": "n_words < 10 or 100 * n_repeat_words > 20 * n_words",
    "symbols": "10 * n_symbols > 3 * n_words",
    "lines": "n_dup_lines > 5 and 10 * n_dup_lines > n_words",
}
WORST_RATE = 0.5


def text_measures(docs: DataFrame, text: Column) -> DataFrame:
    """``docs`` with n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of the whole text.

    Arrays are columns of their own, so that each is made once for a row.  Only texts in which some window
    repeats go through the sort that finds the repeated ones.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split("_text", "\n"), lambda x: x.rlike(f"[^{BLANK}]"))
    windows = F.when(F.size("_words") >= WINDOW, F.transform(
        F.sequence(F.lit(1), F.size("_words") - (WINDOW - 1)), lambda i: F.xxhash64(F.slice("_words", i, WINDOW))))
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    ordered = F.when(repeats, F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    twice = F.array_sort(F.transform(F.filter("_sorted", lambda x, k: F.coalesce(F.get("_sorted", k - 1)["h"] == x["h"], F.lit(False))
                                              | F.coalesce(F.get("_sorted", k + 1)["h"] == x["h"], F.lit(False))), lambda x: x["i"]))
    # Each repeated window adds the words up to the next one's start, or all of its own.
    added = F.transform("_twice", lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get("_twice", k + 1) - p, F.lit(WINDOW))))
    return (docs.withColumn("_text", text).withColumn("_words", word_array(F.col("_text"))).withColumn("_lines", lines)
            .withColumn("_windows", windows).withColumn("_sorted", ordered).withColumn("_twice", twice)
            .withColumn("n_words", F.size("_words").cast("long"))
            .withColumn("word_chars", F.length(F.array_join("_words", "")).cast("long"))
            .withColumn("n_symbols", (F.length("_text") - F.length(F.regexp_replace("_text", r"[#*$%&|<>]+", ""))).cast("long"))
            .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
            .withColumn("n_repeat_words", F.coalesce(F.aggregate(added, F.lit(0), lambda a, x: a + x), F.lit(0)).cast("long"))
            .drop("_text", "_words", "_lines", "_windows", "_sorted", "_twice"))


def host_verdicts(measured: DataFrame, rules: dict[str, str] = RULES, worst_rate: float = WORST_RATE) -> DataFrame:
    """For each ``host``: its documents ``n``, the shrunk failure rate of each rule, and ``host_kept``.

    The prior of a rule is the beta distribution whose mean and variance are those of the hosts' own rates,
    less the variance that chance alone gives them.
    """
    failed = {r: F.coalesce(F.expr(e).cast("long"), F.lit(0)) for r, e in rules.items()}
    hosts = measured.groupBy("host").agg(F.count("*").alias("n"), *(F.sum(x).alias(f"f_{r}") for r, x in failed.items()))
    prior = []
    for r in rules:
        rate = F.col(f"f_{r}") / F.col("n")
        mean = F.sum(f"f_{r}") / F.sum("n")
        prior.append(F.struct(mean.alias("mean"), F.var_pop(rate).alias("spread"), F.avg(1 / F.col("n")).alias("chance")).alias(f"p_{r}"))
    judged = hosts.join(F.broadcast(hosts.agg(*prior)))  # one row
    for r in rules:
        p = F.col(f"p_{r}")
        chance = p["mean"] * (1 - p["mean"])
        spread = F.greatest(p["spread"] - chance * p["chance"], chance / 1000)
        strength = F.greatest(F.coalesce(F.try_divide(chance, spread) - 1, F.lit(0.0)), F.lit(2.0))
        judged = judged.withColumn(f"rate_{r}", (F.col(f"f_{r}") + strength * p["mean"]) / (F.col("n") + strength))
    kept = F.greatest(*(F.col(f"rate_{r}") for r in rules), F.lit(0.0)) <= worst_rate
    return judged.select("host", "n", *(f"rate_{r}" for r in rules), kept.alias("host_kept"))


def judge_by_host(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """The measures of each document, ``base_failed``, and ``kept``: it passes the base rule and its host is kept.

    A NULL or empty text has no words and fails; documents without a host are judged as one host.  Repeated
    rows count one by one, other columns are ignored, and an empty table gives an empty result.
    """
    spark = docs.sparkSession
    folder = new_workspace(spark, "host-quality")
    plain = docs.select(F.col(id_col).alias("id"), F.col(host_col).alias("host"), F.col(text_col).alias("text"))
    text_measures(plain, F.col("text")).drop("text").write.parquet(f"{folder}/measures")
    measured = spark.read.parquet(f"{folder}/measures")
    hosts = host_verdicts(measured).withColumnRenamed("host", "of").select("of", "host_kept")
    return (measured.join(hosts, F.expr("host <=> of")).withColumn("base_failed", F.expr(RULES["base"]))
            .select(F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & F.col("host_kept")).alias("kept")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document, with its source as host."""
    return judge_by_host(spark.read.parquet(f"{folder}/documents.parquet"))
