"""Secrets in texts, with false findings removed by a random forest.

Candidates are long runs of letters and digits, keys of known forms, and whatever is assigned to the name of a secret.  A forest
trained on labelled findings tells secrets from order numbers, checksums and file names by the candidate's length and
character changes, how much of it the corpus's frequent words cover, whether it is part of a path, and the words before it.
Candidates are found, described and judged inside Spark.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.runtime import new_workspace

# At least 12 characters of which one is a digit, from the start of the run.
RUN = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{12,}"
# Keys that their first letters give away, also without any digit.
KNOWN = r"(?<![A-Za-z0-9])(?:(?:AKIA|ASIA)[0-9A-Z]{16}|gh[oprsu]_[0-9A-Za-z]{36}|sk_live_[0-9A-Za-z]{24,})(?![0-9A-Za-z])"
# Words that name a secret when they stand before it.
NAMES = r"(?i)(?:pass(?:word|wd|phrase)?|pwd|secret|token|api.?key|access.?key|private.?key|auth(?!or)|credential)"
# Values given to such a name, in quotes or after an equals sign; both have the value as their first group.
ASSIGNED = [NAMES + r"[\w-]{0,20}[\"']?\s{0,3}[=:]\s{0,3}[\"']([^\s\"']{6,200})[\"']", NAMES + r"[\w-]{0,20}\s{0,3}=\s{0,3}([^\s\"']{6,200})"]
# So many of the corpus's most frequent words of at least 4 letters make its dictionary.
DICTIONARY = 400
FEATURES = ["length", "changes", "symbols", "digits", "upper", "hex", "covered", "path", "named", "assigned"]
REDACTED = "[secret]"


def frequent_words(docs: DataFrame, text_col: str = "text") -> list[str]:
    """The most frequent words of at least 4 letters, counted over all whole texts.  Only A-Z and a-z count as letters."""
    words = docs.select(F.explode(F.split(F.lower(text_col), "[^a-z]+")).alias("word")).filter(F.length("word").between(4, 30))
    top = words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(DICTIONARY)
    return [r["word"] for r in top.collect()]


def findings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", dictionary: list[str] | None = None) -> DataFrame:
    """The distinct candidates of each text with their first place and the features, a row for each different context (up to
    40 characters before the candidate).  ``dictionary`` has common words, by default those of ``docs``."""
    text, before = F.col("text"), F.col("before")
    # Longer words first, as the first alternative that fits is taken.
    common = "|".join(sorted(frequent_words(docs, text_col) if dictionary is None else dictionary, key=lambda w: (-len(w), w)))

    def found(value: Column) -> Column:
        pieces = F.split(F.replace(text, value, F.lit("\uffff")), "\uffff")
        return F.struct(value.alias("value"), F.position(value, text).alias("at"),
                        F.array_distinct(F.transform(F.slice(pieces, 1, F.size(pieces) - 1), lambda p: F.right(p, F.lit(40)))).alias("contexts"))

    def part(pattern: str) -> Column:
        return 1 - F.length(F.regexp_replace("value", pattern, "")) / F.length("value")

    runs = F.regexp_replace(F.regexp_replace(F.regexp_replace("value", "[a-z]+", "a"), "[A-Z]+", "A"), "[0-9]+", "0")
    features = {
        "length": F.length("value"), "changes": F.length(runs) / F.length("value"), "symbols": F.size(F.array_distinct(F.split("value", ""))),
        "digits": part("[0-9]"), "upper": part("[A-Z]"), "hex": F.col("value").rlike("^([0-9a-f]+|[0-9A-F]+)$"),
        "covered": part(f"(?i)(?:{common})") if common else F.lit(0.0),
        "path": F.col("value").contains("/") | before.rlike(r"[/\\.][^\s]*$"), "named": before.rlike(NAMES), "assigned": before.rlike(r"[=:]\s*[\"']?$"),
    }
    plain = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    values = F.array_distinct(F.concat(*(F.regexp_extract_all("text", F.lit(p), F.lit(0)) for p in (RUN, KNOWN)),
                                       *(F.regexp_extract_all("text", F.lit(p), F.lit(1)) for p in ASSIGNED)))
    return (plain.withColumn("values", values).select("id", F.explode(F.transform("values", found)).alias("f")).select("id", "f.*")
            .withColumn("before", F.explode("contexts")).drop("contexts").select("*", *(x.cast("double").alias(c) for c, x in features.items())))


def sure_labels(found: DataFrame) -> DataFrame:
    """``found`` with ``label`` where a finding's form leaves no doubt, for use where nobody has labelled findings: 1 for key
    ids of a known form and values assigned to the name of a secret, 0 for plain numbers, paths and unnamed values."""
    given = (F.col("assigned") == 1) & (F.col("named") == 1)
    secret = F.col("value").rlike(f"^{KNOWN}$") | (given & (F.col("digits") < 1))
    harmless = ((F.col("digits") == 1) & ~given) | ((F.col("named") == 0) & ((F.col("path") == 1) | (F.col("covered") > 0.3) | (F.col("upper") == 0)))
    return found.withColumn("label", F.when(secret, 1.0).when(harmless, 0.0))


def train(labelled: DataFrame) -> RandomForestClassificationModel | None:
    """A forest fitted on all findings with a ``label`` (1: secret), or None unless both kinds occur.

    Findings with equal features are one row that weighs as many as they are, and every tree sees all rows, so that
    frequent findings don't hide rare ones and the verdicts don't depend on how often the whole table is repeated."""
    spark = labelled.sparkSession
    folder = new_workspace(spark, "labelled-findings")
    labelled.filter("label is not null").groupBy("label", *FEATURES).agg(F.count("*").cast("double").alias("weight")).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    if rows.select("label").distinct().count() < 2:
        return None
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)
    forest = RandomForestClassifier(numTrees=20, maxDepth=6, seed=11, weightCol="weight", bootstrap=False).fit(rows)
    # A freshly fitted forest keeps its training summary, and with it the session, which can't be sent to tasks.
    forest.save(f"{folder}/forest")
    return RandomForestClassificationModel.load(f"{folder}/forest")


def judge(found: DataFrame, forest: RandomForestClassificationModel | None) -> DataFrame:
    """``found`` with ``probability`` and ``is_secret``.  Without a forest the sure labels decide, unsure findings count as secrets."""
    if forest is None:
        chance = F.coalesce("label", F.lit(1.0))
        return sure_labels(found).withColumn("probability", chance).withColumn("is_secret", chance >= 0.5).drop("label")
    judged = forest.transform(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(found))
    return (judged.withColumn("probability", vector_to_array("probability")[1]).withColumn("is_secret", F.col("probability") >= 0.5)
            .drop("features", "rawPrediction", "prediction"))


def scan(docs: DataFrame, labelled: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All candidates of all whole texts, judged: the id, ``value``, ``at`` (the place of its first character, from 1),
    ``probability`` and ``is_secret``.

    ``labelled`` has labelled findings in the form of :func:`findings`; without it, those of ``docs`` that
    :func:`sure_labels` knows are used.  A value that a text repeats is one finding, judged by the context that makes it most
    probable.  NULL and empty texts have none, rows with
    NULL ids are scanned like others, other columns are ignored, and an empty table gives an empty result.
    """
    spark = docs.sparkSession
    folder = new_workspace(spark, "secrets")
    findings(docs, id_col, text_col).write.parquet(f"{folder}/findings")
    found = spark.read.parquet(f"{folder}/findings")
    judged = judge(found, train(sure_labels(found) if labelled is None else labelled))
    # Rows with equal ids and values may still be different texts, which the place mostly tells apart.
    return judged.groupBy("id", "value", "at").agg(F.max("probability").alias("probability"), F.max("is_secret").alias("is_secret")).select(
        F.col("id").alias(id_col), "value", "at", "probability", "is_secret")


def redact(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """``docs`` with each secret in ``text`` replaced, and ``n_chars`` to match.

    Rows without secrets come back as they are, among them those with NULL or empty texts; NULL and repeated ids and
    repeated rows are treated row by row.  Other columns are kept whatever their names, and an empty table stays empty."""
    # Findings follow from the text alone, so the id and the text's hash find them again, whatever the ids are.
    keyed = docs.select(F.struct(*docs.columns).alias("row"), F.col("text").alias("whole"), F.struct("doc_id", F.xxhash64("text").alias("hash")).alias("key"))
    secrets = scan(keyed, labelled, "key", "whole").filter("is_secret").groupBy("key").agg(F.collect_set("value").alias("values"))
    longest = F.array_sort("values", lambda a, b: F.length(b) - F.length(a))
    clean = F.aggregate(longest, F.col("whole"), lambda text, value: F.replace(text, value, F.lit(REDACTED)))
    changed = F.col("values").isNotNull()
    new = {"text": F.when(changed, clean).otherwise(F.col("whole")),
           "n_chars": F.when(changed, F.length(clean).cast("long")).otherwise(F.col("row.n_chars"))}
    return keyed.join(secrets, "key", "left").select(*(new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Findings of all documents; the values themselves stay out of the result."""
    return scan(spark.read.parquet(f"{folder}/documents.parquet")).withColumn("n_chars", F.length("value")).drop("value")
