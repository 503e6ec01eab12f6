"""Scores of texts under a bigram model by deleted interpolation.

A word's probability mixes three estimates: uniform over the vocabulary, the word's share of all words, and its
share of what followed the word before it.  How much each counts depends on how often the word before was seen, and
is learned by expectation-maximisation on counts from which the occurrence at hand is deleted.

Documents are dealt into slices of bounded size.  A slice asks for the counts of its distinct words and word
pairs only, each once; counts are summed by key and sent back to the slices that asked.  No table of words is ever
broadcast, and a frequent word costs one entry for each slice.  The counts of each text's tokens are then written once, for
learning the weights and for scoring.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.llm.langid import fold
from refinery.llm.wordhash import mix, words
from refinery.runtime import new_workspace, ship_with_tasks

ship_with_tasks(__name__)

# Text bytes in a slice, and in what one counting task sums up.
SLICE, COUNTED = 12 << 20, 12 << 20
# Tokens whose estimates are worked out at once.
TOKENS = 1 << 18
CONTEXTS, STEPS = 24, 10  # buckets of context counts (powers of 2); histogram steps to a factor of 10

_END = np.uint64(0x5851F42D4C957F2D)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of all tokens and of the pairs that end with them, and each text's bounds.  Each text ends with an end token,
    which is also what comes before its first word.  Word keys are odd, pair keys even."""
    hashes, bounds = words(texts, lower=True)
    token = np.insert(hashes, bounds[1:], _END)
    bounds = bounds + np.arange(len(bounds))
    before = np.concatenate([[_END], token[:-1]]).astype(np.uint64)
    one = np.uint64(1)
    return token | one, mix(before * np.uint64(0xA24BAED4963EE407) + token) & ~one, bounds


def _packed(counts: np.ndarray) -> bytes:
    """Counts as one byte each, those of 255 or more at the end in full."""
    return np.minimum(counts, 255).astype(np.uint8).tobytes() + counts[counts >= 255].astype(np.int64).tobytes()


def _unpacked(raw: bytes, n: int) -> np.ndarray:
    counts = np.frombuffer(raw, np.uint8, n).astype(np.int64)
    counts[counts == 255] = np.frombuffer(raw[n:], np.int64)
    return counts


def _ask(buckets: int) -> Callable:
    """The distinct keys of a slice with its own training counts, in a row for each range of keys."""
    edges = (np.arange(1, buckets, dtype=object) * (1 << 64) // buckets).astype(np.uint64)

    def run(table: pa.Table) -> pa.Table:
        token, pair, bounds = _tokens(table.column("text").combine_chunks())
        learn = np.repeat(np.asarray(table.column("learn")), np.diff(bounds))
        keys, at = np.unique(np.concatenate([token, pair]), return_inverse=True)
        counts = np.bincount(at, np.concatenate([learn, learn]), len(keys)).astype(np.int64)
        cuts = [0, *np.searchsorted(keys, edges).tolist(), len(keys)]
        rows = [(b, keys[lo:hi].tobytes(), _packed(counts[lo:hi])) for b, (lo, hi) in enumerate(zip(cuts, cuts[1:])) if hi > lo]
        number, found, own = zip(*rows)
        return pa.table({"bucket": pa.array(number, pa.int64()), "slice": pa.array([table.column("slice")[0].as_py()] * len(rows), pa.int64()),
                         "keys": pa.array(found, pa.binary()), "counts": pa.array(own, pa.binary())})

    return run


def _answer(table: pa.Table) -> pa.Table:
    """The total counts for each row of one range of keys, and once for the range its training tokens and types."""
    keys = [np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("keys")]
    own = [_unpacked(x.as_py(), len(k)) for x, k in zip(table.column("counts"), keys)]
    distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.bincount(at, np.concatenate(own)).astype(np.int64)
    word = (distinct & np.uint64(1)) == 1
    ends = np.cumsum([len(k) for k in keys])
    rest = [0] * (len(keys) - 1)
    return pa.table({"slice": table.column("slice"), "bucket": table.column("bucket"),
                     "counts": pa.array([_packed(total[at[e - len(k):e]]) for k, e in zip(keys, ends)], pa.binary()),
                     "n": pa.array([len(k) for k in keys], pa.int64()),
                     "tokens": pa.array([int(total[word].sum()), *rest], pa.int64()),
                     "types": pa.array([int((total[word] > 0).sum()), *rest], pa.int64())})


def _counts(texts: pa.Table, answers: pa.Table) -> pa.Table:
    """For each text of a slice how often each of its tokens was seen, and how often after the token before it."""
    token, pair, bounds = _tokens(texts.column("text").combine_chunks())
    answers = answers.sort_by("bucket")
    total = np.concatenate([_unpacked(c.as_py(), n.as_py()) for c, n in zip(answers.column("counts"), answers.column("n"))])
    found = total[np.unique(np.concatenate([token, pair]), return_inverse=True)[1]]
    cuts = pa.array(bounds.astype(np.int32))
    lists = [pa.ListArray.from_arrays(cuts, pa.array(x)) for x in (found[:len(token)], found[len(token):])]
    return pa.table([texts.column("id"), texts.column("learn"), *lists], names=["id", "learn", "seen", "both"])


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts with at most ``TOKENS`` tokens (one longer text stands alone).  For each token how often it, the token before it,
    and both in a row were seen; and the texts' bounds."""
    for batch in batches:
        offsets, at = np.asarray(batch.column("seen").offsets).astype(np.int64), 0
        while at < batch.num_rows:
            upto = max(at + 1, int(np.searchsorted(offsets, offsets[at] + TOKENS, side="right")) - 1)
            part = batch.slice(at, upto - at)
            bounds = offsets[at:upto + 1] - offsets[at]
            seen, both = (np.asarray(part.column(c).flatten()) for c in ("seen", "both"))
            before = np.roll(seen, 1)
            before[bounds[:-1]] = seen[bounds[1:] - 1]  # a text begins as one ends
            yield part, seen, before, both, bounds
            at = upto


def _estimates(seen: np.ndarray, before: np.ndarray, both: np.ndarray, tokens: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Context bucket, the word's share of all words and its share after the word before."""
    bucket = np.minimum(np.ceil(np.log2(before + 1.0)).astype(int), CONTEXTS - 1)
    return bucket, seen / max(tokens, 1), both / np.maximum(before, 1)


def _histogram(tokens: int) -> Callable:
    """How often each combination of estimates comes up in the training texts, with the occurrence itself deleted."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, seen, before, both, bounds in _parts(batches):
            learn = np.repeat(np.asarray(part.column("learn")), np.diff(bounds))
            bucket, *shares = _estimates(seen[learn] - 1, before[learn] - 1, both[learn] - 1, tokens - 1)
            steps = [np.where(s > 0, np.round(-STEPS * np.log10(np.maximum(s, 1e-20))), 255).astype(int) for s in shares]
            cell, n = np.unique((bucket * 256 + steps[0]) * 256 + steps[1], return_counts=True)
            yield pa.record_batch([cell, n], names=["cell", "n"])

    return run


def learned_weights(cells: np.ndarray, n: np.ndarray, types: int, rounds: int = 50) -> np.ndarray:
    """Weights of the uniform, word and pair estimates for each context bucket, by expectation-maximisation."""
    bucket, steps = cells >> 16, np.stack([cells >> 8 & 255, cells & 255])
    shares = np.vstack([np.full(len(cells), 1 / (types + 1)), np.where(steps < 255, 10.0 ** (-steps / STEPS), 0)])
    weights = np.full((CONTEXTS, 3), 1 / 3)
    for _ in range(rounds):
        part = weights[bucket].T * shares
        part *= n / part.sum(axis=0)
        # One count for each estimate keeps all weights above 0.
        weights = np.stack([np.bincount(bucket, p, CONTEXTS) for p in part], axis=1) + 1.0
        weights /= weights.sum(axis=1, keepdims=True)
    return weights


def _score(tokens: int, types: int, weights: np.ndarray) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, seen, before, both, bounds in _parts(batches):
            bucket, word, pair = _estimates(seen, before, both, tokens)
            mixed = weights[bucket, 0] / (types + 1) + weights[bucket, 1] * word + weights[bucket, 2] * pair
            each = [np.log10((seen + 1) / (tokens + types + 1)), np.log10(mixed)]
            base, score, known = (np.add.reduceat(x, bounds[:-1]) for x in (*each, (seen > 0).astype(np.int64)))
            yield pa.record_batch([part.column("id"), np.diff(bounds), known, base, score], names=["id", "n_tokens", "n_known", "base_score", "score"])

    return run


def score_texts(docs: DataFrame, learn: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The log10 probability of each whole text, from counts of the rows that the SQL condition ``learn`` holds for.

    Tokens are the lower-cased (A-Z) words and an end token.  Returns the id, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (words alone, one added to each count) and ``score`` (the mixture).  A NULL
    text counts as empty: only the end token.  Repeated rows count and are scored one by one.  Without training rows all tokens
    are equally likely.  Other columns are ignored; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    folder = new_workspace(spark, "language-model")
    text = F.coalesce(F.col(text_col), F.lit(""))
    size = docs.agg(F.sum(F.octet_length(text).cast("long"))).first()[0] or 0
    slices, buckets = max(1, -(-size // SLICE)), max(1, -(-size // COUNTED))
    place = F.pmod(F.xxhash64(F.col(id_col), F.lit(5), text), F.lit(slices))
    texts = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.coalesce(F.expr(learn), F.lit(False)).alias("learn"), place.alias("slice"))
    asked = texts.groupBy("slice").applyInArrow(_ask(buckets), "bucket long, slice long, keys binary, counts binary")
    (asked.groupBy("bucket").applyInArrow(_answer, "slice long, bucket long, counts binary, n long, tokens long, types long")
     .write.parquet(f"{folder}/counts"))
    answers = spark.read.parquet(f"{folder}/counts")
    tokens, types = (x or 0 for x in answers.agg(F.sum("tokens"), F.sum("types")).first())
    answers = answers.select("slice", "bucket", "counts", "n")
    kind = texts.schema["id"].dataType.simpleString()
    (texts.groupBy("slice").cogroup(answers.groupBy("slice")).applyInArrow(_counts, f"id {kind}, learn boolean, seen array<long>, both array<long>")
     .write.parquet(f"{folder}/texts"))
    counted = spark.read.parquet(f"{folder}/texts")
    # The histogram has at most CONTEXTS * 256 * 256 cells, however long the texts.
    cells = (counted.filter("learn").mapInArrow(_histogram(tokens), "cell long, n long")
             .groupBy("cell").agg(F.sum("n").alias("n")).orderBy("cell").toPandas())
    weights = learned_weights(cells["cell"].to_numpy(np.int64), cells["n"].to_numpy(np.int64), types)
    scored = counted.mapInArrow(_score(tokens, types, weights), f"id {kind}, n_tokens long, n_known long, base_score double, score double")
    return scored.select(F.col("id").alias(id_col), "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents, learned from six sevenths of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    scores = score_texts(docs, "crc32(cast(cast(doc_id as string) as binary)) % 7 <> 2")
    return scores.withColumn("held_out", fold("doc_id", 7) == 2)
