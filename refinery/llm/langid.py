"""Language identification with a string kernel.

Texts are compared by the n-grams that both contain, of all lengths up to four bytes, whatever their number.
Kernel ridge regression, one language against the rest, is fitted on labelled texts through a Nyström approximation: a set of landmark texts spans
the functions that can be learned.  As the kernel is an inner product of n-gram sets, the landmarks' weights fold into one
matrix, and scoring is a product of it with batches of n-gram sets.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.llm.wordhash import slices, text_buffer
from refinery.runtime import ship_with_tasks

ship_with_tasks(__name__)

# About so many labelled texts are fitted on, in equal numbers for each language, and so many are landmarks.
SAMPLE, LANDMARKS = 2000, 256
# n-grams are hashed to so many numbers.
FEATURES = 1 << 16
UNKNOWN = "und"
# Texts scored in one matrix product.
BATCH = 64

_LETTERS = np.where((np.arange(256) >= 128) | ((np.arange(256) >= 97) & (np.arange(256) <= 122)), np.arange(256), 32).astype(np.uint32)


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # n-grams x languages


def ngram_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text a mask of the n-grams in it.  Case doesn't count, and ASCII other than letters is blank."""
    data, offsets = text_buffer(pc.utf8_lower(texts))
    symbols, code, codes = _LETTERS[data], np.zeros(len(data), np.uint32), []
    for n in range(1, 5):
        code = code[:len(symbols) - n + 1] * np.uint32(257) + symbols[n - 1:] if len(symbols) >= n else code[:0]
        codes.append((((code + np.uint32(n)) * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(np.uint16))
    for lo, hi in zip(offsets[:-1], offsets[1:]):
        present = np.zeros(FEATURES, dtype=bool)
        for n, c in enumerate(codes):
            present[c[lo:max(lo, hi - n)]] = True
        yield present


def _sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            packed = [np.packbits(p).tobytes() for p in ngram_sets(part.column("text"))]
            yield pa.record_batch([part.column("lang"), pa.array(packed, pa.binary())], names=["lang", "ngrams"])


def fit(sets: list[bytes], labels: list[str], ridge: float = 1.0) -> LanguageModel:
    """The model of n-gram masks (as packed bits) and their languages."""
    def unit(part: list[bytes]) -> np.ndarray:
        x = np.unpackbits(np.frombuffer(b"".join(part), np.uint8)).reshape(-1, FEATURES).astype(np.float32)
        return x / np.sqrt(np.maximum(x.sum(axis=1, keepdims=True), 1))

    languages = sorted(set(labels))
    marks = unit([sets[i] for i in np.unique(np.linspace(0, len(sets) - 1, LANDMARKS).astype(int))])
    size, basis = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    good = size > 1e-6 * size[-1]
    to_span = basis[:, good] / np.sqrt(size[good])
    alike = np.concatenate([unit(sets[lo:lo + BATCH]) @ marks.T for lo in range(0, len(sets), BATCH)])
    mapped = alike @ to_span
    wanted = (np.array(labels)[:, None] == np.array(languages)[None, :]).astype(float)
    learned = np.linalg.solve(mapped.T @ mapped + ridge * np.eye(mapped.shape[1]), mapped.T @ wanted)
    return LanguageModel(languages, marks.T @ (to_span @ learned).astype(np.float32))


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Fit on about ``SAMPLE`` rows of ``labelled``, dealt equally over its languages; rows without a text or
    language are left out.  Without any labelled row the model knows no language."""
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).filter("lang is not null and text is not null")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel([], np.zeros((FEATURES, 0), np.float32))
    each = SAMPLE / len(counts)
    share = F.create_map(*(F.lit(v) for lang, n in sorted(counts.items()) for v in (lang, each / n)))
    drawn = rows.filter(F.pmod(F.xxhash64("text", "lang"), F.lit(1 << 30)) / float(1 << 30) < share[F.col("lang")])
    found = drawn.mapInArrow(_sampled, "lang string, ngrams binary").orderBy(F.xxhash64("ngrams"), "lang").limit(2 * SAMPLE).toArrow()
    return fit(found.column("ngrams").to_pylist(), found.column("lang").to_pylist())


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``lang_pred`` and ``score`` (0 to 1) of every whole text, with the id.

    A text that is NULL or has no letter, or any text if the model knows no language, is ``und`` with score 0.
    Equal texts get equal results; other columns are ignored; an empty table gives an empty result.
    """
    weights, languages = model.weights, np.array([*model.languages, UNKNOWN], dtype=object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts = part.column("text")
                best, score = np.full(len(texts), len(languages) - 1), np.zeros(len(texts))
                some = np.array(pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False)) & (len(languages) > 1)
                sets = itertools.compress(ngram_sets(texts), some)
                known = np.flatnonzero(some)
                for lo in range(0, len(known), BATCH):
                    at = known[lo:lo + BATCH]
                    x = np.array(list(itertools.islice(sets, BATCH)), dtype=np.float32)
                    fits = np.maximum(x @ weights / np.sqrt(x.sum(axis=1, keepdims=True)), 1e-9)
                    best[at], score[at] = fits.argmax(axis=1), fits.max(axis=1) / fits.sum(axis=1)
                yield pa.record_batch([part.column("id"), pa.array(languages[best], pa.string()), pa.array(score)], names=["id", "lang_pred", "score"])

    plain = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = plain.schema["id"].dataType.simpleString()
    return plain.mapInArrow(run, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col)


def fold(id_col: str, folds: int) -> Column:
    """A row's fold, from the decimal digits of its id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labels of four fifths of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = identify(docs, train(docs.filter(fold("doc_id", 5) != 0)))
    return found.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score")
