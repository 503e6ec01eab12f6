"""Sampled SentencePiece segmentations, and lossless decoding.

All ways to write a stretch of text in pieces form a lattice.  Probabilities are summed over it forwards, and
a segmentation is drawn backwards from the end, each piece with its share of the sum.  The draws depend on the
row's key and the place in the text alone, so a rerun, another partitioning or another batch size gives the same pieces.

The lattice works on UTF-8 bytes.  A stretch is a run of spaces with the text up to the next space (one space is put before
the text, and decoding takes it away), and no piece crosses its ends.  It may be as long as the text.  Characters that no
piece has are written in byte pieces, so every text comes back as it was.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.llm.wordhash import BYTE_CODES, mix, powers, slices, span_hashes, text_buffer
from refinery.runtime import ship_with_tasks

ship_with_tasks(__name__)

# Sums over long stretches are scaled anew after so many bytes, before they get too small.
RESCALE = 32
# Text bytes worked on at once.
SLICE_BYTES = 2 << 20
MODEL_FILE = "piece_bpe_32k.model"


@dataclass
class Vocabulary:
    text: list[bytes]  # of each piece, with a space for the model's space mark
    hashes: np.ndarray  # of the pieces in use, ordered
    ids: np.ndarray
    weights: np.ndarray  # by piece id
    byte_ids: np.ndarray
    lengths: np.ndarray  # in bytes, of the pieces in use


def load_vocabulary(path: str | None = None, alpha: float = 0.2) -> Vocabulary:
    """Read a SentencePiece model with byte pieces; by default the 32k one in the folder TOKENIZER_DIR names.

    The model's scores are the ranks of its merges; a piece's weight is ``1 / (rank + 1) ** alpha``.  A small alpha
    varies the segmentations more.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    n = model.get_piece_size()
    text, byte_ids, used = [b""] * n, np.zeros(256, np.int32), []
    weights = np.array([(1.0 - min(0.0, model.get_score(i))) ** -alpha for i in range(n)])
    for i in range(n):
        if model.is_byte(i):
            value = int(model.id_to_piece(i)[1:-1], 16)
            text[i], byte_ids[value], weights[i] = bytes([value]), i, float(n) ** -alpha
        elif not model.is_control(i) and not model.is_unknown(i):
            text[i] = model.id_to_piece(i).replace("▁", " ").encode()
            # Pieces with a space after other characters would cross the start of a stretch.
            if b" " not in text[i].lstrip(b" "):
                used.append(i)
    size = np.array([len(text[i]) for i in used])
    ends = np.cumsum(size)
    sums = _RunningSums(np.frombuffer(b"".join(text[i] for i in used), np.uint8))
    hashes = np.empty(len(used), np.uint64)
    for n in np.unique(size):
        hashes[size == n] = sums.hashes(int(n))[(ends - n)[size == n]]
    order = np.argsort(hashes)
    return Vocabulary(text, hashes[order], np.array(used, np.int32)[order], weights, byte_ids, np.unique(size))


class _RunningSums:
    """Hashes of the spans of one length at every place of a buffer."""

    def __init__(self, data: np.ndarray):
        self.power, self.inverse = powers(len(data) + 1)
        self.total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_CODES[data] * self.power[:len(data)], out=self.total[1:])

    def hashes(self, length: int) -> np.ndarray:
        found = self.total[length:] - self.total[:-length]
        found *= self.inverse[:len(found)]
        return found + np.uint64(length)


class Lattice(NamedTuple):
    """The pieces that can end at each byte of some stretches: those from ``first`` on.  ``upto`` is their running share among
    all segmentations up to there, with 2 for the last."""

    first: np.ndarray
    ids: np.ndarray
    lengths: np.ndarray
    upto: np.ndarray


def _stretches(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where stretches start: at row starts, and at spaces after other characters."""
    first = data == 32
    first[1:] &= data[:-1] != 32
    first[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(first)


def _matches(flat: np.ndarray, inside: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pieces in the stretches: the byte where each ends, its id and its length."""
    sums = _RunningSums(flat)
    leads = np.zeros(1 << 20, dtype=bool)  # leading bits of the pieces' hashes; they rule out most spans at once
    leads[vocabulary.hashes >> np.uint64(44)] = True
    char = (flat & 0xC0) != 0x80
    width = np.diff(np.append(np.flatnonzero(char), len(flat)))
    start_width = np.zeros(len(flat), np.int64)
    start_width[char] = width
    named = np.zeros(len(flat), dtype=bool)  # starts of characters that are pieces themselves
    found = []
    for length in vocabulary.lengths.tolist():
        if length <= len(flat):
            hashes = sums.hashes(length)
            likely = np.flatnonzero(leads[hashes >> np.uint64(44)])
            likely = likely[inside[likely + length - 1] >= length - 1]
            at = np.minimum(np.searchsorted(vocabulary.hashes, hashes[likely]), len(vocabulary.hashes) - 1)
            hit = vocabulary.hashes[at] == hashes[likely]
            start = likely[hit]
            named[start[start_width[start] == length]] = True
            found.append((start + length - 1, vocabulary.ids[at[hit]], np.full(len(start), length, np.int32)))
    unknown = np.flatnonzero(np.repeat(~named[char], width))  # written byte by byte
    found.append((unknown, vocabulary.byte_ids[flat[unknown]], np.ones(len(unknown), np.int32)))
    ends, ids, lengths = (np.concatenate(x) for x in zip(*found))
    return ends, ids, lengths


def _lattice(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, vocabulary: Vocabulary) -> tuple[Lattice, np.ndarray]:
    """The lattice of the given stretches, laid end to end, and where each starts in it."""
    begin = np.cumsum(sizes) - sizes
    inside = np.arange(sizes.sum()) - np.repeat(begin, sizes)
    flat = data[np.repeat(starts, sizes) + inside]
    ends, ids, lengths = _matches(flat, inside, vocabulary)
    # Step by step through all stretches at once: first the pieces that end at the first byte of any, and so on.
    turn = np.empty(len(flat), np.int64)
    turn[np.argsort(inside, kind="stable")] = np.arange(len(flat))
    order = np.argsort(turn[ends], kind="stable")
    ends, ids, lengths = ends[order], ids[order], lengths[order]
    firsts = np.flatnonzero(np.diff(ends, prepend=-1))  # of the pieces that end at one byte
    first = np.zeros(len(flat), np.int64)
    first[ends[firsts]] = firsts

    node = np.arange(len(flat)) + np.repeat(np.arange(len(sizes)), sizes) + 1  # one more node than bytes for each stretch
    total = np.zeros(len(flat) + len(sizes))
    total[begin + np.arange(len(sizes))] = 1.0
    weight, source, goal = vocabulary.weights[ids], node[ends] - lengths, node[ends[firsts]]
    steps = np.arange(int(sizes.max(initial=0)) + 1)
    cuts = np.searchsorted(inside[ends[firsts]], steps)
    bounds = np.append(firsts, len(ends))
    back, longest = np.arange(int(vocabulary.lengths.max())), np.argsort(-sizes, kind="stable")
    ordered = -sizes[longest]
    for step, (lo, hi) in enumerate(zip(cuts.tolist(), cuts[1:].tolist())):
        if lo < hi:
            here = slice(bounds[lo], bounds[hi])
            weight[here] *= total[source[here]]
            total[goal[lo:hi]] = np.add.reduceat(weight[here], firsts[lo:hi] - bounds[lo])
        if step % RESCALE == RESCALE - 1:
            on = longest[:np.searchsorted(ordered, -step - 1, side="left")]
            near = np.maximum(node[begin[on] + step][:, None] - back, (begin + np.arange(len(sizes)))[on][:, None])
            total[near] /= total[near].max(axis=1, keepdims=True)
    # The running shares at each byte, one piece further at a time.
    groups = np.diff(bounds)
    upto = weight / np.repeat(np.add.reduceat(weight, firsts) if len(firsts) else weight, groups)
    for place in range(1, int(groups.max(initial=1))):
        at = firsts[groups > place] + place
        upto[at] += upto[at - 1]
    upto[bounds[1:] - 1] = 2.0
    return Lattice(first, ids, lengths, upto), begin


def sample_pieces(texts: pa.Array, keys: np.ndarray, vocabulary: Vocabulary, seed: int) -> pa.ListArray:
    """One drawn segmentation of each text, by the row keys (unsigned 64-bit).  An empty or NULL text has no pieces."""
    spaced = pc.if_else(pc.equal(pc.binary_length(texts), 0), "", pc.binary_join_element_wise(pa.scalar(""), texts, " "))
    data, offsets = text_buffer(spaced)
    out = np.full(len(data), -1, np.int32)
    if len(data):
        starts = _stretches(data, offsets)
        ends = np.append(starts[1:], len(data))
        _, first, same = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        lattice, begin = _lattice(data, starts[first], (ends - starts)[first], vocabulary)
        row = np.searchsorted(offsets, starts, side="right") - 1
        key = mix(keys ^ mix(np.array([seed], np.uint64)))[row] - offsets[row].astype(np.uint64)
        shift, at = begin[same] - starts, ends
        while len(at):
            draw = (mix(key + at.astype(np.uint64)) >> np.uint64(40)) / float(1 << 24)
            piece = lattice.first[at - 1 + shift]
            further = np.flatnonzero(lattice.upto[piece] <= draw)
            while len(further):
                piece[further] += 1
                further = further[lattice.upto[piece[further]] <= draw[further]]
            at = at - lattice.lengths[piece]
            out[at] = lattice.ids[piece]
            more = at > starts
            starts, at, shift, key = starts[more], at[more], shift[more], key[more]
    drawn = np.concatenate([[0], np.cumsum(out >= 0)])[offsets].astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(drawn), pa.array(out[out >= 0]))


def joined_pieces(pieces: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    """The texts that pieces stand for."""
    flat = pa.array(vocabulary.text, pa.binary()).take(pieces.flatten())
    data, ends = text_buffer(flat)
    bounds = ends[np.asarray(pieces.offsets) - pieces.offsets[0].as_py()]
    some = np.diff(bounds) > 0
    data = np.delete(data, bounds[:-1][some])  # the space put before each text
    bounds = (bounds - np.concatenate([[0], np.cumsum(some)])).astype(np.int32)
    return pa.Array.from_buffers(pa.string(), len(pieces), [None, pa.py_buffer(bounds), pa.py_buffer(data)])


def encode(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text", seed: int = 1) -> DataFrame:
    """A sampled segmentation of every whole text: the id, ``pieces`` (ids of the model) and ``lossless``.

    The draws are seeded by ``seed`` and the id, so rows with equal id and text get equal pieces.  ``lossless`` says
    that decoding was tried and gave the text back.  A NULL text has NULL pieces and an empty text none, both
    lossless.  Other columns are ignored; an empty table gives an empty result.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                texts = part.column("text")
                pieces = sample_pieces(texts, np.asarray(part.column("key")).view(np.uint64), vocabulary, seed)
                same = pc.fill_null(pc.equal(joined_pieces(pieces, vocabulary), texts), True)
                if texts.null_count:
                    pieces = pc.if_else(pc.is_valid(texts), pieces, pa.scalar(None, pieces.type))
                yield pa.record_batch([part.column("id"), pieces, same], names=["id", "pieces", "lossless"])

    plain = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(id_col).alias("key"))
    kind = plain.schema["id"].dataType.simpleString()
    return plain.mapInArrow(run, f"id {kind}, pieces array<int>, lossless boolean").withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id") -> DataFrame:
    """The ``text`` of each row of :func:`encode`; NULL pieces give NULL."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces = batch.column("pieces")
            texts = joined_pieces(pc.fill_null(pieces, pa.scalar([], pieces.type)), vocabulary)
            yield pa.record_batch([batch.column("id"), pc.if_else(pc.is_valid(pieces), texts, None)], names=["id", "text"])

    plain = encoded.select(F.col(id_col).alias("id"), "pieces")
    kind = plain.schema["id"].dataType.simpleString()
    return plain.mapInArrow(run, f"id {kind}, text string").withColumnRenamed("id", id_col)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """A sampled segmentation of every document, with its number of pieces."""
    pieces = encode(spark.read.parquet(f"{folder}/documents.parquet"), load_vocabulary())
    return pieces.select("doc_id", F.coalesce(F.size("pieces"), F.lit(0)).cast("long").alias("n_pieces"), "pieces", "lossless")
