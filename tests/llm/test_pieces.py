import collections

import numpy as np
import pyarrow as pa
import pytest

from refinery.llm.pieces import decode, encode, joined_pieces, load_vocabulary, sample_pieces


def test_documents_come_back(spark, documents):
    vocabulary = load_vocabulary()
    encoded = encode(documents, vocabulary)
    rows = {r.doc_id: r for r in encoded.collect()}
    back = {r.doc_id: r.text for r in decode(encoded, vocabulary).collect()}
    assert all(r.lossless for r in rows.values())
    assert back == {r.doc_id: r.text for r in documents.collect()}
    again = {r.doc_id: r.pieces for r in encode(documents.repartition(13), vocabulary).collect()}
    assert again == {d: r.pieces for d, r in rows.items()}
    assert encode(documents.filter("false"), vocabulary).count() == 0


def ways(text, ids, vocabulary):
    """All segmentations with their weights."""
    if not text:
        yield (), 1.0
    for n in range(1, len(text) + 1):
        if text[:n] in ids:
            for rest, w in ways(text[n:], ids, vocabulary):
                yield (ids[text[:n]], *rest), w * vocabulary.weights[ids[text[:n]]]


@pytest.mark.parametrize("text", ["them", "a    b", "   ", "in  it"])
def test_draws_follow_the_lattice(text):
    """Each segmentation comes up with its share of the weights of all segmentations, over runs of spaces too."""
    vocabulary = load_vocabulary()
    ids = {vocabulary.text[i]: i for i in vocabulary.ids.tolist()}
    share = dict(ways(b" " + text.encode(), ids, vocabulary))
    if text == "in  it":  # pieces don't cross from one stretch to the next
        share = {way: w for way, w in share.items() if all(b" " not in vocabulary.text[i].lstrip(b" ") for i in way)}
    drawn = collections.Counter(map(tuple, sample_pieces(pa.array([text] * 40000), np.arange(40000, dtype=np.uint64), vocabulary, 3).to_pylist()))
    assert len(share) > 4 and set(drawn) <= set(share)
    for way, w in share.items():
        assert abs(drawn[way] / 40000 - w / sum(share.values())) < 0.015


def test_long_runs_are_not_cut():
    """In a run without spaces, each place parts two pieces as often as the sums over all segmentations say."""
    vocabulary = load_vocabulary()
    ids = {vocabulary.text[i]: i for i in vocabulary.ids.tolist()}
    text = b" " + b"international" * 9
    ahead, behind = [1.0] + [0.0] * len(text), [0.0] * len(text) + [1.0]
    for end in range(1, len(text) + 1):
        ahead[end] = sum(ahead[at] * vocabulary.weights[ids[text[at:end]]] for at in range(max(0, end - 30), end) if text[at:end] in ids)
    for start in range(len(text) - 1, -1, -1):
        behind[start] = sum(behind[at] * vocabulary.weights[ids[text[start:at]]] for at in range(start + 1, min(len(text), start + 30) + 1) if text[start:at] in ids)
    parts = np.zeros(len(text) + 1)
    drawn = sample_pieces(pa.array([text[1:].decode()] * 10000), np.arange(10000, dtype=np.uint64), vocabulary, 3).to_pylist()
    for pieces in drawn:
        parts[np.cumsum([len(vocabulary.text[i]) for i in pieces])] += 1
    expected = np.array(ahead) * np.array(behind) / ahead[-1]
    assert np.abs(parts[1:] / 10000 - expected[1:]).max() < 0.03


def test_texts_in_one_run():
    """Texts without spaces, far longer than any window of the sums, come back whatever shares a batch with them."""
    vocabulary = load_vocabulary()
    texts = ["日本語の文章には空白がない" * 500, "QmFzZTY0" * 4000, "x", "🙂" * 300, " " * 1000]
    keys = np.arange(len(texts), dtype=np.uint64)
    together = sample_pieces(pa.array(texts), keys, vocabulary, 1)
    assert joined_pieces(together, vocabulary).to_pylist() == texts
    for i, text in enumerate(texts):
        assert sample_pieces(pa.array([text]), keys[i:i + 1], vocabulary, 1).to_pylist() == [together[i].as_py()]
