import collections
import math
import random
import re
import zlib

import pytest

from refinery.llm import language_model
from refinery.llm.language_model import document_scores, score_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.mark.parametrize("size", [20000, 12 << 20])
def test_documents(spark, documents, table_folder, monkeypatch, size):
    monkeypatch.setattr(language_model, "SLICE", size * 10)
    monkeypatch.setattr(language_model, "COUNTED", size * 7)
    tokens = {r.doc_id: [*WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), r.text or "")), None] for r in documents.collect()}
    held = {d: zlib.crc32(str(d).encode()) % 7 == 2 for d in tokens}
    counts = collections.Counter(t for d, ts in tokens.items() if not held[d] for t in ts)
    total = sum(counts.values())
    rows = document_scores(spark, table_folder(documents=documents)).collect()
    assert sorted(r.doc_id for r in rows) == sorted(tokens)
    for r in rows:
        ts = tokens[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[r.doc_id], len(ts), sum(t in counts for t in ts), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in ts), rel_tol=1e-9)
        assert r.score < 0
    gain = [r.score - r.base_score for r in rows if r.held_out]
    assert sum(gain) > 0


def test_follows_the_training_texts(spark):
    train = [(i, "a b a c a b", True) for i in range(30)] + [(40 + i, "c c a", True) for i in range(9)]
    tries = [(100 + i, w, False) for i, w in enumerate(["", "a", "b", "c", "unseen"])]
    got = {r.doc_id: r.score for r in score_texts(spark.createDataFrame(train + tries, "doc_id long, text string, fit boolean"), "fit").collect()}
    assert got[101] > got[102] and got[103] > got[104]
    none = score_texts(spark.createDataFrame(tries, "doc_id long, text string, fit boolean"), "fit").collect()
    assert all(math.isfinite(r.score) and r.train_tokens == 0 for r in none)
    assert score_texts(spark.createDataFrame([], "doc_id long, text string, fit boolean"), "fit").count() == 0


def test_mixture_equals_a_plain_version(spark, monkeypatch):
    """Weights by expectation-maximisation over every single training token, without slices or histogram."""
    rng = random.Random(9)
    rows = []
    for i in range(400):
        words = ["w0"]
        for _ in range(rng.randrange(30)):
            words.append(f"w{(int(words[-1][1:]) * 3 + rng.choice((0, 0, 1, 5))) % 40}")
        rows.append((i, " ".join(words), i % 5 > 0))
    monkeypatch.setattr(language_model, "SLICE", 2000)
    monkeypatch.setattr(language_model, "TOKENS", 100)
    got = {r.doc_id: r.score for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string, fit boolean"), "fit").collect()}

    seen, both = collections.Counter(), collections.Counter()
    pairs = {i: list(zip([None, *text.split()], [*text.split(), None])) for i, text, _ in rows}
    for i, _, fit in rows:
        if fit:
            seen.update(word for _, word in pairs[i])
            both.update(pairs[i])
    total, types = seen.total(), len(seen)

    def estimates(before, word, less):
        context = seen[before] - less
        return min(math.ceil(math.log2(context + 1)), 23), (
            1 / (types + 1), (seen[word] - less) / (total - less), (both[before, word] - less) / max(context, 1))

    tokens = [estimates(*pair, 1) for i, _, fit in rows if fit for pair in pairs[i]]
    weights = [[1 / 3] * 3 for _ in range(24)]
    for _ in range(50):
        sums = [[1.0] * 3 for _ in range(24)]
        for bucket, shares in tokens:
            parts = [w * s for w, s in zip(weights[bucket], shares)]
            for n, part in enumerate(parts):
                sums[bucket][n] += part / sum(parts)
        weights = [[x / sum(row) for x in row] for row in sums]
    for i, _, _ in rows:
        want = 0.0
        for before, word in pairs[i]:
            bucket, shares = estimates(before, word, 0)
            want += math.log10(sum(w * s for w, s in zip(weights[bucket], shares)))
        assert math.isclose(got[i], want, rel_tol=0.02, abs_tol=0.02)
