import random
import re

from refinery.llm.graph import connected_components
from refinery.llm.neardup import near_duplicates

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(rows, size, percent):
    """Component of each document by comparing all pairs of exact shingle sets."""
    sets = {}
    for doc, text in rows:
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc] = {tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()
    root = {d: d for d in sets}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {d: (len(sets[d]), find(d)) for d in ids}


def edited(words, edits, rng):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
    return " ".join(words)


def test_matches_all_pairs(spark):
    rng = random.Random(5)
    texts = [None, "", "  \n", "one", "ONE", "one two", "One  two\n", "ÉTÉ a b c", "été a b c"]
    for length, copies in ((40, 30), (150, 80), (600, 30)):
        base = [f"t{rng.randrange(3000)}" for _ in range(length)]
        texts += [edited(base, rng.randrange(length // 12), rng) for _ in range(copies)]
    texts += [" ".join(f"u{rng.randrange(50)}" for _ in range(30)) for _ in range(40)]
    rows = list(enumerate(texts, 10))
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=3, percent=85)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in got.collect()}
    assert found == brute_force(rows, 3, 85)
    assert all(r.kept == (r.component_id == r.doc_id) for r in got.collect())


def test_group_larger_than_a_block(spark):
    rng = random.Random(6)
    base = [f"t{i}" for i in range(400)]
    rows = [(i, edited(base, 2, rng)) for i in range(1500)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=3, percent=85)
    assert {r.component_id for r in got.collect()} == {0}


def test_odd_rows_and_empty_table(spark, documents):
    got = near_duplicates(documents)
    assert got.count() == documents.count()
    assert near_duplicates(documents.filter("false")).count() == 0


def test_components_of_a_long_path(spark):
    rows = [(i, i + 1) for i in range(1, 60)] + [(100, 101), (101, 101), (101, 100)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(rows, "a long, b long")).collect()}
    assert got == {**{i: 1 for i in range(2, 61)}, 101: 100}
