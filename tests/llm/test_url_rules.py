import random

import duckdb

from refinery.llm import url_rules
from refinery.llm.url_rules import PAGE_RULES, PAGE_VERDICTS_SQL, judge, page_verdicts


def brute_force(url, rules):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        cut = min([rest.index(c) for c in "?#" if c in rest] + [len(rest)])
        host, slash, path = rest[:cut].partition("/")
        path = slash + path
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = []
    for rule, verdict in rules:
        name, slash, start = rule.partition("/")
        if ("." + host).endswith("." + name) and path.startswith(slash + start):
            fits.append((len(rule), len(name), verdict, rule))
    best = max(fits, default=(0, 0, "allow", None))
    return host, path, best[3], best[2]


def test_longest_rule_wins(spark, monkeypatch):
    rng = random.Random(5)
    labels, segments = ["a", "b", "net", "x-a"], ["", "en", "e", "english", "fr", "é"]

    def host():
        return ".".join(rng.choice(labels) for _ in range(rng.randint(1, 4)))

    def path():
        return "".join("/" + rng.choice(segments) for _ in range(rng.randint(0, 4)))

    rules = [(host() + path(), rng.choice(["allow", "block"])) for _ in range(150)]
    urls = [f"http://{host()}{path()}{rng.choice(['', '?q=/a', '#/en'])}" for _ in range(600)]
    urls += [None, "", "net/en", "://", "http://", "http://NET/en", "http://É.Net", "x://a.net//en\n/fr", "http://a?u=http://b/en",
             "http://net/" + "long" * 50000, urls[0]]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string").selectExpr("*", "'clash' rule", "1 id")
    want = {i: brute_force(u, rules) for i, u in enumerate(urls)}
    assert {r[0]: tuple(r[1:]) for r in judge(pages, rules).collect()} == want
    monkeypatch.setattr(url_rules, "TRIE_RULES", 40)  # several tries, one after the other
    assert {r[0]: tuple(r[1:]) for r in judge(pages, rules).collect()} == want


def test_pages_equal_reference_sql(spark, data_root):
    for folder in ("odd", "sf0.01"):
        pages = duckdb.read_parquet(f"{data_root}/{folder}/pages.parquet")
        want = duckdb.query_df(pages.df(), "pages", PAGE_VERDICTS_SQL).fetchall()
        got = page_verdicts(spark, f"{data_root}/{folder}").select("page_id", "host", "path", "rule", "verdict").collect()
        assert sorted(map(tuple, got)) == sorted(want) and {r.rule for r in got} == {None, *(rule for rule, _ in PAGE_RULES)}


def test_no_rules_no_rows_and_other_default(spark):
    pages = spark.createDataFrame([(None, "http://a.net/"), (1, None)], "page_id long, url string")
    assert [r.verdict for r in judge(pages, [], default="block").collect()] == ["block"] * 2
    assert judge(pages.filter("false"), PAGE_RULES).count() == 0
    assert judge(pages, PAGE_RULES).filter("page_id is null").first().verdict == "block"
