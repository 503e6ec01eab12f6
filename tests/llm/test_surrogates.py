import re

from refinery.llm import surrogates
from refinery.llm.surrogates import document_surrogates, replace_entities

# All persons, numbers and addresses here are made up for the test.
TEXTS = [
    "Mail ann.lee7@mail5.example.com or +1 (456) 555-2186 today.", "Call 1 456 555 2186? No: +1 (456) 555-2186, or 456-555-2186.",
    "ANN.LEE7@mail5.example.com pays with 4539 1488 0343 6467.", "From 10.20.30.40: 4539148803436467!", "Mrs Anna Lee met Mr. Lee and г-жа Анна Иванова.",
    "Nothing private: 12 apples, version 1.2.3, 2020-01-02.", "", None,
]


def test_surrogates_keep_type_format_and_identity(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    got = {r.doc_id: r for r in replace_entities(docs, b"key").collect()}
    for value in ("ann.lee7", "555-2186", "4539 1488", "4539148803436467", "10.20.30.40", "Anna", "Lee", "Иванова"):
        assert not any(value in (r.text or "") for r in got.values()), value
    assert [got[i].text for i in (5, 6, 7)] == TEXTS[5:] and got[5].n_entities == 0
    card = got[3].text.split()[2].rstrip("!")
    assert card == "".join(got[2].text.split("with ")[1].rstrip(".").split())
    assert sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(card))) % 10 == 0
    assert got[0].text.split()[1].upper() == got[2].text.split()[0].upper() and re.match(r"[A-Z]+\.[A-Z]+\d@[a-z]", got[2].text)
    words = got[4].text.split()
    assert words[0] == "Mrs" and words[1].endswith("a") and words[5].rstrip(".").endswith("n") and "Ѐ" < words[8][0] < "ӿ"
    assert {r.doc_id: r.text for r in replace_entities(docs, b"key").collect()} == {d: r.text for d, r in got.items()}


def test_collisions_are_drawn_again(spark, monkeypatch):
    real = surrogates.surrogate
    monkeypatch.setattr(surrogates, "surrogate", lambda k, e, n, key: "9.9.9.9" if n == 0 else real(k, e, n, key))
    docs = spark.createDataFrame([(i, f"host 10.0.{i // 9}.{i}") for i in range(100)], "doc_id long, text string")
    assert len({r.text for r in replace_entities(docs, b"key").collect()}) == 100


def test_a_name_has_one_surrogate_with_and_without_title(spark):
    """The persons are made up for the test."""
    texts = ["Mr John Lee came. Mr. Lee sat, Mr Lee ate; John Lee left, and Lee's hat (Leeds) stayed with John.", "Mrs Lee: hello",
             "Mrs Andrea Berg and Mr Andrea Berg", "Lee side of the hill"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in replace_entities(docs, b"key").collect()}
    john, lee = got[0].text.split()[1:3]
    assert john != "John" and lee != "Lee" and got[0].n_entities == 6
    assert got[0].text == texts[0].replace("Leeds", "#").replace("John", john).replace("Lee", lee).replace("#", "Leeds")
    assert got[1].text == f"Mrs {lee}: hello" and got[3].text == texts[3]
    words = got[2].text.split()
    assert words[1].endswith("a") and words[5].endswith("n") and words[2] == words[6]


def test_a_phone_number_has_one_surrogate_however_written(spark):
    """The numbers are made up for the test."""
    forms = ["+1 (456) 555-2186", "456-555-2186", "456.555.2186", "+14565552186", "+1.456.555.2186", "(456) 555-2186"]
    docs = spark.createDataFrame([(i, f"Call {f}.") for i, f in enumerate(forms)], "doc_id long, text string")
    got = [r.text for r in sorted(replace_entities(docs, b"key").collect())]
    digits = ["".join(filter(str.isdigit, t))[-10:] for t in got]
    assert len(set(digits)) == 1 and digits[0] != "4565552186"
    for form, text in zip(forms, got):
        assert re.sub("[0-9]", "0", text) == re.sub("[0-9]", "0", f"Call {form}.") and ("+" not in form or "+1" in text)


def test_titles_without_gender_and_compound_names(spark):
    """The persons are made up for the test."""
    texts = ["Dr. Anna Lee and Mrs Anna Lee", "Prof Alice Berg", "Mr. O'Brien met Mr. Smith-Jones; O'Brien left.", "Miss Alice Wu", "Mr McDonald's farm",
             "Dr. Nikita Berg or Mr Nikita Berg", "The Drum Major, Dr. of nothing"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in replace_entities(docs, b"key").collect()}
    words = got[0].split()
    assert words[1:3] == words[5:7] and words[1] != "Anna" and words[2] != "Lee"
    assert got[1].split()[1] == got[3].split()[1] != "Alice"
    assert got[5].split()[1] == got[5].split()[5] and got[5].split()[1].endswith("n")
    assert re.fullmatch(r"Mr\. (O'[A-Z][a-z]+) met Mr\. [A-Z][a-z]+-[A-Z][a-z]+; \1 left\.", got[2])
    assert not re.search("Brien|Smith|Jones", got[2]) and re.fullmatch(r"Mr [A-Z][a-z]+'s farm", got[4]) and "Donald" not in got[4]
    assert got[6] == texts[6]


def test_rows_without_or_with_repeated_ids(spark):
    """The addresses are made up for the test."""
    ids = [None, None, None, 1, 1, 1]
    docs = spark.createDataFrame([(d, f"mail ann{i % 2}@mail5.example.com") for i, d in enumerate(ids)], "doc_id long, text string")
    got = replace_entities(docs, b"key").collect()
    assert len(got) == 6 and all(r.n_entities == 1 and "ann" not in r.text for r in got) and len({r.text for r in got}) == 2


def test_odd_rows(spark, documents, table_folder):
    rows = {r.doc_id: r for r in document_surrogates(spark, table_folder(documents=documents)).collect()}
    assert len(rows) == documents.count()
    assert all(rows[d.doc_id].text == d.text for d in documents.collect() if rows[d.doc_id].n_entities == 0)
    assert replace_entities(documents.filter("false"), b"key").count() == 0
