"""Personal data replaced by surrogates of the same type.

Detected entities (e-mail addresses, phone and card numbers, IP addresses, names after a title) get replacements drawn with a
secret key.  Replacements keep the format: digits stay digits in the same places, card numbers pass their check sum,
names keep their script, case and the gender their title tells.  An entity has one replacement throughout, however it is written:
given names and surnames are entities of their own, and a name found after a title is also replaced where the same text has it,
or a part of it, without one.
Replacements that two entities share, or that are real entities of the data, are drawn again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.runtime import new_workspace, ship_with_tasks

ship_with_tasks(__name__)

MALE, FEMALE = "Mr|Herr|Monsieur|Señor|Sr|г-н|κ", "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|г-жа|κα"
# Titles that don't tell a gender.
NEUTRAL = "Dr|Prof|Professor|Doctor"
# A name may have an inner capital, an apostrophe or a hyphen.
NAME = r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}+(?:['’-]?\p{Lu}\p{Ll}+)*"
# The patterns start with what is rare in a text.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9])[A-Za-z0-9][A-Za-z0-9._%+-]{0,254}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}",
    "ip": r"(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![0-9]|\.[0-9])",
    "card": r"(?<![0-9A-Za-z])[0-9]{4}(?:[ -]?[0-9]{4}){3}(?![0-9A-Za-z])",
    "phone": (r"(?<![0-9A-Za-z])(?:\+[0-9]{10,14}|(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\) ?|[0-9]{3}[ .-])[0-9]{3,4}[ .-][0-9]{4})"
              r"(?![0-9A-Za-z])"),
    "name": rf"(?<![\p{{L}}])(?:{MALE}|{FEMALE}|{NEUTRAL})\.? {NAME}(?: {NAME})?",
}
ENTITY = "|".join(PATTERNS.values())
TITLE = rf"(?:({MALE}|{FEMALE}|{NEUTRAL})\.? )?"
# Digits of a phone number without its country.
NATIONAL = 10
# Last letters of female names where no title tells.
FEMALE_ENDINGS = "aаяαάηή"
# Syllables and endings (male, female) for names by script.
SYLLABLES = {
    "latin": ("ba be da do fa ga ka la le li lo ma mi na no ra re ro sa so ta te va vi", ("n", "a")),
    "cyrillic": ("ба бо да до га ка ла ле ли ма ми на но ра ро са со та ва ви", ("н", "а")),
    "greek": ("βα βο δα δο γα κα λα λε λι μα μι να νο ρα ρο σα σο τα", ("ς", "α")),
}


def surrogate(kind: str, entity: str, attempt: int, key: bytes) -> str:
    """The replacement of a canonical entity at the given attempt."""
    seed = hashlib.blake2b(f"{kind}\0{entity}\0{attempt}".encode(), key=key, digest_size=64).digest()
    stream = int.from_bytes(seed, "big")

    def draw(n: int) -> int:
        nonlocal stream
        if stream < 1 << 64:
            stream = int.from_bytes(hashlib.blake2b(f"{kind}\0{entity}\0{attempt}\0{stream}".encode(), key=key).digest(), "big")
        stream, value = divmod(stream, n)
        return value

    if kind == "ip":
        return ".".join(str(1 + draw(254)) for _ in range(4))
    if kind == "card":
        digits = [int(entity[0]), *(draw(10) for _ in entity[2:])]
        total = sum(d if i % 2 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(reversed(digits)))
        return "".join(map(str, [*digits, -total % 10]))
    if kind == "phone":
        return "".join(str(draw(8) + 2 if i == 0 else draw(10)) for i in range(len(entity)))
    if kind == "email":
        stem, _, ending = entity.rpartition(".")
        return "".join(chr(97 + draw(26)) if c.isalpha() else str(draw(10)) if c.isdigit() else c for c in stem) + "." + ending
    name, _, gender = entity.partition("|")
    script = "cyrillic" if "Ѐ" <= name[0] <= "ӿ" else "greek" if "Ͱ" <= name[0] <= "Ͽ" else "latin"
    syllables, endings = SYLLABLES[script]
    parts, female = syllables.split(), gender == "f" or not gender and name[-1] in FEMALE_ENDINGS

    def drawn(part: re.Match) -> str:
        if len(part[0]) == 1:  # as in O'Brien
            return part[0]
        return ("".join(parts[draw(len(parts))] for _ in range(3 + attempt)) + endings[female]).capitalize()

    return re.sub(r"\w+", drawn, name)


def written_like(value: str, replacement: str, kind: str) -> str:
    """A canonical replacement in the format of the value that it replaces."""
    if kind == "email":
        return "".join(new.upper() if old.isupper() else new for old, new in zip(value, replacement))
    if kind not in ("phone", "card"):
        return replacement
    digits = re.sub("[^0-9]", "", value)
    digits = iter(digits[:len(digits) - len(replacement)] + replacement)  # the country stays
    return re.sub("[0-9]", lambda _: next(digits), value)


def renamed(title: str | None, names: str, new: dict[str, str]) -> str:
    """The names of one mention replaced part by part; ``new`` has surnames as they are and given names with ``|m``, ``|f`` or ``|?``."""
    gender = "f" if title in FEMALE.split("|") else "?" if title in NEUTRAL.split("|") else "m"
    forms = [f"|{gender}", "|m", "|f", "|?"]
    *given, last = names.split(" ")
    given = [next(new[n + k] for k in [*forms, ""] if n + k in new) for n in given]
    return " ".join([*given, next(new[last + k] for k in ["", *forms] if last + k in new)])


def with_known_gender(entities: DataFrame) -> DataFrame:
    """Distinct (kind, entity) with ``same``, the entity whose surrogate each gets: a given name that stands only after
    titles without a gender is that of the other mentions of the name if they agree, else its ending tells."""
    name = F.regexp_replace("entity", "[|][mf?]$", "")
    told = (entities.filter("kind = 'name' and entity rlike '[|][mf]$'").groupBy(name.alias("told"))
            .agg(F.min(F.right("entity", F.lit(2))).alias("least"), F.max(F.right("entity", F.lit(2))).alias("most")))
    ending = F.when(F.right(name, F.lit(1)).isin(*FEMALE_ENDINGS), "|f").otherwise("|m")
    gender = F.when(F.col("least") == F.col("most"), F.col("least")).otherwise(ending)
    open_ = (F.col("kind") == "name") & F.col("entity").endswith("|?")
    return entities.join(told, name == F.col("told"), "left").select(
        "kind", "entity", F.when(open_, F.concat(name, gender)).otherwise(F.col("entity")).alias("same"))


def assigned(entities: DataFrame, key: bytes, folder: str) -> DataFrame:
    """A surrogate for each distinct (kind, entity): no two alike, and none that is an entity itself."""
    spark = entities.sparkSession

    def draw(attempt: int):
        def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for f in frames:
                yield f.assign(surrogate=[surrogate(k, e, attempt, key) for k, e in zip(f["kind"], f["entity"])])
        return run

    entities.write.parquet(f"{folder}/entities")
    entities = open_ = spark.read.parquet(f"{folder}/entities")
    done = entities.withColumn("surrogate", F.lit("")).filter("false")
    attempt = 0
    while not open_.isEmpty():
        drawn = open_.mapInPandas(draw(attempt), "kind string, entity string, surrogate string")
        drawn.write.parquet(f"{folder}/drawn-{attempt}")
        drawn = spark.read.parquet(f"{folder}/drawn-{attempt}")
        taken = entities.select("kind", F.regexp_replace("entity", "[|][mf]$", "").alias("surrogate")).union(done.select("kind", "surrogate"))
        first = drawn.groupBy("kind", "surrogate").agg(F.min("entity").alias("entity"))
        first.join(taken, ["kind", "surrogate"], "left_anti").select("kind", "entity", "surrogate").write.parquet(f"{folder}/kept-{attempt}")
        kept = spark.read.parquet(f"{folder}/kept-{attempt}")
        done, open_, attempt = done.union(kept), open_.join(kept, ["kind", "entity"], "left_anti"), attempt + 1
    return done


def replace_entities(docs: DataFrame, key: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id, ``text`` with all entities replaced, and ``n_entities`` of every row.

    The same key gives the same surrogates.  NULL and empty texts stay as they are, with no entities; rows with NULL or
    repeated ids are treated like others.  Other columns are ignored; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    folder = new_workspace(spark, "surrogates")
    plain = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # Entities follow from the text alone, so the id and the text's hash find them again, whatever the ids are.
    marked = plain.withColumn("hash", F.xxhash64("text"))
    kind = F.coalesce(*(F.when(F.col("value").rlike(f"^(?:{p})$"), F.lit(k)) for k, p in PATTERNS.items()), F.lit("phone"))
    # What all ways to write one entity have in common.
    digits = F.regexp_replace("value", "[^0-9]", "")
    digits = F.when(F.col("kind") == "card", digits).when(F.col("kind") == "phone", F.right(digits, F.lit(NATIONAL)))
    entity = F.coalesce(digits, F.when(F.col("kind") == "email", F.lower("value")), F.col("value"))
    # A name's title tells the gender of the given names; the last part is the surname.
    parts = F.split("value", " ")
    title = F.rtrim(parts[0], F.lit("."))
    gender = F.when(title.isin(FEMALE.split("|")), "|f").when(title.isin(NEUTRAL.split("|")), "|?").otherwise("|m")
    names = F.transform(F.slice(parts, 2, F.size(parts)), lambda n, i: F.when(i < F.size(parts) - 2, F.concat(n, gender)).otherwise(n))
    entities = F.when(F.col("kind") == "name", names).otherwise(F.array(entity))
    (marked.select("id", "hash", F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0)))).alias("value"))
     .withColumn("kind", kind).select("id", "hash", "value", "kind", F.explode(entities).alias("entity")).write.parquet(f"{folder}/found"))
    found = spark.read.parquet(f"{folder}/found")
    with_known_gender(found.select("kind", "entity").distinct()).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    drawn = assigned(distinct.select("kind", F.col("same").alias("entity")).distinct(), key, folder)
    names = distinct.join(drawn.withColumnRenamed("entity", "same"), ["kind", "same"]).drop("same")
    known = found.join(names, ["kind", "entity"]).groupBy(F.col("id").alias("of"), F.col("hash").alias("in")).agg(
        F.collect_set(F.struct(F.when(F.col("kind") == "name", F.col("entity")).otherwise(F.col("value")).alias("value"), "surrogate", "kind")).alias("known"))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            texts, counts = [], []
            for text, known in zip(f["text"], f["known"]):
                n = 0
                if known is not None and text:
                    new = {k["value"]: written_like(k["value"], k["surrogate"], k["kind"]) for k in known if k["kind"] != "name"}
                    names = {k["value"]: k["surrogate"] for k in known if k["kind"] == "name"}
                    found = "|".join(map(re.escape, sorted(new, key=len, reverse=True)))
                    if names:
                        name = "(?:" + "|".join(map(re.escape, sorted({v.partition("|")[0] for v in names}, key=len, reverse=True))) + r")(?!\w)"
                        found = rf"{found}{'|' if found else ''}(?<!\w){TITLE}({name}(?: {name})*)"
                    text, n = re.subn(found, lambda m: new[m[0]] if m[0] in new else m[0][:m.start(2) - m.start()] + renamed(m[1], m[2], names), text)
                texts.append(text)
                counts.append(n)
            yield pd.DataFrame({"id": f["id"], "text": texts, "n_entities": counts})

    kind = plain.schema["id"].dataType.simpleString()
    whole = marked.join(known, F.col("id").eqNullSafe(F.col("of")) & (F.col("hash") == F.col("in")), "left").select("id", "text", "known")
    return whole.mapInPandas(run, f"id {kind}, text string, n_entities long").withColumnRenamed("id", id_col)


def document_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without their personal data.  The key is the configuration ``refinery.surrogates.key``; without one, a fixed key for trial runs is used."""
    key = spark.conf.get("refinery.surrogates.key", "trial run")
    return replace_entities(spark.read.parquet(f"{folder}/documents.parquet"), key.encode())
