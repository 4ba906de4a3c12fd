"""Replace personal data by keyed surrogates of the same kind and look.

The same entity gets the same surrogate in all documents, and different
entities get different ones: proposals derive from a secret key, then Spark
looks for surrogates that two entities share or that are someone's real data,
and the losers draw again. Addresses, numbers and names keep their format;
names also keep script and gender.
"""

from __future__ import annotations

import hashlib
import hmac
import re
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm.shared import slices, staged, texts_of
from marketframe.sources.tables import read_table

EMAIL = re.compile(r"[\w.+-]*[^\W_][\w+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}")
#: Everything else that starts with a digit, a plus or a bracket; the first group that matches names the kind.
NUMBER = re.compile(
    r"(?<![\w.])(?:(?P<ip>(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d))"
    r"|(?P<card>\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?!\w))"
    r"|(?P<ssn>\d{3}-\d{2}-\d{4}(?![\w-]))"
    r"|(?P<phone>(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{3}[ .-])\d{3,4}[ .-]\d{3,4}(?!\w)|\+\d{1,3}(?:[ .-]?\d{2,4}){3,4}(?!\w)))"
)
#: Forms of address, and the gender of the name that follows; "n" where they tell none.
TITLES = {
    title: gender
    for gender, titles in {
        "m": "Mr Mr. Mister Sir Lord Herr Herrn Monsieur M. Señor Sr. Don Signor Sig. Senhor господин г-н κύριος κ.",
        "f": "Mrs Mrs. Ms Ms. Miss Madam Lady Dame Frau Fräulein Madame Mme Mme. Mademoiselle Mlle Mlle. Señora Sra. Señorita Srta. Doña Signora Senhora госпожа г-жа κυρία",
        "n": "Mx Mx. Dr Dr. Doctor Doktor Docteur Doctora Dra. Prof Prof. Professor Professeur Profesor Profesora Rev. Reverend Judge доктор профессор δρ.",
    }.items()
    for title in titles.split()
}
TITLES |= {title.upper(): gender for title, gender in TITLES.items() if len(title) > 2}
#: One or more forms of address; the set of first letters rules out most words at once.
ADDRESS = re.compile(
    rf"(?<!\w)(?=[{''.join(sorted({t[0] for t in TITLES}))}])"
    rf"(?:(?:{'|'.join(re.escape(t) + (r'\s*' if t.endswith('.') and len(t) > 2 else r'\s+') for t in sorted(TITLES, key=len, reverse=True))}))+"
)
WORD = re.compile(r"[^\W\d_]+(?:-[^\W\d_]+|['’][^\W\d_]{2,})*")
#: What may stand before or between the words of a name: initials, and particles such as "van der".
BETWEEN = re.compile(r"(?:[ \t\u00a0]*(?:[^\W\d_]\.|(?:van(?: de[rn]?)?|von(?: der)?|zu|de(?: la| los)?|del|della|da|dos|di|bin|ibn|al)(?= )))*[ \t\u00a0]*")
#: Syllables of made-up names in each script, and their endings for men, women, either and families.
SYLLABLES = {
    "LATIN": ("ba be da do fa fe ga ka la le lo ma me mi na ne no pa ra re ri ro sa se ta te to va ve vi".split(), {"m": "n", "f": "a", "n": "i", "s": "ler"}),
    "CYRILLIC": ("ба бо да де ка ко ла ле ма ми на не па ра ре ро са се та то ва ви".split(), {"m": "н", "f": "на", "n": "и", "s": "енко"}),
    "GREEK": ("βα βε δα δο κα κο λα λε μα μι να νε πα ρα ρο σα σε τα το".split(), {"m": "ς", "f": "νη", "n": "ι", "s": "ίδης"}),
}
ENTITY = "array<struct<start:int,stop:int,kind:string,entity:string>>"


def luhn_sum(digits: str) -> int:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits)))


def names(text: str) -> list[tuple[int, int, str, str]]:
    """All mentions of people whom the text addresses by a title somewhere, with or without it, as in ``entities``."""
    kinds: dict[str, str] = {}
    for m in ADDRESS.finditer(text):
        words, at = [], m.end()
        while (word := WORD.match(text, BETWEEN.match(text, at).end())) and word[0][0].isupper() and len(word[0]) > 1:
            words.append(word[0].lower())
            at = word.end()
        gender = next((g for t in re.findall(r"[^\s.]+\.?", m[0]) if (g := TITLES[t]) != "n"), "n")
        # After a form of address a single name is a family name; of several, the last is.
        for k, name in enumerate(words, 1):
            kind = "name-s" if k == len(words) else f"name-{gender}"
            if kinds.get(name, "name-n") == "name-n":
                kinds[name] = kind
    found = []
    for m in WORD.finditer(text) if kinds else ():
        # A name can be part of a compound, as in "Smith-led".
        for part in [m] if m[0].lower() in kinds else re.finditer(r"[^\W\d_]+", m[0]):
            start = part.start() + (0 if part is m else m.start())
            if part[0][0].isupper() and part[0].lower() in kinds:
                found.append((start, start + len(part[0]), kinds[part[0].lower()], part[0].lower()))
    return found


def entities(text: str) -> list[dict]:
    """The personal data in a text, in order and without overlaps: place, kind and the spelling that all mentions share."""
    found = []
    if "@" in text:
        found += [(m.start(), m.end(), "email", m[0].lower()) for m in EMAIL.finditer(text)]
    for m in NUMBER.finditer(text):
        found.append((m.start(), m.end(), m.lastgroup, m[0] if m.lastgroup == "ip" else re.sub(r"\D", "", m[0])))
    found += names(text)
    out, end = [], 0
    for start, stop, kind, entity in sorted(found, key=lambda f: (f[0], -f[1])):
        if start >= end:
            out.append({"start": start, "stop": stop, "kind": kind, "entity": entity})
            end = stop
    return out


def surrogate(kind: str, entity: str, key: bytes, attempt: int) -> str:
    """A made-up entity like ``entity``, the same one for each key and attempt."""
    stream = hashlib.shake_256(hmac.digest(key, f"{kind}\n{attempt}\n{entity}".encode(), "sha256")).digest(64 + 2 * len(entity))
    draw = iter(int.from_bytes(stream[i : i + 2]) for i in range(0, len(stream) - 1, 2))
    if kind.startswith("name-"):
        script = next((s for s in SYLLABLES if unicodedata.name(entity[0], "").startswith(s)), "LATIN")
        syllables, endings = SYLLABLES[script]
        return "".join(syllables[next(draw) % len(syllables)] for _ in range(3 + attempt // 4)) + endings[kind[-1]]
    if kind == "ip":
        return ".".join(str({1: 1, 2: 10, 3: 100}[len(p)] + next(draw) % {1: 9, 2: 90, 3: 156}[len(p)]) for p in entity.split("."))
    if kind == "email":
        local, _, domain = entity.partition("@")
        host, _, top = domain.rpartition(".")
        return f"{_like(local, draw)}@{_like(host, draw)}.{top}"
    # Numbers keep their first digit (country, issuer) and, if they had a valid check digit, get one.
    made = entity[0] + "".join(str(next(draw) % 10) for _ in entity[1:])
    if kind == "card" and luhn_sum(entity) % 10 == 0:
        made = made[:-1] + str(-luhn_sum(made[:-1] + "0") % 10)
    return made


def _like(text: str, draw: Iterator[int]) -> str:
    return "".join(str(next(draw) % 10) if c.isdigit() else chr(97 + next(draw) % 26) if c.isalpha() else c for c in text)


def written_like(original: str, made: str) -> str:
    """``made`` in the spelling of the mention it replaces: its punctuation for numbers, its capitals for names."""
    if made.isdigit():
        digits = iter(made)
        return "".join(next(digits, "") if c.isdigit() else c for c in original)
    if original.isupper() and len(original) > 1:
        return made.upper()
    return made[0].upper() + made[1:] if original[0].isupper() else made


def distinct_surrogates(found: DataFrame, key: bytes) -> DataFrame:
    """``kind``, ``entity`` and ``made`` for all distinct entities, no two alike and none a real entity."""

    def propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [surrogate(*row.values(), key=key, attempt=attempt) for row in batch.select(["kind", "entity"]).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.select(["kind", "entity"]).columns, pa.array(made, pa.string())], ["kind", "entity", "made"])

    real = staged(found.select("kind", "entity").distinct(), "entities")
    attempt, settled, open_ = 0, None, real
    while True:
        # Settled surrogates stand; of new equal ones the smallest entity's does.
        proposed = staged(open_.mapInArrow(propose, "kind string, entity string, made string"), "surrogates")
        taken = real.select("kind", F.col("entity").alias("made"))
        taken = taken.union(settled.select("kind", "made")) if settled else taken
        first = proposed.groupBy("kind", "made").agg(F.min("entity").alias("entity")).join(taken, ["kind", "made"], "left_anti")
        won = staged(first.select("kind", "entity", "made"), "surrogates")
        settled = won if settled is None else settled.union(won)
        open_ = staged(open_.join(won, ["kind", "entity"], "left_anti"), "entities")
        if open_.isEmpty():
            return settled
        attempt += 1


def pseudonymise(docs: DataFrame, key: bytes) -> DataFrame:
    """``doc_id``, ``text`` with surrogates for all personal data, and ``replaced``, their number.

    One row per row of ``docs``; null texts become empty; texts without personal
    data come back unchanged. Other columns are ignored; an empty table gives no
    rows. Who knows ``key`` can tell which entity a surrogate stands for by trying.
    """
    texts = texts_of(docs)

    def detect(touched: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, 1):
                found = [entities(t) for t in batch.column(1).to_pylist()]
                chosen = pa.array([bool(f) == touched for f in found], pa.bool_())
                spans = pa.array(found, pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("kind", pa.string()), ("entity", pa.string())])))
                yield pa.RecordBatch.from_arrays([*batch.columns, spans], ["doc_id", "text", "found"]).filter(chosen)

        return texts.mapInArrow(run, f"doc_id long, text string, found {ENTITY}")

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            out = []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                parts, end = [], 0
                for s in sorted(spans, key=lambda s: s["start"]):
                    parts += [text[end : s["start"]], written_like(text[s["start"] : s["stop"]], s["made"])]
                    end = s["stop"]
                out.append("".join([*parts, text[end:]]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, pa.string()), pa.array([len(s) for s in batch.column(2).to_pylist()], pa.int64())], ["doc_id", "text", "replaced"])

    # Few documents hold personal data: only they are written and shuffled, the others are read once more.
    hit = staged(detect(True).withColumn("row", F.monotonically_increasing_id()), "personal-data")
    spans = hit.select("row", F.explode("found").alias("f")).select("row", "f.*")
    made = spans.join(distinct_surrogates(spans, key), ["kind", "entity"]).groupBy("row").agg(F.collect_list(F.struct("start", "stop", "made")).alias("spans"))
    changed = hit.join(made, "row").select("doc_id", "text", "spans").mapInArrow(replace, "doc_id long, text string, replaced long")
    return changed.union(detect(False).select("doc_id", "text", F.lit(0).cast("long").alias("replaced")))


def pseudonymised_documents(spark: SparkSession, tables: str, key: bytes = b"set a secret key of your own") -> DataFrame:
    """Every document with its personal data replaced."""
    return pseudonymise(read_table(spark, tables, "documents"), key)
