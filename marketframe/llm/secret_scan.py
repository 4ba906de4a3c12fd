"""Find credentials in texts: a wide pattern proposes, a random forest removes false alarms.

Any long run of letters and digits is a finding, and so is every value assigned
to a name such as password, however short. The forest judges it by its length, how likely its characters follow each other in the corpus, how much of it dictionary
words cover, the path it lies under and the words around it. It learns from
labelled findings, and from made-up secrets and harmless look-alikes whose labels are known
(:mod:`marketframe.llm.planted_secrets`). Everything is a DataFrame or Spark ML operation.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm.planted_secrets import planted
from marketframe.llm.shared import staged
from marketframe.sources.tables import read_table

RUN = r"[A-Za-z0-9+/_-]{16,}"
SECRET_WORD = r"(?i)(pass(?!ag|eng|ion|iv|ing|ed|es|port)(word|wd|phrase|code)?|pwd|secret(?!ar|ion)|token(?!s|i[sz])|credential|api_?-?key|access_?-?key|private_?-?key|auth(?!or(?!i[sz]))|bearer)"
#: A secret's name with all that stands between it and its value: a type, a sign of assignment, a scheme, a string prefix.
ASSIGNMENT = (
    rf"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]*?(?:{SECRET_WORD})[\w-]{{0,24}}[\"'`\])]{{0,2}}\s*(?::\s*[\w.\[\]|]+\s*(?==))?[=:]{{1,2}}>?\s*"
    r"(?:(?i:bearer|basic|token)\s+)?(?:(?i:[bruf]{1,2})(?=[\"']))?"
)
#: A value in quotes, or up to a space, a quote or the next assignment; a name with a value of its own is none.
VALUE = (
    r"(?:\"(?:[^\"\\\n]|\\.)++\"|'(?:[^'\\\n]|\\.)++'|`[^`\n]++`"
    r"|(?![\w.-]+\s*[=:]\s)[\"'`]?(?:[&,;]+(?![\w.-]+[=:]))?[^\s\"'`&,;]++(?:[&,;]+(?![\w.-]+[=:])[^\s\"'`&,;]++)*+)"
)
CANDIDATE = f"{ASSIGNMENT}{VALUE}|{RUN}"
#: Values that only point to a secret or stand for none: placeholders, variables, types, and calls outside quotes.
REFERENCE = r"^(?i:none|null|nil|true|false|undefined|str|string|int|bool|boolean|required|optional)$|^[$%]?[{<(]|^\$[A-Z_]+$"
#: Names made of words, in any of the usual spellings.
WORDS = r"^(?:[_/+-]*+(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+))++[_/+-]*[0-9]{0,4}$"
#: Credentials that carry their issuer's mark.
ISSUED = r"^(AKIA|ASIA|AGPA|AIDA)[A-Z0-9]{16}$|^gh[pousr]_[A-Za-z0-9]{36,}$|^xox[abprs]-[A-Za-z0-9-]{10,}$|^sk_(live|test)_[A-Za-z0-9]{16,}$|^AIza[A-Za-z0-9_-]{35}$"
NUMBERS = ["length", "digits", "capitals", "changes", "surprise", "covered", "depth", "test_path", "named", "assigned", "issued", "signs", "quoted", "reference"]


def findings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str | None = None) -> DataFrame:
    """``doc_id``, ``path``, ``found``, its ``start`` and the text ``before`` and ``after`` it, one row per occurrence."""
    text, path = F.coalesce(F.col(text_col).cast("string"), F.lit("")), F.coalesce(F.col(path_col).cast("string"), F.lit("")) if path_col else F.lit("")
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), path.alias("path"), text.alias("text")).where(F.col("text").rlike(CANDIDATE))
    # The texts between the matches tell where each match starts.
    pieces = F.arrays_zip(F.split("text", CANDIDATE, -1).alias("gap"), F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)).alias("match"))

    # The context is cut out before the rows multiply, so no text is copied.
    def add(done: Column, piece: Column) -> Column:
        start = done["next"] + F.length(piece["gap"])
        stop = start + F.coalesce(F.length(piece["match"]), F.lit(0))
        before, after = F.substr("text", F.greatest(start - 40, F.lit(1)), F.least(start - 1, F.lit(40))), F.substr("text", stop, F.lit(40))
        one = F.struct(piece["match"].alias("found"), start.alias("start"), before.alias("before"), after.alias("after"))
        return F.struct(stop.alias("next"), F.concat(done["all"], F.array(one)).alias("all"))

    none = F.struct(F.lit(1).alias("next"), F.array().cast("array<struct<found:string,start:int,before:string,after:string>>").alias("all"))
    matches = rows.select("doc_id", "path", F.explode(F.aggregate(pieces, none, add, lambda done: done["all"])).alias("f")).select("doc_id", "path", "f.*").where("found is not null")

    # The name before a value and the quotes or punctuation around it are context.
    name = F.regexp_extract("found", f"^{ASSIGNMENT}(?=.)[\"'`]?", 0)
    value = F.substr("found", F.length("name") + 1)
    bare = F.when(F.col("name").rlike("[\"'`]$"), F.regexp_replace(value, "[\"'`]$", "")).otherwise(F.regexp_replace(value, r"[.,:)\]}>]+$", ""))
    split = matches.withColumn("name", name).withColumn("value", bare)
    before, after = F.concat("before", "name"), F.concat(F.substr("found", F.length("name") + F.length("value") + 1), F.col("after"))
    cut = split.select("doc_id", "path", F.col("value").alias("found"), (F.col("start") + F.length("name")).alias("start"), F.right(before, F.lit(40)).alias("before"), F.left(after, F.lit(40)).alias("after"))
    return cut.where(F.col("found").rlike(r"[^\s\[\](){}<>.,:;]"))


def word_counts(texts: DataFrame) -> DataFrame:
    """``word`` and ``count`` of all words of four letters or more in all texts."""
    each = texts.select(F.explode(F.split(F.lower("text"), "[^a-z]+")).alias("word")).where(F.length("word") >= 4)
    return each.groupBy("word").count()


def dictionary(counts: DataFrame, words: int = 2000) -> list[str]:
    """The most frequent words."""
    return [r.word for r in counts.orderBy(F.desc("count"), "word").limit(words).collect()]


def letter_pairs(text: Column) -> Column:
    """The neighbouring characters of ``text`` as numbers below 27 * 27: 0 to 25 for the letters a to z, 26 for all others."""
    code = F.transform(F.split(text, ""), lambda c: F.when(F.ascii(c).between(97, 122), F.ascii(c) - 97).otherwise(26))
    # The last character has none after it.
    return F.filter(F.zip_with(code, F.slice(code, 2, 1 << 30), lambda a, b: a * 27 + b), lambda pair: pair.isNotNull())


def transitions(counts: DataFrame) -> list[float]:
    """Bits of surprise at each of the 27 kinds of characters after each other, in the corpus's words and at their ends."""
    padded = F.concat(F.lit(" "), "word", F.lit(" "))
    seen = {r.pair: r.n for r in counts.select(F.explode(letter_pairs(padded)).alias("pair"), "count").groupBy("pair").agg(F.sum("count").alias("n")).collect()}
    after = [sum(seen.get(27 * a + b, 0) for b in range(27)) for a in range(27)]
    # Half a count for unseen pairs; none is more surprising than 12 bits, so the scale is alike at every corpus size.
    return [min(12.0, math.log2((after[i // 27] + 13.5) / (seen.get(i, 0) + 0.5))) for i in range(27 * 27)]


def is_reference() -> Column:
    """Whether a finding only points to a secret."""
    return F.col("found").rlike(REFERENCE) | (F.col("found").rlike(r"^[A-Za-z_][\w.]*[(\[]") & ~F.col("before").rlike("[\"'`]$"))


def constants(values: list, kind: str) -> Column:
    """An array of values without spaces, as one text: thousands of literals would take longer to plan than to use."""
    return F.split(F.lit(" ".join(map(str, values))), " ").cast(f"array<{kind}>")


def features(rows: DataFrame, words: list[str], bits: list[float]) -> DataFrame:
    """Adds what the forest looks at: the columns ``NUMBERS`` and ``neighbours``, the words around the finding."""
    found, size = F.col("found"), F.length("found").cast("double")

    def share(pattern: str) -> Column:
        return F.length(F.regexp_replace(found, pattern, "")) / size

    parts = F.array_intersect(F.split(F.lower(found), "[^a-z]+"), constants(words, "string"))
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(found, "[a-z]+", "a"), "[A-Z]+", "A"), "[0-9]+", "9")
    table = constants(bits, "double")
    surprise = F.aggregate(letter_pairs(F.lower(found)), F.lit(0.0), lambda total, pair: total + F.get(table, pair)) / size
    nearby = F.filter(F.split(F.lower(F.concat_ws(" ", F.regexp_extract("before", r"(\S+\s*\S*\s*)$", 1), F.regexp_extract("after", r"^\S*\s*(\S+)", 1))), r"[^\p{L}]+"), lambda w: w != "")
    return rows.withColumns({
        "length": size, "digits": share("[^0-9]"), "capitals": share("[^A-Z]"), "changes": F.length(kinds) / size, "surprise": surprise,
        "covered": F.aggregate(parts, F.lit(0.0), lambda a, w: a + F.length(w)) / size,
        "depth": F.size(F.split("path", "/")).cast("double"), "test_path": F.col("path").rlike("(?i)test|example|sample|mock|fixture").cast("double"),
        "named": F.regexp_extract("before", r"(\S*\s*\S*\s*\S*)$", 1).rlike(SECRET_WORD).cast("double"), "assigned": F.col("before").rlike("[=:]>?\\s*[\"'`]?$").cast("double"),
        "issued": found.rlike(ISSUED).cast("double"), "signs": share(r"[\p{L}\p{N}]"), "quoted": F.col("before").rlike("[\"'`]$").cast("double"),
        "reference": is_reference().cast("double"), "neighbours": nearby,
    })


def first_labels(rows: DataFrame) -> DataFrame:
    """Labels for a start, where nobody has reviewed findings yet: adds ``label`` and drops findings that stay open.

    An issuer's mark, or an assignment to a word such as password, makes a
    secret; digits alone, ids with dashes (UUIDs), names of words and references
    make a false alarm. A plain word after a colon may be a password or prose, so it stays open.
    """
    found, assigned = F.col("found"), F.col("before").rlike(ASSIGNMENT + "[\"'`]?$")
    prose = found.rlike(r"^\p{L}+$") & F.col("before").rlike(r":\s*$")
    harmless = found.rlike("^[0-9_+/-]+$|^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$") | found.rlike(WORDS)
    label = F.when(found.rlike(ISSUED), 1.0).when(is_reference(), 0.0).when(assigned & ~prose, 1.0).when(~assigned & harmless, 0.0)
    return rows.withColumn("label", label).where("label is not null")


def train(labelled: DataFrame, words: list[str], bits: list[float], training_rows: int = 20_000, made_up: int = 10_000, trees: int = 20) -> PipelineModel:
    """A forest for findings with a ``label`` (1 secret, 0 false alarm).

    It is fitted on up to about half of ``training_rows`` of each kind, so rare
    secrets are learned, and on ``made_up`` planted ones, which hold both kinds even where ``labelled`` doesn't.
    """
    counts = {r.label: r["count"] for r in labelled.groupBy("label").count().collect()}
    share = F.lit(0.0)
    for label, n in counts.items():
        share = F.when(F.col("label") == label, training_rows / 2 / n).otherwise(share)
    draw = F.pmod(F.xxhash64("doc_id", "found"), F.lit(1 << 52)) / float(1 << 52)
    columns = ["doc_id", "path", "found", "before", "after", "label"]
    sample = labelled.where(draw < share).select(*columns).union(planted_findings(labelled.sparkSession, made_up).select(*columns))
    stages = [HashingTF(inputCol="neighbours", outputCol="hashed", numFeatures=32), VectorAssembler(inputCols=[*NUMBERS, "hashed"], outputCol="features"), RandomForestClassifier(numTrees=trees, maxDepth=8, seed=1, probabilityCol="forest", rawPredictionCol="votes", predictionCol="verdict")]
    # Fitting reads its rows several times.
    return Pipeline(stages=stages).fit(staged(features(sample, words, bits), "training-findings"))


def planted_findings(spark: SparkSession, rows: int, seed: int = 0) -> DataFrame:
    """Findings in made-up texts, found as in any other, with their known ``label``."""
    texts = planted(spark, rows, seed)
    return findings(texts).join(texts.select("doc_id", "label", "value"), "doc_id").where(F.col("found") == F.col("value")).drop("value")


def scan(docs: DataFrame, labelled: DataFrame | None = None, path_col: str | None = None, least: float = 0.5) -> DataFrame:
    """All findings in ``docs`` with the forest's verdict.

    Returns ``doc_id``, ``start`` (1-based), ``length``, ``found``,
    ``probability`` and ``is_secret``. ``labelled`` holds reviewed findings with
    a ``label``; without them ``first_labels`` gives a start. Null
    and empty texts have no findings; repeated rows repeat theirs; other columns
    are ignored.
    """
    rows = staged(findings(docs, path_col=path_col), "findings")
    counts = staged(word_counts(docs), "word-counts")
    words, bits = dictionary(counts), transitions(counts)
    forest = train(first_labels(rows) if labelled is None else labelled, words, bits)
    judged = forest.transform(features(rows, words, bits)).withColumn("probability", vector_to_array("forest")[1])
    return judged.select("doc_id", "start", F.length("found").alias("length"), "found", "probability", (F.col("probability") >= least).alias("is_secret"))


def redact(docs: DataFrame, found: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret of ``found`` replaced by ``mark``, wherever its document has it; all columns stay.

    One occurrence judged a secret is enough. Secrets under 16 characters are
    replaced only where they stand alone, not inside longer words.
    """
    quoted = F.concat(F.lit("\\Q"), F.replace(F.col("found"), F.lit("\\E"), F.lit("\\E\\\\E\\Q")), F.lit("\\E"))
    pattern = F.when(F.length("found") >= 16, quoted).otherwise(F.concat(F.lit("(?<![A-Za-z0-9])"), quoted, F.lit("(?![A-Za-z0-9])")))
    # Longer secrets come first, so none is replaced only in part.
    longest = F.sort_array(F.collect_set(F.struct(F.length("found").alias("size"), pattern.alias("pattern"))), asc=False)
    secrets = found.where("is_secret").groupBy(F.col("doc_id").alias("_secret_doc")).agg(F.array_join(longest["pattern"], "|").alias("_secrets"))
    joined = docs.join(staged(secrets, "secrets").hint("merge"), F.col("doc_id") == F.col("_secret_doc"), "left")
    clean = F.regexp_replace("text", F.col("_secrets"), F.lit(mark.replace("\\", "\\\\").replace("$", "\\$")))
    return joined.withColumn("text", F.when(F.col("_secrets").isNull(), F.col("text")).otherwise(clean)).select(*docs.columns)


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Every finding in the documents, told by place, length and digest instead of the secret itself."""
    found = scan(read_table(spark, tables, "documents"), path_col="source")
    return found.select("doc_id", "start", "length", F.sha2("found", 256).alias("sha256"), "probability", "is_secret")
