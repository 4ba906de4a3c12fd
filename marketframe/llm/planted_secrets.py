"""Made-up texts with one secret or one harmless look-alike each, to learn the difference from.

No value here is anybody's: all are drawn from digests of a row's number. The
kinds overlap on purpose. A hex run is a secret after a secret's name and
a checksum after ``commit``, and a secret's name may hold a plain setting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORDS = "price share market report user account data file value group table index order house paper water light number small large story river".split()
NAMED = ['password = "', "password: ", "DB_PASSWORD=", 'api_key = "', "token=", 'secret: "', "Authorization: Bearer ", 'access_key: "', "PWD='", "auth_token = "]
TOLD = ["log in with ", "the key is ", "sign in using ", "credentials are admin / ", "the password is ", "use the token "]
CHECKSUMS = ["commit ", "sha256: ", "checksum = ", "etag: ", "digest ", "md5 ", "revision ", "build "]
NUMBERS = ["order ", "invoice no. ", "account ", "id = ", "serial: ", "tracking number "]
PLACES = ["see ", "in the file ", "open ", "path = ", "module ", "class ", "under "]
SETTINGS = ['password_field = "', "token_type: ", 'secret_name = "', "auth_method=", 'password_hint = "', "api_key_header: "]


def planted(spark: SparkSession, rows: int, seed: int = 0) -> DataFrame:
    """``doc_id``, ``text``, the ``value`` planted in it and its ``label``: 1 for secrets, 0 for look-alikes, about as many of each."""

    def draw(salt: str, n: int) -> Column:
        return F.pmod(F.xxhash64("id", F.lit(f"{seed}{salt}")), F.lit(n)).cast("int")

    def one_of(choices: list[str], salt: str) -> Column:
        return F.get(F.array(*map(F.lit, choices)), draw(salt, len(choices)))

    digest = F.sha2(F.concat(F.col("id").cast("string"), F.lit(f"/{seed}")), 512)
    mixed = F.translate(F.base64(F.unhex(digest)), "+/=\r\n", "xY")
    word = [one_of(WORDS, f"word{i}") for i in range(6)]
    length = 16 + draw("length", 29)
    key = F.substr(mixed, F.lit(1), length)
    code = F.substr(digest, F.lit(1), F.get(F.array(*map(F.lit, (32, 40, 64))), draw("hex", 3)))
    short = F.concat(F.initcap(word[0]), one_of(["!", "#", "$", "%", "-", "_", "@"], "sign"), F.substr(mixed, F.lit(1), 2 + draw("short", 5)))
    uuid = F.regexp_replace(F.substr(digest, F.lit(1), F.lit(32)), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")
    digits = F.substr(F.regexp_replace(digest, "[a-f]", ""), F.lit(1), 16 + draw("digits", 5))
    joint = one_of(["_", "-", "/"], "joint")
    name = F.concat(word[1], joint, word[2], joint, word[3], joint, word[4])
    camel = F.concat(word[1], F.initcap(word[2]), F.initcap(word[3]), F.initcap(word[4]))
    plain = F.concat(word[1], F.lit("_"), word[2])
    kinds = [
        (1.0, NAMED, key), (1.0, NAMED, short), (1.0, NAMED, code), (1.0, TOLD, key), (1.0, NAMED, F.concat(word[0], digits)), (1.0, TOLD, key),
        (0.0, CHECKSUMS, code), (0.0, NUMBERS, digits), (0.0, NUMBERS, uuid), (0.0, PLACES, name), (0.0, PLACES, camel), (0.0, SETTINGS, plain),
    ]
    chosen = F.get(F.array(*[F.struct(F.lit(label).alias("label"), one_of(before, f"before{i}").alias("before"), value.alias("value")) for i, (label, before, value) in enumerate(kinds)]), draw("kind", len(kinds)))
    quote = F.regexp_extract("k.before", "[\"']$", 0)
    text = F.concat(word[5], F.lit(" "), word[0], F.lit("\n"), "k.before", "k.value", quote, F.lit("\n"), word[3], F.lit(" "), word[1])
    return spark.range(rows).select("id", chosen.alias("k")).select(F.col("id").alias("doc_id"), text.alias("text"), "k.value", "k.label")
