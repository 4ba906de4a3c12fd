"""The text operators against brute force, round trips and held-out rows.

All texts, names, numbers and credentials here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketframe.llm import chat, embedding_dedup, encoding, exact_dedup, jaccard_join, language, line_dedup, packing, secret_scan, shared, surrogates
from marketframe.llm.components import components, with_least
from marketframe.llm.lexicon import Lexicon, compiled
from marketframe.llm.subwords import TextEncoder, subwords

DOCS = "doc_id long, text string, lang string, source string, words int, links int, rank int"
ODD = ["", None, " ", "İstanbul ΑΣ's don't we'll", "a\tb\r\nc  d", "<|endoftext|>x 12a", "é ÷ ß ẞ ﬁ", "日本 👍🏽 ''s", "x" * 4000, "a.b,c!?d\n\ne"]


def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def table(spark, texts, lang=None):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, lang, None, 1, 2, 3) for i, t in enumerate(texts)], DOCS)


def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(vocabulary())


def test_encoding_equals_the_library_and_decodes(spark):
    texts = [*ODD, "the price of the share", "the the price"]
    rows = encoding.decode(encoding.encode(table(spark, texts), vocabulary(), 50), vocabulary()).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = library().encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.decoded == library().decode(ids, skip_special_tokens=False)


def test_encoding_query_gives_the_digests_of_the_library(spark, tmp_path):
    texts = [*ODD, "the price of the share " * 3]
    table(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = {r.doc_id: r for r in encoding.encoded_documents(spark, str(tmp_path), vocabulary()).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        ids = library().encode(text or "", add_special_tokens=False).ids
        assert rows[i].n_tokens == len(ids)
        assert rows[i].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert rows[i].decoded_sha256 == hashlib.sha256(library().decode(ids, skip_special_tokens=False).encode()).hexdigest()
    table(spark, []).write.parquet(str(tmp_path / "none" / "documents.parquet"))
    assert encoding.encoded_documents(spark, str(tmp_path / "none"), vocabulary()).collect() == []


def test_lexicon_shares_suffixes_and_finds_exactly_its_words(tmp_path):
    words = ["sing", "singing", "ring", "ringing", "king", "é", "a"]
    (tmp_path / "words.bin").write_bytes(compiled({w: w.encode() for w in words}))
    found = Lexicon(str(tmp_path / "words.bin")).encode([*words, "rin", "", "kings", "b", "x" * 99])
    assert found == [*(w.encode() for w in words), None, None, None, None, None]
    with_nothing = tmp_path / "none.bin"
    with_nothing.write_bytes(compiled({}))
    assert Lexicon(str(with_nothing)).encode(["a", ""]) == [None, None]


def test_words_of_mixed_signs_get_the_ids_of_the_library():
    """Letters, digits and signs stay apart within a word, whether it is merged whole or in parts."""
    draw = random.Random(5)
    texts = [*(t or "" for t in ODD), *("".join(draw.choices("aaeinorst019.,;/-ßé÷' \n", k=draw.randrange(90))) for _ in range(500))]
    ids = TextEncoder(subwords(vocabulary()).encode_words).encode(texts)
    assert [np.frombuffer(x, "<u4").tolist() for x in ids] == [e.ids for e in library().encode_batch(texts, add_special_tokens=False)]


def test_a_full_memory_keeps_the_words_in_use():
    asked = []

    def encode_new(words):
        asked.append(sorted(words))
        return [w.encode() for w in words]

    encoder = TextEncoder(encode_new, most_words=2)
    assert encoder.encode(["a b", "c a"]) == [b"ab", b"ca"]
    assert encoder.encode(["a b d", "a"]) == [b"abd", b"a"]
    assert asked == [["a", "b", "c"], ["d"]]


def test_packing_keeps_every_token_once(spark):
    rng = random.Random(3)
    texts = [*ODD, *(" ".join(rng.choice(["price", "share", "of", "fund"]) for _ in range(rng.randint(1, 400))) for _ in range(60))]
    expected = {i: np.array([*library().encode(t or "", add_special_tokens=False).ids, 2], "<u4") for i, t in enumerate(texts)}
    pieces, sequences = {}, {}
    for row in packing.pack(table(spark, texts), vocabulary(), length=256).collect():
        assert row.ids == expected[row.doc_id][row.start : row.start + row.length].tobytes()
        assert row.doc_tokens == len(expected[row.doc_id])
        pieces.setdefault(row.doc_id, []).append((row.start, row.length))
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for doc_id, ids in expected.items():
        ends = np.cumsum([n for _, n in sorted(pieces[doc_id])])
        assert [s for s, _ in sorted(pieces[doc_id])] == [0, *ends[:-1]] and ends[-1] == len(ids)
    for parts in sequences.values():
        size = sum(n for _, n in parts)
        assert size <= 256 and size & (size - 1) == 0 and sorted(parts)[0][0] == 0
    assert packing.pack(table(spark, []), vocabulary()).count() == 0


def test_hilbert_neighbours_touch():
    grid = np.stack(np.meshgrid(range(8), range(8), range(8)), -1).reshape(-1, 3)
    keys = packing.hilbert_key(grid, 3)
    walk = grid[np.argsort(keys)]
    assert sorted(keys) == list(range(512)) and (np.abs(np.diff(walk, axis=0)).sum(axis=1) == 1).all()


def shingles(text):
    words = (text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def test_similar_texts_equal_brute_force(spark):
    rng = random.Random(4)
    texts = ["", None, "one two", "one  two", "one two three"]
    for _ in range(12):
        base = [rng.choice("abcdefghijklmnop") * 3 for _ in range(150)]
        for copy in range(rng.randint(1, 9)):
            words = list(base)
            for _ in range(copy % 5):
                words[rng.randrange(150)] = "new"
            texts.append(" ".join(words))
    sets = [shingles(t) for t in texts]
    linked = [[j for j, b in enumerate(sets) if j != i and len(a & b) >= 0.8 * len(a | b)] for i, a in enumerate(sets)]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min([group[i], *(group[j] for j in linked[i])]) for i in range(len(texts))]
    got = {r.doc_id: (r.class_id, r.n_links, r.kept) for r in jaccard_join.similar_texts(table(spark, texts)).collect()}
    assert got == {i: (group[i], len(linked[i]), group[i] == i) for i in range(len(texts))}
    assert jaccard_join.similar_texts(table(spark, [])).count() == 0


def test_blocks_of_a_large_group_count_each_pair_once(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK", 8)
    base = [f"w{i}" for i in range(300)]
    texts = [" ".join([*base[:k], f"x{k}", *base[k + 1 :]]) for k in range(0, 290, 7)]
    rows = jaccard_join.similar_texts(table(spark, texts)).collect()
    assert {r.n_links for r in rows} == {len(texts) - 1} and {r.class_id for r in rows} == {0}


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, 100 + i) for i in range(1, 30)] + [(5, 5)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(2, 41)} | {100 + i: 100 for i in range(1, 30)}


def test_links_of_a_hub_are_dealt_over_many_tasks(spark):
    links = spark.range(1, 100_001).select(F.col("id").alias("u"), F.lit(0).cast("long").alias("v"))
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        sizes = with_least(links.union(links.select("v", "u"))).where("u = 0 AND m = 1").groupBy(F.spark_partition_id()).count().collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sum(r["count"] for r in sizes) == 100_000
    assert len(sizes) == 8 and max(r["count"] for r in sizes) < 25_000
    found = components(links.select(F.col("u").alias("a"), F.col("v").alias("b")))
    assert found.where("component = 0").count() == found.count() == 100_000


def test_named_index_remembers_earlier_runs_and_others_leave_no_table(spark, tmp_path):
    def run(texts, first):
        path = tmp_path / f"from-{first}"
        spark.createDataFrame([(first + i, t) for i, t in enumerate(texts)], "doc_id long, text string").write.parquet(str(path / "documents.parquet"))
        return {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.deduplicated_documents(spark, str(path)).collect()}

    before = {t.name for t in spark.catalog.listTables()}
    assert run(["a", None, "", "a"], 0) == {0: (3, 2, False), 1: (2, 2, False), 2: (2, 2, True), 3: (3, 2, True)}
    assert {t.name for t in spark.catalog.listTables()} == before
    spark.conf.set(exact_dedup.INDEX_CONF, "kept_digests")
    try:
        assert run(["a", "b"], 10) == {10: (10, 1, True), 11: (11, 1, True)}
        assert run(["b", "c", "c"], 20) == {20: (11, 1, False), 21: (22, 2, False), 22: (22, 2, True)}
        assert exact_dedup.DigestIndex(spark, "kept_digests").buckets(10**9) == 16
        assert exact_dedup.DigestIndex(spark, "no_such_index").buckets(10**9) == 500
    finally:
        spark.conf.unset(exact_dedup.INDEX_CONF)
        spark.sql("DROP TABLE IF EXISTS kept_digests")


def test_many_declared_languages_are_planned_quickly(spark):
    tags = [a + b for a in "abcdefghijklm" for b in "abcdefghijkl"][:150]
    docs = spark.createDataFrame([(i, f"{t}{t}a {t}ox {t}{t}{t} " * 9, t, "h") for i, t in enumerate(tags * 2)], "doc_id long, text string, lang string, source string")
    start = time.monotonic()
    rows = language.identify(language.evidence(docs, declared_col="lang", host_col="source")).collect()
    assert sum(r.language == tags[r.doc_id % 150] for r in rows) > 290
    assert time.monotonic() - start < 60


def test_exact_copies_within_a_batch_and_against_the_index(spark):
    index = exact_dedup.new_index(spark)
    first = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.deduplicate(table(spark, ["a", "b", "a", None, "", "A"]), index).collect()}
    assert first == {0: (2, 2, False), 1: (1, 1, True), 2: (2, 2, True), 3: (4, 2, False), 4: (4, 2, True), 5: (5, 1, True)}
    later = spark.createDataFrame([(10, "a"), (11, "new"), (12, "new")], "doc_id long, text string")
    assert {r.doc_id: r.keep_id for r in exact_dedup.deduplicate(later, index).collect()} == {10: 2, 11: 12, 12: 12}
    assert index.entries().count() == 5


def test_repeated_lines_go_and_the_first_copy_stays(spark):
    run = "one two three four five six\nseven eight nine ten\neleven twelve"
    texts = [f"start\n{run}\nend", f"other\n{run}\nlast", "end\nlast", None, "ab cd\n" * 8]
    got = {r.doc_id: (r.text, r.removed_lines) for r in line_dedup.without_repeated_lines(table(spark, texts)).collect()}
    assert got == {0: (texts[0], 0), 1: ("other\nlast", 3), 2: ("end\nlast", 0), 3: ("", 0), 4: ("ab cd\n", 7)}
    assert line_dedup.without_repeated_lines(table(spark, [])).count() == 0


def test_documents_lose_short_repeated_lines_and_keep_blank_ones(spark, tmp_path):
    notice = "Licensed under the Apache License, Version 2.0."
    texts = [f"{notice}\n\nfirst", f"second\n\n{notice}\n\nthird", f"{notice}\nfirst"]
    table(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: (r.text, r.removed_lines) for r in line_dedup.documents_without_repeated_lines(spark, str(tmp_path)).collect()}
    assert got == {0: (texts[0], 0), 1: ("second\n\nthird", 2), 2: ("", 2)}


def test_near_vectors_equal_double_precision(spark):
    rng = np.random.default_rng(6)
    centres = rng.standard_normal((12, 24))
    x = centres[rng.integers(0, 12, 150)] + rng.uniform(0.05, 0.6, (150, 1)) * rng.standard_normal((150, 24))
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.9
    np.fill_diagonal(close, False)
    group = np.arange(150)
    for _ in range(150):
        group = np.minimum(group, np.where(close, group, 999).min(axis=1))
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(150, None), (151, [0.0] * 24), (152, [float("nan")] * 24), (153, []), (154, [1.0, None])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in embedding_dedup.near_vectors(vectors, tile_rows=40).collect()}
    assert close.any() and got == {i: (int(close[i].sum()), int(group[i])) for i in range(150)} | {i: (0, i) for i in range(150, 155)}
    assert embedding_dedup.near_vectors(vectors.limit(0)).count() == 0


def test_vectors_are_stored_with_the_width_of_those_that_can_link(spark, monkeypatch):
    kept = {}

    def staged(df, label):
        kept[label] = shared.staged(df, label)
        return kept[label]

    monkeypatch.setattr(embedding_dedup, "staged", staged)
    rows = [(0, [1.0, 0.0]), (1, [2.0]), (2, None), (3, []), (4, [0.0, 0.0]), (5, [1.0, None]), (6, [float("nan"), 1.0]), (7, [1.0, float("-inf")]), (8, [0.0, -1.0, 0.0])]
    found = embedding_dedup.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert {r.vec_id: r.width for r in kept["vectors"].collect()} == {0: 2, 1: 1, 8: 3} | dict.fromkeys(range(2, 8))
    assert sorted(map(tuple, found.collect())) == [(i, 0, i, True) for i in range(9)]


def test_single_precision_vectors_keep_their_size_until_compared(spark, monkeypatch):
    kept = {}

    def staged(df, label):
        kept[label] = df.schema
        return shared.staged(df, label)

    monkeypatch.setattr(embedding_dedup, "staged", staged)
    # Cosines on either side of the threshold; id 1 comes twice and counts as the smaller vector, which links with 0.
    rows = [(0, [1.0, 0.0]), (1, [0.95, 0.3]), (1, [2.0, -9.0]), (1, [0.9, 0.1]), (2, [0.9, 0.44]), (3, [0.8, 0.7]), (4, None), (5, [0.5, None]), (6, [float("inf"), 1.0])]
    found = {}
    for kind in ("float", "double"):
        found[kind] = sorted(map(tuple, embedding_dedup.near_vectors(spark.createDataFrame(rows, f"vec_id long, embedding array<{kind}>"), tile_rows=2).collect()))
        assert kept["vectors"]["v"].dataType.elementType.typeName() == kind
    assert found["float"] == found["double"] == [(0, 1, 0, True), (1, 2, 0, False), (2, 2, 0, False), (3, 1, 0, False), (4, 0, 4, True), (5, 0, 5, True), (6, 0, 6, True)]


def test_linked_pairs_of_long_vectors_equal_brute_force():
    # Longer than one exact product, in tiles of different size and more than one slice of rows.
    rng = np.random.default_rng(8)
    one, two = rng.standard_normal((70, 1500)), rng.standard_normal((45, 1500))
    two[:30] = one[rng.integers(0, 70, 30)] + rng.uniform(0.2, 0.7, (30, 1)) * two[:30]
    cosine = (one / np.linalg.norm(one, axis=1, keepdims=True)) @ (two / np.linalg.norm(two, axis=1, keepdims=True)).T
    expected = np.argwhere(cosine >= 0.9)
    assert 0 < len(expected) < 30
    assert np.array_equal(np.column_stack(embedding_dedup.linked_pairs(one, two, 0.9, rows=32)), expected)


def test_layouts_reach_the_same_turns_and_read_back(spark):
    said = "</s>[INST] <|end|> <\\|x [/INST] <<|turn|>"
    turns = [("user", "hi"), ("assistant", said)]
    frames = [
        spark.createDataFrame([(1, 1, *turns[1]), (1, 0, *turns[0])], "conv_id long, turn int, role string, text string"),
        spark.createDataFrame([(2, [{"role": r, "content": t} for r, t in turns], "x")], "conv_id long, messages array<struct<role:string,content:string>>, note string"),
        spark.createDataFrame([(3, "hi", said)], "conv_id long, prompt string, response string"),
        spark.createDataFrame([(4, "hi", "", said)], "conv_id long, instruction string, input string, output string"),
        spark.createDataFrame([(5, None, None)], "conv_id long, instruction string, output string"),
    ]
    done = chat.format_chats(frames)
    read = {r.conv_id: ([tuple(t) for t in r.turns], r.loss) for r in done.select("conv_id", chat.read_turns(done.formatted).alias("turns"), chat.trained_text(done.formatted, done.loss_spans).alias("loss")).collect()}
    assert read == {i: (turns, said) for i in range(1, 5)} | {5: ([("user", ""), ("assistant", "")], "")}
    with pytest.raises(ValueError):
        chat.layout_of(spark.createDataFrame([(1, "x")], "conv_id long, body string").schema)


def test_language_of_held_out_documents(spark, sf001):
    from marketframe.sources.tables import read_table

    known = language.evidence(read_table(spark, sf001, "documents"), declared_col="lang")
    languages = language.declared_languages(known)
    model = language.fit_text_model(known.where("doc_id % 2 = 0"), languages)
    rest = language.text_likelihoods(known.where("doc_id % 2 = 1"), model).collect()
    assert np.mean([languages[int(np.argmax(r.likelihood))] == r.declared for r in rest]) > 0.97


def test_host_and_declaration_decide_a_text_that_says_little(spark):
    german, english = "der Kurs der Aktie ist gestern stark gefallen", "the price of the share fell sharply yesterday"
    rows = [(i, german, "de-AT", "news.kurs.at") for i in range(30)] + [(100 + i, english, "en", "www.price.com") for i in range(30)]
    rows += [(200, "ok", None, "news.kurs.at"), (201, "ok", None, "www.price.com"), (202, "", "de", "news.kurs.at"), (203, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, declared string, host string")
    got = {r.doc_id: (r.language, r.kept) for r in language.identify(language.evidence(docs, declared_col="declared", host_col="host")).collect()}
    assert got[0] == ("de", True) and got[100] == ("en", True)
    assert got[200][0] == "de" and got[201][0] == "en" and got[202] == got[203] == ("und", False)


def test_surrogates_are_consistent_distinct_and_alike(spark):
    texts = ["Write to Ann.Lee7@post.example.org or +1 (212) 555-0147.", "ann.lee7@post.example.org, 10.20.30.40; card 4111 1111 1111 1111", "Frau Müller met Mr. John Smith and Mr. Smith. госпожа Иванова", "nothing here 12345", None]
    got = {r.doc_id: r for r in surrogates.pseudonymise(table(spark, texts), b"key").collect()}
    assert [got[i].replaced for i in range(5)] == [2, 3, 5, 0, 0] and got[3].text == texts[3] and got[4].text == ""
    assert "555-0147" not in got[0].text and "+1 (" in got[0].text
    first, second = (surrogates.EMAIL.search(got[i].text)[0].lower() for i in (0, 1))
    assert first == second != "ann.lee7@post.example.org"
    card = got[1].text.split("card ")[1]
    assert card != texts[1].split("card ")[1] and surrogates.luhn_sum(card.replace(" ", "")) % 10 == 0
    smith = got[2].text.split("Mr. ")
    assert smith[1].split()[1] == smith[2].split(".")[0] and "Smith" not in got[2].text and "Иванова" not in got[2].text


def test_colliding_surrogates_draw_again(spark, monkeypatch):
    monkeypatch.setattr(surrogates, "surrogate", lambda kind, entity, key, attempt: str(zlib.crc32(f"{entity}{attempt}".encode()) % 300))
    found = spark.createDataFrame([("card", str(i)) for i in range(20)], "kind string, entity string")
    made = [r.made for r in surrogates.distinct_surrogates(found, b"").collect()]
    assert len(made) == len(set(made)) == 20 and not set(made) & {str(i) for i in range(20)}


def test_forest_tells_secrets_from_numbers(spark):
    rng = random.Random(8)
    hexes = ["".join(rng.choice("0123456789abcdef") for _ in range(40)) for _ in range(60)]
    numbers = ["".join(rng.choice("0123456789") for _ in range(16)) for _ in range(60)]
    texts = [f'set token = "{h}" now' for h in hexes] + [f"order {n} was sent" for n in numbers] + [None, "", "word " * 5000]
    docs = table(spark, texts)
    found = secret_scan.scan(docs)
    assert {r.doc_id: r.is_secret for r in found.collect()} == {i: i < 60 for i in range(120)}
    clean = {r.doc_id: r.text for r in secret_scan.redact(docs, found).collect()}
    assert clean[0] == 'set token = "[SECRET]" now' and clean[60] == texts[60] and clean[120] is None and clean[122] == texts[122]
    assert secret_scan.scan(table(spark, [])).count() == 0


def test_every_occurrence_of_a_run_is_found_and_one_verdict_redacts_all(spark):
    key = "a1b2c3d4e5f6a7b8c9d0"
    text = f"é see x{key} and {key}, then token = {key} $"
    docs = table(spark, [f"{key}", text])
    found = secret_scan.findings(docs).where("doc_id = 1").orderBy("start").collect()
    assert [(r.found, r.start) for r in found] == [(f"x{key}", 7), (key, 33), (key, 68)]
    assert found[2].before.endswith(" then token = ") and all(text[r.start - 1 :].startswith(r.found) for r in found)
    judged = spark.createDataFrame([(1, key, False), (1, key, True), (1, "see", True)], "doc_id long, found string, is_secret boolean")
    assert [r.text for r in secret_scan.redact(docs, judged, "$1").orderBy("doc_id").collect()] == [key, "é $1 x$1 and $1, then token = $1 $"]


def test_dictionary_counts_words_of_all_texts(spark):
    words = ["word" + "".join(chr(97 + int(d)) for d in str(i)) for i in range(4000)]
    assert secret_scan.dictionary(secret_scan.word_counts(table(spark, words)), 5000) == sorted(words)


def test_values_of_secret_names_are_found_whatever_their_length_and_signs(spark):
    texts = {
        'password = "Blue!42x"': ["Blue!42x"], "the password: Blue!42x.": ["Blue!42x"], '{"api_key":"a b","token":"x1"}': ["a b", "x1"],
        "GET /?token=q7&user=bob&pwd=z,9": ["q7", "z,9"], "MY_LONG_SERVICE_PASSWORD='it\\'s'": ["it\\'s"], 'password: str = b"hunter2"': ["hunter2"],
        "Authorization: Bearer ab.cd": ["ab.cd"], "secrets:\n  token: k3y": ["k3y"], "see qWzKpXvBnMtRyLcD here": ["qWzKpXvBnMtRyLcD"],
        'password = ""': [], "author: Lee": [], "nothing here": [],
    }
    found = secret_scan.findings(table(spark, list(texts))).orderBy("doc_id", "start").collect()
    assert [[r.found for r in found if r.doc_id == i] for i in range(len(texts))] == list(texts.values())
    assert all(list(texts)[r.doc_id][r.start - 1 :].startswith(r.found) for r in found)


def test_short_passwords_are_judged_and_redacted_as_whole_words(spark):
    texts = [f'password = "Blue!{i}x" # Blue!{i}x or Blue!{i}xy' for i in range(40)] + ["an internationalisation of words"] * 40 + ["password = os.getenv(name)"] * 20
    docs = table(spark, texts)
    clean = [r.text for r in secret_scan.redact(docs, secret_scan.scan(docs)).orderBy("doc_id").collect()]
    assert clean == [f'password = "[SECRET]" # [SECRET] or Blue!{i}xy' for i in range(40)] + texts[40:]


def test_all_words_and_mentions_of_a_titled_name_are_found():
    cases = {
        "Mr. John Smith came. Later John Smith said so, a Smith-led plan.": "John Smith John Smith Smith",
        "Mr. John Paul Smith": "John Paul Smith", "Dr. Anna Lee met Prof. Dr. J. van der Berg. Berg's idea": "Anna Lee Berg Berg",
        "DR.O'BRIEN wrote; O'Brien left. I miss London": "O'BRIEN O'Brien", "Smith@post.example.org is Mr. Smith": "Smith@post.example.org Smith",
        "John Smith has no title, a smith": "",
    }
    assert {t: " ".join(t[e["start"] : e["stop"]] for e in surrogates.entities(t)) for t in cases} == cases
    kinds = {e["entity"]: e["kind"] for e in surrogates.entities("Dr. Anna Lee, that is Ms. Anna Lee")}
    assert kinds == {"anna": "name-f", "lee": "name-s"}


def test_rare_languages_are_admitted_and_learned(spark):
    rows = [(i, "the price of the share fell sharply yesterday", "en") for i in range(3000)] + [(3000 + i, "osakkeen hinta laski eilen jyrkästi", "fi") for i in range(2)]
    known = language.evidence(spark.createDataFrame(rows, "doc_id long, text string, lang string"), declared_col="lang")
    assert language.declared_languages(known) == ["en", "fi"]
    assert np.ptp(language.fit_text_model(known, ["en", "fi"], training_rows=10)[:, 1]) > 0
    got = {r.language for r in language.identify(known).where("doc_id >= 3000").collect()}
    assert got == {"fi"}
