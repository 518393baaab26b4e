"""Every text operator on small tables with odd rows, against brute force, an exact round trip or held-out rows.

All texts, addresses, numbers and keys here are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import os
import random
import time

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from coverline.llm import decontamination, fingerprints, near_duplicates, personal_data, pieces, quality_model, repeated_text, secret_scan, shards, toxicity

WORDS = [a + b for a in ("ba", "co", "di", "fu", "ga", "he", "ki", "lo", "mu", "ne") for b in ("ran", "sel", "tis", "vor", "wun", "zem", "pal", "qui")]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, spans string"


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def table(spark, texts):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, None, "s", None, 0.5, "x") for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    """NULL and empty texts, blanks, exact copies, a repeated row, a NULL id, a very long text and unusual characters."""
    texts = [(1, prose(1, 80)), (2, prose(1, 80)), (3, None), (4, ""), (5, " \n\t "), (6, prose(6, 1)), (6, prose(6, 1)), (None, prose(7, 40)),
             (8, prose(8, 30_000)), (9, "é漢字😀 ▁x  \x00 ﬁ"), (10, prose(1, 80) + " " + prose(10, 3))]
    return table(spark, texts)


def test_near_duplicates_match_brute_force(spark, odd):
    rng, texts = random.Random(3), []
    for k in range(60):
        words = prose(100 + k // 4, 60).split()
        for _ in range(rng.randint(0, 5)):
            words[rng.randrange(60)] = rng.choice(WORDS)
        texts.append((20 + k, " ".join(words)))
    docs = odd.unionByName(table(spark, texts))
    rows = [(r.doc_id, set(near_duplicates.shingle_set(r.text, 2).tolist())) for r in docs.collect()]
    root = {i: i for i, _ in rows if i is not None}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in rows:
        for j, b in rows:
            if None not in (i, j) and a and b and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    got = near_duplicates.near_duplicate_groups(docs, 2).collect()
    assert len(got) == len(rows)
    assert all(r.component_id == (None if r.doc_id is None else find(r.doc_id)) for r in got)
    kept = near_duplicates.keep_one_of_each(docs, 2)
    assert kept.columns == docs.columns and sorted(map(str, (r.doc_id for r in kept.collect()))) == sorted({str(r.doc_id) for r in got if r.kept})


def test_common_elements_are_counted_for_all_pairs():
    rng = np.random.default_rng(3)
    sets = [np.unique(np.concatenate([rng.integers(0, 50, 30), rng.integers(0, 10**9, 20), rng.integers(0, 400, 20)])) for _ in range(90)] + [np.empty(0, int)]
    want = [[len(np.intersect1d(a, b)) for b in sets] for a in sets]
    got = near_duplicates.common_counts(sets)
    assert all(got[i, j] == want[i][j] for i in range(91) for j in range(91) if i != j)


@pytest.mark.parametrize("n", [1000, 4000])
def test_rows_grow_with_the_copies_and_not_with_their_pairs(n):
    """Copies just under 80% similar to each other, all in one band key."""
    sets = [np.unique(np.concatenate([np.arange(90), np.random.default_rng(k).integers(10**6, 10**9, 12)])) for k in range(n)]
    links = near_duplicates.joining_links(np.arange(n), np.arange(n), sets, 78)
    assert len(links) == n - 1 and near_duplicates.joining_links(np.arange(n), np.arange(n), sets, 80) == []


@pytest.mark.parametrize("chunk", [near_duplicates.CHUNK, 40])
def test_edited_copies_join_through_an_original_with_a_middle_id(spark, monkeypatch, chunk):
    """Each of 1,000 copies reaches 80% with the original, but hardly any with each other: they are edited in different places."""
    monkeypatch.setattr(near_duplicates, "CHUNK", chunk)
    original = [f"w{k}" for k in range(300)]
    texts = [(500, " ".join(original))]
    for k in [*range(500), *range(501, 1001)]:
        words = list(original)
        for place in random.Random(k).sample(range(5, 295, 10), 6):
            words[place] = f"edit{k}"
        texts.append((k, " ".join(words)))
    got = near_duplicates.near_duplicate_groups(table(spark, texts)).collect()
    assert len(got) == 1001 and {r.component_id for r in got} == {0}


def test_no_documents(spark, odd):
    none = odd.limit(0)
    assert near_duplicates.near_duplicate_groups(none).count() == 0
    assert repeated_text.remove_repeats(none).count() == 0
    assert shards.shuffle_into_shards(none, 4).count() == 0
    assert personal_data.find_personal_data(none, "found", "strict").count() == 0
    assert secret_scan.find_secrets(none).count() == 0
    assert fingerprints.compare_with_edits(none).count() == 0


def test_short_benchmark_items_need_more_than_a_common_phrase(spark):
    docs = table(spark, [(1, "they said what is the matter here"), (2, "ask what is the capital of france now"), (3, "big capital of france today"), (5, "what is the " * 9),
                         (4, "so what was the capital of france now")])
    benchmark = spark.createDataFrame([(7, "what is the capital of france"), (8, "is the matter so")], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.contaminated_passages(docs, benchmark).collect()}
    assert got == {(2, 7), (4, 7)}


@pytest.mark.parametrize("crowd", [repeated_text.CROWD, 1])
def test_repeated_strings_match_brute_force(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeated_text, "CROWD", crowd)
    shared = prose(50, 60)
    texts = {1: prose(1, 50) + shared + prose(2, 20), 2: shared, 3: "x" + shared[3:330] + prose(3, 60), 4: "ab" * 300, 5: "é" * 150, 6: "é" * 101 + prose(4, 9), 7: "", 8: prose(1, 50)}
    texts |= {20 + k: prose(60 + k, k) + shared[k % 5 : 300 - k % 7] + prose(90 + k, 9 + k % 3) for k in range(30)}
    data = {i: t.encode() for i, t in texts.items()}
    seen: dict[bytes, int] = {}
    for d in data.values():
        for k in range(len(d) - 199):
            seen[d[k : k + 200]] = seen.get(d[k : k + 200], 0) + 1
    got = {r.doc_id: r for r in repeated_text.remove_repeats(table(spark, [*texts.items(), (9, None)])).collect()}
    for i, d in data.items():
        gone = np.zeros(len(d), bool)
        for k in range(len(d) - 199):
            gone[k : k + 200] |= seen[d[k : k + 200]] > 1
        left = bytes(np.frombuffer(d, np.uint8)[~gone])
        assert (got[i].n_removed, got[i].kept_sha256) == (gone.sum(), hashlib.sha256(left).hexdigest())
    assert got[9].n_bytes == 0


def test_trie_order_sorts_and_measures_common_prefixes():
    strings = [bytes(random.Random(k).choices(b"ab", k=k % 9)) for k in range(200)]
    order, shared = repeated_text.trie_order(strings)
    assert [strings[k] for k in order] == sorted(strings)
    pairs = list(zip(order, order[1:]))
    assert shared[1:] == [len(os.path.commonprefix([strings[a], strings[b]])) for a, b in pairs]


def test_encoding_equals_the_library(spark, odd):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    for r in pieces.encode_texts(odd, model).collect():
        assert r.ids == library.encode(r.text or "") and r.decoded == library.decode(r.ids or [])
    encoder = pieces.PieceEncoder(model)
    encoder.encode([r.text or "" for r in odd.collect()])
    assert encoder.corrected == 0


def test_long_stretches_without_spaces_equal_the_library():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        encoder = pieces.PieceEncoder(file.read())
    rng = random.Random(2)
    texts = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=300_000)), "的一是不了人我在有他这中大来上国" * 900, base64.b64encode(rng.randbytes(30_000)).decode(),
             "a" * 5000, "é漢😀x" * 400, "".join(rng.choices(WORDS, k=199)), "é" * 999 + " " + "ab" * 500]
    began = time.perf_counter()
    ids, ends = encoder.encode(texts)
    assert [ids[a:b].tolist() for a, b in zip(ends, ends[1:])] == [encoder.library.encode(t) for t in texts]
    assert encoder.corrected == 0 and time.perf_counter() - began < 60


def test_shards_hold_every_row_once(spark, odd):
    rows = shards.shuffle_into_shards(odd, 4).collect()
    assert sorted(map(str, (r.doc_id for r in rows))) == sorted(str(r.doc_id) for r in odd.collect())
    slots = [sorted(r.slot for r in rows if r.shard == k) for k in range(4)]
    assert all(s == list(range(len(s))) for s in slots) and {len(s) for s in slots} <= {2, 3}
    assert rows == shards.shuffle_into_shards(odd, 4).collect()
    named_alike = shards.shuffle_into_shards(odd.withColumnsRenamed({"lang": "shard", "source": "slot"}), 4)
    assert sorted(named_alike.columns) == sorted([*odd.drop("lang", "source").columns, "shard", "slot"]) and {r.shard for r in named_alike.collect()} == {0, 1, 2, 3}


def test_fingerprints_recover_the_differing_passages(odd):
    a = fingerprints.passages([prose(1, 400), "", prose(2, 50)])
    b = fingerprints.passages([prose(1, 300) + prose(5, 100), prose(4, 90), prose(2, 50)])
    pair, digest = fingerprints.differing(a, b)
    for k in range(3):
        assert set(digest[pair == k]) == set(a.digest[a.owner == k]) ^ set(b.digest[b.owner == k])
    got = fingerprints.compare_with_edits(odd).collect()
    assert len(got) == 11
    one, two = (next(r for r in got if r.doc_id == i) for i in (1, 2))
    assert one.fingerprint == two.fingerprint and two.near_next == 1.0


@pytest.mark.parametrize("first_cuts", [fingerprints.FIRST_CUTS, 5])
def test_small_groups_give_the_same_comparisons(spark, odd, monkeypatch, first_cuts):
    docs = odd.where("doc_id != 8").unionByName(table(spark, [(k * k, prose(k, 8)) for k in range(20, 320)])).repartition(5)
    whole = fingerprints.compare_with_edits(docs).collect()
    monkeypatch.setattr(fingerprints, "GROUP_BYTES", 400)
    monkeypatch.setattr(fingerprints, "FIRST_CUTS", first_cuts)
    sizes = [r["count"] for r in fingerprints._with_next(docs).where("NOT lent").groupBy("part").count().collect()]
    assert len(sizes) > 20 and max(sizes) < 30 and sum(sizes) == len(whole)
    assert sorted(map(str, fingerprints.compare_with_edits(docs).collect())) == sorted(map(str, whole))


def test_edited_benchmark_items_are_found_and_others_left_alone(spark):
    item = prose(900, 40)
    words = item.split()
    edited = " ".join(w if k % 6 else "other" for k, w in enumerate(words))
    docs = table(spark, [(1, prose(1, 90) + " " + item + " " + prose(2, 90)), (2, prose(3, 50) + ", " + edited.upper() + "."), (3, prose(4, 200)), (4, None), (5, "")])
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, ""), (7, item)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r for r in decontamination.contaminated_passages(docs, benchmark).collect()}
    assert set(got) == {(1, 7), (2, 7)} and got[1, 7].score == 1.0 and (got[1, 7].start_word, got[1, 7].end_word) == (90, 130)
    clean = decontamination.drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns and {r.doc_id for r in clean.collect()} == {3, 4, 5}


def test_items_with_every_third_word_replaced_are_found(spark):
    items = [(k, prose(2000 + k, 40)) for k in range(60)]
    edited = [(k, prose(k, 50) + " " + " ".join(w if j % 3 != k % 3 else f"other{j}" for j, w in enumerate(text.split())) + " " + prose(k + 1, 50)) for k, text in items]
    docs = table(spark, [*edited, *((100 + k, prose(5000 + k, 300)) for k in range(60))])
    variants = [(0, items[0][1] + " and more"), (1, None)]
    got = [(r.doc_id, r.item_id) for r in decontamination.contaminated_passages(docs, spark.createDataFrame([*items, *variants], "item_id long, text string")).collect()]
    assert len(got) == len(set(got)) and all(i == k for i, k in got) and len(got) >= 54


def test_personal_data_is_found_and_redacted(spark, odd):
    text = "é a.b@x.org, 10.0.0.1 or 300.1.1.1; +1 (555) 555-0100, 4111 1111 1111 1111 and 4111111111111112"
    docs = odd.unionByName(table(spark, [(30, text)]))
    got = {r.doc_id: r for r in personal_data.find_personal_data(docs, "found", "strict").collect()}
    assert [text[s.start : s.end] for s in got[30].strict] == ["a.b@x.org", "10.0.0.1", "4111 1111 1111 1111", "+1 (555) 555-0100"]
    assert got[3].found == [] and got[8].strict == []
    redacted = personal_data.redact(docs)
    assert redacted.columns == docs.columns and redacted.count() == docs.count()
    assert redacted.where("doc_id = 30").first().text.startswith("é [email], [ip] or 300.1.1.1; [phone], [card] and ")


def test_phone_numbers_written_in_pairs_of_digits(spark):
    text = "call +33 6 12 34 56 78 now"  # made up for the test
    docs = table(spark, [(1, text)])
    assert [text[s.start : s.end] for s in personal_data.find_personal_data(docs, "found", "strict").first().strict] == ["+33 6 12 34 56 78"]
    assert personal_data.redact(docs).first().text == "call [phone] now"


def test_common_national_numbers_and_spelled_out_addresses_are_found(spark):
    """All names and numbers are made up for the test."""
    rng, texts, wanted = random.Random(8), [], {}
    for k in range(200):
        number = f"{rng.randrange(200, 999)}-555-{rng.randrange(1000, 9999)}"
        address = f"{rng.choice(WORDS)} (at) {rng.choice(WORDS)} (dot) org"
        lead, found = [("call", [address, number]), ("then", [address, number]), ("order", [address])][k % 3]
        texts.append((k, f"{prose(k, 9)}, {address}, {prose(k + 1, 9)} {lead} {number} {prose(k, 5)} x@y.org, meet at noon. Then"))
        wanted[k] = sorted([*found, "x@y.org"])
    got = personal_data.find_personal_data(table(spark, texts), "found", "strict").collect()
    assert {r.doc_id: sorted(r.text[s.start : s.end] for s in r.found) for r in got} == wanted


def test_secrets_are_known_by_their_form(spark):
    """Keys and placeholders are made up for the test."""
    rng = random.Random(5)
    key = lambda alphabet, k: "".join(rng.choices(alphabet, k=k))
    hexadecimal, mixed = "0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    texts = [(k, f'{prose(k, 20)} token = "{key(hexadecimal, 40)}" {"".join(rng.choices(WORDS, k=5))} {rng.randrange(10**17, 10**18)}') for k in range(60)]
    secrets = [f"use {key(mixed, 36)} to log in", f"https://me:{key(mixed, 36)}@made.up/", f"see {key(hexadecimal, 40)} there", f'secret: "{key(mixed, 32)}"']
    harmless = ['token = "your-token-goes-here"', 'api_key = "xxxx-xxxx-xxxx-xxxx-xxxx"', 'password = "src/main/resources/app"', f"commit {key(hexadecimal, 40)}",
                "bacobacobacoran-baran-coran", "see /fusel/gasel/hesel/kisel for it"]
    words = " your token goes here main resources app src" * 3
    docs = table(spark, [*texts, *((100 + k, t) for k, t in enumerate(secrets)), *((200 + k, t) for k, t in enumerate(harmless)), (90, words), (91, None), (92, "")])
    got = {r.doc_id: r.value for r in secret_scan.find_secrets(docs).collect()}
    assert set(got) == {*range(60), *range(100, 104)} and all(len(v) >= 32 for v in got.values())


def test_labelled_findings_decide_what_a_secret_is(spark):
    """Half of the findings are held out; here ids with a prefix are false alarms, which no name around them tells."""
    rng = random.Random(9)
    texts = [(k, f"id {'usr' if k % 2 else ''}{''.join(rng.choices('0123456789' if k % 2 else 'abcdef0123456789', k=30))} end") for k in range(200)]
    docs = table(spark, texts)
    findings = secret_scan.candidates(docs.where("doc_id < 100")).select("doc_id", "start", "end", (F.col("doc_id") % 2 == 0).cast("int").alias("label"))
    got = [r.doc_id for r in secret_scan.find_secrets(docs, findings).collect() if r.doc_id >= 100]
    right = sum(i % 2 == 0 for i in got)
    assert right / len(got) > 0.95 and right / 50 > 0.95


@pytest.mark.parametrize("operator,label", [(toxicity, "toxic"), (quality_model, "quality")])
def test_classifiers_on_held_out_rows(spark, odd, operator, label):
    bad = lambda k: f"{prose(k, 30)} you idiot {prose(k + 1, 9)}" if label == "toxic" else "### $$$ !! " * 12
    texts = [(k, bad(k) if k % 3 == 0 else prose(k, 60)) for k in range(20, 320)]
    labels = spark.createDataFrame([(i, int((i % 3 == 0) == (label == "toxic"))) for i, _ in texts] + [(None, 1), (5, None)], f"doc_id long, {label} int")
    docs = odd.unionByName(table(spark, texts))
    model = operator.train(docs, labels, F.col("doc_id") % 4 != 0)
    got = operator.score(docs, model, "fresh").collect()
    assert len(got) == docs.count() and all(0 <= r.fresh <= 1 for r in got)
    held_out = [r for r in got if r.doc_id and r.doc_id >= 20 and r.doc_id % 4 == 0]
    assert all((r.fresh >= 0.3) == ((r.doc_id % 3 == 0) == (label == "toxic")) for r in held_out)
    untrained = operator.score(docs, operator.train(docs, labels.limit(0), F.lit(True)), "fresh")
    assert untrained.select("fresh").distinct().count() == 1


def test_every_proposal_counts_for_the_judge(spark, monkeypatch):
    """Made-up numbers, more than any fixed sample would hold."""
    kept = []
    monkeypatch.setattr(personal_data, "stored", lambda df, name, store=personal_data.stored: kept.append(store(df, name)) or kept[-1])
    calls = spark.range(30_000).selectExpr(
        "3 AS kind", "0 AS start", "12 AS end", "false AS strict", "false AS taken", "concat('555-010-', lpad(id % 10000, 4, '0')) AS value",
        "concat(if(id % 3 = 0, 'order ', 'call '), id, if(id % 3 = 0, ' id ', ' ')) AS before", "'' AS after", "false AS inside", "false AS touches")
    judge = personal_data.train_judge(calls)
    assert kept[0].selectExpr("sum(n)").first()[0] == 30_000 and kept[0].count() < 100
    assert judge.thresholds.keys() == {3}


def test_thresholds_come_from_all_proposals(spark):
    """Made-up numbers, without those that one fixed quarter by hash would hold."""
    calls = spark.range(400).selectExpr(
        "3 AS kind", "0 AS start", "12 AS end", "false AS strict", "false AS taken", "concat('555-010-', lpad(id, 4, '0')) AS value",
        "if(id % 3 = 0, 'order ', 'call ') AS before", "'' AS after", "false AS inside", "false AS touches")
    some = calls.where("pmod(xxhash64(value, before, after, start), 4) != 0")
    assert personal_data.train_judge(some).thresholds.keys() == {3}
    assert personal_data.train_judge(some.limit(2)).thresholds.keys() <= {3}
