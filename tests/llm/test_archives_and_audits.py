"""The filter audit, vector codes and web archives against brute force and exact round trips, on small tables with odd rows."""

from __future__ import annotations

import base64
import hashlib
import math
import os
import random
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from coverline.llm import filter_audit, vector_codes, warc
from coverline.llm.common import attach_to_groups


def test_groups_reach_all_their_rows(spark):
    rows = spark.createDataFrame([(i, None if i % 7 == 0 else f"k{i % 5 if i % 2 else i}") for i in range(3000)], "id long, key string")
    groups = rows.groupBy("key").agg(F.count("*").alias("n"), F.max("id").alias("last"))
    got = attach_to_groups(rows, groups.where("key IS NULL OR key != 'k3'"), "key", "n", 3000).collect()
    last = {r.key: r.last for r in groups.collect()} | {"k3": None}
    assert sorted(r.id for r in got) == list(range(3000)) and all(r.last == last[r.key] for r in got)


def test_positional_popcount():
    words = np.random.default_rng(1).integers(0, 2**32, 1000, dtype=np.uint32)
    for n in (0, 1, 2, 3, 5, 1000):
        assert filter_audit.positional_popcount(words[:n]).tolist() == [int((words[:n] >> b & 1).sum()) for b in range(32)]


def _fails(text: str, i: int, first: int) -> set[str]:
    words = text.encode().split()
    checks = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text),
              "D": any(c in "#$%&*|" for c in text), "E": i > first}
    return {name for name, failed in checks.items() if failed}


def test_filter_audit_matches_brute_force(spark):
    rng = random.Random(4)
    texts = [None, "", "é漢😀", "A", " \n", "x " * 5000]
    for _ in range(120):
        pool = [f"w{k}" for k in range(rng.choice([40, 400]))] + rng.choice([[], ["#"], ["ABC"]])
        texts.append(" ".join(rng.choices(pool, k=rng.choice([50, 300]))))
    texts += rng.choices(texts, k=60)
    rows = [(i, t, rng.choice(["a", "b", None, ""]), "z", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, part string, word int").repartition(5)
    marks = {i: (rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(150)}
    labels = spark.createDataFrame([(i, *m) for i, m in marks.items()] + [(None, 1, 1)], "doc_id long, quality int, toxic int")
    got = {(r.part, r.filter_order, r.step): r for r in filter_audit.audit_filters(docs, labels).collect()}

    first: dict[str, int] = {}
    for i, text, *_ in rows:
        first.setdefault(text or "", i)
    fails = [(part or "", marks.get(i, (0, 0)), _fails(text or "", i, first[text or ""])) for i, text, part, *_ in rows]
    parts = {part for part, _, _ in fails}
    assert len(got) == 600 * len(parts)
    removed_in_all = dict.fromkeys(((p, f) for p in parts for f in "ABCDE"), 0)
    for part in parts:
        for order in permutations("ABCDE"):
            left = [(m, f) for p, m, f in fails if p == part]
            for step, name in enumerate(order, 1):
                gone = [(m, f) for m, f in left if name in f]
                left = [(m, f) for m, f in left if name not in f]
                row = got[part, "".join(order), step]
                failing = [f for p, _, f in fails if p == part and name in f]
                removed_in_all[part, name] += len(gone)
                assert (row.kept, row.removed, row.redundant, row.unique_fails, row.good_lost, row.toxic_lost) == (
                    len(left), len(gone), len(failing) - len(gone), failing.count({name}), sum(m[0] == 1 for m, _ in gone), sum(m[1] == 1 for m, _ in gone))
    assert all(r.shapley == removed_in_all[r.part, r.filter_order[r.step - 1]] for r in got.values())
    assert filter_audit.audit_filters(docs.limit(0), labels).count() == 0


def test_repeated_rows_pass_the_copy_filter_once(spark):
    docs = spark.createDataFrame([(5, "same", "s"), (5, "same", "s"), (None, "same", "s")], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    row = filter_audit.audit_filters(docs, labels).where("filter_order = 'EABCD' AND step = 1").first()
    assert (row.kept, row.removed) == (1, 2)


def test_nearest_entry_equals_a_full_search():
    rng = np.random.default_rng(2)
    for scale in (3, 1000, 10**7):
        entries = rng.integers(-scale, scale, (16, 8))
        entries[9] = entries[4]
        points = np.concatenate([rng.integers(-scale, scale, (500, 8)), entries, rng.integers(-3 * scale, 3 * scale, (50, 8))])
        distance = ((points[:, None] - entries[None]) ** 2).sum(2)
        code, best = vector_codes.Codebook(entries).nearest(points)
        assert code.tolist() == distance.argmin(1).tolist() and best.tolist() == distance.min(1).tolist()


def test_vector_codes_match_a_plain_loop(spark):
    rng = random.Random(6)
    vectors = {i: [rng.gauss(0, 1) for _ in range(16)] for i in range(300)}
    vectors |= {k: vectors[3] for k in range(300, 340)}
    odd = [(900, None), (901, []), (902, [None] * 16), (903, [float("nan")] * 16), (904, [float("inf")] + [0.0] * 15), (905, [1.0] * 8)]
    rows = spark.createDataFrame([(i, v, 1) for i, v in [*vectors.items(), *odd]], "vec_id long, v array<double>, error int").repartition(4)
    codes, books = vector_codes.compress_vectors(vector_codes.whole_vectors(rows, "v", 8, []), rounds=6)
    whole = {i: [math.floor(4096 * x) for x in v] for i, v in vectors.items()}
    want = [[whole[i][2 * p : 2 * p + 2] for i in range(16)] for p in range(8)]

    def nearest(p, v):
        return min((sum((a - b) ** 2 for a, b in zip(v[2 * p : 2 * p + 2], e)), k) for k, e in enumerate(want[p]))

    for _ in range(6):
        for p in range(8):
            groups: dict[int, list] = {}
            for v in whole.values():
                groups.setdefault(nearest(p, v)[1], []).append(v[2 * p : 2 * p + 2])
            for k, members in groups.items():
                want[p][k] = [sum(column) // len(members) for column in zip(*members)]
    assert books.tolist() == want
    found = {r.vec_id: (r.codes, r.error) for r in codes.collect()}
    assert found == {i: ([nearest(p, v)[1] for p in range(8)], sum(nearest(p, v)[0] for p in range(8))) for i, v in whole.items()}
    none, _ = vector_codes.compress_vectors(vector_codes.whole_vectors(rows.limit(0), "v", 8, []))
    assert none.count() == 0


@pytest.mark.parametrize("page", [0, 1, 2**62, 2**63 - 1, -1, -(2**63), None])
def test_record_ids_hold_the_page_id(page):
    assert warc.page_of(warc.record_id(page)) == page


def test_archives_give_back_every_page(spark, tmp_path):
    html = ["<p>" + "é漢😀\r\n\r\nWARC/1.1\r\n" * k for k in range(40)] + [None, "", "same", "same", "<p>", "x" * 300_000]
    rows = [(k * 3 - 20, f"http://made.up/ü {k}\r\nX: 1", h, 5) for k, h in enumerate(html)] + [(None, None, "same", 5), (25, "http://made.up/", "again", 5), (25, "http://made.up/", "again", 5)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, shard int")
    first: dict[str, int] = {}
    for i, _, text, _ in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        first.setdefault(text or "", i)
    folders = [str(tmp_path / name) for name in ("one", "two")]
    for folder, spread in zip(folders, (3, 7)):
        warc.write_archives(pages.repartition(spread), folder, shard_bytes=100_000, file_bytes=500)
    got = warc.read_archives(spark, folders[0]).collect()
    want = []
    for i, _, text, _ in rows:
        data = (text or "").encode()
        target = first[text or ""] if i is not None and i > first[text or ""] else None
        want.append((i, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), target, None if target is not None else data))
    assert sorted(map(str, want)) == sorted(str((r.page_id, r.payload_bytes, r.payload_digest, r.refers_to, None if r.payload is None else bytes(r.payload))) for r in got)
    files = [{name: open(os.path.join(folder, name), "rb").read() for name in os.listdir(folder) if not name.startswith(".")} for folder in folders]
    assert files[0] == files[1] and len(files[0]) > 5 and not any(name.startswith("_") for name in files[0])


def test_small_payloads_are_kept_whole_and_no_pages_give_no_records(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "abc"), (2, "u", "abc"), (3, "u", "abcd"), (4, "u", "abcd")], "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "a"), min_bytes=4)
    assert {r.page_id: r.refers_to for r in warc.read_archives(spark, str(tmp_path / "a")).collect()} == {1: None, 2: None, 3: None, 4: 3}
    warc.write_archives(pages.limit(0), str(tmp_path / "b"))
    assert warc.read_archives(spark, str(tmp_path / "b")).count() == 0


def test_a_changed_payload_is_noticed(spark, tmp_path):
    archive = warc.page_record(1, "u", b"abc", None, "2020-01-01T00:00:00Z")
    import gzip

    folder = tmp_path / "bad"
    folder.mkdir()
    (folder / "a.warc.gz").write_bytes(gzip.compress(gzip.decompress(archive).replace(b"abc", b"abd")))  # corrupted for the test
    (folder / "manifest.json").write_text('{"files": [{"file": "a.warc.gz"}]}')
    with pytest.raises(Exception, match="match its digest"):
        warc.read_archives(spark, str(folder)).collect()
