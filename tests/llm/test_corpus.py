"""Corpus operations against brute force and exact round trips. All texts, numbers and addresses are made up for the tests."""

import base64
import gzip
import hashlib
import os
import random
import re

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from fleetlife.llm import (bpe, chat, components, decontaminate, exact_dedup, hashing, language_id, licenses, personal_data, queries,
                           simhash, url_lists, warc)

SCHEMA = "doc_id long, text string, lang string, keep_id long, fingerprint string, _key string"
LONG = "word salad " * 20_000
TEXTS = [None, "", "  \n", "a b", "a  b", "ab ", "Ab", "été à Noël, c'est ça", LONG, LONG, "x" * 5000, "one two three four five six", "ONE two three four five six"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, None, -1, "f", "k") for i, t in enumerate(TEXTS)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(docs):
    return docs.limit(0)


def by_id(frame, key="doc_id"):
    return {r[key]: r for r in frame.collect()}


def test_exact_duplicates(docs, none):
    plain = [re.sub("[\x20\x09-\x0d]", "", t or "") for t in TEXTS]
    got = by_id(exact_dedup.exact_duplicates(docs))
    assert len(got) == len(TEXTS)
    for i, p in enumerate(plain):
        same = [j for j, q in enumerate(plain) if q == p]
        keep = min(same, key=lambda j: (-len(TEXTS[j] or ""), j))
        assert (got[i].keep_id, got[i].group_size, got[i].kept) == (keep, len(same), keep == i)
    # Few slots make nearly every text a candidate; the result is the same.
    assert by_id(exact_dedup.exact_duplicates(docs, slots=2)) == got
    assert exact_dedup.exact_duplicates(none).count() == 0


def test_rows_with_shared_or_missing_ids_are_told_apart(spark, tmp_path):
    leak = " ".join(f"leaked{i}" for i in range(20))
    other = " ".join(f"other{i}" for i in range(30))
    near = "many words that are the same in both of these texts " * 40
    rows = [(1, "sent twice"), (1, "sent twice"), (None, "no id"), (None, "no id"), (2, "a copy"), (3, "a  copy"), (3, other),
            (None, leak), (4, near), (4, near + "Same"), (None, near + "texts")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert exact_dedup.exact_duplicates(frame).where("kept").count() == len({t.replace(" ", "") for _, t in rows})
    for stage in (corpus_pipeline.distinct_texts, corpus_pipeline.distinct_contents, corpus_pipeline.clean_of_benchmarks):
        frame = stage(spark, frame, str(tmp_path))
        assert frame.columns == ["doc_id", "text"]
    left = [(r.doc_id, r.text[:10]) for r in frame.collect()]
    assert sorted(left, key=str) == sorted([(1, "sent twice"), (None, "no id"), (3, "a  copy"), (3, other[:10]), (4, near[:10])], key=str)


def test_tokens_equal_the_published_encoder_and_decode(docs, none):
    ranks = {base64.b64decode(a): int(b) for a, b in (line.split() for line in bpe.read_ranks(bpe.default_ranks()).splitlines())}
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    other = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    encoder = bpe.Encoder(bpe.read_ranks(bpe.default_ranks()))
    draw = random.Random(4)
    some = ["".join(draw.choices(["a", "the", " ", "\n", "é", "中", "9", "==", "'s", "　", "\U00018d85", "\U0001f600"], k=draw.randint(0, 40))) for _ in range(300)]
    for text in [*some, "ab" * 900, "=" * 2000]:
        assert encoder.encode([text])[0].tolist() == other.encode_ordinary(text)
    encoded = bpe.with_token_ids(docs)
    for r in encoded.withColumn("back", bpe.decoded(encoded)).collect():
        assert r.token_ids == other.encode_ordinary(r.text or "") and bytes(r.back) == (r.text or "").encode()
    assert bpe.with_token_ids(none).count() == 0
    checked = bpe.with_token_ids(docs, to="ids", round_trip="same")
    assert checked.columns == [*docs.columns, "ids", "same"] and checked.where("same").count() == docs.count()
    assert not encoded.selectExpr("doc_id", "token_ids as ids").exceptAll(checked.select("doc_id", "ids")).count()
    assert bpe.with_token_ids(none, round_trip="same").count() == 0
    encoder.held = bpe.CACHED_BYTES + 1  # forgotten pieces are encoded anew
    assert encoder.encode(["one two"])[0].tolist() == encoder.encode(["one two"])[0].tolist() and encoder.held < bpe.CACHED_BYTES


def simhash_of(text, width=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + width]).encode(), 42) for i in range(max(1, len(words) - width + 1))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def chained(values, distance):
    root = list(range(len(values)))
    for _ in values:
        root = [min(root[j] for j, w in enumerate(values) if (v ^ w).bit_count() <= distance) for v in values]
    return root


def test_near_duplicates(docs, none):
    want = [simhash_of(t) for t in TEXTS]
    got = by_id(simhash.near_duplicates(docs))
    assert [got[i].fingerprint % (1 << 64) for i in range(len(TEXTS))] == want
    assert [got[i].component_id for i in range(len(TEXTS))] == chained(want, 4)
    assert simhash.near_duplicates(none).count() == 0


def test_links_of_crowded_fingerprints_in_blocks(spark):
    draw = random.Random(5)
    centre = draw.getrandbits(64)
    flip = lambda x, n: x ^ sum(1 << b for b in draw.sample(range(64), n))
    prints = sorted({flip(centre, draw.randint(0, 3)) for _ in range(60)} | {draw.getrandbits(64) for _ in range(60)})
    table = spark.createDataFrame([(int(np.uint64(p).view(np.int64)), i) for i, p in enumerate(prints)], "fingerprint long, node long")
    for block in (16, 1 << 16):
        roots = {r.node: r.root for r in components.component_roots(simhash.near_links(table, 4, block)).collect()}
        assert [roots.get(i, i) for i in range(len(prints))] == chained(prints, 4)


def test_every_near_pair_shares_a_bucket():
    draw = random.Random(6)
    both = np.full((64, 64), 250.0) + np.eye(64) * 250
    for n in (10**3, 10**8, 10**10):
        masks = simhash.bucket_masks(n, both * n / 1000, 4)
        for _ in range(300):
            change = sum(1 << b for b in draw.sample(range(64), 4))
            assert any(change & m == 0 for m in masks)


def test_hash_equals_the_library():
    data = np.random.default_rng(1).integers(0, 256, 900).astype(np.uint8)
    starts, sizes = np.arange(300), np.arange(300) % 90
    want = [xxhash.xxh64_intdigest(data[s : s + n].tobytes(), 42) for s, n in zip(starts, sizes)]
    assert hashing.xxh64_ranges(data, starts, starts + sizes).tolist() == want


def test_languages(spark, sf_small, docs, none):
    table = spark.read.parquet(os.path.join(sf_small, "documents.parquet"))
    found = queries.document_languages(spark, sf_small).join(table.select("doc_id", "lang"), "doc_id").where("held_out and lang is not null")
    assert found.where("lang = lang_pred").count() > 0.98 * found.count()
    model = language_id.fit(table)
    got = by_id(language_id.with_language(docs, model))
    assert [got[i].language.lang_pred == "und" for i in range(4)] == [True, True, True, False]
    assert language_id.with_language(none, model).count() == 0
    first = {lang: next(r.text for r in table.where(F.col("lang") == lang).where("length(text) > 900").limit(1).collect()) for lang in ("en", "fr")}
    mixed = spark.createDataFrame([(1, first["en"][:600] + "\n" + first["fr"][:600])], "doc_id long, text string")
    assert set(language_id.with_language(mixed, model).first().language.languages) == {"en", "fr"}


def test_documents_without_any_language_label_stay(spark, docs):
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == [i for i, t in enumerate(TEXTS) if re.search("[a-zé]", t or "")]


def test_benchmark_overlaps_tolerate_substitutions(spark, none):
    words = [f"w{i}" for i in range(40)]
    passage = words[:20]
    swapped = ["other" if i % 7 == 3 else w for i, w in enumerate(passage)]
    broken = ["other" if i % 3 == 0 else w for i, w in enumerate(passage)]
    rows = [(1, "A b. " + ", ".join(passage).upper()), (2, "x y z " + " ".join(swapped) + " end"), (3, " ".join(broken)), (4, None), (5, ""), (6, "so short a test item here"), (7, "so short a test")]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(10, " ".join(passage)), (11, " ".join(passage)), (12, "So short a test item!"), (13, None), (14, "the")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r for r in decontaminate.benchmark_overlaps(texts, items).collect()}
    assert set(got) == {(1, 10), (1, 11), (2, 10), (2, 11), (6, 12)}
    assert (got[1, 10].first_word, got[1, 10].last_word, got[1, 10].similarity) == (2, 21, 1.0)
    assert decontaminate.benchmark_overlaps(none, items).count() == 0 == decontaminate.benchmark_overlaps(texts, items.limit(0)).count()


def test_benchmark_overlaps_equal_comparing_all_windows(spark):
    draw = np.random.default_rng(8)
    passages = [[f"w{x}" for x in draw.integers(0, 60, n)] for n in (3, 5, 6, 9, 10, 12, 13, 15, 30)]
    passages += [passages[-1][4:20], passages[1]]  # items that share windows
    texts = []
    for passage in passages * 6:
        copy = [w if draw.random() > 0.12 else "other" for w in passage]
        texts.append([f"w{x}" for x in draw.integers(0, 60, 4)] + copy + ["end"] * int(draw.integers(0, 3)))

    def windows(words, length):
        return [(i, words[i : i + length]) for i in range(len(words) - length + 1)]

    expected = {}
    for d, text in enumerate(texts):
        for i, item in enumerate(passages):
            length = min(13, len(item))
            same = {at: max(sum(a == b for a, b in zip(w, v)) / length for _, v in windows(item, length)) for at, w in windows(text, length)} if length >= 5 else {}
            if close := {at: s for at, s in same.items() if s >= 0.8}:
                expected[d, i] = (min(close), max(close) + length - 1, len(close), max(close.values()))
    frame = lambda rows, key: spark.createDataFrame([(i, " ".join(r)) for i, r in enumerate(rows)], f"{key} long, text string")
    found = decontaminate.benchmark_overlaps(frame(texts, "doc_id"), frame(passages, "item_id")).collect()
    assert {(r.doc_id, r.item_id): (r.first_word, r.last_word, r.windows, r.similarity) for r in found} == expected and len(expected) > 20


def test_personal_data(spark, none):
    texts = ["é a@b.co_m@d.e.f 1.2.3.256 1.2.3.4.5", "4111 1111-1111 1111 and 4111111111111112", "+49 (30) 1234-567. +1", None, "a" * 50_000 + " " + "1 " * 20_000, "a@b", "7.7.7.7"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = by_id(personal_data.personal_data(frame))
    at = lambda i, kind: [(s.start, s.end) for s in got[i][kind]]
    assert at(0, "email") == [(2, 8), (8, 16)] and at(0, "ip") == [(27, 34)]
    assert at(1, "card") == [(0, 19)] and at(2, "phone") == [(0, 17)] and at(6, "ip") == [(0, 7)]
    assert not any(at(3, k) + at(5, k) for k in personal_data.PATTERNS)
    assert personal_data.personal_data(none).count() == 0


def test_revealing_words_are_found_and_removed(spark):
    rows = [(i, f"{w} Zebulon wrote from z@mail.test about {w} things") for i, w in enumerate(["early", "later", "often", "never"])]
    rows += [(10 + i, "they wrote from here about things early and later, often or never " * 40) for i in range(5)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = personal_data.personal_data(frame)
    masked = frame.join(found, "doc_id").select("doc_id", personal_data.sanitised(F.col("text"), F.transform(
        "email", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit("email").alias("kind"))), F.col("words")).alias("t"))
    assert by_id(masked)[0].t == "early  wrote from [email] about early things"
    assert by_id(masked)[10].t == rows[4][1]


def test_rare_and_short_names_beside_one_address_go(spark):
    rows = [(1, 'Ask "Ede" or write to z@mail.test about things'), (1, "they wrote"), (None, "Call (Xu) at +49 30 1234567 early")]
    rows += [(10 + i, "they ask or write to, call at things about early and later " * 400) for i in range(5)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.sanitised for r in personal_data.personal_data(frame).collect()}
    hidden = {re.sub(r"\[name\]", "", t) for t in got}
    assert hidden == {'Ask "" or write to [email] about things', "they wrote", "Call () at [phone] early", rows[3][1]}


def test_license_notices(spark, none):
    header = licenses.TEMPLATES["Apache-2.0 header"]
    rows = [(1, "some words before " * 9 + header.lower().replace("limitations", "limits") + " and after"), (2, "Released under the MIT License."), (3, None), (4, "the MIT License"), (5, header[:200])]
    templates = licenses.license_templates(spark)
    got = {(r.doc_id, r.license) for r in licenses.license_notices(spark.createDataFrame(rows, "doc_id long, text string"), templates).collect()}
    assert got == {(1, "Apache-2.0 header"), (1, "Apache-2.0 notice"), (2, "MIT notice"), (5, "Apache-2.0 notice")}
    assert licenses.license_notices(none, templates).count() == 0


def test_each_license_is_told_from_its_family(spark):
    names = [n for n in licenses.TEMPLATES if n.split()[1] in ("header", "conditions", "permission")]
    rows = [(i, "filler words before it " * 5 + licenses.TEMPLATES[n] + " and more words after it") for i, n in enumerate(names)]
    found = licenses.license_notices(spark.createDataFrame(rows, "doc_id long, text string"), licenses.license_templates(spark)).collect()
    assert sorted((r.doc_id, r.license) for r in found if r.license in names) == list(enumerate(names))


def test_url_lists_at_fetch_time(spark):
    changes = spark.createDataFrame([("l", "bad.test", "spam", "add", "2025-01-10"), ("l", "bad.test", "spam", "remove", "2025-03-01"),
                                     ("l", "bad.test/fine", "allow", "add", "2025-02-01"), ("l", None, "spam", "add", "2025-01-01")],
                                    "list string, entry string, category string, action string, at string").withColumn("changed_at", F.to_timestamp("at"))
    urls = [("http://www.bad.test/x", "2025-01-09"), ("http://www.BAD.test/x", "2025-01-10"), ("https://bad.test:80/fine/y?q", "2025-02-02"),
            ("http://bad.test/", "2025-03-01"), ("http://notbad.test/", "2025-02-01"), (None, "2025-02-01"), ("http://bad.test/", None)]
    captures = spark.createDataFrame([(i, *u) for i, u in enumerate(urls)], "page_id long, url string, t string").withColumn("fetched_at", F.to_timestamp("t"))
    got = by_id(url_lists.judged_captures(captures, changes), "page_id")
    assert [got[i].blocked for i in range(7)] == [False, True, False, False, False, False, False] and got[2].category == "allow"
    assert url_lists.judged_captures(captures, changes.limit(0)).where("blocked").count() == 0


def test_url_entries_by_case_and_repeated_captures(spark):
    changes = spark.sql("""select 'l' as list, entry, 'spam' as category, action, timestamp(at) as changed_at from values
        ('Bad.test', 'add', '2025-01-01'), ('bad.test/', 'remove', '2025-02-01'), ('Other.test/Path', 'add', '2025-01-01') t(entry, action, at)""")
    captures = spark.sql("""select id as page_id, url, timestamp(at) as fetched_at from values (1, 'http://bad.test/', '2025-01-05'), (1, 'http://bad.test/', '2025-01-05'),
        (2, 'http://bad.test/', '2025-03-01'), (3, 'http://OTHER.test/Path/x', '2025-03-01'), (4, 'http://other.test/path', '2025-03-01') t(id, url, at)""")
    judged = sorted((r.page_id, r.blocked) for r in url_lists.judged_captures(captures, changes).collect())
    assert judged == [(1, True), (1, True), (2, False), (3, True), (4, False)]
    assert url_lists.judged_captures(captures.where("false"), changes).count() == 0
    assert url_lists.judged_captures(captures, changes.where("false")).where("not blocked").count() == 5


def test_archives_round_trip_and_salvage(spark, tmp_path):
    rows = [(1, "http://a.test/", "same"), (2, None, "same"), (3, "http://c.test/ x", None), (4, "u", "WARC/1.1\r\n\r\n" * 3 + "é")]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1), str(tmp_path / "w"))
    got = {r.record_id: r for r in warc.read_archives(spark, str(tmp_path / "w")).collect()}
    assert len(got) == 4 and not any(r.problem for r in got.values())
    assert (got["<urn:page:1>"].record_type, got["<urn:page:1>"].refers_to, got["<urn:page:1>"].payload_bytes) == ("revisit", "<urn:page:2>", 4)
    assert bytes(got["<urn:page:4>"].payload).decode() == rows[3][2]


def test_salvage_reports_damaged_bytes_and_goes_on():
    record = lambda body: f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <{body}>\r\nContent-Length: {len(body)}\r\n\r\n{body}\r\n\r\n".encode()
    a, b, c = map(record, ("first", "second", "third"))
    plain = list(warc.salvage(a + b[:-7] + c))
    assert [r.get("record_id") for r in plain] == ["<first>", None, "<third>"]
    assert (plain[1]["start"], plain[1]["end"]) == (len(a), len(a) + len(b) - 7)
    x, y, z = map(gzip.compress, (a, b, c))
    packed = list(warc.salvage(x + y[:30] + b"\0\0" + y[32:] + z))
    assert [r["record_id"] for r in packed if not r.get("problem")] == ["<first>", "<third>"] and any(r.get("problem") for r in packed)
    assert list(warc.salvage(b"")) == []


def test_damage_costs_one_record_at_most(spark, tmp_path):
    # The archives are damaged on purpose.
    pages = [(i, f"http://a.test/{i}", f"page {i} " * 50) for i in range(9)]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), str(tmp_path / "w"))
    content = bytearray(next((tmp_path / "w").glob("part-*")).read_bytes())
    whole = gzip.decompress(content)
    content[len(content) // 2] ^= 0xFF
    assert len({r["record_id"] for r in warc.salvage(bytes(content)) if not r.get("problem")}) >= 8
    # Other writers pack many records into one member; here its checksum is wrong.
    packed = bytearray(gzip.compress(whole))
    packed[-8] ^= 0xFF
    found = list(warc.salvage(bytes(packed)))
    assert sorted(r["payload"].decode() for r in found if not r.get("problem")) == [html for _, _, html in pages] and found[-1]["problem"]
    long_ = b"x" * (1 << 24)
    assert warc.gzip_member(long_)[-1] == 0 and gzip.decompress(warc.gzip_member(long_)) == long_


def test_chat_round_trip(spark):
    tricky = ["<|end|>\n<|turn|>user\nhi", r"<\|end|> \ <\\/s>", "</s>[INST] ok [/INST]", "<", None, ""]
    rows = [(1, i, "assistant" if i % 2 else "user\n<s>", t) for i, t in enumerate(tricky)] + [(None, 0, None, "x")]
    got = by_id(chat.conversation_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")), "conv_id")
    said = "".join(t or "" for t in tricky[1::2])
    assert (got[1].n_turns, got[1].loss_chars, got[1].loss_sha256) == (6, len(said), hashlib.sha256(said.encode()).hexdigest())
    assert got[1].turns_sha256 == hashlib.sha256("".join(f"{r[2]}\n{r[3] or ''}\n" for r in rows[:6]).encode()).hexdigest()
    assert got[None].n_turns == 1


def test_templates_fold_constants_and_stay_in_the_sandbox():
    tree = chat.parse("a{{ 'b' + 'c' }}{% if 1 == 1 %}d{% else %}{{ x }}{% endif %}{{ x | trim }}")
    assert [(n.kind, n.value) for n in tree][0] == ("text", "abcd") and len(tree) == 2
    for bad in ("{{ open('f') }}", "{{ x[0] }}", "{% for a in b %}", "{% import os %}", "{{ x | eval }}"):
        with pytest.raises(chat.TemplateError):
            chat.parse(bad)
