"""Jobs on training text against plain Python versions, on small rows made up here."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import math
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from joinkit.llm import context_tree, decontamination, licenses, mixing, near_duplicates, preferences, quality, repeats, toxicity, warc
from joinkit.session import run_dir

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu été ñandú straße omega".split()


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "s", "ed", ","]) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, shared passages, NULLs, empty and short texts, repeated rows and ids."""
    base, passage = prose(1, 300), prose(2, 80)
    near = base.split()
    near[150] = "changed"
    texts = [base, base, " ".join(near), prose(3, 90) + " " + passage, passage + "\n" + prose(4, 120), None, "", "  \n", "one", "one two", "ab" * 300]
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 4}" if i % 5 else None) for i, t in enumerate(texts)]
    return [*rows, rows[3], (4, prose(5, 60), "en", "s1"), (None, prose(6, 70), None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string").repartition(3)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.filter("false")


def spaced(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def test_repeated_strings_equal_a_search_of_all_strings(docs, rows):
    seen = Counter(raw[i : i + 200] for _, t, _, _ in rows for raw in [(t or "").encode()] for i in range(len(raw) - 199))
    want = Counter()
    for doc_id, text, _, _ in rows:
        raw = (text or "").encode()
        gone = np.zeros(len(raw), bool)
        for i in range(len(raw) - 199):
            if seen[raw[i : i + 200]] > 1:
                gone[i : i + 200] = True
        if gone.any():
            kept = np.frombuffer(raw, np.uint8)[~gone].tobytes()
            want[(int(gone.sum()), hashlib.sha256(kept).hexdigest())] += 1
    cut = repeats.cut_repeats(repeats.with_row_key(docs).select("row_key", "text"))
    assert {(r.n_removed, r.kept_sha256) for r in cut.collect()} == set(want)
    assert repeats.remove_repeats(docs).count() == len(rows)


def test_near_duplicate_groups_equal_all_pairs(docs, rows):
    def shingles(text):
        w = [x.lower() for x in spaced(text)]
        return frozenset(zip(w, w[1:], w[2:])) if len(w) > 2 else frozenset([tuple(w)] if w else [])

    sets = [shingles(t) for _, t, _, _ in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 90 * len(a | b):
                group = [group[i] if g == group[j] else g for g in group]
    ids = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    want = Counter((r[0], len(s), ids[g] if s else r[0]) for r, s, g in zip(rows, sets, group))
    like = near_duplicates.Similarity(words=3, percent=90)
    got = near_duplicates.near_duplicate_groups(docs, like).select("doc_id", "n_shingles", "component_id")
    assert Counter(tuple(r) for r in got.collect()) == want
    kept = near_duplicates.drop_near_duplicates(docs, like)
    with_words = len({g for g, s in zip(group, sets) if s})
    assert kept.count() == with_words + sum(not s for s in sets)


def test_near_duplicates_store_less_than_the_texts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(near_duplicates, "run_dir", lambda spark, name: str(tmp_path / name))
    numbers = np.random.default_rng(3)
    texts = [" ".join(map(str, numbers.integers(0, 100_000, 400))) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate([*texts, texts[0] + " end"])), "doc_id bigint, text string")
    assert near_duplicates.drop_near_duplicates(docs).count() == len(texts)
    stored = sum(f.stat().st_size for f in tmp_path.rglob("*.parquet"))
    assert stored < sum(map(len, texts)) / 4


def test_large_near_copy_group_stays_whole(spark):
    """A chain in which each text links only to its neighbours is one group."""
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(words[3 * i : 3 * i + 200]) for i in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    groups = near_duplicates.near_duplicate_groups(docs, near_duplicates.Similarity(words=3, percent=90))
    assert {r.component_id for r in groups.collect()} == {0}


@pytest.mark.parametrize("window", [3, 10])
def test_contamination_equals_a_scan(spark, docs, rows, window):
    items = [(1, " ".join(prose(2, 80).split()[5:30])), (2, "one"), (3, None), (4, "!?"), (5, prose(9, 12))]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")

    def words(text):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)

    windows = {tuple(w[i : i + window]): k for k, t in items for w in [words(t)] if w for i in range(max(1, len(w) - window + 1))}
    want = Counter()
    for doc_id, text, _, _ in rows:
        w, hit, found = words(text), set(), set()
        for size in {len(k) for k in windows}:
            for i in range(len(w) - size + 1):
                if tuple(w[i : i + size]) in windows:
                    hit.update(range(i, i + size))
                    found.add(str(windows[tuple(w[i : i + size])]))
        want[(doc_id, len(w), len(hit), tuple(sorted(found)))] += 1
    found = decontamination.find_contamination(docs, benchmark, window).collect()
    assert Counter((r.doc_id, r.n_words, sum(s.stop - s.start for s in r.word_spans), tuple(r["items"])) for r in found) == want


def test_suffix_array_is_sorted():
    rng = np.random.default_rng(7)
    for n in (1, 2, 50, 400):
        text = rng.integers(0, 3, n)
        assert decontamination.suffix_array(text).tolist() == sorted(range(n), key=lambda i: text[i:].tolist())


def test_archives_round_trip(spark):
    big = "<p>" + "é" * 900
    pages = [(1, "http://a/ b", big), (5, "http://b", big), (3, None, big), (4, "http://c", None), (6, "x", "small"), (7, "x", "small"), (None, "y", "z" * 2000)]
    archives = warc.write_archives(spark.createDataFrame(pages, "page_id bigint, url string, html string"), run_dir(spark, "archives"))
    for split in (100, 1 << 20):
        got = {r.page_id: r for r in warc.read_archives(archives, split_bytes=split).collect()}
        assert len(got) == len(pages)
        for page_id, _, html in pages:
            raw, record = (html or "").encode(), got[page_id]
            assert (record.payload_bytes, record.payload_digest) == (len(raw), hashlib.sha1(raw).hexdigest())
            revisit = page_id in (1, 3)
            assert (record.record_type, record.refers_to) == (("revisit", 5) if revisit else ("response", None))
            assert record.payload is None if revisit else bytes(record.payload) == raw


class CountingFile(io.BytesIO):
    n_read = 0

    def read(self, n: int = -1) -> bytes:
        data = super().read(n)
        self.n_read += len(data)
        return data


def test_archives_are_read_once():
    """Splits own the records that start in them, whatever stands between, and read few bytes twice."""
    rng = random.Random(6)
    members = [warc.encode_record(i, None, rng.randbytes(rng.choice([10, 3000, 40_000])), "00" * 20, None, False) for i in range(400)]
    members[7:7] = [b"\x1f\x8b\x08 no record", b"\0" * 50_000]
    archive = b"".join(members)
    for split in (len(archive), 1 << 20, 99_991):
        files = [CountingFile(archive) for _ in range(0, len(archive), split)]
        found = [warc.decode_record(r)["page_id"] for i, file in enumerate(files) for r in warc.records_in(file, i * split, min((i + 1) * split, len(archive)))]
        assert found == list(range(400))
        if split >= 1 << 20:
            assert sum(file.n_read for file in files) < 1.5 * len(archive)


def test_archives_of_other_programs(spark, tmp_path):
    """Made-up records as crawlers write them, with ids of their own and without some headers."""
    ids = [f"urn:uuid:00000000-0000-4000-8000-00000000000{i}" for i in range(4)]
    digest = "sha1:" + base64.b32encode(hashlib.sha1(b"<p>hi").digest()).decode()
    records = [
        ("warcinfo", ids[0], ["Content-Type: application/warc-fields"], b"software: x\r\nformat: WARC\r\n"),
        ("request", ids[1], ["Content-Type: application/http; msgtype=request"], b"GET / HTTP/1.1\r\nHost: a\r\n\r\n"),
        ("response", ids[2], ["Content-Type: application/http; msgtype=response", "WARC-Target-URI: <http://a/>"], b"HTTP/1.1 200 OK\r\n\r\n<p>hi"),
        ("revisit", ids[3], ["Content-Type: application/http; msgtype=response", f"WARC-Refers-To: <{ids[2]}>", f"WARC-Payload-Digest: {digest}"],
         b"HTTP/1.1 304 Not Modified\r\n\r\n"),
    ]
    members = []
    for kind, record_id, more, block in records:
        head = ["WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID: <{record_id}>", f"Content-Length: {len(block)}", *more]
        members.append(gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"))
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(members))
    got = {r.record_type: r for r in warc.read_archives(warc.list_archives(spark, str(tmp_path))).collect()}
    assert [got[kind].record_id for kind, *_ in records] == ids and all(r.page_id is None and r.refers_to is None for r in got.values())
    assert [got[kind].payload for kind, *_ in records] == [records[0][3], b"", b"<p>hi", None]
    assert got["response"].url == "http://a/" and got["revisit"].refers_to_id == ids[2]
    assert got["revisit"].payload_bytes is None and got["revisit"].payload_digest == got["response"].payload_digest


def test_preferences_share_the_longest_prefix(spark):
    # Made-up chats.
    schema = "conv_id bigint, turn bigint, role string, text string"
    chosen = spark.createDataFrame([(1, 0, "user", "hi"), (1, 1, "assistant", "yes"), (2, 0, "user", "same"), (3, 0, None, None)], schema)
    rejected = spark.createDataFrame([(1, 0, "user", "hi"), (1, 1, "assistant", "no"), (1, 2, "user", "why"), (2, 0, "user", "same")], schema)
    got = {r.conv_id: r for r in preferences.format_preferences(chosen, rejected).collect()}
    assert got[1].prompt == "<|im_start|>user\nhi<|im_end|>\n" and got[1].chosen.endswith("yes<|im_end|>\n")
    assert [p.trained for p in got[1].rejected_parts] == [True, False]
    assert not got[2].differs and got[2].chosen == got[2].rejected == ""
    assert got[3].differs and got[3].prompt == "" and got[3].rejected == ""


def test_mix_reaches_targets_and_repeats(spark):
    docs = spark.createDataFrame([(i, "w " * (1 + i % 9), ["a", "b", None][i % 3]) for i in range(600)], "doc_id bigint, text string, source string")
    first, again = (sorted(tuple(r) for r in mixing.plan_mix(docs).select("doc_id", "copies", "target").collect()) for _ in range(2))
    assert first == again and max(r[1] for r in first) <= 3
    taken = mixing.plan_mix(docs).groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("n"), F.first("target").alias("target"))
    assert all(abs(r.n - r.target) < 0.05 * r.target for r in taken.collect())
    few = spark.createDataFrame([(i, "w " * (3 + 7 * i), f"s{i % 3}") for i in range(60)], "doc_id bigint, text string, source string")
    taken = mixing.plan_mix(few).groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("n"), F.first("target").alias("target"))
    assert all(abs(r.n - r.target) < 0.01 * r.target for r in taken.collect())
    sizes = spark.createDataFrame([("a", 1), ("b", 1000), ("c", 10), ("d", 0)], "source string, source_size bigint")
    assert {r.source: round(r.target, 6) for r in mixing.source_targets(sizes).collect()} == {"a": 3.0, "b": 978.0, "c": 30.0, "d": 0.0}


def test_distance_bounds():
    assert quality.jensen_shannon_distance(np.array([1.0, 0]), np.array([0, 1.0])) == 1
    assert quality.jensen_shannon_distance(np.array([0.5, 0.5]), np.array([0.5, 0.5])) == 0


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up prose in two languages, and junk of symbols, some of it under a label of its own."""
    rng = random.Random(8)

    def text(common: str, ends: str) -> str:
        return " ".join(rng.choice(common.split()) if rng.random() < 0.4 else f"{rng.choice(WORDS)}{rng.randrange(99)}{ends}" for _ in range(120))

    rows = [(f"{lang} {i}", text(common, ends), lang) for lang, common, ends in (("en", "the of and to in", "ing"), ("de", "der die und zu im", "ung")) for i in range(30)]
    junk = [(f"junk {i}", " ".join(f"#%{rng.randrange(999)}$&*" for _ in range(150)), lang) for i, lang in enumerate(["en", "de", "xx", None])]
    return spark.createDataFrame([*rows, *junk], "name string, text string, lang string")


def test_rare_labels_are_no_measure(labelled):
    kept = {r.name: r.kept for r in quality.apply_quality_rules(labelled, keep=["name"]).collect()}
    assert len(kept) == 64 and {name for name, k in kept.items() if not k} == {f"junk {i}" for i in range(4)}


def test_texts_without_common_words_fail(spark, labelled):
    rare = " ".join(f"{word}{i}ing" for i in range(9) for word in WORDS)
    salad = spark.createDataFrame([("salad en", rare, "en"), ("salad xx", rare, "xx"), ("salad", rare, None)], labelled.schema)
    judged = quality.apply_quality_rules(labelled.union(salad), keep=["name"]).filter("name LIKE 'salad%'").collect()
    assert len(judged) == 3 and not any(r.kept or r.base_failed for r in judged)


def test_every_language_has_a_reference(spark):
    """Each of many languages has words of its own, so no other language's reference fits its texts."""
    texts = [(" ".join(f"{'abcde'[(i + j) % 5]}{lang}" for i in range(60)), f"l{lang}") for lang in range(230) for j in range(10)]
    judged = quality.apply_quality_rules(spark.createDataFrame(texts, "text string, lang string"), quality.QualityRules(max_repeat_percent=100, min_reference_words=600))
    assert judged.filter("kept").count() == len(texts)


def text_counts_in_python(text: str) -> dict[str, int]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return {
        "n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len({i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}),
    }


def test_quality_counts(monkeypatch):
    rng = random.Random(4)
    texts = ["", "  \n", "a b c a b c\n\nx $é\nx $é\n", "a b", "a b a b", "one", "A a A a A a", "\x0b#\x85 x\r\n#\x85 x\r"]
    texts += ["".join(rng.choice(["ab", "é", "#", " ", "  ", "\n", "\t", "x"]) for _ in range(n)) for n in (5, 40, 400, 4000)]
    want = [text_counts_in_python(t) for t in texts]
    raw = [np.frombuffer(t.encode(), np.uint8) for t in texts]
    together = quality.text_counts(np.concatenate(raw), np.cumsum([0, *map(len, raw)]))
    assert [{name: together[name][i] for name in together} for i in range(len(texts))] == want
    monkeypatch.setattr(quality, "_PIECE_BYTES", 64)
    assert [{name: n for name, (n,) in quality.text_counts(r, np.array([0, len(r)])).items()} for r in raw] == want


def test_quality_counts_of_a_very_long_text():
    """Ten megabytes are counted in less than ten times their size."""
    line = prose(12, 200).encode() + b"\n"
    text = np.frombuffer(line * (10_000_000 // len(line)), np.uint8)
    tracemalloc.start()
    counts = quality.text_counts(text, np.array([0, len(text)]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert counts["n_repeat_words"] == counts["n_words"] and peak < 100_000_000


def test_license_templates_and_phrases(spark):
    texts = ["Released under\nthe MIT License.", "An apache  license!", "licensed under cc by-nc 4.0", "mit. License", None, ""]
    got = licenses.scan_licenses(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert [(r.base_labels, r.labels) for r in sorted(got, key=lambda r: texts.index(r.text))] == [
        ("mit", "mit,mit-notice"), ("apache", "apache"), ("", "cc-by-nc-4.0"), ("mit", "mit"), ("", ""), ("", "")]


def test_each_template_is_found_within_other_text(spark):
    """Every notice in the middle of a long line, with its line ends moved."""
    rows = [(label, f"{prose(i, 90)} {text.replace(' ', chr(10), 5)} {prose(i + 50, 70)}") for i, (text, label) in enumerate(licenses.TEMPLATES.items())]
    got = licenses.scan_licenses(spark.createDataFrame(rows, "label string, text string")).collect()
    assert len(got) == len(rows) and all(r.label in r.labels.split(",") for r in got)


def test_several_phrases_of_one_label(spark):
    docs = spark.createDataFrame([("under the Expat licence, or the MIT license",)], "text string")
    row = licenses.scan_licenses(docs, phrases={"expat licence": "mit", "mit license": "mit"}).first()
    assert (row.n_base, row.first_word, row.last_word, row.base_labels) == (2, 2, 6, "mit")


def test_context_trees_give_probabilities():
    """The eight decisions after one context make a distribution over all bytes."""
    context = np.uint64(int.from_bytes(b"hello", "big") << 8)
    strings = context + np.arange(256, dtype=np.uint64)
    counts = np.zeros(256)
    counts[[97, 98]] = [5, 2]
    none = np.zeros(256)
    tree = context_tree.Subtree(strings, counts)
    total = (10 ** tree.log10_probabilities(lambda s, p: [(none, none, none), (none, none, none)])).sum()
    assert math.isclose(total, 1, rel_tol=1e-9)
    assert np.allclose(context_tree.log_gamma(np.array([0.5, 1, 7.5, 1e6])), [math.lgamma(x) for x in (0.5, 1, 7.5, 1e6)])


def test_nearest_examples_are_exact():
    rng = np.random.default_rng(3)
    vectors = [(np.sort(rng.choice(40, 6, replace=False)), rng.integers(1, 4, 6)) for _ in range(300)]
    index = toxicity.BlockMaxIndex(vectors, 40, 16)
    for terms, counts in vectors[:20]:
        query = np.zeros(40)
        query[terms] = index.weigh(terms, counts)
        exact = sorted((round(float(query[t] @ index.weigh(t, c)), 9) for t, c in vectors), reverse=True)[:10]
        assert np.allclose(index.nearest(terms, counts, 10)[1], exact)


def test_votes_become_probabilities():
    rng = np.random.default_rng(5)
    votes = rng.normal(0, 2, 20_000)
    toxic = (rng.random(len(votes)) < 1 / (1 + np.exp(1 - 2 * votes))).astype(int)
    assert np.allclose(toxicity.fit_curve(votes, toxic, np.ones(len(votes))), (2, -1), atol=0.15)
    assert toxicity.fit_curve(votes[:0], toxic[:0], votes[:0]) == (1, 0)
    assert toxicity.fit_curve(votes, 1 - toxic, np.ones(len(votes)))[0] > 0


def test_few_examples_tell_unseen_texts_apart(spark):
    """The texts and the swear word are made up for the test."""
    rng = np.random.default_rng(6)
    plain = [" ".join(rng.choice(["river", "stone", "cloud", "meadow", "lantern", "harbour", "window"], 12)) for _ in range(80)]
    rows = [(i, f"{t} flurbish {t}" if i % 4 == 0 else t) for i, t in enumerate(plain)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(60)], "doc_id bigint, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect()}
    assert min(scores[i] for i in range(60, 80, 4)) > 0.5 > max(scores[i] for i in range(60, 80) if i % 4)


def test_empty_tables(spark, nothing):
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    benchmark = spark.createDataFrame([], "item_id bigint, text string")
    assert quality.apply_quality_rules(nothing).count() == 0
    assert near_duplicates.drop_near_duplicates(nothing).count() == 0
    assert repeats.remove_repeats(nothing).count() == 0
    assert decontamination.remove_contamination(nothing, benchmark).count() == 0
    assert mixing.mix_sources(nothing).count() == 0
    assert licenses.scan_licenses(nothing).count() == 0
    assert context_tree.score_texts(nothing, F.lit(False)).count() == 0
    assert toxicity.score_toxicity(nothing, toxicity.fit_toxicity(nothing, labels)).count() == 0
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    assert warc.read_archives(warc.write_archives(pages, run_dir(spark, "no-archives"))).count() == 0


def test_odd_rows_and_clashing_columns(spark, docs):
    """NULLs, empty texts, repeated ids and columns named like results pass through every job."""
    clash = docs.withColumn("score", F.lit("own")).withColumn("size", F.lit("own")).withColumn("n_words", F.lit("own")).withColumn("kept", F.lit("own"))
    n = docs.count()
    labels = spark.createDataFrame([(0, 1), (0, 0), (3, 0), (None, 1), (4, None)], "doc_id bigint, toxic int")
    assert quality.apply_quality_rules(clash).count() == n
    assert mixing.plan_mix(clash).count() == n
    assert licenses.scan_licenses(clash).count() == n
    scores = toxicity.score_toxicity(clash, toxicity.fit_toxicity(clash, labels)).collect()
    assert len(scores) == n and all(0 <= r.score <= 1 for r in scores)
    scored = context_tree.score_texts(clash, F.col("doc_id") == 3).collect()
    assert len(scored) == n and all(r.score < 0 and r.n_tokens == 1 + len(spaced(r.text)) for r in scored)
