"""Corpus operators against brute force, exact round trips and held-out labels, on small made-up rows."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import uuid
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickfeatures.llm import (
    exact_copies,
    fuse_filter,
    mixing,
    neighbours,
    packing,
    quality,
    queries,
    similar,
    substrings,
    suffixes,
    url_rules,
    warc,
)

WORDS = [a + b + c for a in "bdfgklmnprst" for b in "aeiou" for c in ("n", "r", "st")]


def _text(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def _changed(text: str, every: int) -> str:
    return " ".join("other" if i % every == every - 1 else w for i, w in enumerate(text.split()))


@pytest.fixture(scope="module")
def rows() -> list[tuple[int | None, str | None]]:
    """Made-up documents: copies, near copies, a shared passage, repetition, odd and long texts."""
    base, passage = _text(1, 300), _text(2, 80)
    texts = [base, base, _changed(base, 150), _changed(base, 100), f"{_text(3, 60)} {passage} {_text(4, 60)}", f"{passage} {_text(5, 90)}"]
    texts += [None, "", "", "one", "one two", "İ é'd don't <|x|>", "ab" * 300, "ab " * 400, _text(6, 9000), _text(7, 40)]
    return [*enumerate(texts), (None, _text(8, 50)), (3, _changed(base, 100))]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """With a column whose name the operators use too."""
    return spark.createDataFrame([(i, t, "s", 7) for i, t in rows], "doc_id long, text string, source string, copy int")


def _empty(docs):
    return docs.where("false")


@pytest.mark.parametrize("sent", [0, exact_copies.SENT_DIGESTS])
def test_exact_copies(docs, rows, monkeypatch, sent):
    monkeypatch.setattr(exact_copies, "SENT_DIGESTS", sent)
    got = exact_copies.group_copies(docs.where("doc_id < 5"), docs.where("doc_id >= 5 OR doc_id IS NULL")).collect()
    groups = {}
    for i, t in rows:
        groups.setdefault(t or "", []).append(i)
    of = {hashlib.sha256(t.encode()).digest(): ids for t, ids in groups.items()}
    assert len(got) == len(rows)
    for r in got:
        ids = of[bytes(r.digest)]
        assert (r.group_size, r.keep_id) == (len(ids), max((i for i in ids if i is not None), default=None))
    assert sum(r.kept for r in got) == len(groups)
    kept = exact_copies.drop_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert exact_copies.group_copies(_empty(docs), _empty(docs)).count() == 0


@pytest.mark.parametrize("n", [0, 1, 2, 7, 1000, 50_000])
def test_filters_know_their_keys(n):
    keys = np.random.default_rng(n).integers(0, 2**63, n + 20_000).astype(np.uint64)
    blob = fuse_filter.build(keys[:n])
    assert fuse_filter.may_contain(blob, keys[:n]).all()
    assert fuse_filter.may_contain(blob, keys[n:]).mean() < 0.01


def _classes(rows):
    """Classes and links by comparing all pairs."""
    def grams(t):
        w = re.findall(r"[0-9a-z\x80-\U0010ffff]+", t.lower())
        return {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} if w else set()

    sets = [(i, t or "", grams(t or "")) for i, t in rows]
    near = [[a[1] == b[1] or bool(a[2] | b[2]) and len(a[2] & b[2]) / len(a[2] | b[2]) >= 0.8 for b in sets] for a in sets]
    out = []
    for k, a in enumerate(sets):
        seen, todo = {k}, [k]
        while todo:
            new = {j for j, n in enumerate(near[todo.pop()]) if n} - seen
            seen |= new
            todo += new
        ids = [sets[j][0] for j in seen if sets[j][0] is not None]
        out.append((a[0], min(ids, default=None), len({sets[j][1] for j, n in enumerate(near[k]) if n} - {a[1]})))
    return out


def test_similar_documents(docs, rows):
    got = similar.similar_classes(docs).collect()
    assert sorted(map(str, ((r.doc_id, r.class_id, r.links) for r in got))) == sorted(map(str, _classes(rows)))
    assert similar.keep_one(docs).columns == docs.columns
    assert similar.similar_classes(_empty(docs)).count() == 0


def test_one_row_of_each_class_stays(spark):
    """Unrelated texts stay, also without an id or with the same one."""
    a, b, c, d, e = (_text(i, 100) for i in range(20, 25))
    near = f"{e} end"
    rows = [(None, a), (None, a), (None, b), (1, c), (1, c), (None, c), (1, d), (2, d), (7, e), (None, near), (None, None), (None, "")]
    kept = similar.keep_one(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r.doc_id, r.text or "") for r in kept), key=str) == sorted([(None, a), (None, b), (1, c), (1, d), (7, e), (None, "")], key=str)


def test_similar_documents_of_a_large_group(spark, monkeypatch):
    """More members than a block holds: every pair still counts once."""
    base = _text(9, 400).split()
    texts = [" ".join([*base[:-1], f"end{i}"]) for i in range(1300)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {(r.class_id, r.links) for r in similar.similar_classes(df).collect()} == {(0, 1299)}


@pytest.mark.parametrize("crowded", [1, 3, substrings.CROWDED])
def test_repeated_substrings(docs, rows, crowded):
    got = {(r.doc_id, r.text_sha256): r for r in substrings.remove_repeats(docs, crowded=crowded).collect()}
    seen = set()
    for i, text in sorted(dict.fromkeys(rows), key=lambda r: -1 if r[0] is None else r[0]):
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for at in range(len(data) - 99):
            gone[at : at + 100] |= data[at : at + 100] in seen
            seen.add(data[at : at + 100])
        kept = bytes(b for b, g in zip(data, gone, strict=False) if not g)
        r = got[i, hashlib.sha256(data).hexdigest()]
        runs = int((gone[:-1] & ~np.r_[False, gone[:-2]]).sum()) if len(data) else 0
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(data), int(gone.sum()), runs)
        assert kept == (data if r.kept is None else bytes(r.kept))
    assert substrings.remove_repeats(_empty(docs)).count() == 0


@pytest.mark.parametrize("letters", [1, 2, 26])
def test_suffix_order_puts_equal_strings_together(letters):
    data = np.r_[np.random.default_rng(1).integers(97, 97 + letters, 2000), np.zeros(300)].astype(np.uint8)
    strings = [data.tobytes()[at : at + 100] for at in suffixes.sorted_suffixes(data, np.arange(1900), 100)]
    assert len(set(strings)) == 1 + sum(a != b for a, b in zip(strings, strings[1:], strict=False))


def test_url_rules(spark):
    rules = spark.createDataFrame([("org", "/", "allow"), ("a.org", "/x", "block"), ("a.org", "/xy/", "allow")], "host string, path string, verdict string")
    urls = {  # made-up addresses
        "http://A.org/x1": ("a.org", "/x1", "a.org/x", "block"),
        "http://b.a.org/xy/z?q": ("b.a.org", "/xy/z", "a.org/xy/", "allow"),
        "http://ba.org/x": ("ba.org", "/x", "org/", "allow"),
        "http://a.org?x": ("a.org", "", None, "block"),
        "no address": ("", "", None, "block"),
        None: ("", "", None, "block"),
    }
    pages = spark.createDataFrame([(u, "kept") for u in [*urls, None]], "url string, rule string")
    got = url_rules.judge_urls(pages, rules, default="block").collect()
    assert len(got) == len(urls) + 1 and all((r.host, r.path, r.rule, r.verdict) == urls[r.url] for r in got)
    assert url_rules.judge_urls(pages, rules.where("false")).where("verdict = 'allow'").count() == len(got)


def test_archives_round_trip(spark):
    html = ["<p>é\r\n\r\nWARC/1.1</p>", None, "", "same", "same", "x" * 200_000, "same"]
    urls = ["http://a/é b\n", None, "http://a/%20", "u", "u", "u", "u"]  # made-up addresses
    ids = [5, 6, 7, 8, 2**60 + 1, 10, None]
    pages = spark.createDataFrame(list(zip(ids, urls, html, strict=True)), "page_id long, url string, html string")
    folder = f"{spark.sparkContext.getCheckpointDir()}/{uuid.uuid4().hex}"
    manifest = warc.write_warc(pages, folder, roll_bytes=400)
    got = {r.page_id: r for r in warc.read_warc(spark, folder).collect()}
    assert manifest.count() > 1 and len(got) == len(ids)
    for i, url, text in zip(ids, urls, html, strict=True):
        data, r = (text or "").encode(), got[i]
        assert (r.url, r.payload_bytes, r.payload_digest) == (url, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        refers = {6: 7, 8: 2**60 + 1, None: 2**60 + 1}.get(i)
        assert (r.record_type, r.refers_to) == (("response", None) if refers is None else ("revisit", refers))
        assert refers is not None or bytes(r.payload) == data
    empty = warc.write_warc(pages.where("false"), f"{folder}-empty")
    assert empty.count() == warc.read_warc(spark, f"{folder}-empty").count() == 0


def test_source_mix_reaches_its_weights(spark):
    df = spark.range(30_000).select(
        F.col("id").alias("doc_id"), F.lit("t").alias("text"), F.when(F.col("id") % 10 > 0, "big").when(F.col("id") % 20 > 0, "small").alias("source")
    )
    weights = spark.createDataFrame([("big", 1.0), ("small", 2.0), (None, 1.0)], "source string, weight double")
    mixed = mixing.mix_sources(df, weights)
    shares = {r.source: r["count"] / 30_000 for r in mixed.groupBy("source").count().collect()}
    assert shares == pytest.approx({"big": 0.25, "small": 0.5, None: 0.25}, abs=0.02)
    assert _same(mixed, mixing.mix_sources(df, weights))
    ones = df.where("source = 'big'").limit(5000)
    counts = mixing.mix_sources(ones, weights).groupBy("doc_id").count().groupBy("count").count().collect()
    assert {r[0]: r[1] / 5000 for r in counts if r[0] < 3} == pytest.approx({1: 0.368, 2: 0.184}, abs=0.03)
    assert mixing.mix_sources(df.where("false"), weights).count() == 0


def _same(a, b) -> bool:
    return sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)


def test_quality_on_held_out_labels(spark, sf01):
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    held = queries.document_quality(spark, sf01).where("held_out").join(labels, "doc_id")
    assert held.where("predicted = quality").count() / held.count() > 0.93


def test_quality_of_odd_texts(docs):
    labels = docs.select("doc_id", F.lit(1).alias("quality"))
    model = quality.fit_quality(docs, labels)
    assert {round(r[0], 2) for r in docs.select(quality.quality_score(model, F.col("text"))).collect()} == {0.99}
    assert quality.fit_quality(_empty(docs), labels.where("false")).scores([None, ""]).tolist() == [0.5, 0.5]


def test_nearest_vectors(spark):
    x = np.random.default_rng(0).normal(size=(3000, 16)).round(3)
    x[100:1100] = x[100]
    vectors = [(i, v.tolist()) for i, v in enumerate(x)] + [(5000, None), (5100, [0.0] * 16), (5200, [float("nan")] * 16), (5300, [1.0])]
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    found = neighbours.nearest(df, F.col("vec_id") % 100 == 0, enough=2000).collect()
    hits = 0
    for q in range(0, 3000, 100):
        far = np.sqrt(((x - x[q]) ** 2).sum(axis=1))
        far[q] = np.inf
        mine = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == q)
        assert [m[0] for m in mine] == list(range(1, 11)) and all(far[i] == pytest.approx(s) for _, i, s in mine)
        hits += len({i for _, i, _ in mine} & set(np.lexsort((np.arange(3000), far))[:10].tolist()))
    assert hits / 300 >= 0.9 and {r.query_id for r in found} == set(range(0, 3000, 100))
    assert neighbours.nearest(df.where("false"), F.lit(True)).count() == 0


def test_nearest_vectors_without_clusters(spark):
    """None is lost where cells say little about distances."""
    x = np.random.default_rng(1).normal(size=(4000, 64))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = neighbours.nearest(df, F.col("vec_id") % 100 == 0, enough=300).collect()
    for q in range(0, 4000, 100):
        far = ((x - x[q]) ** 2).sum(axis=1)
        assert [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == q] == far.argsort()[1:11].tolist()


def test_packing(docs, rows):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    got = packing.pack(docs, path, 512).collect()
    tokenizer, expected = Tokenizer.from_file(path), []
    for i, text in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        expected += [(i, p, a, len(ids[a : a + 512]), zlib.crc32(ids[a : a + 512].tobytes())) for p, a in enumerate(range(0, len(ids), 512))]
    assert sorted(map(str, ((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in got))) == sorted(map(str, expected))
    sequences: dict[int, list] = {}
    for r in sorted(got, key=lambda r: r.offset):
        sequences.setdefault(r.sequence_id, []).append(r)
    for pieces in sequences.values():
        assert [p.offset for p in pieces] == np.cumsum([0, *(p.length for p in pieces[:-1])]).tolist()
        assert sum(p.length for p in pieces) <= 512
    assert len(sequences) <= -(-sum(r.length for r in got) // 512) + 2
    assert packing.pack(_empty(docs), path).count() == 0


def test_many_parts_number_the_pieces_of_a_length_without_gaps(spark, monkeypatch):
    monkeypatch.setattr(packing, "PART_ROWS", 2)
    df = spark.range(900).select(F.col("id"), F.when(F.col("id") < 800, 7).otherwise(2).alias("size"))
    counts = packing._counts(df, "size", 8)
    got = packing._numbered(df, "size", ["id"], counts).collect()
    assert sorted(r["rank"] for r in got if r["size"] == 7) == list(range(800))
    assert sorted(r["rank"] for r in got if r["size"] == 2) == list(range(100))


def test_texts_that_share_a_key_are_not_taken_for_copies(spark, monkeypatch):
    a, b, c = (_text(300 + i, 60) for i in range(3))
    monkeypatch.setattr(substrings, "_text_key", lambda text: F.when(text.isin(a, b), 1).otherwise(F.xxhash64(text)))
    df = spark.createDataFrame([(1, a), (2, b), (3, c), (4, b)], "doc_id long, text string")
    removed = {r.doc_id: r.n_removed for r in substrings.remove_repeats(df).collect()}
    assert removed == {1: 0, 2: 0, 3: 0, 4: len(b)}


def test_callers_columns_come_back_unchanged(spark, docs):
    names = ["row", "key", "nth", "digest", "who", "place", "rate", "cdf", "stem", "page", "salt", "of", "node", "_row", "_rate"]
    wide = docs.where("doc_id < 3").drop("copy").withColumns({n: F.lit(f"own {n}") for n in names})
    pages = wide.withColumn("url", F.lit("http://example.org/a/b"))
    rules = spark.createDataFrame([("org", "/a", "block")], "host string, path string, verdict string")
    mixed = mixing.mix_sources(wide, mixing.temperature_weights(wide, 1.0))
    for out in (exact_copies.drop_copies(wide), similar.keep_one(wide), mixed, url_rules.judge_urls(pages, rules)):
        assert set(wide.columns) <= set(out.columns)
        for row in out.collect():
            assert all(row[n] == f"own {n}" for n in names)


def test_sources_are_drawn_alike_beyond_the_broadcast(docs, monkeypatch):
    weights = mixing.temperature_weights(docs, 0.5)
    few = sorted(mixing.mix_sources(docs, weights).collect(), key=str)
    monkeypatch.setattr(mixing, "BROADCAST_SOURCES", 0)
    assert sorted(mixing.mix_sources(docs, weights).collect(), key=str) == few


def test_held_out_labels_change_no_score(spark, tmp_path):
    rng = random.Random(9)
    texts = [(i, _text(i, 60) if i % 2 else "click here now " * 20 + _text(i, 5)) for i in range(120)]
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    scores = []
    for turn in range(2):
        labels = [(i, rng.randrange(2) if zlib.crc32(str(i).encode()) % 4 == 2 else i % 2) for i, _ in texts]
        folder = tmp_path if turn == 0 else tmp_path / "other"
        if turn:
            spark.read.parquet(f"{tmp_path}/documents.parquet").write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
        scores.append(sorted(map(tuple, queries.document_quality(spark, str(folder)).collect())))
    assert scores[0] == scores[1]


def test_the_whole_pipeline_on_small_rows(spark, tmp_path):
    import corpus_pipeline

    good, junk = [_text(i, 80) for i in range(60)], ["click here now " * 20 + _text(i, 5) for i in range(60)]
    near = _changed(good[0], 79)
    texts = [*good, *junk, good[1], near, None, ""]
    rows = [(i, t, ["en", None][i % 2], ["a", "b", None][i % 3], len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 60)) for i in range(120)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept[name] = {r.doc_id for r in docs.collect()}
    assert set(range(60)) <= kept["quality"] and not set(range(60, 120)) & kept["quality"]
    assert len(kept["exact copies"] & {1, 120}) == 1 and len(kept["similar documents"] & {0, 121}) == 1
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == kept["source mix"]
