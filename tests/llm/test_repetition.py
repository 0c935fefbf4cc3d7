"""Repeated phrases, common lines and hard negatives against brute-force versions."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickfeatures.llm.lines import LineIndex, drop_lines
from clickfeatures.llm.negatives import hard_negatives
from clickfeatures.llm.periodic import repeated_phrases, strongest_run


def _runs(words: list[str], least_words: int) -> list[tuple[int, int, int]]:
    """Runs by trying every period; the smallest comes first and names the stretch."""
    found: dict[tuple[int, int], int] = {}
    for q in range(1, len(words) // 3 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j - i + q >= max(least_words, 3 * q):
                found.setdefault((i, j - i + q), q)
            i = j + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def test_repeated_phrases_as_found_by_trying_every_period(spark):
    rng = random.Random(1)
    texts = [None, "", "  \n ", "word", "a " * 50, "a b " * 12 + "a", "ä b c " * 9, "x\ty\nx y\x0bx y x y"]
    for _ in range(150):
        words = [rng.choice("abc") for _ in range(rng.randrange(80))]
        at = rng.randrange(len(words) + 1)
        words[at:at] = [rng.choice("abcd") for _ in range(rng.randrange(1, 12))] * rng.randrange(1, 6)
        texts.append(rng.choice([" ", "\n", "  "]).join(words))
    # The texts share an id and a column has the name of a result.
    docs = spark.createDataFrame([(i, 7, t) for i, t in enumerate(texts)], "n int, runs int, text string")
    found = docs.select("n", "text", repeated_phrases(F.col("text"), least_words=6).alias("f")).select("*", strongest_run(F.col("f.runs")).alias("top"))
    for row in found.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", row.text or "")
        want = _runs(words, 6)
        assert [tuple(r) for r in row.f.runs] == want, row.text
        gone = {i for start, length, q in want for i in range(start + q, start + length)}
        assert row.f.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)
        best = max(want, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=None)
        assert (row.top and tuple(row.top)) == best
    assert docs.limit(0).select(repeated_phrases(F.col("text"))).count() == 0


def _index(spark, tmp_path, name, common_from):
    return LineIndex(spark, name, str(tmp_path / name), 4, common_from)


@pytest.mark.parametrize("sent", [1_000_000, 0])
def test_common_lines_over_many_deliveries(spark, tmp_path, monkeypatch, sent):
    monkeypatch.setattr("clickfeatures.llm.lines.SENT_LINES", sent)  # 0: lines are shuffled to the common ones
    rng = random.Random(2)
    pool = ["Menu", " menu", "MENU\r", "Über uns", "über uns", "", "  ", "a", "b", "c" * 3000]
    texts = [None, ""] + ["\n".join(rng.choice([*pool, f"own {i} {j}"]) for j in range(rng.randrange(9))) for i in range(120)]
    rows = [(None if i % 17 == 0 else i // 2, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "n int, doc_id long, text string")
    index = _index(spark, tmp_path, f"lines_{sent}", 10)
    assert index.common().count() == 0
    for delivery in range(6):
        part = docs.where(F.col("n") % 6 == delivery)
        index.add(part, delivery)
        index.add(part, delivery)  # a delivery that came already changes nothing
    assert index.runs() == [(0, 3), (4, 4), (5, 5)]

    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    key = lambda line: line.strip(" \t\n\v\f\r").translate(fold)
    uses = Counter(k for t in texts for k in {key(line) for line in (t or "").split("\n")} if k)
    want = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if uses[key(line)] < 10]
        want.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    left = drop_lines(docs.withColumn("drops", F.lit(1)), index.common())
    assert sorted(map(tuple, left.collect()), key=str) == sorted(want, key=str)


def _negatives(rows, every: int):
    ids, labels, x = (np.array(c) for c in zip(*rows, strict=True))
    out = set()
    for i in np.flatnonzero(ids % every == 0):
        score = (x @ x[i]).astype(int)
        order = [j for j in np.lexsort((ids, -score)) if ids[j] != ids[i]]
        for p in [j for j in order if labels[j] == labels[i]][:5]:
            fits = [n for n in order if labels[n] != labels[i] and 50 * score[p] <= 100 * score[n] <= 95 * score[p]]
            out |= {(int(ids[i]), int(ids[p]), k + 1, int(ids[n]), int(score[p]), int(score[n])) for k, n in enumerate(fits[:3])}
    return out


def test_hard_negatives_as_found_by_comparing_all(spark, monkeypatch):
    monkeypatch.setattr("clickfeatures.llm.negatives.CELL_POINTS", 60)
    monkeypatch.setattr("clickfeatures.llm.negatives.TREE_BYTES", 8 * 6 * 50)
    rng = np.random.default_rng(3)
    centres = rng.normal(0, 40, (8, 6))
    x = np.floor(centres[rng.integers(0, 8, 700)] + rng.normal(0, 6, (700, 6)))
    x[100:180] = x[100]  # many equal vectors, also with different labels
    x[5] = 0
    rows = [(i, int(rng.integers(0, 4)), v.tolist()) for i, v in enumerate(x)]
    odd = [(None, 1, [1.0] * 6), (900, None, [1.0] * 6), (910, 1, None), (920, 1, [1.0] * 5 + [None]), (930, 1, [float("inf")] * 6), (940, 1, [float("nan")] * 6), (950, 1, [1.0]), (960, 1, [])]
    table = spark.createDataFrame([(*r, 0) for r in rows + odd + rows[:50]], "vec_id long, label int, vector array<double>, tree int")
    found = hard_negatives(table, F.col("vec_id") % 10 == 0)
    got = [tuple(int(v) for v in r) for r in found.collect()]
    assert len(got) == len(set(got))
    assert set(got) == _negatives(rows, 10)
    assert hard_negatives(table.limit(0), F.lit(True)).count() == 0
