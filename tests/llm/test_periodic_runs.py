"""Periodic runs, against brute force on small made-up texts."""

import random
import re
import time

from tierlake.llm.periodic_runs import find_periodic_runs, run_digests


def plain_runs(words, shortest):
    found = {}
    for q in range(1, len(words) // 2 + 1):
        start = None
        for i in range(len(words) - q + 1):
            same = i < len(words) - q and words[i] == words[i + q]
            if same and start is None:
                start = i
            if not same and start is not None:
                if i + q - start >= max(shortest, 2 * q):
                    found.setdefault((start, i + q - start), q)
                start = None
    return sorted((start, q, length) for (start, length), q in found.items())


def corpus(seed):
    pick = random.Random(seed)
    texts = [None, "", " \n", "a", "a " * 11, "a " * 12, "x " + "a b c d e f " * 2, "a b c d e f\x0b" * 2 + "a", "é ß " * 40, "a\x85b " * 13]
    for _ in range(250):
        words = []
        for _ in range(pick.randrange(1, 6)):
            unit = [pick.choice("abcdefgh"[: pick.randrange(1, 9)]) for _ in range(pick.randrange(1, 16))]
            words += (unit * 9)[: pick.randrange(1, 5 * len(unit))] if pick.random() < 0.6 else [pick.choice("abcxyz") for _ in range(pick.randrange(30))]
        texts.append(pick.choice([" ", "\t", "  "]).join(words))
    return texts


def test_runs_match_brute_force(spark):
    texts = corpus(3)
    documents = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, runs int").repartition(4)
    for shortest in (12, 4):
        seen = 0
        for r in find_periodic_runs(documents, shortest=shortest).collect():
            words = re.findall(r"[^\x20\x09-\x0D]+", texts[r.document.doc_id] or "")
            expected = plain_runs(words, shortest)
            assert [(x.start, x.period, x.length) for x in r.runs] == expected, words
            gone = {i for start, q, length in expected for i in range(start + q, start + length)}
            assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)
            assert (r.n_words, r.document.runs) == (len(words), 5)
            seen += len(expected)
        assert seen > 150
    assert find_periodic_runs(documents.where("false")).collect() == []


def test_digests_name_the_longest_run(spark):
    rows = [(1, "a b " * 7 + "x y z " * 5), (2, "no run here"), (3, None)]
    found = {r.document.doc_id: r for r in run_digests(find_periodic_runs(spark.createDataFrame(rows, "doc_id long, text string"))).collect()}
    assert (found[1].n_runs, found[1].start, found[1].length, found[1].period, found[1].exponent_milli) == (2, 14, 15, 3, 5000)
    assert found[2].n_runs == 0 and found[2].exponent_milli is None and found[2].runs_sha256 == found[3].runs_sha256


def test_very_long_texts_take_seconds(spark):
    pick = random.Random(1)
    prose = [f"w{int(pick.paretovariate(0.9))}" for _ in range(200_000)]
    rows = [(1, "a " * 300_000), (2, " ".join(prose * 2)), (3, " ".join(f"u{i} u{i - 1}" for i in range(100_000)))]
    began = time.time()
    found = {r.document.doc_id: r for r in find_periodic_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(r.start, r.length, r.period) for r in found[1].runs] == [(0, 300_000, 1)] and found[1].collapsed == "a"
    assert (0, 400_000, 200_000) in [(r.start, r.length, r.period) for r in found[2].runs]
    assert found[3].runs == [] and time.time() - began < 120
