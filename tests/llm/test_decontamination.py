"""Benchmark items planted in made-up text are found, and nothing else."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa

from tierlake.llm import decontamination
from tierlake.llm.decontamination import STRIDE, THRESHOLD, ItemIndex, find_contaminated, split_items


def leaks(documents, items):
    return {r.document.doc_id: r.item_ids for r in find_contaminated(documents, items).collect() if r.item_ids}


def test_planted_items_are_found(spark):
    pick = random.Random(9)
    common = ["the", "of", "and", "to", "in"]
    say = lambda n: " ".join(pick.choice(common) if pick.random() < 0.4 else f"w{pick.randrange(3000)}" for _ in range(n))
    items = [(i, f"{say(pick.randrange(8, 50))}? {say(pick.randrange(1, 8))}.") for i in range(150)] + [(900, None), (901, ""), (902, "Xylo yes."), (903, "zebra")]
    rows, expected = [], {}
    for i in range(400):
        text = say(pick.randrange(0, 900))
        if i % 4 == 0:
            item = pick.randrange(150)
            words = text.split()
            at = pick.randrange(len(words) + 1)
            text = " ".join([*words[:at], items[item][1], *words[at:]])
            expected[i] = [item]
        elif i % 4 == 1:  # a question alone, and single words of an item, are no leak
            words = items[i % 150][1].split()
            text += " " + " ".join(pick.sample(words, len(words)))
        rows.append((i, text, "x"))
    rows += [(2000, "clean words and Xylo yes. and so on", "x"), (2001, "Xylo said yes.", "x"), (2002, f"{say(300)} zebra", "x")]
    expected |= {2000: [902], 2002: [903]}
    rows += [(1000, None, "x"), (None, items[3][1], "x"), (0, rows[0][1], "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, item_id string").repartition(3)
    benchmark = split_items(spark.createDataFrame(items, "item_id long, text string"))
    assert leaks(documents, benchmark) == expected | {None: [3]}
    assert find_contaminated(documents.where("false"), benchmark).collect() == []
    assert leaks(documents, benchmark.where("false")) == {}


def test_long_items_are_found(spark):
    """Made-up items of up to 20,000 words, copied word for word or only in part."""
    pick = random.Random(4)
    say = lambda n: " ".join(f"w{pick.randrange(3000)}" for _ in range(n))
    items = [(i, say(n), say(5)) for i, n in enumerate([20, 60, 61, 130, 260, 350, 450, 900, 3000, 20_000])]
    rows = [(i, f"{say(pick.randrange(200))} {question} {answer} {say(90)}") for i, question, answer in items]
    rows += [(100 + i, " ".join(question.split()[: len(question.split()) // 2])) for i, question, _ in items]
    benchmark = spark.createDataFrame(items, "item_id long, question string, answer string")
    assert leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark) == {i: [i] for i, _, _ in items}


def test_rows_without_an_id_have_their_own_verdict(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "PARTS", 2)  # several indexes
    items = [(i, f"made up question {i} with some more words in it {i}", f"and answer number {i}") for i in range(5)]
    rows = [(None, f"{items[3][1]} {items[3][2]}"), (None, "a clean text of more than five words"), (None, None)]
    found = find_contaminated(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, question string, answer string"))
    assert sorted((r.document.text or "", r.item_ids) for r in found.collect()) == sorted([(rows[0][1], [3]), (rows[1][1], []), ("", [])])


def test_retrieval_matches_plain_bm25():
    """All parts above the threshold, in every passage, against scores worked out one by one."""
    pick = random.Random(11)
    say = lambda n: " ".join(f"w{int(pick.paretovariate(0.6)) % 400}" for _ in range(n))
    index = ItemIndex([(i, say(pick.randrange(1, 40)), say(3)) for i in range(80)])
    words = " ".join([say(1500), *(say(40) for _ in range(5))])
    hashes = decontamination._word_hashes(words)
    place = np.arange(len(hashes)) // STRIDE
    scores = {}
    for t, term in enumerate(index.terms.tolist()):
        for at in range(index.first[t], index.first[t + 1]):
            scores.setdefault(int(index.part[at]), {})[term] = index.score[at]
    expected = set()
    for p in range(place[-1] + 1):
        inside = set(hashes[(place == p) | (place == p + 1)].tolist())
        expected |= {(p, part) for part, own in scores.items() if sum(s for t, s in own.items() if t in inside) >= THRESHOLD}
    found = {pair for pair in zip(*(x.tolist() for x in index.candidates(hashes, place)))}
    assert found == expected and len(expected) > 20


def test_a_very_long_text_takes_bounded_memory():
    pick = np.random.default_rng(3)
    text = " ".join(f"w{n}" for n in pick.integers(0, 20_000, 3_500_000)) + " one made up question ? its answer"
    index = ItemIndex([(i, " ".join(f"w{n}" for n in pick.integers(0, 20_000, 30)), "so") for i in range(10_000)] + [(10_000, "one made up question ?", "its answer")])
    none = pa.array([[]], pa.list_(pa.int64()))
    batch = pa.RecordBatch.from_arrays([pa.array([1]), pa.array([text]), none], ["document", "text", "item_ids"])
    tracemalloc.start()
    [found] = index.search(iter([batch]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.column("item_ids").to_pylist() == [[10_000]] and len(text) > 20_000_000 and peak < 1_000_000_000
