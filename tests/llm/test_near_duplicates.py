"""Near duplicates against brute force, and the signature's estimate of similarity."""

import random
from collections import Counter

import numpy as np

from tierlake.llm import near_duplicates
from tierlake.llm.near_duplicates import bags, drop_near_duplicates, find_near_duplicates, signatures
from tierlake.llm.tokens import Words, text_slices
import pyarrow as pa


def bag(text: str | None) -> Counter:
    words = (text or "").split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def alike(a: Counter, b: Counter) -> float:
    return (a & b).total() / max(1, (a | b).total())


def texts(seed: int) -> list[str | None]:
    """Made-up texts: originals, copies with a few words changed, and odd ones."""
    pick = random.Random(seed)
    say = lambda n: [f"w{pick.randrange(400)}" for _ in range(n)]
    rows = []
    for n in (60, 200, 120, 300, 90):
        words = say(n)
        for _ in range(12):
            changed = list(words)
            for _ in range(pick.randrange(0, n // 25)):
                changed[pick.randrange(n)] = "new"
            rows.append(" ".join(changed))
        rows.append(" ".join(say(n)))
    pick.shuffle(rows)
    return [*rows, None, "", "  ", "one two", "one  two", "one two three", "a b a b a b a", "b a b a b a b", "x " * 500, "x " * 520]


def test_signature_estimates_the_weighted_similarity():
    a = "the cat sat on the mat and " * 8 + " ".join(f"a{i}" for i in range(60))
    b = "the cat sat on the mat and " * 4 + " ".join(f"a{i}" for i in range(50)) + " b c d e f g"
    [(_, _, data, offsets)] = text_slices(pa.array([a, b]))
    found = signatures(*bags(Words(data, offsets)), 2, slots=20_000)
    assert abs(np.mean(found[0] == found[1]) - alike(bag(a), bag(b))) < 0.015


def test_classes_match_brute_force(spark):
    rows = texts(3)
    bags_of = [bag(t) for t in rows]
    label = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if alike(bags_of[i], bags_of[j]) >= 0.8 and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    documents = spark.createDataFrame([*enumerate(rows), (None, rows[0]), (0, rows[0])], "doc_id long, text string").repartition(4)
    found = {r.doc_id: r.class_id for r in find_near_duplicates(documents).collect()}
    assert found == dict(enumerate(label))
    kept = [r.doc_id for r in drop_near_duplicates(documents).collect()]
    assert sorted(set(kept) - {None}) == sorted(set(label)) and None in kept


def test_all_links_of_a_large_group_are_found(spark, monkeypatch):
    """Made-up copies of one text, most pairs of which are just below the threshold."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 100)
    pick = random.Random(5)
    words = [f"w{i}" for i in range(150)]
    rows = []
    for _ in range(500):
        changed = list(words)
        for at in pick.sample(range(150), pick.choice((2, 3, 4, 4, 4))):
            changed[at] = f"new{pick.randrange(50)}"
        rows.append(" ".join(changed))
    [(_, _, data, offsets)] = text_slices(pa.array(rows))
    text, shingle, count = bags(Words(data, offsets))
    assert count.max() == 1
    has = np.zeros((len(rows), len(np.unique(shingle))), np.float32)
    has[text, np.unique(shingle, return_inverse=True)[1]] = 1
    shared, size = has @ has.T, has.sum(axis=1)
    links = (shared >= 0.8 * (size[:, None] + size - shared) - 1e-3).sum(axis=1) - 1
    documents = spark.createDataFrame([*enumerate(rows)], "doc_id long, text string").repartition(4)
    found = {r.doc_id: r.n_links for r in find_near_duplicates(documents).collect()}
    # a pair at the threshold is missed three times in a million
    assert sum(abs(found[i] - n) for i, n in enumerate(links.tolist())) <= 1e-5 * links.sum()


def test_short_texts_with_a_word_appended(spark):
    """Made-up texts of 7 to 9 words, each with a copy that is one word longer."""
    rows = []
    for i in range(60):
        words = [f"w{i}-{k}" for k in range(8 + i % 3)]
        rows += [" ".join(words[:-1]), " ".join(words)]
    expected = {i: i - 1 if i % 2 and alike(bag(rows[i - 1]), bag(rows[i])) >= 0.8 else i for i in range(len(rows))}
    assert sum(i != k for i, k in expected.items()) == 40
    documents = spark.createDataFrame([*enumerate(rows)], "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in find_near_duplicates(documents).collect()} == expected


def test_no_documents(spark):
    assert find_near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
