"""Spelling variants, against all pairs on a small made-up vocabulary."""

import random

from tierlake.llm.spelling_variants import group_spellings, letter_runs, near_words


def near(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def vocabulary(seed, letters, n):
    pick = random.Random(seed)
    words = {"".join(pick.choice(letters) for _ in range(pick.randrange(6, 10))) for _ in range(n)}
    for w in sorted(words)[::2]:
        i = pick.randrange(len(w))
        words.add(pick.choice([w[:i] + w[i + 1 :], w[:i] + pick.choice(letters) + w[i:], w[:i] + pick.choice(letters) + w[i + 1 :]]))
    return {w: pick.choice([5, 6, 30, 31, 200, 1500, 9000]) for w in sorted(words) if len(w) >= 6}


def test_near_words_match_all_pairs(spark):
    for letters, n, block in (("ab", 150, 20_000), ("abcdeéÿ×", 250, 20_000), ("abc", 200, 7)):
        counts = vocabulary(n, letters, n)
        counts |= {"a" * 300: 7, "a" * 299: 8, "b" + "a" * 299: 8}
        found = near_words(spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3), block_words=block).collect()
        expected = {}
        for w in counts:
            others = [v for v in counts if near(v, w)]
            if others:
                best = min(others, key=lambda v: (-counts[v], v))
                expected[w] = (len(others), counts[best], best)
        assert {r.word: (r.n_near, r.best_n, r.best) for r in found} == expected
        assert len(found) == len(expected) > 50


def test_forms_lead_to_roots(spark):
    counts = {"colours": 700, "colourz": 120, "collourz": 20, "kollourz": 4, "colors": 6, "short": 900, "lonely": 5, "lonelyy": 5, "COLOURS": 10}
    words = spark.createDataFrame([(w,) for w, n in counts.items() for _ in range(n)] + [(None,)] * 9, "text string")
    found = {r.word: r for r in group_spellings(letter_runs(words)).collect()}
    assert set(found) == {"colours", "colourz", "collourz", "colors", "lonely", "lonelyy"}
    assert (found["colours"].n, found["colours"].form, found["colours"].root, found["colours"].n_near) == (710, None, "colours", 2)
    assert (found["collourz"].form, found["collourz"].form_n, found["collourz"].root) == ("colourz", 120, "colours")
    assert (found["lonely"].form, found["lonely"].n_near, found["colors"].root) == (None, 1, "colours")
    assert group_spellings(letter_runs(words.where("false"))).collect() == []


def test_runs_of_letters(spark):
    texts = spark.createDataFrame([(1, "It's ÉCOLE-école x1y", "w"), (2, None, "w"), (3, " 漢字 ", "w")], "doc_id long, text string, word string")
    expected = [(1, w) for w in ("it", "s", "École", "école", "x", "y")]
    assert sorted((r.doc_id, r.word) for r in letter_runs(texts).collect()) == sorted(expected)
