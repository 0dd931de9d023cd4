"""Removal of repeated strings and passages, against brute force on small rows."""

import random
import re

import numpy as np
import pytest

from tierlake.llm import anchors, substring_dedup, suffix_dedup
from tierlake.llm.substring_dedup import SuffixAutomaton, remove_repeated_passages
from tierlake.llm.suffix_dedup import remove_repeated_strings
from tierlake.llm.tokens import Spans, Words, byte_values


def corpus(seed: int) -> list[tuple]:
    """Made-up texts that share passages, with odd rows among them."""
    pick = random.Random(seed)
    words = ["ab", "c", "déf", "ghij", "k", "ß", "mno"]
    say = lambda n: pick.choice([" ", "  ", "\n"]).join(pick.choice(words) for _ in range(n))
    shared = [say(30) for _ in range(4)]
    rows = [(i, " ".join(pick.choice([say(5), pick.choice(shared), pick.choice(shared)[5:60]]) for _ in range(pick.randrange(1, 7)))) for i in range(40)]
    return [*rows, (40, None), (41, ""), (42, "a" * 300), (43, "xy" * 90), (44, rows[3][1]), (45, rows[3][1] + " "), (None, rows[3][1]), (46, "\t \n"), (47, "a" * 130)]


@pytest.fixture(params=[1000, 3, 0], ids=["by content", "some window by window", "all window by window"])
def crowd(request, monkeypatch):
    """How many spans of one anchor are compared by content."""
    for module in (suffix_dedup, substring_dedup):
        monkeypatch.setattr(module, "CROWD", request.param)


@pytest.mark.usefixtures("crowd")
def test_strings_match_brute_force(spark):
    rows, size = corpus(1), 24
    seen, expected = {}, {}
    for doc, text in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        data = (text or "").encode()
        gone = set()
        for i in range(len(data) - size + 1):
            if seen.setdefault(data[i : i + size], (doc, i)) != (doc, i):
                gone.update(range(i, i + size))
        expected[doc] = (bytes(b for i, b in enumerate(data) if i not in gone), len(data), len(gone), sum(i - 1 not in gone for i in gone))
    whole = rows[3][1].encode()
    expected[None] = (whole, len(whole), 0, 0)
    found = remove_repeated_strings(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), size=size).collect()
    assert {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in found} == expected
    assert sum(r.n_removed for r in found) > 1000


@pytest.mark.usefixtures("crowd")
def test_passages_match_brute_force(spark):
    rows, size = corpus(2), 9
    split = lambda text: re.findall(r"[^\x20\x09-\x0D]+", text or "")
    seen, expected = {}, {}
    for doc, text in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        words, gone = split(text), set()
        for i in range(len(words) - size + 1):
            if seen.setdefault(tuple(words[i : i + size]), doc) < doc:
                gone.update(range(i, i + size))
        expected[doc] = (" ".join(w for i, w in enumerate(words) if i not in gone), len(words), len(gone))
    words = split(rows[3][1])
    expected[None] = (" ".join(words), len(words), 0)
    documents = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, n_words int, kept string").repartition(3)
    found = remove_repeated_passages(documents, size=size).collect()
    assert {r.document.doc_id: (r.kept, r.n_words, r.n_removed) for r in found} == expected
    assert all((r.document.n_words, r.document.kept) == (1, "x") for r in found)
    assert sum(r.n_removed for r in found) > 300


def test_repeated_rows_and_no_rows(spark):
    rows = [(5, "one two three four five"), (5, "one two three four five"), (6, "one two three four five")]
    for remove in (remove_repeated_strings, remove_repeated_passages):
        documents = spark.createDataFrame(rows, "doc_id long, text string")
        assert sorted(r.n_removed > 0 for r in remove(documents, size=4).collect()) == [False, False, True]
        assert remove(documents.where("false"), size=4).collect() == []


def test_a_phrase_with_many_surroundings_is_dealt_over_tasks(spark):
    """Texts made up around one phrase: each task compares few of them by content."""
    phrase = " ".join(f"p{i}" for i in range(12))
    rows = [(i, f"{' '.join(f'a{i}x{j}' for j in range(4))} {phrase} {' '.join(f'b{i}x{j}' for j in range(4))}") for i in range(400)]

    def no_crowd(batches):
        for spans in anchors.by_anchor(batches):
            assert max(np.unique(spans.column("anchor").to_numpy(), return_counts=True)[1]) <= 50
        yield from ()

    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    found = anchors.join_repeats(documents, "word", 10, 4, True, no_crowd, crowd=50).select("doc_id", "repeats").collect()
    starts = {r.doc_id: sorted(s for run in r.repeats or [] for s in range(run["start"], run["start"] + run["count"])) for r in found}
    assert starts == {0: []} | {i: [4, 5, 6] for i in range(1, 400)}


def test_automaton_names_the_first_owner():
    automaton = SuffixAutomaton()
    automaton.add([1, 2, 3, 1, 2, 4], 0)
    automaton.add([9, 2, 3, 1, 5], 1)
    assert list(automaton.owners([7, 2, 3, 1, 2, 9, 2, 3, 1, 5], 3)) == [(1, 0), (2, 0), (5, 1), (6, 0), (7, 1)]


def test_two_letter_texts_of_opposite_letters_differ():
    """Words whose hashes agree modulo any power of two: letters by the parity of ones in the position."""
    word = bytes(97 + i.bit_count() % 2 for i in range(2048))
    other = bytes(195 - b for b in word)
    data = np.frombuffer(word + b" " + other + b" " + word, np.uint8)
    first, second, again = Words(data, np.array([0, len(data)])).hashes
    assert first == again != second
    values = byte_values(data)
    assert len(set(Spans(values).windows(2048)[[0, 2049, 4098]].tolist())) == 2
