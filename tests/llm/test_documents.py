"""Quality measures, token counts and shards, against plain Python on small rows."""

import os
import random
import re
from collections import Counter

import pytest

from tierlake.llm.host_quality import judge_documents
from tierlake.llm.sharding import assign_shards, edit_map
from tierlake.llm.token_counts import count_tokens
from tierlake.session import run_folder

#: Odd texts, made up for the tests.
ODD = [None, "", " ", "\n\n", "a\n\n  b\x1c c!\x1d  d", "a   b  c\n  d\t\te   ", "it's <|endoftext|> it's", "x" * 5000, " a　b\x85 c", "ß é 漢字 🙂 " * 3, "l 1\nl 1\r\nl 1\n l 1\nl 1", "a b c a b c a b c", "one\ttwo"]


def python_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    triples = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(triples)
    repeated = {i + k for i, t in enumerate(triples) if often[t] > 1 for k in range(3)}
    seen, dup = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            dup += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(repeated)


def test_measures_match_plain_python(spark):
    pick = random.Random(5)
    texts = [*ODD, *("".join(pick.choice(["a", "b ", "é", "\n", "# ", " ", "\r\n", "<"]) for _ in range(pick.randrange(200))) for _ in range(60))]
    documents = spark.createDataFrame([(i, t, None, 7) for i, t in enumerate(texts)], "doc_id long, text string, source string, n_words int")
    found = judge_documents(documents).collect()
    assert {r.document.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found} == {i: python_measures(t) for i, t in enumerate(texts)}
    assert judge_documents(documents.where("false")).collect() == []


def test_a_bad_host_goes_and_a_small_one_stays(spark):
    good, bad = " ".join(f"w{i}" for i in range(60)), "too short"
    rows = [(h, good if i else bad) for h in range(40) for i in range(20)] + [(100, bad)] * 190 + [(100, good)] * 10 + [(200, good), (200, bad), (200, bad)]
    documents = spark.createDataFrame(rows, "source long, text string")
    kept = Counter(r.document.source for r in judge_documents(documents).where("kept").collect())
    assert kept[100] == 0 and kept[200] == 1 and kept[0] == 19


def test_token_counts_match_the_library(spark, small_dir):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = tokenizers.Tokenizer.from_file(path)
    texts = [r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("text").collect()] + ODD + ["again"] * 3
    expected = {i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    cache = run_folder(spark, "test-counts")
    half = count_tokens(documents.where("doc_id % 2 = 0"), path, cache).collect()
    stored = spark.read.parquet(cache).count()
    found = count_tokens(documents, path, cache).collect()
    assert {r.document.doc_id: r.n_tokens for r in found} == expected and len(found) == len(texts)
    assert all(expected[r.document.doc_id] == r.n_tokens for r in half)
    assert spark.read.parquet(cache).count() == len({t or "" for t in texts}) > stored


def test_shards_are_even_and_a_new_version_moves_little(spark):
    rows = [(i, 9 + (i * 7919) % 900) for i in range(20_000)] + [(None, None), (5, 5), (5, 5)]
    records = spark.createDataFrame(rows, "doc_id long, size long")
    folder = run_folder(spark, "test-map")
    found = assign_shards(records, ["doc_id"], folder, 8).collect()
    sizes, counts = Counter(), Counter()
    for r in found:
        sizes[r.shard] += r.size or 0
        counts[r.shard] += 1
    assert max(sizes.values()) - min(sizes.values()) < 0.01 * max(sizes.values()) and len(found) == len(rows)
    assert sorted((r.shard, r.slot) for r in found) == sorted((s, i) for s, n in counts.items() for i in range(n))
    more = assign_shards(records, ["doc_id"], folder, 9).collect()
    old = {r.virtual_slot: r.shard for r in found}
    assert sum(old[r.virtual_slot] != r.shard for r in more) < 0.25 * len(more)
    assert spark.read.parquet(folder).select("version").distinct().count() == 2
    assert edit_map({}, 3) == {}
    assert assign_shards(records.where("false"), ["doc_id"], run_folder(spark, "test-map"), 3).collect() == []
