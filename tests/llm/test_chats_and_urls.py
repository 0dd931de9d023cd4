"""Chat formatting read back, and URL verdicts, on made-up rows."""

import hashlib
import random
from itertools import combinations

from pyspark.sql import functions as F

from tierlake.llm.chat_format import chat_digests, format_chats
from tierlake.llm.url_filter import held_out_quality, judge_urls, mine_rules, url_tokens

#: Made-up turns, some of which imitate the template's marks and escapes.
TURNS = [
    (1, 0, "system", "be kind"), (1, 1, "user", "\\### Assistant: </turn> ok"), (1, 2, "assistant", "\\b \\o \\\\ </tu</turn>rn> ### x: y"),
    (2, 5, "user", None), (2, 7, "assistant", ""), (3, 0, "assistant", " </turn>\n"), (3, 0, "assistant", " </turn>\n"), (4, 0, None, "x"),
    (5, 1, "assistant", "é漢🙂 "), (5, 0, "user", "</turn"), (None, 0, "a: b###", "\n\n"),
]


def test_chats_are_read_back(spark):
    found = {r.conv_id: r for r in chat_digests(spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert set(found) == {t[0] for t in TURNS}
    for conv, row in found.items():
        turns = sorted(((t[1], t[2] or "", t[3] or "") for t in TURNS if t[0] == conv))
        loss = "".join(text for _, role, text in turns if role == "assistant")
        assert (row.n_turns, row.turns_sha256) == (len(turns), sha("".join(f"{role}\n{text}\n" for _, role, text in turns)))
        assert (row.loss_chars, row.loss_sha256) == (len(loss), sha(loss))
    assert {c for c, r in found.items() if r.valid} == {1, 2, 5}


def test_marks_stand_outside_texts_only(spark):
    chats = format_chats(spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string"))
    texts = chats.select(F.explode("segments").alias("s"), F.expr("size(segments)")).where("s.loss").select("s.text").collect()
    assert texts and not any("###" in r.text or "</turn>" in r.text for r in texts)


def test_url_verdicts(spark):
    rules = {"org/": "allow", "example.org/es/": "block", "com/de/": "block"}
    urls = {
        "https://A.Example.ORG/es/1?x": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "http://org/": ("org", "/", "org/", "allow"),
        "http://borg/x": ("borg", "/x", None, "allow"),
        "http://x.org": ("x.org", "", None, "allow"),
        "x.org/es/": ("", "", None, "allow"),
        "a://b.com/de/#://c": ("b.com", "/de/", "com/de/", "block"),
        None: ("", "", None, "allow"),
        "http://bad-bets.net/de/9": ("bad-bets.net", "/de/9", None, "block"),
    }
    many = [f"http://s{i}.com/de/{i}" for i in range(40)] + [f"http://s{i}.org/fr/{i}" for i in range(40)]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate([*urls, *many, None])], "page_id long, url string, host string")
    found = judge_urls(pages, rules).collect()
    assert len(found) == pages.count()
    assert {r.page.url: (r.host, r.path, r.rule, r.verdict) for r in found if r.page.url in urls} == urls
    assert judge_urls(pages.where("false"), rules).collect() == []


def test_all_parts_of_a_path_are_tokens(spark):
    [row] = spark.range(1).select(url_tokens(F.lit("a.org"), F.lit("/en/news/2024/sport")).alias("tokens")).collect()
    assert row.tokens == ["host:a", "host:org", "path:0", "path:en", "path:news", "path:sport", "top:org"]


def test_mined_rules_match_plain_counting(spark):
    """Made-up URLs; a combination tells a verdict if enough URLs with it have that verdict."""
    pick = random.Random(2)
    urls = [(sorted({"top:com", *pick.sample(["host:bets", "host:news", "path:en", "path:de", "path:x"], 2)}),) for _ in range(300)]
    verdict = lambda tokens: "block" if {"host:bets", "path:de"} <= set(tokens) or pick.random() < 0.03 else "allow"
    labelled = [(tokens, verdict(tokens)) for (tokens,) in urls] + [(["host:rare", "top:net"], "block")] * 3
    mined = mine_rules(spark.createDataFrame(labelled, "tokens array<string>, verdict string"), 0.01, 0.9, least=5).collect()
    expected = {}
    for size in (1, 2, 3):
        for part in combinations(sorted({t for tokens, _ in labelled for t in tokens}), size):
            own = [v for tokens, v in labelled if set(part) <= set(tokens)]
            for v in ("allow", "block"):
                if own.count(v) >= 5 and own.count(v) / len(own) >= 0.9:
                    as_sure = own.count(v) / len(own)
                    if not any(w == v and set(p) < set(part) and c >= as_sure for (p, w), c in expected.items()):
                        expected[part, v] = as_sure
    assert {(tuple(r.tokens), r.verdict) for r in mined} == set(expected) and any(v == "block" for _, v in expected)
    table = spark.createDataFrame(labelled, "tokens array<string>, verdict string")
    [quality] = held_out_quality(table, parts=2).collect()
    assert quality.precision is None or 0 <= quality.precision <= 1
