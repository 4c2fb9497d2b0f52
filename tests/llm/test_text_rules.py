"""Quality rules, line dedup and URL filters against plain Python."""

import random
import re
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeshore.llm import line_dedup, quality_rules, url_filters
from lakeshore.llm import text_blocks as tb

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_measurements_match_plain_python(docs, texts):
    got = {r.doc_id: r for r in quality_rules.ledger(docs).select("doc_id", "ledger.*", "failed").collect()}
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        triples = list(zip(words, words[1:], words[2:]))
        often = Counter(triples)
        inside = {k + j for k, t in enumerate(triples) if often[t] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside))
        assert (got[i].n_words, got[i].word_chars, got[i].n_symbols, got[i].n_dup_lines, got[i].n_repeat_words) == want
        assert bool(got[i].failed & 1) == (len(words) < 50)


def test_policies_and_ablation_agree_with_the_rows(docs):
    rows = quality_rules.ledger(docs)
    kept = rows.filter(quality_rules.passes(quality_rules.DEFAULT_POLICY)).count()
    assert quality_rules.keep_good(docs).count() == kept
    short = {r.rule: r for r in quality_rules.ablation(rows).collect()}["too_short"]
    assert short.n_failed == rows.filter("ledger.n_words < 50").count()
    assert short.n_only_this_rule == rows.filter("failed = 1").count()


def test_quality_rules_keep_odd_rows_and_columns(odd_docs, empty_docs):
    clashing = odd_docs.withColumn("ledgers", F.lit(1)).withColumn("row", F.lit(2))
    assert quality_rules.keep_good(clashing).columns == clashing.columns
    assert quality_rules.keep_good(odd_docs).count() == 3
    assert quality_rules.keep_good(empty_docs).count() == 0


def plain_units(text):
    """(line, first byte, end) of each unit: every run of words is searched for the one that ranks first."""
    data = text.encode()
    block = tb.Block(0, np.frombuffer(data, np.uint8), np.array([0, len(data)]))
    words = line_dedup._words(block)
    ranks = line_dedup._ranks(block.data, words, tb.hash_pieces(block.data, words)).tolist() if len(words.starts) else []
    cuts = {max(range(k, k + line_dedup.RUN_WORDS), key=lambda i: (-ranks[i], i)) for k in range(len(ranks) - line_dedup.RUN_WORDS + 1)}
    units, begin = [], None
    for i, (a, b) in enumerate(zip(words.starts.tolist(), words.ends.tolist())):
        begin = a if begin is None else begin
        if i in cuts or i + 1 == len(ranks) or b"\n" in data[b:words.starts[i + 1]]:
            units.append((data[:begin].count(b"\n"), begin, b))
            begin = None
    return units


def test_later_windows_of_three_units_go(docs, texts):
    got = {r.doc_id: r for r in line_dedup.drop_repeated_lines(docs).select("doc_id", "text", "line_dedup.*").collect()}
    seen, inside_lines = set(), 0
    for i, text in enumerate(texts):
        if text is None:
            assert got[i].text is None
            continue
        data, units = text.encode(), plain_units(text)
        flags = [False] * len(units)
        for k in range(len(units) - 2):
            window = tuple(b" ".join(data[a:b].split()) for _, a, b in units[k:k + 3])
            if window in seen:
                flags[k:k + 3] = [True] * 3
            seen.add(window)
        runs = [list(g) for gone, g in groupby(range(len(units)), key=lambda k: flags[k]) if gone]
        out = set()
        for run in runs:
            others = {units[k][0] for k in range(len(units)) if k not in run}
            if len({units[k][0] for k in run} - others) >= 3 or sum(units[k][2] - units[k][1] for k in run) >= line_dedup.PASSAGE_BYTES:
                out |= set(run)
        left = [data[a:b] for k, (_, a, b) in enumerate(units) if k not in out]
        assert got[i].text.encode().split() == b" ".join(left).split()
        touched = {units[k][0] for k in out}
        assert (got[i].n_lines, got[i].n_removed) == (len({u[0] for u in units}), len(touched))
        inside_lines += bool(touched & {u[0] for k, u in enumerate(units) if k not in out})
        if not out:
            assert got[i].text == text
    assert inside_lines > 3


def test_units_of_texts_without_blanks_and_equal_cuts():
    rng = random.Random(5)
    chars = [chr(c) for c in range(0x4E00, 0x4F00)] + ["。", "，"]
    for words, gap in ((chars, ""), ([f"w{i}" for i in range(300)] + ["end.", "so,"], " ")):
        for _ in range(50):
            passage = rng.choices(words, k=51)
            cut = []
            for _ in range(2):
                text = gap.join(rng.choices(words, k=30) + passage + rng.choices(words, k=30)).encode()
                units, _ = line_dedup.split_units(tb.Block(0, np.frombuffer(text, np.uint8), np.array([0, len(text)])))
                begin = text.index(gap.join(passage).encode())
                end = begin + len(gap.join(passage).encode())
                cut.append({(a - begin, b - begin) for a, b in zip(units.starts.tolist(), units.ends.tolist()) if begin <= a and b <= end})
            assert len(cut[0] & cut[1]) >= 3


def test_long_passages_inside_lines_go(spark):
    # Made-up sentences.
    passage = " ".join(f"The {x} boat left the harbour at dawn with nine people and a dog on board." for x in ("red", "blue", "green", "old"))
    short = "We thank you for reading this, please come again soon, and tell all your friends about us."
    rows = {1: f"An opening of its own. {passage} An ending of its own.\n{short}",
            2: f"Quite another first sentence 😀 stands here. {passage} Then it goes on.\n\n{short}",
            3: f"{short}\nNothing here is found in any other text, so all of it stays.  Really. \n",
            4: f"{passage}\n \nOne more line."}
    got = {r.doc_id: r for r in line_dedup.drop_repeated_lines(
        spark.createDataFrame(list(rows.items()), "doc_id long, text string")).select("doc_id", "text", "line_dedup.*").collect()}
    assert (got[1].text, got[3].text) == (rows[1], rows[3])
    assert got[2].text == f"Quite another first sentence 😀 stands here. Then it goes on.\n\n{short}"
    assert got[4].text == " \nOne more line."
    assert [(got[i].n_lines, got[i].n_removed) for i in rows] == [(2, 0), (2, 1), (2, 0), (2, 1)]


def test_line_dedup_with_odd_rows(spark, odd_docs, empty_docs):
    assert line_dedup.drop_repeated_lines(odd_docs).count() == odd_docs.count()
    assert line_dedup.drop_repeated_lines(empty_docs).count() == 0
    twice = spark.createDataFrame([(None, "a\nb\nc"), (1, "a\nb\nc"), (1, "a\nb\nc")], "doc_id long, text string")
    assert sorted((r.doc_id is None, r.text) for r in line_dedup.drop_repeated_lines(twice).collect()) == [(False, ""), (False, ""), (True, "a\nb\nc")]
    named = twice.withColumn("line_dedup", F.lit("mine"))
    with pytest.raises(ValueError):
        line_dedup.drop_repeated_lines(named)
    assert {r.line_dedup for r in line_dedup.drop_repeated_lines(named, report="cuts").collect()} == {"mine"}


def test_url_verdicts(spark):
    rules = url_filters.rule_table(spark, url_filters.SITE_RULES + url_filters.PATTERN_RULES)
    cases = {
        "http://www.Example.com/en/1": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "https://m.example.com/en/1?x=/fr/": ("m.example.com", "/en/1", "example.com/en/", "block"),
        "https://notexample.com/en/1": ("notexample.com", "/en/1", "com/", "allow"),
        "http://a.net/es/#top": ("a.net", "/es/", "net/es/", "block"),
        "http://a.net/ES/": ("a.net", "/ES/", None, "allow"),
        "http://spam-farm.org/": ("spam-farm.org", "/", None, "block"),
        "http://a.com": ("a.com", "", None, "allow"),
        "no address": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i % 3 or None, u, "x") for i, u in enumerate([*cases, "no address"])], "page_id int, url string, site string")
    rows = url_filters.judge_urls(pages, rules).select("url", "url_filter.*", "site").collect()
    assert len(rows) == len(cases) + 1
    for r in rows:
        assert (r.host, r.path, r.rule, r.verdict) == cases[r.url]
    assert url_filters.judge_urls(pages.limit(0), rules).count() == 0


def test_url_filters_keep_clashing_columns(spark):
    pages = spark.createDataFrame([(1, "http://a.com/x")], "page_id int, url string")
    for name in ("address", "best", "host", "verdict", "rule", "token", "pattern"):
        pages = pages.withColumn(name, F.lit(f"own {name}"))
    rules = url_filters.rule_table(spark, url_filters.SITE_RULES)
    row = url_filters.judge_urls(pages, rules).first()
    assert row.url_filter.verdict == "allow" and all(row[c] == f"own {c}" for c in pages.columns[2:])
    with pytest.raises(ValueError):
        url_filters.judge_urls(pages, rules, verdict="address")
