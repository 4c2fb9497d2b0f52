"""Conversation repair against a search over all edits, turn by turn. All turns are made up for these tests."""

import hashlib
import heapq
import random
import re

import pytest

from lakeshore.llm import conversation_repair as cr

SCHEMA = "conv_id long, turn long, role string, text string, extra string"


def cheapest(turns):
    """(cost, audit) of the cheapest edits by uniform-cost search; turns are (role, must_go, is_cut)."""
    queue = [(0, "", 0, "")]
    done = set()
    while queue:
        cost, audit, i, kept = heapq.heappop(queue)
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", kept):
            return cost, audit, kept
        if (i, kept[-1:], kept == "s") in done or not re.fullmatch("(s?(ua)*u?)?", kept):
            continue
        done.add((i, kept[-1:], kept == "s"))
        for r in "ua":
            heapq.heappush(queue, (cost + 2, audit + "I", i, kept + r))
        if i < len(turns):
            role, must_go, cut = turns[i]
            heapq.heappush(queue, (cost + 3, audit + "D", i + 1, kept))
            if not must_go:
                heapq.heappush(queue, (cost + cut, audit + "K", i + 1, kept + role[:1]))
                for r in "ua":
                    heapq.heappush(queue, (cost + 2 + cut, audit + "R", i + 1, kept + r))
    raise AssertionError("no repair")


def expected(rows):
    """The report of one conversation in plain Python."""
    rows = [(t, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], hashlib.md5(r[2].encode()).digest()))
    seen, turns, faults = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in rows:
        tail = text.rstrip(" \t\n\x0b\x0c\r")
        fault = "blank" if not tail else "duplicate" if (role, text) in seen else "truncated" if tail[-1] not in ".!?" else None
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        turns.append((role, fault in ("blank", "duplicate"), fault == "truncated"))
    numbers = [t for t, _, _ in rows if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum((a[1][:1] + b[1][:1]) not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, audit, kept = cheapest(turns)
    out, i = [], 0
    for edit in audit:
        role = {"u": "user", "a": "assistant"}.get(kept[len(out):len(out) + 1])
        if edit == "I":
            out.append(f"{role}:")
            continue
        if edit == "K":
            out.append(f"{rows[i][1]}:{rows[i][2]}")
        elif edit == "R":
            out.append(f"{role}:{rows[i][2]}")
        i += 1
    return (gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, audit,
            hashlib.sha256("\n".join(out).encode()).hexdigest())


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(5)
    texts = ["Yes.", "No!", "Why?", "cut off", "", " \t ", None, "Ünï. \n", "漢字", "Fine. "]
    out = {None: [(0, "user", "Hello."), (1, "assistant", "Hi.")], -1: [(None, None, None)], -2: [(None, "system", "Be kind.")],
           -3: [(0, "user", "x" * 50_000 + "."), (0, "user", "x" * 50_000 + "."), (9, "assistant", "ok")]}
    for c in range(150):
        turns = [(rng.choice([None, *range(8)]), rng.choice(["user", "assistant", "system", "tool", "user", "assistant", None]), rng.choice(texts))
                 for _ in range(rng.randint(1, 9))]
        out[c] = turns + turns[:rng.randint(0, 2)]
    return out


def test_reports_match_a_search_over_all_edits(spark, conversations):
    rows = [(c, t, r, x, "other") for c, turns in conversations.items() for t, r, x in turns]
    random.Random(1).shuffle(rows)
    got = {r[0]: tuple(r)[1:] for r in cr.repair_report(spark.createDataFrame(rows, SCHEMA).repartition(7)).collect()}
    assert len(got) == len(conversations)
    for c, turns in conversations.items():
        assert got[c] == expected(turns), (c, turns)


def test_long_conversations_and_shared_endings_are_solved_alike():
    rng = random.Random(3)
    signatures = ["".join(rng.choices("suaUAox", k=rng.randint(0, 12))) for _ in range(400)]
    signatures = sorted(set(signatures), key=lambda s: s[::-1])
    frame = cr.pd.DataFrame({"signature": signatures})
    solved = cr.pd.concat(cr._solve(iter([frame[:50], frame[50:]])))
    for s, cost, audit in solved.itertuples(index=False):
        turns = [(t.lower(), t == "x", t.isupper()) for t in s]
        assert (cost, audit) == cheapest(turns)[:2], s
    (cost, audit), = (row[1:] for row in next(iter(cr._solve(iter([cr.pd.DataFrame({"signature": ["ua" * 20_000 + "u"]})])))).itertuples(index=False))
    assert cost == 2 and audit.count("I") == 1


def test_no_conversations_and_lost_ones(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert cr.repair_report(none).count() == 0
    ids = spark.createDataFrame([(7,), (7,), (None,)], "conv_id long")
    rows = cr.with_lost_conversations(cr.repair_report(none), ids).collect()
    assert sorted(tuple(r)[1:] for r in rows) == [(0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())] * 2


def test_repaired_turns_are_sound(spark, conversations):
    rows = [(c, t, r, x, "") for c, turns in conversations.items() for t, r, x in turns]
    frame = spark.createDataFrame(rows, SCHEMA)
    by_conv = {}
    for r in cr.repair_turns(frame, cr.audit_conversations(frame)).collect():
        by_conv.setdefault(r.conv_id, []).append((r.position, r.role))
    assert by_conv[None] == [(0, "user"), (1, "assistant")]
    for turns in by_conv.values():
        assert re.fullmatch("s?(ua)+", "".join(role[0] for _, role in sorted(turns)))
