"""Repair of conversations whose turns were lost, repeated, cut off or given the wrong role.

A sound conversation is an optional system turn and then pairs of a user and
an assistant turn. What can be done about a conversation, and at what cost,
depends only on its signature: the role initial and the fault of each turn.
Signatures repeat a lot and share endings even more, so the cheapest repair is
worked out on an automaton that shares suffixes: each different ending is one
node, and its cost-to-go and best edit are found once for each state of the
grammar. The distinct signatures are sorted by their ends, so a task needs
only the nodes of the ending at hand.

Edits and costs: Keep 0; Rerole to user or assistant 2; Delete 3, the only
choice for blank and repeated turns; Insert an empty user or assistant turn 2.
A truncated turn that stays adds 1.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.llm.exchange import stored

BLANKS = " \t\n\x0b\x0c\r"
LEGAL_PAIRS = ("su", "ua", "au")
COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal"]

# States of the grammar: 0 at the start, 1 after the system turn, 2 after a user turn, 3 after an assistant turn.
# The turn that a state needs next, and the state that it leads to.
NEEDED = ("u", "u", "a", "u")
REACHED = (2, 2, 3, 2)
ENDS = (0, 3)
ROLES = {"u": "user", "a": "assistant"}
MUST_GO = "x"  # a turn that is blank or repeated
NEVER = 1 << 60

Node = tuple[list[int], list[str]]


def _with_inserts(costs: list[int], edits: list[str]) -> Node:
    """Allow inserted turns before what the node stands for; two of them lead through every state that they can reach."""
    for _ in range(2):
        for state in range(4):
            by_insert = 2 + costs[REACHED[state]]
            if (by_insert, "I") < (costs[state], edits[state]):
                costs[state], edits[state] = by_insert, "I"
    return costs, edits


def end_node() -> Node:
    """The empty ending: nothing is left to do in a state that may end."""
    return _with_inserts([0 if s in ENDS else NEVER for s in range(4)], ["" for _ in range(4)])


def extend(turn: str, rest: Node) -> Node:
    """The node for ``turn`` followed by the ending ``rest``: cost-to-go and first edit by state, ties to the least letter."""
    costs, edits = [], []
    after = rest[0]
    late = 1 if turn.isupper() else 0
    for state in range(4):
        choices = [(3 + after[state], "D")]
        if turn != MUST_GO:
            if turn.lower() == NEEDED[state]:
                choices.append((late + after[REACHED[state]], "K"))
            elif turn.lower() == "s" and state == 0:
                choices.append((late + after[1], "K"))
            choices.append((2 + late + after[REACHED[state]], "R"))
        cost, edit = min(choices)
        costs.append(cost)
        edits.append(edit)
    return _with_inserts(costs, edits)


def read_audit(signature: str, nodes: list[Node]) -> tuple[int, str]:
    """Follow the best edits from the start; ``nodes[i]`` stands for the last ``i`` turns."""
    left, state, edits = len(signature), 0, []
    while left or nodes[0][1][state]:
        edit = nodes[left][1][state]
        edits.append(edit)
        if edit == "K" and signature[len(signature) - left].lower() == "s":
            state = 1
        elif edit != "D":
            state = REACHED[state]
        left -= edit != "I"
    return nodes[len(signature)][0][0], "".join(edits)


def _solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Signatures sorted by their ends: each shares the nodes of the ending it has in common with the one before."""
    nodes, before = [end_node()], ""
    for batch in batches:
        costs, audits = [], []
        for signature in batch["signature"]:
            backwards = signature[::-1]
            shared = 0
            while shared < min(len(before), len(backwards)) and before[shared] == backwards[shared]:
                shared += 1
            del nodes[shared + 1:]
            for turn in backwards[shared:]:
                nodes.append(extend(turn, nodes[-1]))
            before = backwards
            cost, audit = read_audit(signature, nodes)
            costs.append(cost)
            audits.append(audit)
        yield pd.DataFrame({"signature": batch["signature"], "cost": costs, "audit": audits})


def solve_signatures(signatures: DataFrame) -> DataFrame:
    """The cheapest repair of every distinct ``signature``: its cost and audit (the edits' initials in order)."""
    by_end = F.reverse("signature")
    return (signatures.select("signature").distinct().repartitionByRange(by_end).sortWithinPartitions(by_end)
            .mapInPandas(_solve, "signature string, cost long, audit string"))


def _turns(conversations: DataFrame) -> DataFrame:
    """The four columns that count, nulls in role and text read as one space, and a digest that orders equal turns."""
    text = F.coalesce(F.col("text"), F.lit(" "))
    return conversations.select("conv_id", "turn", F.coalesce(F.col("role"), F.lit(" ")).alias("role"), text.alias("text"),
                                F.unhex(F.md5(text)).alias("digest"))


def _order() -> list[Column]:
    return [F.col("turn").asc_nulls_first(), F.col("role"), F.col("digest")]


def audit_conversations(conversations: DataFrame) -> DataFrame:
    """One row for each conversation: its faults, and the cheapest edits that make it sound.

    Turns are taken by ``turn``, nulls first; turns of one number by role and
    text digest, so the input's order plays no part. A null role or text counts
    as one space, and a null ``conv_id`` as a conversation of its own. Each turn
    counts with its first fault: blank, duplicate (role and text were there
    before), truncated (no end mark). ``gaps`` are missing turn numbers, ``illegal``
    are neighbours whose roles may not follow each other. Texts stay out of the
    shuffle; a conversation takes a few bytes for each turn.
    """
    tail = F.rtrim(F.col("text"), F.lit(BLANKS))
    flags = (_turns(conversations)
             .select("conv_id", "turn", "role", "digest", (tail == "").alias("is_blank"),
                     (~F.right(tail, F.lit(1)).isin(".", "!", "?")).alias("is_cut"))
             .repartition("conv_id"))
    same = Window.partitionBy("conv_id", "role", "digest").orderBy(F.col("turn").asc_nulls_first())
    along = Window.partitionBy("conv_id").orderBy(*_order())
    first = F.left("role", F.lit(1))
    seen = (flags.withColumn("copy", F.row_number().over(same))
            .withColumn("place", F.row_number().over(along))
            .withColumn("pair", F.concat(F.lag(first).over(along), first))
            .withColumn("new_turn", F.col("turn").isNotNull() & ~F.lag("turn").over(along).eqNullSafe(F.col("turn"))))
    is_copy = ~F.col("is_blank") & (F.col("copy") > 1)
    is_cut = ~F.col("is_blank") & (F.col("copy") == 1) & F.col("is_cut")
    role = F.when(first.isin("s", "u", "a"), first).otherwise("o")
    letter = (F.when(F.col("is_blank") | is_copy, F.lit(MUST_GO)).when(is_cut, F.upper(role)).otherwise(role))
    letters = F.array_sort(F.collect_list(F.struct("place", letter.alias("letter"))))
    audits = seen.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).cast("long").alias("gaps"),
        F.count_if("is_blank").alias("blank"), F.count_if(is_copy).alias("duplicate"), F.count_if(is_cut).alias("truncated"),
        F.count_if(F.col("pair").isNotNull() & ~F.col("pair").isin(*LEGAL_PAIRS)).alias("illegal"),
        F.array_join(letters["letter"], "").alias("signature"))
    audits = stored(audits, "conversation_audit")
    return audits.join(solve_signatures(audits), "signature").select("conv_id", *COUNTS, "cost", "audit")


def _edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns sorted by conversation, each led by its audit, to repaired turns in order."""
    conv, edits, at, state, place = None, "", 0, 0, 0
    rows: list[tuple] = []

    def put(role: str, text: str) -> None:
        nonlocal place
        rows.append((conv, place, role, text))
        place += 1

    def insert() -> None:
        """Insert the turns that come before the next one of the input, or at the end."""
        nonlocal at, state
        while at < len(edits) and edits[at] == "I":
            put(ROLES[NEEDED[state]], "")
            state = REACHED[state]
            at += 1

    for batch in batches:
        kind = batch.schema.field("conv_id").type
        for next_conv, audit, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "audit", "role", "text"))):
            if audit is not None:
                insert()
                conv, edits, at, state, place = next_conv, audit, 0, 0, 0
                continue
            insert()
            edit = edits[at]
            at += 1
            if edit == "K":
                put(role, text)
                state = 1 if role[:1] == "s" else REACHED[state]
            elif edit == "R":
                put(ROLES[NEEDED[state]], text)
                state = REACHED[state]
        yield _repaired(rows, kind)
        rows = []
    insert()
    if rows:
        yield _repaired(rows, kind)


def _repaired(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [(), (), (), ()]
    return pa.RecordBatch.from_arrays(
        [pa.array(v, type=t) for v, t in zip(columns, (kind, pa.int64(), pa.string(), pa.string()))],
        names=["conv_id", "position", "role", "text"])


def repair_turns(conversations: DataFrame, audits: DataFrame) -> DataFrame:
    """The repaired turns: ``conv_id``, ``position`` from 0, ``role``, ``text``.

    ``audits`` comes from :func:`audit_conversations` for the same turns. Each
    partition holds whole conversations, one after the other and in order; they
    are streamed, so a long conversation needs no more memory than a short one.
    """
    turns = _turns(conversations).withColumn("audit", F.lit(None).cast("string"))
    both = turns.unionByName(audits.select("conv_id", "audit"), allowMissingColumns=True)
    kind = conversations.schema["conv_id"].dataType.simpleString()
    return (both.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *_order())
            .select("conv_id", "audit", "role", "text")
            .mapInArrow(_edit, f"conv_id {kind}, position long, role string, text string"))


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    running = None
    conv, kind = None, None

    def close() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([conv], type=kind), pa.array([running.hexdigest()])],
                                          names=["conv_id", "repaired_sha256"])

    for batch in batches:
        kind = batch.schema.field("conv_id").type
        for next_conv, place, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "position", "role", "text"))):
            if place == 0:
                if running is not None:
                    yield close()
                conv, running = next_conv, hashlib.sha256()
            else:
                running.update(b"\n")
            running.update(f"{role}:{text}".encode())
    if running is not None:
        yield close()


def repair_report(conversations: DataFrame) -> DataFrame:
    """The audit of every conversation, with the SHA-256 of its repaired ``role:text`` lines."""
    audits = stored(audit_conversations(conversations), "conversation_plan")
    kind = conversations.schema["conv_id"].dataType.simpleString()
    # The digest follows the repair within each partition, where the turns are in order.
    digests = (repair_turns(conversations, audits).mapInArrow(_digest, f"conv_id {kind}, repaired_sha256 string")
               .withColumnRenamed("conv_id", "_repaired"))
    nothing = hashlib.sha256().hexdigest()
    return (audits.join(digests, F.col("conv_id").eqNullSafe(F.col("_repaired")), "left")
            .select("conv_id", *COUNTS, "cost", "audit", F.coalesce("repaired_sha256", F.lit(nothing)).alias("repaired_sha256")))


def with_lost_conversations(report: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """Add the conversations of ``conv_ids`` that have no turn left: zeros, no edits, the hash of nothing."""
    ids = conv_ids.select(F.col("conv_id").alias("_id")).distinct()
    zero = {**{c: 0 for c in [*COUNTS, "cost"]}, "audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return (ids.join(report, F.col("_id").eqNullSafe(F.col("conv_id")), "left").drop("conv_id")
            .withColumnRenamed("_id", "conv_id").fillna(zero))
