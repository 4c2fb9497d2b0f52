"""Jaccard similarity join over word n-grams, by vertical partitioning.

The global order of all n-grams is cut into fragments. In the first step every
task works on one fragment of all documents:

1. Each document's set of n-gram hashes is dealt out to the fragments. A
   fragment finds the n-grams that occur in two or more different sets. A set
   of which too few n-grams recur can't have a partner and is done.
2. The remaining sets order their n-grams from rare to frequent. Two sets that
   are similar enough share one of the first few, which gives candidate pairs.
3. The overlap of a candidate pair is counted in one row that holds both whole
   sets, part by part.

Equal sets are one node throughout, and pairs inside a component that is
already known are never listed, so thousands of copies cost thousands of
links, not millions. No link between different components is lost.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm import exchange as ex
from lakeshore.llm import text_blocks as tb
from lakeshore.llm.components import components
from lakeshore.llm.exchange import stored
from lakeshore.session import table_path

NGRAM_WORDS = 5
SIMILAR_PERCENT = 75
# Fragments in which a pair's overlap is counted; a long document's set is cut into as many pieces.
OVERLAP_FRAGMENTS = 8
# Turns that join groups cheaply before all remaining candidates are compared; they change the work, not the result.
LEADER_TURNS = 4
# The sets that share an n-gram are dealt into so many blocks by their name when remaining pairs are listed.
PAIR_BLOCKS = 128

_OWNERS = {"nodes": np.int64, "sizes": np.int32}


def sets_of(block: tb.Block, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct n-gram hashes, grouped by text; their number; and a hash that names the whole set."""
    words = tb.split_words(tb.Block(block.first, tb.LOWER[block.data], block.bounds))
    hashes = tb.hash_pieces(tb.LOWER[block.data], words)
    n_words = np.diff(words.bounds)
    owner = words.owners()
    starts = np.flatnonzero(tb.window_starts(words.bounds, size))
    grams, owner = tb.hash_windows(hashes, size)[starts], owner[starts]
    for length in range(1, size):  # a text of fewer words is one n-gram
        short = np.flatnonzero(n_words == length)
        at = words.bounds[:-1][short]
        whole = np.full(len(short), length, dtype=np.uint64)
        for i in range(length):
            whole = tb.mix(whole + hashes[at + i])
        grams, owner = np.r_[grams, whole], np.r_[owner, short]
    # Within one text each hash once: sort by hash, then by text (stable), and drop equal neighbours.
    order = np.argsort(grams)
    order = order[np.argsort(owner[order].astype(np.uint16 if len(block) < 1 << 16 else np.int64), kind="stable")]
    grams, owner = grams[order], owner[order]
    fresh = np.ones(len(grams), dtype=bool)
    fresh[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
    grams, owner = grams[fresh], owner[fresh]
    sizes = np.bincount(owner, minlength=len(block))
    sums = np.zeros(len(grams) + 1, dtype=np.uint64)
    np.cumsum(tb.mix(grams + np.uint64(1)), out=sums[1:])
    edges = np.r_[0, np.cumsum(sizes)]
    return grams, sizes, tb.mix(sums[edges[1:]] - sums[edges[:-1]] + sizes.astype(np.uint64)).view(np.int64)


def with_sets(docs: DataFrame, size: int = NGRAM_WORDS) -> DataFrame:
    """``docs`` with the struct ``grams``: n (size of the text's n-gram set) and node (a 64-bit name of the set)."""
    def measure(block: tb.Block) -> dict[str, np.ndarray]:
        _, sizes, nodes = sets_of(block, size)
        return {"n": sizes, "node": nodes}
    return docs.withColumn("grams", tb.measured(measure, "n long, node long"))


def _deal(size: int, targets: int):
    """Deal every text's n-grams out to the fragments, equal sets of a task only once."""
    def task(batches):
        held, n = [], 0

        def flush():
            grams, sizes, nodes = (np.concatenate(x) for x in zip(*held))
            nodes, first = np.unique(nodes, return_index=True)
            keep = np.zeros(len(sizes), dtype=bool)
            keep[first] = True
            grams, names = grams[np.repeat(keep, sizes)], np.concatenate([h[2] for h in held])[keep]
            sizes = sizes[keep]
            return ex.pack(ex.target_of(grams, targets), np.repeat(np.arange(len(sizes)), sizes),
                           {"nodes": names, "sizes": sizes.astype(np.int32)}, {"grams": grams})

        for batch in batches:
            for block in tb.blocks(batch.column("text")):
                held.append(sets_of(block, size))
                n += len(held[-1][0])
                if n >= ex.PACK_VALUES:
                    yield from flush()
                    held, n = [], 0
        if held:
            yield from flush()
    return task


def _recurring(targets: int):
    """In one fragment, the n-grams found in two sets or more, sent on by set with their frequency."""
    def task(table: pa.Table) -> pa.Table:
        x = ex.unpack(table, {**_OWNERS, "counts": np.int32, "grams": np.uint64})
        nodes, first = np.unique(x["nodes"], return_index=True)
        once = np.zeros(len(x["nodes"]), dtype=bool)
        once[first] = True
        owner = np.repeat(np.arange(len(once)), x["counts"])
        mine = once[owner]
        grams, owner = x["grams"][mine], owner[mine]
        again = tb.repeated(grams)
        grams, owner = grams[again], owner[again]
        _, which, freq = np.unique(grams, return_inverse=True, return_counts=True)
        packed = ex.pack(ex.target_of(tb.mix(x["nodes"].view(np.uint64)), targets)[owner], owner,
                         {n: x[n] for n in _OWNERS}, {"grams": grams, "freq": freq[which].astype(np.int32)})
        return pa.Table.from_batches(list(packed), schema=_arrow(["nodes", "sizes", "counts", "grams", "freq"]))
    return task


def _arrow(names: list[str]) -> pa.Schema:
    return pa.schema([("target", pa.int32()), *((n, pa.binary()) for n in names)])


def _promising(percent: int):
    """Put the recurring n-grams of each set together, from rare to frequent; drop sets with too few of them."""
    def task(table: pa.Table) -> pa.Table:
        x = ex.unpack(table, {**_OWNERS, "counts": np.int32, "grams": np.uint64, "freq": np.int32})
        owner = np.repeat(np.arange(len(x["nodes"])), x["counts"])
        nodes, which = np.unique(x["nodes"], return_inverse=True)
        owner = which[owner]
        sizes = np.zeros(len(nodes), dtype=np.int64)
        sizes[which] = x["sizes"]
        found = np.bincount(owner, minlength=len(nodes))
        enough = 100 * found >= percent * sizes
        keep = enough[owner]
        owner, grams, freq = owner[keep], x["grams"][keep], x["freq"][keep]
        order = np.lexsort((grams, freq, owner))
        lists = pa.ListArray.from_arrays(np.r_[0, np.cumsum(found[enough])].astype(np.int32),
                                         pa.array(grams[order].view(np.int64)))
        return pa.table({"node": nodes[enough], "n": sizes[enough], "grams": lists})
    return task


def promising_sets(docs: DataFrame, size: int = NGRAM_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Sets that may have a partner: node, n, and their recurring n-grams in global order (rare first)."""
    targets = ex.n_targets(docs.sparkSession)
    dealt = docs.select(tb.as_bytes("text").alias("text")).mapInArrow(
        _deal(size, targets), ex.schema(_OWNERS, {"grams": np.uint64}))
    recurring = dealt.groupBy("target").applyInArrow(
        _recurring(targets), ex.schema(_OWNERS, {"grams": np.uint64, "freq": np.int32}))
    return recurring.groupBy("target").applyInArrow(_promising(percent), "node long, n long, grams array<long>")


def _openings(sets: DataFrame, percent: int) -> DataFrame:
    """The n-grams of each set of which any partner shares at least one, with their place in the set."""
    length = F.expr(f"int(size(grams) - (({percent} * n + 99) div 100) + 1)")
    return sets.select("node", "n", F.size("grams").alias("m"), F.posexplode(F.slice("grams", F.lit(1), length)).alias("at", "gram"))


def similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of nodes that are similar enough, by the overlap of their whole sets."""
    shift = 64 - (OVERLAP_FRAGMENTS - 1).bit_length()
    cut = sets.select("node", "n", F.transform(F.sequence(F.lit(0), F.lit(OVERLAP_FRAGMENTS - 1)), lambda f: F.filter(
        "grams", lambda g: F.shiftrightunsigned(g, shift) == f.cast("long"))).alias("parts"))
    left, right = (cut.select(F.col("node").alias(x), F.col("n").alias(f"n_{x}"), F.col("parts").alias(f"parts_{x}")) for x in "ab")
    partial = F.zip_with("parts_a", "parts_b", lambda x, y: F.size(F.array_intersect(x, y)))
    shared = F.aggregate(partial, F.lit(0), lambda total, x: total + x)
    return (pairs.join(left, "a").join(right, "b").withColumn("shared", shared)
            .filter(f"(100 + {percent}) * shared >= {percent} * (n_a + n_b)").select("a", "b"))


def _placed(openings: DataFrame, known: DataFrame | None) -> DataFrame:
    """The openings with the component that each set is known to belong to; at first its own."""
    if known is None:
        return openings.withColumn("component", F.col("node"))
    return openings.join(known, "node", "left").withColumn("component", F.coalesce("component", "node"))


def _leaders(placed: DataFrame, turn: int, percent: int) -> DataFrame:
    """Candidate pairs of each set with leaders from another component.

    Every n-gram names one leader among the sets that open with it: a member,
    picked anew each turn, of the component with most of them. So the few that
    stand apart are compared with the many, never the other way round. In the
    first turn a set takes only the leader that most of its n-grams name.
    """
    here = F.struct(F.xxhash64("node", F.lit(turn)).alias("by"), "node", "n")
    parts = placed.groupBy("gram", "component").agg(F.count(F.lit(1)).alias("k"), F.min(here).alias("member"))
    lead = parts.groupBy("gram").agg(F.max(F.struct("k", "component", "member")).alias("lead"))
    named = (placed.join(lead, "gram").filter("component <> lead.component")
             .filter(f"100 * least(n, lead.member.n) >= {percent} * greatest(n, lead.member.n)")
             .groupBy(F.col("node").alias("a"), F.col("lead.member.node").alias("b")).agg(F.count(F.lit(1)).alias("votes")))
    if turn:
        return named.select("a", "b")
    return named.groupBy("a").agg(F.max_by("b", F.struct("votes", "b")).alias("b"))


def _remaining_pairs(placed: DataFrame, percent: int) -> DataFrame:
    """Every candidate pair of sets from different components, once.

    For each n-gram, the sets outside its largest component meet all others in
    blocks, so that a pair found by many n-grams is one row and not many.
    """
    members = placed.groupBy("gram", "component").agg(F.count(F.lit(1)).alias("k"))
    largest = (members.groupBy("gram").agg(F.max(F.struct("k", "component"))["component"].alias("main"), F.count(F.lit(1)).alias("parts"))
               .filter("parts > 1").select("gram", "main"))
    mixed = placed.join(largest, "gram").withColumn("in_main", F.col("component") == F.col("main"))
    other = F.struct("node", "n", "m", "at", "component", "in_main")
    blocked = (mixed.groupBy("gram", F.pmod(F.xxhash64("node"), F.lit(PAIR_BLOCKS)).alias("block"))
               .agg(F.collect_list(other).alias("others")))
    # The last line bounds what the first shared n-gram and all later ones can add up to.
    fits = F.expr(f"""transform(filter(others, o -> o.component <> component and (o.in_main or node < o.node)
        and 100 * least(n, o.n) >= {percent} * greatest(n, o.n)
        and (100 + {percent}) * least(m - at, o.m - o.at) >= {percent} * (n + o.n)), o -> o.node)""")
    return (mixed.filter("not in_main").join(blocked, "gram").select(F.col("node").alias("a"), "block", fits.alias("found"))
            .filter("size(found) > 0").groupBy("a", "block").agg(F.array_distinct(F.flatten(F.collect_list("found"))).alias("found"))
            .select("a", F.explode("found").alias("b")))


def linked_sets(sets: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """``node`` and ``component`` of every set that is linked with a smaller-named one.

    In turns, sets are compared with leaders, which joins groups of near copies
    at about one pair for each member. Then all candidate pairs that still lie
    in different components are compared, so that no connection is missed.
    """
    openings = stored(_openings(sets, percent), "ngram_join")
    known = None
    for turn in range(LEADER_TURNS):
        found = stored(similar_pairs(_leaders(_placed(openings, known), turn, percent), sets, percent), "ngram_join")
        if found.isEmpty():
            break
        known = components(_with_known(found, known))
    rest = stored(_remaining_pairs(_placed(openings, known), percent), "ngram_join")
    more = stored(similar_pairs(rest, sets, percent), "ngram_join")
    if not more.isEmpty():
        known = components(_with_known(more, known))
    return known if known is not None else more.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _with_known(links: DataFrame, known: DataFrame | None) -> DataFrame:
    if known is None:
        return links
    return links.unionByName(known.select(F.col("node").alias("a"), F.col("component").alias("b")))


def near_duplicates(docs: DataFrame, size: int = NGRAM_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest doc_id reachable over links) for every row of ``docs``.

    A text without words has an empty set and is linked with nothing, so its
    component is itself. Rows with a null id take part, but never give a
    component its name; a component of only such rows has a null one. Repeated
    rows have equal sets and so the same component.
    """
    ids = stored(with_sets(docs.select("doc_id", "text"), size).select("doc_id", "grams.*"), "ngram_join")
    known = linked_sets(stored(promising_sets(docs, size, percent), "ngram_join"), percent)
    placed = (ids.filter("n > 0").groupBy("node").agg(F.min("doc_id").alias("first"))
              .join(known, "node", "left").withColumn("component", F.coalesce("component", "node")))
    least = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    found = placed.join(least, "component").select("node", "component_id")
    return (ids.join(found, "node", "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))


def keep_first(docs: DataFrame, size: int = NGRAM_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """The rows of ``docs`` whose id names their component: one document of each group, columns unchanged.

    Documents without words stay, and so do rows with a null id unless they are
    near duplicates of a document with one.
    """
    first = near_duplicates(docs, size, percent).filter("doc_id <=> component_id").select(F.col("doc_id").alias("_first")).distinct()
    return docs.join(first, docs["doc_id"].eqNullSafe(first["_first"]), "left_semi")


def run_ngram_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the size of its 5-gram set and its component of near duplicates."""
    return near_duplicates(spark.read.parquet(table_path(folder, "documents")))
