"""Packed arrays come back as they were."""

import numpy as np
import pyarrow as pa

from lakeshore.llm import exchange as ex


def test_packed_values_make_a_round_trip():
    rng = np.random.default_rng(3)
    owner = np.repeat(np.arange(40), rng.integers(0, 9, 40))
    docs = rng.integers(-2**62, 2**62, 40)
    target = rng.integers(0, 5, len(owner)).astype(np.uint32)
    words, shares = rng.integers(0, 2**64, len(owner), dtype=np.uint64), rng.random(len(owner))
    table = pa.Table.from_batches(list(ex.pack(target, owner, {"docs": docs}, {"words": words, "shares": shares})))
    x = ex.unpack(table, {"docs": np.int64, "counts": np.int32, "words": np.uint64, "shares": np.float64})
    order = np.argsort(target, kind="stable")
    assert (np.repeat(x["docs"], x["counts"]) == docs[owner[order]]).all()
    assert (x["words"] == words[order]).all() and (x["shares"] == shares[order]).all()


def test_no_rows_unpack_to_empty_arrays():
    table = pa.table({"words": pa.array([], pa.binary())})
    assert len(ex.unpack(table, {"words": np.uint64})["words"]) == 0
