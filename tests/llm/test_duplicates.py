"""N-gram join, repeated strings, decontamination and components against brute force."""

import hashlib

import numpy as np

from lakeshore.llm import decontamination, ngram_join, run_length_index
from lakeshore.llm.components import components
from tests.llm.conftest import brute_words


def groups(n, links):
    name = list(range(n))
    for _ in range(n):
        changed = False
        for a, b in links:
            low = min(name[a], name[b])
            changed |= name[a] != low or name[b] != low
            name[a] = name[b] = low
        if not changed:
            return name
    return name


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 12)] + [(20, i) for i in range(21, 30)] + [(40, 40), (31, 30), (30, 31)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = groups(41, links)
    assert got == {i: c for i, c in enumerate(want) if i != c}


def test_similar_documents_share_a_component(docs, texts):
    sets = []
    for text in texts:
        w = brute_words(text)
        sets.append(set(zip(*(w[i:] for i in range(5)))) if len(w) >= 5 else {tuple(w)} if w else set())
    links = [(a, b) for a in range(len(sets)) for b in range(a)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicates(docs).collect()}
    assert got == {i: (len(s), c) for i, (s, c) in enumerate(zip(sets, groups(len(sets), links)))}


def test_near_duplicates_with_odd_rows(odd_docs, empty_docs):
    got = ngram_join.near_duplicates(odd_docs).collect()
    assert len(got) == 5 and {r.component_id for r in got if r.n_shingles} == {1}
    assert ngram_join.near_duplicates(empty_docs).count() == 0


def test_repeated_strings_match_brute_force(docs, texts):
    got = {r.doc_id: r.cut for r in run_length_index.drop_repeated_strings(docs).collect()}
    seen = set()
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data), dtype=bool)
        own = [data[k:k + 50] for k in range(len(data) - 49)]
        for k, piece in enumerate(own):
            if piece in seen:
                gone[k:k + 50] = True
        seen.update(own)
        kept = bytes(np.frombuffer(data, np.uint8)[~gone])
        assert (got[i].n_bytes, got[i].n_removed, bytes(got[i].kept)) == (len(data), gone.sum(), kept)
        assert got[i].kept_sha256 == hashlib.sha256(kept).hexdigest()
        assert got[i].n_spans == sum(1 for k in range(len(gone)) if gone[k] and (k == 0 or not gone[k - 1]))


def test_repeated_strings_with_odd_rows(odd_docs, empty_docs):
    assert all(r.cut.n_removed == 0 for r in run_length_index.drop_repeated_strings(odd_docs).collect())
    assert run_length_index.drop_repeated_strings(empty_docs).count() == 0


def test_leaks_are_found_with_changed_words(spark, odd_docs, empty_docs):
    item = " ".join(f"w{i}" for i in range(30))
    changed = " ".join("other" if i in (9, 20) else f"W{i}," for i in range(30))
    few = " ".join(f"w{i}" for i in range(9))
    rows = [(1, f"before it {item} after it"), (2, f"x {changed} y"), (3, f"only {few} here"), (4, "clean " * 40), (None, item), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (8, "too short"), (None, None)], "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert set(found) == {1, 2, None}
    assert (found[1].start, found[1].n_words, found[1].n_agree) == (2, 30, 30)
    assert (found[2].start, found[2].n_words, found[2].n_agree) == (1, 30, 28)
    assert sorted(r.doc_id for r in decontamination.drop_leaked(docs, benchmark).collect()) == [3, 4, 5]
    assert decontamination.find_leaks(odd_docs, benchmark.limit(0)).count() == 0
    assert decontamination.find_leaks(empty_docs, benchmark).count() == 0
