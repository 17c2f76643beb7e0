import hashlib
import os
import random
import re

import numpy as np
import pytest

from sparkmine.llm import decontamination

WORDS = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORDS.findall((text or "").encode().lower())


def expected(docs, items, size=10):
    """Per document: its words, the places that stand in item windows, and the items' ids."""
    windows = {}
    for item, text in items:
        w = words_of(text)
        for k in range(max(1, len(w) - size + 1)) if w else ():
            windows.setdefault(tuple(w[k:k + size]), set()).update([] if item is None else [str(item)])
    lengths = {len(w) for w in windows}
    out = []
    for doc, text in docs:
        w = words_of(text)
        hit, named = set(), set()
        for n in lengths:
            for k in range(len(w) - n + 1):
                if (run := tuple(w[k:k + n])) in windows:
                    hit.update(range(k, k + n))
                    named |= windows[run]
        out.append((doc, len(w), hit, sorted(named)))
    return out


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_documents_equal_brute_force(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    read = lambda name, *cols: [tuple(r) for r in spark.read.parquet(f"{folder}/{name}.parquet").select(*cols).collect()]
    want = sorted((d, n, len(hit), len(named), hashlib.sha256(",".join(named).encode()).hexdigest(), bool(hit))
                  for d, n, hit, named in expected(read("documents", "doc_id", "text"), read("benchmark", "item_id", "text")))
    got = decontamination.contaminated_documents_job(spark, folder).drop("spans").collect()
    assert sorted(map(tuple, got)) == want
    assert any(r.contaminated for r in got) and not all(r.contaminated for r in got)


def test_passages_of_all_lengths(spark):
    """Few different words give ties between hashes, overlaps, and items that share passages."""
    rnd = random.Random(5)
    say = lambda n: " ".join(rnd.choice("abc") for _ in range(n))
    items = [(k, say(rnd.choice([3, 7, 9, 10, 11, 25]))) for k in range(12)] + [(3, "b"), (90, ""), (91, None), (None, "a B, c a b")]
    docs = [(k, say(rnd.randint(0, 60))) for k in range(60)] + [(100, None), (None, "x y"), (7, items[0][1]), (7, "zz " + (items[5][1] or ""))]
    docs.append((200, " ".join(["z"] * 50_000 + [items[4][1]] + ["z"] * 9)))
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, items string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = [(r.doc_id, r.n_words, {k for s in r.spans for k in range(s.start, s.stop)}, r["items"]) for r in
           decontamination.contaminated_spans(frame, bench).collect()]
    order = lambda rows: sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1], sorted(r[2])))
    assert order(got) == order(expected(docs, items))


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two"), (2, None)], "doc_id long, text string")
    bench = spark.createDataFrame([(1, "one two")], "item_id long, text string")
    assert decontamination.contaminated_spans(docs.limit(0), bench).collect() == []
    assert sorted(map(tuple, decontamination.contaminated_spans(docs, bench.limit(0)).collect())) == [(1, 2, [], []), (2, 0, [], [])]


def test_winnowing_keeps_a_hash_of_every_window():
    runs = np.random.default_rng(1).integers(0, 50, 3000).astype(np.uint64)
    kept = decontamination.winnow(runs, 6)
    assert all(runs[k:k + 6].min() in runs[kept[(kept >= k) & (kept < k + 6)]] for k in range(len(runs) - 5))
    assert len(np.unique(np.diff(kept))) and np.diff(kept).max() <= 6
