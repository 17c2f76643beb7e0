import math
import os
import random
import zlib

import numpy as np
import pytest

from sparkmine.llm import hidden_markov, language_id, toxicity


def odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "12 34 !"), (4, "the cat sat on the mat"), (4, "the cat sat on the mat"), (None, "the " * 30_000)]
    return spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, score int")


def test_phrases_are_the_longest_matches():
    """Made-up two-letter texts, parsed by searching the reference for every phrase."""
    rng = random.Random(4)
    reference, texts = "".join(rng.choices("ab", k=300)), ["".join(rng.choices("ab", k=n)) for n in (1, 40, 200)]
    model = language_id.build_model({"x": [reference]})
    codes, offsets = language_id.encode(texts, model.codes)
    for text, phrases in zip(texts, language_id.count_phrases(model, codes, offsets)[:, 0]):
        n, start = 1, 0
        for end in range(1, len(text) + 1):
            if text[start:end] not in reference:
                n, start = n + 1, end - 1
        assert phrases == n


def test_languages_of_held_out_documents(spark, sf01):
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf01}/documents.parquet").collect()}
    rows = language_id.identify_documents_job(spark, sf01).collect()
    assert len(rows) == len(truth) and all(0 <= r.score <= 1 for r in rows)
    held_out = [r for r in rows if r.held_out]
    assert {r.doc_id for r in held_out} == {i for i in truth if zlib.crc32(str(i).encode()) % 5 == 0}
    assert np.mean([r.lang_pred == truth[r.doc_id] for r in held_out]) > 0.97


def test_language_of_odd_texts(spark):
    out = language_id.identify_languages(odd_rows(spark), {"en": ["the cat sat on a mat"], "xx": ["zu zu qy zu"]}).collect()
    assert sorted((r.doc_id or 0, r.lang_pred) for r in out) == [(0, "en"), (1, "und"), (2, "und"), (3, "und"), (4, "en"), (4, "en")]
    assert {r.lang_pred for r in language_id.identify_languages(odd_rows(spark), {}).collect()} == {"und"}
    assert language_id.sample_references(odd_rows(spark).withColumnRenamed("score", "lang").limit(0)) == {}


def test_toxicity_of_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = toxicity.score_documents_job(spark, folder).where("held_out").collect()
    judged = [(r.predicted, labels[r.doc_id]) for r in rows if labels.get(r.doc_id) is not None]
    assert np.mean([p for p, t in judged if t == 1]) > 0.85
    assert np.mean([p for p, t in judged if t == 0]) < 0.01


def test_offending_sentences_are_located(spark):
    """Made-up documents in which one word stands in a sentence of every toxic document."""
    rng = random.Random(1)
    plain = lambda: " ".join(rng.choices(["red", "green", "blue", "round", "flat", "long"], k=6)) + ". "
    rows = [("".join(plain() + ("You fool! " if k == 2 and i % 4 == 0 else "") for k in range(5)), int(i % 4 == 0)) for i in range(200)]
    model = toxicity.learn(spark.createDataFrame(rows, "text string, toxic int"))
    df = spark.createDataFrame([(1, rows[0][0]), (2, rows[1][0]), (3, "Round é. YOU FOOLS?")], "doc_id long, text string")
    got = {r.doc_id: r for r in toxicity.score_toxicity(df, model).collect()}
    assert [got[i].predicted for i in (1, 2, 3)] == [1, 0, 1]
    assert got[1].offending == ["You fool!"] and got[2].offending == []


def test_toxicity_of_odd_texts(spark):
    model = toxicity.learn(spark.createDataFrame([], "text string, toxic int"))
    out = toxicity.score_toxicity(odd_rows(spark), model).collect()
    assert len(out) == 6 and all(r.predicted == 0 and r.score < 0.01 for r in out)


def test_forward_equals_the_sum_over_all_paths():
    rng = np.random.default_rng(0)
    model = hidden_markov.Model(rng.dirichlet(np.ones(3)), rng.dirichlet(np.ones(3), 3), rng.dirichlet(np.ones(4), 3).T)
    symbols = np.array([1, 3, 2, 0, 2, 0], np.int32)
    got = hidden_markov.forward(symbols, np.array([0, 4, 6]), model)

    def total(run):
        paths = np.array(np.meshgrid(*[range(3)] * len(run))).reshape(len(run), -1).T
        return sum(model.start[p[0]] * math.prod(model.move[a, b] for a, b in zip(p, p[1:]))
                   * math.prod(model.emit[s, k] for s, k in zip(run, p)) for p in paths)

    assert np.allclose(got, np.log([total(symbols[:4]), total(symbols[4:])]))


def test_training_rounds_never_lose_likelihood(monkeypatch):
    monkeypatch.setattr(hidden_markov, "PRIOR", 0.0)
    rng = np.random.default_rng(3)
    symbols = np.concatenate([np.append(rng.choice([1, 2] if k % 2 else [3, 4], 30), 0) for k in range(40)]).astype(np.int32)
    bounds = np.arange(0, len(symbols) + 1, 31)
    overall = np.bincount(symbols) / len(symbols)
    n = hidden_markov.STATES
    model = hidden_markov.model_from(np.ones(n), np.ones((n, n)), rng.random((5, n)), overall)
    before = -np.inf
    for _ in range(15):
        now = hidden_markov.forward(symbols, bounds, model).sum()
        assert now > before - 0.5            # every move keeps a tenth of a count, so not strictly
        before = now
        starts, moves, emits = hidden_markov.expected_counts(symbols, bounds, model)
        assert np.isclose(starts.sum(), 40, rtol=1e-3) and np.allclose(emits.sum(axis=1), np.bincount(symbols), rtol=1e-3)
        assert np.isclose(moves.sum(), len(symbols) - 40, rtol=1e-3)
        model = hidden_markov.model_from(starts, moves, emits, overall)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_document_scores(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ\t\n\x0b\x0c\r", "abcdefghijklmnopqrstuvwxyz     ")
    words = {r.doc_id: [w for w in (r.text or "").translate(lower).split(" ") if w] + [None]
             for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    held_out = {i for i in words if zlib.crc32(str(i).encode()) % 10 == 0}
    counts = {}
    for i in words.keys() - held_out:
        for w in words[i]:
            counts[w] = counts.get(w, 0) + 1
    total = sum(counts.values())
    rows = hidden_markov.score_documents_job(spark, folder).collect()
    assert len(rows) == len(words)
    for r in rows:
        own = words[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (r.doc_id in held_out, len(own), sum(w in counts for w in own), total)
        base = sum(math.log10((counts.get(w, 0) + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in own)
        assert math.isclose(r.base_score, base, rel_tol=1e-9)
    unseen = [r for r in rows if r.held_out]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen) + 0.1 * sum(r.n_tokens for r in unseen)


def test_scores_of_odd_texts(spark):
    df = odd_rows(spark)
    out = hidden_markov.score_texts(df, df).collect()
    assert sorted((r.doc_id or 0, r.n_tokens, r.n_known) for r in out) == [
        (0, 30_001, 30_001), (1, 1, 1), (2, 1, 1), (3, 4, 4), (4, 7, 7), (4, 7, 7)]
    assert all(r.n_known == 0 and math.isfinite(r.score) for r in hidden_markov.score_texts(df, df.limit(0)).collect())


def test_every_frequent_word_has_its_own_probabilities(spark):
    """Made-up texts on two subjects, whose words are rarer than 140,000 others and start with the same letters."""
    rng = random.Random(5)
    others = [" ".join([f"w{k}" for k in range(at, at + 1_000)] * 11) for at in range(0, 140_000, 1_000)]
    subjects = [[f"topic{s}x{k}" for k in range(40)] for s in "ab"]
    texts = [" ".join(rng.sample(words, 40)) for words in subjects for _ in range(10)]
    training = spark.createDataFrame([(t,) for t in others + texts], "text string").repartition(4)
    asked = [" ".join(subjects[0][:20] + subjects[0][20:]), " ".join(w for pair in zip(subjects[0][:20], subjects[1][:20]) for w in pair)]
    one, both = (r.score for r in hidden_markov.score_texts(
        spark.createDataFrame(list(enumerate(asked)), "doc_id int, text string"), training).orderBy("doc_id").collect())
    assert one > both + 1


def test_scores_do_not_depend_on_blocks(spark, data_root, monkeypatch):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    whole = {r.doc_id: r.score for r in hidden_markov.score_texts(docs, docs).collect()}
    monkeypatch.setattr(hidden_markov, "BLOCK_BYTES", 20_000)
    cut = {r.doc_id: r.score for r in hidden_markov.score_texts(docs, docs).collect()}
    assert whole.keys() == cut.keys() and all(math.isclose(whole[i], cut[i], rel_tol=1e-4) for i in whole)


def test_training_follows_long_texts_to_their_end():
    rng = np.random.default_rng(1)
    n = hidden_markov.STATES
    symbols, bounds = rng.integers(0, 5, 3_000).astype(np.int32), np.array([0, 2_000, 3_000])
    model = hidden_markov.model_from(np.ones(n), np.ones((n, n)), rng.random((5, n)), np.full(5, 0.2))
    starts, moves, _ = hidden_markov.expected_counts(symbols, bounds, model)
    assert np.isclose(starts.sum(), 2, rtol=1e-3) and np.isclose(moves.sum(), 2_998, rtol=1e-5)


def test_packed_counts_keep_their_size(spark):
    counts = [0.0, 1e-12, 1e-6, 0.37, 12.5, 8e14]
    rows = spark.createDataFrame([(1, *counts)], "key long, " + ", ".join(f"{c} double" for c in hidden_markov.BY_STATE))
    known = spark.createDataFrame([(1, 0, 9), (2, 0, 3)], "key long, class int, n long")
    found = {r.key: r for r in hidden_markov.pack_counts(known, rows).collect()}
    got = hidden_markov.unpack_counts([np.array([found[1][p]]) for p in hidden_markov.PACKED])[0]
    assert np.allclose(got, [0.0, 0.0, *counts[2:]], rtol=3e-5) and found[2].n == 3 and found[2][hidden_markov.PACKED[0]] is None
