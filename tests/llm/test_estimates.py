"""Operators that estimate, learn or search, against exact similarities, held-out labels and round trips."""

import hashlib
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from flowlens.llm import fingerprints, language, near_texts, near_vectors, pieces, queries
from flowlens.llm.components import components

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def runs(text, n=5):
    words = (text or "").split()
    return {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1))}


def jaccard(a, b):
    return len(a & b) / len(a | b)


def words(seed, n):
    return [f"w{i}" for i in np.random.default_rng(seed).integers(0, 10**6, n)]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (60, 50), (50, 60)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = {i: 0 for i in range(41)} | {100 + i: 100 for i in range(30)} | {50: 50, 60: 50}
    assert got == want


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**63, 400).astype(np.uint64)
    other = np.concatenate([base[:320], rng.integers(0, 2**63, 80).astype(np.uint64)])
    same = (near_texts.signature(base) == near_texts.signature(other)).mean()
    assert abs(same - 320 / 480) < 0.12
    thrice = np.repeat(base[:50], 3)
    assert abs((near_texts.signature(thrice) == near_texts.signature(base[:50])).mean() - 1 / 3) < 0.12


def test_near_texts_find_a_star_of_copies(spark):
    base = words(0, 300)
    rows = [(0, " ".join(words(99, 200)), "en", "s", 1)]
    for i in range(1, 60):
        copy = list(base)
        for at in np.random.default_rng(i).integers(0, 300, 4):
            copy[at] = f"new{i}"
        rows.append((i, " ".join(copy), "en", "s", 1))
    rows += [(60, " ".join(base), "en", "s", 1), (61, " ".join(base), "en", "s", 1), (61, " ".join(base), "en", "s", 1)]
    rows += [(70, None, None, None, None), (71, "", "en", "s", 0), (72, "two words", "en", "s", 0), (73, "two words", "en", "s", 0)]
    docs = spark.createDataFrame(rows, DOCS).withColumnRenamed("lang", "class_id")
    got = near_texts.classify(docs, "near").collect()
    classes = {r.doc_id: r.near.class_id for r in got}
    assert classes == {0: 0, 70: 70, 71: 71, 72: 72, 73: 72} | {i: 1 for i in range(1, 62)}
    assert sorted(r.doc_id for r in near_texts.keep_one(docs).collect()) == [0, 1, 70, 71, 72]


def template_family(pairs):
    """Texts from one template: two of a pair are alike by about 0.82, all others by about 0.75."""
    base, texts = words(1, 704), []
    for i in range(pairs):
        rng = np.random.default_rng(i)
        shared = rng.permutation(704)[:3]
        for twin in range(2):
            text = list(base)
            for at in shared:
                text[at] = f"pair{i}"
            for at in rng.permutation(704)[:7]:
                text[at] = f"own{i}x{twin}"
            texts.append(" ".join(text))
    return texts


def test_near_texts_invent_no_links_in_a_template_family(spark):
    texts = template_family(60)
    shingled = [runs(t) for t in texts]
    alike = [(i, j) for j in range(len(texts)) for i in range(j) if jaccard(shingled[i], shingled[j]) >= near_texts.SIMILARITY]
    rows = [(i, t, "en", "s", len(t)) for i, t in enumerate(texts)]
    got = {r.doc_id: r.near.class_id for r in near_texts.classify(spark.createDataFrame(rows, DOCS), "near").collect()}
    true = {r.node: r.component for r in components(spark.createDataFrame(alike, "a long, b long")).collect()}
    assert all(true.get(i, i) == true.get(got[i], got[i]) for i in got)


def test_near_texts_find_every_pair_in_a_template_family(spark):
    texts = template_family(60)
    shingled = [runs(t) for t in texts]
    alike = [(i, j) for j in range(len(texts)) for i in range(j) if jaccard(shingled[i], shingled[j]) >= near_texts.SIMILARITY]
    rows = [(i, t, "en", "s", len(t)) for i, t in enumerate(texts)]
    got = {r.doc_id: r.near.class_id for r in near_texts.classify(spark.createDataFrame(rows, DOCS), "near").collect()}
    assert len(alike) > 40 and all(got[i] == got[j] for i, j in alike)


def test_near_texts_find_every_pair_across_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_texts, "BLOCK_BYTES", 40_000)
    test_near_texts_find_every_pair_in_a_template_family(spark)


def test_near_texts_leave_unlike_documents_alone(spark, odd):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    got = {r.doc_id: r.class_id for r in queries.corpus_near_duplicates(spark, odd).collect()}
    shingled = {k: runs(t) for k, t in texts.items() if t and t.split()}
    likes = {(a, b): s for a in shingled for b in shingled if a < b and (s := jaccard(shingled[a], shingled[b])) >= 0.7}
    assert all(got[a] == got[b] for (a, b), s in likes.items() if s >= 0.88)
    near = {k for pair in likes for k in pair}
    assert all(got[k] == k for k in texts if k not in near)


def test_vectors_against_all_pairs(spark):
    rng = np.random.default_rng(5)
    base = rng.standard_normal((3000, 16))
    base[500:700] = base[:200] + 0.25 * rng.standard_normal((200, 16))
    base[900:950] = base[0] + 0.05 * rng.standard_normal((50, 16))
    base[1000] = base[1001]
    rows = [(i, v.tolist()) for i, v in enumerate(base)]
    rows += [(3000, None), (3001, [0.0] * 16), (3002, [float("nan")] * 16), (3003, [1.0, None]), (3004, []), (3005, [1.0, 2.0])]
    got = {r.vec_id: r for r in near_vectors.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = base / np.linalg.norm(base, axis=1, keepdims=True)
    linked = (unit @ unit.T >= near_vectors.COSINE).sum(axis=1) - 1
    found = np.array([got[i].n_links for i in range(3000)])
    assert (found <= linked).all() and found.sum() >= 0.99 * linked.sum()
    assert got[1001].component_id == got[1000].component_id == 1000 and not got[1001].kept
    assert all(got[i].n_links == 0 and got[i].kept for i in range(3000, 3006))


def test_vectors_in_a_cluster_larger_than_a_block(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "WINDOW", 64)
    rng = np.random.default_rng(6)
    base = rng.standard_normal((2400, 16))
    base[:1200] = base[0] / np.linalg.norm(base[0]) * 4 + 0.33 * rng.standard_normal((1200, 16))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(base)], "vec_id long, embedding array<double>")
    got = {r.vec_id: r.n_links for r in near_vectors.link_vectors(table).collect()}
    unit = base / np.linalg.norm(base, axis=1, keepdims=True)
    linked = (unit @ unit.T >= near_vectors.COSINE).sum(axis=1) - 1
    found = np.array([got[i] for i in range(len(base))])
    assert linked.sum() > 100_000 and (found <= linked).all() and found.sum() >= 0.99 * linked.sum()


def test_fingerprints_estimate_similarity(spark, odd):
    docs = sorted(spark.read.parquet(f"{odd}/documents.parquet").collect(), key=lambda r: r.doc_id)
    got = {r.doc_id: r for r in queries.corpus_fingerprints(spark, odd).collect()}
    errors = []
    for d, after in zip(docs, docs[1:] + docs[:1]):
        text, following = d.text or "", after.text or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        r = got[d.doc_id]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        errors += [r.near_edited - jaccard(runs(text), runs(edited)), r.near_next - jaccard(runs(text), runs(following))]
    assert abs(np.mean(errors)) < 0.01 and np.abs(errors).mean() < 0.04 and np.abs(errors).max() < 0.3
    assert len({r.fingerprint for r in got.values()}) >= len({d.text for d in docs}) - 5


def test_next_row_over_many_ranges(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "DOCS_PER_RANGE", 3)
    rows = [(i * i, f"t{i:03}") for i in range(100)]
    got = fingerprints.with_next(spark.createDataFrame(rows, "k long, t string"), "k", ["t"]).collect()
    assert sorted((r.t, r.next_t) for r in got) == [(f"t{i:03}", f"t{(i + 1) % 100:03}") for i in range(100)]


def test_language_of_held_out_documents(spark, odd):
    truth = {r.doc_id: r for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    rows = queries.corpus_languages(spark, odd).collect()
    judged = [(r.lang_pred, truth[r.doc_id].lang) for r in rows if r.held_out and truth[r.doc_id].lang and truth[r.doc_id].text]
    assert np.mean([a == b for a, b in judged]) > 0.97
    assert all((r.lang_pred == "und") == (not any(c.isalpha() for c in truth[r.doc_id].text or "")) for r in rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_language_without_labels_or_letters(spark):
    docs = spark.createDataFrame([(1, "abc", None, "s", 3), (2, "12 34", "en", "s", 5), (3, None, "en", None, None)], DOCS)
    model = language.fit_on(docs, F.lit(True))
    assert {r.found.lang for r in language.identify(docs, model, "found").collect()} == {"und"}
    assert language.keep_identified(docs, language.fit(["abc def", "12"], ["en", "xx"])).count() == 1


@pytest.mark.parametrize("label", [None, "und"])
def test_documents_without_language_labels_stay(spark, label):
    rows = [(1, "some words", label, "s", 10), (2, "12 34", label, "s", 5), (3, None, label, "s", 0), (4, "d'autres mots", label, "s", 13)]
    kept = corpus_pipeline.identify_languages(spark, spark.createDataFrame(rows, DOCS), "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 4]


@pytest.fixture(scope="module")
def coder(tokenizers):
    return pieces.PieceCoder(f"{tokenizers}/piece_bpe_32k.model")


def test_pieces_round_trip(spark, odd, coder, tokenizers):
    assert queries.corpus_pieces(spark, odd).where("not round_trip").count() == 0
    texts = ["", " ", "  two  spaces ", "a▁b", "▁", "tab\tand\nline", "日本語 😀", "x" * 500, None]
    assert [coder.decode(ids) for ids in coder.encode(texts)] == [t or "" for t in texts]
    none = spark.createDataFrame([], DOCS)
    assert none.select(pieces.encode_checked(F.col("text"), f"{tokenizers}/piece_bpe_32k.model")).collect() == []


def test_words_of_a_million_letters_take_bounded_memory(coder):
    word = "".join(np.random.default_rng(1).choice(list("abcdefgh漢▁"), 1_000_000))
    words = [word, word[:600_000] + "q"]
    tracemalloc.start()
    assert [coder.decode(ids) for ids in coder.encode(words)] == words
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 300_000_000


def test_shared_prefixes_give_the_best_split(coder):
    vocabulary = ["the", "then", "thenar", "theatre", "Straße", "un", "unhappiness", "zzzz"]

    def best(word):
        top = [0.0] + [-np.inf] * len(word)
        for end in range(1, len(word) + 1):
            top[end] = max(top[s] + coder.scores[word[s:end]][0] for s in range(end) if word[s:end] in coder.scores)
        return top[-1]

    marked = sorted(pieces.MARK + w for w in vocabulary)
    score = {i: s for s, i, _ in coder.scores.values()}
    for word, ids in zip(marked, coder.split(marked)):
        assert sum(score[ids[i : i + 4]] for i in range(0, len(ids), 4)) == pytest.approx(best(word))


def test_language_sample_stays_bounded_when_rows_share_a_key(spark, monkeypatch):
    monkeypatch.setattr(language, "SAMPLE_PER_LANGUAGE", 5)
    seen = []
    monkeypatch.setattr(language, "fit", lambda texts, labels: seen.extend(labels))
    rows = [(7, f"text {i}", "en", "s", 6) for i in range(50)] + [(8, "texte", "fr", "s", 5)]
    language.fit_on(spark.createDataFrame(rows, DOCS), F.lit(True))
    assert sorted(seen) == ["en"] * 5 + ["fr"]


def test_next_row_keeps_columns_with_clashing_names(spark):
    rows = spark.createDataFrame([(1, "a", 10), (2, "b", 20)], "k long, places string, role long")
    got = fingerprints.with_next(rows, "k", ["places"]).collect()
    assert sorted((r.k, r.places, r.role, r.next_places) for r in got) == [(1, "a", 10, "b"), (2, "b", 20, "a")]
