"""Text probabilities, against a byte-by-byte model and held-out documents."""

import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from flowlens.llm import queries, text_probability
from flowlens.llm.text_probability import ORDER

LOWER = {i: i + 32 for i in range(65, 91)}
END = 255


class ByteModel:
    """The same prediction with one dictionary of followers per context."""

    def __init__(self, texts):
        self.after = defaultdict(Counter)
        for data in map(marked, texts):
            for i in range(ORDER, len(data)):
                for k in range(ORDER + 1):
                    self.after[data[i - k : i]][data[i]] += 1

    def probability(self, context, byte):
        p, excluded = 1.0, set()
        for k in range(ORDER, -1, -1):
            offered = {b: n for b, n in self.after.get(context[ORDER - k :], {}).items() if b not in excluded}
            if byte in offered:
                return p * offered[byte] / (sum(offered.values()) + len(offered))
            if offered:
                p *= len(offered) / (sum(offered.values()) + len(offered))
            excluded |= set(offered)
        return p / (256 - len(excluded))

    def score(self, text):
        data = marked(text)
        return sum(math.log10(self.probability(data[i - ORDER : i], data[i])) for i in range(ORDER, len(data)))


def marked(text):
    return bytes([END]) * ORDER + (text or "").translate(LOWER).encode() + bytes([END])


def test_probabilities_equal_a_plain_model(spark):
    rows = [(i, f"The cat number {i % 7} sat on {'many mats' if i % 3 else 'a Mat'}, été.", i % 5 != 0, "r", 1.5) for i in range(60)]
    rows += [(70, None, True, None, None), (71, "", False, None, None), (72, " \n\t", None, None, None), (73, "qqq ÿ 漢字", False, None, None)]
    rows += [(74, "mat " * 30000, True, None, None)] + [(75, "The cat sat", True, None, None)] * 3
    docs = spark.createDataFrame(rows, "id long, body string, use boolean, row string, score double")
    got = text_probability.score(docs, docs["use"], "found", text="body", keep=["id", "row", "score"]).collect()
    learnt = [t for _, t, use, *_ in rows if use]
    model = ByteModel(learnt)
    for context in (b"\xff\xff\xff\xff", b" mat", b"zzzz", b"e ca"):
        assert sum(model.probability(context, b) for b in range(256)) == pytest.approx(1)
    words = Counter(w for t in learnt for w in re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(LOWER)))
    total, distinct = words.total() + len(learnt), len(words) + 1
    text_of = {r[0]: r[1] for r in rows}
    assert sorted(r.id for r in got) == sorted(r[0] for r in rows)
    for r in got:
        own = re.findall(r"[^\x20\x09-\x0D]+", (text_of[r.id] or "").translate(LOWER))
        counts = [words[w] for w in own] + [len(learnt)]
        assert (r.found.n_tokens, r.found.n_known, r.found.train_tokens) == (len(counts), sum(c > 0 for c in counts), total)
        assert r.found.base_score == pytest.approx(sum(math.log10((c + 1) / (total + distinct + 1)) for c in counts))
        assert r.found.score == pytest.approx(model.score(text_of[r.id]))
    assert text_probability.score(docs.limit(0), docs["use"], "found", text="body").count() == 0
    alone = text_probability.score(docs.where("id = 73"), docs["use"], "found", text="body").first()
    assert alone.found.score == pytest.approx(-math.log10(256) * (len("qqq ÿ 漢字".encode()) + 1)) and alone.found.base_score == 0


def test_packed_numbers_come_back_and_compress():
    keys = np.sort(np.random.default_rng(1).integers(0, 1 << 40, 5000, np.uint64))
    packed = text_probability._packed(keys)
    assert (text_probability._numbers([packed, b"", packed], "<u8") == np.tile(keys, 2)).all()
    # LZ4 is what shuffles compress with.
    assert len(pa.compress(packed, "lz4", asbytes=True)) < 0.8 * len(pa.compress(keys.tobytes(), "lz4", asbytes=True))


def test_held_out_documents_take_few_bits(spark, odd):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    rows = queries.corpus_probabilities(spark, odd).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 7 == 2) for r in rows) and len(rows) == len(texts)
    bits = [-r.score / math.log10(2) / len(texts[r.doc_id].encode()) for r in rows if r.held_out and r.n_tokens > 20]
    assert len(bits) > 50 and np.median(bits) < 3
