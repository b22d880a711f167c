"""Packing, collocations and importance resampling against brute force, on rows made up for the tests."""

import collections
import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from granary.llm import collocations, importance, packing

SCHEMA = "doc_id long, text string, lang string, n long, words string, rank string, length string, planes string"


@pytest.fixture(scope="module")
def rows():
    r = random.Random(5)
    words = ["Ab", "cd", "é", "the", "THE", "x1", "ÄÖ", "\xa0q", "y\x1fz", "-", "#", "z"]
    gaps = [" "] * 12 + ["  ", "\t", "\n", ". ", ",", "\r\n", "; ", "! ", "\v"]
    texts = ["".join(r.choice(words) + r.choice(gaps) for _ in range(r.randint(0, 90))) for _ in range(70)]
    texts += [None, "", " \n", ".", "a" * 5000, texts[3], texts[3], "one two three " * 1500, "ab cd"]
    made = [(i * 7 % 1000, t, r.choice(["en", "de", None, "und"]), 1, "x", "y", "z", "p") for i, t in enumerate(texts)]
    return [*made, made[5], made[6]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(6)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def lowered(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


@pytest.mark.parametrize("capacity,file,by_word", [(64, "word_bpe_49k.json", True), (100, "byte_bpe_50k.json", False)])
def test_pieces_fill_sequences_and_hold_every_id(docs, rows, capacity, file, by_word):
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    found = packing.pack_documents(docs, path, end_id=2, capacity=capacity, by_word=by_word)
    pieces = found.collect()
    tokenizer = Tokenizer.from_file(path)
    want = collections.Counter()
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for start in range(0, len(ids), capacity):
            want[doc_id, start, len(ids), tuple(ids[start:start + capacity])] += 1
    assert want == collections.Counter(
        (p.doc_id, p.start, p.doc_tokens, tuple(np.frombuffer(p.ids, "<u4").tolist())) for p in pieces)

    held = collections.defaultdict(list)
    for p in pieces:
        assert len(p.ids) == 4 * p.length
        held[p.sequence_id].append((p.offset, bytes(p.ids)))
    total = sum(p.length for p in pieces)
    assert len(held) <= -(-total // capacity) + 1
    stored = {s.sequence_id: s for s in packing.sequences(found, pad_id=9, capacity=capacity).collect()}
    for name, parts in held.items():
        size = 0
        for offset, ids in sorted(parts):
            assert offset == size
            size += len(ids) // 4
        assert size <= capacity
        ids = np.frombuffer(b"".join(ids for _, ids in sorted(parts)), "<u4").tolist()
        padding = 0 if size.bit_count() == 1 else capacity - size
        assert stored[name].n_ids == size
        assert np.frombuffer(stored[name].ids, "<u4").tolist() == ids + [9] * padding


def test_fullest_choice_equals_all_choices():
    r = random.Random(2)
    for _ in range(300):
        capacity = r.randint(5, 40)
        left = sorted({r.randint(1, capacity): r.randint(1, 3) for _ in range(r.randint(1, 5))}.items(), reverse=True)
        sums = {left[0][0]}
        for i, (length, n) in enumerate(left):
            sums = {s + k * length for s in sums for k in range(n + (i > 0)) if s + k * length <= capacity}
        chosen = packing.fullest(left, capacity)
        assert sum(length * n for length, n in chosen.items()) == max(sums)
        assert all(1 <= n <= dict(left)[length] for length, n in chosen.items()) and left[0][0] in chosen


def test_plan_places_each_piece_once_at_any_count():
    counts = {1: 10**9, 40: 10**9 + 7, 63: 5, 64: 10**8}
    places = packing.plan(counts, 64)
    size = sum(length * n for length, n in counts.items())
    assert size / 64 <= places.sequence.max() + 10**9 and len(places.length) < 50
    small = {1: 9, 5: 14, 30: 3, 63: 2, 64: 1}
    places, taken = packing.plan(small, 64), set()
    for length, n in small.items():
        for sequence, offset in zip(*places.find(np.full(n, length), np.arange(n))):
            cells = {(sequence, offset + i) for i in range(length)}
            assert not cells & taken and offset + length <= 64
            taken |= cells


def test_nothing_to_pack(empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert packing.pack_documents(empty, path, end_id=2, by_word=True).count() == 0


def phrases_by_hand(rows, longest, least, top):
    counts = collections.defaultdict(collections.Counter)
    for _, text, lang, *_ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            for k in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        ranked = []
        for p, a in frequent.items():
            if any(len(q) > len(p) and b >= a and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in frequent.items()):
                continue
            score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(out)


@pytest.mark.parametrize("longest,least,top", [(5, 4, 40), (3, 2, 2000), (2, 1, 7)])
def test_collocations_equal_brute_force(docs, rows, longest, least, top):
    got = collocations.collocations(docs, longest=longest, least=least, top=top)
    assert sorted(map(tuple, got.collect())) == phrases_by_hand(rows, longest, least, top)


def test_collocations_of_nothing(docs, empty):
    assert collocations.collocations(empty).count() == 0
    assert collocations.collocations(docs.where("text IS NULL")).count() == 0


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))
    return words, words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def bucket(feature):
    return zlib.crc32(feature.encode()) % 10000


def test_resampling_equals_brute_force(spark, docs, rows):
    aim = [("The ab cd cd", 1), (None, 2), ("the x1 é", 3)]
    target = spark.createDataFrame(aim, "text string, id int")
    corpus = collections.Counter(bucket(f) for r in rows for f in features(r[1])[1])
    wanted = collections.Counter(bucket(f) for text, _ in aim for f in features(text)[1])
    s_all, t_all = sum(corpus.values()), sum(wanted.values())
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * (s_all + 10000) / ((corpus[b] + 1) * (t_all + 10000)))) for b in corpus}
    want, able = [], []
    for doc_id, text, *_ in rows:
        words, found = features(text)
        weight = sum(gain[bucket(f)] for f in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        want.append((doc_id, len(words), len(found), weight, score))
        if len(words) >= 20:
            able.append((-score, doc_id))
    got = importance.resample(docs, target).collect()
    assert sorted(tuple(r)[:5] for r in got) == sorted(want)
    drawn = sorted((r.rank, -r.score, r.doc_id) for r in got if r.rank is not None)
    assert drawn == [(i, *x) for i, x in enumerate(sorted(able)[:25 * len(able) // 100], 1)]


def test_nothing_to_draw_from(docs, empty):
    assert importance.resample(empty, docs).count() == 0
    got = importance.resample(docs.where("text IS NULL OR length(text) < 3"), empty).collect()
    assert got and all((r.weight, r.n_features, r.rank) == (0, 0, None) for r in got)


def test_checksums_of_joined_strings():
    r = random.Random(3)
    parts = [(r.randbytes(r.randint(0, 9)), r.randbytes(n)) for n in [0, 1, 2, 7, 300, 70000]]
    got = importance.joined_checksums(*(np.array(x) for x in zip(*[
        (np.uint32(zlib.crc32(a)), np.uint32(zlib.crc32(b)), len(b)) for a, b in parts])))
    assert got.tolist() == [zlib.crc32(a + b) for a, b in parts]
