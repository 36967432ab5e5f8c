"""Operators on whole documents against plain Python, with odd rows: null,
empty, very long and repeated texts, and empty tables."""

import hashlib
import os
import random
import zlib

import pytest

from corpus_pipeline import remove_near_duplicates
from ratingfx.llm.components import connected_components
from ratingfx.llm.decontamination import benchmark_overlap
from ratingfx.llm.near_duplicates import near_duplicate_groups
from ratingfx.llm.packing import default_tokenizer, packed, packing_plan

RNG = random.Random(3)


def made_up(n, seed=None):
    """Invented words, so that texts share none by chance."""
    rng = random.Random(seed) if seed is not None else RNG
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(7)) for _ in range(n))


def test_components_take_the_smallest_id(spark):
    links = spark.createDataFrame([(5, 4), (4, 3), (9, 8), (3, 7), (7, 7), (5, 4)], "a long, b long")
    assert {tuple(r) for r in connected_components(links).collect()} == {
        (3, 3), (4, 3), (5, 3), (7, 3), (8, 8), (9, 8)}
    assert connected_components(links.limit(0)).count() == 0


def test_near_duplicates(documents):
    base = made_up(200, 1)
    changed = base.split()
    changed[50] = "other"  # 5 of 196 shingles differ
    half = " ".join(base.split()[:100]) + " " + made_up(100, 2)
    texts = [base, " ".join(changed), base.upper(), half, None, "", " \n", "a b", "A  b", made_up(30_000, 4)]
    got = {r.doc_id: r for r in near_duplicate_groups(documents(texts)).collect()}
    assert [got[i].component_id for i in range(10)] == [0, 0, 0, 3, 4, 5, 6, 7, 7, 9]
    assert [got[i].n_shingles for i in range(10)] == [196, 196, 196, 196, 0, 0, 0, 1, 1, 29_996]
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())
    assert near_duplicate_groups(documents([])).count() == 0


def test_pairs_inside_a_family_on_one_template(documents):
    template, texts = made_up(330, 30), []
    for k in range(300):
        common = made_up(26, 20_000 + k)  # similarity 0.80; 0.70 to all others
        texts += [f"{template} {common} {made_up(44, seed)}" for seed in (30_000 + k, 40_000 + k)]
    got = {r.doc_id: r.component_id for r in near_duplicate_groups(documents(texts)).collect()}
    assert got == {i: i - i % 2 for i in range(600)}


def groups_of_all_pairs(texts):
    """The smallest index that each text reaches, by comparing every pair."""
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} for w in map(str.split, texts)]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def texts_without_words_of_their_own():
    """Every text leaves out 8 of 40 sections, so each shingle is in most texts."""
    sections, rng = [made_up(12, 50_000 + k) for k in range(40)], random.Random(5)
    left_out = [rng.sample(range(40), 8) for _ in range(300)]
    return [" ".join(s for k, s in enumerate(sections) if k not in out) for out in left_out]


def test_texts_that_share_nothing_of_their_own(documents):
    texts = texts_without_words_of_their_own()
    group = groups_of_all_pairs(texts)
    assert 50 < len(set(group)) < 250
    got = {r.doc_id: r.component_id for r in near_duplicate_groups(documents(texts)).collect()}
    assert got == dict(enumerate(group))


def test_corpus_keeps_one_text_of_each_group(spark, documents):
    texts = texts_without_words_of_their_own()
    left = remove_near_duplicates(spark, documents(texts), "").select("doc_id").collect()
    assert sorted(r.doc_id for r in left) == sorted(set(groups_of_all_pairs(texts)))


def test_near_duplicates_equal_a_comparison_of_all_pairs(documents):
    rng, texts = random.Random(11), []
    for family in range(12):
        base = made_up(rng.choice([4, 12, 60, 150]), 500 + family).split()
        for _ in range(rng.choice([1, 3, 40])):
            copy = list(base)
            for _ in range(rng.randrange(1 + len(base) // 25)):
                copy[rng.randrange(len(copy))] = rng.choice(["red", "green", "blue"])
            texts.append(" ".join(copy))
    group = groups_of_all_pairs(texts)
    got = {r.doc_id: r.component_id for r in near_duplicate_groups(documents(texts)).collect()}
    assert got == dict(enumerate(group))


def test_benchmark_overlap(spark, documents):
    item, short = made_up(20, 5), "Only four words here"
    texts = [made_up(30, 6) + " " + item.upper().replace(" ", ", ") + "!", "so only FOUR words here", item[:60],
             None, "", "one\x00two"]
    benchmark = spark.createDataFrame(
        [(10, item), (9, item), (10, item), (2, short), (3, None), (4, ""), (None, item)], "item_id long, text string")
    got = {r.doc_id: r for r in benchmark_overlap(documents(texts), benchmark).collect()}
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert [(got[i].n_words, got[i].n_hit, got[i].n_items, got[i].contaminated) for i in range(6)] == [
        (50, 20, 2, True), (5, 4, 1, True), (8, 0, 0, False), (0, 0, 0, False), (0, 0, 0, False), (2, 0, 0, False)]
    assert [got[i].items_sha256 for i in range(3)] == [digest("10,9"), digest("2"), digest("")]
    assert benchmark_overlap(documents([]), benchmark).count() == 0
    assert not benchmark_overlap(documents(texts), benchmark.limit(0)).where("contaminated").count()


def test_packing_is_an_exact_round_trip(documents):
    from tokenizers import Tokenizer

    texts = ["Don't stop, 12 times!", None, "", "Don't stop, 12 times!", made_up(3000, 12), "é́ 日本 <|endoftext|>"] + [
        made_up(n, n) for n in range(1, 60, 3)]
    length = 256
    rows = packed(documents(texts), default_tokenizer(), length).collect()
    tokenizer = Tokenizer.from_file(default_tokenizer())
    ids = [tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for t in texts]
    by_doc, by_sequence = {}, {}
    for r in rows:
        part = ids[r.doc_id][r.start:r.start + r.length]
        assert r.ids_crc32 == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in part))
        by_doc.setdefault(r.doc_id, []).append((r.piece, r.start, r.length))
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for doc, pieces in by_doc.items():
        assert [(p, a) for p, a, _ in sorted(pieces)] == [(k, k * length) for k in range(len(pieces))]
        assert sum(n for *_, n in pieces) == len(ids[doc])
    for places in by_sequence.values():
        end = 0
        for offset, n in sorted(places):
            assert offset == end
            end += n
        assert end <= length
    total = sum(map(len, ids))
    assert len(by_sequence) <= -(-total // length) + 1
    assert packed(documents([]), default_tokenizer()).count() == 0


def test_plan_fills_sequences():
    import numpy as np

    counts = np.zeros(101, int)
    counts[[60, 40, 30, 10, 100]] = [50, 20, 60, 60, 7]
    # 50 sequences around the 60s hold all else but 3 full ones' worth.
    assert packing_plan(counts).sequences == 7 + 62
    assert packing_plan(np.zeros(101, int)).sequences == 0
