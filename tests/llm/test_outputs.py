"""Rewritten texts, token files and vector codes against plain Python, with odd
rows: null, empty, very long and repeated values, and empty tables."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from ratingfx.llm.infilling import fill_in_middle, restored
from ratingfx.llm.token_files import read_token_files, write_token_files
from ratingfx.llm.tokens import WordTokens, default_tokenizer
from ratingfx.llm.vector_codes import fit_codebooks

# Made up for the tests.
ODD_TEXTS = [None, "", " ", "\n\n\t", "one", " one  two\n", "tail \n ", "a <M> b", "x" * 70_000, "é日本  thin space",
             "word " * 9_000, "one", "a\x00b \x1f c"]


def test_middle_moves_and_comes_back(documents):
    rng = random.Random(5)
    texts = ODD_TEXTS + ["".join(rng.choice("ab é\n") for _ in range(rng.randrange(40))) for _ in range(300)]
    docs = documents(texts)
    found = fill_in_middle(docs).withColumn("back", restored(F.col("output"), F.col("form"))).collect()
    assert len(found) == len(texts) and {r.form for r in found} == {"plain", "psm", "spm"}
    for r in found:
        text = texts[r.doc_id] or ""
        units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
        h = [int(hashlib.sha256(f"42:{r.doc_id}".encode()).hexdigest()[8 * k:8 * k + 8], 16) for k in range(4)]
        a, b = sorted(x % (len(units) + 1) for x in h[:2])
        prefix, middle, suffix = ("".join(p) for p in (units[:a], units[a:b], units[b:]))
        form, output = "psm", f"<P>{prefix}<S>{suffix}<M>{middle}"
        if h[3] % 100 < 80:
            form, output = "spm", f"<S>{suffix}<P>{prefix}<M>{middle}"
        chars = (len(prefix), len(middle))
        if not text or "<M>" in text or h[2] % 100 >= 50:
            form, output, chars = "plain", text, (None, None)
        assert (r.n, r.form, r.output, r.prefix_chars, r.middle_chars) == (len(units), form, output, *chars)
        assert r.back == text
    assert fill_in_middle(documents([])).count() == 0
    assert {r.form for r in fill_in_middle(docs, rate=0).collect()} == {"plain"}


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(default_tokenizer())


def test_words_give_the_ids_of_the_whole_text(tokenizer):
    rng = random.Random(6)
    signs = ["a", "A", "b", "K", "é", "É", "İ", "ı", "ſ", "J", "̌", "̈", ".", ",", "'", "’", '"', "!", "0",
             "½", " ", "\t", "\n", "\x1c", "\x85", "ß", "Σ", "日", "<|", "endoftext", "|>", "'s", "'ll", "゙", "か"]
    texts = ["".join(rng.choices(signs, k=rng.randrange(12))) for _ in range(20_000)]
    texts += ["<|ENDOFTEXT|>", "a" * 1024 + " " + "a" * 1023 + "b", "y" * 300 + ". " * 3, ""]
    tokens = WordTokens(default_tokenizer())
    expected = [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    for _ in range(2):
        assert [np.frombuffer(ids, "<u4").tolist() for ids in tokens.encode(texts)] == expected
    assert max(map(len, tokens.known)) <= tokens.LONGEST


def test_token_files_give_back_every_document(spark, documents, scratch, tokenizer):
    texts = ODD_TEXTS + [f"Text number {n}" for n in range(200)]
    docs = documents(texts).repartition(7)
    write_token_files(docs, default_tokenizer(), f"{scratch}/all")
    expected, start = [], 0
    for n, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        expected.append((n, start, ids))
        start += len(ids)
    plain = lambda rows: sorted((r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in rows)
    assert plain(read_token_files(spark, f"{scratch}/all").collect()) == expected
    assert plain(read_token_files(spark, f"{scratch}/all", [150, 3, 999]).collect()) == [expected[3], expected[150]]

    write_token_files(docs.where("false"), default_tokenizer(), f"{scratch}/none")
    assert read_token_files(spark, f"{scratch}/none").count() == 0


def test_damage_is_found_only_by_readers_of_the_document(spark, documents, scratch):
    import zstandard

    write_token_files(documents(["first", "second", "third"]).coalesce(1), default_tokenizer(), scratch + "/t")
    (name,) = {r.file for r in spark.read.parquet(scratch + "/t/index").where("first_doc = 0").collect()}
    name = name.removeprefix("file:")
    content = open(name, "rb").read()
    whole = zstandard.ZstdDecompressor().stream_reader(content, read_across_frames=True).read()
    assert len(whole) % 4 == 0 and len(whole) > 8
    # Deliberately corrupted: the last byte of the first frame's content.
    size = zstandard.ZstdDecompressor().decompressobj()
    size.decompress(content)
    at = len(content) - len(size.unused_data) - 1
    with open(name, "wb") as out:
        out.write(content[:at] + bytes([content[at] ^ 1]) + content[at + 1:])
    assert read_token_files(spark, scratch + "/t", [1, 2]).count() == 2
    with pytest.raises(PythonException):
        read_token_files(spark, scratch + "/t", [0]).collect()


def plain_codebooks(vectors, parts, entries, rounds):
    x = np.floor(4096 * np.array(vectors, float)).astype(np.int64).reshape(len(vectors), parts, -1)
    books = x[:entries].transpose(1, 0, 2).copy()
    distances = lambda: ((x[:, :, None] - books) ** 2).sum(-1)
    for _ in range(rounds):
        nearest = distances().argmin(2)
        for part in range(parts):
            for entry in range(books.shape[1]):
                own = x[nearest[:, part] == entry, part]
                if len(own):
                    books[part, entry] = own.sum(0) // len(own)
    return books, distances().argmin(2), distances().min(2).sum(1)


@pytest.mark.parametrize("n", [0, 1, 5, 900])
def test_codes_equal_measuring_every_distance(spark, n):
    rng = np.random.default_rng(n)
    # Groups, ties on a coarse grid, and repeated rows.
    vectors = np.round(rng.normal(size=(n, 8)) + 3 * rng.integers(0, 3, (n, 1)), 1).tolist()
    vectors[10:30] = vectors[5:6] * len(vectors[10:30])
    odd = [None, [None] * 8, [float("nan")] * 8, [float("inf")] + [0.0] * 7, [], [1.0] * 4]
    rows = [(i, v, "x") for i, v in enumerate(vectors)] + [(n + i, v, None) for i, v in enumerate(odd[:5 if n == 0 else 6])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, vector string").repartition(5)
    books = fit_codebooks(table, parts=4, entries=7)
    if n == 0:
        assert books is None
        return
    expected, codes, errors = plain_codebooks(vectors, 4, 7, 6)
    assert (books.entries == expected).all()
    got = books.encode(table)
    assert got.columns == ["vec_id", "vector", "code", "error"]
    assert sorted((r.vec_id, r.code, r.error) for r in got.collect()) == [
        (i, bytes(c.astype(np.uint8)).hex(), e) for i, (c, e) in enumerate(zip(codes, errors.tolist()))]


def test_vectors_that_cannot_be_cut_or_measured_are_refused(spark):
    for vector in ([1.0] * 9, [1e9] * 8):
        with pytest.raises((ValueError, PythonException)):
            fit_codebooks(spark.createDataFrame([(1, vector)], "vec_id long, embedding array<double>"))
