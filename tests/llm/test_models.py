"""Learned operators by held-out accuracy, and odd rows."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratingfx.llm.language_model import document_likelihoods, language_model_scores
from ratingfx.llm.main_text import extracted_pages, main_text
from ratingfx.llm.nearest import nearest_neighbours
from ratingfx.llm.quality import document_quality, fit_quality, quality_scores
from ratingfx.llm.quotations import reply_conversations, split_levels
from ratingfx.llm.toxicity import TermAutomaton, document_toxicity, fit_toxicity, toxicity_scores


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.01")


def held_out(result, spark, small, label):
    labels = spark.read.parquet(f"{small}/labels.parquet")
    return result.where("held_out").join(labels, "doc_id").select("score", "predicted", label).toPandas()


def test_quality_on_held_out_labels(spark, small):
    rows = held_out(document_quality(spark, small), spark, small, "quality")
    assert (rows.predicted == rows.quality).mean() > 0.95


def test_quality_learns_from_every_label(spark):
    # Made up: one bad document among very many good ones.
    docs = spark.range(60_000).selectExpr(
        "id doc_id", "if(id = 13, '#### !!!! ####', concat('A plain sentence, number ', id, '.')) text")
    labels = docs.selectExpr("doc_id", "if(doc_id = 13, 0, 1) quality")
    few = docs.where("doc_id in (5, 13)")
    scores = {r.doc_id: r.score for r in quality_scores(few, fit_quality(docs, labels)).collect()}
    assert scores[13] < 0.5 < scores[5]


def test_toxicity_on_held_out_labels(spark, small):
    rows = held_out(document_toxicity(spark, small), spark, small, "toxic")
    assert (rows.predicted == rows.toxic).mean() > 0.9
    assert rows.toxic[rows.predicted == 1].mean() > 0.9


def test_scores_of_odd_documents(spark, documents):
    docs = documents([None, "", "word " * 50_000, "plain text"])
    labels = spark.createDataFrame([(0, 1, 1), (3, None, None)], "doc_id long, quality int, toxic int")
    for fit, score in ((fit_quality, quality_scores), (fit_toxicity, toxicity_scores)):
        for known in (labels, labels.limit(0)):
            scores = [r.score for r in score(docs, fit(docs, known)).collect()]
            assert len(scores) == 4 and all(0 <= s <= 1 for s in scores)


def test_misspelled_terms():
    # Made-up lexicon: a whole word and the beginning of a word.
    automaton = TermAutomaton(["nasty$", "vilif"])
    found = {w: automaton.find(w) for w in
             ["nasty", "nastier", "nasti", "nsty", "nassty", "nast", "vilified", "vilfied", "vile", "tasty", "dynasty", ""]}
    assert found == {"nasty": (0, 0), "nastier": None, "nasti": (1, 0), "nsty": (1, 0), "nassty": (1, 0),
                     "nast": (1, 0), "vilified": (0, 1), "vilfied": (1, 1), "vile": None, "tasty": (1, 0),
                     "dynasty": None, "": None}


def test_language_model_base_and_gain(spark, documents):
    docs = documents(["a b a", "A c", None, "d"] + ["x y z " * 40] * 6)
    got = {r.doc_id: r for r in language_model_scores(docs, F.col("doc_id") != 3).collect()}
    # Training tokens: 3 a, 1 b, 1 c, 9 ends and 240 each of x, y, z; 7 kinds.
    total, kinds = 3 + 1 + 1 + 9 + 720, 7
    assert got[0].train_tokens == total
    expected = sum(math.log10((c + 1) / (total + kinds + 1)) for c in (3, 1, 3, 9))
    assert got[0].base_score == pytest.approx(expected)
    assert (got[3].n_tokens, got[3].n_known, got[2].n_tokens) == (2, 1, 1)
    nothing = language_model_scores(docs, F.lit(False)).collect()
    assert all(r.n_known == 0 and r.base_score == 0 and math.isfinite(r.score) for r in nothing)
    assert language_model_scores(documents([]), F.lit(True)).count() == 0


def test_language_model_beats_word_counts_on_held_out_documents(spark, small):
    sums = document_likelihoods(spark, small).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert sums[0] > sums[1]


def test_neighbours_against_exact_search(spark):
    rng = np.random.default_rng(1)
    x = rng.standard_normal((3000, 16))
    x[1000:2000] = x[0]  # a third of the rows are equal
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [None] * 16), (5004, [1.0])]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + odd, "vec_id long, embedding array<double>")
    got = {}
    for r in nearest_neighbours(table).collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    assert set(got) == set(range(0, 3000, 100))
    found = 0
    for q, ranks in got.items():
        distance = np.sqrt(((x - x[q]) ** 2).sum(1))
        distance[q] = np.inf
        best = np.lexsort((np.arange(3000), distance))[:10]
        assert sorted(ranks) == list(range(1, 11))
        assert all(score == pytest.approx(distance[v]) for v, score in ranks.values())
        found += len({v for v, _ in ranks.values()} & set(best.tolist()))
    assert found >= 0.9 * 10 * len(got)
    assert nearest_neighbours(table.limit(0)).count() == 0


def test_main_text():
    page = """<html><head><title>T</title><style>p{}</style></head><body><header>Site</header>
        <nav><a href=/>Home</a></nav><div class="cookie-notice">We use cookies.</div>
        <article><h1>Salt &amp; sea</h1><p>First   paragraph,<br>still the first.<p>Second with <a href=x>a link</a>.
        <script>var a = "<p>no</p>";</script><div class="ad">Buy now</div></article>
        <section id="comments"><p>Nice one!</p></section><form>Name</form><footer>(c)</footer></body></html>"""
    assert main_text(page) == "Salt & sea\n\nFirst paragraph, still the first.\n\nSecond with a link."
    assert main_text(None) == main_text("") == main_text("<p></p>") == ""
    assert main_text("just text") == "just text"
    assert main_text("<div " * 20_000) and main_text("<b>" * 5_000 + "x") == "x"


def test_main_text_in_elements_with_words_of_furniture():
    article = "".join(f"<p>{'Rain fell on the hills all day. ' * 8}{k}</p>" for k in range(4))
    expected = main_text(f"<body><div>{article}</div></body>")
    for attributes in ('class="post type-post category-social"', 'class="side-by-side"', 'id="legal"',
                       'title="The hidden valley"', 'data-note="aria-hidden=true"'):
        page = f"<body><div {attributes}>{article}</div><div class='related'><p>Read on here.</p></div></body>"
        assert main_text(page) == expected, attributes
    for attributes in ("hidden", "class=comments", 'style="display: none"', "aria-hidden='true'"):
        assert main_text(f"<body><div>{article}</div><div {attributes}>{article * 2}</div></body>") == expected


def test_conversations_from_quotes(spark):
    # Made-up mails; the last two quote at one and two levels.
    messages = spark.createDataFrame([
        (1, 10, "ann", "Shall we meet on Monday?\nI am free."), (2, 11, "bob", None), (3, 12, "bob", ""),
        (4, 20, "bob", "Ann wrote:\n> shall  we meet on Monday?\n\nYes, at noon."),
        (5, 30, "ann", "> Yes, at noon.\n>> Shall we meet on Monday?\nFine."),
        (6, 40, "eve", "> never written\nHello")], "message_id long, sent long, role string, text string")
    got = {r.message_id: (r.conversation_id, r.depth, r.reply_to, r.text) for r in reply_conversations(messages).collect()}
    assert got == {1: (1, 0, None, "Shall we meet on Monday?\nI am free."), 2: (2, 0, None, ""), 3: (3, 0, None, ""),
                   4: (1, 1, 1, "Yes, at noon."), 5: (1, 2, 4, "Fine."), 6: (6, 0, None, "Hello")}
    assert reply_conversations(messages.limit(0)).count() == 0
    assert split_levels("> > a\n>>b") == [(2, "a"), (2, "b")]


def test_main_text_of_a_page_inside_a_form():
    # Invented page: one form around all, as some frameworks write it, and a small one.
    article = "<div><h1>Salt</h1>" + "<p>A long paragraph about salt and the sea, and about boats.</p>" * 5 + "</div>"
    box = "<form><label>Search</label><input><p>Find more pages here</p></form>"
    expected = main_text(f"<body>{article}</body>")
    assert expected.startswith("Salt\n\nA long")
    assert main_text(f"<body><form action='/'><nav>Home</nav>{article}</form></body>") == expected
    assert main_text(f"<body>{box}{article}</body>") == expected


def test_main_text_keeps_labels_and_formulas_of_an_article():
    formula = "<math><mi>x</mi><mo>=</mo><mn>2</mn><annotation encoding='tex'>x=2</annotation></math>"
    page = f"<body><label>Menu</label><article><p>Since {formula} holds, tick <label>this box</label>.</p></article></body>"
    assert main_text(page) == "Since x=2 holds, tick this box."


def test_unmatched_closing_tags_are_cheap():
    import time

    begin = time.process_time()
    assert main_text("<i>" * 30_000 + "</b>" * 30_000 + "x") == "x"
    assert time.process_time() - begin < 5


def test_pages_with_odd_rows(spark):
    rows = [(1, None, None, "x"), (2, "u", "", None), (3, "u", "<p>One</p>", ""), (3, "u", "<p>One</p>", "")]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string, text string")
    assert sorted(tuple(r) for r in extracted_pages(pages).collect()) == [
        (1, None, "", 0), (2, "u", "", 0), (3, "u", "One", 3), (3, "u", "One", 3)]
    assert extracted_pages(pages.limit(0)).count() == 0


def test_neighbours_of_small_remote_groups_are_complete(spark):
    rng = np.random.default_rng(9)
    # Invented vectors: one large group, and thirty remote ones of three.
    near = rng.normal(size=(2_000, 8))
    far = np.repeat(rng.normal(size=(30, 8)) * 300, 3, axis=0) + rng.normal(size=(90, 8)) * 0.01
    vectors = np.concatenate([near, far])
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = {}
    for r in nearest_neighbours(table, every=7).collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    assert set(got) == set(range(0, len(vectors), 7))
    for query, found in got.items():
        assert sorted(found) == list(range(1, 11))
        if query >= 2_000:
            exact = np.sqrt(((vectors - vectors[query]) ** 2).sum(1))
            first = sorted((i for i in range(len(vectors)) if i != query), key=lambda i: (exact[i], i))[:2]
            assert [found[k][0] for k in (1, 2)] == first
