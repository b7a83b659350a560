import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlake.llm import language_model, main_text, personal_data, quality, toxicity
from fleetlake.llm.dom import read
from fleetlake.llm.labelled import held_out


@pytest.fixture(scope="module")
def tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    return {t: spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels", "pages")}


def _right(tables, model, make, label, folds, fold):
    rows = tables["documents"].join(tables["labels"], "doc_id").where(held_out(F.col("doc_id"), folds, fold))
    rows = rows.select(F.col(label).alias("y"), make(model)("text").alias("p")).toPandas()
    return ((rows.p >= 0.5) == rows.y).mean()


def test_quality_on_held_out_labels(tables):
    model = quality.train(tables["documents"], tables["labels"])
    assert _right(tables, model, quality.scorer, "quality", 3, 1) > 0.97
    assert 0 <= quality.score(model, None) <= 1


def test_toxicity_on_held_out_labels(tables):
    grammar = toxicity.train(tables["documents"], tables["labels"])
    assert _right(tables, grammar, toxicity.scorer, "toxic", 5, 0) > 0.95


def test_clauses_decide_what_is_toxic():
    # Made-up sentences and labels; only the insult "gromp" is learned from them.
    toxic, clean = [f"You are a gromp, number {k}." for k in range(60)], [f"Here is harmless text number {k}." for k in range(200)]
    grammar = toxicity.fit(toxic + clean, [1] * 60 + [0] * 200)
    signs = toxicity.Signs(grammar)
    score = lambda text: 1 / (1 + np.exp(-toxicity.clause_patterns(text, signs) @ grammar.weights))
    for text in ("You gromp!", "I will kill you.", "I will murder you", "You will be killed tonight", "Ich werde dich umbringen.",
                 "Je te tuerai.", "Te mataré.", "You will be shot."):
        assert score(text) > 0.5, text
    for text in ("", "He went to work. The world is large. Her words were kind.", "I will not kill you.", "He said: I will kill time.",
                 "She wrote that he will kill you", "They were hurt badly.", "Il ne te tuera pas.", "Ich werde dich nicht töten.",
                 "Dijo que te mataré.", "Sie werden morgen kommen."):
        assert score(text) < 0.5, text


def test_toxicity_of_no_few_and_odd_rows(spark):
    docs = "doc_id bigint, text string, label string, score double, signs int"
    labels = "doc_id bigint, toxic int, quality int"
    grammar = toxicity.train(spark.createDataFrame([], docs), spark.createDataFrame([], labels))
    odd = spark.createDataFrame([(1, None, "x", 0.0, 1), (1, None, "x", 0.0, 1), (2, "", "x", 0.0, 1), (None, "word " * 200_000, "x", 0.0, 1)], docs)
    got = [r["p"] for r in odd.select("*", toxicity.scorer(grammar)("text").alias("p")).collect()]
    assert len(got) == 4 and all(0 <= p < 0.5 for p in got)


def test_personal_data_formats():
    # Made-up addresses and numbers.
    text = "Write to a.b@mail.example.com or +1 (017) 555-7713, host 10.0.0.255 not 10.0.0.256, card 4111 1111 1111 1111."
    found = personal_data.fixed_spans(text)
    assert [(text[a:b], k) for a, b, k in found] == [("a.b@mail.example.com", "email"), ("+1 (017) 555-7713", "phone"),
                                                     ("10.0.0.255", "ip"), ("4111 1111 1111 1111", "card")]
    detector = personal_data.fit([text.replace("a.b", f"n{k}") for k in range(40)])
    fixed, every = personal_data.spans(detector, text)
    assert fixed == found and set(fixed) <= set(every)
    assert personal_data.redact(text, found).startswith("Write to [email] or [phone], host [ip] not 10.0.0.256")
    assert personal_data.spans(detector, None) == ([], []) and personal_data.redact(None, []) is None


def test_numbers_side_by_side_are_all_found():
    # Made-up numbers.
    detector = personal_data.fit([f"Paid with 4111 1111 1111 1111 or 4465758382889437 and {k} more, call +1 (663) 555-{k} at 10.0.{k % 99}.7, "
                                  f"order 44657583828894{k % 90 + 10}, key bc{k}5302762f37{k}901." for k in range(1000, 1200)])
    for text, wanted in (("on 4465758382889437 4845168114407329 to", ["4465758382889437", "4845168114407329"]),
                         ("by +1 (826) 555-4081 190.137.223.204 du", ["+1 (826) 555-4081", "190.137.223.204"])):
        assert [text[a:b] for a, b, _ in personal_data.spans(detector, text)[1]] == wanted


def test_personal_data_written_in_other_ways_is_found_where_it_is_common():
    # Made-up addresses and numbers; most of the cases stand in no fixed format.
    texts = [f"Write to {'ann.lee' if k % 2 else k}@mail.example.com or +1 (663) 555-{k}"
             + f", or else to bo.{k} (at) mail.example.com or (664) 555-{k}" * 5
             + f". Paid 1,{k % 900 + 100},000.50 with 4111 1111 1111 1111." for k in range(1000, 1300)]
    detector = personal_data.fit(texts)
    text = "Ask jo.doe (at) post.example.org or (212) 555-0188, it costs 2,345,678.90, order 4111 1111 1111 1112, on 2024-05-17 10:30."
    assert [text[a:b] for a, b, _ in personal_data.spans(detector, text)[1]] == ["jo.doe (at) post.example.org", "(212) 555-0188"]


def test_main_text_leaves_out_what_surrounds_it(tables):
    model = main_text.train(tables["pages"])
    page = ('<body><div id="header">Site name</div><div class="cookie-banner">We use cookies.</div><article><h1>A title</h1>'
            'First &eacute;tude\n paragraph is long enough to read.<p>Second one.<div class="ad">Buy this thing today!</div><p>Third.'
            '</article><div id="comments"><p>Nice article, thanks for it!</p></div><footer>&copy; me</footer>')
    assert main_text.main_texts(model, [page, None, ""]) == [
        "A title\n\nFirst étude paragraph is long enough to read.\n\nSecond one.\n\nThird.", "", ""]


def test_messages_on_a_tree_give_exact_marginals():
    trees = main_text.forest([read("<div><p>one</p><p>two</p></div>")])
    draw = np.random.default_rng(0)
    model = main_text.Model(draw.normal(size=main_text.FEATURES), draw.normal(size=(2, 2)))
    own, size = trees.features @ model.weights, len(trees.parent)
    total = np.zeros(size)
    every = 0.0
    for states in np.ndindex(*[2] * size):
        weight = np.exp(sum(own[k] * s for k, s in enumerate(states))
                        + sum(model.pair[states[p], states[k]] for k, p in enumerate(trees.parent) if p >= 0))
        every += weight
        total += weight * np.array(states)
    assert np.allclose(main_text.marginals(model, trees)[0], total / every)


def test_slopes_of_the_recurrent_network():
    net = {k: v.astype(float) for k, v in language_model.start(np.ones(language_model.PLACES)).items()}
    draw = np.random.default_rng(1)
    seen, after = draw.integers(70, 90, (2, 4, 3))  # some words need a choice within their class
    fresh, h = np.ones((4, 3)), draw.normal(size=(language_model.STATE, 3))
    fresh[2, 1] = 0
    slopes, _, _ = language_model.window_slopes(net, seen, after, fresh, h)
    for name, at in (("back", (3, 40)), ("back", (5, 70)), ("into", (2, 5)), ("embed", (int(seen[1, 0]), 3)), ("out", (4, 2)), ("gates", (66,)),
                     ("within", (0, 3, 2)), ("bias", (75,))):
        loss = []
        for change in (1e-5, -1e-5):
            moved = {k: v.copy() for k, v in net.items()}
            moved[name][at] += change
            loss.append(language_model.window_slopes(moved, seen, after, fresh, h)[2])
        assert abs((loss[0] - loss[1]) / 2e-5 - slopes[name][at]) < 1e-6


def test_likelihood_beats_word_frequencies_on_held_out_texts(tables):
    rows = language_model.scores(tables["documents"], held_out(F.col("doc_id"), 10, 0)).where("held_out").toPandas()
    assert rows.score.sum() > rows.base_score.sum() and (rows.n_known <= rows.n_tokens).all()


@pytest.mark.parametrize("doc_id", [1, 2, 3])
def test_every_training_text_is_learned_from(spark, doc_id):
    docs = spark.createDataFrame([(doc_id, "one two three four five six " * 10_000)], "doc_id long, text string")
    row = language_model.scores(docs, F.lit(False)).first()
    assert row.score > 0.7 * row.base_score  # the next word always follows from the last one


def test_words_of_middling_frequency_are_told_apart_in_context(spark):
    cycle = " ".join(f"n{k}th" for k in range(150))  # all with the same last letters
    row = language_model.scores(spark.createDataFrame([(1, f"{cycle} " * 4_000)], "doc_id long, text string"), F.lit(False)).first()
    assert row.score > 0.1 * row.base_score


def test_odd_rows_are_scored(spark):
    docs = spark.createDataFrame([(1, None, 1), (2, "", 1), (None, "a b", 1), (3, "a a a", 1), (3, "a a a", 1)], "doc_id long, text string, n long")
    rows = language_model.scores(docs, F.lit(False)).toPandas()
    assert sorted(rows.n_tokens) == [1, 1, 3, 4, 4] and rows.score.notna().all()
    assert language_model.scores(docs.limit(0), F.lit(False)).count() == 0


def test_main_text_learns_from_a_few_pages_of_repeated_and_missing_ids(spark):
    page = "<html><body><p>" + "A made-up paragraph that is long enough to be used for training pages. " * 2 + "</p></body></html>"
    rows = [(k % 3 or None, page, k) for k in range(9)] + [(7, None, 0)]
    pages = spark.createDataFrame(rows, "page_id bigint, html string, chosen int")
    model = main_text.train(pages, sample=2, made=20)
    got = [r["t"] for r in pages.select(main_text.extractor(model)("html").alias("t")).collect()]
    assert len(got) == 10 and got[-1] == ""
