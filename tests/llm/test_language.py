"""Language identification on invented texts and against a search over all paths."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from starlathe.llm.language import LanguageModel, best_languages, identify_languages

EN = "the cat and the dog went to the house with this thing that they thought was there"
DE = "der Hund und die Katze gehen nicht in das Haus weil sie schlafen und schnarchen"
RU = "собака и кошка пошли домой потому что было холодно и темно"


@pytest.fixture(scope="module")
def model(spark):
    rows = [(EN, "en"), (DE, "de"), (RU, "ru"), (None, "en"), ("text", None), ("", "de")] * 3
    return LanguageModel.learn(spark.createDataFrame(rows, "text string, lang string"))


def test_best_path_equals_trying_all_paths():
    rng = np.random.default_rng(1)
    counts = np.array([3, 0, 6, 1, 5])
    scores = rng.normal(size=(counts.sum(), 3)).astype(np.float32)
    got, at = best_languages(scores, counts, penalty=0.8), 0
    for n in counts:
        own = scores[at:at + n]
        value = lambda p: sum(own[i, k] for i, k in enumerate(p)) - 0.8 * sum(a != b for a, b in zip(p, p[1:]))
        assert value(got[at:at + n]) == pytest.approx(max(map(value, product(range(3), repeat=int(n)))), abs=1e-5)
        at += n


def test_whole_and_mixed_texts(spark, model):
    mixed = f"{EN}. {DE}!"
    texts = [EN, DE.upper(), RU, mixed, None, "", "123 --- \n", "the 中文", EN * 3000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'x' lang", "0 score")
    got = {r.doc_id: r for r in identify_languages(docs, model).collect()}
    assert [got[i].lang_pred for i in range(9)] == ["en", "de", "ru", got[3].lang_pred, "und", "und", "und", "en", "en"]
    assert got[3].spans == f"en:0:{len(EN)},de:{len(EN) + 2}:{len(mixed) - 1}"
    assert all(0 <= r.score <= 1 for r in got.values()) and got[0].score == 1 and got[4].score == 0


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string")
    assert [r.lang_pred for r in identify_languages(docs, LanguageModel.learn(docs)).collect()] == ["und"]
    assert identify_languages(docs.limit(0), LanguageModel.learn(docs.limit(0))).count() == 0
