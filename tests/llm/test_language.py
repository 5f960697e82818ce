import random

from pitchreview.llm.language import fit_languages, with_language
from tests.llm.made import SCHEMA

#: Syllables of two languages made up for the test.
SYLLABLES = {"aa": ["ka", "lo", "mi", "nu", "ré"], "bb": ["sch", "ung", "ei", "ta", "lo"]}


def _rows(rng, count):
    for k in range(count):
        lang = rng.choice(sorted(SYLLABLES))
        text = " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(rng.randrange(3, 60)))
        yield k, text, lang, "s", 0


def test_held_out_texts_are_recognised(spark):
    rows = list(_rows(random.Random(18), 900))
    model = fit_languages(spark.createDataFrame(rows[:600] + [(1, None, "aa", "", 0), (2, "x", None, "", 0)], SCHEMA), 200, 40)
    found = with_language(spark.createDataFrame(rows[600:], SCHEMA), model).collect()
    assert sum(r.lang == r.lang_pred for r in found) > 0.97 * len(found)
    assert all(0 <= r.score <= 1 for r in found)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "aa", "", 0), (2, "12 !", "aa", "", 0), (3, "", None, None, None),
                                  (None, "kalo " * 500_000, "aa", "", 0)], SCHEMA).withColumnRenamed("source", "score")
    model = fit_languages(docs)
    assert {r.doc_id: r.lang_pred for r in with_language(docs, model).collect()} == {1: "und", 2: "und", 3: "und", None: "aa"}
    nothing = fit_languages(docs.limit(0))
    assert {r.lang_pred for r in with_language(docs, nothing).collect()} == {"und"}
    assert with_language(docs.limit(0), model).count() == 0
