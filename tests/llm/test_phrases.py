import random
import re

import pytest
from pyspark.sql import functions as F

from pitchreview.llm import phrases
from pitchreview.llm.phrases import build_phrase_index, find_phrases, write_phrase_index
from pitchreview.session import fresh_folder
from tests.llm.made import documents, words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _split(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _ends(text, start, window, slop):
    """The end of the shortest match of a window that starts at a word, or None."""
    at = start
    for k, word in enumerate(window):
        if k:
            at = next((p for p in range(at + 1, len(text)) if text[p] == word), None)
        if at is None or text[at] != word:
            return None
    return at + 1 if at - start < len(window) + slop else None


def _by_hand(text, items, width, slop):
    text, hit, found = _split(text), set(), set()
    for item, item_text in items:
        item_words = _split(item_text)
        for k in range(max(1, len(item_words) - width + 1) if item_words else 0):
            window = item_words[k:k + width]
            for start in range(len(text)):
                end = _ends(text, start, window, slop)
                # Only the latest start that reaches an end counts, so that a match holds no shorter one.
                if end and not any(_ends(text, s, window, slop) == end for s in range(start + 1, end)):
                    hit |= set(range(start, end))
                    found.add(item)
    return len(text), len(hit), found


def _found(spark, docs, items, **settings):
    folder = fresh_folder(spark, "phrases")
    build_phrase_index(docs).write.parquet(folder)
    rows = find_phrases(spark.read.parquet(folder), spark.createDataFrame(items, "item_id long, text string"), **settings)
    return {r.doc_id: (r.n_words, r.n_hit, {m.item_id for m in r.matches}) for r in rows.collect()}


@pytest.mark.parametrize("slop", [0, 2])
def test_matches_equal_a_search_of_every_place(spark, slop):
    rng = random.Random(3)
    texts = [" ".join(words(rng, rng.randrange(0, 60), 6)) for _ in range(60)]
    items = [(k, " ".join(words(rng, rng.randrange(0, 9), 6))) for k in range(40)] + [(7, "w1 w2"), (None, "w3 w3 w3 w3")]
    found = _found(spark, documents(spark, texts), items, words=4, slop=slop)
    assert found == {k: _by_hand(t, items, 4, slop) for k, t in enumerate(texts)}


def test_words_are_split_by_ascii_marks_only(spark):
    texts = {1: "One-two THREE_four\x00five", 2: "Ñandú ÑANDÚ ñandú", 3: None, 4: "", None: "one two", 5: "... --"}
    items = [(1, "one/two"), (2, "ÑANDÚ"), (3, None), (4, "?!")]
    assert _found(spark, documents(spark, texts), items) == {
        1: (5, 2, {1}), 2: (3, 1, {2}), 3: (0, 0, set()), 4: (0, 0, set()), None: (2, 2, {1}), 5: (0, 0, set())}


def test_a_phrase_is_found_across_the_pieces_of_a_long_text(spark):
    rng = random.Random(4)
    text = words(rng, 700_000, 100_000)
    planted = [rng.randrange(len(text) - 10) for _ in range(200)]
    items = [(k, " ".join(text[p:p + 10])) for k, p in enumerate(planted)]
    found = _found(spark, documents(spark, [" ".join(text), "x" * 3_000_000 + " y"]), items)
    covered = {w for p in planted for w in range(p, p + 10)}
    assert found == {0: (len(text), len(covered), set(range(200))), 1: (2, 0, set())}


def test_a_stored_file_holds_few_rows_of_the_index(spark):
    docs = spark.range(6).coalesce(1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("a "), phrases.INDEX_WORDS).alias("text"))
    folder = fresh_folder(spark, "phrases")
    write_phrase_index(docs, folder)
    files = spark.read.parquet(folder).groupBy(F.input_file_name()).count().collect()
    assert sorted(f["count"] for f in files) == [6 - phrases.FILE_ROWS, phrases.FILE_ROWS]


def test_many_windows_are_searched_in_parts(spark, monkeypatch):
    monkeypatch.setattr(phrases, "SEARCHED_WINDOWS", 7)
    rng = random.Random(5)
    texts = [" ".join(words(rng, 40, 9)) for _ in range(20)]
    items = [(k, " ".join(words(rng, 5, 9))) for k in range(30)]
    assert _found(spark, documents(spark, texts), items, words=2) == {k: _by_hand(t, items, 2, 0) for k, t in enumerate(texts)}


def test_matches_name_the_words_that_an_item_covers(spark):
    folder = fresh_folder(spark, "phrases")
    build_phrase_index(documents(spark, ["a b c d x a b c a b c"])).write.parquet(folder)
    items = spark.createDataFrame([(1, "a b c d"), (2, "c a")], "item_id long, text string")
    row = find_phrases(spark.read.parquet(folder), items, words=3).first()
    assert sorted(map(tuple, row.matches)) == [(1, 0, 4), (1, 5, 11), (2, 7, 9)] and row.n_hit == 10


def test_empty_tables(spark):
    docs = documents(spark, ["a b", "c"])
    assert _found(spark, docs, []) == {0: (2, 0, set()), 1: (1, 0, set())}
    assert _found(spark, docs.limit(0), [(1, "a")]) == {}


def test_too_wide_a_window_is_refused(spark):
    with pytest.raises(ValueError):
        find_phrases(None, None, words=60, slop=5)
