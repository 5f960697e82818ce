import random

from pitchreview.llm.passages import remove_repeated_passages
from tests.llm.made import SCHEMA, documents, words


def _by_hand(texts: dict[int, str | None], width: int) -> dict[int, tuple[str, int, int]]:
    seen, out = set(), {}
    for key in sorted(texts):
        found = (texts[key] or "").encode().split()
        gone = set()
        for start in range(len(found) - width + 1):
            window = tuple(found[start:start + width])
            if window in seen:
                gone.update(range(start, start + width))
            seen.add(window)
        kept = b" ".join(w for k, w in enumerate(found) if k not in gone).decode()
        out[key] = (kept, len(found), len(gone))
    return out


def _check(spark, texts, width=20):
    rows = remove_repeated_passages(documents(spark, texts), width).collect()
    assert {r.doc_id: (r.text, r.n_words, r.n_removed) for r in rows} == _by_hand(texts, width)
    split = {key: (text or "").encode().split() for key, text in texts.items()}
    for r in rows:
        assert sum(f.end_word - f.first_word for f in r.factors) == r.n_removed
        for f in r.factors:
            size = f.end_word - f.first_word
            assert (f.source_id, f.source_word) < (r.doc_id, f.first_word)
            assert split[f.source_id][f.source_word:][:size] == split[r.doc_id][f.first_word:f.end_word]


def test_matches_a_direct_search(spark):
    rng = random.Random(1)
    passage, other = words(rng, 70), words(rng, 30)
    texts = {}
    for k in range(60):
        own = words(rng, rng.randrange(0, 80), 400)
        cut = passage[rng.randrange(20):rng.randrange(30, 71)]
        texts[k] = " ".join(own + cut + other[:rng.randrange(31)] + words(rng, 10) + cut[:25])
    texts |= {60: None, 61: "", 62: " \n\t ", 63: "a " * 3000, 64: "a " * 50, 65: texts[3], 66: texts[3],
              67: "é ü " * 40, 68: "\n".join(passage)}
    _check(spark, texts)
    _check(spark, texts, 5)


def test_odd_rows(spark):
    text = " ".join(words(random.Random(2), 40))
    docs = spark.createDataFrame(
        [(None, text, None, None, 0), (4, text, "en", "a", 1), (4, text, "en", "a", 1), (5, None, None, None, None)],
        SCHEMA).withColumnRenamed("lang", "n_removed").withColumnRenamed("source", "id")
    rows = {(r.doc_id, r.n_words): r for r in remove_repeated_passages(docs).collect()}
    assert rows[(None, 40)].n_removed == 0 and rows[(4, 40)].n_removed == 40 and rows[(5, 0)].text == ""
    assert rows[(4, 40)].id == "a"
    assert remove_repeated_passages(docs.limit(0)).count() == 0


def test_a_copied_passage_is_one_factor_at_its_place(spark):
    rng = random.Random(4)
    a, b, own = words(rng, 90), words(rng, 60), words(rng, 15)
    texts = {1: " ".join(own[:5] + a), 2: " ".join(b), 3: " ".join(own + a[10:71] + b[7:50])}
    rows = {r.doc_id: r for r in remove_repeated_passages(documents(spark, texts)).collect()}
    assert [tuple(f) for f in rows[3].factors] == [(15, 76, 1, 15), (76, 119, 2, 7)]
    assert rows[3].text == " ".join(own) and not rows[1].factors and not rows[2].factors


def test_texts_longer_than_a_block(spark):
    rng = random.Random(5)
    passage = words(rng, 3000)
    long = [f"{k}x{rng.randrange(10**6)}" for k in range(300_000)]
    texts = {1: " ".join(passage), 2: " ".join(long + passage[5:2000] + long[200_000:200_100]), 3: "y" * (5 << 20)}
    _check(spark, texts)


def test_versions_of_a_document_keep_their_own_factors(spark):
    rng = random.Random(6)
    passage, own = words(rng, 40), words(rng, 7)
    docs = spark.createDataFrame(
        [(1, " ".join(passage), "en", "a", 1), (2, " ".join(own + passage), "en", "a", 1),
         (2, " ".join(passage[:25] + own), "en", "b", 1), (2, "short", "en", "c", 1)], SCHEMA)
    kept = {r.source + str(r.doc_id): r.text for r in remove_repeated_passages(docs).collect()}
    assert kept == {"a1": " ".join(passage), "a2": " ".join(own), "b2": " ".join(own), "c2": "short"}
