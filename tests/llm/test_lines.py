import random
from collections import defaultdict

from pitchreview.llm.lines import remove_common_lines
from tests.llm.made import documents, words

SPACE = " \t\n\r\x0b\x0c"


def _key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACE))


def _by_hand(texts, min_docs=5):
    holders = defaultdict(set)
    for doc, text in texts.items():
        for line in (text or "").split("\n"):
            if len(_key(line)) >= 40:
                holders[_key(line)].add(doc)
    out = {}
    for doc, text in texts.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders[_key(x)]) < min_docs or doc == max(holders[_key(x)])]
        out[doc] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


def _odd_texts():
    rng = random.Random(3)
    common = [" ".join(words(rng, 9)) for _ in range(6)] + ["short", "É" * 40, "x" * 40, "y" * 39]
    texts = {}
    for k in range(80):
        lines = [" ".join(words(rng, rng.randrange(15))) for _ in range(rng.randrange(6))]
        lines += [rng.choice(["", " ", "\t"]) + (x.upper() if rng.random() < 0.3 and "É" not in x else x) + "\r"
                  for x in rng.sample(common, rng.randrange(5))]
        texts[k] = "\n".join(lines + lines[:1])
    return texts | {90: None, 91: "", 92: "\n\n", 93: "\n".join([common[0]] * 500), 94: texts[2], 95: texts[2]}


def test_matches_a_direct_count(spark):
    texts = _odd_texts()
    for size in (64 << 20, 1 << 10):  # a filter that is far too small only suspects more lines
        rows = remove_common_lines(documents(spark, texts), max_filter_bytes=size).collect()
        assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in rows} == _by_hand(texts)


def test_odd_rows(spark):
    line = "the same line of more than forty characters in all"
    docs = documents(spark, {None: line, 1: line, 2: line, 3: line, 4: line}).withColumnRenamed("lang", "n_lines")
    docs = docs.unionByName(docs.filter("doc_id = 4"))
    kept = [r.doc_id for r in remove_common_lines(docs).collect() if r.text]
    assert kept == [4, 4]
    assert remove_common_lines(docs.limit(0)).count() == 0
