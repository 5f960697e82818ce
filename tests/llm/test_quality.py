import random
import re

from pitchreview.llm.quality import apply_quality_rules
from tests.llm.made import documents, words


def _counts(text):
    text = text or ""
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(found[k:k + 8]) for k in range(len(found) - 7)]
    seen = {}
    for w in windows:
        seen[w] = seen.get(w, 0) + 1
    repeated = {k + j for k, w in enumerate(windows) if seen[w] > 1 for j in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(found), sum(map(len, found)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))


def test_counts_match_the_definitions(spark):
    rng = random.Random(11)
    base = words(rng, 40, 30)
    texts = [None, "", " \n\t", "a", "a " * 8, "a " * 9, "# * $ % & | < > é É x 😀", "x\nx\n x\nx\n\n", " ".join(base * 3),
             " ".join(base + words(rng, 50) + base[5:20] + base[12:25]), "w " * 20_000]
    texts += [" ".join(words(rng, rng.randrange(60), 3)) for _ in range(60)]
    rows = apply_quality_rules(documents(spark, texts)).collect()
    for r in rows:
        counts = _counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts, texts[r.doc_id]
        assert r.base_failed == (counts[0] < 20 or 100 * counts[4] > 30 * counts[0])
        assert r.kept == (not r.base_failed)
    assert len(rows) == len(texts)


def test_menus_go_but_copies_stay(spark):
    rng = random.Random(12)
    menu = "\n".join(" ".join(words(rng, 12)) for _ in range(3))
    copied = "\n".join(" ".join(words(rng, 12)) for _ in range(4))
    texts = [f"{menu}\n{' '.join(words(rng, 60))}" for _ in range(12)] + [f"{menu.upper()}\n{' '.join(words(rng, 9))}"] + [copied] * 20
    rows = {r.doc_id: r for r in apply_quality_rules(
        documents(spark, texts, ["web"] * len(texts)), max_docs=8, max_share=0.1).collect()}
    assert all(r.kept == (k != 12) for k, r in rows.items())
    assert all(rows[k].text == texts[k].split("\n")[-1] and rows[k].n_lost_words == 36 for k in range(13))
    assert all(rows[k].text == copied for k in range(13, len(texts)))


def test_a_menu_goes_however_short_its_pages_are(spark):
    rng = random.Random(13)
    menu = " ".join(f"m{k}" for k in range(200))
    texts = [f"{menu}\n{' '.join(words(rng, 5))}" for _ in range(400)]
    copied = " ".join(words(rng, 40))
    texts += [copied, copied.upper(), copied.replace(" ", "  ")] * 50
    rows = apply_quality_rules(documents(spark, texts, ["web"] * len(texts))).collect()
    assert all((r.n_lost_words, r.kept) == ((200, False) if r.doc_id < 400 else (0, True)) for r in rows)


def test_a_small_host_loses_its_menu(spark):
    """Ninety pages share 200 words; forty others share a quote with few of them."""
    rng = random.Random(14)
    menu, quote = (" ".join(f"{x}{k}" for k in range(n)) for x, n in (("m", 200), ("q", 30)))
    texts = [f"{menu}\n{' '.join(words(rng, 50))}" for _ in range(90)]
    texts += [' '.join(words(rng, 50)) + (f"\n{quote}" if k < 8 else "") for k in range(40)]
    rows = apply_quality_rules(documents(spark, texts, ["web"] * len(texts))).collect()
    assert all((r.n_lost_words, r.kept) == ((200, False) if r.doc_id < 90 else (0, True)) for r in rows)


def test_lost_words_equal_a_count_by_hand(spark):
    rng = random.Random(15)
    lines = [" ".join(words(rng, rng.randrange(1, 9))) for _ in range(60)]
    texts = ["\n".join(rng.choice([lines[min(int(rng.expovariate(0.1)), 59)], lines[0].upper() + " ", "", " ".join(words(rng, 5))])
                       for _ in range(rng.randrange(12))) for _ in range(500)]
    hosts = [rng.choice(["a", "a", "a", "b", None]) for _ in texts]
    limits = {"min_docs": 3, "small_share": 0.2, "max_docs": 30, "max_share": 0.05}
    split = [[" ".join(x.lower().split()) for x in t.split("\n") if x.strip()] for t in texts]
    lost = []
    for host, own in zip(hosts, split):
        others = {tuple(" ".join(x).split()): set(x) for x, h in zip(split, hosts) if h == host and x}
        limit = max(3, min(0.2 * len(others), 30), 0.05 * len(others))
        lost.append(sum(len(x.split()) for x in own if sum(x in o for o in others.values()) > limit))
    rows = apply_quality_rules(documents(spark, texts, hosts), **limits).collect()
    assert {r.doc_id: r.n_lost_words for r in rows} == dict(enumerate(lost)) and sum(lost) > 500


def test_odd_rows(spark):
    docs = documents(spark, {None: "a b", 1: None}, [None, None]).withColumnRenamed("lang", "key")
    docs = docs.unionByName(docs)
    assert sorted(r.n_words for r in apply_quality_rules(docs).collect()) == [0, 0, 2, 2]
    assert apply_quality_rules(docs.limit(0)).count() == 0
