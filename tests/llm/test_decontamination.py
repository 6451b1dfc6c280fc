import hashlib
import random
import re

from casascope.llm.decontamination import find_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def brute_force(text, items, window=10):
    words, hit, found = words_of(text), set(), set()
    for item_id, item in items:
        theirs = words_of(item)
        size = min(window, len(theirs))
        passages = {tuple(theirs[i:i + size]) for i in range(len(theirs) - size + 1)} if size else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in passages:
                hit.update(range(i, i + size))
                found.add(str(item_id))
    found.discard("None")
    names = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
    return len(words), len(hit), len(found), names, bool(hit)


def made_up(rng, few_words):
    """Made-up items and documents that share passages of all lengths, cut and joined anywhere."""
    vocabulary = [f"w{i}" for i in range(few_words)]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([0, 1, 3, 9, 10, 11, 25, 60])))) for i in range(25)]
    items += [(7, "Ça va, ÉTÉ 7"), (None, " ".join(rng.choices(vocabulary, k=30))), (90, None), (91, items[5][1]), items[4]]
    docs = [None, "", "...", "ça VA été 7!", " ".join(["w1"] * 3000)]
    for _ in range(80):
        parts = []
        for _ in range(rng.randint(1, 6)):
            source = words_of(rng.choice(items)[1]) or ["w0"]
            start = rng.randrange(len(source))
            parts += source[start:start + rng.randint(1, 40)] if rng.random() < 0.6 else rng.choices(vocabulary, k=rng.randint(1, 50))
        docs.append(rng.choice([" ", ", ", "\n"]).join(parts))
    return items, [*docs, *docs[-3:]]


def check(spark, items, docs):
    rows = spark.createDataFrame([(i if i % 9 else None, t, 0) for i, t in enumerate(docs)], "doc_id long, text string, n_hit int")
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = sorted(map(tuple, find_contamination(rows, bench).collect()), key=repr)
    assert found == sorted(((i if i % 9 else None, *brute_force(t, items)) for i, t in enumerate(docs)), key=repr)


def test_hits_equal_brute_force(spark):
    rng = random.Random(11)
    check(spark, *made_up(rng, 400))


def test_hits_among_very_frequent_words(spark):
    rng = random.Random(12)
    check(spark, *made_up(rng, 3))


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two three")], "doc_id long, text string")
    bench = docs.selectExpr("doc_id item_id", "text")
    assert find_contamination(docs.limit(0), bench).count() == 0
    nothing = find_contamination(docs, bench.limit(0)).first()
    assert tuple(nothing)[:4] == (1, 3, 0, 0) and not nothing.contaminated
    assert find_contamination(docs, bench).first().contaminated
