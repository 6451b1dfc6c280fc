import random
from collections import Counter

from casascope.llm.spelling import group_spellings, letter_runs


def near(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_force(occurrences, letters=7, times=10):
    counts = {w: n for w, n in Counter(w for w in occurrences if w).items() if len(w) >= letters and n >= 2}
    forms, sizes = {}, {}
    for word, n in counts.items():
        others = sorted((o for o in counts if near(word, o)), key=lambda o: (-counts[o], o))
        sizes[word] = len(others)
        forms[word] = others[0] if others and counts[others[0]] >= times * n else None
    rows = set()
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows.add((word, forms[word], root, n, sizes[word], forms[word] and counts[forms[word]]))
    return rows


def test_groups_equal_brute_force(spark):
    rng = random.Random(4)
    words = [None, "", "short", "aaaaaaa", "aaaaaaa", "aaaaaaaa", "aaaaaaaa", "aaaaaaaaa", "aaaaaaaaa"]
    for _ in range(60):  # made-up words over few letters, with misspellings of misspellings
        word = "".join(rng.choices("abé", k=rng.randint(7, 9)))
        for size in (300, 25, 2, 1):
            words += [word] * size
            i = rng.randrange(len(word))
            word = word[:i] + rng.choice(["", "a", "ö", "bb"]) + word[i + rng.randint(0, 1):]
    found = group_spellings(spark.createDataFrame([(w, 1) for w in words], "word string, n int")).collect()
    expected = brute_force(words)
    assert set(map(tuple, found)) == expected and len(found) == len(expected)
    assert any(root != form for _, form, root, *_ in expected if form)  # forms of forms are followed


def test_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "ÉTÉ d'Été x2y Ünïcode_ÀB"), (2, None), (3, "")], "doc_id long, text string")
    assert [r.word for r in letter_runs(docs).collect()] == ["ÉtÉ", "d", "Été", "x", "y", "Ünïcode", "Àb"]
    assert group_spellings(letter_runs(docs).limit(0)).count() == 0
