import random

import xxhash
from pyspark.sql import functions as F

from casascope.operators.components import connected_components
from casascope.llm.simhash_dedup import drop_near_duplicates, link_fingerprints, near_duplicate_groups


def brute_simhash(text, size=3):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(prints):
    """Smallest id that each id reaches over prints at most three bits apart."""
    names = dict.fromkeys(prints)
    for start in sorted(prints):
        if names[start] is None:
            stack = [start]
            while stack:
                at = stack.pop()
                if names[at] is None:
                    names[at] = start
                    stack += [o for o in prints if names[o] is None and (prints[at] ^ prints[o]).bit_count() <= 3]
    return names


def texts():
    """Made-up documents with exact and near copies, short, empty and null ones."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    out = [None, "", " \t\n", "One", "one", "two words", "Été été A b", "long " * 70_000]
    for _ in range(12):
        base = rng.choices(words, k=400)
        out += [" ".join(base)] * rng.randint(1, 3)
        for _ in range(rng.randint(0, 5)):
            base[rng.randrange(400)] = "changed"
            out.append(" ".join(base))
    return out


def test_groups_equal_brute_force(spark):
    rows = dict(enumerate(texts(), 3))
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows.items()], "doc_id long, text string, component_id string")
    prints = {i: brute_simhash(t) for i, t in rows.items()}
    names = brute_components(prints)
    found = near_duplicate_groups(docs).collect()
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in found} == {
        (i, f"{prints[i]:016x}", names[i]) for i in rows
    }
    assert len(set(names.values())) < len(set(prints.values()))  # near copies are linked, not only exact ones
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(names.values()))


def test_no_link_is_lost_or_added(spark):
    rng = random.Random(3)
    prints = {rng.getrandbits(64) for _ in range(40)}
    for p in list(prints):
        for bits in range(1, 6):
            prints.add(p ^ sum(1 << b for b in rng.sample(range(64), bits)))
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    frame = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    for most in (0, 1, 2, 3, 4):
        want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= most}
        assert {tuple(r) for r in link_fingerprints(frame, most).collect()} == want


def test_the_variants_are_never_broadcast(spark, tmp_path):
    spark.range(1000).select(F.xxhash64("id").alias("fingerprint")).write.parquet(str(tmp_path / "prints"))
    links = link_fingerprints(spark.read.parquet(str(tmp_path / "prints")))
    assert "Broadcast" not in links._jdf.queryExecution().executedPlan().toString()


def test_the_documents_are_never_broadcast(spark):
    groups = near_duplicate_groups(spark.range(1000).selectExpr("id AS doc_id", "'the same text each time' AS text"))
    plan = groups._jdf.queryExecution().executedPlan().toString().splitlines()
    assert "SortMergeJoin" in next(node for node in plan if "Join" in node)


def test_repeated_rows_and_null_ids(spark):
    rows = [(1, "same text here now"), (1, "same text here now"), (None, "same text here now"), (None, "another one of them")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(str(r.component_id) for r in near_duplicate_groups(docs).collect()) == ["1", "1", "1", "None"]
    kept = {tuple(r) for r in drop_near_duplicates(docs).collect()}
    assert kept == {(1, "same text here now"), (None, "another one of them")}
    assert near_duplicate_groups(docs.limit(0)).count() == drop_near_duplicates(docs.limit(0)).count() == 0


def test_rows_are_judged_by_their_text_and_not_by_their_id(spark):
    rows = [(1, "a text about the weather", 1), (1, "quite another story of ships", 2), (None, "no name has this", 3),
            (None, "no name has this", 4), (2, "a text about the weather", 5), (3, None, 6), (None, "", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest int")
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((str(r.doc_id), r.text) for r in kept.collect() if r.text) == [
        ("1", "a text about the weather"), ("1", "quite another story of ships"), ("None", "no name has this")]
    assert [r.digest for r in kept.collect() if not r.text] == [6]


def test_components_of_a_chain_a_star_and_repeats(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3), (101, 100)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert {tuple(r) for r in found.collect()} == {(i, 0) for i in range(1, 41)} | {(i, 100) for i in range(101, 140)}
