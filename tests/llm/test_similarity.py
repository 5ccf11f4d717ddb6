"""Near copies, benchmark passages and exact copies against brute force."""

import hashlib
import random
import re

from chatlens.llm import contamination, cuckoo, jaccard


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def brute_groups(rows, size, percent):
    sets = {i: shingles(text, size) for i, text in rows}
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if group[b] < group[a] and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    group[a], changed = group[b], True
    return {i: (len(sets[i]), group[i]) for i in sets}


def made_up_documents():
    """Random texts with copies of copies, each a few words further away."""
    rng = random.Random(7)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = [None, "", " \t\n", "One", "one", "a b c", "A  b\nc", "a b c d", " x y"]
    for length in (6, 12, 30, 60, 150, 400, 1500):
        text = [rng.choice(vocabulary) for _ in range(length)]
        for _ in range(9):
            texts.append(" ".join(text))
            text = text[:]
            for _ in range(max(1, length // 60)):
                text[rng.randrange(len(text))] = rng.choice(vocabulary)
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_near_copies_equal_brute_force(spark):
    rows = made_up_documents()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    for size, percent in ((5, 80), (4, 85)):
        found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.near_copies(docs, size, percent).collect()}
        assert found == brute_groups(rows, size, percent)


def test_copies_without_an_id_hide_no_links(spark):
    text = " ".join(f"w{i}" for i in range(100))
    docs = spark.createDataFrame([(None, text), (1, text), (2, f"{text} more")], "doc_id long, text string").coalesce(1)
    assert {r.doc_id: r.component_id for r in jaccard.near_copies(docs).collect()} == {None: None, 1: 1, 2: 1}


def test_every_similar_pair_shares_a_segment():
    rng = jaccard.np.random.default_rng(3)
    for percent in (80, 85):
        classes = jaccard.size_classes(percent)
        for size in [*range(2, 40), 100, 243, 244, 250, 1000]:
            a = jaccard.np.unique(rng.integers(0, 1 << 63, size, dtype=jaccard.np.uint64) * jaccard.np.uint64(2))
            b = a[(100 - percent) * size // 100:]
            keys = jaccard.segment_keys(a, percent, classes), jaccard.segment_keys(b, percent, classes)
            assert len(a) == len(b) or len(jaccard.np.intersect1d(*keys))


def test_one_document_of_each_group_stays(spark):
    docs = spark.createDataFrame(
        [(3, "a b c d e f", 1), (2, "A b c d e f", 2), (None, "a b c d e f", 3), (4, None, 4), (5, None, 5)],
        "doc_id long, text string, pivot long")
    kept = jaccard.one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.pivot for r in kept.collect()) == [2, 3, 4, 5]
    assert jaccard.one_of_each(docs.where("false")).count() == 0


def test_benchmark_passages_are_found(spark):
    rng = random.Random(5)
    words = [f"term{i}" for i in range(2000)]
    item = [rng.choice(words) for _ in range(60)]
    changed = item[:30] + ["other"] + item[31:]

    def around(passage):
        return " ".join([*(rng.choice(words) for _ in range(80)), *passage, *(rng.choice(words) for _ in range(40))])

    docs = spark.createDataFrame(
        [(1, around(item), "x"), (2, around(changed), "x"), (3, around(item[:20]), "x"), (4, around([]), "x"),
         (5, None, "x"), (6, "", "x"), (1, around(item), "x")], "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame([(9, " ".join(item)), (8, None), (7, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in contamination.benchmark_passages(docs, benchmark).collect()}
    assert set(found) == {(1, 9), (2, 9)}
    assert found[1, 9].start == 80 and found[1, 9].similarity == 1.0
    clean = contamination.without_benchmark(docs, benchmark)
    assert clean.columns == docs.columns
    assert sorted(r.doc_id for r in clean.collect()) == [3, 4, 5, 6]
    assert contamination.without_benchmark(docs, benchmark.where("false")).count() == 7
    assert contamination.without_benchmark(docs.where("false"), benchmark).count() == 0


def test_exact_duplicates_equal_brute_force(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice([None, "", "a", "A", "a ", "long " * 5000, str(i)])) for i in range(300)]
    found = cuckoo.exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    groups = {}
    for i, text in rows:
        groups.setdefault(text or "", []).append(i)
    expected = {(i, max(g), len(g), i == max(g), hashlib.sha256(text.encode()).hexdigest())
                for text, g in groups.items() for i in g}
    assert len(found) == len(rows) and {tuple(r) for r in found} == expected


def test_cuckoo_index_inserts_deletes_and_grows():
    index = cuckoo.CuckooIndex(buckets=2)
    digests = [hashlib.sha256(str(i).encode()).digest() for i in range(3000)]
    for i, digest in enumerate(digests):
        assert index.find(digest) is None
        index.insert(digest, [i, 1])
    for digest in digests[::2]:
        assert index.delete(digest) is not None
        assert index.delete(digest) is None
    assert [index.find(d) for d in digests] == [None if i % 2 == 0 else [i, 1] for i in range(3000)]
