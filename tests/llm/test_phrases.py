"""Phrase collocations against counting every phrase in plain Python."""

import random
import re
from collections import Counter

from chatlens.llm import phrases


def brute_collocations(rows, least, places):
    counts, totals = {}, Counter()
    for _, text, lang in rows:
        lang = "und" if lang is None else lang
        count = counts.setdefault(lang, Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            count.update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = []
    for lang, count in counts.items():
        n, found = totals[lang], []
        frequent = {p: a for p, a in count.items() if a >= least}
        inside = {}
        for p, a in frequent.items():
            for i in range(len(p)):
                for j in range(i + 1, len(p) + 1):
                    if j - i < len(p):
                        inside[p[i:j]] = max(inside.get(p[i:j], 0), a)
        for p, a in frequent.items():
            if len(p) > 1 and inside.get(p, 0) < a:
                score, _, left, right = min((1000 * a * n // (count[p[:k]] * count[p[k:]]), k, count[p[:k]], count[p[k:]])
                                            for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:places], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(out)


def made_up_texts():
    rng = random.Random(4)
    words = ["the", "The", "of", "a", "é", "naïve", "x y", "data", "base", "set", "New", "york", "city", "hall"]
    rows = [(None, None, None), (0, "", "en"), (1, " \t\n,,", "en"), (2, "one", "")]
    for i in range(400):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".\n", "\v"]) for _ in range(rng.randrange(1, 60)))
        if i % 3 == 0:
            text += "New York city hall of records\r\nopen data base set"
        rows.append((i, text, rng.choice(["en", "en", "de", None])))
    return rows + rows[10:20]


def test_collocations_equal_brute_force(spark, monkeypatch):
    rows = made_up_texts()
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(5)
    for window in (1 << 20, 50):  # a text is counted alike when its windows are tiny
        monkeypatch.setattr(phrases, "WINDOW", window)
        monkeypatch.setattr(phrases, "NAMING_WINDOW", window)
        found = phrases.collocations(docs, least=20, places=60).collect()
        assert sorted(tuple(r) for r in found) == brute_collocations(rows, 20, 60)


def test_phrases_that_fill_single_documents(spark):
    # Made-up sentences, each repeated in one document and hardly anywhere else.
    rng = random.Random(7)
    rows = [(i, text, "en") for i, text in enumerate(text for _, text, _ in made_up_texts()[4:200])]
    for i in range(60):
        own = " ".join(rng.choice(["red", "blue", "old", "new", "cat", "dog", "sea", "sky"]) + str(rng.randrange(i // 9 + 2)) for _ in range(7))
        rows.append((1000 + i, f"{own}. " * rng.randrange(5, 45), rng.choice(["en", "de"])))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3)
    found = phrases.collocations(docs, least=20, places=500).collect()
    assert sorted(tuple(r) for r in found) == brute_collocations(rows, 20, 500)


def test_phrases_are_not_written_out_by_every_document(spark, monkeypatch):
    monkeypatch.setattr(phrases, "WINDOW", 100)
    monkeypatch.setattr(phrases, "NAMING_WINDOW", 100)
    written, convert = [], type(spark.range(1)).mapInArrow

    def watched(df, task, schema, *more, **options):
        out = convert(df, task, schema, *more, **options)
        if "phrase" in out.columns:
            written.append(out.where("words > 0"))
        return out

    monkeypatch.setattr(type(spark.range(1)), "mapInArrow", watched)
    text = " ".join(f"w{i}" for i in range(40))
    docs = spark.range(3000).selectExpr("id AS doc_id", f"'{text}' AS text", "'en' AS lang")
    frequent, totals = phrases.frequent_phrases(docs, 100)
    assert {(r.n, len(r.phrase.split(" ")) == r.words) for r in frequent.collect()} == {(3000, True)}
    assert frequent.count() == 40 + 39 + 38 + 37 + 36
    assert [tuple(r) for r in totals.collect()] == [("en", 120_000)]
    assert sum(df.count() for df in written) < 50 * frequent.count()


def test_no_documents_have_no_collocations(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert phrases.collocations(docs).count() == 0
