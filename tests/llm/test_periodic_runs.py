"""Repeats inside a text against a search that tries every period everywhere."""

import hashlib
import random

import pytest

from riskbook.llm.periodic_runs import collapse_runs, run_digests

SCHEMA = "doc_id long, text string, runs string, start string"


def every_run(words, min_length, repeats):
    found = []
    for q in range(1, len(words) // repeats + 1):
        at = 0
        while at + q < len(words):
            end = at
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            length = end - at + q
            smaller = any(all(words[k] == words[k + d] for k in range(at, at + length - d)) for d in range(1, q))
            if end > at and length >= max(min_length, repeats * q) and not smaller:
                found.append((at, length, q))
            at = max(end, at + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up_texts():
    r = random.Random(11)
    texts = [None, "", " \n\t ", "a", "a " * 5, "a " * 6, "a b " * 3, "a b " * 4 + "a", "of " * 600, "a a a a a a b " * 40, "Größe 日本 " * 4]
    for _ in range(60):
        words: list[str] = []
        while len(words) < r.choice((20, 90, 300)):
            block = r.choices("ab" if r.random() < 0.5 else "abcdefgh", k=r.randint(1, 12))
            words += (block * r.randint(1, 7))[: r.randint(1, 60)]
        texts.append(r.choice((" ", "\n", " \t ")).join(words))
    return texts


@pytest.mark.parametrize("min_length, repeats", [(6, 4), (1, 3), (20, 5)])
def test_finds_every_run_and_keeps_one_period(spark, min_length, repeats):
    texts = made_up_texts()
    docs = spark.createDataFrame([(k, t, "own", "own") for k, t in enumerate(texts)] + [(3, "a", "own", "own")], SCHEMA).repartition(3)
    rows = collapse_runs(docs, min_length, repeats).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        words = (texts[row.doc_id] or "").split()
        runs = every_run(words, min_length, repeats)
        gone = {k for start, length, q in runs for k in range(start + q, start + length)}
        assert [tuple(x) for x in row.runs] == runs
        assert (row.n_words, row.text, row.start) == (len(words), " ".join(w for k, w in enumerate(words) if k not in gone), "own")


def test_digests_name_the_run_that_repeats_most(spark):
    docs = spark.createDataFrame([(1, "x " + "a b " * 4 + "c " * 7 + "d " * 7, None, None), (2, None, None, None)], SCHEMA)
    one, none = run_digests(collapse_runs(docs)).orderBy("doc_id").collect()
    assert tuple(one)[:6] == (1, 3, 9, 7, 1, 7000)
    assert one.runs_sha256 == hashlib.sha256(b"1,8,2\n9,7,1\n16,7,1\n").hexdigest()
    assert one.collapsed_sha256 == hashlib.sha256(b"x a b c d").hexdigest()
    empty = hashlib.sha256(b"").hexdigest()
    assert tuple(none) == (2, 0, None, None, None, None, empty, empty)


def test_no_documents(spark):
    assert run_digests(collapse_runs(spark.createDataFrame([], SCHEMA))).count() == 0


def test_two_repeats_are_no_run(spark):
    with pytest.raises(ValueError):
        from riskbook.llm.periodic_runs import find_runs

        find_runs(None, None, repeats=2)
