"""Corpus operators against brute force, exact round trips and held-out pages.

All texts are made up.  The odd rows are null, empty, blank, repeated, very long,
in several scripts, or hold a tokenizer's special token.
"""

import hashlib
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskbook.llm import (
    decontamination,
    packing,
    pages,
    quality,
    quotations,
    sharding,
    simhash,
    substrings,
    token_counts,
    token_files,
    token_ids,
    words,
)

SCHEMA = "doc_id long, text string, source string, n_words string, hash string"
WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def made_up_documents() -> list[tuple]:
    r = random.Random(5)
    vocabulary = ["".join(r.choices("abcdeé,.XY", k=r.randint(1, 6))) for _ in range(4000)]
    base = [" ".join(r.choices(vocabulary, k=n)) for n in (3, 19, 60, 90, 120, 400, 6000)]
    texts = [None, "", " \n\t ", "word", "a b c", *base, *base[2:5], "Αλφα ΣΑΣ\xa0日本 🙂\x1c\x85end  two   three \n ", "x <|endoftext|> y<|startoftext|>", "of " * 500]
    texts += [base[5].replace(" ", "\n", 4), base[2] + " tail " + base[3], "lead " + base[5][200:1500], base[4][:-1] + "!"]
    return [(k, text, "s", "own", "own") for k, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_documents(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def texts():
    return {row[0]: row[1] or "" for row in made_up_documents()}


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def encoded(name: str, text: str) -> list[int]:
    return Tokenizer.from_file(token_counts.tokenizer_path(name)).encode(text, add_special_tokens=False).ids


def crc(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_token_counts(docs, texts, empty):
    path = token_counts.tokenizer_path(token_counts.TOKENIZER_FILE)
    rows = token_counts.count_tokens(docs, path, max_tokens=100).collect()
    assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in rows} == {k: (len(t.encode()), len(encoded(token_counts.TOKENIZER_FILE, t))) for k, t in texts.items()}
    assert all(r.over_limit == (r.n_tokens > 100) for r in rows)
    assert token_counts.count_tokens(empty, path).count() == 0


@pytest.mark.parametrize("name", [token_files.TOKENIZER_FILE, packing.TOKENIZER_FILE])
def test_ids_of_any_mix_of_pieces(name):
    r = random.Random(2)
    parts = [" ", "  ", "\n", "\t", "a", "I'm", "'s", "The", "é", "<|endoftext|>", "12", ",", "...", "\xa0", "\x1c", "\x00", "🙂", "ΣΑΣ", "日本", "é", "İ"]
    mixed = ["".join(r.choices(parts, k=r.randint(0, 9))) for _ in range(5000)]
    encoder = token_ids.TextIds(token_counts.tokenizer_path(name))
    ids, counts = encoder.encode(mixed)
    expected = [x.ids for x in encoder.tokenizer.encode_batch(mixed, add_special_tokens=False)]
    assert counts.tolist() == [len(x) for x in expected]
    assert ids.tolist() == [i for x in expected for i in x]


def test_near_duplicate_groups(docs, texts, empty):
    lower = bytes(c + 32 if 65 <= c < 91 else c for c in range(256))
    prints = {}
    for k, text in texts.items():
        words = WORD.findall(text.encode().translate(lower))
        shingles = [b" ".join(words[i: i + 4]) for i in range(max(len(words) - 3, min(len(words), 1)))]
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints[k] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {k: k for k in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4:
                    group[a] = group[b] = min(group[a], group[b])
    rows = simhash.near_duplicate_groups(docs).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} == {k: (f"{prints[k]:016x}", group[k]) for k in prints}
    assert simhash.near_duplicate_groups(empty).count() == 0


def test_links_connect_dense_and_sparse_fingerprints(spark):
    r = np.random.default_rng(1)
    dense = [int(x) for x in np.uint64(0x1234567890ABCDEF) ^ (np.uint64(1) << r.integers(0, 64, 90, dtype=np.uint64))]
    values = sorted({*dense, *(int(x) for x in r.integers(0, 1 << 63, 300))})
    frame = spark.createDataFrame([(x - (1 << 64) if x >> 63 else x,) for x in values], "fingerprint long")
    parent = {x: x for x in values}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for row in simhash.close_fingerprints(frame).collect():
        a, b = row.a % (1 << 64), row.b % (1 << 64)
        assert (a ^ b).bit_count() <= 4
        parent[root(a)] = root(b)
    assert all((a ^ b).bit_count() > 4 or root(a) == root(b) for a in values for b in values)


def test_a_piece_found_often_is_looked_up_once():
    class Counted(dict):
        looked_up = 0

        def get(self, *args):
            self.looked_up += 1
            return super().get(*args)

    encoder = token_ids.TextIds(token_counts.tokenizer_path(token_files.TOKENIZER_FILE))
    encoder.place = Counted()
    made_up = ["one two\tthree  <four> five\u00a0 " * 500, "", " ", "two"]
    ids, counts = encoder.encode(made_up)
    expected = [encoded(token_files.TOKENIZER_FILE, text) for text in made_up]
    assert ids.tolist() == [x for part in expected for x in part] and counts.tolist() == [len(x) for x in expected]
    assert encoder.place.looked_up < 50


def test_shards_round_trip(docs, texts, empty):
    shards = token_files.write_shards(docs, token_counts.tokenizer_path(token_files.TOKENIZER_FILE))
    expected, start = {}, 0
    for k, text in sorted(texts.items()):
        ids = [*encoded(token_files.TOKENIZER_FILE, text), token_files.END_ID]
        expected[k] = (start, len(ids), crc(ids))
        start += len(ids)
    assert {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in token_files.read_documents(shards).collect()} == expected
    for row in shards.collect():
        shard = token_files.Shard(row.asDict())
        ids = shard.ids()
        for a in range(0, len(ids), 997):
            assert np.array_equal(shard.read(a, min(a + 50, len(ids))), ids[a: a + 50])
    assert token_files.read_documents(token_files.write_shards(empty, token_counts.tokenizer_path(token_files.TOKENIZER_FILE))).count() == 0


def test_documents_without_an_id_come_first(spark):
    rows = spark.createDataFrame([(5, "five"), (None, "no id"), (-2, None), (None, "none either"), (5, "five again")], "doc_id long, text string")
    found = token_files.read_documents(token_files.write_shards(rows, token_counts.tokenizer_path(token_files.TOKENIZER_FILE))).orderBy("start").collect()
    assert [r.doc_id for r in found] == [None, None, -2, 5, 5]
    assert {r.ids_crc32 for r in found[:2]} == {crc([*encoded(token_files.TOKENIZER_FILE, t), token_files.END_ID]) for t in ("no id", "none either")}


def test_no_pair_is_left_that_pays_for_a_rule():
    ids = np.random.default_rng(1).zipf(1.4, 60_000).clip(0, 499).astype(np.uint32)
    rules, sizes, body = token_files.compress(ids, 500)
    shard = token_files.Shard({"first_rule": 500, "rules": rules.tobytes(), "sizes": sizes.tobytes(), "body": body.tobytes(), "doc_ids": b"", "n_unnamed": 0, "ends": b""})
    assert np.array_equal(shard.ids(), ids)
    assert max(Counter(zip(body[:-1].tolist(), body[1:].tolist())).values()) < token_files._LEAST_USES


def test_balanced_shards(spark, docs, texts, empty):
    copies = spark.createDataFrame([(100 + k, "copy" if k < 300 else f"own {k % 350}", "s", None, None) for k in range(900)], SCHEMA)
    rows = sharding.shard_documents(docs.union(copies), shards=7).collect()
    assert len(rows) == 900 + len(texts) and all(r.law == "rows" for r in rows)
    counts = Counter(r.shard for r in rows)
    assert sorted(counts) == list(range(7)) and max(counts.values()) - min(counts.values()) <= 1
    for shard, n in counts.items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(n))
    for r in rows:
        if r.doc_id in texts:
            raw = texts[r.doc_id].encode()
            assert (r.size, r.text_crc32) == (len(raw) + 8, zlib.crc32(raw))
    assert len({r.shard for r in rows if 100 <= r.doc_id < 400}) <= 4  # over two shards' worth of copies
    assert sharding.shard_documents(empty).count() == 0


def test_copies_for_several_shards_fill_them_one_by_one(spark):
    rows = spark.range(48_000).selectExpr("id AS doc_id", "IF(id % 3 = 0, 'copy', concat('own ', id)) AS text")
    held = Counter(r.shard for r in sharding.shard_documents(rows, shards=12).where("text_crc32 = crc32('copy')").collect())
    assert sum(n for _, n in held.most_common(5)) >= 0.98 * 16_000  # 4,000 rows a shard, some room left free


@pytest.mark.parametrize("size, most", [(60, 450), (7, 3450), (1500, 40)])
def test_cuts_part_few_groups(spark, size, most):
    rows = spark.range(24_000).selectExpr("id AS doc_id", f"concat('text ', id % {24_000 // size}) AS text")
    found = sharding.shard_documents(rows)
    assert found.select("text_crc32", "shard").distinct().count() <= most
    assert {r["count"] for r in found.groupBy("shard").count().collect()} == {1000}


def test_groups_stay_whole_where_others_leave_room(spark):
    rows = spark.range(24_000).selectExpr("id AS doc_id", "IF(id % 2 = 0, concat('text ', id % 400), concat('own ', id)) AS text")
    found = sharding.shard_documents(rows).groupBy("text_crc32").agg(F.count("*").alias("n"), F.count_distinct("shard").alias("shards"))
    assert found.where("n > 1 AND shards > 1").count() <= 5


def test_a_step_holds_a_bounded_part_of_a_batch():
    made_up = ["x" * 1000] * 5000 + ["y" * 3_000_000] + [None, ""]
    parts = list(words.slices(pa.RecordBatch.from_pydict({"text": made_up}), "text"))
    assert [t for part in parts for t in part.column("text").to_pylist()] == made_up
    assert all(sum(len(t or "") for t in part.column("text").to_pylist()) <= 1 << 19 for part in parts if len(part) > 1)


def test_quality_figures(docs, texts, empty):
    rows = quality.clean_lines(docs, with_text=False).collect()
    for r in rows:
        text = texts[r.doc_id]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = [tuple(words[k: k + 8]) for k in range(len(words) - 7)]
        twice, covered = Counter(windows), set()
        for k, window in enumerate(windows):
            if twice[window] > 1:
                covered |= set(range(k, k + 8))
        failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
        assert tuple(r)[1:7] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), failed)
    assert quality.clean_lines(empty).count() == 0


def test_failed_lines_go_and_prose_stays(spark):
    prose = " ".join(f"Word{k} follows word{k + 1}, as it should." for k in range(12))
    junk = " | ".join(f"Link{k}" for k in range(9))
    loud = " ".join(f"BUY{k}!!" for k in range(40))
    rows = quality.clean_lines(spark.createDataFrame([(1, f"{junk}\n{prose}\nAccept all cookies", "s"), (2, f"{prose[:90]}\n{loud}", "s"), (3, None, "s")], "doc_id long, text string, source string"))
    found = {r.doc_id: r for r in rows.collect()}
    assert found[1].kept and found[1].text == f"{prose}\n" and found[1].source == "s"
    assert not found[2].kept
    assert not found[3].kept and found[3].text is None


def test_menus_go_whatever_separates_their_links(spark):
    prose = " ".join(f"Word{k} follows word{k + 1}, as it should." for k in range(12))
    kept = ["• Buy milk", "« Bonjour »", "»Hallo« rief er", "El col·legi"]
    menus = [f" {mark} ".join(["Home", "Our team", "News", "Contact"]) for mark in "|»›·•"]
    long_menu = " ".join(f"several words about part{k}" + " •" * (k % 4 == 0) for k in range(12))
    text = "\n".join([*kept, *menus, long_menu, prose])
    row = quality.clean_lines(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row.text.split("\n") == [*kept, prose]


def test_leaks_are_found_and_clean_texts_left_alone(spark, empty):
    r = random.Random(4)
    invented = ["".join(r.choices("bcdfgaeiou", k=r.randint(3, 9))) for _ in range(3000)]

    def prose(n):
        return " ".join(r.choices(["the", "of", "and", *invented], k=n))

    items = [prose(n) + ". " + prose(6) + "." for n in (10, 25, 50, 30)] + [None, "", "a rather short item", "too short"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    reworded = " ".join(w for k, w in enumerate(items[2].split()) if k % 8)
    rows = [(1, prose(200)), (2, prose(70) + " " + items[0].upper() + " " + prose(80)), (3, items[1]), (4, prose(33) + " " + reworded + " " + prose(50)), (5, None), (6, " "), (7, prose(9) + " too short, a rather short item " + prose(9)), (8, prose(5000)), (3, items[1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((x.doc_id, x.item_id) for x in decontamination.benchmark_leaks(docs, benchmark).collect())
    assert found == [(2, 0), (3, 1), (3, 1), (4, 2), (7, 6)]
    assert sorted(x.doc_id for x in decontamination.without_leaks(docs, benchmark).collect()) == [1, 5, 6, 8]
    assert decontamination.benchmark_leaks(docs, benchmark.limit(0)).count() == 0
    assert decontamination.benchmark_leaks(empty, benchmark).count() == 0


def test_long_items_are_found_wherever_a_copy_stands(spark):
    r = random.Random(6)
    invented = ["".join(r.choices("bcdfgaeiou", k=r.randint(4, 9))) for _ in range(3000)]
    items = [" ".join(r.choices(invented, k=n)) for n in (150, 300, 601)]
    rows = [(k, " ".join([*r.choices(invented, k=37 * k), item, *r.choices(invented, k=90)])) for k, item in enumerate(items)]
    benchmark, docs = spark.createDataFrame(list(enumerate(items)), "item_id long, text string"), spark.createDataFrame(rows, "doc_id long, text string")
    found = decontamination.benchmark_leaks(docs, benchmark).collect()
    assert sorted(tuple(x) for x in found) == [(0, 0, 1.0), (1, 1, 1.0), (2, 2, 1.0)]


def test_short_items_of_common_words_are_found_among_rare_ones(spark):
    r = random.Random(7)
    common = ["".join(r.choices("bcdfgaeiou", k=5)) for _ in range(60)]
    items = [" ".join(r.sample(common, 10)) for _ in range(20)]
    rare = iter(f"rare{k}" for k in range(100_000))
    rows = [(k, " ".join([*(next(rare) for _ in range(30 + k)), item, *(next(rare) for _ in range(40))])) for k, item in enumerate(items)]
    rows += [(100 + k, " ".join(r.choice(common) if j % 3 else next(rare) for j in range(400))) for k in range(40)]
    benchmark, docs = spark.createDataFrame(list(enumerate(items)), "item_id long, text string"), spark.createDataFrame(rows, "doc_id long, text string")
    assert {(k, k) for k in range(20)} <= {(x.doc_id, x.item_id) for x in decontamination.benchmark_leaks(docs, benchmark).collect()}


@pytest.mark.parametrize("window", [50, 7])
def test_repeated_passages(docs, texts, empty, window):
    seen, expected = set(), {}
    for k, text in sorted(texts.items()):
        words = text.encode().split()
        windows = [tuple(words[i: i + window]) for i in range(len(words) - window + 1)]
        gone = {j for i, w in enumerate(windows) if w in seen for j in range(i, i + window)}
        seen |= set(windows)
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone)
        expected[k] = (len(words), len(gone), hashlib.sha256(kept).hexdigest())
    rows = substrings.remove_repeated_passages(docs, window).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in rows} == expected
    assert all(hashlib.sha256(b" ".join((r.text or "").encode().split())).hexdigest() == r.kept_sha256 and r.source == "s" for r in rows)
    assert substrings.remove_repeated_passages(empty).count() == 0


def test_packing(docs, texts, empty):
    path, size = token_counts.tokenizer_path(packing.TOKENIZER_FILE), 256
    rows = packing.pack_documents(docs, path, size).collect()
    expected = {}
    for k, text in texts.items():
        ids = [*encoded(packing.TOKENIZER_FILE, text), packing.END_ID]
        expected |= {(k, at // size): (at, len(ids[at: at + size]), crc(ids[at: at + size])) for at in range(0, len(ids), size)}
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows} == expected
    sequences: dict[int, list] = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= size
    assert len(sequences) <= -(-sum(r.length for r in rows) // size) + 1
    assert packing.pack_documents(empty, path).count() == 0


def by_decreasing_length(lengths: np.ndarray, size: int) -> packing.Solution:
    order = np.argsort(-lengths, kind="stable")
    bins = np.empty(len(lengths), np.int64)
    bins[order] = packing.best_fit(lengths[order], np.zeros(0, np.int64), size)
    return packing.Solution(bins, lengths, size)


def test_children_keep_every_piece_once():
    r = np.random.default_rng(3)
    lengths = r.integers(1, 900, 500)
    best = packing.evolve(lengths, 1000, 1, [])
    assert len(best.bins) == 500 and best.fill.sum() == lengths.sum() and best.fill.max() <= 1000
    assert best.cost <= by_decreasing_length(lengths, 1000).cost


@pytest.mark.parametrize("least,most", [(1, 900), (200, 700)])
def test_children_need_fewer_sequences_than_their_parents(least, most):
    r = np.random.default_rng(4)
    lengths = r.integers(least, most, 2000)
    parents = [packing.random_order(lengths, 1000, r) for _ in range(packing.POPULATION)]
    child = packing.cross(parents[0], parents[1], lengths, 1000, r)
    assert child.cost[0] < min(p.cost[0] for p in parents[:2])
    best = packing.evolve(lengths, 1000, 1, [p.bins for p in parents])
    assert best.cost[0] < min(p.cost[0] for p in parents) and best.cost[0] <= by_decreasing_length(lengths, 1000).cost[0]


def test_main_text_of_held_out_pages():
    model = pages.fit_blocks()
    right = 0
    for seed in range(10_000, 10_200):
        html = pages.training_page(seed)
        page = pages.Page(html)
        wanted = "\n".join(text for block, text in page.texts() if page.role[block] == "main")
        right += pages.main_texts([re.sub(r' data-role="\w+"', "", html)], model) == [wanted]
    assert right >= 180


def test_open_heads_and_forms_around_the_page_keep_the_text():
    model = pages.fit_blocks(300)
    story = "A sentence about the town, its river and its bridge. " * 5
    article = f"<article><h1>The town</h1><p>{story}</p><p>{story}</p></article>"
    wanted = f"The town\n{story.strip()}\n{story.strip()}"
    htmls = [f"<html><head><title>Town</title><meta charset=utf-8><body>{article}</body></html>", f"<head><title>Town</title><script>x</script>{article}",
             f"<html><head><title>Town</title></head><body><form action=/><div><select><option>A</select>{article}</div></form></body></html>"]
    assert pages.main_texts(htmls, model) == [wanted] * 3


def test_tables_lists_and_figures_of_an_article_stay():
    model = pages.fit_blocks()
    story = ("A sentence about the town, its river and its bridge. " * 5).strip()
    table = "<table><tr><th>Year</th><th>People</th></tr><tr><td>1900</td><td>1,204</td></tr><tr><td>1950</td><td>3,011</td></tr></table>"
    more = "<dl><dt>River</dt><dd>The Ash</dd></dl><figure><img src=x><figcaption>The bridge</figcaption></figure><pre>x = 1</pre>"
    menu, footer = "<nav><ul><li><a href=/>Home</a><li><a href=/n>News</a></ul></nav>", "<footer><p>&copy; Someone</p></footer>"
    htmls = [f"<html><head><title>T</title></head><body>{menu}<{tag}><h1>The town</h1><p>{story}</p>{table}{more}<p>{story}</p></{tag.split()[0]}>{footer}</body></html>" for tag in ("article", "main", "div class=content")]
    cells = "Year People 1900 1,204 1950 3,011 River".split()
    assert pages.main_texts(htmls, model) == ["\n".join(["The town", story, *cells, "The Ash", "The bridge", "x = 1", story])] * 3


def test_unclosed_elements_take_time_in_proportion():
    for bit in ("<b>x", "<div><li>x</li>", "<a href=/><p>x", "<body>x"):
        started = time.process_time()
        pages.Page(bit * 100_000).texts()
        assert time.process_time() - started < 20


def test_odd_pages(spark):
    story = "<p>" + "A sentence about the town, its river and its bridge. " * 5
    html = f"<body><nav><a href=/>Home</a></nav><article><h1>A &amp;  B&nbsp;C</h1>{story}<script>x('</p>')</script>{story}</article><footer>&copy; someone"
    rows = [(1, "u", html), (2, None, None), (3, "u", ""), (4, "u", "<div>" * 2000), (5, "u", "<a <b <!-- x"), (1, "u", html)]
    found = pages.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"), pages.fit_blocks(200)).collect()
    text = "A sentence about the town, its river and its bridge. " * 5
    assert [r.text for r in found if r.page_id == 1] == [f"A & B C\n{text.strip()}\n{text.strip()}"] * 2
    assert all(r.n_chars == len(r.text) for r in found) and {r.text for r in found if r.page_id in (2, 3, 4)} == {""}


def test_quotations_link_to_their_originals(spark):
    rows = [  # an invented exchange
        (1, 0, "user", "Shall we meet?\nOn Monday."), (1, 1, "user", "> Shall we meet?\n>  On   MONDAY.\n\nYes."),
        (1, 2, "user", "On Tue, A wrote:\n> > Shall we meet?\n> > On Monday.\n>\n> Yes.\nGood."), (1, 3, "user", "> never said\nHm."),
        (2, 0, "user", "Forwarded:\n> Yes."), (2, 1, None, None), (2, 2, "user", ""), (None, 0, "user", "> Yes."),
    ]
    found = {(r.conv_id, r.turn): r for r in quotations.link_quotations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert len(found) == len(rows)
    assert [(found[1, k].content, found[1, k].depth) for k in range(4)] == [("Shall we meet?\nOn Monday.", 0), ("Yes.", 1), ("Good.", 2), ("> never said\nHm.", 0)]
    assert found[1, 2].reply_to == (1, 1) and found[1, 2].root == (1, 0) and (found[1, 2].n_quotes, found[1, 2].n_linked) == (2, 2)
    assert found[1, 3].reply_to is None and found[1, 3].n_quotes == 1
    assert found[2, 0].reply_to == (1, 1) and found[2, 0].depth == 2
    assert found[2, 1].content == "" and found[None, 0].content == "> Yes."
    assert quotations.link_quotations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_partial_quotations_link_too(spark):
    plan = "Hello,\nthe bridge opens in May.\n\nWho brings the lamps?\nAnd the ropes?\n\nRegards"
    rows = [  # an invented exchange
        (1, 0, "user", "Hello,\nanother matter."), (1, 1, "user", plan),
        (1, 2, "user", "> Who brings the lamps?\n> And the ropes?\n\nI do."),
        (1, 3, "user", "> Hello,\n> the bridge opens in May.\n\nGood.\n\n> And the ropes?\n\nNot me."),
        (1, 4, "user", "> I do.\n> On Tue, A wrote:\n> > the bridge opens in May.\n\nThanks."),
        (2, 0, "user", "> Hello,\n> this was never said before by anyone.\n\nHm."),
    ]
    found = {(r.conv_id, r.turn): r for r in quotations.link_quotations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert [found[1, k].reply_to for k in range(5)] == [None, None, (1, 1), (1, 1), (1, 2)]
    assert [(found[1, k].n_quotes, found[1, k].n_linked) for k in (2, 3, 4)] == [(1, 1), (2, 2), (2, 2)]
    assert found[2, 0].reply_to is None


def test_lines_that_quote_nothing_stay(spark):
    code = "Try this:\n>>> print(1)\n1\n\n\n\nOn Monday she wrote:\n> or so they say"
    rows = [(1, 0, "user", code), (1, 1, "user", ">" * 5000 + "\n" + "> " * 5000 + "deep\nEnd."), (1, 2, "user", "On Tue, A wrote:\n> Try this:\n> 1\nIt works.\n>>> print(2)")]  # made up
    found = {r.turn: r for r in quotations.link_quotations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert [found[k].content for k in range(3)] == [code, rows[1][3], "It works.\n>>> print(2)"]
    assert found[2].reply_to == (1, 0)


def test_words_of_sliced_batches():
    from riskbook.llm.words import SPACES, Texts

    column = pa.array(["ab", None, "c d", "", "e"])[1:]
    starts, ends, first = Texts.of(column).runs(SPACES)
    assert (ends - starts).tolist() == [1, 1, 1] and first.tolist() == [0, 0, 2, 2, 3]
