"""Line-first cleaning of web text.

Rules look at each line on its own; lines that fail are taken out, and a
document goes when that costs it too much of its text.  A line fails as

* punctuation: marks that prose hardly uses outnumber half its words, exclamation
  marks stand at over half its words, or a long line has no sentence mark at all;
* navigation: separators (| » › · •) stand between at least every third word; a
  bullet before a list item, quotation marks and the dot in l·l separate nothing;
* boilerplate: a short line with a stock phrase of sites (cookies, logins, rights).

Before that a document must pass two base rules: at least 20 words, and at most
30 % of them in 8-word windows that occur twice in the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbook.llm.corpus import documents
from riskbook.llm.words import SPACES, Texts, byte_set, mix, range_hashes, slices, window_hashes

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
MAX_LOST_PERCENT = 50

SYMBOLS = byte_set(b"#*$%&|<>")
LINE_FEED = byte_set(b"\n")
SENTENCE_MARKS = byte_set(b".!?:;,\"'" + bytes(range(128, 256)))  # other scripts have marks of their own
SEPARATORS = byte_set(b"|")
EXCLAMATIONS = byte_set(b"!")
CODE_POINT_STARTS = byte_set(bytes([*range(128), *range(192, 256)]))

LONG_LINE_WORDS = 30
SHORT_LINE_WORDS = 12
BOILERPLATE = re.compile(
    rb"all rights reserved|accept (?:all )?cookies|cookie policy|privacy policy|terms of (?:use|service)|"
    rb"enable javascript|sign in to|log in to|subscribe to our|click here|read more|share this|skip to content",
    re.IGNORECASE)


def _wide_separators(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First bytes of the separators » › · •, all their bytes, and first bytes of « ‹."""
    after = np.concatenate((data, np.zeros(2, np.uint8)))
    second, third = after[1:-1], after[2:]
    two, three = data == 0xC2, (data == 0xE2) & (second == 0x80)
    letter_before = np.concatenate((np.zeros(1, np.uint8), data))[:-1] | 32
    inside_word = (letter_before == ord("l")) & (third | 32 == ord("l"))
    pairs = two & ((second == 0xBB) | (second == 0xB7) & ~inside_word)
    triples = three & ((third == 0xBA) | (third == 0xA2))
    whole = pairs | triples
    whole[1:] |= pairs[:-1] | triples[:-1]
    whole[2:] |= triples[:-2]
    return pairs | triples, whole, two & (second == 0xAB) | three & (third == 0xB9)


def _counts(marks: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(marks) + 1, np.int64)
    np.cumsum(marks, out=sums[1:])
    return sums[ends] - sums[starts]


def measure(texts: Texts) -> tuple[dict[str, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """The figures of each text, and its lines: start, end, owner, failed."""
    data, n = texts.data, len(texts)
    starts, ends, first = texts.runs(SPACES)
    n_words = np.diff(first)
    letters = CODE_POINT_STARTS[data] & ~SPACES[data]
    symbols = SYMBOLS[data]

    words = range_hashes(data, starts, ends)
    owner = np.repeat(np.arange(n), n_words)
    at, windows = window_hashes(words, first, REPEAT_WINDOW)
    windows = mix(windows ^ owner[at].astype(np.uint64))
    order = np.argsort(windows)
    same = windows[order][1:] == windows[order][:-1]
    twice = np.zeros(len(windows), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    cover = np.zeros(len(words) + 1, np.int64)
    cover[at[twice]] += 1
    cover[at[twice] + REPEAT_WINDOW] -= 1
    repeated = np.bincount(owner, np.cumsum(cover[:-1]) > 0, n).astype(np.int64)

    begin, end, first_line = texts.runs(LINE_FEED)
    line_owner = np.repeat(np.arange(n), np.diff(first_line))
    line_words = np.searchsorted(starts, end) - np.searchsorted(starts, begin)
    hashes = mix(range_hashes(data, begin, end) ^ line_owner.astype(np.uint64))
    full = np.flatnonzero(line_words)
    again = np.ones(len(full), bool)
    again[np.unique(hashes[full], return_index=True)[1]] = False
    duplicates = np.bincount(line_owner[full][again], minlength=n)

    wide, wide_bytes, opening = _wide_separators(data)
    masks = {"symbols": symbols, "marks": SENTENCE_MARKS[data] & ~wide_bytes, "separators": SEPARATORS[data], "exclamations": EXCLAMATIONS[data], "wide": wide, "opening": opening}
    count = {name: _counts(mask, begin, end) for name, mask in masks.items()}
    # Those at either end of a line stand between nothing; » with « is a quotation.
    first_word = np.searchsorted(starts, begin[full])
    between = count["wide"] - count["opening"]
    between[full] -= wide_bytes[starts[first_word]].astype(np.int64) + wide_bytes[ends[first_word + line_words[full] - 1] - 1]
    count["separators"] += np.maximum(between, 0)
    failed = (2 * count["symbols"] > line_words) | (2 * count["exclamations"] > line_words) | (3 * count["separators"] >= line_words)
    failed |= (line_words >= LONG_LINE_WORDS) & (count["marks"] == 0)
    found = [m.start() for m in BOILERPLATE.finditer(data.tobytes())]
    phrase = np.searchsorted(begin, found, "right") - 1
    failed[phrase[line_words[phrase] <= SHORT_LINE_WORDS]] = True
    failed &= line_words > 0
    size = _counts(letters, begin, end)
    lost = np.bincount(line_owner, size * failed, n)

    word_chars = texts.per_text(letters)
    base_failed = (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEAT_PERCENT * n_words)
    figures = {"n_words": n_words, "word_chars": word_chars, "n_symbols": texts.per_text(symbols), "n_dup_lines": duplicates, "n_repeat_words": repeated,
               "base_failed": base_failed, "kept": ~base_failed & (100 * lost <= MAX_LOST_PERCENT * word_chars)}
    return figures, (begin, end, line_owner, failed)


def _without_failed(texts: Texts, lines: tuple[np.ndarray, ...]) -> list[bytes]:
    """Each text without its failed lines and their line feeds."""
    begin, end, owner, failed = lines
    whole = texts.data.tobytes()
    out = [whole[a:b] for a, b in zip(texts.offsets[:-1].tolist(), texts.offsets[1:].tolist())]
    for k in np.unique(owner[failed]).tolist():
        at, stop, parts = int(texts.offsets[k]), int(texts.offsets[k + 1]), []
        for line in np.flatnonzero(failed & (owner == k)).tolist():
            parts.append(whole[at: begin[line]])
            at = min(int(end[line]) + 1, stop)
        out[k] = b"".join([*parts, whole[at:stop]])
    return out


def clean_lines(docs: DataFrame, with_text: bool = True) -> DataFrame:
    """The figures and verdict of every row; with_text keeps all columns of
    `docs` and gives the text without its failed lines.  A null text has no
    words, fails the base rules and stays null."""
    types = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean"
    names = [x.split()[0] for x in types.split(", ")]
    docs = docs.drop(*names) if with_text else docs.select("doc_id", "text")
    rest = [c for c in docs.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts = Texts.of(part.column("text"))
                figures, lines = measure(texts)
                out = {c: part.column(c) for c in rest} | {c: pa.array(figures[c]) for c in names}
                if with_text:
                    out["text"] = pa.array(_without_failed(texts, lines), pa.binary(), mask=part.column("text").is_null().to_numpy(zero_copy_only=False))
                yield pa.RecordBatch.from_pydict(out)

    rows = docs.select(*rest, F.col("text").cast("binary").alias("text"))
    schema = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in rest)
    out = rows.mapInArrow(run, f"{schema}, {types}" + ", text binary" * with_text)
    return out.withColumn("text", F.col("text").cast("string")) if with_text else out


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Figures and verdict of every document of the corpus."""
    return clean_lines(documents(spark, data_dir), with_text=False)
