"""Token ids of whole texts, equal to those of the tokenizers library.

Byte-pair vocabularies cut a text at spaces before they merge, so each distinct
piece between spaces is encoded once and its ids are copied from then on.  New
pieces of common letters go through tiktoken's faster merge loop, which gets its
ranks from the same file; all others, and whole texts in which a cut could
depend on more than one piece or that hold a special token, go through the
tokenizers library itself.
"""

from __future__ import annotations

import functools
import json
import os
import re
import unicodedata
from itertools import chain, filterfalse, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from tokenizers import Tokenizer

from riskbook.llm.token_counts import white_space_split

# Pieces whose ids a task remembers; beyond that it starts anew.
_REMEMBERED = 600_000


def ragged_take(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indexes of the ranges starts[k] .. starts[k] + lengths[k], end to end."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(total)


# How byte-level vocabularies cut a text when their file names no pattern.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Letters whose classes and lower case are the same in all libraries' tables.
_UNCOMMON = re.compile("[^\x01-\u05ff]")
# Most pieces: common letters only, with no white space and no < of a special token.
_PLAIN = re.compile("[!-;=-~\xa1-\u05ff]+")


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a vocabulary file:
    itself where it is visible, else the next one from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


class FastMerges:
    """Ids of many pieces by tiktoken's merge loop, with a file's ranks.

    A vocabulary that marks word ends gets a zero byte after each word, which
    merges with the last letter before anything else.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        self.suffix = model["end_of_word_suffix"] or ""
        letters = _byte_letters()

        def raw(token: str) -> bytes:
            word = token.removesuffix(self.suffix) if self.suffix else token
            return bytes(letters[c] for c in word) + b"\0" * (word != token)

        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        ordered = [*letters, *(c + self.suffix for c in letters if self.suffix), *(a.removesuffix(self.suffix) + b for a, b in merges)]
        ranks: dict[bytes, int] = {}
        for token in ordered:
            ranks.setdefault(raw(token), len(ranks))
        self.ids = np.zeros(len(ranks), np.int64)
        for token in ordered:
            self.ids[ranks[raw(token)]] = model["vocab"][token]
        self.sizes = np.fromiter(map(len, ranks), np.int64, len(ranks))
        if self.suffix:
            self.words = regex.compile("(" + spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"] + ")")
        self.merge = tiktoken.Encoding("pieces", pat_str="[^\\x00 ]+\\x00" if self.suffix else BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids end to end and their number per piece; no piece is empty or has
        white space at its ends."""
        if self.suffix:
            text = unicodedata.normalize("NFC", " ".join(pieces)).replace("\u03a3", "\u03c3").lower()
            text = self.words.sub("\\1\0", text)
            sizes = np.fromiter(map(len, text.encode().split(b" ")), np.int64, len(pieces))
        else:
            text = " " + " ".join(pieces)
            sizes = np.fromiter(map(len, text[1:].encode().split(b" ")), np.int64, len(pieces)) + 1
        ranks = self.merge.encode_to_numpy(text, disallowed_special=())
        ends = np.searchsorted(np.cumsum(self.sizes[ranks]), np.cumsum(sizes)) + 1
        return self.ids[ranks], np.diff(ends, prepend=0)


class TextIds:
    """Encodes texts as tokenizer.encode(text, add_special_tokens=False) does.

    keeps_spaces: a space belongs to the word after it (byte-level vocabularies)
    rather than being dropped.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        self.tokenizer = Tokenizer.from_file(path)
        self.keeps_spaces = self.tokenizer.normalizer is None
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(special)) if special else None
        self.fast = FastMerges(path)
        self._forget()

    def _forget(self) -> None:
        self.place: dict = {}
        self.used = 0
        self.ids = np.zeros(1 << 20, np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32)
        self.starts = self.lengths = np.zeros(0, np.int64)
        self.open_end = self.open_start = self.is_special = np.zeros(0, bool)

    def _learn(self, pieces: list) -> None:
        """Remembers new pieces: either first pieces of texts or others."""
        # A text's first piece has no space before it; it comes as a tuple.
        first = isinstance(pieces[0], tuple)
        common = [] if first else list(filter(_PLAIN.fullmatch, pieces))
        odd, open_ends = [], []
        special = self.special.search if self.special else lambda _: None
        for piece in pieces if first else filterfalse(_PLAIN.fullmatch, pieces):
            text = piece[0] if first else piece
            ends = not text or text[0].isspace() or text[-1].isspace()
            if ends or first and self.keeps_spaces or _UNCOMMON.search(text) or "<" in text and special(text):
                odd.append((piece, text if first or not self.keeps_spaces else " " + text))
                open_ends.append((ends, ends and piece != ("",), special(text) is not None))
            else:
                common.append(piece)
        if common:
            self._keep(common, *self.fast.encode(common), np.zeros((len(common), 3), bool))
        if odd:
            found = [x.ids for x in self.tokenizer.encode_batch_fast([text for _, text in odd], add_special_tokens=False)]
            lengths = np.fromiter(map(len, found), np.int64, len(found))
            self._keep([piece for piece, _ in odd], np.fromiter(chain.from_iterable(found), np.int64, int(lengths.sum())), lengths, np.array(open_ends))

    def _keep(self, pieces: list, ids: np.ndarray, lengths: np.ndarray, marks: np.ndarray) -> None:
        if self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(max(len(self.ids), len(ids)), self.ids.dtype)])
        self.ids[self.used: self.used + len(ids)] = ids
        self.place.update(zip(pieces, range(len(self.place), len(self.place) + len(pieces))))
        self.starts = np.append(self.starts, self.used + np.cumsum(lengths) - lengths)
        self.lengths = np.append(self.lengths, lengths)
        self.open_start = np.append(self.open_start, marks[:, 0])
        self.open_end = np.append(self.open_end, marks[:, 1])
        self.is_special = np.append(self.is_special, marks[:, 2])
        self.used += len(ids)

    def _places(self, pieces: list) -> np.ndarray:
        """Where the pieces are remembered; new ones are learnt first."""
        place = np.fromiter(map(self.place.get, pieces, repeat(-1)), np.int64, len(pieces))
        missing = np.flatnonzero(place < 0)
        if len(missing):
            new = [pieces[k] for k in missing.tolist()]
            self._learn(list(dict.fromkeys(new)))
            place[missing] = np.fromiter(map(self.place.get, new), np.int64, len(new))
        return place

    def _places_between_spaces(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Places of all pieces end to end, and how many each text has.

        Arrow cuts the texts and numbers the distinct pieces, so that only those
        become Python strings.
        """
        parts = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
        sizes = pc.list_value_length(parts).to_numpy().astype(np.int64)
        pieces = parts.flatten()
        first = np.zeros(len(pieces), bool)
        first[np.cumsum(sizes) - sizes] = True
        place = np.empty(len(pieces), np.int64)
        place[first] = self._places([(piece,) for piece in pieces.filter(pa.array(first)).to_numpy(zero_copy_only=False)])
        others = pieces.filter(pa.array(~first)).dictionary_encode()
        place[~first] = self._places(others.dictionary.to_numpy(zero_copy_only=False).tolist())[others.indices.to_numpy()]
        return place, sizes

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and how many each text has."""
        if len(self.place) > _REMEMBERED:
            self._forget()
        if self.keeps_spaces:
            place, sizes = self._places_between_spaces(texts)
        else:
            split = [white_space_split(text) for text in texts]
            sizes = np.fromiter(map(len, split), np.int64, len(split))
            place = self._places(list(chain.from_iterable(split)))
        lengths = self.lengths[place]
        ids = self.ids[ragged_take(self.starts[place], lengths)]
        ends = np.cumsum(sizes)
        sums = np.concatenate(([0], np.cumsum(lengths)))
        counts = sums[ends] - sums[ends - sizes]
        whole = self._whole(place, ends, sizes)
        if len(whole):
            parts = np.split(ids, np.cumsum(counts)[:-1])
            for k in whole:
                parts[k] = np.array(self.tokenizer.encode(texts[k], add_special_tokens=False).ids, ids.dtype)
                counts[k] = len(parts[k])
            ids = np.concatenate(parts)
        return ids, counts

    def _whole(self, place: np.ndarray, ends: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Texts with a special token, or where white space on both sides of a
        space would be cut as one run."""
        odd = self.is_special[place]
        if self.keeps_spaces and len(place):
            run = self.open_end[place[:-1]] & self.open_start[place[1:]]
            run[ends[ends < len(place)] - 1] = False
            odd[:-1] |= run
        return np.unique(np.searchsorted(ends, np.flatnonzero(odd), "right"))


@functools.cache
def text_ids(path: str) -> TextIds:
    """One encoder per Python worker and file."""
    return TextIds(path)
