"""Token ids of whole texts by a tokenizer file, each distinct piece of text encoded once a worker.

Byte-pair vocabularies never merge across a word border. Texts are therefore cut at their blanks, equal
pieces of a batch are told apart once by Arrow and looked up in a bounded cache, and only new ones go to
the tokenizer.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CACHE_PIECES = 200_000
#: Letters, then ASCII punctuation without an apostrophe: a word border lies between them, but after a capital I with a
#: dot, which becomes two characters.
_WORD_AND_MARKS = re.compile(r"([^\W\d_]+)([!-&(-/:-;=-@\[-`{-}~]+)")
_TWO_BLANKS = re.compile(r"\s\s")
_KEEP_CASE = re.compile("<\\||[\u03a3\u0300-\u036f]")
_BEFORE_BLANK = re.compile(r"(?<=\S)(?= \S)")


class PieceCache:
    """Maps pieces to their ids as little-endian bytes of ``dtype``; keeps only those of the last texts when full."""

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], dtype: str, joined: str = "",
                 limit: int = CACHE_PIECES):
        """``encode`` gives the ids of all pieces in a row, and how many each has. ``joined``: the mark of a piece that
        follows without a blank."""
        self.encode, self.dtype, self.joined, self.limit, self.known = encode, np.dtype(dtype), joined, limit, {}

    def _add(self, pieces: list[str]) -> None:
        if pieces:
            ids, counts = self.encode(pieces)
            data, ends = ids.astype(self.dtype).tobytes(), np.cumsum(counts) * self.dtype.itemsize
            self.known.update(zip(pieces, map(data.__getitem__, map(slice, [0, *ends[:-1].tolist()], ends.tolist()))))

    def ids(self, texts: pa.ListArray) -> list[np.ndarray]:
        """The ids of each text, given as its pieces."""
        known, coded = self.known, texts.flatten().dictionary_encode()
        pieces = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        data = list(map(known.get, pieces))
        missing = [i for i, found in enumerate(data) if found is None]
        new = {pieces[i] for i in missing}
        split = {piece: (found[1], self.joined + found[2]) for piece in new if (found := _WORD_AND_MARKS.fullmatch(piece)) and "\u0130" not in piece}
        parts = {part for both in split.values() for part in both if part not in known}
        self._add(sorted(parts | (new - split.keys())))
        known.update({piece: known[word] + known[marks] for piece, (word, marks) in split.items()})
        for i in missing:
            data[i] = known[pieces[i]]
        if len(known) > self.limit:
            self.known = dict(zip(pieces, data))
        sizes = np.fromiter(map(len, data), np.int64, len(data)) // self.dtype.itemsize
        each = np.asarray(coded.indices)
        held, starts = sizes[each], (np.cumsum(sizes) - sizes)[each]
        ends = np.append(0, np.cumsum(held))
        ids = np.frombuffer(b"".join(data), self.dtype)[np.arange(ends[-1]) + np.repeat(starts - ends[:-1], held)]
        borders = ends[np.append(0, np.cumsum(np.asarray(pc.list_value_length(texts))))].tolist()
        return [ids[i:j] for i, j in zip(borders, borders[1:])]


def flat_ids(found: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Lists of ids in a row, and the length of each."""
    counts = np.fromiter(map(len, found), np.int64, len(found))
    return np.fromiter(chain.from_iterable(found), np.int64, int(counts.sum())), counts


class JoinedEncoder:
    """Encodes many pieces in one call each ``BLOCK``, which takes the tokenizer half the time of single ones.

    The ids of joined pieces are told apart by the bytes that their tokens stand for. Where pieces don't fill their
    tokens exactly, because the tokenizer changed the text or merged across a border, they are encoded one by one.
    """

    BLOCK = 200

    def __init__(self, tokenizer, end_mark: str, between: str, fits: Callable[[str], bool]):
        """``between``: what to join pieces with; ``fits``: whether a piece may be joined to others."""
        self.tokenizer, self.between, self.fits = tokenizer, between, fits
        self.sizes = np.zeros(tokenizer.get_vocab_size(), np.int64)
        for token, i in tokenizer.get_vocab().items():
            self.sizes[i] = len(token.removesuffix(end_mark) if end_mark else token)  # a character stands for a byte

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def __call__(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        joined = np.fromiter(map(self.fits, pieces), bool, len(pieces))
        order = np.argsort(~joined, kind="stable")
        whole = [pieces[i] for i in order[:joined.sum()].tolist()]
        single = [pieces[i] for i in order[joined.sum():].tolist()]
        blocks = [whole[i:i + self.BLOCK] for i in range(0, len(whole), self.BLOCK)]
        found = []
        for block, ids in zip(blocks, self._encode([self.between.join(b) for b in blocks])):
            ids = np.array(ids, np.int64)
            ends = np.cumsum(np.fromiter(map(len, map(str.encode, block)), np.int64, len(block)))
            reach = np.cumsum(self.sizes[ids])
            last = np.searchsorted(reach, ends)
            if len(reach) and reach[-1] == ends[-1] and (reach[last] == ends).all():
                found.append((ids, np.diff(last, prepend=-1)))
            else:
                found.append(flat_ids(self._encode(block)))
        found.append(flat_ids(self._encode(single)))
        ids, counts = (np.concatenate(x) for x in zip(*found))
        place = np.empty(len(order), np.int64)  # back to the order of the pieces
        place[order] = np.arange(len(order))
        starts, sizes = (np.cumsum(counts) - counts)[place], counts[place]
        return ids[np.arange(len(ids)) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)], sizes


def _load(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def id_type(path: str) -> str:
    """The smallest unsigned type that holds every id of a tokenizer file."""
    return "<u2" if max(_load(path).get_vocab().values()) < 1 << 16 else "<u4"


def word_pieces(texts: list[str]) -> pa.ListArray:
    """Cut where a tokenizer that drops blanks cuts. Capitals become lower-case, which the tokenizer
    does anyway, but where that could change a special token or the composition with an accent."""
    lower = [t if _KEEP_CASE.search(t) else t.lower() for t in texts]
    return pc.split_pattern(pa.array([t.replace("\n", " ") for t in lower], pa.string()), " ")


@lru_cache(maxsize=2)
def word_encoder(path: str, dtype: str = "<u4") -> Callable[[list[str]], list[np.ndarray]]:
    """Encoder for lower-casing vocabularies with word ends, which drop white space."""
    # Lower-case letters, digits and marks of ASCII come back byte for byte.
    cache = PieceCache(JoinedEncoder(_load(path), "</w>", " ", re.compile("[!-;=-@\\[-~]+").fullmatch), dtype)
    return lambda texts: cache.ids(word_pieces(texts))


def blank_pieces(texts: list[str]) -> pa.ListArray:
    """Cut before each blank that starts a word; the blank is dropped, a text's first piece and
    one after a line break keep a mark instead, so that equal pieces have equal ids."""
    runs = {i: ["\0" + t] if "\0" in t else _pieces_between_runs(t) for i, t in enumerate(texts) if "\0" in t or _TWO_BLANKS.search(t)}
    plain = pa.array(["" if i in runs else ("\0" + t).replace("\n", " \n") for i, t in enumerate(texts)], pa.string())
    pieces = pc.split_pattern(plain, " ")
    if not runs:
        return pieces
    place = np.arange(len(texts))
    place[list(runs)] = len(texts) + np.arange(len(runs))
    return pa.concat_arrays([pieces, pa.array(list(runs.values()), pieces.type)]).take(pa.array(place))


def _pieces_between_runs(text: str) -> list[str]:
    first, *others = _BEFORE_BLANK.split(text)
    return ["\0" + first, *(p[1:] for p in others)]


@lru_cache(maxsize=2)
def byte_encoder(path: str, dtype: str = "<u4") -> Callable[[list[str]], list[np.ndarray]]:
    """Encoder for byte-level vocabularies, whose tokens keep the blank before a word."""
    # A blank and a run of letters, digits or marks; no white space that could join that of the next piece.
    encoder = JoinedEncoder(_load(path), "", "", re.compile(r" [^\s<]+").fullmatch)

    def encode(new: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return encoder([p[1:] if p[:1] == "\0" else p if p[:1] == "\n" else " " + p for p in new])

    cache = PieceCache(encode, dtype, joined="\0")
    return lambda texts: cache.ids(blank_pieces(texts))
