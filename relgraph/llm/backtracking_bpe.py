"""Byte-pair encoding by backtracking over longest token matches, and decoding by an offset table.

An Aho-Corasick automaton finds all tokens in a word in one pass. The encoder takes the longest
token at each place and checks whether it may follow the token before it: two tokens may stand side
by side if no merge across their border comes before the merges that build them. Where nothing fits,
it steps back. Each place is left at most once for good, so time is linear in the word's length, and
the result is that of applying all merges in order.

Null texts count as empty: no ids and an empty decoded text. All other columns are kept as they are.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relgraph.llm.arrays import slices
from relgraph.llm.tokens import PieceCache, flat_ids, word_pieces
from relgraph.sources.tables import table_path

KEPT = 250_000  # pieces, and pairs of tokens, that a worker remembers: about 40 MB each
_NEVER = 1 << 60
_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
_END = 0x1000  # added to the last character of a word, which has symbols of its own


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies: itself where
    it is printable in Latin-1, else the next one from U+0100 on."""
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    free = iter(range(0x100, 0x200))
    return [chr(b if b in own else next(free)) for b in range(256)]


class BacktrackingBpe:
    """Encodes words with a tokenizer file's vocabulary of the kind that marks word ends."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        suffix = model["end_of_word_suffix"]
        self.bytes = byte_characters()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = re.compile("|".join(map(re.escape, self.special)) or r"(?!)")

        def symbols(token: str) -> str:
            return token[:-len(suffix) - 1] + chr(ord(token[-len(suffix) - 1]) + _END) if token.endswith(suffix) and token != suffix else token

        names = {symbols(token): i for token, i in model["vocab"].items()}
        self.ids = names
        self.merges: dict[tuple[str, str], int] = {}
        self.halves: dict[str, tuple[str, str, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = (symbols(x) for x in (pair.split(" ") if isinstance(pair, str) else pair))
            self.merges[left, right] = rank
            self.halves.setdefault(left + right, (left, right, rank))
        self.automaton = ahocorasick.Automaton()
        for token in names:
            if len(token) == 1 or token in self.halves:
                self.automaton.add_word(token, len(token))
        self.automaton.make_automaton()
        self.spines: dict[tuple[str, int], list[tuple[str, int]]] = {}
        self.fits: dict[tuple[str, str], bool] = {}

    def _spine(self, token: str, side: int) -> list[tuple[str, int]]:
        """The parts that stand at one end of a token while it is built, smallest first, each with
        the rank of the merge that uses it up."""
        if (token, side) not in self.spines:
            parts, used = [(token, _NEVER)], self.halves.get(token)
            while used:
                part = used[side]
                parts.append((part, used[2]))
                used = self.halves.get(part)
            self.spines[token, side] = parts[::-1]
        return self.spines[token, side]

    def may_follow(self, left: str, right: str) -> bool:
        known = self.fits.get((left, right))
        if known is None:
            if len(self.fits) > KEPT:
                self.fits.clear()
            known = self.fits[left, right] = self._compare(self._spine(left, 1), self._spine(right, 0))
        return known

    def _compare(self, left: list[tuple[str, int]], right: list[tuple[str, int]]) -> bool:
        i = j = 0
        while True:
            (a, a_used), (b, b_used) = left[i], right[j]
            across = self.merges.get((a, b), _NEVER)
            if across < a_used and across <= b_used and across < _NEVER:
                return False
            if a_used == b_used == _NEVER:
                return True
            if a_used <= b_used:
                i += 1
            else:
                j += 1

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word, given as the characters of its bytes."""
        word = word[:-1] + chr(ord(word[-1]) + _END)
        at: list[list[int]] = [[] for _ in word]
        for end, length in self.automaton.iter(word):
            at[end + 1 - length].append(length)
        for lengths in at:
            lengths.sort()
        tokens: list[str] = []
        place, blocked = 0, set()
        while place < len(word):
            while at[place]:
                token = word[place:place + at[place][-1]]
                if place + len(token) not in blocked and (not tokens or self.may_follow(tokens[-1], token)):
                    tokens.append(token)
                    place += len(token)
                    break
                at[place].pop()
            else:
                blocked.add(place)
                place -= len(tokens.pop())
        return [self.ids[t] for t in tokens]

    def encode_piece(self, piece: str) -> list[int]:
        """Ids of a piece of text without outer blanks; special tokens in it keep their own ids."""
        ids: list[int] = []
        start = 0
        for found in [*self.special_pattern.finditer(piece), None]:
            text = unicodedata.normalize("NFC", piece[start:found.start() if found else len(piece)])
            for word in _WORDS.findall("".join(map(str.lower, text))):
                ids += self.encode_word("".join([self.bytes[b] for b in word.encode()]))
            if found:
                ids.append(self.special[found[0]])
                start = found.end()
        return ids


class OffsetTable:
    """Decodes ids by the place of each token's string in one buffer. This is all that a decoding worker loads."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        ids = {**spec["model"]["vocab"], **{t["content"]: t["id"] for t in spec["added_tokens"]}}
        texts = [b""] * (1 + max(ids.values()))
        for token, i in ids.items():
            texts[i] = token.encode() + b" "
        self.lengths = np.array([len(t) for t in texts])
        self.offsets = np.cumsum(self.lengths) - self.lengths
        self.buffer = np.frombuffer(b"".join(texts), np.uint8)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Texts of rows of ids: the tokens' strings with a blank between them."""
        lengths = self.lengths[ids]
        ends = np.concatenate(([0], np.cumsum(lengths)))
        places = np.arange(ends[-1]) + np.repeat(self.offsets[ids] - ends[:-1], lengths)
        data = self.buffer[places].tobytes()
        return pa.array([data[a:max(a, b - 1)].decode() for a, b in zip(ends[offsets[:-1]].tolist(), ends[offsets[1:]].tolist())], pa.string())


@lru_cache(maxsize=1)
def _encoder(path: str) -> PieceCache:
    bpe = BacktrackingBpe(path)
    return PieceCache(lambda new: flat_ids([bpe.encode_piece(p) for p in new]), "<i4", limit=KEPT)


@lru_cache(maxsize=1)
def _decoder(path: str) -> OffsetTable:
    return OffsetTable(path)


def bpe_encode(df: DataFrame, tokenizer: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the token ids of ``text`` as an array column."""

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cache = _encoder(tokenizer)
        for texts in batches:
            found = [i for part in slices(pa.record_batch([texts], ["text"]), "text")
                     for i in cache.ids(word_pieces([t or "" for t in part.column(0).to_pylist()]))]
            ends = np.cumsum([0, *map(len, found)])
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int32), *found])))

    return df.withColumn(ids, encode(F.col(text)))


def bpe_decode(df: DataFrame, tokenizer: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add the text of an array column of token ids. A null array gives an empty text."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = _decoder(tokenizer)
        for rows in batches:
            parts = []
            for start in range(0, len(rows), 500):
                part = rows.slice(start, 500)
                sizes = np.asarray(part.value_lengths().fill_null(0))
                parts.append(table.decode(np.asarray(part.flatten()), np.concatenate(([0], np.cumsum(sizes)))))
            yield pa.chunked_array(parts, pa.string()).combine_chunks()

    return df.withColumn(text, decode(F.col(ids)))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document: the number of its tokens and digests of ids and text."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    return bpe_decode(bpe_encode(docs, path), path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
