"""Byte-pair encoding of whole texts with a word-level tokenizer file, and decoding.

Texts repeat their words, so only words not met lately are encoded.  Encoding walks the distinct words as a trie, depth first: sorted words visit its nodes in that order.  Each node
keeps the last token of the encoding of its prefix, so what words begin with in common is encoded once.  A prefix's
last token is the one token that ends there and that the merges leave apart from the token before it.

The file's rules: texts are normalised (NFC, lower case); runs of letters, single digits and runs of other signs
are pieces of their own, the common English endings too; white space is dropped; each piece's last byte is marked
as a word end.  Strings of special tokens in a text become those tokens.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import functions as F

from .words import Words, keyed, text_bytes

_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
_END = "</w>"
_NEVER = 1 << 40


def tokenizer_file(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """The content of a tokenizer file; the folder is TOKENIZER_DIR unless given.  Read by the driver, sent to the tasks."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class WordTokenizer:
    """Splits words into pieces as the tokenizer file says; subclasses encode the pieces."""

    def __init__(self, content: str):
        spec = json.loads(content)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.vocabulary: dict[str, int] = spec["model"]["vocab"]
        self.merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in spec["model"]["merges"]]
        self.letters = str.maketrans(dict(enumerate(byte_letters())))
        self._at_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def pieces(self, word: str) -> list[str]:
        """Pieces of one word in the vocabulary's letters; a special token is a piece as it stands."""
        if "<" in word and self._at_special:
            parts = self._at_special.split(word)
            if len(parts) > 1:
                return [p for i, part in enumerate(parts) for p in ([part] if i % 2 else self.pieces(part))]
        if not word.isascii():
            word = unicodedata.normalize("NFC", word).replace("Σ", "σ")
            return [p.encode().decode("latin-1").translate(self.letters) for p in _PIECES.findall(word.lower())]
        return _PIECES.findall(word.lower()) if word.isprintable() else [p.translate(self.letters) for p in _PIECES.findall(word.lower())]

    def encode_pieces(self, pieces: Iterable[str]) -> dict[str, list[int]]:
        raise NotImplementedError

    def encode_words(self, words: list[str]) -> list[list[int]]:
        split = [self.pieces(w) for w in words]
        ids = self.encode_pieces({p for pieces in split for p in pieces} - self.special.keys())
        ids |= {text: [i] for text, i in self.special.items()}
        return [ids[p[0]] if len(p) == 1 else [i for piece in p for i in ids[piece]] for p in split]


class TrieTokenizer(WordTokenizer):
    """Encodes pieces by the last-token states along a trie."""

    def __init__(self, content: str):
        super().__init__(content)
        ids = self.vocabulary
        self._rank = {(ids[a], ids[b]): r for r, (a, b) in enumerate(self.merges)}
        self._made = {ids[a + b]: (r, ids[a], ids[b]) for r, (a, b) in reversed([*enumerate(self.merges)])}
        self._apart: dict[int, bool] = {}  # by both tokens as one number
        whole: set[int] = set()  # tokens that their own text encodes to
        for name, i in sorted(ids.items(), key=lambda x: self._made.get(x[1], (-1,))[0]):
            made = self._made.get(i)
            if made is None or (made[1] in whole and made[2] in whole and self._stays_apart(made[1], made[2], made[0])):
                whole.add(i)
        self._inner = {n: i for n, i in ids.items() if i in whole and not n.endswith(_END)}
        self._final = {n.removesuffix(_END): i for n, i in ids.items() if i in whole and n.endswith(_END)}
        self._longest = max(map(len, [*self._inner, *self._final]))

    def _stays_apart(self, left: int, right: int, until: int = _NEVER) -> bool:
        """Whether no merge before the given rank joins text across the border of two neighbouring tokens.

        Looks back in time: undoes the later of the merges that made the two tokens beside the border, and asks
        each time whether the pair then at the border would have merged before that.  Of equal merges the left one
        comes first.
        """
        while True:
            if self._rank.get((left, right), _NEVER) < until:
                return False
            a, b = self._made.get(left), self._made.get(right)
            if a is None and b is None:
                return True
            if b is None or (a is not None and a[0] > b[0]):
                until, left = a[0], a[2]
            else:
                until, right = b[0] + 1, b[1]

    def encode_pieces(self, pieces: Iterable[str]) -> dict[str, list[int]]:
        out, path, last, size = {}, "", [-1], [0]  # last[i], size[i]: last token of the first i letters, its length
        inner, final, apart, longest = self._inner, self._final, self._apart, self._longest
        if len(apart) > 1_000_000:
            apart.clear()

        def token(names: dict[str, int], text: str, end: int) -> tuple[int, int]:
            for start in range(max(0, end - longest), end):
                found = names.get(text[start:end])
                if found is not None:
                    if not start:
                        return found, end
                    pair = last[start] << 32 | found
                    fits = apart.get(pair)
                    if fits is None:
                        fits = apart[pair] = self._stays_apart(last[start], found)
                    if fits:
                        return found, end - start
            raise ValueError(f"no token of the vocabulary ends {text[:end]!r}")

        for piece in sorted(pieces):
            shared = len(os.path.commonprefix([path, piece]))
            del last[shared + 1:], size[shared + 1:]
            for end in range(shared + 1, len(piece)):
                found, length = token(inner, piece, end)
                last.append(found)
                size.append(length)
            path = piece[:-1]
            found, length = token(final, piece, len(piece))
            ids, at = [found], len(piece) - length
            while at:
                ids.append(last[at])
                at -= size[at]
            out[piece] = ids[::-1]
        return out


class LibraryTokenizer(WordTokenizer):
    """Encodes pieces with the tokenizers library's model."""

    def __init__(self, content: str):
        from tokenizers import Tokenizer

        super().__init__(content)
        self._model = Tokenizer.from_str(content).model

    def encode_pieces(self, pieces: Iterable[str]) -> dict[str, list[int]]:
        return {p: [t.id for t in self._model.tokenize(p)] for p in pieces}


def _two_byte_letters() -> tuple[np.ndarray, np.ndarray]:
    """For characters of two UTF-8 bytes: their kind, or 9 if normalising them takes the slow way; their lower case."""
    kind, lower = np.full(0x800, 9, np.uint8), np.arange(0x800)
    for code in range(0x80, 0x800):
        small = chr(code).lower()
        if len(small) == 1 and 0x80 <= ord(small) < 0x800 and not unicodedata.combining(small) and code != 0x3A3 \
                and unicodedata.is_normalized("NFC", chr(code)) and not chr(code).isspace():
            kind[code] = 1 if regex.match(r"\p{L}", small) else 2 if regex.match(r"\p{N}", small) else 3
            lower[code] = ord(small)
    return kind, lower


_SPACE, _LETTER, _DIGIT, _SIGN = range(4)
_KIND = np.full(256, _SIGN, np.uint8)
_KIND[[9, 10, 11, 12, 13, 32]] = _SPACE
_KIND[48:58] = _DIGIT
_KIND[97:123] = _KIND[65:91] = _LETTER
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_TWO_KIND, _TWO_LOWER = _two_byte_letters()


def _split_pieces(first_row: int, text: np.ndarray, edges: np.ndarray) -> tuple[Words, np.ndarray]:
    """Pieces of lower-cased texts, and the rows that need the slow way (other scripts, accents on their own)."""
    kind, text = _KIND[text], _LOWER[text]
    lead = np.flatnonzero(text >= 0xC2)
    lead = lead[lead + 1 < len(text)]
    code = ((text[lead].astype(np.int64) & 31) << 6) | (text[lead + 1] & 63)
    found = np.where(text[lead] < 0xE0, _TWO_KIND[code], 9)
    slow = np.unique(np.searchsorted(edges, lead[found == 9], "right") - 1)
    marked = np.flatnonzero((text[:-1] == 60) & (text[1:] == 124))  # "<|" may begin a special token
    slow = np.union1d(slow, np.searchsorted(edges, marked, "right") - 1)
    small = _TWO_LOWER[code]
    kind[lead] = kind[lead + 1] = found
    text[lead] = np.where(found == 9, text[lead], 0xC0 | (small >> 6))
    text[lead + 1] = np.where(found == 9, text[lead + 1], 0x80 | (small & 63))
    for row in slow:
        kind[edges[row]:edges[row + 1]] = _SPACE
    around = np.concatenate([[_SPACE], kind, [_SPACE]])
    change = around[1:] != around[:-1]
    change[:-1] |= (kind == _DIGIT) & ((text & 0xC0) != 0x80)
    change[edges] = True
    mark = np.flatnonzero((text == 39) & (around[:-2] != _SIGN))  # English endings: 's 't 'm 'd 're 've 'll
    if len(mark):
        mark = np.concatenate([mark, edges[:-1][(edges[:-1] < len(text))][text[np.minimum(edges[:-1], len(text) - 1)[edges[:-1] < len(text)]] == 39]])
        row_end = edges[np.searchsorted(edges, mark, "right")]
        one, two = (np.where(mark + k < row_end, text[np.minimum(mark + k, len(text) - 1)], 0) for k in (1, 2))
        short = np.isin(one, [*b"stmd"])
        long = ((one == 114) & (two == 101)) | ((one == 118) & (two == 101)) | ((one == 108) & (two == 108))
        change[mark[short | long] + 1] = False
        change[np.concatenate([mark[short] + 2, mark[long] + 3])] = True
    border = np.flatnonzero(change)
    start, end = border[:-1], border[1:]
    real = kind[start] != _SPACE
    return keyed(first_row, text, start[real], end[real], edges), slow


class TextEncoder:
    """Token ids of text columns.  Remembers up to cached pieces and starts anew beyond that.

    The pieces known are kept as sorted keys, with the place and number of each one's ids in one array: a few bytes
    for a piece, where a list of its ids would take hundreds.
    """

    def __init__(self, tokenizer: WordTokenizer, cached: int = 400_000):
        self.tokenizer, self.cached = tokenizer, cached
        self._forget()

    def _forget(self) -> None:
        self._keys, self._ids = np.zeros(0, np.uint64), np.zeros(0, np.uint32)
        self._start, self._size = np.zeros((2, 0), np.int64)

    def __call__(self, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For groups of consecutive rows: the ids of all rows, and where each row's ids begin and end."""
        for first_row, text, edges in text_bytes(column):
            words, slow = _split_pieces(first_row, text, edges)
            ids, end = self._fast(words)
            if len(slow):
                rows = np.split(ids, end[1:-1])
                for row, own in zip(slow, self.tokenizer.encode_words([text[edges[r]:edges[r + 1]].tobytes().decode("utf-8", "replace") for r in slow])):
                    rows[row] = np.array(own, np.uint32)
                ids, end = np.concatenate(rows), np.cumsum([0, *map(len, rows)])
            yield ids, end

    def _fast(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        keys, first, place = np.unique(words.key, return_index=True, return_inverse=True)
        if len(self._keys) > self.cached:
            self._forget()
        at = np.searchsorted(self._keys, keys)
        new = np.ones(len(keys), bool)
        inside = at < len(self._keys)
        new[inside] = self._keys[at[inside]] != keys[inside]
        if new.any():
            self._learn(words, keys[new], first[new], at[new])
            at = np.searchsorted(self._keys, keys)
        start, count = self._start[at][place], self._size[at][place]
        end = np.concatenate([[0], np.cumsum(count)])
        return self._ids[np.arange(end[-1]) + np.repeat(start - end[:-1], count)], end[words.bounds]

    def _learn(self, words: Words, keys: np.ndarray, first: np.ndarray, at: np.ndarray) -> None:
        """Encodes pieces not known yet.  first: where each stands among the words; at: its place among the known keys."""
        text = words.text.tobytes().decode("latin-1").translate(self.tokenizer.letters)
        names = [text[a:b] for a, b in zip(words.start[first].tolist(), words.end[first].tolist())]
        coded = self.tokenizer.encode_pieces(names)
        lists = [coded[name] for name in names]
        size = np.fromiter(map(len, lists), np.int64, len(lists))
        start = len(self._ids) + np.cumsum(size) - size
        self._ids = np.concatenate([self._ids, np.fromiter(chain.from_iterable(lists), np.uint32, int(size.sum()))])
        self._keys, self._start, self._size = (np.insert(*x) for x in ((self._keys, at, keys), (self._start, at, start), (self._size, at, size)))


_encoders: dict[tuple, TextEncoder] = {}


def encoder_for(content: str, kind: type[WordTokenizer] = TrieTokenizer) -> TextEncoder:
    """The encoder of this process; it is built once and keeps the words it knows between batches."""
    key = (kind, hashlib.sha256(content.encode()).digest())
    if key not in _encoders:
        _encoders[key] = TextEncoder(kind(content))
    return _encoders[key]


class TextDecoder:
    """Tokens of ids joined by spaces, as the tokenizers library decodes a file without a decoder."""

    def __init__(self, tokenizer: WordTokenizer):
        self.names = {i: n.encode() for n, i in (tokenizer.vocabulary | tokenizer.special).items()}

    def __call__(self, ids: np.ndarray) -> bytes:
        return b" ".join(map(self.names.__getitem__, ids.tolist()))


def token_ids(content: str, kind: type[WordTokenizer] = TrieTokenizer) -> Callable:
    """A column function: the token ids of a text, an empty array for null and empty texts."""

    @F.arrow_udf("array<int>")
    def encode(text: pa.Array) -> pa.Array:
        parts = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids.astype(np.int32)))
                 for ids, ends in encoder_for(content, kind)(text)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    return encode


def decoded_text(content: str) -> Callable:
    """A column function: the text of an array of token ids; null stays null."""

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        decoder = TextDecoder(encoder_for(content).tokenizer)
        return pa.array([None if row is None else decoder(np.array(row, np.uint32)).decode() for row in ids.to_pylist()], pa.string())

    return decode


def round_trip_digests(content: str) -> Callable:
    """A column function: n_tokens, and SHA-256 of the ids (little-endian, 32 bits) and of the text decoded from them."""

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(text: pa.Array) -> pa.Array:
        encoder = encoder_for(content)
        decoder, rows = TextDecoder(encoder.tokenizer), []
        for ids, ends in encoder(text):
            for a, b in zip(ends[:-1].tolist(), ends[1:].tolist()):
                some = ids[a:b]
                rows.append((b - a, hashlib.sha256(some.astype("<u4").tobytes()).hexdigest(), hashlib.sha256(decoder(some)).hexdigest()))
        columns = list(zip(*rows)) or [[], [], []]
        return pa.StructArray.from_arrays([pa.array(columns[0], pa.int64()), *(pa.array(c, pa.string()) for c in columns[1:])],
                                          ["n_tokens", "ids_sha256", "decoded_sha256"])

    return digests
