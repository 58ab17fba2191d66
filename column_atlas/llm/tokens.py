"""Token ids of whole texts by a byte-level BPE vocabulary file."""

from __future__ import annotations

import functools
import os
import re
from array import array
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# White space as the vocabulary's own splitting rule sees it: Python also
# counts the separators \x1c-\x1f, which that rule takes for visible signs.
_SPACE = "[^\\S\x1c-\x1f]"
_VISIBLE = "[\\S\x1c-\x1f]"
_PIECES = re.compile(f"{_SPACE}*{_VISIBLE}+|{_SPACE}+")
# A space between white space, or at the end after some: the vocabulary may join it with what stands before it.
_JOINED_SPACE = re.compile(f" (?<={_SPACE} )(?:{_SPACE}|\\Z)")


# The vocabulary writes bytes as visible signs: most stand for themselves, the others follow from U+0100.
_VISIBLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_BYTE_SIGNS = {byte: chr(0x100 + i) for i, byte in enumerate(b for b in range(256) if b not in _VISIBLE_BYTES)}

_MARKS = ".,;:!?*$%&#+-=/|()[]{}<>"  # never part of a unit that holds letters
# A word of Latin letters, and what may follow without changing its ids.
_LATIN_WORD = f"^(?P<head>[A-Za-zªµºÀ-ÖØ-öø-\u024f]+)(?P<tail>(?s:[{re.escape(_MARKS)}\n].*)?)$"
_LONGEST_KEPT = 64
_SIGNS_AT_ONCE = 8_000_000
_WORDS_AT_ONCE = 500


def is_latin_word(text: str) -> bool:
    """Whether the text is one run of Latin letters, a single unit for the vocabulary."""
    return text.isalpha() and (text.isascii() or max(text) < "\u0250")


class PieceIds(dict):
    """Ids, as little-endian bytes, of text pieces met so far.

    Byte-level BPE never joins a visible sign with white space after it, so a
    text's ids are those of its pieces (white space and the signs after it)
    put together.  Words repeat, which makes looking pieces up several times
    faster than encoding whole texts.  At ``limit`` pieces it starts afresh;
    long pieces aren't kept.  Texts that hold a special token are encoded whole.
    Most texts are simply split at their spaces, many texts at once, and
    ``words`` has the ids of what follows one.
    """

    def __init__(self, path: str, limit: int = 1_000_000):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.model = self.tokenizer.model
        self.words = _SpacedWords(self)
        self.limit = limit
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")

    def __missing__(self, piece: str) -> bytes:
        head = piece.rstrip(_MARKS)
        if piece[0] == "\n" and is_latin_word(piece[1:2]):
            found = self["\n"] + self[piece[1:]]
        elif head != piece and is_latin_word(head[1:] if head[:1] == " " else head):
            found = self[head] + self[piece[len(head) :]]
        else:
            found = self.ids_of(piece)
        if len(piece) <= _LONGEST_KEPT:
            self[piece] = found
        return found

    def ids_of(self, piece: str) -> bytes:
        """The ids of one piece, worked out anew."""
        if is_latin_word(piece[1:] if piece[0] == " " else piece):
            if piece.isascii():
                signs = piece.replace(" ", _BYTE_SIGNS[32])
            else:
                signs = piece.encode().decode("latin-1").translate(_BYTE_SIGNS)
            ids = [token.id for token in self.model.tokenize(signs)]
        else:
            ids = self.tokenizer.encode(piece, add_special_tokens=False).ids
        return array(self.dtype.char, ids).tobytes()

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text; none for a null or empty one."""
        return self.encode_all([text])[0]

    def encode_all(self, texts: Sequence[str | None]) -> list[bytes]:
        """The ids of each text."""
        found, spaced = [b""] * len(texts), []
        for i, text in enumerate(texts):
            if not text:
                continue
            if any(token in text for token in self.special):
                ids = self.tokenizer.encode(text, add_special_tokens=False).ids
                found[i] = np.array(ids, self.dtype).tobytes()
            elif _JOINED_SPACE.search(text):
                self.make_room()
                found[i] = self.joined(text)
            else:
                spaced.append(i)
        for rows in _stretches(spaced, [len(texts[i]) for i in spaced]):
            self.make_room()
            for i, ids in zip(rows, self.encode_spaced([texts[i] for i in rows])):
                found[i] = ids
        return found

    def make_room(self) -> None:
        """Start afresh once too many pieces are kept."""
        if len(self) + len(self.words) > self.limit:
            self.clear()
            self.words.clear()

    def encode_spaced(self, texts: list[str]) -> list[bytes]:
        """The ids of texts whose spaces all stand before a visible sign."""
        split = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
        coded, bounds = split.values.dictionary_encode(), split.offsets.to_numpy()
        parts = pc.extract_regex(coded.dictionary, _LATIN_WORD)
        heads = _for_each_value(self.words.of_latin, pc.struct_field(parts, "head"))
        tails = _for_each_value(lambda tails: [self.joined(tail) for tail in tails], pc.struct_field(parts, "tail"))
        ids = pc.binary_join_element_wise(heads, tails, pa.scalar(b"", pa.large_binary()))
        others = coded.dictionary.filter(ids.is_null()).to_pylist()
        ids = pc.replace_with_mask(ids, ids.is_null(), pa.array(map(self.words.__getitem__, others), pa.large_binary()))
        # No space stands before a text's first word.
        starts = pa.array([self.joined(text.split(" ", 1)[0]) for text in texts], pa.large_binary())
        at = coded.indices.to_numpy().copy()
        at[bounds[:-1]] = len(ids) + np.arange(len(starts))
        _, ends, data = pa.concat_arrays([ids, starts]).take(pa.array(at)).buffers()
        ends, data = np.frombuffer(ends, np.int64)[bounds].tolist(), memoryview(data)
        return [bytes(data[a:b]) for a, b in zip(ends, ends[1:])]

    def joined(self, text: str) -> bytes:
        """The ids of a text's pieces put together."""
        return b"".join(map(self.__getitem__, _PIECES.findall(text)))


def _for_each_value(ids: Callable[[list[str]], list[bytes]], values: pa.Array) -> pa.Array:
    """Ids for a column of strings, looked up once for each different one; null for null."""
    coded = values.dictionary_encode()
    found = ids(coded.dictionary.to_numpy(zero_copy_only=False).tolist())
    return pa.array(found, pa.large_binary()).take(coded.indices)


def _stretches(rows: list[int], sizes: list[int]) -> Iterator[list[int]]:
    """The rows in order, in lists of about ``_SIGNS_AT_ONCE`` signs."""
    if rows:
        parts = np.cumsum(sizes) // _SIGNS_AT_ONCE
        for part in np.split(np.array(rows), np.flatnonzero(np.diff(parts)) + 1):
            yield part.tolist()


class _SpacedWords(dict):
    """Ids of words with the space before them, which the keys leave out."""

    def __init__(self, pieces: PieceIds):
        super().__init__()
        self.pieces = pieces
        self.signs = np.array([ord(_BYTE_SIGNS.get(byte, chr(byte))) for byte in range(256)], "<u2")
        self.units = Tokenizer(pieces.model)  # takes a text for one unit
        tokens = pieces.tokenizer.get_vocab()
        self.opening = np.zeros(max(tokens.values()) + 1, bool)
        self.opening[[i for token, i in tokens.items() if token[0] == _BYTE_SIGNS[32]]] = True

    def __missing__(self, word: str) -> bytes:
        first, *others = _PIECES.findall(" " + word)
        if others:  # white space within, such as the end of a line
            return self[first[1:]] + b"".join(map(self.pieces.__getitem__, others))
        found = self.pieces.ids_of(first)
        if len(word) < _LONGEST_KEPT:
            self[word] = found
        return found

    def of_latin(self, words: list[str]) -> list[bytes]:
        """The ids of words of Latin letters; new ones are encoded many at once.

        Words in a row are one unit here.  Their ids are those of single words
        if each word's space begins a token, since then no token joins two words.
        """
        new = [word for word in words if word not in self and len(word) < _LONGEST_KEPT]
        rows = [" " + " ".join(new[i : i + _WORDS_AT_ONCE]) for i in range(0, len(new), _WORDS_AT_ONCE)]
        units = [self.signs[np.frombuffer(row.encode(), np.uint8)].tobytes().decode("utf-16-le") for row in rows]
        found = [np.array(x.ids, self.pieces.dtype) for x in self.units.encode_batch_fast(units, add_special_tokens=False)]
        ids = np.concatenate([np.zeros(0, self.pieces.dtype), *found])
        starts = np.flatnonzero(self.opening[ids])
        if len(starts) == len(new):
            ends = np.append(starts, len(ids)) * ids.itemsize
            each = pa.Array.from_buffers(pa.large_binary(), len(new), [None, pa.py_buffer(ends), pa.py_buffer(ids)])
            self.update(zip(new, each.to_numpy(zero_copy_only=False).tolist()))
        return list(map(self.__getitem__, words))


@functools.lru_cache(maxsize=2)
def piece_ids(path: str) -> PieceIds:
    """The worker's encoder for a vocabulary file, kept between tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return PieceIds(path)
