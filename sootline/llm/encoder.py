"""Turning whole texts into token ids with a tokenizer file, a distinct word at a time."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: White space beside a space: there the tokenizer may join both, so such texts are encoded whole.
JOINED_SPACE = r"[\s\x0b\x1c-\x1f\x{85}\p{Z}] | [\s\x0b\x1c-\x1f\x{85}\p{Z}]"
#: The store of known words starts anew beyond so many words or bytes of them.
MAX_WORDS, MAX_WORD_BYTES = 700_000, 16 << 20
#: So much text is encoded at a time, and the ids of so many words are looked up at a time.
SLICE_BYTES, SLICE_WORDS = 4 << 20, 1 << 18
#: Words of letters, with a stop behind, and perhaps a line break and the next line's first word.
LETTERS = "[a-zA-ZÀ-ÖØ-öø-ɏ]+"
PLAIN_WORD = re.compile(rf"({LETTERS})([.,]?)(?:(\n)({LETTERS})([.,]?))?").fullmatch


def text_slices(batch: pa.RecordBatch, size: int | None = None) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in order, in slices of about ``size`` bytes of text; a longer text is a slice of its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype("int64"))
    at = 0
    while at < batch.num_rows:
        before = int(ends[at - 1]) if at else 0
        end = max(at + 1, int(np.searchsorted(ends, before + (size or SLICE_BYTES), side="right")))
        yield batch.slice(at, end - at)
        at = end


def byte_letters() -> dict[int, str]:
    """The printable letter that byte-level vocabularies use for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


class TextEncoder:
    """Encodes texts with a byte-level BPE file of the tokenizers library.

    Byte-level BPE never joins a word with the space behind it, so a text's ids are those of
    its words, each with the space before it. Every distinct word is encoded once and its ids
    are kept, up to a bound; texts with runs of white space go to the tokenizer whole. The ids equal those of ``Tokenizer.encode``.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.letters = byte_letters()
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.known_bytes = 0
        self.pool, self.used = np.zeros(1 << 20, "uint32"), 0
        self.start, self.size = np.zeros(1 << 16, "int32"), np.zeros(1 << 16, "int32")

    def whole(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def learn(self, word: str, text: str) -> int:
        plain = PLAIN_WORD(word)
        if plain and text[0] == " ":  # each run of letters, stop and line break is a piece of its own for the model
            pieces = [" " + plain[1], *filter(None, plain.groups()[1:])]
            ids = [t.id for p in pieces for t in self.model.tokenize(p.encode().decode("latin-1").translate(self.letters))]
        else:
            ids = self.whole(text) if text else []
        at, end = len(self.known), self.used + len(ids)
        if end > len(self.pool):
            self.pool = np.concatenate([self.pool, np.zeros(max(end, len(self.pool)), "uint32")])
        if at == len(self.start):
            self.start, self.size = np.tile(self.start, 2), np.tile(self.size, 2)
        self.pool[self.used : end] = ids
        self.start[at], self.size[at], self.used = self.used, len(ids), end
        self.known[word] = at
        self.known_bytes += len(word)
        return at

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts (null: empty) in one array, and where each text's ids begin, end included.

        Besides the ids, memory holds little more than one slice of the texts.
        """
        parts, bounds = [np.zeros(0, "uint32")], [np.zeros(1, "int64")]
        for batch in text_slices(pa.record_batch([texts], ["text"])):
            ids, ends = self._encode_slice(batch["text"])
            parts.append(ids)
            bounds.append(bounds[-1][-1] + ends[1:])
        return np.concatenate(parts), np.concatenate(bounds)

    def _encode_slice(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts = pc.fill_null(texts, "")
        if len(self.known) > MAX_WORDS or self.known_bytes > MAX_WORD_BYTES:
            self.forget()
        odd = pc.match_substring_regex(texts, JOINED_SPACE).to_numpy(zero_copy_only=False)
        lists = pc.split_pattern(pc.if_else(odd, "", texts), " ")
        words = lists.flatten().dictionary_encode()
        table, learn = self.known, self.learn
        found = [table[w] if w in table else learn(w, " " + w) for w in words.dictionary.to_pylist()]
        codes = np.array(found, "int32")[words.indices.to_numpy()]
        first = lists.offsets.to_numpy()[:-1] - lists.offsets[0].as_py()
        for at in first.tolist():  # a text's first word has no space before it
            word = words[at].as_py()
            codes[at] = table.get("\x00 " + word, -1)
            if codes[at] < 0:
                codes[at] = learn("\x00 " + word, word)
        ends = np.concatenate([[0], np.cumsum(self.size[codes], dtype="int64")])
        ids = np.empty(ends[-1], "uint32")
        for at in range(0, len(codes), SLICE_WORDS):
            some = codes[at : at + SLICE_WORDS]
            begin, end = int(ends[at]), int(ends[at + len(some)])
            ids[begin:end] = self.pool[np.repeat(self.start[some] - ends[at : at + len(some)], self.size[some]) + np.arange(begin, end)]
        bounds = ends[np.append(first, len(codes))]
        if odd.any():
            parts = np.split(ids, bounds[1:-1])
            for i in np.flatnonzero(odd).tolist():
                parts[i] = np.array(self.whole(texts[i].as_py()), "uint32")
            ids, bounds = np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])
        return ids, bounds


_open: dict[str, TextEncoder] = {}


def text_encoder(path: str) -> TextEncoder:
    """The encoder for a tokenizer file, opened once in each Python worker."""
    if path not in _open:
        _open[path] = TextEncoder(path)
    return _open[path]
