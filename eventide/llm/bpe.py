"""Encoding and decoding whole texts with a byte-pair vocabulary.

No token reaches across white space, so a text is encoded word by word, and a
word that returns isn't encoded again. Where white space is missing, a piece
may be of any length. Such a long piece is cut into halves, quarters and so on,
and the leaves are encoded as one batch. Going back up, only a window around
each join is encoded again. The window grows until its tokens agree with both
sides; what lies beyond the agreement can't change, because a token sequence
is right as soon as all of its neighbours are.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from tokenizers import Encoding, Tokenizer

from eventide.llm.arrow import map_batches
from eventide.llm.vocabulary import ID, as_bytes, load

LEAF_CHARS = 16_384
WINDOW_CHARS = 64
#: Tokens in a row that must be equal, in id and place, where a window meets a side.
AGREE = 3
WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Words whose ids a task remembers before it starts anew, and the longest of them.
WORDS_KEPT, WORD_CHARS = 500_000, 40


@dataclass
class Span:
    """The tokens of text[start:end], each with its place in the text."""

    start: int
    end: int
    tokens: list[tuple[int, int, int]]

    @classmethod
    def of(cls, encoding: Encoding, start: int, end: int) -> Span:
        return cls(start, end, [(i, a + start, b + start) for i, (a, b) in zip(encoding.ids, encoding.offsets)])


def runs(tokens: list[tuple[int, int, int]], near: range) -> dict[tuple, int]:
    """The runs of AGREE tokens within a part of the text, and where each begins."""
    found = {}
    at = len(tokens) - AGREE
    if near.step < 0:
        while at >= 0 and tokens[at][1] >= near.stop:
            found[tuple(tokens[at : at + AGREE])] = at
            at -= 1
    else:
        for at in range(len(tokens) - AGREE + 1):
            if tokens[at][1] > near.stop:
                break
            found[tuple(tokens[at : at + AGREE])] = at
    return found


def join(tokenizer: Tokenizer, text: str, left: Span, right: Span) -> Span:
    """The tokens of two neighbouring spans' text as a whole."""
    reach, cut = WINDOW_CHARS, left.end
    while True:
        start, end = max(left.start, cut - reach), min(right.end, cut + reach)
        window = Span.of(tokenizer.encode(text[start:end], add_special_tokens=False), start, end).tokens
        before, after = runs(left.tokens, range(cut, start, -1)), runs(right.tokens, range(cut, end))
        inside = [tuple(window[i : i + AGREE]) for i in range(len(window) - AGREE + 1)]
        first = (0, 0) if start == left.start else next(((before[t], i) for i, t in enumerate(inside) if t in before), None)
        last = next(((after[t], i) for i, t in reversed([*enumerate(inside)]) if t in after), None)
        last = (len(right.tokens), len(window)) if end == right.end else last
        if first and last and first[1] <= last[1]:
            tokens = left.tokens[: first[0]] + window[first[1] : last[1]] + right.tokens[last[0] :]
            return Span(left.start, right.end, tokens)
        reach *= 2


def encode_long(tokenizer: Tokenizer, text: str, leaf_chars: int = LEAF_CHARS) -> list[int]:
    """The ids of a text of any length."""
    if len(text) <= leaf_chars:
        return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
    cuts = [0, len(text)]
    while cuts[1] > leaf_chars:
        cuts = sorted({*cuts, *((a + b) // 2 for a, b in zip(cuts, cuts[1:]))})
    leaves = tokenizer.encode_batch([text[a:b] for a, b in zip(cuts, cuts[1:])], add_special_tokens=False)
    spans = [Span.of(e, a, b) for e, a, b in zip(leaves, cuts, cuts[1:])]
    while len(spans) > 1:
        spans = [join(tokenizer, text, a, b) for a, b in zip(spans[::2], spans[1::2])]
    return [i for i, _, _ in spans[0].tokens]


class WordIds(dict):
    """The ids of words, for vocabularies that drop white space; each word is encoded once while there is room.

    A text's new words are encoded in one call, with a special token between
    them. Ids are kept and joined as bytes (see ``as_bytes``), so that no number
    of a known word is handled by itself.
    """

    def __init__(self, tokenizer: Tokenizer, leaf_chars: int = LEAF_CHARS):
        super().__init__()
        self.tokenizer, self.leaf_chars = tokenizer, leaf_chars
        self.mark_id, self.mark = next((i, t.content) for i, t in tokenizer.get_added_tokens_decoder().items() if t.special)

    def __missing__(self, word: str) -> bytes:
        return as_bytes(encode_long(self.tokenizer, word, self.leaf_chars))

    def learn(self, words: list[str]) -> None:
        ids = np.array(self.tokenizer.encode_batch_fast([self.mark.join(words)], add_special_tokens=False)[0].ids, ID)
        found, at = ids.tobytes(), 0
        for word, end in zip(words, [*(np.flatnonzero(ids == self.mark_id) * ID.itemsize).tolist(), len(found)]):
            self[word] = found[at:end]
            at = end + ID.itemsize

    def encode(self, text: str) -> bytes:
        if len(self) >= WORDS_KEPT:
            self.clear()
        words = WORD.findall(text)
        new = [w for w in set(words) if w not in self and len(w) <= WORD_CHARS and self.mark not in w]
        if new:
            self.learn(new)
        return b"".join(map(self.__getitem__, words))


def decoder(tokenizer: Tokenizer) -> Callable[[list[int]], str]:
    """How ids become text again. Vocabularies without a decoder just have spaces between their tokens."""
    if tokenizer.decoder is not None:
        return lambda ids: tokenizer.decode(ids, skip_special_tokens=False)
    tokens = {i: token for token, i in tokenizer.get_vocab().items()}
    return lambda ids: " ".join(map(tokens.__getitem__, ids))


def encode_and_decode(docs: DataFrame, tokenizer_file: str, leaf_chars: int = LEAF_CHARS) -> DataFrame:
    """Every text's ids (little-endian unsigned 32-bit integers), their number, and the text they decode to.

    ``tokenizer_file`` has a vocabulary that drops white space. Returns doc_id,
    n_tokens, ids, decoded. A null text counts as empty and has no ids.
    Repeated rows are encoded each.
    """

    def start():
        tokenizer = load(tokenizer_file)
        known, decode = WordIds(tokenizer, leaf_chars), decoder(tokenizer)

        def step(columns):
            ids = [known.encode(t or "") for t in columns["text"].to_pylist()]
            return {
                "doc_id": columns["doc_id"],
                "n_tokens": [len(x) // ID.itemsize for x in ids],
                "decoded": [decode(np.frombuffer(x, ID).tolist()) for x in ids],
                "ids": ids,
            }

        return step

    kinds = {"doc_id": "bigint", "n_tokens": "bigint", "decoded": "string", "ids": "binary"}
    return map_batches(docs.select("doc_id", "text"), start, kinds)
