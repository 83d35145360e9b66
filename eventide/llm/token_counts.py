"""Token counts that follow edits without encoding whole texts again.

Each document has a tree over its segments. Segments begin where white space
follows text, where no token reaches across, so their counts add up to the
document's. Long text without white space is cut between two tokens, which
leaves the tokens on both sides as they are. A node holds the characters and
tokens below it. An edit goes down by characters to the segments it touches,
encodes them again, with as many neighbours as it takes until the outermost
tokens are those from before the edit, and mends the sums on the way up.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

from eventide.llm.arrow import map_batches
from eventide.llm.vocabulary import ByteLevelEncoder, byte_level_encoder

#: The least length of segments, and of pieces of text without white space, of which an edit may need three.
SEGMENT_CHARS, PIECE_CHARS = 512, 256
BOUNDARY = re.compile(r"(?<=\S)(?=[ \n\t\r])")
#: Around a cut between tokens: nothing that could begin or end a word.
WITHIN_WORD = re.compile(r"[^\s']{6}")
#: How far an edit must be from a cut between tokens; longer than any special token.
CONTEXT = 64


def segments(text: str, encoder: ByteLevelEncoder) -> list[str]:
    """The text in pieces that have the same tokens by themselves as in the whole text."""
    cuts = [0]
    while found := BOUNDARY.search(text, cuts[-1] + SEGMENT_CHARS):
        cuts.append(found.start())
    parts = [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)])]
    return [piece for part in parts for piece in (cut_between_tokens(part, encoder) if len(part) > 2 * SEGMENT_CHARS else [part])]


def cut_between_tokens(text: str, encoder: ByteLevelEncoder) -> list[str]:
    """Text with little white space in pieces. Runs of white space are not cut."""
    cuts = [0]
    for place in encoder.token_starts(text):
        if place - cuts[-1] >= PIECE_CHARS and WITHIN_WORD.match(text, place - 3):
            cuts.append(place)
    return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)])]


class SegmentTree:
    """Characters and tokens per segment, with their sums in a binary heap."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.chars, self.tokens = chars, tokens
        self.leaves = len(chars) // 2

    @classmethod
    def build(cls, text: str, encoder: ByteLevelEncoder) -> SegmentTree:
        parts = segments(text, encoder)
        width = 1 << (len(parts) - 1).bit_length()
        none = [0] * (width - len(parts))
        tree = cls([0] * width + [*map(len, parts), *none], [0] * width + [*(len(encoder.encode(p)) for p in parts), *none])
        for node in range(width - 1, 0, -1):
            tree.add_up(node)
        return tree

    def add_up(self, node: int) -> None:
        for sums in (self.chars, self.tokens):
            sums[node] = sums[2 * node] + sums[2 * node + 1]

    def find(self, char: int) -> tuple[int, int]:
        """The leaf that holds a character, and where the leaf starts; the last one for the text's end."""
        node, start = 1, 0
        while node < self.leaves:
            node *= 2
            if char >= start + self.chars[node] and self.chars[node + 1]:
                start += self.chars[node]
                node += 1
        return node, start

    def put(self, leaf: int, chars: int, tokens: int) -> None:
        self.chars[leaf], self.tokens[leaf] = chars, tokens
        while leaf := leaf // 2:
            self.add_up(leaf)

    def edit(self, text: str, start: int, removed: int, inserted: str, encoder: ByteLevelEncoder) -> tuple[str, int]:
        """Replace ``removed`` characters at ``start``; returns the new text and how many characters were encoded."""
        start = min(max(start, 0), len(text))
        end = min(start + max(removed, 0), len(text))
        new = text[:start] + inserted + text[end:]
        grown = len(new) - len(text)
        first, a = self.find(start)
        last, low = self.find(end)
        encoded = 0
        while True:
            b = low + self.chars[last]
            clean = a == 0 or BOUNDARY.match(new, a), b == len(text) or BOUNDARY.match(new, b + grown)
            good = [clean[0] or start - a >= CONTEXT, clean[1] or b - end >= CONTEXT]
            if all(good):
                part = new[a : b + grown]
                ids = encoder.encode(part)
                encoded += len(part)
                if not clean[0]:
                    before = text[a : a + self.chars[first]]
                    good[0] = encoder.encode(before)[0] == ids[0]
                    encoded += len(before)
                if not clean[1]:
                    good[1] = encoder.encode(text[low:b])[-1] == ids[-1]
                    encoded += b - low
                if all(good):
                    break
            if not good[0]:
                first, a = self.find(a - 1)
            if not good[1]:
                last, low = self.find(b)
        for leaf in range(first + 1, last + 1):
            if self.chars[leaf]:
                self.put(leaf, 0, 0)
        self.put(first, len(part), len(ids))
        return new, encoded


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """The segment tree of every document; its token count is the sum at the root.

    Returns doc_id, text, n_tokens and the heaps tree_chars and tree_tokens.
    A null text counts as empty.
    """

    def start():
        encoder = byte_level_encoder(tokenizer_file)

        def step(columns):
            texts = [t or "" for t in columns["text"].to_pylist()]
            trees = [SegmentTree.build(t, encoder) for t in texts]
            return {
                "doc_id": columns["doc_id"],
                "text": texts,
                "n_tokens": [t.tokens[1] for t in trees],
                "tree_chars": [t.chars for t in trees],
                "tree_tokens": [t.tokens for t in trees],
            }

        return step

    kinds = {"doc_id": "bigint", "text": "string", "n_tokens": "bigint"}
    return map_batches(docs.select("doc_id", "text"), start, kinds | {"tree_chars": "array<int>", "tree_tokens": "array<int>"})


def recount(counted: DataFrame, tokenizer_file: str) -> DataFrame:
    """Apply edits to counted documents and bring their counts up to date.

    ``counted`` has the columns of ``count_tokens`` and ``edits``: an array of
    (start, removed, inserted) in characters, applied one after another; null
    or empty for none. Places beyond the text mean its end. Returns the same
    columns for the new texts, n_tokens_before and chars_encoded.
    """

    def start():
        encoder = byte_level_encoder(tokenizer_file)

        def step(columns):
            rows = []
            for text, edits, chars, tokens in zip(
                *(columns[c].to_pylist() for c in ("text", "edits", "tree_chars", "tree_tokens"))
            ):
                tree, before, encoded = SegmentTree(chars, tokens), tokens[1], 0
                for e in edits or []:
                    text, n = tree.edit(text, e["start"], e["removed"], e["inserted"] or "", encoder)
                    encoded += n
                rows.append((text, tree.tokens[1], tree.chars, tree.tokens, before, encoded))
            return {"doc_id": columns["doc_id"]} | dict(zip(list(kinds)[1:], zip(*rows)))

        return step

    kinds = {
        "doc_id": "bigint",
        "text": "string",
        "n_tokens": "bigint",
        "tree_chars": "array<int>",
        "tree_tokens": "array<int>",
        "n_tokens_before": "bigint",
        "chars_encoded": "bigint",
    }
    return map_batches(counted, start, kinds)
