"""Incremental token counting with a segment tree, so edits do not re-tokenize the whole text.

A byte-pair encoding (BPE) tokenizer splits text into *pre-tokens* and never merges across them.
Each leaf is a short run of pre-tokens; each node stores its subtree's character and token counts.
"""

import base64
import re
from functools import cached_property
from itertools import accumulate, pairwise

import regex
import tiktoken

# Pre-tokenization pattern used by the public byte-level BPE vocabularies.
PRE_TOKEN_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Pre-token boundaries that depend only on the two adjacent characters, regardless of context.
_SAFE_BOUNDARY_PATTERN = re.compile(r"(?<=\S)[ \t\r\n]|(?<=[^\W_])[,.;:!?/、。，]")

# The tokenizer's regex engine overflows its stack on very long runs of whitespace.
_MAX_MATCH_LENGTH = 100_000


class Encoder:
    """Token counter for a BPE vocabulary with one base64-encoded token and its rank per line."""

    def __init__(self, rank_file: bytes):
        lines = map(bytes.split, rank_file.splitlines())
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._splitting = self._encoding(PRE_TOKEN_PATTERN)

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )

    @cached_property
    def _merging(self) -> tiktoken.Encoding:
        return self._encoding("(?s).+")

    def count(self, text: str) -> int:
        """Return the token count, treating special tokens as ordinary text."""
        if len(text) <= _MAX_MATCH_LENGTH:
            return len(self._splitting.encode_ordinary(text))
        pre_tokens = regex.findall(PRE_TOKEN_PATTERN, text)
        return sum(
            len(self._merging.encode_ordinary(pre_token)) for pre_token in pre_tokens
        )


def split_into_leaves(text: str, leaf_chars: int) -> list[str]:
    """Split the text at the first safe boundary after every ``leaf_chars`` characters."""
    leaves, start = [], 0
    while boundary := _SAFE_BOUNDARY_PATTERN.search(text, start + leaf_chars):
        leaves.append(text[start : boundary.start()])
        start = boundary.start()
    return [*leaves, text[start:]]


def _subtree_sums(leaves: list[int]) -> list[int]:
    """Build an array-backed sum tree: node 1 is the root and node n has children 2n and 2n + 1."""
    width = 1 << (len(leaves) - 1).bit_length()
    nodes = [0] * width + leaves + [0] * (width - len(leaves))
    for node in range(width - 1, 0, -1):
        nodes[node] = nodes[2 * node] + nodes[2 * node + 1]
    return nodes


def build_segment_trees(
    text: str, encoder: Encoder, leaf_chars: int
) -> tuple[list[int], list[int]]:
    """Build the character-count and token-count segment trees for a text."""
    leaves = split_into_leaves(text, leaf_chars)
    return _subtree_sums(list(map(len, leaves))), _subtree_sums(
        list(map(encoder.count, leaves))
    )


class TokenTree:
    """An editable text that keeps its character-count and token-count segment trees up to date."""

    def __init__(
        self,
        text: str,
        chars: list[int],
        tokens: list[int],
        encoder: Encoder,
        leaf_chars: int,
    ):
        if chars[1] != len(text):
            raise ValueError("the tree was built for another text")
        self.chars, self.tokens = chars, tokens
        self.reencoded_chars = 0
        self._encoder = encoder
        self._leaf_chars = leaf_chars
        bounds = accumulate(chars[len(chars) // 2 :], initial=0)
        self._leaves = [text[start:stop] for start, stop in pairwise(bounds)]

    @property
    def text(self) -> str:
        """The current text, with all edits applied."""
        return "".join(self._leaves)

    def replace(self, start: int, length: int, replacement: str) -> None:
        """Replace ``length`` characters from ``start``, clamping the range to the text bounds."""
        size = self.chars[1]
        start, stop = (
            min(max(index, 0), size) for index in (start, start + max(length, 0))
        )
        # Include one unchanged character on each side so the region's boundaries remain safe.
        first, offset = self._leaf_at(start - 1)
        last, _ = self._leaf_at(min(stop, size - 1))
        old_region = "".join(self._leaves[first : last + 1])
        region = (
            old_region[: start - offset] + replacement + old_region[stop - offset :]
        )
        self.reencoded_chars += len(region)

        num_slots = last - first + 1
        leaves = split_into_leaves(
            region, min(len(region) // num_slots + 1, 2 * self._leaf_chars)
        )
        leaves += [""] * (num_slots - len(leaves))
        counts = list(map(self._encoder.count, leaves))
        if len(leaves) > num_slots:
            self._widen(first, last, leaves, counts)
        else:
            for slot, (leaf, count) in enumerate(zip(leaves, counts), first):
                self._set_leaf(slot, leaf, count)

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """Return the index and start offset of the leaf at ``position`` (the first leaf for -1)."""
        node, offset, width = 1, 0, len(self._leaves)
        while node < width:
            node *= 2
            if position >= offset + self.chars[node]:
                offset += self.chars[node]
                node += 1
        return node - width, offset

    def _set_leaf(self, slot: int, leaf: str, count: int) -> None:
        self._leaves[slot] = leaf
        node = len(self._leaves) + slot
        char_delta = len(leaf) - self.chars[node]
        token_delta = count - self.tokens[node]
        while node:
            self.chars[node] += char_delta
            self.tokens[node] += token_delta
            node //= 2

    def _widen(
        self, first: int, last: int, leaves: list[str], counts: list[int]
    ) -> None:
        """Rebuild the trees to fit a long insertion, recomputing all sums without re-encoding."""
        leaf_counts = list(zip(self._leaves, self.tokens[len(self._leaves) :]))
        leaf_counts[first : last + 1] = zip(leaves, counts)
        leaves, counts = map(list, zip(*(pair for pair in leaf_counts if pair[0])))
        self.chars, self.tokens = _subtree_sums(list(map(len, leaves))), _subtree_sums(
            counts
        )
        self._leaves = leaves + [""] * (len(self.chars) // 2 - len(leaves))
