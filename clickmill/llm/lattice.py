"""Word probabilities under a subword unigram model, marginalized over all segmentations.

A word's *lattice* has a node at each byte boundary and an edge for each piece that matches the
bytes between two nodes. The forward algorithm sums over all paths in log space (Kudo, ACL 2018).
Every single byte is a piece, so each word has a path. The recursion is vectorized across words.
"""

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from clickmill.llm.texts import utf8_bytes
from clickmill.operators.arrays import positions_in_runs

# Id of the end-of-document piece, which matches no bytes.
END = 0

_WORD_START = "▁"
_ZIPF_OFFSET = 2.7


@dataclass(frozen=True)
class Pieces:
    """A fixed subword vocabulary stored as a byte trie, with natural log-probabilities.

    Node n + 1 is reached from node ``edges[n] // 256`` via the byte ``edges[n] % 256``. Its piece
    id is ``spelt[n]``, or -1 if the node is only a prefix of other pieces.
    """

    edges: pd.Index
    spelt: np.ndarray
    log_probabilities: np.ndarray

    @classmethod
    def of(cls, weights: dict[bytes, float], end_weight: float) -> "Pieces":
        """Build a vocabulary by normalizing weights. Missing bytes get the minimum piece weight."""
        min_weight = min(weights.values())
        weights = {**{bytes([byte]): min_weight for byte in range(256)}, **weights}
        piece_ids = {piece: piece_id for piece_id, piece in enumerate(weights, END + 1)}
        prefixes = sorted(
            {piece[: size + 1] for piece in weights for size in range(len(piece))}
        )
        node_ids = {prefix: node_id for node_id, prefix in enumerate([b"", *prefixes])}
        all_weights = np.array([end_weight, *weights.values()])
        return cls(
            pd.Index([node_ids[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes]),
            np.array([piece_ids.get(prefix, -1) for prefix in prefixes], np.int32),
            np.log(all_weights / all_weights.sum()),
        )

    @classmethod
    def load(cls, path: str) -> "Pieces":
        """Load pieces and scores from a SentencePiece model.

        Unigram model scores are log-probabilities. BPE model scores are negated integer ranks,
        which are converted to probabilities using Zipf's law.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        ids = [
            n
            for n in range(model.get_piece_size())
            if not any(check(n) for check in special_checks)
        ]
        scores = np.array([model.get_score(n) for n in ids])
        if np.array_equal(scores, scores.round()):
            weights = 1 / (np.minimum(scores.max() - scores, len(ids)) + _ZIPF_OFFSET)
        else:
            weights = np.exp(scores)
        pieces = (model.id_to_piece(n).replace(_WORD_START, " ").encode() for n in ids)
        return cls.of(dict(zip(pieces, weights)), weights.mean())

    def reweighted(self, counts: np.ndarray, prior_weight: float) -> "Pieces":
        """Return a copy with probabilities re-estimated from ``counts``.

        The current model acts as a prior, contributing ``prior_weight`` pseudocounts in total.
        """
        weights = counts + prior_weight * np.exp(self.log_probabilities)
        return replace(self, log_probabilities=np.log(weights / weights.sum()))


class Lattices:
    """Segmentation lattices for a batch of words, each prefixed with a space."""

    def __init__(self, words: pa.Array, pieces: Pieces):
        data, offsets = utf8_bytes(pc.binary_replace_slice(words, 0, 0, " "))
        self._sizes = np.diff(offsets)
        self._firsts = offsets[:-1] + np.arange(len(words))
        # Missing edges have id -1, which indexes the trailing -inf weight.
        self._weights = np.append(pieces.log_probabilities, -np.inf)

        word_indices = np.repeat(np.arange(len(words)), self._sizes)
        remaining_bytes = np.repeat(self._sizes, self._sizes) - positions_in_runs(
            self._sizes
        )
        starts = np.arange(len(data))
        trie_nodes = np.zeros(len(data), np.int64)
        edges_by_length = []
        while len(starts):
            trie_edges = pieces.edges.get_indexer(
                trie_nodes * 256 + data[starts + len(edges_by_length)]
            )
            starts = starts[trie_edges >= 0]
            trie_edges = trie_edges[trie_edges >= 0]
            edges = np.full(len(data) + len(words), -1, np.int32)
            edges[starts + word_indices[starts]] = pieces.spelt[trie_edges]
            edges_by_length.append(edges)
            can_extend = remaining_bytes[starts] > len(edges_by_length)
            starts = starts[can_extend]
            trie_nodes = trie_edges[can_extend] + 1
        # Row n holds the id of the (n + 1)-byte piece starting at each node.
        self._edges = np.array(edges_by_length, np.int32).reshape(
            len(edges_by_length), len(data) + len(words)
        )

    def log_marginals(self) -> np.ndarray:
        """Return the natural log of each word's marginal probability."""
        return self._path_sums(forward=True)[self._firsts + self._sizes]

    def expected_counts(self, word_counts: np.ndarray) -> np.ndarray:
        """Compute expected piece counts with forward-backward, weighted by ``word_counts``."""
        log_alpha = self._path_sums(forward=True)
        log_beta = self._path_sums(forward=False)
        log_alpha += np.repeat(
            np.log(word_counts) - log_beta[self._firsts], self._sizes + 1
        )
        piece_counts = np.zeros(len(self._weights) - 1)
        for length, edges in enumerate(self._edges, 1):
            nodes = np.flatnonzero(edges >= 0)
            edge_counts = np.exp(
                log_alpha[nodes]
                + self._weights[edges[nodes]]
                + log_beta[nodes + length]
            )
            piece_counts += np.bincount(edges[nodes], edge_counts, len(piece_counts))
        return piece_counts

    def _path_sums(self, forward: bool) -> np.ndarray:
        """Return each node's forward (from word start) or backward (to word end) log-probability."""
        longest_first = np.argsort(-self._sizes)
        start_nodes = (self._firsts if forward else self._firsts + self._sizes)[
            longest_first
        ]
        active_counts = len(self._sizes) - np.cumsum(np.bincount(self._sizes))[:-1]
        log_sums = np.zeros(self._edges.shape[1])
        all_lengths = np.arange(1, len(self._edges) + 1)[:, None]
        direction = 1 if forward else -1
        for step, num_active in enumerate(active_counts, 1):
            nodes = start_nodes[:num_active] + direction * step
            lengths = all_lengths[:step]
            prev_nodes = nodes - direction * lengths
            path_scores = self._weights[
                self._edges[lengths - 1, prev_nodes if forward else nodes]
            ]
            path_scores += log_sums[prev_nodes]
            max_scores = path_scores.max(axis=0)
            log_sums[nodes] = max_scores + np.log(
                np.exp(path_scores - max_scores).sum(axis=0)
            )
        return log_sums
