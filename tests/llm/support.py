"""Synthetic corpus builders and brute-force reference implementations of the operators."""

import random
import re
from collections import Counter
from itertools import combinations, groupby

from pyspark.sql.functions import lit

from clickmill.sources.tables import create_local_dataframe
from tests.support import find_connected_components

# Column names the operators use internally, plus one that requires quoting.
CLASHING_COLUMNS = (
    "key_id",
    "key_text",
    "document",
    "rank",
    "start",
    "node",
    "size",
    "count",
    "a.b",
)

_SYLLABLES = "ba be bi bo bu ka ke ki ko ku la le li lo lu ma me mi mo mu ñé ßa".split()


def generate_text(seed, num_words):
    """Generate deterministic text containing ``num_words`` synthetic words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def documents(spark, rows):
    """Create a DataFrame from ``(doc_id, text)`` pairs or plain texts, which use their index as ID."""
    rows = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    return create_local_dataframe(spark, rows, "doc_id bigint, text string")


def with_clashing_columns(df):
    """Add each column in ``CLASHING_COLUMNS`` with its own name as the value."""
    return df.withColumns({name: lit(name) for name in CLASHING_COLUMNS})


def has_clashing_columns(row):
    """Return whether all columns added by ``with_clashing_columns`` are unchanged."""
    return all(row.asDict()[name] == name for name in CLASHING_COLUMNS)


def words_of(text):
    """Split text on ASCII whitespace, lowercasing only A-Z."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def find_repeated_spans(texts, window_size):
    """Yield each text's maximal byte spans covered by windows that repeat in the corpus."""
    encoded = [(text or "").encode() for text in texts]
    windows = [
        [data[pos : pos + window_size] for pos in range(len(data) - window_size + 1)]
        for data in encoded
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for doc_windows in windows:
        spans = []
        for is_repeated, offsets in groupby(
            range(len(doc_windows)), lambda pos: counts[doc_windows[pos]] > 1
        ):
            offsets = list(offsets)
            if is_repeated:
                start = (
                    spans.pop()[0]
                    if spans and spans[-1][1] >= offsets[0]
                    else offsets[0]
                )
                spans.append((start, offsets[-1] + window_size))
        yield spans


def shingles_of(text):
    """Return the set of five-word shingles. Texts of one to four words form a single shingle."""
    words = words_of(text)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def find_duplicate_groups(rows):
    """Compare all pairs and return (doc ID, shingle count, group's minimum ID, is minimum) rows."""
    shingles_by_id = {doc_id: shingles_of(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(shingles_by_id.items(), 2)
        if 0 < 3 * max(len(left), len(right)) <= 4 * min(len(left), len(right))
        and 7 * len(left & right) >= 3 * (len(left) + len(right))
    ]
    group_ids = {
        member: min(group)
        for group in find_connected_components(edges)
        for member in group
    }
    return [
        (
            doc_id,
            len(shingles),
            group_ids.get(doc_id, doc_id),
            group_ids.get(doc_id, doc_id) == doc_id,
        )
        for doc_id, shingles in shingles_by_id.items()
    ]
