"""Fallback parser for valid JSON that exceeds the limits of Spark's parser.

Spark rejects numbers over 1,000 digits, nesting 1,000 levels deep, keys over 50,000 characters
and strings over 20 million characters. Python's standard parser has no such limits.
"""

import json
import json.scanner
import sys
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import VariantType
from pyspark.sql.variant_utils import VariantBuilder

# Shorter inputs cannot hit any of Spark's parser limits.
MIN_OVERSIZED_LENGTH = 1000

_MAX_DEPTH = 64
_MAX_VARIANT_BYTES = 128 << 20
_MAX_INTEGER_LENGTH = len(str(-(2**63)))


class _LargeVariantBuilder(VariantBuilder):
    """Variant builder that supports the format's four-byte offsets; PySpark's stops at three."""

    def _get_integer_size(self, value: int) -> int:
        return max(1, (value.bit_length() + 7) // 8)


def parse_oversized(text: Column) -> Column:
    """Return the variant ``[<text>]``, or null unless the text is exactly one strict JSON value.

    The whole input is validated, but objects and arrays nested over 64 levels deep are emptied. A
    value over the 128 MiB variant limit fails the job instead of being treated as invalid.
    """

    @arrow_udf(VariantType())
    def parse(texts: pa.Array) -> pa.Array:
        arrow_type = to_arrow_type(VariantType())
        if texts.null_count == len(texts):
            return pa.nulls(len(texts), arrow_type)
        return pa.array(
            [text and _as_variant(text) for text in texts.to_pylist()], arrow_type
        )

    return parse(text)


def _as_variant(text: str) -> dict[str, bytes] | None:
    try:
        value = _decode(text)
    except ValueError:
        return None
    truncated = json.dumps([_truncate_depth(value, _MAX_DEPTH)], ensure_ascii=False)
    buffers = _LargeVariantBuilder(_MAX_VARIANT_BYTES).build(
        truncated.encode(errors="replace").decode()
    )
    return dict(zip(("value", "metadata"), buffers))


def _decode(text: str) -> Any:
    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    def parse_float(token: str) -> float:
        return float(token.encode("ascii"))

    def parse_int(token: str) -> float:
        return (
            int(token.encode("ascii"))
            if len(token) <= _MAX_INTEGER_LENGTH
            else parse_float(token)
        )

    decoder = json.JSONDecoder(
        parse_constant=reject_constant, parse_float=parse_float, parse_int=parse_int
    )
    # Unlike the C scanner, the pure-Python scanner supports nesting up to the recursion limit.
    decoder.scan_once = json.scanner.py_make_scanner(decoder)
    original_limit = sys.getrecursionlimit()
    sys.setrecursionlimit(original_limit + 2 * (text.count("[") + text.count("{")))
    try:
        return decoder.decode(text)
    finally:
        sys.setrecursionlimit(original_limit)


def _truncate_depth(value: Any, depth: int) -> Any:
    if isinstance(value, dict):
        return {
            key: _truncate_depth(child, depth - 1)
            for key, child in value.items()
            if depth
        }
    if isinstance(value, list):
        return [_truncate_depth(element, depth - 1) for element in value if depth]
    return value
