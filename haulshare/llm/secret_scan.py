"""Detect and redact credentials, including those inside nested encodings.

Each text seeds a worklist of layers. Each layer is scanned, and any decodable content (URL escapes, Unicode escapes,
base64, compressed streams) is added as a new layer until the worklist is empty. To prevent cycles, a layer already
visited at the same span is skipped. Every layer maps its offsets to those of its parent, so findings at any depth are
reported with offsets into the original text.
"""

import base64
import bz2
import hashlib
import lzma
import re
import unicodedata
import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from haulshare.llm.findings import with_findings
from haulshare.session import register_module_by_value

register_module_by_value(__name__)

UNDECODED = "unopened"
DECODING_BUDGET = 1 << 18
# About twice the maximum compression ratio of a single deflate layer.
_BUDGET_PER_BYTE = 2048

_SpanMapper = Callable[[int, int], tuple[int, int]]


class Rule(NamedTuple):
    """A detection rule for one kind of secret. Matching is leftmost and non-overlapping, on UTF-8 bytes.

    ``pattern`` must be valid in both Python and RE2. ``min_length`` applies to the last captured group, or to the whole
    match if there is none. ``context`` is the minimum number of additional bytes in a match. Together they determine
    the minimum length of an encoded secret.
    """

    kind: str
    pattern: str
    min_length: int = 0
    context: int = 0


class Secret(NamedTuple):
    """A code point span in the original text (end exclusive) and its encodings, outermost first."""

    kind: str
    start: int
    end: int
    encodings: list[str]


RULES = (
    Rule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
        6,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 18),
    Rule("hex", r"[0-9a-f]{16,}", 16),
    Rule("bearer", r"Bearer +([A-Za-z0-9+/_.=~-]+)", 24, 7),
    Rule("url_password", r"://[^\s/:@]+:([^\s/@]+)@", 6, 6),
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s\\]*(?:-----END [A-Z ]*-----)?",
        27,
    ),
)

_URL_ESCAPE = re.compile(rb"%[0-9A-Fa-f]{2}")
# Backslash escapes and character references, then the UTF-8 bytes of full-width ASCII and of zero-width characters.
_UNICODE_ESCAPE = re.compile(
    rb"\\x[0-9A-Fa-f]{2}|\\u[0-9A-Fa-f]{4}|\\U000[0-9A-Fa-f]{5}|&#[xX][0-9A-Fa-f]{1,5};|&#[0-9]{1,6};"
    rb"|\xef\xbc[\x81-\xbf]|\xef\xbd[\x80-\x9e]|\xe2\x80[\x8b-\x8d]|\xef\xbb\xbf"
)
# One character of the standard or URL-safe base64 alphabet.
_BASE64 = "[A-Za-z0-9+/_-]"
_URL_ALPHABET = bytes.maketrans(b"-_", b"+/")
_LINE_BREAK = re.compile(rb"\r?\n[ \t]*")
# Magic bytes and decompressor factory for each compression format.
_COMPRESSIONS = {
    "gzip": (re.compile(rb"\x1f\x8b\x08"), partial(zlib.decompressobj, wbits=31)),
    "zlib": (re.compile(rb"\x78[\x01\x5e\x9c\xda]"), zlib.decompressobj),
    "bzip2": (re.compile(rb"BZh[1-9]1AY&SY"), bz2.BZ2Decompressor),
    "xz": (re.compile(rb"\xfd7zXZ\x00"), lzma.LZMADecompressor),
}
_INPUT_CHUNK_BYTES = 4096
# Longer streams are scanned in overlapping chunks. Only secrets or nested streams longer than the overlap can be split.
_OUTPUT_CHUNK_BYTES = 16 << 20
_OVERLAP_BYTES = 1 << 20


class _Layer(NamedTuple):
    """Decoded bytes and a function that maps a span in them to its source span in the parent layer."""

    content: bytes
    encoding: str = ""
    locate: _SpanMapper | None = None
    parent: "_Layer | None" = None

    def in_original(self, kind: str, start: int, end: int) -> Secret:
        layer, encodings = self, []
        while layer.parent is not None:
            encodings.append(layer.encoding)
            (start, end), layer = layer.locate(start, end), layer.parent
        return Secret(kind, start, end, encodings[::-1])


def with_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    allowance: int = DECODING_BUDGET,
    *,
    text_col: str = "text",
) -> DataFrame:
    """Add the columns ``secrets`` (findings sorted by start offset, then rule) and ``redacted_text``.

    Rows are scanned independently without a shuffle, so duplicate rows get identical results. Null or empty text has no
    findings and is left unchanged. Texts are scanned in full, with no limit on length or nesting depth. A span found in
    several layers is reported once, with the fewest encodings.

    Args:
        allowance: decoding budget that guards against decompression bombs. The layers decoded from a span may total
            2048 times its size plus this many bytes. A span over budget is reported and redacted as an ``unopened``
            finding, without affecting the budget of neighboring spans.
    """
    detector = partial(find_secrets, rules=rules, allowance=allowance)
    return with_findings(
        docs,
        "secrets",
        detector,
        {"encodings": pa.list_(pa.string())},
        build_prefilter_patterns(rules),
        text_col,
    )


def build_prefilter_patterns(rules: Sequence[Rule] = RULES) -> list[str]:
    """Return RE2 prefilter patterns. Any text containing a secret matches at least one."""
    escape_patterns = [
        pattern.pattern.decode() for pattern in (_URL_ESCAPE, _UNICODE_ESCAPE)
    ]
    return [
        *(rule.pattern for rule in rules),
        *escape_patterns,
        _min_base64_pattern(rules),
    ]


def find_secrets(
    text: str, rules: Sequence[Rule] = RULES, allowance: int = DECODING_BUDGET
) -> list[Secret]:
    """Find secrets in a text and in all of its decoded layers."""
    text_bytes = text.encode()
    visited = set()
    bytes_used = Counter()
    findings = {}
    payload_pattern = f"{_BASE64}++(?:{_LINE_BREAK.pattern.decode()}{_BASE64}++)*+"
    base64_regex = re.compile(
        f"(?<!{_BASE64})(?={_min_base64_pattern(rules)}){payload_pattern}".encode()
    )

    def add_finding(secret: Secret) -> None:
        findings[secret[:3]] = min(
            findings.get(secret[:3], secret), secret, key=lambda s: len(s.encodings)
        )

    def within_budget(layer: _Layer) -> bool:
        source_span = layer.in_original(UNDECODED, 0, len(layer.content))
        return bytes_used[source_span.start] <= allowance + _BUDGET_PER_BYTE * (
            source_span.end - source_span.start
        )

    # Each entry iterates over one layer's children. Depth-first traversal keeps one layer per depth in memory.
    worklist = [iter([_Layer(text_bytes)])]
    while worklist:
        if (layer := next(worklist[-1], None)) is None:
            worklist.pop()
            continue
        source_span = layer.in_original(UNDECODED, 0, len(layer.content))
        bytes_used[source_span.start] += len(layer.content) if layer.parent else 0
        if not within_budget(layer):
            add_finding(source_span)
        elif (
            layer_key := (
                source_span.start,
                source_span.end,
                hashlib.blake2b(layer.content).digest(),
            )
        ) not in visited:
            visited.add(layer_key)
            for secret in _scan_layer(layer, rules):
                add_finding(secret)
            worklist.append(_decode_inner_layers(layer, base64_regex, within_budget))

    kinds = [*(rule.kind for rule in rules), UNDECODED]
    return sorted(
        _to_code_point_offsets(text_bytes, list(findings.values())),
        key=lambda s: (s.start, kinds.index(s.kind), s.end),
    )


def _min_base64_pattern(rules: Sequence[Rule]) -> str:
    """Build a regex for enough base64 characters to encode the shortest secret, allowing line wraps and indentation."""
    min_bytes = max(
        min((rule.min_length + rule.context for rule in rules), default=1), 1
    )
    return (
        f"(?:{_BASE64}(?:{_LINE_BREAK.pattern.decode()})?){{{-(-4 * min_bytes // 3)}}}"
    )


def _scan_layer(layer: _Layer, rules: Sequence[Rule]) -> Iterator[Secret]:
    for rule in rules:
        for match in re.finditer(rule.pattern.encode(), layer.content):
            if len(match[match.lastindex or 0]) >= rule.min_length:
                yield layer.in_original(rule.kind, *match.span())


def _to_code_point_offsets(text_bytes: bytes, secrets: list[Secret]) -> list[Secret]:
    if not secrets or text_bytes.isascii():
        return secrets
    code_point_starts = np.flatnonzero(np.frombuffer(text_bytes, np.uint8) >> 6 != 0b10)
    spans = np.searchsorted(
        code_point_starts, [(secret.start, secret.end) for secret in secrets]
    ).tolist()
    return [
        secret._replace(start=start, end=end)
        for secret, (start, end) in zip(secrets, spans, strict=True)
    ]


def _decode_inner_layers(
    layer: _Layer, base64_regex: re.Pattern, within_budget: Callable[[_Layer], bool]
) -> Iterator[_Layer]:
    yield from _unescape_lines(
        layer, "url", _URL_ESCAPE, lambda escape: bytes([int(escape[1:], 16)])
    )
    yield from _unescape_lines(layer, "unicode", _UNICODE_ESCAPE, _unescape_character)
    yield from _decode_base64_payloads(layer, base64_regex)
    yield from _decompress_streams(layer, within_budget)


def _unescape_lines(
    layer: _Layer, encoding: str, escape: re.Pattern, decode: Callable[[bytes], bytes]
) -> Iterator[_Layer]:
    """Decode each line that contains escapes in full, since a secret may be only partially escaped."""
    content, end = layer.content, 0
    while match := escape.search(content, end):
        start = content.rfind(b"\n", 0, match.start()) + 1
        line_break = content.find(b"\n", match.end())
        end = len(content) if line_break < 0 else line_break
        decoded, locate = _substitute_with_offsets(content, start, end, escape, decode)
        if decoded:
            yield _Layer(decoded, encoding, locate, layer)


def _unescape_character(escape: bytes) -> bytes:
    if not escape.isascii():
        return unicodedata.normalize("NFKC", escape.decode()).encode("ascii", "ignore")
    if escape.startswith(rb"\x"):
        return bytes([int(escape[2:], 16)])
    is_decimal = escape.startswith(b"&") and escape[2:3].isdigit()
    return chr(int(escape.strip(rb"\&#uUxX;"), 10 if is_decimal else 16)).encode(
        errors="replace"
    )


def _substitute_with_offsets(
    content: bytes,
    start: int,
    end: int,
    pattern: re.Pattern,
    replace: Callable[[bytes], bytes],
) -> tuple[bytes, _SpanMapper]:
    """Replace all matches in ``content[start:end]``, returning the result and a mapper back to source offsets."""
    result, position = bytearray(), start
    # For each replacement, track its start offset in the result and a (result end, source start, source end) tuple.
    result_starts, edits = [0], [(0, start, start)]
    for match in pattern.finditer(content, start, end):
        result += content[position : match.start()]
        result_starts.append(len(result))
        result += replace(match[0])
        edits.append((len(result), *match.span()))
        position = match.end()

    def to_source_span(offset: int) -> tuple[int, int]:
        result_end, edit_start, edit_end = edits[
            bisect_right(result_starts, offset) - 1
        ]
        delta = offset - result_end
        return (
            (edit_start, edit_end)
            if delta < 0
            else (edit_end + delta, edit_end + delta + 1)
        )

    return bytes(result + content[position:end]), lambda lo, hi: (
        to_source_span(lo)[0],
        to_source_span(hi - 1)[1],
    )


def _decode_base64_payloads(
    layer: _Layer, base64_regex: re.Pattern
) -> Iterator[_Layer]:
    """Decode each match at all four alignments, since a payload may follow a path or word with no delimiter."""
    for match in base64_regex.finditer(layer.content):
        encoded, locate = _substitute_with_offsets(
            layer.content, *match.span(), _LINE_BREAK, lambda _: b""
        )
        for shift in range(4):
            payload = encoded[shift:].translate(_URL_ALPHABET)
            decoded = base64.b64decode(
                (payload[:-1] if len(payload) % 4 == 1 else payload) + b"=="
            )
            yield _Layer(
                decoded, "base64", partial(_locate_in_base64, locate, shift), layer
            )


def _locate_in_base64(
    locate: _SpanMapper, shift: int, start: int, end: int
) -> tuple[int, int]:
    return locate(shift + 4 * start // 3, shift + (4 * end + 2) // 3)


def _decompress_streams(
    layer: _Layer, within_budget: Callable[[_Layer], bool]
) -> Iterator[_Layer]:
    """Decompress each stream until it ends, is corrupt or exceeds the budget. Chunks map to the input read so far."""
    for encoding, (signature, decompressor_factory) in _COMPRESSIONS.items():
        end = 0
        while match := signature.search(layer.content, end):
            end = match.end()
            for decoded, end in _decompress(
                decompressor_factory, layer.content, match.start()
            ):
                yield (
                    chunk := _Layer(
                        decoded,
                        encoding,
                        lambda *_, span=(match.start(), end): span,
                        layer,
                    )
                )
                if not within_budget(chunk):
                    break


def _decompress(
    decompressor_factory: Callable, content: bytes, start: int
) -> Iterator[tuple[bytes, int]]:
    """Yield overlapping chunks of decompressed bytes, each with the input offset reached so far."""
    decompressor = decompressor_factory()
    decoded = bytearray()
    end = start
    is_full = False
    while not decompressor.eof and (is_full or end < len(content)):
        # After a full output chunk, zlib returns its unconsumed input, while the other codecs buffer it internally.
        compressed = (
            getattr(decompressor, "unconsumed_tail", b"")
            if is_full
            else content[end : end + _INPUT_CHUNK_BYTES]
        )
        try:
            decoded += decompressor.decompress(
                compressed, _OUTPUT_CHUNK_BYTES - len(decoded)
            )
        except (zlib.error, lzma.LZMAError, OSError):
            break
        end += (0 if is_full else len(compressed)) - len(decompressor.unused_data)
        if is_full := len(decoded) == _OUTPUT_CHUNK_BYTES:
            yield bytes(decoded), end
            del decoded[:-_OVERLAP_BYTES]
    if decoded:
        yield bytes(decoded), end
