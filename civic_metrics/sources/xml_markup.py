"""Executor-side helpers for finding row boundaries in XML blocks and parsing complete rows."""

from __future__ import annotations

import codecs
import re
import sys
from xml.etree import ElementTree

from pyspark import cloudpickle

from civic_metrics.sources.stretches import CONTENT, LOST, make_scan_result

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A block starts at a "<", which is markup in content but literal text in a comment, CDATA or processing instruction.
OPENERS = (None, "<!--", "<![CDATA[", "<?")
CLOSERS = ("", "-->", "]]>", "?>")

# Encodings that use multiple bytes even for ASCII characters, so they can be detected from a document's first bytes.
WIDE_ENCODINGS = ("utf-32-le", "utf-32-be", "utf-16-le", "utf-16-be")

_ENCODING_DECLARATION = re.compile(
    rb"""<\?xml\s[^>]*?\bencoding\s*=\s*["']([A-Za-z][\w.-]*)"""
)
_ATTRIBUTES = r"""[^<>"'\[]*(?:(?:"[^"]*"|'[^']*')[^<>"'\[]*)*"""
_MARKUP = re.compile(
    r"<!--.*?-->|<!\[CDATA\[.*?]]>|<\?.*?\?>|<![A-Z]" + _ATTRIBUTES + r"[>\[]"
    r"|(?P<end></[^<>]*>)|(?P<start><[^!?/<]"
    + _ATTRIBUTES
    + r">)|(?P<unfinished><!--|<!\[CDATA\[|<\?|<)",
    re.DOTALL,
)
_LAST_TAG_NAME = re.compile(r"<([^\s<>/]+)[^<]*\Z")


def detect_encoding(head: bytes) -> str:
    """Detect the encoding from a document's first bytes or XML declaration, defaulting to UTF-8."""
    for encoding in WIDE_ENCODINGS:
        if head.startswith(
            ("\N{BYTE ORDER MARK}".encode(encoding), "<".encode(encoding))
        ):
            return encoding
    declaration = _ENCODING_DECLARATION.match(head.removeprefix(codecs.BOM_UTF8))
    return declaration[1].decode() if declaration else "utf-8"


def tag_opener(encoding: str) -> str:
    """Return "<" encoded in `encoding`, as a string with one character per byte."""
    return "<".encode(encoding).decode("ascii") if encoding in WIDE_ENCODINGS else "<"


def scan_block(data: bytes, encoding: str = "utf-8") -> list[dict]:
    """Decode a block and scan its markup from every initial state. Returned offsets are byte offsets into `data`.

    Decode first because a byte such as "]" can be part of a multibyte character in Shift_JIS. If a block ends
    mid-character, the rest of the document is not split.
    """
    try:
        decoder = codecs.getincrementaldecoder(encoding)()
        initial_decoder_state = decoder.getstate()
        text = decoder.decode(data)
        if decoder.getstate() == initial_decoder_state and len(
            text.encode(encoding)
        ) == len(data):
            return [
                _scan_markup(text, state, encoding) for state in range(len(CLOSERS))
            ]
    except (LookupError, ValueError):
        pass
    return [make_scan_result(LOST)] * len(CLOSERS)


def _scan_markup(text: str, state: int, encoding: str) -> dict:
    depth = 0
    tag_ends = {}
    closer_index = text.find(CLOSERS[state])
    if closer_index >= 0:
        matches = _MARKUP.finditer(text, closer_index + len(CLOSERS[state]))
        state = CONTENT
        for match in matches:
            if match.lastgroup == "unfinished":
                state = OPENERS.index(match[0]) if match[0] in OPENERS else LOST
                break
            if match.lastgroup:
                depth += -1 if match.lastgroup == "end" else not match[0].endswith("/>")
                tag_ends.setdefault(depth, match.end())
    offsets = {
        level: len(text[:end].encode(encoding))
        for level, end in tag_ends.items()
        if level <= 1
    }
    return make_scan_result(state, depth, offsets)


def parse_rows(head: bytes, stretch: bytes, is_last: bool) -> dict:
    """Parse the segment `stretch` into `rows` or an `error`. `head` is the document up to the first split offset."""
    try:
        encoding = detect_encoding(head or stretch)
        header = head.decode(encoding)
        root_match = _LAST_TAG_NAME.search(header)
        closing_tag = f"</{root_match[1]}>" if root_match and not is_last else ""
        # The parser ignores the declared encoding for decoded text, so it does not need to support that encoding.
        rows = list(
            ElementTree.fromstring(header + stretch.decode(encoding) + closing_tag)
        )
        for row in rows:
            row.tail = None
        # XML parsing preserves a carriage return only if it is escaped as a character reference.
        serialized_rows = [
            ElementTree.tostring(row, "unicode").replace("\r", "&#13;") for row in rows
        ]
    except UnicodeDecodeError as error:
        return {"rows": [], "error": f"not valid {error.encoding}"}
    except (ElementTree.ParseError, LookupError, ValueError, RecursionError) as error:
        # Drop the line and column numbers, which are relative to the segment rather than the document.
        return {"rows": [], "error": str(error).partition(": line")[0]}
    return {
        "rows": [
            {"row_tag": row.tag, "row_xml": text}
            for row, text in zip(rows, serialized_rows)
        ],
        "error": None,
    }
