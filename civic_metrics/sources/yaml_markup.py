"""Executor-side helpers for YAML lists: find split points between items, and parse whole documents or splits."""

from __future__ import annotations

import pickle
import re
import sys
from collections.abc import Mapping
from typing import Any

from pyspark import cloudpickle
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from civic_metrics.sources.stretches import CONTENT, make_scan_result

try:
    import yaml
except ImportError:
    yaml = None

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Unquoted scalars that YAML reads as null.
NULL_SCALARS = frozenset({"", "~", "null", "Null", "NULL"})

# Maps YAML's NaN and infinity literals (lowercased) to their Spark equivalents.
SPECIAL_DOUBLES = {
    ".nan": "NaN",
    ".inf": "Infinity",
    "+.inf": "Infinity",
    "-.inf": "-Infinity",
}

# Parse status of a split: parsed, waiting for anchors from earlier splits, cut off mid-item, or malformed.
PARSED = "parsed"
WAITING = "waiting"
UNFINISHED = "unfinished"
MALFORMED = "malformed"

FLOW_SEPARATOR = ","

# Item appended to a split. It parses as the last list item if and only if the split ends on an item boundary.
_SENTINEL = "end-of-part"

_LIST_START = re.compile(
    r"\ufeff?(?:(?:%[^\n]*|(?:---)?[ \t\r]*(?:#[^\n]*)?)\n)*(?:(?:---)?\s*(?P<flow>\[)|(?P<dash> *-[ \r\n]))"
)

# A block of a flow-style list can start in plain content, double quotes, single quotes or a comment.
# Each of these scanner states has an opening delimiter, if any, and a pattern for the rest of its token.
_OPENERS = (None, b'"', b"'", b"#")
_TOKEN_TAIL_PATTERNS = [
    re.compile(tail, re.DOTALL)
    for tail in (b"", rb'[^"\\]*(?:\\.[^"\\]*)*"', rb"[^']*'", rb"[^\r\n]*[\r\n]")
]
_FLOW_TOKEN = re.compile(
    rb"(?P<open>[\[{])|(?P<close>[\]}])|(?P<comma>,)|"
    + b"|".join(
        opener + tail.pattern
        for opener, tail in zip(_OPENERS[1:], _TOKEN_TAIL_PATTERNS[1:])
    )
    + rb"""|(?P<unfinished>["'#])|[&*!][^\s,\[\]{}]*|[^\s:?](?:[^,\[\]{}:#]+|:(?=[^\s,\[\]{}])|(?<!\s)#)*""",
    re.DOTALL,
)


def detect_item_separator(head: bytes) -> str:
    """Return the item separator of the list that starts with `head`: a comma, or a dash with its indentation."""
    match = _LIST_START.match(head.decode(errors="replace"))
    return (
        FLOW_SEPARATOR
        if match and match["flow"]
        else "\n" + (match["dash"] if match else "- ")
    )


def scan_flow_block(data: bytes) -> list[dict]:
    """Scan a block of a flow-style list once per possible start state, tracking brackets, quotes and comments."""

    def scan_from_state(state: int) -> dict:
        if not (tail := _TOKEN_TAIL_PATTERNS[state].match(data)):
            return make_scan_result(state)
        depth, offsets = 0, {}
        for token in _FLOW_TOKEN.finditer(data, tail.end()):
            if token.lastgroup == "unfinished":
                return make_scan_result(_OPENERS.index(token[0]), depth, offsets)
            if token.lastgroup == "comma":
                offsets.setdefault(depth, token.start())
            elif token.lastgroup:
                depth += 1 if token.lastgroup == "open" else -1
        return make_scan_result(CONTENT, depth, offsets)

    return list(map(scan_from_state, range(len(_TOKEN_TAIL_PATTERNS))))


def parse_list(
    document: str | None, list_type: ArrayType, root: str | None
) -> list | None:
    """Parse a document's top-level list, or the list under the key `root`. Return None if it is missing or malformed."""
    loader = _Loader({})
    try:
        parsed = loader.load(document or "")
    except yaml.YAMLError:
        return None
    if root:
        parsed = parsed.get(root) if isinstance(parsed, dict) else None
    return None if loader.needs else _typed(parsed, list_type)


def parse_part(
    data: bytes,
    separator: str | None,
    is_last: bool,
    known: list | None,
    list_type: ArrayType,
    shares: bool,
) -> dict:
    """Parse one split of a list and return its `status` and `records`.

    The split must begin at the start of the file or at a `separator`. `known` holds the anchors from earlier splits;
    while it is None, unresolved anchor names are returned in `needs`. If `shares` is set, `defined` holds the pickled
    values of this split's anchors, with None for those that depend on an unresolved anchor.
    """
    try:
        text = data.decode()
    except UnicodeDecodeError:
        return {"status": MALFORMED}
    if separator == FLOW_SEPARATOR and text.startswith(separator):
        text = "[" + text[1:]
    suffix = (
        ""
        if is_last
        else separator
        + (
            f"{_SENTINEL}]"
            if separator == FLOW_SEPARATOR
            else _indent_sentinel(separator)
        )
    )
    loader = _Loader({name: pickle.loads(value) for name, value in known or ()})
    try:
        items = loader.load(text + suffix)
    except yaml.YAMLError as error:
        mark = getattr(error, "problem_mark", None)
        return {
            "status": (
                UNFINISHED
                if mark and not is_last and mark.index >= len(text) - 1
                else MALFORMED
            )
        }
    if not isinstance(items, list) or (loader.needs and known is not None):
        return {"status": MALFORMED}
    if not is_last and items[-1:] != [_SENTINEL]:
        return {"status": UNFINISHED}
    try:
        defined_anchors = loader.pickled_anchors() if shares and not is_last else []
    except RecursionError:
        # The value is nested too deeply to pickle, so this split must be parsed together with the later ones.
        return {"status": UNFINISHED}
    if loader.needs:
        return {
            "status": WAITING,
            "needs": sorted(loader.needs),
            "defined": defined_anchors,
        }
    return {
        "status": PARSED,
        "records": _typed(items if is_last else items[:-1], list_type),
        "defined": defined_anchors,
    }


def _indent_sentinel(separator: str) -> str:
    """Indent the sentinel so that it parses as a list item even if the dash is followed by a line break."""
    return " " * len(separator) + _SENTINEL


class _Loader:
    """Single-document YAML loader with an explicit stack, since PyYAML's recursive composer can overflow the call stack."""

    def __init__(self, known: Mapping[str, Any]) -> None:
        self.known = known
        self.anchors = {}
        self.needs = set()
        self.incomplete = set()

    def load(self, document: str) -> Any:
        stack, items, unresolved_count = [], [], 0
        for event in iter(
            getattr(yaml, "CBaseLoader", yaml.BaseLoader)(document).get_event, None
        ):
            unresolved_before = unresolved_count
            if isinstance(event, yaml.ScalarEvent):
                anchor = event.anchor
                value = (
                    event.value
                    if event.style or event.value not in NULL_SCALARS
                    else None
                )
            elif isinstance(event, yaml.CollectionStartEvent):
                stack.append((event.anchor, items, unresolved_count))
                self.anchors[event.anchor], items = None, []
                continue
            elif isinstance(event, yaml.CollectionEndEvent):
                value = (
                    _build_mapping(items)
                    if isinstance(event, yaml.MappingEndEvent)
                    else items
                )
                anchor, items, unresolved_before = stack.pop()
            elif isinstance(event, yaml.AliasEvent):
                if event.anchor not in self.anchors and event.anchor not in self.known:
                    self.needs.add(event.anchor)
                    self.incomplete.add(event.anchor)
                unresolved_count += event.anchor in self.incomplete
                anchor = None
                value = self.anchors.get(event.anchor, self.known.get(event.anchor))
            else:
                continue
            if anchor:
                self.anchors[anchor] = value
                (
                    self.incomplete.add
                    if unresolved_count > unresolved_before
                    else self.incomplete.discard
                )(anchor)
            items.append(value)
        return items[0] if len(items) == 1 else None

    def pickled_anchors(self) -> list[tuple[str, bytes | None]]:
        named_anchors = [(name, value) for name, value in self.anchors.items() if name]
        return [
            (name, None if name in self.incomplete else pickle.dumps(value))
            for name, value in named_anchors
        ]


def _build_mapping(items: list) -> dict:
    mapping = {
        key: value
        for key, value in zip(items[::2], items[1::2])
        if isinstance(key, str)
    }
    merge_sources = mapping.pop("<<", [])
    for defaults in (
        merge_sources if isinstance(merge_sources, list) else [merge_sources]
    ):
        mapping = defaults | mapping if isinstance(defaults, dict) else mapping
    return mapping


def _typed(value: Any, data_type: DataType) -> Any:
    """Conform `value` to the structure of `data_type`, keeping scalars as strings."""
    if isinstance(data_type, StructType):
        is_nonempty_dict = value and isinstance(value, dict)
        return (
            {f.name: _typed(value.get(f.name), f.dataType) for f in data_type.fields}
            if is_nonempty_dict
            else None
        )
    if isinstance(data_type, ArrayType):
        return (
            [_typed(item, data_type.elementType) for item in value]
            if isinstance(value, list)
            else None
        )
    if not isinstance(value, str):
        return None
    return (
        value
        if isinstance(data_type, StringType)
        else SPECIAL_DOUBLES.get(value.lower(), value)
    )
