"""Normalise chat data in mixed layouts to canonical turns.

A record's fingerprint is a hash of its nested field paths. Each fingerprint maps to a layout, which
declares the paths of the role and text fields, so a new source only needs a new layout declaration.
"""

import hashlib
import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.llm.execution import with_computed_columns

# Maps source-specific role names to the canonical roles.
ROLE_ALIASES = {
    "human": "user",
    "prompter": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}


@dataclass(frozen=True)
class FixedRoleTurn:
    """A single turn with a fixed role. Its text is the values at ``paths``, joined by blank lines."""

    role: str
    paths: tuple[str, ...]
    is_optional: bool = False

    def required_paths(self) -> set[str]:
        return set() if self.is_optional else {self.paths[0]}

    def read(self, record: dict) -> Iterator[tuple[str, str]]:
        text = "\n\n".join(
            filter(None, (_text_at(record, path) for path in self.paths))
        )
        if text or not self.is_optional:
            yield self.role, text


@dataclass(frozen=True)
class Messages:
    """Turns with a role field, read from the list at ``within`` or, if that is unset, from the record itself."""

    role: str
    text: str
    within: str | None = None
    uses_aliases: bool = True

    def required_paths(self) -> set[str]:
        return {
            f"{self.within}[].{path}" if self.within else path
            for path in (self.role, self.text)
        }

    def read(self, record: dict) -> Iterator[tuple[str, str]]:
        for message in _value_at(record, self.within) if self.within else [record]:
            role = _text_at(message, self.role)
            if self.uses_aliases:
                role = ROLE_ALIASES.get(role.lower(), role.lower())
            yield role, _text_at(message, self.text)


@dataclass(frozen=True)
class Layout:
    """An ordered mapping from record fields to turns. ``numbered_by`` is the path of the first turn's number."""

    name: str
    parts: tuple[FixedRoleTurn | Messages, ...]
    numbered_by: str | None = None

    def required_paths(self) -> set[str]:
        return set().union(*(part.required_paths() for part in self.parts))

    def turns(self, record: dict) -> list[dict]:
        first_turn = _value_at(record, self.numbered_by) if self.numbered_by else 0
        messages = (turn for part in self.parts for turn in part.read(record))
        is_valid_number = type(first_turn) is int and abs(first_turn) < 1 << 62
        return [
            {
                "turn": first_turn + offset if is_valid_number else None,
                "role": role,
                "text": text,
            }
            for offset, (role, text) in enumerate(messages)
        ]


_SYSTEM_TURN = FixedRoleTurn("system", ("system", "system_prompt"), is_optional=True)

LAYOUTS = (
    Layout(
        "turn_rows", (Messages("role", "text", uses_aliases=False),), numbered_by="turn"
    ),
    Layout("messages", (_SYSTEM_TURN, Messages("role", "content", within="messages"))),
    Layout(
        "authored_messages",
        (_SYSTEM_TURN, Messages("author.role", "content.parts", within="messages")),
    ),
    Layout(
        "from_and_value",
        (_SYSTEM_TURN, Messages("from", "value", within="conversations")),
    ),
    Layout(
        "instruction_output",
        (
            _SYSTEM_TURN,
            FixedRoleTurn("user", ("instruction", "input")),
            FixedRoleTurn("assistant", ("output",)),
        ),
    ),
    Layout(
        "context_response",
        (
            _SYSTEM_TURN,
            FixedRoleTurn("user", ("instruction", "context")),
            FixedRoleTurn("assistant", ("response",)),
        ),
    ),
    Layout(
        "prompt_completion",
        (
            _SYSTEM_TURN,
            FixedRoleTurn("user", ("prompt",)),
            FixedRoleTurn("assistant", ("completion",)),
        ),
    ),
    Layout(
        "prompt_response",
        (
            _SYSTEM_TURN,
            FixedRoleTurn("user", ("prompt",)),
            FixedRoleTurn("assistant", ("response",)),
        ),
    ),
    Layout(
        "question_answer",
        (
            _SYSTEM_TURN,
            FixedRoleTurn("user", ("question",)),
            FixedRoleTurn("assistant", ("answer",)),
        ),
    ),
)


def to_json_records(df: DataFrame) -> DataFrame:
    """Return ``conv_id`` and each full row as a JSON ``record``, so tables with different schemas can be unioned."""
    return df.select(
        "conv_id",
        F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("record"),
    )


def detect_layouts(
    records: DataFrame,
    layouts: Sequence[Layout] = LAYOUTS,
    pinned: Mapping[str, Layout] | None = None,
) -> DataFrame:
    """Add or replace ``fingerprint``, ``layout`` and ``turns`` for each JSON ``record``, without a shuffle.

    A fingerprint in ``pinned`` uses that layout. Otherwise, among the layouts whose required paths are
    all present, the first with the fewest null paths is chosen. Extra fields are ignored, and a null role
    or text becomes an empty string. Records that are null, are not JSON objects or match no layout are
    kept, with a null layout and no turns.
    """
    convert = partial(_convert_records, layouts=layouts, pinned=pinned or {})
    schema = "fingerprint string, layout string, turns array<struct<turn: long, role: string, text: string>>"
    return with_computed_columns(records, convert, ["record"], schema)


def explode_turns(df: DataFrame) -> DataFrame:
    """Return one row per turn, with ``conv_id``, ``turn``, ``role`` and ``text``."""
    return df.select("conv_id", F.inline("turns"))


def summarise_layouts(df: DataFrame) -> DataFrame:
    """Count records and turns per fingerprint, with an example id. A null layout marks unconverted records."""
    return df.groupBy("fingerprint", "layout").agg(
        F.count("*").alias("records"),
        F.sum(F.size("turns")).alias("turns"),
        F.min("conv_id").alias("example_id"),
    )


def _convert_records(
    texts: pa.Array, layouts: Sequence[Layout], pinned: Mapping[str, Layout]
) -> dict[str, tuple]:
    layout_cache: dict[str, Layout | None] = dict(pinned)
    rows = []
    for record, paths in map(_parse_record, texts.to_pylist()):
        fingerprint = hashlib.sha256(json.dumps(sorted(paths)).encode()).hexdigest()[
            :16
        ]
        if fingerprint not in layout_cache:
            layout_cache[fingerprint] = _select_layout(paths, layouts)
        layout = layout_cache[fingerprint]
        rows.append(
            (fingerprint, layout.name, layout.turns(record))
            if layout
            else (fingerprint, None, [])
        )
    return dict(
        zip(("fingerprint", "layout", "turns"), zip(*rows, strict=True), strict=True)
    )


def _parse_record(text: str | None) -> tuple[dict, set[tuple[str, bool]]]:
    try:
        record = json.loads(text or "")
        return record, set(_iter_paths(record))
    except (ValueError, RecursionError):
        return {}, set()


def _iter_paths(value: object, path: str = "") -> Iterator[tuple[str, bool]]:
    """Yield every nested field path, such as ``messages[].role``, and whether its value is non-null."""
    if isinstance(value, dict):
        for name, child in value.items():
            # Quote non-identifier names so they cannot be mistaken for a nested path.
            component = name if name.isidentifier() else json.dumps(name)
            child_path = f"{path}.{component}" if path else component
            yield child_path, child is not None
            yield from _iter_paths(child, child_path)
    elif isinstance(value, list):
        for item in value:
            yield from _iter_paths(item, f"{path}[]")


def _select_layout(
    paths: set[tuple[str, bool]], layouts: Sequence[Layout]
) -> Layout | None:
    present = {path for path, _ in paths}
    non_null = {path for path, has_value in paths if has_value}
    candidates = (layout for layout in layouts if layout.required_paths() <= present)
    return min(
        candidates,
        key=lambda layout: len(layout.required_paths() - non_null),
        default=None,
    )


def _value_at(record: object, path: str) -> object:
    return reduce(
        lambda value, name: value.get(name) if isinstance(value, dict) else None,
        path.split("."),
        record,
    )


def _text_at(record: object, path: str) -> str:
    # JSON allows lone surrogates, which cannot be encoded as UTF-8.
    return _as_text(_value_at(record, path)).encode(errors="replace").decode()


def _as_text(value: object) -> str:
    """Convert a value to text: concatenate lists, unwrap ``text`` fields and serialise other non-strings as JSON."""
    if value is None or isinstance(value, str):
        return value or ""
    if isinstance(value, list):
        return "".join(map(_as_text, value))
    if isinstance(value, dict) and "text" in value:
        return _as_text(value["text"])
    return json.dumps(value, ensure_ascii=False)
