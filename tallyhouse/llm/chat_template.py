"""Column expressions for a chat template that round-trips losslessly.

    <s>[SYS]Be brief.[/SYS][INST]Hello[/INST][REPLY]Hi</s>[ROLE]tool[/ROLE]42[/TURN]

A control string inside a text or role is escaped by inserting a backslash after its first character. If it
already has backslashes there, one more is added. All other text is unchanged.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    split,
    struct,
    transform,
    when,
)

BOS_TOKEN = "<s>"
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
ROLE_START = "[ROLE]"
ROLE_END = "[/ROLE]"
TURN_END = "[/TURN]"

_OPENING_MARKERS = [opener for opener, _ in ROLE_MARKERS.values()]
_CLOSING_MARKERS = [*(closer for _, closer in ROLE_MARKERS.values()), TURN_END]
CONTROL_STRINGS = (
    BOS_TOKEN,
    *_OPENING_MARKERS,
    ROLE_START,
    ROLE_END,
    *_CLOSING_MARKERS,
)


def _control_pattern(backslash_pattern: str) -> str:
    """Build a regex matching a control string's first character when followed by ``backslash_pattern`` and the rest."""
    return "|".join(
        f"{re.escape(marker[0])}(?={backslash_pattern}{re.escape(marker[1:])})"
        for marker in CONTROL_STRINGS
    )


def escape(text: Column) -> Column:
    """Escape the control strings in ``text``."""
    return regexp_replace(
        text, r"(?=[<\[])(" + _control_pattern(r"\\*+") + ")", r"$1\\"
    )


def unescape(text: Column) -> Column:
    """Undo `escape`."""
    return regexp_replace(
        text, r"(?=[<\[])(" + _control_pattern(r"\\++") + r")\\", "$1"
    )


def opening_marker(role: Column) -> Column:
    """Return the marker that opens a turn. Custom roles are wrapped in `ROLE_START` and `ROLE_END`."""
    known_role_cases = (
        when(role == name, markers[0]) for name, markers in ROLE_MARKERS.items()
    )
    return coalesce(
        *known_role_cases, concat(lit(ROLE_START), escape(role), lit(ROLE_END))
    )


def closing_marker(role: Column) -> Column:
    """Return the marker that closes a turn."""
    return coalesce(
        *(when(role == name, markers[1]) for name, markers in ROLE_MARKERS.items()),
        lit(TURN_END),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of structs with ``role`` and ``text``."""
    custom_role_pattern = f"{re.escape(ROLE_START)}(.*?){re.escape(ROLE_END)}"
    opener_pattern = (
        r"(?s)\A(?:"
        + "|".join([*map(re.escape, _OPENING_MARKERS), custom_role_pattern])
        + ")"
    )

    def parse_turn(turn: Column) -> Column:
        known_role_cases = (
            when(turn.startswith(markers[0]), name)
            for name, markers in ROLE_MARKERS.items()
        )
        role = coalesce(
            *known_role_cases, unescape(regexp_extract(turn, opener_pattern, 1))
        )
        return struct(
            role.alias("role"),
            unescape(regexp_replace(turn, opener_pattern, "")).alias("text"),
        )

    turns = split(formatted, "|".join(map(re.escape, [BOS_TOKEN, *_CLOSING_MARKERS])))
    return transform(array_remove(turns, ""), parse_turn)


def extract_masked_texts(formatted: Column, spans: Column) -> Column:
    """Extract the unescaped text covered by each span of a loss mask."""
    return transform(
        spans,
        lambda span: unescape(
            formatted.substr(span["start"] + 1, span["end"] - span["start"])
        ),
    )
