"""An instruction-style chat template that escapes control strings to prevent marker injection."""

import re
from collections.abc import Iterator

BEGIN_MARKER = "<s>"
# Opening and closing markers for each standard role.
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANSWER]", "</s>"),
}
# Custom roles are rendered as [ROLE]name[/ROLE]text[/TURN].
NAME_OPEN = "[ROLE]"
NAME_CLOSE = "[/ROLE]"
TURN_CLOSE = "[/TURN]"

CONTROL_STRINGS = (
    BEGIN_MARKER,
    NAME_OPEN,
    NAME_CLOSE,
    TURN_CLOSE,
    *sum(ROLE_MARKERS.values(), ()),
)

_CONTROL_PATTERN = re.compile(f"({'|'.join(map(re.escape, CONTROL_STRINGS))})")
_CONTROL_LOOKAHEAD = "|".join(
    rf"{re.escape(s[0])}(?=\\*{re.escape(s[1:])})" for s in CONTROL_STRINGS
)
_ESCAPE_PATTERN = re.compile(f"({_CONTROL_LOOKAHEAD})")
_UNESCAPE_PATTERN = re.compile(rf"({_CONTROL_LOOKAHEAD})\\")
_ROLE_BY_MARKER = {opening: role for role, (opening, _) in ROLE_MARKERS.items()}


def escape(text: str) -> str:
    """Insert a backslash after each control string's opening bracket, even if already escaped."""
    return _ESCAPE_PATTERN.sub(r"\1\\", text)


def unescape(text: str) -> str:
    return _UNESCAPE_PATTERN.sub(r"\1", text)


def render_turn(role: str, text: str) -> tuple[str, str, str]:
    """Return a turn's opening marker, escaped text and closing marker."""
    opening, closing = ROLE_MARKERS.get(role) or (
        NAME_OPEN + escape(role) + NAME_CLOSE,
        TURN_CLOSE,
    )
    return opening, escape(text), closing


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Parse rendered text back into (role, text) pairs."""
    segments = _CONTROL_PATTERN.split(formatted)
    for i in range(1, len(segments), 2):
        if segments[i] in _ROLE_BY_MARKER:
            yield _ROLE_BY_MARKER[segments[i]], unescape(segments[i + 1])
        elif segments[i] == NAME_CLOSE:
            yield unescape(segments[i - 1]), unescape(segments[i + 1])
