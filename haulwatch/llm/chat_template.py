"""A chat template whose output can be parsed back losslessly, regardless of the turns' content.

    <s>[SYS] Be brief. [/SYS][INST] Hello [/INST][REPLY] Hi</s>[ROLE]tool[/ROLE] 42 [/TURN]

Control strings in a text or role name are escaped with a backslash after their first character, and
backslashes are doubled. This prevents text from injecting a turn, and unescaping restores it exactly.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

START = "<s>"
# The prefix and suffix markers for each standard role.
MARKERS = {
    "system": ("[SYS] ", " [/SYS]"),
    "user": ("[INST] ", " [/INST]"),
    "assistant": ("[REPLY] ", "</s>"),
}
# Markers for custom roles: the prefix, the separator between role name and text, and the suffix.
NAMED_MARKERS = ("[ROLE]", "[/ROLE] ", " [/TURN]")
CONTROL_STRINGS = (
    START,
    *(
        marker.strip()
        for markers in (*MARKERS.values(), NAMED_MARKERS)
        for marker in markers
    ),
)

_TO_ESCAPE = re.compile("|".join(map(re.escape, ("\\", *CONTROL_STRINGS))))
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_TURN = re.compile(
    "|".join(
        f"{re.escape(prefix)}(?P<{role}>.*?){re.escape(suffix)}"
        for role, (prefix, suffix) in MARKERS.items()
    )
    + "|{}(?P<name>.*?){}(?P<named>.*?){}".format(*map(re.escape, NAMED_MARKERS)),
    re.DOTALL,
)


class Turn(NamedTuple):
    """A single conversation message and its role."""

    role: str
    text: str


def escape(text: str) -> str:
    """Escape the control strings and backslashes in ``text``."""
    return _TO_ESCAPE.sub(lambda match: f"{match[0][0]}\\{match[0][1:]}", text)


def unescape(text: str) -> str:
    """Restore the original text from the output of ``escape``."""
    return _ESCAPED.sub(r"\1", text)


def render(turns: Sequence[Turn]) -> str:
    """Render the conversation as a single string."""
    segments = [START]
    for role, text in turns:
        prefix, suffix = MARKERS.get(role) or (
            escape(role).join(NAMED_MARKERS[:2]),
            NAMED_MARKERS[2],
        )
        segments += [prefix, escape(text), suffix]
    return "".join(segments)


def parse(formatted: str) -> list[Turn]:
    """Parse a rendered conversation, or a fragment made up of complete turns, into a list of turns."""
    turns = []
    position = len(START) if formatted.startswith(START) else 0
    while position < len(formatted):
        match = _TURN.match(formatted, position)
        if match is None:
            raise ValueError(f"no turn begins at position {position}")
        role = (
            unescape(match["name"]) if match.lastgroup == "named" else match.lastgroup
        )
        turns.append(Turn(role, unescape(match[match.lastgroup])))
        position = match.end()
    return turns
