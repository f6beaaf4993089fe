"""The chat template: turn markers, escaping, and parsing of formatted text.

    [SYS]Be brief.[/SYS][INST]What is this? [IMAGE][/INST]<s>A cat.</s>[ROLE]tool[TEXT]ok[/ROLE]

In text content, backslashes are doubled and control strings are escaped with a backslash after the
first character, as in ``[\\INST]``. Content therefore cannot open or close a turn, and escaping is
always reversible.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

from moodmill.llm.chat.parts import (
    AudioPart,
    DocumentPart,
    ImagePart,
    Part,
    TextPart,
    TokenRates,
)

TURN_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}
# Used for all other roles. The role name goes between the first two markers.
NAMED_TURN_MARKERS = ("[ROLE]", "[TEXT]", "[/ROLE]")
PLACEHOLDERS = {"image": "[IMAGE]", "audio": "[AUDIO]", "document": "[DOCUMENT]"}

_MARKERS = [
    marker
    for markers in (*TURN_MARKERS.values(), NAMED_TURN_MARKERS)
    for marker in markers
]
_MARKER_PATTERN = re.compile(f"({'|'.join(map(re.escape, _MARKERS))})")
_NEEDS_ESCAPE = re.compile(
    "|".join(map(re.escape, ["\\", *_MARKERS, *PLACEHOLDERS.values()]))
)
_ESCAPED = re.compile(r"\\(.)")
_ROLES_BY_MARKERS = {markers: role for role, markers in TURN_MARKERS.items()}


def escape(text: str) -> str:
    """Escape backslashes and control strings in the text."""
    return _NEEDS_ESCAPE.sub(lambda match: f"{match[0][0]}\\{match[0][1:]}", text)


def unescape(text: str) -> str:
    """Reverse ``escape`` to restore the original text."""
    return _ESCAPED.sub(r"\1", text)


class Span(NamedTuple):
    """A range of formatted text in code points, with ``end`` exclusive."""

    start: int
    end: int


class Attachment(NamedTuple):
    """Metadata for the attachment whose placeholder is at offset ``start``."""

    start: int
    type: str
    uri: str | None
    n_tokens: int


@dataclass
class FlatTurn:
    """A formatted turn.

    Its token count is that of the ``plain_texts`` between control strings, plus ``fixed_tokens``:
    one per marker and the expanded token count of each placeholder.
    """

    text: str = ""
    content_spans: list[Span] = field(default_factory=list)
    attachments: list[Attachment] = field(default_factory=list)
    plain_texts: list[str] = field(default_factory=list)
    fixed_tokens: int = 0


class _Flattener:
    """Visitor that writes the text or placeholder for each part of a turn, in order."""

    def __init__(self, rates: TokenRates):
        self.turn = FlatTurn()
        self._rates = rates
        # Buffer adjacent text parts and escape them together, as a control string could span them.
        self._waiting: list[str] = []

    def visit_text(self, part: TextPart) -> None:
        self._waiting.append(part.text)

    def visit_image(self, part: ImagePart) -> None:
        self._attach("image", part.uri, self._rates.of_image(part))

    def visit_audio(self, part: AudioPart) -> None:
        self._attach("audio", part.uri, self._rates.of_audio(part))

    def visit_document(self, part: DocumentPart) -> None:
        self._attach("document", part.uri, self._rates.of_document(part))

    def write_plain(self, text: str) -> Span:
        start, escaped = len(self.turn.text), escape(text)
        self.turn.text += escaped
        self.turn.plain_texts.append(escaped)
        return Span(start, start + len(escaped))

    def write_control(self, control: str, n_tokens: int = 1) -> None:
        if content := "".join(self._waiting):
            self.turn.content_spans.append(self.write_plain(content))
        self._waiting.clear()
        self.turn.text += control
        self.turn.fixed_tokens += n_tokens

    def _attach(self, kind: str, uri: str | None, n_tokens: int) -> None:
        self.write_control(PLACEHOLDERS[kind], n_tokens)
        start = len(self.turn.text) - len(PLACEHOLDERS[kind])
        self.turn.attachments.append(Attachment(start, kind, uri, n_tokens))


def flatten_turn(role: str, parts: Iterable[Part], rates: TokenRates) -> FlatTurn:
    """Format one turn."""
    flattener = _Flattener(rates)
    *role_markers, opening, closing = TURN_MARKERS.get(role, NAMED_TURN_MARKERS)
    if role_markers:
        flattener.write_control(*role_markers)
        flattener.write_plain(role)
    flattener.write_control(opening)
    for part in parts:
        part.accept(flattener)
    flattener.write_control(closing)
    return flattener.turn


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield the role and unescaped text of each turn. Placeholders are left unchanged."""
    prefix, *rest = _MARKER_PATTERN.split(formatted)
    markers, texts, pos = rest[::2], rest[1::2], 0
    while not prefix and pos < len(markers):
        if tuple(markers[pos : pos + 3]) == NAMED_TURN_MARKERS:
            role, pos = unescape(texts[pos]), pos + 1
        elif (role := _ROLES_BY_MARKERS.get(tuple(markers[pos : pos + 2]))) is None:
            raise ValueError(f"{markers[pos]} does not begin a complete turn")
        yield role, unescape(texts[pos])
        prefix, pos = texts[pos + 1], pos + 2
    if prefix:
        raise ValueError(f"text outside any turn: {prefix[:40]!r}")
