"""Chat template: typed content parts, a visitor that renders them, and a parser for its output.

Each turn is wrapped in its role's start and end markers, with attachments as inline placeholders.
Text is escaped by doubling backslashes and inserting one after the first character of each control
string. This is reversible and prevents text from injecting turn markers or attachment placeholders.
"""

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from math import ceil

# Control strings. Roles not in MARKERS are rendered as ROLE_START role ROLE_TEXT content ROLE_END.
MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}
ROLE_START = "[ROLE]"
ROLE_TEXT = "[SAYS]"
ROLE_END = "[/ROLE]"
PLACEHOLDERS = {"image": "<|image|>", "audio": "<|audio|>", "document": "<|document|>"}

_TURN_MARKERS = [
    *(marker for pair in MARKERS.values() for marker in pair),
    ROLE_START,
    ROLE_END,
]
CONTROL_STRINGS = [*_TURN_MARKERS, ROLE_TEXT, *PLACEHOLDERS.values()]

_CONTROL_PATTERN = re.compile("|".join(map(re.escape, CONTROL_STRINGS)))
_TURN_MARKER_PATTERN = re.compile(f"({'|'.join(map(re.escape, _TURN_MARKERS))})")
_ROLE_BY_MARKER = {start: role for role, (start, _) in MARKERS.items()}


def escape(text: str) -> str:
    """Escape backslashes and control strings in the text."""
    return _CONTROL_PATTERN.sub(
        lambda match: f"{match[0][0]}\\{match[0][1:]}", text.replace("\\", "\\\\")
    )


def unescape(text: str) -> str:
    """Reverse `escape`, restoring the original text."""
    return re.sub(r"\\(.)", r"\1", text)


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Parse formatted output into `(role, text)` pairs. Attachments remain as placeholders."""
    fields = _TURN_MARKER_PATTERN.split(formatted)
    for start_marker, content in zip(fields[1::4], fields[2::4]):
        if start_marker == ROLE_START:
            role, _, content = content.partition(ROLE_TEXT)
            yield unescape(role), unescape(content)
        else:
            yield _ROLE_BY_MARKER[start_marker], unescape(content)


@dataclass(frozen=True)
class TextPart:
    text: str

    def accept(self, visitor: "Flattener") -> None:
        visitor.visit_text(self)


@dataclass(frozen=True)
class ImagePart:
    uri: str | None
    width: int | None
    height: int | None

    def accept(self, visitor: "Flattener") -> None:
        visitor.visit_image(self)


@dataclass(frozen=True)
class AudioPart:
    uri: str | None
    seconds: float | None

    def accept(self, visitor: "Flattener") -> None:
        visitor.visit_audio(self)


@dataclass(frozen=True)
class DocumentPart:
    uri: str | None
    pages: int | None

    def accept(self, visitor: "Flattener") -> None:
        visitor.visit_document(self)


Part = TextPart | ImagePart | AudioPart | DocumentPart


def typed_part(fields: Mapping) -> Part:
    """Convert a struct to a typed part. Unknown types with a `uri` are treated as documents."""
    part_type = fields.get("type")
    uri = fields.get("uri")
    if part_type == "image":
        return ImagePart(uri, fields.get("width"), fields.get("height"))
    if part_type == "audio":
        return AudioPart(uri, fields.get("seconds"))
    if part_type == "document" or (part_type != "text" and uri is not None):
        return DocumentPart(uri, fields.get("pages"))
    return TextPart(fields.get("text") or "")


@dataclass(frozen=True)
class TokenCosts:
    """Encoder settings that determine how many tokens an attachment expands to."""

    image_patch_pixels: int = 28
    audio_tokens_per_second: int = 25
    document_tokens_per_page: int = 256


@dataclass
class Flattener:
    """Visitor that renders the parts of successive turns into a single string.

    Positions are in code points. Missing or invalid attachment sizes default to 1.
    """

    costs: TokenCosts
    count_tokens: Callable[[str], int] | None = None
    n_turns: int = 0
    length: int = 0
    loss_spans: list[dict] = field(default_factory=list)
    attachments: list[dict] = field(default_factory=list)
    _output: list[str] = field(default_factory=list)
    _pending_text: list[str] = field(default_factory=list)
    _plain_tokens: int = 0
    _is_learned: bool = False

    def add_turn(self, role: str, parts: Iterable[Part]) -> None:
        """Append one turn. Only assistant text is included in the loss spans."""
        start, end = MARKERS.get(role) or (
            f"{ROLE_START}{escape(role)}{ROLE_TEXT}",
            ROLE_END,
        )
        self._is_learned = role == "assistant"
        self._write(start)
        for part in parts:
            part.accept(self)
        self._write_text()
        self._write(end)
        self.n_turns += 1
        if self.count_tokens:
            self._plain_tokens += (
                2 if role in MARKERS else 3 + self.count_tokens(escape(role))
            )

    def visit_text(self, part: TextPart) -> None:
        # Buffer adjacent text parts and escape them together, as a control string could span them.
        self._pending_text.append(part.text)

    def visit_image(self, part: ImagePart) -> None:
        patch_cols, patch_rows = (
            ceil(_sanitize_size(pixels) / self.costs.image_patch_pixels)
            for pixels in (part.width, part.height)
        )
        self._attach("image", part.uri, patch_cols * patch_rows)

    def visit_audio(self, part: AudioPart) -> None:
        self._attach(
            "audio",
            part.uri,
            _sanitize_size(part.seconds) * self.costs.audio_tokens_per_second,
        )

    def visit_document(self, part: DocumentPart) -> None:
        tokens = _sanitize_size(part.pages) * self.costs.document_tokens_per_page
        self._attach("document", part.uri, tokens)

    def result(self) -> dict:
        """Return the formatted text and its metadata, keyed by column name."""
        attachment_tokens = sum(attachment["tokens"] for attachment in self.attachments)
        return {
            "n_turns": self.n_turns,
            "formatted": "".join(self._output),
            "loss_spans": self.loss_spans,
            "attachments": self.attachments,
            "attachment_tokens": attachment_tokens,
            "n_tokens": (
                self._plain_tokens + attachment_tokens if self.count_tokens else None
            ),
        }

    def _attach(self, part_type: str, uri: str | None, tokens: float) -> None:
        self._write_text()
        attachment = {
            "type": part_type,
            "uri": uri,
            "position": self.length,
            "tokens": ceil(tokens),
        }
        self.attachments.append(attachment)
        self._write(PLACEHOLDERS[part_type])

    def _write_text(self) -> None:
        text = escape("".join(self._pending_text))
        self._pending_text.clear()
        if text and self._is_learned:
            self.loss_spans.append(
                {"start": self.length, "end": self.length + len(text)}
            )
        if text and self.count_tokens:
            self._plain_tokens += self.count_tokens(text)
        self._write(text)

    def _write(self, text: str) -> None:
        self._output.append(text)
        self.length += len(text)


def _sanitize_size(value: float | None) -> float:
    return value if value is not None and 0 < value < 1e9 else 1
