"""Typed content parts of a chat turn, and their token counts after expansion by a model."""

import math
from dataclasses import dataclass
from typing import Protocol

PARTS_TYPE = (
    "array<struct<type: string, text: string, uri: string, "
    "width: int, height: int, seconds: double, pages: int>>"
)


class PartVisitor(Protocol):
    """Visitor interface with one method per part type."""

    def visit_text(self, part: "TextPart") -> None: ...

    def visit_image(self, part: "ImagePart") -> None: ...

    def visit_audio(self, part: "AudioPart") -> None: ...

    def visit_document(self, part: "DocumentPart") -> None: ...


@dataclass(frozen=True)
class TextPart:
    """Plain text content."""

    text: str

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_text(self)


@dataclass(frozen=True)
class ImagePart:
    """An image attachment, with its dimensions in pixels."""

    uri: str | None
    width: int | None
    height: int | None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_image(self)


@dataclass(frozen=True)
class AudioPart:
    """An audio attachment."""

    uri: str | None
    seconds: float | None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_audio(self)


@dataclass(frozen=True)
class DocumentPart:
    """A document attachment that the model processes page by page."""

    uri: str | None
    pages: int | None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_document(self)


Part = TextPart | ImagePart | AudioPart | DocumentPart


def typed_part(fields: dict) -> Part:
    """Convert a ``PARTS_TYPE`` element to a ``Part``. Unknown types fall back to ``TextPart``."""
    match fields["type"]:
        case "image":
            return ImagePart(fields["uri"], fields["width"], fields["height"])
        case "audio":
            return AudioPart(fields["uri"], fields["seconds"])
        case "document":
            return DocumentPart(fields["uri"], fields["pages"])
    return TextPart(fields["text"] or "")


def _or_default(value: float | None, default: float) -> float:
    return value if value is not None and 0 < value < 2**31 else default


@dataclass(frozen=True)
class TokenRates:
    """Rates for counting the tokens that a model's encoders produce for an attachment.

    Missing or invalid sizes fall back to ``default_side``, ``default_seconds`` or one page.
    """

    patch_pixels: int = 28
    default_side: int = 448
    tokens_per_second: int = 25
    default_seconds: float = 30
    tokens_per_page: int = 256

    def of_image(self, image: ImagePart) -> int:
        """Count one token per image patch, including partial patches."""
        sides = (
            _or_default(side, self.default_side) for side in (image.width, image.height)
        )
        return math.prod(math.ceil(side / self.patch_pixels) for side in sides)

    def of_audio(self, audio: AudioPart) -> int:
        """Count tokens in proportion to the duration, rounding up."""
        return math.ceil(
            _or_default(audio.seconds, self.default_seconds) * self.tokens_per_second
        )

    def of_document(self, document: DocumentPart) -> int:
        """Count a fixed number of tokens per page."""
        return _or_default(document.pages, 1) * self.tokens_per_page
