"""The typed parts of a chat message, and a visitor that flattens them."""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import array, ceil, coalesce, lit, struct, when

from milepost.functions import ColumnOrName, as_column

ATTACHMENT_KINDS = ("image", "audio", "document")

_PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}
_RUN_FIELDS = {
    "kind": "string",
    "text": "string",
    "uri": "string",
    "n_tokens": "bigint",
}

PART_SCHEMA = (
    f"struct<{', '.join(f'{name} {dtype}' for name, dtype in _PART_FIELDS.items())}>"
)


def make_text_parts(text: ColumnOrName) -> Column:
    """Build the parts array for a text-only message."""
    return array(_make_struct(_PART_FIELDS, type=lit("text"), text=as_column(text)))


def run(kind: str, **fields: Column) -> Column:
    """Build a span of formatted output with ``kind`` and ``text``, plus ``uri`` and ``n_tokens`` for attachments."""
    return _make_struct(_RUN_FIELDS, kind=lit(kind), **fields)


def special_token(name: str) -> str:
    """Return the special token with the given name."""
    return f"<|{name}|>"


class PartVisitor(ABC):
    """Visitor that builds a Spark expression over a `PART_SCHEMA` struct, with one method per part type."""

    def visit(self, part: Column) -> Column:
        """Dispatch on the part type. Treat an unknown or null type as a document if it has a uri, otherwise as text."""
        kind = part["type"]
        return (
            when(kind == "image", self.image(part))
            .when(kind == "audio", self.audio(part))
            .when(
                (kind == "document")
                | (part["uri"].isNotNull() & ~kind.eqNullSafe("text")),
                self.document(part),
            )
            .otherwise(self.text(part))
        )

    @abstractmethod
    def text(self, part: Column) -> Column:
        """Visit a text part, which has a ``text`` field."""

    @abstractmethod
    def image(self, part: Column) -> Column:
        """Visit an image part, which has a ``uri``, and a ``width`` and ``height`` in pixels."""

    @abstractmethod
    def audio(self, part: Column) -> Column:
        """Visit an audio part, which has a ``uri`` and a duration in ``seconds``."""

    @abstractmethod
    def document(self, part: Column) -> Column:
        """Visit a document part, which has a ``uri`` and a number of ``pages``."""


@dataclass(frozen=True)
class PartFlattener(PartVisitor):
    """Convert a part to a `run`. Text is unchanged; an attachment becomes a placeholder with its expanded token count.

    An attachment whose size is null, zero or negative counts as one patch, second or page.
    """

    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 256

    def text(self, part: Column) -> Column:
        return run("text", text=coalesce(part["text"], lit("")))

    def image(self, part: Column) -> Column:
        patches_x, patches_y = (
            ceil(_positive_or_one(part[dim]) / self.patch_pixels)
            for dim in ("width", "height")
        )
        return _make_placeholder("image", part, patches_x * patches_y)

    def audio(self, part: Column) -> Column:
        return _make_placeholder(
            "audio",
            part,
            ceil(_positive_or_one(part["seconds"]) * self.tokens_per_second),
        )

    def document(self, part: Column) -> Column:
        return _make_placeholder(
            "document", part, _positive_or_one(part["pages"]) * self.tokens_per_page
        )


def _make_placeholder(kind: str, part: Column, n_tokens: Column) -> Column:
    return run(kind, text=lit(special_token(kind)), uri=part["uri"], n_tokens=n_tokens)


def _positive_or_one(size: Column) -> Column:
    return when((size > 0) & (size < float("inf")), size).otherwise(1.0)


def _make_struct(field_types: dict[str, str], **values: Column) -> Column:
    return struct(
        *(
            values.get(name, lit(None)).cast(dtype).alias(name)
            for name, dtype in field_types.items()
        )
    )
