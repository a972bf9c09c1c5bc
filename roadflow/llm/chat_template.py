"""Chat template for delimiting conversation turns in training text."""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    lit,
    regexp_replace,
    replace,
    split,
    struct,
    substr,
    substring_index,
    transform,
)

_ESCAPE_CHAR = "\\"


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as ``role_start``, its role, ``role_end``, its text and ``turn_end``.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first
    character of any delimiter or ``reserved`` string. Escaping is reversible and prevents text
    from being parsed as a separate turn.
    """

    role_start: str = "[INST]"
    role_end: str = "[/INST]"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "<|endoftext|>")

    def __post_init__(self):
        first_chars = {control[:1] for control in self.controls}
        for control in self.controls:
            if (
                len(control) < 2
                or _ESCAPE_CHAR in control
                or first_chars & set(control[1:])
            ):
                raise ValueError(
                    f"{control!r} is too short or can overlap another control string"
                )
        if len(set(self.controls)) < len(self.controls):
            raise ValueError("The control strings must differ")

    @property
    def controls(self) -> tuple[str, ...]:
        return self.role_start, self.role_end, self.turn_end, *self.reserved

    def escape(self, text: Column) -> Column:
        text = replace(text, lit(_ESCAPE_CHAR), lit(_ESCAPE_CHAR * 2))
        for control in self.controls:
            text = replace(
                text, lit(control), lit(control[0] + _ESCAPE_CHAR + control[1:])
            )
        return text

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def header(self, role: Column) -> Column:
        """Return the role header that precedes a turn's text."""
        return concat(lit(self.role_start), self.escape(role), lit(self.role_end))

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of ``(role, text)`` structs."""

        def parse_turn(raw_turn: Column) -> Column:
            header = substring_index(raw_turn, self.role_end, 1)
            role = substr(header, lit(len(self.role_start) + 1))
            text = substring_index(raw_turn, self.role_end, -1)
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return transform(
            array_remove(split(formatted, re.escape(self.turn_end)), ""), parse_turn
        )
