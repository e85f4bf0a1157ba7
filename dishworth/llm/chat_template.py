"""Chat templates that define role transitions, turn delimiters and loss masking."""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import product

START = "<start>"
ESCAPE = "\\"


@dataclass(frozen=True)
class Role:
    """The delimiters around a role's text, and whether that text is included in the loss."""

    opening: str
    closing: str
    is_learned: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """A finite-state machine over roles, with the delimiters used to format each turn.

    The state is START or the previous turn's role. `transitions` lists the roles allowed in each
    state, and a conversation is complete if it ends in one of `final_states`. A turn with an
    unknown role is rendered as its role name followed by its text, delimited by `other_marks`.

    Every delimiter starts with a control token from `controls`. To prevent delimiter injection,
    backslashes in text are doubled and control tokens get a backslash after their first character.
    """

    beginning: str
    roles: Mapping[str, Role]
    other_marks: tuple[str, str, str]
    controls: tuple[str, ...]
    transitions: Mapping[str, tuple[str, ...]]
    final_states: tuple[str, ...]
    learns_closing: bool = False

    def __post_init__(self) -> None:
        openings = [role.opening for role in self.roles.values()] + [
            self.other_marks[0]
        ]
        delimiters = [
            *openings,
            *(role.closing for role in self.roles.values()),
            *self.other_marks,
        ]
        if not all(delimiter.startswith(self.controls) for delimiter in delimiters):
            raise ValueError("every mark must start with a control string")
        if sum(a.startswith(b) for a, b in product(openings, openings)) > len(openings):
            raise ValueError("no opening mark may start like another")
        for token, other in product(self.controls, self.controls):
            suffixes = [token[start:] for start in range(1, len(token))]
            overlaps = any(other.startswith(s) or s.startswith(other) for s in suffixes)
            if overlaps or not suffixes or ESCAPE in token:
                raise ValueError(
                    f"the control {token!r} is too short, overlaps or holds a backslash"
                )

    def unescape(self, text: str) -> str:
        return (
            re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL) if ESCAPE in text else text
        )

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield (role, unescaped text) pairs from a conversation or a sequence of whole turns."""
        pos = len(self.beginning) if formatted.startswith(self.beginning) else 0

        def read_delimited(opening: str, closing: str) -> str:
            nonlocal pos
            if not formatted.startswith(opening, pos):
                raise ValueError(f"no turn starts at character {pos}")
            start = pos + len(opening)
            end = formatted.index(closing, start)
            pos = end + len(closing)
            return self.unescape(formatted[start:end])

        while pos < len(formatted):
            for name, role in self.roles.items():
                if formatted.startswith(role.opening, pos):
                    yield name, read_delimited(role.opening, role.closing)
                    break
            else:
                yield read_delimited(*self.other_marks[:2]), read_delimited(
                    "", self.other_marks[2]
                )


INSTRUCTION_TEMPLATE = ChatTemplate(
    beginning="<s>",
    roles={
        "system": Role("[SYS]", "[/SYS]"),
        "user": Role("[INST]", "[/INST]"),
        "assistant": Role("[ANS]", "</s>", is_learned=True),
        "tool": Role("[TOOL]", "[/TOOL]"),
    },
    other_marks=("[ROLE]", "[SAYS]", "[/ROLE]"),
    controls=tuple(
        "<s> </s> [SYS] [/SYS] [INST] [/INST] [ANS] [TOOL] [/TOOL] [ROLE] [SAYS] [/ROLE]".split()
    ),
    transitions={
        START: ("system", "user"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user", "tool"),
        "tool": ("assistant", "tool"),
    },
    final_states=("assistant",),
)
