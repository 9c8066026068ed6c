"""Parse assignments of string constants from source code and configuration.

A single lenient grammar covers ``name = value`` in most languages, shell and ``.env`` files, JSON, YAML, TOML, INI,
connection strings and simple XML elements, anywhere in the input. Parsing runs in linear time.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

_ASSIGNMENT_TARGET = re.compile(
    r"""
    (?<![\w.-]) -*+ (?P<name> [A-Za-z_][\w.-]*+ ) ["']?+ \]?+ [ \t]*+
    (?: :[ \t]*+ [A-Za-z_&][\w.\[\]]*+ [ \t]++ (?= =[ \t] ) )?+    # a type annotation
    (?P<operator> \+= | := | => | =(?!=) | :(?=[ \t"']) ) [ \t]*+
    | < (?P<element> [A-Za-z_][\w.-]*+ ) >
    """,
    re.VERBOSE | re.ASCII,
)
_QUOTED_LITERAL = re.compile(
    r"""[rbfuRBFU]{0,2} (?: "{3}(.*?)"{3} | '{3}(.*?)'{3} | `([^`]*+)`"""
    r""" | "((?:[^"\\\n]++|\\.)*+)" | '((?:[^'\\\n]++|\\.)*+)' )""",
    re.VERBOSE | re.DOTALL,
)
_UNQUOTED_LITERAL = re.compile(
    r"""(?:\$\{[\w.]++\}|[^\s"'`,;&=(){}<>\[\]])++=*+(?![(\[])"""
)
_IDENTIFIER = re.compile(r"[A-Za-z_][\w.]*+(?=[\s,;)}+]|\Z)", re.ASCII)
_INTERPOLATED_NAME = re.compile(
    r"\$?\{([A-Za-z_][\w.]*+)\}|\$([A-Za-z_]\w*+)", re.ASCII
)
_CONCAT_OPERATOR = re.compile(r"[ \t]*+\+\s*+|[ \t]++\.[ \t]++")


@dataclass(frozen=True, eq=False)
class Constant:
    """A statically known string: either a literal at ``span`` or a concatenation of other constants.

    Only character counts are stored, so repeatedly concatenating a variable with itself does not blow up memory.
    """

    characters: Counter
    quoted: bool
    span: tuple[int, int] | None = None
    parts: tuple["Constant", ...] = ()


@dataclass(frozen=True)
class Assignment:
    """A variable name, its constant value, and the start offset of the right-hand side."""

    name: str
    value: Constant
    start: int


def find_constant_assignments(text: str) -> Iterator[Assignment]:
    """Yield string constant assignments in source order. Variable references resolve to their latest value."""
    symbols: dict[str, Constant] = {}
    for target in _ASSIGNMENT_TARGET.finditer(text):
        name = target["name"] or target["element"]
        parts = list(_parse_concat_terms(text, target.end(), symbols))
        if target["operator"] == "+=" and name in symbols:
            parts.insert(0, symbols[name])
        if parts:
            symbols[name] = _concat_constants(parts)
            yield Assignment(name, symbols[name], target.end())
        else:
            symbols.pop(name, None)


def _parse_concat_terms(
    text: str, position: int, symbols: dict[str, Constant]
) -> Iterator[Constant]:
    """Yield the constant terms of a concatenation, stopping at a call, subscript or other non-constant expression."""
    while True:
        if term := _QUOTED_LITERAL.match(text, position):
            yield from _resolve_interpolation(
                text, *term.span(term.lastindex), symbols, quoted=True
            )
        elif (term := _IDENTIFIER.match(text, position)) and term[0] in symbols:
            yield symbols[term[0]]
        elif term := _UNQUOTED_LITERAL.match(text, position):
            yield from _resolve_interpolation(text, *term.span(), symbols, quoted=False)
        if not term or not (operator := _CONCAT_OPERATOR.match(text, term.end())):
            return
        position = operator.end()


def _resolve_interpolation(
    text: str, start: int, end: int, symbols: dict[str, Constant], quoted: bool
) -> Iterator[Constant]:
    """Yield a literal's text segments and interpolated values. An embedded, undefined ``$name`` is kept as text."""
    literal_span = start, end
    for placeholder in _INTERPOLATED_NAME.finditer(text, start, end):
        value = symbols.get(placeholder[placeholder.lastindex])
        if value or placeholder[1] or placeholder.span() == literal_span:
            if start < placeholder.start():
                yield Constant(
                    Counter(text[start : placeholder.start()]),
                    quoted,
                    (start, placeholder.start()),
                )
            if value:
                yield value
            start = placeholder.end()
    if start < end:
        yield Constant(Counter(text[start:end]), quoted, (start, end))


def _concat_constants(parts: list[Constant]) -> Constant:
    if len(parts) == 1:
        return parts[0]
    char_counts: Counter = Counter()
    for part in parts:
        char_counts.update(part.characters)
    return Constant(char_counts, any(part.quoted for part in parts), parts=tuple(parts))
