"""Assignment lexing and constant propagation for source code and configuration files.

One lenient grammar covers common languages and formats, because training documents mix prose and
snippets that no single parser accepts. Comments and strings are scanned like code.
"""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

# Captures the password in ``scheme://user:password@host``.
URL_PASSWORD_PATTERN = r"""://[^\s:/@]*:([^\s/@"']+)@"""

# Each assignment target syntax has one capture group, and its match ends where the value begins.
_TARGET_RE = re.compile(
    r"""(?:\#define|\bENV)[ \t]++(?P<macro>\w++)[ \t]++(?!=)
    | <name>(?P<property>[\w.-]++)</name>\s*+<value>
    | <(?P<element>[\w.-]++)>(?=[^<>\s]++</)
    | ^[ \t]*+(?P<tuple>[\w.]++(?:,[ ]*+[\w.]++)++)[ ]++:?=[ ]++
    | &(?<=[:-][ ]&)(?P<anchor>[\w-]++)[ ]++
    | \b(?:
        (?i:name|key)["']?[ ]*+[:=][ ]*+["']?(?P<entry>[\w.-]++(?::[\w.-]++)?)["']?,?\s*+
        ["']?(?i:value)["']?[ ]*+[:=][ ]*+
      | (?i:define|config|option|env|header|fetch|(?:add|get|put|set)\w*+)
        \([ ]*+["'](?P<argument>[\w.-]++)["'],\s*+
      | (?:set|with)(?:_|(?=[A-Z]))(?P<setter>\w++)\([ ]*+
      | (?P<keyword>PASSWORD)[ ]++(?=')
    )
    | (?<![\w.-])(?:
        --(?P<flag>[\w-]++)[ ](?![-=:\s])
      | (?P<name>[\w.-]++)(?:["']\]?|\[\d*+\])?                     # also a key or an array
        (?:(?:[ \t]*+:[ \t]*+[\w.&?]++|[ ]string)(?=[ \t]++=[ \t]))?  # its type
        [ \t]*+(?::=|=>|<-(?=[ ])|\+?=(?![=~])|:(?![:/]))[ \t]*+
    )
    """,
    re.ASCII | re.MULTILINE | re.VERBOSE,
)
_OPERAND_RE = re.compile(
    r"""(?:\(\s*+)?(?P<prefix>[bfru@]{0,2})(?P<quote>\"{3}|'{3}|["'`])
      (?P<string>(?:(?<=\"{3})|(?<='{3}))(?s:.*?)|(?:\\.|(?!(?P=quote))[^\\\n])*+)(?P=quote)
    | [|>][+-]?\r?\n(?P<indent>[ ]++)            # a YAML block, up to any that it holds
      (?P<block>(?:(?:\r?\n(?P=indent))?[^\r\n]++(?<![|>])(?<![|>][+-]))++)
    | (?P<lookup>[\w.]++[(\[]["'][\w.-]++["'](?:[)\]]|(?P<default>,[ \t]*+)))
    | (?P<bare>(?:\$\{[\w.]++\}|[^\s"'`,;&<>(){}\[\]])++)(?P<call>[(\[])?
    """,
    re.ASCII | re.VERBOSE,
)
# Separators between the operands of one value: concatenation, fallback or adjacent strings.
_OPERATOR_RE = re.compile(
    r"""\s*+\+\s*+|[ ](?:\.{1,2}|\|\||\?\?|or)[ ]|(?<=["'])[ \t]++(?=["'])"""
)
_VARIABLE_RE = re.compile(r"\$\{([\w.]++)\}|(?<![\w$])\$([A-Za-z_]\w*+)", re.ASCII)
_FIELD_RE = re.compile(r"\{([\w.]++)\}", re.ASCII)
_URL_FIELD_RE = re.compile(f"{_VARIABLE_RE.pattern}|{_FIELD_RE.pattern}", re.ASCII)
_NAME_PREFIX_RE = re.compile(r"\A(?:self\.|this\.|\*|-+)")
_CALLEE_RE = re.compile(r"\b\w++\(", re.ASCII)
_COMMA_RE = re.compile(r",[ ]*+")
_MAX_VALUE_LENGTH = 2**31 - 1


class Literal(NamedTuple):
    """The span of a literal in code points, excluding any surrounding quotes."""

    start: int
    stop: int
    quoted: bool


@dataclass(eq=False)
class Assignment:
    """A target name and the literals and source assignments in its value, of length ``chars``."""

    name: str
    literals: list[Literal] = field(default_factory=list)
    sources: list["Assignment"] = field(default_factory=list)
    chars: int = 0

    def add(self, part: "Literal | Assignment") -> None:
        """Append a literal or source assignment to the value."""
        is_literal = isinstance(part, Literal)
        (self.literals if is_literal else self.sources).append(part)
        part_length = part.stop - part.start if is_literal else part.chars
        self.chars = min(self.chars + part_length, _MAX_VALUE_LENGTH)


class _ForwardReference(NamedTuple):
    """A reference to the next assignment to a name, ignoring any earlier ones."""

    name: str


type _Value = list[Literal | _ForwardReference | str]


def lex_assignments(text: str) -> list[Assignment]:
    """Return the assignments in the text in order, followed by any URL passwords.

    In addition to assignment operators, this recognizes macros, XML elements, ``name``/``value``
    pairs, YAML anchors, setters, calls such as ``put("name", value)``, command-line flags, and
    SQL's ``PASSWORD``.

    A name in a value resolves to its latest assignment. An undefined variable such as ``${name}``
    resolves to its next assignment, as in configuration files. So does ``b`` in ``a = b = 1``.
    """
    assignments = []
    bindings = {}
    unresolved_refs = {}
    for names, values in _iter_statements(text, bindings):
        # In ``a, b = b, a`` both values are resolved before either name is rebound.
        resolved = [[bindings.get(part, part) for part in value] for value in values]
        for name, parts in zip(names, resolved, strict=True):
            assignment = Assignment(name)
            dependents = unresolved_refs.pop(name, ())
            for part in parts:
                match part:
                    case _ForwardReference(ref_name) | str(ref_name):
                        unresolved_refs.setdefault(ref_name, []).append(assignment)
                    case _:
                        assignment.add(part)
            for dependent in dependents:
                dependent.add(assignment)
            bindings[name] = assignment
            assignments.append(assignment)
    return assignments


def name_literal_pairs(
    text: str, weight_func: Callable[[str], float]
) -> Iterator[tuple[Assignment, float, Literal]]:
    """Pair each literal with the highest-weighted target it flows into, skipping zero weights.

    Each assignment is visited once, so long chains and cycles take linear time.
    """
    weights = {
        assignment: weight_func(assignment.name) for assignment in lex_assignments(text)
    }
    visited = set()
    for target in sorted(filter(weights.get, weights), key=weights.get, reverse=True):
        stack = [target]
        while stack:
            assignment = stack.pop()
            if assignment not in visited:
                visited.add(assignment)
                stack += assignment.sources
                yield from (
                    (target, weights[target], literal)
                    for literal in assignment.literals
                )


def _iter_statements(
    text: str, bindings: dict[str, Assignment]
) -> Iterator[tuple[list[str], list[_Value]]]:
    """Yield each statement's target names and their corresponding values."""
    position = 0
    while target := _TARGET_RE.search(text, position):
        names = _parse_target_names(target)
        values = []
        start = target.end()
        while len(values) < len(names):
            value, end, position = _lex_value(text, start, bindings)
            values.append(value)
            if not (comma := _COMMA_RE.match(text, end)):
                break
            start = comma.end()
        if target[0].rstrip().endswith("+=") and names[0] in bindings:
            values[0].append(names[0])
        # Skip names without a value: they are preceding call arguments, as in ``user, pwd = "x")``.
        yield names[-len(values) :], values
    for url in re.finditer(URL_PASSWORD_PATTERN, text, re.ASCII):
        yield ["password"], [
            list(_split_interpolated(text, *url.span(1), _URL_FIELD_RE, quoted=False))
        ]


def _parse_target_names(target: re.Match) -> list[str]:
    return [
        _NAME_PREFIX_RE.sub("", name.strip())
        for name in target[target.lastgroup].split(",")
    ]


def _lex_value(
    text: str, position: int, bindings: dict[str, Assignment]
) -> tuple[_Value, int, int]:
    """Return a value's literals and references, its end offset, and the offset to resume scanning.

    Scanning resumes inside the last string, which may contain nested assignments.
    """
    parts, resume_position = [], position
    chained = _TARGET_RE.match(text, position)
    if chained and (chained["anchor"] or chained[0] == f"{chained['name']} = "):
        return [_ForwardReference(*_parse_target_names(chained))], position, position
    while operand := _OPERAND_RE.match(text, position):
        position = resume_position = operand.end()
        if operand["quote"]:
            placeholder_re = _FIELD_RE if "f" in operand["prefix"] else _VARIABLE_RE
            parts += _split_interpolated(
                text, *operand.span("string"), placeholder_re, quoted=True
            )
            resume_position = operand.start("string")
        elif operand["block"]:
            parts += _split_interpolated(
                text, *operand.span("block"), _VARIABLE_RE, quoted=True
            )
            return parts, position, operand.start("block")
        elif call_target := _match_call_target(text, operand):
            if call_target["argument"]:
                parts.append(_ForwardReference(*_parse_target_names(call_target)))
            return parts, position, call_target.start()
        elif operand["call"]:
            break
        elif (
            operand["bare"]
            and (name := _NAME_PREFIX_RE.sub("", operand["bare"])) in bindings
        ):
            parts.append(name)
        elif operand["bare"]:
            parts += _split_interpolated(
                text, *operand.span(), _VARIABLE_RE, quoted=False
            )
        if not operand["default"]:
            if not (operator := _OPERATOR_RE.match(text, position)):
                break
            position = operator.end()
    return parts, position, resume_position


def _match_call_target(text: str, operand: re.Match) -> re.Match | None:
    """Match the assignment target in a call operand such as ``getenv("name", default)``."""
    callee = (operand["call"] or operand["lookup"]) and _CALLEE_RE.search(
        text, *operand.span()
    )
    return callee and _TARGET_RE.match(text, callee.start())


def _split_interpolated(
    text: str, start: int, stop: int, placeholder_re: re.Pattern, quoted: bool
) -> Iterator[Literal | str]:
    for placeholder in placeholder_re.finditer(text, start, stop):
        if start < placeholder.start():
            yield Literal(start, placeholder.start(), quoted)
        yield _NAME_PREFIX_RE.sub("", placeholder[placeholder.lastindex])
        start = placeholder.end()
    if start < stop:
        yield Literal(start, stop, quoted)
