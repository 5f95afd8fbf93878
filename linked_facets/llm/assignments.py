"""Lexer that extracts source code and configuration assignments from arbitrary text.

Corpus documents mix prose with code fragments in any language, so they are never parsed in full.
The lexer searches for the left-hand side (LHS) of an assignment, then parses the expression that
follows one operand at a time. Supported forms:

    name = value      "name": value     name := value      name => value     name: type = value
    name += value     x["name"] = value setName(value)     put("name", value)
    --name value      #define NAME value                   ENV NAME value    <name>value</name>
    key="name" value="value"            scheme://user:value@host
    a, b = one, two   name = [one, two] name <- value      var name string = value
    name: {value: value}                variable "name" { default = value }
    IDENTIFIED BY 'value'               Authorization: Bearer value

A value is a sequence of string literals and variable references. It may be concatenated, formatted,
joined, selected by a conditional, given as a default (`${NAME:-value}`), or wrapped in a conversion.

Every regex quantifier is possessive or anchored, so runtime is linear in the text length.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

# Every LHS contains one of these tokens, so texts that don't match can skip lexing.
ASSIGNMENT_PREFILTER_PATTERN = r"[=:(,<]|--|#define|ENV|(?:BY|by|PASSWORD) '"
# A literal may contain nested assignments, e.g. a connection string in a JSON file.
MAX_NESTING_DEPTH = 2
# Functions and methods that only change the type or encoding of their operand.
CONVERSION_FUNCTIONS = (
    "atob b64decode byte bytes from fromhex Secret SecretStr Some str String".split()
)
CONVERSION_METHODS = (
    "decode encode getBytes strip to_string toCharArray toString trim".split()
)
# Keys that may appear between a name and its `value` or `default`.
METADATA_KEYS = ("description", "sensitive", "type")

_NAME = r"[^\W\d][\w.-]*+"
_ASSIGNMENT_LHS = re.compile(
    rf"""(?<![\w.-])(?:
        ^[ \t]*+(?P<names>{_NAME}(?:,[ ]?{_NAME})++)[ ]:?=[ ]\(?
      | variable[ ]"(?P<block>{_NAME})"[ ](?=\{{)
      | (?:IDENTIFIED[ ]BY|identified[ ]by|PASSWORD)[ ](?=')
      | (?:\#define|ENV)[ \t]++(?P<directive>{_NAME})[ \t]++(?!=)
      | --(?P<option>{_NAME})[ ](?![-=])
      | (?:\w++\.)*+(?:set|with)(?P<setter>[A-Z_]\w*+)\(\s*+
      | -{{0,2}}\.?(?P<name>{_NAME})(?:\\?["'])?(?:\[?\])?[ \t]*+
        (?:(?::[ ]&?[A-Za-z][\w.\[\]]*+|string)[ ](?==[ ]))?
        (?P<operator>=>|<-(?=[ ])|(?:[:+.]|\?\??|\|\|)=|=(?!=)|:(?!:|//))[ \t]*+
        (?:\\?\r?\n[ \t]++(?=["'][^"'\n]*+["'](?![ ]?:)))?
    )
    | \([ ]*+["'](?P<argument>{_NAME})["'],\s*+(?=["'])
    | <(?P<element>{_NAME})>(?=(?P<content>[^<\n]++)</)
    | ://[^\s:/@]*+:(?=(?P<userinfo>[^\s/@"']++)@)""",
    re.VERBOSE | re.MULTILINE,
)
_STRING = re.compile(
    r"""(?P<prefix>[rRbBuUfF@]{0,2})(?:
        (?P<fence>\"{3}|'{3})(?P<long>(?s:.*?))(?P=fence)
      | (?P<quote>["'`])(?P<short>(?:\\.|(?!(?P=quote))[^\\\n])*+)(?P=quote)
      | \\"(?P<escaped>[^\\\n"]*+)\\")""",
    re.VERBOSE,
)
_BLOCK_SCALAR = re.compile(
    r"[|>][+-]?\r?\n(?P<indent>[ ]++)(?P<lines>\S.*+(?:\n(?P=indent).*+)*+)"
)
_UNQUOTED_VALUE = re.compile(
    r"""(?:\$\{[\w.-]++(?::[^\s{}]*+)?\}|[^\s"'`,;&<>()\[\]{}\\])++"""
)
_REFERENCE = re.compile(r"[$*@]?(?:this->)?([^\W\d][\w.]*+)")
_VALUE_PREFIX = re.compile(
    rf"""(?:\(\s*+)?(?:&\w++[ ]++)?(?:!?[\w.]++[ ]\?[ ]|(?:Basic|Bearer)[ ])?
    (?:(?:new[ ]|\[\])?(?:\w++(?:\.|::))*+(?:{"|".join(CONVERSION_FUNCTIONS)})\(\s*+)*+
    (?P<joined>(?:["']{{2}}\.join|concat|CONCAT)\([\[(]?\s*+)?""",
    re.VERBOSE,
)
_BINARY_OPERATOR = re.compile(
    r"""[ \t]*+(?:\+|\.(?=[ $"'])|\|\||\?\?|or[ ]|%[ ]\(?|\.(?:concat|format)\()\s*+
    | [ ](?:if[ ][\w.]++[ ]else|:)[ ](?=["'])
    | [ \t]++(?:\\\r?\n[ \t]*+)?(?=["'])""",
    re.VERBOSE,
)
# Negative lookahead: the bracket or comma must precede a value, not the next assignment.
_NOT_ASSIGNMENT_LHS = rf"""(?!["']?{_NAME}["']?[ \t]*+[=:])"""
_LIST_START = re.compile(rf"""\[\s*+(?=["']){_NOT_ASSIGNMENT_LHS}""")
_LIST_SEPARATOR = re.compile(rf",\s*+{_NOT_ASSIGNMENT_LHS}")
_NESTED_BLOCK_START = re.compile(r"\{|\r?\n[ \t]")
_INTERPOLATION = re.compile(
    r"[$#]\{(?P<name>[\w.-]++)(?::[-=]?(?P<default>[^\s{}]*+))?\}"
    r"|\{\{[ ]?(?P<template>[\w.-]++)[ ]?\}\}"
)
_FORMAT_FIELD = re.compile(r"\{([\w.]++)\}")


@dataclass(eq=False)
class Assignment:
    """A variable name and the operands of its assigned value.

    Attributes:
        literals: The (start, end) span of each literal operand.
        references: The variable names of the other operands. An unquoted word also carries its span,
            because it is treated as a literal if the name is undefined and no operand is quoted.
        sources: The assignments that the references resolve to.
    """

    name: str
    is_quoted: bool = False
    literals: list[tuple[int, int]] = field(default_factory=list)
    references: list[tuple[str, tuple[int, int] | None]] = field(default_factory=list)
    sources: list["Assignment"] = field(default_factory=list)


def parse_assignments(text: str) -> list[Assignment]:
    """Parse assignments and resolve their references, returning each after all of its `sources`.

    A reference resolves to the latest preceding assignment to that name. It falls back to the first
    constant with that name, since configuration files may define a value after its use.
    """
    assignments = list(_scan_assignments(text, 0, len(text), MAX_NESTING_DEPTH))
    constants = [assignment for assignment in assignments if not assignment.references]
    symbol_table = {
        _normalize_variable_name(assignment.name): assignment
        for assignment in reversed(constants)
    }
    for assignment in assignments:
        for name, span in assignment.references:
            if source := symbol_table.get(_normalize_variable_name(name)):
                assignment.sources.append(source)
            elif span and not assignment.is_quoted:
                assignment.literals.append(span)
        symbol_table[_normalize_variable_name(assignment.name)] = assignment
    return constants + [
        assignment for assignment in assignments if assignment.references
    ]


def _normalize_variable_name(name: str) -> str:
    return name.removeprefix("self.").removeprefix("this.")


def _scan_assignments(
    text: str, pos: int, end: int, max_depth: int
) -> Iterator[Assignment]:
    label = None
    while lhs := _ASSIGNMENT_LHS.search(text, pos, end):
        assignments, pos = _parse_statement(text, lhs, end, label)
        for assignment in assignments:
            yield assignment
            for start, stop in assignment.literals if max_depth else ():
                yield from _scan_assignments(text, start, stop, max_depth - 1)
        if assignments[-1].name.lower() not in METADATA_KEYS:
            is_parent = _NESTED_BLOCK_START.match(text, lhs.end(), end)
            label = assignments[-1].name if is_parent else _label(text, assignments[-1])


def _label(text: str, assignment: Assignment) -> str | None:
    """Return X for `name: X` or `key: X`, so that a following `value: Y` is assigned to X."""
    spans = assignment.literals or [span for _, span in assignment.references if span]
    is_label = spans and assignment.name.lower() in ("name", "key")
    return text[slice(*spans[0])] if is_label else None


def _parse_statement(
    text: str, lhs: re.Match, end: int, label: str | None
) -> tuple[list[Assignment], int]:
    """Parse the statement at `lhs` and return its assignments and the offset to resume from."""
    if lhs["names"]:
        names = lhs["names"].replace(" ", "").split(",")
        values, pos = _parse_values(names[-1], text, lhs.end(), end)
        # If the counts differ, these are arguments or declarations, and only the last has a value.
        for name, value in zip(names, values) if len(names) == len(values) else ():
            value.name = name
        return values, pos

    name_groups = (
        "name",
        "block",
        "directive",
        "option",
        "setter",
        "argument",
        "element",
    )
    name = next(filter(None, lhs.group(*name_groups)), "password")
    assignment = Assignment(
        label if label and name.lower() in ("value", "default") else name
    )
    if lhs["operator"] in ("+=", ".="):
        assignment.references.append((name, None))
    if value_group := next(
        (group for group in ("content", "userinfo") if lhs[group]), None
    ):
        _add_string_operand(assignment, text, *lhs.span(value_group), _INTERPOLATION)
        assignment.is_quoted = True
        return [assignment], lhs.end(value_group)
    if bracket := _LIST_START.match(text, lhs.end(), end):
        return _parse_values(assignment.name, text, bracket.end(), end)
    return [assignment], _parse_value(assignment, text, lhs.end(), end)


def _parse_values(
    name: str, text: str, pos: int, end: int
) -> tuple[list[Assignment], int]:
    """Parse a list and return one assignment to `name` per element, plus the list's end offset."""
    values = []
    while True:
        values.append(Assignment(name))
        pos = _parse_value(values[-1], text, pos, end)
        if not (comma := _LIST_SEPARATOR.match(text, pos, end)):
            return values, pos
        pos = comma.end()


def _parse_value(assignment: Assignment, text: str, pos: int, end: int) -> int:
    """Add the operands starting at `pos` to `assignment` and return the offset to resume from."""
    if block := _BLOCK_SCALAR.match(text, pos, end):
        assignment.is_quoted = True
        assignment.literals.append(block.span("lines"))
        return block.end()
    prefix = _VALUE_PREFIX.match(text, pos, end)
    pos = prefix.end()
    separator_pattern = _LIST_SEPARATOR if prefix["joined"] else _BINARY_OPERATOR
    while True:
        if string := _STRING.match(text, pos, end):
            placeholder_pattern = (
                _FORMAT_FIELD if "f" in string["prefix"].lower() else _INTERPOLATION
            )
            _add_string_operand(
                assignment, text, *string.span(string.lastgroup), placeholder_pattern
            )
            assignment.is_quoted, pos = True, string.end()
        elif unquoted := _UNQUOTED_VALUE.match(text, pos, end):
            pos = _add_unquoted_operand(assignment, text, unquoted)
        else:
            return pos
        if not (separator := separator_pattern.match(text, pos, end)):
            return pos
        pos = separator.end()


def _add_string_operand(
    assignment: Assignment,
    text: str,
    pos: int,
    end: int,
    placeholder_pattern: re.Pattern,
) -> None:
    for placeholder in placeholder_pattern.finditer(text, pos, end):
        if pos < placeholder.start():
            assignment.literals.append((pos, placeholder.start()))
        assignment.references.append((next(filter(None, placeholder.groups())), None))
        if placeholder.groupdict().get("default"):
            assignment.literals.append(placeholder.span("default"))
        pos = placeholder.end()
    if pos < end:
        assignment.literals.append((pos, end))


def _add_unquoted_operand(assignment: Assignment, text: str, unquoted: re.Match) -> int:
    """Add an unquoted operand and return its end offset. Calls other than conversions are ignored."""
    if text.startswith(("(", "["), unquoted.end()):
        receiver, _, method = unquoted[0].rpartition(".")
        if receiver and method in CONVERSION_METHODS:
            assignment.references.append((receiver, None))
        return unquoted.end()
    precedes_string = unquoted[0].endswith("+") and text.startswith(
        ("'", '"'), unquoted.end()
    )
    end = unquoted.end() - precedes_string
    if reference := _REFERENCE.fullmatch(text, unquoted.start(), end):
        is_bare_word = reference[0] == reference[1] and not precedes_string
        assignment.references.append(
            (reference[1], unquoted.span() if is_bare_word else None)
        )
    else:
        _add_string_operand(assignment, text, unquoted.start(), end, _INTERPOLATION)
    return end
