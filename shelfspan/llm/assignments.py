"""A lexer that extracts source code and configuration assignments from arbitrary text.

It parses `name = "value"` with the operators, quotes and type annotations of common languages,
unquoted values as in YAML, INI and shell files, and `<name>value</name>`. Values may concatenate
literals and previously assigned names, and may contain `${name}` placeholders.

It also recognizes assignments without an operator: `#define` and `ENV` directives, calls such as
`setName("value")` and `getenv("name", "value")`, and adjacent `name` and `value` fields.
Key-value pairs embedded in connection strings and URLs are extracted as well.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

_NAME = r"[A-Za-z_$@][\w.$-]*+"
_TYPE = r"&?(?i:string|str|bytes|text|final|optional|secretstr)\b[\w\[\]?]*+"
_OPERATOR = re.compile(r""":|=|>|\(["']|#define|ENV""")
_LINE_END = re.compile(r"\n|\Z")
_TARGET = re.compile(
    rf"""
    (?<![\w.$@-]) -{{0,2}} (?P<name>{_NAME}) ["'`]? \]? [ \t]*+
    (?: :? [ \t]*+ {_TYPE} [ \t]*+ = | := | => | = | : ) (?![=:]|//)
    | \b (?i:define|set|put|get|add) \w*+ \( ["'] (?P<argument>{_NAME}) ["'] , (?=[ \t]*+["'])
    | \b (?:[Ss]et|[Ww]ith) (?P<setter>[A-Z_]\w*+) \( (?=["'])
    | (?: \#define | \bENV ) [ \t]++ (?P<directive>{_NAME}) (?=[ \t]++[^=\s])
    | < (?P<tag>{_NAME}) > (?P<content>[^<\s]++) (?=</(?P=tag)>)
    """,
    re.VERBOSE | re.ASCII,
)
_TERM = re.compile(
    r"""
    [bfruBFRU@]{0,2} (?:
        \"{3} (?P<a>(?:[^"]|"(?!""))*+) \"{3} | '{3} (?P<b>(?:[^']|'(?!''))*+) '{3}
        | " (?P<c>(?:[^"\\\n]|\\.)*+) " | ' (?P<d>(?:[^'\\\n]|\\.)*+) ' | ` (?P<e>[^`\n]*+) `
    )
    | (?P<bare> \$\{\w++\} | [^\s"'`,;()\[\]{}<>&]++ (?![(\[]) )
    """,
    re.VERBOSE,
)
_VALUE_PREFIX = re.compile(r"[ \t]*+(\(\s*+)?")
_CONCAT_OPERATOR = re.compile(r"\s*+\+\s*+|[ \t]++\.[ \t]++|[ \t]*+\\\r?\n\s*+")
_NEXT_STRING = re.compile(r"""\s*+(?=["'])""")
_STATEMENT_END = re.compile(r"[ \t]*+(?:[\r\n;&#})]|,[ \t]*+[\r\n]|--?\w|\Z)")
_PLACEHOLDER = re.compile(r"\$?\{(\w++)\}|\$(\w++)")
_BLOCK_SCALAR_HEADER = re.compile(r"[ \t]++[|>][+-]?[ \t]*+\r?\n(?=(?P<indent> ++)\S)")
_BLOCK_SCALAR_BODY = re.compile(r"( ++)(?P<content>[^\r\n]*+(?:\r?\n\1[^\r\n]*+)*+)")
_EMBEDDED_PAIR = re.compile(
    r"""(?<=[;&?"'])(?P<name>[\w.-]++)=(?P<value>[^\s;&=][^\s;&]*+)"""
)
_URL_PASSWORD = re.compile(r"://[^\s:/@]*+:(?P<value>[^\s/@]++)@")

# Fields that hold a setting's name, and the adjacent fields that hold its value.
_NAMING_FIELDS = frozenset({"name", "key"})
_VALUE_FIELDS = frozenset({"value", "default"})
_MAX_FIELD_GAP = 80


class Literal(NamedTuple):
    """A literal's span in the text. `delimited` is true if it is quoted or ends its statement."""

    start: int
    end: int
    delimited: bool


class Assignment(NamedTuple):
    """A name, the literals in its value, and the indices of the assignments it references."""

    name: str
    literals: list[Literal]
    sources: list[int]


def parse_assignments(text: str) -> list[Assignment]:
    """Return all assignments in order, followed by key-value pairs embedded in literals and URLs.

    A name used in a value resolves to its most recent preceding assignment.
    """
    assignments = []
    latest_index_by_name = {}
    position = 0
    # Most lines in a corpus are prose, so only parse lines that contain an operator.
    while operator := _OPERATOR.search(text, position):
        position = max(position, text.rfind("\n", position, operator.start()))
        line_end = _LINE_END.search(text, operator.end()).start()
        while target := _TARGET.search(text, position, line_end):
            assignment, position = _parse_value(text, target, latest_index_by_name)
            if assignments and (
                name := _resolve_setting_name(text, assignments[-1], target)
            ):
                assignments[-1].literals.clear()
                assignment = assignment._replace(name=name)
            latest_index_by_name[assignment.name] = len(assignments)
            assignments.append(assignment)
        position = max(position, line_end)
    return [*assignments, *_parse_embedded_pairs(text, assignments)]


def _resolve_setting_name(
    text: str, previous: Assignment, target: re.Match
) -> str | None:
    """Return the setting name for a `value` field, as in `<add key="name" value="...">`."""
    follows_name_field = (
        previous.name.lower() in _NAMING_FIELDS and len(previous.literals) == 1
    )
    if not follows_name_field or (target["name"] or "").lower() not in _VALUE_FIELDS:
        return None
    start, end, _ = previous.literals[0]
    return text[start:end] if target.start() - end <= _MAX_FIELD_GAP else None


def _parse_embedded_pairs(
    text: str, assignments: list[Assignment]
) -> Iterator[Assignment]:
    """Yield connection string fields, URL query parameters and URL passwords as assignments."""
    pairs = [
        (pair["name"], pair)
        for assignment in assignments
        for literal in assignment.literals
        for pair in _EMBEDDED_PAIR.finditer(text, literal.start, literal.end)
    ]
    for name, pair in [
        *pairs,
        *(("password", url) for url in _URL_PASSWORD.finditer(text)),
    ]:
        if not _PLACEHOLDER.fullmatch(pair["value"]):
            yield Assignment(name, [Literal(*pair.span("value"), True)], [])


def _parse_block_scalar(text: str, target: re.Match) -> Literal | None:
    """Return the span of the YAML block scalar indented under `name: |`, if any."""
    header = _BLOCK_SCALAR_HEADER.match(text, target.end())
    if header and len(header["indent"]) >= target.start() - text.rfind(
        "\n", 0, target.start()
    ):
        return Literal(
            *_BLOCK_SCALAR_BODY.match(text, header.end()).span("content"), True
        )
    return None


def _parse_value(
    text: str, target: re.Match, latest_index_by_name: dict[str, int]
) -> tuple[Assignment, int]:
    """Parse the assignment starting at `target` and return it with the position to resume from."""
    if target["tag"]:
        return (
            Assignment(target["tag"], [Literal(*target.span("content"), True)], []),
            target.end(),
        )
    name = target[target.lastgroup]
    if block := _parse_block_scalar(text, target):
        return Assignment(name, [block], []), block.start
    literals, sources, end = [], [], target.end()
    for term in _iter_terms(text, end):
        value = term[term.lastgroup]
        is_unquoted = term.lastgroup == "bare"
        end = term.end()
        if is_unquoted and value in latest_index_by_name:
            sources.append(latest_index_by_name[value])
            continue
        placeholder_names = map("".join, _PLACEHOLDER.findall(value))
        sources += [
            latest_index_by_name[name]
            for name in placeholder_names
            if name in latest_index_by_name
        ]
        if not _PLACEHOLDER.fullmatch(value):
            delimited = not is_unquoted or _STATEMENT_END.match(text, end) is not None
            literals.append(Literal(*term.span(term.lastgroup), delimited))
    return Assignment(name, literals, sources), end


def _iter_terms(text: str, position: int) -> Iterator[re.Match]:
    """Yield the quoted strings and unquoted tokens that are concatenated to form a value."""
    separator = prefix = _VALUE_PREFIX.match(text, position)
    while separator:
        nested_target = _TARGET.match(text, separator.end())
        if nested_target and not _STATEMENT_END.match(text, nested_target.end()):
            return  # The token starts a new assignment, as in `note: password = "..."`.
        if not (term := _TERM.match(text, separator.end())):
            return
        yield term
        separator = _CONCAT_OPERATOR.match(text, term.end()) or (
            prefix[1] and _NEXT_STRING.match(text, term.end())
        )
