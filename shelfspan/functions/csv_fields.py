"""SQL expression builders for splitting a CSV line and strictly parsing its fields.

Spark's CSV reader matches columns by position and expects one schema for all files. The schema of
incoming files varies, so their lines are split here and columns are matched by header name.
"""

# Possessive quantifiers keep matching time linear in the length of the line.
_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf",({_QUOTED_FIELD_PATTERN}(?=,|\z)|[^,]*+)"

# Valid formats per type. A plain cast would also accept whitespace padding, `yes`, `1f` and `NaN`.
_TYPE_PATTERNS = {
    "bigint": r"[+-]?[0-9]++",
    "double": r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?",
    "boolean": r"(?i:true|false)",
}


def split_fields(line: str) -> str:
    """Split a line into an array of fields, preserving their quotes."""
    return f"regexp_extract_all(concat(',', {line}), r'{_FIELD_PATTERN}', 1)"


def unquote(field: str) -> str:
    """Strip a field's enclosing quotes and unescape inner ones. Empty fields become null."""
    inner = f"substr({field}, 2, length({field}) - 2)"
    return f"""CASE WHEN {field} IN ('', '""') THEN NULL
        WHEN startswith({field}, '"') AND endswith({field}, '"') THEN replace({inner}, '""', '"')
        ELSE {field} END"""


def parse(text: str, type_name: str) -> str:
    """Cast `text` to the given type, yielding null if it is not a valid value of that type."""
    if type_name == "string":
        return text
    matches_pattern = rf"{text} RLIKE r'\A{_TYPE_PATTERNS[type_name]}\z'"
    return f"if({matches_pattern}, try_cast({text} AS {type_name}), NULL)"
