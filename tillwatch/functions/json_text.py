"""Strict JSON parsing and lossless formatting using Spark's built-in parser."""

from __future__ import annotations

from secrets import token_hex

from tillwatch.functions.expressions import case_when, quoted, named_struct

# Tags content injected during parsing. It is random so senders cannot forge it, and it never
# appears in the output.
_MARKER = f"m{token_hex(7)}"
SENTINEL_FIELD = "_seal"

_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": f"{_MARKER}_damaged",
    **dict.fromkeys(["maxNestingDepth", "maxNumLen", "maxStringLen"], str(2**31 - 1)),
}

_STRING_PATTERN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_LITERAL_PATTERN = (
    r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+|true|false|null"
)
_NEXT_LITERAL_PATTERN = rf'\G((?:[^"0-9tfn-]++|{_STRING_PATTERN})*+)({_LITERAL_PATTERN})(?=\s*+(?:[,\]}}]|\z))'

# Matches a JSON number or a quoted plain decimal. Trailing digits that cannot affect the rounded
# amount are dropped, since a value like 1e-999999999 would be extremely slow to evaluate.
_NUMBER_PATTERN = (
    rf"\A(?:{_MARKER}|(?=[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)\z))"
    r"([+-]?(?:[0.]++(?=[eE])|[0-9.]++[eE][+-]?0*+[0-9]{0,5}|0*+[0-9]{0,40}(?:\.[0-9]{0,40})?))"
)

# Matches a string, an empty object or array, a structural character, or an unquoted literal.
_TOKEN_PATTERN = _STRING_PATTERN + r'|\{\s*+\}|\[\s*+\]|[{}\[\],:]|[^\s{}\[\],:"]++'


def mark_json_literals(json_str: str) -> str:
    """Rewrite each JSON number, boolean and null as a marker-delimited string.

    The parser then preserves these literals verbatim for ``cast_json_field``.
    Invalid JSON remains invalid.
    """
    return f"""regexp_replace({json_str}, {quoted(_NEXT_LITERAL_PATTERN)}, '$1"{_MARKER}$2{_MARKER}"')"""


def parse_with_sentinel(json_str: str, dtype: str) -> str:
    """Parse JSON with a trailing sentinel so that ``extract_valid_value`` can validate it.

    ``from_json`` stops after the first value and returns partial results for malformed input. To
    detect both cases, the input is wrapped in an array and followed by a sentinel, which is the
    second element only if the input is exactly one complete value.
    ``dtype`` must be a string, a struct containing ``SENTINEL_FIELD``, or an array of those.
    """
    sentinel = (
        f'"{_MARKER}"' if dtype == "string" else f'{{"{SENTINEL_FIELD}":"{_MARKER}"}}'
    )
    sentinel = f"[{sentinel}]" if dtype.startswith("array") else sentinel
    envelope = f"""concat('{{"{_MARKER}":[', {json_str}, ',{sentinel}]}}')"""
    schema = quoted(f"{_MARKER} array<{dtype}>, {_MARKER}_damaged string")
    options = ", ".join(
        f"'{name}', '{value}'" for name, value in _PARSER_OPTIONS.items()
    )
    return f"from_json({envelope}, {schema}, map({options}))"


def extract_valid_value(parsed: str, dtype: str) -> str:
    """Unwrap a ``parse_with_sentinel`` result; null unless the input was one well-formed value."""
    sentinel = f"get({parsed}.{_MARKER}, 1)"
    sentinel = f"get({sentinel}, 0)" if dtype.startswith("array") else sentinel
    sentinel = sentinel if dtype == "string" else f"{sentinel}.{SENTINEL_FIELD}"
    is_valid = f"{parsed}.{_MARKER}_damaged IS NULL AND {sentinel} = '{_MARKER}'"
    return f"IF({is_valid}, get({parsed}.{_MARKER}, 0), NULL)"


def is_explicit_null(field: str) -> str:
    """Check whether a marked JSON field is an explicit null. Evaluates to null if it is missing."""
    return f"{field} = '{_MARKER}null{_MARKER}'"


def cast_json_field(field: str, dtype: str) -> str:
    """Cast a marked JSON field to ``dtype``; null if it is invalid or out of range.

    Quoted numbers must use plain decimal notation. Casting to string returns the original text.
    """
    if dtype == "boolean":
        return case_when(
            (f"{field} = '{_MARKER}{literal}{_MARKER}'", literal)
            for literal in ("true", "false")
        )
    if dtype.startswith("decimal"):
        return f"try_cast(regexp_extract({field}, {quoted(_NUMBER_PATTERN)}, 1) AS {dtype})"
    if dtype == "string":
        expression = f"IF({is_explicit_null(field)}, NULL, {field})"
        for marker in (f'"{_MARKER}', f'{_MARKER}"', _MARKER):
            expression = f"replace({expression}, '{marker}')"
        return expression
    return f"try_cast({field} AS {dtype})"


def json_object(**fields: str) -> str:
    """Serialize the named fields as a JSON object, including null fields."""
    return f"to_json({named_struct(**fields)}, map('ignoreNullFields', 'false'))"


def pretty_print_json(json_str: str) -> str:
    """Pretty-print JSON, preserving number formatting and key order. Invalid JSON is unchanged."""
    validity_lambda = f"parsed -> {extract_valid_value('parsed', 'string')} IS NOT NULL"
    is_valid = (
        f"exists(array({parse_with_sentinel(json_str, 'string')}), {validity_lambda})"
    )
    tokens = f"regexp_extract_all({json_str}, {quoted(_TOKEN_PATTERN)}, 0)"
    return f"IF({is_valid}, transform(array({tokens}), tokens -> {_indent_tokens('tokens')})[0], {json_str})"


def _indent_tokens(tokens: str) -> str:
    """Join JSON tokens into an indented string.

    Each concatenation copies the string, so tokens are joined in blocks, which are then combined.
    """
    is_opening = "token IN ('{', '[')"
    is_closing = "token IN ('}', ']')"
    depth = f"block.depth + {case_when([(is_opening, '1'), (is_closing, '-1')], otherwise='0')}"
    newline = f"concat('\\n', repeat('  ', {depth}))"
    formatted_token = case_when(
        [
            (f"{is_opening} OR token = ','", f"concat(token, {newline})"),
            (is_closing, f"concat({newline}, token)"),
            ("token = ':'", "': '"),
        ],
        otherwise="token",
    )
    block_size = f"CAST(sqrt(size({tokens})) AS int)"
    append_block = f"""aggregate(
        slice({tokens}, start, {block_size}),
        struct(done.depth AS depth, '' AS text),
        (block, token) -> struct({depth} AS depth, concat(block.text, {formatted_token}) AS text),
        block -> struct(block.depth AS depth, concat(done.text, block.text) AS text))"""
    return f"""aggregate(
        sequence(1, size({tokens}), {block_size}),
        struct(0 AS depth, '' AS text),
        (done, start) -> {append_block}).text"""
