"""Convert Python list and dict literals to JSON strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    conv,
    create_map,
    lit,
    lpad,
    regexp_extract_all,
    replace,
    shiftright,
    transform,
    try_element_at,
    when,
)

from loadwright.functions.columns import bind_once, strip_quotes

# Python keywords and their JSON equivalents.
_PYTHON_TO_JSON_KEYWORDS = {"None": "null", "True": "true", "False": "false"}

# Python single-character escape sequences and their JSON equivalents.
_SHORT_ESCAPES = {
    "\\\n": "",
    "\\\\": "\\\\",
    "\\'": "'",
    '\\"': '\\"',
    "\\a": "\\u0007",
    "\\b": "\\b",
    "\\f": "\\f",
    "\\n": "\\n",
    "\\r": "\\r",
    "\\t": "\\t",
    "\\v": "\\u000b",
}

# Character classes avoid ranges so Java can match them with a single table lookup.
_CONTROLS = "".join(rf"\x{code:02x}" for code in range(0x20))
_PLAIN_CHARACTER = rf"""[^'"\\{_CONTROLS}]"""
_NON_STRING_CHARACTER = r"[\[\]{}:, \t\r\n0123456789.eE+-]"

# Most of a literal is punctuation, numbers and strings that only need their quotes replaced.
# Matching each such segment as one token yields a few tokens per record instead of one per value.
_PLAIN_SEGMENT = f"(?:'{_PLAIN_CHARACTER}*+'|{_NON_STRING_CHARACTER}++)++"
_QUOTED_STRING = r"""'(?:[^'\\\r\n]++|\\.)*+'|"(?:[^"\\\r\n]++|\\.)*+\""""
_TOKEN = f"{_PLAIN_SEGMENT}|{_QUOTED_STRING}|{'|'.join(_PYTHON_TO_JSON_KEYWORDS)}"
_NEEDS_DECODING = rf"""\A(?:"|'{_PLAIN_CHARACTER}*+[^'])"""
_STRING_FRAGMENT = (
    r'(?s)[^"\\\x00-\x1f]++'
    r"|\\(?:x\p{XDigit}{2}|u\p{XDigit}{4}|U00(?:0\p{XDigit}|10)\p{XDigit}{4}|[0-7]{1,3}|.)|."
)


def literal_to_json(literal: Column) -> Column:
    """Convert a Python literal to JSON text, or return null if it contains unsupported tokens.

    Keywords are replaced only outside strings, and numbers are preserved verbatim. Brackets are not
    checked for balance here; the structure is validated when the result is parsed as JSON.
    """

    def convert_token(token: Column) -> Column:
        return coalesce(
            _lookup_replacement(token, _PYTHON_TO_JSON_KEYWORDS),
            when(token.rlike(_NEEDS_DECODING), _to_json_string(token)),
            replace(token, lit("'"), lit('"')),
        )

    return bind_once(
        regexp_extract_all(literal, lit(rf"(?s)\G(?:{_TOKEN})"), 0),
        lambda tokens: when(
            array_join(tokens, "") == literal,
            array_join(transform(tokens, convert_token), ""),
        ),
    )


def _to_json_string(token: Column) -> Column:
    fragments = regexp_extract_all(strip_quotes(token), lit(_STRING_FRAGMENT), 0)
    return concat(
        lit('"'), array_join(transform(fragments, _to_json_fragment), ""), lit('"')
    )


def _to_json_fragment(piece: Column) -> Column:
    """Convert plain text, an escape sequence or a character that needs escaping to JSON form."""
    converted = (
        when(piece == '"', '\\"')
        .when(piece < " ", _unicode_escape(F.ascii(piece)))
        .when(~piece.startswith("\\"), piece)
        .when(piece.like("\\\\x__"), concat(lit("\\u00"), piece.substr(3, 2)))
        .when(
            piece.like("\\\\U________"),
            _escape_code_point(conv(piece.substr(3, 8), 16, 10)),
        )
        .when(
            piece.rlike(r"\A\\[0-7]"), _unicode_escape(conv(piece.substr(2, 3), 8, 10))
        )
        # \uXXXX is already valid JSON. Incomplete \x, \u and \U escapes are invalid in JSON too.
        .when(piece.rlike(r"\A\\[xuUN]"), piece)
        .otherwise(concat(lit("\\"), piece))
    )
    return coalesce(_lookup_replacement(piece, _SHORT_ESCAPES), converted)


def _escape_code_point(code_point: Column) -> Column:
    """JSON-escape a code point, using a surrogate pair outside the Basic Multilingual Plane."""
    offset = code_point.cast("int") - 0x10000
    surrogate_pair = concat(
        _unicode_escape(shiftright(offset, 10) + 0xD800),
        _unicode_escape(offset.bitwiseAND(0x3FF) + 0xDC00),
    )
    return when(offset >= 0, surrogate_pair).otherwise(_unicode_escape(code_point))


def _unicode_escape(code_unit: Column) -> Column:
    return concat(lit("\\u"), lpad(F.hex(code_unit.cast("int")), 4, "0"))


def _lookup_replacement(text: Column, replacements: dict[str, str]) -> Column:
    lookup_map = create_map(
        *[lit(item) for pair in replacements.items() for item in pair]
    )
    return try_element_at(lookup_map, text)
