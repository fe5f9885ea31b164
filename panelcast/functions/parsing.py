"""Strict parsers for CSV cells, dates, numbers and JSON. Malformed input yields null."""

from panelcast.functions.numeric import finite

# Possessive quantifiers prevent backtracking, so matching takes linear time and constant stack space on long cells.
_CSV_CELL_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_CSV_LINE_PATTERN = rf"\A(?:{_CSV_CELL_PATTERN})(?:,(?:{_CSV_CELL_PATTERN}))*+\z"

_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"
_INTEGER_PATTERN = r"\A[+-]?\d++\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def split_csv_line(line: str) -> str:
    """Split a CSV line on unquoted commas, preserving quotes. Return null if the quoting is malformed."""
    return (
        f"CASE WHEN NOT contains({line}, '\"') THEN split({line}, ',') "
        f"WHEN {line} RLIKE r'{_CSV_LINE_PATTERN}' THEN regexp_extract_all(concat({line}, ','), r'({_CSV_CELL_PATTERN}),') END"
    )


def unquote(cell: str) -> str:
    return f"if(startswith({cell}, '\"'), replace(substr({cell}, 2, length({cell}) - 2), '\"\"', '\"'), {cell})"


def parse_as(value: str, dtype: str) -> str:
    """Parse text as a string, a valid ``yyyy-MM-dd`` date, an in-range int or bigint, or a finite double."""
    if dtype == "string":
        return value
    pattern = {
        "date": _ISO_DATE_PATTERN,
        "int": _INTEGER_PATTERN,
        "bigint": _INTEGER_PATTERN,
        "double": _DECIMAL_PATTERN,
    }[dtype]
    parsed = f"try_cast({value} AS {dtype})"
    return f"if({value} RLIKE r'{pattern}', {finite(parsed) if dtype == 'double' else parsed}, NULL)"


def parse_json_envelope(body: str) -> str:
    """Wrap the body in the JSON array ``[body, byte_length]`` and parse it.

    Spark's parser ignores trailing content after the first JSON value. Inside an array, trailing content either
    causes a syntax error or shifts the length element, which :func:`extract_json_document` validates.
    """
    return f"try_parse_json(concat('[', {body}, ',', octet_length({body}), ']'))"


def extract_json_document(envelope: str, body: str) -> str:
    """Return the body as a variant if it is exactly one complete JSON value, otherwise null."""
    is_valid = f"{extract_json_field(envelope, '[1]', 'int')} = octet_length({body})"
    return f"if({is_valid}, {extract_json_field(envelope, '[0]')}, NULL)"


def extract_json_field(document: str, path: str, dtype: str = "variant") -> str:
    return f"try_variant_get({document}, '${path}', '{dtype}')"


def parse_json_number(value: str) -> str:
    """Cast a numeric variant to double. Strings keep their quotes when serialized to JSON, so they yield null."""
    return f"try_cast(to_json({value}) AS DOUBLE)"
