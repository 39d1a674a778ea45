"""Strict parsing of the JSON documents that sensors and the web application store as strings."""

import re
import uuid
from collections.abc import Callable, Collection, Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Randomized so that no input document can contain the sentinel and spoof the end-of-document marker.
_SENTINEL_FIELD = f"end_{uuid.uuid4().hex[:12]}"
_CORRUPT_RECORD_FIELD = f"{_SENTINEL_FIELD}_damage"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_FIELD,
}
_SIMPLE_VALUE_PATTERN = r':(?<=\w":) ?(?:(?<open>")[\w .-]*+(?<close>")|-?(?:0|[1-9]\d*+)(?:\.\d++)?(?=[,}]))'
_STRING_LITERAL_PATTERN = r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"'
_NUMBER_PATTERN = r"[-\d][-+.\deE]*+"

# Matches after a key whose value the parser reserializes: a nested value, fraction, exponent or negative zero.
_RESERIALIZED_VALUE_PATTERN = r"\s*+:\s*+(?:[\[{]|-?\d++[.eE]|-0)"


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` references it repeatedly."""
    return F.transform(F.array(value), func)[0]


class JsonFieldParser:
    """Expose the two passes of :func:`parse_json_fields` as separate expressions.

    Each pass returns a struct of the requested keys plus the sentinel and corrupt-record fields.
    Spark evaluates :func:`bind_once` expressions in interpreted mode. Projecting each pass as its own
    column enables code generation instead, which pays off on large tables.
    """

    def __init__(
        self, document: Column, keys: Iterable[str], verbatim: Collection[str]
    ):
        self._document = document
        self._verbatim = verbatim
        self._schema = _texts(
            [*dict.fromkeys(keys), _SENTINEL_FIELD, _CORRUPT_RECORD_FIELD]
        )

    def rough(self) -> Column:
        """Parse the document with a trailing sentinel field that is only reached in a single valid object."""
        text = self._document
        without_last_byte = F.substring(
            text.cast("binary"), F.lit(1), F.octet_length(text) - 1
        ).cast("string")
        before_closing_brace = F.regexp_extract(text, r"(?s)^.*(?=\}[ \t\r\n]*+\z)", 0)
        unclosed_json = F.when(text.endswith("}"), without_last_byte).otherwise(
            before_closing_brace
        )
        suffix = F.when(text.contains(":"), f',"{_SENTINEL_FIELD}":""}}').otherwise(
            f'"{_SENTINEL_FIELD}":""}}'
        )
        return F.from_json(
            F.concat(unclosed_json, suffix), self._schema, _STRICT_JSON_OPTIONS
        )

    def exact(self, parsed: Column) -> Column:
        """Validate the result of :meth:`rough`, returning null for a malformed document.

        If a ``verbatim`` field may have been reserialized, reparse with the raw values quoted as strings.
        """
        is_valid = (
            parsed[_CORRUPT_RECORD_FIELD].isNull() & parsed[_SENTINEL_FIELD].isNotNull()
        )
        if not self._verbatim:
            return F.when(is_valid, parsed)
        needs_reparse = _may_have_reserialized_values(
            self._document, self._verbatim, lambda key: _looks_reserialized(parsed[key])
        )
        reparsed = F.from_json(
            _quote_raw_values(self._document), self._schema, _STRICT_JSON_OPTIONS
        )
        return F.when(is_valid, F.when(needs_reparse, reparsed).otherwise(parsed))


def parse_json_fields(
    document: Column, keys: Iterable[str], verbatim: Collection[str] = ()
) -> Column:
    """Parse the given top-level fields into a struct of strings; null if ``document`` is not a valid object.

    The parser reserializes numbers and nested values, so hardware version ``1.30`` would become ``1.3``.
    In the rare case that this may affect a ``verbatim`` key, the original text of the values is used.
    """
    parser = JsonFieldParser(document, keys, verbatim)
    return bind_once(
        bind_once(parser.rough(), parser.exact),
        lambda fields: fields.dropFields(_SENTINEL_FIELD, _CORRUPT_RECORD_FIELD),
    )


def is_json_object(document: Column) -> Column:
    """Check whether a document is exactly one valid JSON object, with no trailing content."""
    return _parse_object(document, _texts([_SENTINEL_FIELD])).isNotNull()


def blank_json_values(document: Column) -> Column:
    """Replace simple values with a placeholder so that reports with the same structure compare equal.

    Keys, types and syntax errors are preserved: a quote after a word character can only close a
    string, so in a valid document every match is a complete value.
    """
    return F.regexp_replace(document, _SIMPLE_VALUE_PATTERN, ":${open}0${close}")


def infer_json_field_types(document: Column) -> Column:
    """Return the top-level fields as an array of ``(field, json_type)``, or null if not a valid object.

    For duplicate keys, the last occurrence is kept.
    """
    # Parsing values as strings makes 12 and "12" indistinguishable, so prefix every string literal
    # with "s" first.
    field_map = _parse_object(
        F.regexp_replace(document, _STRING_LITERAL_PATTERN, '"s$1"'),
        "map<string, string>",
    )

    def infer_type(entry: Column) -> Column:
        first_char = entry["value"].substr(1, 1)
        json_type = (
            F.when(first_char.isNull(), "null")
            .when(first_char == "s", "string")
            .when(first_char.isin("t", "f"), "boolean")
            .when(first_char == "[", "array")
            .when(first_char == "{", "object")
            .otherwise("number")
        )
        return F.struct(
            F.substr(entry["key"], F.lit(2)).alias("field"),
            json_type.alias("json_type"),
        )

    def deduplicate_keys(entries: Column) -> Column:
        keys = entries["field"]
        deduplicated = F.filter(
            entries,
            lambda entry, index: F.array_position(F.reverse(keys), entry["field"])
            == F.size(keys) - index,
        )
        return F.when(
            F.size(F.array_distinct(keys)) == F.size(keys), entries
        ).otherwise(deduplicated)

    return bind_once(
        F.transform(F.map_entries(field_map), infer_type), deduplicate_keys
    )


def parse_measures(details: Column, most: int = 2**31 - 2) -> Column:
    """Parse ``label`` and ``unit`` from the first ``most`` elements of ``measures`` in a position's details.

    Non-object elements become null. They fail the typed parse, so those documents fall back to parsing
    one nesting level at a time, as do documents with a label that the parser would reserialize.
    """
    keys = ["label", "unit"]
    schema = f"struct<measures: array<{_texts(keys)}>, {_SENTINEL_FIELD}: string>"

    def parse_nested(
        value: Column, bracket: str, nested_schema: str, prefix: str = ""
    ) -> Column:
        quoted = _quote_raw_values(
            F.substr(value, F.lit(len(_SENTINEL_FIELD) + 1)), prefix
        )
        return F.when(
            value.startswith(_SENTINEL_FIELD + bracket),
            F.from_json(quoted, nested_schema),
        )

    def parse_elements(raw_array: Column) -> Column:
        elements = F.slice(
            parse_nested(raw_array, "[", "array<string>", prefix=_SENTINEL_FIELD),
            1,
            most,
        )
        return F.transform(
            elements, lambda element: parse_nested(element, "{", _texts(keys))
        )

    typed_measures = F.when(
        ~_may_have_reserialized_values(details, keys),
        _parse_object(details, schema)["measures"],
    )
    raw_fields = F.when(
        is_json_object(details),
        F.from_json(_quote_raw_values(details, _SENTINEL_FIELD), "measures string"),
    )
    return F.coalesce(
        F.slice(typed_measures, 1, most),
        bind_once(raw_fields["measures"], parse_elements),
    )


def parse_first_measure(details: Column) -> Column:
    """Parse the ``label`` and ``unit`` of a position's first measure, which identifies its purpose."""
    return F.get(parse_measures(details, most=1), 0)


def _texts(keys: Iterable[str]) -> str:
    return "struct<" + ", ".join(f"`{key}`: string" for key in keys) + ">"


def _parse_object(document: Column, schema: str) -> Column:
    """Parse exactly one JSON object, returning null for any other input.

    ``schema`` must be a map of strings or a struct with a string field named by ``_SENTINEL_FIELD``.
    """
    # from_json ignores everything after the first value, so append a sentinel object that it must reach.
    # It also skips malformed content within a field, and reports that only for the top-level struct.
    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL_FIELD}":['),
        document,
        F.lit(f',{{"{_SENTINEL_FIELD}":"{_SENTINEL_FIELD}"}}]}}'),
    )

    def unwrap_if_valid(wrapper: Column) -> Column:
        objects = wrapper[_SENTINEL_FIELD]
        is_valid = (
            wrapper[_CORRUPT_RECORD_FIELD].isNull()
            & (F.size(objects) == 2)
            & (F.get(objects, 1)[_SENTINEL_FIELD] == _SENTINEL_FIELD)
        )
        return F.when(is_valid, objects[0])

    return bind_once(
        F.from_json(
            wrapped,
            f"{_SENTINEL_FIELD} array<{schema}>, {_CORRUPT_RECORD_FIELD} string",
            _STRICT_JSON_OPTIONS,
        ),
        unwrap_if_valid,
    )


def _looks_reserialized(value: Column) -> Column:
    """Check whether a parsed value may be reserialized: zero, a signed or decimal number, or nested JSON."""
    # Signs and quotes sort before the digits, and the colon after them. Infinity is serialized in quotes.
    looks_numeric = (value < ":") & ((value <= "0") | value.contains("."))
    return looks_numeric | value.startswith("[") | value.startswith("{")


def _may_have_reserialized_values(
    document: Column,
    keys: Iterable[str],
    should_check: Callable[[str], Column] = lambda key: F.lit(True),
) -> Column:
    """Check whether any key selected by ``should_check`` may have a reserialized value, at any depth.

    Each key gets its own regex because a literal prefix scans several times faster than one pattern
    for all keys. Any key containing an escape sequence is treated as one of ``keys``.
    """
    key_matches = (
        F.when(
            should_check(key),
            document.rlike(f'"{re.escape(key)}"{_RESERIALIZED_VALUE_PATTERN}'),
        ).otherwise(False)
        for key in keys
    )
    escaped_key_match = document.contains("\\") & document.rlike(
        rf'\\.[^"\\]*+"{_RESERIALIZED_VALUE_PATTERN}'
    )
    return reduce(or_, key_matches, escaped_key_match)


def _quote_raw_values(container: Column, prefix: str = "") -> Column:
    """Quote each number and nested value in a valid JSON object or array as ``prefix`` plus its raw text.

    Only the parser can find the end of a nested value, so the whole text is wrapped as a string in an
    array, where each such value opens a nested array. Parsing that unescapes the text between the values
    but leaves the values escaped, ready to be quoted. Every step is linear in the input length.
    """
    value_end_pattern = rf'\G(?:{_STRING_LITERAL_PATTERN}|[^-"\d\]}}]++)*+(?:[\]}}](?!\s*+\z)|{_NUMBER_PATTERN})'
    skip_pattern = rf'(?:^\s*+.)?+(?:{_STRING_LITERAL_PATTERN}|[^-"\d\[{{]++)*+'
    value_start_pattern = (
        rf"\G(?<skipped>{skip_pattern})(?<start>[\[{{]|{_NUMBER_PATTERN})"
    )
    # These control characters are safe delimiters because valid JSON cannot contain them.
    delimited = F.regexp_replace(container, value_end_pattern, "$0\2")
    delimited = F.regexp_replace(delimited, value_start_pattern, "${skipped}\1${start}")
    open_marker = f'["{_SENTINEL_FIELD}'
    close_marker = f'{_SENTINEL_FIELD}"]'
    escaped = F.concat(
        F.lit('["'), F.regexp_replace(delimited, r'["\\]', r"\\$0"), F.lit('"]')
    )
    nested = _apply_replacements(
        escaped, {"\1": f'",{open_marker}', "\2": f'{close_marker},"'}
    )
    parts = F.from_json(nested, "array<string>", {"allowUnquotedControlChars": "true"})
    return _apply_replacements(
        F.array_join(parts, '"'),
        {
            f'",{open_marker}': "",
            f'{close_marker},"': "",
            open_marker: prefix,
            close_marker: "",
        },
    )


def _apply_replacements(text: Column, replacements: dict[str, str]) -> Column:
    for old, new in replacements.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text
