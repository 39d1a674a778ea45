"""Test the column functions against hand-computed cases. All malformed input is synthetic."""

import json
import time
from datetime import date, datetime
from random import Random
from unicodedata import ucd_3_2_0

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetpulse.functions import classification, documents, numbers, text, times
from fleetpulse.settings import DEFAULTS, Settings, Vocabulary
from tests.support import frame

LABELS = DEFAULTS.labels


@pytest.fixture(scope="module")
def evaluate(spark):
    """Return a helper that applies a column function and maps each input value to its result."""

    def run(column_fn, inputs, data_type="string"):
        df = frame(spark, f"value {data_type}", [(value,) for value in inputs])
        return dict(df.select("value", column_fn(F.col("value"))).collect())

    return run


def test_read_number_accepts_only_finite_decimals(evaluate):
    cases = {"3.6": 3.6, " -4 ": -4.0, "+.5": 0.5, "7.": 7.0, "1.5E-1": 0.15}
    cases |= dict.fromkeys(
        ["3,6", "3d", "NaN", "Infinity", "1e999", "0x1p3", "4\n", "٣", ".", "", None]
    )
    assert evaluate(numbers.read_number, cases) == cases


def test_read_integer_accepts_only_64_bit_integers(evaluate):
    cases = {
        " +012 ": 12,
        str(-(2**63)): -(2**63),
        str(2**63): None,
        "1.0": None,
        "1e3": None,
        "": None,
    }
    assert evaluate(numbers.read_integer, cases) == cases


def test_read_id_accepts_trailing_point_zero(evaluate):
    cases = {
        " 12 ": 12,
        "012": 12,
        "12.0": 12,
        "12.00": None,
        "12.5": None,
        "un-12": None,
        "9" * 20: None,
    }
    assert evaluate(numbers.read_id, cases) == cases


def test_round_half_even_rounds_scaled_double(evaluate):
    cases = {3.125: 3.12, 1.015: 1.01, 2.345: 2.35, None: None}
    assert (
        evaluate(lambda value: numbers.round_half_even(value, 2), cases, "double")
        == cases
    )
    rounded = evaluate(
        lambda value: numbers.round_half_even(value, 0), [24.5, 25.5, -0.2], "double"
    )
    assert list(map(str, rounded.values())) == ["24.0", "26.0", "0.0"]


def test_floor_division_is_exact_for_large_and_negative_values(evaluate):
    cases = {value: value // 7 for value in (-8, -7, -1, 0, 6, 2**62 + 3)}
    assert evaluate(lambda value: numbers.floor_div(value, 7), cases, "bigint") == cases


def test_epoch_millis_convert_to_local_minutes(evaluate):
    cases = {
        "1704067259999": datetime(2023, 12, 31, 21, 0),
        "-1": datetime(1969, 12, 31, 20, 59),
        "9214646399999": datetime(2261, 12, 31, 20, 59),
        "9214646400000": None,
        "-9214560000000": datetime(1677, 12, 31, 21, 0),
        "-9214560000001": None,
        "calculando": None,
    }

    def to_local_minute(value):
        return times.epoch_minute_to_local_time(
            times.millis_to_epoch_minute(times.read_millis(value)), DEFAULTS
        )

    assert evaluate(to_local_minute, cases) == cases


def test_timestamps_in_session_time_zone_dst_gap_are_not_shifted(evaluate):
    cases = {
        datetime(2023, 3, 12, 5, 30, 59, 999999): "2023-03-12 02:30:59",
        datetime(2023, 3, 12, 2, 30): "2023-03-11 23:30:00",
    }
    actual = evaluate(
        lambda utc: times.format_to_second(times.to_local_time(utc, DEFAULTS)),
        cases,
        "timestamp_ntz",
    )
    assert actual == cases


def test_month_starts_at_local_midnight(evaluate):
    cases = {
        datetime(2024, 2, 1, 2, 59, 59): date(2024, 1, 1),
        datetime(2024, 2, 1, 3): date(2024, 2, 1),
    }
    assert (
        evaluate(
            lambda value: times.to_local_month(value, DEFAULTS), cases, "timestamp_ntz"
        )
        == cases
    )


def test_strip_nonprintable_preserves_ascii_spaces(evaluate):
    cases = {"a\tb c\u00a0d\u200be\r\n ": "ab cde ", None: None}
    assert evaluate(text.strip_nonprintable, cases) == cases


def test_qr_code_is_serial_number_suffix(evaluate):
    cases = {"0123456789": "456789", "abc": "abc", "": ""}
    assert evaluate(text.qr_code, cases) == cases


def test_firmware_name_must_contain_a_letter(evaluate):
    cases = {"FwC-1.7": "FwC-1.7", "1.é": "1.é"} | dict.fromkeys(
        ["1.7", "", None], "Indefinido"
    )
    assert (
        evaluate(lambda value: text.format_firmware_name(value, LABELS), cases) == cases
    )


def test_extract_portfolio_uses_precedence_not_match_position(evaluate):
    cases = {
        "CARTEIRA 2": "Carteira 2",
        "carteira 10": "Carteira 1",
        "carteira 3, carteira 1": "Carteira 1",
        "carteira 4": "Carteira",
        "": "Vazio",
        None: "Vazio",
    }
    assert (
        evaluate(lambda value: classification.extract_portfolio(value, DEFAULTS), cases)
        == cases
    )


def test_extract_note_remark_removes_portfolio_and_applies_title_case(evaluate):
    cases = {
        "Carteira 1, cliente premium": "Cliente Premium",
        "carteira 10": "0",
        "sul-norte, carteira 3": "Sul-Norte",
        "a𝐚b": "A𝐚b",
        "ⅳ ⅳa": "Ⅳ Ⅳa",
        "ßa 中a ǆa ﬁm nºum": "Ssa 中A ǅa Fim Nºum",
        "\x1c a\x1db\x1f": "A\x1dB",
        "caixa d'água 3m": "Caixa D'Água 3M",
        "cartcarteira 1eira 2 nova": "Nova",
        "\u00a0 uma  VISITA\t\n": "Uma  Visita",
        "a" + " " * 200_000 + "b ": "A" + " " * 200_000 + "B",
    } | dict.fromkeys(["CARTEIRA 2", "", None], "Vazio")
    assert (
        evaluate(
            lambda value: classification.extract_note_remark(value, DEFAULTS), cases
        )
        == cases
    )


def test_capitalize_words_matches_python_for_unicode_3_2_characters(evaluate):
    # Java and Python use different Unicode versions, and ƛ and ɤ only gained uppercase forms in Unicode 16.
    stable_chars = (
        chr(code) for code in range(0x10000) if ucd_3_2_0.category(chr(code))[0] != "C"
    )
    notes = {f"{char}a".lower() for char in stable_chars if char not in "ƛɤ"}
    assert evaluate(text.capitalize_words, notes) == {
        note: note.title() for note in notes
    }


def test_measure_type_uses_first_matching_keyword_group(evaluate):
    cases = {
        "Consumo de corrente": "Vazão / Hidrômetro",
        "Status da pressão": "ON/OFF",
        "NÍVEL do tanque": "Nível",
        "Temperatura da pressão": "Pressão",
        "vazao": "Outro",
        None: "Outro",
    }
    assert (
        evaluate(
            lambda value: classification.classify_measure_type(value, DEFAULTS), cases
        )
        == cases
    )


def test_measure_type_supports_custom_vocabulary(evaluate):
    custom_settings = Settings(
        vocabulary=Vocabulary(measure_keywords={"Umidade": ["Umid"]})
    )
    cases = {"umidade do ar": "Umidade", "Pressão": "Outro"}
    assert (
        evaluate(
            lambda value: classification.classify_measure_type(value, custom_settings),
            cases,
        )
        == cases
    )


def test_sensor_version_prefers_hardware_over_firmware(spark):
    vibration = classification.VIBRATION_TYPE
    cases = [
        (vibration, None, None, "1.1"),
        (vibration, "1.2", "FwC-1.6", "1.2"),
        (vibration, "1.3", "FwC-1.6", "1.3"),
        ("Variante EX", "1.3", "FwC-1.6", "Indefinido"),
        (None, "1.3", "FwC-1.6", "Indefinido"),
    ]
    df = frame(
        spark, "kind string, hardware string, firmware string, expected string", cases
    )
    version = classification.classify_sensor_version(
        df.kind, df.hardware, df.firmware, DEFAULTS
    )
    assert df.filter(~version.eqNullSafe(df.expected)).collect() == []


def test_parse_json_fields_returns_top_level_values_verbatim(evaluate):
    cases = {
        '{"v": "a\\u00e9\\n"}': "aé\n",
        '{"v": true}': "true",
        '{"v": 1.30}': "1.30",
        '{"v" :\n12345678.5}': "12345678.5",
        '{"v": 1e999}': "1e999",
        '{"v" : "1.30"}': "1.30",
        '{"v": 1, "v": 2}': "2",
        '{"inner": {"v": 1.50}, "v": 2.50}': "2.50",
        '{"v":1.30, "inner": {"v":"1.2"}}': "1.30",
        '{"v":2023.10, "sub_v":"x"}': "2023.10",
        '{"v": "1.2", "inner": {"v": 1.30}}': "1.2",
        '{"v": -0}': "-0",
        '{"\\u0076": 1.50}': "1.50",
        '{"v": [ 1.50, {"a": "],"} ] }': '[ 1.50, {"a": "],"} ]',
        ' {"v": {"😀\\u00e9\\\\":\t[[],\n{}]}} \r\n': '{"😀\\u00e9\\\\":\t[[],\n{}]}',
        '{"w": {"v": 1.0}, "v": "[\\"😀\\\\\\u0001"}': '["😀\\\1',
    } | dict.fromkeys(['{"v": null}', '{"V": 1}', '{"inner": {"v": 1}}', "{}", None])
    assert (
        evaluate(
            lambda value: documents.parse_json_fields(value, ["v"], verbatim=["v"])[
                "v"
            ],
            cases,
        )
        == cases
    )


def test_malformed_or_non_object_json_returns_null(evaluate):
    valid_json = (
        '{"id": "a", "inner": {"list": [1, "}"]}, "type": "DAILY", "level": -7.5}'
    )
    invalid_docs = [valid_json[:length] for length in range(len(valid_json))]
    invalid_docs += [
        valid_json + suffix
        for suffix in (" x", "}", valid_json, f",{valid_json}", "]", "]garbage", ",{}]")
    ]
    invalid_docs += [f"[{valid_json}]", "[]", "null", '"id"']
    invalid_docs += ["{'id': 'a'}", '{"id": "a", "level": NaN}', '{"id": "a",}']
    invalid_docs += [
        '{"id": "a", "inner": {"on": tru}, "type": "x"}',
        '{"id": "a\\q", "type": "x"}',
    ]
    parsed = evaluate(
        lambda value: documents.parse_json_fields(value, ["id", "inner", "type"]),
        invalid_docs,
    )
    assert parsed == dict.fromkeys(invalid_docs)
    field_types = evaluate(
        lambda value: documents.infer_json_field_types(
            documents.blank_json_values(value)
        ),
        invalid_docs,
    )
    assert field_types == dict.fromkeys(invalid_docs)


def test_parse_first_measure_ignores_later_measures(evaluate):
    cases = {'{"measures": [{"label": "A"}, 3, {"label": "B"}]}': "A", "{}": None}
    cases |= dict.fromkeys(
        ['{"measures": [{}, {"label": "B"}]}', '{"measures": []}', '{"measures": 1}']
    )
    assert (
        evaluate(lambda value: documents.parse_first_measure(value)["label"], cases)
        == cases
    )


def test_parse_measures_returns_verbatim_labels_from_objects_only(evaluate):
    cases = {
        '{"measures": [{"label": 1.50}, {"label": "1.50"}, {"label": true}]}': [
            "1.50",
            "1.50",
            "true",
        ],
        json.dumps(
            {"measures": ['{"label": "A"}', [{"label": "B"}], {"label": "ç"}]}
        ): [None, None, "ç"],
        '{"measures": [null, {"label": "A"}]}': [None, "A"],
        '{"measures": {"a": {"label": 1}}}': None,
        '{"measures": [{"label": 1}]}]': None,
    }
    assert (
        evaluate(lambda value: documents.parse_measures(value)["label"], cases) == cases
    )


def test_measure_parsing_scales_linearly(evaluate):
    def time_parse(count):
        # The numeric element fails the typed parse, which forces the text-based fallback.
        details = json.dumps(
            {"measures": [{"label": "A, B", "unit": "]"}] * count + [3]}
        )
        start = time.perf_counter()
        first_labels = evaluate(
            lambda value: documents.parse_first_measure(value)["label"], [details]
        )
        assert first_labels == {details: "A, B"}
        return time.perf_counter() - start

    # A quadratic implementation would take 400 times as long.
    assert time_parse(40_000) < 40 * time_parse(2_000)


def test_typical_reports_skip_text_parsing_fallback(evaluate):
    cases = {
        '{"v": "1.3", "other": 3.5, "w": 30, "sub_v": -0, "note": "\\u00e9"}': False
    }
    cases |= dict.fromkeys(
        ['{"w": 1e3}', '{"v"   :-0}', '{"\\u0076": []}', '{"x": {"v" : 1.5}}'], True
    )
    assert (
        evaluate(
            lambda value: documents._may_have_reserialized_values(value, "vw"), cases
        )
        == cases
    )


def parse_reference_fields(document, keys):
    """Extract the expected fields, using Python's JSON decoder to validate the document and find where values end."""
    decoder = json.JSONDecoder(parse_constant=int)
    fields = {}
    try:
        if not isinstance(decoder.decode(document), dict):
            return None
    except ValueError:
        return None
    remaining = document.strip()[1:]
    while (remaining := remaining.lstrip(", \n")) != "}":
        key, end = decoder.raw_decode(remaining)
        remaining = remaining[end:].lstrip(": \n")
        value, end = decoder.raw_decode(remaining)
        fields[key], remaining = (
            value if value is None or isinstance(value, str) else remaining[:end]
        ), remaining[end:]
    return tuple(fields.get(key) for key in keys)


def test_parse_json_fields_matches_strict_parser_on_nested_and_malformed_json(evaluate):
    rng = Random(5)
    keys = ['"v"', '"w"', '"sub_v"', '"\\u0077"']
    scalars = ["1.30", "-0", "0", "2E3", "-12", "true", "null"]
    scalars += ['"1.2"', '"}],\\"v\\": 1"', '"[\\u00e9"', '""']

    def generate_object(depth):
        count = rng.randrange(4)
        members = (
            rng.choice(keys) + rng.choice([":", ": ", " :\n"]) + generate_value(depth)
            for _ in range(count)
        )
        return "{" + ", ".join(members) + "}"

    def generate_value(depth):
        if not depth or rng.random() < 0.6:
            return rng.choice(scalars)
        return rng.choice(
            [
                generate_object(depth - 1),
                f"[ {generate_value(depth - 1)},{generate_value(depth - 1)}]",
            ]
        )

    def corrupt(doc):
        index = rng.randint(0, len(doc))
        return (
            doc[:index]
            + rng.choice(["", *'[]{},:"0x'])
            + doc[index + rng.randrange(2) :]
        )

    valid_docs = [generate_object(depth) for depth in (0, 2) for _ in range(1500)]
    expected = {
        doc: parse_reference_fields(doc, "vw")
        for doc in [*valid_docs, *map(corrupt, valid_docs * 3)]
    }
    actual = evaluate(
        lambda value: documents.parse_json_fields(value, "vw", verbatim="vw"), expected
    )
    assert {
        doc: fields for doc, fields in actual.items() if fields != expected[doc]
    } == {}


JSON_EDGE_CASE_TEXT = st.text('as1": \\,{}é.', max_size=6)
NUMBERS = st.integers() | st.floats(allow_nan=False, allow_infinity=False)
JSON_VALUES = st.recursive(
    st.none() | st.booleans() | NUMBERS | JSON_EDGE_CASE_TEXT,
    lambda values: st.lists(values, max_size=2)
    | st.dictionaries(JSON_EDGE_CASE_TEXT, values, max_size=2),
    max_leaves=4,
)
JSON_TYPES = {
    type(None): "null",
    bool: "boolean",
    int: "number",
    float: "number",
    str: "string",
    list: "array",
    dict: "object",
}


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.tuples(JSON_EDGE_CASE_TEXT, JSON_VALUES), max_size=5),
        min_size=10,
        max_size=20,
    )
)
def test_type_inference_handles_blanked_values_and_duplicate_keys(evaluate, objects):
    expected = {
        "{"
        + ", ".join(f"{json.dumps(key)}: {json.dumps(value)}" for key, value in members)
        + "}": sorted(
            (key, JSON_TYPES[type(value)]) for key, value in dict(members).items()
        )
        for members in objects
    }
    actual = evaluate(
        lambda value: documents.infer_json_field_types(
            documents.blank_json_values(value)
        ),
        expected,
    )
    assert {
        document: sorted(members) for document, members in actual.items()
    } == expected
