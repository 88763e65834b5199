"""Tests for strict payload parsing. All malformed inputs here are synthetic."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from rollbook.functions.parsing import TIME_OF_DAY, parse_json_map, strict_cast
from rollbook.model.tables import GRADE_TYPE

VALID_INPUTS = {
    "int": {
        "7": "7",
        " +007 ": "7",
        "-0": "0",
        "-2147483648": "-2147483648",
        "0" * 30 + "1": "1",
    },
    "bigint": {"9223372036854775807": "9223372036854775807"},
    GRADE_TYPE: {
        "59.995": "60.00",
        "-59.995": "-60.00",
        "-0.004": "0.00",
        "+999.994": "999.99",
        "0" * 50 + "7": "7.00",
        "59.994" + "9" * 60: "59.99",
    },
    "date": {
        "2024-02-29": "2024-02-29",
        "0001-01-01": "0001-01-01",
        "1582-10-10": "1582-10-10",
    },
    "timestamp_ntz": {" 2024-03-10 02:30:00": "2024-03-10 02:30:00"},
    TIME_OF_DAY: {
        "00:00": "0",
        "09:30:15": "34215",
        "24:00": "86400",
        " 24:00:00 ": "86400",
    },
}
INVALID_INPUTS = {
    "int": [
        "",
        " ",
        "1.0",
        "1e1",
        "2147483648",
        "\t1",
        "1\n",
        "1 1",
        "\u0661",
        "--1",
        "0x1",
    ],
    "bigint": ["9223372036854775808", "1L"],
    GRADE_TYPE: ["999.995", "-1000", ".5", "5.", "71,5", "1e1", "NaN", "9" * 60],
    "date": [
        "2023-02-29",
        "2024-2-1",
        "0000-01-01",
        "2024-01-01 00:00:00",
        "2024-13-01",
        "today",
    ],
    "timestamp_ntz": [
        "2024-01-01",
        "2024-01-01T10:00:00",
        "2024-01-01 24:00:00",
        "2024-02-30 01:00:00",
    ],
    TIME_OF_DAY: [
        "9:00",
        "24:01",
        "24:00:01",
        "10:60",
        "10:00:60",
        "36000",
        "10:00:00.5",
    ],
}


def collect_json_members(spark, payloads):
    df = spark.createDataFrame([(payload,) for payload in payloads], "payload string")
    return [row[0] for row in df.select(parse_json_map(col("payload"))).collect()]


def test_strict_cast_accepts_only_valid_inputs(spark):
    for value_type, valid_cases in VALID_INPUTS.items():
        expected = valid_cases | dict.fromkeys(INVALID_INPUTS[value_type])
        input_df = spark.createDataFrame([(text,) for text in expected], "text string")
        typed_df = input_df.select(
            "text", strict_cast("text", value_type).cast("string")
        )
        assert dict(typed_df.collect()) == expected


def test_returns_null_unless_payload_is_single_valid_json_object(spark):
    payloads = [
        *(
            None,
            "",
            " ",
            "null",
            "7",
            '"text"',
            "[]",
            '[{"a": 1}]',
            '{"a": 1',
            '{"a": 1} x',
        ),
        *(
            '{"a": 1}{"a": 2}',
            '{"a": 1},{"a": 2}',
            '{"a": 1}]',
            '{},{"end": 0}]',
            '{"a": 1},',
        ),
        *(
            "{'a': 1}",
            "{a: 1}",
            '{"a": NaN}',
            '{"a": 01}',
            '{"a": 1.}',
            '{"a": +1}',
            '{"a": 1,}',
        ),
        *(
            '{"a": 01.5}',
            '{"a": "raw\nbreak"}',
            '{"a": 1 /* note */}',
            '{"a": "\\x"}',
            "\ufeff{}",
        ),
    ]
    assert collect_json_members(spark, payloads) == [None] * len(payloads)


def test_unquoted_literals_preserve_original_text(spark):
    payload = '\n{"a":12.50, "b" : 1e2,"c":-0,"d":true,"e":null,"f":"x\\": 1.50","g":": 2.0"} '
    expected = {"a": "12.50", "b": "1e2", "c": "-0", "d": "true", "e": None}
    assert collect_json_members(spark, [payload, "{}"]) == [
        expected | {"f": 'x": 1.50', "g": ": 2.0"},
        {},
    ]


def test_nested_values_are_returned_as_compact_json(spark):
    assert collect_json_members(
        spark, ['{"a": {"x": 1.5, "y": [2]}, "b": [1, {"z": 2}], "c": 1e2}']
    ) == [{"a": '{"x":1.5,"y":[2]}', "b": '[1,{"z":2}]', "c": "1e2"}]


def test_large_and_deeply_nested_payloads_do_not_raise(spark):
    text = '"\\' * 200_000
    wide_record = {f"member{n}": "x" for n in range(20_000)} | {
        "text": text,
        "grade": 71.5,
    }
    nested_payload = '{"a":' * 5000 + "1.5" + "}" * 5000
    assert collect_json_members(spark, [json.dumps(wide_record), nested_payload]) == [
        wide_record | {"grade": "71.5"},
        None,
    ]


EDGE_CASE_TEXT = st.text('"\\:,{}[] -0.e1\né', max_size=8)
SCALAR_VALUES = (
    st.none()
    | EDGE_CASE_TEXT
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.dictionaries(EDGE_CASE_TEXT, SCALAR_VALUES, max_size=4),
        min_size=20,
        max_size=40,
    )
)
def test_any_flat_object_round_trips(spark, records):
    def to_text(value):
        return value if value is None or isinstance(value, str) else json.dumps(value)

    assert collect_json_members(spark, map(json.dumps, records)) == [
        {name: to_text(value) for name, value in record.items()} for record in records
    ]


def test_deeply_nested_member_does_not_affect_siblings(spark):
    numbers = ["1e2", "59.99499999999999999", "0.0001", "1.50"]
    actual = collect_json_members(
        spark, [f'{{"x":{{"y":{{}}}},"a":{number}}}' for number in numbers]
    )
    assert actual == [{"x": '{"y":{}}', "a": number} for number in numbers]


NESTED_VALUES = st.recursive(
    SCALAR_VALUES,
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(EDGE_CASE_TEXT, children, max_size=2),
    max_leaves=5,
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.dictionaries(EDGE_CASE_TEXT, NESTED_VALUES, max_size=4),
        min_size=10,
        max_size=20,
    )
)
def test_scalar_members_preserve_text_alongside_nested_members(spark, records):
    payloads = [json.dumps(record) for record in records]
    for payload, members in zip(
        payloads, collect_json_members(spark, payloads), strict=True
    ):
        expected = json.loads(payload, parse_float=str, parse_int=str)
        assert members.keys() == expected.keys()
        for name, value in expected.items():
            assert isinstance(value, list | dict) or members[name] == value
