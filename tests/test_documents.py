"""Tests for parsing option chain JSON payloads. All malformed payloads are synthetic."""

import json
from random import Random

from chaindesk.functions.json_text import parse_objects
from chaindesk.operators.positions import parse_positions
from tests.support.rows import frame, make_snapshot, collect_tuples

HIGH_PRECISION_DECIMAL = "1234567890.12345678"


def snapshots(spark, payloads):
    return frame(
        spark, "chain_snapshots", [make_snapshot(0, payload) for payload in payloads]
    )


def test_non_string_position_values_preserve_raw_json(spark):
    literals = [
        "12345678.5",
        "1.50",
        "1e3",
        "-0",
        "1" * 30,
        "true",
        "[1.50,2E+2]",
        '{"securityId":1.0,"a":"7.10"}',
    ]
    cases = {literal: literal for literal in literals} | {
        '" 1.50"': " 1.50",
        r'"a\": 1.50"': 'a": 1.50',
        "null": None,
    }
    payloads = [
        *(f'[{{"securityId" : {literal}}}]' for literal in cases),
        "[{1.5: 2}]",
        '[{"securityId": 01.5}]',
    ]
    position_lists = frame(
        spark,
        "position_lists",
        [{"http_status": 200, "payload": payload} for payload in payloads],
    )
    assert collect_tuples(
        parse_positions(position_lists), "observation_id", "security_id"
    ) == list(enumerate(cases.values(), 1))


def generate_mutations(text, count=1500):
    rng = Random(0)
    tokens = [
        *"{}[]\",:'\\ 0.-ex\n",
        "",
        "",
        "null",
        "NaN",
        "{}",
        ',"a":1',
        "],[",
        "/**/",
    ]
    for _ in range(count):
        offset = rng.choice([rng.randrange(len(text))] * 9 + [len(text)])
        yield text[:offset] + rng.choice(tokens) + text[
            offset + rng.choice([0, 1, 1, 2, len(text)]) :
        ]


def parse_strict_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None


def test_parse_objects_accepts_same_arrays_as_strict_parser(spark):
    def is_array_of_objects(value):
        return isinstance(value, list) and all(
            isinstance(element, dict) for element in value
        )

    payloads = list(
        generate_mutations('[{"kind":"a","n":1.5},{"kind":null,"more":[1,{}]},{}]')
    )
    expected = [
        (snapshot_id,)
        for snapshot_id, text in enumerate(payloads, 1)
        if is_array_of_objects(parse_strict_json(text))
    ]
    accepted = snapshots(spark, payloads).filter(
        parse_objects("payload", "kind: string").isNotNull()
    )
    assert collect_tuples(accepted, "snapshot_id") == expected
