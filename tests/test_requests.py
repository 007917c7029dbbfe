"""Tests for request validation. The request bodies are synthetic, and many are intentionally malformed."""

import json
from riskloom.operators.requests import build_accepted_features, check_requests
from riskloom.plans import inputs
from riskloom.sources.small_tables import create_local_df
from riskloom.sources.tables import read_table
from tests.support import collect_sorted_tuples

REQUIRED_FIELDS_JSON = '"AMT_INCOME_TOTAL": 90000, "AMT_CREDIT": 270000.0, "DAYS_BIRTH": -14600, "CODE_GENDER": "F"'
VALID_BODY = f"{{{REQUIRED_FIELDS_JSON}}}"


def plus(members: str) -> str:
    return f"{{{REQUIRED_FIELDS_JSON}, {members}}}"


def make_requests_df(spark, bodies):
    return create_local_df(spark, enumerate(bodies), "request_id bigint, body string")


def collect_violations(spark, bodies) -> dict[str, str | None]:
    """Map each request body to its violations, or to None if it is accepted."""
    rows = collect_sorted_tuples(
        check_requests(make_requests_df(spark, bodies)),
        "body",
        "accepted",
        "violations",
    )
    return {
        body: None if accepted else violations for body, accepted, violations in rows
    }


def test_rejects_body_that_is_not_a_single_json_object(spark):
    bodies = [
        None,
        "",
        " ",
        "null",
        "7",
        '"text"',
        "hello",
        f"[{VALID_BODY}]",
        VALID_BODY[:-1],
        VALID_BODY[:-2],
        VALID_BODY.replace('"', "'"),
    ]
    bodies += [
        VALID_BODY + suffix
        for suffix in (
            " x",
            VALID_BODY,
            f",{VALID_BODY}",
            "]",
            ',{"":0}]',
            ',{"',
            '"',
            "}",
            ",",
        )
    ]
    bodies += [
        plus(member)
        for member in (
            "",
            '"A": NaN',
            '"A": 01',
            "A: 1",
            '"A": "raw\nbreak"',
            '"A": "\\x"',
            '"A": 1 /* */',
        )
    ]
    bodies += [
        plus(member) for member in ('"A": 01.5', '"A": 1.', '"A": 1.5.5', "1.5: 2")
    ]
    assert collect_violations(spark, bodies) == dict.fromkeys(bodies, "body")


def test_accepts_coercible_values_and_valid_json_variants(spark):
    members = [
        '"AMT_ANNUITY": "1500.5", "CNT_CHILDREN": "2", "REGION_RATING_CLIENT": 2.0, "DAYS_EMPLOYED": -1e3',
        '"EXT_SOURCE_1": 0, "EXT_SOURCE_2": 1, "EXT_SOURCE_3": null, "FLAG_OWN_CAR": null',
        '"DAYS_EMPLOYED": 9223372036854775807',
        '"EXT_SOURCE_1": 7, "EXT_SOURCE_1": 0.5',
        '"OCCUPATION_TYPE": "12", "ORGANIZATION_TYPE": "", "NAME_INCOME_TYPE": "a \\"b\\" \\\\"',
        '"\\u0043ODE_GENDER": "\\u004d"',
        f'"OCCUPATION_TYPE": {json.dumps(chr(34) * 100_000)}',
    ]
    bodies = [f"\n {VALID_BODY}\r\n", *map(plus, members)]
    assert collect_violations(spark, bodies) == dict.fromkeys(bodies)


def test_violations_list_invalid_fields_deduplicated_and_sorted(spark):
    expected = {
        "{}": "AMT_CREDIT,AMT_INCOME_TOTAL,CODE_GENDER,DAYS_BIRTH",
        plus(
            '"AMT_CREDIT": null, "DAYS_BIRTH": 0, "CODE_GENDER": "f"'
        ): "AMT_CREDIT,CODE_GENDER,DAYS_BIRTH",
        plus(
            '"zeta": null, "amt_credit": 1, "zeta": 2, "AMT_CREDIT ": 1'
        ): "AMT_CREDIT ,amt_credit,zeta",
        plus('"": 1'): "",
    }
    invalid_values = {
        "AMT_ANNUITY": [
            "0",
            "-1",
            "1e999",
            '" 5"',
            '"5 "',
            '""',
            '"Infinity"',
            '"1,000"',
            "true",
            "[5]",
        ],
        "EXT_SOURCE_2": ["1.0001", "-0.1", '"NaN"'],
        "CNT_CHILDREN": ["1.5", "-1", '"2.5"', "false"],
        "DAYS_EMPLOYED": ["9223372036854775808", "1e30"],
        "REGION_RATING_CLIENT": ["0", "4"],
        "CNT_FAM_MEMBERS": ["0.9"],
        "FLAG_OWN_CAR": ['"y"', '"Y "', "true", '""'],
        "OCCUPATION_TYPE": ["12", "true", '["a"]', '{"a": 1, "a": 2}'],
    }
    expected |= {
        plus(f'"{field}": {value}'): field
        for field, values in invalid_values.items()
        for value in values
    }
    assert collect_violations(spark, expected) == expected


def test_quoted_and_unquoted_integers_are_parsed_without_precision_loss(spark):
    values = {
        "9007199254740992.5": None,
        "2.00000000000000000001": None,
        "1e-400": None,
        "9223372036854775807.0": 2**63 - 1,
        "9007199254740993.0": 2**53 + 1,
        "-92233720368547758.08e2": -(2**63),
        "922337203685477580.8e1": None,
        "1200e-2": 12,
        "0.0e99999999999": 0,
        "1e99999999999": None,
    }
    expected = {
        plus(f'"DAYS_EMPLOYED": {literal}'): value
        for text, value in values.items()
        for literal in (text, f'"{text}"')
    }
    rows = collect_sorted_tuples(
        check_requests(make_requests_df(spark, expected)),
        "body",
        "days_employed",
        "violations",
    )
    assert {body: value for body, value, _ in rows} == expected
    assert all(
        violations == ("DAYS_EMPLOYED" if value is None else "")
        for _, value, violations in rows
    )


def test_features_are_derived_as_in_training(spark):
    bodies = [
        VALID_BODY,
        plus('"DAYS_EMPLOYED": "365243", "CODE_GENDER": "XNA"'),
        plus('"DAYS_EMPLOYED": -1460'),
    ]
    columns = [
        "code_gender",
        "days_employed",
        "days_employed_anom",
        "employed_birth_ratio",
        "credit_income_ratio",
    ]
    assert collect_sorted_tuples(
        build_accepted_features(make_requests_df(spark, bodies)), "request_id", *columns
    ) == [
        (0, "F", None, 0, None, 3.0),
        (1, None, None, 1, None, 3.0),
        (2, "F", -1460, 0, 0.1, 3.0),
    ]
