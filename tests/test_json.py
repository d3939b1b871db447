"""Tests that JSON documents exceeding Spark's parser limits give the same results as those within the limits."""

import io
import json

import pytest
from hypothesis import given
from hypothesis import strategies as st

from prepmill.kernels.listed_json import iter_json_array_elements
from prepmill.kernels.oversized_json import abridge
from prepmill.operators.models.requests import RequestRouter
from prepmill.plans.inputs import load_model_repository
from prepmill.sources.tables import local_table
from tests.support import assert_same_rows

LONG_TEXT = "x" * 21_000_000
DEEPLY_NESTED_JSON = "[" * 50_000 + "]" * 50_000
REQUEST_SCHEMA = "request_id bigint, model string, body string"


@given(
    st.lists(
        st.sampled_from([*'[]{},:" \\-.e01', '"a"', "true", "null", "NaN"]), max_size=9
    ).map("".join)
)
def test_abridge_accepts_only_valid_json(text):
    try:
        expected = [json.loads(text, parse_constant=int)]
    except ValueError:
        expected = None
    result = abridge(text)
    assert (result and [json.loads(result[0])]) == expected


@pytest.mark.parametrize("inner", ["1,", "}{", '"]"]', "{1:2}"])
def test_abridge_detects_deeply_nested_syntax_errors(inner):
    assert abridge("[" * 500 + inner + "]" * 500) is None


@pytest.mark.parametrize("chunk_size", [1, 7, 1000])
@pytest.mark.parametrize("indent", [None, 2])
def test_parses_array_elements_across_chunk_boundaries(chunk_size, indent):
    elements = [{"a": 'é ] " }', "data": [1]}, -1234.5e-30, [], None, "x" * 50]
    text = json.dumps(
        {"version": 12.25, "other": {"data": [0]}, "data": elements, "after": []},
        indent=indent,
    )
    assert (
        list(
            map(
                json.loads,
                iter_json_array_elements(io.StringIO(text), "data", chunk_size),
            )
        )
        == elements
    )
    assert list(iter_json_array_elements(io.StringIO(text), "after", chunk_size)) == []


def test_reads_array_elements_lazily():
    stream = io.StringIO(json.dumps({"data": [{"n": n} for n in range(1000)]}))
    assert next(iter_json_array_elements(stream, "data", 16)) == '{"n": 0}'
    assert stream.tell() <= 32


@pytest.mark.parametrize(
    "text",
    ["", "[1]", '{"data": [1, 2', '{"data": [1,]}', '{"data": 3}', '{"data": [{1}]}'],
)
def test_malformed_array_raises(text):
    with pytest.raises(ValueError, match="malformed"):
        list(iter_json_array_elements(io.StringIO(text), "data", 4))


def test_handles_oversized_and_deeply_nested_requests(spark, data):
    notes = [
        "0",
        f'"{LONG_TEXT}"',
        DEEPLY_NESTED_JSON,
        "9" * 5000,
        f'{{"{"k" * 60_000}": 1}}',
        '1, "note": 2',
    ]
    notes += [DEEPLY_NESTED_JSON[:-1], DEEPLY_NESTED_JSON + "}"]
    rows = [
        (n, "air_linear", f'{{"instances": [[2010, 9, 9, 3000]], "note": {x}}}')
        for n, x in enumerate(notes)
    ]
    responses_df = RequestRouter(load_model_repository(spark, data.path)).answer(
        local_table(spark, rows, REQUEST_SCHEMA)
    )
    expected = [*((n, 200, ["Y"]) for n in range(6)), (6, 400, None), (7, 400, None)]
    assert_same_rows(
        responses_df.select("request_id", "status", "predictions"), expected
    )
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"
