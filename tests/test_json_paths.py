import json
from collections import defaultdict

import pytest

from orderlake.profiling.json_paths import flatten_json, profile_run_metadata
from tests.made_up_tables import RUN_PAYLOADS
from tests.support import assert_rows, make_df, query

TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}

# Synthetic JSON payloads; the later entries are intentionally malformed.
TEXTS = [
    ' {\n"a" : {"b/c": [1, -2.5e-3, [], {}, [null, true]], "~": "7", "": {"": 0.000000000000000000001}}, "A": 1 } ',
    '{"a": {"gone": 1}, "b": [{"x": 1, "x": "last"}], "a": [2], "\\u00e9 \\"": "\\ud83d\\ude97", "0": false}',
    "[1e999, -1e999, 123456789012345678901234567890123456789012, 9007199254740993, 376344689.9568521, 1E2]",
    '"Infinity"',
    "[[[[[[3]]]]]]",
    *(
        "1, 2",
        "1]",
        "{} {}",
        "NaN",
        "[01]",
        "{'a': 1}",
        '{"a": 1,}',
        '"tab\there"',
        " ",
        "nul",
    ),
]


def expected_json_values(payload):
    def walk(path, value):
        yield path, TYPES[type(value)], (
            None if isinstance(value, (dict, list)) else value
        )
        children = (
            value.items()
            if isinstance(value, dict)
            else enumerate(value) if isinstance(value, list) else ()
        )
        for name, child in children:
            yield from walk(
                f"{path}/{str(name).replace('~', '~0').replace('/', '~1')}", child
            )

    try:
        return list(walk("", json.loads(payload, parse_int=float, parse_constant=int)))
    except (TypeError, ValueError):
        return [("", "corrupt", None)]


def test_flatten_json_types_and_values_match_python_parser(spark):
    payloads = dict(enumerate(TEXTS + RUN_PAYLOADS))
    rows = flatten_json(
        make_df(spark, "key long, node string", payloads.items()), "key", "node"
    ).collect()
    extractors = {
        "number": lambda row: row.number,
        "boolean": lambda row: row.value == "true",
    }
    actual = {
        row[:3]: extractors.get(row.json_type, lambda r: r.value)(row) for row in rows
    }
    assert actual == {
        (key, path, json_type): value
        for key in payloads
        for path, json_type, value in expected_json_values(payloads[key])
    }
    assert (
        len(rows) == len(actual)
        and spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"
    )


@pytest.mark.parametrize("folder", ["sample", "awkward", "empty"])
def test_run_metadata_profile_matches_python_reference(request, spark_at_scale, folder):
    folder = request.getfixturevalue(folder)
    run_ids = defaultdict(list)
    numbers = defaultdict(list)
    for run_id, payload in query(folder, "SELECT run_id, metadata FROM run_metadata"):
        for path, json_type, value in expected_json_values(payload):
            run_ids[path, json_type].append(run_id)
            numbers[path, json_type] += [value] * (json_type == "number")
    ranges = {
        key: (min(values, default=None), max(values, default=None))
        for key, values in numbers.items()
    }
    expected = [
        (*key, len(ids), min(ids), max(ids), *ranges[key])
        for key, ids in run_ids.items()
    ]
    assert_rows(profile_run_metadata(spark_at_scale, folder), expected)
