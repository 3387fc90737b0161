"""Small input tables of edge-case rows. All data, including the malformed text, is synthetic."""

import json
import random

from hirewood.schemas import CATEGORY_CELLS, CELLS, FIELDS
from tests.helpers import timestamp_at, make_applicant_cells

MALFORMED_JSON = [
    " ",
    "ping",
    "{",
    '{"id": "1"',
    '{"id": "1"}}',
    '{"id": "1"} x',
    '{"id": "1"},{"id": "2"}',
    '{"id": "1"}]',
    "{}]}}",
    '{}],"1":[',
    '{}],"x":[{}',
    '{}]},"sealed":{"1":[{}',
    '{"id": "1",}',
    "{'id': '1'}",
    "{id: 1}",
    '{"id": NaN}',
    '{"id": -Infinity}',
    '{"id": 01}',
    '{"id": +1}',
    '{"id": .5}',
    '{"id": 1.}',
    '{"id": [1,]}',
    '{"id": "\\x"}',
    '{"other": "\\x"}',
    '{"id": "tab\there"}',
    '{"other": "line\nbreak"}',
    "/* note */ {}",
    "﻿{}",
    "nul",
    "1 2",
]
NON_OBJECT_JSON = ["null", "true", "3", '""', '"{}"', "[]", "[{}]", '[{"id": "1"}, 2]']
EDGE_CASE_OBJECTS = [
    "{}",
    ' \r\n{ "Age" :\t">35" }\n',
    '{"id": "1", "id": "2"}',
    '{"id": "1", "id": null}',
    '{"id": -7, "Age": true, "Gender": [1,"a"], "Country": {"a":null}, "YearsCode": 1.5}',
    '{"id": 123456789012345678901234567890}',
    '{"\\u0069d": "\\u00e9\\ud83e\\uddf0", "Country": "a \\"b\\", c\\\\"}',
    '{"id": "#1", "Age": " padded ", "Gender": "a\\rb", "Country": "a\\r\\nb", "EdLevel": "\\""}',
    '{"id": "", "Age": null}',
    '{"ID": "1", "age": "<35", "ID": "2", "": 1, "\\u00e9": 2, "Age ": 3}',
    '{"corrupt": "x", "sealed": 1}',
]
EDGE_CASE_NUMBERS = [
    None,
    "",
    " ",
    "0",
    "-0",
    "1",
    "+1",
    " 1 ",
    "1.0",
    "0.0",
    "10e-1",
    "007",
    "2",
    "-3.5",
    "4.5E4",
    "1e-30",
    "1e999",
    "2147483647",
    "2147483648",
    "9007199254740993",
    "9007199254740993.0",
    "9223372036854775807",
    "9223372036854775808",
    "NaN",
    "Infinity",
    "NA",
    "52,000",
    "1.",
    ".5",
    "1d",
    "0x10",
    "1\n",
    "\t1",
    "١",
]
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "man",
    "Man ",
    "Woman",
    "Yes",
    ">35",
    "é",
    "é",
    "￿",
    "🧰",
]
EDGE_CASE_JSON_VALUES = [
    "null",
    "true",
    "false",
    "1",
    "1.0",
    "1e0",
    "0",
    "-2.5",
    "1e999",
    '"1"',
    '" 7 "',
    '"true"',
    '"null"',
    '"NaN"',
    '""',
    '"a;b;"',
    '"Yes"',
    '"Man"',
    '"\\u003c35"',
    "[1]",
    '{"a": 1, "a": 2}',
]
EDGE_CASE_MODEL_LISTS = [
    "[]",
    "[1]",
    "[2, 1, 2, 3]",
    "[1, 3, 4, 5, 6, 7, 99]",
    '["1", "03", 3.0, 2e0, 1.5, 0, -1, null, true, [1], {"id": 1}, "best", " 1"]',
    "[999999999999999999, 9999999999999999999]",
    "[999999999999999998]",
    '"[1]"',
    "null",
    "1",
    "{}",
]
EDGE_CASE_MODEL_REFS = [*"12345678", "03", "0", "best", "1\n", "9" * 18, "9" * 19]


def make_payload(**overrides):
    return json.dumps(dict(zip(FIELDS, make_applicant_cells(**overrides), strict=True)))


def metadata(num_features, num_trees, classes=2):
    return json.dumps(
        {"numFeatures": num_features, "numClasses": classes, "numTrees": num_trees}
    )


def make_stump(
    save_id,
    tree_no,
    feature_index,
    split_values,
    left_stats,
    right_stats,
    categories=-1,
):
    """Return the node rows of a single-split tree, with non-contiguous, unsorted node IDs."""
    root_stats = [a + b for a, b in zip(left_stats, right_stats, strict=True)]
    return [
        (save_id, tree_no, 9, left_stats, -1, -1, -1, [], -1),
        (
            save_id,
            tree_no,
            0,
            root_stats,
            9,
            4,
            feature_index,
            split_values,
            categories,
        ),
        (save_id, tree_no, 4, right_stats, -1, -1, -1, [], -1),
    ]


def tables():
    return {
        "survey_lines": _make_survey_lines(),
        **_make_messages_and_commits(),
        **_make_batches(),
        **_make_models(),
        **_make_requests_and_history(),
    }


def _make_cell_overrides():
    numeric_cols = (
        "applicant_id",
        "employment",
        "yearscode",
        "computerskills",
        "employed",
    )
    string_cols = ("age", "accessibility", "edlevel", "mentalhealth", *CATEGORY_CELLS)
    return [
        {column: value} for column in numeric_cols for value in EDGE_CASE_NUMBERS
    ] + [
        {column: value, "employed": str(i % 2)}
        for column in string_cols
        for i, value in enumerate(EDGE_CASE_STRINGS)
    ]


def _make_survey_lines():
    header = ",".join(FIELDS)
    records = [
        "1,2",
        "1",
        "1,2,3,",
        "",
        " , ",
        ",",
        '""',
        '"a,""b""","c\r\nd"',
        "a\\,b",
        "é,🧰}",
    ]
    records += ['"cut off', 'a"b,c', '"a"b,c', ' "a",b', "a\nb", "a\r", "a,b", "1,2"]
    files = {
        "usual.csv": [
            header,
            *(",".join(make_applicant_cells(employed=str(n % 2))) for n in range(6)),
            header,
        ],
        "reversed.csv": [
            ",".join(reversed(FIELDS)),
            ",".join(reversed(make_applicant_cells())),
        ],
        "pairs.csv": ['a,"b"', *records],
        "partial.csv": ["Employed,id,", "1,2,3"],
        "header only.csv": [header],
        "repeated name.csv": ['a,"a"', *records],
        "reserved name.csv": ["a,null", "1,2"],
        "malformed header.csv": ['a,"b', "1,2"],
        "empty header.csv": ["", "1"],
    }
    rows = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    return [*rows, ("no header.csv", 2, "1,2")]


def _make_messages_and_commits():
    rng = random.Random(1)
    valid = [make_payload(**overrides) for overrides in _make_cell_overrides()]
    invalid = [None, "", *MALFORMED_JSON, *NON_OBJECT_JSON]
    payloads_by_topic = {
        "clean": valid,
        "mixed/feed é": valid[:40] + EDGE_CASE_OBJECTS + invalid + valid[:70],
        "only-bad": invalid[:3],
        "": valid[:1],
        "x" * 300: valid[:2],
        "nul\0": valid[:1],
    }
    messages = []
    for topic, payloads in payloads_by_topic.items():
        offset, arrival_seconds = 65_500, 0.0
        for payload in payloads:
            offset += rng.choice([1, 1, 1, 7])
            arrival_seconds += rng.choice([0, 0, 0.25, 1, 2, 5, -3, -12, 10, 14])
            delay = rng.choice([None, 0, -5, 10, 10.000001, 900])
            sent_at = None if delay is None else timestamp_at(arrival_seconds - delay)
            messages.append(
                (topic, offset, timestamp_at(arrival_seconds), sent_at, payload)
            )
    commits = [
        (
            f"group {group_no}",
            topic,
            timestamp_at(rng.choice([0, 60])),
            rng.choice([None, offset]),
        )
        for group_no in range(40)
        for topic, offset, *_ in rng.sample(messages, 3)
    ]
    commits += [
        ("early", "clean", timestamp_at(0), 0),
        ("done", "clean", timestamp_at(0), 10**9),
    ]
    commits += [("lost", "?", timestamp_at(0), 5)]
    messages += rng.sample(messages, 40)
    rng.shuffle(messages)
    return {"topic_messages": messages, "consumer_commits": commits + commits[:5]}


def _make_batches():
    rows_by_file = {
        "output1.csv": [
            make_applicant_cells(**overrides) for overrides in _make_cell_overrides()
        ],
        "output10.csv": [
            make_applicant_cells(),
            make_applicant_cells(),
            make_applicant_cells(applicant_id="2147483648", employment="NaN"),
        ],
        "output2.csv": [make_applicant_cells(employed="0")],
        "output03.csv": [],
        "output4.csv": [make_applicant_cells(employed="yes"), (None,) * len(CELLS)],
        "output5 (hired).csv": [
            make_applicant_cells(),
            make_applicant_cells(country="Sudland", employed=""),
        ],
        "output1234567890.csv": [(None,) * len(CELLS)],
        "output6.CSV": [make_applicant_cells()],
        "output7.csv\n": [make_applicant_cells()],
        "../a+b %41=é.csv": [
            make_applicant_cells(yearscode=str(n), employed=str(n // 5))
            for n in range(10)
        ],
        "nul\0.csv": [make_applicant_cells()],
        "output8.csv._COPYING_": [make_applicant_cells()],
        ".csv": [make_applicant_cells()],
        "": [make_applicant_cells()],
    }
    files = [
        (file_id, name, timestamp_at(file_id % 3 * 50))
        for file_id, name in enumerate(rows_by_file)
    ]
    rows = [
        (file_id, line_no, *row)
        for file_id, file_rows in enumerate(
            [*rows_by_file.values(), [make_applicant_cells()]]
        )
        for line_no, row in enumerate(file_rows, 2)
    ]
    return {"batch_files": files, "batch_rows": rows}


def _make_models():
    prefix = "rf_employment_model_"
    saved_models = [
        (20, "1", 0, metadata(12, 1)),
        (11, "1", 50, metadata(12, 2)),
        (10, "1", 50, metadata(12, 1)),
        (
            12,
            "2",
            0,
            '{"numTrees": 5, "numFeatures": 12, "numClasses": 3, "numTrees": 1}',
        ),
        (0, "3", 100, metadata(12, 1, classes=1)),
        (14, "4", 0, metadata(9, 2)),
        (15, "5", 0, metadata(12, 1)),
        (16, "5", 70, metadata(12, 3)),
        (17, "6", 0, '{"numFeatures": 12.0, "numClasses": 2, "numTrees": 1}'),
        (18, "7", 0, None),
        (19, "8", 0, metadata(9, 1)),
        (21, "best", 0, metadata(12, 1)),
        (22, "03", 0, metadata(12, 1)),
        (23, "20", 0, '{"numFeatures": "12", "numClasses": 2, "numTrees": 1}'),
        (24, "21", 0, metadata(12, 2**31)),
        (25, "22", 0, metadata(12, 0)),
        (26, "23", 0, metadata(12, 1) + "}"),
    ]
    nodes = [
        *make_stump(11, 0, 7, [1.0], [3.0, 1.0], [1.0, 3.0]),
        *make_stump(11, 5, 3, [0.5], [1.0, 0.0], [1.0, 3.0]),
        *make_stump(12, 0, 10, [1.0], [1.0, 1.0, 2.0], [1.0, 2.0, 2.0]),
        (0, 0, 0, [4.0], -1, -1, -1, [], -1),
        *make_stump(14, 0, 5, [2.0, 0.0], [1.0, 9.0], [3.0, 1.0], categories=3),
        *make_stump(14, 1, 1, [1.0], [1.0, 0.0], [1.0, 3.0]),
    ]
    for save_id in (20, 10, 15, 16, 17, 19, 21, 22, 23, 26, 404):
        nodes += make_stump(save_id, 0, 0, [0.5], [1.0, 2.0], [2.0, 1.0])
    categories_by_column = {
        "gender": ["Woman", "Man", "é", ""],
        "mainbranch": ["Dev"],
        "country": ["Sudland", "Norland"],
        "haveworkedwith": ["Ada;Go"],
    }
    return {
        "saved_models": [
            (id_, prefix + ref, timestamp_at(seconds), meta)
            for id_, ref, seconds, meta in saved_models
        ],
        "model_nodes": nodes,
        "model_categories": [(14, *entry) for entry in categories_by_column.items()]
        + [(19, "gender", [])],
    }


def _make_requests_and_history():
    rng = random.Random(2)
    keys = (
        "age",
        "accessibility",
        "employment",
        "gender",
        "yearscode",
        "haveworkedwith",
    )
    bodies = [
        f'{{"{key}": {value}, "model_ids": [1, 2]}}'
        for key in keys
        for value in EDGE_CASE_JSON_VALUES
    ]
    bodies += ["", *MALFORMED_JSON, *NON_OBJECT_JSON, *EDGE_CASE_OBJECTS]
    bodies += [
        '{"yearscode": "x", "yearscode": 2}',
        '{"Age": ">35", "trace": {"age": ">35"}}',
        '{"yearscodepro": null, "computerskills": [], "haveworkedwith": 1, "model_ids": 1}',
    ]
    model_id_bodies = [f'{{"model_ids": {ids}}}' for ids in EDGE_CASE_MODEL_LISTS]
    paths = ["/predict-employed/1", "/predict-multi-models", "/aggregate-predict"]
    calls = [
        (path, body)
        for path in paths
        for body in [None, *bodies, *model_id_bodies, *model_id_bodies]
    ]
    calls += [
        (f"/predict-employed/{ref}", body)
        for ref in EDGE_CASE_MODEL_REFS
        for body in ["{}"] * 4
    ]
    other_paths = [
        "/history",
        "/history/",
        "/predict-employed/",
        "/predict-employed/1/",
        "",
        "/HISTORY",
    ]
    calls += [
        (path, body) for path in other_paths for body in (None, '{"yearscode": null}')
    ]
    requests = [
        (request_id, timestamp_at(rng.randrange(13) * 10), *call)
        for request_id, call in enumerate(calls)
    ]
    statuses = ["Employed", "Unemployed", "Other", "employed"]
    history = [
        (
            entry_id,
            timestamp_at(rng.choice([0, 30, 60, -4000, 9000])),
            ref,
            body,
            rng.choice(statuses),
        )
        for entry_id, body in enumerate(bodies * 2)
        for ref in [rng.choice(EDGE_CASE_MODEL_REFS + ["1", "2"] * 4)]
    ]
    return {"api_requests": requests + requests[::9], "prediction_history": history}
