"""Row-by-row reference implementations in plain Python, used to verify the Spark jobs."""

import json
import math
import re
from collections import defaultdict
from fractions import Fraction

from hirewood.schemas import FIELDS, NUMBER_CELLS


def cut(timestamps, max_size, max_age, batch_start=None):
    """Return (batch number, position in batch, close reason or None) for each timestamp."""
    assignments, batch_no, position = [], 1, 0
    for ts in timestamps:
        batch_start = ts if batch_start is None else batch_start
        position = position + 1
        close_reason = (
            "size"
            if position == max_size
            else "age" if ts - batch_start >= max_age else None
        )
        assignments.append((batch_no, position, close_reason))
        if close_reason:
            batch_no = batch_no + 1
            position = 0
            batch_start = ts
    return assignments


def parse_json(text):
    """Parse `text` as a JSON object, or return the rejection reason."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(text or "", parse_constant=reject_constant)
    except ValueError:
        return "not_json"
    return value if isinstance(value, dict) else "not_object"


def get_rejection_reason(payload):
    if not payload:
        return "empty"
    record = parse_json(payload)
    if isinstance(record, str):
        return record
    return "unknown_field" if set(record) - set(FIELDS) else None


def to_finite_float(value):
    if isinstance(value, str) and re.fullmatch(
        r" *[+-]?\d+(\.\d+)?([eE][+-]?\d+)? *", value, re.A
    ):
        value = float(value)
    return (
        float(value) if type(value) in (int, float) and math.isfinite(value) else None
    )


def extract_request_features(body):
    request = parse_json(body)
    if isinstance(request, str):
        return None
    *numeric_values, skills = (
        to_finite_float(request.get(key, 0)) for key in NUMBER_CELLS
    )
    tools = request.get("haveworkedwith", "")
    if None in (*numeric_values, skills) or not isinstance(tools, str):
        return None

    def field_equals(key, expected):
        return key in request and request[key] == expected

    def field_differs(key, expected):
        return key in request and request[key] != expected

    flags = [
        field_differs("age", "<35"),
        field_equals("accessibility", "Yes"),
        field_differs("edlevel", "Undergraduate"),
        not field_differs("employment", 1),
        not field_differs("gender", "Man"),
        field_equals("mentalhealth", "Yes"),
        not field_differs("mainbranch", "Dev"),
    ]
    return [
        float(value)
        for value in (*flags, *numeric_values, tools.count(";") + 1, skills)
    ]


def exact_tree(rows, max_depth):
    """Fit a weighted Gini tree on (features, label) rows in exact arithmetic; return its nodes."""

    def count_labels(samples):
        return [sum(label == target for _, label in samples) for target in (0, 1)]

    class_weights = [
        Fraction(len(rows), 2 * max(count, 1)) for count in count_labels(rows)
    ]

    def weighted_gini(unemployed, employed):
        neg_weight = unemployed * class_weights[0]
        pos_weight = employed * class_weights[1]
        return 2 * neg_weight * pos_weight / (neg_weight + pos_weight)

    def iter_splits(samples):
        totals = count_labels(samples)
        for feature_idx in range(len(samples[0][0])):
            by_value, left = defaultdict(list), [0, 0]
            for row in samples:
                by_value[row[0][feature_idx]].append(row)
            for threshold in sorted(by_value)[:-1]:
                left = [
                    a + b
                    for a, b in zip(
                        left, count_labels(by_value[threshold]), strict=True
                    )
                ]
                right = [a - b for a, b in zip(totals, left, strict=True)]
                gini_delta = (
                    weighted_gini(*left)
                    + weighted_gini(*right)
                    - weighted_gini(*totals)
                )
                yield gini_delta, feature_idx, threshold

    def build_subtree(samples, node_no, depth):
        gini_delta, feature_idx, threshold = min(
            iter_splits(samples) if depth < max_depth else [], default=(0, None, None)
        )
        if gini_delta == 0:
            return [(node_no, depth, None, None, *count_labels(samples))]
        return [
            (node_no, depth, feature_idx, threshold, *count_labels(samples)),
            *build_subtree(
                [row for row in samples if row[0][feature_idx] <= threshold],
                2 * node_no,
                depth + 1,
            ),
            *build_subtree(
                [row for row in samples if row[0][feature_idx] > threshold],
                2 * node_no + 1,
                depth + 1,
            ),
        ]

    return sorted(build_subtree(rows, 1, 0)) if rows else []
