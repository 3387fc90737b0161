"""Tests for removing long lines shared by only a few documents. All texts are synthetic."""

import pytest

from hirewood.llm.line_templates import drop_template_lines
from tests.helpers import to_sorted_tuples
from tests.llm.corpus import make_documents_df, make_random_text


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_removes_long_lines_shared_by_unrelated_documents_but_not_near_duplicates(
    request, session
):
    shared_lines = [make_random_text("quote", 50)] * 2 + [
        make_random_text("motto", 5)
    ] * 9
    shared_lines += [
        f"{make_random_text('form', 9)} {make_random_text(-n, 1)} {n}"
        for n in (100, 200)
    ]
    rows = [
        (n, f"{make_random_text(n, 60)}\n{line}") for n, line in enumerate(shared_lines)
    ]
    unchanged_rows = [
        (20 + n, f"{make_random_text('article', 90)}\n{make_random_text(20 + n, 3)}")
        for n in range(3)
    ]
    unchanged_rows += [
        (30 + n, f"{make_random_text(30 + n, 60)}\n{make_random_text('short', 4)}")
        for n in range(9)
    ]
    unchanged_rows += [
        (40 + n, f"{make_random_text(40 + n, 60)}\ntotal{f' {n}' * 9}")
        for n in range(2)
    ]
    unchanged_rows += [
        (50, make_random_text("copied", 60)),
        (51, make_random_text("copied", 60)),
    ]
    docs = make_documents_df(
        request.getfixturevalue(session), rows + unchanged_rows
    ).select("doc_id", "text")
    expected = [(n, make_random_text(n, 60), 1) for n, _ in rows] + [
        (*row, 0) for row in unchanged_rows
    ]
    assert to_sorted_tuples(drop_template_lines(docs)) == expected
