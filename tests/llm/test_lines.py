"""Tests for quality filtering, template line removal and license detection."""

import re
from collections import Counter, defaultdict

import pytest

from hirewood.llm import queries
from hirewood.llm.license_texts import common_templates, full_license_texts
from hirewood.llm.licenses import scan_licenses
from hirewood.llm.line_templates import (
    drop_template_lines,
    parse_lines,
    find_recurring_templates,
)
from hirewood.llm.quality import QualityThresholds, apply_quality_rules
from tests.helpers import to_sorted_tuples
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    make_random_text,
    split_words,
    write_documents,
)

FOOTER = "Subscribe to our newsletter for more stories"


def normalize_line(line):
    return tuple(split_words(re.sub(r"[!-@\[-`{-~]", " ", line.lower())))


def brute_force_quality(rows):
    texts_by_host_line = defaultdict(set)
    for _, text, host in rows:
        for line in (text or "").split("\n"):
            texts_by_host_line[host, normalize_line(line)].add(text)
    for doc_id, text, host in rows:
        words, lines = split_words(text), [
            line for line in (text or "").split("\n") if split_words(line)
        ]
        trigrams = list(zip(words, words[1:], words[2:], strict=False))
        counts = Counter(trigrams)
        repeat_starts = [i for i, trigram in enumerate(trigrams) if counts[trigram] > 1]
        n_repeated_words = len(
            {start + offset for start in repeat_starts for offset in range(3)}
        )
        removed_lines = [
            line
            for line in lines
            if normalize_line(line)
            and len(texts_by_host_line[host, normalize_line(line)]) > 4
        ]
        n_removed_words = len(split_words(" ".join(removed_lines)))
        failed = len(words) < 50 or 2 * n_repeated_words > len(words)
        yield (
            *(
                doc_id,
                len(words),
                sum(map(len, words)),
                len(re.findall("[#*$%&|<>]", text or "")),
            ),
            *(len(lines) - len(set(lines)), n_repeated_words, failed),
            *(
                not failed and 2 * n_removed_words <= len(words),
                len(removed_lines),
                n_removed_words,
            ),
        )


def make_rows_with_hosts():
    menu = make_random_text("menu", 60)
    footers = [FOOTER, FOOTER.upper(), f"{FOOTER}!", f"{FOOTER}, 12", f" {FOOTER}\r"]
    rows = [
        (n, f"{make_random_text(n, 60)}\n{footer}", "a")
        for n, footer in enumerate(footers)
    ]
    rows += [
        (10 + n, f"{make_random_text(10 + n, 60)}\n{FOOTER}", "b") for n in range(4)
    ]
    rows += [
        (20 + n, f"{menu}\n{make_random_text(20 + n, 58 + n)}", None) for n in range(5)
    ]
    return rows + [(30 + n, make_random_text("copied", 60), "c") for n in range(9)]


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_quality_results_match_brute_force(request, session, mixed_rows, tmp_path):
    rows = mixed_rows + make_rows_with_hosts()
    data_dir = write_documents(tmp_path, rows)
    result_df = queries.quality_verdicts(request.getfixturevalue(session), data_dir)
    assert Counter(to_sorted_tuples(result_df)) == Counter(brute_force_quality(rows))


def test_removes_boilerplate_per_host_and_rejects_only_mostly_boilerplate_documents(
    spark,
):
    docs = make_documents_df(spark, make_rows_with_hosts())
    results_by_id = {row.doc_id: row for row in apply_quality_rules(docs).collect()}
    assert results_by_id[1].text == make_random_text(1, 60)
    assert results_by_id[11].text.endswith(FOOTER)
    assert sorted(doc_id for doc_id, row in results_by_id.items() if not row.kept) == [
        20,
        21,
    ]


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_unrelated_documents_from_same_host_do_not_affect_quality_results(
    request, session
):
    def get_quality_results(rows):
        result_df = apply_quality_rules(
            make_documents_df(request.getfixturevalue(session), rows)
        )
        return to_sorted_tuples(
            result_df.filter("doc_id < 100").select("doc_id", "kept", "text")
        )

    unrelated_rows = [(n, make_random_text(n, 5), None) for n in range(100, 6100)]
    large_host_results = get_quality_results(make_rows_with_hosts() + unrelated_rows)
    assert [doc_id for doc_id, is_kept, _ in large_host_results if not is_kept] == [
        20,
        21,
    ]
    assert large_host_results == get_quality_results(make_rows_with_hosts())


def test_keeps_lines_that_do_not_exceed_host_share_threshold(spark):
    rows = make_rows_with_hosts()[:5] + [
        (100 + n, make_random_text(100 + n, 5), "a") for n in range(5)
    ]
    result_df = apply_quality_rules(
        make_documents_df(spark, rows), limits=QualityThresholds(line_share=0.5)
    )
    assert result_df.filter("n_lines_removed > 0").isEmpty()


def make_templated_rows():
    def make_text(n):
        day = ["Mon", "Tue", "Wed"][n % 3]
        byline = (
            f"Posted in news  by {make_random_text(-n - 1, 1)} on {day} at {n}:15\r"
        )
        rare_lines = f"\nRead more stories\n{FOOTER}" if n < 9 else ""
        return f"{byline}\n{make_random_text(n, 20)}\n\n{n * 7}{rare_lines}\nShare this page"

    return [(n, make_text(n)) for n in range(12)]


def test_replaces_variable_fields_with_wildcards(spark):
    parsed_df = parse_lines(make_documents_df(spark, make_templated_rows()))
    assert to_sorted_tuples(
        find_recurring_templates(parsed_df).drop("template_id")
    ) == [
        ("Posted in news by <*> on <*> at <*>", 12),
        ("Share this page", 12),
    ]


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_drops_only_lines_matching_recurring_templates(request, session):
    same_leaf_row = (50, "Posted in news but otherwise a sentence like no")
    unchanged_rows = [
        *make_edge_case_rows(),
        same_leaf_row,
        (51, "again\n" * 30),
        *[(52, "Copied as a whole")] * 12,
    ]
    template_only_rows = [(None, "Share this page"), (None, "Share this page")]
    docs = make_documents_df(
        request.getfixturevalue(session),
        make_templated_rows() + unchanged_rows + template_only_rows,
    )
    # Two lines occur in only nine documents: the long one is removed and the short one is kept.
    body_rows = [
        (n, "\n".join(text.split("\n")[1:-1])) for n, text in make_templated_rows()
    ]
    expected = [
        (n, text.replace(f"\n{FOOTER}", ""), 2 + (n < 9)) for n, text in body_rows
    ]
    expected += [(doc_id, text or "", 0) for doc_id, text in unchanged_rows] + [
        (None, "", 1)
    ] * 2
    assert Counter(
        to_sorted_tuples(drop_template_lines(docs.select("doc_id", "text")))
    ) == Counter(expected)


def extract_bigrams(text):
    words = re.findall(r"[^\W_]+", text.lower().replace("licence", "license"))
    return set(zip(words, words[1:], strict=False))


def brute_force_licenses(text, templates):
    """Detect licenses by comparing every passage with every template."""
    separators = (r"\n(?:_|[^\w\n])*\n", "\n", r"(?<=[.!?:])\s+")

    def find_best_match(passage):
        passage_bigrams = extract_bigrams(passage)
        ranks = [
            (
                not words,
                -2
                * len(passage_bigrams & template_bigrams)
                / (len(passage_bigrams) + len(template_bigrams)),
                -len(template_bigrams),
                name,
            )
            for name, template_bigrams, words in templates
        ]
        return min((rank for rank in ranks if -rank[1] >= 0.8), default=None)

    candidates = {
        passage
        for *_, words in templates
        if words
        for passage in find_candidate_passages(words, text)
    }
    license_bodies = sorted(filter(find_best_match, candidates), key=len, reverse=True)
    for body in license_bodies:
        text = text.replace(body, "\n\n")
    passages = {
        *license_bodies,
        text,
        *(part for separator in separators for part in re.split(separator, text)),
    }
    scores_by_license = {}
    for _, negated_score, _, name in sorted(
        filter(None, map(find_best_match, passages))
    ):
        scores_by_license.setdefault(name, -negated_score)
    return list(scores_by_license.items())


def find_candidate_passages(template_words, text):
    tokens = list(re.finditer(r"[^\W_]+", text))
    words = [token[0].lower() for token in tokens]
    start = None
    for i, token in enumerate(tokens):
        if words[i : i + 6] == template_words[:6]:
            start = token.start()
        elif start is not None and words[i - 3 : i + 1] == template_words[-4:]:
            yield text[start : token.end()]


def test_pruned_license_scan_matches_brute_force(spark, mixed_rows):
    texts = [text for _, text, _ in mixed_rows[100:]]
    for i, (_, template) in enumerate(common_templates()):
        words = template.split()
        mutated_words = words[i % 3 :] + make_random_text(i, i % 5).split()
        texts.append(
            f"{make_random_text(i, 9)}.\n{' '.join(mutated_words)}\n{make_random_text(-i, 9)}"
        )
    templates = [
        (
            name,
            extract_bigrams(text),
            re.findall(r"[^\W_]+", text.lower()) if "\n\n" in text else [],
        )
        for name, text in common_templates()
    ]
    results = scan_licenses(make_documents_df(spark, list(enumerate(texts)))).collect()
    assert sum(bool(row.licenses) for row in results) > 40
    for row in results:
        assert row.licenses == brute_force_licenses(texts[row.doc_id] or "", templates)


def test_identifies_declared_licenses(spark, tmp_path):
    grant = common_templates()[1][1].replace(" to ", "\n# to ")
    rows = [
        (1, f"# Copyright\n#\n# {grant}\n#\n{make_random_text(1, 200)}"),
        (
            2,
            f"{make_random_text(2, 30)}. LICENSED UNDER CC BY-NC 4.0. All rights reserved by us",
        ),
        (3, "This work is licensed under the GNU General Public Licence, version 2"),
        (4, "We talked about the MIT License and about rights."),
        (5, None),
    ]
    assert to_sorted_tuples(
        queries.declared_licenses(spark, write_documents(tmp_path, rows))
    ) == [
        (1, "MIT", 1.0, "MIT"),
        (2, "CC-BY-NC-4.0", 1.0, "CC-BY-NC-4.0"),
        (3, "GPL-2.0", 1.0, "GPL-2.0"),
        (4, None, None, ""),
        (5, None, None, ""),
    ]


def test_full_license_text_matches_only_its_own_license(spark):
    cases = list(full_license_texts().items())
    for name, text in full_license_texts().items():
        commented_text = text.replace("\n", "\n# ")
        cases.append(
            (
                name,
                f"{make_random_text(1, 2000)}\n# {commented_text}\n{make_random_text(2, 2000)}",
            )
        )
    docs = make_documents_df(spark, [(n, text) for n, (_, text) in enumerate(cases)])
    actual = {row.doc_id: row.licenses for row in scan_licenses(docs).collect()}
    assert actual == {n: [(name, 1.0)] for n, (name, _) in enumerate(cases)}


def test_ranks_full_license_texts_first_then_larger_templates(spark):
    bsd_2_clause, bsd_3_clause = (
        full_license_texts()[f"BSD-{n_clauses}-Clause"] for n_clauses in (2, 3)
    )
    # The copyright holder is fictional.
    customized_license = bsd_3_clause.replace("the copyright holder", "Example Ltd")
    texts = [
        f"Copyright Example Ltd. All rights reserved.\n\n{customized_license}",
        bsd_3_clause.partition("THIS SOFTWARE")[0],
        f"{bsd_2_clause}\n{bsd_3_clause}\nLicensed under the MIT License.",
    ]
    results = (
        scan_licenses(make_documents_df(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert [[match.license for match in row.licenses] for row in results] == [
        ["BSD-3-Clause", "LicenseRef-Proprietary"],
        ["BSD-3-Clause", "BSD-2-Clause"],
        ["BSD-3-Clause", "BSD-2-Clause", "MIT"],
    ]


def test_license_scan_plan_has_no_shuffle_or_python_udf(spark, small_dir):
    plan = (
        queries.declared_licenses(spark, small_dir)._jdf.queryExecution().executedPlan()
    )
    assert not re.search("Exchange|Python|Arrow|from_json", plan.toString())
