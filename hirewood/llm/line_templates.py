"""Line deduplication by log template mining, using only DataFrame functions.

Lines are grouped into the leaves of a fixed-depth tree, by token count and then by their leading
tokens (He et al., "Drain", 2017). Within a leaf, tokens that vary become `<*>`, so "Posted in news
by Ann on 3 May" and "Posted in news by Bo on 9 June" share a template. A log parser infers
templates line by line; here they come from aggregate counts, so line order does not matter.

A short template can recur by chance, so it must occur in many texts. A long one needs only two,
unless they are near-duplicates, which share most of their lines and would all lose their content.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirewood.llm.frames import (
    bind,
    row_key,
    materialize,
    unwrap_documents,
    text_or_empty,
    join_row_results,
    join_aggregates,
    wrap_documents,
)
from hirewood.operators.joins import lookup_join

WILDCARD = "<*>"

# Tokens treated as variable in any line: those containing a digit, email addresses and URLs.
_VARIABLE_TOKEN_PATTERN = r"(?<!\S)(?=\S*?(?:[0-9@]|://))\S+"

# Near-duplicates have Jaccard similarity >= 0.5 on 5-word shingles, estimated by bottom-k sketches.
_SHINGLE_WORDS = 5
_SKETCH_HASHES = 128
_NEAR_COPY_SHARE = 0.5


def drop_template_lines(
    docs: DataFrame,
    min_texts: int = 10,
    leading_tokens: int = 3,
    similarity: float = 0.5,
    long_tokens: int = 5,
) -> DataFrame:
    """Drop every line of `text` whose template occurs in at least `min_texts` distinct texts.

    A template with at least `long_tokens` fixed tokens is dropped once it occurs in two texts that
    are not near-duplicates of each other.

    Duplicate texts count once, as do repeats within a text. Blank lines are kept. A null text
    becomes empty, as does one that loses all its lines. Adds `n_lines_removed`. Returns one row per
    input row; other columns are kept unless a result has their name.
    """
    parsed = parse_lines(docs, min_texts, leading_tokens, similarity, long_tokens)
    n_fixed = F.size(F.array_remove(F.split("template", " "), WILDCARD)).alias("fixed")
    shared = find_recurring_templates(parsed, min(min_texts, 2)).select(
        "template_id", "texts", n_fixed
    )
    shared = materialize(shared, "shared-templates")
    is_frequent = F.col("texts") >= min_texts
    rare = shared.filter(~is_frequent & (F.col("fixed") >= long_tokens))
    rare_to_drop = _find_templates_in_dissimilar_texts(
        parsed.join(rare, "template_id", "left_semi"), docs
    )
    recurring = materialize(
        shared.filter(is_frequent).select("template_id").union(rare_to_drop),
        "recurring",
    )
    dropped = (
        parsed.join(recurring, "template_id", "left_semi")
        .groupBy("row")
        .agg(F.collect_set("position").alias("dropped"))
    )

    def remove_lines(lines: Column) -> Column:
        kept_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "dropped"
        )
        return F.array_join(
            F.transform(kept_positions, lambda position: lines[position]), "\n"
        )

    joined = join_row_results(
        wrap_documents(docs, row_key()), materialize(dropped, "dropped-lines")
    )
    text = F.col("text")
    is_unchanged = F.col("dropped").isNull()
    result_cols = {
        "text": F.when(is_unchanged, text).otherwise(
            bind(F.split(text, "\n"), remove_lines)
        ),
        "n_lines_removed": F.when(is_unchanged, 0)
        .otherwise(F.size("dropped"))
        .cast("long"),
    }
    return unwrap_documents(joined.withColumns(result_cols), *result_cols)


def parse_lines(
    docs: DataFrame,
    min_texts: int = 10,
    leading_tokens: int = 3,
    similarity: float = 0.5,
    long_tokens: int = 5,
) -> DataFrame:
    """Return `row`, `position`, `template` and `template_id` for each line in a frequent leaf.

    A leaf must span `min_texts` texts; two are enough if its lines have `long_tokens` or more.

    A template belongs to a single leaf, so templates in other leaves cannot recur that often. A
    template retains at least the fraction `similarity` of the tokens after the leading ones.
    """
    lines = _assign_lines_to_leaves(docs, leading_tokens)
    threshold = F.when(F.col("length") >= long_tokens, min(min_texts, 2)).otherwise(
        min_texts
    )
    leaves = (
        lines.groupBy("leaf", "length")
        .agg(_count_distinct_texts())
        .filter(F.col("texts") >= threshold)
    )
    candidates = materialize(
        lookup_join(lines, leaves.select("leaf"), ["leaf"], "left_semi"), "busy-lines"
    )
    variants = materialize(
        candidates.groupBy("leaf", "line").agg(_count_distinct_texts()), "line-variants"
    )
    templates = _infer_templates(variants, leading_tokens, similarity)
    occurrences = candidates.select(
        "row", "position", F.xxhash64("line").alias("line_id")
    )
    parsed = join_aggregates(occurrences, templates, "line_id").drop("line_id")
    return materialize(
        parsed.withColumn("template_id", F.xxhash64("template")), "parsed-lines"
    )


def find_recurring_templates(parsed: DataFrame, min_texts: int = 10) -> DataFrame:
    """Return `template_id`, `template` and the distinct `texts` count, if at least `min_texts`."""
    counts = parsed.groupBy("template_id", "template").agg(_count_distinct_texts())
    return counts.filter(F.col("texts") >= min_texts)


def _count_distinct_texts() -> Column:
    return F.count_distinct("row.content").alias("texts")


def _find_templates_in_dissimilar_texts(lines: DataFrame, docs: DataFrame) -> DataFrame:
    """Return each `template_id` whose texts (assumed to be few) are not all near-duplicates."""
    text_hashes = F.sort_array(F.collect_set("row.content")).alias("holders")
    templates = materialize(
        lines.groupBy("template_id").agg(text_hashes), "template-holders"
    )
    members = (
        templates.select("holders")
        .distinct()
        .withColumn("content", F.explode("holders"))
    )
    texts = docs.select(row_key()["content"].alias("content"), text_or_empty())
    texts = lookup_join(
        texts, members.select("content").distinct(), ["content"], "left_semi"
    )
    sketches = materialize(
        texts.select("content", _bottom_k_sketch(F.col("text")).alias("sketch")),
        "sketches",
    )
    groups = (
        join_aggregates(members, sketches.dropDuplicates(["content"]), "content")
        .groupBy("holders")
        .agg(F.collect_list("sketch").alias("sketches"))
    )
    all_similar = F.forall(
        "sketches", lambda a: F.forall("sketches", lambda b: _is_near_duplicate(a, b))
    )
    return templates.join(groups.filter(~all_similar), "holders", "left_semi").select(
        "template_id"
    )


def _bottom_k_sketch(text: Column) -> Column:
    """Return the smallest distinct hashes of the text's word shingles."""

    def hash_shingles(words: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(words) - _SHINGLE_WORDS + 1, F.lit(1))
        )
        return F.transform(
            starts, lambda start: F.xxhash64(F.slice(words, start, _SHINGLE_WORDS))
        )

    return _bottom_k(
        F.array_distinct(
            bind(F.regexp_extract_all(text, F.lit(r"\S+"), 0), hash_shingles)
        )
    )


def _bottom_k(hashes: Column) -> Column:
    return F.slice(F.sort_array(hashes), 1, _SKETCH_HASHES)


def _is_near_duplicate(left_sketch: Column, right_sketch: Column) -> Column:
    sample = _bottom_k(F.array_union(left_sketch, right_sketch))
    intersection = F.array_intersect(
        sample, F.array_intersect(left_sketch, right_sketch)
    )
    return F.size(intersection) >= _NEAR_COPY_SHARE * F.size(sample)


def _assign_lines_to_leaves(docs: DataFrame, leading_tokens: int) -> DataFrame:
    """Return `row`, `position`, masked `line`, `length` in tokens and `leaf` per non-blank line."""
    lines = docs.select(row_key(), text_or_empty()).select(
        "row", F.posexplode(F.split("text", "\n")).alias("position", "line")
    )
    line = F.col("line")
    n_spaces = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" ")))
    return (
        lines.filter(F.ltrim(line, F.lit(" \t\x0b\x0c\r")) != "")
        .withColumn("line", _mask_variable_tokens(line))
        .withColumn("length", n_spaces + 1)
        .withColumn(
            "leaf", F.xxhash64(n_spaces, F.substring_index(line, " ", leading_tokens))
        )
    )


def _mask_variable_tokens(line: Column) -> Column:
    """Normalize whitespace, then mask variable tokens unless every token is variable."""
    normalized = F.trim(F.regexp_replace(line, r"\s+", " "))
    masked = F.regexp_replace(normalized, _VARIABLE_TOKEN_PATTERN, WILDCARD)
    # Fast path: most lines need neither replacement, and these checks are much cheaper.
    is_plain = ~(
        line.rlike(r"[0-9@\t-\r]") | line.contains("  ") | line.contains("://")
    )
    return (
        F.when(is_plain, F.trim(line))
        .when(masked.rlike("[^<*> ]"), masked)
        .otherwise(normalized)
    )


def _infer_templates(
    variants: DataFrame, leading_tokens: int, similarity: float
) -> DataFrame:
    """Infer the `template` of each `line_id` from token support (text count) by leaf and position.

    The highest-support tokens of a line are always fixed. A token with at most half the minimum
    support among them is replaced with a wildcard.
    """
    tokens = variants.select(
        *("leaf", "texts", F.xxhash64("line").alias("line_id")),
        F.split("line", " ").alias("tokens"),
    ).select("leaf", "texts", "line_id", F.posexplode("tokens").alias("place", "token"))
    keys = ["leaf", "place", "token"]
    supports = tokens.groupBy(*keys).agg(F.sum("texts").alias("support"))
    sorted_fields = F.sort_array(F.collect_list(F.struct("place", "token", "support")))
    lines = (
        join_aggregates(tokens, supports, *keys)
        .groupBy("line_id")
        .agg(sorted_fields.alias("fields"))
    )

    def build_template(min_support: Column) -> Column:
        def mask_token(field: Column) -> Column:
            return F.when(2 * field["support"] > min_support, field["token"]).otherwise(
                WILDCARD
            )

        return F.array_join(F.transform("fields", mask_token), " ")

    n_leading = F.least(F.size("fields"), F.lit(leading_tokens))
    min_fixed = n_leading + F.ceil(similarity * (F.size("fields") - n_leading)).cast(
        "int"
    )
    min_support = F.element_at(F.sort_array("fields.support", asc=False), min_fixed)
    return lines.select("line_id", bind(min_support, build_template).alias("template"))
