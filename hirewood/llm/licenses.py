"""Licence scanning by the Dice coefficient over word bigrams, using only DataFrame functions.

The full text and each of its paragraphs, lines and sentences are compared with the templates. Two
sets can reach Dice t only if neither is more than (2 - t) / t times the size of the other, which
leaves few candidates per passage. Templates are literals in the query plan, so there is no shuffle.

Licences share paragraphs and quote each other, so full licence texts are matched first, using the
spans from their opening to their closing words. Matched spans are excluded from further matching.
"""

import json
import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirewood.llm.frames import bind, unwrap_documents, wrap_documents
from hirewood.llm.license_texts import common_templates

# Delimiters for paragraphs (a line without letters or digits), lines and sentences.
_PASSAGE_DELIMITERS = (r"\n[^\p{L}\p{N}\n]*+\n", "\n", r"(?<=[.!?:])\s+")

# These words occur in nearly every English text, so they are useless for prefiltering.
_STOP_WORDS = frozenset(
    "a and are as be by for in is it of on or that the this to with".split()
)

# Number of words used to locate the start and the end of a full licence text.
_OPENING_WORDS, _CLOSING_WORDS = 6, 4

_TEMPLATES_SCHEMA = "array<struct<license: string, whole: boolean, bigrams: array<string>, least: int, most: int>>"
_MATCHES_SCHEMA = "array<struct<license: string, dice: double>>"
_EPSILON = 1e-9


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    min_dice: float = 0.8,
) -> DataFrame:
    """Find the licences that each document declares. `templates` are (name, text) pairs.

    Texts are lowercased and split into alphanumeric tokens. A passage matches its most similar
    template if the score reaches `min_dice`. A multi-paragraph template is treated as a full
    licence text and ranks above the others; ties in Dice are broken by the larger template,
    then by name.

    Adds `licenses` (the best match per licence, in rank order) and the `license` and `dice` of the
    top match. If nothing matches, as for a null or empty text, the list is empty and the other two
    are null. Returns one row per input row; other columns are kept unless a result has their name.
    """
    templates = templates or common_templates()
    prepared = _prepare_templates(docs.sparkSession, templates, min_dice)
    patterns = sorted(
        {_build_span_pattern(text) for _, text in templates if _is_full_text(text)}
    )
    candidates = _typed_literal(prepared, _TEMPLATES_SCHEMA)
    keywords = sorted(
        {word for template in prepared for word in _select_prefilter_words(template)}
    )
    prefilter_words = _typed_literal(keywords, "array<string>")

    def find_match(words: Column) -> Column:
        match = bind(
            _bigrams(words),
            lambda bigrams: _best_template_match(bigrams, candidates, min_dice),
        )
        return F.when(F.arrays_overlap(words, prefilter_words), match)

    def split_passages(remainder: Column) -> Column:
        return F.concat(
            F.array(remainder),
            *(F.split(remainder, sep) for sep in _PASSAGE_DELIMITERS),
        )

    def add_remaining_passages(bodies: Column) -> Column:
        remainder = F.aggregate(
            bodies, text, lambda acc, body: F.replace(acc, body, F.lit("\n\n"))
        )
        return F.concat(bodies, bind(remainder, split_passages))

    text = F.col("text")
    extracted = F.array(
        *(F.regexp_extract_all(text, F.lit(pattern), 0) for pattern in patterns)
    )
    spans = F.array_distinct(F.flatten(extracted.cast("array<array<string>>")))
    bodies = F.filter(spans, lambda span: bind(_words(span), find_match).isNotNull())
    # Sort descending so that the longer of two spans with the same start is removed first.
    passages = bind(F.sort_array(bodies, asc=False), add_remaining_passages)
    matches = F.transform(
        F.array_distinct(passages), lambda passage: bind(_words(passage), find_match)
    )
    ranked = bind(
        F.sort_array(F.array_distinct(F.array_compact(matches))), _best_per_license
    )
    licenses = F.when(F.arrays_overlap(_words(text), prefilter_words), ranked)
    df = wrap_documents(docs).withColumn(
        "licenses", licenses.otherwise(F.array().cast(_MATCHES_SCHEMA))
    )
    top_match = F.get("licenses", 0)
    df = df.withColumns({"license": top_match["license"], "dice": top_match["dice"]})
    return unwrap_documents(df, "text", "licenses", "license", "dice")


def _is_full_text(template: str) -> bool:
    return bool(re.search(r"\w\W*\n\s*\n\W*\w", template))


def _build_span_pattern(template: str) -> str:
    """Build a regex spanning a template's opening to closing words, with no second opening."""
    words = re.findall(r"[^\W_]+", template.lower())
    sep = r"[^\p{L}\p{N}]++"
    opening = sep.join(words[:_OPENING_WORDS])
    closing = sep.join(words[-_CLOSING_WORDS:])
    up_to_closing = f"(?:(?!{opening}|{closing}).)*+{closing}"
    n_closings = max(
        " ".join(words[_OPENING_WORDS:]).count(" ".join(words[-_CLOSING_WORDS:])), 1
    )
    return re.sub(
        "licen[cs]e", "licen[cs]e", f"(?isu){opening}{up_to_closing * n_closings}"
    )


def _words(text: Column) -> Column:
    normalized = F.replace(F.lower(text), F.lit("licence"), F.lit("license"))
    return F.regexp_extract_all(normalized, F.lit(r"[\p{L}\p{N}]+"), 0)


def _bigrams(words: Column) -> Column:
    tail = F.slice(words, 2, F.size(words))
    return F.array_distinct(
        F.transform(tail, lambda word, i: F.concat_ws(" ", words[i], word))
    )


def _best_template_match(bigrams: Column, templates: Column, min_dice: float) -> Column:
    """Return the best match as a struct that sorts by rank, or null if none reaches `min_dice`."""
    size = F.size(bigrams)

    def score_template(template: Column) -> Column:
        overlap = F.size(F.array_intersect(bigrams, template["bigrams"]))
        dice = 2 * overlap / (size + F.size(template["bigrams"]))
        match = F.struct(
            (~template["whole"]).alias("excerpt"),
            (-dice).alias("distance"),
            (-F.size(template["bigrams"])).alias("brevity"),
            template["license"].alias("license"),
        )
        return F.when(dice >= min_dice, match)

    candidates = F.filter(templates, lambda t: size.between(t["least"], t["most"]))
    return F.array_min(F.transform(candidates, score_template))


def _best_per_license(ranked: Column) -> Column:
    def get_best_match(name: Column) -> Column:
        match = F.element_at(
            ranked, F.array_position(ranked["license"], name).cast("int")
        )
        return F.struct(name.alias("license"), (-match["distance"]).alias("dice"))

    return F.transform(F.array_distinct(ranked["license"]), get_best_match)


def _prepare_templates(
    spark: SparkSession, templates: Sequence[tuple[str, str]], min_dice: float
) -> list[dict]:
    """Compute each template's bigrams and the bigram count range (`least`, `most`) of a match."""
    texts = _typed_literal([text for _, text in templates], "array<string>")
    bigrams_col = F.transform(texts, lambda text: bind(_words(text), _bigrams))
    (bigram_sets,) = spark.range(1).select(bigrams_col).first()
    ratio = min_dice / (2 - min_dice)
    return [
        {
            "license": name,
            "whole": _is_full_text(text),
            "bigrams": bigrams,
            "least": math.ceil(len(bigrams) * ratio - _EPSILON),
            "most": math.floor(len(bigrams) / ratio + _EPSILON),
        }
        for (name, text), bigrams in zip(templates, bigram_sets, strict=True)
        if bigrams
    ]


def _select_prefilter_words(template: dict) -> list[str]:
    """Select words so that a passage with none of them shares fewer than `least` bigrams."""
    pairs = [bigram.split(" ") for bigram in template["bigrams"]]
    words = dict.fromkeys(word for pair in pairs for word in pair)
    selected = []
    for word in sorted(words, key=lambda word: (word in _STOP_WORDS, -len(word))):
        if len(pairs) < template["least"]:
            break
        remaining = [pair for pair in pairs if word not in pair]
        selected += [word] if len(remaining) < len(pairs) else []
        pairs = remaining
    return selected


def _typed_literal(value: list, schema: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), schema)
