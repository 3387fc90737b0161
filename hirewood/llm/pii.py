"""PII detection and redaction with regex patterns and a skip-chain conditional random field.

Patterns detect PII with a recognisable format. The tagger adds names, secrets, local phone numbers,
adjacent numbers that run together, and later mentions of any of them that lack a context cue. Each
document is processed within its partition, so there is no shuffle.
"""

from collections.abc import Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirewood.llm.frames import map_texts, wrap_documents
from hirewood.llm.pii_examples import Example, generate_synthetic_examples
from hirewood.llm.pii_features import (
    NUM_LABELS,
    Tokens,
    max_feature_weights,
    may_have_cues,
)
from hirewood.llm.pii_patterns import (
    KINDS,
    PII_PREFILTER_PATTERN,
    Span,
    find_evidence_spans,
    sort_spans,
    find_local_phones,
)
from hirewood.llm.skip_chain import SkipChainCrf

_SPANS_SCHEMA = (
    "spans array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"
)
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "by_pattern": pa.bool_(),
    }
)
_EXAMPLES_PER_STEP = 64
_PHONE_LABEL = KINDS.index("phone") + 1


def find_personal_data(
    docs: DataFrame, tagger: SkipChainCrf | None = None, redact: bool = False
) -> DataFrame:
    """Replace `text` with its PII `spans`, ordered by start and then by kind.

    Pattern spans are always kept and may overlap each other; the tagger adds spans outside them.
    With `redact`, `text` is also returned with a placeholder such as `<EMAIL>` for each span. If no
    `tagger` is given, one is trained with `train_on_corpus`.

    A null text is treated as empty and has no spans. Returns one row per input row; other columns
    are kept unless a result has their name.
    """
    model = tagger or train_on_corpus(docs)

    def scan_chunk(chunk: pa.RecordBatch) -> list[pa.Array]:
        spans = tag_texts(chunk["text"], model)
        results = [pa.array(spans, pa.list_(_SPAN_TYPE))]
        if redact:
            texts = chunk["text"].to_numpy(zero_copy_only=False)
            results.append(pa.array(map(_redact, texts, spans), pa.string()))
        return results

    return map_texts(
        wrap_documents(docs),
        scan_chunk,
        f"{_SPANS_SCHEMA}, text string" if redact else _SPANS_SCHEMA,
    )


def train_on_corpus(
    docs: DataFrame, sample_size: int = 1024, max_line_bytes: int = 2000
) -> SkipChainCrf:
    """Fit a tagger on synthetic PII injected into `sample_size` lines of up to `max_line_bytes`."""
    # Sample documents first; otherwise every partition would send a full sample of its own.
    sampled_docs = docs.filter(
        F.xxhash64("doc_id", "text") % max(docs.count() // sample_size, 1) == 0
    )
    lines = sampled_docs.select(
        "doc_id", F.explode(F.split("text", "\n")).alias("line")
    )
    short_lines = lines.filter(F.octet_length("line").between(1, max_line_bytes))
    sample = short_lines.orderBy(F.xxhash64("doc_id", "line"), "line").limit(
        sample_size
    )
    return train_tagger(
        generate_synthetic_examples([row.line for row in sample.collect()], sample_size)
    )


def train_tagger(examples: Sequence[Example]) -> SkipChainCrf:
    """Fit a tagger on texts labelled with ground-truth spans."""
    batches = []
    for batch in batched(examples, _EXAMPLES_PER_STEP):
        texts, true_spans = zip(*batch, strict=True)
        tokens = Tokens(pa.array(texts, pa.string()))
        graph = tokens.graph(
            tokens.labels([find_evidence_spans(text) for text in texts])
        )
        batches.append((graph, tokens.labels(true_spans)))
    return SkipChainCrf.fit(batches, NUM_LABELS, max_feature_weights())


def tag_texts(texts: pa.Array, tagger: SkipChainCrf) -> list[list[Span]]:
    """Return the PII spans of each text, from both the patterns and the tagger."""
    evidence: list[list[Span]] = [[] for _ in range(len(texts))]
    for i in np.flatnonzero(pc.match_substring_regex(texts, PII_PREFILTER_PATTERN)):
        text = texts[i].as_py()
        evidence[i] = find_local_phones(text) + find_evidence_spans(text)
    spans = [[span for span in matches if span.by_pattern] for matches in evidence]

    # Skip inference on texts with no cue or evidence, as no token would be labelled as an entity.
    candidate_idx = np.flatnonzero(
        may_have_cues(texts) | np.array([bool(matches) for matches in evidence])
    )
    tokens = Tokens(texts.take(candidate_idx))
    evidence_labels = tokens.labels([evidence[i] for i in candidate_idx])
    labels = tagger.marginals(tokens.graph(evidence_labels)).argmax(axis=0)
    # A phone number's digit groups look like any other numbers, so its format overrides the tagger.
    labels[evidence_labels == _PHONE_LABEL] = _PHONE_LABEL
    pattern_labels = tokens.labels([spans[i] for i in candidate_idx])
    for i, tagger_spans in zip(
        candidate_idx, tokens.spans(labels * (pattern_labels == 0)), strict=True
    ):
        spans[i] = sort_spans(spans[i] + tagger_spans)
    return spans


def _redact(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += text[cursor : span.start], f"<{span.kind.upper()}>"
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
