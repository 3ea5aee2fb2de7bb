"""Main text extraction by maximum subsequence segmentation (Pasternack and Roth, 2009).

Words get positive scores and tags negative ones, based on how often each feature occurs inside the
content of labelled pages. A linear scan then finds the contiguous span with the highest total.
Fitting is an aggregation over all labelled pages, and extraction is a single pass with no shuffle.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import cache, partial
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.functions.scalars import let, named
from staycast.llm.batches import map_in_chunks
from staycast.llm.columns import sanitize_text, expand_struct
from staycast.llm.html_tokens import (
    BOILERPLATE,
    INLINE_TAGS,
    PROSE_TAGS,
    Token,
    tokenize,
)
from staycast.operators.bounded import collect_bounded

_MAX_FEATURES = 1000
# Boilerplate is always removed. Cap its penalty so an ad between paragraphs does not end the span.
_BOILERPLATE_WEIGHT_FLOOR = -0.5


def _get_content_prior(token_type: str, tag: str) -> float:
    """Return the prior probability that a feature is part of the main content."""
    if tag == BOILERPLATE:
        return 0.001
    if token_type == "word":
        return 0.05 if tag == "a" else 0.9
    if tag == "article":
        return 0.01
    return 0.95 if tag in INLINE_TAGS or tag in PROSE_TAGS else 0.4


@dataclass(frozen=True)
class TokenWeights:
    """Token weights derived from each feature's in-content and total counts in labelled pages."""

    counts: Mapping[str, tuple[int, int]] = field(default_factory=dict)

    def weight(self, feature: str) -> float:
        """Return the content probability ``p`` for a word, or ``-sqrt((1 - p) / p)`` for a tag."""
        token_type, tag = feature.split()
        content_count, total_count = self.counts.get(feature, (0, 0))
        probability = (content_count + _get_content_prior(token_type, tag)) / (
            total_count + 1
        )
        if token_type == "word":
            return probability
        weight = -math.sqrt((1 - probability) / probability)
        return max(weight, _BOILERPLATE_WEIGHT_FLOOR) if tag == BOILERPLATE else weight


def label_by_markup(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add ``content_start`` and ``content_end`` to pages that have exactly one ``article`` element.

    The markup provides training labels that generalize to other pages, which get null offsets.
    Offsets are zero-based character positions, and the end is exclusive.
    """

    def get_content_span(parts):
        start = F.length(parts[0]) + len("<article")
        bounds = start.alias("content_start"), (start + F.length(parts[1])).alias(
            "content_end"
        )
        return F.when(F.size(parts) == 3, F.struct(*bounds))

    return expand_struct(
        pages,
        let(
            F.split(sanitize_text(html), r"(?i)</?article(?=[\s>])", 4),
            get_content_span,
        ),
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    content_counts = Counter()
    total_counts = Counter()
    for batch in batches:
        for page, start, end in zip(*batch.columns):
            content_span = range(start.as_py(), end.as_py())
            for token in tokenize(page.as_py()):
                total_counts[token.feature] += token.size
                if token.offset in content_span and not token.feature.endswith(
                    BOILERPLATE
                ):
                    content_counts[token.feature] += token.size
    rows = [
        {"feature": name, "inside": content_counts[name], "total": total_counts[name]}
        for name in total_counts
    ]
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def fit_token_weights(
    pages: DataFrame,
    html: str = "html",
    start: str = "content_start",
    end: str = "content_end",
) -> TokenWeights:
    """Count features in pages with a labelled content span. Without any, weights use the priors."""
    labelled = pages.select(sanitize_text(html), named(start), named(end)).toDF(
        "html", "start", "end"
    )
    counts = (
        labelled.dropna()
        .mapInArrow(_count_features, "feature string, inside bigint, total bigint")
        .groupBy("feature")
        .agg(F.sum("inside"), F.sum("total"))
    )
    rows = collect_bounded(counts, _MAX_FEATURES, "kinds of token")
    return TokenWeights(
        {
            feature: (content_count, total_count)
            for feature, content_count, total_count in rows
        }
    )


def find_max_subarray(scores: Iterable[float]) -> tuple[int, int]:
    """Return the bounds of the subarray with the largest positive sum (Kadane's algorithm).

    Ties are broken by the earliest end.
    """
    best_sum = 0.0
    best_span = (0, 0)
    running_sum = 0.0
    start = 0
    for end, score in enumerate(scores, 1):
        running_sum += score
        if running_sum <= 0:
            running_sum, start = 0.0, end
        elif running_sum > best_sum:
            best_sum, best_span = running_sum, (start, end)
    return best_span


def _join_tokens(tokens: list[Token]) -> str:
    runs = groupby(tokens, lambda token: token.ends_block)
    blocks = ("".join(token.text or "" for token in run).split() for _, run in runs)
    return "\n".join(" ".join(words) for words in blocks if words)


def _extract_batch(weights: TokenWeights, pages: pa.Array) -> pa.Array:
    get_weight, texts = cache(weights.weight), []
    for page in pages.to_pylist():
        tokens = list(tokenize(page))
        start, end = find_max_subarray(
            get_weight(token.feature) * token.size for token in tokens
        )
        # Expand the span to block boundaries to keep low-scoring links at either end of a block.
        while 0 < start < end and not tokens[start - 1].ends_block:
            start -= 1
        while start < end < len(tokens) and not tokens[end].ends_block:
            end += 1
        texts.append(_join_tokens(tokens[start:end]))
    return pa.array(texts, pa.string())


def extract_main_text(
    pages: DataFrame, weights: TokenWeights, html: str = "html", output: str = "text"
) -> DataFrame:
    """Add a column with each page's main text, stripped of markup, scripts and boilerplate.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. Null, empty or boilerplate-only pages produce an empty string. Malformed HTML is
    parsed on a best-effort basis. If spans tie on score, the first is used. Each row, including
    duplicates, is processed independently in linear time.
    Other columns are preserved unless overwritten, and empty input produces empty output.
    """
    texts = map_in_chunks(
        partial(_extract_batch, weights), sanitize_text(html), "string"
    )
    return pages.withColumn(output, texts)
