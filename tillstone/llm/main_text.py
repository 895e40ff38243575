"""Main text extraction from web pages using the maximum-scoring token subsequence.

Follows Pasternack and Roth, "Extracting article text from the web with maximum subsequence
segmentation" (2009). A word scores the probability that words of its kind are content, and a tag is
penalized by the odds that tags of its kind are not. Both are estimated from labelled pages, so paragraph
tags have almost no penalty, while a tag that never occurs inside an article ends the region.
"""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstone.llm.batches import Columns, map_slices, make_text_udf
from tillstone.llm.html_tokens import Token, tokenize
from tillstone.llm.training import balanced_sample

MAX_EXAMPLES = 2_000

# Cap the penalty for boilerplate tags: ads and sidebars can interrupt articles even if none did in the training data.
BOILERPLATE_TAG_COST = 0.25

# Prior pseudocounts added to each token kind's counts inside and outside content.
_PRIOR_INSIDE, _PRIOR_OUTSIDE = 8, 2


@dataclass(frozen=True)
class ExtractionModel:
    """Word or tag counts inside and outside the labelled content, keyed by token kind."""

    counts: Mapping[str, tuple[int, int]] = field(default_factory=dict)

    def score(self, token: Token) -> float:
        """Return a positive score for words and a negative score for a tag."""
        inside, outside = self.counts.get(token.kind, (0, 0))
        inside = inside + _PRIOR_INSIDE
        outside = outside + _PRIOR_OUTSIDE
        if token.text is not None:
            return len(token.text.split()) * inside / (inside + outside)
        return (
            -min(outside / inside, BOILERPLATE_TAG_COST)
            if token.in_furniture
            else -outside / inside
        )

    def extract(self, html: Column | str) -> Column:
        """Extract the text of the page's highest-scoring region, excluding any boilerplate inside it.

        Whitespace within a block is collapsed to one space, and blocks are separated by a blank line. Ties go to
        the first region. A page that is null or has no words yields an empty string. Each row is parsed in full
        and independently, so duplicate rows get the same result and empty input returns an empty result.
        """
        return make_text_udf(
            lambda pages: {"text": list(map(self._main_text, pages))}, "text string"
        )(html).text

    def _main_text(self, page: pa.Scalar) -> str:
        tokens = list(tokenize(page.as_py() or ""))
        return _tokens_to_text(tokens[find_max_subarray(map(self.score, tokens))])


def find_max_subarray(scores: Iterable[float]) -> slice:
    """Return the first maximum-sum slice using Kadane's algorithm, or an empty slice if no score is positive."""
    best_slice = slice(0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for i, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = i, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_slice = slice(start, i + 1)
            best_sum = running_sum
    return best_slice


def fit_extraction_model(
    labelled: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ExtractionModel:
    """Fit the model on at most ``max_examples`` pages whose content is ``html[content_start:content_end]``.

    Offsets are zero-based and count code points. Rows containing nulls are dropped. With no training data,
    all token kinds are weighted equally.
    """
    pages = labelled.selectExpr(
        "html AS text", "content_start", "content_end", "0 AS label"
    ).dropna()
    sample = balanced_sample(pages, ["text"], max_examples)
    kind_counts = (
        map_slices(
            sample, _count_token_kinds, "kind string, inside bigint, outside bigint"
        )
        .groupBy("kind")
        .sum()
    )
    return ExtractionModel(
        {kind: (inside, outside) for kind, inside, outside in kind_counts.collect()}
    )


def label_from_article_tags(pages: DataFrame) -> DataFrame:
    """Select pages whose ``html`` has exactly one ``article`` element, and label that element as the content."""
    open_pattern = r"(?i)<article\b"
    close_pattern = r"(?i)</article\b"
    article_pages = pages.filter(
        (F.regexp_count("html", F.lit(open_pattern)) == 1)
        & F.col("html").rlike(close_pattern)
    )
    open_offset, close_offset = (
        F.length(F.split("html", pattern, 2)[0])
        for pattern in (open_pattern, close_pattern)
    )
    return article_pages.select(
        "html",
        (open_offset + 1).alias("content_start"),
        close_offset.alias("content_end"),
    )


def _count_token_kinds(pages: pa.RecordBatch) -> Columns:
    counts: Counter[tuple[str, bool]] = Counter()
    for page in pages.to_pylist():
        for token in tokenize(page["text"]):
            inside = page["content_start"] <= token.offset < page["content_end"]
            counts[token.kind, inside] += (
                1 if token.text is None else len(token.text.split())
            )
    kinds = sorted({kind for kind, _ in counts})
    inside, outside = (
        [counts[kind, is_content] for kind in kinds] for is_content in (True, False)
    )
    return {"kind": kinds, "inside": inside, "outside": outside}


def _tokens_to_text(tokens: Sequence[Token]) -> str:
    blocks: list[list[str]] = [[]]
    for token in tokens:
        if token.breaks_block:
            blocks.append([])
        elif token.text and not token.in_furniture:
            blocks[-1].append(token.text)
    return "\n\n".join(
        filter(None, (" ".join("".join(block).split()) for block in blocks))
    )
