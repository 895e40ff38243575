"""Detect credentials in text using regular expressions and a randomness score.

Two first-order character-level Markov chains are trained on labelled strings: one on random keys and
one on ordinary words and identifiers. A long run of key characters is flagged as a secret when its
likelihood ratio under the two models reaches a threshold.
"""

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstone.llm.batches import Columns, make_text_udf
from tillstone.llm.training import balanced_sample

PATTERN_KINDS = ("assign", "access", "hex")
RANDOM_KIND = "random"
PLACEHOLDER = "[SECRET]"

MIN_LOG_RATIO = 10.0
SAMPLED_DOCUMENTS = 250
SAMPLED_WORDS = 24

_MIN_ASSIGNED_CHARS = 6
_ASSIGNMENT = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_SHAPES = {
    "access": re.compile("AKIA[A-Z0-9]{16,}"),
    "hex": re.compile("[0-9a-f]{24,}"),
}
_CANDIDATE = re.compile("[A-Za-z0-9+/_-]{20,}={0,2}")

# Key characters, grouped into the classes that the Markov chains back off to when bigram counts are sparse.
_CHARACTER_CLASSES = (
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "AEIOU",
    "BCDFGHJKLMNPQRSTVWXYZ",
    string.digits,
    "+/_-",
)
_ALPHABET = "".join(_CHARACTER_CLASSES)
_NUMBERING = bytes.maketrans(_ALPHABET.encode(), bytes(range(len(_ALPHABET))))

Span = tuple[str, int, int]


@dataclass(frozen=True)
class SecretScanner:
    """Secret detector. ``log_ratios[a, b]`` is the log-likelihood ratio (random vs. ordinary) of b following a."""

    log_ratios: np.ndarray
    min_log_ratio: float = MIN_LOG_RATIO

    def spans(self, text: Column | str) -> Column:
        """Return an array with each secret's ``kind``, ``start`` and exclusive ``end``, in code points.

        ``assign`` covers a password, secret, token or API key name through its value of six or more characters;
        ``access`` is an access key id; ``hex`` is 24 or more lowercase hexadecimal digits; and ``random`` is a
        string flagged only by the Markov chains. Spans are sorted by start, then by kind in that order, and
        spans of different kinds may overlap. Null or empty text has no spans. Each row is scanned independently
        and in full, so duplicate rows get the same result and empty input produces an empty result.
        """

        def scan_batch(texts: pa.Array) -> Columns:
            return {"spans": [self._spans(text or "") for text in texts.to_pylist()]}

        return make_text_udf(
            scan_batch, "spans array<struct<kind string, start bigint, end bigint>>"
        )(text).spans

    def redact(self, text: Column | str) -> Column:
        """Replace each secret, or group of overlapping secrets, with one ``PLACEHOLDER``. Null stays null.

        For assignments, only the value is replaced, so the text still shows which credential was set.
        """

        def redact_batch(texts: pa.Array) -> Columns:
            return {
                "text": [
                    text and "".join(self._redacted(text)) for text in texts.to_pylist()
                ]
            }

        return make_text_udf(redact_batch, "text string")(text).text

    def log_ratio(self, candidate: str) -> float:
        """Return the log-likelihood ratio (random vs. ordinary) for a string of key characters.

        Bigrams with a positive ratio count only once, so separator lines and masks like ``xxxx`` don't inflate it.
        """
        char_ids = np.frombuffer(
            candidate.rstrip("=").encode().translate(_NUMBERING), np.uint8
        ).astype(int)
        bigrams, counts = np.unique(
            char_ids[:-1] * len(_ALPHABET) + char_ids[1:], return_counts=True
        )
        ratios = self.log_ratios.flat[bigrams]
        return float(np.minimum(ratios, ratios * counts).sum())

    def _spans(self, text: str, *, with_names: bool = True) -> list[Span]:
        assignments = [
            match
            for match in _ASSIGNMENT.finditer(text)
            if len(match[1]) >= _MIN_ASSIGNED_CHARS
        ]
        value_spans = {match.span(1) for match in assignments}
        spans = [
            ("assign", match.start() if with_names else match.start(1), match.end())
            for match in assignments
        ]
        # The access key and hex patterns match long runs of key characters, so they only occur within candidates.
        for candidate in _CANDIDATE.finditer(text):
            bounds = candidate.span()
            pattern_spans = [
                (kind, *match.span())
                for kind, pattern in _SHAPES.items()
                for match in pattern.finditer(text, *bounds)
            ]
            already_matched = bounds in value_spans or any(
                span[1:] == bounds for span in pattern_spans
            )
            spans += pattern_spans
            if (
                not already_matched
                and not candidate[0].isdigit()
                and self.log_ratio(candidate[0]) >= self.min_log_ratio
            ):
                spans.append((RANDOM_KIND, *bounds))
        return sorted(
            spans,
            key=lambda span: (span[1], (*PATTERN_KINDS, RANDOM_KIND).index(span[0])),
        )

    def _redacted(self, text: str) -> Iterator[str]:
        position = 0
        for _, start, end in self._spans(text, with_names=False):
            if start >= position:
                yield text[position:start] + PLACEHOLDER
            position = max(position, end)
        yield text[position:]


def fit_secret_scanner(
    samples: DataFrame, min_log_ratio: float = MIN_LOG_RATIO
) -> SecretScanner:
    """Train both Markov chains on the ``string`` and boolean ``is_random`` columns of all samples.

    Character bigrams are counted in Spark, and only the counts are collected to the driver. Rows with nulls
    are ignored. Unless both labels are present, the chains flag nothing and only the regex patterns apply.
    """
    bigrams = F.explode(
        F.regexp_extract_all("string", F.lit("(?=([A-Za-z0-9+/_-]{2}))"))
    )
    labelled_bigrams = samples.filter("is_random IS NOT NULL").select(
        "is_random", bigrams.alias("pair")
    )
    counts = np.zeros((2, len(_ALPHABET), len(_ALPHABET)))
    for is_random, (first, second), count in (
        labelled_bigrams.groupBy("is_random", "pair").count().collect()
    ):
        counts[int(is_random), _ALPHABET.index(first), _ALPHABET.index(second)] = count
    ordinary_log_probs, random_log_probs = map(_log_transitions, counts)
    return SecretScanner(
        (random_log_probs - ordinary_log_probs) * counts.any(axis=(1, 2)).all(),
        min_log_ratio,
    )


def generate_training_samples(
    docs: DataFrame,
    max_documents: int = SAMPLED_DOCUMENTS,
    words_per_doc: int = SAMPLED_WORDS,
) -> DataFrame:
    """Generate synthetic samples for ``fit_secret_scanner`` when no labelled data is available.

    Ordinary strings use ``words_per_doc`` words from the ``text`` of up to ``max_documents`` documents, joined
    in common identifier and path styles. Random strings are hash digests in common key encodings.
    """
    sample = balanced_sample(
        docs.selectExpr("text", "0 AS label"), ["text"], max_documents
    )
    distinct_words = F.array_distinct(
        F.regexp_extract_all("text", F.lit(r"(?<!\S)([A-Za-z]{2,24})[.,]?(?!\S)"))
    )
    triples_expr = (
        f"transform(sequence(1, {words_per_doc}, 3), first -> slice(words, first, 3))"
    )
    names = (
        sample.select(distinct_words.alias("words"))
        .selectExpr(f"explode({triples_expr}) AS parts")
        .filter("size(parts) = 3")
        .selectExpr("lower(array_join(parts, ' ')) AS name")
        .selectExpr(
            "name",
            "sha1(name) AS hex",
            "rtrim('=', base64(unhex(sha2(name, 256)))) AS base64",
        )
    )
    ordinary_exprs = (
        "replace(name, ' ', '')",
        "replace(name, ' ', '_')",
        "replace(name, ' ', '-')",
        "replace(name, ' ', '/')",
        "replace(initcap(name), ' ', '')",
        "upper(replace(name, ' ', '_'))",
        "concat(replace(initcap(name), ' ', '-'), '_', crc32(name))",
    )
    random_exprs = (
        "hex",
        "upper(hex)",
        "base64",
        "translate(base64, '+/', '-_')",
        "upper(base64)",
        "lower(base64)",
    )
    stack_rows = [f"{expr}, false" for expr in ordinary_exprs] + [
        f"{expr}, true" for expr in random_exprs
    ]
    return names.selectExpr(
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (string, is_random)"
    )


def _log_transitions(counts: np.ndarray) -> np.ndarray:
    """Return log transition probabilities, averaging character and class estimates to smooth unseen bigrams."""
    class_sizes = np.array([len(members) for members in _CHARACTER_CLASSES])
    membership = np.repeat(np.eye(len(class_sizes)), class_sizes, axis=0)
    class_counts = membership.T @ counts @ membership
    class_counts += 0.005 * class_counts.sum(axis=1, keepdims=True) + 1
    backoff_probs = (
        membership
        @ (class_counts / class_counts.sum(axis=1, keepdims=True) / class_sizes)
        @ membership.T
    )
    char_probs = (counts + backoff_probs) / (counts.sum(axis=1, keepdims=True) + 1)
    return np.log((char_probs + backoff_probs) / 2)
