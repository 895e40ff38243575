"""Score toxicity by summing the weights of attacks matched by the grammar from ``build_attack_grammar``.

Each insult contributes its word weight times its clause weight. The insult lexicon and its weights are
learned from labelled documents: Spark finds the words and stems that are overrepresented in toxic texts,
and a sparse logistic regression on their clause weights selects those that predict the labels.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstone.llm.attack_grammar import (
    ATTACK,
    HARM,
    INSULT,
    LINK,
    WORD,
    build_attack_grammar,
    classify_terms,
    tokenize_texts,
    find_unclosed_quotes,
)
from tillstone.llm.batches import Columns, to_list_array, map_slices, make_text_udf
from tillstone.llm.training import minimise_with_adam, sample_labelled_texts
from tillstone.llm.transducers import Transducer
from tillstone.llm.words import first_occurrence_mask, factorize_rows
from tillstone.operators.frames import attach_scalar_columns
from tillstone.sources.scratch import materialize

MAX_EXAMPLES = 8_000
CANDIDATES = 2_000

# Common English insults, included even if they don't appear in the labelled data.
SEED_INSULTS = (
    "idiot",
    "idiots",
    "moron",
    "morons",
    "imbecile",
    "stupid",
    "dumb",
    "fool",
    "jerk",
    "bastard",
)

# Under these priors, a seed insult on its own scores as clean, but one directed at someone scores as toxic.
_SEED_WEIGHT, _PRIOR_BIAS = 3.0, -4.0
_STEM_LETTERS = range(4, 9)
_MIN_LIFT = 3
_SPARSITY = 0.25


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon model whose ``entries`` are words or stems ending in ``*``. A word's weight sums over its matches."""

    grammar: Transducer
    entries: Sequence[str]
    weights: np.ndarray
    bias: float
    length_discount: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that the text as a whole is toxic.

        Null or empty text is scored like any text without attacks. Rows are scored independently, so duplicate
        rows get the same score and empty input produces an empty result.
        """
        return make_text_udf(self._score, "score double")(text).score

    def _score(self, texts: pa.Array) -> Columns:
        features = _Evidence.of(texts, self.grammar, self.entries)
        return {
            "score": _sigmoid(
                features.logits(self.weights, self.bias, self.length_discount)
            )
        }


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    grammar: Transducer | None = None,
    max_examples: int = MAX_EXAMPLES,
    max_candidates: int = CANDIDATES,
) -> ToxicityModel:
    """Train on the ``text`` of up to ``max_examples`` documents, joined to their ``toxic`` label on ``doc_id``.

    Rows with nulls in those columns are dropped, and duplicates count once. The regression selects from the
    ``max_candidates`` most discriminative words and stems. With no labels, only the ``SEED_INSULTS`` are used.
    """
    grammar = grammar or build_attack_grammar()
    examples = sample_labelled_texts(docs, labels, "toxic", max_examples)
    entries = list(
        dict.fromkeys(
            [*SEED_INSULTS, *_select_lexicon_entries(examples, max_candidates)]
        )
    )

    def extract_features(rows: pa.RecordBatch) -> Columns:
        return {
            "doc_id": rows["doc_id"],
            "label": rows["label"],
            **_Evidence.of(rows["text"], grammar, entries).rows(),
        }

    table = map_slices(
        examples, extract_features, f"doc_id bigint, label int, {_Evidence.COLUMNS}"
    ).toArrow()
    table = table.sort_by("doc_id")
    *weights, bias, length_discount = _fit_regression(
        _Evidence.from_rows(table), table["label"].to_numpy(), len(entries)
    )
    selected = np.flatnonzero(np.array(weights) > 0.05)
    return ToxicityModel(
        grammar,
        [entries[index] for index in selected],
        np.array(weights)[selected],
        bias,
        length_discount,
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows whose ``text`` scores strictly below ``threshold``, preserving all columns."""
    return docs.filter(model.score("text") < threshold)


def _select_lexicon_entries(examples: DataFrame, count: int) -> list[str]:
    """Return the words and stems most strongly associated with toxic texts.

    A word counts once per distinct preceding word, so duplicate texts cannot inflate the counts of rare words.
    """
    word_contexts = map_slices(
        examples, _extract_word_contexts, "word string, label int, context bigint"
    ).distinct()
    label_counts = F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias(
        "clean"
    )
    word_counts = materialize(word_contexts.groupBy("word").agg(*label_counts))

    stems = (
        F.expr(f"IF(length(word) >= {size}, left(word, {size}) || '*', NULL)")
        for size in _STEM_LETTERS
    )
    forms = word_counts.withColumn(
        "entry", F.explode(F.array_compact(F.array("word", *stems)))
    )
    sums = (F.sum(name).alias(name) for name in ("toxic", "clean"))
    entries = forms.groupBy("entry").agg(*sums, F.expr("count_if(toxic > 0) AS forms"))
    totals = word_counts.selectExpr(
        "sum(toxic) + 1 AS all_toxic", "sum(clean) + 1 AS all_clean"
    )
    with_lift = attach_scalar_columns(entries, totals).withColumn(
        "lift", F.expr("(toxic / all_toxic) / ((clean + 0.5) / all_clean)")
    )
    candidates = with_lift.filter(
        f"toxic >= 2 AND lift >= {_MIN_LIFT} AND (forms > 1 OR NOT endswith(entry, '*'))"
    )
    return [
        row.entry
        for row in candidates.orderBy(F.expr("-toxic * log(lift)"), "entry").take(count)
    ]


def _extract_word_contexts(rows: pa.RecordBatch) -> Columns:
    tokens = tokenize_texts(rows["text"])
    prev_ids = np.roll(tokens.ids, 1)
    prev_ids[tokens.bounds[:-1][tokens.counts > 0]] = -1
    labels = rows["label"].to_numpy()[tokens.owners]
    is_new_context = (
        first_occurrence_mask(factorize_rows(labels, tokens.ids, prev_ids))
        & (classify_terms(tokens.terms) == WORD)[tokens.ids]
    )
    contexts = np.append(tokens.term_hashes.view(np.int64), 0)[prev_ids[is_new_context]]
    return {
        "word": tokens.terms.take(tokens.ids[is_new_context]),
        "label": labels[is_new_context],
        "context": contexts,
    }


def _fit_regression(
    features: "_Evidence", labels: np.ndarray, num_entries: int
) -> np.ndarray:
    """Return non-negative entry weights, then the bias and length discount, all regularised towards their priors."""
    prior = np.zeros(num_entries + 2)
    prior[: len(SEED_INSULTS)], prior[-2] = _SEED_WEIGHT, _PRIOR_BIAS
    lower_bounds = np.append(np.zeros(num_entries), [-np.inf, 0])

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        errors = _sigmoid(features.logits(params[:-2], *params[-2:])) - labels
        entry_grad = np.bincount(
            features.entries, errors[features.owners] * features.clauses, num_entries
        )
        penalty_grad = np.append(
            _SPARSITY * np.where(params >= prior, 1, -1)[:-2], (params - prior)[-2:]
        )
        return (
            np.append(entry_grad, [errors.sum(), -errors @ features.lengths])
            + penalty_grad
        )

    return minimise_with_adam(
        prior, compute_gradient, steps=600, rate=0.1, floor=lower_bounds
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class _Evidence:
    """Features extracted from the grammar matches in a batch of texts.

    ``lengths`` and ``threats`` hold each text's log-scaled length and total threat weight. The other fields form
    a sparse COO matrix: ``clauses[i]`` is the total clause weight of entry ``entries[i]`` in text ``owners[i]``.
    """

    COLUMNS = (
        "lengths double, threats double, entries array<int>, clauses array<double>"
    )

    lengths: np.ndarray
    threats: np.ndarray
    owners: np.ndarray
    entries: np.ndarray
    clauses: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, grammar: Transducer, lexicon: Sequence[str]
    ) -> "_Evidence":
        tokens = tokenize_texts(texts)
        classes = classify_terms(tokens.terms)
        term_entries = np.where(
            classes == WORD, _match_lexicon(tokens.terms, lexicon), -1
        )
        symbols = np.where((term_entries >= 0).any(axis=0), INSULT, classes)[tokens.ids]
        # An unmatched quote, such as an inch mark, must not cause the rest of its line to be treated as quoted.
        symbols[find_unclosed_quotes(symbols, tokens.owners)] = LINK

        # Every attack requires an INSULT or HARM symbol, so skip the transducer for texts that have neither.
        is_candidate = tokens.total((symbols == INSULT) | (symbols == HARM)) > 0
        token_indices = np.flatnonzero(is_candidate[tokens.owners])
        outputs, weights = grammar.run(
            symbols[token_indices], tokens.counts[is_candidate]
        )
        attacks = token_indices[outputs == ATTACK]
        weights = weights[outputs == ATTACK]

        matched_entries = term_entries[:, tokens.ids[attacks]]
        text_indices = tokens.owners[attacks]
        form_indices, attack_indices = np.nonzero(matched_entries >= 0)
        cells, cell_indices = np.unique(
            text_indices[attack_indices] * len(lexicon)
            + matched_entries[form_indices, attack_indices],
            return_inverse=True,
        )
        threats = np.bincount(
            text_indices, weights * (symbols[attacks] != INSULT), len(texts)
        )
        lengths = np.log1p(tokens.counts / 100)
        return cls(
            lengths,
            threats,
            *np.divmod(cells, max(len(lexicon), 1)),
            np.bincount(cell_indices, weights[attack_indices]),
        )

    @classmethod
    def from_rows(cls, table: pa.Table) -> "_Evidence":
        dense_features = (table[name].to_numpy() for name in ("lengths", "threats"))
        text_indices = np.repeat(
            np.arange(len(table)), pc.list_value_length(table["entries"]).to_numpy()
        )
        return cls(
            *dense_features,
            text_indices,
            *(
                pc.list_flatten(table[name]).to_numpy()
                for name in ("entries", "clauses")
            ),
        )

    def rows(self) -> Columns:
        entry_counts = np.bincount(self.owners, minlength=len(self.lengths))
        sparse_features = {
            "entries": to_list_array(self.entries, entry_counts),
            "clauses": to_list_array(self.clauses, entry_counts),
        }
        return {"lengths": self.lengths, "threats": self.threats, **sparse_features}

    def logits(
        self, weights: np.ndarray, bias: float, length_discount: float
    ) -> np.ndarray:
        insult_scores = np.bincount(
            self.owners, self.clauses * weights[self.entries], len(self.lengths)
        )
        return bias - length_discount * self.lengths + self.threats + insult_scores


def _match_lexicon(terms: pa.Array, lexicon: Sequence[str]) -> np.ndarray:
    """Return each term's lexicon index (-1 if unmatched), with one row for whole words and one per stem length."""
    terms = terms.cast(pa.string())
    stem_lengths = sorted({len(entry) - 1 for entry in lexicon if entry.endswith("*")})
    forms = [
        terms,
        *(
            pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(terms, 0, size), "*", ""
            )
            for size in stem_lengths
        ),
    ]
    entry_indices = np.stack(
        [
            pc.index_in(form, pa.array(lexicon, pa.string())).fill_null(-1).to_numpy()
            for form in forms
        ]
    )
    return np.where(
        pc.utf8_length(terms).to_numpy() >= np.array([0, *stem_lengths])[:, None],
        entry_indices,
        -1,
    )
