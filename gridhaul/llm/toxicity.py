"""Score documents for toxicity using the clauses matched by :mod:`gridhaul.llm.abuse_grammar`.

The weights along a clause's path through the grammar sum to the log-odds that it is abusive,
and a document is toxic if any of its clauses is. Labels are used to extend the insult lexicon, fit the
weights, and calibrate the score for length, since longer texts accumulate more false positives.
To keep length from diluting real abuse, overlapping passages are also scored independently,
and a text never scores below its highest-scoring passage or clause.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridhaul.llm.abuse_grammar import (
    ARC_WEIGHTS,
    GRAMMAR,
    INSULTS,
    PUNCTUATION,
    SYMBOLS,
    WORD_CLASSES,
)
from gridhaul.llm.batches import (
    as_lists,
    flatten_values,
    tokenize_with_positions,
    sizes_to_offsets,
    find_item_indices,
    map_text_batches,
    concat_ranges,
    text_chunk_bounds,
    hash_tokens,
    tokenize,
    sanitize_text,
)
from gridhaul.llm.columns import with_struct_fields
from gridhaul.llm.weak_supervision import fit_classifier, log_odds, logistic
from gridhaul.operators.joins import broadcast_if_small
from gridhaul.runtime import as_table

# In log-odds: the intercept of a matched clause, and the initial weights of built-in and learned insults.
_CLAUSE_WEIGHT = -3.0
_LISTED_WEIGHT = 2.5
_LEARNT_WEIGHT = 1.5
# Standard deviation of the Gaussian prior around each initial weight.
_PRIOR_STDDEV = 2.0
_TRAINING_ITERATIONS = 150
_TYPICAL_TEXT_BYTES = 2_000
# Passages grow by one matched clause up to this size, then by about 1 / _PASSAGE_STEPS of their size per step.
_PASSAGE_STEPS = 32
_STEM_LENGTHS = range(4, 9)
_SCORE_SCHEMA = "score double, n_clauses int"
_END, _INSULT, _HARM = map(SYMBOLS.index, ("end", "insult", "harm"))


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity scorer based on a weighted grammar. The default weights work without training.

    Attributes:
        insults: Weight of each insult. A trailing ``*`` matches all words with that stem.
        arcs: Grammar arc weights, by name.
        unmatched: Score of a text with no matched clauses, such as a null or empty one.
        calibration: Coefficients for texts with matches, applied to the clauses' joint log-odds,
            ``log1p`` of the text's relative length, and an intercept. This discounts incidental matches
            in long texts without penalizing a text just for being short.
    """

    insults: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(INSULTS, _LISTED_WEIGHT)
    )
    arcs: Mapping[str, float] = field(default_factory=ARC_WEIGHTS.copy)
    unmatched: float = 0.01
    calibration: Sequence[float] = (1.0, 0.0, 0.0)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, from 0 to 1, and ``n_clauses``, the number of matched clauses. Only ``text`` is read."""
        return with_struct_fields(
            docs, map_text_batches(self._scores, _SCORE_SCHEMA), "score", "n_clauses"
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score below ``threshold``, unchanged."""
        return docs.where(
            map_text_batches(self._scores, _SCORE_SCHEMA)["score"] < threshold
        )

    def _weights(self) -> np.ndarray:
        return np.array(
            [*(self.arcs[name] for name in ARC_WEIGHTS), *self.insults.values()]
        )

    def _evidence(self, matches: pa.ListArray, byte_lengths: np.ndarray) -> np.ndarray:
        return _build_features(
            _ClausePaths(matches).chances(self._weights(), self.unmatched)[0],
            byte_lengths,
        )

    def _gravest_passages(
        self, matches: pa.ListArray, starts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        """Return each text's maximum passage score.

        A passage is a window of matched clauses, with its length measured from the first abusive word to the last.
        """
        max_scores = np.zeros(len(matches))
        for text_ids, first, last, probs in _ClausePaths(matches).passages(
            self._weights(), self.unmatched
        ):
            np.maximum.at(
                max_scores,
                text_ids,
                logistic(
                    _build_features(probs, stops[last] - starts[first])
                    @ self.calibration
                ),
            )
        return max_scores

    def _scores(self, texts: pa.Array) -> pa.Array:
        matches, starts, stops = _match_clauses_with_spans(texts, list(self.insults))
        calibrated = logistic(
            self._evidence(matches, pc.binary_length(texts).to_numpy())
            @ self.calibration
        )
        max_span_scores = np.maximum(
            _ClausePaths(matches).gravest(self._weights()),
            self._gravest_passages(matches, starts, stops),
        )
        scores = np.where(
            matches.value_lengths().to_numpy() > 0,
            np.maximum(calibrated, max_span_scores),
            self.unmatched,
        )
        return pa.StructArray.from_arrays(
            [pa.array(scores), matches.value_lengths()], ["score", "n_clauses"]
        )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    max_insults: int = 2_000,
) -> ToxicityModel:
    """Train a model on the documents whose ``doc_id`` has a ``toxic`` label of 0 or 1 in ``labels``.

    Null ids and labels are ignored, rows are deduplicated, and conflicting labels resolve to 1.
    With no labels, the model keeps the default weights.

    Args:
        docs: Documents with ``doc_id`` and ``text``.
        labels: Labels with ``doc_id`` and ``toxic``.
        max_examples: Maximum number of labels to train on, sampled by a hash of the id.
        max_insults: Maximum number of words and stems to add to the built-in insults.
    """
    sampled_labels = (
        labels.where("doc_id is not null and toxic is not null")
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    examples = docs.select("doc_id", "text").join(
        broadcast_if_small(sampled_labels, max_examples), "doc_id"
    )
    examples = as_table(examples.distinct().withColumn("text", sanitize_text("text")))

    insults = dict.fromkeys(INSULTS, _LISTED_WEIGHT)
    insults |= {
        term: _LEARNT_WEIGHT
        for term in _select_toxic_terms(examples, max_insults)
        if term not in insults
    }
    matches = map_text_batches(
        partial(_match_clauses, insults=list(insults)), "array<array<long>>"
    )
    train_data = (
        examples.select("doc_id", "toxic", F.octet_length("text"), matches)
        .toArrow()
        .sort_by("doc_id")
    )
    is_toxic = train_data[1].to_numpy()
    byte_lengths = train_data[2].to_numpy()
    matches = train_data[3].combine_chunks()
    model = _fit_weights(ToxicityModel(insults), matches, is_toxic)
    has_match = 1.0 * (matches.value_lengths().to_numpy() > 0)
    calibration = fit_classifier(
        model._evidence(matches, byte_lengths),
        is_toxic,
        has_match,
        np.array(model.calibration),
    )
    return replace(model, calibration=calibration.tolist())


class _ClausePaths:
    """The weight indices along the grammar path of each matched clause in a batch of texts."""

    def __init__(self, matches: pa.ListArray):
        self._texts = len(matches)
        self._text_of_clause = pc.list_parent_indices(matches).to_numpy()
        self._used, offsets = flatten_values(matches.flatten())
        self._clause_of_use = find_item_indices(offsets, np.arange(len(self._used)))

    def _log_harmless(self, weights: np.ndarray) -> np.ndarray:
        logits = _CLAUSE_WEIGHT + np.bincount(
            self._clause_of_use, weights[self._used], len(self._text_of_clause)
        )
        return -np.logaddexp(0, logits)

    def chances(
        self, weights: np.ndarray, base_rate: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the toxicity probabilities per text and per clause."""
        log_p_clean = self._log_harmless(weights)
        p_all_clean = (1 - base_rate) * np.exp(
            np.bincount(self._text_of_clause, log_p_clean, self._texts)
        )
        return 1 - p_all_clean, -np.expm1(log_p_clean)

    def gravest(self, weights: np.ndarray) -> np.ndarray:
        """Return each text's maximum clause probability, or 0 if it has no matches."""
        max_probs = np.zeros(self._texts)
        np.maximum.at(max_probs, self._text_of_clause, self.chances(weights, 0.0)[1])
        return max_probs

    def passages(
        self, weights: np.ndarray, base_rate: float
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield expanding windows from each clause as arrays of text index, first and last clause, and probability."""
        # Multiples of a power of two sum exactly, so earlier texts in the batch cannot affect a text's score.
        quantized = np.floor(self._log_harmless(weights) * 2**30) / 2**30
        prefix_sums = np.append(0, np.cumsum(quantized))
        text_ids = self._text_of_clause
        start = np.arange(len(text_ids))
        text_ends = np.searchsorted(text_ids, text_ids, side="right")
        window_size = 1
        while len(start):
            stop = np.minimum(start + window_size, text_ends[start])
            yield text_ids[start], start, stop - 1, 1 - (1 - base_rate) * np.exp(
                prefix_sums[stop] - prefix_sums[start]
            )
            start = start[stop < text_ends[start]]
            window_size = window_size + 1 + window_size // _PASSAGE_STEPS

    def gradient(
        self, weights: np.ndarray, base_rate: float, is_toxic: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the log loss with respect to the weights."""
        text_probs, clause_probs = self.chances(weights, base_rate)
        logit_grads = (1 - is_toxic / text_probs)[self._text_of_clause] * clause_probs
        return np.bincount(self._used, logit_grads[self._clause_of_use], len(weights))


def _build_features(probs: np.ndarray, byte_lengths: np.ndarray) -> np.ndarray:
    logits = log_odds(np.minimum(probs, 1 - 1e-12))
    return np.column_stack(
        [
            logits,
            np.log1p(byte_lengths / _TYPICAL_TEXT_BYTES),
            np.ones(len(byte_lengths)),
        ]
    )


def _fit_weights(
    model: ToxicityModel, matches: pa.ListArray, is_toxic: np.ndarray
) -> ToxicityModel:
    """Fit MAP weights with Rprop (Riedmiller and Braun, 1993), using the model's weights as the prior mean."""
    unmatched_labels = is_toxic[matches.value_lengths().to_numpy() == 0]
    base_rate = float(
        (unmatched_labels.sum() + 1) / (len(unmatched_labels) + 1 / model.unmatched)
    )
    paths = _ClausePaths(matches)
    prior = model._weights()
    weights, step_sizes, prev_sign = (
        prior.copy(),
        np.full(len(prior), 0.1),
        np.zeros(len(prior)),
    )
    for _ in range(_TRAINING_ITERATIONS):
        grad_sign = np.sign(
            paths.gradient(weights, base_rate, is_toxic)
            + (weights - prior) / _PRIOR_STDDEV**2
        )
        step_sizes = np.minimum(
            step_sizes * np.where(grad_sign * prev_sign < 0, 0.5, 1.2), 1.0
        )
        weights, prev_sign = weights - step_sizes * grad_sign, grad_sign
    arc_weights, insult_weights = (
        part.tolist() for part in np.split(weights, [len(ARC_WEIGHTS)])
    )
    return ToxicityModel(
        dict(zip(model.insults, insult_weights)),
        dict(zip(ARC_WEIGHTS, arc_weights)),
        base_rate,
    )


def _match_clauses(texts: pa.Array, insults: Sequence[str]) -> pa.ListArray:
    """Return each text's abusive clauses as lists of the weight indices on their paths (arcs, then insults)."""
    return _match_clauses_with_spans(texts, insults)[0]


def _match_clauses_with_spans(
    texts: pa.Array, insults: Sequence[str]
) -> tuple[pa.ListArray, np.ndarray, np.ndarray]:
    """Return the :func:`_match_clauses` result and the byte span covering each clause's insult and harm tokens."""
    terminated_texts = pc.binary_join_element_wise(texts.cast(pa.string()), ".", "")
    tokens, offsets, positions = tokenize_with_positions(
        terminated_texts, "".join(PUNCTUATION.values())
    )
    insult_ids = _lookup_insult_indices(tokens.dictionary, insults)
    token_ids = tokens.indices.to_numpy()
    symbols = (
        np.where(insult_ids >= 0, _INSULT, _classify_words(tokens.dictionary))
        .astype(np.int8)
        .take(token_ids)
    )

    # Only clauses with an insult or harm token can match, so the state machine skips the rest.
    bounds = np.append(0, np.flatnonzero(symbols == _END) + 1)
    triggers = np.flatnonzero((symbols == _INSULT) | (symbols == _HARM))
    candidates = np.unique(find_item_indices(bounds, triggers))
    candidate_pos = concat_ranges(bounds[candidates], np.diff(bounds)[candidates])
    arcs = GRAMMAR.states(symbols[candidate_pos]), symbols[candidate_pos]
    arc_pos, arc_ids = np.nonzero(GRAMMAR.weights[arcs])
    insult_pos = candidate_pos[
        GRAMMAR.writes_abuse[arcs] & (symbols[candidate_pos] == _INSULT)
    ]

    clause_ids = find_item_indices(
        bounds, np.append(candidate_pos[arc_pos], insult_pos)
    )
    weight_ids = np.append(
        arc_ids, len(ARC_WEIGHTS) + insult_ids[token_ids[insult_pos]]
    )
    matched, sizes = np.unique(clause_ids, return_counts=True)
    clauses = as_lists(
        weight_ids[np.argsort(clause_ids, kind="stable")], sizes_to_offsets(sizes)
    )
    first = triggers[np.searchsorted(triggers, bounds[matched])]
    last = triggers[np.searchsorted(triggers, bounds[matched + 1]) - 1]
    return (
        as_lists(clauses, np.searchsorted(bounds[matched], offsets)),
        positions[first],
        positions[last + 1],
    )


def _classify_words(words: pa.Array) -> np.ndarray:
    words_by_symbol = {
        **PUNCTUATION,
        **{symbol: members.split() for symbol, members in WORD_CLASSES.items()},
    }
    symbol_by_word = {
        word: SYMBOLS.index(symbol)
        for symbol, members in words_by_symbol.items()
        for word in members
    }
    return np.array([*symbol_by_word.values(), SYMBOLS.index("word")])[
        _lookup_indices(words, list(symbol_by_word))
    ]


def _lookup_insult_indices(words: pa.Array, insults: Sequence[str]) -> np.ndarray:
    """Return each word's index in ``insults``, preferring an exact match to a stem match, or -1 if not found."""
    indices = _lookup_indices(words, insults)
    for length in sorted({len(term) - 1 for term in insults if term.endswith("*")}):
        stems = [term[:-1] if term[length:] == "*" else None for term in insults]
        indices = np.where(
            indices >= 0,
            indices,
            _lookup_indices(pc.utf8_slice_codeunits(words, 0, length), stems),
        )
    return indices


def _lookup_indices(words: pa.Array, vocabulary: Sequence[str | None]) -> np.ndarray:
    return pc.index_in(words, pa.array(vocabulary, words.type)).fill_null(-1).to_numpy()


def _select_toxic_terms(examples: DataFrame, max_terms: int) -> list[str]:
    """Select the words and stems that are significantly overrepresented in toxic texts.

    In toxic texts a word counts once per distinct pair of neighbours, so duplicates of one text
    do not mark all its words as toxic. A stem must be the longest common prefix of at least three words.
    """
    occurrences = examples.mapInArrow(
        _extract_word_occurrences, "word string, neighbours long, text long, clean long"
    )
    word_stats = as_table(
        occurrences.groupBy("word").agg(
            F.count_distinct("neighbours").alias("toxic"),
            F.sum("clean").alias("clean"),
            F.min("text").alias("first_text"),
            F.max("text").alias("last_text"),
        )
    )
    vocab_size, baseline_rate = word_stats.selectExpr(
        "count(*)", "try_divide(sum(toxic), sum(toxic + clean))"
    ).first()
    if not baseline_rate or baseline_rate == 1:
        return []
    stems = (
        f"if(length(word) >= {length}, left(word, {length}) || '*', null)"
        for length in _STEM_LENGTHS
    )
    toxic_rate = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    log_likelihood_ratio = F.col("toxic") * F.log(
        toxic_rate / baseline_rate
    ) + F.zeroifnull(F.col("clean") * F.log((1 - toxic_rate) / (1 - baseline_rate)))
    terms = (
        word_stats.withColumn(
            "term", F.explode(F.expr(f"array_compact(array(word, {', '.join(stems)}))"))
        )
        .withColumn(
            "next_letter", F.expr("if(toxic > 0, substr(word, length(term), 1), null)")
        )
        .groupBy("term")
        .agg(
            F.sum("toxic").alias("toxic"),
            F.sum("clean").alias("clean"),
            F.expr("min(first_text) < max(last_text) as widespread"),
            F.expr(
                "count(next_letter) >= 3 and min(next_letter) < max(next_letter) as branches"
            ),
        )
        .withColumn("evidence", log_likelihood_ratio)
        .where("widespread and (branches or not endswith(term, '*'))")
        .where(
            (toxic_rate >= (2 + baseline_rate) / 3)
            & (F.col("evidence") >= F.log(F.lit(vocab_size)))
        )
    )
    top_terms = [
        row.term
        for row in terms.orderBy(F.desc("evidence"), "term").limit(max_terms).collect()
    ]
    stems = {term for term in top_terms if term.endswith("*")}
    return [
        term
        for term in top_terms
        if not stems & ({term[:length] + "*" for length in _STEM_LENGTHS} - {term})
    ]


def _extract_word_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one row per token in toxic texts, with neighbour and text hashes, and word counts for clean texts."""
    for batch in batches:
        for start, stop in text_chunk_bounds(batch["text"]):
            tokens, offsets = tokenize(batch["text"][start:stop])
            words = tokens.dictionary.cast(pa.string())
            token_ids = tokens.indices.to_numpy()
            hashes = hash_tokens(tokens)
            is_toxic = np.repeat(
                batch["toxic"][start:stop].to_numpy(zero_copy_only=False),
                np.diff(offsets),
            )
            position = concat_ranges(np.zeros(stop - start, np.int64), np.diff(offsets))
            context_hashes = np.roll(hashes, 1) * (position > 0) + 3 * np.roll(
                hashes * (position > 0), -1
            )
            text_hashes = np.repeat(
                np.diff(sizes_to_offsets(hashes)[offsets]), np.diff(offsets)
            )
            columns = ["word", "neighbours", "text", "clean"]
            yield pa.record_batch(
                [
                    words.take(token_ids[is_toxic]),
                    context_hashes[is_toxic],
                    text_hashes[is_toxic],
                    0 * text_hashes[is_toxic],
                ],
                columns,
            )
            nulls = pa.nulls(len(words), pa.int64())
            yield pa.record_batch(
                [
                    words,
                    nulls,
                    nulls,
                    np.bincount(token_ids[~is_toxic], minlength=len(words)),
                ],
                columns,
            )
