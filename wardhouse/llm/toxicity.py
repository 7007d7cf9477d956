"""Score document toxicity by matching abusive clauses with a weighted grammar.

The grammar describes the structure of insults and threats, but vocabulary varies by community.
Labelled data is therefore used to learn additional words and stems, their severities, and the
decision threshold. Scoring is a single pass over the corpus with no shuffle.
"""

from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    col,
    expr,
    greatest,
    inline_outer,
    length,
    lit,
    log,
    make_valid_utf8,
)

from wardhouse.llm.abuse_grammar import VOCABULARY, TokenKind, build_abuse_grammar
from wardhouse.llm.labelled import sample_labelled_docs
from wardhouse.llm.words import (
    NON_BLANK,
    Words,
    lengths_to_offsets,
    to_list_array,
    concat_ranges,
    to_struct_array,
    text_udf,
)
from wardhouse.sources.scratch import Scratch

_SHORTEST_STEM, _LONGEST_ENDING = 3, 5
_KIND_BY_TOKEN = {
    token: kind for kind, tokens in VOCABULARY.items() for token in tokens.split()
}
_BUILT_IN_INSULTS = VOCABULARY[TokenKind.INSULT].split()
# The prior severity of a word, and the prior's weight as a pseudo-count of labelled documents.
_PRIOR_SEVERITY, _PRIOR_DOCUMENTS = 0.8, 2
# The toxic-to-clean document ratio at which a demeaning word is an insult even without a target.
_MIN_SUPPORT = 3
# A new term must be this many times as frequent in toxic text as in clean text.
_MIN_TOXIC_ASSOCIATION = 4
_MAX_CANDIDATES = 2_000
# Logistic regression: log odds per unit of evidence, and the L1 penalty per unit of log odds.
_LOG_ODDS, _PENALTY = 8.0, 1.0
_TRAINING_STEPS = 300
# The multiple of the average evidence in clean text that is treated as background noise.
_CHANCE_MARGIN = 2
_THRESHOLDS = (0.5, 0.35, 0.7, 1.0, 1.4, 2.0, 3.0, 4.0)


@dataclass(frozen=True)
class ToxicityModel:
    """An insult lexicon for the grammar, and the evidence threshold at which a document scores 0.5.

    Attributes:
        insults: severities from 0 to 1 for lowercase words and stems. A stem ends in a `*`
            wildcard that matches one to five letters. The severities of a word and its stems are
            summed. The default lexicon requires no labels.
        background: the evidence per character attributed to chance matches of low-severity stems.
    """

    insults: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(_BUILT_IN_INSULTS, _PRIOR_SEVERITY)
    )
    threshold: float = _THRESHOLDS[0]
    background: float = 0.0

    def score(self, text: Column | str = "text") -> Column:
        """Return a toxicity score from 0 (no abusive clause) to 1. Null and empty texts score 0.

        The score depends only on the full text. Clean passages do not dilute the worst clause.
        """
        return 1 - F.pow(0.5, self.evidence(text) / self.threshold)

    def evidence(self, text: Column | str = "text") -> Column:
        """Return the total clause weight minus background noise, floored at the largest weight."""
        weights = self.clauses(text)["weight"]
        total_weight = aggregate(weights, lit(0.0), lambda acc, x: acc + x)
        adjusted_weight = total_weight - self.background * length(text)
        return greatest(adjusted_weight, array_max(weights), lit(0.0))

    def clauses(self, text: Column | str = "text") -> Column:
        """Return the `tokens` and `weight` of each distinct sentence that the grammar matches."""
        lexicon = {
            token: (kind, _PRIOR_SEVERITY) for token, kind in _KIND_BY_TOKEN.items()
        }
        lexicon |= {
            term: (TokenKind.INSULT, severity)
            for term, severity in self.insults.items()
        }
        terms = pa.array(list(lexicon))
        grammar = build_abuse_grammar()
        kinds, severities = map(np.array, zip(*lexicon.values(), (TokenKind.WORD, 0.0)))

        def find_clauses(texts: pa.Array) -> pa.Array:
            tokens, codes, forms = _tokenize(texts)
            term_indices = np.array(
                [pc.index_in(form, terms).fill_null(len(terms)) for form in forms]
            )
            token_kinds = kinds[term_indices].max(axis=0)[codes]
            word_severities = severities[term_indices].sum(axis=0)
            starts, lengths = _find_candidate_sentences(token_kinds)
            token_indices = concat_ranges(starts, lengths)
            offsets = lengths_to_offsets(lengths)
            token_weights = word_severities[codes[token_indices]] * grammar.weights(
                token_kinds[token_indices].tolist()
            )
            sentence_weights = np.add.reduceat(token_weights, offsets[:-1])
            sentences = pc.binary_join(
                to_list_array(offsets, tokens.strings(token_indices)), " "
            )
            text_indices = np.searchsorted(tokens.bounds, starts, side="right")
            is_distinct_match = (sentence_weights > 0) & _is_first_occurrence(
                text_indices, sentences
            )
            matches = to_struct_array(tokens=sentences, weight=sentence_weights).filter(
                is_distinct_match
            )
            return to_list_array(
                np.searchsorted(starts[is_distinct_match], tokens.bounds), matches
            )

        result_type = "array<struct<tokens: string, weight: double>>"
        return text_udf(find_clauses, result_type)(make_valid_utf8(text))


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = 20_000
) -> ToxicityModel:
    """Fit the lexicon and threshold on at most `max_rows` documents, where `label` 1 is toxic.

    Null and duplicate ids and labels are handled as in `sample_labelled_docs`. Duplicate texts
    count once, and other columns are ignored. Returns the default model if there are no examples.
    """
    num_partitions = docs.sparkSession.sparkContext.defaultParallelism
    with Scratch(docs.sparkSession, "toxicity") as scratch:
        grouped_docs = sample_labelled_docs(docs, labels, max_rows).groupBy(
            "text", "label"
        )
        distinct_docs = grouped_docs.agg(F.min("order").alias("example"))
        sample = scratch.materialize(
            distinct_docs.repartition(num_partitions, "example")
        )
        term_stats = scratch.materialize(_aggregate_term_stats(sample))
        model = _extend_lexicon(_build_base_model(term_stats), sample, term_stats)
        scored = sample.select(model.evidence().alias("evidence"), "label").toArrow()
    evidence = scored["evidence"].to_numpy()
    is_toxic = scored["label"].to_numpy() == 1
    best_threshold = min(
        _THRESHOLDS, key=lambda threshold: np.sum((evidence >= threshold) != is_toxic)
    )
    return replace(model, threshold=best_threshold)


def _tokenize(texts: pa.Array) -> tuple[Words, np.ndarray, list[pa.Array]]:
    """Return word and punctuation tokens, their dictionary codes, and each code's word and stems.

    Every line, and therefore every text, is terminated with a full stop. Words in the grammar's
    vocabulary are not stemmed, so that "worthless" does not cause false positives on "worthy".
    """
    normalized = pc.replace_substring(
        pc.replace_substring(pc.utf8_lower(texts), "’", "'"), "\n", "."
    )
    spaced = pc.replace_substring_regex(normalized, r"[^\pL\pN\pM\s']", r" \0 ")
    tokens = Words(pc.binary_join_element_wise(spaced, ".", " "), NON_BLANK)
    dict_encoded = tokens.strings().dictionary_encode()
    words = pc.ascii_trim(dict_encoded.dictionary, "'")
    unknown_words = pc.if_else(
        pc.is_in(words, pa.array(list(_KIND_BY_TOKEN))), None, words
    )
    lengths, forms = pc.utf8_length(words), [words]
    for suffix_length in range(1, _LONGEST_ENDING + 1):
        stemmable_words = pc.if_else(
            pc.greater_equal(lengths, _SHORTEST_STEM + suffix_length),
            unknown_words,
            None,
        )
        stems = pc.utf8_slice_codeunits(stemmable_words, 0, -suffix_length)
        forms.append(pc.binary_join_element_wise(stems, "*", ""))
    return tokens, dict_encoded.indices.to_numpy(), forms


def _find_candidate_sentences(token_kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each sentence with a trigger word, which any match needs."""
    offsets = np.append(0, np.flatnonzero(token_kinds == TokenKind.STOP.value) + 1)
    trigger_indices = np.flatnonzero(token_kinds >= TokenKind.VIOLENCE.value)
    sentence_indices = np.unique(
        np.searchsorted(offsets, trigger_indices, side="right") - 1
    )
    return (
        offsets[sentence_indices],
        offsets[sentence_indices + 1] - offsets[sentence_indices],
    )


def _is_first_occurrence(text_indices: np.ndarray, sentences: pa.Array) -> np.ndarray:
    """Return a mask of the first occurrence of each distinct sentence within its text."""
    pair_keys = (
        text_indices * len(sentences) + sentences.dictionary_encode().indices.to_numpy()
    )
    is_first = np.zeros(len(pair_keys), bool)
    is_first[np.unique(pair_keys, return_index=True)[1]] = True
    return is_first


def _count_term_frequencies(
    sample: DataFrame, vocabulary: list[str] | None = None
) -> DataFrame:
    """Count each word and stem (`term`) per example as `uses`, limited to `vocabulary` if given."""

    def count_terms(texts: pa.Array) -> pa.Array:
        tokens, codes, forms = _tokenize(texts)
        all_forms = pa.concat_arrays(forms)
        terms = (
            pc.unique(all_forms).drop_null()
            if vocabulary is None
            else pa.array(vocabulary, all_forms.type)
        )
        term_indices = pc.index_in(all_forms, terms).fill_null(-1).to_numpy()
        term_indices = term_indices.reshape(len(forms), -1)[:, codes]
        key_offsets = np.arange(len(texts) + 1) * len(terms)
        pair_keys = (np.repeat(key_offsets[:-1], tokens.counts) + term_indices)[
            term_indices >= 0
        ]
        unique_keys, frequencies = np.unique(pair_keys, return_counts=True)
        term_counts = to_struct_array(
            term=terms.take(unique_keys % len(terms)), uses=frequencies
        )
        return to_list_array(np.searchsorted(unique_keys, key_offsets), term_counts)

    counts = text_udf(count_terms, "array<struct<term: string, uses: bigint>>")(
        make_valid_utf8("text")
    )
    return sample.select("example", "label", inline_outer(counts)).dropna()


def _aggregate_term_stats(sample: DataFrame) -> DataFrame:
    """Compute each term's document frequency and total occurrences in toxic and clean examples."""
    term_frequencies = _count_term_frequencies(sample)
    term_stats = term_frequencies.groupBy("term").agg(
        expr("sum(label) AS toxic"),
        expr("sum(1 - label) AS clean"),
        expr("sum(label * uses) AS toxic_uses"),
        expr("sum((1 - label) * uses) AS clean_uses"),
    )
    return term_stats.filter((col("toxic") > 1) | col("term").isin(_BUILT_IN_INSULTS))


def _build_base_model(term_stats: DataFrame) -> ToxicityModel:
    """Estimate each built-in abusive word's severity as its smoothed share of toxic documents."""
    is_demeaning = col("term").isin(VOCABULARY[TokenKind.DEMEANING].split())
    is_promoted = is_demeaning & expr(f"toxic >= {_MIN_SUPPORT} * (clean + 1)")
    insult_stats = term_stats.filter(col("term").isin(_BUILT_IN_INSULTS) | is_promoted)
    severities = {
        term: (toxic_count + _PRIOR_SEVERITY * _PRIOR_DOCUMENTS)
        / (toxic_count + clean_count + _PRIOR_DOCUMENTS)
        for term, toxic_count, clean_count in insult_stats.select(
            "term", "toxic", "clean"
        ).collect()
    }
    return ToxicityModel({**ToxicityModel().insults, **severities})


def _extend_lexicon(
    model: ToxicityModel, sample: DataFrame, term_stats: DataFrame
) -> ToxicityModel:
    """Extend the lexicon with words and stems that account for the false negatives of `model`."""
    scored = sample.select("example", "label", length("text"), model.evidence())
    example_ids, labels, text_lengths, evidence = map(
        np.array, scored.toArrow().sort_by("example")
    )
    toxic_chars = int(text_lengths[labels == 1].sum())
    clean_chars = int(text_lengths[labels == 0].sum())
    candidates = _select_candidate_terms(term_stats, clean_chars / max(toxic_chars, 1))
    if not candidates:
        return model

    term_frequencies = _count_term_frequencies(sample, candidates).toArrow()
    term_frequencies = term_frequencies.sort_by(
        [("example", "ascending"), ("term", "ascending")]
    )
    example_indices = np.searchsorted(example_ids, term_frequencies["example"])
    counts = term_frequencies["uses"].to_numpy()
    term_indices = pc.index_in(
        term_frequencies["term"], pa.array(candidates)
    ).to_numpy()
    severities = _fit_severities(
        example_indices, term_indices, counts, evidence - model.threshold, labels
    )
    learned_insults = {
        candidates[index]: float(severities[index])
        for index in np.flatnonzero(severities)
    }
    clean_evidence = float(
        np.sum(severities[term_indices] * counts, where=labels[example_indices] == 0)
    )
    background = _CHANCE_MARGIN * clean_evidence / clean_chars
    return replace(
        model, insults={**model.insults, **learned_insults}, background=background
    )


def _select_candidate_terms(
    term_stats: DataFrame, clean_to_toxic_ratio: float
) -> list[str]:
    """Select the new terms most associated with toxic text, adjusting for class imbalance.

    A stem is dropped if extending it by one letter would cover all of its toxic occurrences.
    """
    association = col("toxic_uses") * clean_to_toxic_ratio / (col("clean_uses") + 1)
    toxic_counts = dict(
        term_stats.filter(
            (association >= _MIN_TOXIC_ASSOCIATION)
            & ~col("term").isin(list(_KIND_BY_TOKEN))
        )
        .orderBy((col("toxic") * log(association)).desc(), "term")
        .select("term", "toxic_uses")
        .take(_MAX_CANDIDATES)
    )
    max_extension_counts = Counter()
    for term, count in toxic_counts.items():
        parent_stem = f"{term.removesuffix('*')[:-1]}*"
        max_extension_counts[parent_stem] = max(
            max_extension_counts[parent_stem], count
        )
    return [
        term
        for term, count in toxic_counts.items()
        if count > max_extension_counts[term]
    ]


def _fit_severities(
    example_indices: np.ndarray,
    term_indices: np.ndarray,
    counts: np.ndarray,
    margins: np.ndarray,
    labels: np.ndarray,
) -> np.ndarray:
    """Fit an L1-regularized logistic regression with weights in [0, 1] using projected AdaGrad.

    Example `example_indices[i]` contains term `term_indices[i]` `counts[i]` times. Each example's
    margin over the threshold is a fixed offset. The penalty keeps a word at 0 if it only appears
    in a few toxic texts by chance. A stem that also occurs in clean texts gets a weight so low
    that it takes several occurrences to classify a text as toxic.
    """
    severities = np.zeros(term_indices.max() + 1)
    squared_gradient_sums = np.full(term_indices.max() + 1, 1e-8)
    for _ in range(_TRAINING_STEPS):
        added_evidence = np.bincount(
            example_indices, counts * severities[term_indices], len(labels)
        )
        errors = (1 + np.tanh(_LOG_ODDS * (margins + added_evidence) / 2)) / 2 - labels
        gradients = (
            np.bincount(term_indices, counts * errors[example_indices]) + _PENALTY
        )
        squared_gradient_sums += gradients**2
        severities = np.clip(
            severities - gradients / np.sqrt(squared_gradient_sums) / _LOG_ODDS, 0, 1
        )
    return severities
