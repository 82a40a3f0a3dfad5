"""Sentence toxicity classifier trained on document labels using noisy-OR multiple-instance learning.

A sentence is toxic with probability ``sigmoid(bias + sum of word weights)``, and a document is toxic if any of its
sentences is. A word's weight is the sum of its feature weights: the whole word, its prefixes and its suffixes, so
inflected forms share parameters. Weights are sparse and non-negative, so benign words neither inflate the score of a
long document nor cancel out a toxic word.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dealerlake.llm.arrays import (
    byte_view,
    hash_strings,
    mix_hashes,
    lengths_to_offsets,
    offsets_to_parent_indices,
    batch_ranges,
)
from dealerlake.llm.words import WordSpans, find_words

# Lengths, in bytes, of the word prefixes and suffixes used as features.
PREFIX_LENGTHS = (3, 4, 5, 6, 7, 8)
SUFFIX_LENGTHS = (4, 6)

# A feature is fitted only if it is overrepresented in toxic documents with at least this likelihood-ratio statistic.
_MIN_EVIDENCE = 6.0
# At or above this statistic, a feature keeps its weight even if other toxic features already explain its documents.
_STRONG_EVIDENCE = 30.0
_TRAINING_STEPS = 300
_LEARNING_RATE = 0.3
_BIAS_RANGE = (-12.0, 0.0)
_BATCH_BYTES = 1 << 20


@dataclass(frozen=True)
class Sentences:
    """Texts split at newlines and sentence-ending punctuation. Sentence ``i`` spans ``cuts[i]`` to ``cuts[i + 1]``."""

    data: np.ndarray
    cuts: np.ndarray
    offsets: np.ndarray
    words: WordSpans


def split_sentences(texts: pa.Array) -> Sentences:
    """Split texts into sentences. The result's ``offsets`` delimit each text's sentences."""
    data, text_offsets = byte_view(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:] = data == ord("\n")
    is_terminator = (
        (data[:-1] == ord(".")) | (data[:-1] == ord("!")) | (data[:-1] == ord("?"))
    )
    is_boundary[2:] |= is_terminator & (data[1:] == ord(" "))
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return Sentences(
        data,
        boundaries,
        boundaries.searchsorted(text_offsets),
        find_words(data, boundaries),
    )


def word_features(vocabulary: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (word indices, 64-bit feature hashes) for each feature type, skipping words too short for it."""
    data, offsets = byte_view(vocabulary)
    starts, lengths = offsets[:-1], np.diff(offsets)
    yield np.arange(len(starts)), hash_strings(vocabulary)
    uint64_view = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    for is_suffix, length in [(0, length) for length in PREFIX_LENGTHS] + [
        (1, length) for length in SUFFIX_LENGTHS
    ]:
        word_indices = np.flatnonzero(lengths >= length)
        affix_starts = (
            offsets[word_indices + 1] - length if is_suffix else starts[word_indices]
        )
        yield word_indices, mix_hashes(
            uint64_view[affix_starts] & np.uint64(256**length - 1)
        ) + np.uint64(is_suffix)


@dataclass(frozen=True)
class NoisyOrModel:
    """Sorted feature hashes, their ``weights``, and the ``bias`` applied to every sentence with at least one word."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def hazards(self, sentences: Sentences) -> np.ndarray:
        """Return ``-log(1 - p)`` per sentence. Under noisy-OR, these sum to the same quantity for the document."""
        words = sentences.words
        word_indices, hashes = map(
            np.concatenate, zip(*word_features(words.vocabulary))
        )
        known_indices = np.flatnonzero(
            pc.is_in(hashes, pa.array(self.features)).to_numpy(zero_copy_only=False)
        )
        weights = self.weights[self.features.searchsorted(hashes[known_indices])]
        word_weights = np.bincount(
            word_indices[known_indices], weights, len(words.vocabulary)
        )
        logits = self.bias + np.bincount(
            offsets_to_parent_indices(words.offsets),
            word_weights[words.codes],
            len(words.offsets) - 1,
        )
        return np.logaddexp(0, logits) * (np.diff(words.offsets) > 0)


def fit_noisy_or(
    texts: pa.Array, is_toxic: np.ndarray, sample_weights: np.ndarray, l1_penalty: float
) -> NoisyOrModel:
    """Fit the model by minimizing document log loss, weighted by ``sample_weights``, with L1 regularization.

    Weights shrink toward zero, or toward the feature's log rate ratio when the evidence is strong. Toxic words tend to
    co-occur and noisy-OR needs only one to explain a document, so the others would otherwise lose their weights.
    """
    vocabulary, token_ids, sentence_sizes, document_sizes = _tokenize_sample(texts)
    sentence_to_document = np.repeat(np.arange(len(texts)), document_sizes)
    sentence_offsets = lengths_to_offsets(sentence_sizes)
    has_words = sentence_sizes > 0
    doc_freqs = np.zeros((2, len(vocabulary)))
    for label, (start, end) in zip(
        is_toxic, pairwise(sentence_offsets[lengths_to_offsets(document_sizes)])
    ):
        doc_freqs[int(label), token_ids[start:end]] += 1
    features, weights, evidence, word_indices, feature_indices = _select_toxic_features(
        vocabulary, *doc_freqs
    )
    priors = weights * (evidence >= _STRONG_EVIDENCE)

    selected_words, word_indices = np.unique(word_indices, return_inverse=True)
    selected_positions = np.flatnonzero(
        np.isin(token_ids, selected_words, kind="table")
    )
    token_ids = selected_words.searchsorted(token_ids[selected_positions])
    token_to_sentence = sentence_offsets.searchsorted(selected_positions, "right") - 1

    def compute_gradient(parameters: np.ndarray) -> np.ndarray:
        word_weights = np.bincount(
            word_indices, parameters[feature_indices], len(selected_words)
        )
        logits = parameters[-1] + np.bincount(
            token_to_sentence, word_weights[token_ids], len(has_words)
        )
        hazards = np.logaddexp(0, logits) * has_words
        document_hazards = np.bincount(
            sentence_to_document, hazards, len(is_toxic)
        ).clip(1e-9, 50)
        document_grad = sample_weights * np.where(
            is_toxic, -1 / np.expm1(document_hazards), 1
        )
        sentence_grad = document_grad[sentence_to_document] * -np.expm1(-hazards)
        word_grad = np.bincount(
            token_ids, sentence_grad[token_to_sentence], len(selected_words)
        )
        penalty_grad = np.where(parameters[:-1] >= priors, l1_penalty, -l1_penalty)
        return np.append(
            np.bincount(feature_indices, word_grad[word_indices], len(features))
            + penalty_grad,
            sentence_grad.sum(),
        )

    parameters = np.append(weights, np.mean(_BIAS_RANGE))
    first_moment = second_moment = 0.0
    for step in range(1, _TRAINING_STEPS + 1):
        grad = compute_gradient(parameters)
        first_moment = 0.8 * first_moment + 0.2 * grad
        second_moment = 0.9 * second_moment + 0.1 * grad**2
        parameters -= (
            _LEARNING_RATE
            * (1 - step / _TRAINING_STEPS)
            * first_moment
            / (np.sqrt(second_moment) + 1e-8)
        )
        parameters[:-1] = parameters[:-1].clip(0)
        parameters[-1] = parameters[-1].clip(*_BIAS_RANGE)
    nonzero_indices = np.flatnonzero(parameters[:-1])
    nonzero_indices = nonzero_indices[np.argsort(features[nonzero_indices])]
    return NoisyOrModel(
        features[nonzero_indices],
        parameters[nonzero_indices],
        float(parameters[-1]) if is_toxic.any() else -np.inf,
    )


def _tokenize_sample(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary, token IDs, word count per sentence and sentence count per text."""
    vocabulary = pa.array([], pa.string())
    batches = []
    for start, end in list(batch_ranges(byte_view(texts)[1], _BATCH_BYTES)) or [(0, 0)]:
        sentences = split_sentences(texts[start:end])
        merged = pa.concat_arrays(
            [vocabulary, sentences.words.vocabulary]
        ).dictionary_encode()
        token_ids = merged.indices.to_numpy()[len(vocabulary) :][sentences.words.codes]
        batches.append(
            (token_ids, np.diff(sentences.words.offsets), np.diff(sentences.offsets))
        )
        vocabulary = merged.dictionary
    return vocabulary, *map(np.concatenate, zip(*batches))


def _select_toxic_features(
    vocabulary: pa.Array, clean_doc_freqs: np.ndarray, toxic_doc_freqs: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Select the features that are overrepresented in toxic documents.

    Return their hashes, log rate ratios and likelihood-ratio statistics, plus parallel word and feature index arrays.
    """
    toxic_fraction = (toxic_doc_freqs.sum() + 1) / (
        toxic_doc_freqs.sum() + clean_doc_freqs.sum() + 2
    )
    parts, num_selected = [], 0
    for word_indices, hashes in word_features(vocabulary):
        features, feature_indices = np.unique(hashes, return_inverse=True)
        toxic_counts, clean_counts = (
            np.bincount(feature_indices, doc_freqs[word_indices])
            for doc_freqs in (toxic_doc_freqs, clean_doc_freqs)
        )
        evidence = 2 * sum(
            observed
            * np.log(
                observed.clip(1) / ((toxic_counts + clean_counts) * expected_fraction)
            )
            for observed, expected_fraction in (
                (toxic_counts, toxic_fraction),
                (clean_counts, 1 - toxic_fraction),
            )
        )
        log_ratios = np.log(
            (toxic_counts / toxic_fraction + 1)
            / (clean_counts / (1 - toxic_fraction) + 1)
        )
        is_selected = (evidence >= _MIN_EVIDENCE) & (log_ratios > np.log(2))
        word_mask = is_selected[feature_indices]
        output_indices = (
            num_selected + np.cumsum(is_selected)[feature_indices[word_mask]] - 1
        )
        parts.append(
            (
                features[is_selected],
                log_ratios[is_selected],
                evidence[is_selected],
                word_indices[word_mask],
                output_indices,
            )
        )
        num_selected += is_selected.sum()
    return tuple(map(np.concatenate, zip(*parts)))
