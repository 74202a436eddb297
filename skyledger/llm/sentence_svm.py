"""Train and apply the sentence-level SVM used by ``toxicity``, on arrays of texts."""

from __future__ import annotations

import math
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import compress, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from skyledger.llm import batches, linear
from skyledger.llm.batches import counts_to_offsets, owners, concat_ranges
from skyledger.llm.string_kernel import (
    MAX_PHRASE_WORDS,
    LandmarkKernel,
    Match,
    PhraseKernel,
    Sentences,
    split_sentences_batched,
    split_sentences,
)

# Number of SVM fits. Each trains on the sentences that the previous fit scored as most toxic.
_TRAINING_PASSES = 3

# The SVM's C parameter: the misclassification penalty relative to the norm of the weights.
_SVM_COST = 10.0

# Margin contribution at which a single word flips a sentence from clean to toxic.
_MARGIN_DAMPING_THRESHOLD = 2.0

# Calibration assumes this many texts with one obfuscated insult per overtly toxic text.
_OBFUSCATION_RATE = 0.1

# Gain (weighted toxic texts covered) a word needs to be a landmark, and to start at full weight.
_LEAST_GAIN, _DECISIVE_GAIN = 0.1, 4.0

# Memory budget for each task's cache of scored words.
_REMEMBERED_BYTES = 32 << 20


def _parts(
    word_values: np.ndarray, matches: Iterable[Match], weights: np.ndarray
) -> np.ndarray:
    """Return each word's contribution to its sentence margin, including phrases it starts."""
    contributions = word_values.astype(np.float64)
    for (positions, values), weight in zip(matches, weights, strict=True):
        contributions[positions] += weight * values
    return contributions


def _sentence_margins(
    sentences: Sentences, contributions: np.ndarray, bias: float
) -> np.ndarray:
    return np.add.reduceat(contributions, sentences.offsets[:-1]) + bias


def _pool_margins(text_offsets: np.ndarray, margins: np.ndarray) -> np.ndarray:
    """Max-pool sentence margins per text, floored at -1, and damp large values with arcsinh."""
    max_margins = np.full(len(text_offsets) - 1, -1.0)
    np.maximum.at(max_margins, owners(text_offsets), margins)
    return np.arcsinh(max_margins)


@dataclass(frozen=True)
class ToxicityModel:
    """Landmark weights and the logistic calibration that maps a text's pooled margin to a score.

    The landmarks are ``words`` followed by ``phrases``. ``split_words`` lists insults split in
    two, whose halves are treated as a single word.
    """

    words: list[str]
    phrases: list[str]
    split_words: list[str]
    weights: list[float]
    bias: float
    slope: float
    intercept: float

    @classmethod
    def constant(cls, score: float) -> ToxicityModel:
        """Return a model that gives every text the same score."""
        return cls([], [], [], [], -1.0, 0.0, math.log(score / (1 - score)))

    def scores(self, text_batches: Iterable[pa.Array]) -> Iterator[np.ndarray]:
        """Yield an array of toxicity probabilities for each batch of texts."""
        phrase_kernel = PhraseKernel(self.phrases)
        word_kernel = LandmarkKernel([*self.words, *phrase_kernel.words])
        word_weights, phrase_weights = np.split(
            np.float32(self.weights), [len(self.words)]
        )
        # Cache each word's own margin contribution and its similarity to every phrase word.
        projection = _block_diagonal(
            word_weights[:, None], np.eye(len(phrase_kernel.words))
        )
        row_dtype = np.dtype(f"V{projection.shape[1] * projection.itemsize}")
        feature_cache = batches.WordCache(
            lambda new_words: word_kernel.weighted(new_words, projection)
            .view(row_dtype)
            .ravel()
            .tolist(),
            _REMEMBERED_BYTES // row_dtype.itemsize,
        )
        for batch in text_batches:
            sentences = split_sentences(batch, self.split_words)
            encoded = sentences.words.dictionary_encode()
            _, features = batches.unpacked(
                feature_cache(encoded.dictionary), projection.dtype
            )
            features = features.reshape(-1, projection.shape[1])
            codes = encoded.indices.to_numpy()
            matches = phrase_kernel.matches(features[:, 1:], codes, sentences.runs_on)
            contributions = _parts(features[codes, 0], matches, phrase_weights)
            text_margins = _pool_margins(
                sentences.text_offsets,
                _sentence_margins(sentences, contributions, self.bias),
            )
            yield linear.sigmoid(text_margins * self.slope + self.intercept)


def _block_diagonal(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Build a block-diagonal matrix from two blocks."""
    matrix = np.zeros(np.add(first.shape, second.shape), np.float32)
    matrix[: len(first), : first.shape[1]], matrix[len(first) :, first.shape[1] :] = (
        first,
        second,
    )
    return matrix


def _distinct_pairs(
    text_ids: np.ndarray, term_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(text_ids << 32 | term_ids)
    return np.divmod(pairs[batches.run_offsets(pairs)[:-1]], 1 << 32)


def _word_purity(
    text_ids: np.ndarray, term_ids: np.ndarray, is_toxic: np.ndarray
) -> np.ndarray:
    """Score from 0 to 1 how reliably each term indicates toxicity, given (text, term) pairs."""
    toxic_rate, clean_rate = (
        np.bincount(term_ids, mask[text_ids]) / mask.sum()
        for mask in (is_toxic, ~is_toxic)
    )
    return (toxic_rate > 2 * clean_rate) * (
        toxic_rate / (toxic_rate + 4 * clean_rate + 2 / (~is_toxic).sum())
    ) ** 2


def _select_discriminative_words(
    text_ids: np.ndarray,
    term_ids: np.ndarray,
    purity: np.ndarray,
    text_weights: np.ndarray,
    max_terms: int,
) -> dict[int, float]:
    """Greedily select words or phrases that cover the weighted texts, and return each one's gain.

    Each selection halves the weight of the texts it covers, so that rare languages also get
    landmarks and the words of a heavily duplicated text do not crowd out the rest.
    """
    is_eligible = (text_weights > 0)[text_ids] & (purity > 0)[term_ids]
    candidates, term_ids = np.unique(term_ids[is_eligible], return_inverse=True)
    term_scores = purity[candidates] * (1 - 1 / np.bincount(term_ids))
    text_ids = text_ids[is_eligible]
    text_weights = text_weights.astype(float)
    selected = {}
    for _ in range(min(max_terms, len(candidates))):
        gains = term_scores * np.bincount(term_ids, text_weights[text_ids])
        best = np.argmax(gains)
        if gains[best] < _LEAST_GAIN:
            break
        text_weights[text_ids[term_ids == best]] /= 2
        term_scores[best], selected[candidates[best]] = 0, gains[best]
    return selected


def _select_confusable_words(
    similarity: np.ndarray, clean_doc_freq: np.ndarray, toxic_word_ids: list[int]
) -> list[int]:
    """Select up to ``len(toxic_word_ids)`` common, similar clean words as hard negatives."""
    risk = similarity**2 * np.sqrt(clean_doc_freq)
    risk[toxic_word_ids] = 0
    return [
        word_id
        for word_id in np.argsort(-risk, kind="stable")[: len(toxic_word_ids)]
        if risk[word_id] > 0
    ]


def _nystrom_map(gram: np.ndarray) -> np.ndarray:
    """Return the landmark Gram matrix's inverse square root, dropping near-zero eigenvalues."""
    eigenvalues, eigenvectors = np.linalg.eigh(gram.astype(np.float64))
    return np.float32(
        eigenvectors[:, eigenvalues > 1e-6] / np.sqrt(eigenvalues[eigenvalues > 1e-6])
    )


def _obfuscate_word(word: str, rng: np.random.Generator) -> str:
    """Randomly double a letter, insert a letter or, in long words, delete a letter."""
    if len(word) < 3:
        return word
    pos = rng.integers(1, len(word))
    random_letter = string.ascii_lowercase[rng.integers(26)]
    replacements = [word[pos : pos + 1] * 2, random_letter + word[pos : pos + 1], ""]
    return (
        word[:pos] + replacements[rng.integers(2 + (len(word) > 7))] + word[pos + 1 :]
    )


def _segment_argmax(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the index of the maximum value in each non-empty segment."""
    segments = pairwise(np.unique(offsets))
    return np.array([start + values[start:end].argmax() for start, end in segments])


class _TrainingSample:
    """Labelled texts split into sentences of dictionary-encoded ``words``."""

    def __init__(self, texts: pa.Array, is_toxic: np.ndarray):
        sentences = split_sentences_batched(texts)
        encoded = sentences.words.dictionary_encode().combine_chunks()
        self.sentences = sentences._replace(words=encoded)
        self.toxic = is_toxic
        self.text_of = owners(sentences.text_offsets)
        self.sentence_of = owners(sentences.offsets)
        self.words = encoded.dictionary.to_numpy(zero_copy_only=False)
        self.codes, self.text_at = (
            encoded.indices.to_numpy(),
            self.text_of[self.sentence_of],
        )
        self.word_offsets = sentences.offsets[sentences.text_offsets]

    def _telling_phrases(
        self, purity: np.ndarray, toxic_word_ids: list[int], max_phrases: int
    ) -> list[str]:
        """Select n-grams far more predictive than their parts, in texts no single word covers."""
        coverage = np.zeros(len(self.toxic))
        positions = np.flatnonzero(np.isin(self.codes, toxic_word_ids))
        np.maximum.at(coverage, self.text_at[positions], purity[self.codes[positions]])
        starts = np.arange(len(self.codes))
        ngram_codes = self.codes
        best_purity = purity[self.codes]
        gains = {}
        text_weights = self.toxic * (1 - coverage)
        for step in range(1, MAX_PHRASE_WORDS):
            has_next = self.sentences.runs_on[starts + step - 1]
            starts = starts[has_next]
            ngram_codes, _ = pd.factorize(
                ngram_codes[has_next].astype(np.int64) << 32 | self.codes[starts + step]
            )
            text_ids, ngram_ids = _distinct_pairs(self.text_at[starts], ngram_codes)
            ngram_purity = _word_purity(text_ids, ngram_ids, self.toxic)
            subgram_purity = np.fmax(best_purity[starts], best_purity[starts + 1])
            best_purity[starts] = np.fmax(subgram_purity, ngram_purity[ngram_codes])
            ngram_purity[
                ngram_codes[ngram_purity[ngram_codes] < 2 * subgram_purity]
            ] = 0
            for ngram_id, gain in _select_discriminative_words(
                text_ids, ngram_ids, ngram_purity, text_weights, max_phrases
            ).items():
                start = starts[np.argmax(ngram_codes == ngram_id)]
                gains[" ".join(self.words[self.codes[start : start + step + 1]])] = gain
        ranked = sorted(gains, key=gains.get, reverse=True)[:max_phrases]
        return [phrase for phrase in ranked if gains[phrase] >= _DECISIVE_GAIN]

    def landmarks(
        self, max_words: int, max_phrases: int
    ) -> tuple[list[str], list[str], np.ndarray]:
        """Return the landmark words and phrases, and each word's initial margin contribution."""
        text_ids, word_ids = _distinct_pairs(self.text_at, self.codes)
        purity = _word_purity(text_ids, word_ids, self.toxic)
        gains = _select_discriminative_words(
            text_ids, word_ids, purity, self.toxic, max_words // 2
        )
        toxic_word_ids = list(gains)
        clean_doc_freq = np.bincount(word_ids, ~self.toxic[text_ids])
        blocks = LandmarkKernel(self.words[toxic_word_ids]).blocks(
            self.words[clean_doc_freq > 0]
        )
        initial_values = np.zeros(len(self.words))
        initial_values[clean_doc_freq > 0] = np.concatenate(
            [block.max(axis=1, initial=0) for block in blocks]
        )
        words = list(
            self.words[
                toxic_word_ids
                + _select_confusable_words(
                    initial_values, clean_doc_freq, toxic_word_ids
                )
            ]
        )
        initial_values[toxic_word_ids] = np.interp(
            list(gains.values()), [0, _DECISIVE_GAIN], [1, _MARGIN_DAMPING_THRESHOLD]
        )
        return (
            words,
            self._telling_phrases(purity, toxic_word_ids, max_phrases),
            initial_values,
        )

    def matches(self, phrase_kernel: PhraseKernel) -> list[Match]:
        """Find each phrase's matches across the whole sample, processing texts in batches."""
        word_kernel = LandmarkKernel(phrase_kernel.words)
        bounds = self.word_offsets
        batch_matches = []
        for text_slice in (
            batches.slices_by_size(np.diff(bounds), 100_000)
            if phrase_kernel.words
            else ()
        ):
            word_slice = slice(bounds[text_slice.start], bounds[text_slice.stop])
            unique_codes, local_codes = np.unique(
                self.codes[word_slice], return_inverse=True
            )
            similarity = word_kernel.matrix(self.words[unique_codes])
            matches = phrase_kernel.matches(
                similarity, local_codes, self.sentences.runs_on[word_slice]
            )
            batch_matches.append(
                [
                    (word_slice.start + positions, values)
                    for positions, values in matches
                ]
            )
        by_phrase = zip(*batch_matches, strict=True)
        return [
            tuple(map(np.concatenate, zip(*chunks, strict=True)))
            for chunks in by_phrase
        ]

    def split_words(self, insults: Iterable[str]) -> list[str]:
        """Return every two-way split of ``insults``, unless both halves occur in clean texts."""
        clean_words = set(self.words[np.unique(self.codes[~self.toxic[self.text_at]])])
        splits = (
            (word[:pos], word[pos:]) for word in insults for pos in range(1, len(word))
        )
        return [
            " ".join(halves) for halves in splits if not clean_words.issuperset(halves)
        ]

    def insults(
        self, contributions: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Return the position of the highest-scoring word in each toxic text.

        Scores are capped at ``_MARGIN_DAMPING_THRESHOLD`` and ties are broken randomly. Otherwise
        an insult that only occurs alongside others would never be learned.
        """
        values = (
            np.minimum(contributions, _MARGIN_DAMPING_THRESHOLD)
            + rng.random(len(contributions)) / 1e3
        )
        top_positions = _segment_argmax(values, self.word_offsets)
        return top_positions[self.toxic[self.text_of[self.sentence_of[top_positions]]]]

    def false_alarms(self, contributions: np.ndarray) -> np.ndarray:
        """Return the index of the highest-margin sentence in each clean text (hard negatives)."""
        margins = _sentence_margins(self.sentences, contributions, 0)
        top_sentences = _segment_argmax(margins, self.sentences.text_offsets)
        return top_sentences[~self.toxic[self.text_of[top_sentences]]]

    def likeness(
        self,
        word_kernel: LandmarkKernel,
        matches: list[Match],
        sentence_ids: np.ndarray,
    ) -> np.ndarray:
        """Compute the kernel matrix between the given sentences and the landmarks."""
        word_features = []
        sizes = np.diff(self.sentences.offsets)[sentence_ids]
        for batch in batches.slices_by_size(sizes, 20_000):
            codes = self.codes[
                concat_ranges(self.sentences.offsets[sentence_ids[batch]], sizes[batch])
            ]
            unique_codes, local_codes = np.unique(codes, return_inverse=True)
            similarity = word_kernel.matrix(self.words[unique_codes])
            word_features += [
                similarity[local_codes[start:end]].sum(axis=0)
                for start, end in pairwise(counts_to_offsets(sizes[batch]))
            ]
        phrase_features = (
            np.bincount(self.sentence_of[positions], values, len(self.text_of))[
                sentence_ids
            ]
            for positions, values in matches
        )
        return np.column_stack([np.array(word_features), *phrase_features])


def _fit_calibration(
    margin_groups: list[np.ndarray], priors: list[float]
) -> tuple[float, float]:
    """Fit Platt scaling to margin groups weighted by ``priors``. Only the first group is clean."""
    sizes = np.array(list(map(len, margin_groups)))
    sample_weights = np.repeat(sizes.sum() * np.array(priors) / sizes, sizes)
    margins = np.concatenate(margin_groups)[:, None]
    labels = np.arange(sizes.sum()) >= sizes[0]
    (slope,), intercept = linear.fit(margins, labels, linear.logistic, sample_weights)
    return slope, intercept


def fit(
    texts: pa.Array,
    is_toxic: np.ndarray,
    toxic_fraction: float,
    max_words: int,
    max_phrases: int,
) -> ToxicityModel:
    """Train a model on a labelled sample. ``toxic_fraction`` is the full corpus's toxic rate."""
    sample = _TrainingSample(texts, is_toxic)
    rng = np.random.default_rng(0)
    if len(np.unique(is_toxic[sample.text_of])) < 2:
        return ToxicityModel.constant(toxic_fraction)
    pa.default_memory_pool().release_unused()
    words, phrases, word_values = sample.landmarks(max_words, max_phrases)
    word_kernel = LandmarkKernel(words)
    phrase_kernel = PhraseKernel(phrases)
    hard_negatives = np.zeros(0, np.int64)
    whitening = _nystrom_map(
        _block_diagonal(word_kernel.matrix(words), phrase_kernel.gram())
    )
    matches = sample.matches(phrase_kernel)
    contributions = _parts(
        word_values[sample.codes],
        matches,
        np.full(len(phrases), _MARGIN_DAMPING_THRESHOLD),
    )
    for _ in range(_TRAINING_PASSES):
        insult_positions = sample.insults(contributions, rng)
        hard_negatives = np.union1d(hard_negatives, sample.false_alarms(contributions))
        insults = sample.words[sample.codes[insult_positions]]
        # Data augmentation: use each toxic sentence both as is and with its insult obfuscated.
        toxic_features = sample.likeness(
            word_kernel, matches, sample.sentence_of[insult_positions]
        )
        obfuscated_words = [_obfuscate_word(word, rng) for word in insults]
        obfuscated_features = toxic_features.copy()
        obfuscated_features[:, : len(words)] += word_kernel.matrix(
            obfuscated_words
        ) - word_kernel.matrix(insults)
        feature_groups = [
            toxic_features,
            obfuscated_features,
            sample.likeness(word_kernel, matches, hard_negatives),
        ]
        labels = np.repeat([True, True, False], list(map(len, feature_groups)))
        coefficients, bias = linear.fit(
            np.vstack(feature_groups) @ whitening,
            labels,
            linear.squared_hinge,
            _SVM_COST,
        )
        weights = whitening @ coefficients
        word_values = word_kernel.weighted(sample.words, weights[: len(words)])
        contributions = _parts(
            word_values[sample.codes], matches, weights[len(words) :]
        )
    text_margins = _pool_margins(
        sample.sentences.text_offsets,
        _sentence_margins(sample.sentences, contributions, bias),
    )
    obfuscated_margins = _pool_margins(
        np.arange(len(insult_positions) + 1), obfuscated_features @ weights + bias
    )
    priors = [1 - toxic_fraction, toxic_fraction, toxic_fraction * _OBFUSCATION_RATE]
    calibration = _fit_calibration(
        [text_margins[~is_toxic], text_margins[is_toxic], obfuscated_margins], priors
    )
    is_insult = word_kernel.weighted(words, weights[: len(words)]) + bias > 0
    split_words = sample.split_words(compress(words, is_insult))
    return ToxicityModel(
        words, phrases, split_words, weights.tolist(), bias, *calibration
    )
