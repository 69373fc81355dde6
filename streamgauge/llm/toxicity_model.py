"""Feature extraction, windowing and training for the toxicity classifier.

Each time step is one word, represented both as a vocabulary entry and as hashed character n-grams,
which generalize to unseen spellings. Both have a learned embedding and a fixed *evidence* feature,
the log odds of appearing in a toxic example. This lets a small network learn to detect rare insults
in few training steps.

Labels are document-level. A document's score is the maximum over its windows, so training scores an
example's windows and backpropagates through the highest. With many windows, some score high by
chance, so the maximum logit gets a small penalty proportional to the log of the window count.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from streamgauge.llm import gru
from streamgauge.llm.arrays import (
    byte_view,
    sliding_8_byte_view,
    lengths_to_offsets,
    sequence_indices,
    concat_ranges,
    run_start_mask,
)
from streamgauge.llm.words import Words

_PUNCTUATION = r"""!"#$%&'()*+,-./:;<=>?@[\]^_`{|}~«»¡¿“”„‘’…"""
_MAX_WORD_LENGTH = 40
_NGRAM_BYTES = (4, 7)
_NGRAM_HASH_BITS = 19
_NGRAM_MASKS = np.array([(1 << 8 * size) - 1 for size in range(8)], np.uint64)
_NGRAM_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WINDOW_BATCH_SIZE = 1024
_LENGTH_PENALTY = 0.3
_FOLDS = 8


@dataclass(frozen=True)
class ModelSettings:
    """Hyperparameters for the network size and training schedule.

    Windows of ``window`` words start every ``stride`` words. Scoring uses all windows, while each
    training step uses up to ``windows_per_example`` per example, starting at a random offset.
    """

    window: int = 64
    stride: int = 48
    embedding: int = 4
    hidden: int = 8
    steps: int = 240
    examples_per_step: int = 32
    windows_per_example: int = 64
    rate: float = 0.03
    embedding_rate: float = 0.3
    seed: int = 0


@dataclass(frozen=True)
class TokenizedTexts:
    """Texts encoded as indices (``places``) into distinct ``words``, with each word's n-grams."""

    words: pa.Array
    places: np.ndarray
    offsets: np.ndarray
    grams: np.ndarray
    gram_offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize texts, splitting overlong tokens such as those in scripts without spaces."""
        tokens = Words.of(texts)
        if pc.binary_length(tokens.values).to_numpy().max(initial=0) > _MAX_WORD_LENGTH:
            long_token_pattern = rf"[^\x20\x09-\x0D]{{{_MAX_WORD_LENGTH}}}"
            tokens = Words.of(
                pc.replace_substring_regex(texts, long_token_pattern, r"\0 ")
            )
        raw_words, word_ids = tokens.distinct()
        lowercased = pc.utf8_lower(raw_words.cast("string"))
        normalized = pc.utf8_trim(lowercased, _PUNCTUATION).dictionary_encode()
        data, bounds = byte_view(
            pc.binary_join_element_wise("<", normalized.dictionary, ">", "")
        )
        counts = np.diff(bounds) - 1
        starts = concat_ranges(bounds[:-1], counts)
        packed_bytes = sliding_8_byte_view(data, "<u8")[starts]
        remaining_bytes = np.repeat(bounds[1:], counts) - starts
        ngrams = np.empty((len(starts), len(_NGRAM_BYTES)), np.int32)
        for column, size in enumerate(_NGRAM_BYTES):
            ngram = packed_bytes & _NGRAM_MASKS[np.minimum(remaining_bytes, size)]
            ngrams[:, column] = ngram * _NGRAM_HASH_MULTIPLIER >> np.uint64(
                64 - _NGRAM_HASH_BITS
            )
        word_ids = normalized.indices.to_numpy()[word_ids]
        ngram_offsets = lengths_to_offsets(counts * ngrams.shape[1])
        return cls(
            normalized.dictionary,
            word_ids,
            tokens.offsets,
            ngrams.ravel(),
            ngram_offsets,
        )

    def grams_of(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated n-grams of the given words and the n-gram count per word."""
        starts = self.gram_offsets[word_ids]
        counts = self.gram_offsets[word_ids + 1] - starts
        return self.grams[concat_ranges(starts, counts)], counts

    def windows(
        self,
        text_indices: np.ndarray,
        settings: ModelSettings,
        rng: np.random.Generator | None = None,
    ) -> tuple[np.ndarray, ...]:
        """Return each window's document index, word ids and mask, subsampled if given ``rng``."""
        text_starts = self.offsets[text_indices]
        text_ends = self.offsets[text_indices + 1]
        max_offsets = np.maximum(text_ends - text_starts - settings.window, 0)
        window_counts = np.where(
            text_ends > text_starts, 1 - max_offsets // -settings.stride, 0
        )
        selected_counts = (
            np.minimum(window_counts, settings.windows_per_example)
            if rng
            else window_counts
        )
        window_indices = concat_ranges(
            rng.integers(window_counts - selected_counts + 1) if rng else 0,
            selected_counts,
        )
        doc_indices = sequence_indices(selected_counts)
        starts = text_starts[doc_indices] + np.minimum(
            window_indices * settings.stride, max_offsets[doc_indices]
        )
        positions = starts + np.arange(settings.window)[:, None]
        mask = positions < text_ends[doc_indices]
        return doc_indices, self.places[np.where(mask, positions, starts)], mask


class ToxicityModel:
    """A trained toxicity classifier whose size is bounded by the size of its training set."""

    def __init__(
        self,
        texts: pa.Array,
        labels: np.ndarray,
        settings: ModelSettings = ModelSettings(),
    ) -> None:
        """Fit on labelled texts. If either class has no words, skip training; all texts score 0."""
        if not 0 < settings.stride <= settings.window:
            raise ValueError("stride must be from 1 to the window's length")
        self.settings = settings
        rng = np.random.default_rng(settings.seed)
        tokenized = TokenizedTexts.of(texts)
        has_words = np.diff(tokenized.offsets) > 0
        indices_by_class = [
            np.flatnonzero((labels == label) & has_words) for label in (0, 1)
        ]
        self.is_trained = all(map(len, indices_by_class))
        if not self.is_trained:
            return

        folds = np.zeros(len(texts), np.int64)
        for indices in indices_by_class:
            folds[indices] = np.arange(len(indices)) % _FOLDS
        word_counts, ngram_counts = _count(tokenized, indices_by_class)
        in_vocabulary = word_counts.sum(axis=0) > 2
        self._vocabulary = tokenized.words.filter(in_vocabulary)
        # The last row is shared by all out-of-vocabulary words.
        self._word_evidence = np.append(
            _log_odds_lower_bound(word_counts)[in_vocabulary], np.float32(0)
        )
        self._gram_evidence = _log_odds_lower_bound(ngram_counts)
        self._word_vectors = np.zeros(
            (len(self._word_evidence), settings.embedding), np.float32
        )
        self._gram_vectors = np.zeros(
            (len(self._gram_evidence), settings.embedding), np.float32
        )
        self._network = gru.initial_parameters(
            2 + 2 * settings.embedding, settings.hidden, rng
        )

        # Use out-of-fold evidence, or target leakage would make the network rely on it too much.
        out_of_fold_evidence = []
        for fold in range(_FOLDS):
            fold_word_counts, fold_ngram_counts = _count(
                tokenized,
                [indices[folds[indices] == fold] for indices in indices_by_class],
            )
            log_odds = _log_odds_lower_bound(
                word_counts - fold_word_counts
            ), _log_odds_lower_bound(ngram_counts - fold_ngram_counts)
            out_of_fold_evidence.append(_word_evidence(tokenized, *log_odds))
        self._train(
            tokenized, indices_by_class, folds, np.stack(out_of_fold_evidence), rng
        )

    def score(self, texts: pa.Array) -> pa.Array:
        """Return each text's maximum window score, from 0 to 1. Texts without words score 0."""
        max_logits = np.full(len(texts), -np.inf)
        if self.is_trained and len((tokenized := TokenizedTexts.of(texts)).words):
            vocab_ids = self._entries(tokenized)
            evidence = _word_evidence(
                tokenized, self._word_evidence[vocab_ids], self._gram_evidence
            )
            embeddings = self._vectors(tokenized, vocab_ids, np.arange(len(vocab_ids)))
            doc_indices, word_ids, mask = tokenized.windows(
                np.arange(len(texts)), self.settings
            )
            logits = self._logits(np.hstack([evidence, embeddings]), word_ids, mask)
            np.maximum.at(
                max_logits, doc_indices, logits - _length_penalties(doc_indices)
            )
        return pa.array(gru.sigmoid(max_logits))

    def _entries(self, tokenized: TokenizedTexts) -> np.ndarray:
        vocab_ids = pc.index_in(tokenized.words, value_set=self._vocabulary)
        return vocab_ids.fill_null(len(self._vocabulary)).to_numpy()

    def _vectors(
        self, tokenized: TokenizedTexts, vocab_ids: np.ndarray, word_ids: np.ndarray
    ) -> np.ndarray:
        """Concatenate each word's embedding with the mean of its n-gram embeddings."""
        ngrams, counts = tokenized.grams_of(word_ids)
        subword_embeddings = np.add.reduceat(
            self._gram_vectors.take(ngrams, axis=0), lengths_to_offsets(counts)[:-1]
        )
        subword_embeddings /= counts[:, None]
        return np.hstack([self._word_vectors[vocab_ids[word_ids]], subword_embeddings])

    def _logits(
        self, features: np.ndarray, row_indices: np.ndarray, mask: np.ndarray
    ) -> np.ndarray:
        batch_logits = []
        for start in range(0, row_indices.shape[1], _WINDOW_BATCH_SIZE):
            batch_slice = slice(start, start + _WINDOW_BATCH_SIZE)
            batch_logits.append(
                gru.logits(
                    self._network,
                    _gather_inputs(features, row_indices[:, batch_slice]),
                    mask[:, batch_slice],
                )
            )
        return np.concatenate(batch_logits)

    def _train(
        self,
        tokenized: TokenizedTexts,
        indices_by_class: list[np.ndarray],
        folds: np.ndarray,
        evidence: np.ndarray,
        rng: np.random.Generator,
    ) -> None:
        settings = self.settings
        vocab_ids = self._entries(tokenized)
        optimizer = gru.Adam(self._network)
        examples_per_class = settings.examples_per_step // 2
        labels = np.repeat([0, 1], examples_per_class)

        def log_loss_gradient(penalties: np.ndarray, logits: np.ndarray) -> np.ndarray:
            return ((gru.sigmoid(logits - penalties) - labels) / len(labels)).astype(
                np.float32
            )

        for step in range(settings.steps):
            batch_indices = np.concatenate(
                [
                    rng.choice(indices, examples_per_class)
                    for indices in indices_by_class
                ]
            )
            doc_indices, window_word_ids, mask = tokenized.windows(
                batch_indices, settings, rng
            )
            word_fold_keys, row_indices = np.unique(
                _FOLDS * window_word_ids + folds[batch_indices][doc_indices],
                return_inverse=True,
            )
            word_ids, fold_ids = np.divmod(word_fold_keys, _FOLDS)
            features = np.hstack(
                [
                    evidence[fold_ids, word_ids],
                    self._vectors(tokenized, vocab_ids, word_ids),
                ]
            )
            order = np.lexsort(
                [-self._logits(features, row_indices, mask), doc_indices]
            )
            top_windows = order[run_start_mask(doc_indices[order])]

            row_indices = row_indices[:, top_windows]
            mask = mask[:, top_windows]
            loss_gradient = partial(
                log_loss_gradient, _length_penalties(doc_indices)[top_windows]
            )
            param_grads, input_grads = gru.gradients(
                self._network,
                _gather_inputs(features, row_indices),
                mask,
                loss_gradient,
            )
            lr_scale = min(1.0, 2 * (1 - step / settings.steps))
            optimizer.step(param_grads, settings.rate * lr_scale)
            updates = (
                -settings.embedding_rate
                * lr_scale
                * input_grads.transpose(0, 2, 1)[mask][:, 2:]
            )
            self._move_vectors(
                tokenized, vocab_ids, word_ids[row_indices[mask]], updates
            )

    def _move_vectors(
        self,
        tokenized: TokenizedTexts,
        vocab_ids: np.ndarray,
        word_ids: np.ndarray,
        updates: np.ndarray,
    ) -> None:
        word_updates, ngram_updates = np.split(updates, 2, axis=1)
        ngrams, counts = tokenized.grams_of(word_ids)
        ngram_updates /= counts[:, None]
        np.add.at(self._word_vectors, vocab_ids[word_ids], word_updates)
        np.add.at(self._gram_vectors, ngrams, np.repeat(ngram_updates, counts, axis=0))


def _length_penalties(doc_indices: np.ndarray) -> np.ndarray:
    return _LENGTH_PENALTY * np.log(np.bincount(doc_indices)[doc_indices])


def _gather_inputs(features: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
    return features.take(row_indices, axis=0).transpose(0, 2, 1)


def _count(
    tokenized: TokenizedTexts, indices_by_class: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Count words and n-grams per class over each example's distinct words.

    A word counts once per example, while a stem's n-grams count once for each inflected form.
    """
    word_counts = np.zeros((2, len(tokenized.words)), np.int32)
    for label, indices in enumerate(indices_by_class):
        for start, end in zip(
            tokenized.offsets[indices], tokenized.offsets[indices + 1]
        ):
            # With NumPy advanced indexing, duplicate indices are incremented only once.
            word_counts[label, tokenized.places[start:end]] += 1
    ngram_counts = np.zeros((2, 1 << _NGRAM_HASH_BITS), np.int32)
    for class_word_counts, class_ngram_counts in zip(word_counts, ngram_counts):
        np.add.at(
            class_ngram_counts,
            tokenized.grams,
            np.repeat(class_word_counts, np.diff(tokenized.gram_offsets)),
        )
    return word_counts, ngram_counts


def _log_odds_lower_bound(counts: np.ndarray) -> np.ndarray:
    """Return the log odds ratio for the toxic class minus an error margin, floored at 0."""
    totals = counts.sum(axis=1) + 1
    clean_counts, toxic_counts = counts + 2 * (totals / totals.sum())[:, None]
    log_ratio = np.log((toxic_counts / totals[1]) / (clean_counts / totals[0]))
    return np.maximum(
        log_ratio - np.sqrt(10 / toxic_counts + 1 / clean_counts), 0
    ).astype(np.float32)


def _word_evidence(
    tokenized: TokenizedTexts, word_log_odds: np.ndarray, ngram_log_odds: np.ndarray
) -> np.ndarray:
    max_ngram_log_odds = np.maximum.reduceat(
        ngram_log_odds[tokenized.grams], tokenized.gram_offsets[:-1]
    )
    return np.column_stack([word_log_odds, max_ngram_log_odds])
