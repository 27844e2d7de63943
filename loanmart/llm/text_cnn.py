"""A small convolutional text classifier in numpy, based on Kim, "Convolutional neural networks for
sentence classification" (2014), with hashed embeddings in place of a vocabulary.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from loanmart.llm import words
from loanmart.llm.words import Runs

KERNEL_WIDTHS = (1, 2, 3)
_TABLE_BITS = 20
_EMBEDDING_DIM = 4
_FILTERS_PER_WIDTH = 4
# A word's vector is the sum of its own embedding and its stem embeddings, which related words share.
_STEM_BYTES = (4, 5, 6)
_BATCH_SIZE = 16
_LEARNING_RATE = 0.02
_EMBEDDING_LEARNING_RATE = 0.015
_DECAY = 1e-4


def word_features(texts: pa.Array) -> Runs:
    """Return the embedding table indices for each word of each text."""
    text_buffer, tokens = words.hash_alphanumeric_tokens(texts)
    stem_hashes = [
        words.hash_bytes(
            text_buffer.values,
            tokens.starts,
            np.minimum(tokens.ends, tokens.starts + length),
        )
        for length in _STEM_BYTES
    ]
    embedding_indices = [
        (words.mix64(hashes + np.uint64(salt)) >> np.uint64(64 - _TABLE_BITS)).astype(
            np.int32
        )
        for salt, hashes in enumerate([tokens.values, *stem_hashes])
    ]
    return Runs(np.stack(embedding_indices, axis=1), tokens.bounds)


@dataclass
class TextCnn:
    """Embeddings, convolutions for each of `KERNEL_WIDTHS`, global max pooling and a sigmoid output.

    The model size is fixed at about 16 MB, regardless of the training data.
    """

    table: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, texts: Runs) -> np.ndarray:
        """Return each text's probability of label 1; a text without words activates no filter."""
        _, feature_maps, starts = self._respond(texts)
        return self._predict(np.maximum.reduceat(feature_maps, starts, axis=1))[1]

    def _respond(self, texts: Runs) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Concatenate the embedded texts with zero padding between them and apply every filter."""
        padding = max(KERNEL_WIDTHS) - 1
        bounds = texts.bounds + padding * np.arange(len(texts) + 1)
        embeddings = sum(self.table.take(indices, axis=0) for indices in texts.values.T)
        pad_positions = np.repeat(
            np.append(texts.bounds[1:], texts.bounds[-1]), padding
        )
        padded = np.insert(embeddings, pad_positions, 0, axis=0)
        windows = np.hstack(
            [
                padded[offset : len(padded) - padding + offset]
                for offset in range(padding + 1)
            ]
        )
        feature_maps = self.filters @ windows.T
        # Mask windows that start on padding, since they would overlap the next text.
        feature_maps[:, bounds[1:, None] - 1 - np.arange(padding)] = -np.inf
        return windows, feature_maps, bounds[:-1]

    def _predict(self, max_activations: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pooled = np.maximum(max_activations.T + self.filter_bias, 0)
        logits = (pooled * self.output).sum(axis=1, dtype=np.float64) + self.output_bias
        return pooled, np.exp(-np.logaddexp(0, -logits))

    def gradients(
        self, texts: Runs, labels: np.ndarray
    ) -> tuple[dict, np.ndarray, np.ndarray]:
        """Compute summed log-loss gradients for the dense parameters and active embedding rows."""
        windows, feature_maps, starts = self._respond(texts)
        argmax_offsets = np.stack(
            [
                segment.argmax(axis=1)
                for segment in np.split(feature_maps, starts[1:], axis=1)
            ]
        )
        positions = argmax_offsets + starts[:, None]
        pooled, predictions = self._predict(
            np.take_along_axis(feature_maps, positions.T, axis=1)
        )
        errors = predictions - labels
        activation_grads = errors[:, None] * self.output * (pooled > 0)
        dense_grads = {
            "filters": np.einsum("tf,tfw->fw", activation_grads, windows[positions])
            * _build_filter_masks(),
            "filter_bias": activation_grads.sum(axis=0),
            "output": errors @ pooled,
            "output_bias": errors.sum(keepdims=True),
        }
        offsets = argmax_offsets[:, :, None] + np.arange(max(KERNEL_WIDTHS))
        in_bounds = offsets < texts.sizes[:, None, None]
        embedding_grads = (activation_grads[:, :, None] * self.filters).reshape(
            *offsets.shape, _EMBEDDING_DIM
        )
        return (
            dense_grads,
            texts.values[(offsets + texts.bounds[:-1, None, None])[in_bounds]],
            embedding_grads[in_bounds],
        )


def train_cnn(
    texts: Runs, labels: np.ndarray, steps: int = 500, seed: int = 0
) -> TextCnn:
    """Train on minibatches, using Adam for the dense layers and sparse SGD for the embeddings."""
    rng = np.random.default_rng(seed)
    model = _init_model(texts, labels, rng)
    first_moments, second_moments = {}, {}
    for step in range(1, steps + 1 if len(texts) else 0):
        batch = rng.integers(len(texts), size=_BATCH_SIZE)
        dense_grads, embedding_indices, embedding_grads = model.gradients(
            texts.take(batch), labels[batch]
        )
        lr_factor = 1 - step / (steps + 1)
        np.subtract.at(
            model.table,
            embedding_indices,
            (lr_factor * _EMBEDDING_LEARNING_RATE * embedding_grads)[:, None],
        )
        for name, gradient in dense_grads.items():
            parameter = getattr(model, name)
            gradient = gradient / _BATCH_SIZE + _DECAY * parameter
            first_moments[name] = 0.9 * first_moments.get(name, 0) + 0.1 * gradient
            second_moments[name] = (
                0.99 * second_moments.get(name, 0) + 0.01 * gradient**2
            )
            scale = np.sqrt(second_moments[name] / (1 - 0.99**step)) + 1e-3
            parameter -= (
                lr_factor
                * _LEARNING_RATE
                * first_moments[name]
                / (1 - 0.9**step)
                / scale
            )
    return model


def _init_model(texts: Runs, labels: np.ndarray, rng: np.random.Generator) -> TextCnn:
    """Initialize the model, setting embedding dimension 0 to each row's association with label 1.

    Max pooling backpropagates to only one window per filter, so with random initialization it
    would take many steps to find the few informative words in a long text.
    """
    table = rng.standard_normal(
        (1 << _TABLE_BITS, _EMBEDDING_DIM), np.float32
    ) * np.float32(0.01)
    table[:, 0] = _compute_label_association(texts, labels)
    masks = _build_filter_masks()
    filters = rng.normal(0, 0.1, masks.shape)
    filters[:, ::_EMBEDDING_DIM] += 1
    dense_params = (
        filters * masks,
        np.zeros(len(masks)),
        np.full(len(masks), 0.3),
        np.array([-3.0]),
    )
    return TextCnn(table, *(param.astype(np.float32) for param in dense_params))


def _compute_label_association(texts: Runs, labels: np.ndarray) -> np.ndarray:
    """Return a lower bound on each embedding row's association with label 1, from 0 (none) to 1."""
    counts_by_label = np.zeros((2, 1 << _TABLE_BITS), np.float32)
    for indices, label in zip(
        np.split(texts.values, texts.bounds[1:-1]), labels, strict=False
    ):
        counts_by_label[label, indices.ravel()] += 1
    doc_counts = counts_by_label.sum(axis=0)
    base_rate = (counts_by_label[1].sum() + 1) / (doc_counts.sum() + 2)
    positive_rate = (counts_by_label[1] + 4 * base_rate) / (doc_counts + 4)
    lower_bound = positive_rate - 2 * np.sqrt(
        positive_rate * (1 - positive_rate) / (doc_counts + 5)
    )
    return np.maximum(lower_bound - base_rate, 0) / (1 - base_rate)


def _build_filter_masks() -> np.ndarray:
    """Build masks that restrict each filter to its kernel width within the widest window."""
    widths = np.repeat(KERNEL_WIDTHS, _FILTERS_PER_WIDTH)
    return (
        np.arange(max(KERNEL_WIDTHS) * _EMBEDDING_DIM)
        < widths[:, None] * _EMBEDDING_DIM
    )
