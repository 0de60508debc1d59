"""A NumPy GRU language model with a class-factored softmax.

A token is either a frequent word or a class of rare words. The model first predicts the class of the next token and
then, for a class of frequent words, the word within it. Texts are batched into parallel sequences and processed one
window of time steps at a time. The hidden state carries over between windows and resets only at the start of a text.
"""

import math
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from orderlake.llm.arrays import concat_ranges, row_sums

# End-of-text token, also used as the input before the first word of each text.
END_TOKEN_ID = 0

_BATCH_SIZE = 256
_MIN_UPDATES = 200
_SAFE_LOGIT = 60


@dataclass(frozen=True)
class Architecture:
    """Model dimensions. `window` is the number of steps in truncated backpropagation through time (BPTT)."""

    hidden: int = 16
    embedding: int = 16
    word_classes: int = 32
    class_size: int = 32
    rare_classes: int = 32
    window: int = 16

    @property
    def words(self) -> int:
        return self.word_classes * self.class_size

    @property
    def symbol_type(self) -> type:
        """An unsigned integer dtype wide enough for every word id and rare-word class id."""
        return np.uint16 if self.words + self.rare_classes < 2**16 else np.uint32

    def shapes(self) -> dict[str, tuple[int, ...]]:
        """Return the shape of each layer.

        Gates are stacked as reset, update, candidate. The last column of an output layer is its bias.
        """
        return {
            "embedding": (self.words + self.rare_classes, self.embedding),
            "input": (3 * self.hidden, self.embedding),
            "recurrent": (3 * self.hidden, self.hidden),
            "bias": (3 * self.hidden, 1),
            "classes": (self.word_classes + self.rare_classes, self.hidden + 1),
            "words": (self.word_classes, self.class_size, self.hidden + 1),
        }

    def layers(self, weights: np.ndarray) -> dict[str, np.ndarray]:
        """Split a flat array of weights or gradients into views keyed by layer name."""
        shapes = self.shapes()
        parts = np.split(
            weights, np.cumsum([math.prod(shape) for shape in shapes.values()])
        )
        return {
            name: part.reshape(shape)
            for (name, shape), part in zip(shapes.items(), parts)
        }

    def initial_weights(self, freqs: np.ndarray, seed: int) -> np.ndarray:
        """Return the weights of a unigram model that predicts each token in proportion to its frequency."""
        num_weights = sum(map(math.prod, self.shapes().values()))
        weights = (
            np.random.default_rng(seed).normal(0, 0.1, num_weights).astype(np.float32)
        )
        layers = self.layers(weights)
        freqs = np.maximum(freqs, 1e-20)
        word_freqs = freqs[: self.words].reshape(self.word_classes, self.class_size)
        layers["classes"][:], layers["words"][:] = 0, 0
        layers["classes"][:, -1] = np.log(
            np.append(word_freqs.sum(axis=1), freqs[self.words :]) / freqs.sum()
        )
        layers["words"][:, :, -1] = np.log(
            word_freqs / word_freqs.sum(axis=1, keepdims=True)
        )
        # Spread the update gate biases so that initial memory timescales range from one word to a few dozen.
        layers["bias"][self.hidden : 2 * self.hidden, 0] = np.linspace(
            -0.5, 2, self.hidden
        )
        return weights


class _ForwardCache(NamedTuple):
    """Activations saved for the backward pass, shaped (step, unit, batch), or (step, batch, unit) for `embedded`."""

    embedded: np.ndarray
    before: np.ndarray
    recurrent: np.ndarray
    gates: np.ndarray
    after: np.ndarray


def _softmax(
    logits: np.ndarray, layer: np.ndarray, targets: np.ndarray, compute_grad: bool
) -> np.ndarray:
    """Return the log probability of each column's target, overwriting `logits`.

    If `compute_grad` is set, `logits` is left holding the gradient of the negative log-likelihood.

    Hidden states lie in [-1, 1] and the largest bias is near 0, so the exponential can only overflow or underflow if
    the layer has very large weights. The maximum logit is subtracted only in that case.
    """
    if (
        np.abs(layer[..., :-1]) @ np.ones(layer.shape[-1] - 1, layer.dtype)
    ).max() > _SAFE_LOGIT:
        logits -= logits.max(axis=0)
    target_indices = targets.astype(np.intp) * len(targets) + np.arange(len(targets))
    flat = logits.ravel()
    target_logits = flat.take(target_indices)
    sum_exp = np.ones(len(logits), logits.dtype) @ np.exp(logits, out=logits)
    if compute_grad:
        logits *= 1 / sum_exp
        flat.put(target_indices, flat.take(target_indices) - 1)
    return target_logits - np.log(sum_exp)


class Gru:
    """GRU language model backed by a flat weight array, which training updates in place."""

    def __init__(self, architecture: Architecture, weights: np.ndarray):
        self.architecture = architecture
        self.weights = weights
        self._layers = architecture.layers(weights)

    def _advance(self, inputs: np.ndarray, state: np.ndarray) -> _ForwardCache:
        """Run the forward pass over token ids shaped (step, batch). The gate activation is sigmoid(2x)."""
        layers = self._layers
        hidden = self.architecture.hidden
        embedded = layers["embedding"].take(inputs, axis=0)
        gates = layers["input"] @ embedded.transpose(0, 2, 1)
        gates += layers["bias"]
        recurrent = np.empty_like(gates)
        prev_states, next_states = np.empty((2, len(inputs), *state.shape), gates.dtype)
        gate_rows = slice(2 * hidden)
        candidate_rows = slice(2 * hidden, None)
        steps = zip(
            (inputs != END_TOKEN_ID).astype(gates.dtype),
            prev_states,
            recurrent,
            gates[:, gate_rows],
            gates[:, candidate_rows],
            next_states,
        )
        for (
            state_mask,
            prev_state,
            recurrent_proj,
            reset_update,
            candidate,
            next_state,
        ) in steps:
            np.dot(
                layers["recurrent"],
                np.multiply(state, state_mask, out=prev_state),
                out=recurrent_proj,
            )
            reset_update += recurrent_proj[gate_rows]
            np.tanh(reset_update, out=reset_update)
            reset_update *= 0.5
            reset_update += 0.5
            candidate += np.multiply(
                reset_update[:hidden], recurrent_proj[candidate_rows], out=next_state
            )
            np.tanh(candidate, out=candidate)
            state = np.subtract(prev_state, candidate, out=next_state)
            state *= reset_update[hidden:]
            state += candidate
        return _ForwardCache(embedded, prev_states, recurrent, gates, next_states)

    def _predict(
        self,
        cache: _ForwardCache,
        targets: np.ndarray,
        gradients: dict[str, np.ndarray] | None = None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return the log probability of each target.

        If `gradients` is given, also fill in its output layers and return the loss gradient for each hidden state.
        """
        arch = self.architecture
        layers = self._layers
        compute_grad = gradients is not None
        states = np.ones((*targets.shape, arch.hidden + 1), self.weights.dtype)
        states[:, :, :-1] = cache.after.transpose(0, 2, 1)
        states = states.reshape(targets.size, -1)
        token_ids = targets.ravel()
        is_word = token_ids < arch.words
        classes = np.where(
            is_word,
            token_ids // arch.class_size,
            token_ids - (arch.words - arch.word_classes),
        )
        class_errors = layers["classes"] @ states.T
        log_probs = _softmax(class_errors, layers["classes"], classes, compute_grad)

        word_indices = np.argsort(classes, kind="stable")[: np.count_nonzero(is_word)]
        word_states = states.take(word_indices, axis=0)
        offsets = np.searchsorted(
            classes[word_indices], np.arange(arch.word_classes + 1)
        ).tolist()
        class_slices = [
            (class_id, slice(*bounds))
            for class_id, bounds in enumerate(pairwise(offsets))
            if bounds[0] < bounds[1]
        ]
        word_errors = np.empty((arch.class_size, len(word_indices)), states.dtype)
        for class_id, class_slice in class_slices:
            np.matmul(
                layers["words"][class_id],
                word_states[class_slice].T,
                out=word_errors[:, class_slice],
            )
        log_probs[word_indices] += _softmax(
            word_errors,
            layers["words"],
            token_ids[word_indices] % arch.class_size,
            compute_grad,
        )
        if not compute_grad:
            return log_probs.reshape(targets.shape), None

        np.matmul(class_errors, states, out=gradients["classes"])
        for class_id, class_slice in class_slices:
            np.matmul(
                word_errors[:, class_slice],
                word_states[class_slice],
                out=gradients["words"][class_id],
            )
            np.matmul(
                word_errors[:, class_slice].T,
                layers["words"][class_id],
                out=word_states[class_slice],
            )
        state_grads = class_errors.T @ layers["classes"]
        state_grads[word_indices] = state_grads.take(word_indices, axis=0) + word_states
        return (
            log_probs.reshape(targets.shape),
            state_grads.reshape(*targets.shape, -1)[:, :, :-1]
            .transpose(0, 2, 1)
            .copy(),
        )

    def _backpropagate(
        self,
        inputs: np.ndarray,
        cache: _ForwardCache,
        state_grads: np.ndarray,
        gradients: dict,
    ) -> None:
        layers = self._layers
        hidden = self.architecture.hidden
        reset, update, candidate = np.split(cache.gates, 3, axis=1)
        gate_grads = np.empty(
            (len(inputs), 3, *state_grads.shape[1:]), state_grads.dtype
        )
        candidate_weight = 1 - update
        candidate_grad = (1 - candidate * candidate) * candidate_weight
        recurrent_proj_grad = np.multiply(candidate_grad, reset, out=gate_grads[:, 2])
        np.multiply(
            (1 - reset) * recurrent_proj_grad,
            cache.recurrent[:, 2 * hidden :],
            out=gate_grads[:, 0],
        )
        np.multiply(cache.after - candidate, candidate_weight, out=gate_grads[:, 1])
        gate_grads[:, :2] *= 2
        errors = gate_grads.reshape(cache.gates.shape)
        state_mask = (inputs != END_TOKEN_ID).astype(state_grads.dtype)
        for step in reversed(range(len(inputs))):
            gate_grads[step] *= state_grads[step]
            if step:
                state_grads[step - 1] += (
                    state_grads[step] * update[step]
                    + layers["recurrent"].T @ errors[step]
                ) * state_mask[step]
        gradients["recurrent"][:] = (errors @ cache.before.transpose(0, 2, 1)).sum(
            axis=0
        )
        np.multiply(candidate_grad, state_grads, out=errors[:, 2 * hidden :])
        gradients["input"][:] = (errors @ cache.embedded).sum(axis=0)
        gradients["bias"][:, 0] = errors.sum(axis=0).sum(axis=1)
        token_ids = inputs.ravel().astype(np.intp)
        for dim, embedding_grads in enumerate(
            (layers["input"].T @ errors).transpose(1, 0, 2)
        ):
            gradients["embedding"][:, dim] = np.bincount(
                token_ids, embedding_grads.ravel(), len(layers["embedding"])
            )

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the negative log-likelihood, weight gradient and final hidden state for one window."""
        flat_gradients = np.zeros_like(self.weights)
        gradients = self.architecture.layers(flat_gradients)
        cache = self._advance(inputs, state)
        log_probs, state_grads = self._predict(cache, targets, gradients)
        self._backpropagate(inputs, cache, state_grads, gradients)
        return -log_probs.sum(), flat_gradients, cache.after[-1]

    def _windows(
        self, stream: np.ndarray, batch_size: int, window_size: int
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Split a target stream into `batch_size` equal-length sequences, then into (inputs, targets) windows."""
        inputs, targets = (
            token_ids.reshape(batch_size, -1).T.copy()
            for token_ids in (np.insert(stream[:-1], 0, END_TOKEN_ID), stream)
        )
        split_points = range(window_size, len(targets), window_size)
        return list(
            zip(np.split(inputs, split_points), np.split(targets, split_points))
        )

    def train(self, token_ids: np.ndarray, learning_rate: float) -> None:
        """Train for one epoch on concatenated texts with truncated BPTT and Adam. The learning rate decays to zero."""
        batch_size = int(
            np.clip(
                len(token_ids) // (_MIN_UPDATES * self.architecture.window),
                8,
                _BATCH_SIZE,
            )
        )
        stream = np.resize(
            token_ids, math.ceil(len(token_ids) / batch_size) * batch_size
        )
        windows = self._windows(stream, batch_size, self.architecture.window)
        state = np.zeros((self.architecture.hidden, batch_size), self.weights.dtype)
        first_moment, second_moment = np.zeros(
            (2, len(self.weights)), self.weights.dtype
        )
        for step, (inputs, targets) in enumerate(windows):
            _, gradient, state = self.gradient(inputs, targets, state)
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            step_size = (
                learning_rate
                * (1 - step / len(windows))
                * math.sqrt(1 - 0.99 ** (step + 1))
            )
            self.weights -= step_size * first_moment / (np.sqrt(second_moment) + 0.1)

    def log_likelihoods(self, token_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the natural log-likelihood of each full text. Texts are packed into sequences without being split."""
        lengths = np.diff(offsets)
        seq_length = max(int(lengths.max()), math.ceil(len(token_ids) / _BATCH_SIZE))
        starts = np.zeros(len(lengths), np.int64)
        position = 0
        for text_index in np.argsort(-lengths):
            position += (
                -position % seq_length
                if lengths[text_index] > -position % seq_length
                else 0
            )
            starts[text_index], position = position, position + int(lengths[text_index])
        batch_size = math.ceil(position / seq_length)
        token_positions = concat_ranges(starts, lengths)
        stream = np.full(batch_size * seq_length, END_TOKEN_ID, token_ids.dtype)
        stream[token_positions] = token_ids
        state = np.zeros((self.architecture.hidden, batch_size), self.weights.dtype)
        log_probs = []
        for inputs, targets in self._windows(
            stream,
            batch_size,
            max(1, self.architecture.window * _BATCH_SIZE // batch_size),
        ):
            cache = self._advance(inputs, state)
            state = cache.after[-1]
            log_probs.append(self._predict(cache, targets)[0])
        return row_sums(
            np.concatenate(log_probs).T.ravel()[token_positions], offsets, np.float64
        )
