"""Log-bilinear language model (Mnih and Hinton, 2007) trained by noise-contrastive estimation (Mnih and Teh, 2012).

The predicted vector is the sum of the context embeddings, each multiplied by a position-specific matrix. A symbol's
logit is the dot product of that vector with its output embedding, plus its log frequency. A two-level hierarchical
softmax predicts a class of ``CLASS_SIZE`` symbols and then the symbol within it, so exact normalisation needs only
two small matrix products.
"""

import numpy as np

from lotlake.llm.arrays import RaggedArray, concat_ranges, sigmoid

CLASS_SIZE = 64
NOISE_SAMPLES = 8
TOKENS_PER_NOISE_DRAW = 64
BATCH_TOKENS = 4096
LEARNING_RATE = 0.15

_LOG_NOISE_SAMPLES = float(np.log(NOISE_SAMPLES))


class LogBilinear:
    """A symbol sequence model, initialised to approximate the unigram distribution given by ``frequencies``."""

    def __init__(self, frequencies: np.ndarray, context: int, dimensions: int):
        if dimensions % 2:
            raise ValueError("dimensions must be even")
        self.symbols = len(frequencies)
        self.context = context
        unigram_probs = frequencies / frequencies.sum()
        class_probs = np.add.reduceat(
            unigram_probs, np.arange(0, self.symbols, CLASS_SIZE)
        )
        self._noise_edges = np.cumsum(unigram_probs)[:-1]
        self._log_shares = np.log(np.concatenate([unigram_probs, class_probs])).astype(
            np.float32
        )
        rng = np.random.default_rng(0)
        # The extra input embedding is start-of-text padding. Output rows hold the symbols, followed by their classes.
        self._inputs = _EmbeddingTable(
            rng.normal(0, 0.1, (self.symbols + 1, dimensions))
        )
        self._positions = _EmbeddingTable(
            np.tile(np.eye(dimensions), (context, 1)) / np.sqrt(context),
            rate=LEARNING_RATE / 10,
        )
        self._outputs = _EmbeddingTable(np.zeros((len(self._log_shares), dimensions)))
        self._tables = (self._inputs, self._positions, self._outputs)

    @property
    def parameters(self) -> np.ndarray:
        """All weights and optimiser state as one flat vector, so that replicas can be averaged."""
        return np.concatenate([array.ravel() for array in self._arrays()])

    @parameters.setter
    def parameters(self, values: np.ndarray) -> None:
        for array in self._arrays():
            array[...], values = (
                values[: array.size].reshape(array.shape),
                values[array.size :],
            )

    def train(self, texts: RaggedArray, rng: np.random.Generator) -> None:
        """Train for one pass over the tokens, with each mini-batch strided evenly across all texts."""
        contexts = self._contexts(texts)
        n_tokens = len(texts.values)
        n_batches = -(-n_tokens // BATCH_TOKENS)
        for offset in range(n_batches):
            batch = np.arange(offset, n_tokens, n_batches)
            batch = np.resize(batch, len(batch) + -len(batch) % TOKENS_PER_NOISE_DRAW)
            self._step(contexts[batch], texts.values[batch], rng)

    def log_probabilities(self, texts: RaggedArray) -> np.ndarray:
        """Return the natural log probability of each token, given the preceding tokens in its text."""
        contexts = self._contexts(texts)
        classes = texts.values // CLASS_SIZE
        outputs = self._outputs.vectors.copy()
        outputs[:, 0] += self._log_shares
        symbol_outputs = outputs[: self.symbols]
        class_outputs = outputs[self.symbols :]
        log_probs = np.empty(len(classes))
        for class_id, indices in enumerate(
            RaggedArray.grouped(np.arange(len(classes)), classes, len(class_outputs))
        ):
            member_outputs = symbol_outputs[class_id * CLASS_SIZE :][:CLASS_SIZE]
            for start in range(0, len(indices), BATCH_TOKENS):
                batch = indices[start : start + BATCH_TOKENS]
                _, predicted = self._predict(contexts[batch])
                in_class_log_probs = _log_softmax(
                    member_outputs @ predicted.T, texts.values[batch] % CLASS_SIZE
                )
                log_probs[batch] = (
                    _log_softmax(class_outputs @ predicted.T, class_id)
                    + in_class_log_probs
                )
        return log_probs

    def _arrays(self) -> list[np.ndarray]:
        return [
            array for table in self._tables for array in (table.vectors, table.squares)
        ]

    def _contexts(self, texts: RaggedArray) -> np.ndarray:
        positions = concat_ranges(0, texts.sizes)
        lags = range(1, self.context + 1)
        return np.stack(
            [
                np.where(positions >= lag, np.roll(texts.values, lag), self.symbols)
                for lag in lags
            ],
            1,
        )

    def _predict(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inputs = self._inputs.vectors.take(contexts, axis=0).reshape(len(contexts), -1)
        predicted = inputs @ self._positions.vectors
        predicted[:, 0] = (
            1  # The first component of each output embedding acts as its bias.
        )
        return inputs, predicted

    def _step(
        self, contexts: np.ndarray, targets: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Run one noise-contrastive update against unigram noise, at both the symbol and the class level."""
        inputs, predicted = self._predict(contexts)
        targets = targets.reshape(-1, TOKENS_PER_NOISE_DRAW)
        predicted = predicted.reshape(*targets.shape, -1)
        noise = np.searchsorted(
            self._noise_edges, rng.random((len(targets), NOISE_SAMPLES))
        )
        class_level = (
            self.symbols + targets // CLASS_SIZE,
            self.symbols + noise // CLASS_SIZE,
        )

        gradient = np.zeros_like(predicted)
        for target_ids, noise_ids in ((targets, noise), class_level):
            target_vectors, noise_vectors = (
                self._outputs.vectors.take(ids, axis=0)
                for ids in (target_ids, noise_ids)
            )
            # The log frequency term in the logit cancels with that of the noise distribution.
            target_weights = sigmoid(
                _LOG_NOISE_SAMPLES - np.einsum("gtd,gtd->gt", predicted, target_vectors)
            )
            target_weights = target_weights.repeat(predicted.shape[-1]).reshape(
                predicted.shape
            )
            noise_weights = sigmoid(predicted @ noise_vectors.mT - _LOG_NOISE_SAMPLES)
            gradient += target_weights * target_vectors - noise_weights @ noise_vectors
            self._outputs.add_gradients(target_ids, target_weights * predicted)
            self._outputs.add_gradients(noise_ids, -(noise_weights.mT @ predicted))

        gradient = gradient.reshape(len(inputs), -1)
        gradient[:, 0] = 0
        self._inputs.add_gradients(contexts, gradient @ self._positions.vectors.T)
        self._positions.add_gradients(np.arange(inputs.shape[1]), inputs.T @ gradient)
        for table in self._tables:
            table.ascend()


class _EmbeddingTable:
    """Embeddings trained with row-wise AdaGrad (one step size per row)."""

    def __init__(self, vectors: np.ndarray, rate: float = LEARNING_RATE):
        self.vectors = vectors.astype(np.float32)
        self.squares = np.ones(len(vectors), np.float32)
        self._rate = rate
        self._gradients = np.zeros_like(self.vectors)
        self._cells = np.arange(vectors.size // 2).reshape(len(vectors), -1)

    def add_gradients(self, rows: np.ndarray, gradients: np.ndarray) -> None:
        # Scatter-add is only fast on 1-D arrays, and viewing float pairs as complex numbers doubles its speed.
        flat_indices = self._cells.take(rows, axis=0).ravel()
        np.add.at(
            self._gradients.ravel().view(np.complex64),
            flat_indices,
            gradients.ravel().view(np.complex64),
        )

    def ascend(self) -> None:
        self.squares += (
            np.einsum("rd,rd->r", self._gradients, self._gradients)
            / self.vectors.shape[1]
        )
        self.vectors += self._gradients * (self._rate / np.sqrt(self.squares))[:, None]
        self._gradients.fill(0)


def _log_softmax(logits: np.ndarray, targets: np.ndarray | int) -> np.ndarray:
    """Return the log softmax of each column at the row given by ``targets``."""
    logits -= logits.max(axis=0)
    target_logits = logits[targets, np.arange(logits.shape[1])]
    return target_logits - np.log(np.exp(logits, out=logits).sum(axis=0))
