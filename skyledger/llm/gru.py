"""The arithmetic of a small gated recurrent network over symbols, as tasks run it on their share of a corpus.

Symbol s is member ``s % MEMBERS`` of class ``s // MEMBERS``. Its probability is that of its class times that of the
member in its class, so a prediction costs two small softmaxes. Text runs in parallel lanes, a window of steps at a
time. The state is carried from window to window and cleared at each ``END``. Gradients stop at the window's edge.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

CLASSES, MEMBERS = 32, 32
NUM_SYMBOLS = CLASSES * MEMBERS
END_SYMBOL = 0
WINDOW = 24

# Adam's usual decay rates for the gradient and its square.
_DECAY, _SQUARE_DECAY = 0.9, 0.999
_EPSILON = 1e-4
_MIN_MASS = 1e-6


class Network:
    """The weight matrices, as views of one ``flat`` vector. The last column of each but the embedding is its bias."""

    def __init__(self, hidden: int, embedded: int, flat: np.ndarray | None = None):
        self.hidden, self.embedded = hidden, embedded
        inputs = hidden + embedded + 1
        shapes = [
            (NUM_SYMBOLS, embedded),
            (2 * hidden, inputs),
            (hidden, inputs),
            (CLASSES, hidden + 1),
            (CLASSES, MEMBERS, hidden + 1),
        ]
        ends = np.cumsum([np.prod(shape) for shape in shapes])
        self.flat = np.zeros(ends[-1], np.float32) if flat is None else flat
        parts = (
            part.reshape(shape)
            for part, shape in zip(np.split(self.flat, ends), shapes)
        )
        self.embedding, self.gates, self.candidate, self.classes, self.members = parts

    def __reduce__(self):
        return Network, (self.hidden, self.embedded, self.flat)

    def with_weights(self, flat: np.ndarray) -> "Network":
        return Network(self.hidden, self.embedded, flat)

    @classmethod
    def from_masses(
        cls, masses: np.ndarray, hidden: int, embedded: int, seed: int
    ) -> "Network":
        """An untrained network that predicts each symbol in proportion to its mass, whatever came before."""
        network = cls(hidden, embedded)
        random = np.random.default_rng(seed)
        for matrix in (network.embedding, network.gates, network.candidate):
            matrix[:] = random.normal(0, matrix.shape[1] ** -0.5, matrix.shape)
        # A nearly shut update gate starts the network off with a long memory.
        network.gates[:hidden, -1] = -1.0
        masses = np.maximum(masses, _MIN_MASS).reshape(CLASSES, MEMBERS)
        network.classes[:, -1] = np.log(masses.sum(axis=1) / masses.sum())
        network.members[..., -1] = np.log(masses / masses.sum(axis=1, keepdims=True))
        return network


class _RecurrentStates:
    """The hidden states of one window. Arrays are indexed by step, unit and lane."""

    def __init__(self, network: Network, inputs: np.ndarray, state: np.ndarray):
        self._network, self._inputs = network, inputs
        hidden, (steps, lanes), real = network.hidden, inputs.shape, network.flat.dtype
        self._carried = (inputs != END_SYMBOL).astype(real)
        self._seen = np.ones((steps, network.gates.shape[1], lanes), real)
        self._seen[:, hidden:-1] = network.embedding.take(inputs, axis=0).transpose(
            0, 2, 1
        )
        self._seen_reset = self._seen.copy()
        self._gates = np.empty((steps, 2 * hidden, lanes), real)
        self._candidates, self.states = np.empty((2, steps, hidden, lanes), real)
        for step, (seen, seen_reset, gates) in enumerate(
            zip(self._seen, self._seen_reset, self._gates)
        ):
            before = np.multiply(state, self._carried[step], out=seen[:hidden])
            # The logistic function of twice the input.
            np.tanh(network.gates @ seen, out=gates)
            gates += 1
            gates *= 0.5
            np.multiply(gates[hidden:], before, out=seen_reset[:hidden])
            candidate = np.tanh(
                network.candidate @ seen_reset, out=self._candidates[step]
            )
            state = np.add(
                before, gates[:hidden] * (candidate - before), out=self.states[step]
            )

    def backpropagate(self, state_errors: np.ndarray, gradient: Network) -> None:
        network = self._network
        hidden = self._network.hidden
        before = self._seen[:, :hidden]
        update = self._gates[:, :hidden]
        reset = self._gates[:, hidden:]
        gate_errors = 2 * self._gates * (1 - self._gates)
        candidate_errors = update * (1 - self._candidates**2)
        input_errors = np.empty(
            (network.embedded, *self._inputs.shape), network.flat.dtype
        )
        from_later = 0
        for step in reversed(range(len(self._inputs))):
            error = state_errors[step] + from_later
            candidate_errors[step] *= error
            via_candidate = network.candidate.T @ candidate_errors[step]
            gate_errors[step, :hidden] *= error * (
                self._candidates[step] - before[step]
            )
            gate_errors[step, hidden:] *= via_candidate[:hidden] * before[step]
            via_gates = network.gates.T @ gate_errors[step]
            np.add(
                via_candidate[hidden:-1],
                via_gates[hidden:-1],
                out=input_errors[:, step],
            )
            from_later = (
                error * (1 - update[step])
                + via_candidate[:hidden] * reset[step]
                + via_gates[:hidden]
            )
            from_later *= self._carried[step]
        gradient.gates[:] = (gate_errors @ self._seen.transpose(0, 2, 1)).sum(axis=0)
        gradient.candidate[:] = (
            candidate_errors @ self._seen_reset.transpose(0, 2, 1)
        ).sum(axis=0)
        for unit, errors in enumerate(input_errors):
            gradient.embedding[:, unit] = np.bincount(
                self._inputs.ravel(), errors.ravel(), NUM_SYMBOLS
            )


class _HierarchicalSoftmax:
    """Both softmaxes for one window. Sorting positions by their target's class makes each class one product."""

    def __init__(self, network: Network, states: np.ndarray, targets: np.ndarray):
        self._network = network
        self._shape = targets.shape
        classes, members = np.divmod(targets.ravel(), MEMBERS)
        self._order = np.argsort(classes.astype(np.uint8), kind="stable")
        self._spans = [
            slice(*span)
            for span in pairwise([0, *np.bincount(classes, minlength=CLASSES).cumsum()])
        ]
        features = np.ones((*targets.shape, network.hidden + 1), states.dtype)
        features[..., :-1] = states.transpose(0, 2, 1)
        self._features = features.reshape(targets.size, -1).take(self._order, axis=0)

        member_logits = np.empty((MEMBERS, targets.size), states.dtype)
        for weights, span in zip(network.members, self._spans):
            np.matmul(weights, self._features[span].T, out=member_logits[:, span])
        self._odds = [network.classes @ self._features.T, member_logits]
        self._wanted = [
            chosen[self._order] * targets.size + np.arange(targets.size)
            for chosen in (classes, members)
        ]
        self._totals = []
        log_probabilities = np.zeros(targets.size)
        for logits, wanted in zip(self._odds, self._wanted):
            logits -= logits.max(axis=0)
            picked = logits.take(wanted)
            self._totals.append(np.exp(logits, out=logits).sum(axis=0))
            log_probabilities[self._order] += picked - np.log(self._totals[-1])
        self.log_probabilities = log_probabilities.reshape(self._shape)

    def backpropagate(self, gradient: Network) -> np.ndarray:
        """Fill in the output layers' gradients and return the errors of the states."""
        for odds, totals, wanted in zip(self._odds, self._totals, self._wanted):
            odds *= 1 / totals
            odds.ravel()[wanted] -= 1
        class_errors, member_errors = self._odds
        gradient.classes[:] = class_errors @ self._features
        errors = class_errors.T @ self._network.classes
        for number, span in enumerate(self._spans):
            gradient.members[number] = member_errors[:, span] @ self._features[span]
            errors[span] += member_errors[:, span].T @ self._network.members[number]
        places = np.empty_like(self._order)
        places[self._order] = np.arange(len(places))
        return (
            errors.take(places, axis=0)
            .reshape(*self._shape, -1)[..., :-1]
            .transpose(0, 2, 1)
        )


def _windows(
    network: Network, lanes: np.ndarray
) -> Iterator[tuple[_RecurrentStates, _HierarchicalSoftmax]]:
    state = np.zeros((network.hidden, lanes.shape[1]), network.flat.dtype)
    for first in range(0, len(lanes) - 1, WINDOW):
        symbols = lanes[first : first + WINDOW + 1].astype(np.intp, order="C")
        recurrence = _RecurrentStates(network, symbols[:-1], state)
        state = recurrence.states[-1]
        yield recurrence, _HierarchicalSoftmax(network, recurrence.states, symbols[1:])


def log_probabilities(network: Network, lanes: np.ndarray) -> np.ndarray:
    """For symbols by step and lane, the natural log probability of each from the second step on."""
    return np.concatenate(
        [prediction.log_probabilities for _, prediction in _windows(network, lanes)]
    )


def iter_gradients(network: Network, lanes: np.ndarray) -> Iterator[np.ndarray]:
    """The gradient of each window's mean negative log probability. The weights may be changed between windows."""
    gradient = network.with_weights(np.empty_like(network.flat))
    for recurrence, prediction in _windows(network, lanes):
        recurrence.backpropagate(prediction.backpropagate(gradient), gradient)
        yield gradient.flat / prediction.log_probabilities.size


class Trainer:
    """Trains a copy of a network with Adam, by one update per window."""

    def __init__(self, network: Network, learning_rate: float):
        self.network = network.with_weights(network.flat.copy())
        self._learning_rate = learning_rate
        self._updates = 0
        self._mean, self._mean_square = np.zeros((2, len(network.flat)))

    def learn(self, lanes: np.ndarray) -> None:
        for gradient in iter_gradients(self.network, lanes):
            self._updates += 1
            self._mean += (1 - _DECAY) * (gradient - self._mean)
            self._mean_square += (1 - _SQUARE_DECAY) * (
                gradient * gradient - self._mean_square
            )
            scale = (
                np.sqrt(self._mean_square / (1 - _SQUARE_DECAY**self._updates))
                + _EPSILON
            )
            self.network.flat -= (
                self._learning_rate / (1 - _DECAY**self._updates) * self._mean / scale
            )
