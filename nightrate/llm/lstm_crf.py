"""A small character-level BiLSTM-CRF sequence tagger (Lample et al., 2016), implemented in NumPy.

Inference may run over every character of a corpus, so the cell is kept cheap: its input and forget gates are coupled
(Greff et al., 2017), and its activations are piecewise linear. Arrays are time-major, with the batch of windows on the
last axis, and both directions are computed in the same step.

Tags use the BIO scheme: tag 0 is outside any span, and tags 2k + 1 and 2k + 2 begin and continue a span of type k.
The outside emission and the outside-to-outside transition always score 0.
"""

import string
from dataclasses import dataclass, fields

import numpy as np

# The vocabulary is the ASCII characters, one id for all non-ASCII characters, and one for padding.
NON_ASCII, PADDING = 128, 129
EMBEDDING_SIZE = 5
HIDDEN_SIZE = 8
OUTSIDE = 0
BEGIN = slice(1, None, 2)
CONTINUE = slice(2, None, 2)
FORBIDDEN_TRANSITION_SCORE = -1e4
# Input rows per time step: the embedding, a constant 1 for the bias, and the previous hidden state.
EMBEDDED = slice(0, EMBEDDING_SIZE + 1)
PREVIOUS = slice(EMBEDDING_SIZE + 1, None)
# Activation rows per time step: the forget gate, the output gate and the candidate cell state.
FORGET, OUTPUT, CANDIDATE = (
    slice(i * HIDDEN_SIZE, (i + 1) * HIDDEN_SIZE) for i in range(3)
)
ACTIVATION_FLOORS = np.repeat(np.float32([0, 0, -1]), HIDDEN_SIZE)[:, None]


def encode_characters(text: str) -> np.ndarray:
    """Encode each code point as a character id."""
    return np.minimum(np.frombuffer(text.encode("utf-32-le"), "<u4"), NON_ASCII).astype(
        np.uint8
    )


@dataclass(frozen=True)
class Network:
    """Model parameters or their gradients. `cells` and `readout` hold one weight matrix per direction."""

    embeddings: np.ndarray
    cells: np.ndarray
    readout: np.ndarray
    tag_bias: np.ndarray
    transitions: np.ndarray

    @classmethod
    def initial(cls, n_span_types: int, rng: np.random.Generator) -> "Network":
        """Initialise random weights. Letters start with one embedding and digits another, to generalise from few examples."""
        n_tags = 2 * n_span_types + 1
        embeddings = rng.normal(0, 0.7, (PADDING, EMBEDDING_SIZE))
        for char_class in (
            encode_characters(string.ascii_letters + "é"),
            encode_characters(string.digits),
        ):
            embeddings[char_class] = embeddings[char_class[0]]
        cells = rng.normal(
            0, 0.08, (2, 3 * HIDDEN_SIZE, EMBEDDING_SIZE + 1 + HIDDEN_SIZE)
        )
        cells[:, CANDIDATE] *= 3
        cells[:, FORGET, EMBEDDING_SIZE], cells[:, OUTPUT, EMBEDDING_SIZE] = (
            np.linspace(0.2, 0.9, HIDDEN_SIZE),
            0.7,
        )
        readout = rng.normal(0, 0.3, (2, n_tags, HIDDEN_SIZE))
        params = (
            embeddings,
            cells,
            readout,
            np.zeros((n_tags, 1)),
            np.zeros((n_tags, n_tags)),
        )
        return cls(*(param.astype(np.float32) for param in params))

    def parts(self) -> list[np.ndarray]:
        """Return all parameter arrays in field order."""
        return [getattr(self, field.name) for field in fields(self)]

    def transition_scores(self) -> np.ndarray:
        """Return transition scores indexed by [from_tag, to_tag]. A span can only continue after it has begun."""
        from_tag, to_tag = np.indices(self.transitions.shape)
        is_allowed = (
            (to_tag == OUTSIDE)
            | (to_tag % 2 == 1)
            | (from_tag == to_tag)
            | (from_tag == to_tag - 1)
        )
        return np.where(
            is_allowed,
            self.transitions - self.transitions[OUTSIDE, OUTSIDE],
            FORBIDDEN_TRANSITION_SCORE,
        )

    def emissions(self, char_ids: np.ndarray) -> np.ndarray:
        """Compute emission scores per position and tag from a character id matrix with one column per window."""
        return self._read_out(self._recur(char_ids))

    def best_gains(self, emissions: np.ndarray) -> np.ndarray:
        """Return an upper bound on the gain of any span in each window. This is much cheaper than full decoding."""
        transitions = self.transition_scores()
        begin_scores = emissions[:, BEGIN].copy()
        begin_scores[1:] += transitions[:, BEGIN].max(axis=0)[:, None]
        begin_to_inside, inside_to_inside = (
            transitions[tags, CONTINUE].diagonal()[:, None]
            for tags in (BEGIN, CONTINUE)
        )
        inside_scores = emissions[:, CONTINUE].copy()
        for from_begin, previous, current in zip(
            begin_scores + begin_to_inside, inside_scores, inside_scores[1:]
        ):
            current += np.maximum(from_begin, previous + inside_to_inside)
        return np.maximum(begin_scores.max(axis=0), inside_scores.max(axis=0)).max(
            axis=0
        )

    def decode(
        self, emissions: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Viterbi-decode each window. Return the tags and each position's gain, its score relative to the outside tag."""
        transitions = self.transition_scores()
        is_padding = np.arange(len(emissions))[:, None] >= lengths
        scores = emissions.copy()
        for previous, current in zip(scores, scores[1:]):
            current += (previous[:, None] + transitions[:, :, None]).max(axis=0)
        tags = np.zeros(is_padding.shape, np.intp)
        next_transition = 0
        for t in reversed(range(len(tags))):
            tags[t] = (scores[t] + next_transition).argmax(axis=0)
            next_transition = transitions[:, tags[t]] * ~is_padding[t]
        tags[is_padding] = OUTSIDE
        gains = np.take_along_axis(emissions, tags[:, None], axis=1)[:, 0]
        gains[1:] += transitions[tags[:-1], tags[1:]]
        return tags, gains

    def gradients(self, char_ids: np.ndarray, tags: np.ndarray) -> "Network":
        """Compute the gradient of the negative log-likelihood of `tags` using backpropagation through time."""
        cache: list[tuple[np.ndarray, np.ndarray]] = []
        inputs = self._recur(char_ids, cache)
        d_emissions, d_transitions = _crf_gradients(
            self._read_out(inputs), self.transition_scores(), tags
        )
        d_tag_bias = d_emissions.sum(axis=(0, 2))[:, None]
        d_emissions = np.stack([d_emissions, d_emissions[::-1]], axis=1).astype(
            self.cells.dtype
        )
        d_readout = (d_emissions @ inputs[1:, :, PREVIOUS].mT).sum(axis=0)

        activations, states = map(np.array, zip(*cache))
        forget_gate, output_gate, candidate = (
            activations[:, :, rows] for rows in (FORGET, OUTPUT, CANDIDATE)
        )
        previous_states = np.concatenate([np.zeros_like(states[:1]), states[:-1]])
        d_gates = np.concatenate(
            [previous_states - candidate, states, 1 - forget_gate], axis=2
        )
        d_gates *= (activations > ACTIVATION_FLOORS) & (activations < 1)
        d_outputs = self.readout.mT @ d_emissions
        recurrent_weights = self.cells[:, :, PREVIOUS].mT
        d_hidden = d_state = 0
        for t in reversed(range(len(char_ids))):
            d_hidden = d_hidden + d_outputs[t]
            d_state = d_state + d_hidden * output_gate[t]
            d_gates[t] *= np.concatenate([d_state, d_hidden, d_state], axis=1)
            d_hidden = recurrent_weights @ d_gates[t]
            d_state = d_state * forget_gate[t]

        d_inputs = self.cells[:, :, :EMBEDDING_SIZE].mT @ d_gates
        d_inputs = (
            (d_inputs[:, 0] + d_inputs[::-1, 1])
            .transpose(1, 0, 2)
            .reshape(EMBEDDING_SIZE, -1)
        )
        d_embeddings = np.column_stack(
            [
                np.bincount(char_ids.ravel(), row, PADDING + 1)[:PADDING]
                for row in d_inputs
            ]
        )
        return Network(
            d_embeddings,
            (d_gates @ inputs[:-1].mT).sum(axis=0),
            d_readout,
            d_tag_bias,
            d_transitions,
        )

    def _recur(self, char_ids: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Run the LSTM and return each step's input plus the final hidden state. Zero padding preserves a zero state."""
        embedding_table = np.pad(
            np.pad(self.embeddings, [(0, 0), (0, 1)], constant_values=1),
            [(0, 1), (0, 0)],
        ).T
        inputs = np.zeros(
            (len(char_ids) + 1, 2, self.cells.shape[2], char_ids.shape[1]),
            self.cells.dtype,
        )
        inputs[:-1, 0, EMBEDDED] = inputs[-2::-1, 1, EMBEDDED] = embedding_table.take(
            char_ids, axis=1
        ).transpose(1, 0, 2)
        state = np.zeros_like(inputs[0, :, PREVIOUS])
        lower_bounds = np.tile(ACTIVATION_FLOORS, (2, 1, char_ids.shape[1]))
        upper_bounds = np.ones_like(lower_bounds)
        for step_input, next_input in zip(inputs, inputs[1:]):
            activations = self.cells @ step_input
            np.minimum(
                np.maximum(activations, lower_bounds, out=activations),
                upper_bounds,
                out=activations,
            )
            state -= activations[:, CANDIDATE]
            state *= activations[:, FORGET]
            state += activations[:, CANDIDATE]
            np.multiply(state, activations[:, OUTPUT], out=next_input[:, PREVIOUS])
            if cache is not None:
                cache.append((activations, state.copy()))
        return inputs

    def _read_out(self, inputs: np.ndarray) -> np.ndarray:
        forward = inputs[1:, 0, PREVIOUS]
        backward = inputs[:0:-1, 1, PREVIOUS]
        weights = np.hstack([*self.readout, self.tag_bias])
        return (weights - weights[OUTSIDE]) @ np.concatenate(
            [forward, backward, np.ones_like(forward[:, :1])], axis=1
        )


def train(
    char_ids: np.ndarray,
    tags: np.ndarray,
    n_span_types: int,
    steps: int,
    seed: int,
    batch_size: int = 32,
) -> Network:
    """Train with Adam on tagged windows, one per column. Sampling balances windows with and without a span."""
    rng = np.random.default_rng(seed)
    network = Network.initial(n_span_types, rng)
    has_span = tags.any(axis=0)
    sample_weights = 1 / np.where(has_span, has_span.sum(), (~has_span).sum())
    moments = [np.zeros((2, *param.shape)) for param in network.parts()]
    for step in range(1, steps + 1):
        batch_indices = rng.choice(
            len(sample_weights), batch_size, p=sample_weights / sample_weights.sum()
        )
        gradients = network.gradients(
            char_ids[:, batch_indices], tags[:, batch_indices]
        ).parts()
        norm = max(
            np.sqrt(sum((gradient**2).sum() for gradient in gradients)), batch_size
        )
        learning_rate = (
            0.02
            * min(1, 2 * (1 - step / (steps + 1)))
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for param, gradient, (first_moment, second_moment) in zip(
            network.parts(), gradients, moments
        ):
            first_moment += 0.1 * (gradient / norm - first_moment)
            second_moment += 0.01 * ((gradient / norm) ** 2 - second_moment)
            param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network


def _crf_gradients(
    emissions: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return expected minus observed tag and transition counts, using the scaled forward-backward algorithm."""
    potentials = np.exp(
        emissions - emissions.max(axis=1, keepdims=True), dtype=np.float64
    )
    exp_transitions = np.exp(transitions, dtype=np.float64)
    forward = potentials.copy()
    backward = potentials.copy()
    for messages, matrix in (
        (forward, exp_transitions.T),
        (backward[::-1], exp_transitions),
    ):
        for previous, current in zip(messages, messages[1:]):
            current *= matrix @ previous
            current /= current.sum(axis=0)
    marginals = forward.copy()
    marginals[:-1] *= exp_transitions @ backward[1:]
    totals = marginals.sum(axis=1, keepdims=True)
    observed = np.eye(len(exp_transitions))[tags].mT
    expected_transitions = exp_transitions * (
        (forward / totals)[:-1] @ backward[1:].mT
    ).sum(axis=0)
    return marginals / totals - observed, expected_transitions - (
        observed[:-1] @ observed[1:].mT
    ).sum(axis=0)
