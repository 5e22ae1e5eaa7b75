"""An adaptive range coder for token ids, using a mixture of order-0, order-1 and order-2 context models.

Each block of ids is split into equal-length lanes. Every lane has its own coder state, and all lanes advance one
id per step, so each step takes only a few vectorized operations. The lanes share one model, which is reset for each
block and updated after each step. Integer-only arithmetic keeps the encoded data portable across machines.
"""

import math

import numpy as np

MAX_VOCABULARY_SIZE = 1 << 19

_FREQUENCY_BITS, _WEIGHT_BITS = 20, 8
_TOTAL_BITS = np.uint64(_FREQUENCY_BITS + _WEIGHT_BITS)
_WORD_BITS = np.uint64(32)
_WORD = np.uint64(1 << 32)
_PAIR_SLOTS = 1 << 18
_NUM_STATES = 32
_REFRESH_STEPS, _WEIGHING_STEPS = 256, 8


class _ContextPredictor:
    """Tracks the most likely next id for each context, with a confidence from 0 to 3 in the two low bits."""

    def __init__(self, num_contexts: int):
        self._table = np.zeros(num_contexts, np.int32)

    def predict(self, contexts: np.ndarray) -> None:
        self._contexts, self._entries = contexts, self._table.take(contexts)
        self.guess, self.confidence = self._entries >> 2, self._entries & 3

    def learn(self, ids: np.ndarray) -> None:
        """Increment confidence on a hit and decrement it on a miss. A miss at zero replaces the prediction."""
        is_hit = self.guess == ids
        updated = self._entries + (is_hit & (self.confidence < 3)) - ~is_hit
        should_replace = ~is_hit & (self.confidence == 0)
        self._table.put(
            self._contexts, updated + should_replace * ((ids << 2) - updated)
        )


class _MixtureModel:
    """A linear mixture of token frequencies and the order-1 and order-2 predictions.

    The mixture weights depend on both confidences and on whether the predictions agree. They are learned by online
    expectation maximization, tracking each component's responsibility for the ids seen so far.
    """

    def __init__(self, vocab_size: int, num_lanes: int):
        self._by_last = _ContextPredictor(vocab_size)
        self._by_pair = _ContextPredictor(_PAIR_SLOTS)
        self._last = self._second_last = np.zeros(num_lanes, np.int64)
        self._counts = np.zeros(vocab_size, np.int64)
        self._credit = np.repeat([[4096], [256], [256]], _NUM_STATES, axis=1)
        self._step = 0
        self._refresh()

    def _refresh(self) -> None:
        counts = 16 * self._counts + 1
        self._frequencies = np.int32(
            1 + counts * ((1 << _FREQUENCY_BITS) - len(counts)) // counts.sum()
        )
        self._cumulative = (
            np.cumsum(self._frequencies, dtype=np.int32) - self._frequencies
        )
        self._id_at = None
        weights = np.int32(
            1 + self._credit * ((1 << _WEIGHT_BITS) - 3) // self._credit.sum(axis=0)
        )
        self._weights = weights[1] | weights[2] << _WEIGHT_BITS
        self._credit -= self._credit >> 1

    def predict(self) -> None:
        order1, order2 = self._by_last, self._by_pair
        order1.predict(self._last)
        order2.predict(
            ((self._second_last * 0x9E3779B1 >> 11) + self._last) & (_PAIR_SLOTS - 1)
        )
        self._state = (
            order1.confidence << 3
            | order2.confidence << 1
            | (order1.guess == order2.guess)
        )
        weights = self._weights.take(self._state)
        weight1 = weights & ((1 << _WEIGHT_BITS) - 1)
        weight2 = weights >> _WEIGHT_BITS
        self._scale = (1 << _WEIGHT_BITS) - weight1 - weight2
        self._mass_one, self._mass_two = (
            weight1 << _FREQUENCY_BITS,
            weight2 << _FREQUENCY_BITS,
        )

    def find(self, targets: np.ndarray) -> np.ndarray:
        """Return the ids whose intervals contain ``targets``. A prediction's mass starts its id's interval."""
        if self._id_at is None:
            self._id_at = np.repeat(
                np.arange(len(self._counts), dtype=np.int32), self._frequencies
            )
        pred1 = self._by_last.guess
        pred2 = self._by_pair.guess
        start1 = (
            self._cumulative.take(pred1) * self._scale
            + (pred2 < pred1) * self._mass_two
        )
        start2 = (
            self._cumulative.take(pred2) * self._scale
            + (pred1 <= pred2) * self._mass_one
        )
        prediction_mass = np.minimum(np.maximum(targets - start1, 0), self._mass_one)
        prediction_mass += np.minimum(np.maximum(targets - start2, 0), self._mass_two)
        return self._id_at.take((targets - prediction_mass) // self._scale)

    def accept(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and width of each id's interval under the current prediction, and update the model."""
        pred1 = self._by_last.guess
        pred2 = self._by_pair.guess
        index = ids.astype(np.int64)
        start = (
            self._cumulative.take(index) * self._scale
            + (pred1 < ids) * self._mass_one
            + (pred2 < ids) * self._mass_two
        )
        frequency_mass = self._frequencies.take(index) * self._scale
        component_masses = (
            frequency_mass,
            (pred1 == ids) * self._mass_one,
            (pred2 == ids) * self._mass_two,
        )
        width = component_masses[0] + component_masses[1] + component_masses[2]

        self._by_last.learn(ids)
        self._by_pair.learn(ids)
        self._second_last, self._last = self._last, index
        np.add.at(self._counts, index, 1)
        self._step += 1
        if self._step < _WEIGHING_STEPS or self._step % _WEIGHING_STEPS == 0:
            for responsibility, mass in zip(self._credit, component_masses):
                np.add.at(
                    responsibility,
                    self._state,
                    (np.int64(mass) << _WEIGHT_BITS) // width,
                )
        if self._step.bit_count() == 1 or self._step % _REFRESH_STEPS == 0:
            self._refresh()
        return start.astype(np.uint64), width.astype(np.uint64)


def _layout(num_ids: int) -> tuple[int, int]:
    """Return the number of lanes and steps. More lanes are faster, but each adds about six bytes of overhead."""
    num_steps = max(min(num_ids, 128), math.isqrt(num_ids) // 3, 1)
    return -(-num_ids // num_steps), num_steps


def encode(ids: np.ndarray, vocab_size: int) -> bytes:
    """Encode ``ids`` as the lane lengths followed by each lane's payload, all in little-endian 32-bit words."""
    if (
        not 0 < vocab_size <= MAX_VOCABULARY_SIZE
        or ids.min(initial=0) < 0
        or ids.max(initial=0) >= vocab_size
    ):
        raise ValueError(
            f"Ids must be below the vocabulary size, which is at most {MAX_VOCABULARY_SIZE}."
        )
    num_lanes, num_steps = _layout(len(ids))
    ids_by_step = (
        np.pad(np.int32(ids), (0, num_lanes * num_steps - len(ids)))
        .reshape(num_lanes, num_steps)
        .T.copy()
    )
    model = _MixtureModel(vocab_size, num_lanes)
    low, span = np.zeros(num_lanes, np.uint64), np.full(
        num_lanes, np.iinfo(np.uint64).max
    )
    words = np.zeros((num_steps + 1) * num_lanes, "<u4")
    cursor = np.arange(num_lanes)

    def add_to_low(increment: np.ndarray) -> None:
        """Add ``increment`` to ``low``, propagating any carry into the words already emitted."""
        low[:] += increment
        carry_positions = cursor[np.flatnonzero(low < increment)]
        while len(carry_positions):
            carry_positions -= num_lanes
            words[carry_positions] += 1
            carry_positions = carry_positions[words[carry_positions] == 0]

    def renormalize(lane_indices: np.ndarray) -> None:
        positions = cursor[lane_indices]
        lows = low[lane_indices]
        words[positions] = lows >> _WORD_BITS
        cursor[lane_indices], low[lane_indices] = (
            positions + num_lanes,
            lows << _WORD_BITS,
        )
        span[lane_indices] <<= _WORD_BITS

    for step_ids in ids_by_step:
        model.predict()
        start, width = model.accept(step_ids)
        unit = span >> _TOTAL_BITS
        add_to_low(unit * start)
        span = unit * width
        renormalize(np.flatnonzero(span < _WORD))
    # The final interval contains a multiple of 2^32, so one more word and an implicit zero word flush each lane.
    add_to_low(_WORD - np.uint64(1))
    renormalize(np.arange(num_lanes))
    lengths = cursor // max(num_lanes, 1)
    words_by_lane = words.reshape(num_steps + 1, num_lanes)[: lengths.max(initial=0)].T
    return (
        lengths.astype("<u4").tobytes()
        + words_by_lane[np.arange(words_by_lane.shape[1]) < lengths[:, None]].tobytes()
    )


def decode(encoded: bytes, num_ids: int, vocab_size: int) -> np.ndarray:
    """Decode the original ``num_ids`` token ids from the output of ``encode``."""
    num_lanes, num_steps = _layout(num_ids)
    lengths, words = np.split(np.frombuffer(encoded, "<u4"), [num_lanes])
    ends = np.cumsum(lengths, dtype=np.int64)
    words = np.insert(words, ends, 0)
    cursor = ends - lengths + np.arange(num_lanes) + 2
    value = words[cursor - 2].astype(np.uint64) << _WORD_BITS | words[cursor - 1]
    span = np.full(num_lanes, np.iinfo(np.uint64).max)
    model = _MixtureModel(vocab_size, num_lanes)
    ids_by_step = np.empty((num_steps, num_lanes), np.int32)
    for step in range(num_steps):
        model.predict()
        unit = span >> _TOTAL_BITS
        ids_by_step[step] = model.find((value // unit).astype(np.int32))
        start, width = model.accept(ids_by_step[step])
        value -= unit * start
        span = unit * width
        lane_indices = np.flatnonzero(span < _WORD)
        positions = cursor[lane_indices]
        cursor[lane_indices], value[lane_indices] = (
            positions + 1,
            value[lane_indices] << _WORD_BITS | words[positions],
        )
        span[lane_indices] <<= _WORD_BITS
    return ids_by_step.T.ravel()[:num_ids]
