"""An adaptive context-mixing range coder for one block of token ids.

Three models are mixed for every id: the id frequencies seen so far (order 0), the likely successor
of the previous id (order 1), and the likely successor of the previous two (order 2). Mixing
weights are learned separately for each confidence level of the two successor predictions. Every
block starts with an empty model, so it can be decoded independently.

The ids are split into lanes that each have their own coder and share the model. Each step codes
one id from every lane, which vectorises the arithmetic.
"""

import struct
import zlib

import numpy as np

from tastemesh.llm.numbering import sizes_to_offsets

LANE_LENGTH = 384

_FREQUENCY_BITS = 18
_WEIGHT_BITS = 10
_TOTAL_BITS = _FREQUENCY_BITS + _WEIGHT_BITS

# A coder's range has at most 62 bits. Once it has fewer than 30, a 32-bit word is shifted out.
_RANGE_BITS = 62
_RENORMALISATION_BITS = _RANGE_BITS - 32

_PAIR_SLOTS = 1 << 17
_MIXERS = 32
_CREDIT = 256
_STEPS_PER_REFRESH = 32

# Header fields: the number of ids and the byte size of the compressed alphabet bitmap.
_HEADER_FORMAT = "<QI"


def encode(ids: np.ndarray) -> bytes:
    """Compress a non-empty array of ids. A block may hold up to 2 ** 18 distinct ids."""
    is_present = np.zeros(int(ids.max()) + 1, bool)
    is_present[ids] = True
    num_lanes, num_steps = _lane_shape(len(ids))
    symbols = np.zeros(num_lanes * num_steps, np.int32)
    (is_present.cumsum(dtype=np.int32) - 1).take(ids, out=symbols[: len(ids)])

    model = _MixtureModel(int(is_present.sum()), num_lanes)
    encoder = _Encoder(num_lanes)
    for step_symbols in np.ascontiguousarray(symbols.reshape(num_lanes, num_steps).T):
        model.predict()
        encoder.narrow(*model.observe(step_symbols))
    sizes, words = encoder.finish()
    alphabet_bitmap = zlib.compress(np.packbits(is_present))
    header = struct.pack(_HEADER_FORMAT, len(ids), len(alphabet_bitmap))
    return b"".join([header, alphabet_bitmap, sizes.astype("<u2"), words.astype("<u4")])


def decode(data: bytes) -> np.ndarray:
    """Decompress the output of ``encode`` into the original ids."""
    num_ids, bitmap_size = struct.unpack_from(_HEADER_FORMAT, data)
    body = memoryview(data)[struct.calcsize(_HEADER_FORMAT) :]
    is_present = np.unpackbits(
        np.frombuffer(zlib.decompress(body[:bitmap_size]), np.uint8)
    )
    alphabet = np.flatnonzero(is_present).astype(np.uint32)
    num_lanes, num_steps = _lane_shape(num_ids)
    sizes = np.frombuffer(body, "<u2", num_lanes, bitmap_size)
    words = np.frombuffer(body, "<u4", offset=bitmap_size + sizes.nbytes)

    model = _MixtureModel(len(alphabet), num_lanes)
    decoder = _Decoder(sizes, words)
    ids = np.empty((num_steps, num_lanes), np.uint32)
    for step_ids in ids:
        model.predict()
        symbols = model.symbols_at(decoder.points())
        decoder.narrow(*model.observe(symbols))
        step_ids[:] = alphabet.take(symbols)
    return ids.T.ravel()[:num_ids]


def _lane_shape(num_ids: int) -> tuple[int, int]:
    num_lanes = -(-num_ids // LANE_LENGTH)
    return num_lanes, -(-num_ids // num_lanes)


class _SuccessorTable:
    """Maps each context to its predicted next symbol and a confidence counter from 0 to 3."""

    def __init__(self, num_slots: int):
        self._table = np.zeros(num_slots, np.int32)

    def look_up(self, contexts: np.ndarray) -> None:
        self._contexts = contexts.astype(np.intp)
        self._entries = self._table.take(self._contexts)
        self.guess, self.confidence = self._entries >> 2, self._entries & 3

    def learn(self, symbols: np.ndarray, is_hit: np.ndarray) -> None:
        """Raise confidence on a hit. On a miss, lower it or, if at zero, replace the prediction."""
        on_miss = np.where(self.confidence, self._entries - 1, symbols << 2)
        on_hit = self._entries + (self.confidence < 3)
        self._table[self._contexts] = np.where(is_hit, on_hit, on_miss)


class _MixtureModel:
    """The mixture distribution of each lane's next symbol, scaled to 2 ** 28.

    A symbol's interval is its order-0 share plus the weight of each prediction that matches it.
    """

    def __init__(self, alphabet_size: int, num_lanes: int):
        if alphabet_size > 1 << _FREQUENCY_BITS:
            raise ValueError(f"a block cannot hold {alphabet_size} different ids")
        self._first = _SuccessorTable(alphabet_size)
        self._second = _SuccessorTable(_PAIR_SLOTS)
        self._last = self._before = np.zeros(num_lanes, np.int32)
        self._counts = np.ones(alphabet_size, np.int64)
        # Per mixer, each order's accumulated contribution to the intervals of past symbols.
        self._credits = np.tile([8 * _CREDIT, _CREDIT, _CREDIT], (_MIXERS, 1))
        self._steps = 0
        self._refresh()

    def predict(self) -> None:
        order1, order2 = self._first, self._second
        order1.look_up(self._last)
        order2.look_up((self._before * 40_503 + self._last) & (_PAIR_SLOTS - 1))
        self._mixer = (order1.confidence << 3) + (order2.confidence << 1)
        self._mixer += order1.guess == order2.guess
        weights = self._weights.take(self._mixer)
        weight1, weight2 = weights & 0xFFFF, weights >> 16
        self._weight0 = (1 << _WEIGHT_BITS) - weight1 - weight2
        self._mass1, self._mass2 = (
            weight1 << _FREQUENCY_BITS,
            weight2 << _FREQUENCY_BITS,
        )

    def symbols_at(self, points: np.ndarray) -> np.ndarray:
        """Find the symbol whose interval holds each point by subtracting the predictions' mass."""
        pred1 = self._first.guess
        pred2 = self._second.guess
        start1 = self._weight0 * self._starts.take(pred1) + self._mass2 * (
            pred2 < pred1
        )
        start2 = self._weight0 * self._starts.take(pred2) + self._mass1 * (
            pred1 <= pred2
        )
        mass_below = np.minimum(np.maximum(points - start1, 0), self._mass1)
        mass_below += np.minimum(np.maximum(points - start2, 0), self._mass2)
        return self._symbols.take(
            ((points - mass_below) / self._weight0).astype(np.intp)
        )

    def observe(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbols' current interval starts and widths, and update the model."""
        pred1 = self._first.guess
        pred2 = self._second.guess
        indices = symbols.astype(np.intp)
        hit1, hit2 = pred1 == symbols, pred2 == symbols
        starts = self._weight0 * self._starts.take(indices)
        starts += self._mass1 * (pred1 < symbols) + self._mass2 * (pred2 < symbols)
        width0 = self._weight0 * self._widths.take(indices)
        width1 = self._mass1 * hit1
        width2 = self._mass2 * hit2
        widths = width0 + width1 + width2

        self._first.learn(symbols, hit1)
        self._second.learn(symbols, hit2)
        self._before, self._last = self._last, symbols
        np.add.at(self._counts, indices, 1)
        self._steps += 1
        if self._steps % _STEPS_PER_REFRESH == 0 or self._steps.bit_count() == 1:
            contributions = np.column_stack([width0, width1, width2]).astype(np.int64)
            np.add.at(
                self._credits, self._mixer, contributions * _CREDIT // widths[:, None]
            )
            self._refresh()
        return starts, widths

    def _refresh(self) -> None:
        """Recompute the order-0 intervals and mixing weights from the accumulated counts."""
        free_mass = (1 << _FREQUENCY_BITS) - len(self._counts)
        self._widths = (self._counts * free_mass // self._counts.sum() + 1).astype(
            np.int32
        )
        self._starts = self._widths.cumsum(dtype=np.int32) - self._widths
        self._symbols = np.arange(len(self._widths), dtype=np.int32).repeat(
            self._widths
        )
        weights = (
            self._credits
            * ((1 << _WEIGHT_BITS) - 1)
            // self._credits.sum(1, keepdims=True)
        )
        self._weights = (weights[:, 1] + (weights[:, 2] << 16)).astype(np.int32)


class _Encoder:
    """A vectorised range encoder with independent state per lane."""

    def __init__(self, num_lanes: int):
        self._low = np.zeros(num_lanes, np.int64)
        self._range = np.full(num_lanes, 1 << _RANGE_BITS)
        self._shifted: list[tuple[np.ndarray, np.ndarray]] = []

    def narrow(self, starts: np.ndarray, widths: np.ndarray) -> None:
        unit = self._range >> _TOTAL_BITS
        self._low += unit * starts
        self._range = unit * widths
        self._shift_out(np.flatnonzero(self._range < 1 << _RENORMALISATION_BITS))

    def finish(self) -> tuple[np.ndarray, np.ndarray]:
        """Flush the encoder and return the word count per lane and all words in lane order."""
        all_lanes = np.arange(len(self._low))
        self._shift_out(all_lanes)
        self._shift_out(all_lanes)
        sizes = np.bincount(np.concatenate([lanes for lanes, _ in self._shifted]))
        write_offsets = sizes_to_offsets(sizes)
        words = np.empty(sizes.sum(), np.int64)
        for lanes, shifted_words in self._shifted:
            words[write_offsets[lanes]] = shifted_words
            write_offsets[lanes] += 1
        # A word may overflow into a 33rd bit; propagate that carry to its lane's earlier words.
        while (carries := words >> 32).any():
            words &= 0xFFFFFFFF
            words[:-1] += carries[1:]
        return sizes, words

    def _shift_out(self, lanes: np.ndarray) -> None:
        low = self._low[lanes]
        self._shifted.append((lanes, low >> _RENORMALISATION_BITS))
        self._low[lanes] = (low & ((1 << _RENORMALISATION_BITS) - 1)) << 32
        self._range[lanes] <<= 32


class _Decoder:
    """A vectorised range decoder with independent state per lane."""

    def __init__(self, sizes: np.ndarray, words: np.ndarray):
        lane_starts = sizes_to_offsets(sizes)[:-1]
        words = words.astype(np.int64)
        # The range ends two bits short of a word boundary, so realign the input words to match.
        self._feed = (
            (np.roll(words, 1) << _RENORMALISATION_BITS) | (words >> 2)
        ) & 0xFFFFFFFF
        self._offset = (words[lane_starts] << _RENORMALISATION_BITS) | (
            words[lane_starts + 1] >> 2
        )
        self._range = np.full(len(sizes), 1 << _RANGE_BITS)
        self._next = lane_starts + 2

    def points(self) -> np.ndarray:
        self._unit = self._range >> _TOTAL_BITS
        return (self._offset // self._unit).astype(np.int32)

    def narrow(self, starts: np.ndarray, widths: np.ndarray) -> None:
        self._offset -= self._unit * starts
        self._range = self._unit * widths
        lanes = np.flatnonzero(self._range < 1 << _RENORMALISATION_BITS)
        read_offsets = self._next[lanes]
        self._offset[lanes] = (self._offset[lanes] << 32) | self._feed[read_offsets]
        self._range[lanes] <<= 32
        self._next[lanes] = read_offsets + 1
