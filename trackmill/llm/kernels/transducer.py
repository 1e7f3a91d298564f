"""A memory-mapped, minimal acyclic finite-state transducer (FST) that maps words to token ids.

Ids are emitted on the earliest arc where all reachable words share them. States with identical
arcs are then merged, so words share suffixes as well as prefixes.
"""

import itertools
import os
from collections.abc import Mapping

import numpy as np
import pyarrow as pa

# Terminate each word with a byte that never occurs in UTF-8, so states need no final output.
_END = 0xFF

TokenIds = tuple[int, ...]


def compile_transducer(lexicon: Mapping[bytes, TokenIds]) -> bytes:
    """Compile a lexicon into the Arrow IPC file contents that `Transducer` reads."""
    states: dict[tuple[tuple[int, TokenIds, int], ...], int] = {(): 0}

    def build_state(
        entries: list[tuple[bytes, TokenIds]], depth: int, num_emitted: int
    ) -> int:
        arcs = []
        for byte, group in itertools.groupby(entries, lambda entry: entry[0][depth]):
            subtree = list(group)
            prefix = os.path.commonprefix([ids for _, ids in subtree])
            arcs.append(
                (
                    byte,
                    prefix[num_emitted:],
                    0 if byte == _END else build_state(subtree, depth + 1, len(prefix)),
                )
            )
        return states.setdefault(tuple(arcs), len(states))

    build_state(
        sorted((word + bytes([_END]), ids) for word, ids in lexicon.items()), 0, 0
    )
    labels = b"".join(
        sum(1 << byte for byte, _, _ in arcs).to_bytes(32, "little") for arcs in states
    )
    labels = np.frombuffer(labels, "<u8")
    arcs = list(itertools.chain.from_iterable(states))
    int_columns = {
        "arcs_before": np.r_[0, np.bitwise_count(labels).cumsum(dtype=np.int64)],
        "targets": [target for _, _, target in arcs],
        "output_offsets": [0, *itertools.accumulate(len(ids) for _, ids, _ in arcs)],
        "outputs": [token for _, ids, _ in arcs for token in ids],
    }
    arrays = {"labels": labels} | {
        name: np.array(values, np.int32) for name, values in int_columns.items()
    }
    batch = pa.record_batch(
        {
            name: pa.ListArray.from_arrays([0, len(array)], array)
            for name, array in arrays.items()
        }
    )
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


class Transducer:
    """A compiled lexicon, memory-mapped so that all processes on a machine share its pages.

    Each state is a 256-bit bitmap with one bit per arc label. An arc's index is the number of set
    bits before it. The last state is the start state.
    """

    def __init__(self, path: str) -> None:
        batch = pa.ipc.open_file(pa.memory_map(path)).get_batch(0)
        self._labels, self._arcs_before, self._targets, offsets, outputs = (
            column.values.to_numpy() for column in batch.columns
        )
        self._outputs = pa.ListArray.from_arrays(offsets, outputs)
        self.state_count = len(self._labels) // 4

    def look_up(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and their offsets for the words delimited by `offsets`. Unknown words get no ids."""
        data = np.insert(data, offsets[1:], _END)
        offsets = offsets + np.arange(len(offsets))
        matched_arcs = np.full(len(data), -1, np.int32)
        positions = offsets[:-1]
        states = np.full(len(offsets) - 1, self.state_count - 1)
        while len(positions):
            byte = data[positions]
            block_index = states * 4 + (byte >> 6)
            shifted_bits = self._labels[block_index] << (63 - (byte & 63))
            has_arc = shifted_bits.view(np.int64) < 0
            arcs = (
                self._arcs_before[block_index] + np.bitwise_count(shifted_bits) - 1
            )[has_arc]
            positions = positions[has_arc]
            matched_arcs[positions] = arcs
            states = self._targets[arcs]
            positions = positions[states > 0] + 1
            states = states[states > 0]
        is_known = matched_arcs[offsets[1:] - 1] >= 0
        lengths = np.diff(offsets)
        outputs = self._outputs.take(matched_arcs[np.repeat(is_known, lengths)])
        return (
            outputs.values.to_numpy(),
            outputs.offsets.to_numpy()[np.r_[0, (lengths * is_known).cumsum()]],
        )
