"""Static range asymmetric numeral system (rANS) for blocks of token ids.

All blocks share one frequency table, and each decodes on its own.  Inside a
block many states take turns (lane k codes ids k, k + lanes, ...), so NumPy
codes one id of every lane at a time.  A block is cut into parts: a checkpoint
holds the states and the place in the stream where a part begins, and a
checksum of the part's ids, so parts can also be decoded apart.
"""

from __future__ import annotations

import struct
import zlib
from dataclasses import dataclass

import numpy as np

MAGIC = b"rANS"
HEADER = struct.Struct("<4sIQQQII")     # magic, bytes in all, ids before, ids, documents, lanes, steps of a part
LOWEST = 1 << 31                        # states stay in [2^31, 2^63); 32 bits move at a time
LANES, PART_STEPS = 2048, 256


class Frequencies:
    """Integer frequencies that add up to a power of two, at least 1 for each id that occurs."""

    def __init__(self, ids: np.ndarray, counts: np.ndarray):
        order = np.argsort(ids)
        ids, counts = np.asarray(ids, np.int64)[order], np.asarray(counts, np.float64)[order]
        self.bits = max(20, len(ids).bit_length() + 3)
        spare = (1 << self.bits) - len(ids)
        shares = 1 + np.floor(counts * (spare / max(counts.sum(), 1))).astype(np.int64)
        if len(ids):
            shares[np.argmax(shares)] += (1 << self.bits) - shares.sum()
        size = int(ids[-1]) + 1 if len(ids) else 0
        self.frequency, self.before = np.zeros(size, np.uint64), np.zeros(size, np.uint64)
        self.frequency[ids] = shares
        self.before[ids] = np.cumsum(shares) - shares
        self.id_at = np.repeat(ids.astype(np.int32), shares)


def encode_ids(ids: np.ndarray, table: Frequencies) -> tuple[int, list[np.ndarray], list[int], np.ndarray]:
    """Lanes, the states at the start of each part, the parts' places in the stream, and the stream."""
    lanes = max(1, min(LANES, len(ids) // 64))
    frequency, before = table.frequency[ids], table.before[ids]
    state = np.full(lanes, LOWEST, np.uint64)
    bits, top, half = np.uint64(table.bits), np.uint64(63 - table.bits), np.uint64(32)
    limit = frequency << top
    stream, written, states, places = [], 0, [], []
    for step in reversed(range(-(-len(ids) // lanes))):
        own = slice(step * lanes, min((step + 1) * lanes, len(ids)))
        x, f = state[:own.stop - own.start], frequency[own]
        full = x >= limit[own]
        moved = x[full]
        stream.append(moved.astype(np.uint32))
        written += len(moved)
        x[full] = moved >> half
        quotient = x // f
        x[:] = (quotient << bits) + (x - quotient * f) + before[own]
        if step % PART_STEPS == 0:
            states.append(state.copy())
            places.append(written)
    return lanes, states[::-1], [written - p for p in places[::-1]], np.concatenate(stream[::-1] or [np.zeros(0, np.uint32)])


def decode_ids(n: int, state: np.ndarray, stream: np.ndarray, table: Frequencies) -> np.ndarray:
    """The next `n` ids from the given states and stream."""
    lanes, state, at = len(state), state.copy(), 0
    bits, mask, half = np.uint64(table.bits), np.uint64((1 << table.bits) - 1), np.uint64(32)
    out = np.empty(n, np.int32)
    for begin in range(0, n, lanes):
        x = state[:min(lanes, n - begin)]
        slot = x & mask
        ids = table.id_at[slot]
        out[begin:begin + len(x)] = ids
        x[:] = table.frequency[ids] * (x >> bits) + slot - table.before[ids]
        low = np.flatnonzero(x < LOWEST)
        x[low] = x[low] << half | stream[at:at + len(low)]
        at += len(low)
    return out


@dataclass
class Block:
    """Documents one after another: their ids (null: -1 in `known`), sizes, and all token ids."""

    before: int
    doc_ids: np.ndarray
    known: np.ndarray
    sizes: np.ndarray
    ids: np.ndarray


def write_block(block: Block, table: Frequencies) -> bytes:
    lanes, states, places, stream = encode_ids(block.ids, table)
    step = lanes * PART_STEPS
    sums = [zlib.crc32(block.ids[k:k + step].astype("<i4")) for k in range(0, len(block.ids), step)]
    body = b"".join(np.asarray(x, kind).tobytes() for x, kind in (
        (block.doc_ids, "<i8"), (block.known, "u1"), (block.sizes, "<i8"), (places, "<u8"), (sums, "<u4"),
        (np.concatenate(states or [np.zeros(0)]), "<u8"), (stream, "<u4")))
    return HEADER.pack(MAGIC, HEADER.size + len(body), block.before, len(block.ids), len(block.sizes), lanes, PART_STEPS) + body


def read_block(data: memoryview, table: Frequencies) -> Block:
    """Decode a block, checking each part against its checksum."""
    magic, size, before, n, n_docs, lanes, part_steps = HEADER.unpack_from(data)
    if magic != MAGIC or size > len(data):
        raise ValueError("not a whole block of token ids")
    at = HEADER.size

    def take(kind: str, count: int) -> np.ndarray:
        nonlocal at
        out = np.frombuffer(data, kind, count, at)
        at += out.nbytes
        return out

    step = lanes * part_steps
    parts = -(-n // step)
    doc_ids, known, sizes = take("<i8", n_docs), take("u1", n_docs), take("<i8", n_docs)
    places, sums, states = take("<u8", parts), take("<u4", parts), take("<u8", parts * lanes).reshape(parts, lanes)
    stream = take("<u4", (size - at) // 4)
    ids = np.empty(n, np.int32)
    for k in range(parts):
        part = slice(k * step, min((k + 1) * step, n))
        ids[part] = decode_ids(part.stop - part.start, states[k], stream[int(places[k]):], table)
        if zlib.crc32(ids[part].astype("<i4")) != sums[k]:
            raise ValueError(f"part {k} of a block does not match its checksum")
    return Block(before, doc_ids, known, sizes, ids)
