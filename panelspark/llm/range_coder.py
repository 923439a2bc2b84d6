"""A range coder for token ids that codes many blocks side by side.

A stream of ids is cut into blocks. They share one model, the frequencies of the
ids in the whole stream, which is stored before them. Every block has its own code
words, so it can be read alone with the model. All blocks of a call take each step
together as NumPy arrays.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK_IDS = 2048
MAX_ID = 65_535

_U = np.uint64
#: The parts of the ids in the code range add up to at most this power of two.
_WHOLE_BITS = _U(20)
_WHOLE = 1 << 20
_WORD = _U(32)
_LOW_HALF = _U(0xFFFFFFFF)


def _columns(count: int) -> tuple[int, int]:
    """Number of blocks, and the length of the last one."""
    blocks = -(-count // BLOCK_IDS)
    return blocks, count - (blocks - 1) * BLOCK_IDS


def _fit(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids, and the part of the code range that each of them gets by its frequency."""
    counts = np.bincount(ids)
    used = np.flatnonzero(counts)
    return used, 1 + counts[used] * (_WHOLE - len(used)) // len(ids)


def encode(ids: np.ndarray) -> tuple[list[bytes], list[int]]:
    """Code a stream of ids up to 65,535.

    Returns the code of the model followed by those of the blocks, and the CRC-32 of each block's ids.
    """
    if not len(ids):
        return [], []
    if int(ids.max()) > MAX_ID:
        raise ValueError(f"ids above {MAX_ID} are not supported")
    used, shares = _fit(ids)
    share_of, start_of = np.zeros((2, used[-1] + 1), np.uint64)
    share_of[used], start_of[used] = shares, np.cumsum(shares) - shares
    blocks, rest = _columns(len(ids))
    steps = np.full((blocks, BLOCK_IDS), used[0], np.int64)
    steps.reshape(-1)[: len(ids)] = ids
    steps = np.ascontiguousarray(steps.T)
    low, width = np.zeros(blocks, np.uint64), np.full(blocks, _U(2**64 - 1))
    words = np.zeros((BLOCK_IDS + 3) * blocks, np.uint64)
    filled = np.zeros(blocks, np.int64)
    active = blocks
    for step in range(BLOCK_IDS if blocks > 1 else rest):
        if step == rest:
            active = blocks - 1
        now = steps[step, :active]
        scale = width[:active] >> _WHOLE_BITS
        moved = low[:active] + start_of.take(now) * scale
        over = np.flatnonzero(moved < low[:active])
        words[(filled[over] - 1) * blocks + over] += _U(1)
        narrowed = scale * share_of.take(now)
        full = np.flatnonzero(narrowed <= _LOW_HALF)
        words[filled[full] * blocks + full] = moved[full] >> _WORD
        filled[full] += 1
        moved[full] <<= _WORD
        narrowed[full] <<= _WORD
        low[:active], width[:active] = moved, narrowed
    lanes = np.arange(blocks)
    words[filled * blocks + lanes] = low >> _WORD
    words[(filled + 1) * blocks + lanes] = low & _LOW_HALF
    rows = words.reshape(-1, blocks)
    for row in range(int(filled.max()) + 1, 0, -1):
        rows[row - 1] += rows[row] >> _WORD
    codes = np.ascontiguousarray(rows.T).astype("<u4")
    plain = np.ascontiguousarray(ids, "<u4")
    parts = [plain[first : first + BLOCK_IDS] for first in range(0, len(ids), BLOCK_IDS)]
    model = zlib.compress(np.stack([used, shares]).astype("<u4").tobytes(), 1)
    return [model, *(codes[lane, : filled[lane] + 2].tobytes() for lane in lanes)], [zlib.crc32(part) for part in parts]


def decode(codes: list[bytes], checksums: list[int], count: int) -> np.ndarray:
    """The ``count`` ids that ``encode`` has coded; raises ``ValueError`` if a block or the model is damaged."""
    if not count:
        return np.zeros(0, "<u4")
    blocks, rest = _columns(count)
    if len(codes) != blocks + 1 or len(checksums) != blocks:
        raise ValueError(f"{count} ids take {blocks} blocks and a model, got {len(codes)} codes")
    try:
        used, shares = np.frombuffer(zlib.decompress(codes[0]), "<u4").reshape(2, -1)
    except zlib.error as error:
        raise ValueError("the model is damaged") from error
    owner = np.repeat(np.arange(len(used)), shares)
    share_of = shares.astype(np.uint64)
    start_of = np.cumsum(share_of) - share_of
    last_slot = _U(len(owner) - 1)
    sizes = [len(code) // 4 for code in codes[1:]]
    words = np.zeros((max(sizes) + 2, blocks), np.uint64)
    for lane, code in enumerate(codes[1:]):
        words[: sizes[lane], lane] = np.frombuffer(code[: sizes[lane] * 4], "<u4")
    last_row = len(words) - 1
    words = words.reshape(-1)
    lanes = np.arange(blocks)
    value = words[lanes] << _WORD | words[blocks + lanes]
    taken = np.full(blocks, 2)
    width = np.full(blocks, _U(2**64 - 1))
    found = np.zeros((BLOCK_IDS, blocks), np.uint16)
    active = blocks
    for step in range(BLOCK_IDS if blocks > 1 else rest):
        if step == rest:
            active = blocks - 1
            value, width, taken = value[:active], width[:active], taken[:active]
        scale = width >> _WHOLE_BITS
        now = owner.take(np.minimum(value // scale, last_slot).view(np.int64))
        value = value - start_of.take(now) * scale
        width = scale * share_of.take(now)
        full = np.flatnonzero(width <= _LOW_HALF)
        value[full] = value[full] << _WORD | words[np.minimum(taken[full], last_row) * blocks + full]
        taken[full] += 1
        width[full] <<= _WORD
        found[step, :active] = now
    ids = used[np.ascontiguousarray(found.T).reshape(-1)[:count]]
    for lane, checksum in enumerate(checksums):
        if zlib.crc32(ids[lane * BLOCK_IDS : (lane + 1) * BLOCK_IDS]) != checksum:
            raise ValueError(f"block {lane} is damaged")
    return ids
