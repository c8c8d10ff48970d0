"""A canonical, length-limited Huffman code for token ids."""

import numpy as np

from ridelens.llm.arrays import sizes_to_offsets, concat_ranges

# The decoding table has one entry per bit pattern of the maximum code length, read from a 32-bit window.
MAX_CODE_BITS = 24


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most `max_bits` for the token counts, using package-merge."""
    if not 1 <= max_bits <= MAX_CODE_BITS or len(counts) > 1 << max_bits:
        raise ValueError(
            f"{len(counts)} tokens cannot be coded in {max_bits} bits; the limit is {MAX_CODE_BITS}"
        )
    if len(counts) < 2:
        return np.ones(len(counts), np.int64)
    order = np.argsort(counts, kind="stable")
    weights, leaf_masks = np.empty(0, np.int64), []
    for _ in range(max_bits):
        weights = np.concatenate([counts[order], weights[:-1:2] + weights[1::2]])
        merge_order = np.argsort(weights, kind="stable")
        leaf_masks.append(merge_order < len(counts))
        weights = weights[merge_order]
    lengths = np.zeros(len(counts), np.int64)
    num_selected = 2 * len(counts) - 2
    for is_leaf in reversed(leaf_masks):
        num_leaves = int(is_leaf[:num_selected].sum())
        lengths[order[:num_leaves]] += 1
        num_selected = 2 * (num_selected - num_leaves)
    return lengths


class HuffmanCode:
    """A canonical Huffman code. Codes are assigned in (length, token) order, so the lengths fully determine them.

    Bits are written most significant first. Each sequence is byte-aligned and split into blocks of
    `block_tokens` tokens. A checkpoint stores each block's bit offset, so blocks can be decoded independently.
    """

    def __init__(self, tokens: np.ndarray, lengths: np.ndarray, block_tokens: int):
        order = np.lexsort((tokens, lengths))
        tokens = tokens[order]
        lengths = lengths[order].astype(np.int64)
        self._block_tokens = block_tokens
        self._bits = int(lengths.max(initial=1))
        entries_per_code = 1 << self._bits - lengths
        self._lengths = np.zeros(tokens.max(initial=0) + 1, np.uint8)
        self._lengths[tokens] = lengths
        self._codes = np.zeros(len(self._lengths), np.uint64)
        self._codes[tokens] = (
            sizes_to_offsets(entries_per_code)[:-1].astype(np.uint64) << 64 - self._bits
        )
        # Map each bit pattern to the token whose code is its prefix, with the code length in the low five bits.
        self._table = np.repeat(
            (tokens.astype(np.int64) << 5 | lengths).astype(np.uint32), entries_per_code
        )

    def blocks_in(self, sizes: np.ndarray) -> np.ndarray:
        """Return the number of blocks in each sequence, given its size in tokens."""
        return -(-sizes // self._block_tokens)

    def encode(
        self, token_ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode sequences of token ids and return the encoded bytes, byte offsets and block checkpoints."""
        token_ids = token_ids.astype(np.intp)
        sizes = np.diff(offsets)
        bit_offsets = sizes_to_offsets(self._lengths[token_ids])
        byte_offsets = sizes_to_offsets(np.diff(bit_offsets[offsets]) + 7 >> 3)
        sequence_starts = np.repeat(offsets[:-1], self.blocks_in(sizes))
        checkpoints = (
            bit_offsets[
                sequence_starts
                + concat_ranges(0, self.blocks_in(sizes)) * self._block_tokens
            ]
            - bit_offsets[sequence_starts]
        )
        bit_positions = bit_offsets[:-1] + np.repeat(
            8 * byte_offsets[:-1] - bit_offsets[offsets[:-1]], sizes
        )
        # Pack each code into a 64-bit window starting at its 32-bit word; the low half overflows into the next word.
        windows = np.zeros(byte_offsets[-1] // 4 + 1, np.uint64)
        np.add.at(
            windows,
            bit_positions >> 5,
            self._codes[token_ids] >> (bit_positions & 31).view(np.uint64),
        )
        words = (windows >> 32).astype(np.uint32)
        words[1:] |= windows[:-1].astype(np.uint32)
        return words.astype(">u4").view(np.uint8), byte_offsets, checkpoints

    def decode(
        self,
        data: np.ndarray,
        byte_offsets: np.ndarray,
        checkpoints: np.ndarray,
        sizes: np.ndarray,
    ) -> np.ndarray:
        """Decode sequences of `sizes` tokens to ids. Blocks are decoded in lockstep, with one table lookup per token."""
        block_counts = self.blocks_in(sizes)
        block_tokens = self._block_tokens
        padded = np.concatenate([data, np.zeros(4, np.uint8)])
        windows = np.ndarray(len(data) + 1, ">u4", padded, strides=(1,)).astype(
            np.uint32
        )
        bit_positions = 8 * np.repeat(byte_offsets[:-1], block_counts) + checkpoints
        block_sizes = np.minimum(
            np.repeat(sizes, block_counts)
            - concat_ranges(0, block_counts) * block_tokens,
            block_tokens,
        )
        entries = np.empty((block_sizes.max(initial=0), len(bit_positions)), np.uint32)
        # Partial blocks are read past their end; the extra entries are masked out below.
        for row in entries:
            window = windows.take(bit_positions >> 3, mode="clip") << (
                bit_positions & 7
            ).astype(np.uint32)
            self._table.take(window >> 32 - self._bits, mode="clip", out=row)
            bit_positions += row & 31
        return entries.T[np.arange(len(entries)) < block_sizes[:, None]] >> 5
