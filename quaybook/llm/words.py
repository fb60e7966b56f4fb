"""Vectorized tokenization and 64-bit token hashing for batches of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quaybook.llm.batches import (
    decode_texts,
    sizes_to_offsets,
    flatten_texts,
    positions_within_runs,
    run_start_mask,
)

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# UTF-8 lead byte and byte length of the characters U+0080-00BF and U+2000-2FFF: spaces, punctuation and symbols.
_MULTIBYTE_SEPARATORS = {0xC2: 2, 0xE2: 3}

# Code point ranges (all three bytes in UTF-8) of scripts written without spaces, keyed by character n-gram size:
# 4 for Thai, Lao, Tibetan, Myanmar and Khmer; 2 for kana and ideographs. Key 0 holds their punctuation.
_UNSPACED_SCRIPT_RANGES = {
    4: [(0x0E00, 0x109F), (0x1780, 0x17FF)],
    2: [(0x3040, 0x30FF), (0x3400, 0x9FFF), (0xF900, 0xFAFF)],
    0: [
        (0x3000, 0x303F),
        (0xFE30, 0xFE6F),
        (0xFF00, 0xFF0F),
        (0xFF1A, 0xFF20),
        (0xFF3B, 0xFF40),
        (0xFF5B, 0xFF65),
    ],
}


class TokenBatch(NamedTuple):
    """Tokens for a batch of texts. The tokens of text ``i`` are the slice ``bounds[i]:bounds[i + 1]``."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def tokenize_whitespace(texts: pa.Array) -> TokenBatch:
    """Split texts on ASCII whitespace, lowercasing only A-Z."""
    content, offsets = flatten_texts(pc.ascii_lower(texts))
    return _tokens_from_mask(
        content, offsets, (content != 0x20) & ((content < 0x09) | (content > 0x0D))
    )


def terms(texts: pa.Array) -> TokenBatch:
    """Tokenize texts into lowercased runs of letters and digits in any script."""
    content, offsets = flatten_texts(_to_lowercase(texts))
    return _tokens_from_mask(content, offsets, _is_alphanumeric(content))


def tokenize_with_char_ngrams(texts: pa.Array) -> TokenBatch:
    """Tokenize like ``terms``, but split runs in unspaced scripts into character n-grams. Shorter runs stay whole."""
    content, offsets = flatten_texts(_to_lowercase(texts))
    token_mask, (char_starts, ngram_sizes) = _is_alphanumeric(
        content
    ), _find_unspaced_characters(content)
    token_mask[char_starts[:, None] + np.arange(3)] = False
    tokens = _tokens_from_mask(content, offsets, token_mask)
    char_starts = char_starts[ngram_sizes > 0]
    ngram_sizes = ngram_sizes[ngram_sizes > 0]
    if not len(char_starts):
        return tokens
    is_run_start = (
        (np.diff(char_starts, prepend=-4) != 3)
        | run_start_mask(ngram_sizes)
        | np.isin(char_starts, offsets)
    )
    run_lengths = np.diff(np.flatnonzero(is_run_start), append=len(char_starts))
    remaining_chars = np.repeat(run_lengths, run_lengths) - positions_within_runs(
        run_lengths
    )
    is_ngram_start = is_run_start | (remaining_chars >= ngram_sizes)
    starts = np.sort(np.concatenate([tokens.starts, char_starts[is_ngram_start]]))
    ends = np.sort(
        np.concatenate(
            [
                tokens.ends,
                (char_starts + 3 * np.minimum(remaining_chars, ngram_sizes))[
                    is_ngram_start
                ],
            ]
        )
    )
    return TokenBatch(
        _hash_tokens(content, starts, ends - starts),
        np.searchsorted(starts, offsets),
        starts,
        ends,
    )


def tokenize_with_offsets(text: str) -> TokenBatch:
    """Tokenize a single text like ``terms``, with start and end offsets in code points rather than bytes."""
    content, offsets = flatten_texts(_to_lowercase(pa.array([text])))
    tokens = _tokens_from_mask(content, offsets, _is_alphanumeric(content))
    code_point_offsets = sizes_to_offsets((content & 0xC0) != 0x80)
    return tokens._replace(
        starts=code_point_offsets[tokens.starts], ends=code_point_offsets[tokens.ends]
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mix of unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def _to_lowercase(texts: pa.Array) -> pa.Array:
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        texts = pa.array(decode_texts(texts))
    return pc.utf8_lower(texts.cast(pa.large_string()))


def _is_alphanumeric(content: np.ndarray) -> np.ndarray:
    mask = (
        (content - np.uint8(ord("a")) < 26)
        | (content - np.uint8(ord("0")) < 10)
        | (content >= 0x80)
    )
    for lead_byte, byte_length in _MULTIBYTE_SEPARATORS.items():
        mask[np.flatnonzero(content == lead_byte)[:, None] + np.arange(byte_length)] = (
            False
        )
    return mask


def _find_unspaced_characters(content: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte offset and n-gram size of each character in ``_UNSPACED_SCRIPT_RANGES``."""
    starts = np.flatnonzero((content & 0xF0) == 0xE0)
    code_points = (content[starts[:, None] + np.arange(3)] & [0x0F, 0x3F, 0x3F]) @ [
        1 << 12,
        1 << 6,
        1,
    ]
    ngram_sizes = np.full(len(starts), -1)
    for ngram_size, ranges in _UNSPACED_SCRIPT_RANGES.items():
        for first, last in ranges:
            ngram_sizes[(code_points >= first) & (code_points <= last)] = ngram_size
    return starts[ngram_sizes >= 0], ngram_sizes[ngram_sizes >= 0]


def _tokens_from_mask(
    content: np.ndarray, offsets: np.ndarray, token_mask: np.ndarray
) -> TokenBatch:
    continues_token = np.zeros(len(content) + 1, bool)
    continues_token[1:-1] = token_mask[1:] & token_mask[:-1]
    continues_token[offsets] = False
    starts = np.flatnonzero(token_mask > continues_token[:-1])
    ends = np.flatnonzero(token_mask > continues_token[1:]) + 1
    return TokenBatch(
        _hash_tokens(content, starts, ends - starts),
        np.searchsorted(starts, offsets),
        starts,
        ends,
    )


def _hash_tokens(
    content: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each token by mixing each of its 8-byte chunks with the remaining length and summing the results."""
    padded = np.concatenate([content, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(content), "<u8", padded, strides=(1,))

    def hash_chunks(offsets: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        return mix64(
            (uint64_view[offsets] & _LOW_BYTE_MASKS.take(remaining_bytes, mode="clip"))
            + remaining_bytes.view(np.uint64) * _GOLDEN_GAMMA
        )

    hashes = hash_chunks(starts, lengths)
    long_token_idx = np.flatnonzero(lengths > 8)
    extra_chunk_counts = (lengths[long_token_idx] - 1) // 8
    token_idx = np.repeat(long_token_idx, extra_chunk_counts)
    chunk_offsets = 8 * (positions_within_runs(extra_chunk_counts) + 1)
    np.add.at(
        hashes,
        token_idx,
        hash_chunks(
            starts[token_idx] + chunk_offsets, lengths[token_idx] - chunk_offsets
        ),
    )
    return hashes
