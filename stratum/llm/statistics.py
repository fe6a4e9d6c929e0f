"""Counts and shares that describe the form of whole texts, for an Arrow batch at a time."""

from __future__ import annotations

import numpy as np

from .words import group_bounds, mix, run_spans, span_hashes, window_hashes, word_spans

SYMBOLS = b"#*$%&|<>"

# Shares are of the text's words or characters; all are 0 for a text without words.
FEATURES = ("log_words", "mean_word_chars", "upper_share", "digit_share", "symbol_share", "exclamation_share",
            "bar_share", "distinct_word_share", "same_as_previous_share", "repeat_word_share", "duplicate_line_share",
            "words_per_line", "non_ascii_share")


def text_counts(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Per text: words, characters in words, symbols, repeated lines and words in repeated windows.

    ``n_dup_lines`` counts lines with a word that equal an earlier line of the
    text; ``n_repeat_words`` the words inside three-word windows that occur at
    least twice in the text.
    """
    texts = len(offsets) - 1

    def per_text(marks: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])[offsets])

    starts, ends, owner = word_spans(data, offsets)
    hashes = span_hashes(data, starts, ends)
    word_chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80, dtype=np.int64)])
    out = {"n_words": np.bincount(owner, minlength=texts),
           "word_chars": np.bincount(owner, word_chars[ends] - word_chars[starts], texts).astype(np.int64),
           "n_symbols": per_text(np.isin(data, np.frombuffer(SYMBOLS, dtype=np.uint8)))}

    line_starts, line_ends, line_owner = run_spans(data != 10, offsets)
    with_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends, line_owner = line_starts[with_word], line_ends[with_word], line_owner[with_word]
    keys = mix(span_hashes(data, line_starts, line_ends) + line_owner.astype(np.uint64))
    _, first = np.unique(keys, return_index=True)
    out["n_lines"] = np.bincount(line_owner, minlength=texts)
    out["n_dup_lines"] = out["n_lines"] - np.bincount(line_owner[first], minlength=texts)

    windows = np.flatnonzero(owner[2:] == owner[:-2])
    keys = mix(window_hashes(hashes, 3)[windows] + owner[windows].astype(np.uint64))
    order = np.argsort(keys)
    bounds = group_bounds(keys[order])
    repeated = windows[order[np.repeat(np.diff(bounds) > 1, np.diff(bounds))]]
    covered = np.zeros(len(owner), dtype=bool)
    for i in range(3):
        covered[repeated + i] = True
    out["n_repeat_words"] = np.bincount(owner[covered], minlength=texts)

    same = np.flatnonzero((hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1]))
    out["n_same_as_previous"] = np.bincount(owner[same], minlength=texts)
    packed = np.unique((owner.astype(np.uint64) << np.uint64(36)) | (hashes >> np.uint64(28)))
    out["n_distinct_words"] = np.bincount((packed >> np.uint64(36)).astype(np.int64), minlength=texts)
    out["n_upper"] = per_text((data >= 65) & (data <= 90))
    out["n_digits"] = per_text((data >= 48) & (data <= 57))
    out["n_exclamations"] = per_text(data == 33)
    out["n_bars"] = per_text(data == 124)
    out["n_non_ascii"] = per_text(data >= 192)
    return out


def features(counts: dict[str, np.ndarray]) -> np.ndarray:
    """One row per text with the columns of ``FEATURES``."""
    words = np.maximum(counts["n_words"], 1)
    chars = np.maximum(counts["word_chars"], 1)
    lines = np.maximum(counts["n_lines"], 1)
    return np.column_stack([
        np.log1p(counts["n_words"]), counts["word_chars"] / words, counts["n_upper"] / chars,
        counts["n_digits"] / chars, counts["n_symbols"] / words, counts["n_exclamations"] / words,
        counts["n_bars"] / words, counts["n_distinct_words"] / words, counts["n_same_as_previous"] / words,
        counts["n_repeat_words"] / words, counts["n_dup_lines"] / lines, np.log1p(counts["n_words"] / lines),
        counts["n_non_ascii"] / chars]).astype(np.float64)
