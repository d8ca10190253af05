"""Text quality features: counts and ratios that measure how closely a text resembles prose."""

import numpy as np

from reviewlens.llm.texts import (
    Spans,
    Texts,
    lengths_to_offsets,
    hash_ngrams,
    concat_ranges,
    mark_duplicate_hashes,
    reduce_segments,
)

SYMBOLS = "#*$%&|<>"
_REPEAT_NGRAM_SIZE = 3


def compute_base_counts(
    texts: Texts, words: Spans, word_hashes: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute word, character, symbol and repetition counts for each text.

    `word_chars` counts code points, `n_dup_lines` counts non-blank lines that duplicate an earlier
    line, and `n_repeat_words` counts words covered by a trigram that occurs more than once.
    """
    lines = _find_non_blank_lines(texts, words)
    is_duplicate_line, _ = mark_duplicate_hashes(texts.hashes(lines), lines.counts)

    ngram_hashes, ngram_counts = hash_ngrams(
        word_hashes, words.counts, _REPEAT_NGRAM_SIZE
    )
    _, is_repeated = mark_duplicate_hashes(ngram_hashes, ngram_counts)
    repeat_starts = concat_ranges(lengths_to_offsets(words.counts)[:-1], ngram_counts)[
        is_repeated
    ]
    is_covered = np.zeros(len(word_hashes), bool)
    is_covered[repeat_starts[:, None] + np.arange(_REPEAT_NGRAM_SIZE)] = True
    return {
        "n_words": words.counts,
        "word_chars": texts.count(texts.character_starts() & ~texts.blanks()),
        "n_symbols": texts.count(texts.among(SYMBOLS)),
        "n_dup_lines": reduce_segments(is_duplicate_line, lines.counts),
        "n_repeat_words": reduce_segments(is_covered, words.counts),
    }


def compute_prose_features(texts: Texts) -> dict[str, np.ndarray]:
    """Compute vocabulary-independent features for each text. All are 0 for an empty text."""
    words = texts.words()
    word_hashes = texts.hashes(words)
    lines = _find_non_blank_lines(texts, words)
    base_counts = compute_base_counts(texts, words, word_hashes)
    is_uppercase = texts.between("A", "Z")
    is_non_ascii = texts.data >= 0x80
    is_letter = is_uppercase | is_non_ascii | texts.between("a", "z")
    is_terminal_punct = texts.among(".!?")
    equals_previous_word = np.zeros(len(word_hashes) + 1, bool)
    equals_previous_word[1:-1] = word_hashes[1:] == word_hashes[:-1]
    equals_previous_word[lengths_to_offsets(words.counts)] = False

    def mean_per_byte(mask: np.ndarray) -> np.ndarray:
        return texts.count(mask) / np.maximum(texts.lengths, 1)

    def mean_per_word(values: np.ndarray) -> np.ndarray:
        return reduce_segments(values, words.counts) / np.maximum(words.counts, 1)

    line_counts = np.maximum(lines.counts, 1)
    return {
        "words": words.counts.astype(float),
        "word_length": mean_per_word(words.lengths),
        "short_words": mean_per_word(words.lengths <= 3),
        "long_words": mean_per_word(words.lengths >= 15),
        "capitalised_words": mean_per_word(is_uppercase[words.starts]),
        "words_opened_by_letter": mean_per_word(is_letter[words.starts]),
        "words_closed_by_letter": mean_per_word(is_letter[words.ends - 1]),
        "reused_words": mean_per_word(
            mark_duplicate_hashes(word_hashes, words.counts)[0]
        ),
        "doubled_words": mean_per_word(equals_previous_word[:-1]),
        "repeated_phrases": base_counts["n_repeat_words"] / np.maximum(words.counts, 1),
        "symbols": base_counts["n_symbols"] / np.maximum(texts.lengths, 1),
        "capitals": mean_per_byte(is_uppercase),
        "digits": mean_per_byte(texts.between("0", "9")),
        "letters": mean_per_byte(is_letter),
        "stops": mean_per_byte(is_terminal_punct),
        "exclamations": mean_per_byte(texts.among("!")),
        "words_per_line": words.counts / line_counts,
        "repeated_lines": base_counts["n_dup_lines"] / line_counts,
        "finished_lines": reduce_segments(
            is_terminal_punct[lines.ends - 1], lines.counts
        )
        / line_counts,
    }


def _find_non_blank_lines(texts: Texts, words: Spans) -> Spans:
    """Return the spans of lines that contain at least one word."""
    lines = texts.runs(texts.data != ord("\n"))
    start_word_idx, end_word_idx = (
        np.searchsorted(words.starts, offsets) for offsets in (lines.starts, lines.ends)
    )
    return lines.where(end_word_idx > start_word_idx)
