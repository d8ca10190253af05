"""Java regex patterns for sentence boundaries, and column expressions that split text on them.

Boundaries are zero-width matches, so the segments concatenate to the original text and their
lengths give exact offsets.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewlens.functions.text import ASCII_WHITE_SPACE, trim_white_space

# Matches after every period, question mark or exclamation mark followed by whitespace.
PUNCTUATION_BOUNDARY = r"(?=\s)(?<=[.!?])"
_SPACE_AFTER_TERMINATOR = r"\s(?<=[.!?]\s)\s*+"
# Matches one sentence: up to the first terminator that ends a word, or else to the last word.
_SENTENCE = r"(?=\S)(?:(?>[^.!?]*)(?:[.!?](?=\S)[^.!?]*)*+[.!?]|(?s:.*\S))"

# English abbreviations that precede another word and so never end a sentence.
_PREFIX_ABBREVIATIONS = (
    r"approx|ca|cf|dr|e\.g|esp|i\.e|incl|mr|mrs|ms|mt|prof|rev|st|vs"
)
# Treated as abbreviations only before a number, and as ordinary words otherwise.
_NUMBERING_ABBREVIATIONS = r"ch|ed|fig|no|nos|op|p|pp|pt|ver|vol"
# Abbreviations that end a sentence only when followed by an uppercase letter.
_SUFFIX_ABBREVIATIONS = (
    r"a\.m|al|co|corp|dept|etc|ft|hr|hrs|inc|jr|lb|lbs|ltd|min|oz|p\.m|ph\.d|sec|sr|u\.k|u\.s"
    r"|jan|feb|apr|aug|sep|sept|oct|nov|dec"
)

_WORD_START = r"(?<![\p{L}\p{N}'’])"
_CLOSING_PUNCTUATION = r"[\"'”’)\]]"

_BOUNDARY_EXCEPTIONS = (
    rf"(?<={_WORD_START}(?i:{_PREFIX_ABBREVIATIONS})\.)",
    rf"(?<={_WORD_START}(?i:{_NUMBERING_ABBREVIATIONS})\.)\s++\d",
    rf"(?<={_WORD_START}(?i:{_SUFFIX_ABBREVIATIONS})\.)\s++\P{{Lu}}",
    # An initial, as in "J. S. Bach".
    rf"(?<={_WORD_START}[\p{{Lu}}&&[^I]]\.)",
    # A numbered list marker.
    r"(?<=(?:\A|\n|[:;.!?]\s)\s{0,4}\d{1,2}\.)",
    # An ellipsis, quotation or parenthetical after which the sentence continues.
    rf"(?<=\.\.|\. \.|…|{_CLOSING_PUNCTUATION})\s++\p{{Ll}}",
    r"(?<=\.) \.",
    # A terminator inside quotes or parentheses that close on the same line.
    r'[^"\n]{0,300}+(?<=\S)"(?![\p{L}\p{N}])(?<="[^"]{1,300}")',
    r"(?=[^”]{0,300}+”)[^“”\n]*+”(?<=“[^“”]{1,300}”)",
    r"[^()\n]{0,300}+\)(?<=(?<![:;-])\([^()]{1,300}\))",
)

_BOUNDARY_RULES = "|".join(
    (
        rf"(?=\s)(?<=[.!?…]{_CLOSING_PUNCTUATION}{{0,3}})(?!{'|'.join(_BOUNDARY_EXCEPTIONS)})",
        # A blank line, or a line that starts a list item.
        r"(?=\n[ \t\r]*+(?:\n|[-*•]\s|\d{1,2}[.)]\s))",
        # A missing space, as in "Loved it.Would buy again".
        r"(?=\p{Lu}\p{Ll})(?<=\p{Ll}\p{Ll}[.!?])",
        # CJK terminators, which are not followed by a space.
        r"(?<=[。！？])(?![。！？」』])",
    )
)

# Natural sentence boundaries. The first group is only a prefilter to skip most mid-sentence positions.
RULE_BASED_BOUNDARY = rf"(?:(?<![\w ])|(?=\n))(?:{_BOUNDARY_RULES})"

_SEGMENTS_PER_BLOCK = 128


def sentence_list(text: Column) -> Column:
    """Split the text on `PUNCTUATION_BOUNDARY` into trimmed, non-blank sentences, in order."""
    return F.regexp_extract_all(text, F.lit(_SENTENCE), 0)


def first_sentence(text: Column) -> Column:
    """Return the first element of `sentence_list` as an array, which is empty for blank text."""
    return F.array_remove(
        F.slice(F.split(trim_white_space(text), _SPACE_AFTER_TERMINATOR, 2), 1, 1), ""
    )


def split_into_segments(text: Column, boundary: str) -> Column:
    """Split the text on `boundary`. Blank segments merge into the next, or are dropped if last."""
    # This compiles the pattern only once, whereas split would spend more time recompiling it than
    # matching the text.
    return F.regexp_extract_all(text, F.lit(rf"\G\s*+(?s:.+?)(?:(?:{boundary})|\z)"), 0)


def with_end_offsets(segments: Column) -> Column:
    """Zip each segment (`piece`) with the cumulative length up to and including it (`end`)."""
    return F.arrays_zip(
        segments.alias("piece"), _cumulative_lengths(segments).alias("end")
    )


def extract_sentence_with_offsets(segment: Column, segment_end: Column) -> list[Column]:
    """Return the `begin_offset`, `end_offset` and `sentence` columns for a non-blank segment.

    The offsets are zero-based, inclusive and measured in code points.
    """
    sentence = trim_white_space(segment)
    begin = segment_end - F.length(F.ltrim(segment, F.lit(ASCII_WHITE_SPACE)))
    end = begin + F.length(sentence) - 1
    return [
        begin.alias("begin_offset"),
        end.alias("end_offset"),
        sentence.alias("sentence"),
    ]


def _cumulative_lengths(segments: Column) -> Column:
    """Compute cumulative segment lengths, in blocks because each append copies the array."""

    def add_segment(acc: Column, segment: Column) -> Column:
        return F.array_append(acc, F.element_at(acc, -1) + F.length(segment))

    def add_block(blocks: Column, start: Column) -> Column:
        prev_total = F.slice(F.element_at(blocks, -1), -1, 1)
        sums = F.aggregate(
            F.slice(segments, start, _SEGMENTS_PER_BLOCK), prev_total, add_segment
        )
        return F.array_append(blocks, F.slice(sums, 2, _SEGMENTS_PER_BLOCK))

    count = F.array_size(segments)
    starts = F.sequence(
        F.lit(1), F.greatest(count, F.lit(1)), F.lit(_SEGMENTS_PER_BLOCK)
    )
    return F.slice(
        F.flatten(F.aggregate(starts, F.array(F.array(F.lit(0))), add_block)), 2, count
    )
