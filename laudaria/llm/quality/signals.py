"""Text quality signals, computed as row-level Spark expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from laudaria.functions.nested import let, make_struct
from laudaria.llm.support.text import matches

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_NGRAM_SIZE = 3

# The most common function words in English, German, French, Spanish and Portuguese.
STOP_WORDS = """
the of and to in is that with for it
der die und den von zu mit das nicht ist
le la les de des et un une que dans
el los las del y en por con para una
o os do da em um uma com não são
""".split()

# Each of these signals counts the matches of a regex.
_COUNT_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_non_letters": rf"[^\p{{L}}{_WHITESPACE_CHARS}\p{{M}}]",
    "n_upper": r"\p{Lu}",
    "n_letterless_words": rf"[^\p{{L}}{_WHITESPACE_CHARS}](?<![^{_WHITESPACE_CHARS}].)[^\p{{L}}{_WHITESPACE_CHARS}]*+(?![^{_WHITESPACE_CHARS}])",
    "n_symbol_runs": r"[!?#*$%&|<>]{2,}+",
    "n_sentence_ends": r"[.!?。][.!?]*+",
}


def compute_text_signals(text: Column) -> Column:
    """Return a struct of long-typed counts over the full text. Null is treated as empty.

    Words are split on ASCII whitespace. In addition to the regex counts, the struct has `n_words`,
    `word_chars` (code points in words), `n_stop_words` (distinct stop words), `n_dup_lines` (non-blank
    lines that duplicate an earlier line) and `n_repeat_words` (words in a repeated trigram).
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE_CHARS}]")
    )

    def build_signals(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_dup_lines": let(
                lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
            ),
            "n_repeat_words": F.when(
                F.size(words) > _NGRAM_SIZE, _count_repeated_words(words)
            ).otherwise(0),
            "n_stop_words": F.size(F.array_intersect(words, F.lit(STOP_WORDS))),
            **{
                name: F.regexp_count(text, F.lit(pattern))
                for name, pattern in _COUNT_PATTERNS.items()
            },
        }
        return make_struct({name: count.cast("long") for name, count in counts.items()})

    return let(matches(text, f"[^{_WHITESPACE_CHARS}]+"), build_signals)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    Sorting makes equal n-grams adjacent. All n-grams are first sorted as longs (hash in the high bits,
    position in the low bits); only the few that share a hash are re-sorted by their text to rule out collisions.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_NGRAM_SIZE)]

    def build_ngram_struct(start: Column) -> Column:
        return make_struct(
            {"window": F.concat_ws(" ", *get_ngram(start)), "start": start}
        )

    starts = F.sequence(F.lit(0), F.size(words) - _NGRAM_SIZE)
    packed_keys = F.transform(
        starts,
        lambda start: F.shiftleft(F.xxhash64(*get_ngram(start)), 32).bitwiseOR(start),
    )
    candidates = _filter_duplicates(packed_keys, lambda key: F.shiftright(key, 32))
    candidate_starts = F.transform(
        candidates, lambda key: key.bitwiseAND(0xFFFFFFFF).cast("int")
    )
    duplicates = _filter_duplicates(
        F.transform(candidate_starts, build_ngram_struct), lambda ngram: ngram["window"]
    )
    covered_positions = F.transform(
        duplicates,
        lambda ngram: F.array(
            *(ngram["start"] + offset for offset in range(_NGRAM_SIZE))
        ),
    )
    return F.size(F.array_distinct(F.flatten(covered_positions)))


def _filter_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. Items must sort primarily by that key."""

    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: (key(item) == key(F.get(sorted_items, i - 1)))
            | (key(item) == key(F.get(sorted_items, i + 1))),
        )

    return let(F.sort_array(items), keep_adjacent_duplicates)
