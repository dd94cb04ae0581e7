"""Counts over a whole text, as built-in expressions that work within a row and so need no shuffle."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]"

# Each class of characters takes what those before it have left. White space comes first, and all else last.
CHARACTER_CLASSES = {
    "plain_lower": "[a-z]",
    "other_lower": r"\p{Ll}",
    "upper": r"\p{Lu}",
    "uncased": r"[\p{L}\p{M}]",
    "digit": r"\p{N}",
    "symbol": "[#*$%&|<>]",
    "punctuation": r"\p{P}",
}
CLASS_NAMES = ["space", *CHARACTER_CLASSES, "other"]


def evaluate_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """Compute a value once. Named inside a lambda, it would be computed again for every element."""
    return F.transform(F.array(value), lambda bound: use(bound))[0]


def split_words(text: Column) -> Column:
    """The runs of characters between ASCII white space."""
    return F.array_remove(F.split(text, WHITE_SPACE), "")


def character_counts(text: Column, words: Column) -> Column:
    """The number of code points in each of ``CLASS_NAMES``."""

    def lengths(rest: Column, patterns: list[str]) -> Column:
        if not patterns:
            return F.array(F.length(rest), F.lit(0))
        shorter = F.regexp_replace(rest, f"{patterns[0]}+", "")
        return F.array_prepend(
            evaluate_once(shorter, lambda left: lengths(left, patterns[1:])),
            F.length(rest),
        )

    remaining = evaluate_once(
        F.array_join(words, ""),
        lambda solid: lengths(solid, list(CHARACTER_CLASSES.values())),
    )
    return evaluate_once(
        F.array_prepend(remaining, F.length(text)),
        lambda left: F.array(
            *(left[index] - left[index + 1] for index in range(len(CLASS_NAMES)))
        ),
    )


def count_repeated_lines(text: Column) -> Column:
    """The lines that have a word and equal an earlier line."""
    filled = F.filter(
        F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\x0b\x0c\r")) != ""
    )
    return evaluate_once(
        filled, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    )


def _filter_duplicated_keys(items: Column, key: Callable[[Column], Column]) -> Column:
    """The items whose key another item has too. Sorting the items must bring equal keys together."""

    def keep(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda own, at: key(own).isin(
                [key(F.get(ordered, at + step)) for step in (-1, 1)]
            ),
        )

    return evaluate_once(F.sort_array(items), keep)


def count_repeated_words(words: Column, width: int = 3) -> Column:
    """The words that lie in a window of ``width`` words which the text has twice or more.

    Windows are sorted as integers, a hash above a position. Only those with equal hashes are compared by their words.
    """

    def window(start: Column) -> list[Column]:
        return [words[start + step] for step in range(width)]

    starts = F.slice(words, 1, F.greatest(F.size(words) - (width - 1), F.lit(0)))
    hashed = F.transform(
        starts,
        lambda _, start: F.shiftleft(F.xxhash64(*window(start)), 32).bitwiseOR(start),
    )
    suspects = F.transform(
        _filter_duplicated_keys(hashed, lambda own: F.shiftright(own, 32)),
        lambda own: own.bitwiseAND(2**32 - 1).cast("int"),
    )
    spelt = F.transform(
        suspects,
        lambda at: F.struct(
            F.concat_ws(" ", *window(at)).alias("words"), at.alias("start")
        ),
    )
    repeated = _filter_duplicated_keys(spelt, lambda own: own["words"])
    places = F.transform(
        repeated, lambda own: F.array(*(own["start"] + step for step in range(width)))
    )
    return F.size(F.array_distinct(F.flatten(places)))
