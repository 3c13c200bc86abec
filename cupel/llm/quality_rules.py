"""Line-first cleaning: judge each line, remove those that fail, reject what loses too much.

Everything is a built-in expression over one row, so there is no Python and no shuffle.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.llm.documents import let, unique_column_name, text_or_empty

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_SENTENCE_END_PATTERN = r"""[.!?…؟।]["'”’»)\]]{0,3}(\s|$)|[。！？]"""
_MENU_SEPARATOR_PATTERN = r"[|>›•·]"

# What links and buttons say, and what the notices around a page's content contain.
_MENU_LABELS = (
    "home",
    "menu",
    "search",
    "log in",
    "sign in",
    "sign up",
    "contact us",
    "about us",
    "read more",
    "next page",
    "previous page",
    "back to top",
    "skip to content",
    "click here",
)
_BOILERPLATE_PATTERNS = (
    "all rights reserved",
    "©",
    "licensed under",
    r"released under the .{1,40} licen[sc]e",
    "privacy policy",
    "cookie policy",
    "uses? cookies",
    "terms of (use|service)",
    "enable javascript",
    "subscribe to our newsletter",
    "lorem ipsum",
)

_NGRAM_SIZE = 5


@dataclass(frozen=True)
class QualityRules:
    """The limits for lines and for whole documents."""

    max_symbol_percent: int = 10
    max_menu_item_chars: int = 30
    max_notice_chars: int = 200
    max_lost_percent: int = 50
    min_words: int = 10
    max_repeat_percent: int = 20

    def fault(self, line: Column) -> Column:
        """The first rule that a line fails, or null. A line without words fails none.

        navigation: the label of a link, or short items between separators such as | and >.
        boilerplate: a short line with a legal or cookie notice.
        punctuation: no end of a sentence anywhere in the line, or too many symbols.
        """

        def judge(chars: Column) -> Column:
            def is_menu(separators: Column) -> Column:
                return (separators >= 2) & (
                    chars <= (separators + 1) * self.max_menu_item_chars
                )

            is_label = line.rlike(
                rf"(?i)^\W{{0,8}}({'|'.join(_MENU_LABELS)})\W{{0,8}}$"
            )
            is_notice = (chars <= self.max_notice_chars) & line.rlike(
                f"(?i){'|'.join(_BOILERPLATE_PATTERNS)}"
            )
            is_garbled = (
                100 * _count_matches(line, _SYMBOL_PATTERN)
                > self.max_symbol_percent * chars
            )
            return (
                F.when(~line.rlike(_WORD_PATTERN), None)
                .when(
                    is_label
                    | let(_count_matches(line, _MENU_SEPARATOR_PATTERN), is_menu),
                    "navigation",
                )
                .when(is_notice, "boilerplate")
                .when(~line.rlike(_SENTENCE_END_PATTERN) | is_garbled, "punctuation")
            )

        return let(F.length(line).cast("long"), judge)


def clean_lines(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """The documents with their failing lines removed from `text`, and with a verdict each.

    It sets these columns, all measured on the text as it came, with words parted by ASCII white
    space:

    - `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (lines with a word that equal an earlier
      one) and `n_repeat_words` (words in any run of five that occurs twice);
    - `base_failed`: too few words, or too many of them repeated;
    - `removed_lines`, each with its `line_no` from 1, `fault` and `chars`, and their `lost_chars`;
    - `kept`: neither `base_failed` nor too large a share of the characters lost.

    Other columns pass through, and any with these names are replaced. A null text becomes empty and
    is not kept. Each row is judged alone, so ids may be null or repeated.
    """
    text = text_or_empty()
    report = unique_column_name(documents, "report")
    words = let(F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0), _word_metrics)
    lines = let(F.split(text, "\n"), lambda each: _line_metrics(each, rules))
    # Behind a generator the report is computed once, even when a filter on it follows.
    once = F.explode(F.array(F.struct(words.alias("words"), lines.alias("lines"))))
    words = F.col(report)["words"]
    lines = F.col(report)["lines"]

    is_repetitive = 100 * words["repeated"] > rules.max_repeat_percent * words["count"]
    base_failed = (words["count"] < rules.min_words) | is_repetitive
    lost = F.aggregate(
        lines["removed"]["chars"], F.lit(0).cast("long"), lambda a, b: a + b
    )
    is_gutted = 100 * lost > rules.max_lost_percent * F.length(text).cast("long")
    columns = {
        "text": lines["text"],
        "n_words": words["count"],
        "word_chars": words["chars"],
        "n_symbols": _count_matches(text, _SYMBOL_PATTERN),
        "n_dup_lines": lines["duplicates"],
        "n_repeat_words": words["repeated"],
        "base_failed": base_failed,
        "removed_lines": lines["removed"],
        "lost_chars": lost,
        "kept": ~base_failed & ~is_gutted,
    }
    return documents.withColumn(report, once).withColumns(columns).drop(report)


def _count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def _line_metrics(lines: Column, rules: QualityRules) -> Column:
    def describe(faults: Column) -> Column:
        def removal(place: Column) -> Column:
            return F.struct(
                (place + 1).alias("line_no"),
                faults[place].alias("fault"),
                F.length(lines[place]).alias("chars"),
            )

        failing = F.filter(
            _array_indices(lines), lambda place: faults[place].isNotNull()
        )
        passing = F.filter(lines, lambda _, place: faults[place].isNull())
        worded = F.filter(lines, lambda line: line.rlike(_WORD_PATTERN))
        return F.struct(
            F.array_join(passing, "\n").alias("text"),
            F.transform(failing, removal).alias("removed"),
            let(worded, _count_duplicates).cast("long").alias("duplicates"),
        )

    return let(F.transform(lines, rules.fault), describe)


def _word_metrics(words: Column) -> Column:
    repeated = F.when(
        F.size(words) > _NGRAM_SIZE, _count_repeated_words(words)
    ).otherwise(0)
    return F.struct(
        F.size(words).cast("long").alias("count"),
        F.length(F.array_join(words, "")).cast("long").alias("chars"),
        repeated.cast("long").alias("repeated"),
    )


def _count_repeated_words(words: Column) -> Column:
    """How many words lie in a window that occurs twice. Hashes find suspects; the words decide."""

    def window(start: Column) -> list[Column]:
        return [words[start + step] for step in range(_NGRAM_SIZE)]

    def spelled_out(tagged: Column) -> Column:
        start = tagged.bitwiseAND(2**32 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *window(start)).alias("words"), start.alias("start")
        )

    def count(hashes: Column) -> Column:
        tagged = F.transform(
            hashes, lambda value, start: F.shiftleft(value, 32) + start
        )
        suspects = _find_duplicates(tagged, lambda each: F.shiftright(each, 32))
        repeats = _find_duplicates(
            F.transform(suspects, spelled_out), lambda each: each["words"]
        )
        covered = let(F.sort_array(repeats["start"]), _count_covered_words)
        return F.when(_count_duplicates(hashes) > 0, covered).otherwise(0)

    starts = F.sequence(F.lit(0), F.size(words) - _NGRAM_SIZE)
    return let(F.transform(starts, lambda start: F.xxhash64(*window(start))), count)


def _find_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """The items that share their key with another. Sorting must bring equal keys together."""

    def among(ordered: Column) -> Column:
        def has_twin(item: Column, place: Column) -> Column:
            before = F.get(ordered, place - 1)
            after = F.get(ordered, place + 1)
            return (key(item) == key(before)) | (key(item) == key(after))

        return F.filter(ordered, has_twin)

    return let(F.sort_array(items), among)


def _count_covered_words(starts: Column) -> Column:
    """The number of words in windows with these ascending starts. `least` skips a null."""
    fresh = F.transform(
        starts,
        lambda start, place: F.least(
            start - F.get(starts, place - 1), F.lit(_NGRAM_SIZE)
        ),
    )
    return F.aggregate(fresh, F.lit(0), lambda total, each: total + each)


def _array_indices(items: Column) -> Column:
    return F.sequence(F.lit(0), F.size(items) - 1)


def _count_duplicates(items: Column) -> Column:
    return F.size(items) - F.size(F.array_distinct(items))
