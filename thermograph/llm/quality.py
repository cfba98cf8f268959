"""Quality rules for documents: plain counts, then divergence from language references.

A reference states how often the characters of a language's prose fall into
a few classes, and how often its most common words occur.  A document is
compared with the language whose common words it uses most, by the
Jensen-Shannon distance: 0 for equal histograms, 1 for disjoint ones.  Texts
that are too short for a histogram to mean anything are guarded from this rule.

Everything is built-in column functions on one row at a time: no shuffle, and
the same work per document at any size.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Shares of characters in running prose: lower-case letters, other letters and
# digits, white space, sentence punctuation, everything else.
PROSE_CLASSES = (0.78, 0.04, 0.15, 0.03, 0.0)


@dataclass(frozen=True)
class Reference:
    """Occurrences of a language's most common words in a thousand words of prose."""

    language: str
    words: dict[str, int]


REFERENCES = (
    Reference("en", {"the": 60, "of": 32, "and": 28, "to": 26, "a": 22, "in": 21, "is": 11, "that": 11, "it": 9, "for": 9,
                     "was": 9, "on": 7, "as": 7, "with": 7, "be": 6, "by": 6, "this": 5, "from": 4, "are": 5, "or": 4}),
    Reference("fr", {"de": 48, "la": 28, "le": 23, "et": 22, "les": 19, "des": 17, "en": 14, "un": 11, "du": 11, "une": 10,
                     "que": 10, "est": 9, "pour": 8, "qui": 8, "dans": 8, "par": 6, "sur": 5, "au": 6, "pas": 5, "plus": 4}),
    Reference("de", {"der": 33, "die": 32, "und": 28, "in": 17, "den": 12, "von": 10, "zu": 10, "das": 11, "mit": 9, "sich": 8,
                     "des": 8, "auf": 7, "ist": 8, "im": 7, "dem": 7, "nicht": 7, "ein": 7, "eine": 7, "als": 6, "auch": 5}),
    Reference("es", {"de": 60, "la": 36, "que": 28, "el": 27, "en": 25, "y": 24, "a": 19, "los": 16, "se": 12, "del": 11,
                     "las": 10, "un": 10, "por": 9, "con": 8, "no": 8, "una": 8, "su": 7, "para": 6, "es": 7, "lo": 5}),
)


@dataclass(frozen=True)
class Limits:
    """Production thresholds of the rules."""

    min_words: int = 50
    max_repeat_percent: int = 50  # words in repeated three-word windows
    guard_words: int = 100  # shorter texts are not compared with the references
    max_class_distance: float = 0.17
    max_word_distance: float = 0.4
    min_common_percent: int = 8  # texts with fewer of a language's common words are in none that has a reference


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")


def _repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window which the text holds at least twice."""
    none = F.lit(0).cast("long")

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda p, i: F.least(F.coalesce(F.get(at, i + 1) - p, F.lit(3)), F.lit(3)))
        return F.aggregate(steps, none, lambda a, b: a + b)

    def found_by_list(hashes: Column, twice: Column) -> Column:
        return F.array_compact(F.transform(hashes, lambda h, i: F.when(F.array_contains(twice, h), i)))

    def same(a: Column, b: Column) -> Column:
        return F.coalesce(a["h"] == b["h"], F.lit(False))

    def found_by_sorting(pairs: Column) -> Column:
        repeated = F.filter(pairs, lambda p, i: same(p, F.get(pairs, i - 1)) | same(p, F.get(pairs, i + 1)))
        return F.sort_array(F.transform(repeated, lambda p: p["i"]))

    def places(hashes: Column, twice: Column) -> Column:
        """Where the repeated windows start; a long list of them is slower to search than to sort."""
        pairs = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        return (F.when(F.size(twice) <= 32, found_by_list(hashes, twice))
                .otherwise(_let(F.sort_array(pairs), found_by_sorting)))

    def repeated_hashes(ordered: Column) -> Column:
        return F.array_distinct(F.filter(ordered, lambda h, i: F.coalesce(h == F.get(ordered, i + 1), F.lit(False))))

    def windows(hashes: Column) -> Column:
        twice = _let(F.sort_array(hashes), repeated_hashes)
        return (F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), none)
                .otherwise(_let(_let(twice, lambda t: places(hashes, t)), covered)))

    hashes = F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
    return F.when(F.size(words) < 3, none).otherwise(_let(F.slice(hashes, F.lit(1), F.size(words) - 2), windows))


def _repeated_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return _let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long"))


def _characters(text: Column) -> Column:
    """Number of characters, and of those in some classes; lower-case letters are set aside in one pass."""

    def count(rest: Column, outside: str) -> Column:
        return F.length(F.regexp_replace(rest, outside, "")).cast("long")

    return _let(F.regexp_replace(text, r"\p{Ll}+", ""), lambda rest: F.struct(
        F.length(text).cast("long").alias("all"), F.length(rest).cast("long").alias("not_lower"),
        count(rest, r"[^\p{L}\p{N}]+").alias("letters"), count(rest, r"[^\x20\x09-\x0D]+").alias("spaces"),
        count(rest, r"[^.,;:!?'\"()-]+").alias("marks"), count(rest, r"[^#*$%&|<>]+").alias("symbols")))


def _distance(shares: Column, reference: Column) -> Column:
    """Jensen-Shannon distance of two histograms."""

    def part(p: Column, q: Column) -> Column:
        own, other = p * F.log2(2 * p / (p + q)), q * F.log2(2 * q / (p + q))
        return F.when(p > 0, own).otherwise(0.0) + F.when(q > 0, other).otherwise(0.0)

    parts = F.zip_with(shares, reference, part)
    return F.sqrt(F.greatest(F.aggregate(parts, F.lit(0.0), lambda a, b: a + b) / 2, F.lit(0.0)))


def _with_rest(shares: Column) -> Column:
    return F.concat(shares, F.array(F.greatest(F.aggregate(shares, F.lit(1.0), lambda a, b: a - b), F.lit(0.0))))


def _word_distance(words: Column, references: tuple[Reference, ...], min_common_percent: int) -> Column:
    """Distance from the language whose common words make up most of the text; null if these are too few."""
    names = F.array(*[F.array(*map(F.lit, r.words)) for r in references])
    shares = F.array(*[_with_rest(F.array(*[F.lit(n / 1000) for n in r.words.values()])) for r in references])

    def used_words(common: Column, r: Reference) -> Column:
        return F.size(F.filter(common, lambda w: w.isin(list(r.words)))).alias("n")

    def compare(common: Column) -> Column:
        used = F.array_max(F.array(*[F.struct(used_words(common, r), F.lit(i).alias("i")) for i, r in enumerate(references)]))
        known = 100 * used["n"] >= min_common_percent * F.size(words)
        return _let(F.when(known, used["i"]), lambda i: F.when(i.isNotNull(), _distance(_with_rest(F.transform(
            names[i], lambda w: (F.size(common) - F.size(F.array_remove(common, w))) / F.size(words))), shares[i])))

    return _let(F.filter(words, lambda w: w.isin(sorted({w for r in references for w in r.words}))), compare)


def judge_documents(docs: DataFrame, limits: Limits = Limits(),
                    references: tuple[Reference, ...] = REFERENCES) -> DataFrame:
    """Counts and verdict for every document.

    ``docs`` needs doc_id and text.  Returns per row doc_id, n_words,
    word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept,
    class_distance and word_distance.  The base rules reject texts with few
    words or with many words in repeated windows; of the others, those are
    kept that lie near the references.  The distances are null for texts that
    the guard holds back and for those that the base rules reject.  Texts in
    languages without a reference are judged by their characters alone.  A null
    text has no words, and repeated rows each get their verdict.
    """
    text = F.coalesce("text", F.lit(""))
    base = docs.select("doc_id", text.alias("text"), _words(text).alias("words"))
    counted = base.select("doc_id", "words", F.size("words").cast("long").alias("n_words"),
                          _characters(F.col("text")).alias("chars"), _repeated_lines(F.col("text")).alias("n_dup_lines"),
                          _let(F.col("words"), _repeated_words).alias("n_repeat_words"))
    failed = ((F.col("n_words") < limits.min_words)
              | (100 * F.col("n_repeat_words") > limits.max_repeat_percent * F.col("n_words")))
    chars = F.col("chars")
    classes = F.transform(F.array(chars["all"] - chars["not_lower"], chars["letters"], chars["spaces"], chars["marks"]),
                          lambda n: n / chars["all"])
    compared = ~failed & (F.col("n_words") >= limits.guard_words)
    judged = counted.select(
        "doc_id", "n_words", (chars["all"] - chars["spaces"]).alias("word_chars"), chars["symbols"].alias("n_symbols"),
        "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        F.when(compared, _distance(_with_rest(classes), F.array(*map(F.lit, PROSE_CLASSES)))).alias("class_distance"),
        F.when(compared, _let(F.col("words"), lambda w: _word_distance(w, references, limits.min_common_percent))).alias("word_distance"))
    far = (F.col("class_distance") > limits.max_class_distance) | (F.col("word_distance") > limits.max_word_distance)
    return judged.select(*judged.columns[:7], (~F.col("base_failed") & ~F.coalesce(far, F.lit(False))).alias("kept"),
                         "class_distance", "word_distance")
