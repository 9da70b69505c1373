"""Quality rules: how far a document's characters and common words are from its language.

Two histograms describe a text: its characters by class (capitals, digits,
punctuation, symbols, blanks, all others) and its words by which common word they
are, if any. The reference of a language is the median share of each
class and word over all its documents, so that junk among them hardly counts. A document fails when the Jensen-Shannon divergence from a reference
is too large. Short texts have noisy histograms and are not judged by them.

Counts about repetition come first and reject texts on their own. Everything is
an expression on one row; only the references are aggregated.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwork.llm.words import BLANK, WORD
from feedwork.sources.staging import stage

#: The most frequent function words of English, German, Spanish and French.
COMMON_WORDS = (
    "the of and to in is that for it was with as "
    "der die und den von zu das mit sich des auf für "
    "de la que el en y los del las por una con "
    "le les et est un une pour dans au qui pas sur").split()
#: Character classes that are counted; blanks and the rest follow from the text's length.
CAPITALS, DIGITS, POINTS, SYMBOLS = r"\p{Lu}+", "[0-9]+", r"""[.,;:!?'"()-]+""", "[#*$%&|<>]+"
#: Words of a repetition window.
WINDOW = 8
#: Least words and share of repeated words (in hundredths) at which a text fails outright.
LEAST_WORDS, MOST_REPEATED = 20, 30
#: Words from which on the histograms count.
JUDGED_WORDS = 50
#: Divergences (0 to 1) beyond which a text fails: a part for any length and, as histograms of
#: short texts deviate by chance, a part that is divided by the number of words.
MOST_CHAR_DIVERGENCE, MOST_WORD_DIVERGENCE = (0.02, 2.0), (0.06, 4.0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def total(numbers: Column, kind: str = "bigint") -> Column:
    return F.aggregate(numbers, F.lit(0).cast(kind), lambda a, b: a + b)


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """How many words lie in a window of ``window`` words that occurs twice or more."""
    def covered(starts: Column) -> Column:
        return total(F.transform(starts, lambda p, i: F.when(i == 0, window).otherwise(
            F.least(F.lit(window), p - F.get(starts, i - 1))).cast("bigint")))

    def starts(hashes: Column) -> Column:
        marked = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return let(marked, lambda m: F.sort_array(F.transform(
            F.filter(m, lambda x, i: (x["h"] == F.get(m, i - 1)["h"]) | (x["h"] == F.get(m, i + 1)["h"])),
            lambda x: x["i"])))

    hashes = F.transform(F.sequence(F.lit(1), F.size(words) - window + 1),
                         lambda i: F.xxhash64(F.slice(words, i, window)))
    return F.when(F.size(words) <= window, F.lit(0).cast("bigint")).otherwise(let(hashes, lambda h: F.when(
        F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("bigint")).otherwise(let(starts(h), covered))))


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("bigint"))


def common_counts(words: Column) -> Column:
    """How often each of :data:`COMMON_WORDS` occurs, then all other words."""
    found = F.filter(F.transform(words, F.lower), lambda w: w.isin(COMMON_WORDS))
    return let(found, lambda f: F.array(*[F.size(f) - F.size(F.array_remove(f, w)) for w in COMMON_WORDS],
                                        F.size(words) - F.size(f)))


def shares(counts: Column) -> Column:
    """Each count's share of all; null for an empty histogram."""
    return let(total(counts), lambda n: F.transform(counts, lambda c: F.try_divide(c, n)))


def divergence(found: Column, reference: Column) -> Column:
    """Jensen-Shannon divergence, in bits, of two distributions."""
    def part(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    return total(F.zip_with(found, reference, lambda p, q: (part(p, q) + part(q, p)) / 2), "double")


def text_facts(docs: DataFrame, id_col: str, text_col: str, lang_col: str) -> DataFrame:
    """The counts and both histograms, as shares, of every text."""
    text = F.coalesce(F.col(text_col), F.lit(""))

    def length_of(pattern: str) -> Column:
        return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))

    by_word = let(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda w: F.struct(
        F.size(w).cast("bigint").alias("n_words"), F.length(F.array_join(w, "")).cast("bigint").alias("word_chars"),
        repeated_words(w).alias("n_repeat_words"), shares(common_counts(w)).alias("common")))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(lang_col).alias("lang"), by_word.alias("w"),
                       F.length(text).alias("n_chars"), length_of(CAPITALS).alias("capitals"),
                       length_of(DIGITS).alias("digits"), length_of(POINTS).alias("points"),
                       length_of(SYMBOLS).cast("bigint").alias("n_symbols"), repeated_lines(text).alias("n_dup_lines"))
    named = F.col("capitals") + F.col("digits") + F.col("points") + F.col("n_symbols")
    return rows.select("doc_id", "lang", "w.*", "n_symbols", "n_dup_lines", shares(F.array(
        F.col("capitals").cast("bigint"), "digits", "points", "n_symbols", F.col("n_chars") - F.col("w.word_chars"),
        F.col("w.word_chars") - named)).alias("chars"))


def quality_verdicts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     lang_col: str = "lang") -> DataFrame:
    """Counts, divergences and the verdict for every row of ``docs``.

    A null text is empty and fails. Documents without a language are compared
    with each other. Returns ``doc_id, n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, base_failed, kept, char_divergence, word_divergence``.
    """
    facts = stage(text_facts(docs, id_col, text_col, lang_col), "text_facts")

    def typical(histogram: str, n: int) -> Column:
        middle = F.array(*[F.percentile_approx(F.col(histogram)[i], 0.5, 1000) for i in range(n)])
        return let(middle, lambda m: F.transform(m, lambda x: x / total(m, "double"))).alias(f"{histogram}_ref")

    reference = facts.where(F.col("n_words") >= JUDGED_WORDS).groupBy(F.col("lang").alias("ref_lang")).agg(
        typical("chars", 6), typical("common", len(COMMON_WORDS) + 1))
    judged = facts.join(reference, F.col("lang").eqNullSafe(F.col("ref_lang")), "left")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    enough = F.col("n_words") >= JUDGED_WORDS
    far = [F.col(c) > always + by_length / F.col("n_words") for c, (always, by_length) in
           (("char_divergence", MOST_CHAR_DIVERGENCE), ("word_divergence", MOST_WORD_DIVERGENCE))]
    return judged.withColumns({
        "char_divergence": F.when(enough, divergence(F.col("chars"), F.col("chars_ref"))),
        "word_divergence": F.when(enough, divergence(F.col("common"), F.col("common_ref"))),
    }).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
              (~failed & ~(enough & F.coalesce(far[0] | far[1], F.lit(False)))).alias("kept"), "char_divergence", "word_divergence")
