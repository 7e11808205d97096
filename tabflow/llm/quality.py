"""Quality rules: how far a text's make-up lies from ordinary text.

Every text is described by two histograms: shares of character classes
(small and capital letters, digits, spaces, punctuation, symbols) and shares
of each common word among all words. Common are the words found in most texts
of any language of the table. The same histograms, averaged over all texts of
a language that pass the length and repetition rules, are that language's
reference. A text is kept when its Jensen-Shannon distances to the
nearest reference stay below two bounds, which are wider for short texts:
their shares scatter with the inverse square root of their length.

Everything is a built-in SQL function, so whole texts stay inside the JVM;
one pass over the texts finds the common words, and one yields all counts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabflow.llm.columns import SPACES
from tabflow.session import materialize

CHARACTER_CLASSES = ("small", "capital", "digit", "space", "punctuation", "symbol")
SYMBOLS = "#*$%&|<>"
PUNCTUATION = ".,;:!?'\"()-"
#: A window's position takes this many low bits of its sort key.
POSITION_BITS = 26


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once for each row, not once
    for each use inside an array function."""
    return F.transform(F.array(value), body)[0]


def repeated_window_words(words: Column) -> Column:
    """Number of words inside three-word windows that occur twice or more.

    Windows are sorted by hash and position, so repeats end up side by side
    and the cost stays near-linear for very long texts.
    """

    def covered(hashes: Column) -> Column:
        key = F.sort_array(F.transform(hashes, lambda h, i: F.shiftleft(F.shiftrightunsigned(h, POSITION_BITS), POSITION_BITS).bitwiseOR(i.cast("long"))))
        position = lambda k: k.bitwiseAND(F.lit((1 << POSITION_BITS) - 1)).cast("int")

        def repeats(keys: Column) -> Column:
            def twin(k: Column, other: Column) -> Column:
                near = F.shiftrightunsigned(k, POSITION_BITS) == F.shiftrightunsigned(other, POSITION_BITS)
                return F.coalesce(near & (F.get(hashes, position(k)) == F.get(hashes, position(other))), F.lit(False))

            return F.filter(keys, lambda k, i: twin(k, F.get(keys, i - 1)) | twin(k, F.get(keys, i + 1)))

        places = F.transform(let(key, repeats), position)
        return F.size(F.array_distinct(F.flatten(F.transform(places, lambda p: F.array(p, p + 1, p + 2)))))

    starts = F.sequence(F.lit(0), F.size(words) - 3)
    windows = F.transform(starts, lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))
    return F.when(F.size(words) < 3, 0).otherwise(let(windows, covered)).cast("long")


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, f"[{SPACES}]+"), "")


def common_words(docs: DataFrame, text: str = "text", lang: str = "lang", per_language: int = 30, min_texts: int = 10, min_words: int = 50) -> list[str]:
    """The words that occur in most texts of each language, of all languages
    together. A text counts once however often it repeats a word, and only
    with ``min_words`` words; a word must occur in ``min_texts`` texts."""
    # An outer explode: for a plain one Spark would split each text again to filter out empty arrays.
    once = let(_words(F.col(text)), lambda words: F.when(F.size(words) >= min_words, F.array_distinct(words)))
    words = docs.where(F.col(lang).isNotNull()).select(F.col(lang).alias("lang"), F.explode_outer(once).alias("word"))
    counted = words.groupBy("lang", "word").count().where(F.col("word").isNotNull() & (F.col("count") >= min_texts))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "word"))
    return sorted(r["word"] for r in counted.withColumn("rank", rank).where(F.col("rank") <= per_language).select("word").distinct().collect())


def _word_counts(words: Column) -> Column:
    """Each different word of an array with its number; sorted, equal words lie
    side by side and are counted by where the next one starts."""

    def counted(ordered: Column) -> Column:
        places = F.transform(ordered, lambda w, i: i)
        starts = F.filter(places, lambda i: ~F.get(ordered, i).eqNullSafe(F.get(ordered, i - 1)))
        return let(starts, lambda s: F.transform(s, lambda at, i: F.struct(
            F.get(ordered, at).alias("word"), (F.coalesce(F.get(s, i + 1), F.size(ordered)) - at).cast("double").alias("n"))))

    return let(F.sort_array(words), counted)


def _word_measures(words: Column, common_words: Sequence[str]) -> Column:
    return F.struct(
        F.size(words).cast("long").alias("n_words"),
        repeated_window_words(words).alias("n_repeat_words"),
        _word_counts(F.filter(words, lambda w: w.isin(*common_words))).alias("common"),
    )


def _character_measures(text: Column) -> Column:
    """Counts by character class; the long runs of small letters go first, so
    the other counts scan what is left."""

    def rest(left: Column) -> Column:
        size = F.length(left)
        capital = size - F.length(F.regexp_replace(left, r"\p{Lu}+", ""))
        digit = size - F.length(F.translate(left, "0123456789", ""))
        space = size - F.length(F.translate(left, " \t\n\x0b\x0c\r", ""))
        marks = size - F.length(F.translate(left, PUNCTUATION, ""))
        counts = [capital, digit, space, marks]
        return F.struct(
            size.alias("size"), space.cast("long").alias("spaces"),
            (size - F.length(F.translate(left, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            F.array(*[c.cast("double") for c in (*counts, size - sum(counts[1:], counts[0]))]).alias("others"),
        )

    return let(F.regexp_replace(text, r"\p{Ll}+", ""), rest)


def text_measures(text: str | Column = "text", common_words: Sequence[str] = ()) -> Column:
    """All counts of one whole text as a struct; a NULL text counts as empty.

    ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` are
    exact counts; ``classes`` holds the count of each character class and
    ``common`` that of each common word found.
    """
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    words = _words(text)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACES}]"))
    return let(F.struct(
        F.length(text).alias("size"),
        let(words, lambda w: _word_measures(w, common_words)).alias("w"),
        _character_measures(text).alias("c"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    ), lambda m: F.struct(
        m["w"]["n_words"].alias("n_words"),
        (m["size"] - m["c"]["spaces"]).cast("long").alias("word_chars"),
        m["c"]["n_symbols"].alias("n_symbols"),
        m["n_dup_lines"].alias("n_dup_lines"),
        m["w"]["n_repeat_words"].alias("n_repeat_words"),
        F.concat(F.array((m["size"] - m["c"]["size"]).cast("double")), m["c"]["others"]).alias("classes"),
        m["w"]["common"].alias("common"),
    ))


def too_short_or_repetitive(measures: str, min_words: int = 50, max_repeat_percent: int = 50) -> Column:
    """Fewer words than wanted, or too many of them in repeated windows."""
    m = F.col(measures)
    return (m["n_words"] < min_words) | (100 * m["n_repeat_words"] > max_repeat_percent * m["n_words"])


def language_references(measured: DataFrame, measures: str, lang: str, min_texts: int = 10) -> dict[str, tuple[list[float], dict[str, float]]]:
    """Median class shares and mean common-word shares for each language.

    Only texts that pass the length and repetition rules count, each alike;
    medians keep a minority of odd texts out of the class shares.
    Every language with ``min_texts`` such texts and a common word in them
    gets a reference; a NULL language gives none.
    """
    fit = measured.where(~too_short_or_repetitive(measures) & F.col(lang).isNotNull())
    m = F.col(measures)
    total = F.aggregate(m["classes"], F.lit(0.0), lambda a, x: a + x)
    middle = [F.percentile_approx(m["classes"][i] / total, 0.5, 1000).alias(name) for i, name in enumerate(CHARACTER_CLASSES)]
    languages = fit.groupBy(F.col(lang).alias("lang")).agg(F.count("*").alias("texts"), *middle)
    kept = sorted(languages.where(F.col("texts") >= min_texts).collect())
    texts = {r["lang"]: r["texts"] for r in kept}
    if not texts:
        return {}
    words = (fit.where(F.col(lang).isin(*texts)).select(F.col(lang).alias("lang"), m["n_words"].alias("n_words"), F.explode(m["common"]).alias("c"))
             .groupBy("lang", F.col("c.word").alias("word")).agg(F.sum(F.col("c.n") / F.col("n_words")).alias("share")).collect())
    shares: dict[str, dict[str, float]] = {k: {} for k in texts}
    for r in sorted(words):
        shares[r["lang"]][r["word"]] = r["share"] / texts[r["lang"]]
    scale = {r["lang"]: sum(r[c] for c in CHARACTER_CLASSES) or 1.0 for r in kept}
    return {k: ([r[c] / scale[k] for c in CHARACTER_CLASSES], shares[k]) for r in kept for k in [r["lang"]] if shares[k]}


def _divergence(p: Column, q: Column) -> Column:
    """One bin's part of the Jensen-Shannon divergence, in bits, doubled."""
    part = lambda x: F.when(x > 0, x * F.log2(2 * x / (p + q))).otherwise(0.0)
    return part(p) + part(q)


def _distance(doubled: Column) -> Column:
    return F.sqrt(F.greatest(F.lit(0.0), 0.5 * doubled))


def class_distance(shares: Column, reference: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) between character-class shares."""
    return _distance(sum((_divergence(shares[i], reference[i]) for i in range(len(CHARACTER_CLASSES))), F.lit(0.0)))


def word_distance(found: Column, number: Column, everyday: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) between common-word shares, all other
    words being one more bin. ``found`` holds the share ``p`` of each common word
    of a text and its shares ``q`` in all references, of which ``number`` tells
    the one to compare with; ``everyday`` is the sum of all shares there. Words
    that the text lacks need no term of their own: each adds just its share in
    the reference."""
    expected = lambda c: F.coalesce(F.get(c["q"], number), F.lit(0.0))
    sums = F.aggregate(found, F.struct(F.lit(0.0).alias("d"), F.lit(0.0).alias("p"), F.lit(0.0).alias("q")), lambda a, c: F.struct(
        (a["d"] + _divergence(c["p"], expected(c))).alias("d"), (a["p"] + c["p"]).alias("p"), (a["q"] + expected(c)).alias("q")))
    return let(sums, lambda f: _distance(
        f["d"] + (everyday - f["q"]) + _divergence(F.greatest(1 - f["p"], F.lit(0.0)), F.greatest(1 - everyday, F.lit(0.0)))))


def _with_divergence(measured: DataFrame, references: dict, max_class_distance: float, max_word_distance: float, short_text_slack: float) -> DataFrame:
    """Adds ``divergence``: the nearest reference's distances in parts of what
    is allowed. The references are one row of data, so the plan stays small
    however many languages there are, and each common word of a text is looked
    up once for all of them."""
    if not references:
        return measured.withColumn("divergence", F.lit(0.0))
    languages = [(classes, sum(words.values())) for classes, words in references.values()]
    everywhere = sorted(set().union(*(words for _, words in references.values())))
    shares = {w: [words.get(w, 0.0) for _, words in references.values()] for w in everywhere}
    table = measured.sparkSession.createDataFrame([(languages, shares)], "refs array<struct<classes:array<double>,everyday:double>>, shares map<string,array<double>>")
    n = F.greatest(F.col("m.n_words"), F.lit(1)).cast("double")
    slack = short_text_slack / F.sqrt(n)
    total = F.greatest(F.aggregate("m.classes", F.lit(0.0), lambda a, x: a + x), F.lit(1.0))
    text = F.struct(
        let(total, lambda t: F.transform("m.classes", lambda x: x / t)).alias("classes"),
        F.transform("m.common", lambda c: F.struct((c["n"] / n).alias("p"), F.try_element_at("shares", c["word"]).alias("q"))).alias("common"))
    near = let(text, lambda t: F.transform("refs", lambda r, i: F.greatest(
        class_distance(t["classes"], r["classes"]) / (max_class_distance + slack), word_distance(t["common"], i, r["everyday"]) / (max_word_distance + slack))))
    return measured.crossJoin(F.broadcast(table)).withColumn("divergence", F.array_min(near)).drop("refs", "shares")


def judge_quality(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    max_class_distance: float = 0.12,
    max_word_distance: float = 0.25,
    short_text_slack: float = 1.0,
    min_words: int = 50,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """The ``keep`` columns with each text's counts, distances and verdict.

    ``base_failed`` marks texts under ``min_words`` words or with over half
    of their words in repeated windows; ``kept`` also asks for a reference
    language within both distances, each bound widened by
    ``short_text_slack`` over the root of the number of words. Texts of any
    language are compared with all references, so a wrong or NULL language
    costs nothing. Without a single reference (no language with enough texts)
    only the base rules judge. NULL and empty texts fail. Rows are
    never merged: repeated rows come back as often as they came.
    """
    # Counts are small beside the texts; both the references and the verdicts
    # read them, so the texts are measured once.
    measured = materialize(docs.select(*[F.col(c).alias(f"k{i}") for i, c in enumerate(keep)], F.col(lang).alias("lang"), text_measures(text, common_words(docs, text, lang)).alias("m")))
    compared = _with_divergence(measured, language_references(measured, "m", "lang"), max_class_distance, max_word_distance, short_text_slack)
    counts = [F.col(f"m.{c}").alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    judged = compared.select(*[F.col(f"k{i}").alias(c) for i, c in enumerate(keep)], *counts, too_short_or_repetitive("m", min_words).alias("base_failed"), "divergence")
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("divergence") <= 1))


def judge_quality_of_rows(docs: DataFrame, **rules) -> DataFrame:
    """``docs`` with all columns and the columns of ``judge_quality``: for
    filters that go on with the texts. Takes the same settings; the texts are
    written once with their counts instead of being joined to them."""
    return judge_quality(docs, keep=docs.columns, **rules)
