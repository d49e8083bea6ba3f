"""Line-first text cleaning: drop bad lines, then documents that lose too much.

Each line is judged by itself: navigation (menus of separated labels), symbols
strewn through the text, shouting, one word said over and over, boilerplate
notices, and long lines that end in mid-sentence.  Lines that fail are removed.
A document is rejected when the lines that stay hold too small a share of its
text, or when its base counts (words, repeated three-word windows) fail.

All of it is built-in Spark SQL functions evaluated row by row, without a
shuffle.  A null or empty text has no words and is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cpikit.llm.common import numbered, split_words, text_or_empty

#: Characters counted as symbols.
SYMBOLS = r"[#*$%&|<>]"
#: Notices that sites repeat on every page; a short line holding one is boilerplate.
BOILERPLATE = (
    r"(?i)\b(all rights reserved|terms of (use|service)|privacy policy|cookie (policy|settings)|"
    r"accept (all )?cookies|enable javascript|lorem ipsum|sign up for our newsletter|"
    r"subscribe to our newsletter|powered by wordpress|skip to (main )?content|share this (post|article)|"
    r"click here to)\b"
)
#: Share of the characters that must remain after the failed lines are gone.
MIN_KEPT_SHARE = 0.6
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: Marks that end a sentence, in Latin, Greek, Chinese, Hindi, Urdu, Arabic, Armenian, Amharic, Burmese and Khmer.
STOPS = ".!?:;…。！？；।॥۔؟։።፧။"
#: What may follow such a mark at the end of a line.
CLOSERS = " \t\r\f\x0b\u00a0\u2009\u202f\u3000\"'”’»›)*]）」』】》"
#: Lines shorter than this many words may end without punctuation (titles, list items).
OPEN_LINE_WORDS = 12


def _measured(line: Column) -> Column:
    """What the line rules look at, worked out once per line."""
    return F.struct(line.alias("line"), split_words(line).alias("words"), F.regexp_count(line, F.lit(SYMBOLS)).alias("symbols"))


def line_passes(measured: Column) -> Column:
    """True for a line worth keeping; blank lines pass."""
    line, words = measured["line"], F.size(measured["words"])
    navigation = (words >= 4) & (F.regexp_count(line, F.lit(r"[|»•›]")) * 4 > words)
    strewn = measured["symbols"] * 10 > F.length(line)
    shouting = (words >= 4) & ~line.rlike(r"\p{Ll}") & line.rlike(r"\p{Lu}")
    monotone = (words >= 10) & (F.size(F.array_distinct(measured["words"])) * 4 < words)
    notice = (words <= 20) & line.rlike(BOILERPLATE)
    unfinished = (words >= OPEN_LINE_WORDS) & ~F.lit(STOPS).contains(F.substring(F.rtrim(line, F.lit(CLOSERS)), -1, 1))
    return (words == 0) | ~(strewn | navigation | shouting | unfinished | monotone | notice)


def _but_last(array: str, dropped: int, start: int = 1) -> Column:
    """``array`` from ``start`` on, ``dropped`` elements shorter."""
    return F.slice(array, start, F.greatest(F.size(array) - dropped, F.lit(0)))


def with_repeated_window_words(df: DataFrame, words: str, name: str) -> DataFrame:
    """Add ``name``: words in a three-word window that the array ``words`` holds at least twice.

    Windows are compared by a 64-bit hash.  Sorting (hash, place) pairs puts
    equal windows side by side, so the work is n log n for any length.  Every
    step is a column of its own, so that none is worked out twice.
    """
    return (
        df.withColumn("_hash", F.transform(words, lambda w: F.xxhash64(w)))
        .withColumn("_pair", F.zip_with(_but_last("_hash", 1), _but_last("_hash", 1, 2), lambda a, b: F.xxhash64(a, b)))
        .withColumn("_window", F.zip_with(_but_last("_pair", 1), _but_last("_hash", 2, 3), lambda a, b: F.xxhash64(a, b)))
        .withColumn(
            "_placed",
            F.when(
                F.size(F.array_distinct("_window")) < F.size("_window"),
                F.sort_array(F.transform("_window", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
            ).otherwise(F.slice(F.transform("_window", lambda h, i: F.struct(h.alias("h"), i.alias("i"))), 1, 0)),
        )
        .withColumn(
            "_twin",
            F.zip_with(
                _but_last("_placed", 1),
                _but_last("_placed", 1, 2),
                lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])),
            ),
        )
        .withColumn("_place", F.sort_array(F.array_distinct(F.flatten(F.filter("_twin", lambda p: p.isNotNull())))))
        .withColumn("_step", F.zip_with(_but_last("_place", 1), _but_last("_place", 1, 2), lambda a, b: F.least(b - a, F.lit(3))))
        .withColumn(
            name,
            (F.aggregate("_step", F.lit(0), lambda total, step: total + step) + F.when(F.size("_place") > 0, 3).otherwise(0)).cast("long"),
        )
        .drop("_hash", "_pair", "_window", "_placed", "_twin", "_place", "_step")
    )


def judge(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add to every document its counts, ``cleaned_text``, ``base_failed`` and ``kept``."""
    body = text_or_empty(text)
    # Always true, but not foldable: a later filter on the verdict stays above this step.  Pushed
    # down, it would copy the expressions of all steps into one, which grows beyond measure.
    here = F.monotonically_increasing_id() >= 0
    return (
        with_repeated_window_words(documents.withColumn("_words", split_words(body)), "_words", "n_repeat_words")
        .withColumn("_measured", F.transform(F.split(body, "\n"), _measured))
        .withColumn("_lines", F.transform(F.filter("_measured", lambda m: F.size(m["words"]) > 0), lambda m: m["line"]))
        .withColumns({
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": F.aggregate("_measured", F.lit(0), lambda total, m: total + m["symbols"]).cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "_passed": F.filter("_measured", line_passes),
        })
        .withColumns({
            "cleaned_text": F.array_join(F.transform("_passed", lambda m: m["line"]), "\n"),
            "kept_chars": F.length(F.array_join(F.flatten(F.transform("_passed", lambda m: m["words"])), "")).cast("long"),
            "base_failed": (F.col("n_words") < MIN_WORDS)
            | (F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEAT_PERCENT),
        })
        .withColumn("kept", ~F.col("base_failed") & (F.col("kept_chars") >= F.col("word_chars") * MIN_KEPT_SHARE) & here)
        .drop("_words", "_measured", "_lines", "_passed")
    )


def clean(documents: DataFrame) -> DataFrame:
    """The documents that pass, without their failed lines; the input's columns."""
    plain, names = numbered(documents)
    judged = judge(plain, f"in_{names.index('text')}").where("kept")
    made = {"text": F.col("cleaned_text"), "n_chars": F.length("cleaned_text").cast("long")}
    return judged.select([made.get(c, F.col(f"in_{i}")).alias(c) for i, c in enumerate(names)])
