"""Line-first cleaning: bad lines go first, then documents that lost too much.

Each line is judged alone: navigation bars, boilerplate, symbol noise, shouting, and short
lines that end without punctuation go.  A document is rejected when too much of its text went
with them, or when the text as a whole is too short or repeats itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
#: Phrases that mark a line as boilerplate of a web page.
BOILERPLATE = ("accept cookies", "all rights reserved", "click here", "enable javascript", "privacy policy",
               "share this", "sign up", "skip to content", "subscribe to", "terms of service", "terms of use")
PHRASE = rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(BOILERPLATE)})(?![\p{{L}}\p{{N}}])"
#: Lines with more words are prose, whatever phrases they hold.
SHORT_LINE = 12
#: Quoted passages: French, German and Swedish guillemets.
QUOTED = r"«[^«»]*»|»[^«»]*«|(?<!\S)»(?=\S)[^«»]*(?<=\S)»|‹[^‹›]*›|›[^‹›]*‹"
#: The end of a sentence or quotation; a closing guillemet may follow a full stop.
ENDING = r"(?:[.!?:;…。！？\"'”’)\]][\s\p{Z}]*[»«›‹]?|«[^«»]+»|»[^«»]+«)\s*$"


def _windows_repeated(words: Column) -> Column:
    """Array of the places, from 1, of all eight-word windows that occur more than once."""
    n = F.size(words)
    hashed = F.transform(F.sequence(F.lit(1), n - (WINDOW - 1)),
                         lambda i: F.struct(F.xxhash64(F.slice(words, i, WINDOW)).alias("h"), i.alias("i")))
    return F.when(n >= WINDOW, hashed)


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` as a struct ``doc`` with the counts that the whole-text rules use.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with a word that
    equal an earlier one) and ``n_repeat_words`` (words inside eight-word windows that occur
    more than once, the first occurrence included).  Windows are compared by their 64-bit hash.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.struct("*").alias("doc"), text.alias("text"))
    split = rows.select(
        "doc", "text", F.filter(F.split("text", SPACES), lambda w: w != "").alias("words"),
        F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    hashed = split.withColumn("windows", _windows_repeated(F.col("words")))
    counted = hashed.select(
        "doc", "text", "lines", F.size("words").cast("long").alias("n_words"),
        F.length(F.translate("text", " \t\n\x0b\x0c\r", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        # Only texts that repeat a window need its places; sorting brings equal hashes together.
        F.when(F.size(F.array_distinct("windows.h")) < F.size("windows"), F.array_sort("windows")).alias("sorted"))
    places = F.expr("""array_sort(transform(filter(sorted, (x, k) ->
        x.h = get(sorted, k - 1).h or x.h = get(sorted, k + 1).h), x -> x.i))""")
    covered = F.aggregate(
        places, F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
        lambda a, i: F.struct((a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n"), i.alias("last")),
        lambda a: a["n"])
    return counted.withColumn("n_repeat_words", F.when(F.col("sorted").isNull(), F.lit(0)).otherwise(covered)
                              .cast("long")).drop("sorted")


def _mostly_boilerplate(line: Column) -> Column:
    """Whether known phrases make up most words of a short line; numbers do not count as words."""
    words = lambda c: F.regexp_count(c, F.lit(r"\p{L}+"))
    lower = F.lower(line)
    return (lower.rlike(PHRASE) & (words(line) <= SHORT_LINE)
            & (2 * words(F.regexp_replace(lower, PHRASE, " ")) < words(line)))


def _navigation_bar(line: Column) -> Column:
    """Whether two or more separators part a line into short items; quotation marks are none."""
    bare = F.regexp_replace(line, QUOTED, " quoted ")
    separators = F.regexp_count(bare, F.lit("[|»›•]+"))
    return (line.rlike("[|»›•][^|»›•]+[|»›•]") & (separators >= 2)
            & (F.regexp_count(bare, F.lit(r"[^\s|»›•]+")) <= 3 * (separators + 1)))


def bad_line(line: Column, min_words: int = 5) -> Column:
    """Whether a line is navigation, boilerplate, symbol noise, shouting or a loose fragment."""
    letters = F.greatest(F.length(line), F.lit(1))
    symbols = F.length(line) - F.length(F.translate(line, SYMBOLS, ""))
    shouting = (F.upper(line) == line) & (F.lower(line) != line) & (F.length(line) >= 20)
    fragment = ~line.rlike(ENDING) & (F.size(F.split(F.trim(line), SPACES)) < min_words)
    return _mostly_boilerplate(line) | _navigation_bar(line) | (symbols > 0.05 * letters) | shouting | fragment


def judge(docs: DataFrame, max_lost: float = 0.5, text_col: str = "text") -> DataFrame:
    """The counts of :func:`text_statistics`, with the verdict on each document.

    Adds ``base_failed`` (fewer than 20 words, or more than 30 % of them in repeated windows),
    ``cleaned`` (the text without its bad lines), ``lost`` (the share of characters that went)
    and ``kept``.  Null and empty texts fail.
    """
    counted = text_statistics(docs, text_col)
    good = counted.withColumn("good", F.filter("lines", lambda x: ~bad_line(x)))
    size = lambda c: F.aggregate(c, F.lit(0), lambda a, x: a + F.length(x))
    judged = good.select(
        "doc", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        ((F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))).alias("base_failed"),
        F.when(F.size("good") == F.size("lines"), F.col("text")).otherwise(F.concat_ws("\n", "good")).alias("cleaned"),
        (1 - F.coalesce(F.try_divide(size(F.col("good")), size(F.col("lines"))), F.lit(0.0))).alias("lost"))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("lost") <= max_lost))


def clean(docs: DataFrame, max_lost: float = 0.5, text_col: str = "text", length_col: str = "n_chars") -> DataFrame:
    """The documents that pass, without their bad lines; all columns are kept.

    ``length_col``, if present, is set to the new text's length.
    """
    new = {text_col: F.col("cleaned"), length_col: F.length("cleaned").cast("long")}
    # A filter on a row number stays above the verdict; pushed below, it would work out all counts again.
    judged = judge(docs, max_lost, text_col).withColumn("row", F.monotonically_increasing_id())
    return judged.where(F.col("kept") & (F.col("row") >= 0)).select(
        *[new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])
