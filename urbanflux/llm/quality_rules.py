"""Quality rules: repetition within a document and lines repeated across a host's documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urbanflux.llm.common import WHITE_SPACE, WORD, let, written

SYMBOLS = r"[#*$%&|<>]"
WINDOW = 3

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# A line is boilerplate in more than this many different documents of one host.
MAX_LINE_DOCUMENTS = 10
# A document that loses a larger part of its words with such lines is rejected.
MAX_LOST_SHARE = 0.5


def repeated_window_words(words: Column) -> Column:
    """How many words lie in a three-word window that the text holds at least twice."""
    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def places(s: Column) -> Column:
            same = lambda x, k: (F.get(s, k - 1)["h"] == x["h"]) | (F.get(s, k + 1)["h"] == x["h"])
            return F.sort_array(F.transform(F.filter(s, same), lambda x: x["i"]))

        total = F.aggregate(
            let(ordered, places),
            F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
            lambda a, p: F.struct((a["n"] + F.least(F.lit(WINDOW), p - a["last"])).alias("n"), p.alias("last")),
            lambda a: a["n"])
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(total)

    def windows(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(w) - WINDOW)
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(WINDOW)]))

    return let(words, lambda w: F.when(F.size(w) < WINDOW, 0).otherwise(let(windows(w), covered)))


def _normalised(line: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(line), WHITE_SPACE, " "))


def without_lines(text: Column, hashes: Column) -> Column:
    """The text without the lines whose normalised form has one of these hashes."""
    return F.array_join(F.filter(F.split(text, "\n", -1), lambda line: ~F.array_contains(hashes, F.xxhash64(_normalised(line)))), "\n")


def _lines(text: Column) -> Column:
    """Each line with a word: the hash of its normalised form and its words."""
    folded = F.transform(F.split(text, "\n", -1), _normalised)
    return F.transform(
        F.filter(folded, lambda line: line != ""),
        lambda line: F.struct(F.xxhash64(line).alias("line"),
                              (F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) + 1).alias("words")))


def quality_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
                  max_line_documents: int = MAX_LINE_DOCUMENTS,
                  max_lost_share: float = MAX_LOST_SHARE) -> DataFrame:
    """Word, symbol and repetition counts of each document, and whether it is worth keeping.

    A document fails the base rules with under 50 words or when over half of them lie in
    repeated three-word windows. Beyond that, normalised lines are hashed and counted per
    host over different documents. Copies of one text are no sign of boilerplate, so
    documents whose normalised lines are all the same count as one. Lines above the limit
    are removed from all documents but one text and its copies, which the hashes choose and not
    the order of rows. A document that loses over half its words is rejected.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept, n_lost_words, lost_lines``, one row per input row; ``lost_lines`` has the
    hashes of the lines to remove, for :func:`without_lines`, and is null without any. A null text has no words and
    fails; rows without a host share one. Repeated rows each get their own result. Other
    columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    per_doc = written(docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_col).alias("doc_id"),
        F.coalesce(F.col(host_col).cast("string"), F.lit("")).alias("host"),
        let(words, lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeated_window_words(w).cast("long").alias("n_repeat_words"))).alias("of_words"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        let(lines, lambda s: F.size(s) - F.size(F.array_distinct(s))).cast("long").alias("n_dup_lines"),
        _lines(text).alias("lines"),
    ), "document-lines")

    uses = per_doc.select("row", "host", F.xxhash64("lines").alias("content"), F.inline("lines"))
    common = written(
        uses.select("host", "line", "content").distinct()
        .groupBy("host", "line").agg(F.count("*").alias("documents"), F.min("content").alias("spared"))
        .where(F.col("documents") > max_line_documents)
        .select("host", "line", "spared"), "common-lines")
    lost = (uses.join(common, ["host", "line"]).where("content <> spared")
            .groupBy("row").agg(F.sum("words").alias("n_lost_words"), F.collect_set("line").alias("lost_lines")))

    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    n_lost = F.coalesce("n_lost_words", F.lit(0)).cast("long")
    return (per_doc.select("row", "doc_id", "of_words.*", "n_symbols", "n_dup_lines").join(lost, "row", "left")
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    base_failed.alias("base_failed"),
                    (~base_failed & (n_lost <= max_lost_share * F.col("n_words"))).alias("kept"),
                    n_lost.alias("n_lost_words"), "lost_lines"))
