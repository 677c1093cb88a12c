"""Quality rules: documents whose writing statistics lie far from those of their like.

For every language and source, the minimum covariance determinant method finds the centre
and the spread of the most ordinary three quarters of the documents, so that junk can't
stretch the measure it is held against.  A document is rejected when the Mahalanobis
distance of its transformed statistics to that centre is too large.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import documents, stored

BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
CORE = 0.75          # share of documents that centre and spread are taken from
CORE_SCALE = 1.45    # makes the spread of that core estimate the whole's, for normal data
STEPS = 3
CUTOFF = 75.0        # squared distance; far beyond what chance gives five normal statistics
# Spread that each transformed statistic is granted in any case.
FLOORS = {"word_length": 0.05, "symbols": 0.006, "duplicate_lines": 0.05, "repeats": 0.06, "shouting": 0.02}
STATISTICS = list(FLOORS)
GROUP = ["lang_key", "source_key"]
BROADCAST_GROUPS = 50_000   # up to so many groups, their figures go to every task
COPIES = 64


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """How many words lie in a window of three words that stands twice or more in the array.

    Each window becomes one number, its hash with the position in the low bits, so that
    sorting brings equal windows together.
    """
    def count(ws: Column) -> Column:
        size = F.size(ws)
        low = F.expr("1L") * F.pow(F.lit(2), F.ceil(F.log2(size + F.lit(1)))).cast("long")
        return _let(F.struct(low.alias("one"), (-low).alias("mask")), lambda m: _let(
            F.sort_array(F.transform(F.slice(ws, 1, F.greatest(size - 2, F.lit(0))), lambda w, i: F.xxhash64(
                w, F.get(ws, i + 1), F.get(ws, i + 2)).bitwiseAND(m["mask"]).bitwiseOR(i.cast("long")))),
            lambda windows: places(windows, m)))

    def places(windows: Column, m: Column) -> Column:
        same = lambda a, b: F.coalesce(a.bitwiseXOR(b) < m["one"], F.lit(False)) & (a.bitwiseXOR(b) >= 0)
        twice = F.filter(windows, lambda x, i: same(x, F.get(windows, i + 1)) | same(x, F.get(windows, i - 1)))
        at = F.sort_array(F.transform(twice, lambda x: x.bitwiseAND(m["one"] - 1)))
        return _let(at, lambda p: F.aggregate(
            F.transform(p, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(p, i + 1) - x, F.lit(3)))),
            F.lit(0).cast("long"), lambda total, n: total + n))
    return _let(words, count)


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id, lang, source`` and counts over every whole text; null has no words.

    ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_lines`` and
    ``n_shouts`` (capitals and exclamation marks).
    """
    text = F.coalesce("text", F.lit(""))
    without = lambda chars: F.length(F.translate(text, chars, ""))
    trimmed = F.btrim(text, F.lit(BLANKS))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[ \t-\r]+"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    counted = _let(words, lambda w: F.struct(F.size(w).alias("n_words"), repeated_words(w).alias("n_repeat_words")))
    by_line = _let(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("distinct")))
    rows = docs.select("doc_id", "lang", "source", counted.alias("w"), by_line.alias("l"), F.length(text).alias("chars"),
                       without(BLANKS).alias("word_chars"), without(SYMBOLS).alias("plain"),
                       F.regexp_count(text, F.lit("[A-Z!]")).alias("n_shouts"))
    long = lambda c, name: c.cast("long").alias(name)
    return rows.select("doc_id", "lang", "source", long(F.col("w.n_words"), "n_words"),
                       long(F.col("word_chars"), "word_chars"), long(F.col("chars") - F.col("plain"), "n_symbols"),
                       long(F.col("l.n") - F.col("l.distinct"), "n_dup_lines"),
                       long(F.col("w.n_repeat_words"), "n_repeat_words"), long(F.col("l.n"), "n_lines"),
                       long(F.col("n_shouts"), "n_shouts"))


def _transformed() -> dict[str, Column]:
    rate = lambda part, whole: F.col(part) / F.greatest(F.col(whole), F.lit(1))
    return {"word_length": F.log1p(rate("word_chars", "n_words")), "symbols": F.sqrt(rate("n_symbols", "word_chars")) / 5,
            "duplicate_lines": rate("n_dup_lines", "n_lines"), "repeats": rate("n_repeat_words", "n_words"),
            "shouting": rate("n_shouts", "word_chars")}


def _factor(spread: DataFrame) -> DataFrame:
    """The Cholesky factor ``f_i_j`` of each group's covariance ``c_i_j``, entry by entry."""
    n = len(STATISTICS)
    for j in range(n):
        inner = lambda i: sum((F.col(f"f_{i}_{k}") * F.col(f"f_{j}_{k}") for k in range(j)), F.lit(0.0))
        least = F.lit(FLOORS[STATISTICS[j]] ** 2 / 4)
        spread = spread.withColumn(f"f_{j}_{j}", F.sqrt(F.greatest(F.col(f"c_{j}_{j}") - inner(j), least)))
        for i in range(j + 1, n):
            spread = spread.withColumn(f"f_{i}_{j}", (F.col(f"c_{i}_{j}") - inner(i)) / F.col(f"f_{j}_{j}"))
    return spread


def _with_figures(rows: DataFrame, figures: DataFrame, how: str = "inner") -> DataFrame:
    """``rows`` with the stored ``figures`` of their language and source.

    Where the figures are too many to broadcast, each is copied, and a row looks for the copy
    numbered by the partition it lies in, so that no task gets the whole of a large group.
    """
    if figures.count() <= BROADCAST_GROUPS:
        return rows.join(F.broadcast(figures), GROUP, how)
    copies = figures.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(COPIES - 1))))
    return rows.withColumn("copy", F.spark_partition_id() % COPIES).join(copies, [*GROUP, "copy"], how).drop("copy")


def _distances(rows: DataFrame, spread: DataFrame) -> DataFrame:
    """``rows`` with ``distance``, their squared Mahalanobis distance to their group's centre."""
    out = _with_figures(rows, spread, "left")
    for i, name in enumerate(STATISTICS):
        known = sum((F.col(f"f_{i}_{k}") * F.col(f"z_{k}") for k in range(i)), F.lit(0.0))
        out = out.withColumn(f"z_{i}", (F.col(name) - F.col(f"m_{i}") - known) / F.col(f"f_{i}_{i}"))
    total = sum((F.col(f"z_{i}") * F.col(f"z_{i}") for i in range(len(STATISTICS))), F.lit(0.0))
    return out.select(*rows.columns, F.coalesce(total, F.lit(0.0)).alias("distance"))


def _start(rows: DataFrame) -> DataFrame:
    """Medians and quartile distances: a first centre and spread that junk can't move."""
    quartiles = rows.groupBy(*GROUP).agg(*(F.percentile_approx(s, [0.25, 0.5, 0.75], 1000).alias(s) for s in STATISTICS))
    n = range(len(STATISTICS))
    wide = lambda i: F.pow((F.col(STATISTICS[i])[2] - F.col(STATISTICS[i])[0]) / 1.349, 2) + FLOORS[STATISTICS[i]] ** 2
    return quartiles.select(*GROUP, *(F.col(STATISTICS[i])[1].alias(f"m_{i}") for i in n), *(
        (wide(i) if i == j else F.lit(0.0)).alias(f"c_{i}_{j}") for i in n for j in range(i + 1)))


def core_spread(rows: DataFrame) -> DataFrame:
    """Centre and covariance of the most compact ``CORE`` of each group's rows.

    Repeats the concentration step: measure all rows by the current estimate, take the
    nearest ``CORE`` of them, and estimate again from these.
    """
    spread = stored(_factor(_start(rows)), "spread")
    n = range(len(STATISTICS))
    for _ in range(STEPS):
        measured = _distances(rows, spread)
        limit = measured.groupBy(*GROUP).agg(F.percentile_approx("distance", CORE, 1000).alias("limit"))
        core = _with_figures(measured, stored(limit, "limits")).filter("distance <= limit")
        sums = core.groupBy(*GROUP).agg(
            *(F.avg(STATISTICS[i]).alias(f"m_{i}") for i in n),
            *(F.covar_pop(STATISTICS[i], STATISTICS[j]).alias(f"v_{i}_{j}") for i in n for j in range(i + 1)))
        floor = lambda i, j: FLOORS[STATISTICS[i]] ** 2 if i == j else 0.0
        spread = stored(_factor(sums.select(*GROUP, *(f"m_{i}" for i in n), *(
            (F.col(f"v_{i}_{j}") * CORE_SCALE + floor(i, j)).alias(f"c_{i}_{j}") for i in n for j in range(i + 1)))), "spread")
    return spread


def judge_documents(docs: DataFrame) -> DataFrame:
    """Base rules and outlier test for every document by its whole text.

    ``docs`` holds ``doc_id, text, lang, source``; a null language or source is a group of
    its own.  Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words``,
    ``base_failed`` (under 50 words, or over half of them in repeated windows), ``kept`` and
    ``distance`` (null where the base rules failed).  Empty texts fail the base rules.
    """
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counts = stored(text_statistics(docs), "text-statistics").withColumn("base_failed", failed)
    key = lambda c: F.coalesce(F.concat(F.lit("="), c), F.lit(""))
    rows = counts.select("*", key(F.col("lang")).alias("lang_key"), key(F.col("source")).alias("source_key"),
                         *(c.alias(name) for name, c in _transformed().items()))
    measured = _distances(rows, core_spread(rows.filter(~F.col("base_failed"))))
    return measured.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                           (~F.col("base_failed") & (F.col("distance") <= CUTOFF)).alias("kept"),
                           F.when(~F.col("base_failed"), F.col("distance")).alias("distance"))


def document_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are written like others of their language and source, and which are junk?"""
    return judge_documents(documents(spark, data_dir, "doc_id", "text", "lang", "source"))
