"""Quality rules whose limits follow the corpus, per language and source.

Every text is measured with built-in column functions. Mergeable quantile
sketches of the measures, one set per language and source, give each group its
own limits. Mean word length must lie within the quartiles widened by a multiple of
their distance, as for outliers in a box plot. Shares of symbols and repeats are zero
in most texts, so their quartiles often coincide; their limit lies one step above the
group's bulk, which goes up the upper quantiles until they jump by more than that step.
A source full of code or lists so keeps its texts. Groups with few documents use their language's merged
sketches, and languages with few documents those of the whole corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxtide.llm.tables import stage

WHITE = "\t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Each measure's expression and the least distance that sets a text apart from others.
MEASURES = {
    "word_length": ("word_chars / n_words", 1.0),
    "symbol_share": ("n_symbols / n_words", 0.05),
    "dup_line_share": ("n_dup_lines / n_lines", 0.2),
    "repeat_share": ("n_repeat_words / n_words", 0.1),
}
UPPER = (0.5, 0.75, 0.8, 0.85, 0.9, 0.925, 0.95, 0.97, 0.98, 0.99, 0.995)


def _count(value: Column) -> Column:
    return F.coalesce(value, F.lit(0)).cast("long")


def measure_texts(docs: DataFrame) -> DataFrame:
    """``docs`` with the counts that the rules use, and ``base_failed``.

    Words are runs of characters other than ASCII white space. ``n_dup_lines``
    counts lines with a word that equal an earlier line; ``n_repeat_words``
    counts the words covered by three-word windows that occur twice or more in
    the text. Windows are compared by hash: the sorted array ``_windows`` packs
    hash and place in one number, so equal windows are neighbours. A null or
    empty text has no words. Columns named like the counts are replaced.
    """
    docs = docs.drop(*COUNTS, "n_lines", "base_failed")
    spaced = F.translate("text", WHITE, " " * len(WHITE))
    lines = F.split("text", "\n", -1)
    solid = F.filter(lines, lambda line: F.length(F.translate(line, WHITE + " ", "")) > 0)
    out = docs.withColumns({"_words": F.array_remove(F.split(spaced, " ", -1), ""), "_solid": solid})
    out = out.withColumns({
        "n_words": _count(F.when(F.col("_words").isNotNull(), F.size("_words"))),
        "word_chars": _count(F.length(F.translate("text", WHITE + " ", ""))),
        "n_symbols": _count(F.length("text") - F.length(F.translate("text", SYMBOLS, ""))),
        "n_lines": _count(F.when(F.col("_solid").isNotNull(), F.size("_solid"))),
        "n_dup_lines": _count(F.when(F.col("_solid").isNotNull(), F.size("_solid") - F.size(F.array_distinct("_solid")))),
    }).drop("_solid")
    packed = F.expr("""
        transform(sequence(0, greatest(n_words - 3, 0)), i ->
            pmod(xxhash64(_words[i], _words[i + 1], _words[i + 2]), 9223372036854775807 div n_words - 1) * n_words + i)""")
    out = out.withColumn("_windows", F.when(F.col("n_words") >= 3, F.sort_array(packed))).drop("_words")
    out = out.withColumn("_at", F.sort_array(F.expr("""
        transform(filter(_windows, (x, i) ->
            (i > 0 and x div n_words = get(_windows, i - 1) div n_words)
            or (i < n_words - 3 and x div n_words = get(_windows, i + 1) div n_words)), x -> x % n_words)"""))).drop("_windows")
    covered = F.expr("aggregate(_at, named_struct('n', 0L, 'past', 0L), (s, p) -> "
                     "named_struct('n', s.n + p + 3 - greatest(p, s.past), 'past', p + 3), s -> s.n)")
    out = out.withColumn("n_repeat_words", _count(covered)).drop("_at")
    return out.withColumn("base_failed", F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words"))


def _bulk_top(rungs: Column, step: float) -> Column:
    """The last of rising quantiles before one that lies more than ``step`` higher."""
    return F.aggregate(rungs, F.get(rungs, F.lit(0)), lambda top, x: F.when(x - top > step, top).otherwise(x))


def group_limits(measured: DataFrame, spread: float = 3.0, min_docs: int = 100) -> DataFrame:
    """Lower and upper limit of every measure, per language and source.

    Texts that fail the base rules don't count. ``min_docs`` is the number of
    documents from which a group's own sketches are used, ``spread`` the multiple of the
    quartiles' distance for word length.
    """
    passed = measured.filter(~F.col("base_failed"))
    own = passed.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(F.expr(e).cast("double")).alias(m) for m, (e, _) in MEASURES.items()])
    own = stage(own, "quality-sketches")
    merged = [F.kll_merge_agg_double(m).alias(m) for m in MEASURES]
    by_lang = own.groupBy("lang").agg(F.sum("n").alias("n"), *merged)
    overall = own.agg(*merged)
    out = (own.alias("o").join(by_lang.alias("l"), F.col("o.lang").eqNullSafe(F.col("l.lang")))
           .join(F.broadcast(overall).alias("a")))
    limits = []
    for m, (_, least) in MEASURES.items():
        sketch = (F.when(F.col("o.n") >= min_docs, F.col(f"o.{m}"))
                  .when(F.col("l.n") >= min_docs, F.col(f"l.{m}")).otherwise(F.col(f"a.{m}")))
        if m == "word_length":
            low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
            reach = F.greatest(high - low, F.lit(least)) * spread
            limits += [(low - reach).alias(f"{m}_min"), (high + reach).alias(f"{m}_max")]
        else:
            rungs = F.kll_sketch_get_quantile_double(sketch, F.array(*[F.lit(q) for q in UPPER]))
            limits += [F.lit(0.0).alias(f"{m}_min"), (_bulk_top(rungs, least) + least).alias(f"{m}_max")]
    return out.select(F.col("o.lang").alias("_lang"), F.col("o.source").alias("_source"), *limits)


def judge_quality(docs: DataFrame, spread: float = 3.0, min_docs: int = 100, keep_text: bool = True) -> DataFrame:
    """``docs`` with its counts, ``base_failed`` and ``kept``.

    A text is kept if it passes the base rules (at least 50 words, at most half
    of them repeated) and every measure lies within its group's limits. A null
    language or source forms a group like any other; repeated rows each count.
    An empty table gives an empty result. Without ``keep_text`` the texts are left out.
    """
    measured = measure_texts(docs.drop("kept"))
    measured = stage(measured if keep_text else measured.drop("text"), "quality-measures")
    limits = group_limits(measured, spread, min_docs)
    inside = ~F.col("base_failed")
    for m, (value, _) in MEASURES.items():
        inside &= F.when(F.col("base_failed"), False).otherwise(F.expr(value).between(F.col(f"{m}_min"), F.col(f"{m}_max")))
    joined = measured.join(limits, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")), "left")
    return joined.select(*measured.columns, F.coalesce(inside, F.lit(False)).alias("kept"))
