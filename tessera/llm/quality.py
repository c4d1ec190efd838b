"""Quality rules whose thresholds follow the corpus.

A document fails outright when it has fewer than 20 words or when repeated
passages make up more than 30 % of it.  For the other rules there is no fixed
cutoff: quantile sketches describe how each measure is spread among documents
of one language and source, and a document fails when it lies far outside that
spread.  Sketches merge, so a hot source is summarised task by task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import shared_dir
from tessera.sources.tables import read_table

SPACE = r"[\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

# Measures judged by the corpus, each with the least spread to assume, so that
# a measure that is the same in nearly all documents isn't cut at that value.
MEASURES = {
    "symbol_rate": 0.01,      # symbols per character
    "dup_line_rate": 0.10,    # repeated lines per line
    "word_length": 1.0,       # characters per word
}
FENCE = 5.0       # how many spreads above the median pass


def bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, also where ``body`` uses it
    inside another lambda function."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """How many words lie in windows of eight words that occur twice or more."""
    n = WINDOW_WORDS

    def windows(hashes: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(hashes) - (n - 1)),
                           lambda i: F.xxhash64(F.slice(hashes, i, n)))

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda p, i: F.least(
            F.lit(n), F.coalesce(F.get(starts, i + 1) - p, F.lit(n))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def repeated_starts(ordered: Column) -> Column:
        found = F.filter(ordered, lambda x, i: (x["hash"] == F.get(ordered, i - 1)["hash"])
                         | (x["hash"] == F.get(ordered, i + 1)["hash"]))
        return F.sort_array(F.transform(found, lambda x: x["at"]))

    def count(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(
            hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        return (F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0)
                .otherwise(bind(bind(placed, repeated_starts), covered)))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) < n + 1, 0).otherwise(bind(bind(hashes, windows), count))


def content_key() -> Column:
    """Stands in for a missing ``doc_id``: a digest of all that a verdict depends
    on.  Null for rows with an id."""
    content = F.struct(*[F.col(c).cast("string").alias(c) for c in ("lang", "source", "text")])
    return F.when(F.col("doc_id").isNull(), F.sha2(F.to_json(content), 256))


def text_measures(docs: DataFrame) -> DataFrame:
    """``(doc_id, content_key, lang, source, n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, n_lines)`` per row; a null text has no words.
    Lines count when they hold a word."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = F.filter(F.split("text", SPACE), lambda w: w != "")
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counted = (
        docs.select(F.col("doc_id").cast("long"), content_key().alias("content_key"),
                    F.col("lang").cast("string"), F.col("source").cast("string"), text.alias("text"))
        .select("doc_id", "content_key", "lang", "source",
                F.regexp_count("text", F.lit(SYMBOL)).alias("n_symbols"),
                bind(words, lambda w: F.struct(
                    F.size(w).alias("n"), F.length(F.array_join(w, "")).alias("chars"),
                    repeated_words(w).alias("repeated"))).alias("words"),
                bind(lines, lambda x: F.struct(
                    F.size(x).alias("n"),
                    (F.size(x) - F.size(F.array_distinct(x))).alias("repeated"))).alias("lines")))
    return counted.select(
        "doc_id", "content_key", "lang", "source", F.col("words.n").cast("long").alias("n_words"),
        F.col("words.chars").cast("long").alias("word_chars"),
        F.col("n_symbols").cast("long"), F.col("lines.repeated").cast("long").alias("n_dup_lines"),
        F.col("words.repeated").cast("long").alias("n_repeat_words"),
        F.col("lines.n").cast("long").alias("n_lines"))


def base_failed() -> Column:
    return ((F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))


def fences(measured: DataFrame) -> DataFrame:
    """``(lang, source, <measure>_max...)``: the greatest value that passes, per
    measure, from the documents that pass the fixed rules.

    The spread is the distance from the median to the 10 % or the 90 % quantile,
    whichever is nearer: junk on one side of the median, up to nearly half of
    the group, widens only that side.
    """
    sketches = (measured.where(~F.col("base_failed")).groupBy("lang", "source")
                .agg(*[F.kll_sketch_agg_double(m).alias(m) for m in MEASURES]))

    def fence(sketch: Column, least: float) -> Column:
        lower, middle, upper = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.1, 0.5, 0.9))
        return middle + FENCE * F.greatest(F.least(middle - lower, upper - middle), F.lit(least))

    return sketches.select("lang", "source", *[fence(F.col(m), least).alias(f"{m}_max") for m, least in MEASURES.items()])


def keyed_verdicts(docs: DataFrame) -> DataFrame:
    """``quality_verdicts`` with the ``content_key`` of each row."""
    shared_dir(docs.sparkSession)
    measured = text_measures(docs).withColumns({
        "base_failed": base_failed(),
        "symbol_rate": F.col("n_symbols") / F.greatest("word_chars", F.lit(1)),
        "dup_line_rate": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "word_length": F.col("word_chars") / F.greatest("n_words", F.lit(1)),
    }).checkpoint()
    limits = fences(measured)
    same_group = (F.col("d.lang").eqNullSafe(F.col("f.lang"))
                  & F.col("d.source").eqNullSafe(F.col("f.source")))
    within = F.lit(True)
    for m in MEASURES:
        within = within & (F.col(m) <= F.col(f"{m}_max"))
    return (measured.alias("d").join(limits.alias("f"), same_group, "left")
            .select("doc_id", "content_key", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                    "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & F.coalesce(within, F.lit(True))).alias("kept")))


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept)`` per row of ``docs``.

    Null and empty texts fail.  A null language or source is a group like any
    other.  Repeated rows are judged alike; an empty table gives no rows.
    """
    return keyed_verdicts(docs).drop("content_key")


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose document passes, with all their columns.  A row
    without a ``doc_id`` is a document of its own."""
    rejected = (keyed_verdicts(docs).where(~F.col("kept"))
                .select(F.col("doc_id").alias("rejected_id"), F.col("content_key").alias("rejected_key")).distinct())
    same = F.col("doc_id").eqNullSafe(F.col("r.rejected_id")) & content_key().eqNullSafe(F.col("r.rejected_key"))
    return docs.join(rejected.alias("r"), same, "left_anti")


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    return quality_verdicts(read_table(spark, tables_dir, "documents"))
