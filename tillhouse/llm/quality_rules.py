"""Quality rules whose thresholds adapt to each language and source.

What is a normal word length or share of symbols depends on where a text comes from. Each signal
is sketched per language and source over all documents, and its limits are Tukey's fences around
that group's quartiles. Unlike cutting at a percentile, this takes nothing from a clean group.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    col,
    collect_list,
    create_map,
    explode,
    greatest,
    lit,
    map_from_entries,
    max_by,
    size,
    struct,
    try_divide,
    when,
)

from tillhouse.llm import sketches
from tillhouse.llm.corpus import checkpoint, sanitized_text
from tillhouse.llm.text_counts import COUNT_COLUMNS, text_counts

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


class Signal(NamedTuple):
    """A count per word. A group's quartile range counts as ``least_spread`` or more."""

    count: str
    least_spread: float
    may_be_too_low: bool = False


SIGNALS = {
    "word_length": Signal("word_chars", 0.5, may_be_too_low=True),
    "symbols": Signal("n_symbols", 0.03),
    "capitals": Signal("n_upper_words", 0.05),
    "repeated_lines": Signal("n_dup_line_words", 0.1),
    "repeated_phrases": Signal("n_repeat_words", 0.15),
}


def evaluate_quality(
    documents: DataFrame, fence: float = 3.0, min_group: int = 50
) -> DataFrame:
    """Measure and judge every row of ``documents``, which has ``lang`` and ``source`` columns.

    Returns ``doc_id``, the text counts, ``base_failed``, ``kept`` and the signals that were out of
    bounds as ``reasons``. A text fails the base rules if it has under 50 words or more than half
    of them are in repeated phrases; such texts do not shape the thresholds. Any other is kept
    unless a signal lies more than ``fence`` quartile ranges outside its group's quartiles.

    A null or empty text has no words and fails. Long texts are read whole, and a value exactly on
    a limit passes. A null language or source is a group like any other. Each row is judged on its
    own, even if its id is null or repeated. Other columns are ignored; no rows give no rows.
    """
    measured = checkpoint(_with_text_counts(documents, col("doc_id")))
    thresholds = fit_thresholds(sketch_signals(measured), fence, min_group)
    verdict = ["base_failed", "kept", array_join("reasons", ",").alias("reasons")]
    return _apply_thresholds(measured, thresholds).select(
        "doc_id", *COUNT_COLUMNS, *verdict
    )


def filter_by_quality(
    documents: DataFrame, fence: float = 3.0, min_group: int = 50
) -> DataFrame:
    """The rows that :func:`judge_quality` keeps, with all their columns.

    Texts are measured once for the thresholds and again as they pass, which spares shuffling them.
    """
    thresholds = fit_thresholds(
        sketch_signals(checkpoint(_with_text_counts(documents))), fence, min_group
    )
    measured = _with_text_counts(documents, struct("*").alias("row"))
    return _apply_thresholds(measured, thresholds).filter("kept").select("row.*")


def sketch_signals(measured: DataFrame) -> DataFrame:
    """A sketch per ``group`` and ``signal``. Those of several batches may simply be united."""
    values = create_map(
        *(part for name in SIGNALS for part in (lit(name), _signal_value(name)))
    )
    usable = measured.filter(~_fails_base_rules())
    signals = usable.select("group", explode(values).alias("signal", "value"))
    return sketches.build_sketches(signals, ["group", "signal"], "value")


def fit_thresholds(
    sketched: DataFrame, fence: float = 3.0, min_group: int = 50
) -> DataFrame:
    """For each ``group``, a map ``limits`` from signal to its ``low`` and ``high``.

    A group of under ``min_group`` documents takes the merged sketches of its language instead, or
    of the whole corpus if that is too small as well.
    """
    sketched = checkpoint(sketched)
    scopes = explode(array(*(F.slice("group", 1, depth) for depth in range(3)))).alias(
        "scope"
    )
    merged = sketches.merge_sketches(sketched.select("*", scopes), ["scope", "signal"])
    quartiles = sketches.estimate_quantiles(
        merged, ["scope", "signal"], lower=0.25, upper=0.75
    )

    least = create_map(
        *(lit(x) for n, s in SIGNALS.items() for x in (n, s.least_spread))
    )
    margin = fence * greatest(col("upper") - col("lower"), least[col("signal")])
    low = (col("lower") - margin).alias("low")
    high = (col("upper") + margin).alias("high")
    limits = map_from_entries(collect_list(struct("signal", struct(low, high))))
    trusted = quartiles.filter((col("count") >= min_group) | (size("scope") == 0))
    fences = trusted.groupBy("scope").agg(limits.alias("limits"))

    choices = (
        sketched.select("group")
        .distinct()
        .select("group", scopes)
        .join(fences, "scope")
    )
    narrowest = max_by("limits", size("scope")).alias("limits")
    return checkpoint(choices.groupBy("group").agg(narrowest))


def _with_text_counts(documents: DataFrame, *carried: Column) -> DataFrame:
    group = array(col("lang").cast("string"), col("source").cast("string")).alias(
        "group"
    )
    counted = documents.select(
        *carried, group, text_counts(sanitized_text()).alias("counts")
    )
    return counted.select("*", "counts.*").drop("counts")


def _apply_thresholds(measured: DataFrame, thresholds: DataFrame) -> DataFrame:
    def broken(name: str) -> Column:
        limits = col("limits")[name]
        too_low = (_signal_value(name) < limits["low"]) & lit(
            SIGNALS[name].may_be_too_low
        )
        return when(too_low | (_signal_value(name) > limits["high"]), name)

    reasons = array_compact(array(*map(broken, SIGNALS)))
    # Written as a conjunction, half of it would be pushed down and measure every text once more.
    kept = size(reasons) + _fails_base_rules().cast("int") == 0
    verdict = {"base_failed": _fails_base_rules(), "kept": kept, "reasons": reasons}
    return measured.join(thresholds, "group", "left").withColumns(verdict)


def _signal_value(signal: str) -> Column:
    return try_divide(SIGNALS[signal].count, "n_words")


def _fails_base_rules() -> Column:
    repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return (col("n_words") < MIN_WORDS) | repetitive
