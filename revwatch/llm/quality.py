"""Quality rules with cutoffs calibrated to bound the false rejection rate in each stratum.

Two base rules are fixed. The other cutoffs are calibrated on labelled documents following Learn
then Test (Angelopoulos et al., 2021). A candidate is a rule set at one strictness level. It is
certified for a stratum if an exact binomial test rejects the hypothesis that its false rejection
rate exceeds the limit. The levels of a rule set are nested, so they form a fixed-sequence test; a
Bonferroni correction splits the error probability across rule sets and strata. All guarantees
therefore hold simultaneously, so the best certified candidate can be selected.

This assumes that labelled and unlabelled documents have the same distribution within a stratum.
Everything here runs as built-in Spark expressions.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revwatch.llm.corpus import (
    WORD_PATTERN,
    nest_rows,
    null_to_empty,
    read_corpus,
    unnest_rows,
    unique_column_name,
    words,
)
from revwatch.operators.joins import lookup_join
from revwatch.sources.workspace import materialize_step, temporary_steps

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_FALSE_REJECTION = 0.05
ERROR_PROBABILITY = 0.05

_SYMBOL_PATTERN = "[#*$%&|<>]"


@dataclass(frozen=True)
class QualityRule:
    """A rule that rejects documents whose `signal`, a SQL expression, crosses a cutoff. Nulls pass.

    `ladder` lists the candidate cutoffs from lenient to strict, so descending cutoffs reject high
    values and ascending cutoffs reject low values.
    """

    name: str
    signal: str
    ladder: tuple[float, ...]

    def __post_init__(self) -> None:
        ascending = tuple(sorted(set(self.ladder)))
        if len(ascending) < 2 or tuple(self.ladder) not in (ascending, ascending[::-1]):
            raise ValueError(f"the ladder of {self.name} must rise or fall throughout")

    def rejects(self, cutoff: Column | float) -> Column:
        signal = F.expr(self.signal)
        is_rejected = (
            signal > cutoff if self.ladder[0] > self.ladder[-1] else signal < cutoff
        )
        return F.coalesce(is_rejected, F.lit(False))


_MEAN_WORD_LENGTH_SQL = "try_divide(word_chars, n_words)"
RULES = (
    QualityRule(
        "symbols",
        "try_divide(n_symbols, n_words)",
        (2, 1, 0.5, 0.25, 0.15, 0.1, 0.05, 0.02),
    ),
    QualityRule("long_words", _MEAN_WORD_LENGTH_SQL, (20, 15, 12, 10, 9, 8, 7, 6.5)),
    QualityRule(
        "short_words", _MEAN_WORD_LENGTH_SQL, (1.5, 2, 2.5, 3, 3.25, 3.5, 3.75, 4)
    ),
    QualityRule(
        "dup_lines",
        "try_divide(n_dup_lines, n_lines)",
        (0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2, 0.1),
    ),
    QualityRule(
        "repeat_words",
        "try_divide(n_repeat_words, n_words)",
        (0.45, 0.4, 0.35, 0.3, 0.25, 0.2, 0.15, 0.1),
    ),
)


def with_quality_signals(docs: DataFrame) -> DataFrame:
    """Add `base_failed` and the `text` counts used by the rules (zero for null or empty text).

    `n_words` and `word_chars` count words and their code points; `n_symbols` counts characters in
    `#*$%&|<>`. `n_lines` counts lines with a word, and `n_dup_lines` those that duplicate an earlier
    line. `n_repeat_words` counts the words covered by trigrams that occur more than once in the text.
    """
    temp_columns = [
        unique_column_name(docs, name) for name in ("words", "lines", "triples")
    ]
    tokens, lines, trigrams = map(F.col, temp_columns)
    temp_exprs = (
        words("text"),
        F.filter(
            F.split(null_to_empty("text"), "\n"), lambda line: line.rlike(WORD_PATTERN)
        ),
        _sorted_trigrams(tokens),
    )
    for name, expr in zip(temp_columns, temp_exprs):
        # Wrap in explode so the expression is evaluated once per row, not per element in a lambda.
        docs = docs.withColumn(name, F.explode(F.array(expr)))
    counts = {
        "n_words": F.size(tokens),
        "word_chars": F.length(F.array_join(tokens, "")),
        "n_symbols": F.regexp_count(null_to_empty("text"), F.lit(_SYMBOL_PATTERN)),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(trigrams),
    }
    with_counts = docs.withColumns(
        {name: count.cast("long") for name, count in counts.items()}
    )
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    is_short = F.col("n_words") < MIN_WORDS
    return with_counts.drop(*temp_columns).withColumn(
        "base_failed", is_short | is_repetitive
    )


def _sorted_trigrams(tokens: Column) -> Column:
    """Return sorted trigrams with positions. The two trailing ones are null-padded and never match."""
    size = F.size(tokens)
    shifted = [
        F.slice(tokens, start + 1, size).alias(f"word{start}") for start in range(3)
    ]
    positions = F.sequence(F.lit(1), F.greatest(size, F.lit(1))).alias("place")
    return F.sort_array(F.arrays_zip(*shifted, positions))


def _count_repeated_words(trigrams: Column) -> Column:
    def equals_next(index: Column) -> Column:
        current = F.get(trigrams, index)
        following = F.get(trigrams, index + 1)
        first, second, third = (
            current[f"word{n}"] == following[f"word{n}"] for n in range(3)
        )
        return third & second & first

    def get_word_positions(index: Column) -> Column:
        return F.array(
            *(
                trigrams[index + offset]["place"] + n
                for offset in (0, 1)
                for n in range(3)
            )
        )

    duplicate_indices = F.filter(
        F.sequence(F.lit(0), F.size(trigrams) - 1), equals_next
    )
    return F.size(
        F.array_distinct(F.flatten(F.transform(duplicate_indices, get_word_positions)))
    )


def binomial_cdf(successes: Column, trials: Column, probability: float) -> Column:
    """Compute the exact binomial CDF at `successes`, summing in log space to avoid underflow."""
    log_odds = F.log(F.lit(probability / (1 - probability)))

    def add_term(acc: Column, count: Column) -> Column:
        term = acc["term"] + F.log((trials - count + 1) / count) + log_odds
        total = F.greatest(acc["total"], term) + F.log1p(
            F.exp(-F.abs(acc["total"] - term))
        )
        return F.struct(term.alias("term"), total.alias("total"))

    log_p_zero = trials * F.log1p(F.lit(-probability))
    counts = F.array_remove(F.sequence(F.lit(0), successes), 0)
    log_sum = F.aggregate(
        counts, F.struct(log_p_zero.alias("term"), log_p_zero.alias("total")), add_term
    )
    return F.exp(log_sum["total"])


def calibrate_cutoffs(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    rules: Sequence[QualityRule] = RULES,
    max_false_rejection: float = MAX_FALSE_REJECTION,
    error_probability: float = ERROR_PROBABILITY,
) -> DataFrame:
    """Return `cutoffs` by rule name, with test statistics, per `stratum` with a certified candidate.

    With probability at least 1 - `error_probability`, no stratum's cutoffs reject more than
    `max_false_rejection` of the good documents that pass the base rules. Among certified candidates,
    select the one that maximises bad minus good rejections. Ties go to fewer rules, then to the
    more lenient level.

    `labels` has `doc_id` and `quality` (0 for bad). Null ids and labels are ignored, and a document
    with conflicting labels is bad. Duplicate rows count once. Null is treated as its own stratum.
    """
    if not (0 < max_false_rejection < 1 and 0 < error_probability < 0.5):
        raise ValueError(
            "the rejection rate must lie in (0, 1), the error probability in (0, 0.5)"
        )
    if len({len(rule.ladder) for rule in rules}) != 1:
        raise ValueError("there must be rules, and their ladders must be equally long")
    rule_indices = range(len(rules))
    rule_sets = [
        list(subset)
        for size in rule_indices
        for subset in combinations(rule_indices, size + 1)
    ]
    with temporary_steps(docs.sparkSession) as store:
        level_counts = store(_count_by_levels_passed(docs, labels, stratum, rules))
        num_tests = max(1, level_counts.select("stratum").distinct().count()) * len(
            rule_sets
        )
        good_rejected = F.col("good_rejected")
        num_good = F.col("n_good")
        benefit = F.col("bad_rejected") - good_rejected
        rank_window = Window.partitionBy("stratum").orderBy(
            -benefit, F.size("rules"), "level", "rules"
        )
        return materialize_step(
            _evaluate_candidates(level_counts, rule_sets, len(rules[0].ladder))
            .filter((benefit > 0) & (good_rejected < num_good * max_false_rejection))
            .withColumn(
                "p_value", binomial_cdf(good_rejected, num_good, max_false_rejection)
            )
            .filter(F.col("p_value") <= error_probability / num_tests)
            .withColumn("place", F.row_number().over(rank_window))
            .filter(F.col("place") == 1)
            .withColumn("cutoffs", _build_cutoff_map(rules))
            .drop("place", "rules", "level")
        )


def _count_by_levels_passed(
    docs: DataFrame, labels: DataFrame, stratum: str, rules: Sequence[QualityRule]
) -> DataFrame:
    """Count labelled documents by stratum, label and the number of levels `passed` per rule."""
    doc_labels = labels.filter("quality IS NOT NULL").groupBy("doc_id")
    doc_labels = doc_labels.agg(F.bool_and(F.col("quality") != 0).alias("good"))
    texts = docs.select("doc_id", "text", F.col(stratum).alias("stratum"))
    levels_passed = [
        sum((~rule.rejects(cutoff)).cast("int") for cutoff in rule.ladder)
        for rule in rules
    ]
    return (
        with_quality_signals(lookup_join(texts, doc_labels, ["doc_id"], "inner"))
        .select(
            "doc_id",
            "stratum",
            "good",
            "base_failed",
            F.array(*levels_passed).alias("passed"),
        )
        .groupBy("stratum", "good", "passed")
        .agg(
            F.count_distinct(F.when(~F.col("base_failed"), F.col("doc_id"))).alias(
                "count"
            )
        )
    )


def _evaluate_candidates(
    level_counts: DataFrame, rule_sets: list[list[int]], num_levels: int
) -> DataFrame:
    is_good = F.col("good")
    is_rejected = F.exists(
        "rules", lambda rule_index: F.col("passed")[rule_index] <= F.col("level")
    )
    conditions = {
        "n_good": is_good,
        "good_rejected": is_good & is_rejected,
        "n_bad": ~is_good,
        "bad_rejected": ~is_good & is_rejected,
    }
    counts = [
        F.sum(condition.cast("int") * F.col("count")).alias(name)
        for name, condition in conditions.items()
    ]
    return (
        level_counts.withColumn("rules", F.explode(F.lit(rule_sets)))
        .withColumn("level", F.explode(F.lit(list(range(num_levels)))))
        .groupBy("stratum", "rules", "level")
        .agg(*counts)
    )


def _build_cutoff_map(rules: Sequence[QualityRule]) -> Column:
    names = F.lit([rule.name for rule in rules])
    cutoff_grid = F.lit([[float(cutoff) for cutoff in rule.ladder] for rule in rules])
    entries = F.transform(
        "rules", lambda i: F.struct(names[i], cutoff_grid[i][F.col("level")])
    )
    return F.map_from_entries(entries)


def apply_rules(
    docs: DataFrame,
    calibration: DataFrame,
    stratum: str = "lang",
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """Add the quality signals, the names of the `failed` calibrated rules, and a `kept` flag.

    Rows are evaluated independently. A value equal to its cutoff passes. Strata without certified
    cutoffs, such as those with too few labels, use only the base rules.
    """
    with_signals = nest_rows(with_quality_signals(docs), stratum=F.col(stratum))
    stratum_cutoffs = calibration.select("stratum", "cutoffs")
    cutoffs_col = unique_column_name(docs, "cutoffs")
    joined = lookup_join(with_signals, stratum_cutoffs, ["stratum"], match_nulls=True)
    failed_rules = [
        F.when(rule.rejects(F.col(cutoffs_col)[rule.name]), rule.name) for rule in rules
    ]
    passes_all_rules = ~F.col("base_failed") & (F.size("failed") == 0)
    return (
        unnest_rows(joined, **{cutoffs_col: F.col("cutoffs")})
        .withColumn("failed", F.array_compact(F.array(*failed_rules)))
        # The explode blocks pushdown of filters on `kept`, which would recompute all signals.
        .withColumn("kept", F.explode(F.array(passes_all_rules)))
        .drop(cutoffs_col)
    )


def run_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's signals and pass/fail flags, using cutoffs calibrated per language."""
    docs = read_corpus(spark, data_dir, "documents")
    evaluated_docs = apply_rules(
        docs, calibrate_cutoffs(docs, read_corpus(spark, data_dir, "labels"))
    )
    signal_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated_docs.select("doc_id", *signal_columns, "base_failed", "kept")
