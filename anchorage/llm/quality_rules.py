"""Quality rules whose cutoffs keep a proven limit on wrongly rejected documents.

Every document gets simple signals: shares of symbols, capitals, repeated words
and lines, and so on.  A rule rejects a document whose signal is above a cutoff.
Cutoffs are not guessed.  For each stratum (by default the language) and rule,
labelled documents show how many good ones each cutoff of a fixed grid rejects.
A cutoff is allowed only if the exact binomial bound says, at the given
confidence, that its share of rejected good documents is below the limit.  The
limit is divided among the rules, so that it holds for all of them together, and
the error probability is divided among rules and strata (Bonferroni).  Within a
rule the bound is monotone in the cutoff, so the grid is tested in order of
strictness at no further cost.  Among the allowed cutoffs the most useful one is taken.

A stratum with too few labels to prove anything gets no cutoff and loses nothing.

Everything is built-in Spark SQL; texts never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anchorage.llm.common import SPACES, stored, whole_text, windows_of

REPEAT_WINDOW = 8

# Signals by name; all are shares, and higher is worse.
SIGNALS = {
    "symbols": "n_symbols / word_chars",
    "capitals": "n_capitals / word_chars",
    "exclamations": "n_exclamations / word_chars",
    "repeated_words": "n_repeat_words / n_words",
    "repeated_lines": "n_dup_lines / n_lines",
    "stutter": "n_stutter / n_words",
    "brevity": "1 / n_words",
}

# Candidate cutoffs, from lenient to strict: 0.95, 0.90, ... 0.05, then finer ones.
CUTOFFS = [round(0.05 * k, 2) for k in range(19, 0, -1)] + [0.04, 0.03, 0.02, 0.015, 0.01, 0.005]


def text_counts(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``docs`` and the counts that the signals need.

    ``docs`` needs ``text``.  A null text counts as empty and gives zeros.
    Repeated words are those inside an eight-word window that occurs at least
    twice in the text, the first occurrence included.
    """
    words = docs.select(
        *keep,
        F.expr(f"array_remove(split(body, '{SPACES}+'), '')".replace("\\", "\\\\")).alias("words"),
        F.expr("filter(split(body, '\\n'), line -> line rlike '[^\\\\x20\\\\x09-\\\\x0D]')").alias("lines"),
        F.char_length(F.regexp_replace("body", "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.char_length(F.regexp_replace("body", r"\P{Lu}+", "")).alias("n_capitals"),
        F.char_length(F.regexp_replace("body", "[^!]+", "")).alias("n_exclamations"),
    )
    rest = ["n_symbols", "n_capitals", "n_exclamations"]
    hashed = words.select(
        *keep, *rest,
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.expr("transform(words, x -> xxhash64(x))").alias("words"),
    )
    rest += ["n_words", "word_chars", "n_lines", "n_dup_lines"]
    windows = hashed.select(
        *keep, *rest,
        F.expr("size(filter(words, (x, i) -> x = get(words, i - 1)))").alias("n_stutter"),
        F.expr(windows_of("words", REPEAT_WINDOW)).alias("runs"),
    )
    rest.append("n_stutter")
    # Only texts in which some window occurs twice pay for sorting their windows.
    ranked = windows.select(*keep, *rest, F.expr(
        "if(size(array_distinct(runs)) = size(runs), array(),"
        " sort_array(transform(runs, (x, i) -> struct(x as run, i as at))))").alias("runs"))
    starts = ranked.select(*keep, *rest, F.expr(
        "sort_array(transform(filter(runs, (x, i) -> x.run = get(runs, i - 1).run or x.run = get(runs, i + 1).run),"
        " x -> x.at))").alias("starts"))
    covered = f"least({REPEAT_WINDOW}, coalesce(get(starts, i + 1) - x, {REPEAT_WINDOW}))"
    return starts.select(*keep, *rest, F.expr(
        f"aggregate(transform(starts, (x, i) -> {covered}), 0L, (sum, x) -> sum + x)").alias("n_repeat_words"))


def _log_gamma(x: str) -> str:
    """SQL for the logarithm of the gamma function of x > 0 (Stirling's series above 8)."""
    z = f"({x} + 8)"
    shift = " + ".join(f"ln({x} + {k})" for k in range(8))
    return (f"(({z} - 0.5D) * ln({z}) - {z} + {0.9189385332046727}D + 1 / (12D * {z})"
            f" - 1 / (360D * {z} * {z} * {z}) + 1 / (1260D * {z} * {z} * {z} * {z} * {z}) - ({shift}))")


def binomial_tail(k: str, n: str, p: float) -> str:
    """SQL for the probability of at most ``k`` successes in ``n`` trials of probability ``p``.

    Exact to about 12 digits for k below n * p.  At or above n * p it returns 1:
    such counts can prove nothing.  Terms beyond 40 standard deviations are
    below the precision of a double and are not summed.
    """
    n_, k_ = f"cast({n} as double)", f"cast({k} as double)"
    log_term = (f"{_log_gamma(f'({n_} + 1)')} - {_log_gamma(f'({k_} + 1)')} - {_log_gamma(f'({n_} - {k_} + 1)')}"
                f" + {k_} * ln({p}D) + ({n_} - {k_}) * ln(1 - {p}D)")
    last = f"greatest(0, {k} - cast(40 * sqrt({n_} * {p}D) as bigint) - 100)"
    ratio = f"cast(j as double) * (1 - {p}D) / (({n_} - j + 1) * {p}D)"
    series = (f"aggregate(sequence({k}, {last}, -1), struct(1D as term, 0D as total),"
              f" (a, j) -> struct(a.term * {ratio} as term, a.total + a.term as total), a -> a.total)")
    return f"if({k_} >= {n_} * {p}D, 1D, least(1D, exp({log_term}) * {series}))"


def certified_cutoffs(counts: DataFrame, labels: DataFrame, limit: float = 0.05, error: float = 0.05,
                      price: float = 20.0) -> DataFrame:
    """The cutoffs of each stratum: ``stratum`` and ``cutoffs``, a map from rule to cutoff.

    ``counts`` has ``doc_id``, ``stratum`` and the columns of :func:`text_counts`;
    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad).  With probability
    1 - ``error``, in no stratum do the cutoffs together reject more than the
    share ``limit`` of good documents.  Among allowed cutoffs, the one with the
    most rejected bad documents wins, where each rejected good one costs
    ``price`` bad ones; ties go to the more lenient.  Null labels are ignored; a
    document with several labels counts as good if one of them is.
    """
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(
        F.max("quality").alias("quality"))
    signals = F.array(*[
        F.struct(F.lit(name).alias("rule"), F.expr(f"coalesce(try_divide({share.replace(' / ', ', ')}), 0D)").alias("x"))
        for name, share in SIGNALS.items()])
    grid = F.array(*[F.lit(c) for c in CUTOFFS])
    rows = counts.join(known, "doc_id").select("stratum", "quality", F.explode(signals).alias("s")).select(
        "stratum", "quality", "s.rule",
        F.try_element_at(F.filter(grid, lambda c: F.col("s.x") > c), F.lit(1)).alias("cutoff"))
    tally = rows.groupBy("stratum", "rule", "cutoff").agg(
        F.sum("quality").cast("long").alias("good"), F.sum(1 - F.col("quality")).cast("long").alias("bad"))
    # A few hundred rows for each stratum from here on.  A null cutoff: no cutoff rejects these documents.
    tested = tally.selectExpr(
        "stratum", "rule", "cutoff",
        "sum(good) over (partition by stratum, rule) as all_good",
        "sum(good) over (partition by stratum, rule order by cutoff desc nulls last) as good",
        "sum(bad) over (partition by stratum, rule order by cutoff desc nulls last) as bad",
    ).crossJoin(F.broadcast(tally.agg(F.count_distinct("stratum").alias("strata")))).where("cutoff is not null")
    share = limit / len(SIGNALS)
    allowed = tested.where(f"{binomial_tail('good', 'all_good', share)} <= {error / len(SIGNALS)}D / strata")
    worth = F.col("bad") - price * F.col("good")
    best = allowed.where(worth > 0).groupBy("stratum", "rule").agg(
        F.max(F.struct(worth.alias("worth"), "cutoff")).alias("best"))
    return best.groupBy("stratum").agg(
        F.map_from_entries(F.collect_list(F.struct("rule", "best.cutoff"))).alias("cutoffs"))


def judged(counts: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """``counts`` with ``base_failed``, ``failed_rules`` (names, sorted) and ``kept``.

    ``base_failed``: fewer than 20 words, or more than 30 % of them repeated.
    """
    tests = [F.when(F.expr(f"coalesce(try_divide({share.replace(' / ', ', ')}), 0D)")
                    > F.try_element_at("cutoffs", F.lit(name)), F.lit(name)) for name, share in sorted(SIGNALS.items())]
    # One row for each stratum with cutoffs: the stored table's size decides how it is joined.
    return (counts.join(stored(cutoffs, "cutoffs"), "stratum", "left")
            .withColumn("base_failed", F.expr("n_words < 20 or 100 * n_repeat_words > 30 * n_words"))
            .withColumn("failed_rules", F.array_compact(F.array(*tests)))
            .withColumn("kept", F.when(F.size("failed_rules") > 0, False).otherwise(~F.col("base_failed")))
            .drop("cutoffs"))


def quality_verdicts(docs: DataFrame, labels: DataFrame, stratum: str = "lang", **limits: float) -> DataFrame:
    """One row for each document: ``doc_id``, its counts, ``base_failed``, ``kept`` and ``failed_rules``.

    Repeated rows are judged each; a null ``doc_id`` is judged too, but never
    used as a labelled example.  Other columns of ``docs`` are not read.
    """
    plain = docs.select("doc_id", F.coalesce(F.col(stratum), F.lit("")).alias("stratum"), whole_text().alias("body"))
    counts = stored(text_counts(plain, ["doc_id", "stratum"]), "text-counts")
    return judged(counts, certified_cutoffs(counts, labels, **limits)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "failed_rules")


def keep_good(docs: DataFrame, labels: DataFrame, stratum: str = "lang", **limits: float) -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns, whatever these are called."""
    plain = docs.select(F.struct("*").alias("doc"), "doc_id", F.coalesce(F.col(stratum), F.lit("")).alias("stratum"),
                        whole_text().alias("body"))
    counts = stored(text_counts(plain, ["doc_id", "stratum"]), "text-counts")
    passed = judged(text_counts(plain, ["doc", "stratum"]), certified_cutoffs(counts, labels, **limits))
    return passed.where("kept").select("doc.*")
