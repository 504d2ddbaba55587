"""Quality rules: plain counts of each text, then robust multivariate outliers.

Everything here is DataFrame functions. The counts come from one pass over the texts without
a shuffle. Outliers are judged per language and source by the minimum covariance determinant:
starting from medians, concentration steps keep the share of documents closest to the centre
and estimate centre and covariance from these alone, so the documents to be rejected cannot
widen the estimate that judges them. A step is one aggregation of narrow rows into distance
bins, combined before the shuffle; no group is gathered, however large its source is.
"""

from __future__ import annotations

from functools import partial, reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import work_dir

#: Words of a window, a power of two.
WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

#: Standard deviations that a statistic has at least: texts of one source often agree exactly.
FLOORS = {"word_length": 0.10, "symbols": 0.10, "dup_lines": 0.35, "repeats": 0.10}
#: Share of documents that the estimates rest on, and the factor that makes the covariance of
#: the innermost 75 % of a four-dimensional normal distribution that of all of it.
CORE_SHARE = 0.75
CONSISTENCY = 1.49
STEPS = 3
#: Squared distance beyond which a document is an outlier: the chi-square quantile for four
#: statistics that one in a million normal documents exceeds.
MAX_DISTANCE = 33.38
#: Groups with fewer documents have no estimate of their own and are judged by a wider group's.
MIN_GROUP = 30


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once per row."""
    return F.transform(F.array(value), body)[0]


def _neighbours_hashed(apart: int, hashes: Column) -> Column:
    left = F.size(hashes) - apart
    return F.zip_with(F.slice(hashes, F.lit(1), left), F.slice(hashes, F.lit(apart + 1), left), lambda a, b: F.xxhash64(a, b))


def _repeated_words(words: Column) -> Column:
    """Words covered by windows that occur twice or more in ``words``."""
    def covered(hashes: Column) -> Column:
        def of_sorted(s: Column) -> Column:
            twice = F.filter(s, lambda x, i: (F.get(s, i - 1)["h"] == x["h"]) | (F.get(s, i + 1)["h"] == x["h"]))
            return _let(F.sort_array(F.transform(twice, lambda x: x["i"])), lambda at: F.aggregate(
                F.transform(at, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - p, F.lit(WINDOW)))),
                F.lit(0), lambda a, b: a + b))
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(_let(ordered, of_sorted))

    # Hashes of runs of 1, 2, 4 and 8 words, each from two neighbours of the one before.
    windows = F.transform(words, lambda w: F.xxhash64(w))
    run = 1
    while run < WINDOW:
        windows = _let(windows, partial(_neighbours_hashed, run))
        run *= 2
    return F.when(F.size(words) <= WINDOW, 0).otherwise(_let(windows, covered))


def text_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the text, with ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words`` (long) and ``base_failed``.

    A null text has no words. Columns of ``docs`` with these names are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    words = F.col("_words")
    lines = F.filter(F.split("_whole", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counts = F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("_whole", r"[^#*$%&|<>]++", "")).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _let(words, _repeated_words).cast("long").alias("n_repeat_words"))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    given = [F.col(f"`{c}`") for c in docs.columns if c not in (text, "base_failed", *names)]
    return (docs.select(*given, whole.alias("_whole"), F.array_remove(F.split(whole, r"[\x20\x09-\x0D]+"), "").alias("_words"))
            .select(*given, counts.alias("_counts"))
            .select("*", "_counts.*").drop("_counts")
            .withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                        | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))))


def _statistics() -> dict[str, Column]:
    """The statistic vector, transformed so that ordinary texts are near normal."""
    n = F.greatest(F.col("n_words"), F.lit(1))
    return {"word_length": F.log(F.greatest(F.col("word_chars"), F.lit(1)) / n),
            "symbols": F.sqrt(F.col("n_symbols") / n),
            "dup_lines": F.log1p(F.col("n_dup_lines").cast("double")),
            "repeats": F.sqrt(F.col("n_repeat_words") / n)}


def _distance(size: int) -> Column:
    """Squared Mahalanobis distance of x to centre m, given the Cholesky factor l."""
    solved: list[Column] = []
    for i in range(size):
        rest = reduce(add, [F.col(f"_l{i}{j}") * solved[j] for j in range(i)], F.lit(0.0))
        solved.append((F.col(f"_x{i}") - F.col(f"_m{i}") - rest) / F.col(f"_l{i}{i}"))
    return reduce(add, [z * z for z in solved])


def _factored(estimates: DataFrame, keys: list[str], size: int) -> DataFrame:
    """Centre and Cholesky factor from means ``_m`` and covariances ``_c``."""
    for i in range(size):
        for j in range(i + 1):
            rest = reduce(add, [F.col(f"_l{i}{k}") * F.col(f"_l{j}{k}") for k in range(j)], F.lit(0.0))
            value = F.col(f"_c{i}{j}") - rest
            estimates = estimates.withColumn(
                f"_l{i}{j}", F.sqrt(F.greatest(value, F.lit(1e-6))) if i == j else value / F.col(f"_l{j}{j}"))
    return estimates.select(*keys, "_n", *[f"_m{i}" for i in range(size)],
                            *[f"_l{i}{j}" for i in range(size) for j in range(i + 1)])


def _with_estimates(rows: DataFrame, estimates: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    named = estimates.select(*[F.col(k).alias(f"{k}_of") for k in keys], *[c for c in estimates.columns if c not in keys])
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"{k}_of")) for k in keys])
    return rows.join(named, same, how).drop(*[f"{k}_of" for k in keys])


def _estimates(rows: DataFrame, keys: list[str], floors: list[float]) -> DataFrame:
    """Minimum-covariance-determinant centre and covariance factor of x per group."""
    size = len(floors)
    pairs = [(i, j) for i in range(size) for j in range(i + 1)]
    middle = rows.groupBy(*keys).agg(F.count("*").alias("_n"), *[
        F.percentile_approx(f"_x{i}", [0.25, 0.5, 0.75], 1000).alias(f"_q{i}") for i in range(size)])
    start = middle.select(*keys, "_n", *[F.col(f"_q{i}")[1].alias(f"_m{i}") for i in range(size)], *[
        (F.pow(F.greatest((F.col(f"_q{i}")[2] - F.col(f"_q{i}")[0]) / 1.349, F.lit(floors[i])), 2)
         if i == j else F.lit(0.0)).alias(f"_c{i}{j}") for i, j in pairs])
    estimates = _factored(start, keys, size)
    for _ in range(STEPS):
        # Bins of about 5 % in squared distance; sums per bin are all that a step needs.
        near = (_with_estimates(rows, estimates, keys)
                .withColumn("_bin", F.floor(F.log(_distance(size) + 1e-3) * 20)))
        bins = near.groupBy(*keys, "_bin").agg(
            F.count("*").alias("_k"), *[F.sum(f"_x{i}").alias(f"_s{i}") for i in range(size)],
            *[F.sum(F.col(f"_x{i}") * F.col(f"_x{j}")).alias(f"_p{i}{j}") for i, j in pairs])
        group = Window.partitionBy(*keys)
        inner = (bins.withColumn("_n", F.sum("_k").over(group))
                 .withColumn("_inside", F.sum("_k").over(group.orderBy("_bin")) - F.col("_k"))
                 .where(F.col("_inside") < CORE_SHARE * F.col("_n")))
        sums = inner.groupBy(*keys).agg(
            F.first("_n").alias("_n"), F.sum("_k").alias("_k"), *[F.sum(f"_s{i}").alias(f"_s{i}") for i in range(size)],
            *[F.sum(f"_p{i}{j}").alias(f"_p{i}{j}") for i, j in pairs])
        mean = {i: F.col(f"_s{i}") / F.col("_k") for i in range(size)}
        estimates = _factored(sums.select(
            *keys, "_n", *[mean[i].alias(f"_m{i}") for i in range(size)],
            *[(CONSISTENCY * (F.col(f"_p{i}{j}") / F.col("_k") - mean[i] * mean[j])
               + F.lit(floors[i] ** 2 if i == j else 0.0)).alias(f"_c{i}{j}") for i, j in pairs]), keys, size)
    return estimates


def _nearest_estimates(rows: DataFrame, keys: list[str], floors: list[float]) -> DataFrame:
    """For each group the estimate of the narrowest group around it that is large enough.

    Wider groups leave out the last keys one by one, down to all documents.
    """
    def widened(frame: DataFrame) -> DataFrame:
        wide = frame.withColumn("_wide", F.explode(F.array(*map(F.lit, range(len(keys) + 1)))))
        return wide.withColumns({k: F.when(F.col("_wide") < len(keys) - i, F.col(k)) for i, k in enumerate(keys)})

    estimates = _estimates(widened(rows), ["_wide", *keys], floors).where(F.col("_n") >= MIN_GROUP)
    own = {k: f"{k}_own" for k in keys}
    groups = rows.groupBy(*keys).agg(*[F.first(k).alias(o) for k, o in own.items()])
    found = [c for c in estimates.columns if c not in ("_wide", *keys)]
    near = _with_estimates(widened(groups), estimates, ["_wide", *keys]).groupBy(*own.values()).agg(
        F.min_by(F.struct(*found), "_wide").alias("_found"))
    return near.select(*[F.col(o).alias(k) for k, o in own.items()], "_found.*")


def judge(docs: DataFrame, text: str = "text", groups: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """Counts of every document (see ``text_counts``) with ``distance`` and ``kept``.

    A document is kept if it passes the plain rules and its squared Mahalanobis distance within
    its group is at most ``MAX_DISTANCE``. Only documents that pass the plain rules enter the
    estimates; the others have a null distance. Groups below ``MIN_GROUP`` are judged by all
    documents of the first group column's value, or by the whole table if these are too few as well;
    a table below ``MIN_GROUP`` has no distances.

    Null groups are groups of their own, repeated rows are judged each, and an empty table gives
    an empty result. Given columns keep their names, but those that the result adds are replaced.
    The counts are saved once, without texts, in the shared folder.
    """
    work_dir(docs.sparkSession)
    keys = [f"_g{i}" for i in range(len(groups))]
    own = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "distance", "kept")
    kept = [c for c in docs.columns if c not in (text, *own)]
    # Given columns travel in one struct, so that no name can clash with those used here.
    counted = text_counts(docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("_given"), F.col(text).alias("_text"),
                                      *[F.col(g).alias(k) for g, k in zip(groups, keys, strict=True)]), "_text")
    floors = list(FLOORS.values())
    rows = counted.select("*", *[x.alias(f"_x{i}") for i, x in enumerate(_statistics().values())]).checkpoint()
    estimates = _nearest_estimates(rows.where(~F.col("base_failed")), keys, floors)
    judged = _with_estimates(rows, estimates, keys, "left")
    return (judged.withColumn("distance", F.when(~F.col("base_failed"), _distance(len(floors))))
            .withColumn("kept", ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= MAX_DISTANCE))
            .select(*[F.col("_given").getField(c).alias(c) for c in kept], *own))
