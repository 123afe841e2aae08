"""Quality rules: robust multivariate outliers among document statistics.

Every document gets four statistics (symbols, repeated lines, repeated word
windows, word length). For each language and source the minimum covariance
determinant estimator finds the centre and scatter of the most concentrated
three quarters of its documents; a document whose Mahalanobis distance from
that centre is too large is rejected. Fixed base rules reject very short and
very repetitive texts first.

All of it is DataFrame work: texts are read once by built-in functions, and
each concentration step is a grouped sum over a thin table of statistics, so
a source with most of the rows costs no single task more than the others.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netlens.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5

#: Share of a group's documents that the scatter is estimated from.
CORE_SHARE = 0.75
#: Concentration steps; the determinant settles within a few.
STEPS = 4
#: Weight, in documents, of the scatter pooled over all groups in each group's own.
POOLED_DOCUMENTS = 50
#: Clean documents beyond the cut-off, if their statistics were normal.
TAIL = 0.01

#: Statistic: (transformed value, spread below which differences don't count).
FEATURES = {
    "symbols": (lambda: F.log1p(F.col("n_symbols") / (F.col("n_words") + 10)), 0.04),
    "lines": (lambda: F.log1p(F.col("n_dup_lines") / (F.col("n_words") + 50)), 0.01),
    "repeats": (lambda: F.log1p(F.col("n_repeat_words") / (F.col("n_words") + 50)), 0.06),
    "length": (lambda: F.log((F.col("word_chars") + 250) / (F.col("n_words") + 50)), 0.06),
}
GROUP = ["lang", "source"]


def text_statistics(docs: DataFrame, keep: list[str | Column]) -> DataFrame:
    """``keep`` plus n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words of ``text``.

    A null or empty text has zeros. ``n_repeat_words`` counts the words that lie
    in a five-word window found at least twice in the text.
    """
    names = [docs.select(k).columns[0] for k in keep]
    out = docs.select(*keep, F.coalesce("text", F.lit("")).alias("_text"))
    out = out.select(
        *names, "_text", F.regexp_extract_all("_text", F.lit(WORD), F.lit(0)).alias("_words"),
        F.filter(F.split("_text", "\n"), lambda line: line.rlike(WORD)).alias("_lines"),
    )
    counts = [
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.translate("_text", SPACES, "")).cast("long").alias("word_chars"),
        (F.length("_text") - F.length(F.translate("_text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
    ]
    made = ["n_words", "word_chars", "n_symbols", "n_dup_lines"]
    starts = F.when(F.size("_words") >= WINDOW, F.sequence(F.lit(0), F.size("_words") - WINDOW)).otherwise(F.array().cast("array<int>"))
    window = lambda i: F.xxhash64(*(F.get("_words", i + k) for k in range(WINDOW)))
    out = out.select(*names, *counts, F.transform(starts, window).alias("_windows"))
    # Most texts repeat no window: only the others are sorted, to find equal neighbours.
    some = F.size(F.array_distinct("_windows")) < F.size("_windows")
    by_hash = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    out = out.select(*names, *made, F.when(some, by_hash).alias("_sorted"))
    same = lambda e, k: F.coalesce(e["h"] == F.get("_sorted", k)["h"], F.lit(False))
    twice = F.filter("_sorted", lambda e, k: same(e, k - 1) | same(e, k + 1))
    out = out.select(*names, *made, F.sort_array(F.transform(twice, lambda e: e["i"])).alias("_at"))
    reach = F.transform("_at", lambda i, k: F.least(F.lit(WINDOW), F.coalesce(F.get("_at", k + 1) - i, F.lit(WINDOW))))
    words = F.aggregate(reach, F.lit(0).cast("long"), lambda total, n: total + n)
    return out.select(*names, *made, F.coalesce(words, F.lit(0)).cast("long").alias("n_repeat_words"))


def base_failed() -> Column:
    """Fewer than ten words, or more than a fifth of them in repeated windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def _chi2_cdf(x: float, dims: int) -> float:
    """Chi-squared distribution function for an even number of dimensions."""
    return 1 - math.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k) for k in range(dims // 2))


def _chi2_quantile(p: float, dims: int) -> float:
    low, high = 0.0, 1000.0
    for _ in range(100):
        mid = (low + high) / 2
        low, high = (mid, high) if _chi2_cdf(mid, dims) < p else (low, mid)
    return high


def _pairs() -> list[tuple[str, str]]:
    names = list(FEATURES)
    return [(a, b) for i, a in enumerate(names) for b in names[: i + 1]]


def _with_factor(groups: DataFrame) -> DataFrame:
    """Add the Cholesky factor ``l_a_b`` of each group's scatter ``c_a_b``."""
    names = list(FEATURES)
    for i, a in enumerate(names):
        for j, b in enumerate(names[: i + 1]):
            rest = F.col(f"c_{a}_{b}")
            for k in names[:j]:
                rest = rest - F.col(f"l_{a}_{k}") * F.col(f"l_{b}_{k}")
            groups = groups.withColumn(f"l_{a}_{b}", F.sqrt(F.greatest(rest, F.lit(1e-12))) if a == b else rest / F.col(f"l_{b}_{b}"))
    return groups


def _distance(rows: DataFrame) -> DataFrame:
    """Add the squared Mahalanobis distance to rows that carry their group's centre and factor."""
    names = list(FEATURES)
    for i, a in enumerate(names):
        rest = F.col(a) - F.col(f"m_{a}")
        for b in names[:i]:
            rest = rest - F.col(f"l_{a}_{b}") * F.col(f"z_{b}")
        rows = rows.withColumn(f"z_{a}", rest / F.col(f"l_{a}_{a}"))
    return rows.withColumn("distance", sum((F.col(f"z_{a}") ** 2 for a in names), F.lit(0.0)))


def _in_group(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Each row with its group's estimates; null languages and sources are groups too."""
    groups = groups.select(*(F.col(g).alias(f"g_{g}") for g in GROUP), *(c for c in groups.columns if c not in GROUP))
    on = [F.col(g).eqNullSafe(F.col(f"g_{g}")) for g in GROUP]
    return rows.join(groups, on, "left").drop(*(f"g_{g}" for g in GROUP))


def _scatter(core: DataFrame, correction: float) -> DataFrame:
    """Centre and scatter of each group's core, steadied by the scatter within all groups."""
    sums = [F.count(F.lit(1)).alias("n")] + [F.avg(a).alias(f"m_{a}") for a in FEATURES]
    moments = core.groupBy(*GROUP).agg(*sums, *(F.covar_pop(a, b).alias(f"s_{a}_{b}") for a, b in _pairs()))
    pooled = moments.agg(*((F.sum(F.col("n") * F.col(f"s_{a}_{b}")) / F.sum("n")).alias(f"p_{a}_{b}") for a, b in _pairs()))
    both = moments.crossJoin(F.broadcast(pooled))  # one row
    steady = lambda a, b: (F.col("n") * F.col(f"s_{a}_{b}") + POOLED_DOCUMENTS * F.col(f"p_{a}_{b}")) / (F.col("n") + POOLED_DOCUMENTS)
    least = lambda a, b: FEATURES[a][1] ** 2 if a == b else 0.0
    return _with_factor(both.select(*GROUP, *(f"m_{a}" for a in FEATURES), *((correction * steady(a, b) + least(a, b)).alias(f"c_{a}_{b}") for a, b in _pairs())))


def fit(statistics: DataFrame) -> DataFrame:
    """Estimate each language and source's centre and scatter; one row per group.

    ``statistics`` holds lang, source and the counts of :func:`text_statistics`.
    Documents that fail the base rules take no part. The first core is the
    documents nearest to the medians; each step then keeps the documents nearest
    to the last estimate, which never enlarges the determinant.
    """
    rows = stored(statistics.where(~base_failed()).select(*GROUP, *(value().alias(a) for a, (value, _) in FEATURES.items())), "quality-features")
    dims = len(FEATURES)
    correction = CORE_SHARE / _chi2_cdf(_chi2_quantile(CORE_SHARE, dims), dims + 2)
    medians = rows.groupBy(*GROUP).agg(*(F.percentile_approx(a, 0.5, 1000).alias(f"m_{a}") for a in FEATURES))
    groups = _with_factor(medians.select("*", *(F.lit(FEATURES[a][1] ** 2 if a == b else 0.0).alias(f"c_{a}_{b}") for a, b in _pairs())))
    for _ in range(STEPS):
        near = _distance(_in_group(rows, stored(groups, "quality-groups"))).select(*GROUP, *FEATURES, "distance")
        edge = near.groupBy(*GROUP).agg(F.percentile_approx("distance", CORE_SHARE, 1000).alias("edge"))
        core = _in_group(near, edge).where(F.col("distance") <= F.col("edge"))
        groups = _scatter(core, correction)
    return stored(groups, "quality-groups")


def judge(statistics: DataFrame, groups: DataFrame) -> DataFrame:
    """``statistics`` with base_failed, distance (squared) and kept.

    Documents of a group with no estimate (all of it failed the base rules)
    have no distance and are not kept.
    """
    rows = statistics.select("*", *(value().alias(a) for a, (value, _) in FEATURES.items()))
    limit = _chi2_quantile(1 - TAIL, len(FEATURES))
    failed = base_failed()
    return _distance(_in_group(rows, groups)).select(
        *statistics.columns, failed.alias("base_failed"), "distance",
        (~failed & F.coalesce(F.col("distance") <= limit, F.lit(False))).alias("kept"),
    )


def document_quality(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, lang, source, its counts, base_failed, distance, kept."""
    statistics = stored(text_statistics(docs, ["doc_id", *GROUP]), "quality-statistics")
    return judge(statistics, fit(statistics))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns.

    The verdicts are a thin table; rows find theirs by id and a hash of content.
    Further columns may have any name.
    """
    content = F.xxhash64("text", *GROUP).alias("content")
    statistics = stored(text_statistics(docs, ["doc_id", *GROUP, content]), "quality-statistics")
    rejected = stored(judge(statistics, fit(statistics)).select("doc_id", "content", "kept"), "quality-verdicts").where("not kept")
    same = docs["doc_id"].eqNullSafe(rejected["doc_id"]) & (F.xxhash64(docs["text"], *(docs[c] for c in GROUP)) == rejected["content"])
    return docs.join(rejected, same, "left_anti")
