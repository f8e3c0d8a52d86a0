"""Hypothesis tests, contingency tables and correlations.

Spark reduces the rows to sufficient statistics (counts, means, variances,
cell counts); test statistics and p-values are column expressions over those
small results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wonlens.functions.special import chi2_upper_pvalue, t_two_sided_pvalue
from wonlens.schema import ALPHA

TTEST_SCHEMA = (
    "group_a string, group_b string, n_a bigint, n_b bigint, mean_a double, mean_b double, "
    "statistic double, df double, pvalue double, cohens_d double, significant boolean"
)


def _t_columns(na, nb, ma, mb, va, vb, equal_var: bool) -> list[Column]:
    """Statistic, degrees of freedom, two-sided p-value, pooled Cohen's d and verdict."""
    a, b = va / na, vb / nb
    pooled_var = ((na - 1) * va + (nb - 1) * vb) / (na + nb - 2)
    usable = (na >= 2) & (nb >= 2) & ((va > 0) | (vb > 0))
    if equal_var:
        stat = (ma - mb) / F.sqrt(pooled_var * (1.0 / na + 1.0 / nb))
        dof = (na + nb - 2).cast("double")
    else:
        stat = (ma - mb) / F.sqrt(a + b)
        dof = (a + b) * (a + b) / (a * a / (na - 1) + b * b / (nb - 1))
    stat = F.when(usable, stat)
    dof = F.when(usable, dof)
    p = t_two_sided_pvalue(stat, dof)
    d = F.when(usable & (pooled_var > 0), (ma - mb) / F.sqrt(pooled_var))
    return [
        stat.alias("statistic"),
        dof.alias("df"),
        p.alias("pvalue"),
        d.alias("cohens_d"),
        (p < F.lit(ALPHA)).alias("significant"),
    ]


def ttest(
    cleaned: DataFrame,
    group_a: str = "서울",
    group_b: str = "부산",
    column: str = "region",
    measure: str = "amount",
    equal_var: bool = False,
) -> DataFrame:
    """Two-sample t-test of ``measure`` between two exact labels of ``column``.

    Welch by default; ``equal_var`` gives Student's pooled test. An absent label
    raises ValueError listing the labels present.
    """
    g, x = F.col(column), F.col(measure)
    in_a, in_b = F.when(g == F.lit(group_a), x), F.when(g == F.lit(group_b), x)
    stats = cleaned.agg(
        F.count(in_a).alias("n_a"),
        F.count(in_b).alias("n_b"),
        F.avg(in_a).alias("mean_a"),
        F.avg(in_b).alias("mean_b"),
        F.var_samp(in_a).alias("v_a"),
        F.var_samp(in_b).alias("v_b"),
    )
    na, nb = F.col("n_a"), F.col("n_b")
    result = stats.select(
        F.lit(group_a).alias("group_a"),
        F.lit(group_b).alias("group_b"),
        "n_a",
        "n_b",
        "mean_a",
        "mean_b",
        *_t_columns(na, nb, F.col("mean_a"), F.col("mean_b"), F.col("v_a"), F.col("v_b"), equal_var),
    )
    row = result.first()
    if row["n_a"] == 0 or row["n_b"] == 0:
        present = [r[0] for r in cleaned.select(column).distinct().orderBy(column).collect()]
        missing = [lab for lab, n in ((group_a, row["n_a"]), (group_b, row["n_b"])) if n == 0]
        raise ValueError(f"{column} has no rows labelled {missing}; labels present: {present}")
    return cleaned.sparkSession.createDataFrame([row], TTEST_SCHEMA)


def ttest_pairs(cleaned: DataFrame, column: str = "region", measure: str = "amount") -> DataFrame:
    """Welch tests for every unordered pair of labels (label_a < label_b by code point).

    Rows are first reduced to one row of count, mean and variance per label; the
    pairs are formed over that per-label table only.
    """
    per = cleaned.groupBy(column).agg(
        F.count(measure).alias("n"), F.avg(measure).alias("m"), F.var_samp(measure).alias("v")
    )
    a = per.select(*[F.col(c).alias(f"{c}_a") for c in [column, "n", "m", "v"]])
    b = per.select(*[F.col(c).alias(f"{c}_b") for c in [column, "n", "m", "v"]])
    pairs = a.join(b, F.col(f"{column}_a") < F.col(f"{column}_b"))
    na, nb = F.col("n_a"), F.col("n_b")
    return pairs.select(
        F.col(f"{column}_a").alias("group_a"),
        F.col(f"{column}_b").alias("group_b"),
        na.alias("n_a"),
        nb.alias("n_b"),
        F.col("m_a").alias("mean_a"),
        F.col("m_b").alias("mean_b"),
        *_t_columns(na, nb, F.col("m_a"), F.col("m_b"), F.col("v_a"), F.col("v_b"), False),
    )


def expected_count(row_total: Column, col_total: Column, n: Column) -> Column:
    """Count of a cell if both columns were independent; in double, since two margins can exceed 64 bits when multiplied."""
    return row_total.cast("double") * col_total / n


def contingency_cells(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Observed and expected counts on the full level grid of each column pair.

    One scan tags every row once per pair and counts cells with partial
    aggregation; rows with a null on either side of a pair are left out of it.
    Levels and margins come from those few cell counts (the cell exchange is
    planned once and reused), and the grid of each pair is its row levels
    joined to its column levels on the pair id.
    Returns ``pair, a, b, observed, expected, n``.
    """
    tagged = F.array(
        *[
            F.struct(F.lit(i).alias("pair"), F.col(x).cast("string").alias("a"), F.col(y).cast("string").alias("b"))
            for i, (x, y) in enumerate(pairs)
        ]
    )
    cells = (
        df.select(F.explode(tagged).alias("_t"))
        .select("_t.*")
        .where(F.col("a").isNotNull() & F.col("b").isNotNull())
        .groupBy("pair", "a", "b")
        .agg(F.count(F.lit(1)).alias("observed"))
    )
    rows = cells.groupBy("pair", "a").agg(F.sum("observed").alias("row_total"))
    cols = cells.groupBy("pair", "b").agg(F.sum("observed").alias("col_total"))
    totals = cells.groupBy("pair").agg(F.sum("observed").alias("n"))
    grid = rows.join(cols, "pair").join(totals, "pair")
    full = grid.join(cells, ["pair", "a", "b"], "left")
    return full.select(
        "pair",
        "a",
        "b",
        F.coalesce(F.col("observed"), F.lit(0)).cast("bigint").alias("observed"),
        expected_count(F.col("row_total"), F.col("col_total"), F.col("n")).alias("expected"),
        F.col("n").cast("bigint").alias("n"),
    )


def contingency_table(cleaned: DataFrame, row: str = "region", col: str = "category") -> DataFrame:
    """Observed and expected counts per (row, col) level pair, empty cells included."""
    cells = contingency_cells(cleaned, [(row, col)])
    levels = cells.agg(F.count_distinct("a").alias("r"), F.count_distinct("b").alias("c")).first()
    if levels["r"] is None or levels["r"] < 2 or levels["c"] < 2:
        raise ValueError(f"contingency table of {row} x {col} needs at least 2 levels on each side: {levels}")
    return cells.select(F.col("a").alias(row), F.col("b").alias(col), "observed", "expected")


def chi2_from_cells(cells: DataFrame) -> DataFrame:
    """Per pair: n, levels, statistic (Yates term when dof = 1), dof, p-value and Cramer's V."""
    o, e = F.col("observed"), F.col("expected")
    per = cells.groupBy("pair").agg(
        F.max("n").alias("n"),
        F.count_distinct("a").alias("r"),
        F.count_distinct("b").alias("c"),
        F.sum((o - e) * (o - e) / e).alias("plain"),
        F.sum(F.pow(F.greatest(F.abs(o - e) - 0.5, F.lit(0.0)), 2) / e).alias("yates"),
    )
    r, c = F.col("r"), F.col("c")
    dof = ((r - 1) * (c - 1)).cast("bigint")
    ok = (r >= 2) & (c >= 2)
    stat = F.when(ok, F.when(dof == 1, F.col("yates")).otherwise(F.col("plain")))
    v = F.when(ok, F.sqrt(F.col("plain") / (F.col("n") * F.least(r - 1, c - 1))))
    p = chi2_upper_pvalue(stat, dof)
    return per.select(
        "pair",
        F.col("n").cast("bigint").alias("n"),
        r.cast("bigint").alias("r"),
        c.cast("bigint").alias("c"),
        stat.alias("statistic"),
        dof.alias("dof"),
        p.alias("pvalue"),
        v.alias("cramers_v"),
        (p < F.lit(ALPHA)).alias("associated"),
    )


def chi2_test(cleaned: DataFrame, row: str = "region", col: str = "category") -> DataFrame:
    """Chi-square test of independence of two columns; fewer than 2 levels is an error."""
    result = chi2_from_cells(contingency_cells(cleaned, [(row, col)])).first()
    if result is None or result["r"] < 2 or result["c"] < 2:
        levels = None if result is None else (result["r"], result["c"])
        raise ValueError(f"chi-square test of {row} x {col} needs at least 2 levels on each side, got {levels}")
    out = [
        (result["n"], result["r"], result["c"], result["statistic"], result["dof"], result["pvalue"], result["cramers_v"], result["associated"])
    ]
    return cleaned.sparkSession.createDataFrame(
        out,
        "n bigint, region_levels bigint, category_levels bigint, statistic double, dof bigint, "
        "pvalue double, cramers_v double, associated boolean",
    )


def chi2_column_pairs(cleaned: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Independence tests for every pair of ``columns``, in one scan."""
    pairs = [(columns[i], columns[j]) for i in range(len(columns)) for j in range(i + 1, len(columns))]
    tests = chi2_from_cells(contingency_cells(cleaned, pairs))
    names = cleaned.sparkSession.createDataFrame(
        [(i, a, b) for i, (a, b) in enumerate(pairs)], "pair int, column_a string, column_b string"
    )
    return names.join(tests, "pair", "left").select(
        "column_a",
        "column_b",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        "statistic",
        F.coalesce(F.col("dof"), F.lit(0)).cast("bigint").alias("dof"),
        "pvalue",
        "cramers_v",
        F.coalesce(F.col("associated"), F.lit(False)).alias("associated"),
    )


def correlation_matrix(cleaned: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of ``columns`` over rows where both are present."""
    aggs = []
    pairs = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]
    for i, j in pairs:
        a, b = columns[i], columns[j]
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        xa, xb = F.when(both, F.col(a).cast("double")), F.when(both, F.col(b).cast("double"))
        aggs += [
            F.count(xa).alias(f"n_{i}_{j}"),
            F.covar_samp(xa, xb).alias(f"cov_{i}_{j}"),
            F.stddev_samp(xa).alias(f"sa_{i}_{j}"),
            F.stddev_samp(xb).alias(f"sb_{i}_{j}"),
        ]
    row = cleaned.agg(*aggs).first()
    out = []
    for i, j in pairs:
        n, cov, sa, sb = (row[f"{k}_{i}_{j}"] for k in ("n", "cov", "sa", "sb"))
        if n is None or n < 2 or not sa or not sb:
            corr = None
        elif i == j:
            corr = 1.0
        else:
            corr = max(-1.0, min(1.0, cov / (sa * sb)))
        out.append((columns[i], columns[j], n, corr))
        if i != j:
            out.append((columns[j], columns[i], n, corr))
    return cleaned.sparkSession.createDataFrame(out, "column_a string, column_b string, n bigint, correlation double")


def interaction_share(cleaned: DataFrame, q: str = "quantity", p: str = "unit_price") -> DataFrame:
    """Share of var(q * p) carried by (q - mean q)(p - mean p), which caps a linear model's R^2."""
    means = cleaned.agg(F.avg(q).alias("qb"), F.avg(p).alias("pb"), F.count(F.lit(1)).alias("n")).first()
    qb, pb = means["qb"], means["pb"]
    if qb is None:
        return cleaned.sparkSession.createDataFrame([(means["n"], None, None)], "n bigint, share double, r2_cap double")
    inter = (F.col(q) - F.lit(qb)) * (F.col(p) - F.lit(pb))
    prod = F.col(q).cast("double") * F.col(p).cast("double")
    v = cleaned.agg(F.var_samp(inter).alias("vi"), F.var_samp(prod).alias("vp")).first()
    share = v["vi"] / v["vp"] if v["vp"] else None
    return cleaned.sparkSession.createDataFrame(
        [(means["n"], share, None if share is None else 1.0 - share)], "n bigint, share double, r2_cap double"
    )


def _pvalue_text(p: Column) -> Column:
    return F.format_string("%.4g", p)


def test_verdicts(ttest_row: DataFrame, chi2_row: DataFrame, labels: tuple[str, str] = ("서울", "부산"), columns=("region", "category")) -> DataFrame:
    """Verdict at alpha 0.05 and a cautious plain-language reading of each test."""
    alpha = F.lit(ALPHA)
    t = ttest_row.select(
        F.lit("ttest").alias("test"), "statistic", "pvalue", F.col("cohens_d").alias("effect")
    )
    c = chi2_row.select(F.lit("chi2").alias("test"), "statistic", "pvalue", F.col("cramers_v").alias("effect"))
    both = t.unionByName(c).withColumn("alpha", alpha).withColumn("significant", F.col("pvalue") < alpha)
    a, b = labels
    x, y = columns
    what_t = f"the mean amount of {a} and {b}"
    what_c = f"{x} and {y}"
    found = F.when(
        F.col("test") == "ttest", F.lit(f"a difference between {what_t} was found")
    ).otherwise(F.lit(f"an association between {what_c} was found"))
    not_found = F.when(
        F.col("test") == "ttest",
        F.lit(f"no evidence of a difference between {what_t} was found; this is not proof that there is no difference"),
    ).otherwise(
        F.lit(f"no evidence of an association between {what_c} was found; this is not proof that there is no association")
    )
    text = F.concat(
        F.lit("p = "),
        _pvalue_text(F.col("pvalue")),
        F.when(F.col("significant"), F.lit(" < alpha = 0.05: ")).otherwise(F.lit(" >= alpha = 0.05: ")),
        F.when(F.col("significant"), found).otherwise(not_found),
        F.lit("."),
    )
    return both.select("test", "statistic", "pvalue", "effect", "alpha", F.coalesce(F.col("significant"), F.lit(False)).alias("significant"), text.alias("interpretation"))
