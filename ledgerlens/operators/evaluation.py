"""Classifier evaluation and threshold tuning for any table with a score and a 0/1 label.

A row is positive when its label equals 1; every other value, null included,
is negative. Rows with a null score are left out.

Nothing here orders the whole table in one task:

* the threshold sweep assigns each row to the highest grid threshold it
  reaches and counts rows per grid step, so it is one aggregate over the table
  plus arithmetic on at most ``steps`` numbers;
* the precision-recall curve groups rows by distinct score, cuts the score
  range into buckets at approximate quantiles, takes running sums inside each
  bucket and adds the exact totals of all higher buckets, so every curve point
  is exact while each bucket is sorted on its own;
* average precision and ROC AUC are sums over the curve's points.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

SWEEP_STEPS = 1000
PRECISION_TARGET = 0.75


def is_positive(label: str = "label") -> Column:
    return F.coalesce(F.col(label) == F.lit(1), F.lit(False))


def _scored(df: DataFrame, score: str, label: str) -> DataFrame:
    return df.where(F.col(score).isNotNull()).select(
        F.col(score).cast("double").alias("score"), is_positive(label).alias("pos"))


@dataclass(frozen=True)
class ScoreSummary:
    n_pos: int
    n_neg: int
    lo: float | None
    hi: float | None


def score_summary(df: DataFrame, score: str = "score", label: str = "label") -> ScoreSummary:
    """Positive and negative counts and the score range: one aggregate, one row."""
    r = _scored(df, score, label).agg(
        F.count_if("pos").alias("p"), F.count_if(~F.col("pos")).alias("n"),
        F.min("score").alias("lo"), F.max("score").alias("hi")).first()
    return ScoreSummary(int(r["p"] or 0), int(r["n"] or 0), r["lo"], r["hi"])


def _safe_ratio(num: float, den: float) -> float:
    return float(num) / float(den) if den else 0.0


def f1_from_counts(tp: int, fp: int, fn: int) -> float:
    return _safe_ratio(2 * tp, 2 * tp + fp + fn)


# ---- thresholded counts -----------------------------------------------------

def confusion_counts(df: DataFrame, threshold: float, score: str = "score", label: str = "label") -> dict:
    """tn, fp, fn, tp of ``score >= threshold`` against the labels (one aggregate)."""
    s = _scored(df, score, label)
    pred = F.col("score") >= F.lit(float(threshold))
    r = s.agg(
        F.count_if(~F.col("pos") & ~pred).alias("tn"), F.count_if(~F.col("pos") & pred).alias("fp"),
        F.count_if(F.col("pos") & ~pred).alias("fn"), F.count_if(F.col("pos") & pred).alias("tp")).first()
    return {k: int(r[k]) for k in ("tn", "fp", "fn", "tp")}


def confusion_matrix(df: DataFrame, threshold: float, score: str = "score", label: str = "label") -> DataFrame:
    """One row (tn, fp, fn, tp), computed lazily as a single aggregate."""
    s = _scored(df, score, label)
    pred = F.col("score") >= F.lit(float(threshold))
    return s.agg(
        F.count_if(~F.col("pos") & ~pred).alias("tn"), F.count_if(~F.col("pos") & pred).alias("fp"),
        F.count_if(F.col("pos") & ~pred).alias("fn"), F.count_if(F.col("pos") & pred).alias("tp"))


def precision_recall_f1(df: DataFrame, threshold: float, score: str = "score", label: str = "label") -> DataFrame:
    """One row (precision, recall, f1); a zero denominator gives 0."""
    c = confusion_matrix(df, threshold, score, label)
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    zero = F.lit(0.0)
    return c.select(
        F.coalesce(F.try_divide(tp.cast("double"), tp + fp), zero).alias("precision"),
        F.coalesce(F.try_divide(tp.cast("double"), tp + fn), zero).alias("recall"),
        F.coalesce(F.try_divide((2 * tp).cast("double"), 2 * tp + fp + fn), zero).alias("f1"))


def flag_anomalies(df: DataFrame, threshold: float, score: str = "score",
                   name: str = "predicted_anomaly") -> DataFrame:
    """Add 1 where ``score >= threshold`` (equality counts), else 0."""
    return df.withColumn(name, F.coalesce((F.col(score) >= F.lit(float(threshold))).cast("int"), F.lit(0)))


# ---- the threshold grid -------------------------------------------------------

def grid_thresholds(lo: float, hi: float, steps: int = SWEEP_STEPS) -> np.ndarray:
    """lo + i·((hi - lo)/(steps-1)) in double precision, the last exactly hi."""
    if hi == lo:
        return np.full(steps, float(lo))
    delta = (hi - lo) / (steps - 1)
    t = lo + np.arange(steps, dtype=np.float64) * delta
    t[-1] = hi
    return t


def _grid_step(lo: float, hi: float, steps: int) -> Column:
    """Index of the highest grid threshold a score reaches (exact, with a ±1 correction)."""
    s = F.col("score")
    if hi == lo:
        return F.lit(steps - 1)
    delta = (hi - lo) / (steps - 1)

    def thr(i: Column) -> Column:
        return F.when(i >= steps - 1, F.lit(float(hi))).otherwise(F.lit(float(lo)) + i.cast("double") * F.lit(delta))

    i0 = F.least(F.lit(steps - 1), F.greatest(F.lit(0), F.floor((s - F.lit(float(lo))) / F.lit(delta)).cast("int")))
    up = i0 + 1
    return (F.when((up <= steps - 1) & (thr(up) <= s), up)
            .when((thr(i0) > s) & (i0 > 0), i0 - 1)
            .otherwise(i0))


def sweep_histogram(df: DataFrame, summary: ScoreSummary, score: str = "score", label: str = "label",
                    steps: int = SWEEP_STEPS) -> tuple[np.ndarray, np.ndarray]:
    """Positives and negatives whose highest reached grid step is i, for every i."""
    s = _scored(df, score, label)
    hist = (s.withColumn("step", _grid_step(summary.lo, summary.hi, steps))
            .groupBy("step").agg(F.count_if("pos").alias("p"), F.count_if(~F.col("pos")).alias("n"))
            .collect())
    pos = np.zeros(steps, dtype=np.int64)
    neg = np.zeros(steps, dtype=np.int64)
    for r in hist:
        pos[r["step"]] += r["p"]
        neg[r["step"]] += r["n"]
    return pos, neg


SWEEP_SCHEMA = "step int, threshold double, tp bigint, fp bigint, fn bigint, f1 double"


def sweep_table(df: DataFrame, score: str = "score", label: str = "label", steps: int = SWEEP_STEPS,
                summary: ScoreSummary | None = None) -> list[tuple]:
    """The grid as tuples (step, threshold, tp, fp, fn, f1); empty when there are no scores."""
    summary = summary or score_summary(df, score, label)
    if summary.lo is None:
        return []
    pos, neg = sweep_histogram(df, summary, score, label, steps)
    tp = np.cumsum(pos[::-1])[::-1]
    fp = np.cumsum(neg[::-1])[::-1]
    fn = summary.n_pos - tp
    thr = grid_thresholds(summary.lo, summary.hi, steps)
    return [(i, float(thr[i]), int(tp[i]), int(fp[i]), int(fn[i]), f1_from_counts(tp[i], fp[i], fn[i]))
            for i in range(steps)]


def threshold_sweep(df: DataFrame, score: str = "score", label: str = "label", steps: int = SWEEP_STEPS) -> DataFrame:
    """F1 at ``steps`` evenly spaced thresholds from the lowest score to the highest."""
    rows = sweep_table(df, score, label, steps)
    return df.sparkSession.createDataFrame(rows, SWEEP_SCHEMA)


def best_f1_from_sweep(rows: list[tuple], summary: ScoreSummary, recall_at_zero: float) -> dict:
    """The lowest grid step with the best F1; with F1 0 everywhere, threshold 0."""
    best = None
    for step, thr, tp, fp, fn, f1 in rows:
        if f1 > 0 and (best is None or f1 > best[5]):
            best = (step, thr, tp, fp, fn, f1)
    if best is None:
        return {"step": None, "threshold": 0.0, "f1": 0.0, "recall": recall_at_zero}
    step, thr, tp, fp, fn, f1 = best
    return {"step": step, "threshold": thr, "f1": f1, "recall": _safe_ratio(tp, tp + fn)}


def _recall_at(df: DataFrame, threshold: float, score: str, label: str, n_pos: int) -> float:
    if n_pos == 0:
        return 0.0
    c = confusion_counts(df, threshold, score, label)
    return _safe_ratio(c["tp"], c["tp"] + c["fn"])


def best_f1(df: DataFrame, score: str = "score", label: str = "label", steps: int = SWEEP_STEPS,
            summary: ScoreSummary | None = None) -> dict:
    summary = summary or score_summary(df, score, label)
    rows = sweep_table(df, score, label, steps, summary)
    best = best_f1_from_sweep(rows, summary, 0.0)
    if best["step"] is None:
        best["recall"] = _recall_at(df, 0.0, score, label, summary.n_pos)
    return best


def best_f1_threshold(df: DataFrame, score: str = "score", label: str = "label", steps: int = SWEEP_STEPS) -> DataFrame:
    b = best_f1(df, score, label, steps)
    return df.sparkSession.createDataFrame(
        [(b["step"], float(b["threshold"]), float(b["f1"]), float(b["recall"]))],
        "step int, threshold double, f1 double, recall double")


# ---- the exact precision-recall curve ---------------------------------------

ROWS_PER_BUCKET = 5_000_000
MAX_BUCKETS = 20_000


def _bucket_count(spark, n_rows: int | None = None) -> int:
    """Score buckets for the curve: enough for every core, and about 5 million rows each at most."""
    base = max(8, 4 * spark.sparkContext.defaultParallelism)
    if n_rows:
        base = max(base, -(-n_rows // ROWS_PER_BUCKET))
    return int(min(MAX_BUCKETS, base))


def pr_curve_points(df: DataFrame, score: str = "score", label: str = "label",
                    n_buckets: int | None = None, summary: ScoreSummary | None = None) -> DataFrame:
    """One row per distinct score t: (threshold, pos, neg, tp, fp) with tp, fp counting score >= t.

    The distinct scores are cut into ``n_buckets`` ranges at approximate
    quantiles of the scores; each range is sorted and summed on its own, and
    the exact totals of the higher ranges are added as offsets.
    """
    spark = df.sparkSession
    s = _scored(df, score, label)
    n_rows = (summary.n_pos + summary.n_neg) if summary is not None else None
    n_buckets = n_buckets or _bucket_count(spark, n_rows)
    fractions = [i / n_buckets for i in range(1, n_buckets)]
    qrow = s.agg(F.percentile_approx("score", fractions, 10000).alias("q")).first()
    qs = sorted(set(v for v in (qrow["q"] or []) if v is not None and not math.isnan(v)))
    return _points_from_splits(s, qs)


def _binned(s: DataFrame, cuts: list[float], name: str) -> DataFrame:
    """Add the range of each score between neighbouring ``cuts``; without cuts (an empty table), zero is one."""
    splits = [-math.inf, *([c for c in cuts if math.isfinite(c)] or [0.0]), math.inf]
    return Bucketizer(splits=splits, inputCol="score", outputCol=name, handleInvalid="keep").transform(s)


def _points_from_splits(s: DataFrame, qs: list[float]) -> DataFrame:
    """Curve points of scored rows (score, pos) with buckets cut at the split values ``qs``."""
    spark = s.sparkSession
    bucketed = _binned(s, qs, "_b").withColumn("bucket", F.col("_b").cast("int")).drop("_b")
    points = bucketed.groupBy("bucket", "score").agg(
        F.count_if("pos").alias("pos"), F.count_if(~F.col("pos")).alias("neg"))
    # Exact totals per bucket: at most one row per split. Counted from the rows, as the distinct scores would have to be
    # gathered once more for it.
    totals = sorted((r["bucket"], int(r["p"]), int(r["n"])) for r in bucketed.groupBy("bucket").agg(
        F.count_if("pos").alias("p"), F.count_if(~F.col("pos")).alias("n")).collect())
    above_p, above_n, offsets = 0, 0, []
    for b, p, n in reversed(totals):
        offsets.append((b, above_p, above_n))
        above_p += p
        above_n += n
    # One row per bucket, so the broadcast is bounded by the number of splits.
    offsets_df = spark.createDataFrame(offsets, "bucket int, off_p bigint, off_n bigint")
    run = Window.partitionBy("bucket").orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, 0)
    return points.join(F.broadcast(offsets_df), "bucket").select(
        F.col("score").alias("threshold"), "pos", "neg",
        (F.sum("pos").over(run) + F.col("off_p")).alias("tp"),
        (F.sum("neg").over(run) + F.col("off_n")).alias("fp"),
    )


def pr_curve(df: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Precision and recall at every distinct score used as a threshold (recall 1 when there are no positives)."""
    summary = score_summary(df, score, label)
    pts = pr_curve_points(df, score, label, summary=summary)
    n_pos = summary.n_pos
    recall = (F.col("tp") / F.lit(n_pos)) if n_pos else F.lit(1.0)
    return pts.select("threshold", F.col("tp").cast("bigint"), F.col("fp").cast("bigint"),
                      (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
                      recall.alias("recall"))


def ranking_areas(df: DataFrame, score: str = "score", label: str = "label",
                  summary: ScoreSummary | None = None, points: DataFrame | None = None) -> dict:
    """Average precision (step sum) and ROC AUC (ties count half); None where undefined."""
    summary = summary or score_summary(df, score, label)
    pts = points if points is not None else pr_curve_points(df, score, label, summary=summary)
    r = pts.agg(
        F.sum(F.col("pos") * (F.col("tp") / (F.col("tp") + F.col("fp")))).alias("ap"),
        F.sum((F.col("neg").cast("decimal(38,0)") * (2 * F.col("tp") - F.col("pos")).cast("decimal(38,0)"))
              ).alias("auc2")).first()
    P, N = summary.n_pos, summary.n_neg
    ap = float(r["ap"]) / P if P and r["ap"] is not None else None
    auc = float(r["auc2"]) / (2.0 * P * N) if P and N and r["auc2"] is not None else None
    return {"pr_auc": ap, "roc_auc": auc}


def average_precision(df: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    a = ranking_areas(df, score, label)
    return df.sparkSession.createDataFrame([(a["pr_auc"],)], "pr_auc double")


def roc_auc(df: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    a = ranking_areas(df, score, label)
    return df.sparkSession.createDataFrame([(a["roc_auc"],)], "roc_auc double")


def precision_target(points: DataFrame, n_pos: int, target: float = PRECISION_TARGET) -> dict:
    """Among curve points with precision >= target: highest recall, then lowest threshold; else (0, 0)."""
    if n_pos == 0:
        return {"threshold": 0.0, "recall": 0.0}
    q = points.where((F.col("tp") / (F.col("tp") + F.col("fp"))) >= F.lit(target))
    r = q.orderBy(F.desc("tp"), F.asc("threshold")).select("threshold", "tp").limit(1).collect()
    if not r:
        return {"threshold": 0.0, "recall": 0.0}
    return {"threshold": float(r[0]["threshold"]), "recall": r[0]["tp"] / n_pos}


def precision_target_threshold(df: DataFrame, score: str = "score", label: str = "label",
                               target: float = PRECISION_TARGET) -> DataFrame:
    summary = score_summary(df, score, label)
    pts = pr_curve_points(df, score, label, summary=summary)
    t = precision_target(pts, summary.n_pos, target)
    return df.sparkSession.createDataFrame([(t["threshold"], t["recall"])], "threshold double, recall double")


# ---- the chosen threshold and the report ------------------------------------

def choose_threshold(df: DataFrame, score: str = "score", label: str = "label", steps: int = SWEEP_STEPS,
                     target: float = PRECISION_TARGET, summary: ScoreSummary | None = None,
                     points: DataFrame | None = None) -> dict:
    """Best-F1 grid threshold unless the precision-target threshold has strictly higher recall."""
    summary = summary or score_summary(df, score, label)
    best = best_f1(df, score, label, steps, summary)
    pts = points if points is not None else pr_curve_points(df, score, label, summary=summary)
    tgt = precision_target(pts, summary.n_pos, target)
    if tgt["recall"] > best["recall"]:
        return {"threshold": tgt["threshold"], "threshold_type": "precision_target", "recall": tgt["recall"]}
    return {"threshold": best["threshold"], "threshold_type": "f1", "recall": best["recall"]}


def final_threshold(df: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    c = choose_threshold(df, score, label)
    return df.sparkSession.createDataFrame(
        [(float(c["threshold"]), c["threshold_type"], float(c["recall"]))],
        "threshold double, threshold_type string, recall double")


REPORT_SCHEMA = T.StructType([
    T.StructField("threshold", T.DoubleType()), T.StructField("threshold_type", T.StringType()),
    T.StructField("precision", T.DoubleType()), T.StructField("recall", T.DoubleType()),
    T.StructField("f1", T.DoubleType()), T.StructField("tn", T.LongType()), T.StructField("fp", T.LongType()),
    T.StructField("fn", T.LongType()), T.StructField("tp", T.LongType()),
    T.StructField("pr_auc", T.DoubleType()), T.StructField("roc_auc", T.DoubleType()),
])


def _curve_summary(points: DataFrame, n_pos: int, target: float) -> dict:
    """Precision-target threshold and both ranking areas in one pass over the curve points."""
    prec = F.col("tp") / (F.col("tp") + F.col("fp"))
    ok = prec >= F.lit(target)
    r = points.agg(
        F.sum(F.col("pos") * prec).alias("ap"),
        F.sum(F.col("neg").cast("decimal(38,0)") * (2 * F.col("tp") - F.col("pos")).cast("decimal(38,0)")).alias("auc2"),
        F.min_by(F.when(ok, F.struct("threshold", "tp", "fp")),
                 F.when(ok, F.struct((-F.col("tp")).alias("k"), F.col("threshold")))).alias("target"),
    ).first()
    return {"ap": r["ap"], "auc2": r["auc2"], "target": r["target"]}


def detection_report(df: DataFrame, score: str = "score", label: str = "label", steps: int = SWEEP_STEPS,
                     target: float = PRECISION_TARGET) -> dict:
    """Chosen threshold, confusion counts, precision, recall, F1 and both ranking areas.

    A few aggregate passes over the scored rows: the counts and range; the
    bucket quantiles, sized by the row count; the sweep histogram; the curve
    points, with the precision target and both areas in one pass over them. The confusion counts at the
    chosen threshold are read off the sweep or the curve.
    """
    spark = df.sparkSession
    s = _scored(df, score, label)
    summary = score_summary(df, score, label)
    P, N = summary.n_pos, summary.n_neg
    if summary.lo is None:
        return {"threshold": 0.0, "threshold_type": "f1", "precision": 0.0, "recall": 0.0, "f1": 0.0,
                "tn": 0, "fp": 0, "fn": 0, "tp": 0, "pr_auc": None, "roc_auc": None}
    rows = sweep_table(df, score, label, steps, summary)
    best = best_f1_from_sweep(rows, summary, 0.0)
    n_buckets = _bucket_count(spark, P + N)
    fractions = [i / n_buckets for i in range(1, n_buckets)]
    q = s.agg(F.percentile_approx("score", fractions, 10000).alias("q")).first()["q"]
    qs = sorted(set(v for v in (q or []) if v is not None and not math.isnan(v)))
    pts = _points_from_splits(s, qs)
    c = _curve_summary(pts, P, target)
    pr_auc = float(c["ap"]) / P if P and c["ap"] is not None else None
    roc = float(c["auc2"]) / (2.0 * P * N) if P and N and c["auc2"] is not None else None
    tgt = c["target"]
    tgt_recall = (tgt["tp"] / P) if (tgt is not None and P) else 0.0
    if best["step"] is None:
        counts = confusion_counts(df, 0.0, score, label)
        best["recall"] = _safe_ratio(counts["tp"], counts["tp"] + counts["fn"]) if P else 0.0
    if tgt is not None and tgt_recall > best["recall"]:
        chosen, kind = float(tgt["threshold"]), "precision_target"
        tp, fp = int(tgt["tp"]), int(tgt["fp"])
    else:
        chosen, kind = float(best["threshold"]), "f1"
        if best["step"] is None:
            tp, fp = counts["tp"], counts["fp"]
        else:
            step = rows[best["step"]]
            tp, fp = step[2], step[3]
    fn, tn = P - tp, N - fp
    return {"threshold": chosen, "threshold_type": kind, "precision": _safe_ratio(tp, tp + fp),
            "recall": _safe_ratio(tp, tp + fn), "f1": f1_from_counts(tp, fp, fn),
            "tn": tn, "fp": fp, "fn": fn, "tp": tp, "pr_auc": pr_auc, "roc_auc": roc}


def threshold_report(df: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    r = detection_report(df, score, label)
    return df.sparkSession.createDataFrame([tuple(r[f.name] for f in REPORT_SCHEMA.fields)], REPORT_SCHEMA)


# ---- approximate areas in two passes ------------------------------------------

def _approx_fractions() -> list[float]:
    """Quantile positions: evenly spaced, plus ever finer ones toward the top scores."""
    even = [i / 4000 for i in range(1, 4000)]
    top = [1.0 - 10 ** (-x) for x in np.linspace(3.0, 6.0, 500)]
    return sorted(set(round(f, 12) for f in even + top if 0 < f < 1))


def approx_ranking_areas(df: DataFrame, score: str = "score", label: str = "label") -> dict:
    """ROC AUC and average precision from a histogram over quantile bins of all rows.

    Two aggregate passes over every row (quantiles, then per-bin counts); no
    row is sampled. Ties always share a bin and count half, as in the exact
    AUC; pairs in one bin with different scores also count half, so the AUC
    error is at most half the largest bin's share of negatives. Every quantile
    value has a bin of its own, so a score that many rows share is exact: its
    precision counts all its rows. In a bin of several scores, precision is
    taken at the midpoint; the bins get finer toward the top scores, where
    precision changes fastest. Both areas are null when either class is absent.
    """
    s = _scored(df, score, label)
    q = s.agg(F.percentile_approx("score", _approx_fractions(), 100000).alias("q")).first()["q"] or []
    cuts = sorted({c for v in q if v is not None and math.isfinite(v) for c in (v, math.nextafter(v, math.inf))})
    hist = _binned(s, cuts, "bin").groupBy("bin").agg(
        F.count_if("pos").alias("p"), F.count_if(~F.col("pos")).alias("n"),
        (F.min("score") == F.max("score")).alias("one_score")).collect()
    hist.sort(key=lambda r: -r["bin"])
    pos = np.array([r["p"] for r in hist], dtype=np.float64)
    neg = np.array([r["n"] for r in hist], dtype=np.float64)
    P, N = pos.sum(), neg.sum()
    tp_above = np.concatenate([[0.0], np.cumsum(pos)[:-1]])
    fp_above = np.concatenate([[0.0], np.cumsum(neg)[:-1]])
    auc = float(np.sum(neg * (tp_above + pos / 2.0)) / (P * N)) if P and N else None
    if P and N:
        mid = (tp_above + pos / 2.0 + 0.5) / np.maximum(tp_above + fp_above + (pos + neg) / 2.0 + 0.5, 1e-300)
        end = (tp_above + pos) / np.maximum(tp_above + fp_above + pos + neg, 1.0)
        one_score = np.array([r["one_score"] for r in hist], dtype=bool)
        ap = float(np.sum(pos * np.where(one_score, end, np.minimum(mid, 1.0))) / P)
    else:
        ap = None
    return {"roc_auc": auc, "pr_auc": ap}
