"""Evaluation on held-out predictions: counts, metrics, ROC/AUC and the paired bootstrap.

Input everywhere is the long prediction table ``(id, model, label, prediction,
score)``. Counting metrics are one aggregation per model. ROC points and AUC
need running sums over scores; they first collapse rows to distinct scores and
then use the bucketed running totals of ``ordering``, so no single
task sorts all scores.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from polarity.config import BASELINE, NAIVE_BAYES
from polarity.functions import text as T
from polarity.operators.ordering import with_position, with_running_totals
from polarity.session import stored

#: 64-bit words in a row of the bootstrap's bitmaps.
BLOCK_WORDS = 1024


def _ratio(num: Column, den: Column) -> Column:
    """num / den as double, 0 when the denominator is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), F.nullif(den, F.lit(0)).cast("double")), F.lit(0.0))


def _f1(p: Column, r: Column) -> Column:
    return _ratio(2.0 * p * r, p + r)


def confusion_matrix(preds: DataFrame) -> DataFrame:
    """tn, fp, fn, tp and n per model (rows = truth, columns = prediction)."""
    truth, pred = F.col("label"), F.col("prediction")
    return preds.groupBy("model").agg(
        F.count_if((truth == 0) & (pred == 0)).alias("tn"),
        F.count_if((truth == 0) & (pred == 1)).alias("fp"),
        F.count_if((truth == 1) & (pred == 0)).alias("fn"),
        F.count_if((truth == 1) & (pred == 1)).alias("tp"),
        F.count(F.lit(1)).alias("n"),
    )


def metrics_from_counts(counts: DataFrame) -> DataFrame:
    """accuracy, precision, recall, f1 (class 1) and macro-F1 from confusion counts."""
    tn, fp, fn, tp, n = (F.col(c) for c in ("tn", "fp", "fn", "tp", "n"))
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    return counts.select(
        "model",
        _ratio(tp + tn, n).alias("accuracy"),
        p1.alias("precision"), r1.alias("recall"), _f1(p1, r1).alias("f1"),
        ((_f1(p1, r1) + _f1(p0, r0)) / 2.0).alias("macro_f1"),
    )


def score_groups(preds: DataFrame) -> DataFrame:
    """Positive and negative counts per (model, distinct score)."""
    return preds.groupBy("model", "score").agg(
        F.count_if(F.col("label") == 1).cast("double").alias("pos"),
        F.count_if(F.col("label") == 0).cast("double").alias("neg"),
        F.lit(1.0).alias("one"))


def roc_auc(preds: DataFrame) -> DataFrame:
    """AUC per model: P(random positive scores above random negative), ties 1/2.

    AUC = sum over scores s of neg(s) * (positives above s + pos(s)/2) / (P * N);
    null when one class is absent.
    """
    grouped = score_groups(preds)
    cum = with_running_totals(grouped, ["score"], ["pos"], group_cols=["model"], descending=True)
    return (cum.groupBy("model")
            .agg(F.sum(F.col("neg") * (F.col("pos_cum") - F.col("pos") + F.col("pos") / 2.0)).alias("_u"),
                 F.sum("pos").alias("_p"), F.sum("neg").alias("_n"))
            .select("model", F.when((F.col("_p") > 0) & (F.col("_n") > 0),
                                    F.col("_u") / (F.col("_p") * F.col("_n"))).alias("roc_auc")))


def classification_metrics(preds: DataFrame) -> DataFrame:
    """One row per model: accuracy, precision, recall, f1, macro_f1, roc_auc."""
    return metrics_from_counts(confusion_matrix(preds)).join(roc_auc(preds), "model", "left")


def classification_report(preds: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1 and support plus macro/weighted averages and accuracy."""
    c = confusion_matrix(preds)
    tn, fp, fn, tp, n = (F.col(x) for x in ("tn", "fp", "fn", "tp", "n"))
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    f1_1, f1_0 = _f1(p1, r1), _f1(p0, r0)
    s1, s0 = (tp + fn), (tn + fp)
    acc = _ratio(tp + tn, n)

    def row(name, p, r, f, s):
        return F.struct(F.lit(name).alias("class"), p.alias("precision"), r.alias("recall"),
                        f.alias("f1"), s.cast("bigint").alias("support"))

    def weighted(a, b):
        return _ratio(a * s0 + b * s1, n)

    rows = F.array(
        row("negative", p0, r0, f1_0, s0),
        row("positive", p1, r1, f1_1, s1),
        row("macro avg", (p0 + p1) / 2.0, (r0 + r1) / 2.0, (f1_0 + f1_1) / 2.0, n),
        row("weighted avg", weighted(p0, p1), weighted(r0, r1), weighted(f1_0, f1_1), n),
        row("accuracy", acc, acc, acc, n),
    )
    return c.select("model", F.inline(rows))


def roc_curve(preds: DataFrame) -> DataFrame:
    """ROC points of one model's scores: a start point, then one per distinct score (descending)."""
    grouped = score_groups(preds).drop("model").withColumn("model", F.lit("m"))
    cum = with_running_totals(grouped, ["score"], ["pos", "neg", "one"], descending=True)
    totals = grouped.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    points = cum.crossJoin(F.broadcast(totals)).select(
        F.col("one_cum").cast("int").alias("point"),
        F.col("score").alias("threshold"),
        (F.col("neg_cum") / F.col("N")).alias("fpr"),
        (F.col("pos_cum") / F.col("P")).alias("tpr"))
    start = points.sparkSession.createDataFrame([(0, None, 0.0, 0.0)],
                                                "point int, threshold double, fpr double, tpr double")
    return start.unionByName(points)


def majority_baseline(clean: DataFrame) -> DataFrame:
    """Most frequent train label (ties to 0) for every test row, score 0.5."""
    train = clean.where(F.col("split") == "train")
    majority = (train.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
                .agg(F.max_by("label", F.struct(F.col("n"), -F.col("label"))).alias("majority")))
    test = clean.where(F.col("split") == "test").select("id", "label")
    return (test.crossJoin(F.broadcast(majority))
            .select("id", F.lit(BASELINE).alias("model"), "label",
                    F.coalesce(F.col("majority"), F.lit(0)).cast("int").alias("prediction"),
                    F.lit(0.5).alias("score")))


def error_counts_by_direction(preds: DataFrame) -> DataFrame:
    c = confusion_matrix(preds)
    return c.select("model", F.inline(F.array(
        F.struct(F.lit("false_positive").alias("direction"), F.col("fp").alias("rows")),
        F.struct(F.lit("false_negative").alias("direction"), F.col("fn").alias("rows")))))


def correctness_wide(preds: DataFrame, models: list[str]) -> DataFrame:
    """One row per id: a boolean ``<model>_correct`` per model (pivot on known values)."""
    flagged = preds.select("id", "model", (F.col("prediction") == F.col("label")).alias("ok"))
    wide = flagged.groupBy("id").pivot("model", models).agg(F.first("ok"))
    return wide.select("id", *[F.col(f"`{m}`").alias(f"{m}_correct") for m in models])


def correctness_patterns(preds: DataFrame, first: str = NAIVE_BAYES, second: str = BASELINE) -> DataFrame:
    wide = correctness_wide(preds, [first, second])
    return (wide.groupBy(F.col(f"{first}_correct").alias("nb_correct"),
                         F.col(f"{second}_correct").alias("baseline_correct"))
            .agg(F.count(F.lit(1)).alias("rows"), F.min("id").alias("first_id")))


def accuracy_by_length(preds: DataFrame, clean: DataFrame) -> DataFrame:
    """n and accuracy per review length group; empty groups get n 0 and null accuracy."""
    spark = preds.sparkSession
    groups = spark.createDataFrame([(g, i) for i, (g, _, _) in enumerate(T.LENGTH_GROUPS)],
                                   "length_group string, _order int")
    words = clean.select("id", T.length_group(T.word_count(F.col("text"))).alias("length_group"))
    stats = (preds.join(words, "id")
             .groupBy("length_group")
             .agg(F.count(F.lit(1)).alias("n"),
                  F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy")))
    return (F.broadcast(groups).join(stats, "length_group", "left")
            .select("length_group", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "accuracy", "_order")
            .orderBy("_order").drop("_order"))


def error_examples(preds: DataFrame, clean: DataFrame, per_label: int = 40) -> DataFrame:
    """Up to ``per_label`` misclassified rows per true label, smallest ids first."""
    errors = preds.where(F.col("prediction") != F.col("label"))
    rank = F.row_number().over(Window.partitionBy("label").orderBy("id"))
    # The rank filter becomes a per-task top-k before the shuffle (WindowGroupLimit).
    top = errors.withColumn("rank", rank).where(F.col("rank") <= per_label)
    text = clean.select("id", T.excerpt(F.col("text")).alias("text"))
    return top.join(text, "id").select("id", "label", "prediction", "score", "text",
                                        F.col("rank").cast("int").alias("rank"))


def error_examples_display(examples: DataFrame, show: str = "all", per_label: int = 6) -> DataFrame:
    """The first ``per_label`` examples of each label, or of one label when show is '0'/'1'."""
    keep = F.col("rank") <= per_label
    if show != "all":
        keep = keep & (F.col("label") == int(show))
    return examples.where(keep)


# -- paired bootstrap -----------------------------------------------------------

def bootstrap_draws(spark, repeats: int, n: int, seed: int) -> DataFrame:
    """(rep, position) for R x n draws: position = first 8 hex of md5('seed:rep:i') mod n."""
    draws = spark.range(0, repeats * n)
    rep = (F.col("id") / F.lit(n)).cast("bigint")
    i = F.col("id") % F.lit(n)
    key = F.concat(F.lit(f"{seed}:"), rep.cast("string"), F.lit(":"), i.cast("string"))
    pos = F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("bigint") % F.lit(n)
    return draws.select(rep.cast("int").alias("rep"), pos.alias("position"))


def correctness_bitmaps(positioned: DataFrame, models: list[str]) -> DataFrame:
    """Correct predictions as bits: ``block`` and, for each model, the words of that block's positions.

    ``positioned`` has ``position`` (0 to n-1, without gaps) and a boolean
    ``<model>_correct`` for each model. A row takes one bit for each model.
    """
    place = F.expr("shiftleft(1L, cast(position % 64 as int))")
    words = positioned.groupBy(F.floor(F.col("position") / 64).alias("word")).agg(
        *[F.bit_or(F.when(F.col(f"{m}_correct"), place).otherwise(F.lit(0).cast("long"))).alias(f"c{i}")
          for i, m in enumerate(models)])
    names = [f"c{i}" for i in range(len(models))]
    blocks = words.groupBy(F.floor(F.col("word") / BLOCK_WORDS).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("word", *names))).alias("words"))  # never more than BLOCK_WORDS
    return blocks.select("block", *[F.col(f"words.{c}").alias(c) for c in names])


def paired_bootstrap(preds: DataFrame, models: list[str], repeats: int = 1000, seed: int = 42) -> DataFrame:
    """Accuracy of every model on the same R resamples of the test rows.

    Test rows are numbered 0..n-1 in id order; each replicate draws n positions
    by a hash of (seed, replicate, draw), so any engine can reproduce it. The
    draws look up single bits in stored bitmaps: with four models, 20 million
    test rows take 10 MB, which Spark sends to every task. Larger ones it joins
    by a shuffle of the draws.
    """
    spark = preds.sparkSession
    wide = correctness_wide(preds, models)
    n = wide.count()
    if n == 0:
        raise ValueError("paired bootstrap needs at least one test row")
    # Stored, so that their true size decides how they are joined.
    bitmaps = stored(correctness_bitmaps(with_position(wide, ["id"], rows=n), models), "bitmaps")
    size = 64 * BLOCK_WORDS
    draws = bootstrap_draws(spark, repeats, n, seed).withColumn("block", F.floor(F.col("position") / size))
    word = F.floor(F.col("position") % size / 64).cast("int")
    hits = [F.getbit(F.get(F.col(f"c{i}"), word), (F.col("position") % 64).cast("int")).cast("int") for i in range(len(models))]
    per_rep = draws.join(bitmaps, "block").groupBy("rep").agg(*[F.sum(hit).alias(f"n{i}") for i, hit in enumerate(hits)])
    entries = [F.struct(F.lit(m).alias("model"), (F.col(f"n{i}") / F.lit(float(n))).alias("accuracy"))
               for i, m in enumerate(models)]
    return per_rep.select("rep", F.inline(F.array(*entries)))


def percentile_interval(values: DataFrame, group: list[str], col: str, lo: float = 0.025,
                        hi: float = 0.975) -> DataFrame:
    q = F.percentile(F.col(col), F.array(F.lit(lo), F.lit(hi)))
    return values.groupBy(*group).agg(q.alias("_q")).select(
        *group, F.col("_q")[0].alias("lo"), F.col("_q")[1].alias("hi"))


def accuracy_ci(boot: DataFrame, preds: DataFrame) -> DataFrame:
    """Plain test accuracy and the 2.5/97.5 percentile bootstrap interval per model."""
    acc = preds.groupBy("model").agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"))
    return acc.join(percentile_interval(boot, ["model"], "accuracy"), "model")


def difference_ci(boot: DataFrame, reference: str = NAIVE_BAYES) -> DataFrame:
    """Interval of (reference - other) accuracy per other model, with a verdict."""
    ref = boot.where(F.col("model") == reference).select("rep", F.col("accuracy").alias("_ref"))
    others = boot.where(F.col("model") != reference)
    diffs = others.join(ref, "rep").select(F.col("model").alias("other"),
                                          (F.col("_ref") - F.col("accuracy")).alias("diff"))
    ci = percentile_interval(diffs, ["other"], "diff")
    verdict = (F.when((F.col("lo") <= 0) & (F.col("hi") >= 0), F.lit("cannot distinguish"))
               .when(F.col("lo") > 0, F.lit("reference better"))
               .otherwise(F.lit("other better")))
    return ci.withColumn("verdict", verdict)
