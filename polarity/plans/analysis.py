"""Questions about a finished experiment: how models differ, what the winner does, whether stored results hold.

Every function takes an ``Experiment`` or its tables and returns a small table.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from itertools import combinations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polarity.config import HINGE, LOGISTIC, NAIVE_BAYES, SQUARED_HINGE, SVM
from polarity.functions import text as T
from polarity.operators import metrics as M
from polarity.operators.models import LinearTextModel, fit_linear, training_vectors
from polarity.operators.scoring import score_texts
from polarity.operators.tuning import solver_partitions
from polarity.pipeline import MacroF1, TextClassifier
from polarity.plans.experiment import KEYS, Experiment, extreme_weights
from polarity.session import stored


def model_agreement(preds: DataFrame, models: list[str]) -> DataFrame:
    """Share of reviews for which each pair of ``models`` predicts the same label."""
    wide = preds.where(F.col("model").isin(*models)).groupBy("id").pivot("model", models).agg(F.first("prediction"))
    pairs = list(combinations(models, 2))
    shares = wide.agg(F.count(F.lit(1)).alias("reviews"),
                      *[F.avg((F.col(a) == F.col(b)).cast("double")).alias(f"{a}={b}") for a, b in pairs])
    rows = [F.struct(F.lit(a).alias("model_a"), F.lit(b).alias("model_b"), "reviews",
                     F.col(f"{a}={b}").alias("agreement")) for a, b in pairs]
    return shares.select(F.inline(F.array(*rows)))


def winner_differences(boot: DataFrame, preds: DataFrame, winner: str) -> DataFrame:
    """Accuracy difference between the winner and each other model, with its paired bootstrap interval."""
    accuracy = preds.groupBy("model").agg(
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"))
    own = accuracy.where(F.col("model") == winner).select(F.col("accuracy").alias("_own"))
    verdict = F.when(F.col("verdict") == "reference better", F.lit("winner better")).otherwise(F.col("verdict"))
    return (M.difference_ci(boot, winner)
            .join(accuracy.withColumnRenamed("model", "other"), "other").crossJoin(F.broadcast(own))
            .select(F.lit(winner).alias("winner"), "other", (F.col("_own") - F.col("accuracy")).alias("difference"),
                    "lo", "hi", verdict.alias("verdict")))


def winner_analysis(preds: DataFrame, test: DataFrame, model: LinearTextModel, count: int = 18) -> DataFrame:
    """Accuracy of ``model`` by review length, and its most negative and positive terms."""
    names = F.array(*[F.lit(name) for name, _, _ in T.LENGTH_GROUPS])
    lengths = M.accuracy_by_length(preds.where(F.col("model") == model.name), test).select(
        F.lit("length").alias("section"), F.array_position(names, F.col("length_group")).cast("int").alias("rank"),
        F.col("length_group").alias("item"), "n", F.col("accuracy").alias("value"))
    terms = extreme_weights(model.table, count).select(
        F.col("direction").alias("section"), "rank", F.col("term").alias("item"),
        F.lit(None).cast("bigint").alias("n"), F.col("weight").alias("value"))
    return lengths.unionByName(terms)


def run_summary(e: Experiment) -> DataFrame:
    """One row per model of a run: chosen value, search score, vocabulary, test accuracy with interval, selected or not."""
    sizes = e.spark.createDataFrame([(name, int(m.vocabulary_size)) for name, m in e.refit_models.items()],
                                    "model string, vocabulary_size bigint")
    interval = M.accuracy_ci(e.bootstrap_all, e.all_predictions)
    return (e.best_params.select("model", "value", "cv_macro_f1").join(sizes, "model").join(interval, "model")
            .select("model", "value", "cv_macro_f1", "vocabulary_size", "accuracy", F.col("lo").alias("ci_lo"),
                    F.col("hi").alias("ci_hi"), (F.col("model") == e.winner).alias("selected")))


def linear_objectives(e: Experiment) -> DataFrame:
    """Each linear model at its selected C under every loss it can have, with a free and with a penalised intercept.

    One row per fit: its intercept and iterations, its metrics on the test
    reviews, and the share of them that it labels like the run's own model.
    """
    train, parts = F.col("split") == "train", solver_partitions(e.train_docs, e.cfg)
    best = {r["model"]: r["value"] for r in e.best_rows}
    vectors = {penalised: training_vectors(e.features, e.docs, KEYS, train, e.vocabulary_size, parts, constant=penalised) for penalised in (False, True)}

    def fit(task: tuple) -> tuple:
        penalised, name, loss = task
        cfg = e.cfg.with_(penalised_intercept=penalised, svm_loss=SQUARED_HINGE if loss == SQUARED_HINGE else HINGE)
        return loss, penalised, fit_linear(name, best[name], e.features, e.docs, KEYS, train, cfg, e.vocabulary_size, vectors[penalised])

    tasks = [(penalised, name, loss) for penalised in vectors for name, loss in ((LOGISTIC, "logistic"), (SVM, HINGE), (SVM, SQUARED_HINGE))]
    # Each fit is a chain of small jobs, so all of them run side by side.
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        fits = list(pool.map(fit, tasks))
    about = e.spark.createDataFrame([(str(n), m.name, loss, penalised, m.value, m.bias, m.iterations) for n, (loss, penalised, m) in enumerate(fits)],
                                    "fit string, model string, loss string, penalised_intercept boolean, c double, intercept double, iterations int")
    preds = stored(reduce(DataFrame.unionByName, [e.test_predictions(m).withColumn("fit", F.lit(str(n))) for n, (_, _, m) in enumerate(fits)]), "objectives")
    own = e.all_predictions.select("id", "model", F.col("prediction").alias("_own"))
    agreement = preds.join(own, ["id", "model"]).groupBy("fit").agg(F.avg((F.col("prediction") == F.col("_own")).cast("double")).alias("agreement"))
    metrics = M.classification_metrics(preds.withColumn("model", F.col("fit"))).select(F.col("model").alias("fit"), "accuracy", "macro_f1", "roc_auc")
    return about.join(metrics, "fit").join(agreement, "fit").drop("fit")


def pipeline_search(e: Experiment) -> DataFrame:
    """Smoothing values of naive Bayes compared by Spark ML's own cross-validation on the run's folds; one row per value."""
    classifier = TextClassifier(cleaned=True, config=e.cfg)
    values = [value for name, _, value in e.grid_rows if name == NAIVE_BAYES]
    search = CrossValidator(estimator=classifier, estimatorParamMaps=ParamGridBuilder().addGrid(classifier.value, values).build(),
                            evaluator=MacroF1(), numFolds=e.cfg.cv_folds, foldCol="fold", parallelism=len(values))
    found = search.fit(e.train_docs.select("id", "text", "label", "fold"))
    rows = [(value, float(mean), value == found.bestModel.fitted.value) for value, mean in zip(values, found.avgMetrics, strict=True)]
    return e.spark.createDataFrame(rows, "alpha double, mean_macro_f1 double, selected boolean")


def suspect_labels(held_out: DataFrame, docs: DataFrame) -> DataFrame:
    """Training reviews for which every model that never saw them predicts the label they don't carry.

    ``held_out`` has the predictions of those models; ``score`` is that of naive Bayes.
    """
    score = F.max(F.when(F.col("model") == NAIVE_BAYES, F.col("score"))).alias("score")
    doubted = (held_out.groupBy("id").agg(F.count_if(F.col("prediction") == F.col("label")).alias("agree"), score)
               .where(F.col("agree") == 0).drop("agree"))
    return docs.join(doubted, "id").select("id", "label", "rating", "score", T.excerpt(F.col("text")).alias("excerpt"))


def calibrate(held_out: DataFrame, test: DataFrame, models: dict[str, str]) -> DataFrame:
    """The probability that a review is positive, from each model's score on its own scale.

    For each model a non-decreasing function is fitted to the labels of training
    reviews that the model had not seen. It is stored at the path given in
    ``models`` and loaded from there; between the fitted scores it is linear.
    """
    parts = []
    for name, path in models.items():
        seen = held_out.where(F.col("model") == name).select("score", F.col("label").cast("double").alias("label"))
        IsotonicRegression(featuresCol="score", labelCol="label", predictionCol="probability").fit(seen).write().overwrite().save(path)
        parts.append(IsotonicRegressionModel.load(path).transform(test.where(F.col("model") == name).select("id", "model", "label", "score")))
    return reduce(DataFrame.unionByName, parts)


def _unknown_share(texts: DataFrame, vocabulary: DataFrame, by: list[str]) -> DataFrame:
    """Share of the tokens of clean texts that are no term of the vocabulary, repeats counted."""
    words = (texts.select(*by, F.explode(T.tokens(F.col("text"))).alias("term"))
             .groupBy(*by, "term").agg(F.count(F.lit(1)).alias("n")))
    known = vocabulary.select("term", F.lit(True).alias("known"))
    unknown = F.sum(F.when(F.col("known").isNull(), F.col("n")).otherwise(F.lit(0)))
    return words.join(known, "term", "left").groupBy(*by).agg((unknown / F.sum("n")).alias("unknown_share"))


def request_drift(e: Experiment, requests: DataFrame) -> DataFrame:
    """Per UTC day, how scoring requests compare with the test reviews that the model was measured on.

    ``requests``: request_id (unique), received_at, text.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86_400).cast("int"))
    dated = requests.select("request_id", day.alias("day"), "text")
    scored = e.cut(score_texts(dated, "request_id", e.load_selected(), e.cfg, carry=["day"], unique=True))
    ok = F.col("status") == "ok"
    days = scored.groupBy("day").agg(F.count(F.lit(1)).alias("requests"), F.count_if(~ok).alias("rejected"),
                                     F.avg(F.when(ok, F.col("label").cast("double"))).alias("positive_share"))
    texts = dated.join(scored.where(ok).select("request_id"), "request_id").select("day", T.clean_text(F.col("text")).alias("text"))
    expected = e.all_predictions.where(F.col("model") == e.winner).agg(
        F.avg(F.col("prediction").cast("double")).alias("expected_positive_share"))
    reviews = e.docs.where(F.col("split") == "test").select("text")
    unknown = _unknown_share(reviews, e.vocab.table, []).withColumnRenamed("unknown_share", "expected_unknown_share")
    return (days.join(_unknown_share(texts, e.vocab.table, ["day"]), "day", "left")
            .crossJoin(F.broadcast(expected)).crossJoin(F.broadcast(unknown))
            .select("day", "requests", "rejected", "positive_share", "unknown_share", "expected_positive_share", "expected_unknown_share"))


def verify_stored_results(clean: DataFrame, manifest: DataFrame, run_dir: str, models: list[str],
                          tolerance: float = 1e-9) -> DataFrame:
    """Read the results of a run back from ``run_dir``, compute them anew and count what differs.

    ``clean`` is the clean review table, ``manifest`` the comparison of the
    files with their recorded digests. One row per check: ``compared`` items, of
    which ``failed`` differ.
    """
    spark, results = clean.sparkSession, f"{run_dir}/results"
    test = clean.where(F.col("split") == "test").select("id", F.col("label").alias("truth"), "text_hash")
    train = clean.where(F.col("split") == "train").select("text_hash").distinct()
    n_test, rows = test.count(), []
    differs = lambda a, b: a is None or b is None or abs(float(a) - float(b)) > tolerance

    row = manifest.agg(F.count(F.lit(1)), F.count_if(F.col("status") != "ok")).first()
    rows.append(("manifest", row[0], row[1]))
    rows.append(("leakage", n_test, test.join(train, "text_hash", "left_semi").count()))

    stored = spark.read.parquet(f"{run_dir}/predictions").where(F.col("model").isin(*models))
    per_id = stored.groupBy("id").agg(F.min("label").alias("low"), F.max("label").alias("high"),
                                      *[F.count_if(F.col("model") == m).alias(m) for m in models])
    right = (F.col("low") == F.col("truth")) & (F.col("high") == F.col("truth"))
    for m in models:
        right = right & (F.col(m) == 1)
    rows.append(("predictions", n_test, test.join(per_id, "id", "full_outer").where(~F.coalesce(right, F.lit(False))).count()))

    by_model = lambda table: {r["model"]: r.asDict() for r in table.collect()}
    metrics, metrics_then = by_model(M.classification_metrics(stored)), by_model(spark.read.json(f"{results}/metrics"))
    cells, cells_then = by_model(M.confusion_matrix(stored)), by_model(spark.read.parquet(f"{run_dir}/figures/confusion"))
    failed = sum(differs(metrics.get(m, {}).get(k), metrics_then.get(m, {}).get(k))
                 for m in models for k in ("accuracy", "macro_f1", "roc_auc"))
    failed += sum(m not in cells or cells[m] != cells_then.get(m) for m in models)
    rows.append(("metrics", 4 * len(models), failed))

    comparison = spark.read.option("header", True).csv(f"{results}/model_comparison").collect()
    search = {r["model"]: float(r["cv_macro_f1"]) for r in comparison}
    failed = 0
    for m in models:
        folds = [r.asDict() for r in spark.read.option("header", True).csv(f"{results}/cv_{m}").collect()]
        scores = [[float(v) for k, v in r.items() if k.startswith("split")] for r in folds]
        failed += differs(max((sum(s) / len(s) for s in scores), default=None), search.get(m))
    rows.append(("cv", len(models), failed))
    winner = spark.read.json(f"{results}/selection").first()["winner"]
    rows.append(("selection", 1, int(search.get(winner) != max(search.values()))))

    errors = spark.read.option("header", True).csv(f"{results}/errors").groupBy("label").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == F.col("prediction")).alias("correct"))
    rows.append(("errors", 2, errors.where("n > 40 or correct > 0").count()))
    return spark.createDataFrame([(c, int(n), int(bad)) for c, n, bad in rows], "check string, compared bigint, failed bigint")
