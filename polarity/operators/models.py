"""Text classifiers as linear term-weight tables.

All three classifiers are linear in the TF-IDF features of a document:

* multinomial naive Bayes: log P(1|d) - log P(0|d) = log_prior(1) - log_prior(0)
  + sum_t x_t (log_prob(1,t) - log_prob(0,t)), and P(1|d) is its logistic;
* L2 logistic regression and linear SVM: decision value w.x + b.

So every fitted model is stored the same way: a table (term, idx, idf, weight)
plus a bias. Scoring a document is a join of its term counts with that table
(broadcast: its size is bounded by the vocabulary cap) and ONE aggregation per
document that yields both sum(raw * weight) and the L2 norm sum(raw^2), since
margin = bias + sum(raw * weight) / sqrt(sum(raw^2)). Nothing is refitted or
re-vectorised at scoring time.

Naive Bayes is fitted as pure aggregation over the long feature table. Logistic
regression and the linear SVM are fitted by MLlib (L-BFGS / OWL-QN; executors
aggregate gradients, the driver only holds the coefficient vector), the SVM with
squared hinge loss by ``solvers`` in the same way.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from polarity.config import LOGISTIC, NAIVE_BAYES, SCORE_TYPES, SQUARED_HINGE, SVM, ExperimentConfig
from polarity.operators.features import FeatureSet, feature_arrays
from polarity.operators.solvers import fit_squared_hinge
from polarity.session import new_run_dir


class ConvergenceError(RuntimeError):
    """A solver reached its iteration limit: the fit is not accepted."""


@dataclass
class LinearTextModel:
    """A fitted text classifier: term weights, bias and how to read the margin."""

    name: str
    param: str
    value: float
    table: DataFrame  # term, idx, idf, weight
    bias: float
    vocabulary_size: int
    iterations: int | None = None

    @property
    def probabilistic(self) -> bool:
        return self.name == NAIVE_BAYES

    @property
    def score_type(self) -> str:
        return SCORE_TYPES[self.name]

    def broadcast_table(self, cfg: ExperimentConfig) -> DataFrame:
        if cfg.max_features is not None and cfg.max_features <= cfg.broadcast_vocabulary_limit:
            return F.broadcast(self.table)
        return self.table

    def margins(self, counts: DataFrame, docs: DataFrame, keys: list[str], cfg: ExperimentConfig) -> DataFrame:
        """docs + n_features, margin; documents without known terms get the bias."""
        tf = (1.0 + F.log(F.col("tf").cast("double"))) if cfg.sublinear_tf else F.col("tf").cast("double")
        raw = tf * F.col("idf")
        per_doc = (counts.select(*keys, "term", "tf")
                   .join(self.broadcast_table(cfg).select("term", "idf", "weight"), "term")
                   .groupBy(*keys)
                   .agg(F.sum(raw * F.col("weight")).alias("_dot"),
                        F.sum(raw * raw).alias("_sq"),
                        F.count(F.lit(1)).alias("n_features")))
        margin = F.lit(self.bias) + F.coalesce(F.col("_dot") / F.sqrt("_sq"), F.lit(0.0))
        return (docs.join(per_doc, keys, "left")
                .withColumn("n_features", F.coalesce("n_features", F.lit(0)).cast("int"))
                .withColumn("margin", margin)
                .drop("_dot", "_sq"))

    def margins_from_weights(self, weights: DataFrame, docs: DataFrame, keys: list[str],
                             cfg: ExperimentConfig) -> DataFrame:
        """docs + margin from normalised TF-IDF ``weights`` (keys, idx, weight) of this model's vocabulary.

        Equal to ``margins`` over the documents' term counts, without recomputing
        IDF and norms: used when the fitting step already stored the weights.
        """
        table = self.broadcast_table(cfg).select("idx", F.col("weight").alias("_w"))
        per_doc = (weights.select(*keys, "idx", "weight").join(table, "idx")
                   .groupBy(*keys).agg(F.sum(F.col("weight") * F.col("_w")).alias("_dot")))
        margin = F.lit(self.bias) + F.coalesce(F.col("_dot"), F.lit(0.0))
        return docs.join(per_doc, keys, "left").withColumn("margin", margin).drop("_dot")

    def score_column(self) -> F.Column:
        """Continuous score from the margin: P(label 1) for NB, the margin otherwise."""
        if self.probabilistic:
            return 1.0 / (1.0 + F.exp(-F.col("margin")))
        return F.col("margin")

    def predictions(self, counts: DataFrame, docs: DataFrame, keys: list[str], cfg: ExperimentConfig) -> DataFrame:
        """docs + n_features, score, prediction (1 when the margin is positive)."""
        m = self.margins(counts, docs, keys, cfg)
        return (m.withColumn("score", self.score_column())
                .withColumn("prediction", (F.col("margin") > 0).cast("int"))
                .drop("margin"))

    # -- storage -------------------------------------------------------------
    def save(self, path: str) -> None:
        self.table.write.mode("overwrite").parquet(f"{path}/weights")
        meta = {"name": self.name, "param": self.param, "value": self.value, "bias": self.bias,
                "vocabulary_size": self.vocabulary_size, "iterations": self.iterations}
        spark = self.table.sparkSession
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1) \
            .write.mode("overwrite").text(f"{path}/meta")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearTextModel":
        meta = json.loads(spark.read.text(f"{path}/meta").first()[0])
        table = spark.read.parquet(f"{path}/weights")
        return cls(name=meta["name"], param=meta["param"], value=float(meta["value"]), table=table,
                   bias=float(meta["bias"]), vocabulary_size=int(meta["vocabulary_size"]),
                   iterations=meta.get("iterations"))


# -- naive Bayes ----------------------------------------------------------------

def naive_bayes_parameters(features: FeatureSet, docs: DataFrame, fit_filter: F.Column,
                           alpha: float) -> DataFrame:
    """(label, term, log_prob, log_prior) of multinomial NB fitted on TF-IDF weights.

    log_prob(c,t) = ln((S_ct + alpha) / (S_c + alpha * V)) for every vocabulary
    term; log_prior(c) = ln(n_c / n), not smoothed.
    """
    vocab = features.vocab.table.select("term")
    sums = (features.weights.where(fit_filter)
            .groupBy("label", "term").agg(F.sum("weight").alias("s_ct")))
    classes = docs.where(fit_filter).groupBy("label").agg(F.count(F.lit(1)).alias("n_c"))
    grid = F.broadcast(classes).crossJoin(vocab)  # 2 x V rows
    filled = grid.join(sums, ["label", "term"], "left").fillna(0.0, ["s_ct"])
    # S_c and V per class: an aggregation over the 2 x V grid, broadcast back.
    per_class = filled.groupBy("label").agg(F.sum("s_ct").alias("s_c"), F.count(F.lit(1)).alias("v"))
    filled = filled.join(F.broadcast(per_class), "label")
    lp = F.log((F.col("s_ct") + alpha) / (F.col("s_c") + alpha * F.col("v")))
    table = filled.select("label", "term", "n_c", lp.alias("log_prob"))
    total = classes.agg(F.sum("n_c").alias("n"))
    return (table.crossJoin(F.broadcast(total))
            .select("label", "term", "log_prob",
                    F.log(F.col("n_c").cast("double") / F.col("n")).alias("log_prior")))


def fit_naive_bayes(features: FeatureSet, docs: DataFrame, fit_filter: F.Column, alpha: float,
                    vocabulary_size: int | None = None) -> LinearTextModel:
    """Multinomial NB as a linear model on the weights of ``features``."""
    params = naive_bayes_parameters(features, docs, fit_filter, alpha)
    wide = (params.groupBy("term")
            .agg(F.max(F.when(F.col("label") == 1, F.col("log_prob"))).alias("lp1"),
                 F.max(F.when(F.col("label") == 0, F.col("log_prob"))).alias("lp0")))
    counts = {r["label"]: r["n"] for r in
              docs.where(fit_filter).groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    if set(counts) != {0, 1}:
        raise ValueError("naive Bayes needs both classes in the fitting reviews")
    table = (features.vocab.table.select("term", "idx", "idf")
             .join(wide, "term")
             .select("term", "idx", "idf", (F.col("lp1") - F.col("lp0")).alias("weight")))
    size = vocabulary_size if vocabulary_size is not None else features.vocab.table.count()
    return LinearTextModel(name=NAIVE_BAYES, param="alpha", value=float(alpha), table=table,
                           bias=math.log(counts[1]) - math.log(counts[0]), vocabulary_size=size)


# -- linear models (MLlib) --------------------------------------------------------

#: A stored sparse vector is a struct of this form; reading it with the vector type needs no conversion.
_VECTORS = StructType([StructField("features", VectorUDT()), StructField("label", DoubleType())])
_SPARSE = 0


def training_vectors(features: FeatureSet, docs: DataFrame, keys: list[str], fit_filter: F.Column,
                     size: int, partitions: int = 1, constant: bool = False) -> DataFrame:
    """(features vector, label) of the fitting documents; empty documents included.

    They are written to the shared folder as plain structs, in as many files as
    the solver is to have tasks, and read back as vectors.

    With ``constant`` every vector ends in a 1, whose weight is a penalised
    intercept. MLlib ignores features that never vary, so about half of the
    rows, chosen by key, change the sign of their vector and their label. The
    losses of both linear models are the same for such a row.
    """
    fit_docs = docs.where(fit_filter).select(*keys, "label")
    arrays = feature_arrays(fit_docs, features.weights.where(fit_filter), keys)
    if constant:
        turned = F.pmod(F.xxhash64(*keys), F.lit(2)) == 1
        signed = F.transform(F.concat("weights", F.array(F.lit(1.0))), lambda x: F.when(turned, -x).otherwise(x))
        arrays = arrays.select(F.concat("indices", F.array(F.lit(size))).alias("indices"), signed.alias("weights"),
                               F.when(turned, 1 - F.col("label")).otherwise(F.col("label")).alias("label"))
        size += 1
    vector = F.struct(F.lit(_SPARSE).cast("byte").alias("type"), F.lit(size).alias("size"), "indices", F.col("weights").alias("values"))
    folder = new_run_dir(docs.sparkSession, "vectors")
    arrays.select(vector.alias("features"), F.col("label").cast("double").alias("label")).repartition(partitions).write.parquet(folder)
    return docs.sparkSession.read.schema(_VECTORS).parquet(folder)


def fit_linear(name: str, c_value: float, features: FeatureSet, docs: DataFrame, keys: list[str],
               fit_filter: F.Column, cfg: ExperimentConfig, vocabulary_size: int | None = None,
               vectors: DataFrame | None = None) -> LinearTextModel:
    """Fit L2 logistic regression or linear SVM minimising C*sum(loss) + ||w||^2/2.

    MLlib minimises mean(loss) + regParam/2 * ||w||^2, so regParam = 1/(C*n).
    ``cfg`` says which loss the SVM has and whether the intercept is penalised
    like a weight; given ``vectors`` must then have the constant feature.
    Reaching the iteration limit raises.
    """
    size = vocabulary_size if vocabulary_size is not None else features.vocab.table.count()
    constant = cfg.penalised_intercept
    data = vectors if vectors is not None else training_vectors(features, docs, keys, fit_filter, size, constant=constant)
    if name not in (LOGISTIC, SVM):
        raise ValueError(f"unknown linear model {name}")
    limit = cfg.lr_max_iter if name == LOGISTIC else cfg.svm_max_iter
    if name == SVM and cfg.svm_loss == SQUARED_HINGE:
        coef, bias, iterations = fit_squared_hinge(data, size + constant, c_value, not constant, cfg.solver_tol, limit)
    else:
        settings = {"regParam": 1.0 / (c_value * data.count()), "standardization": False, "fitIntercept": not constant,
                    "maxIter": limit, "tol": cfg.solver_tol}
        est = LogisticRegression(elasticNetParam=0.0, family="binomial", **settings) if name == LOGISTIC else LinearSVC(**settings)
        model = est.fit(data)
        summary = model.summary() if callable(model.summary) else model.summary
        coef, bias, iterations = model.coefficients.toArray(), float(model.intercept), int(summary.totalIterations)
    if iterations >= limit:
        raise ConvergenceError(f"{name} with C={c_value} did not converge within {limit} iterations")
    if constant:
        coef, bias = coef[:-1], float(coef[-1])
    spark = docs.sparkSession
    weights = spark.createDataFrame(list(enumerate(coef.tolist())), "idx int, weight double")
    table = (features.vocab.table.select("term", "idx", "idf")
             .join(F.broadcast(weights), "idx")
             .select("term", "idx", "idf", "weight"))
    return LinearTextModel(name=name, param="C", value=float(c_value), table=table,
                           bias=bias, vocabulary_size=size, iterations=iterations)
