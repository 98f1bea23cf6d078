"""The text classifiers as stages of Spark ML pipelines.

``TextClassifier`` fits vocabulary, IDF and weights together, so a
``CrossValidator`` never lets held-out reviews into the features. The fitted
``TextClassifierModel`` scores each row by itself: tables and streams alike.
Both it and a ``PipelineModel`` that holds it can be saved and loaded.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from polarity.config import DEFAULT_CONFIG, NAIVE_BAYES, ExperimentConfig
from polarity.functions import text as T
from polarity.operators.features import fit_features, term_counts
from polarity.operators.metrics import confusion_matrix, metrics_from_counts
from polarity.operators.models import LinearTextModel, fit_linear, fit_naive_bayes
from polarity.session import stored


class _TextParams(Params):
    """Settings that the classifier hands on to its model."""

    cleaned = Param(Params._dummy(), "cleaned", "whether the texts are clean already", TypeConverters.toBoolean)
    ngramMax = Param(Params._dummy(), "ngramMax", "longest word sequence that is a term", TypeConverters.toInt)
    sublinearTf = Param(Params._dummy(), "sublinearTf", "whether counts are damped by their logarithm", TypeConverters.toBoolean)

    def _clean(self, text: Column) -> Column:
        return text if self.getOrDefault("cleaned") else T.clean_text(text)


class TextClassifier(Estimator, _TextParams):
    """Fits one of the classifiers to rows with ``id`` (unique), ``text`` and ``label`` (0 or 1).

    ``value`` is the smoothing of naive Bayes or C of a linear model.
    ``config`` has all other settings.
    """

    model = Param(Params._dummy(), "model", "name of the classifier", TypeConverters.toString)
    value = Param(Params._dummy(), "value", "smoothing, or C", TypeConverters.toFloat)

    @keyword_only
    def __init__(self, *, model: str = NAIVE_BAYES, value: float = 1.0, cleaned: bool = False, config: ExperimentConfig = DEFAULT_CONFIG):
        super().__init__()
        self.config = config
        self._set(model=model, value=value, cleaned=cleaned, ngramMax=config.ngram_max, sublinearTf=config.sublinear_tf)

    def _fit(self, dataset: DataFrame) -> TextClassifierModel:
        name, value = self.getOrDefault("model"), self.getOrDefault("value")
        cfg = self.config.with_(ngram_max=self.getOrDefault("ngramMax"), sublinear_tf=self.getOrDefault("sublinearTf"))
        docs = stored(dataset.select("id", "label", self._clean(F.col("text")).alias("text")), "pipeline-texts")
        counts = stored(term_counts(docs, ["id"], cfg.ngram_max, carry=["label"]), "pipeline-counts")
        features = fit_features(docs, counts, F.lit(True), ["id"], cfg, carry=["label"])
        features.vocab.table = stored(features.vocab.table, "pipeline-vocabulary")
        if name == NAIVE_BAYES:
            fitted = fit_naive_bayes(features, docs, F.lit(True), value)
        else:
            fitted = fit_linear(name, value, features, docs, ["id"], F.lit(True), cfg)
        fitted.table = stored(fitted.table, "pipeline-weights")
        return self._copyValues(TextClassifierModel(fitted))


class TextClassifierModel(Model, _TextParams, MLReadable, MLWritable):
    """Adds ``n_features``, ``score`` and ``prediction`` to rows with ``text``.

    A text without known terms, null included, is scored by the intercept alone.
    The weights are sent to every task, so a vocabulary above the configured
    ``broadcast_vocabulary_limit`` is refused; ``score_texts`` has no such limit.
    """

    def __init__(self, fitted: LinearTextModel):
        super().__init__()
        self.fitted = fitted

    def _transform(self, dataset: DataFrame) -> DataFrame:
        limit = DEFAULT_CONFIG.broadcast_vocabulary_limit
        if self.fitted.vocabulary_size > limit:
            raise ValueError(f"{self.fitted.vocabulary_size} terms are too many to send to every task; the limit is {limit}")
        table = self.fitted.table.select("term", "idf", "weight").toPandas()
        sent = dataset.sparkSession.sparkContext.broadcast((pd.Index(table["term"]), table["idf"].to_numpy(), table["weight"].to_numpy()))
        bias, sublinear = self.fitted.bias, self.getOrDefault("sublinearTf")

        @F.pandas_udf("margin double, n_features int")
        def weighed(terms: pd.Series) -> pd.DataFrame:
            known, idf, weight = sent.value
            code = known.get_indexer(np.concatenate([np.empty(0, object), *terms]))
            row = np.repeat(np.arange(len(terms)), terms.map(len))
            found, tf = np.unique((row * len(known) + code)[code >= 0], return_counts=True)
            row, code = np.divmod(found, max(1, len(known)))
            raw = (1 + np.log(tf) if sublinear else tf) * idf[code]
            dot, square = (np.bincount(row, x, len(terms)) for x in (raw * weight[code], raw * raw))
            margin = bias + dot / np.sqrt(np.where(square > 0, square, 1))
            return pd.DataFrame({"margin": margin, "n_features": np.bincount(row, minlength=len(terms))})

        tokens = T.tokens(F.coalesce(self._clean(F.col("text")), F.lit("")))
        margin = F.col("_weighed.margin")
        score = 1 / (1 + F.exp(-margin)) if self.fitted.probabilistic else margin
        return (dataset.withColumn("_tokens", tokens)
                .withColumn("_weighed", weighed(T.terms_from_tokens(F.col("_tokens"), self.getOrDefault("ngramMax"))))
                .withColumns({"n_features": F.col("_weighed.n_features"), "score": score, "prediction": (margin > 0).cast("int")})
                .drop("_tokens", "_weighed"))

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader()


class _ModelWriter(MLWriter):
    def __init__(self, instance: TextClassifierModel):
        super().__init__()
        self.instance = instance

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.instance, path, self.sparkSession)
        self.instance.fitted.save(f"{path}/fitted")


class _ModelReader(MLReader):
    def load(self, path: str) -> TextClassifierModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        model = TextClassifierModel(LinearTextModel.load(self.sparkSession, f"{path}/fitted"))
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model


class MacroF1(Evaluator):
    """Macro-averaged F1 of ``prediction`` against ``label``, for use in a ``CrossValidator``."""

    def _evaluate(self, dataset: DataFrame) -> float:
        return metrics_from_counts(confusion_matrix(dataset.withColumn("model", F.lit("")))).first()["macro_f1"]
