"""Experiment configuration: one immutable object passed to every stage."""

from __future__ import annotations

from dataclasses import dataclass, field, replace


@dataclass(frozen=True)
class ExperimentConfig:
    """Parameters of one experiment run.

    The defaults reproduce the published configuration of the experiment:
    seed 42, three stratified folds, word 1-2-grams kept when they occur in at
    least 3 documents and in at most 98 % of them, a vocabulary cap of 40,000
    terms ranked by total count, sublinear term frequency, and 1,000 bootstrap
    replicates.
    """

    seed: int = 42
    cv_folds: int = 3
    min_df: int = 3
    max_df: float = 0.98
    max_features: int | None = 40_000
    ngram_max: int = 2
    sublinear_tf: bool = True
    bootstrap_repeats: int = 1_000
    # Smallest clean corpus a training run accepts. The published run asks for
    # 10,000 clean reviews of a 50,000-review corpus; jobs over smaller corpora
    # pass their own value.
    min_samples: int = 10_000
    # Scoring input limits, counted in code points of the raw text.
    min_text_chars: int = 2
    max_text_chars: int = 10_000
    # Review files larger than this many bytes are refused by the scan.
    max_file_bytes: int = 2_097_152
    # Iteration limits of the linear solvers; reaching one is a failed fit.
    # The stopping tolerance is the one of the published solvers (1e-4).
    lr_max_iter: int = 2_000
    svm_max_iter: int = 5_000
    solver_tol: float = 1e-4
    # Loss of the linear SVM ("hinge" or "squared_hinge"), and whether both linear
    # models penalise their intercept like a weight. The published solvers use
    # the squared loss and penalise it.
    svm_loss: str = "hinge"
    penalised_intercept: bool = False
    # Training vectors per partition for the linear solvers: each solver
    # iteration is one distributed pass, so tiny partitions only add overhead.
    solver_rows_per_partition: int = 100_000
    # Bytes of clean text in a bucket of the tables that are kept by review id. A
    # task sorts the terms of one bucket, which take up to 70 times as much memory.
    bucket_bytes: int = 8_000_000
    # Concurrent model fits submitted by the driver during the search;
    # None uses the session's default parallelism.
    fit_parallelism: int | None = None
    # Vocabularies up to this many terms are broadcast to every task.
    broadcast_vocabulary_limit: int = 200_000
    models: tuple[str, ...] = field(
        default=("multinomial_nb", "logistic_regression", "linear_svm"))

    def with_(self, **changes) -> "ExperimentConfig":
        return replace(self, **changes)

    def checked(self) -> "ExperimentConfig":
        """This configuration, or a ValueError that names every setting no run can use."""
        known = (NAIVE_BAYES, LOGISTIC, SVM)
        rules = {
            "cv_folds must be 2 or more": self.cv_folds >= 2,
            "bootstrap_repeats must be 100 or more": self.bootstrap_repeats >= 100,
            f"models must be exactly {', '.join(known)}": sorted(self.models) == sorted(known),
            "ngram_max must be 1 or more": self.ngram_max >= 1,
            "min_df must be 1 or more": self.min_df >= 1,
            "max_df must be above 0 and at most 1": 0 < self.max_df <= 1,
            f"svm_loss must be {HINGE} or {SQUARED_HINGE}": self.svm_loss in (HINGE, SQUARED_HINGE),
            "max_features must be 1 or more, or None": self.max_features is None or self.max_features >= 1,
        }
        broken = [rule for rule, holds in rules.items() if not holds]
        if broken:
            raise ValueError("; ".join(broken))
        return self


DEFAULT_CONFIG = ExperimentConfig()
#: A small, quick model: single words, plain term frequency, few features.
SMALL_CONFIG = ExperimentConfig(seed=7, cv_folds=5, min_samples=1, bootstrap_repeats=200, ngram_max=1, min_df=5,
                                max_df=0.9, max_features=2_000, sublinear_tf=False)

SPLITS = ("train", "test")
LABELS = (0, 1)
NAIVE_BAYES = "multinomial_nb"
LOGISTIC = "logistic_regression"
SVM = "linear_svm"
HINGE, SQUARED_HINGE = "hinge", "squared_hinge"
BASELINE = "majority_baseline"
SCORE_TYPES = {
    NAIVE_BAYES: "positive probability",
    LOGISTIC: "decision score",
    SVM: "decision score",
    BASELINE: "constant",
}
