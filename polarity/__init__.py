"""polarity: a Spark-native engine for reproducible text-classification experiments.

The package turns a labelled review corpus into a clean, audited table, learns
train-only TF-IDF n-gram features, tunes and compares naive Bayes, logistic
regression and linear SVM models with stratified cross-validation, evaluates the
selected model with paired bootstrap intervals, and scores new texts in batch or
as a Structured Streaming job.

Sub-packages:

* ``functions`` - Column expressions shared by every stage (text cleaning, tokens).
* ``sources``   - readers and writers: review files, manifests, pages, request logs.
* ``operators`` - DataFrame -> DataFrame building blocks (audit, features, models,
  metrics, tuning, scoring).
* ``plans``     - jobs that wire operators over the input tables.
* ``streaming`` - the continuous scoring job.
"""

from polarity.config import ExperimentConfig

__all__ = ["ExperimentConfig"]
