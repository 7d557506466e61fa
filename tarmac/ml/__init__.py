"""Feature preparation and binary classification with MLlib."""

from tarmac.ml.classify import area_under_roc, fit_classifier, fit_logistic, rank_auc, train_classifier
from tarmac.ml.features import (
    assemble_features,
    category_index,
    feature_pipeline,
    feature_stages,
    index_all_except,
    one_hot,
    string_index,
    training_frame,
)

__all__ = [
    "area_under_roc",
    "assemble_features",
    "category_index",
    "feature_pipeline",
    "feature_stages",
    "fit_classifier",
    "fit_logistic",
    "index_all_except",
    "one_hot",
    "rank_auc",
    "string_index",
    "train_classifier",
    "training_frame",
]
