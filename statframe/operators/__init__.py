"""Operators: functions from DataFrames to DataFrames."""

from statframe.operators.bagging import bagged_ols
from statframe.operators.elastic_net import elastic_net_report, fit_elastic_net
from statframe.operators.indexing import dense_row_index, round_robin_groups
from statframe.operators.joins import attach_by_key
from statframe.operators.keys import key_violations
from statframe.operators.kmeans import kmeanspp, vector_mean
from statframe.operators.linear import design_moments, fit_ols, linear_score, summary_row, term_report
from statframe.operators.logistic import correct_flag, fit_logistic, logistic_predict
from statframe.operators.sampling import bag_draws, bootstrap_bags, bootstrap_sample, draw_indices, pack_bags
from statframe.operators.splitting import split_exact, split_seeded, split_unseeded
from statframe.operators.tokens import pos_tag, tokenize

__all__ = [
    "attach_by_key", "bag_draws", "bagged_ols", "bootstrap_bags", "bootstrap_sample", "correct_flag",
    "dense_row_index", "design_moments", "draw_indices", "elastic_net_report", "fit_elastic_net", "fit_logistic",
    "fit_ols", "key_violations", "kmeanspp", "linear_score", "logistic_predict", "pack_bags", "pos_tag",
    "round_robin_groups", "split_exact", "split_seeded", "split_unseeded", "summary_row", "term_report", "tokenize",
    "vector_mean",
]
