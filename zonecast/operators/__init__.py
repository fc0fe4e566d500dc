"""DataFrame-in, DataFrame-out operators.

``features`` (typed trips, demand and surcharge inputs, dedup, row ids), ``split``
(exact key-order cuts, whole-row difference, holdout split), ``kmeans`` (zone
seeds, Lloyd rounds, labelling), ``bayes`` (count cube, priors, likelihoods,
scores, rankings), ``logistic`` (one-vs-rest fits, scoring, loss, gradient) and
``sketches`` (approximate distinct points, heavy points, quantiles).
"""
