"""The score queries stated plainly in DuckDB SQL, over a view named ``scored_cases``.

The tests compare each query with its statement here.
"""

_WEIGHTS = {
    "forest": 0.05,
    "boosted": 0.744,
    "logistic": 0.05,
    "bayes": 0.128,
    "neural": 0.741,
}

_SCORED = "isfinite({0}) AND {0} BETWEEN 0 AND 1"

_VOTES = f"""
WITH cases AS (
    SELECT *, [{", ".join(f"p_{model}" for model in _WEIGHTS)}] AS ps,
           [exp(raw) FOR raw IN {list(_WEIGHTS.values())}] AS powers,
           [if(p > 0.5, 1.0, 0.0)::DOUBLE FOR p IN ps] AS votes
    FROM scored_cases WHERE {" AND ".join(_SCORED.format(f"p_{model}") for model in _WEIGHTS)}
)
SELECT *, list_avg(votes) AS equal_score, list_dot_product(votes, powers) / list_sum(powers) AS weighted_score,
       list_sum([ln(1 - p + 1e-9) FOR p IN ps]) AS log_sum_0, list_sum([ln(p + 1e-9) FOR p IN ps]) AS log_sum_1
FROM cases
"""

ENSEMBLE_VOTE = f"""
SELECT case_id, equal_score, (equal_score > 0.5)::INT AS equal_prediction,
       weighted_score, (weighted_score > 0.5)::INT AS weighted_prediction, log_sum_0, log_sum_1,
       exp(log_sum_1) AS pooled_1, pooled_1 / (pooled_1 + exp(log_sum_0)) AS normalised_1
FROM ({_VOTES})
"""

ENSEMBLE_INFORMATION_CRITERION = f"""
WITH known AS (SELECT * FROM ({_VOTES}) WHERE outcome IN (0, 1))
SELECT *, 2 * 55 - 2 * log_likelihood AS aic, if(n > 56, aic + 2 * 55 * 56 / (n - 56), NULL) AS aicc
FROM (SELECT 'label_free' AS variant, count(*) AS n, avg((log_sum_0 + log_sum_1) / 5) AS log_likelihood FROM known
      UNION ALL
      SELECT 'observed', count(*), sum(if(outcome = 1, log_sum_1, log_sum_0) - ln(exp(log_sum_0) + exp(log_sum_1)))
      FROM known)
"""

_SCORES = " UNION ALL ".join(
    f"""
    SELECT '{model}' AS model, outcome, p_{model} AS p
    FROM scored_cases WHERE outcome IN (0, 1) AND {_SCORED.format("p")}"""
    for model in _WEIGHTS
)

CLASSIFICATION_REPORT = f"""
WITH judged AS (SELECT *, (p > 0.5)::INT AS called, unnest([0, 1]) AS class FROM ({_SCORES})),
classes AS (
    SELECT model, class::VARCHAR AS line,
           coalesce(avg((outcome = class)::INT) FILTER (called = class), 0) AS "precision",
           coalesce(avg((called = class)::INT) FILTER (outcome = class), 0) AS recall,
           coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1,
           count(*) FILTER (outcome = class) AS support, avg((called = outcome)::INT) AS accuracy
    FROM judged GROUP BY model, class
)
SELECT * FROM classes
UNION ALL
SELECT model, 'macro', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT, max(accuracy)
FROM classes GROUP BY model
UNION ALL
SELECT model, 'weighted', weighted_avg("precision", support), weighted_avg(recall, support),
       weighted_avg(f1, support), sum(support)::BIGINT, max(accuracy)
FROM classes GROUP BY model
"""

THRESHOLD_SWEEP = f"""
SELECT model, threshold,
       count(*) FILTER (outcome = 0 AND stays) AS true_0, count(*) FILTER (outcome = 0 AND NOT stays) AS false_1,
       count(*) FILTER (outcome = 1 AND stays) AS false_0, count(*) FILTER (outcome = 1 AND NOT stays) AS true_1,
       (true_0 + true_1) / count(*) AS accuracy
FROM (SELECT *, 1 - p >= threshold AS stays FROM (SELECT *, unnest([0.4, 0.5, 0.6, 0.7]) AS threshold FROM ({_SCORES})))
GROUP BY model, threshold
"""

ROC_PRECISION_RECALL_CURVES = f"""
SELECT DISTINCT model, p AS threshold,
       (sum(outcome) OVER above)::BIGINT AS true_pos, (sum(1 - outcome) OVER above)::BIGINT AS false_pos,
       true_pos / nullif(sum(outcome) OVER whole, 0) AS recall,
       false_pos / nullif(sum(1 - outcome) OVER whole, 0) AS false_pos_rate,
       true_pos / (true_pos + false_pos) AS "precision"
FROM ({_SCORES}) WINDOW whole AS (PARTITION BY model), above AS (PARTITION BY model ORDER BY p DESC)
"""

MODEL_LEADERBOARD = f"""
WITH scores AS (
    SELECT outcome, unnest({[*_WEIGHTS, "equal_vote", "weighted_vote"]}) AS model,
           unnest(ps || [round(equal_score, 9), round(weighted_score, 9)]) AS score
    FROM ({_VOTES}) WHERE outcome IN (0, 1)
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY model ORDER BY score) + (count(*) OVER (PARTITION BY model, score) - 1) / 2 AS r
    FROM scores
), areas AS (
    SELECT model, count(outcome) AS n, avg(((score > 0.5)::INT = outcome)::INT) AS accuracy,
           (sum(r * outcome) - sum(outcome) * (sum(outcome) + 1) / 2)
               / nullif(sum(outcome) * sum(1 - outcome), 0) AS auc
    FROM (SELECT unnest({[*_WEIGHTS, "equal_vote", "weighted_vote"]}) AS model) LEFT JOIN ranked USING (model)
    GROUP BY model
)
SELECT *, if(auc IS NULL, NULL, rank() OVER (ORDER BY auc DESC))::INT AS rk FROM areas
"""
