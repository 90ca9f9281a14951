"""The review queries stated plainly in DuckDB SQL, over a view named ``business_reviews``.

The tests compare each query with its statement here.
"""

REVIEW_NUMERIC_SUMMARY = " UNION ALL ".join(
    f"""
    SELECT '{column}' AS feature, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min_value,
           quantile_cont(x, 0.25) AS q1, median(x) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS max_value
    FROM (SELECT {column}::DOUBLE AS x FROM business_reviews)"""
    for column in ("stars", "cool", "useful", "funny")
)

REVIEW_STAR_DISTRIBUTION = """
SELECT stars, count(*) AS n_reviews, count(*) / (SELECT count(*) FROM business_reviews) AS share,
       count(DISTINCT business_id) AS n_businesses,
       (SELECT count(DISTINCT business_id) FROM business_reviews) AS all_businesses
FROM business_reviews GROUP BY stars
"""

TOP_RATED_BUSINESSES = """
SELECT more_than, row_number() OVER (PARTITION BY more_than ORDER BY mean_stars DESC, business_id)::INT AS place,
       business_id, mean_stars, n_reviews
FROM (SELECT business_id, sum(stars) / count(stars) AS mean_stars, count(*) AS n_reviews, unnest([0, 10]) AS more_than
      FROM business_reviews WHERE business_id IS NOT NULL GROUP BY business_id)
WHERE n_reviews > more_than AND mean_stars IS NOT NULL QUALIFY place <= 10
"""

MOST_USEFUL_USERS = """
SELECT row_number() OVER (ORDER BY useful_votes DESC, user_id)::INT AS place, *
FROM (SELECT user_id, sum(coalesce(useful, 0))::BIGINT AS useful_votes FROM business_reviews GROUP BY user_id)
WHERE user_id IS NOT NULL QUALIFY place <= 10
"""

RATING_BY_MONTH = """
SELECT monthname(review_date) AS month_name, count(*) AS n_reviews, sum(stars) / count(*) AS mean_stars,
       rank() OVER (ORDER BY mean_stars DESC)::INT AS rk
FROM business_reviews WHERE review_date IS NOT NULL AND stars IS NOT NULL GROUP BY month_name
"""

RATING_BY_DAY = """
SELECT review_date, count(*) AS n_reviews, avg(stars) AS mean_stars
FROM business_reviews WHERE review_date IS NOT NULL AND stars IS NOT NULL GROUP BY review_date
"""

RELIABLE_REVIEWS = """
SELECT review_id, business_id, stars, length(review_text)::INT AS review_length,
       nullif(count(business_id) OVER (PARTITION BY business_id), 0) AS business_review_count
FROM business_reviews QUALIFY cool < 10 AND useful < 10 AND funny < 10
"""

REVIEW_LENGTH_TREND = " UNION ALL ".join(
    f"""
    SELECT '{vote}' AS vote_type, count(*) AS n,
           if(count(DISTINCT x) > 1, regr_slope(y, x), NULL) AS slope,
           if(count(DISTINCT x) > 1, regr_intercept(y, x), NULL) AS intercept,
           if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(x, y) ** 2, NULL) AS r_squared
    FROM (SELECT length(review_text) AS x, {vote} AS y FROM business_reviews) WHERE x + y IS NOT NULL"""
    for vote in ("cool", "useful", "funny")
)

BUSINESS_RATING_STREAM = """
SELECT business_id, count(*) AS n_reviews, avg(stars) AS mean_stars, max(review_date) AS last_review_date
FROM (SELECT DISTINCT * FROM business_reviews) WHERE business_id IS NOT NULL GROUP BY business_id
"""


def _word_counts_sql(stars: list[int]) -> str:
    return rf"""
    rated AS (SELECT *, md5('1:' || review_id) < '4' AS is_test FROM business_reviews WHERE stars IN {stars}),
    documents AS (SELECT review_id, stars, is_test, review_text, count(*) AS copies FROM rated GROUP BY ALL),
    words AS (
        SELECT * FROM (SELECT review_id, stars, is_test, copies,
                              unnest(regexp_split_to_array(lower(review_text), '[^\pL\pN_]+')) AS token FROM documents)
        WHERE length(token) >= 2
    ),
    vocabulary AS (
        SELECT token, row_number() OVER (ORDER BY token) - 1 AS term_index FROM words WHERE NOT is_test GROUP BY token
    )"""


def _predictions_sql(stars: list[int]) -> str:
    return f"""
    WITH {_word_counts_sql(stars)},
    counts AS (SELECT stars AS class, token, sum(copies) AS n FROM words WHERE NOT is_test GROUP BY ALL),
    classes AS (
        SELECT stars AS class, count(*) / sum(count(*)) OVER () AS prior,
               (SELECT coalesce(sum(n), 0) FROM counts WHERE class = stars) + (SELECT count(*) FROM vocabulary) AS total
        FROM rated WHERE NOT is_test GROUP BY stars
    ),
    scores AS (
        SELECT d.*, ln(prior) + coalesce(sum(ln((coalesce(n, 0) + 1) / total)) FILTER (token IS NOT NULL), 0) AS score
        FROM (SELECT *, unnest({stars}) AS class FROM documents WHERE is_test) d
        JOIN classes USING (class)
        LEFT JOIN (SELECT review_id, token FROM words JOIN vocabulary USING (token)) USING (review_id)
        LEFT JOIN counts USING (class, token)
        GROUP BY review_id, stars, is_test, review_text, copies, class, prior
    )
    SELECT *, class AS predicted_stars, score AS log_score FROM scores
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY round(score, 10) DESC, class) = 1"""


_SUBSETS = {"all": [1, 2, 3, 4, 5], "extremes": [1, 5]}

REVIEW_TERM_COUNTS = f"""
WITH {_word_counts_sql(_SUBSETS["all"])}
SELECT review_id, token, term_index, count(*)::INT AS n, is_test FROM words JOIN vocabulary USING (token) GROUP BY ALL
"""

REVIEW_NAIVE_BAYES = f"SELECT review_id, stars, predicted_stars, log_score FROM ({_predictions_sql(_SUBSETS['all'])})"

REVIEW_MISCLASSIFIED = f"""
SELECT review_id, stars, predicted_stars, if(stars = 1, 'false_positive', 'false_negative') AS error_type, review_text
FROM ({_predictions_sql(_SUBSETS["extremes"])}) WHERE stars != predicted_stars
"""

REVIEW_CONFUSION_MATRIX = " UNION ALL ".join(
    f"""
    SELECT '{subset}' AS subset, stars, predicted_stars, coalesce(sum(copies), 0)::BIGINT AS n
    FROM (SELECT stars, unnest({stars}) AS predicted_stars FROM (SELECT unnest({stars}) AS stars))
    LEFT JOIN ({_predictions_sql(stars)}) USING (stars, predicted_stars) GROUP BY ALL"""
    for subset, stars in _SUBSETS.items()
)

REVIEW_PREDICTIVE_TOKENS = f"""
WITH {_word_counts_sql(_SUBSETS["extremes"])},
counts AS (
    SELECT token,
           sum(if(stars = 1, copies, 0))::BIGINT AS count_one, sum(if(stars = 5, copies, 0))::BIGINT AS count_five,
           (SELECT count(*) FROM rated WHERE NOT is_test AND stars = 1) AS ones,
           (SELECT count(*) FROM rated WHERE NOT is_test AND stars = 5) AS fives
    FROM words WHERE NOT is_test GROUP BY token
),
ratios AS (
    SELECT 5 AS stars, *, ((count_five + 1) * ones) / ((count_one + 1) * fives) AS ratio FROM counts
    UNION ALL
    SELECT 1, *, ((count_one + 1) * fives) / ((count_five + 1) * ones) FROM counts
)
SELECT stars, row_number() OVER (PARTITION BY stars ORDER BY ratio DESC, token)::INT AS place,
       token, count_one, count_five, ratio
FROM ratios WHERE ones > 0 AND fives > 0 QUALIFY place <= 10
"""
