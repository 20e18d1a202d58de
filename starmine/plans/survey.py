"""Mining jobs on the stay survey: naive Bayes, entropy and a shallow decision tree.

The survey (``stay_survey``) holds categorical answers and the label ``rebook`` ('Yes' or
'No'). Training rows are those with a label; feature values are compared exactly as stored
and a null answer is a value of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmine.operators.bayes import class_priors, likelihoods, nb_predict
from starmine.operators.encoding import code_dictionary, encode
from starmine.operators.evaluation import binary_metrics, confusion
from starmine.operators.information import best_feature, information_gain, label_entropy
from starmine.operators.trees import fit_tree
from starmine.session import new_run_dir
from starmine.sources.tables import read_table

FEATURES = ["season", "room_type", "channel", "party", "stay_length"]
LABEL = "rebook"
CLASSES = ["No", "Yes"]  # the order breaks ties: 'No' wins an equal score
POSITIVE = "Yes"


def _survey(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stay_survey")


def _training(survey: DataFrame) -> DataFrame:
    return survey.filter(F.col(LABEL).isNotNull())


def predictions(survey: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(priors, likelihoods, predictions) of naive Bayes fitted on the labelled rows."""
    train = _training(survey)
    priors = class_priors(train, LABEL)
    lk = likelihoods(train, FEATURES, LABEL)
    scored = nb_predict(survey, FEATURES, LABEL, priors, lk, CLASSES)
    return priors, lk, scored.select(
        "survey_id", F.col(LABEL).alias("actual"), "score_no", "score_yes", "predicted"
    )


def survey_class_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    return class_priors(_survey(spark, data_dir), LABEL)


def survey_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    return likelihoods(_survey(spark, data_dir), FEATURES, LABEL)


def survey_nb_predict(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit, write the model (priors and likelihoods) and the predictions; return the latter."""
    out_dir = out_dir or new_run_dir(spark, "survey_nb")
    priors, lk, scored = predictions(_survey(spark, data_dir))
    priors.write.parquet(f"{out_dir}/priors")
    lk.write.parquet(f"{out_dir}/likelihoods")
    scored.write.parquet(f"{out_dir}/predictions")
    return spark.read.parquet(f"{out_dir}/predictions")


def survey_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = predictions(_survey(spark, data_dir))[2].filter(F.col("actual").isNotNull())
    return confusion(scored, "actual", "predicted", POSITIVE, "No")


def survey_binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = predictions(_survey(spark, data_dir))[2].filter(F.col("actual").isNotNull())
    return binary_metrics(scored, "actual", "predicted", POSITIVE)


def survey_label_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_entropy(_survey(spark, data_dir), LABEL)


def survey_information_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    return information_gain(_survey(spark, data_dir), FEATURES, LABEL)


def survey_best_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    return best_feature(information_gain(_survey(spark, data_dir), FEATURES, LABEL))


ENCODED = FEATURES + [LABEL]


def encoded_survey(survey: DataFrame) -> DataFrame:
    """The survey with ``<column>_code`` for each feature and the label."""
    return encode(survey, ENCODED, code_dictionary(survey, ENCODED))


def survey_label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    enc = encoded_survey(_survey(spark, data_dir))
    return enc.select("survey_id", *[F.col(f"{c}_code").alias(f"{c}_code") for c in ENCODED])


def fitted_tree(survey: DataFrame, max_depth: int = 3):
    enc = encoded_survey(survey).checkpoint()
    codes = [f"{f}_code" for f in FEATURES]
    return enc, fit_tree(enc, codes, LABEL, CLASSES, max_depth=max_depth)


def survey_tree_depth3(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit the depth-three tree, save its nodes, and predict every survey row."""
    out_dir = out_dir or new_run_dir(spark, "survey_tree")
    enc, tree = fitted_tree(_survey(spark, data_dir))
    tree.to_frame(spark).write.parquet(f"{out_dir}/tree")
    return enc.select("survey_id", tree.predict().alias("predicted"))


def survey_tree_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    _, tree = fitted_tree(_survey(spark, data_dir))
    return tree.to_frame(spark)


def survey_cross_validation(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Accuracy of naive Bayes and the depth-three tree on rows they were not fitted on.

    A labelled row's fold is its id modulo ``folds``. A fold has no result without labelled
    rows both inside and outside it.
    """
    fold = F.pmod("survey_id", F.lit(folds)).cast("int")
    labelled = _training(encoded_survey(_survey(spark, data_dir))).withColumn("fold", fold).checkpoint()
    sizes = {r["fold"]: r["count"] for r in labelled.groupBy("fold").count().collect()}
    codes = [f"{f}_code" for f in FEATURES]
    results = spark.createDataFrame([], "model string, fold int, n_test long, n_correct long, accuracy double")
    for i in sorted(sizes) if len(sizes) > 1 else []:
        train, test = labelled.filter(F.col("fold") != i), labelled.filter(F.col("fold") == i)
        bayes = nb_predict(
            test, FEATURES, LABEL, class_priors(train, LABEL), likelihoods(train, FEATURES, LABEL), CLASSES
        )
        tree = test.withColumn("predicted", fit_tree(train, codes, LABEL, CLASSES).predict())
        for model, predicted in (("naive_bayes", bayes), ("tree", tree)):
            correct = F.count_if(F.col("predicted") == F.col(LABEL))
            results = results.unionByName(
                predicted.agg(F.count(F.lit(1)).alias("n_test"), correct.alias("n_correct")).select(
                    F.lit(model).alias("model"), F.lit(i).alias("fold"), "n_test", "n_correct",
                    (F.col("n_correct") / F.col("n_test")).alias("accuracy"),
                )
            )
    return results


# ---- the same results in SQL ------------------------------------------------------------

TRAINING_CTE_SQL = """
WITH t AS (SELECT * FROM stay_survey WHERE rebook IS NOT NULL),
long AS (
  SELECT rebook, 'season' AS feature, 1 AS position, season AS value FROM t
  UNION ALL SELECT rebook, 'room_type', 2, room_type FROM t
  UNION ALL SELECT rebook, 'channel', 3, channel FROM t
  UNION ALL SELECT rebook, 'party', 4, party FROM t
  UNION ALL SELECT rebook, 'stay_length', 5, stay_length FROM t
),
priors AS (SELECT rebook, count(*) AS n_rows, count(*) / (SELECT count(*) FROM t) AS prior FROM t GROUP BY rebook),
lk AS (
  SELECT l.rebook, feature, value, count(*) AS n_rows,
         count(*) / (SELECT count(*) FROM t WHERE t.rebook = l.rebook) AS likelihood
  FROM long l GROUP BY l.rebook, feature, value
),
scored AS (
  SELECT s.survey_id, s.rebook AS actual,
    ln((SELECT prior FROM priors WHERE rebook = 'No'))
    + coalesce((SELECT ln(likelihood) FROM lk WHERE rebook = 'No' AND feature = 'season' AND value IS NOT DISTINCT FROM s.season), ln(1e-6))
    + coalesce((SELECT ln(likelihood) FROM lk WHERE rebook = 'No' AND feature = 'room_type' AND value IS NOT DISTINCT FROM s.room_type), ln(1e-6))
    + coalesce((SELECT ln(likelihood) FROM lk WHERE rebook = 'No' AND feature = 'channel' AND value IS NOT DISTINCT FROM s.channel), ln(1e-6))
    + coalesce((SELECT ln(likelihood) FROM lk WHERE rebook = 'No' AND feature = 'party' AND value IS NOT DISTINCT FROM s.party), ln(1e-6))
    + coalesce((SELECT ln(likelihood) FROM lk WHERE rebook = 'No' AND feature = 'stay_length' AND value IS NOT DISTINCT FROM s.stay_length), ln(1e-6))
    AS score_no,
    ln((SELECT prior FROM priors WHERE rebook = 'Yes'))
    + coalesce((SELECT ln(likelihood) FROM lk WHERE rebook = 'Yes' AND feature = 'season' AND value IS NOT DISTINCT FROM s.season), ln(1e-6))
    + coalesce((SELECT ln(likelihood) FROM lk WHERE rebook = 'Yes' AND feature = 'room_type' AND value IS NOT DISTINCT FROM s.room_type), ln(1e-6))
    + coalesce((SELECT ln(likelihood) FROM lk WHERE rebook = 'Yes' AND feature = 'channel' AND value IS NOT DISTINCT FROM s.channel), ln(1e-6))
    + coalesce((SELECT ln(likelihood) FROM lk WHERE rebook = 'Yes' AND feature = 'party' AND value IS NOT DISTINCT FROM s.party), ln(1e-6))
    + coalesce((SELECT ln(likelihood) FROM lk WHERE rebook = 'Yes' AND feature = 'stay_length' AND value IS NOT DISTINCT FROM s.stay_length), ln(1e-6))
    AS score_yes
  FROM stay_survey s
),
predicted AS (SELECT *, CASE WHEN score_yes > score_no THEN 'Yes' ELSE 'No' END AS predicted FROM scored),
per_value AS (
  SELECT feature, position, value, sum(n) AS n_value,
         -sum((n / nv) * log2(n / nv)) AS h
  FROM (SELECT feature, position, value, rebook, count(*) AS n,
               sum(count(*)) OVER (PARTITION BY feature, value) AS nv
        FROM long GROUP BY feature, position, value, rebook) x
  GROUP BY feature, position, value
),
h_all AS (SELECT -sum((n_rows / (SELECT count(*) FROM t)) * log2(n_rows / (SELECT count(*) FROM t))) AS h FROM priors),
gains AS (
  SELECT feature, CAST(position AS INTEGER) AS position,
         (SELECT h FROM h_all) - sum(n_value / (SELECT count(*) FROM t) * h) AS gain
  FROM per_value GROUP BY feature, position
)"""

SURVEY_CLASS_PRIORS_SQL = TRAINING_CTE_SQL + "\nSELECT * FROM priors"
SURVEY_LIKELIHOODS_SQL = TRAINING_CTE_SQL + "\nSELECT * FROM lk"
SURVEY_NB_PREDICT_SQL = TRAINING_CTE_SQL + "\nSELECT survey_id, actual, score_no, score_yes, predicted FROM predicted"
SURVEY_CONFUSION_SQL = TRAINING_CTE_SQL + """
SELECT count(*) FILTER (WHERE actual = 'Yes' AND predicted = 'Yes') AS tp,
       count(*) FILTER (WHERE actual = 'No' AND predicted = 'Yes') AS fp,
       count(*) FILTER (WHERE actual = 'No' AND predicted = 'No') AS tn,
       count(*) FILTER (WHERE actual = 'Yes' AND predicted = 'No') AS fn
FROM predicted WHERE actual IS NOT NULL
"""
SURVEY_BINARY_METRICS_SQL = TRAINING_CTE_SQL + """
SELECT avg(CASE WHEN actual = predicted THEN 1.0 ELSE 0.0 END) AS accuracy,
       coalesce(count(*) FILTER (WHERE actual = 'Yes' AND predicted = 'Yes')
                / nullif(count(*) FILTER (WHERE predicted = 'Yes'), 0), 0.0) AS precision,
       coalesce(count(*) FILTER (WHERE actual = 'Yes' AND predicted = 'Yes')
                / nullif(count(*) FILTER (WHERE actual = 'Yes'), 0), 0.0) AS recall
FROM predicted WHERE actual IS NOT NULL
"""
SURVEY_LABEL_ENTROPY_SQL = TRAINING_CTE_SQL + "\nSELECT (SELECT count(*) FROM t) AS n_rows, coalesce((SELECT h FROM h_all), 0.0) AS entropy"
SURVEY_INFORMATION_GAIN_SQL = TRAINING_CTE_SQL + "\nSELECT * FROM gains"
SURVEY_BEST_FEATURE_SQL = TRAINING_CTE_SQL + """
SELECT feature, position, gain FROM gains
WHERE gain >= (SELECT max(gain) FROM gains) - 1e-12
ORDER BY position LIMIT 1
"""


def _code_sql(col: str) -> str:
    return f"""coalesce((SELECT code FROM (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS code
                  FROM (SELECT DISTINCT {col} AS v FROM stay_survey WHERE {col} IS NOT NULL) d) c
                  WHERE c.v = s.{col}),
                 (SELECT CAST(count(DISTINCT {col}) AS INTEGER) FROM stay_survey)) AS {col}_code"""


SURVEY_LABEL_ENCODE_SQL = "SELECT survey_id, " + ", ".join(_code_sql(c) for c in ENCODED) + " FROM stay_survey s"
