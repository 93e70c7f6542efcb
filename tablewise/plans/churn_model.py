"""A churn classifier trained on the training part and scored on the held-out customers.

The pipeline is Spark ML end to end: text attributes are indexed and one-hot
encoded (unseen or NULL values get their own slot), numbers are imputed
with the training mean plus a missing flag, and a logistic regression is
fitted.  Every fitted step sees training rows only.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from tablewise.plans.churn import CHURNED, KEY, LABEL, assign_parts, load_churn, prepare_churn
from tablewise.session import run_folder

# Regularisation and iteration cap of the logistic regression.
REG_PARAM = 0.01
MAX_ITER = 100


def feature_columns(df: DataFrame) -> tuple[list[str], list[str]]:
    """Text and numeric feature columns: every column except the key, the label and the part."""
    skip = {KEY, LABEL, "part"}
    text = [f.name for f in df.schema.fields if f.name not in skip and isinstance(f.dataType, StringType)]
    numbers = [f.name for f in df.schema.fields if f.name not in skip and isinstance(f.dataType, NumericType)]
    return text, numbers


def with_model_inputs(df: DataFrame, numbers: list[str]) -> DataFrame:
    """Numbers as doubles with a 0/1 missing flag each, and the 0/1 label."""
    return df.withColumns(
        {
            **{n: F.col(n).cast("double") for n in numbers},
            **{f"{n}_missing": (F.col(n).isNull() | F.isnan(F.col(n).cast("double"))).cast("double") for n in numbers},
            "label": F.when(F.col(LABEL) == CHURNED, 1.0).otherwise(0.0),
        }
    )


def churn_pipeline(text: list[str], numbers: list[str]) -> Pipeline:
    indexed = [f"{c}_idx" for c in text]
    encoded = [f"{c}_vec" for c in text]
    imputed = [f"{c}_imp" for c in numbers]
    stages = [
        StringIndexer(inputCols=text, outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        Imputer(inputCols=numbers, outputCols=imputed, strategy="mean"),
        VectorAssembler(inputCols=encoded + imputed + [f"{n}_missing" for n in numbers], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=REG_PARAM, maxIter=MAX_ITER),
    ]
    return Pipeline(stages=stages)


def train_churn_model(train: DataFrame) -> PipelineModel:
    """Fit the pipeline on training rows that have a label."""
    text, numbers = feature_columns(train)
    labelled = with_model_inputs(train.where(F.col(LABEL).isNotNull()), numbers)
    return churn_pipeline(text, numbers).fit(labelled)


def score_customers(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """customerID, Churn, probability of churn, and the predicted label at 0.5."""
    _, numbers = feature_columns(rows)
    scored = model.transform(with_model_inputs(rows, numbers))
    p = vector_to_array(F.col("probability"))[1]
    return scored.select(
        KEY, LABEL, p.alias("probability"),
        F.when(p >= 0.5, F.lit(CHURNED)).otherwise(F.lit("No")).alias("prediction"),
    )


def roc_auc(scores: DataFrame, score: str = "probability") -> float:
    """ROC AUC of ``score`` for churn over scored rows that have a label and a score.

    A baseline score such as tenure can be NULL; such rows cannot be ranked
    and are left out.
    """
    usable = F.col(LABEL).isNotNull() & F.col(score).isNotNull() & ~F.isnan(F.col(score).cast("double"))
    labelled = scores.where(usable).select(
        F.col(score).cast("double").alias("score"), F.when(F.col(LABEL) == CHURNED, 1.0).otherwise(0.0).alias("label")
    )
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", metricName="areaUnderROC")
    return evaluator.evaluate(labelled)


def churn_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the training part, score the test part, and store scores with the test AUC beside them.

    The metrics table next to the scores holds the model's test AUC and, as a
    baseline, the AUC of ranking by tenure alone (shorter first).
    """
    churn = assign_parts(prepare_churn(load_churn(spark, data_dir)))
    train = churn.where(F.col("part") == "train").drop("part")
    test = churn.where(F.col("part") == "test").drop("part")
    model = train_churn_model(train)
    folder = run_folder(spark, "churn_model_scores")
    score_customers(model, test).write.mode("errorifexists").parquet(f"{folder}/scores")
    scores = spark.read.parquet(f"{folder}/scores")
    baseline = test.select(LABEL, (-F.col("tenure")).alias("probability"))
    metrics = scores.agg(F.count(F.lit(1)).alias("test_rows")).withColumns(
        {"auc": F.lit(roc_auc(scores)), "tenure_auc": F.lit(roc_auc(baseline))}
    )
    metrics.write.mode("errorifexists").parquet(f"{folder}/metrics")
    return scores


# Jobs of this module that take (spark, data_dir), by name.
JOBS = (
    "churn_model_scores",
)
